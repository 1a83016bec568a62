"""Intermediate tables and distributed running totals shared by the text operators."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.session import new_work_dir

#: A group's rows are spread over this many hash ranges, so that no task numbers a whole group.
RANGE_BITS = 12

#: What separates words: space and the ASCII controls from tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"


_kept: dict = {}


def kept(key, make):
    """An object that a Python worker keeps between tasks; asking for another drops it.

    Workers serve one operator after the other, so their memory holds one such object at a time.
    """
    if key not in _kept:
        _kept.clear()
        _kept[key] = make()
    return _kept[key]


def local_table(spark: SparkSession, rows: Sequence[tuple], columns: dict[str, pa.DataType]) -> DataFrame:
    """A small table of the driver's own rows.

    Handed over as Arrow data: from Python tuples, executors would start more Python workers to read them.
    """
    arrays = [pa.array([row[k] for row in rows], kind) for k, kind in enumerate(columns.values())]
    return spark.createDataFrame(pa.table(arrays, names=list(columns)))


def written(df: DataFrame, name: str) -> DataFrame:
    """The same rows read back from Parquet under the cluster's shared folder.

    Cuts the lineage, so that later steps neither repeat the work nor lose it
    with an executor.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ascii_lower(text: Column) -> Column:
    """Lower-cases A to Z and leaves every other character alone."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def running_totals(df: DataFrame, groups: Sequence[str], order: Sequence[str], totals: dict[str, Column]) -> DataFrame:
    """Adds, per row, totals over the rows before it in its group, in hashed order.

    ``totals`` maps new column names to the values summed. Rows of a group are
    ordered by a hash of the ``order`` columns, which shuffles them in the same
    way on every run. The hash range is cut into 2**RANGE_BITS pieces: sums per
    piece are taken first, so even a group with most of the rows is numbered by
    many tasks. ``groups`` must not hold nulls. ``df`` is read twice.
    """
    placed = (df.withColumn("_hash", F.xxhash64(*order, F.lit(7)))
              .withColumn("_range", F.shiftrightunsigned("_hash", 64 - RANGE_BITS))
              .withColumns({f"_value_{k}": v for k, v in totals.items()}))
    keys = [*groups, "_range"]
    before = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy(*keys).agg(*[F.sum(f"_value_{k}").alias(f"_sum_{k}") for k in totals])
              .select(*keys, *[F.coalesce(F.sum(f"_sum_{k}").over(before), F.lit(0)).alias(f"_start_{k}") for k in totals]))
    inside = (Window.partitionBy(*keys).orderBy("_hash", *order)
              .rowsBetween(Window.unboundedPreceding, -1))
    out = placed.join(starts, keys).withColumns(
        {k: F.col(f"_start_{k}") + F.coalesce(F.sum(f"_value_{k}").over(inside), F.lit(0)) for k in totals})
    return out.select(*df.columns, *totals)
