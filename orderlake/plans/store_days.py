"""Daily store performance, kept current from newly appended loads alone.

Each load's sums are kept in a partition of their own. An update adds the loads
that have none yet, then sums up the partitions that count, so it never
aggregates the rows of earlier loads again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.metrics import RERUN_SUFFIX, performance_from_totals, store_totals
from orderlake.sources.lake import write_loads

LOAD = ("input_source", "load_id")


def _sums(orders: DataFrame) -> DataFrame:
    """Per load, day of the order and store: the sums that performance follows from."""
    group = F.struct(*LOAD, F.to_date("timestamp").alias("event_date"), "store_id")
    return store_totals(orders.withColumn("_group", group), "_group").select("_group.*", "total_orders", "_revenue", "_large", "_amounts")


def _new_loads(clean: DataFrame, known: DataFrame) -> DataFrame:
    """Loads of the clean table without sums. Spark reads only their partitions of the clean table, since the filter
    on this side of the join prunes the other."""
    seen = clean.select(*LOAD, F.lit(0).alias("summed")).distinct().unionByName(known.select(*LOAD, F.lit(1).alias("summed")).distinct())
    return seen.groupBy(*LOAD).agg(F.max("summed").alias("summed")).where("summed = 0").select(*LOAD)


def update_store_days(spark: SparkSession, source_table: str, gold_root: str, name: str) -> DataFrame:
    """Brings the gold table ``name`` up to date with the clean table and returns
    it: total_orders, revenue and avg_ticket per event_date and store_id.

    A load does not count once its rerun (the same id, then ``-rerun``) is there.
    An update that was cut short is completed by the next; one without new loads
    changes nothing. Readers see the old table until the new one is whole."""
    clean, by_load = spark.table(source_table), f"{gold_root.rstrip('/')}/by_load"
    schema = _sums(clean).schema
    spark.createDataFrame([], schema).write.mode("append").partitionBy(*LOAD).parquet(by_load)
    read = lambda: spark.read.schema(schema).parquet(by_load)
    # A load's sums are few, and go to one file.
    write_loads(_sums(clean.join(_new_loads(clean, read()), list(LOAD), "left_semi")).repartition(*LOAD), by_load)

    sums = read()
    replaced = (sums.where(F.col("load_id").endswith(RERUN_SUFFIX))
                .select("input_source", F.expr(f"left(load_id, length(load_id) - {len(RERUN_SUFFIX)})").alias("load_id")).distinct())
    totals = (sums.join(replaced, list(LOAD), "left_anti").groupBy(F.struct("event_date", "store_id").alias("_group"))
              .agg(*[F.sum(c).alias(c) for c in ("total_orders", "_revenue", "_large", "_amounts")]))
    folder = f"{gold_root.rstrip('/')}/store_days-{uuid.uuid4().hex[:12]}"
    performance_from_totals(totals, "_group").select("_group.*", "total_orders", "revenue", "avg_ticket").write.parquet(folder)
    if "." in name:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.rsplit('.', 1)[0]}")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING parquet LOCATION '{folder}'")
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
    spark.catalog.refreshTable(name)
    return spark.table(name)
