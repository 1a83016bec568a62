"""Reloading chosen days of the raw zone.

Only the ``year=/month=/day=`` folders of the chosen days are listed and read;
no other folder of the raw zone is touched. The folder date comes back as
year, month and day columns through partition discovery.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.schema import CLEAN_TYPES, ORDER_COLUMNS
from orderlake.streaming.drain import split_and_clean


def day_folders(raw_root: str, first: dt.date, last: dt.date) -> list[str]:
    """Folder paths of every day from first to last, inclusive."""
    days = (first + dt.timedelta(n) for n in range((last - first).days + 1))
    return [f"{raw_root.rstrip('/')}/year={d.year:04d}/month={d.month:02d}/day={d.day:02d}" for d in days]


def existing(spark: SparkSession, paths: list[str]) -> list[str]:
    """The paths that exist (a metadata lookup per path)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = []
    for p in paths:
        path = jvm.org.apache.hadoop.fs.Path(p)
        if path.getFileSystem(conf).exists(path):
            out.append(p)
    return out


def backfill_days(spark: SparkSession, raw_root: str, first: dt.date, last: dt.date) -> DataFrame:
    """Clean orders of the landed files in the chosen day folders, with the
    folder's year, month and day."""
    folders = existing(spark, day_folders(raw_root, first, last))
    if not folders:
        schema = ", ".join(f"`{c}` {CLEAN_TYPES[c]}" for c in ORDER_COLUMNS)
        return spark.createDataFrame([], schema + ", year int, month int, day int")
    bodies = (spark.read.format("text").option("wholetext", "true").option("basePath", raw_root)
              .load(folders)
              .select(F.col("_metadata.file_path").alias("object_key"), F.col("value").alias("body"),
                      F.col("year").cast("int"), F.col("month").cast("int"), F.col("day").cast("int")))
    orders, _ = split_and_clean(bodies, keep=("year", "month", "day"))
    return orders.select(*ORDER_COLUMNS, "year", "month", "day")
