"""The gated batch load over a folder of exports, again and again, for what has changed.

A manifest remembers each export that was taken in, with its size and time. A
run lists the folder, opens only files that the manifest does not hold in that
state, and puts those through the gate. The manifest is written last, so an
aborted run is repeated by the next one, which replaces its loads.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators import quality
from orderlake.plans.batch_load import batch_load_id, export_rows, load_passing
from orderlake.schema import BATCH_TAG
from orderlake.session import new_work_dir
from orderlake.sources.files import list_files
from orderlake.sources.lake import CLEAN_READ_SCHEMA

MANIFEST = "file_name string, length long, modified timestamp, passed boolean, row_count long, taken_at timestamp"


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """The latest entry of every export taken in."""
    log = spark.read.schema(MANIFEST).parquet(path) if _exists(spark, path) else spark.createDataFrame([], MANIFEST)
    return log.groupBy("file_name").agg(F.max_by(F.struct(*[c for c in log.columns if c != "file_name"]), "taken_at").alias("last")).select("file_name", "last.*")


def _exists(spark: SparkSession, path: str) -> bool:
    there = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return there.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(there)


def load_changed_exports(spark: SparkSession, folder: str, clean_path: str, manifest_path: str,
                         rules: Sequence[quality.Rule] | None = None, glob: str = "orders*.csv", at: dt.datetime | None = None,
                         detail_path: str | None = None) -> DataFrame:
    """Takes in the exports that are new or were rewritten since the last run.

    A rewritten export's rows replace its earlier ones; if it fails the gate now,
    the earlier ones go and none come. Offending values are appended to
    detail_path when given. Returns each export in the folder with its state
    (new, changed or unchanged), whether it passed, and its rows in the table.

    Only the paths of new and changed exports reach the driver.
    """
    before = read_manifest(spark, manifest_path).select("file_name", F.struct("length", "modified", "passed", "row_count").alias("old"))
    same = (F.col("old.length") == F.col("length")) & (F.col("old.modified") == F.col("modificationTime"))
    state = F.when(F.col("old").isNull(), "new").when(same, "unchanged").otherwise("changed")
    listed = new_work_dir(spark, "export-listing")
    list_files(spark, folder, glob).join(before, "file_name", "left").withColumn("state", state).write.parquet(listed)
    listing = spark.read.parquet(listed)
    fresh = listing.where("state != 'unchanged'")
    if paths := [r["path"] for r in fresh.select("path").collect()]:
        report, detail = load_passing(export_rows(spark, paths), clean_path, rules, at)
        if detail_path:
            detail.write.mode("append").parquet(detail_path)
        judged = report.groupBy("file_name").agg(F.bool_and("success").alias("passed"), F.max("element_count").alias("lines"))
        taken = fresh.join(judged, "file_name", "left").select(
            "file_name", "length", F.col("modificationTime").alias("modified"), F.coalesce("passed", F.lit(True)).alias("passed"),
            F.when(F.col("passed"), F.col("lines")).otherwise(0).alias("row_count"), F.current_timestamp().alias("taken_at"), "old")
        for gone in taken.where("old.row_count > 0 AND row_count = 0").select(batch_load_id().alias("load_id")).collect():
            _empty_load(spark, f"{clean_path}/input_source={BATCH_TAG}/load_id={gone['load_id']}")
        taken.drop("old").write.mode("append").parquet(manifest_path)
    now = read_manifest(spark, manifest_path).select("file_name", "passed", "row_count")
    return listing.select("file_name", "state").join(now, "file_name")


def _empty_load(spark: SparkSession, partition: str) -> None:
    """Replaces a load's rows by none."""
    spark.createDataFrame([], CLEAN_READ_SCHEMA).drop("input_source", "load_id").write.mode("overwrite").parquet(partition)
