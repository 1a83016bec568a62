"""Building the clean table anew from all raw data of both feeds."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators import quality
from orderlake.plans.batch_load import load_exports
from orderlake.schema import STREAM_TAG, conform
from orderlake.sources.files import scan_delivered_bodies
from orderlake.sources.lake import write_loads
from orderlake.sources.versions import publish
from orderlake.streaming.drain import classified_pieces, clean_and_errors, empty_bodies


def rebuild_table(spark: SparkSession, exports: str, raw: str, root: str, name: str,
                  rules: Sequence[quality.Rule] | None = None, at: dt.datetime | None = None) -> DataFrame:
    """Loads all exports that pass the gate and all orders of the landed stream
    files into a new folder under root, then points the table name there.

    Readers see the old table until the new one is whole, and a second run
    replaces the first one's rows. Stream orders get one load for each day they
    landed. Beside the clean rows, the folder holds the gate's report, the
    offending values of failed exports, and the stream text that gave no order:
    ``report``, ``detail`` and ``errors``."""
    folder = f"{root.rstrip('/')}/rebuild-{uuid.uuid4().hex[:12]}"
    load_exports(spark, exports, f"{folder}/clean", rules, at=at, report_path=f"{folder}/report", detail_path=f"{folder}/detail")
    bodies = scan_delivered_bodies(spark, raw)
    pieces = classified_pieces(bodies).unionByName(empty_bodies(bodies)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        orders, bad = clean_and_errors(pieces, at=at, keep=("object_key",))
        day = F.regexp_extract("object_key", r"year=([0-9]+)/month=([0-9]+)/day=([0-9]+)/", 0)
        landed = F.when(day == "", "undated").otherwise(F.regexp_replace(day, "[^0-9]", ""))
        orders = orders.withColumn("load_id", F.concat(F.lit("stream-"), landed))
        # Landed files are small and each task reads files of many days: gathered by load first, a load gets few files.
        write_loads(conform(orders, keep_extra=False).hint("rebalance", "load_id"), f"{folder}/clean")
        errors = bad.select("object_key", "ordinal", "record", "reason").withColumn("input_source", F.lit(STREAM_TAG))
        errors.hint("rebalance").write.parquet(f"{folder}/errors")
    finally:
        pieces.unpersist()
    return publish(spark, name, f"{folder}/clean", ("input_source", "load_id"))
