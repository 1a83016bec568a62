"""Draining landed stream files into the clean order table.

The raw folder is read as a file stream (each file once, tracked by the
checkpoint), each file's text is split into JSON objects, and every micro-batch
is written in ``foreachBatch``: good orders to the clean table, the rest to an
error table with the reason. Both writes use one partition per micro-batch
(``load_id`` built from the stream name and the batch id) with dynamic
partition overwrite, so a replayed batch replaces its own rows and a restart
neither loses nor repeats a file. The streaming file sink is not used for the
clean table, because its metadata log would hide the batch loads that share
the folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.functions.json import non_space_length
from orderlake.operators import events, quality
from orderlake.operators.cleaning import clean_orders
from orderlake.schema import STREAM_TAG, conform
from orderlake.sources.files import MAX_FILE_AGE
from orderlake.sources.lake import write_loads

# Files that one micro-batch of a backlog takes; delivered files hold 1 MB at most.
BACKLOG_FILES = 10_000

ERROR_COLUMNS = ("object_key", "ordinal", "record", "reason")

# The drain's error table as written: the pieces, the routing stamp and the load partition columns.
ERROR_SCHEMA = ("object_key string, ordinal int, record string, reason string, routed_at timestamp, "
                "input_source string, load_id string")


def read_errors(spark: SparkSession, error_path: str) -> DataFrame:
    """The drain's error table; empty, not an error, when nothing was set aside."""
    return spark.read.schema(ERROR_SCHEMA).option("basePath", error_path).parquet(error_path)


def classify_records(pieces: DataFrame) -> DataFrame:
    """Adds `reason` to split pieces: incomplete pieces are unparseable; complete
    ones are classified as payloads."""
    reason = F.when(~F.col("complete"), F.lit(events.UNPARSEABLE)).otherwise(events.error_reason("record"))
    return pieces.withColumn("reason", reason)


def orders_from_records(good: DataFrame, tag: str = STREAM_TAG, at: dt.datetime | None = None,
                        keep: tuple[str, ...] = ()) -> DataFrame:
    """Good JSON order records to clean rows: members as text, amount as double,
    city title-cased, event time parsed to UTC, load time and lineage tag."""
    return clean_orders(events.order_members(good, "record", keep), tag, at, parse_time=True)


def classified_pieces(bodies: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Delivered file bodies split into JSON objects, each with its error reason."""
    return classify_records(events.split_bodies(bodies, "body", keep=("object_key", *keep)))


def clean_and_errors(pieces: DataFrame, tag: str = STREAM_TAG, at: dt.datetime | None = None,
                     keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """(clean orders, error records) from classified pieces."""
    good = pieces.where(F.col("reason").isNull())
    bad = pieces.where(F.col("reason").isNotNull()).select(*ERROR_COLUMNS, *keep)
    return orders_from_records(good, tag, at, keep), bad


def split_and_clean(bodies: DataFrame, tag: str = STREAM_TAG, at: dt.datetime | None = None,
                    keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """(clean orders, error records) from delivered file bodies."""
    return clean_and_errors(classified_pieces(bodies, keep), tag, at, keep)


def read_raw_stream(spark: SparkSession, raw_root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed files under raw_root at any depth as a stream of (object_key, body)."""
    reader = (spark.readStream.format("text").option("wholetext", "true")
              .option("recursiveFileLookup", "true").option("maxFileAge", MAX_FILE_AGE))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(raw_root).select(F.col("_metadata.file_path").alias("object_key"),
                                        F.col("value").alias("body"))


def empty_bodies(bodies: DataFrame) -> DataFrame:
    """An error piece for each delivered file without any text."""
    return bodies.where(non_space_length(F.coalesce("body", F.lit(""))) == 0).select(
        "object_key", F.lit(0).alias("ordinal"), F.col("body").alias("record"), F.lit(False).alias("complete"),
        F.lit(events.UNPARSEABLE).alias("reason"))


def list_in_few_tasks(spark: SparkSession) -> None:
    """Has the session look up the files of a micro-batch in a few tasks, not in one for each file; the setting stays,
    since a stream reads it in every micro-batch."""
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", 4 * spark.sparkContext.defaultParallelism)


def load_id_for(stream_name: str, batch_id: int) -> str:
    return f"stream-{stream_name}-{batch_id:09d}"


def _write_batch(bodies: DataFrame, batch_id: int, stream_name: str, clean_path: str, error_path: str,
                 rules: list[quality.Rule] | None, report_path: str | None) -> None:
    load_id = load_id_for(stream_name, batch_id)
    # Split once: both the clean write and the error write read these pieces. Landed files are small: gathered in few
    # parts, they do not give the table a small file for every few of them.
    pieces = (classified_pieces(bodies).unionByName(empty_bodies(bodies))
              .coalesce(4 * bodies.sparkSession.sparkContext.defaultParallelism).persist(StorageLevel.MEMORY_AND_DISK))
    orders, bad = clean_and_errors(pieces)
    try:
        if rules is not None:
            # The gate judges the text as sent: cleaning would turn NY into Ny, and a bad amount into a null that passes.
            sent = events.order_members(pieces.where(F.col("reason").isNull()), "record")
            report = quality.validate(sent, rules)
            report = report.withColumns({"load_id": F.lit(load_id), "checked_at": F.current_timestamp()})
            rows = report.collect()
            if report_path:
                report.sparkSession.createDataFrame(rows, report.schema).write.mode("append").parquet(report_path)
            if not all(r["success"] for r in rows):
                raise quality.QualityGateError([r.asDict() for r in rows])
        write_loads(conform(orders, keep_extra=False).withColumn("load_id", F.lit(load_id)), clean_path)
        errors = bad.withColumns({"input_source": F.lit(STREAM_TAG), "load_id": F.lit(load_id),
                                  "routed_at": F.current_timestamp()})
        write_loads(errors, error_path)
    finally:
        pieces.unpersist()


def drain_backlog(spark: SparkSession, raw_root: str, clean_path: str, error_path: str, checkpoint: str,
                  stream_name: str = "raw", max_files_per_trigger: int | None = None,
                  rules: list[quality.Rule] | None = None, report_path: str | None = None,
                  available_now: bool = True, interval: str = "1 hour") -> StreamingQuery:
    """Starts the drain: with available_now it processes every file not yet
    loaded and stops; otherwise it runs on a processing-time trigger. With rules,
    each micro-batch must pass the quality gate first: a failed batch writes
    nothing, records its report and stops the stream (and a restart meets the
    same batch again). A backlog is taken in micro-batches of BACKLOG_FILES
    unless max_files_per_trigger says otherwise.

    Sets how many tasks the session lists files in, see ``list_in_few_tasks``."""
    list_in_few_tasks(spark)
    stream = read_raw_stream(spark, raw_root, max_files_per_trigger or (BACKLOG_FILES if available_now else None))
    writer = (stream.writeStream
              .foreachBatch(lambda df, bid: _write_batch(df, bid, stream_name, clean_path, error_path,
                                                         rules, report_path))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def load_stream_gated(spark: SparkSession, raw_root: str, clean_path: str, error_path: str, checkpoint: str,
                      rules: list[quality.Rule] | None = None, report_path: str | None = None,
                      **kw) -> StreamingQuery:
    """The drain with the batch gate on every micro-batch (by default the
    three batch rules): a failing batch writes nothing, records its report
    and stops the stream."""
    return drain_backlog(spark, raw_root, clean_path, error_path, checkpoint,
                         rules=quality.default_suite() if rules is None else rules,
                         report_path=report_path, **kw)
