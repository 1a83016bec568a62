"""Report jobs over the order tables under one root folder.

Each function takes a session and the folder holding the tables
(``batch_orders``, ``stream_records``, ``raw_objects``, ``lake_orders``,
``stores``) and returns a DataFrame; nothing is collected. They are the
entry points a scheduler or notebook calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.numbers import parse_amount
from orderlake.functions.text import null_tokens_to_null, title_case_words
from orderlake.functions.times import parse_event_time
from orderlake.operators import events, metrics, monitoring, quality
from orderlake.operators.cleaning import clean_orders, unify_feeds
from orderlake.schema import BATCH_COLUMNS, BATCH_TAG, STREAM_TAG
from orderlake.sources.tables import read_table, register_view

# The dashboard query, run by table name on the clean order table.
STORE_PERFORMANCE_SQL = """
SELECT store_id,
       COUNT(*) AS total_orders,
       COALESCE(CAST(SUM(TRY_CAST(amount AS DECIMAL(18,4))) AS DOUBLE) + SUM(CASE WHEN TRY_CAST(amount AS DECIMAL(18,4)) IS NULL THEN amount END), CAST(SUM(TRY_CAST(amount AS DECIMAL(18,4))) AS DOUBLE), SUM(CASE WHEN TRY_CAST(amount AS DECIMAL(18,4)) IS NULL THEN amount END)) AS revenue,
       COALESCE(CAST(SUM(TRY_CAST(amount AS DECIMAL(18,4))) AS DOUBLE) + SUM(CASE WHEN TRY_CAST(amount AS DECIMAL(18,4)) IS NULL THEN amount END), CAST(SUM(TRY_CAST(amount AS DECIMAL(18,4))) AS DOUBLE), SUM(CASE WHEN TRY_CAST(amount AS DECIMAL(18,4)) IS NULL THEN amount END)) / NULLIF(COUNT(amount), 0) AS avg_ticket
FROM {table}
GROUP BY store_id
ORDER BY revenue DESC NULLS LAST, store_id ASC NULLS LAST
"""


def _lake(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "lake_orders")


def _batch(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "batch_orders")


def _stream(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stream_records")


# Clean-table metrics.

def store_performance(spark: SparkSession, root: str) -> DataFrame:
    """Orders, revenue and average ticket per store."""
    return metrics.store_performance(_lake(spark, root), "store_id")


def store_performance_report(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard query by table name, highest revenue first."""
    register_view(spark, root, "lake_orders")
    return spark.sql(STORE_PERFORMANCE_SQL.format(table="lake_orders"))


def total_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Orders and revenue over everything loaded."""
    return metrics.total_revenue(_lake(spark, root))


def orders_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """Orders per event-time minute."""
    return metrics.orders_per_minute(_lake(spark, root))


def revenue_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Stores numbered by revenue, highest first, no limit."""
    return metrics.revenue_ranking(_lake(spark, root), "store_id")


def city_performance(spark: SparkSession, root: str) -> DataFrame:
    """Store metrics keyed by city."""
    return metrics.performance(_lake(spark, root), "city")


def category_performance(spark: SparkSession, root: str) -> DataFrame:
    """Store metrics keyed by menu category."""
    return metrics.performance(_lake(spark, root), "category")


def restaurant_performance(spark: SparkSession, root: str) -> DataFrame:
    """Store metrics keyed by restaurant brand."""
    return metrics.performance(_lake(spark, root), "restaurant")


def load_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows, stamp and distinct orders per load."""
    return metrics.load_row_counts(_lake(spark, root))


def load_latency_report(spark: SparkSession, root: str) -> DataFrame:
    """Delay from each load's newest event to its stamp."""
    return metrics.load_latency(_lake(spark, root))


# Batch quality.

def _rule_report(spark: SparkSession, root: str, rule: quality.Rule) -> DataFrame:
    return quality.validate(_batch(spark, root), [rule])


def order_id_not_null_rule(spark: SparkSession, root: str) -> DataFrame:
    return _rule_report(spark, root, quality.expect_not_null("order_id"))


def amount_range_rule(spark: SparkSession, root: str) -> DataFrame:
    return _rule_report(spark, root, quality.expect_between("amount", 0.01, 1000.0))


def city_set_rule(spark: SparkSession, root: str) -> DataFrame:
    return _rule_report(spark, root, quality.expect_in_set("city"))


def amount_positive_rule(spark: SparkSession, root: str) -> DataFrame:
    return _rule_report(spark, root, quality.expect_positive("amount"))


def _valid_restaurants(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stores").select("restaurant")


def restaurant_name_rule(spark: SparkSession, root: str) -> DataFrame:
    rule = quality.expect_in_column("restaurant", _valid_restaurants(spark, root))
    return _rule_report(spark, root, rule)


def iso_timestamp_rule(spark: SparkSession, root: str) -> DataFrame:
    return _rule_report(spark, root, quality.expect_iso8601("timestamp"))


def default_rule_report(spark: SparkSession, root: str) -> DataFrame:
    """The gate's three rules over all batch rows as one dataset."""
    return quality.validate(_batch(spark, root), quality.default_suite())


def documented_rule_report(spark: SparkSession, root: str) -> DataFrame:
    """The documented four rules over all batch rows."""
    return quality.validate(_batch(spark, root), quality.documented_suite(_valid_restaurants(spark, root)))


def batch_validation_report(spark: SparkSession, root: str) -> DataFrame:
    """The three-rule report per export file."""
    return quality.validate(_batch(spark, root), quality.default_suite(), by=["file_name"])


def unexpected_value_listing(spark: SparkSession, root: str) -> DataFrame:
    """The 20 most frequent offending values of each failed rule."""
    return quality.unexpected_values(_batch(spark, root), quality.default_suite(), 20)


def failed_export_detail(spark: SparkSession, root: str) -> DataFrame:
    """Every offending value of each failed export, with the lines that hold it."""
    return quality.unexpected_counts(_batch(spark, root), quality.default_suite(), by=["file_name"])


def quality_gate(spark: SparkSession, root: str) -> DataFrame:
    """Per export: whether it passes the gate, and the rules it fails."""
    return quality.gate_decisions(_batch(spark, root), quality.default_suite(), by=["file_name"])


def loaded_row_count(spark: SparkSession, root: str) -> DataFrame:
    """Rows per export file."""
    return metrics.row_count(_batch(spark, root), "file_name")


def missing_token_nulling(spark: SparkSession, root: str) -> DataFrame:
    """The checked columns as the gate reads them: null-like tokens become null."""
    return _batch(spark, root).select(
        "file_name", *[null_tokens_to_null(c).alias(c) for c in ("order_id", "amount", "city")])


# Cleaning steps.

def city_title_case(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct raw city and its cleaned form."""
    raw = _batch(spark, root).select(F.col("city").alias("city_raw")).distinct()
    return raw.select("city_raw", title_case_words("city_raw").alias("city"))


def amount_to_double(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct raw amount and its double value."""
    raw = _batch(spark, root).select(F.col("amount").alias("amount_raw")).distinct()
    return raw.select("amount_raw", parse_amount("amount_raw").alias("amount"))


def event_time_parse(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct raw event time and its UTC timestamp."""
    raw = _batch(spark, root).select(F.col("timestamp").alias("timestamp_raw")).distinct()
    return raw.select("timestamp_raw", parse_event_time("timestamp_raw").alias("ts"))


def order_cleaning(spark: SparkSession, root: str) -> DataFrame:
    """The load's cleaning on every batch row, without the gate."""
    rows = _batch(spark, root).select(*BATCH_COLUMNS)
    return clean_orders(rows, BATCH_TAG)


def lineage_stamping(spark: SparkSession, root: str) -> DataFrame:
    """Rows tagged and distinct load stamps per feed; each feed is stamped once
    for its whole run."""
    def stamped(df: DataFrame, tag: str) -> DataFrame:
        out = df.withColumns({"processed_at": F.current_timestamp(), "input_source": F.lit(tag)})
        return out.groupBy("input_source").agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct("processed_at").alias("distinct_stamps"))
    return stamped(_batch(spark, root).select("order_id"), BATCH_TAG).unionByName(
        stamped(_stream(spark, root).select("sequence_number"), STREAM_TAG))


# Stream records.

def feed_union(spark: SparkSession, root: str) -> DataFrame:
    """Batch rows and decodable stream orders as one text dataset."""
    batch = _batch(spark, root).select(*BATCH_COLUMNS).withColumn("input_source", F.lit(BATCH_TAG))
    stream = events.good_orders(_stream(spark, root)).withColumn("input_source", F.lit(STREAM_TAG))
    return unify_feeds(batch, stream).select(*BATCH_COLUMNS, "input_source")


def order_event_encode(spark: SparkSession, root: str) -> DataFrame:
    """Clean orders as JSON messages keyed by category."""
    return events.encode_events(_lake(spark, root), "category")


def order_event_decode(spark: SparkSession, root: str) -> DataFrame:
    """Each stream payload parsed into order columns, flagged when not an object."""
    return events.decode_events(_stream(spark, root), "data", keep=("sequence_number",))


def stream_rule_report(spark: SparkSession, root: str) -> DataFrame:
    """The gate's three rules on decoded stream orders; an empty order_id
    counts as missing."""
    stream = _stream(spark, root)
    flat = events.order_members(stream.where(events.shape("data") == "flat"))
    flat = flat.withColumn("order_id", F.when(F.col("order_id") != "", F.col("order_id")))
    rules = [quality.expect_not_null("order_id", tokens_as_null=False),
             quality.expect_between("amount", tokens_as_null=False),
             quality.expect_in_set("city", tokens_as_null=False)]
    return quality.validate(flat, rules)


def error_reason_counts(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.error_reason_counts(_stream(spark, root))


def landed_folder_counts(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.landed_folder_counts(_stream(spark, root))


def arrival_rate_per_minute(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.arrival_rate_per_minute(_stream(spark, root))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.late_arrivals(_stream(spark, root))


def late_event_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue of orders that come after the live per-minute count has closed
    their minute: the clean table has them and the live view does not."""
    return monitoring.late_revenue(_stream(spark, root))


def event_field_report(spark: SparkSession, root: str) -> DataFrame:
    """Which fields stream orders carry, with which JSON types and between which
    arrivals, to catch a drifting type before it reaches the clean table."""
    return monitoring.field_types(_stream(spark, root))


def raw_object_size_report(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.raw_object_sizes(read_table(spark, root, "raw_objects"))


def concatenated_json_scan(spark: SparkSession, root: str) -> DataFrame:
    """One row per JSON object (or leftover text) of each delivered file."""
    return events.split_bodies(read_table(spark, root, "raw_objects"), "body", keep=("object_key",))


# Audits of the clean table and the stream.

def load_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Per load: rows, distinct rows, exact duplicates, and the load a -rerun
    copy repeats."""
    return metrics.load_duplicates(_lake(spark, root))


def stream_resend_report(spark: SparkSession, root: str) -> DataFrame:
    """Decodable orders sent more than once, per arrival date of the first copy."""
    return monitoring.resent_records(_stream(spark, root))


def listed_store_performance(spark: SparkSession, root: str) -> DataFrame:
    """Store performance beside the store list, unlisted and missing store ids
    included."""
    return metrics.listed_performance(_lake(spark, root), read_table(spark, root, "stores"))


def clean_table_dedup(spark: SparkSession, root: str) -> DataFrame:
    """The clean table with -rerun copies of present loads and exact repeats
    inside a load removed, so that metrics can count each order once."""
    return metrics.deduplicate_loads(_lake(spark, root))
