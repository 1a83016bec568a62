"""Order metrics over the clean order table.

All metrics count every row, repeats and reruns included. Revenue sums each
amount rounded to four decimals (see ``orderlake.functions.numbers``), so the
result is exact and independent of row order. Every grouping is a hash
aggregate with a partial (map-side) step, so a hot key such as one busy store
is reduced to one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orderlake.functions.numbers import joined_sums, money_aggregates, money_sums, with_avg_ticket
from orderlake.functions.times import minute_start, ntz_to_epoch_micros


def row_count(df: DataFrame, by: str | list[str] | None = None) -> DataFrame:
    """Rows, overall or per group."""
    if by is None:
        return df.agg(F.count(F.lit(1)).alias("row_count"))
    return df.groupBy(by).agg(F.count(F.lit(1)).alias("row_count"))


def performance(df: DataFrame, key: str = "store_id", amount: str = "amount") -> DataFrame:
    """Per key value (null its own group): total_orders, revenue, avg_ticket."""
    return with_avg_ticket(df.groupBy(key).agg(*money_aggregates(amount))).select(
        key, "total_orders", "revenue", "avg_ticket")


def store_performance(df: DataFrame, key: str = "store_id") -> DataFrame:
    """The dashboard's store metric; the key is a parameter (city for events
    that carry no store)."""
    return performance(df, key)


def store_totals(df: DataFrame, key: str = "store_id", amount: str = "amount") -> DataFrame:
    """Per key: orders, the exact DECIMAL revenue sum and the amount count, the
    parts from which both the per-store metric and the overall total follow."""
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("total_orders"),
        *[c.alias(name) for c, name in zip(money_sums(amount), ("_revenue", "_large"), strict=True)],
        F.count(F.col(amount)).alias("_amounts"),
    )


def performance_from_totals(totals: DataFrame, key: str = "store_id") -> DataFrame:
    """store_performance computed from store_totals output."""
    return with_avg_ticket(totals.withColumn("revenue", joined_sums(F.col("_revenue"), F.col("_large")))).select(
        key, "total_orders", "revenue", "avg_ticket")


def total_from_totals(totals: DataFrame) -> DataFrame:
    """total_revenue computed from store_totals output; exact, since the
    per-key sums are decimals."""
    return totals.agg(F.coalesce(F.sum("total_orders"), F.lit(0)).alias("total_orders"),
                      joined_sums(F.sum("_revenue"), F.sum("_large")).alias("revenue"))


def total_revenue(df: DataFrame, amount: str = "amount") -> DataFrame:
    """One row: every order and the revenue over everything given."""
    return df.agg(*money_aggregates(amount, with_avg=False))


def orders_per_minute(df: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Orders per event-time minute [start, start + 1 min); null times and empty
    minutes are left out."""
    return (df.where(F.col(ts).isNotNull())
            .groupBy(minute_start(ts).alias("minute_start"))
            .agg(F.count(F.lit(1)).alias("total_orders")))


def sort_by_revenue(df: DataFrame, key: str = "store_id") -> DataFrame:
    """Highest revenue first, null revenue last, ties by key (null last)."""
    return df.orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_last(key))


def revenue_ranking(df: DataFrame, key: str = "store_id") -> DataFrame:
    """Every group numbered from 1 in dashboard order. The ranking window runs
    over the aggregated groups (one row per store), not over orders."""
    perf = performance(df, key)
    order = Window.orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_last(key))
    return perf.select(F.row_number().over(order).alias("position"), key,
                       "total_orders", "revenue", "avg_ticket")


def load_row_counts(df: DataFrame) -> DataFrame:
    """Per load (input_source, load_id): rows, the earliest stamp and distinct
    order ids. A load appended twice shows as a second load id."""
    return df.groupBy("input_source", "load_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("processed_at").alias("processed_at"),
        F.count_distinct("order_id").alias("distinct_orders"),
    )


def load_latency(df: DataFrame) -> DataFrame:
    """Per load: rows, newest event time, earliest stamp, and the delay between
    them in seconds with event time read as UTC."""
    per_load = df.groupBy("input_source", "load_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max("timestamp").alias("newest_event"),
        F.min("processed_at").alias("processed_at"),
    )
    delay = (F.unix_micros("processed_at") - ntz_to_epoch_micros(F.col("newest_event"))) / 1e6
    return per_load.withColumn("delay_seconds", delay.cast("double"))


def load_duplicates(df: DataFrame, key: tuple[str, ...] = ("input_source", "load_id")) -> DataFrame:
    """Per load: rows, distinct rows and the exact duplicates among them, and
    the load it re-runs when its id ends in -rerun. Identical rows are counted
    together first (a partial aggregate on every column), so a row repeated
    many times costs one row per task before the shuffle."""
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_load = copies.groupBy(*key).agg(
        F.sum("_copies").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
    )
    rerun_of = F.when(F.col("load_id").endswith("-rerun"),
                      F.regexp_replace("load_id", "-rerun$", ""))
    return per_load.select(*key, "row_count", "distinct_rows",
                           (F.col("row_count") - F.col("distinct_rows")).alias("duplicate_rows"),
                           rerun_of.alias("rerun_of"))


def listed_performance(orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Store performance beside the store list: every listed store (with zero
    orders when it has none), every store id the orders name that the list
    lacks, and the rows without a store id. Orders are aggregated to one row
    per store id before the join, so the join sees one row per store on each
    side whatever the skew of the orders."""
    perf = with_avg_ticket(orders.groupBy("store_id").agg(*money_aggregates("amount")))
    listed = stores.select("store_id", "store_name", "restaurant", "city", "closed_on",
                           F.lit(True).alias("listed"))
    joined = perf.join(listed, "store_id", "full_outer")
    return joined.select(
        "store_id", "store_name", "restaurant", "city",
        F.coalesce("listed", F.lit(False)).alias("listed"),
        (F.col("listed").isNotNull() & F.col("closed_on").isNull()).alias("open"),
        F.coalesce("total_orders", F.lit(0)).cast("bigint").alias("total_orders"),
        "revenue", "avg_ticket",
    )


RERUN_SUFFIX = "-rerun"


def deduplicate_loads(df: DataFrame) -> DataFrame:
    """Clean rows with each order counted once per load: a -rerun copy of a
    load is dropped when the load it repeats is present, and exact repeats
    inside a load (stream retries) are dropped. Only the rerun rows meet the
    list of loads (one row per load, small) in an anti-join; the others pass
    straight through. Repeats are removed with a partial aggregate per task
    before the shuffle, so a row repeated many times costs little."""
    is_rerun = F.col("load_id").endswith(RERUN_SUFFIX)
    originals = (df.select("input_source", "load_id").where(~is_rerun).distinct()
                 .withColumnRenamed("load_id", "_repeats"))
    reruns = (df.where(is_rerun)
              .withColumn("_repeats", F.regexp_replace("load_id", RERUN_SUFFIX + "$", ""))
              .join(originals, ["input_source", "_repeats"], "left_anti")
              .drop("_repeats"))
    return df.where(~is_rerun | F.col("load_id").isNull()).unionByName(reruns).dropDuplicates()
