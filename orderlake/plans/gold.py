"""The gold zone: dashboard tables materialised from the clean order table.

Each build overwrites the three tables (store performance, total revenue,
orders per minute) and registers them in the catalog, so dashboards read small
precomputed results instead of scanning the clean table.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators import metrics

GOLD_TABLES = ("store_performance", "total_revenue", "orders_per_minute")


def _builders(clean: DataFrame, per_store: DataFrame) -> dict[str, DataFrame]:
    return {
        "store_performance": metrics.performance_from_totals(per_store, "store_id"),
        "total_revenue": metrics.total_from_totals(per_store),
        "orders_per_minute": metrics.orders_per_minute(clean),
    }


def build_gold(spark: SparkSession, source_table: str, gold_root: str, database: str = "gold") -> DataFrame:
    """Rebuilds the gold tables from the clean table named source_table under
    gold_root, registers them as database.<name>, and returns each table's
    name and row count read back."""
    clean = spark.table(source_table)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    # One row per store, kept for the two tables built from it: one scan of the
    # clean table serves both.
    per_store = metrics.store_totals(clean).persist(StorageLevel.MEMORY_AND_DISK)
    counts = []
    for name, df in _builders(clean, per_store).items():
        path = f"{gold_root.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(path)
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` USING parquet LOCATION '{path}'")
        spark.sql(f"ALTER TABLE `{database}`.`{name}` SET LOCATION '{path}'")
        spark.catalog.refreshTable(f"{database}.{name}")
        counts.append(spark.table(f"{database}.{name}").agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("gold_table"), "row_count"))
    per_store.unpersist()
    return reduce(DataFrame.unionByName, counts)
