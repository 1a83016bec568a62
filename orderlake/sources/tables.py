"""The order tables as Parquet: one file or folder per table under a root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Reads the Parquet table `name` under `root`."""
    return spark.read.parquet(table_path(root, name))


def register_view(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Makes the table queryable by name in SQL for this session."""
    df = read_table(spark, root, name)
    df.createOrReplaceTempView(name)
    return spark.table(name)
