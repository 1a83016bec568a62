"""Tables that are replaced as a whole.

Readers use a name, which is a view over one folder. New contents are built in
a new folder, and one catalog step points the name there, so that a reader sees
the old table or the new one and an aborted build changes nothing. Old folders
stay until whoever owns the storage expires them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.session import new_work_dir
from orderlake.sources.lake import _quote, register_table

#: Bytes that a data file of a compacted table should hold.
FILE_BYTES = 128 << 20

_FOLDER = "table.folder"


def publish(spark: SparkSession, name: str, folder: str, partition_columns: tuple[str, ...]) -> DataFrame:
    """Points the name to the partitioned table in the folder."""
    version = f"{name}_{uuid.uuid4().hex[:12]}"
    register_table(spark, version, folder, partition_columns)
    spark.sql(f"CREATE OR REPLACE VIEW {_quote(name)} TBLPROPERTIES ('{_FOLDER}' = '{folder}') AS SELECT * FROM {_quote(version)}")
    return spark.table(name)


def published_folder(spark: SparkSession, name: str) -> str:
    """The folder that the name points to."""
    return spark.sql(f"SHOW TBLPROPERTIES {_quote(name)} ('{_FOLDER}')").first()["value"]


def _partition() -> Column:
    """The partition folders of a row's file below the table's, such as input_source=a/load_id=b."""
    return F.ltrim(F.regexp_extract("_metadata.file_path", r"((?:/[^/=]+=[^/]*)*)/[^/]+$", 1), F.lit("/"))


def data_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files and bytes of each partition, from a listing that opens no file."""
    found = spark.read.format("binaryFile").load(folder).select(_partition().alias("partition"), "length")
    return found.groupBy("partition").agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"))


def _contents(rows: DataFrame, partition_columns: tuple[str, ...]) -> DataFrame:
    """A count and checksum of each partition's rows, whatever their order."""
    checksum = F.sum(F.xxhash64(*sorted(rows.columns)).cast("decimal(38,0)"))
    return rows.groupBy(*partition_columns).agg(F.count(F.lit(1)).alias("rows"), checksum.alias("checksum"))


def compact(spark: SparkSession, name: str, folder: str, partition_columns: tuple[str, ...] = ("input_source",),
            file_bytes: int = FILE_BYTES) -> DataFrame:
    """Merges the small files of a published table into a new folder and points
    the name there: at most one file for each started ``file_bytes`` of a partition.

    Before that, the new rows are compared with the old ones by count and
    checksum, and the old folder must hold the same files as at the start. If
    either fails, the table stays as it was, with an error. Where no partition has
    more files than it should, nothing is written.

    Returns partition, files_before and files_after."""
    old = published_folder(spark, name)
    plan = new_work_dir(spark, "compaction")
    data_files(spark, old).withColumn("most", F.greatest(F.lit(1), F.ceil(F.col("bytes") / file_bytes))).write.parquet(plan)
    before = spark.read.parquet(plan)
    sizes = before.select("partition", F.col("files").alias("files_before"))
    if before.where("files > most").isEmpty():
        return sizes.withColumn("files_after", F.col("files_before"))
    read = spark.read.schema(spark.table(name).schema).option("basePath", old)
    # Splits of the old files stay whole; a split's hash says which new file it joins.
    split = F.xxhash64("_metadata.file_path", "_metadata.file_block_start")
    rows = read.parquet(old).select("*", _partition().alias("partition"), split.alias("_split")).join(before.select("partition", "most"), "partition")
    merged = rows.withColumn("_file", F.pmod("_split", "most")).repartition("partition", "_file").drop("partition", "_split", "most", "_file")
    merged.write.partitionBy(*partition_columns).parquet(folder)
    contents = [_contents(read.option("basePath", path).parquet(path), partition_columns) for path in (old, folder)]
    same_files = before.drop("most").exceptAll(data_files(spark, old)).union(data_files(spark, old).exceptAll(before.drop("most"))).isEmpty()
    if not same_files or not contents[0].exceptAll(contents[1]).union(contents[1].exceptAll(contents[0])).isEmpty():
        raise RuntimeError(f"{old} changed while it was compacted; {name} still reads it")
    publish(spark, name, folder, partition_columns)
    return sizes.join(data_files(spark, folder).select("partition", F.col("files").alias("files_after")), "partition")
