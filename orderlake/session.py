"""Where jobs keep their working files.

Streaming checkpoints, staged loads and written tables live under the shared
folder the cluster names in ``spark.checkpoint.dir``, so that any executor and
a restarted driver can reach them. The setting is read from the session.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder from spark.checkpoint.dir; an error when it is unset."""
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getConf().get(CHECKPOINT_DIR_KEY, None)
    if not root:
        raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a folder every executor can reach")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the shared root for one run of a job."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def pinned(df: DataFrame, name: str) -> DataFrame:
    """The same rows, written once under the shared root, so that several later reads neither repeat the work nor differ."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cluster_settings(total_cores: int, partition_mb: int = 256) -> dict[str, str]:
    """Spark settings for running these jobs on a large cluster.

    Adaptive execution re-plans at runtime: it coalesces small shuffle
    partitions toward ``partition_mb``, splits skewed join partitions (a store
    or brand may hold a large share of the orders) and switches a join to
    broadcast only after measuring the smaller side. Scans read splits of the
    same size. Shuffle partitions start at three per core so that a stage's
    tasks fit executor memory and adaptive coalescing has room to merge.
    Streaming state (one row per store, category or minute) lives in RocksDB,
    off the JVM heap, and is checkpointed incrementally.
    """
    size = f"{partition_mb}m"
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": size,
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(max(200, 3 * total_cores)),
        "spark.sql.files.maxPartitionBytes": size,
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
