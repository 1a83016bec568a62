"""The training corpus from raw documents: readable, deduplicated, mixed and packed.

``run(spark, tables)`` applies STAGES in order to the ``documents`` table. Each
stage is written as Parquet under the cluster's shared folder and read again, so
that a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.llm import exact, language, minhash, mixing, packing
from orderlake.llm.tables import written
from orderlake.sources.tables import read_table

#: Words that a packing worker remembers: few, since executors still hold the memory that earlier stages touched.
REMEMBERED = 300_000
#: Documents that Spark hands to a Python worker at a time, in place of its 10,000: both sides hold a batch in memory.
TOGETHER = 500


def few_at_a_time(spark: SparkSession) -> None:
    """Has the session send documents to Python in small batches; the setting stays, since results are lazy."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TOGETHER)


def readable(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents in a language; texts without letters go."""
    few_at_a_time(spark)
    return language.drop_unreadable(docs)


def distinct(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each set of equal texts."""
    few_at_a_time(spark)
    return exact.drop_exact_duplicates(docs)


def dissimilar(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    few_at_a_time(spark)
    return minhash.drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Sources in their target proportions; documents come as often as the mix takes them."""
    return mixing.mixed_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Training sequences: where each piece of each document lies."""
    few_at_a_time(spark)
    return packing.pack_documents(docs, remembered=REMEMBERED)


STAGES = [
    ("language", readable),
    ("exact duplicates", distinct),
    ("near duplicates", dissimilar),
    ("mix", mixed),
    ("pack", packed),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """The packed corpus of the ``documents`` table in the folder ``tables``.

    Sets the session's Arrow batch size, see ``few_at_a_time``.
    """
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, tables), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables)
