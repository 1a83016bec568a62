"""The text operators applied to the tables of a folder, with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.divergence import compare_sources
from orderlake.llm.exact import exact_duplicates
from orderlake.llm.language import identify_languages
from orderlake.llm.minhash import near_duplicates
from orderlake.llm.mixing import mix_sources
from orderlake.llm.neighbours import nearest_vectors
from orderlake.llm.packing import pack_documents
from orderlake.llm.passages import drop_repeats
from orderlake.llm.periodic import periodic_runs
from orderlake.llm.scoring import score_documents
from orderlake.llm.sharding import shard_documents
from orderlake.llm.url_rules import judge_urls
from orderlake.llm.wordpiece import count_pieces
from orderlake.sources.tables import read_table

#: (host, path, verdict)
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Documents linked by at least 80 % common two-word shingles, with the group each belongs to."""
    return near_duplicates(read_table(spark, tables, "documents"), words=2, percent=80)


def token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Words and greedy word pieces of each document, to size a training corpus without tokenising it."""
    return count_pieces(read_table(spark, tables, "documents"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted language of each document; a third, chosen by a checksum of the id, is held out of training."""
    docs = read_table(spark, tables, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    return identify_languages(docs, ~held_out).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Where each piece of each tokenised document lies in training sequences of 4096 tokens."""
    return pack_documents(read_table(spark, tables, "documents"))


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Which pages the url rules allow or block, and the rule that decided."""
    return judge_urls(read_table(spark, tables, "pages"), URL_RULES)


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return nearest_vectors(read_table(spark, tables, "embeddings"), F.col("vec_id") % 20 == 0)


def exact_duplicate_owners(spark: SparkSession, tables: str) -> DataFrame:
    """Which document stays of each set of equal texts: the one with the largest id."""
    return exact_duplicates(read_table(spark, tables, "documents"), keep="largest")


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """24 shards of nearly equal bytes that keep equal texts together where they fit."""
    return shard_documents(read_table(spark, tables, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Words that a mix of the sources by target weights takes from each document."""
    return mix_sources(read_table(spark, tables, "documents"))


def unrepeated_texts(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of each text without passages of 50 bytes that an earlier document holds."""
    return drop_repeats(read_table(spark, tables, "documents"))


def source_divergence(spark: SparkSession, tables: str) -> DataFrame:
    """How far the sources of each language are apart in their words, and which words make the difference."""
    return compare_sources(read_table(spark, tables, "documents"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Each text's longest periodic run of words, with checksums of all its runs and of what is left without repetitions."""
    found = periodic_runs(docs)
    line = lambda run: F.concat_ws(",", run["start"], run["length"], run["period"])
    order = lambda run: F.struct(run["length"].alias("length"), (-run["start"]).alias("start"), (-run["period"]).alias("period"))
    longest = F.array_max(F.transform("runs", order))
    lines = F.concat_ws("", F.transform("runs", lambda run: F.concat(line(run), F.lit("\n"))))
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"), lines.alias("lines"), "collapsed").select(
        "doc_id", "n_runs", (-F.col("longest.start")).alias("start"), "longest.length", (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2("lines", 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """How likely each text is by word counts and by a language model; a fifth, chosen by a checksum of the id, is held out of training."""
    docs = read_table(spark, tables, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    return (score_documents(docs, ~held_out)
            .select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"))
