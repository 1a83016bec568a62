"""Mixing sources to target weights by a low-discrepancy schedule."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.tables import WORD, running_totals, written

#: A block holds the words of one slot. All words make this many blocks at most if the sources are large.
SLOTS = 1 << 20
#: Words in a large source's block at least.
LEAST_BLOCK = 8
#: Slots of a source at least, down to blocks of one word: its share of the schedule is met to a few slots.
LEAST_SLOTS = 1 << 10
#: Fractional part of the golden ratio.
GOLDEN = 0.6180339887498949


def source_targets(sizes: DataFrame, weights: Sequence[float], most: int) -> DataFrame:
    """Target words of each source: (source, source_no, source_size, target).

    ``sizes`` has one row per document with ``source`` and ``size``. Sources in
    code-point order, null last, take ``weights`` in turn and share all words by
    weight. No target exceeds ``most`` times the source's own words; the excess
    is shared again by weight among the others until no source is above.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    sources = written(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("source_no", F.row_number().over(order) - 1)
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                           (F.col("source_no") % len(weights) + 1).cast("int"))), "sources")
    capped = F.col("source_size") * most
    level, total = 0.0, sources.agg(F.sum("source_size")).first()[0] or 0
    while total:
        is_full = F.col("weight") * level >= capped
        full, free = sources.agg(F.sum(F.when(is_full, capped)), F.sum(F.when(~is_full, F.col("weight")))).first()
        new = (total - (full or 0)) / free if free else level
        if new <= level:
            break
        level = new
    return sources.select("source", "source_no", "source_size",
                          F.least(capped.cast("double"), F.col("weight") * level).alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: int = 3) -> DataFrame:
    """How many words of each document a mix with the target weights takes.

    ``docs`` needs ``doc_id``, ``text`` and ``source``. Each source's documents
    are put in a fixed shuffled order and cut into blocks of equally many words;
    small sources have shorter blocks, so that they too fill many slots. Slot i
    of the schedule is the golden-ratio point frac(i * phi), mapped through the
    sources' cumulative numbers of slots (target by block length), so every
    stretch of the schedule already has the target proportions. The k-th slot of
    a source takes its k-th block, starting over after the last one, and at most
    ``most`` times.

    Returns doc_id, size (words; null text: 0), source_size, target and taken
    (words the mix takes, repeats counted). A source without words gets target 0.
    An empty table gives an empty result.
    """
    sizes = written(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
                                .cast("long").alias("size")), "sizes")
    targets = written(source_targets(sizes, weights, most), "targets")
    total = targets.agg(F.sum("source_size")).first()[0] or 0
    targets = targets.withColumn("length", _block_length(max(LEAST_BLOCK, -(-total // SLOTS))))
    placed = running_totals(
        sizes.join(targets, sizes["source"].eqNullSafe(targets["source"]))
        .select("doc_id", "size", "source_no", "source_size", "target", "length"), ["source_no"], ["doc_id"], {"start": F.col("size")})
    times = _block_times(targets, most)
    pieces = (placed.where("size > 0")
              .select("doc_id", "source_no", "start", (F.col("start") + F.col("size")).alias("end"), "length",
                      F.explode(F.sequence(F.floor(F.col("start") / F.col("length")),
                                           F.floor((F.col("start") + F.col("size") - 1) / F.col("length")))).alias("block"))
              .join(times, ["source_no", "block"])
              .groupBy("doc_id", "source_no", "start")
              .agg(F.sum(F.col("times") * (F.least("end", (F.col("block") + 1) * F.col("length")) - F.greatest("start", F.col("block") * F.col("length")))).alias("taken")))
    return (placed.join(pieces, ["doc_id", "source_no", "start"], "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")))


def _block_length(most: int) -> Column:
    """Words in a source's blocks: ``most``, or fewer if its own words or its target would fill too few slots."""
    fine = F.ceil(F.least("source_size", "target") / LEAST_SLOTS)
    return F.greatest(F.ceil(F.col("source_size") / SLOTS), F.least(F.lit(most), fine), F.lit(1))


def _block_times(targets: DataFrame, most: int) -> DataFrame:
    """How often the schedule takes each block: (source_no, block, times)."""
    spark = targets.sparkSession
    upto = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, 0)
    shares = (targets.where("target > 0")
              .withColumn("slots", F.col("target") / F.col("length"))
              .withColumn("high", F.sum("slots").over(upto))
              .withColumn("low", F.col("high") - F.col("slots"))
              .withColumn("blocks", F.ceil(F.col("source_size") / F.col("length"))))
    total = shares.agg(F.max("high")).first()[0] or 0
    # Points and shares meet on coarse cells of the unit interval: an equality join in place of a range join.
    cells = 1 << 10
    point = F.col("id") * GOLDEN
    slots = (spark.range(math.ceil(total)).select("id", ((point - F.floor(point)) * total).alias("point"))
             .withColumn("cell", F.floor(F.col("point") * cells / max(total, 1))))
    spread = shares.withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") * cells / max(total, 1)),
                                                            F.floor(F.col("high") * cells / max(total, 1)))))
    ranked = Window.partitionBy("source_no").orderBy("id")
    return (slots.join(spread, "cell").where("point >= low AND point < high")
            .withColumn("rank", F.row_number().over(ranked) - 1)
            .where(F.col("rank") < F.col("blocks") * most)
            .groupBy("source_no", (F.col("rank") % F.col("blocks")).alias("block")).agg(F.count("*").alias("times")))


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: int = 3) -> DataFrame:
    """The documents as the mix takes them: each row as often as it is taken, rounded to whole documents.

    Documents without words are kept once. Columns are those of ``docs``.
    """
    taken = mix_sources(docs, weights, most).select(
        F.col("doc_id").alias("_doc"), F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(1).cast("int").alias("_copies"))
    return (docs.join(taken, docs["doc_id"] == taken["_doc"]).where("_copies > 0")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*[docs[c] for c in docs.columns]))
