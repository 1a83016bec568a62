"""Even shards that keep linked documents together, by balanced label propagation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.tables import running_totals, written

#: Bytes that a document takes besides its text.
OVERHEAD = 8
ROUNDS = 4
#: Stands for no shard yet.
FREE = -1
#: A shard's quota while documents move, as a multiple of the mean; what is over the mean is dealt out at the end.
SPARE = 1.03


def shard_documents(docs: DataFrame, shards: int = 24, rounds: int = ROUNDS) -> DataFrame:
    """Puts every document into one of ``shards`` shards of nearly equal bytes.

    ``docs`` needs ``doc_id`` and ``text``. Documents with equal texts are linked
    and should share a shard. They start where a hash of their id puts them. In
    each round a group's members move towards the shard that holds most of the
    group and still has room; the moves into a shard stop at its quota, so a group
    larger than a shard spreads over as few as it can.
    Documents without a link, and the few that overfill a shard, then raise all
    shards to one level, long ones first.

    The members of a group within one shard are one row with a count, so a round
    costs no more for a text that a third of all rows share than for any other.
    Only per-shard sums reach the driver.

    Returns doc_id, size (UTF-8 bytes of the text, null counting as none, plus
    8), text_crc32, shard, and slot (gapless from 0 in each shard). An empty
    table gives an empty result.
    """
    base = written(docs.select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", (F.octet_length("text") + OVERHEAD).cast("long").alias("size"), F.crc32("text").alias("text_crc32"),
        F.xxhash64("text").alias("link")), "sizes")
    quota = (base.agg(F.sum("size")).first()[0] or 0) / shards
    groups = base.groupBy("link").agg(F.count("*").alias("members")).where("members > 1").select("link")
    linked = written(base.join(groups, "link", "left_semi"), "linked")
    # What a full shard holds beyond the mean is dealt out again with the documents that have no link. Its largest
    # groups go first, since they free the most room for each group that is cut.
    cells = _propagate(linked, shards, quota, rounds).withColumn("scale", F.log2(F.col("n") * F.col("size")).cast("int"))
    smaller = Window.partitionBy("shard").orderBy("scale").rowsBetween(Window.unboundedPreceding, -1)
    below = cells.groupBy("shard", "scale").agg(F.sum(F.col("n") * F.col("size")).alias("sum")).select(
        "shard", "scale", F.coalesce(F.sum("sum").over(smaller), F.lit(0)).alias("below"))
    cells = (running_totals(cells, ["shard", "scale"], ["link"], {"before": F.col("n") * F.col("size")})
             .join(below, ["shard", "scale"]).withColumn("before", F.col("below") + F.col("before")))
    fits = F.greatest(F.lit(0), F.least("n", F.floor((quota - F.col("before")) / F.col("size"))))
    cells = cells.withColumn("parts", F.array(F.struct("shard", fits.alias("n")), F.struct(F.lit(FREE).alias("shard"), (F.col("n") - fits).alias("n"))))
    cells = cells.select("link", F.inline("parts")).groupBy("link", "shard").agg(F.sum("n").alias("n")).where("n > 0")
    upto = Window.partitionBy("link").orderBy("shard").rowsBetween(Window.unboundedPreceding, 0)
    spans = cells.withColumn("high", F.sum("n").over(upto)).select("link", "shard", (F.col("high") - F.col("n")).alias("low"), "high")
    ranked = running_totals(linked, ["link"], ["doc_id"], {"rank": F.lit(1)})
    columns = ["doc_id", "size", "text_crc32"]
    placed = written(ranked.join(spans, "link").where("rank >= low AND rank < high").select(*columns, "shard"), "placed")
    free = base.join(groups, "link", "left_anti").select(*columns).unionByName(placed.where(F.col("shard") == FREE).select(*columns))
    placed = placed.where(F.col("shard") != FREE)
    placed = _pour(placed, written(free, "free"), shards)
    return running_totals(placed, ["shard"], ["doc_id"], {"slot": F.lit(1)})


def _loads(df: DataFrame, shards: int, size: Column) -> list[int]:
    found = dict(df.groupBy("shard").agg(F.sum(size)).collect())
    return [found.get(s) or 0 for s in range(shards)]


def _pick(values: list, at: str) -> Column:
    """The entry of a short list at a row's shard number."""
    return F.element_at(F.array(*[F.lit(float(v)) for v in values]), (F.col(at) + 1).cast("int"))


def _propagate(linked: DataFrame, shards: int, quota: float, rounds: int) -> DataFrame:
    """Rows (link, size, shard, n): how many members of a group each shard holds at the end."""
    cells = written(linked.withColumn("shard", F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int"))
                    .groupBy("link", "size", "shard").agg(F.count("*").alias("n")), "cells")
    for _ in range(rounds):
        room = [SPARE * quota - x for x in _loads(cells, shards, F.col("n") * F.col("size"))]
        pull = F.struct("n", F.xxhash64("link", "shard").alias("tie"), "shard")
        # Between equal parts of a group, the one in a full shard gives way; nothing could join it there.
        own = F.struct("n", F.when(_pick(room, "shard") > 0, F.xxhash64("link", "shard")).otherwise(F.lit(-(1 << 63))).alias("tie"), "shard")
        best = cells.where(_pick(room, "shard") > 0).groupBy("link").agg(F.max(pull).alias("best"))
        wish = written(cells.join(best, "link", "left").withColumn("moves", F.coalesce(F.col("best") > own, F.lit(False))), "wishes")
        leaving = _loads(wish.where("moves"), shards, F.col("n") * F.col("size"))
        room = [a + b for a, b in zip(room, leaving, strict=True)]
        into = running_totals(wish.where("moves").withColumn("to", F.col("best.shard")), ["to"], ["link", "shard"],
                              {"before": F.col("n") * F.col("size")})
        fits = F.floor((_pick(room, "to") - F.col("before")) / F.col("size"))
        into = into.withColumn("go", F.greatest(F.lit(0), F.least("n", fits)))
        cells = written(
            wish.where("NOT moves").select("link", "size", "shard", "n")
            .unionByName(into.select("link", "size", "shard", (F.col("n") - F.col("go")).alias("n")))
            .unionByName(into.select("link", "size", F.col("to").alias("shard"), F.col("go").alias("n")))
            .groupBy("link", "size", "shard").agg(F.sum("n").alias("n")).where("n > 0"), "cells")
    return cells


def _pour(placed: DataFrame, free: DataFrame, shards: int) -> DataFrame:
    """Adds the free documents, long ones first, so that all shards rise to one level."""
    mean = free.agg(F.avg("size")).first()[0] or 0
    loads = _loads(placed, shards, F.col("size"))
    classes = [F.col("size") > 4 * mean, (F.col("size") <= 4 * mean) & (F.col("size") > mean / 4), F.col("size") <= mean / 4]
    for wanted in classes:
        part = free.where(wanted)
        gaps = _gaps(loads, part.agg(F.sum("size")).first()[0] or 0)
        ends = F.array(*[F.lit(float(sum(gaps[:s + 1]))) for s in range(shards - 1)])
        middle = F.col("before") + F.col("size") / 2
        filled = written(running_totals(part.withColumn("all", F.lit(0)), ["all"], ["doc_id"], {"before": F.col("size")})
                         .select("doc_id", "size", "text_crc32", F.size(F.filter(ends, lambda e: e <= middle)).alias("shard")), "poured")
        loads = [a + b for a, b in zip(loads, _loads(filled, shards, F.col("size")), strict=True)]
        placed = placed.unionByName(filled)
    return placed


def _gaps(loads: list[int], more: int) -> list[float]:
    """What each shard takes of ``more`` bytes so that the lowest rise to one level."""
    low = sorted(loads)
    for k in range(len(low), 0, -1):
        level = (more + sum(low[:k])) / k
        if level >= low[k - 1]:
            break
    return [max(0.0, level - x) for x in loads]
