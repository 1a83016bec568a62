"""Near-duplicate documents by b-bit MinHash."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.components import connected_components
from orderlake.llm.tables import kept, written

#: Two documents meet if all minima of one band agree. At similarity 0.8, 3 links in a million are missed.
BANDS, ROWS = 32, 5
#: Low bits kept of each scrambled minimum.
BITS = 2
#: Pairs estimated this far below the threshold are not confirmed on full sets; over six standard errors.
SLACK = 0.25
#: Shingles hashed at a time.
PIECE = 4096
#: Distinct words whose hashes a task remembers.
REMEMBERED = 250_000
#: Texts taken at a time.
TOGETHER = 500

HASHES = BANDS * ROWS
LANES = 64 // BITS
_random = np.random.default_rng(20)
FACTORS = _random.integers(0, 1 << 32, (HASHES, 1), np.uint32) | np.uint32(1)
OFFSETS = _random.integers(0, 1 << 32, (HASHES, 1), np.uint32)
BAND_FACTORS = _random.integers(0, 1 << 63, ROWS, np.uint64) | np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def shingles(text: str | None, words: int, known: dict[bytes, int]) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``words`` words; of all words if there are fewer.

    Words are split at ASCII white space and A to Z are lower-cased.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if len(known) > REMEMBERED:
        known.clear()
    for word in set(found).difference(known):
        known[word] = xxhash.xxh3_64_intdigest(word)
    hashes = np.fromiter(map(known.__getitem__, found), np.uint64, len(found))
    if not found:
        return hashes
    size = min(words, len(found))
    runs = np.full(len(found) - size + 1, size, np.uint64)
    for k in range(size):
        runs = mixed(runs * np.uint64(0xD6E8FEB86659FD93) + hashes[k:k + len(runs)])
    return np.unique(runs)


def minima(runs: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set of shingles."""
    low = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    short = (runs >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(short), PIECE):
        np.minimum(low, (short[start:start + PIECE] * FACTORS + OFFSETS).min(axis=1), out=low)
    return low


def low_bits(low: np.ndarray) -> np.ndarray:
    """The low bits kept of minima, as 64-bit numbers.

    They are scrambled first: the low bits of the hash functions themselves
    differ only where those of the shingles do, alike for all functions.
    """
    return mixed(low.astype(np.uint64)) & np.uint64((1 << BITS) - 1)


def _small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (part.slice(k, TOGETHER) for part in batches for k in range(0, len(part), TOGETHER))


def _sketched(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    known = kept("word hashes", dict)
    shifts = np.arange(LANES, dtype=np.uint64) * np.uint64(BITS)
    for batch in _small(batches):
        sizes, sets, bands, sketches = [], [], [], []
        for text in batch["text"].to_pylist():
            runs = shingles(text, words, known)
            low = minima(runs).astype(np.uint64)
            sizes.append(len(runs))
            sets.append(xxhash.xxh3_128_digest(runs.tobytes()) if len(runs) else None)
            bands.append(mixed((low.reshape(BANDS, ROWS) * BAND_FACTORS).sum(axis=1) + np.arange(BANDS, dtype=np.uint64)).view(np.int64))
            sketches.append((low_bits(low).reshape(-1, LANES) << shifts).sum(axis=1).view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(sets, pa.binary()),
             pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.list_(pa.int64()))],
            names=["doc_id", "n_shingles", "set_key", "bands", "sketch"])


def _shingled(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    known = kept("word hashes", dict)
    for batch in _small(batches):
        sets = [shingles(text, words, known).view(np.int64) for text in batch["text"].to_pylist()]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sets, pa.list_(pa.int64()))], names=["id", "runs"])


def similarity(a: Column, b: Column) -> Column:
    """Estimated from the share of equal low bits, less what would agree by chance."""
    odd = F.lit(sum(1 << (BITS * k) for k in range(LANES)) if BITS > 1 else -1)
    differ = F.lit(0)
    for k in range(HASHES // LANES):
        x = a[k].bitwiseXOR(b[k])
        for _ in range(BITS - 1):
            x = x.bitwiseOR(F.shiftrightunsigned(x, 1))
        differ = differ + F.bit_count(x.bitwiseAND(odd))
    chance = 1 / (1 << BITS)
    return (1 - differ / HASHES - chance) / (1 - chance)


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents that are linked by similar word shingles.

    ``docs`` needs ``doc_id`` and ``text``. Two documents are linked when their
    shingle sets share at least ``percent`` % of their union. Texts without
    words are linked with nothing; shorter texts than ``words`` count as one
    shingle.

    One document stands for all with the same set. The others of a band's bucket
    are compared with its centre first: the document that meets the most others
    over all bands. It lies near the middle of a large group, so most of the
    group is linked with it, and most of the group's buckets have it in common. Where that leaves a bucket with several groups, the documents outside its main group are compared with those
    of all other groups, so no link between groups is lost and pairs inside a
    large group are never listed. Estimates from packed low bits sort out
    chance candidates; each link is confirmed on the full sets.

    Returns doc_id, n_shingles, component_id (smallest doc_id reachable over
    links) and kept (it is the document's own), one row per input row. An empty
    table gives no rows. Rows with one doc_id count as one document.
    """
    sketched = written(docs.select("doc_id", "text").mapInArrow(
        lambda batches: _sketched(batches, words), "doc_id long, n_shingles long, set_key binary, bands array<long>, sketch array<long>"), "sketches")
    sets = written(sketched.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("first")), "sets")
    firsts = sketched.join(sets.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    entries = firsts.select(F.explode("bands").alias("band"), F.col("doc_id").alias("id"))
    shared = entries.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    entries = written(entries.join(shared, "band"), "meetings")
    met = entries.groupBy("id").agg(F.sum("n").alias("met"))
    centres = entries.join(met, "id").groupBy("band").agg(F.max_by("id", F.struct("met", -F.col("id"))).alias("centre"))
    entries = written(entries.join(centres, "band"), "entries")
    sketches = firsts.select(F.col("doc_id").alias("id"), "sketch", "bands")

    stars = entries.where("id != centre").select(F.col("centre").alias("a"), F.col("id").alias("b")).distinct()
    sketch_of = {side: sketches.select(F.col("id").alias(side), F.col("sketch").alias(f"{side}_sketch")) for side in "ab"}
    likely = similarity(F.col("a_sketch"), F.col("b_sketch")) >= percent / 100 - SLACK
    pairs = written(stars.join(sketch_of["a"], "a").join(sketch_of["b"], "b").where(likely).select("a", "b"), "pairs")
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id"))
    runs = written(_runs(docs, ids, words), "shingles")
    links = written(_with_runs(pairs, runs, "a").transform(lambda p: _with_runs(p, runs, "b"))
                    .where(_similar(percent)).select("a", "b"), "links")
    groups = connected_components(links)

    # What is left: documents outside a bucket's main group that may still be linked with another of its groups.
    left = (entries.where("n > 2").join(groups.withColumnRenamed("node", "id"), "id", "left")
            .withColumn("part", F.coalesce("component", "id")))
    main = (left.groupBy("band", "part").count().groupBy("band")
            .agg(F.max_by("part", "count").alias("main"), F.count("*").alias("parts")).where("parts > 1"))
    left = written(left.join(main, "band").where("id != centre").join(sketches, "id")
                   .select("band", "id", "part", "sketch", F.slice("bands", F.lit(1), (F.array_position("bands", F.col("band")) - 1).cast("int")).alias("earlier"), (F.col("part") != F.col("main")).alias("outside")), "left")
    one, two = ([F.col(c).alias(f"{side}_{c}" if c != "id" else side) for c in left.columns] for side in "ab")
    # A pair that shares several bands is looked at in the first of them.
    apart = ((F.col("a_band") == F.col("b_band")) & (F.col("a_part") != F.col("b_part")) & likely
             & ~F.arrays_overlap("a_earlier", "b_earlier"))
    some = written(left.select(*one).where("a_outside").join(left.select(*two), apart, "left_semi"), "some")
    others = written(left.select(*two).join(some, apart, "left_semi"), "others")
    runs = written(_runs(docs, some.select(F.col("a").alias("id")).union(others.select("b")), words), "shingles")
    # Half of each hash is enough to sort out nearly all pairs, and keeps the rows of busy buckets small.
    short = runs.select("id", F.transform("runs", lambda x: F.shiftright(x, 32).cast("int")).alias("runs"))
    pairs = written(_with_runs(some, short, "a").join(_with_runs(others, short, "b"), apart & _similar(percent - 1)).select("a", "b").distinct(), "pairs")
    more = written(_with_runs(pairs, runs, "a").transform(lambda p: _with_runs(p, runs, "b"))
                   .where(_similar(percent)).select("a", "b"), "links")
    if not more.isEmpty():
        groups = connected_components(links.unionByName(more))
    return (sketched.join(sets, "set_key", "left").join(groups.withColumnRenamed("node", "first"), "first", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "first", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def _runs(docs: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    """Full shingle sets of some documents: (id, runs)."""
    wanted = written(ids.select(F.col("id").alias("doc_id")).distinct(), "ids")
    return (docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi")
            .mapInArrow(lambda batches: _shingled(batches, words), "id long, runs array<long>"))


def _with_runs(rows: DataFrame, runs: DataFrame, side: str) -> DataFrame:
    return rows.join(runs.select(F.col("id").alias(side), F.col("runs").alias(f"{side}_runs")), side)


def _similar(percent: int) -> Column:
    """Whether the full sets of a and b share enough of their union."""
    both = F.size(F.array_intersect("a_runs", "b_runs"))
    return 100 * both >= percent * (F.size("a_runs") + F.size("b_runs") - both)


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group, with its columns."""
    kept = near_duplicates(docs, words, percent).where("kept").select(F.col("doc_id").alias("_kept"))
    return docs.join(kept, docs["doc_id"] == kept["_kept"], "left_semi")
