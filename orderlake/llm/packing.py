"""Packing token sequences of one length by cutting-stock column generation."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderlake.llm.tables import kept, local_table, running_totals, written

LENGTH = 4096
#: Lengths are rounded up to a multiple of this in the linear program.
STEP = 16
#: Rests of one length are packed in bundles that are as small as they can be without rounding adding more than this share.
WASTE = 0.02
#: Ends every document.
END_ID = 2
#: Column generation stops within this share of the optimum.
GAP = 0.001
#: Distinct words whose ids a worker remembers.
REMEMBERED = 1_500_000
#: A control character that no vocabulary joins with its neighbours.
MARK = "\x1f"
#: Texts split, and new words encoded, at a time.
TEXTS, TOGETHER = 100, 2_000
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


class WordEncoder:
    """Encodes texts word by word and remembers the ids of the words it has met.

    White space always ends a token in the vocabularies this serves, so a text's
    ids are those of its words in order. New words are encoded together, kept
    apart by MARK, which is a token of its own.
    """

    def __init__(self, path: str, remembered: int = REMEMBERED):
        self.model, self.known, self.remembered = Tokenizer.from_file(path), {"": b""}, remembered
        (self.mark,) = self.model.encode(MARK, add_special_tokens=False).ids

    def learn(self, words: list[str]) -> None:
        plain = [w for w in words if MARK not in w]
        for start in range(0, len(plain), TOGETHER):
            part = plain[start:start + TOGETHER]
            ids = np.array(self.model.encode_batch_fast([f" {MARK} ".join([*part, ""])], add_special_tokens=False)[0].ids, "<u4")
            raw, at = ids.tobytes(), 0
            for word, end in zip(part, (4 * np.flatnonzero(ids == self.mark)).tolist(), strict=True):
                self.known[word] = raw[at:end]
                at = end + 4
        for word in set(words).difference(plain):
            self.known[word] = np.array(self.model.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """Each text's ids as little-endian 32-bit numbers; null counts as empty."""
        for start in range(0, len(texts), TEXTS):
            split = [split_words(text or "") for text in texts[start:start + TEXTS]]
            if len(self.known) > self.remembered:
                self.known = {"": b""}
            self.learn(list(set().union(*split).difference(self.known)))
            for words in split:
                yield b"".join(map(self.known.__getitem__, words))


def split_words(text: str) -> list[str]:
    for blank in "\t\n\v\f\r":
        text = text.replace(blank, " ")
    return text.split(" ")


def token_pieces(docs: DataFrame, tokenizer: str, length: int = LENGTH, remembered: int = REMEMBERED) -> DataFrame:
    """Every document's ids, cut into full sequences and one rest: doc_id, start, length, ids_crc32, doc_tokens."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = kept(("encoder", tokenizer, remembered), lambda: WordEncoder(tokenizer, remembered)), np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc, found in zip(batch["doc_id"].to_pylist(), words.encode(batch["text"].to_pylist()), strict=True):
                ids = found + end
                rows += [(doc, at // 4, len(part) // 4, zlib.crc32(part), len(ids) // 4)
                         for at in range(0, len(ids), 4 * length) for part in [ids[at:at + 4 * length]]]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows, strict=True)] if rows else [pa.array([], pa.int64())] * 5,
                                             names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def pack_documents(docs: DataFrame, tokenizer: str | None = None, length: int = LENGTH, remembered: int = REMEMBERED) -> DataFrame:
    """Packs all documents into sequences of at most ``length`` tokens.

    ``docs`` needs ``doc_id`` and ``text`` (null: empty); ``tokenizer`` is the
    path of a tokenizer file that executors can read (by default
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names). Each Python
    worker keeps the ids of about ``remembered`` words, some 200 bytes each;
    fewer cost time, not results. Each document
    ends with the id END_ID. Full sequences are cut off first. The rests, one for each
    document, are packed whole, short ones of one length in bundles: a linear
    program over the histogram of their lengths finds patterns that fill a
    sequence, and the k-th document of a length goes where the patterns place the
    k-th piece of that length.

    Only the histogram, of at most ``length`` numbers, reaches the driver.

    Returns one row per piece: doc_id, start, length, ids_crc32, doc_tokens,
    sequence_id and offset. An empty table gives none.
    """
    spark = docs.sparkSession
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = written(token_pieces(docs, path, length, remembered), "pieces")
    rests = pieces.where(F.col("length") < length)
    spans, first = rest_places(dict(rests.groupBy("length").count().collect()), length)
    places = local_table(spark, spans, dict.fromkeys(["length", "low", "high", "together", "before", "copies", "first"], pa.int64()))
    piece = F.floor((F.col("rank") - F.col("low")) / F.col("together")) + F.col("before")
    placed = (running_totals(rests, ["length"], ["doc_id", "ids_crc32"], {"rank": F.lit(1)})
              .join(F.broadcast(places), "length").where("rank >= low AND rank < high")
              .withColumn("sequence_id", F.col("first") + F.floor(piece / F.col("copies"))))
    inside = Window.partitionBy("sequence_id").orderBy("length", "rank").rowsBetween(Window.unboundedPreceding, -1)
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id"]
    whole = running_totals(pieces.where(F.col("length") == length).withColumn("all", F.lit(0)), ["all"], ["doc_id", "start"], {"rank": F.lit(1)})
    return (placed.select(*columns, F.coalesce(F.sum("length").over(inside), F.lit(0)).alias("offset"))
            .unionByName(whole.withColumns({"sequence_id": F.col("rank") + first, "offset": F.lit(0).cast("long")}).select(*columns, "offset")))


def rest_places(counts: dict[int, int], length: int) -> tuple[list[tuple], int]:
    """Places for ``counts`` rests of each length, and how many sequences they take.

    Rests of a length with ranks from low to high come ``together`` at a time as one
    piece. Each sequence, from ``first`` on, takes ``copies`` such pieces; ``before`` of
    them come from elsewhere.
    """
    pieces: dict[int, list[tuple]] = {}
    for size, n in sorted(counts.items()):
        most = min(STEP, length // size)
        together = next((k for k in range(1, most) if -k * size % STEP <= WASTE * k * size), most)
        whole = n // together
        for docs, times, low in ((together, whole, 0), (n - whole * together, 1, whole * together)):
            if docs and times:
                pieces.setdefault(-(-docs * size // STEP), []).append((size, low, docs, times))
    spans, first = [], 0
    for pattern, times in cut_patterns({steps: sum(p[3] for p in own) for steps, own in pieces.items()}, length // STEP):
        for steps, copies in pattern.items():
            before = 0
            while before < copies * times:
                size, low, docs, left = pieces[steps].pop()
                taken = min(left, copies * times - before)
                spans.append((size, low, low + taken * docs, docs, before, copies, first))
                before += taken
                if taken < left:
                    pieces[steps].append((size, low + taken * docs, docs, left - taken))
        first += times
    return spans, first


def cut_patterns(demand: dict[int, int], room: int) -> list[tuple[dict[int, int], int]]:
    """Patterns of sizes that fit into ``room``, with how often to use each, covering ``demand`` exactly.

    Column generation: the simplex method prices patterns with the sizes' dual
    values, and a knapsack program finds the most valuable pattern. Patterns are
    used as often as the solution says, rounded down; what remains, at most a few
    pieces a pattern, is filled in greedily, largest first.
    """
    if not demand:
        return []
    sizes = np.array(sorted(demand))
    need = np.array([demand[s] for s in sizes], float)
    patterns = np.diag(room // sizes).astype(float)
    inverse, amounts = np.diag(1 / np.diag(patterns)), need / np.diag(patterns)
    for _ in range(20 * len(sizes)):
        values = inverse.sum(axis=0)
        column = _best_pattern(sizes, values, room)
        worth = values @ column
        if worth <= 1 + GAP:
            break
        change = inverse @ column
        steps = np.divide(amounts, change, out=np.full(len(sizes), np.inf), where=change > 1e-9)
        leaving = int(steps.argmin())
        step = steps[leaving]
        amounts = np.maximum(amounts - step * change, 0)
        amounts[leaving] = step
        row = inverse[leaving] / change[leaving]
        inverse -= np.outer(change, row)
        inverse[leaving] = row
        patterns[:, leaving] = column
    left, plan = need.astype(int), []
    for k in np.argsort(-amounts):
        counts = patterns[:, k].astype(int)
        times = min(int(amounts[k] + 1e-6), *(left[counts > 0] // counts[counts > 0]))
        if times:
            plan.append((counts, times))
            left = left - counts * times
    while left.any():
        counts, free = np.zeros(len(sizes), int), room
        for k in range(len(sizes) - 1, -1, -1):
            counts[k] = min(left[k], free // sizes[k])
            free -= counts[k] * sizes[k]
        times = int((left[counts > 0] // counts[counts > 0]).min())
        plan.append((counts, times))
        left = left - counts * times
    return [({int(sizes[k]): int(counts[k]) for k in np.flatnonzero(counts)}, int(times)) for counts, times in plan]


def _best_pattern(sizes: np.ndarray, values: np.ndarray, room: int) -> np.ndarray:
    """The unbounded knapsack of most value."""
    worth, taken = np.zeros(room + 1), np.full(room + 1, -1)
    for space in range(1, room + 1):
        fits = np.searchsorted(sizes, space, "right")
        worth[space] = worth[space - 1]
        if fits:
            offers = worth[space - sizes[:fits]] + values[:fits]
            best = int(offers.argmax())
            if offers[best] > worth[space] + 1e-12:
                worth[space], taken[space] = offers[best], best
    counts, space = np.zeros(len(sizes)), room
    while space > 0:
        if taken[space] < 0:
            space -= 1
        else:
            counts[taken[space]] += 1
            space -= sizes[taken[space]]
    return counts
