"""Scoring documents with a language model that is trained on the corpus itself."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm import attention
from orderlake.llm.tables import kept, written
from orderlake.llm.words import split_words, text_slices

#: Distinct words that one task adds up, about.
COUNTED_TOGETHER = 4_000_000
#: Groups of following subwords that tell classes apart.
FOLLOWERS = 32
#: Classes of subwords that open a word; the others only go on with one, so that classes tell where words end.
OPENING = 40
#: How many counted words the subwords' own probability weighs as much as, among words of the same classes.
PRIOR = 20
#: Shares of the training windows, in eighths, and the learning rate of each round.
ROUNDS = ((1, 0.02), (2, 0.01), (5, 0.004))

BLOCK = "block long, docs binary, trained binary, ends binary, words binary, hashes binary, counts binary, pieces binary, sizes binary, n_words long"


class Subwords:
    """Splits words into subwords by a file of byte-pair ranks; ``end`` is the id that ends a text."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.model = tiktoken.Encoding("words", pat_str=" [^ ]+", mergeable_ranks=ranks, special_tokens={})
        self.end = max(ranks.values()) + 1
        self.opens = np.zeros(self.end + 1, bool)
        self.opens[[rank for token, rank in ranks.items() if token.startswith(b" ")]] = True

    def split(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All subwords of the words, and how many each word has. Only a word's first one begins with a space."""
        if not len(words):
            return np.zeros(0, np.int32), np.zeros(0, np.int32)
        text = " " + pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), " ")[0].as_py()
        pieces = self.model.encode_to_numpy(text).astype(np.int32)
        return pieces, np.diff(np.flatnonzero(self.opens[pieces]), append=len(pieces)).astype(np.int32)


def _packed(values: np.ndarray, kind: type = np.int32) -> bytes:
    return zstandard.compress(values.astype(kind).tobytes(), 1)


def _read(raw: bytes, kind: type = np.int32) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(raw), kind)


def _blocks(batches: Iterator[pa.RecordBatch], ranks: str) -> Iterator[pa.RecordBatch]:
    """Texts in blocks that share a dictionary: its words' hashes, subwords and counts in training texts.

    The end of a text is a word, too: the last one of each dictionary, with hash 0.
    """
    subwords, first = kept(("subwords", ranks), lambda: Subwords(ranks)), TaskContext.get().partitionId() << 32
    for k, batch in enumerate(text_slices(batches)):
        words, offsets = split_words(pc.ascii_lower(batch["text"]))
        coded = words.dictionary_encode()
        known = coded.dictionary
        pieces, sizes = subwords.split(known)
        places = np.insert(coded.indices.to_numpy(), offsets[1:], len(known))
        ends = offsets[1:] + np.arange(1, len(batch) + 1)
        trained = batch["trained"].to_numpy(zero_copy_only=False)
        counts = np.bincount(places[np.repeat(trained, np.diff(ends, prepend=0))], minlength=len(known) + 1)
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, known.to_pylist()), np.uint64, len(known))
        row = [first + k, batch["doc_id"].to_numpy().tobytes(), trained.tobytes(), ends.tobytes(), _packed(places), np.append(hashes, np.uint64(0)).tobytes(),
               _packed(counts), _packed(np.append(pieces, subwords.end), np.uint16), _packed(np.append(sizes, 1)), len(known) + 1]
        yield pa.RecordBatch.from_pylist([dict(zip(_BLOCK_SCHEMA.names, row, strict=True))], _BLOCK_SCHEMA)


_BLOCK_SCHEMA = pa.schema([(name, pa.int64() if kind == "long" else pa.binary()) for name, kind in (c.split() for c in BLOCK.split(", "))])


def _looked_up(row: dict, model: LanguageModel, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """What a block needs totals of: hashes of its words, then of their distinct spellings in classes, and the part that adds each up.

    Spellings have parts of their own, from ``parts`` on. Also gives each word's
    spelling and the log probability of its subwords in their classes.
    """
    spelled, likely = model.spellings(_read(row["pieces"], np.uint16), _read(row["sizes"]).astype(np.int64))
    distinct, spelling = np.unique(spelled, return_inverse=True)
    hashes = np.concatenate([np.frombuffer(row["hashes"], np.uint64), distinct])
    part = (hashes % np.uint64(parts)).astype(np.int64)
    part[len(spelled):] += parts
    return hashes, part, spelling, likely


def _dealt(batches: Iterator[pa.RecordBatch], model: LanguageModel, parts: int) -> Iterator[pa.RecordBatch]:
    """The words of each block and their spellings by hash: (part, block, hashes, counts)."""
    for batch in batches:
        for row in batch.to_pylist():
            (hashes, part, spelling, _), counts = _looked_up(row, model, parts), _read(row["counts"])
            counts = np.concatenate([counts, np.bincount(spelling, counts).astype(np.int32)])
            order = np.argsort(part, kind="stable")
            found, starts = np.unique(part[order], return_index=True)
            own = np.split(order, starts[1:])
            yield pa.RecordBatch.from_arrays(
                [pa.array(found), pa.array([row["block"]] * len(own)), pa.array([hashes[o].tobytes() for o in own]), pa.array([_packed(counts[o]) for o in own])],
                names=["part", "block", "hashes", "counts"])


def _added_up(table: pa.Table) -> pa.Table:
    """The training count of every hash, for each block that has it; and in a row without a block, all counts and hashes counted."""
    part, blocks = table["part"][0].as_py(), table["block"].to_pylist()
    hashes = [np.frombuffer(h, np.uint64) for h in table["hashes"].to_pylist()]
    counts = np.concatenate([_read(c) for c in table["counts"].to_pylist()]).astype(np.int64)
    _, where = np.unique(np.concatenate(hashes), return_inverse=True)
    totals = np.bincount(where, counts).astype(np.int64)
    known = np.split(totals[where], np.cumsum([len(h) for h in hashes])[:-1])
    return pa.table({"block": pa.array([*blocks, None], pa.int64()), "part": pa.array([part] * (len(blocks) + 1), pa.int64()),
                     "known": pa.array([*(_packed(k, np.int64) for k in known), None], pa.binary()),
                     "total": pa.array([None] * len(blocks) + [int(totals.sum())], pa.int64()),
                     "words": pa.array([None] * len(blocks) + [int((totals > 0).sum())], pa.int64())})


def _stream(row: dict, trained_only: bool) -> tuple[np.ndarray, np.ndarray]:
    """All subwords of a block's documents in order, and where each document starts, with the end last."""
    words, ends = _read(row["words"]), np.frombuffer(row["ends"], np.int64)
    pieces, sizes = _read(row["pieces"], np.uint16), _read(row["sizes"]).astype(np.int64)
    lengths = np.diff(ends, prepend=0)
    if trained_only:
        trained = np.frombuffer(row["trained"], bool)
        words, lengths = words[np.repeat(trained, lengths)], lengths[trained]
    first, count = np.cumsum(sizes) - sizes, sizes[words]
    after = np.cumsum(count)
    stream = pieces[np.repeat(first[words] - after + count, count) + np.arange(after[-1] if len(after) else 0)]
    return stream, np.concatenate([[0], np.append(0, after)[np.cumsum(lengths)]])


def _followed(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pd.DataFrame]:
    """How often each subword of training texts comes before each group of subwords."""
    counts = np.zeros(size * FOLLOWERS, np.int64)
    for batch in batches:
        for row in batch.to_pylist():
            stream, _ = _stream(row, True)
            stream = stream.astype(np.int64)
            counts += np.bincount(stream * FOLLOWERS + np.roll(stream, -1) * 40503 % 65536 * FOLLOWERS // 65536, minlength=len(counts))
    found = counts.reshape(size, FOLLOWERS)
    at = np.flatnonzero(found.any(axis=1))
    yield pa.RecordBatch.from_arrays([pa.array(at), *map(pa.array, found[at].T.copy())], names=["piece", *_GROUPS])


_GROUPS = [f"n{k}" for k in range(FOLLOWERS)]


_SPELLED = np.random.default_rng(7).integers(1, 2**63, attention.CLASSES + 1).astype(np.uint64) | np.uint64(1)


class LanguageModel:
    """Classes of subwords, their probability within the class, and the attention model that predicts classes."""

    def __init__(self, counts: np.ndarray, opens: np.ndarray):
        """Subwords that are followed alike share a class, if both or neither open a word; the end of a text, the last one, has class 0 for itself."""
        used = counts.sum(axis=1)
        overall = (counts.sum(axis=0) + 1) / (counts.sum() + FOLLOWERS)
        points = np.sqrt((counts + 4 * overall) / (used + 4)[:, None])
        self.classes = np.zeros(len(counts), np.uint8)
        for own, first, last in ((opens, 1, OPENING), (~opens, OPENING + 1, attention.CLASSES - 1)):
            own = np.flatnonzero(own[:-1])
            self.classes[own] = first + _grouped(points[own], used[own], last - first + 1)
        smooth = used + 0.5
        total = np.bincount(self.classes, smooth, attention.CLASSES)
        self.inside = np.log(smooth / total[self.classes]).astype(np.float32)
        self.weights = attention.first_weights(total / total.sum())

    def spellings(self, pieces: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For words of so many subwords each: a hash of the classes in order, and the log probability of the subwords in these classes."""
        first = np.cumsum(sizes) - sizes
        power = np.cumprod(np.full(sizes.max(), _SPELLED[-1]))
        hashes = _SPELLED[self.classes[pieces]] * power[np.arange(len(pieces)) - np.repeat(first, sizes)]
        return np.add.reduceat(hashes, first), np.add.reduceat(self.inside[pieces], first, dtype=np.float64)

    def score(self, stream: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The log probability of each document's classes."""
        return np.add.reduceat(attention.log_probabilities(self.weights, self.classes[stream], starts), starts[:-1], dtype=np.float64)


def _grouped(points: np.ndarray, used: np.ndarray, groups: int) -> np.ndarray:
    """The group of each point on the unit sphere, by nearest centres; the most used points are the first centres."""
    centres = points[np.argsort(-used, kind="stable")[:groups]]
    for _ in range(20):
        nearest = (points @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points * (np.sqrt(used) + 1e-3)[:, None])
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 0, sums / np.maximum(length, 1e-12), centres)
    return nearest


def _learned(batches: Iterator[pa.RecordBatch], model: LanguageModel, first: int, last: int, rate: float) -> Iterator[pa.RecordBatch]:
    """Weights after learning from some eighths of the windows of all training texts, times the steps taken."""
    learner = attention.Learner(model.weights, rate)
    for batch in batches:
        for row in batch.to_pylist():
            stream, starts = _stream(row, True)
            at, fresh = attention.windows(starts)
            ends = starts[np.searchsorted(starts, at, "right")]
            turn = np.arange(len(at)) * 5 % 8
            chosen = np.flatnonzero((turn >= first) & (turn < last))
            learner.learn(model.classes[stream], at[chosen], fresh[chosen], ends[chosen])
    if learner.steps:
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(attention.SIZE)), pa.array(learner.weights.astype(float) * learner.steps),
                                          pa.array(np.full(attention.SIZE, float(learner.steps)))], names=["at", "weight", "steps"])


def fit(blocks: DataFrame, opens: np.ndarray) -> LanguageModel:
    """Trains on all training texts of the blocks; ``opens`` says of each subword id whether it opens a word.

    Each task learns from its texts on its own, then the tasks' weights are
    averaged; that is one round. Only sums for each subword and weight reach the
    driver.
    """
    size = len(opens)
    counts = np.zeros((size, FOLLOWERS))
    found = (blocks.mapInArrow(lambda b: _followed(b, size), ", ".join(f"{c} long" for c in ["piece", *_GROUPS]))
             .groupBy("piece").agg(*[F.sum(c).alias(c) for c in _GROUPS]).toPandas())
    counts[found["piece"]] = found[_GROUPS]
    model, first = LanguageModel(counts, opens), 0
    for eighths, rate in ROUNDS:
        shared = blocks.sparkSession.sparkContext.broadcast(model)
        span = first, first + eighths
        mean = (blocks.mapInArrow(lambda b, m=shared, s=span, r=rate: _learned(b, m.value, *s, r), "at long, weight double, steps double")
                .groupBy("at").agg((F.sum("weight") / F.sum("steps")).alias("mean")).toPandas())
        model.weights[mean["at"]] = mean["mean"]
        first += eighths
    return model


def _scored(batches: Iterator[pa.RecordBatch], model: LanguageModel, total: int, words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            places, ends = _read(row["words"]), np.frombuffer(row["ends"], np.int64)
            hashes, part, spelling, likely = _looked_up(row, model, row["parts"])
            counts = np.zeros(len(hashes), np.int64)
            counts[np.argsort(part, kind="stable")] = np.concatenate([_read(k["known"], np.int64) for k in sorted(row["found"], key=lambda k: k["part"])])
            counts, alike = counts[:len(spelling)], counts[len(spelling):][spelling]
            starts = np.append(0, ends[:-1])
            base = np.log10((counts + 0.5) / (total + 0.5 * (words + 1)))
            # Among words of the same classes: by count, and for rare and new ones by their subwords.
            with np.errstate(divide="ignore"):
                chosen = np.logaddexp(np.log(counts), np.log(PRIOR) + likely) - np.log(alike + PRIOR)
            score = (model.score(*_stream(row, False)) + np.add.reduceat(chosen[places], starts)) / np.log(10)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.frombuffer(row["docs"], np.int64)), pa.array(ends - starts), pa.array(np.add.reduceat((counts > 0)[places].astype(np.int64), starts)),
                 pa.array(np.full(len(ends), total)), pa.array(np.add.reduceat(base[places], starts)), pa.array(score)],
                names=["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])


def score_documents(docs: DataFrame, training: Column | None = None, ranks: str | None = None) -> DataFrame:
    """The log10 probability of every whole text, by single words and by a language model.

    ``docs`` needs ``doc_id`` and ``text`` (null: empty). Both models learn from all
    texts for which ``training`` holds (all by default), with A to Z lower-cased.
    Words are split at ASCII white space; the end of a text counts as one. ``ranks`` is the path of a
    tokenizer's rank file that executors can read (by default
    ``byte_bpe_multi_50k.tiktoken`` in the folder that TOKENIZER_DIR names).

    The language model reads subwords. A causal self-attention layer predicts
    the class of the next subword from those before it; which word of these classes
    it is comes from counts of words, and of subwords for rare and new words. So
    every text has a probability, and they add up to one. Windows overlap, so each subword is scored
    once and has at least a window's length of context, or all that its text has.

    Returns doc_id, n_tokens, n_known (tokens met in training), train_tokens (all
    tokens of training texts), base_score (by smoothed word counts) and score (by
    the language model), one row per input row. Without training texts, both
    models still give probabilities, from smoothing alone. An empty table gives no rows. Words are told apart by 64-bit hashes.
    """
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    trained = F.lit(True) if training is None else F.coalesce(training, F.lit(False))
    blocks = written(docs.select("doc_id", "text", trained.alias("trained")).mapInArrow(lambda b: _blocks(b, ranks), BLOCK), "text-blocks")
    parts = 1 + (blocks.agg(F.sum("n_words")).first()[0] or 0) // COUNTED_TOGETHER
    model = docs.sparkSession.sparkContext.broadcast(fit(blocks.select("trained", "ends", "words", "pieces", "sizes"), Subwords(ranks).opens))
    known = written(blocks.select("block", "hashes", "counts", "pieces", "sizes")
                    .mapInArrow(lambda b: _dealt(b, model.value, parts), "part long, block long, hashes binary, counts binary")
                    .groupBy("part").applyInArrow(_added_up, "block long, part long, known binary, total long, words long"), "word-counts")
    total, words = (x or 0 for x in known.where(F.col("part") < parts).agg(F.sum("total"), F.sum("words")).first())
    found = known.where("block IS NOT NULL").groupBy("block").agg(F.collect_list(F.struct("part", "known")).alias("found"))
    return (blocks.drop("trained", "counts", "n_words").join(found, "block").withColumn("parts", F.lit(parts))
            .mapInArrow(lambda b: _scored(b, model.value, total, words),
                        "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"))
