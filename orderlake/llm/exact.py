"""Exact deduplication with compressed radix tries."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.tables import ascii_lower, kept

#: Texts combined at a time.
TOGETHER = 2000


class PatriciaTrie:
    """Byte strings in a compressed radix trie; each end node keeps one owner and a count.

    A node is [owner, count, edges]; edges maps a first byte to (label, node).
    """

    def __init__(self, better=min):
        self.root, self.better = [None, 0, {}], better

    def insert(self, key: bytes, owner: int, count: int = 1) -> None:
        node = self.root
        while key:
            label, child = node[2].get(key[0], (b"", None))
            if child is None:
                label, child = key, [None, 0, {}]
                node[2][key[0]] = label, child
            elif not key.startswith(label):
                shared = len(os.path.commonprefix((label, key)))
                middle = [None, 0, {label[shared]: (label[shared:], child)}]
                node[2][key[0]] = label[:shared], middle
                label, child = label[:shared], middle
            node, key = child, key[len(label):]
        node[0] = owner if node[0] is None else self.better(node[0], owner)
        node[1] += count

    def items(self) -> Iterator[tuple[bytes, int, int]]:
        """Every string with its owner and count."""
        waiting = [(b"", self.root)]
        while waiting:
            text, (owner, count, edges) = waiting.pop()
            if count:
                yield text, owner, count
            waiting += [(text + label, child) for label, child in edges.values()]


def exact_duplicates(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """Which document stays of each set of equal texts.

    ``docs`` needs ``doc_id`` and ``text``. Texts are equal when the same after
    lower-casing A to Z; null counts as empty. ``keep`` is ``smallest`` or
    ``largest`` and names the doc_id that stays.

    Equal texts within a batch are combined before the shuffle, so a text that a
    third of all rows share sends one copy per batch. The full byte strings are
    then partitioned by length and content hash and inserted into tries. Keys
    arrive sorted, so the subtree of one length and hash is complete, written
    out and dropped when the next begins.

    Returns doc_id, keep_id, group_size, kept and text_sha256 (of the
    lower-cased text), one row per input row. An empty table gives none.
    """
    better = {"smallest": min, "largest": max}[keep]
    texts = docs.select("doc_id", ascii_lower(F.coalesce("text", F.lit(""))).alias("text"))
    owners = (texts.mapInArrow(lambda batches: _combined(batches, better), "content binary, owner long, count long")
              .withColumns({"length": F.octet_length("content"), "hash": F.xxhash64("content")})
              .repartition("length", "hash").sortWithinPartitions("length", "hash")
              .mapInArrow(lambda batches: _owners(batches, better), "text_sha256 string, keep_id long, group_size long"))
    return (texts.select("doc_id", F.sha2("text", 256).alias("text_sha256")).join(owners, "text_sha256")
            .select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256"))


def drop_exact_duplicates(docs: DataFrame, keep: str = "largest") -> DataFrame:
    """The documents that stay, with their columns."""
    kept = exact_duplicates(docs, keep).where("kept").select(F.col("doc_id").alias("_kept"))
    return docs.join(kept, docs["doc_id"] == kept["_kept"], "left_semi")


def _combined(batches: Iterator[pa.RecordBatch], better) -> Iterator[pa.RecordBatch]:
    kept("texts", dict)
    for batch in (part.slice(k, TOGETHER) for part in batches for k in range(0, len(part), TOGETHER)):
        trie = {}
        for owner, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
            known = trie.get(text)
            trie[text] = (owner, 1) if known is None else (better(known[0], owner), known[1] + 1)
        yield pa.RecordBatch.from_arrays(
            [pa.array([t.encode("utf-8", "surrogatepass") for t in trie], pa.binary()),
             pa.array([o for o, _ in trie.values()], pa.int64()), pa.array([n for _, n in trie.values()], pa.int64())],
            names=["content", "owner", "count"])


def _owners(batches: Iterator[pa.RecordBatch], better) -> Iterator[pa.RecordBatch]:
    def finished(trie):
        return [(hashlib.sha256(text).hexdigest(), owner, count) for text, owner, count in trie.items()]

    def rows(found):
        return pa.RecordBatch.from_arrays(
            [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.int64()),
             pa.array([x[2] for x in found], pa.int64())], names=["text_sha256", "keep_id", "group_size"])

    at, trie = None, PatriciaTrie(better)
    for batch in batches:
        found = []
        columns = [batch[c].to_pylist() for c in ("length", "hash", "content", "owner", "count")]
        for length, digest, content, owner, count in zip(*columns, strict=True):
            if (length, digest) != at:
                found += finished(trie)
                at, trie = (length, digest), PatriciaTrie(better)
            trie.insert(content, owner, count)
        yield rows(found)
    yield rows(finished(trie))
