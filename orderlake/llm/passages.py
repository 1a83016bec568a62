"""Repeated passages across documents, by a depth-limited radix sort of their suffixes."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text whose suffixes are sorted in one group.
GROUP_BYTES = 4 << 20
#: Bytes of a text looked at together, to bound memory.
PIECE = 1 << 20

_random = np.random.default_rng(5)
BYTES = _random.integers(0, 1 << 63, 256, np.uint64)
FACTORS = _random.integers(0, 1 << 63, 8, np.uint64) | np.uint64(1)


def _joined(a: np.ndarray, b: np.ndarray, k: int) -> np.ndarray:
    x = a[:len(b)] * FACTORS[k] + b[:len(a)]
    return x ^ (x >> np.uint64(31))


def digits(raw: np.ndarray, sizes: tuple[int, ...]) -> list[np.ndarray]:
    """For each size, hashes of the strings of that many bytes that start at each position."""
    power, k, out = BYTES[raw], 0, [None] * len(sizes)
    at = [0] * len(sizes)
    while 1 << k <= max(sizes):
        for i, size in enumerate(sizes):
            if size >> k & 1:
                part = power[at[i]:]
                out[i] = part if out[i] is None else _joined(out[i], part, 7)
                at[i] += 1 << k
        power = _joined(power, power[1 << k:], k)
        k += 1
    return [found[:max(0, len(raw) - size + 1)] for found, size in zip(out, sizes, strict=True)]


def anchors(raw: np.ndarray, depth: int) -> np.ndarray:
    """The suffixes to sort: rows (position, leading digit, first window, last window).

    A window is a string of ``depth`` bytes; its anchor is the start of its
    smallest leading digit, of two fifths of its length. Equal windows have
    equal anchors, and neighbouring windows mostly share one.
    """
    lead = 2 * depth // 5
    width, found = depth - lead + 1, []
    for start in range(0, max(0, len(raw) - depth + 1), PIECE):
        (digit,) = digits(raw[start:start + PIECE + depth - 1], (lead,))
        low = digit & np.uint64(0xFFFFFFFF00000000) | np.arange(len(digit), dtype=np.uint64)
        step = 1
        while 2 * step <= width:
            low = np.minimum(low[:-step], low[step:])
            step *= 2
        if step < width:
            low = np.minimum(low[:len(low) - (width - step)], low[width - step:])
        at = (low & np.uint64(0xFFFFFFFF)).astype(np.int64)
        first = np.flatnonzero(np.diff(at, prepend=-1))
        found.append(np.stack([at[first] + start, digit[at[first]].view(np.int64), first + start, np.append(first[1:], len(at)) - 1 + start]))
    return np.concatenate(found, axis=1) if found else np.zeros((4, 0), np.int64)


def drop_repeats(docs: DataFrame, depth: int = 50) -> DataFrame:
    """What is left of each text without the passages that an earlier document holds.

    ``docs`` needs ``doc_id`` and ``text``; texts count as UTF-8 bytes, null as
    empty. A byte goes if it lies in a string of ``depth`` bytes that also starts
    in a document with a smaller doc_id. Strings are judged on the input and
    never cross documents.

    Suffixes are sorted by their first ``depth`` bytes only, most significant
    digit first. Only suffixes at anchors are sorted: every string of ``depth``
    bytes holds one at the same place wherever it occurs. After the first digit,
    suffixes alone in their group or met in one document only are dropped. The
    others are compared in full depth. Repeats inside a batch are settled before each shuffle,
    so a passage that a third of all documents share is sent once per batch.

    Returns doc_id, n_bytes, n_removed, n_spans (removed runs) and kept_sha256,
    one row per input row. An empty table gives no rows. Ids must be unique:
    rows that share one are taken for the same document, with the same text.
    """
    texts = docs.select("doc_id", F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("raw"))
    groups = 1 + (texts.agg(F.sum(F.octet_length("raw"))).first()[0] or 0) // GROUP_BYTES
    shared = (texts.mapInArrow(lambda b: _leading(b, depth, groups), "part long, docs binary, digits binary, places binary, settled boolean")
              .groupBy("part").applyInArrow(_shared, "doc_id long, place int")
              .groupBy("doc_id").agg(F.collect_list("place").alias("places")))
    repeated = (texts.join(shared, "doc_id", "left")
                .mapInArrow(lambda b: _surroundings(b, depth, groups), "part long, docs binary, starts binary, ends binary, content binary")
                .groupBy("part").applyInArrow(lambda t: _repeated(t, depth), "doc_id long, start int, end int")
                .groupBy("doc_id").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends")))
    return texts.join(repeated, "doc_id", "left").mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def _bytes(text: bytes) -> np.ndarray:
    return np.frombuffer(text, np.uint8)


def _parts(keys: np.ndarray, groups: int) -> Iterator[tuple[int, np.ndarray]]:
    """Positions of the keys of each group."""
    part = (keys.view(np.uint64) >> np.uint64(3)) % np.uint64(groups)
    order = np.argsort(part, kind="stable")
    values, starts = np.unique(part[order], return_index=True)
    yield from zip(values.tolist(), np.split(order, starts[1:]), strict=True)


def _batch(rows: list, schema: list[tuple[str, pa.DataType]]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(columns, schema, strict=True)], names=[n for n, _ in schema])


def _several(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For keys sorted with their documents: the start of each run, and whether it spans several documents."""
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    ends = np.append(starts[1:], len(keys)) - 1
    return starts, docs[starts] != docs[ends]


def _leading(batches: Iterator[pa.RecordBatch], depth: int, groups: int) -> Iterator[pa.RecordBatch]:
    """First digits of all anchors, one row for each group; digits settled within the batch also go out as such.

    Half of a digit's bits are enough to tell the few of a group apart: a chance
    match only brings an anchor into the comparison in full depth.
    """
    schema = [("part", pa.int64()), ("docs", pa.binary()), ("digits", pa.binary()), ("places", pa.binary()), ("settled", pa.bool_())]
    for batch in batches:
        found, docs = [], []
        for doc, raw in zip(batch["doc_id"].to_pylist(), batch["raw"].to_pylist(), strict=True):
            own = anchors(_bytes(raw), depth)[:2]
            found.append(own)
            docs.append(np.full(own.shape[1], doc))
        if not found:
            continue
        (places, keys), docs = np.concatenate(found, axis=1), np.concatenate(docs)
        if not len(keys):
            continue
        order = np.lexsort((docs, keys))
        places, keys, docs = places[order].astype(np.int32), keys[order], docs[order]
        starts, several = _several(keys, docs)
        settled = np.repeat(several, np.diff(np.append(starts, len(keys))))
        # One document speaks for a settled digit; one that is met in a single document needs all its places.
        sent = ~settled
        sent[starts] = True
        rows = []
        for chosen, known in ((sent, False), (settled, True)):
            # In text order, documents and places compress well.
            at = np.flatnonzero(chosen)
            at = at[np.argsort(order[at])]
            if not len(at):
                continue
            # Settled places need no comparison. They go where their batch's first document puts them, not to their digit's group.
            for part, own in [(int(docs[at[0]]) % groups, np.arange(len(at)))] if known else _parts(keys[at], groups):
                own = at[own]
                marks = np.where(settled[own] & (not known), -1, places[own]).astype(np.int32)
                rows.append((part, docs[own].tobytes(), b"" if known else (keys[own] >> 32).astype("i4").tobytes(), marks.tobytes(), known))
        yield _batch(rows, schema)


def _read(table: pa.Table, column: str, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(table[column].to_pylist()), kind)


def _shared(table: pa.Table) -> pa.Table:
    """Places whose first digit several documents hold."""
    known = table.filter(table["settled"])
    table = table.filter(pa.compute.invert(table["settled"]))
    docs, keys, places = _read(table, "docs", "i8"), _read(table, "digits", "i4"), _read(table, "places", "i4")
    order = np.lexsort((docs, keys))
    docs, keys, places = docs[order], keys[order], places[order]
    starts, several = _several(keys, docs) if len(keys) else (np.zeros(0, int), np.zeros(0, bool))
    # A digit settled elsewhere is shared even if the same document speaks for it.
    several |= np.logical_or.reduceat(places < 0, starts) if len(keys) else False
    kept = np.repeat(several, np.diff(np.append(starts, len(keys)))) & (places >= 0)
    return pa.table({"doc_id": np.concatenate([docs[kept], _read(known, "docs", "i8")]),
                     "place": np.concatenate([places[kept], _read(known, "places", "i4")])})


def _surroundings(batches: Iterator[pa.RecordBatch], depth: int, groups: int) -> Iterator[pa.RecordBatch]:
    """The bytes of all windows of each shared anchor, once per batch, from the smallest document that holds them."""
    schema = [("part", pa.int64()), ("docs", pa.binary()), ("starts", pa.binary()), ("ends", pa.binary()), ("content", pa.binary())]
    for batch in batches:
        first: dict[bytes, int] = {}
        sent, contents, whole = [], [], []
        texts = sorted(zip(*(batch[c].to_pylist() for c in ("doc_id", "raw", "places")), strict=True), key=lambda r: r[0])
        for doc, raw, places in texts:
            if not places:
                continue
            place, digit, start, end = anchors(_bytes(raw), depth)
            chosen = np.isin(place, places)
            for key, a, b in zip(digit[chosen].tolist(), start[chosen].tolist(), (end[chosen] + depth).tolist(), strict=True):
                content = raw[a:b]
                if first.setdefault(content, doc) == doc:
                    sent.append((doc, a, key))
                    contents.append(content)
                else:
                    whole.append((doc, a, b))
        rows = []
        if sent:
            sent = np.array(sent, np.int64)
            for part, own in _parts(sent[:, 2], groups):
                parts = [contents[i] for i in own.tolist()]
                ends = sent[own, 1] + [len(p) for p in parts]
                rows.append((part, sent[own, 0].tobytes(), sent[own, 1].astype("i4").tobytes(), ends.astype("i4").tobytes(), zstandard.compress(b"".join(parts), 1)))
        if whole:
            # Settled here; the group only passes them on.
            settled = np.array(whole, np.int64)
            rows.append((int(settled[0, 0]) % groups, settled[:, 0].tobytes(), settled[:, 1].astype("i4").tobytes(), settled[:, 2].astype("i4").tobytes(), None))
        yield _batch(rows, schema)


def _repeated(table: pa.Table, depth: int) -> pa.Table:
    """Spans covered by windows that a smaller document holds."""
    settled = table.filter(table["content"].is_null())
    table = table.filter(table["content"].is_valid())
    docs, starts, ends = _read(table, "docs", "i8"), _read(table, "starts", "i4").astype(np.int64), _read(table, "ends", "i4")
    raw, sizes = _bytes(b"".join(map(zstandard.decompress, table["content"].to_pylist()))), ends - starts
    offsets = np.cumsum(sizes) - sizes
    windows = sizes - depth + 1
    owner = np.repeat(np.arange(len(docs)), windows)
    inside = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
    at = offsets[owner] + inside
    values = np.concatenate([digits(raw[s:s + PIECE + depth - 1], (depth,))[0] for s in range(0, len(raw), PIECE)] or [np.zeros(0, np.uint64)])[at]
    order = np.lexsort((docs[owner], values))
    runs = np.flatnonzero(np.append(True, values[order][1:] != values[order][:-1])) if len(order) else order
    least = np.repeat(docs[owner][order][runs], np.diff(np.append(runs, len(order))))
    covered = np.zeros(len(owner), bool)
    covered[order] = least < docs[owner][order]
    # Neighbouring covered windows of one record make one span.
    hit = np.flatnonzero(covered)
    new = np.append(True, (np.diff(hit) > 1) | (np.diff(owner[hit]) > 0)) if len(hit) else np.zeros(0, bool)
    last = np.append(new[1:], True) if len(hit) else new
    begin, end = hit[new], hit[last]
    return pa.table({
        "doc_id": np.concatenate([docs[owner[begin]], _read(settled, "docs", "i8")]),
        "start": np.concatenate([starts[owner[begin]] + inside[begin], _read(settled, "starts", "i4")]).astype(np.int32),
        "end": np.concatenate([starts[owner[end]] + inside[end] + depth, _read(settled, "ends", "i4")]).astype(np.int32)})


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = [("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string())]
    for batch in batches:
        rows = []
        for doc, raw, starts, ends in zip(*(batch[c].to_pylist() for c in ("doc_id", "raw", "starts", "ends")), strict=True):
            kept, at, spans = hashlib.sha256(), 0, 0
            removed = 0
            for start, end in sorted(zip(starts or (), ends or (), strict=True)):
                if start > at or not spans:
                    kept.update(raw[at:start])
                    spans += 1
                    at = start
                removed += max(0, end - at)
                at = max(at, end)
            kept.update(raw[at:])
            rows.append((doc, len(raw), removed, spans, kept.hexdigest()))
        yield _batch(rows, schema)
