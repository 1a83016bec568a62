"""Periodic runs of words, found with a suffix automaton and link-cut access."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from orderlake.llm.words import split_words, text_slices

#: Words that a run has at least.
LEAST = 12


class LastSeen:
    """The suffix automaton of a sequence, whose states remember where they last ended.

    The states whose strings end at a position are the path from that prefix's
    state up the suffix links to the root. Access gives the whole path the
    position as its colour, and reports the stretches of equal colour that it
    paints over. As in a link-cut tree, that costs little over all positions. The
    tree is complete before the first access, so heavy paths, each with a stack of
    coloured stretches, take the place of rotating trees.
    """

    def __init__(self, sequence: list[int]):
        follow, link, length, prefixes = [{}], [-1], [0], []
        last = 0
        for at, word in enumerate(sequence):
            new = len(length)
            follow.append({})
            length.append(at + 1)
            link.append(0)
            state = last
            while state >= 0 and word not in follow[state]:
                follow[state][word] = new
                state = link[state]
            if state >= 0:
                target = follow[state][word]
                if length[state] + 1 == length[target]:
                    link[new] = target
                else:
                    copy = len(length)
                    follow.append(follow[target].copy())
                    length.append(length[state] + 1)
                    link.append(link[target])
                    while state >= 0 and follow[state].get(word) == target:
                        follow[state][word] = copy
                        state = link[state]
                    link[target] = link[new] = copy
            last = new
            prefixes.append(new)
        self.link, self.length, self.prefixes = link, length, prefixes
        self.top = self._heavy_paths()
        self.colours: list[list[tuple[int, int]]] = [[] for _ in length]

    def _heavy_paths(self) -> list[int]:
        """For each state, the topmost one of its heavy path."""
        link, states = self.link, np.argsort(self.length, kind="stable").tolist()
        weight = [0] * len(link)
        for state in self.prefixes:
            weight[state] = 1
        heavy = [0] * len(link)
        for state in reversed(states[1:]):
            parent = link[state]
            weight[parent] += weight[state]
            if not heavy[parent] or weight[state] > weight[heavy[parent]]:
                heavy[parent] = state
        top = list(range(len(link)))
        for state in states[1:]:
            if heavy[link[state]] == state and link[state]:
                top[state] = top[link[state]]
        return top

    def access(self, at: int) -> Iterator[tuple[int, int]]:
        """For position ``at``, after all before it: the (position, length) pairs of its suffixes' last ends.

        For each earlier position where some suffix last ended, the length of the longest such suffix.
        """
        link, length, top, colours = self.link, self.length, self.top, self.colours
        state = self.prefixes[at]
        while state:
            size, head = length[state], top[state]
            stretches = colours[head]
            deepest = 0
            while stretches and stretches[-1][0] <= size:
                deepest, colour = stretches.pop()
                yield colour, deepest
            if stretches and deepest < size:
                yield stretches[-1][1], size
            stretches.append((size, at))
            state = link[head]


def find_runs(sequence: np.ndarray, least: int = LEAST) -> list[tuple[int, int, int]]:
    """All maximal runs of at least ``least`` items and two periods: (start, length, period), sorted.

    If a suffix of length l last ended d positions ago and l >= d, the sequence
    repeats itself there with period d: a square. Squares are extended to both
    sides; further squares of the same run are skipped.
    """
    seen, items, found, until = LastSeen(sequence.tolist()), sequence, [], {}
    for at in range(len(items)):
        for end, length in seen.access(at):
            period = at - end
            if length < period or at < until.get(period, 0):
                continue
            stop = at + 1 + _agreeing(items[at + 1:], items[at + 1 - period:])
            start = at + 1 - 2 * period
            start -= _agreeing(items[:start][::-1], items[:start + period][::-1])
            until[period] = stop
            if stop - start >= least:
                found.append((start, stop - start, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the common beginning."""
    at, step, most = 0, 16, min(len(a), len(b))
    while at < most:
        differ = a[at:at + step][:most - at] != b[at:at + step][:most - at]
        first = int(differ.argmax())
        if differ[first]:
            return at + first
        at, step = at + len(differ), 2 * step
    return most


def repeated_stretches(ids: np.ndarray, offsets: np.ndarray, least: int = LEAST) -> np.ndarray:
    """Stretches of words that may hold runs: an array of (start, end) rows.

    One period apart, a run agrees with itself in at least half of ``least``
    words. So every word of it lies in a stretch of that many words which occurs
    twice in the text. All other words are left out, which loses no run.
    """
    size = (least + 1) // 2
    if len(ids) < least:
        return np.zeros((0, 2), np.int64)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    count = len(ids) - size + 1
    keys = owner[:count].astype(np.uint64)
    for k in range(size):
        keys = (keys ^ (keys >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + ids[k:k + count].astype(np.uint64)
    inside = np.flatnonzero(owner[:count] == owner[size - 1:])
    order = inside[np.argsort(keys[inside])]
    same = keys[order[1:]] == keys[order[:-1]]
    twice = np.zeros(len(ids), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    covered = twice.copy()
    for k in range(1, size):
        covered[k:] |= twice[:-k]
    edges = np.flatnonzero(covered & np.concatenate([[True], ~covered[:-1] | (owner[1:] != owner[:-1])]))
    ends = np.flatnonzero(covered & np.concatenate([~covered[1:] | (owner[1:] != owner[:-1]), [True]])) + 1
    found = np.stack([edges, ends], axis=1)
    return found[ends - edges >= least]


def periodic_runs(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """Stretches of each text that repeat themselves word by word, and the text without the repetitions.

    ``docs`` needs ``doc_id`` and ``text`` (null: empty); words are split at ASCII
    white space. A run is a stretch of at least ``least`` words and two periods
    whose words equal those one period on, and that cannot be longer. Its period
    is the smallest one. Texts are handled one by one, so nothing is shuffled, and
    equal ids or texts do not matter.

    Returns doc_id, runs (array of start, length and period, in words, by start
    and period) and collapsed (the words left, joined by one space, if each run
    keeps its first period only), one row per input row.
    """

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words, offsets = split_words(batch["text"])
            ids = words.dictionary_encode().indices.to_numpy()
            runs: list[list[dict]] = [[] for _ in range(len(batch))]
            gone = np.zeros(len(ids) + 1, np.int32)
            stretches = repeated_stretches(ids, offsets, least)
            owners = np.searchsorted(offsets, stretches[:, 0], "right") - 1
            for owner, (first, end) in zip(owners.tolist(), stretches.tolist(), strict=True):
                for start, length, period in find_runs(ids[first:end], least):
                    runs[owner].append({"start": first + start - int(offsets[owner]), "length": length, "period": period})
                    gone[first + start + period] += 1
                    gone[first + start + length] -= 1
            left = np.cumsum(gone[:-1]) == 0
            kept = np.concatenate([[0], np.cumsum(left)])[offsets].astype(np.int32)
            texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(kept), words.filter(pa.array(left))), " ")
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(runs, pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))), texts],
                names=["doc_id", "runs", "collapsed"])

    return docs.select("doc_id", "text").mapInArrow(
        found, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
