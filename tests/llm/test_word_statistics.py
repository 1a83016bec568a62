"""Source comparison and periodic runs against plain Python versions."""

import hashlib
import random

import numpy as np
import pytest

from orderlake.llm import divergence, periodic
from orderlake.llm.queries import run_digests
from tests.llm import brute

#: Made-up texts with odd characters, white space, nulls and letters beyond ASCII.
ODD = ["", None, "  ", "É é ÀB àb", "a\x00b 1a2b", "x\x1fy z ½ ١", "The THE the-the", "﻿ "]


def invented_sources() -> list[tuple]:
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéßXY", k=rng.randint(1, 3))) for _ in range(80)]
    rows = [(" ".join(rng.choices(words[k % 5 * 10:], k=rng.randint(0, 40))), ["en", "de", None][k % 3], ["a", "b", "", None, "é"][k % 5]) for k in range(240)]
    return rows + [(t, lang, "odd") for t in ODD * 2 for lang in ("en", "none")] + rows[:9]


@pytest.mark.parametrize("together", [divergence.TOGETHER, 50])
def test_sources_differ_as_counted(spark, monkeypatch, together):
    monkeypatch.setattr(divergence, "TOGETHER", together)
    rows = invented_sources()
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "text string, lang string, source string, n long, term string").repartition(3)
    found = [tuple(r) for r in divergence.compare_sources(docs).collect()]
    assert len(set(found)) == len(found)
    assert set(found) == brute.source_differences(rows, 10, 10)


def test_large_counts_give_exact_shares():
    n = np.array([0, 7, 12_345_678_901, 40_000_000_000_000])
    total, terms = int(n.sum()), 4
    assert divergence.shares(n, total, terms).tolist() == [1 + 10**9 * (int(x) + 2) // (total + 8) for x in n]


def test_runs_match_all_periods():
    rng = random.Random(1)
    for _ in range(500):
        words: list[int] = []
        while len(words) < rng.randint(1, 60):
            at = rng.randrange(len(words) + 1)
            words += words[at:at + rng.randint(1, 9)] * rng.randint(1, 4) if rng.random() < 0.4 else [rng.randrange(rng.choice([2, 3, 8]))]
        for least in (2, 7, 12):
            assert periodic.find_runs(np.array(words), least) == brute.runs(words, least)


def test_texts_lose_their_repetitions(spark):
    rng = random.Random(2)
    texts = [*ODD, "ab " * 30, "a b c d e f g " * 2, "a b c d e f " * 2, " ".join(f"w{k % 400}" for k in range(30_000))]
    for k in range(150):
        words = [f"w{rng.randrange(9 + k)}" for _ in range(rng.randint(1, 80))]
        at = rng.randrange(len(words))
        texts.append("\t\n".join(words[:at] + words[at:at + rng.randint(1, 12)] * rng.randint(1, 5) + words[at:]))
    docs = spark.createDataFrame([(k, t, [1]) for k, t in enumerate(texts)], "doc_id long, text string, runs array<int>").repartition(3)
    found = {r["doc_id"]: r for r in run_digests(docs).collect()}
    assert len(found) == len(texts)
    for k, text in enumerate(texts):
        words = brute.WORDS.findall(text or "")
        runs = brute.runs(words, 12) if len(words) < 1000 else [(0, len(words), 400)]
        longest = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=None)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        r = found[k]
        assert r["n_runs"] == len(runs)
        assert (r["start"], r["length"], r["period"]) == (longest or (None,) * 3)
        assert r["exponent_milli"] == (1000 * longest[1] // longest[2] if longest else None)
        assert r["runs_sha256"] == hashlib.sha256("".join("%d,%d,%d\n" % x for x in runs).encode()).hexdigest()
        assert r["collapsed_sha256"] == hashlib.sha256(" ".join(w for i, w in enumerate(words) if i not in gone).encode()).hexdigest()


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    assert divergence.compare_sources(docs).count() == 0
    assert periodic.periodic_runs(docs).count() == 0
