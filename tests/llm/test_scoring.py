"""The language model: base scores against plain counts, and what attention must and must not see."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlake.llm import attention, queries, scoring
from tests.conftest import data_dir
from tests.llm import brute

#: Made-up texts with odd characters and white space.
ODD = [None, "", " \n", "a", "A a", "x\x1fy ½", "\x00 é É", "z" * 5000, "the end"]


def invented_texts() -> list:
    """Two made-up languages, whose words share no letters."""
    rng = random.Random(4)
    tongues = [["".join(rng.choices(letters, k=rng.randint(2, 5))) for _ in range(60)] for letters in ("abcde", "mnopq")]
    return ODD + [" ".join(rng.choices(tongues[k % 2], k=rng.randint(20, 200))) for k in range(400)] + ["a " * 20_000]


@pytest.mark.parametrize("together", [scoring.COUNTED_TOGETHER, 50])
def test_base_scores_match_counts(spark, monkeypatch, together):
    monkeypatch.setattr(scoring, "COUNTED_TOGETHER", together)
    texts = invented_texts()[:80]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = scoring.score_documents(docs, F.col("doc_id") % 5 != 1).collect()
    tokens = [[*brute.WORDS.findall(brute.lower(t or "")), None] for t in texts]
    counts = Counter(w for k, words in enumerate(tokens) if k % 5 != 1 for w in words)
    total = sum(counts.values())
    assert len(found) == len(texts)
    for r in found:
        words = tokens[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(w in counts for w in words), total)
        assert math.isclose(r["base_score"], sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words), rel_tol=1e-9)


def test_learned_languages_are_likelier_than_noise(spark):
    rng = random.Random(6)
    texts = invented_texts()
    noise = [" ".join("".join(rng.sample(word, len(word))) for word in text.translate(str.maketrans("abcmno", "uvwxyz")).split()) for text in texts[20:60]]
    rows = [(k, t, k % 5 == 1 or k >= len(texts)) for k, t in enumerate([*texts, *noise, "Made up Twice", "Made up Twice"])]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, held boolean, block long").repartition(3)
    found = {r["doc_id"]: r["score"] / r["n_tokens"] for r in scoring.score_documents(docs, ~F.col("held")).collect()}
    assert len(found) == len(rows)
    held = [found[k] for k in range(21, 400, 5)]
    assert np.mean(held) > max(found[k] for k in range(len(texts), len(texts) + len(noise)))
    assert found[len(rows) - 1] == pytest.approx(found[len(rows) - 2], rel=1e-5)


def test_no_token_sees_later_ones_or_other_texts():
    rng = np.random.default_rng(2)
    weights = attention.first_weights(np.full(attention.CLASSES, 1 / attention.CLASSES))
    stream, starts = rng.integers(1, attention.CLASSES, 500), np.array([0, 1, 40, 300, 500])
    stream[starts[1:] - 1] = 0
    before = attention.log_probabilities(weights, stream, starts)
    changed = stream.copy()
    changed[200] = stream[200] % 63 + 1
    after = attention.log_probabilities(weights, changed, starts)
    differ = np.flatnonzero(np.abs(before - after) > 1e-6)
    # A window begins at 200, since its document begins at 40; the next one has it as context.
    assert (200 - 40) % attention.WINDOW == 0 and differ.tolist() == list(range(200, 200 + 2 * attention.WINDOW))
    alone = attention.log_probabilities(weights, stream[40:300], np.array([0, 260]))
    assert np.allclose(alone, before[40:300], atol=1e-5)


def test_learning_follows_the_pattern():
    # A made-up sequence that only memory of two steps back can predict.
    stream = np.tile(np.array([1, 2, 3, 2, 1, 2, 5, 2]), 4000)
    stream[-1] = 0
    starts = np.array([0, len(stream)])
    learner = attention.Learner(attention.first_weights(np.full(attention.CLASSES, 1 / attention.CLASSES)), 0.02)
    at, fresh = attention.windows(starts)
    for _ in range(20):
        learner.learn(stream, at, fresh, np.full(len(at), len(stream)))
    assert attention.log_probabilities(learner.weights, stream, starts).mean() > -0.6


def test_empty_table_and_no_training_texts(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert scoring.score_documents(docs).count() == 0
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    found = {r["doc_id"]: r for r in scoring.score_documents(docs, F.lit(False)).collect()}
    assert found[1]["base_score"] == 0 and found[1]["train_tokens"] == 0 and found[1]["score"] < found[2]["score"] < 0


def test_held_out_documents_are_likelier_than_by_word_counts(spark):
    """Some ten thousand documents are enough to learn from; of far fewer, too many words are new."""
    found = queries.document_scores(spark, data_dir("sf0.1")).where("held_out")
    score, base = found.agg(F.sum("score"), F.sum("base_score")).first()
    assert score > base


def test_words_of_the_same_classes_share_a_spelling():
    counts = np.random.default_rng(3).integers(0, 50, (200, scoring.FOLLOWERS))
    opens = np.arange(200) % 2 == 0
    opens[-1] = False
    model = scoring.LanguageModel(counts, opens)
    assert model.classes[-1] == 0 and not set(model.classes[opens]) & set(model.classes[~opens])
    pieces = np.random.default_rng(5).integers(0, 199, 3000)
    sizes = np.tile([1, 2, 3], 500)
    hashes, likely = model.spellings(pieces, sizes)
    words = np.split(pieces, np.cumsum(sizes)[:-1])
    spelled = [tuple(model.classes[w]) for w in words]
    assert len(set(zip(spelled, hashes.tolist(), strict=True))) == len(set(spelled)) == len(set(hashes.tolist()))
    assert np.allclose(likely, [model.inside[w].sum() for w in words], atol=1e-4)


def test_learns_from_every_position():
    stream, starts = np.arange(1, attention.WINDOW + 1, dtype=np.uint8), np.array([0, attention.WINDOW])
    weights = attention.first_weights(np.full(attention.CLASSES, 1 / attention.CLASSES))
    learner = attention.Learner(weights, 0.01)
    learner.learn(stream, *attention.windows(starts), starts[1:])
    change = attention.matrices(learner.weights)["pair"] - attention.matrices(weights)["pair"]
    assert change.any(axis=1).tolist() == [k < attention.WINDOW for k in range(attention.CLASSES)]
