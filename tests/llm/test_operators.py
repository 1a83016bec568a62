"""The text operators against plain Python versions, on small rows with odd cases."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderlake.llm import exact, language, minhash, mixing, neighbours, packing, passages, sharding, url_rules, wordpiece
from tests.llm import brute

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
#: Extra columns named like those that the operators use inside.
SCHEMA = "doc_id long, text string, lang string, source string, size long, rank int, kept boolean, band string, id long"


def invented_texts() -> dict[int, str | None]:
    """Made-up texts: copies, near copies, shared passages, null, blank, short, very long and repetitive ones."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 7))) for _ in range(300)]
    base = [" ".join(rng.choices(words, k=rng.randint(5, 150))) for _ in range(40)]
    texts = [*base, base[0].upper().replace("É", "é"), base[1], base[1], base[1], None, "", "   \n", "one", "one", "One two", "a" * 400, "a" * 300,
             "x\x1fy 12 !? \x1f", "\u2003wide\xa0space", " ".join(rng.choices(words, k=30_000))]
    for k in range(40):
        near = base[k % 5].split()
        for _ in range(1 + k % 9):
            near[rng.randrange(len(near))] = rng.choice(words)
        texts.append(" ".join(near))
    texts += [base[7][:60] + " " + rng.choice(base) for _ in range(5)]
    ids = rng.sample(range(1000), len(texts))
    return dict(zip(ids, texts, strict=True))


TEXTS = invented_texts()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(d, t, "xx" if d % 2 else None, [None, "a", "b", "c", "d"][d % 5], 1, 1, True, "b", 1) for d, t in TEXTS.items()], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df) -> dict:
    rows = df.collect()
    found = {r["doc_id"]: r for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("words", [2, 5])
def test_near_duplicates_match_all_pairs(docs, words):
    found = by_id(minhash.near_duplicates(docs, words))
    assert {d: (r["n_shingles"], r["component_id"]) for d, r in found.items()} == brute.near_groups(TEXTS, words, 80)
    assert all(r["kept"] == (d == r["component_id"]) for d, r in found.items())


def test_bits_estimate_similarity():
    rng = np.random.default_rng(1)
    shared, own = rng.integers(0, 1 << 63, 800, np.uint64), rng.integers(0, 1 << 63, (2, 100), np.uint64)
    a, b = (minhash.low_bits(minhash.minima(np.concatenate([shared, x]))) for x in own)
    assert abs(((a == b).mean() - 0.25) / 0.75 - 0.8) < 0.15


def test_short_near_duplicates_are_all_linked(spark):
    # Made-up texts of five shingles, and the same without the last word: four of five are shared.
    texts = [" ".join(f"w{k}x{i}" for i in range(9)) for k in range(3000)]
    rows = [(2 * k + cut, text.rsplit(" ", cut)[0]) for k, text in enumerate(texts) for cut in (0, 1)]
    found = by_id(minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [d for d, r in found.items() if r["component_id"] != d - d % 2] == []


def test_large_groups_are_joined_through_their_middle(spark, monkeypatch):
    # A made-up text of 200 words and edits of it; the text itself has the largest id, the most edited ones the smallest.
    rng = random.Random(4)
    base, texts = [f"w{k}" for k in range(200)], {}
    for k in range(150):
        near = base.copy()
        for at in rng.sample(range(0, 200, 5), 4 - k // 40):
            near[at] = f"x{k}"
        texts[k] = " ".join(near)
    texts[150] = " ".join(base)
    listed, write = [], minhash.written

    def counted(df, name):
        out = write(df, name)
        if name == "pairs":
            listed.append(out.count())
        return out

    monkeypatch.setattr(minhash, "written", counted)
    found = by_id(minhash.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string")))
    assert {d: (r["n_shingles"], r["component_id"]) for d, r in found.items()} == brute.near_groups(texts, 5, 80)
    # Nothing inside the group is left for the second comparison, which lists pair by pair.
    assert len(listed) == 2 and listed[1] == 0


def test_exact_duplicates_match_a_dictionary(docs):
    for keep, best in (("smallest", min), ("largest", max)):
        found = by_id(exact.exact_duplicates(docs, keep))
        assert {d: (r["keep_id"], r["group_size"], r["text_sha256"]) for d, r in found.items()} == brute.owners(TEXTS, best)


def test_trie_splits_labels():
    trie = exact.PatriciaTrie()
    for owner, key in enumerate([b"abc", b"abd", b"", b"ab", b"abc", b"b"]):
        trie.insert(key, owner)
    assert sorted(trie.items()) == [(b"", 2, 1), (b"ab", 3, 1), (b"abc", 0, 2), (b"abd", 1, 1), (b"b", 5, 1)]


@pytest.mark.parametrize("depth", [50, 12])
def test_repeats_match_all_windows(docs, depth):
    found = by_id(passages.drop_repeats(docs, depth))
    assert {d: (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for d, r in found.items()} == brute.without_repeats(TEXTS, depth)


def test_texts_without_shared_passages_stay_whole(spark):
    texts = {k: f"made-up sentence number {k} has {'very ' * k}little in common with other ones {k * 7919}" for k in range(1, 9)}
    for rows in (texts, {1: texts[1]}, {1: texts[8], 2: texts[8]}, {1: "short", 2: None}):
        for parts in (1, 2):
            found = by_id(passages.drop_repeats(spark.createDataFrame(list(rows.items()), "doc_id long, text string").repartition(parts)))
            assert {d: (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for d, r in found.items()} == brute.without_repeats(rows, 50)


@pytest.mark.parametrize("words", [0, 2, 19, 130])
def test_equal_texts_fill_their_sequences(spark, words):
    docs = spark.range(20_000 if words < 100 else 3000).select(F.col("id").alias("doc_id"), F.lit("a " * words).alias("text"))
    total, last = packing.pack_documents(docs, TOKENIZER).agg(F.sum("length"), F.max("sequence_id")).first()
    assert total > 0.95 * 4096 * last


def test_pieces_are_cut_without_loss(docs):
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs, TOKENIZER).collect():
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    model = Tokenizer.from_file(TOKENIZER)
    for doc, text in TEXTS.items():
        ids, at = np.array([*model.encode(text or "", add_special_tokens=False).ids, 2], "<u4"), 0
        for r in sorted(pieces[doc], key=lambda r: r["start"]):
            assert (r["start"], r["doc_tokens"]) == (at, len(ids))
            at += r["length"]
            assert r["ids_crc32"] == zlib.crc32(ids[r["start"]:at].tobytes())
        assert at == len(ids)
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 4096


def test_patterns_cover_demand_with_little_waste():
    rng = random.Random(2)
    demand = Counter(min(256, int(rng.lognormvariate(4, 0.8)) + 1) for _ in range(5000))
    plan, covered = packing.cut_patterns(demand, 256), Counter()
    for pattern, times in plan:
        assert sum(size * n for size, n in pattern.items()) <= 256
        covered.update({size: n * times for size, n in pattern.items()})
    assert covered == demand
    assert sum(times for _, times in plan) <= 1.01 * sum(size * n for size, n in demand.items()) / 256 + 1


def test_greedy_pieces_match_a_search():
    pieces = {"a", "b", "ab", "abc", "c</w>", "bc</w>", "ca", "c"}
    symbols = [tuple([*p.removesuffix("</w>").encode()] + [wordpiece.END] * p.endswith("</w>")) for p in pieces]
    counter, rng = wordpiece.PieceCounter(symbols), random.Random(4)
    for _ in range(500):
        word = "".join(rng.choices("abcd", (5, 5, 5, 1), k=rng.randint(1, 12)))
        left, count = (*word.encode(), wordpiece.END), 0
        while left not in ((), (wordpiece.END,)):
            best = max((p for p in symbols if left[:len(p)] == p), key=len, default=None)
            if best is None:
                count = 1
                break
            left, count = left[len(best):], count + 1
        assert counter.count(word.encode()) == count, word


def test_token_counts_cover_every_row(docs):
    found = by_id(wordpiece.count_pieces(docs, TOKENIZER))
    assert {d: r["n_words"] for d, r in found.items()} == {d: len((t or "").split()) for d, t in TEXTS.items()}
    assert all((r["n_tokens"] >= r["n_words"]) for r in found.values())


def test_language_of_held_out_texts(spark):
    """Made-up languages that differ in their letters' frequencies."""
    rng = random.Random(5)
    letters = {"one": "aaabbcde", "two": "aabccdee", "three": "abcddeee"}
    rows = [(k, "".join(rng.choices(letters[lang] + " ", k=200)), lang) for k in range(300) for lang in [rng.choice([*letters])]]
    odd = [(1000, None, "one"), (1001, "12 ! ½ ² ①", "two"), (1002, "aaabb aabba", None)]
    found = by_id(language.identify_languages(spark.createDataFrame([*rows, *odd], "doc_id long, text string, lang string"), F.col("doc_id") % 3 != 1))
    held = [(found[k]["lang_pred"], lang) for k, _, lang in rows if k % 3 == 1]
    assert sum(a == b for a, b in held) >= 0.9 * len(held)
    assert [found[k]["lang_pred"] for k in (1000, 1001)] == ["und", "und"] and found[1002]["lang_pred"] == "one"
    assert all(0 <= r["score"] <= 1 for r in found.values())


def test_readable_texts_are_predicted_once(spark, capsys):
    """A second prediction for the filter would take another Python worker for each task."""
    docs = spark.createDataFrame([(1, "made up", "one", None), (2, "12", None, None)], "doc_id long, text string, lang string, source string")
    language.drop_unreadable(docs).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_places_of_pieces_need_no_python_workers(docs, capsys):
    packing.pack_documents(docs, TOKENIZER).explain()
    plan = capsys.readouterr().out
    assert "LocalTableScan" in plan and "ExistingRDD" not in plan


def test_mix_meets_targets(docs):
    found = by_id(mixing.mix_sources(docs))
    size = {d: len(brute.WORDS.findall(t or "")) for d, t in TEXTS.items()}
    source = {d: [None, "a", "b", "c", "d"][d % 5] for d in TEXTS}
    total, taken = Counter(), Counter()
    for d, r in found.items():
        total[source[d]] += size[d]
        taken[source[d]] += r["taken"]
        assert r["size"] == size[d] and r["taken"] <= 3 * size[d]
    targets = brute.targets(dict(total), (5, 2, 1), 3)
    for d, r in found.items():
        assert r["source_size"] == total[source[d]] and r["target"] == pytest.approx(targets[source[d]])
    for name, target in targets.items():
        assert taken[name] == pytest.approx(target, rel=0.05, abs=40)
    assert found == by_id(mixing.mix_sources(docs.repartition(2)))


def test_rare_language_of_a_large_table_is_learned(spark):
    """Made-up languages with letters of their own."""
    rng = random.Random(6)
    rows = [(k, "".join(rng.choices("wxyz" if k < 10 else "abcd", k=50)), "rare" if k < 10 else "common") for k in range(10_000)]
    found = by_id(language.identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), most=100))
    assert {d: r["lang_pred"] for d, r in found.items()} == {d: lang for d, _, lang in rows}


def test_small_sources_of_a_large_table_meet_targets(spark):
    sizes = {"large": 100_000_000, **{f"small {n}": n for n in (2, 10, 50, 200, 1000, 5000)}}
    rows = [(name, min(size, 100_000), k) for name, size in sizes.items() for k in range(-(-size // 100_000))]
    docs = spark.createDataFrame(rows, "source string, n int, k int").repartition(8).select(
        F.xxhash64("source", "k").alias("doc_id"), "source", F.expr("repeat('a ', n)").alias("text"))
    found = mixing.mix_sources(docs).groupBy("source_size").agg(F.sum("taken"), F.first("target")).collect()
    assert sorted(size for size, _, _ in found) == sorted(sizes.values())
    for _, taken, target in found:
        assert taken == pytest.approx(target, rel=0.01, abs=3)


def test_shards_are_even_and_keep_copies(docs, spark):
    rows = [(k, "the same text") for k in range(3000)] + [(k, f"pair {k // 2}") for k in range(3000, 5000)] + [(k, "x" * (k % 700)) for k in range(5000, 6400)]
    found = by_id(sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), 8))
    load, slots, pairs = Counter(), defaultdict(list), defaultdict(set)
    for d, r in found.items():
        load[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
        if 3000 <= d < 5000:
            pairs[d // 2].add(r["shard"])
    assert len(load) == 8 and max(load.values()) < 1.03 * min(load.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sum(len(p) > 1 for p in pairs.values()) < 0.05 * len(pairs)
    assert {d: (r["size"], r["text_crc32"]) for d, r in by_id(sharding.shard_documents(docs)).items()} == {
        d: (len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for d, t in TEXTS.items()}


def test_url_rules_choose_the_longest(spark):
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("a.example.org", "/es/x", "allow"), ("org", "/", "block"), ("com", "", "block")]
    urls = ["http://example.org/es/x", "http://a.Example.ORG/es/xy?z", "HTTP://myexample.org/es/", "no address", None, "", "a://org", "http://b.com#top",
            "http://example.org.net/", "http://com/", "x://y://com/", "http://notcom/"] * 3
    found = url_rules.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()
    assert len(found) == len(urls)
    expected = [("example.org/es/", "block"), ("a.example.org/es/x", "allow"), ("org/", "block"), *[(None, "allow")] * 4, ("com", "block"),
                (None, "allow"), ("com", "block"), (None, "allow"), (None, "allow")] * 3
    assert [(r["rule"], r["verdict"]) for r in sorted(found)] == expected


def test_neighbours_match_all_products(spark):
    rng = np.random.default_rng(6)
    vectors = [[float(x) for x in v] for v in rng.normal(size=(300, 9))]
    vectors[7] = vectors[8] = vectors[40]
    odd = [None, [], [0.0] * 9, [None] + [1.0] * 8, [float("nan")] * 9, [float("inf")] * 9, [1.0, 2.0]]
    df = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in sorted(neighbours.nearest_vectors(df, F.col("vec_id") % 20 == 0, 5, block=64).collect()):
        found[r["query_id"]].append((r["vec_id"], r["score"]))
    matrix = np.array(vectors)
    assert sorted(found) == list(range(0, 300, 20))
    for query, near in found.items():
        scores = (matrix * matrix[query]).sum(axis=1)
        best = [int(k) for k in np.lexsort((np.arange(300), -scores)) if k != query][:5]
        assert [v for v, _ in near] == best and [s for _, s in near] == pytest.approx(scores[best], abs=1e-12)


def test_empty_tables(spark, nothing):
    for result in (minhash.near_duplicates(nothing), exact.exact_duplicates(nothing), passages.drop_repeats(nothing), packing.pack_documents(nothing, TOKENIZER),
                   wordpiece.count_pieces(nothing, TOKENIZER), language.identify_languages(nothing), mixing.mix_sources(nothing), sharding.shard_documents(nothing),
                   url_rules.judge_urls(spark.createDataFrame([], "page_id long, url string"), [("org", "/", "allow")]),
                   neighbours.nearest_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True))):
        assert result.collect() == []
