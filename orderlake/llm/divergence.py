"""How the sources of each language differ in the words they use, compared on run-length coded columns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.tables import written
from orderlake.llm.words import split_words, text_slices

#: Documents of a language that must hold a term.
LEAST_DOCUMENTS = 10
#: Added to every count.
SMOOTHING = 2
#: Probabilities are whole numbers of this part of one.
SCALE = 1_000_000_000
#: Terms listed for each source.
LISTED = 10
#: Counts that one task compares, about.
TOGETHER = 1_000_000
#: Bytes of text counted before the counts are sent on.
COUNTED_BYTES = 10 << 20

#: Lower-cases A to Z and turns every other ASCII character but a to z into a space.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def only_letters(texts: pa.Array) -> pa.Array:
    """The texts with ASCII letters in lower case, other characters beyond ASCII as they are, and spaces for the rest."""
    _, offsets, data = texts.buffers()
    return pa.StringArray.from_buffers(len(texts), offsets, pa.py_buffer((data.to_pybytes() if data else b"").translate(_LETTERS)), offset=texts.offset)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each (lang, source) has each term, and in how many documents."""
    for batch in text_slices(batches, size=COUNTED_BYTES):
        terms, offsets = split_words(only_letters(pa.concat_arrays([batch["text"]])))
        terms = terms.dictionary_encode()
        size, rows = max(1, len(terms.dictionary)), len(batch)
        langs, sources = batch["lang"].dictionary_encode(), batch["source"].dictionary_encode()
        group = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
        owner = np.repeat(np.arange(rows), np.diff(offsets))
        keys = (group[owner] * size + terms.indices.to_numpy()) * rows + owner
        keys.sort()
        documents = keys[np.flatnonzero(np.diff(keys, prepend=-1))] // rows
        found, starts = np.unique(keys // rows, return_index=True)
        holding = np.diff(np.searchsorted(documents, found), append=len(documents))
        yield pa.RecordBatch.from_arrays(
            [langs.dictionary.take(pa.array(found // size // len(sources.dictionary))), sources.dictionary.take(pa.array(found // size % len(sources.dictionary))),
             terms.dictionary.take(pa.array(found % size)), pa.array(np.diff(starts, append=len(keys))), pa.array(holding)],
            names=["lang", "source", "term", "n", "docs"])


def share(n: Column, total: Column, terms: Column) -> Column:
    """The smoothed probability of a count in units of 1 / SCALE, exactly: SCALE is multiplied in two steps, to stay within 64 bits."""
    size = total + SMOOTHING * terms
    first = (n + SMOOTHING) * F.lit(100_000)
    low = F.lit(SCALE // 100_000)
    return 1 + F.call_function("div", first, size) * low + F.call_function("div", (first % size) * low, size)


def shares(n: np.ndarray, total: int, terms: int) -> np.ndarray:
    """``share`` for arrays."""
    size, low = total + SMOOTHING * terms, SCALE // 100_000
    whole, rest = np.divmod((n + SMOOTHING) * 100_000, size)
    return 1 + whole * low + rest * low // size


class RunColumn:
    """A column of numbers as runs of equal ones."""

    def __init__(self, values: np.ndarray):
        self.starts = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
        self.values, self.size = values[self.starts], len(values)

    def difference(self, other: RunColumn) -> int:
        """The sum of (p - q) ** 2 // (p + q) over all rows: once for each stretch where both columns have a run."""
        starts = np.union1d(self.starts, other.starts)
        p = self.values[np.searchsorted(self.starts, starts, "right") - 1]
        q = other.values[np.searchsorted(other.starts, starts, "right") - 1]
        return int(((p - q) ** 2 // (p + q) * np.diff(starts, append=self.size)).sum())


def clustered(codes: np.ndarray, sources: np.ndarray, counts: np.ndarray, n_sources: int, n_terms: int) -> Iterator[np.ndarray]:
    """The counts of each source over all terms, in an order of terms that puts equal counts together.

    Terms are sorted by their counts in the source with most terms, then in the next one, and so on.
    """
    by_source = np.argsort(sources, kind="stable")
    parts = np.split(by_source, np.searchsorted(sources[by_source], np.arange(1, n_sources)))

    def column(k: int) -> np.ndarray:
        full = np.zeros(n_terms, np.int64)
        full[codes[parts[k]]] = counts[parts[k]]
        return full

    order = np.arange(n_terms)
    for k in sorted(range(n_sources), key=lambda k: len(parts[k])):
        order = order[np.argsort(column(k)[order], kind="stable")]
    return (column(k)[order] for k in range(n_sources))


def _compared(table: pa.Table) -> pa.Table:
    """Differences of all sources of a language over some of its terms."""
    totals = table.filter(table["term"].is_null())
    counts = table.filter(table["term"].is_valid()).combine_chunks()
    names, rows = totals["source"].to_pylist(), []
    if len(counts):
        terms = counts["term"].combine_chunks().dictionary_encode()
        sources = pc.index_in(counts["source"], value_set=totals["source"].combine_chunks()).to_numpy()
        columns = [RunColumn(shares(own, total, kept)) for own, total, kept in zip(
            clustered(terms.indices.to_numpy(), sources, counts["n"].to_numpy(), len(names), len(terms.dictionary)),
            totals["n"].to_pylist(), totals["kept"].to_pylist(), strict=True)]
    for a in range(len(names)):
        for b in range(a):
            value = columns[a].difference(columns[b]) if len(counts) else 0
            rows += [(names[a], names[b], value), (names[b], names[a], value)]
    lang = table["lang"][0].as_py()
    return pa.table({"lang": pa.array([lang] * len(rows), pa.string()), "source": pa.array([r[0] for r in rows], pa.string()),
                     "item": pa.array([r[1] for r in rows], pa.string()), "value": pa.array([r[2] for r in rows], pa.int64())})


def compare_sources(docs: DataFrame, least: int = LEAST_DOCUMENTS, listed: int = LISTED) -> DataFrame:
    """What sets each source of a language apart: its distance to the others, and the terms it has more of.

    ``docs`` needs ``text``, ``lang`` and ``source``; null counts as empty text in
    all three. Terms are runs of letters and of characters beyond ASCII, with A to
    Z lower-cased; those in at least ``least`` documents of the language count. Every source
    has each term with a smoothed probability p, and two probabilities differ by
    (p - q) ** 2 // (p + q). All numbers are whole and exact.

    A source's counts over all terms are one column. Terms are sorted so that equal
    counts meet, columns are kept as runs, and two sources are compared run by
    run. Terms are dealt over tasks by hash, so that no task holds a whole
    vocabulary. Only the number of counts reaches the driver.

    Returns lang, source, part, item, value and rank (from 1, by value, then item).
    Part ``pair`` has the sum of the differences to each other source of the language, ``term``
    the ``listed`` terms whose probability exceeds the language's by most. An
    empty table gives no rows; repeated rows count again.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")])
    counts = written(docs.mapInArrow(_counted, "lang string, source string, term string, n long, docs long")
                     .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "term-counts")
    terms = written(counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"))
                    .where(F.col("docs") >= least).drop("docs"), "terms")
    counts = written(counts.drop("docs").join(terms, ["lang", "term"]), "kept-counts")
    langs = terms.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("lang_n").alias("lang_total"))
    groups = written(docs.select("lang", "source").distinct()
                     .join(counts.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
                     .join(langs, "lang", "left").na.fill(0), "sources")

    p, q = share(F.col("n"), F.col("total"), F.col("kept")), share(F.col("lang_n"), F.col("lang_total"), F.col("kept"))
    more = (counts.join(groups, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), p.alias("p"), q.alias("q")).where("p > q")
            .select("lang", "source", "item", F.expr("(p - q) * (p - q) div (p + q)").alias("value")))

    parts = 1 + counts.count() // TOGETHER
    dealt = counts.select("lang", F.pmod(F.xxhash64("term"), F.lit(parts)).alias("part"), "source", "term", "n", F.lit(None).cast("long").alias("kept"))
    totals = groups.select("lang", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("part"), "source",
                           F.lit(None).cast("string").alias("term"), F.col("total").alias("n"), "kept")
    pairs = (dealt.unionByName(totals).groupBy("lang", "part").applyInArrow(_compared, "lang string, source string, item string, value long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))

    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (pairs.withColumns({"part": F.lit("pair"), "rank": F.row_number().over(ranked)}).select(*columns)
            .unionByName(more.withColumns({"part": F.lit("term"), "rank": F.row_number().over(ranked)}).where(F.col("rank") <= listed).select(*columns)))
