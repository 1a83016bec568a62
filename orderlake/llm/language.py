"""Language identification by naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.tables import kept, local_table

#: Hash buckets of the n-grams.
BITS = 16
#: Characters taken at a time, to bound memory on very long texts.
PIECE = 1 << 19
#: Training documents at most; above it, a fixed hash of the id picks them in each language.
MOST_TRAINING = 50_000
#: Training documents of a language at least, if it has them.
LEAST_TRAINING = 20
UNKNOWN = "und"


def gram_buckets(text: str) -> Iterator[np.ndarray]:
    """Buckets of all n-grams of 1 to 3 characters of the lower-cased text, a piece at a time."""
    for start in range(0, len(text), PIECE):
        codes = np.frombuffer(text[start:start + PIECE + 2].lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        grams = codes
        for n in range(3):
            if n:
                grams = grams[:-1] * np.uint32(0x01000193) + codes[n:]
            yield (grams * np.uint32(0x9E3779B1) + np.uint32(n)) * np.uint32(0x85EBCA6B) >> np.uint32(32 - BITS)


class LanguageModel:
    """Log probabilities, one row per bucket and one column per language."""

    def __init__(self, languages: list[str], counts: np.ndarray, documents: np.ndarray):
        self.languages = languages
        smooth = counts + 0.5
        self.log = np.log(smooth / smooth.sum(axis=0)).astype(np.float32)
        self.prior = np.log(documents / documents.sum())

    def predict(self, text: str | None) -> tuple[str | None, float]:
        """The likeliest language and its posterior probability; (und, 0) for a text without letters."""
        if not any(map(str.isalpha, text or "")):
            return UNKNOWN, 0.0
        if not self.languages:
            return None, 0.0
        score = self.prior.copy()
        for buckets in gram_buckets(text):
            found, times = np.unique(buckets, return_counts=True)
            score += times @ self.log[found]
        best = int(score.argmax())
        return self.languages[best], float(1 / np.exp(np.clip(score - score[best], -700, 0)).sum())


def training_shares(sizes: dict[str, int], most: int) -> dict[str, float]:
    """Share of each language's documents to learn from: all of rare languages, equally many of the others."""
    left = level = most
    for k, size in enumerate(sorted(sizes.values())):
        level = max(left // (len(sizes) - k), LEAST_TRAINING)
        left -= min(size, level)
    return {lang: min(1.0, level / size) for lang, size in sizes.items()}


def fit_languages(docs: DataFrame, most: int = MOST_TRAINING) -> LanguageModel:
    """Learns from ``text`` and non-null ``lang``; ``doc_id`` only picks the rows when there are over ``most``."""
    labelled = docs.where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in docs.where("lang IS NOT NULL").groupBy("lang").count().collect()}
    shares = training_shares(sizes, most)
    if sum(sizes.values()) > most:
        limits = local_table(docs.sparkSession, [(lang, int(share * (1 << 40))) for lang, share in shares.items()], {"lang": pa.string(), "below": pa.int64()})
        labelled = (labelled.select("doc_id", "lang", "text").join(F.broadcast(limits), "lang")
                    .where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) < F.col("below")))
    rows = (labelled.select("lang", "text").mapInPandas(_counted, "lang string, bucket int, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(rows["lang"].unique())
    counts, documents = np.zeros((1 << BITS, len(languages))), np.ones(len(languages))
    for k, lang in enumerate(languages):
        own = rows[rows["lang"] == lang]
        grams = own[own["bucket"] >= 0]
        counts[grams["bucket"], k] = grams["n"]
        documents[k] = own.loc[own["bucket"] < 0, "n"].sum() / shares[lang]
    return LanguageModel(languages, counts, documents)


def _counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per language, how often each bucket occurs; bucket -1 counts the documents."""
    counts: dict[str, np.ndarray] = {}
    documents: dict[str, int] = {}
    for frame in frames:
        for lang, text in zip(frame["lang"], frame["text"], strict=True):
            documents[lang] = documents.get(lang, 0) + 1
            own = counts.setdefault(lang, np.zeros(1 << BITS, np.int64))
            for buckets in gram_buckets(text):
                found, times = np.unique(buckets, return_counts=True)
                own[found] += times
    for lang, own in counts.items():
        found = np.flatnonzero(own)
        yield pd.DataFrame({"lang": lang, "bucket": np.append(found, -1).astype("int32"), "n": np.append(own[found], documents[lang])})


def identify_languages(docs: DataFrame, training: Column | None = None, most: int = MOST_TRAINING) -> DataFrame:
    """Adds the predicted language of every whole text: lang_pred and score.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``. The model learns from the
    rows where ``training`` holds (all rows by default) and ``lang`` is not null,
    at most about ``most`` of them. The prediction sees the text only.

    lang_pred is a learned language, ``und`` when the text is null or has no
    letter, and null when no row is labelled. score is from 0 to 1. Columns of
    ``docs`` with the new names are replaced. Repeated rows stay, and an empty
    table gives an empty one.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit_languages(docs if training is None else docs.where(training), most))

    @F.pandas_udf("lang_pred string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        kept("languages", dict)
        return pd.DataFrame([model.value.predict(text) for text in texts], columns=["lang_pred", "score"])

    # Spark would copy a deterministic function into each filter on its result, and predict every text twice.
    return docs.withColumn("_found", predicted.asNondeterministic()("text")).withColumns(
        {"lang_pred": F.col("_found.lang_pred"), "score": F.col("_found.score")}).drop("_found")


def drop_unreadable(docs: DataFrame) -> DataFrame:
    """Documents in some language, with their columns; a missing ``lang`` is filled with the prediction.

    Texts that are null or hold no letter go.
    """
    found = identify_languages(docs).where(~F.col("lang_pred").eqNullSafe(UNKNOWN))
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)
