"""Language identification by naive Bayes over hashed character n-grams.

Counts of a bounded sample of labelled texts give a matrix of log-probabilities, one row
per hashed n-gram and one column per language. It is small enough for every task, which
sums the rows of a text's n-grams in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
BUCKETS = 1 << 15
ORDERS = (1, 2, 3)
# Longer texts are read in pieces of so many characters.
PIECE = 1 << 20


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    log_prior: np.ndarray
    log_probability: np.ndarray  # buckets x languages


def ngram_buckets(text: str) -> Iterator[np.ndarray]:
    """Buckets of all character n-grams of ``text`` in lower case, padded with a space on each side."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    step = PIECE - max(ORDERS) + 1
    for start in range(0, max(1, len(codes) - max(ORDERS) + 1), step):
        piece = codes[start : start + PIECE]
        rolled = np.zeros(len(piece), np.uint32)
        for n in range(1, max(ORDERS) + 1):
            if len(piece) < n:
                break
            rolled = (rolled[: len(piece) - n + 1] * np.uint32(0x01000193)) ^ (piece[n - 1 :] * np.uint32(0x9E3779B1))
            if n in ORDERS:
                yield (rolled ^ np.uint32(n * 0x01234567)) * np.uint32(0xC2B2AE35) >> np.uint32(32 - 15)


def _counts(languages: list[str]):
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros((len(languages), BUCKETS), np.int64)
        docs = np.zeros(len(languages), np.int64)
        at = {name: i for i, name in enumerate(languages)}
        for rows in batches:
            for text, lang in zip(rows["text"], rows["lang"], strict=True):
                docs[at[lang]] += 1
                for buckets in ngram_buckets(text or ""):
                    totals[at[lang]] += np.bincount(buckets, minlength=BUCKETS)
        yield pd.DataFrame({"lang": languages, "docs": docs, "counts": [row.tobytes() for row in totals]})

    return count


def train_language_model(
    labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", max_rows: int = 20_000, tasks: int = 8
) -> LanguageModel:
    """Fit the model on about ``max_rows`` rows with a language, drawn by a hash of ``key``.

    Each language gets an equal part of ``max_rows``, or all its rows if they are fewer.
    Rows without text or language teach nothing. No labelled row gives a model without
    languages.
    """
    rows = labelled.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros(0), np.zeros((BUCKETS, 0)))
    share = F.create_map(*[F.lit(x) for name, n in sizes.items() for x in (name, min(1.0, max_rows / len(sizes) / n))])
    draw = F.pmod(F.xxhash64("key", F.lit("language sample")), F.lit(1 << 30)) < F.element_at(share, F.col("lang")) * (1 << 30)
    counted = rows.where(draw).select("text", "lang").repartition(tasks).mapInPandas(_counts(languages), "lang string, docs long, counts binary")
    docs, totals = np.zeros(len(languages)), np.zeros((len(languages), BUCKETS))
    for name, n, counts in counted.toLocalIterator():
        docs[languages.index(name)] += n
        totals[languages.index(name)] += np.frombuffer(counts, np.int64)
    smooth = totals + 0.1
    return LanguageModel(languages, np.log((docs + 1) / (docs + 1).sum()), np.log(smooth / smooth.sum(1, keepdims=True)).T.astype(np.float32))


def score_text(text: str | None, model: LanguageModel) -> tuple[str, float]:
    """The likeliest language of the whole text and its probability among the languages.

    A text without letters, or a model without languages, gives ``und`` and 0. Ties go to
    the first language in alphabetical order.
    """
    if not text or not model.languages or not any(map(str.isalpha, text)):
        return UNDETERMINED, 0.0
    total = model.log_prior.copy()
    for buckets in ngram_buckets(text):
        total += model.log_probability[buckets].sum(0, dtype=np.float64)
    odds = np.exp(total - total.max())
    best = int(total.argmax())
    return model.languages[best], float(odds[best] / odds.sum())


def identify_language(df: DataFrame, model: LanguageModel, text: str = "text", into: str = "language") -> DataFrame:
    """Add the struct ``into`` with ``lang`` and ``score`` for every text; see :func:`score_text`.

    Only the text counts. A column named ``into`` is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([score_text(t, shared.value) for t in texts], columns=["lang", "score"])

    return df.withColumn(into, predict(text))
