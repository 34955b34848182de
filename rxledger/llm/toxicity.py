"""Severity of abusive language by cumulative-link ordinal regression on words.

One weight per word moves a text along a single scale, and ordered thresholds cut the scale
into grades. All grades share the weights, so the few severe examples also learn from the
mild ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.llm.sampling import labelled_sample
from rxledger.llm.text import stored

GRADES = 4
_WORD = re.compile(r"[^\W\d_]+")


def word_set(text: str | None) -> set[str]:
    """Distinct lower-case runs of letters."""
    return set(_WORD.findall(text.lower())) if text else set()


@dataclass(frozen=True)
class SeverityModel:
    weights: dict[str, float]
    thresholds: np.ndarray  # ascending, one fewer than grades

    def at_least(self, text: str | None) -> np.ndarray:
        """Probability of each grade from 1 on, or a higher one."""
        place = sum(self.weights[w] for w in sorted(word_set(text) & self.weights.keys()))
        return 1 / (1 + np.exp(np.clip(self.thresholds - place, -50, 50)))


def fit_cumulative_link(rows: list[list[int]], grades: np.ndarray, n_words: int, n_grades: int, steps: int = 400, l2: float = 2.0) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds of the proportional-odds model by gradient steps.

    ``rows`` holds the word numbers of each text, ``grades`` its grade from 0. The thresholds
    are the first one plus positive gaps, so they stay in order.
    """
    sizes = np.array([len(r) for r in rows])
    owner, word = np.repeat(np.arange(len(rows)), sizes), np.array([w for r in rows for w in r], dtype=np.int64)
    values = np.zeros(n_words + n_grades - 1)
    values[n_words] = 2.0
    first, second = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        weights, gaps = values[:n_words], np.exp(np.clip(values[n_words + 1 :], -10, 10))
        edges = np.concatenate([[-np.inf], values[n_words] + np.concatenate([[0.0], np.cumsum(gaps)]), [np.inf]])
        place = np.bincount(owner, weights[word], len(rows))
        below = 1 / (1 + np.exp(np.clip(place[:, None] - edges, -50, 50)))
        slope = below * (1 - below)
        lo, hi = np.take_along_axis(slope, grades[:, None], 1)[:, 0], np.take_along_axis(slope, grades[:, None] + 1, 1)[:, 0]
        chance = np.maximum(np.take_along_axis(below, grades[:, None] + 1, 1)[:, 0] - np.take_along_axis(below, grades[:, None], 1)[:, 0], 1e-12)
        by_place = (hi - lo) / chance  # of minus the log-likelihood
        by_edge = np.bincount(grades, lo / chance, n_grades + 1) - np.bincount(grades + 1, hi / chance, n_grades + 1)
        by_edge = by_edge[1:n_grades]
        later = np.cumsum(by_edge[::-1])[::-1]
        slopes = np.concatenate([np.bincount(word, by_place[owner], n_words) + l2 * weights, later[:1], later[1:] * gaps])
        first, second = 0.9 * first + 0.1 * slopes, 0.99 * second + 0.01 * slopes**2
        values -= 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return values[:n_words], values[n_words] + np.concatenate([[0.0], np.cumsum(np.exp(np.clip(values[n_words + 1 :], -10, 10)))])


def train_severity_model(
    docs: DataFrame, labels: DataFrame, label: str = "toxic", key: str = "doc_id", text: str = "text",
    max_rows: int = 20_000, max_words: int = 1_000, min_texts: int = 10,
) -> SeverityModel:
    """Fit on about ``max_rows`` labelled texts (0: clean, 1: toxic).

    The words most typical of either label, at most ``max_words``, are the features. Labels
    name no severity, so toxic texts are graded 1 to 3 by how many distinct abusive words
    they hold. Repeated texts count once. Without toxic or without clean rows, no text
    counts as toxic.
    """

    @F.pandas_udf("array<string>")
    def words(texts: pd.Series) -> pd.Series:
        return pd.Series([sorted(word_set(t)) for t in texts])

    sample = labelled_sample(docs, labels, label, max_rows, key, text).where("text is not null")
    rows = stored(sample.select((F.col("label") > 0).alias("toxic"), words("text").alias("words")).distinct(), "toxicity-sample")
    sizes = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    none = SeverityModel({}, np.full(GRADES - 1, 50.0))
    if len(sizes) < 2:
        return none
    # The gap between a word's shares in toxic and clean texts, in standard errors.
    seen = rows.select("toxic", F.explode("words").alias("word")).groupBy("word").agg(F.count_if("toxic").alias("bad"), F.count_if(~F.col("toxic")).alias("good"))
    bad, good, both = F.col("bad") / sizes[True], F.col("good") / sizes[False], (F.col("bad") + F.col("good")) / sum(sizes.values())
    spread = F.sqrt(both * (1.0 - both) * (1 / sizes[True] + 1 / sizes[False])) + 1e-9
    typical = seen.where(F.col("bad") + F.col("good") >= min_texts).select("word", "bad", "good", ((bad - good) / spread).alias("z"))
    chosen = typical.orderBy(F.desc(F.abs("z")), "word").limit(max_words).collect()
    if not chosen:
        return none
    at = {r["word"]: i for i, r in enumerate(chosen)}
    abusive = {i for i, r in enumerate(chosen) if r["z"] > 6 and r["bad"] / sizes[True] > 20 * r["good"] / sizes[False]}
    listed = F.array(*[F.lit(w) for w in at])
    found = rows.select("toxic", F.array_intersect("words", listed).alias("words")).toPandas()
    features = [[at[w] for w in ws] for ws in found["words"]]
    grades = np.array([min(GRADES - 1, max(1, len(abusive.intersection(f)))) if t else 0 for t, f in zip(found["toxic"], features, strict=True)])
    used = np.unique(grades)  # a grade without examples has no threshold of its own
    weights, edges = fit_cumulative_link(features, np.searchsorted(used, grades), len(at), len(used))
    thresholds = np.array([edges[np.searchsorted(used, g) - 1] if g <= used[-1] else 50.0 for g in range(1, GRADES)])
    return SeverityModel({w: float(weights[i]) for w, i in at.items()}, thresholds)


def grade_toxicity(df: DataFrame, model: SeverityModel, text: str = "text", into: str = "toxicity") -> DataFrame:
    """Add the struct ``into``: ``severity`` (expected grade, 0 to 3), ``grade`` (the likeliest
    by halves: how many grades are reached with a probability of one half) and ``toxic``
    (grade 1 or more).

    Null and empty texts hold no words and get the lowest severity. A column named ``into`` is
    replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("severity double, grade int, toxic boolean")
    def grade(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            reached = np.array([shared.value.at_least(t) for t in texts]).reshape(-1, GRADES - 1)
            grades = (reached >= 0.5).sum(1)
            yield pd.DataFrame({"severity": reached.sum(1), "grade": grades.astype("int32"), "toxic": grades > 0})

    return df.withColumn(into, grade(text))
