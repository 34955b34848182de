"""Quality score from statistics of a text, by a kernel model fitted in closed form.

Random Fourier features turn ridge regression into one with a Gaussian kernel. Its normal
equations are sums over rows, so tasks add them up and the driver solves one small system.
Isotonic regression on rows kept out of the fit turns the model's output into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.llm.sampling import labelled_sample
from rxledger.llm.text import stored

_CLASSES = (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\n\x0b\x0c\r", b".,;:!?'\"()-", b"#*$%&|<>")
_CLASS_OF = np.full(256, len(_CLASSES), np.uint8)
for _i, _chars in enumerate(_CLASSES):
    _CLASS_OF[list(_chars)] = _i
N_STATISTICS = len(_CLASSES) + 1 + 7


def text_statistics(text: str | None) -> np.ndarray:
    """Character shares by class, length, word lengths, and how much words, pairs and lines repeat."""
    raw = (text or "").encode("utf-8")
    words, lines = raw.split(), [x for x in raw.split(b"\n") if x.strip()]
    shares = np.bincount(_CLASS_OF[np.frombuffer(raw, np.uint8)], minlength=len(_CLASSES) + 1) / max(1, len(raw))
    n = max(1, len(words))
    short = sum(len(w) < 4 for w in words)
    rest = [np.log1p(len(words)), sum(map(len, words)) / n / 10, short / n, len(set(words)) / n, len(set(zip(words, words[1:]))) / n, len(set(lines)) / max(1, len(lines)), np.log1p(n / max(1, len(lines)))]
    return np.concatenate([shares, rest])


@dataclass(frozen=True)
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw: np.ndarray  # isotonic steps: model output ...
    probability: np.ndarray  # ... and the share of good texts there

    def features(self, statistics: np.ndarray) -> np.ndarray:
        x = (statistics - self.mean) / self.scale
        waves = np.sqrt(2 / len(self.phases)) * np.cos(x @ self.frequencies + self.phases)
        return np.hstack([waves, np.ones((len(x), 1))])

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.features(statistics) @ self.weights, self.raw, self.probability)


def isotonic(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The non-decreasing fit of ``y`` over ``x`` by pooling neighbours: mean ``x`` and value of each pool."""
    pools: list[list[float]] = []
    for a, b in sorted(zip(x, y, strict=True)):
        pools.append([a, b, 1])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [p + q for p, q in zip(pools[-1], last, strict=True)]
    sums = np.array(pools)
    return sums[:, 0] / sums[:, 2], sums[:, 1] / sums[:, 2]


def _stack(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()) if len(column) else np.zeros((0, N_STATISTICS))


def train_quality_model(
    docs: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id", text: str = "text",
    max_rows: int = 20_000, waves: int = 256, ridge: float = 1e-3, tasks: int = 8, seed: int = 7,
) -> QualityModel:
    """Fit on about ``max_rows`` labelled texts (label 1: good, 0: bad).

    A fifth of them calibrates the probabilities. Without labelled rows every text scores
    one half.
    """

    @F.pandas_udf("array<double>")
    def statistics(texts: pd.Series) -> pd.Series:
        return pd.Series([text_statistics(t) for t in texts])

    sample = labelled_sample(docs, labels, label, max_rows, key, text)
    rows = stored(sample.select("label", statistics("text").alias("x"), (F.pmod(F.xxhash64("key", F.lit("calibrate")), F.lit(5)) == 0).alias("held")), "quality-sample")
    moments = rows.select(F.posexplode("x").alias("i", "v")).groupBy("i").agg(F.avg("v").alias("mean"), F.stddev_pop("v").alias("scale")).orderBy("i").collect()
    random = np.random.default_rng(seed)
    mean = np.array([m["mean"] for m in moments]) if moments else np.zeros(N_STATISTICS)
    scale = np.array([m["scale"] or 1.0 for m in moments]) if moments else np.ones(N_STATISTICS)
    model = QualityModel(
        mean, scale, random.normal(size=(N_STATISTICS, waves)) / np.sqrt(N_STATISTICS), random.uniform(0, 2 * np.pi, waves), np.zeros(waves + 1), np.zeros(1), np.full(1, 0.5)
    )
    if not moments:
        return model

    def normal_equations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((waves + 1, waves + 2))
        for batch in batches:
            z = model.features(_stack(batch["x"]))
            total += z.T @ np.column_stack([z, batch["label"]])
        yield pd.DataFrame({"sums": [total.tobytes()]})

    # At most ``tasks`` small matrices reach the driver.
    parts = rows.where("not held").select("x", "label").repartition(tasks).mapInPandas(normal_equations, "sums binary").collect()
    total = sum(np.frombuffer(p["sums"]).reshape(waves + 1, waves + 2) for p in parts)
    n = max(1.0, total[-1, -2])
    weights = np.linalg.solve(total[:, :-1] + ridge * n * np.eye(waves + 1) / waves, total[:, -1])
    held = rows.where("held").select("x", "label").toPandas()
    if held.empty:
        held = rows.select("x", "label").toPandas()
    raw, probability = isotonic(model.features(_stack(held["x"])) @ weights, held["label"].to_numpy())
    return QualityModel(mean, scale, model.frequencies, model.phases, weights, raw, probability)


def score_quality(df: DataFrame, model: QualityModel, text: str = "text", into: str = "quality_score") -> DataFrame:
    """Add ``into``, the probability that each text is good, from 0 to 1.

    Only the text counts; null reads as empty, and empty texts are scored like any other. A
    column named ``into`` is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(shared.value.score(np.array([text_statistics(t) for t in texts]).reshape(-1, N_STATISTICS)))

    return df.withColumn(into, score(text))
