"""Bounded samples of labelled rows for fitting small models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """About ``max_rows`` texts with their label as ``key``, ``text``, ``label``, drawn by a hash of ``key``.

    The labels are counted and thinned first; what is left is small enough to broadcast,
    so the documents are not shuffled. Rows without key or label are left out.
    """
    marked = labels.select(F.col(key).alias("key"), F.col(label).cast("double").alias("label")).dropna()
    share = min(1.0, max_rows / max(1, marked.count()))
    drawn = marked.where(F.pmod(F.xxhash64("key", F.lit("sample")), F.lit(1 << 30)) < int(share * (1 << 30)))
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(drawn), "key")
