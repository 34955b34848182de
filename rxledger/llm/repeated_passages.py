"""Remove long passages that repeat across documents, and keep their first occurrence.

A passage repeats when a window of ``min_words`` consecutive words also starts in a document
with a smaller id. Windows are not compared one by one. Each is assigned to its anchor, the
short word sequence in it with the smallest hash, so equal windows share their anchor. Only
text around anchors that several documents share is looked at more closely.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.llm.text import byte_words, stored
from rxledger.llm.word_hashes import WordHashes, hash_filter, may_hold

# Words of an anchor.
ANCHOR = 8


def anchored_runs(hashes: WordHashes, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows with the same anchor: first and last window, hash of the
    anchor, and hash of all words the run covers."""
    size = min(ANCHOR, min_words)
    if hashes.count < min_words:
        return (np.zeros(0, np.int64),) * 4
    grams = hashes.windows(size)
    views = np.lib.stride_tricks.sliding_window_view(grams, min_words - size + 1)
    at = views.argmin(1) + np.arange(len(views))
    first = np.flatnonzero(np.diff(at, prepend=-1))
    last = np.append(first[1:], len(at)) - 1
    return first, last, grams[at[first]], hashes.of(first, last + min_words)


def _runs(min_words: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for text in batch["text"]:
                _, _, anchor, run = anchored_runs(WordHashes(byte_words(text)), min_words)
                found.append(np.unique(np.column_stack([anchor, run]), axis=0))
            sizes = [len(f) for f in found]
            flat = np.concatenate([*found, np.zeros((0, 2), np.int64)])
            yield pd.DataFrame({"id": batch["id"].repeat(sizes).to_numpy(), "anchor": flat[:, 0], "run": flat[:, 1]})

    return runs


def repeated_hashes(df: DataFrame, key: str, text: str, min_words: int) -> DataFrame:
    """For each id, the hashes of its runs and windows that an earlier document holds: ``id``, ``hash``."""
    docs = df.select(F.col(key).alias("id"), F.col(text).alias("text")).where("id is not null and text is not null")
    id_type = docs.schema["id"].dataType.simpleString()
    runs = stored(docs.mapInPandas(_runs(min_words), f"id {id_type}, anchor long, run long"), "passage-runs")
    shared = stored(
        runs.groupBy("anchor").agg(F.min("id").alias("a"), F.max("id").alias("b"), (F.min("run") < F.max("run")).alias("mixed")).where("a < b").select("anchor", "mixed"), "passage-anchors"
    )
    near = stored(runs.join(shared, "anchor"), "passage-candidates")
    first = stored(near.groupBy("anchor", "run", "mixed").agg(F.min("id").alias("first")), "passage-firsts")
    # A run that an earlier document holds in full needs no closer look.
    whole = near.join(first, ["anchor", "run"]).where("first < id").select("id", F.col("run").alias("hash"))

    # Runs that differ around the same anchor may still share windows. The first document of
    # each such run stands for all that hold it.
    place = F.xxhash64("id").bitwiseXOR(F.col("run"))
    open_runs = first.where("mixed").select(F.col("first").alias("id"), "run").distinct().withColumn("place", place)
    wanted = docs.sparkSession.sparkContext.broadcast(hash_filter(open_runs, "place"))

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, found = [], [np.zeros((0, 2), np.int64)]
            for i, salt, text in zip(batch["id"], batch["salt"], batch["text"], strict=True):
                hashes = WordHashes(byte_words(text))
                start, last, _, run = anchored_runs(hashes, min_words)
                use = may_hold(wanted.value, run ^ salt)
                if use.any():
                    sizes = (last - start + 1)[use]
                    at = np.repeat(start[use] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                    pairs = np.unique(np.column_stack([np.repeat(run[use], sizes), hashes.of(at, at + min_words)]), axis=0)
                    ids += [i] * len(pairs)
                    found.append(pairs)
            flat = np.concatenate(found)
            yield pd.DataFrame({"id": pd.Series(ids, dtype=batch["id"].dtype), "run": flat[:, 0], "window": flat[:, 1]})

    salted = docs.select("id", F.xxhash64("id").alias("salt"), "text")
    seen = salted.mapInPandas(windows, f"id {id_type}, run long, window long")
    seen = stored(seen.join(open_runs.select("id", "run"), ["id", "run"], "left_semi").select("id", "window").distinct(), "passage-windows")
    earliest = stored(seen.groupBy("window").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last").select("window", "first"), "window-firsts")
    partial = seen.join(earliest, "window").where("first < id").select("id", F.col("window").alias("hash"))
    return whole.unionByName(partial)


def cut_passages(text: str | None, repeated: np.ndarray | None, min_words: int) -> tuple[str, int, int]:
    """The words of ``text`` outside of ``repeated`` runs and windows, their number before, and how many went."""
    words = byte_words(text)
    if repeated is None or not len(repeated):
        return b" ".join(words).decode("utf-8"), len(words), 0
    hashes = WordHashes(words)
    first, last, _, run = anchored_runs(hashes, min_words)
    edge = np.zeros(len(words) + 1, np.int64)
    hit = np.isin(run, repeated)
    np.add.at(edge, first[hit], 1)
    np.add.at(edge, last[hit] + min_words, -1)
    start = np.flatnonzero(np.isin(hashes.windows(min_words), repeated))
    np.add.at(edge, start, 1)
    np.add.at(edge, start + min_words, -1)
    gone = np.cumsum(edge[:-1]) > 0
    return b" ".join(w for w, g in zip(words, gone, strict=True) if not g).decode("utf-8"), len(words), int(gone.sum())


def remove_repeated_passages(df: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = 50, into: str = "passages") -> DataFrame:
    """Add the struct ``into``: ``kept`` (the remaining words joined by one space), ``n_words``
    before, and ``n_removed``.

    Every word inside a window of ``min_words`` words that also starts in a document with a
    smaller ``key`` goes; windows are judged on the input, not on what is left. Rows with
    the same key do not remove each other's words. Null texts have no words, and rows with a
    null key keep all of theirs. A column named ``into`` is replaced.
    """
    marks = repeated_hashes(df, key, text, min_words).groupBy("id").agg(F.collect_set("hash").alias("__repeated")).withColumnRenamed("id", "__id")

    @F.pandas_udf("kept string, n_words long, n_removed long")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, repeated in batches:
            yield pd.DataFrame([cut_passages(t, r, min_words) for t, r in zip(texts, repeated, strict=True)], columns=["kept", "n_words", "n_removed"])

    joined = df.join(marks, F.col(key) == F.col("__id"), "left").drop("__id")
    return joined.withColumn(into, cut(F.col(text), F.col("__repeated"))).drop("__repeated")
