"""Pack documents into training sequences of several permitted lengths.

Best fit: each piece goes to the open sequence that it fills best. If none has room, a new
one is opened in the length that costs least per token, and in the end every sequence shrinks
to the shortest permitted length that holds its contents.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.llm.text import stored

SIZES = (512, 1024, 2048, 4096)
# Pieces packed together in one task.
GROUP_ROWS = 5_000


def sequence_cost(size: int) -> float:
    """Relative cost of training on one sequence: a fixed part, a linear one, and attention."""
    return 32 + size + size * size / 16_384


def best_fit(lengths: np.ndarray, sizes: tuple[int, ...] = SIZES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin, offset and bin size for each length; no length may exceed the largest size.

    Longer pieces come first. Pieces of length 0 take no room and get bin -1.
    """
    sizes = tuple(sorted(sizes))
    bins, offsets = np.full(len(lengths), -1, np.int64), np.zeros(len(lengths), np.int64)
    room: list[tuple[int, int]] = []  # (free tokens, bin), ascending
    filled: list[int] = []
    rest = int(lengths.sum())
    for i in np.argsort(-lengths, kind="stable"):
        length = int(lengths[i])
        if not length:
            break
        k = bisect_left(room, (length, -1))
        if k < len(room):
            free, b = room.pop(k)
        else:
            # What is still to come can fill at most ``rest`` tokens of a new bin.
            free = min((s for s in sizes if s >= length), key=lambda s: (sequence_cost(s) / min(s, rest), s))
            b = len(filled)
            filled.append(0)
        bins[i], offsets[i] = b, filled[b]
        filled[b] += length
        rest -= length
        if free > length:
            insort(room, (free - length, b))
    shrunk = np.array([sizes[bisect_left(sizes, f)] for f in filled] or [0])
    return bins, offsets, np.where(bins >= 0, shrunk[bins], 0)


def pack_sequences(df: DataFrame, key: str, length: str, sizes: tuple[int, ...] = SIZES, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Assign every token of every row to a sequence.

    Returns ``key``, ``piece`` (from 0), ``start`` and ``length`` of the piece within the row,
    ``sequence``, ``sequence_size`` and ``offset`` of the piece in it. Rows longer than the largest
    size are cut into pieces of that size and a rest. Rows of length 0, below it or null give
    one piece of length 0 without a sequence. Pieces are dealt by hash into groups of about
    ``group_rows``, which are packed side by side, so no task grows with the table. Repeated
    keys are packed like any others; all other columns are dropped.
    """
    largest = max(sizes)
    tokens = F.greatest(F.coalesce(F.col(length), F.lit(0)), F.lit(0)).cast("long")
    rows = df.select(F.col(key).alias("key"), tokens.alias("tokens"), F.monotonically_increasing_id().alias("at"))
    pieces = rows.select("*", F.posexplode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("tokens") - 1, F.lit(0)), F.lit(largest).cast("long"))).alias("piece", "start"))
    pieces = stored(pieces.withColumn("length", F.least(F.col("tokens") - F.col("start"), F.lit(largest))).drop("tokens"), "pieces")
    groups = max(1, -(-pieces.count() // group_rows))

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["at", "piece"], ignore_index=True)
        bins, offsets, capacity = best_fit(rows["length"].to_numpy(), sizes)
        placed = bins >= 0
        return rows[["key", "piece", "start", "length"]].assign(
            sequence=(rows["group"] * (1 << 32) + bins).astype("Int64").where(placed),
            sequence_size=capacity,
            offset=offsets,
        )

    kind = df.schema[key].dataType.simpleString()
    grouped = pieces.withColumn("group", F.pmod(F.xxhash64("at", "piece"), F.lit(groups)))
    packed = grouped.groupBy("group").applyInPandas(pack, f"key {kind}, piece int, start long, length long, sequence long, sequence_size long, offset long")
    return packed.withColumnRenamed("key", key)
