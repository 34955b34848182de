"""Reproducible shuffle of a corpus into shards of near-equal row counts.

Rows are numbered from 0, and a keyed Feistel permutation of the numbers gives each row
its place in the shuffled corpus. The place alone determines shard and slot, so any row
can be located, and any place traced back, without a stored table. All of it is built-in
Spark expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxledger.llm.text import stored

ROUNDS = 6
# Steps a place may need to walk back into range; see permuted().
MAX_WALK = 64
# monotonically_increasing_id() holds the partition above this bit and the row below it.
ROW_BITS = 33


def numbered(df: DataFrame, order: list[str], into: str = "row_number") -> DataFrame:
    """Number the rows of ``df`` from 0 without gaps, in the order of the columns ``order``.

    The rows are range-partitioned and sorted, and each partition's row count shifts the
    numbers of the later ones, so no task sees more than its own range. Equal rows are
    spread by their position in the input and numbered in any order.
    """
    spread = df.withColumn("__at", F.monotonically_increasing_id())
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = spread.repartitionByRange(parts, *order, "__at").sortWithinPartitions(*order, "__at")
    kept = stored(ordered.withColumn("__at", F.monotonically_increasing_id()), "numbered")
    part = F.shiftright("__at", ROW_BITS)
    sizes = {r["part"]: r["n"] for r in kept.groupBy(part.alias("part")).agg(F.count("*").alias("n")).collect()}
    offsets, total = [], 0
    for p in range(max(sizes, default=-1) + 1):
        offsets.append(total)
        total += sizes.get(p, 0)
    within = F.col("__at") - F.shiftleft(part, ROW_BITS)
    start = F.element_at(F.array(*map(F.lit, offsets or [0])), part.cast("int") + 1)
    return kept.withColumn(into, (start + within).cast("long")).drop("__at")


def permuted(number: Column, total: int, key: int = 0) -> Column:
    """The place of ``number`` in a permutation of 0 to ``total`` - 1 that ``key`` selects.

    The numbers form a grid of ``a`` x ``b`` cells, just over ``total`` of them. Each
    Feistel round shifts one coordinate by a hash of the other, which permutes the cells.
    A place outside the range is permuted again until it falls inside (cycle walking). At
    most ``a`` cells lie outside, so a walk takes at most ``a`` + 1 steps; for large
    tables, a walk of over ``MAX_WALK`` steps has a probability below 2**-384 and raises an
    error.
    """
    a = max(1, math.isqrt(max(0, total - 1)) + 1)
    b = max(1, -(-total // a))

    def once(x: Column) -> Column:
        # One struct per round, so that each coordinate is computed once.
        rounds = F.aggregate(
            F.array(*[F.lit(r) for r in range(ROUNDS)]),
            F.struct(F.floor(x / b).cast("long").alias("l"), (x % b).cast("long").alias("r")),
            lambda s, r: F.when(
                r % 2 == 0,
                F.struct(F.pmod(s["l"] + F.pmod(F.xxhash64(F.lit(key), r, s["r"]), F.lit(a)), F.lit(a)).cast("long").alias("l"), s["r"].alias("r")),
            ).otherwise(
                F.struct(s["l"].alias("l"), F.pmod(s["r"] + F.pmod(F.xxhash64(F.lit(key), r, s["l"]), F.lit(b)), F.lit(b)).cast("long").alias("r"))
            ),
            lambda s: s["l"] * b + s["r"],
        )
        return rounds.cast("long")

    walked = F.aggregate(F.sequence(F.lit(0), F.lit(MAX_WALK)), once(number), lambda x, _: F.when(x < total, x).otherwise(once(x)))
    # Only the few numbers that land outside take the loop.
    place = F.when(once(number) < total, once(number)).otherwise(walked)
    return F.when(place < total, place).otherwise(F.raise_error(F.lit("no place found; choose another key")).cast("long"))


def shuffled_shards(df: DataFrame, order: list[str], n_shards: int = 8, key: int = 0) -> DataFrame:
    """Add ``shard`` (0 to ``n_shards`` - 1) and ``slot`` (from 0 within the shard, no gaps).

    Shards differ by one row at most. ``order`` numbers the rows, so equal tables shuffle
    alike however their files are cut; nulls come first, and rows equal in all of ``order``
    may swap places. An empty table gives an empty one. Columns named ``shard`` or ``slot``
    are replaced.
    """
    rows = numbered(df.drop("shard", "slot"), order, into="__number")
    place = permuted(F.col("__number"), rows.count(), key)
    return (
        rows.withColumn("__place", place)
        .withColumns({"shard": (F.col("__place") % n_shards).cast("int"), "slot": F.floor(F.col("__place") / n_shards).cast("long")})
        .drop("__number", "__place")
    )
