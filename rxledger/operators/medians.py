"""Exact per-group ranks and medians that never gather a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxledger.session import reliable_checkpoint


def running_counts_by(df: DataFrame, key: str, order: list[str], n: str, partitions: int | None = None) -> DataFrame:
    """Place rows of distinct ``(key, *order)`` in order within each key.

    Adds ``_first``, the sum of ``n`` over the key's rows earlier in ``order``;
    ``_after``, that plus the row's own ``n``; and ``_total``, the key's sum. The
    rows are range-partitioned by ``(key, *order)``, so even a key holding a third of
    all rows spreads over many tasks. Each partition computes running sums for the
    keys it holds; a per-key summary with at most one row per partition carries the
    sums of earlier partitions forward.
    """
    spark = df.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = reliable_checkpoint(df.repartitionByRange(parts, key, *order).withColumn("_part", F.spark_partition_id()))
    running = Window.partitionBy("_part", key).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn("_run", F.sum(n).over(running))
    per_part = ranged.groupBy(key, "_part").agg(F.sum(n).alias("_part_n"))
    earlier = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        key,
        "_part",
        F.coalesce(F.sum("_part_n").over(earlier), F.lit(0)).alias("_offset"),
        F.sum("_part_n").over(Window.partitionBy(key)).alias("_total"),
    )
    placed = local.join(offsets, [key, "_part"])
    return placed.select(
        *df.columns,
        (F.col("_offset") + F.col("_run") - F.col(n)).alias("_first"),
        (F.col("_offset") + F.col("_run")).alias("_after"),
        "_total",
    )


def exact_median_by(df: DataFrame, key: str, value: str, partitions: int | None = None) -> DataFrame:
    """``key, median``: the exact median of ``value`` per ``key`` (nulls ignored); the
    mean of the two middle values for an even count.

    The values are first reduced to distinct ``(key, value, count)`` rows and placed
    at their rank with :func:`running_counts_by`, which never gathers a key in one
    task. The two middle ranks are then picked out by a filter.
    """
    counts = (
        df.where(F.col(value).isNotNull())
        .groupBy(key, value)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    placed = running_counts_by(counts, key, [value], "_n", partitions)
    low_rank = F.floor((F.col("_total") - 1) / 2)
    high_rank = F.floor(F.col("_total") / 2)

    def covers(rank):
        return (F.col("_first") <= rank) & (rank < F.col("_after"))

    middle = placed.where(covers(low_rank) | covers(high_rank)).select(
        key,
        F.when(covers(low_rank), F.col(value)).alias("_low"),
        F.when(covers(high_rank), F.col(value)).alias("_high"),
    )
    return middle.groupBy(key).agg(((F.max("_low") + F.max("_high")) / 2).alias("median"))
