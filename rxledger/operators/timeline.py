"""Claims over time: daily volume, weekly fills, and late rows per delivered file."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxledger.functions import exact_sum, epoch_micros, is_valid, month_start, unit_price, week_start
from rxledger.operators.reversals import first_reversals, join_on_claim_id
from rxledger.operators.validity import counted_claims
from rxledger.session import bounded_broadcast, reliable_checkpoint


def daily_claim_volume(claims: DataFrame) -> DataFrame:
    """Per calendar day of claim time: rows, valid and invalid rows, distinct ids and pharmacies, valid price total."""
    ok = is_valid()
    return claims.groupBy(F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(ok).alias("valid_rows"),
        F.count_if(~ok).alias("invalid_rows"),
        F.count_distinct("id").alias("distinct_ids"),
        F.count_distinct("npi").alias("distinct_pharmacies"),
        F.coalesce(exact_sum(F.when(ok, F.col("price"))), F.lit(0.0))
        .cast("double")
        .alias("total_price"),
    )


def weekly_drug_fills(claims: DataFrame) -> DataFrame:
    """Per drug and ISO week (its Monday): valid claims, quantity and price sums, unit price.

    Late rows count in the week of their own timestamp; reversals are ignored.
    """
    rows = claims.where(is_valid() & F.col("timestamp").isNotNull())
    weekly = rows.groupBy("ndc", week_start("timestamp").alias("week")).agg(
        F.count(F.lit(1)).alias("claims"),
        exact_sum("quantity").alias("sum_qty"),
        exact_sum("price").alias("total_price"),
    )
    return finish_weekly(weekly)


def finish_weekly(weekly: DataFrame) -> DataFrame:
    """Final columns of weekly fills from sums."""
    return weekly.select(
        "ndc",
        "week",
        F.col("claims").cast("long").alias("claims"),
        F.col("sum_qty").cast("double").alias("sum_qty"),
        F.col("total_price").cast("double").alias("total_price"),
        unit_price("total_price", "sum_qty", rounded=False).alias("unit_price"),
    )


def late_arrivals_by_file(claims: DataFrame, lag_seconds: int = 86_400, partitions: int = 64) -> DataFrame:
    """Per delivered file (in byte order of its name): its time range, the latest time of
    all earlier files, and how many of its rows are more than ``lag_seconds`` older.

    The running maximum over files is a distributed prefix scan: the per-file table
    is range-partitioned by file name, each partition computes its own running
    maximum, and a summary of at most ``partitions`` rows carries the maximum of all
    earlier partitions forward.
    """
    stats = claims.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"), F.min("timestamp").alias("min_ts"), F.max("timestamp").alias("max_ts")
    )
    ranged = reliable_checkpoint(
        stats.repartitionByRange(partitions, "source_file").withColumn("_part", F.spark_partition_id())
    )
    earlier_in_part = Window.partitionBy("_part").orderBy("source_file").rowsBetween(Window.unboundedPreceding, -1)
    within = ranged.withColumn("_prior_in_part", F.max("max_ts").over(earlier_in_part))
    part_max = ranged.groupBy("_part").agg(F.max("max_ts").alias("_part_max"))
    # One row per range partition, so this window is bounded by ``partitions``.
    earlier_parts = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = part_max.select("_part", F.max("_part_max").over(earlier_parts).alias("_prior_parts"))
    files = within.join(F.broadcast(carried), "_part").select(
        "source_file",
        "rows",
        "min_ts",
        "max_ts",
        F.greatest("_prior_in_part", "_prior_parts").alias("prior_max"),
    )
    files = reliable_checkpoint(files)
    too_old = (epoch_micros("prior_max") - epoch_micros("timestamp")) > F.lit(lag_seconds * 1_000_000)
    late = (
        claims.select("source_file", "timestamp")
        .join(bounded_broadcast(files.select("source_file", "prior_max")), "source_file")
        .where(too_old)
        .groupBy("source_file")
        .agg(F.count(F.lit(1)).alias("late_rows"))
    )
    return files.join(late, "source_file", "left").select(
        "source_file", "rows", "min_ts", "max_ts", "prior_max", F.coalesce("late_rows", F.lit(0)).alias("late_rows")
    )


def reversal_development(claims: DataFrame, reversals: DataFrame, directory: DataFrame) -> DataFrame:
    """Per month of counted claims: how many were reversed so many months later, and for how much.

    ``cum_price`` adds up a month's reversed prices to that point, and ``cum_share`` divides it by
    the prices of all the month's counted claims. The earliest timed reversal counts; one before
    its claim's month gives a negative number of months.
    """
    counted = counted_claims(claims, directory).where(F.col("timestamp").isNotNull()).select("id", "timestamp", "price")
    months = lambda c: F.year(c) * 12 + F.month(c)
    rows = join_on_claim_id(counted, first_reversals(reversals), "left")
    totals = rows.groupBy(month_start("timestamp").alias("claim_month"), (months("reversed_at") - months("timestamp")).alias("months_later")).agg(
        F.count("*").alias("reversed_claims"), exact_sum("price").alias("total")
    )
    # Claims without a reversal have no months_later; they only count in the month's total.
    month = Window.partitionBy("claim_month").orderBy(F.asc_nulls_last("months_later"))
    whole = month.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    summed = totals.withColumn("so_far", F.sum("total").over(month)).withColumn("all", F.sum("total").over(whole)).where(F.col("months_later").isNotNull())
    return summed.select(
        "claim_month",
        "months_later",
        "reversed_claims",
        F.col("total").cast("double").alias("reversed_price"),
        F.col("so_far").cast("double").alias("cum_price"),
        unit_price("so_far", "all", rounded=False).alias("cum_share"),
    )
