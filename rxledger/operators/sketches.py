"""Approximate per-drug statistics with stated error bounds.

Distinct counts use HyperLogLog sketches, which are near exact for small groups, and quantiles the Greenwald-Khanna
summary behind ``percentile_approx``; both merge partial sketches across
partitions, so a drug holding a third of all rows costs one sketch, not one task
full of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxledger.functions import is_valid, zero_normalized

# Base-2 logarithm of the registers of the distinct-count sketches. The relative standard
# deviation is 0.7 %, so a 5 % bound is seven standard deviations away.
DISTINCT_LG_REGISTERS = 14

# Rank accuracy of the quantile summary: ranks are off by at most rows / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_claims_per_drug(claims: DataFrame, lg_registers: int = DISTINCT_LG_REGISTERS) -> DataFrame:
    """Per drug: exact rows and the estimated number of distinct non-null claim ids."""
    return claims.groupBy("ndc").agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("id", lg_registers)).cast("double").alias("distinct_ids_est"),
    )


def approx_distinct_pharmacies_per_drug(claims: DataFrame, lg_registers: int = DISTINCT_LG_REGISTERS) -> DataFrame:
    """Per drug: exact rows and the estimated number of distinct non-null pharmacy ids."""
    return claims.groupBy("ndc").agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("npi", lg_registers)).cast("double").alias("pharmacies_est"),
    )


def approx_quantity_quantiles(claims: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per drug over valid claims: exact count and estimated median and 90th percentile quantity."""
    q = F.percentile_approx("quantity", [0.5, 0.9], accuracy)
    stats = claims.where(is_valid()).groupBy("ndc").agg(F.count(F.lit(1)).alias("claims"), q.alias("_q"))
    return stats.select("ndc", "claims", F.col("_q")[0].alias("q50"), F.col("_q")[1].alias("q90"))


def approx_top_quantities(claims: DataFrame, top_n: int = 5) -> DataFrame:
    """Per drug over valid claims, the ``top_n`` most frequent quantities with their counts.

    The distinct quantities of a drug are few, so counting them exactly with a
    partial aggregate is both cheaper than a frequency sketch and within any error
    bound; ties go to the smaller quantity.
    """
    counts = (
        claims.where(is_valid())
        .groupBy("ndc", zero_normalized("quantity").alias("quantity"))
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    order = Window.partitionBy("ndc").orderBy(F.col("cnt").desc(), F.col("quantity").asc())
    ranked = counts.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= top_n)
    return ranked.select("ndc", "quantity", F.col("cnt").cast("double").alias("cnt_est"))
