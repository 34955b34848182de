"""Prices across pharmacies and chains: cheapest chains, chain roll-ups, price outliers.

Chain membership comes from the directory's distinct ``(chain, npi)`` pairs; a
pharmacy in two chains counts in both. Claims are always reduced to one row per
pharmacy and drug (a partial aggregate) before they meet the directory, so the
per-drug windows rank at most one row per pharmacy and chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxledger.functions import exact_sum, is_valid, month_start, round_half_up_10, unit_price
from rxledger.operators.joins import join_salting_nulls
from rxledger.operators.medians import exact_median_by
from rxledger.operators.metrics import counted_with_reversals
from rxledger.operators.reversals import attach_reversal_counts
from rxledger.operators.validity import chain_memberships, known_pharmacy_claims, valid_claims



def _members(directory: DataFrame) -> DataFrame:
    """Distinct chain memberships with a chain name."""
    return chain_memberships(directory).where(F.col("chain").isNotNull() & F.col("npi").isNotNull())


def chain_price_list(metrics: DataFrame, directory: DataFrame) -> DataFrame:
    """Each pharmacy-drug unit price (rounded) paired with every chain of the pharmacy."""
    pairs = chain_memberships(directory).where(F.col("npi").isNotNull())
    priced = metrics.select("ndc", "npi", round_half_up_10("avg_price").alias("avg_price"))
    return priced.join(pairs, "npi").select("ndc", "npi", F.col("chain").alias("name"), "avg_price")


def first_per_price(price_list: DataFrame) -> DataFrame:
    """One pair per ``(ndc, avg_price)``: smallest npi, then smallest name; nulls first.

    All null prices of a drug form one group.
    """
    order = Window.partitionBy("ndc", "avg_price").orderBy(
        F.col("npi").asc_nulls_first(), F.col("name").asc_nulls_first()
    )
    ranked = price_list.withColumn("_rank", F.row_number().over(order))
    return ranked.where(F.col("_rank") <= 1).select("ndc", "npi", "name", "avg_price")


def lowest_prices_ranked(representatives: DataFrame, top_n: int = 2) -> DataFrame:
    """Per drug, the ``top_n`` lowest prices (null last), one row per rank."""
    order = Window.partitionBy("ndc").orderBy(
        F.col("avg_price").asc_nulls_last(), F.col("npi").asc_nulls_first(), F.col("name").asc_nulls_first()
    )
    ranked = representatives.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_n)
    return ranked.select("ndc", "rank", "name", "avg_price")


def nest_chains(ranked: DataFrame) -> DataFrame:
    """Per drug, ``chain``: the ranked ``{name, avg_price}`` records in rank order."""
    records = F.array_sort(F.collect_list(F.struct("rank", "name", "avg_price")))
    return ranked.groupBy("ndc").agg(
        F.transform(records, lambda r: F.struct(r["name"].alias("name"), r["avg_price"].alias("avg_price"))).alias(
            "chain"
        )
    )


def cheapest_chains(metrics: DataFrame, directory: DataFrame, top_n: int = 2) -> DataFrame:
    """Per drug, the ``top_n`` lowest pharmacy unit prices and the chain of each pharmacy.

    ``metrics`` is a claim-metrics table (fresh or stored). Equal prices collapse to
    one pharmacy-chain pair first, so equally cheap chains do not fill every slot.
    """
    return nest_chains(lowest_prices_ranked(first_per_price(chain_price_list(metrics, directory)), top_n))


def _chain_unit_prices(per_key: DataFrame, directory: DataFrame) -> DataFrame:
    """Quantity, price and unit price per drug and chain, from those per pharmacy and drug."""
    return (
        per_key.join(_members(directory), "npi")
        .groupBy("ndc", "chain")
        .agg(exact_sum("sum_qty").alias("sum_qty"), exact_sum("total_price").alias("total_price"))
        .withColumn("avg_price", unit_price("total_price", "sum_qty"))
    )


def cheapest_chain_averages(claims: DataFrame, reversals: DataFrame, directory: DataFrame, top_n: int = 2) -> DataFrame:
    """Per drug, the ``top_n`` chains with the lowest quantity-weighted unit price over all their pharmacies."""
    rows = counted_with_reversals(claims, reversals, directory, ["npi", "ndc"]).where(F.col("reversals") == 0)
    per_key = rows.groupBy("npi", "ndc").agg(
        exact_sum("quantity").alias("sum_qty"), exact_sum("price").alias("total_price")
    )
    per_chain = _chain_unit_prices(per_key, directory)
    order = Window.partitionBy("ndc").orderBy(F.col("avg_price").asc_nulls_last(), F.col("chain").asc())
    ranked = per_chain.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_n)
    return ranked.select("ndc", "rank", "chain", "avg_price")


def chain_switch_savings(claims: DataFrame, reversals: DataFrame, directory: DataFrame) -> DataFrame:
    """Per drug and chain, what its units cost and what they would cost at the drug's cheapest chain.

    Unit prices are weighted by quantity. Equally cheap chains tie to the smaller name; a drug
    without any finite unit price has no cheapest chain.
    """
    per_key = open_totals_by_key(claims, reversals, directory).where(F.col("ndc").isNotNull())
    per_chain = _chain_unit_prices(per_key, directory)
    priced = F.when(F.col("avg_price").isNotNull(), F.struct("avg_price", "chain"))
    best = per_chain.withColumn("_best", F.min(priced).over(Window.partitionBy("ndc")))
    return best.select(
        *per_chain.columns,
        F.col("_best.chain").alias("best_chain"),
        F.col("_best.avg_price").alias("best_price"),
        (F.col("sum_qty") * F.col("_best.avg_price")).alias("best_cost"),
    )


def open_totals_by_key(claims: DataFrame, reversals: DataFrame, directory: DataFrame) -> DataFrame:
    """Number, quantity and price of billable claims per pharmacy and drug."""
    rows = counted_with_reversals(claims, reversals, directory, ["npi", "ndc"]).where(F.col("reversals") == 0)
    return rows.groupBy("npi", "ndc").agg(
        F.count(F.lit(1)).alias("claims"),
        F.coalesce(exact_sum("quantity"), F.lit(0.0)).alias("sum_qty"),
        F.coalesce(exact_sum("price"), F.lit(0.0)).alias("total_price"),
    )


def chain_drug_price_rollup(claims: DataFrame, reversals: DataFrame, directory: DataFrame) -> DataFrame:
    """Fills and prices per chain and drug, a subtotal per chain and one grand total.

    Population: valid, unreversed claims of listed pharmacies. The grand total
    counts every population row once, whatever its chains.
    """
    per_key = open_totals_by_key(claims, reversals, directory)
    by_chain = (
        per_key.join(_members(directory), "npi")
        .rollup("chain", "ndc")
        .agg(
            F.grouping_id().alias("_gid"),
            F.sum("claims").alias("claims"),
            exact_sum("sum_qty").alias("sum_qty"),
            exact_sum("total_price").alias("total_price"),
        )
        .where(F.col("_gid") < 3)
        .select(
            F.when(F.col("_gid") == 0, "chain_drug").otherwise("chain").alias("level"),
            "chain",
            "ndc",
            "claims",
            "sum_qty",
            "total_price",
        )
    )
    overall = per_key.agg(
        F.sum("claims").alias("claims"), exact_sum("sum_qty").alias("sum_qty"), exact_sum("total_price").alias("total_price")
    ).select(
        F.lit("all").alias("level"),
        F.lit(None).cast("string").alias("chain"),
        F.lit(None).cast("string").alias("ndc"),
        "claims",
        "sum_qty",
        "total_price",
    )
    return by_chain.unionByName(overall).select(
        "level",
        "chain",
        "ndc",
        F.coalesce(F.col("claims"), F.lit(0)).cast("long").alias("claims"),
        F.col("sum_qty").cast("double").alias("sum_qty"),
        F.col("total_price").cast("double").alias("total_price"),
        unit_price("total_price", "sum_qty", rounded=False).alias("avg_price"),
    )


def reverted_share_by_chain(claims: DataFrame, reversals: DataFrame, directory: DataFrame) -> DataFrame:
    """Per chain: valid member claims, how many were reversed, reversal pairs and the reversed share."""
    members = _members(directory)
    rows = attach_reversal_counts(
        known_pharmacy_claims(valid_claims(claims), directory).select("npi", "id"), reversals
    )
    per_npi = rows.groupBy("npi").agg(
        F.count(F.lit(1)).alias("claims"),
        F.count_if(F.col("reversals") > 0).alias("reversed_claims"),
        F.sum("reversals").alias("reversal_rows"),
    )
    per_chain = per_npi.join(members, "npi").groupBy("chain").agg(
        F.sum("claims").cast("long").alias("claims"),
        F.sum("reversed_claims").cast("long").alias("reversed_claims"),
        F.sum("reversal_rows").cast("long").alias("reversal_rows"),
    )
    return per_chain.withColumn("reversed_share", F.col("reversed_claims") / F.col("claims"))


def drug_monthly_unit_prices(claims: DataFrame, reversals: DataFrame, directory: DataFrame) -> DataFrame:
    """Per drug and calendar month: valid unreversed listed claims, sums and unit price."""
    rows = counted_with_reversals(claims, reversals, directory, ["ndc", "timestamp"])
    rows = rows.where((F.col("reversals") == 0) & F.col("timestamp").isNotNull())
    monthly = rows.groupBy("ndc", month_start("timestamp").alias("month")).agg(
        F.count(F.lit(1)).alias("claims"),
        exact_sum("quantity").alias("sum_qty"),
        exact_sum("price").alias("total_price"),
    )
    return monthly.select(
        "ndc",
        "month",
        "claims",
        F.col("sum_qty").cast("double").alias("sum_qty"),
        F.col("total_price").cast("double").alias("total_price"),
        unit_price("total_price", "sum_qty", rounded=False).alias("avg_price"),
    )


def price_outlier_claims(claims: DataFrame, factor: float = 10.0) -> DataFrame:
    """Valid claims whose unit price exceeds ``factor`` times the median unit price of their drug.

    The median is exact (the mean of the two middle values for an even count) and
    computed without gathering any drug in one task (see ``exact_median_by``).
    """
    priced = claims.where(is_valid() & (F.col("quantity") > 0) & F.col("ndc").isNotNull()).withColumn(
        "unit_price", F.col("price") / F.col("quantity")
    )
    medians = exact_median_by(priced, "ndc", "unit_price").select(F.col("ndc").alias("_median_ndc"), F.col("median").alias("drug_median"))
    flagged = join_salting_nulls(priced, ["ndc"], medians, ["_median_ndc"], "inner").where(
        F.col("unit_price") > F.lit(factor) * F.col("drug_median")
    )
    return flagged.select(*claims.columns, "unit_price", "drug_median")
