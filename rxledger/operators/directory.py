"""The pharmacy directory: chain memberships and how chains overlap.

The directory has one row per chain membership and does not grow with the claims.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.functions import exact_sum
from rxledger.operators.components import connected_components
from rxledger.operators.metrics import billable_claims
from rxledger.operators.validity import chain_memberships, listed_pharmacies

__all__ = ["chain_memberships", "chain_overlap_groups", "directory_changes", "directory_delivery_review", "listed_pharmacies", "multi_chain_pharmacies"]


def multi_chain_pharmacies(directory: DataFrame) -> DataFrame:
    """Pharmacies listed under two or more distinct chain names, with the names sorted."""
    named = directory.where(F.col("chain").isNotNull())
    chains = named.groupBy("npi").agg(F.array_sort(F.collect_set("chain")).alias("chains"))
    return chains.where(F.size("chains") >= 2)


def chain_overlap_groups(directory: DataFrame) -> DataFrame:
    """Connected groups of chains linked through pharmacies listed under several chains.

    Chains and pharmacies are the nodes of a graph and memberships its links, so no
    pairs of chains are ever enumerated. Each group is named after its smallest chain;
    a chain without pharmacies is a group of its own.
    """
    named = directory.where(F.col("chain").isNotNull())
    memberships = chain_memberships(named).where(F.col("npi").isNotNull())
    # The prefixes keep both kinds of nodes apart and put chains first.
    chain, pharmacy = F.concat(F.lit("c"), "chain"), F.concat(F.lit("p"), "npi")
    groups = connected_components(memberships.select(chain.alias("a"), pharmacy.alias("b")), "a", "b")
    groups = groups.select("node", F.substring("component", 2, 1 << 30).alias("group_name"))
    sizes = groups.where(F.col("node").startswith("p")).groupBy("group_name").agg(F.count("*").alias("pharmacies"))
    chains = named.select("chain").distinct().join(groups, chain == groups["node"], "left")
    chains = chains.select("chain", F.coalesce("group_name", "chain").alias("group_name"))
    return chains.join(sizes, "group_name", "left").select("chain", "group_name", F.coalesce("pharmacies", F.lit(0)).cast("long").alias("pharmacies"))


def _chains_of(directory: DataFrame, name: str) -> DataFrame:
    """Per pharmacy id, its distinct chain names in order; a pharmacy may have none."""
    return directory.where(F.col("npi").isNotNull()).groupBy("npi").agg(F.array_sort(F.collect_set("chain")).alias(name))


def directory_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Pharmacies that only one directory lists (``added``, ``removed``) or whose chains differ (``moved``)."""
    both = _chains_of(old, "old_chains").join(_chains_of(new, "new_chains"), "npi", "full")
    change = (
        F.when(F.col("old_chains").isNull(), "added")
        .when(F.col("new_chains").isNull(), "removed")
        .when(F.col("old_chains") != F.col("new_chains"), "moved")
    )
    chains = [F.coalesce(c, F.array().cast("array<string>")).alias(c) for c in ("old_chains", "new_chains")]
    return both.select("npi", change.alias("change"), *chains).where(F.col("change").isNotNull())


def directory_delivery_review(old: DataFrame, new: DataFrame, claims: DataFrame, reversals: DataFrame) -> DataFrame:
    """:func:`directory_changes` with the fills and billed amounts of each changed pharmacy.

    Fills are valid claims that no reversal names. Claims of unchanged pharmacies are left
    out before the reversals are looked up.
    """
    changes = directory_changes(old, new)
    billed = billable_claims(claims, reversals, changes).groupBy("npi").agg(F.count("*").alias("fills"), exact_sum("price").alias("total_price"))
    amounts = [F.coalesce(c, F.lit(0).cast(t)).alias(c) for c, t in (("fills", "long"), ("total_price", "double"))]
    return changes.join(billed, "npi", "left").select(*changes.columns, *amounts)
