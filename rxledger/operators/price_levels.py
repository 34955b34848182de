"""Price levels of pharmacies, with every drug compared only with itself.

The logarithm of each unit price is modelled as a drug's base plus a pharmacy's level. The
least-squares fit leaves one equation for each pharmacy once the drugs' bases are eliminated;
conjugate gradients solve them. Every step is a join and two aggregates over the table of unit
prices, so neither pharmacies nor drugs pass through the driver, only a few sums do.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.functions import unit_price
from rxledger.operators.components import connected_components
from rxledger.operators.pricing import open_totals_by_key
from rxledger.session import fits_broadcast, reliable_checkpoint


def pharmacy_price_levels(claims: DataFrame, reversals: DataFrame, directory: DataFrame) -> DataFrame:
    """``npi, level, drugs, group_npi``: how dear each pharmacy is overall, over its billable claims.

    A level of 1.1 means prices 10 % above the average pharmacy of the group, drug by drug.
    Unit prices count if they are finite and above zero.
    """
    totals = open_totals_by_key(claims, reversals, directory)
    return price_levels(totals.select("npi", "ndc", unit_price("total_price", "sum_qty", rounded=False).alias("price")))


def price_levels(prices: DataFrame, tolerance: float = 1e-9, max_steps: int = 1000) -> DataFrame:
    """Levels from ``npi, ndc, price``, with one row per pharmacy and drug.

    Pharmacies are comparable if shared drugs link them, directly or through others. Each such
    group, named by its smallest ``npi``, has levels with a geometric mean of 1. Rows with a null
    key, or a price that is null, not finite or not above zero, are left out. ``tolerance`` bounds
    what is left of the equations, as a root mean square of logarithms of prices. Pharmacies that
    only a long line of shared drugs links take more steps; past ``max_steps`` the job fails
    rather than return levels that do not fit.
    """
    usable = F.col("npi").isNotNull() & F.col("ndc").isNotNull() & (F.col("price") > 0) & (F.col("price") < math.inf)
    logs = reliable_checkpoint(prices.where(usable).select("npi", "ndc", F.log("price").alias("y")))
    drugs = reliable_checkpoint(logs.groupBy("ndc").agg(F.avg("y").alias("mean"), F.min("npi").alias("first_npi")))
    priced = logs.join(drugs, "ndc")
    groups = connected_components(priced.select("npi", "first_npi").distinct(), "npi", "first_npi")
    start = priced.groupBy("npi").agg(F.count("*").alias("drugs"), F.sum(F.col("y") - F.col("mean")).alias("rest"))
    state = reliable_checkpoint(
        start.join(groups.withColumnsRenamed({"node": "npi", "component": "group_npi"}), "npi")
        .select("npi", "group_npi", "drugs", F.lit(0.0).alias("level"), "rest", (F.col("rest") / F.col("drugs")).alias("way"))
    )
    solved = _solve(logs, state, tolerance, max_steps)
    means = solved.groupBy("group_npi").agg(F.avg("level").alias("mean"))
    return solved.join(means, "group_npi").select("npi", F.exp(F.col("level") - F.col("mean")).alias("level"), "drugs", "group_npi")


def _solve(logs: DataFrame, state: DataFrame, tolerance: float, max_steps: int) -> DataFrame:
    """Conjugate gradients, with each pharmacy's equation scaled by its number of drugs."""
    left = F.sum(F.col("rest") * F.col("rest") / F.col("drugs"))
    error, prices = state.agg(left, F.sum("drugs")).first()
    small = fits_broadcast(state)
    for _ in range(max_steps):
        if not prices or error <= tolerance**2 * prices:
            return state
        ways = state.select("npi", "way")
        per_drug = logs.join(F.broadcast(ways) if small else ways, "npi").groupBy("ndc").agg(F.avg("way").alias("shared"))
        effects = logs.join(per_drug, "ndc").groupBy("npi").agg(F.sum("shared").alias("shared"))
        state = reliable_checkpoint(state.join(effects, "npi").withColumn("effect", F.col("drugs") * F.col("way") - F.col("shared")).drop("shared"))
        step = error / state.agg(F.sum(F.col("way") * F.col("effect"))).first()[0]
        moved = state.withColumns({"level": F.col("level") + step * F.col("way"), "rest": F.col("rest") - step * F.col("effect")})
        before, error = error, moved.agg(left).first()[0]
        state = moved.withColumn("way", F.col("rest") / F.col("drugs") + error / before * F.col("way")).drop("effect")
    raise RuntimeError(f"price levels did not settle within {max_steps} steps")
