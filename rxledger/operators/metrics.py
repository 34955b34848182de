"""Claim metrics: fills, reversals, totals and unit prices per pharmacy and drug.

Population: valid claims of listed pharmacies ("counted claims"). Each counted
claim row contributes its reversal pairs to ``reverted``; rows without a reversal
are fills and contribute quantity and price. The claims are projected and
filtered before the only large shuffle (the join with the per-id reversal tally);
the aggregate after it combines partially on the map side, so a busy pharmacy or
drug never gathers its raw rows in one task.

Sums do not depend on the order of rows (see ``rxledger.functions.exact_sum``), so
metrics equal their roll-up from any split of the files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxledger.functions import exact_sum, month_start, relative_close, round_half_up_10, unit_price
from rxledger.operators.reversals import attach_reversal_counts, join_on_claim_id
from rxledger.operators.validity import chain_memberships, counted_claims

METRIC_KEYS = ("npi", "ndc")


def _open():
    """A counted claim row that no reversal names."""
    return F.col("reversals") == 0


def counted_with_reversals(claims: DataFrame, reversals: DataFrame, directory: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Counted claims projected to ``keys``, id and amounts, with their reversal count."""
    cols = list(dict.fromkeys([*keys, "id", "quantity", "price"]))
    return attach_reversal_counts(counted_claims(claims, directory).select(*cols), reversals)


def _totals(rows: DataFrame, keys: Sequence[str], extra: Sequence[Column] = ()) -> DataFrame:
    """Per ``keys``: reversal pairs, fills, and quantity and price sums of fills."""
    return rows.groupBy(*keys).agg(
        F.sum("reversals").alias("reverted"),
        F.count_if(_open()).alias("fills"),
        F.coalesce(exact_sum(F.when(_open(), F.col("quantity"))), F.lit(0.0)).alias("sum_qty"),
        F.coalesce(exact_sum(F.when(_open(), F.col("price"))), F.lit(0.0)).alias("total_price"),
        *extra,
    )


def _as_metrics(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    return totals.select(
        *keys,
        F.col("reverted").cast("long").alias("reverted"),
        F.col("fills").cast("long").alias("fills"),
        F.col("total_price").cast("double").alias("total_price"),
        unit_price("total_price", "sum_qty").alias("avg_price"),
    )


def billable_claims(claims: DataFrame, reversals: DataFrame, directory: DataFrame) -> DataFrame:
    """Counted claim rows that no reversal names: the rows summed into the metrics.

    Reversal ids are deduplicated before the anti join, so a much-reversed claim
    adds nothing to the shuffle and repeated claim rows all stay.
    """
    ids = reversals.where(F.col("claim_id").isNotNull()).select(F.col("claim_id").alias("_rev_claim_id")).distinct()
    counted = counted_claims(claims, directory)
    return join_on_claim_id(counted, ids, "left_anti").select(*claims.columns)


def claim_totals(
    claims: DataFrame, reversals: DataFrame, directory: DataFrame, keys: Sequence[str] = METRIC_KEYS
) -> DataFrame:
    """Per ``keys``: ``reverted``, ``fills``, ``sum_qty`` and ``total_price`` of counted claims."""
    totals = _totals(counted_with_reversals(claims, reversals, directory, keys), keys)
    return totals.select(
        *keys,
        F.col("reverted").cast("long").alias("reverted"),
        F.col("fills").cast("long").alias("fills"),
        F.col("sum_qty").cast("double").alias("sum_qty"),
        F.col("total_price").cast("double").alias("total_price"),
    )


def claim_metrics(claims: DataFrame, reversals: DataFrame, directory: DataFrame, fills: str = "claims") -> DataFrame:
    """Per ``(npi, ndc)``: reversal pairs, fills, total price and rounded unit price.

    ``fills="claims"`` counts unreversed counted claim rows. ``fills="files"`` counts
    the delivered files holding the key's counted claims, reversed or not, which is
    how earlier reports published the number.
    """
    keys = list(METRIC_KEYS)
    if fills == "claims":
        return _as_metrics(_totals(counted_with_reversals(claims, reversals, directory, keys), keys), keys)
    if fills == "files":
        rows = counted_with_reversals(claims, reversals, directory, [*keys, "source_file"])
        totals = _totals(rows, keys, [F.count_distinct("source_file").alias("files")])
        return _as_metrics(totals.drop("fills").withColumnRenamed("files", "fills"), keys)
    raise ValueError(f"fills must be 'claims' or 'files', not {fills!r}")


def restated_metrics(claims: DataFrame, reversals: DataFrame, delivered: DataFrame, directory: DataFrame) -> DataFrame:
    """Claim metrics that newly ``delivered`` reversals change, with old and new values.

    One row per ``(npi, ndc)`` where a counted claim pairs with a delivered reversal. The claims
    are joined and totalled once for both.
    """
    tally = (
        reversals.select("claim_id", F.lit(0).alias("fresh"))
        .unionByName(delivered.select("claim_id", F.lit(1).alias("fresh")))
        .where(F.col("claim_id").isNotNull())
        .groupBy(F.col("claim_id").alias("_rev_claim_id"))
        .agg(F.count_if(F.col("fresh") == 0).alias("old"), F.count("*").alias("new"))
    )
    keys = list(METRIC_KEYS)
    counted = counted_claims(claims, directory).select(*keys, "id", "quantity", "price")
    rows = join_on_claim_id(counted, tally, "left").select(*keys, "quantity", "price", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("old", "new")])
    totals = rows.groupBy(*keys).agg(
        *[F.sum(c).alias(f"reverted_{c}") for c in ("old", "new")],
        *[F.count_if(F.col(c) == 0).alias(f"fills_{c}") for c in ("old", "new")],
        *[F.coalesce(exact_sum(F.when(F.col(c) == 0, F.col(a))), F.lit(0.0)).alias(f"{a}_{c}") for a in ("quantity", "price") for c in ("old", "new")],
    )
    changed = totals.where("reverted_new > reverted_old")
    prices = [unit_price(f"price_{c}", f"quantity_{c}").alias(f"avg_price_{c}") for c in ("old", "new")]
    amounts = [F.col(f"price_{c}").cast("double").alias(f"total_price_{c}") for c in ("old", "new")]
    return changed.select(*keys, "reverted_old", "reverted_new", "fills_old", "fills_new", *amounts, *prices)


def replace_metrics(stored: DataFrame, changed: DataFrame) -> DataFrame:
    """``stored`` claim metrics with the rows of ``changed`` in place of those with the same key."""
    key = lambda df: F.struct(df["npi"], df["ndc"])
    return stored.join(changed, key(stored) == key(changed), "left_anti").unionByName(changed)


def claim_metrics_distinct_reversals(claims: DataFrame, reversals: DataFrame, directory: DataFrame) -> DataFrame:
    """Claim metrics where ``reverted`` counts reversed claim rows, each once."""
    keys = list(METRIC_KEYS)
    rows = counted_with_reversals(claims, reversals, directory, keys)
    rows = rows.withColumn("reversals", F.least(F.col("reversals"), F.lit(1)))
    return _as_metrics(_totals(rows, keys), keys)


def files_per_key(claims: DataFrame, directory: DataFrame) -> DataFrame:
    """Per ``(npi, ndc)``: distinct delivered files holding a counted claim."""
    return (
        counted_claims(claims, directory)
        .groupBy(*METRIC_KEYS)
        .agg(F.count_distinct("source_file").alias("files"))
    )


def per_file_claim_totals(claims: DataFrame, reversals: DataFrame, directory: DataFrame) -> DataFrame:
    """Partial totals per ``(source_file, npi, ndc)``, ready to store and roll up later."""
    return claim_totals(claims, reversals, directory, keys=("source_file", *METRIC_KEYS))


def rollup_batch_totals(batch_totals: DataFrame) -> DataFrame:
    """Roll stored per-file totals up into metrics per ``(npi, ndc)``; every row counts."""
    totals = batch_totals.groupBy(*METRIC_KEYS).agg(
        F.sum("reverted").alias("reverted"),
        F.sum("fills").alias("fills"),
        F.coalesce(exact_sum("sum_qty"), F.lit(0.0)).alias("sum_qty"),
        F.coalesce(exact_sum("total_price"), F.lit(0.0)).alias("total_price"),
    )
    return _as_metrics(totals, list(METRIC_KEYS))


def batch_unit_prices(batch_totals: DataFrame) -> DataFrame:
    """Each stored per-file total with its unrounded unit price."""
    return batch_totals.withColumn("avg_price", unit_price("total_price", "sum_qty", rounded=False))


def refresh_batch_totals(
    batch_totals: DataFrame, claims: DataFrame, reversals: DataFrame, directory: DataFrame
) -> DataFrame:
    """Stored per-file totals of files not in ``claims``, plus fresh totals of the files in it."""
    files = claims.select("source_file").distinct()
    kept = batch_totals.join(files, "source_file", "left_anti")
    fresh = per_file_claim_totals(claims, reversals, directory)
    return kept.select(*fresh.columns).unionByName(fresh)


def incremental_claim_metrics(
    batch_totals: DataFrame, claims: DataFrame, reversals: DataFrame, directory: DataFrame
) -> DataFrame:
    """Claim metrics over stored per-file totals refreshed with newly delivered claims."""
    return rollup_batch_totals(refresh_batch_totals(batch_totals, claims, reversals, directory))


def normalize_metric_report(report: DataFrame) -> DataFrame:
    """A stored metrics report with whole reversal counts and prices rounded to 10 decimals."""
    return report.select(
        "npi",
        "ndc",
        F.round(F.col("reverted")).cast("long").alias("reverted"),
        F.col("fills").cast("long").alias("fills"),
        F.col("total_price").cast("double").alias("total_price"),
        round_half_up_10("avg_price").alias("avg_price"),
    )


def _drift(new: DataFrame, old: DataFrame, keys: Sequence[str], exact: Sequence[str], approx: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Full outer comparison of two keyed tables; null keys match each other."""
    n = new.select(*[F.col(k).alias(f"_n_{k}") for k in keys], *[F.col(m).alias(f"{m}_new") for m in (*exact, *approx)], F.lit(True).alias("_in_new"))
    o = old.select(*[F.col(k).alias(f"_o_{k}") for k in keys], *[F.col(m).alias(f"{m}_old") for m in (*exact, *approx)], F.lit(True).alias("_in_old"))
    cond = None
    for k in keys:
        c = n[f"_n_{k}"].eqNullSafe(o[f"_o_{k}"])
        cond = c if cond is None else cond & c
    joined = n.join(o, cond, "full")
    same = None
    for m in exact:
        c = F.col(f"{m}_new").eqNullSafe(F.col(f"{m}_old"))
        same = c if same is None else same & c
    for m in approx:
        c = relative_close(f"{m}_new", f"{m}_old")
        same = c if same is None else same & c
    status = (
        F.when(F.col("_in_old").isNull(), "new")
        .when(F.col("_in_new").isNull(), "gone")
        .when(same, "same")
        .otherwise("changed")
    )
    key_cols = [F.coalesce(F.col(f"_n_{k}"), F.col(f"_o_{k}")).alias(k) for k in keys]
    measure_cols = [c for m in order for c in (f"{m}_new", f"{m}_old")]
    return joined.select(*key_cols, status.alias("status"), *measure_cols)


def metric_report_drift(fresh_metrics: DataFrame, stored_report: DataFrame) -> DataFrame:
    """Compare fresh claim metrics with a stored report key by key: new, gone, same or changed."""
    stored = normalize_metric_report(stored_report)
    return _drift(
        fresh_metrics,
        stored,
        list(METRIC_KEYS),
        exact=("reverted", "fills"),
        approx=("total_price", "avg_price"),
        order=("reverted", "fills", "total_price", "avg_price"),
    )


def batch_totals_drift(
    batch_totals: DataFrame, claims: DataFrame, reversals: DataFrame, directory: DataFrame
) -> DataFrame:
    """Stored per-file totals of re-delivered files against totals recomputed from the claims."""
    keys = ["source_file", *METRIC_KEYS]
    files = claims.select("source_file").distinct()
    stored = (
        batch_totals.join(files, "source_file", "left_semi")
        .groupBy(*keys)
        .agg(
            F.sum("reverted").alias("reverted"),
            F.sum("fills").alias("fills"),
            exact_sum("sum_qty").cast("double").alias("sum_qty"),
            exact_sum("total_price").cast("double").alias("total_price"),
        )
    )
    fresh = per_file_claim_totals(claims, reversals, directory)
    return _drift(
        fresh,
        stored,
        keys,
        exact=("fills", "reverted"),
        approx=("sum_qty", "total_price"),
        order=("fills", "reverted", "sum_qty", "total_price"),
    )


def drug_metrics(claims: DataFrame, reversals: DataFrame, directory: DataFrame) -> DataFrame:
    """Per ``ndc`` over all listed pharmacies: pharmacies, reversals, fills, total and unit price."""
    rows = counted_with_reversals(claims, reversals, directory, ["ndc", "npi"])
    totals = _totals(rows, ["ndc"], [F.count_distinct("npi").alias("pharmacies")])
    metrics = _as_metrics(totals, ["ndc", "pharmacies"])
    return metrics.select("ndc", F.col("pharmacies").cast("long"), "reverted", "fills", "total_price", "avg_price")


def chain_totals(claims: DataFrame, reversals: DataFrame, directory: DataFrame) -> DataFrame:
    """Per chain (null chain its own group): pharmacies, reversals, fills and price total.

    Claims are reduced to one row per pharmacy before meeting the directory, so the
    join with chain memberships handles at most one row per pharmacy.
    """
    per_npi = _totals(counted_with_reversals(claims, reversals, directory, ["npi"]), ["npi"])
    members = chain_memberships(directory).where(F.col("npi").isNotNull())
    joined = per_npi.join(members, "npi")
    return joined.groupBy("chain").agg(
        F.count_distinct("npi").alias("pharmacies"),
        F.sum("reverted").cast("long").alias("reverted"),
        F.sum("fills").cast("long").alias("fills"),
        exact_sum("total_price").alias("total_price"),
    )


def pharmacy_top_drugs(claims: DataFrame, reversals: DataFrame, directory: DataFrame, top_n: int = 3) -> DataFrame:
    """Per listed pharmacy, the ``top_n`` drugs with most unreverted fills (ties to smaller ndc)."""
    totals = claim_totals(claims, reversals, directory)
    order = Window.partitionBy("npi").orderBy(F.col("fills").desc(), F.col("ndc").asc_nulls_last())
    ranked = totals.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_n)
    return ranked.select("npi", "rank", "ndc", "fills")


def pharmacy_monthly_metrics(claims: DataFrame, reversals: DataFrame, directory: DataFrame) -> DataFrame:
    """Claim metrics per pharmacy, drug and calendar month of the claim (null times left out).

    The same population and measures as :func:`claim_metrics`, split by month, for
    trend reports per pharmacy.
    """
    keys = ["npi", "ndc", "month"]
    rows = counted_with_reversals(
        claims.where(F.col("timestamp").isNotNull()).withColumn("month", month_start("timestamp")),
        reversals,
        directory,
        keys,
    )
    return _as_metrics(_totals(rows, keys), keys)
