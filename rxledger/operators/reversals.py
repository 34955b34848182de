"""Claims against their reversals.

A claim row pairs with every reversal row whose ``claim_id`` equals its ``id`` as
exact text; null never matches and repeated rows all count. Wherever only the
number of pairs matters, reversals are first counted per ``claim_id`` (a partial
aggregate, so a much-reversed claim costs nothing extra) and the claims join that
tally, which holds one row per key: the join never multiplies claim rows.

Claims meet reversals on a salted key (``rxledger.operators.joins``), so claim
rows with a null id spread over all tasks and a hot claim id can be split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxledger.functions import epoch_micros, is_valid, zero_normalized
from rxledger.operators.joins import join_salting_nulls
from rxledger.operators.medians import running_counts_by


def reversal_tally(reversals: DataFrame) -> DataFrame:
    """``claim_id, reversals``: how many reversal rows name each claim id."""
    return (
        reversals.where(F.col("claim_id").isNotNull())
        .groupBy("claim_id")
        .agg(F.count(F.lit(1)).alias("reversals"))
    )


def join_on_claim_id(claims: DataFrame, keyed: DataFrame, how: str) -> DataFrame:
    """Join ``keyed`` (claim ids in ``_rev_claim_id``, never null) to claim rows on ``id``."""
    return join_salting_nulls(claims, ["id"], keyed, ["_rev_claim_id"], how)


def attach_reversal_counts(claims: DataFrame, reversals: DataFrame) -> DataFrame:
    """Add ``reversals``, the number of reversal rows pairing with each claim row (0 if none)."""
    tally = reversal_tally(reversals).withColumnRenamed("claim_id", "_rev_claim_id")
    joined = join_on_claim_id(claims, tally, "left")
    return joined.select(*claims.columns, F.coalesce(F.col("reversals"), F.lit(0)).cast("long").alias("reversals"))


def claim_reversal_matches(claims: DataFrame, reversals: DataFrame) -> DataFrame:
    """One row per claim-reversal pair (``reverted`` 1) and per unpaired claim row (0)."""
    ids = reversals.where(F.col("claim_id").isNotNull()).select(F.col("claim_id").alias("_rev_claim_id"))
    joined = join_on_claim_id(claims, ids, "left")
    return joined.select(*claims.columns, F.col("_rev_claim_id").isNotNull().cast("int").alias("reverted"))


def masked_claims(claims: DataFrame, reversals: DataFrame) -> DataFrame:
    """:func:`claim_reversal_matches` with quantity and price blanked on reversed rows."""
    matches = claim_reversal_matches(claims, reversals)
    open_row = F.col("reverted") == 0
    return matches.withColumn("quantity", F.when(open_row, F.col("quantity"))).withColumn(
        "price", F.when(open_row, F.col("price"))
    )


def reversed_claims(claims: DataFrame, reversals: DataFrame) -> DataFrame:
    """Claim rows reversed at least once, with ``reversals``, their number of pairs."""
    tally = reversal_tally(reversals).withColumnRenamed("claim_id", "_rev_claim_id")
    joined = join_on_claim_id(claims, tally, "inner")
    return joined.select(*claims.columns, F.col("reversals").cast("long"))


def orphan_reversals(reversals: DataFrame, claims: DataFrame) -> DataFrame:
    """Reversals naming no claim id (a null ``claim_id`` is an orphan too)."""
    ids = claims.where(F.col("id").isNotNull()).select(F.col("id").alias("_claim_id"))
    return join_salting_nulls(reversals, ["claim_id"], ids, ["_claim_id"], "left_anti").select(*reversals.columns)


def reversal_counts(reversals: DataFrame) -> DataFrame:
    """Per ``claim_id``: reversal rows, distinct reversal ids, first and last reversal time."""
    return reversals.groupBy("claim_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("id").alias("reversal_ids"),
        F.min("timestamp").alias("first_at"),
        F.max("timestamp").alias("last_at"),
    )


def reversals_before_claim(reversals: DataFrame, claims: DataFrame) -> DataFrame:
    """Claim-reversal pairs whose reversal is timed strictly before the claim."""
    c = claims.where(F.col("id").isNotNull() & F.col("timestamp").isNotNull()).select(
        F.col("id").alias("_claim_id"),
        F.col("timestamp").alias("claimed_at"),
        F.col("source_file").alias("claim_file"),
    )
    r = reversals.where(F.col("claim_id").isNotNull() & F.col("timestamp").isNotNull())
    pairs = r.join(c, (r["claim_id"] == c["_claim_id"]) & (r["timestamp"] < c["claimed_at"]), "inner")
    return pairs.select("id", "claim_id", F.col("timestamp").alias("reversed_at"), "claimed_at", "claim_file")


def reversal_lag_by_drug(claims: DataFrame, reversals: DataFrame) -> DataFrame:
    """Per claim ``ndc``: pairs, pairs timed before their claim, and min/mean/max lag in seconds.

    The pairs are never built. Reversal times are summarised per claim id (count,
    sum, min and max of epoch seconds), each claim row joins that one-row summary,
    and the lag statistics follow by arithmetic. Negative lags need, for each
    distinct claim time after its id's earliest reversal, the number of the id's
    reversals timed strictly before it: reversal times and those claim times are
    ranked together per id with :func:`running_counts_by`, so neither a pair nor a
    whole hot id ever meets in one task.
    """
    r = reversals.where(F.col("claim_id").isNotNull() & F.col("timestamp").isNotNull()).select(
        "claim_id", F.floor(epoch_micros("timestamp") / F.lit(1_000_000)).alias("rs")
    )
    per_id = r.groupBy("claim_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("rs").cast("decimal(38,0)").alias("sum_rs"),
        F.min("rs").alias("min_rs"),
        F.max("rs").alias("max_rs"),
    )
    c = claims.where(F.col("id").isNotNull() & F.col("timestamp").isNotNull()).select(
        "id", "ndc", F.floor(epoch_micros("timestamp") / F.lit(1_000_000)).alias("cs")
    )
    joined = join_salting_nulls(c, ["id"], per_id, ["claim_id"], "inner").select(
        "id", "ndc", "cs", "n", "sum_rs", "min_rs", "max_rs"
    )

    # A claim time sorts before reversals at the same second (kind 0 before 1), so
    # its running count covers exactly the reversals timed strictly earlier.
    probes = joined.where(F.col("cs") > F.col("min_rs")).select(
        "id", F.col("cs").alias("t"), F.lit(0).alias("kind"), F.lit(0).cast("long").alias("k")
    ).distinct()
    times = r.groupBy("claim_id", "rs").agg(F.count(F.lit(1)).alias("k")).select(
        F.col("claim_id").alias("id"), F.col("rs").alias("t"), F.lit(1).alias("kind"), "k"
    )
    ranked = running_counts_by(probes.unionByName(times), "id", ["t", "kind"], "k")
    negatives = ranked.where(F.col("kind") == 0).select(
        F.col("id").alias("_neg_id"), F.col("t").alias("_neg_cs"), F.col("_first").alias("negative")
    )
    rows = join_salting_nulls(joined, ["id", "cs"], negatives, ["_neg_id", "_neg_cs"], "left")
    return rows.groupBy("ndc").agg(
        F.sum("n").alias("pairs"),
        F.coalesce(F.sum("negative"), F.lit(0)).cast("long").alias("negative_pairs"),
        F.min(F.col("min_rs") - F.col("cs")).alias("min_lag"),
        (F.sum(F.col("sum_rs") - F.col("n") * F.col("cs")) / F.sum("n")).cast("double").alias("mean_lag"),
        F.max(F.col("max_rs") - F.col("cs")).alias("max_lag"),
    )


def first_reversals(reversals: DataFrame) -> DataFrame:
    """``_rev_claim_id, reversed_at``: the earliest known reversal time of each claim id."""
    timed = reversals.where(F.col("claim_id").isNotNull() & F.col("timestamp").isNotNull())
    return timed.groupBy(F.col("claim_id").alias("_rev_claim_id")).agg(F.min("timestamp").alias("reversed_at"))


def _next_two_claims(events: DataFrame, group: list[str]) -> DataFrame:
    """Add ``two`` to claims (the claim and the next one with another id) and ``next``, the ``two`` of the next claim.

    Looks only at rows of the same ``group`` and ``part``. A reversal (``bill`` 0) sorts before
    the claims of the same second, which may be its rebills.
    """
    here = Window.partitionBy("part", *group)
    order = ["at", "bill", "id", "price"]
    before, after = (here.orderBy(*by).rowsBetween(Window.unboundedPreceding, -1) for by in (order, [F.desc(c) for c in order]))
    is_bill = F.col("bill") == 1
    bill = F.when(is_bill, F.struct("id", "at"))
    changes = events.withColumn("previous", F.last(bill, ignorenulls=True).over(before))
    # Of one id's claims of the same second only the cheapest can be a rebill.
    changes = changes.where(~is_bill | ~bill.eqNullSafe(F.col("previous")))
    # For each claim the next one with another id, in case the first answer is the reversed claim itself.
    claim = F.struct("id", "at", "price")
    changes = changes.withColumn("change", F.when(is_bill & ~F.col("id").eqNullSafe(F.col("previous.id")), claim)).drop("previous")
    placed = changes.withColumn("two", F.when(is_bill, F.array(claim, F.last("change", ignorenulls=True).over(after)))).drop("change")
    return placed.withColumn("next", F.last("two", ignorenulls=True).over(after))


def reversed_claim_rebills(claims: DataFrame, reversals: DataFrame, partitions: int | None = None) -> DataFrame:
    """Valid claims with a timed reversal, each with the next claim that bills the same again.

    The rebill is the first valid claim at or after the earliest reversal with equal pharmacy, drug
    and quantity and another id; ties go to the smallest id, then price. Claims and reversals meet
    by pharmacy, drug and quantity in one shuffle. The ``partitions`` busiest combinations are also
    cut by time into as many parts with about equally many claims, so that each spreads over many
    tasks. What a part does not answer comes from the first claims of the following ones.
    """
    parts = partitions or int(claims.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    group = ["npi", "ndc", "units"]
    valid = claims.where(is_valid()).withColumn("units", zero_normalized("quantity"))
    reversed_ = join_on_claim_id(valid.select("id", "ndc", "npi", "quantity", "price"), first_reversals(reversals), "inner")
    reversed_ = reversed_.select("id", "ndc", "npi", "quantity", "price", "reversed_at").withColumn("units", zero_normalized("quantity"))
    keyed = F.col("npi").isNotNull() & F.col("ndc").isNotNull()
    bills = valid.where(keyed & F.col("id").isNotNull() & F.col("timestamp").isNotNull()).select(*group, F.col("timestamp").alias("at"), "id", "price", F.lit(1).alias("bill"))

    digest = F.xxhash64(*group)
    busiest = bills.groupBy(digest.alias("busy")).count().orderBy(F.desc("count"), "busy").limit(parts).select("busy")
    busiest = F.broadcast(claims.sparkSession.createDataFrame(busiest.collect(), "busy long"))
    cuts = bills.agg(F.percentile_approx("at", [n / parts for n in range(1, parts)] or [0.5])).first()[0] or []
    cuts = F.array(*[F.lit(cut).cast("timestamp_ntz") for cut in sorted(set(cuts))]).cast("array<timestamp_ntz>")

    def in_parts(rows: DataFrame) -> DataFrame:
        """Add ``part``: from 1 for the busiest combinations, 0 for the others."""
        part = F.when(F.col("busy").isNull(), 0).otherwise(F.size(F.filter(cuts, lambda cut: cut <= F.col("at"))) + 1)
        return rows.join(busiest, digest == F.col("busy"), "left").withColumn("part", part).drop("busy")

    asked = reversed_.where(keyed).withColumn("at", F.col("reversed_at")).drop("reversed_at").withColumn("bill", F.lit(0))
    placed = _next_two_claims(in_parts(asked.unionByName(bills, allowMissingColumns=True)), group)

    firsts = _next_two_claims(in_parts(bills).where("part > 0"), group).groupBy("part", *group).agg(F.min_by("two", F.struct("at", "id", "price")).alias("two"))
    starts = firsts.select(*group, F.explode("two").alias("claim")).where("claim IS NOT NULL").select(*group, "claim.*", F.lit(1).alias("bill"))
    ends = firsts.select(*group).distinct().select(*group, F.posexplode(cuts).alias("ended", "at")).withColumn("bill", F.lit(0))
    later = _next_two_claims(starts.unionByName(ends, allowMissingColumns=True).withColumn("part", F.lit(0)), group).where("bill = 0")
    later = later.select((F.col("ended") + 1).alias("part"), *group, F.col("next").alias("later"))

    none = F.array().cast("array<struct<id:string,at:timestamp_ntz,price:double>>")
    answers = F.concat(F.coalesce("next", none), F.coalesce("later", none))
    found = placed.where("bill = 0").join(later, ["part", *group], "left").withColumn("rebill", F.get(F.filter(answers, lambda c: c["id"] != F.col("id")), F.lit(0)))
    columns = ["id", "ndc", "npi", "quantity", "price", "reversed_at"]
    found = found.withColumnRenamed("at", "reversed_at").select(*columns, "rebill").unionByName(reversed_.where(~keyed).select(*columns), allowMissingColumns=True)
    return found.select(*columns, F.col("rebill.id").alias("rebill_id"), F.col("rebill.at").alias("rebilled_at"), F.col("rebill.price").alias("rebill_price"))


def _latest_winners(rows: DataFrame) -> DataFrame:
    # row_number() <= 1 is planned as a group limit that keeps one row per id on
    # each map task before the shuffle, so a much re-sent id costs no more than others.
    order = Window.partitionBy("id").orderBy(
        F.col("timestamp").desc_nulls_last(),
        F.col("source_file").desc_nulls_last(),
        F.col("claim_id").asc_nulls_last(),
    )
    return rows.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= 1).drop("_rank")


_REVERSAL_COLUMNS = ["id", "claim_id", "timestamp", "source_file"]


def latest_reversals(reversals: DataFrame) -> DataFrame:
    """One row per reversal id: the latest re-sent version, plus ``copies``.

    The winner has the greatest timestamp, then the greatest ``source_file``, then
    the smallest ``claim_id``; nulls come last. Reversals naming no claim are kept.
    """
    keyed = reversals.where(F.col("id").isNotNull()).select(*_REVERSAL_COLUMNS)
    copies = keyed.groupBy("id").agg(F.count(F.lit(1)).alias("copies"))
    return _latest_winners(keyed).join(copies, "id").select(*_REVERSAL_COLUMNS, "copies")


def merge_latest_reversals(current: DataFrame, batch: DataFrame) -> DataFrame:
    """The current-reversals table ``current`` with the rows of ``batch`` merged in."""
    fresh = batch.where(F.col("id").isNotNull()).select(*_REVERSAL_COLUMNS)
    added = fresh.groupBy("id").agg(F.count(F.lit(1)).alias("_added"))
    winners = _latest_winners(current.select(*_REVERSAL_COLUMNS).unionByName(fresh))
    copies = (
        current.select("id", F.col("copies").alias("_before"))
        .join(added, "id", "full")
        .select("id", (F.coalesce("_before", F.lit(0)) + F.coalesce("_added", F.lit(0))).alias("copies"))
    )
    return winners.join(copies, "id").select(*_REVERSAL_COLUMNS, "copies")
