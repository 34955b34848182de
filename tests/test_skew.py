"""Skewed claim ids: a flood of null ids and one hot id must not meet in one task."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rxledger.operators import reversals as r

# Settings that make a few megabytes count as skewed and force shuffle joins.
SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}
ROWS = 300_000


@pytest.fixture()
def skew_conf(spark):
    before = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def _skewed_claims(spark):
    # Made-up claims: a third have no id, a third share id "42", the rest are unique.
    # The payload column is a digest so that shuffle blocks do not compress away.
    n = F.col("id")
    return spark.range(0, ROWS, numPartitions=8).select(
        F.when(n % 3 == 0, F.lit(None)).when(n % 3 == 1, F.lit("42")).otherwise(n.cast("string")).alias("id"),
        F.sha2(n.cast("string"), 256).alias("payload"),
    )


def _reversals(spark):
    # Made-up reversals: ids 0, 2, 4, ... once each, three more for "42" (four in all)
    # and two with no claim id.
    evens = spark.range(0, ROWS, 2).select(F.col("id").cast("string").alias("claim_id"))
    hot = spark.createDataFrame([("42",), ("42",), ("42",), (None,), (None,)], "claim_id string")
    return evens.unionByName(hot).withColumn("id", F.concat(F.lit("r"), F.monotonically_increasing_id()))


def _final_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_null_ids_spread_and_hot_id_splits(spark, skew_conf):
    claims, reversals = _skewed_claims(spark), _reversals(spark)
    counted = r.attach_reversal_counts(claims, reversals)
    plan = _final_plan(counted)
    assert "SortMergeJoin(skew=true)" in plan
    null_parts = counted.where(F.col("id").isNull()).select(F.spark_partition_id().alias("p")).distinct().count()
    assert null_parts > 8

    # Same counts as a plain join of the claims with the per-id tally.
    tally = reversals.where(F.col("claim_id").isNotNull()).groupBy("claim_id").count()
    expected = claims.join(tally, claims["id"] == tally["claim_id"], "left").select(
        "id", "payload", F.coalesce("count", F.lit(0)).alias("reversals")
    )
    assert counted.exceptAll(expected).count() == 0 and expected.exceptAll(counted).count() == 0
    summary = counted.groupBy(F.col("id").isNull().alias("no_id"), (F.col("id") == "42").alias("hot")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("reversals").alias("pairs")
    )
    got = {(row.no_id, row.hot): (row.rows, row.pairs) for row in summary.collect()}
    assert got[(True, None)] == (ROWS // 3, 0)
    assert got[(False, True)] == (ROWS // 3, 4 * (ROWS // 3))


def test_anti_joins_keep_every_unmatched_row(spark, skew_conf):
    claims, reversals = _skewed_claims(spark), _reversals(spark)
    ids = reversals.where(F.col("claim_id").isNotNull()).select(F.col("claim_id").alias("_rev_claim_id")).distinct()
    open_rows = r.join_on_claim_id(claims, ids, "left_anti").select(*claims.columns)
    expected = claims.join(ids, claims["id"] == ids["_rev_claim_id"], "left_anti")
    assert open_rows.exceptAll(expected).count() == 0 and expected.exceptAll(open_rows).count() == 0
    assert open_rows.where(F.col("id").isNull()).count() == ROWS // 3

    orphans = r.orphan_reversals(reversals, claims)
    # Both reversals with no claim id are orphans; those of "42" name claims, so are not.
    assert orphans.where(F.col("claim_id").isNull()).count() == 2
    assert orphans.where(F.col("claim_id") == "42").count() == 0


def test_directory_joins_past_the_broadcast_bound_match(spark, odd_dir, monkeypatch):
    from rxledger.operators import validity as v
    from rxledger.sources.tables import ClaimTables

    t = ClaimTables.load(spark, odd_dir)
    jobs = {
        "known": lambda: v.known_pharmacy_claims(t.claims, t.directory),
        "unlisted": lambda: v.unlisted_pharmacy_claims(t.claims, t.directory),
        "flagged": lambda: v.with_listed_flag(t.claims, t.directory),
    }
    # Plans are fixed when built, so these keep the broadcast path.
    broadcast = {name: job() for name, job in jobs.items()}
    monkeypatch.setattr(v, "fits_broadcast", lambda df, *args: False)
    for name, job in jobs.items():
        shuffled = job()
        assert "_left_key" in shuffled._jdf.queryExecution().sparkPlan().toString()
        assert shuffled.exceptAll(broadcast[name]).count() == 0
        assert broadcast[name].exceptAll(shuffled).count() == 0


def test_negative_lags_of_a_hot_id_match_all_pairs(spark):
    from datetime import datetime, timedelta

    base = datetime(2024, 1, 1)
    # Made-up rows: one hot id with interleaved claim and reversal times, equal
    # seconds on both sides, repeated times, plus a second id and a null id.
    claim_rows = [(("hot" if i % 5 else "other"), f"d{i % 3}", base + timedelta(seconds=(i * 7) % 50)) for i in range(400)]
    claim_rows += [(None, "d0", base), ("hot", "d1", None)]
    reversal_rows = [("hot", base + timedelta(seconds=(j * 3) % 60)) for j in range(300)]
    reversal_rows += [("other", base + timedelta(seconds=25)), (None, base)]
    claims = spark.createDataFrame(
        [(cid, ndc, ts, "10", "1.0", "f") for cid, ndc, ts in claim_rows],
        "id string, ndc string, timestamp timestamp_ntz, npi string, price string, source_file string",
    )
    reversals = spark.createDataFrame(
        [(f"r{j}", cid, ts) for j, (cid, ts) in enumerate(reversal_rows)],
        "id string, claim_id string, timestamp timestamp_ntz",
    )
    got = {row.ndc: (row.pairs, row.negative_pairs) for row in r.reversal_lag_by_drug(claims, reversals).collect()}

    expected = {}
    for cid, ndc, cts in claim_rows:
        for rid, rts in reversal_rows:
            if cid is None or rid is None or cts is None or rid != cid:
                continue
            pairs, negative = expected.get(ndc, (0, 0))
            expected[ndc] = (pairs + 1, negative + (rts < cts))
    assert got == expected


def test_only_rows_of_repeated_ids_are_counted_for_distinct_values(spark):
    from rxledger.operators.versions import duplicate_claim_ids

    # Made-up claims: "twice" is an exact copy, "varied" differs in price and file, the others occur once or have no id.
    rows = [("twice", 1.0, "f")] * 2 + [("varied", 1.0, "f"), ("varied", 2.0, "f"), ("varied", 2.0, "g")] + [(None, 1.0, "f")] * 3 + [(f"once {n}", 1.0, "f") for n in range(50)]
    claims = spark.createDataFrame(rows, "id string, price double, source_file string").selectExpr(
        "*", "'d' AS ndc", "'p' AS npi", "double('NaN') AS quantity", "CAST(NULL AS timestamp_ntz) AS timestamp"
    )
    found = duplicate_claim_ids(claims)
    assert sorted(map(tuple, found.collect())) == [("twice", 2, 1, 1), ("varied", 3, 2, 2)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" in plan[plan.index("Expand"):]
