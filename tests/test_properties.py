"""Properties that hold for any input: splits, re-partitioning and incremental merges."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rxledger.operators import directory as d
from rxledger.operators import metrics as m
from rxledger.operators import quantities as q
from rxledger.operators import reversals as r
from rxledger.operators import validity as v
from rxledger.operators import versions as vs
from rxledger.plans import stores
from rxledger.sources.tables import ClaimTables


@pytest.fixture(scope="module")
def odd(spark, odd_dir):
    return ClaimTables.load(spark, odd_dir)


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_valid_and_invalid_split_the_claims(odd):
    valid, invalid = v.valid_claims(odd.claims), v.invalid_claims(odd.claims)
    assert valid.count() + invalid.count() == odd.claims.count()
    _same(valid.unionByName(invalid), odd.claims)


def test_listed_and_unlisted_split_the_claims(odd):
    known = v.known_pharmacy_claims(odd.claims, odd.directory)
    unlisted = v.unlisted_pharmacy_claims(odd.claims, odd.directory)
    _same(known.unionByName(unlisted), odd.claims)


def test_metrics_do_not_depend_on_partitioning(odd):
    base = m.claim_metrics(odd.claims, odd.reversals, odd.directory)
    shuffled = m.claim_metrics(
        odd.claims.repartition(7, F.rand(seed=3)), odd.reversals.repartition(5), odd.directory
    )
    _same(base, shuffled)


def test_rolled_up_file_totals_equal_the_metrics(odd):
    rolled = m.rollup_batch_totals(m.per_file_claim_totals(odd.claims, odd.reversals, odd.directory))
    _same(rolled, m.claim_metrics(odd.claims, odd.reversals, odd.directory))


def test_merged_file_counts_equal_the_counts(odd):
    merged = q.merge_quantity_counts(q.quantity_counts_by_file(odd.claims))
    _same(merged, q.prescribed_quantity_counts(odd.claims))


def _row_batches(df, parts):
    """Rows dealt by hash, so that each delivered file is spread over all batches."""
    return [df.where(F.pmod(F.hash(*df.columns), F.lit(parts)) == i) for i in range(parts)]


@pytest.mark.parametrize("order", [[0, 1, 2], [2, 0, 1]])
def test_claim_versions_merged_in_batches_equal_one_pass(odd, tmp_path, order):
    batches = _row_batches(odd.claims, 3)
    for i in order + [order[0]]:
        table = stores.upsert_claim_versions(str(tmp_path), batches[i], f"batch {i}")
    _same(table, vs.current_claim_versions(odd.claims))


def test_latest_reversals_merged_in_batches_equal_one_pass(odd, tmp_path):
    for i, batch in [*enumerate(_row_batches(odd.reversals, 2))] * 2:
        table = stores.upsert_latest_reversals(str(tmp_path), batch, f"batch {i}")
    _same(table, r.latest_reversals(odd.reversals))


def _groups_by_union_find(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_npi = {}
    for chain, npi in pairs:
        find(chain)
        if npi is not None:
            by_npi.setdefault(npi, set()).add(chain)
    for chains in by_npi.values():
        first, *rest = sorted(chains)
        for c in rest:
            a, b = find(first), find(c)
            parent[max(a, b)] = min(a, b)
    groups = {c: find(c) for c in parent}
    sizes = {}
    for chain, npi in pairs:
        if npi is not None:
            sizes.setdefault(groups[chain], set()).add(npi)
    return {c: (g, len(sizes.get(g, ()))) for c, g in groups.items()}


def test_chain_groups_match_union_find(spark, odd):
    # Made-up directory rows: a chain of links a-b-c, a separate d, and e with no pharmacy id.
    made_up = spark.createDataFrame(
        [("c", "1"), ("b", "1"), ("b", "2"), ("a", "2"), ("d", "3"), ("e", None), (None, "4")], "chain string, npi string"
    )
    for directory in (made_up, odd.directory):
        pairs = [tuple(x) for x in directory.where(F.col("chain").isNotNull()).collect()]
        expected = _groups_by_union_find(pairs)
        got = {row.chain: (row.group_name, row.pharmacies) for row in d.chain_overlap_groups(directory).collect()}
        assert got == expected


def test_id_case_conflicts_match_a_direct_count(spark):
    # Made-up ids written in several ways.
    claims = spark.createDataFrame(
        [("Ab-1", "x"), ("ab-1", "x"), (" ab-1 ", "x"), ("cd", "x"), ("cd", "x"), (None, "x")],
        "id string, source_file string",
    )
    reversals = spark.createDataFrame([("AB-1",), ("CD",), ("ef",)], "claim_id string")
    got = {row.canonical: (list(row.spellings), row.claim_rows, row.reversal_rows)
           for row in vs.id_case_conflicts(claims, reversals).collect()}
    assert got == {
        "ab-1": (sorted(["Ab-1", "ab-1", " ab-1 ", "AB-1"]), 3, 1),
        "cd": (["CD", "cd"], 2, 1),
    }


def test_billable_claims_sum_to_the_claim_totals(odd):
    billable = m.billable_claims(odd.claims, odd.reversals, odd.directory)
    sums = billable.groupBy("npi", "ndc").agg(
        F.sum("quantity").alias("b_qty"), F.sum("price").alias("b_price")
    )
    totals = m.claim_totals(odd.claims, odd.reversals, odd.directory)
    # Null ndc is a key of its own in both, so the keys match null-safely.
    on = totals["npi"].eqNullSafe(sums["npi"]) & totals["ndc"].eqNullSafe(sums["ndc"])
    joined = totals.join(sums, on, "full_outer").collect()
    assert joined
    for row in joined:
        # Every billable key has totals; keys whose rows are all reversed sum to zero.
        assert row.sum_qty is not None
        assert abs(row.sum_qty - (row.b_qty or 0.0)) <= 1e-6 * max(1.0, abs(row.sum_qty))
        assert abs(row.total_price - (row.b_price or 0.0)) <= 1e-6 * max(1.0, abs(row.total_price))
