"""Estimates stay within their stated bounds against exact counts made directly."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from rxledger.operators import sketches as s


def _valid(row):
    q, p = row.quantity, row.price
    return q is not None and p is not None and not math.isnan(q) and not math.isnan(p) and q >= 0 and p >= 0


@pytest.fixture(scope="module")
def rows(spark, odd_dir):
    return spark.read.parquet(f"{odd_dir}/claim_records.parquet").collect()


def test_distinct_ids_and_pharmacies_within_five_percent(spark, odd_dir, rows):
    claims = spark.read.parquet(f"{odd_dir}/claim_records.parquet")
    ids, npis, counts = defaultdict(set), defaultdict(set), Counter()
    for row in rows:
        counts[row.ndc] += 1
        if row.id is not None:
            ids[row.ndc].add(row.id)
        if row.npi is not None:
            npis[row.ndc].add(row.npi)
    for got in s.approx_claims_per_drug(claims).collect():
        assert got.rows == counts[got.ndc]
        assert abs(got.distinct_ids_est - len(ids[got.ndc])) <= 0.05 * len(ids[got.ndc])
    for got in s.approx_distinct_pharmacies_per_drug(claims).collect():
        assert abs(got.pharmacies_est - len(npis[got.ndc])) <= 0.05 * len(npis[got.ndc])


def test_quantiles_have_ranks_within_one_percent(spark, odd_dir, rows):
    claims = spark.read.parquet(f"{odd_dir}/claim_records.parquet")
    values = defaultdict(list)
    for row in rows:
        if _valid(row):
            values[row.ndc].append(row.quantity)
    for got in s.approx_quantity_quantiles(claims).collect():
        xs = sorted(values[got.ndc])
        n = len(xs)
        assert got.claims == n
        for estimate, fraction in ((got.q50, 0.5), (got.q90, 0.9)):
            lo = sum(1 for x in xs if x < estimate)
            hi = sum(1 for x in xs if x <= estimate)
            target = fraction * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_top_quantities_within_counting_bounds(spark, odd_dir, rows):
    claims = spark.read.parquet(f"{odd_dir}/claim_records.parquet")
    counts = defaultdict(Counter)
    for row in rows:
        if _valid(row):
            counts[row.ndc][row.quantity + 0.0] += 1
    listed = defaultdict(dict)
    for got in s.approx_top_quantities(claims).collect():
        listed[got.ndc][got.quantity] = got.cnt_est
    for ndc, c in counts.items():
        n = sum(c.values())
        fifth = sorted(c.values(), reverse=True)[:5][-1]
        assert len(listed[ndc]) == min(5, len(c))
        for quantity, estimate in listed[ndc].items():
            assert abs(estimate - c[quantity]) <= 0.001 * n
            assert c[quantity] >= fifth - 0.002 * n
        for quantity, exact in c.items():
            if exact > fifth + 0.002 * n:
                assert quantity in listed[ndc]


def test_small_drugs_keep_the_five_percent_bound(spark):
    claims = spark.range(19 * 3000).selectExpr("cast(id % 3000 as string) ndc", "concat('id ', id) id", "concat('npi ', id) npi")
    assert s.approx_claims_per_drug(claims).where("abs(distinct_ids_est - 19) > 0.95").isEmpty()
    assert s.approx_distinct_pharmacies_per_drug(claims).where("abs(pharmacies_est - 19) > 0.95").isEmpty()
