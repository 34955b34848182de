"""The hand-worked claims set gives the reports worked out by hand."""

from __future__ import annotations

import pytest

from rxledger.operators.metrics import claim_metrics, rollup_batch_totals, per_file_claim_totals
from rxledger.operators.pricing import cheapest_chains
from rxledger.operators.quantities import most_prescribed_quantities
from rxledger.operators.quarantine import claim_quarantine

from tests import fixtures


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= 1e-9 * max(abs(a), abs(b), 1.0)


@pytest.fixture(scope="module")
def inputs(spark):
    return fixtures.tables(spark)


@pytest.mark.parametrize("fills", ["claims", "files"])
def test_claim_metrics(inputs, fills):
    claims, reversals, directory = inputs
    got = {(r.npi, r.ndc): r for r in claim_metrics(claims, reversals, directory, fills=fills).collect()}
    assert sorted(got) == [(e[0], e[1]) for e in fixtures.EXPECTED_METRICS]
    for npi, ndc, reverted, claim_fills, file_fills, total, avg in fixtures.EXPECTED_METRICS:
        row = got[(npi, ndc)]
        assert row.reverted == reverted
        assert row.fills == (claim_fills if fills == "claims" else file_fills)
        assert _close(row.total_price, total)
        assert _close(row.avg_price, avg)


def test_cheapest_chains(inputs):
    claims, reversals, directory = inputs
    metrics = claim_metrics(claims, reversals, directory)
    got = {r.ndc: [(c.name, c.avg_price) for c in r.chain] for r in cheapest_chains(metrics, directory).collect()}
    assert sorted(got) == sorted(fixtures.EXPECTED_CHEAPEST)
    for ndc, expected in fixtures.EXPECTED_CHEAPEST.items():
        assert [n for n, _ in got[ndc]] == [n for n, _ in expected]
        assert all(_close(a, b) for (_, a), (_, b) in zip(got[ndc], expected))


def test_most_prescribed_quantities(inputs):
    claims, _, _ = inputs
    got = {r.ndc: list(r.most_prescribed_quantity) for r in most_prescribed_quantities(claims).collect()}
    assert got == fixtures.EXPECTED_QUANTITIES


def test_quarantine(inputs):
    claims, _, directory = inputs
    got = sorted((r.source_file, r.id) for r in claim_quarantine(claims, directory).collect())
    assert got == fixtures.EXPECTED_QUARANTINE


def test_rolled_up_file_totals_equal_metrics(inputs):
    claims, reversals, directory = inputs
    rolled = rollup_batch_totals(per_file_claim_totals(claims, reversals, directory))
    direct = claim_metrics(claims, reversals, directory)
    assert sorted(rolled.collect()) == sorted(direct.collect())
