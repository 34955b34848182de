"""Query plans: pushed-down filters, pruned columns, broadcast directory, group
limits before shuffles, and no Python UDF or cartesian product."""

from __future__ import annotations

import contextlib
import io

import pytest

from rxledger.operators import metrics as m
from rxledger.operators import pricing as p
from rxledger.operators import quantities as q
from rxledger.operators import reversals as r
from rxledger.operators import versions as vs
from rxledger.sources.tables import ClaimTables

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def t(spark, small_dir):
    return ClaimTables.load(spark, small_dir)


def test_claim_metrics_plan(t):
    plan = _plan(m.claim_metrics(t.claims, t.reversals, t.directory))
    assert not any(word in plan for word in FORBIDDEN)
    # Only the five needed claim columns are read, with the validity test pushed into the scan.
    assert "ReadSchema: struct<id:string,ndc:string,npi:string,quantity:double,price:double>" in plan
    assert "GreaterThanOrEqual(quantity,0.0)" in plan
    # The directory's distinct ids are broadcast for the semi join.
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
    # The aggregate combines partially before its shuffle.
    assert "partial_sum" in plan


@pytest.mark.parametrize(
    "build",
    [
        lambda t: q.most_prescribed_quantities(t.claims),
        lambda t: vs.current_claim_versions(t.claims),
        lambda t: r.latest_reversals(t.reversals),
        lambda t: p.cheapest_chains(m.claim_metrics(t.claims, t.reversals, t.directory), t.directory),
    ],
)
def test_top_k_windows_limit_groups_before_the_shuffle(t, build):
    plan = _plan(build(t))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert not any(word in plan for word in FORBIDDEN)


def test_reversal_lag_never_builds_all_pairs(t):
    plan = _plan(r.reversal_lag_by_drug(t.claims, t.reversals))
    assert not any(word in plan for word in FORBIDDEN)
