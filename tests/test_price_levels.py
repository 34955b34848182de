"""Price levels against a dense least-squares fit. All rows are made up for the tests."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from rxledger.operators.price_levels import pharmacy_price_levels, price_levels
from tests.fixtures import tables

PRICES = "npi string, ndc string, price double"


def dense_levels(rows):
    """Levels by group from the pseudo-inverse of the whole system; groups by repeated merging."""
    group = {npi: npi for npi, _, _ in rows}
    for _ in group:
        for ndc in {d for _, d, _ in rows}:
            members = [n for n, d, _ in rows if d == ndc]
            for n in members:
                group[n] = min(group[m] for m in members)
    pharmacies, drugs = sorted(group), sorted({d for _, d, _ in rows})
    system = np.zeros((len(rows), len(pharmacies) + len(drugs)))
    for i, (npi, ndc, _) in enumerate(rows):
        system[i, pharmacies.index(npi)] = system[i, len(pharmacies) + drugs.index(ndc)] = 1
    fit = dict(zip(pharmacies, np.linalg.pinv(system) @ np.log([p for _, _, p in rows])))
    mean = {g: np.mean([fit[n] for n in group if group[n] == g]) for g in group.values()}
    return {n: (math.exp(fit[n] - mean[group[n]]), sum(r[0] == n for r in rows), group[n]) for n in pharmacies}


def chance(seed):
    rng = random.Random(seed)
    return [(f"{g}{n}", f"{g}{d}", math.exp(rng.gauss(d, 1))) for g in "ab" for n in range(12) for d in range(9) if rng.random() < 0.3]


CASES = {
    "sparse groups": chance(1),
    "line": [(f"{n:02}", f"{d:02}", 1.0 + (n * 7 + d * 3) % 5) for n in range(25) for d in (n, n + 1)],
    "alone": [("a", "d", 5.0), ("b", "e", 1e-300), ("c", "f", 1e300)],
}


@pytest.mark.parametrize("case", CASES)
def test_levels_equal_the_dense_fit(spark, case):
    odd = [("a", "x", None), ("a", "x", 0.0), ("b", "x", math.inf), ("b", "x", math.nan), (None, "x", 1.0), ("a", None, 1.0), ("only", "x", -1.0)]
    got = {r.npi: r[1:] for r in price_levels(spark.createDataFrame(CASES[case] + odd, PRICES)).collect()}
    want = dense_levels(CASES[case])
    assert got.keys() == want.keys()
    for npi, (level, drugs, group) in want.items():
        assert got[npi] == (pytest.approx(level, rel=1e-5), drugs, group)


def test_no_prices_give_no_levels(spark):
    assert price_levels(spark.createDataFrame([], PRICES)).collect() == []


def test_levels_from_claims(spark):
    unit_prices = [("001", "D1", 16.5 / 55), ("002", "D1", 0.3), ("003", "D1", 1.3), ("003", "D3", 7 / 9), ("004", "D1", 2.9), ("004", "D2", 2.0)]
    want = dense_levels(unit_prices)
    got = {r.npi: r[1:] for r in pharmacy_price_levels(*tables(spark)).collect()}
    assert got == {npi: (pytest.approx(level, rel=1e-5), drugs, group) for npi, (level, drugs, group) in want.items()}
