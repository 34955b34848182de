"""Exact medians per group against a direct computation."""

from __future__ import annotations

import random
import statistics

from rxledger.operators.medians import exact_median_by


def test_medians_match_direct_computation(spark):
    rng = random.Random(7)
    # Made-up groups: one holding most rows, odd and even counts, heavy ties, a single value.
    rows = [("hot", float(rng.randint(1, 50))) for _ in range(3001)]
    rows += [("even", v) for v in (4.0, 1.0, 3.0, 2.0)]
    rows += [("ties", 5.0)] * 6 + [("ties", 9.0)] * 5
    rows += [("one", 2.5), ("nulls", None), ("nulls", 7.0)]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r.k: r.median for r in exact_median_by(df, "k", "v", partitions=16).collect()}
    expected = {}
    for key in {k for k, _ in rows}:
        expected[key] = statistics.median([v for k, v in rows if k == key and v is not None])
    assert got == expected
