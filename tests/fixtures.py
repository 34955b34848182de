"""A small hand-worked claims set whose expected reports are known.

All rows are made up for the tests. The claims cover a claim reversed twice, a
fully reversed key, a zero quantity, a price tie hidden by float noise, a
pharmacy in two chains, an unlisted pharmacy, and an invalid row sharing its id
with a valid row of the same file.
"""

from __future__ import annotations

import datetime

from rxledger.schemas import CLAIMS_SCHEMA, DIRECTORY_SCHEMA, REVERSALS_SCHEMA

T0 = datetime.datetime(2024, 1, 2, 3, 4, 5)

DIRECTORY = [
    ("hillside", "001"),
    ("northgate", "002"),
    ("hillside", "003"),
    ("amberly", "004"),
    ("hillside", "001"),
    ("northgate", "004"),
]

REVERSALS = [("r1", "c3", T0), ("r2", "c3", T0), ("r3", "c10", T0), ("r4", "c99", T0)]

# (source_file, id, npi, ndc, quantity, price)
CLAIMS = [
    ("a", "c1", "001", "D1", 10.0, 3.0),
    ("a", "c2", "001", "D1", 30.0, 9.0),
    ("a", "c3", "001", "D1", 10.0, 50.0),
    ("a", "c4", "002", "D1", 1.0, 0.29999999999999993),
    ("a", "c5", "003", "D1", 10.0, 10.0),
    ("a", "c6", "003", "D1", 30.0, 42.0),
    ("a", "c7", "004", "D1", 2.0, 5.8),
    ("a", "c8", "999", "D1", 2.0, 0.2),
    ("a", "c9", "999", "D1", None, 5.0),
    ("a", "c10", "001", "D2", 5.0, 10.0),
    ("a", "c11", "002", "D2", 0.0, 4.0),
    ("a", "c12", "004", "D2", 8.5, 17.0),
    ("a", "c13", "003", "D3", None, 1.0),
    ("a", "c13", "003", "D3", 7.0, 7.0),
    ("b", "c14", "001", "D1", 15.0, 4.5),
    ("b", "c15", "002", "D3", 4.0, -1.0),
    ("b", "c16", "003", "D3", 2.0, 0.0),
    ("b", "c17", "999", "D1", 90.0, 9.0),
]

# npi, ndc, reverted, fills counted as claims, fills counted as files, total_price, avg_price
EXPECTED_METRICS = [
    ("001", "D1", 2, 3, 2, 16.5, 0.3),
    ("001", "D2", 1, 0, 1, 0.0, None),
    ("002", "D1", 0, 1, 1, 0.3, 0.3),
    ("002", "D2", 0, 1, 1, 4.0, None),
    ("003", "D1", 0, 2, 1, 52.0, 1.3),
    ("003", "D3", 0, 2, 2, 7.0, 0.7777777778),
    ("004", "D1", 0, 1, 1, 5.8, 2.9),
    ("004", "D2", 0, 1, 1, 17.0, 2.0),
]

EXPECTED_CHEAPEST = {
    "D1": [("hillside", 0.3), ("hillside", 1.3)],
    "D2": [("amberly", 2.0), ("hillside", None)],
    "D3": [("hillside", 0.7777777778)],
}

EXPECTED_QUANTITIES = {"D1": [10.0, 2.0, 30.0, 1.0, 15.0], "D2": [0.0, 5.0, 8.5], "D3": [2.0]}

EXPECTED_QUARANTINE = [("a", "c13"), ("b", "c15")]


def tables(spark):
    claims = spark.createDataFrame(
        [(cid, ndc, npi, q, p, T0, f) for f, cid, npi, ndc, q, p in CLAIMS], CLAIMS_SCHEMA
    )
    reversals = spark.createDataFrame([(rid, cid, ts, "r.json") for rid, cid, ts in REVERSALS], REVERSALS_SCHEMA)
    directory = spark.createDataFrame(DIRECTORY, DIRECTORY_SCHEMA)
    return claims, reversals, directory
