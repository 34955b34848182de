"""Hand-worked cases of rebills, reversal development, restated metrics and repaired codes.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime
import pathlib
import random

import pytest

from rxledger.operators import reversals as r
from rxledger.operators.metrics import claim_metrics, per_file_claim_totals, rollup_batch_totals
from rxledger.operators.timeline import reversal_development
from rxledger.operators.validity import standardized_claims
from rxledger.plans.stores import latest_reversals_table
from rxledger.schemas import CLAIMS_SCHEMA, DIRECTORY_SCHEMA, REVERSALS_SCHEMA
from rxledger.session import shared_dir
from rxledger.streaming.reversals import stream_latest_reversals


def at(month, day=1, hour=0):
    return datetime.datetime(2024, month, day, hour)


def claims_of(spark, rows):
    """Claims from ``(id, ndc, npi, quantity, price, time)``."""
    return spark.createDataFrame([(*row, "f") for row in rows], CLAIMS_SCHEMA)


def reversals_of(spark, rows, file="r"):
    """Reversals from ``(id, claim_id, time)``."""
    return spark.createDataFrame([(*row, file) for row in rows], REVERSALS_SCHEMA)


def test_rebills(spark):
    claims = claims_of(spark, [
        ("a", "d", "p", 5.0, 1.0, at(1)),
        ("a", "d", "p", 5.0, 2.0, at(3)),  # Its own id is no rebill, though it comes first.
        ("c", "d", "p", 5.0, 9.0, at(3, 2)), ("b", "d", "p", 5.0, 8.0, at(3, 2)), ("b", "d", "p", 5.0, 7.0, at(3, 2)),
        ("e", "d", "p", 0.0, 1.0, at(1)), ("f", "d", "p", -0.0, 1.0, at(2)),
        ("g", None, "p", 5.0, 1.0, at(1)), ("h", "d", "p", 6.0, 1.0, at(4)), ("i", "d", "p", 6.0, None, at(5)), (None, "d", "p", 6.0, 3.0, at(5)),
    ])
    times = reversals_of(spark, [("1", "a", at(2, 9)), ("2", "a", at(2)), ("3", "e", at(2)), ("4", "g", at(2)), ("5", "h", at(4)), ("6", "b", None), ("7", None, at(1)), ("8", "i", at(1))])
    got = {(x.id, x.price): (x.reversed_at, x.rebill_id, x.rebilled_at, x.rebill_price) for x in r.reversed_claim_rebills(claims, times).collect()}
    assert got == {
        ("a", 1.0): (at(2), "b", at(3, 2), 7.0), ("a", 2.0): (at(2), "b", at(3, 2), 7.0), ("e", 1.0): (at(2), "f", at(2), 1.0),
        ("g", 1.0): (at(2), None, None, None), ("h", 1.0): (at(4), None, None, None),
    }


@pytest.mark.parametrize("partitions", [1, 7, 40])
def test_rebills_of_one_busy_pharmacy_over_any_partitions(spark, partitions):
    draw = random.Random(2)
    ids = [f"c{draw.randrange(12)}" for _ in range(300)]
    rows = [(i, "d", "p" if n % 9 else "q", 1.0, float(draw.randrange(4)), at(1 + draw.randrange(12), 1 + draw.randrange(3))) for n, i in enumerate(ids)]
    reversed_at = {f"c{i}": at(1 + draw.randrange(12)) for i in range(0, 12, 2)}
    want = []
    for i, ndc, npi, units, price, _ in rows:
        if i in reversed_at:
            later = [(t, j, x) for j, _, of, _, x, t in rows if of == npi and t >= reversed_at[i] and j != i]
            want.append((i, npi, price, *(min(later) if later else (None, None, None))))
    found = r.reversed_claim_rebills(claims_of(spark, rows), reversals_of(spark, [("r", i, t) for i, t in reversed_at.items()]), partitions).collect()
    assert sorted((str(x) for x in want)) == sorted(str((x.id, x.npi, x.price, x.rebilled_at, x.rebill_id, x.rebill_price)) for x in found)


def test_rebills_pass_over_copies_and_store_no_claims(spark):
    copies = [("a", "d", "p", 5.0, 1.0, at(3))] * 4 + [("b", "d", "p", 5.0, 2.0, at(4))] * 3
    stored = lambda: {path for path in pathlib.Path(shared_dir(spark).removeprefix("file:")).rglob("part-*")}
    before = stored()
    got = r.reversed_claim_rebills(claims_of(spark, copies), reversals_of(spark, [("1", "a", at(2)), ("2", "b", at(4))])).collect()
    assert sorted((x.id, x.rebill_id) for x in got if x.id == "a") == [("a", "b")] * 4
    assert [x.rebill_id for x in got if x.id == "b"] == [None] * 3
    assert stored() == before


def test_reversal_development(spark):
    claims = claims_of(spark, [
        ("a", "d", "p", 1.0, 10.0, at(3, 31)), ("b", "d", "p", 1.0, 20.0, at(3)), ("c", "d", "p", 1.0, 30.0, at(3)), ("d", "d", "p", 1.0, 40.0, at(3)),
        ("e", "d", "p", 1.0, 0.0, at(4)), ("a", "d", "other", 1.0, 99.0, at(3)), ("a", "d", "p", None, 99.0, at(3)), ("a", "d", "p", 1.0, 99.0, None),
    ])
    times = reversals_of(spark, [("1", "a", at(4)), ("2", "a", at(9)), ("3", "b", at(2)), ("4", "c", at(4, 30)), ("5", "e", at(4)), ("6", "d", None)])
    got = reversal_development(claims, times, spark.createDataFrame([("x", "p"), ("y", "p")], DIRECTORY_SCHEMA)).collect()
    month = lambda m: datetime.date(2024, m, 1)
    assert sorted(map(tuple, got)) == [(month(3), -1, 1, 20.0, 20.0, 0.2), (month(3), 1, 2, 40.0, 60.0, 0.6), (month(4), 0, 1, 0.0, 0.0, None)]


def test_repaired_codes(spark):
    codes = [("12345-6789-01", "42"), ("\u300012345678901\t", " 0000000042"), ("1234-6789-01", "4 2"), (None, None), ("12345-6789-01x", "12345678901"), ("", "")]
    claims = claims_of(spark, [(str(i), ndc, npi, None, None, None) for i, (ndc, npi) in enumerate(codes)])
    directory = spark.createDataFrame([("x", "042 "), ("x", None)], DIRECTORY_SCHEMA)
    once = standardized_claims(claims, directory)
    got = {int(x.id): (x.ndc, x.npi, x.repaired, x.listed) for x in once.collect()}
    assert got == {
        0: ("12345678901", "0000000042", True, True), 1: ("12345678901", "0000000042", True, True), 2: ("1234-6789-01", "4 2", False, False),
        3: (None, None, False, False), 4: ("12345-6789-01x", "12345678901", False, False), 5: ("", "", False, False),
    }
    again = standardized_claims(once.select(*claims.columns), directory)
    assert again.where("repaired").count() == 0 and again.drop("repaired").exceptAll(once.drop("repaired")).count() == 0


def test_streamed_reversals_in_any_order_and_after_a_restart(spark, odd_dir, tmp_path):
    rows = spark.read.parquet(f"{odd_dir}/claim_reversals.parquet")
    table = latest_reversals_table(spark, str(tmp_path / "table"))
    for part in rows.randomSplit([1.0] * 3, seed=5):
        part.write.mode("append").parquet(str(tmp_path / "arriving"))
        stream_latest_reversals(str(tmp_path / "arriving"), table, str(tmp_path / "checkpoint"))
    want = r.latest_reversals(rows)
    assert table.rows().exceptAll(want).count() == 0 and want.exceptAll(table.rows()).count() == 0


def test_sums_hold_infinite_and_very_large_prices_in_any_order(spark):
    prices = {"huge": [1e29, 3.5, 1e17, 2e29, 0.1, 1e18] * 3, "infinite": [1.5, float("inf"), 2.0], "large": [1e17, 0.25, 5e16]}
    rows = [(f"{drug}{n}", drug, "p", 2.0, price, None) for drug, some in prices.items() for n, price in enumerate(some)]
    directory = spark.createDataFrame([("x", "p")], DIRECTORY_SCHEMA)
    found = []
    for order in (rows, rows[::-1], sorted(rows, key=lambda row: row[4])):
        claims = claims_of(spark, order).repartition(3)
        found.append({x.ndc: (x.fills, x.total_price, x.avg_price) for x in claim_metrics(claims, reversals_of(spark, [("1", "other", None)]), directory).collect()})
    assert found[0] == found[1] == found[2]
    total = found[0]["huge"][1]
    assert found[0]["infinite"] == (3, float("inf"), None) and found[0]["large"][1] == 1.5e17 and abs(total / 9e29 - 1) < 1e-9
    assert rollup_batch_totals(per_file_claim_totals(claims, reversals_of(spark, [("1", "other", None)]), directory)).where("total_price > 8e29").count() == 2
