"""Hand-worked cases of directory reviews, chain savings and claim histories. All rows are made up for the tests."""

from __future__ import annotations

import datetime
import itertools

import pytest

from rxledger.operators.directory import directory_delivery_review
from rxledger.operators.pricing import chain_switch_savings
from rxledger.plans.stores import claim_history_table, merge_claim_history
from rxledger.schemas import CLAIMS_SCHEMA, DIRECTORY_SCHEMA, REVERSALS_SCHEMA
from rxledger.sources.claim_files import ingest_pharmacy_files

T = datetime.datetime(2024, 5, 1)
NAN = float("nan")


def claims_of(spark, rows):
    """Claims from ``(id, ndc, npi, quantity, price)`` and, if given, the file."""
    return spark.createDataFrame([(*row[:5], T, *(row[5:] or ("f",))) for row in rows], CLAIMS_SCHEMA)


@pytest.fixture(scope="module")
def reversals(spark):
    return spark.createDataFrame([("r", "gone", T, "r"), ("s", None, T, "r")], REVERSALS_SCHEMA)


def test_savings_at_the_cheapest_chain(spark, reversals):
    directory = spark.createDataFrame([("b", "1"), ("a", "2"), ("b", "2"), ("b", "2"), (None, "3"), ("c", "4")], DIRECTORY_SCHEMA)
    claims = claims_of(spark, [
        ("x", "d", "1", 10.0, 40.0), ("x", "d", "1", 10.0, 40.0), (None, "d", "2", 10.0, 10.0), ("gone", "d", "2", 1.0, 900.0),
        ("y", "d", "3", 1.0, 0.1), ("z", "d", "4", 0.0, 5.0), ("z", None, "4", 1.0, 5.0), ("z", "e", "4", 0.0, 5.0), ("z", "d", "1", None, 5.0),
    ])
    assert sorted(map(tuple, chain_switch_savings(claims, reversals, directory).collect())) == [
        ("d", "a", 10.0, 10.0, 1.0, "a", 1.0, 10.0),
        ("d", "b", 30.0, 90.0, 3.0, "a", 1.0, 30.0),
        ("d", "c", 0.0, 5.0, None, "a", 1.0, 0.0),
        ("e", "c", 0.0, 5.0, None, None, None, None),
    ]


def test_review_of_a_delivered_directory(spark, reversals):
    old = spark.createDataFrame([("a", "same"), ("b", "same"), ("a", "moved"), ("a", "gone"), (None, "bare"), ("a", None)], DIRECTORY_SCHEMA)
    files = spark.createDataFrame([("1", "chain,npi\nb,same\na,same\nA,moved\n"), ("2", "chain,npi\na,same\n,new\n,bare\n")], "source_file string, body string")
    claims = claims_of(spark, [("x", "d", "moved", 1.0, 2.5), ("x", "d", "moved", 1.0, 2.5), ("gone", "d", "gone", 1.0, 2.0), ("y", "d", "same", 1.0, 9.0), ("z", "d", "new", 1.0, NAN)])
    review = directory_delivery_review(old, ingest_pharmacy_files(files), claims, reversals)
    assert sorted(map(tuple, review.collect())) == [("gone", "removed", ["a"], [], 0, 0.0), ("moved", "moved", ["a"], ["A"], 2, 5.0), ("new", "added", [], [], 0, 0.0)]
    bad = files.unionByName(spark.createDataFrame([("3", "npi,chain\nsame,a\n")], files.schema))
    with pytest.raises(Exception, match="header"):
        directory_delivery_review(old, ingest_pharmacy_files(bad), claims, reversals).collect()


@pytest.mark.parametrize("order", list(itertools.permutations("ABC")))
def test_history_does_not_depend_on_the_order_of_files(spark, tmp_path, order):
    rows = [
        ("x", "d", "p", 1.0, NAN, "A"), ("x", "d", "p", 1.0, 5.0, "A"), ("x", "d", "p", 1.0, 7.0, "B"), ("x", "d", "p", 1.0, 5.0, "C"),
        ("y", None, "p", NAN, 1.0, "A"), ("y", None, "p", NAN, 1.0, "C"), ("z", "d", "p", 1.0, None, "B"), ("z", "d", "p", 1.0, NAN, "B"), (None, "d", "p", 1.0, 1.0, "C"),
    ]
    table = claim_history_table(spark, str(tmp_path / "history"))
    for n in (1, 2, 3, 3):
        history = merge_claim_history(table, claims_of(spark, [r for r in rows if r[5] in order[:n]]))
    got = sorted((r.id, r.version, str(r.price), r.from_file, r.until_file) for r in history.collect())
    assert got == [("x", 1, "5.0", "A", "B"), ("x", 2, "7.0", "B", "C"), ("x", 3, "5.0", "C", None), ("y", 1, "1.0", "A", None), ("z", 1, "nan", "B", None)]
