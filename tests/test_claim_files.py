"""Reading delivered files: JSON-array claim files, raw bodies and pharmacy CSV.

The file contents are made up for the tests.
"""

from __future__ import annotations

import datetime
import json

import pytest
from pyspark.errors import AnalysisException

from rxledger.operators.batches import claim_batch_file_audit
from rxledger.plans.claim_reports import delivered_files_report_run_job, read_claim_report, run_delivered_files
from rxledger.schemas import CLAIM_BATCHES_SCHEMA
from rxledger.sources.claim_files import (
    ingest_claim_batches,
    ingest_pharmacy_files,
    ingest_reversal_batches,
    read_claim_files,
    read_pharmacy_csv,
)

ELEMENT = {"id": "e1", "ndc": "00012345678", "npi": "0000000042", "quantity": 15, "price": 4.5,
           "timestamp": "2024-03-01T10:11:12"}


def _batches(spark, bodies):
    return spark.createDataFrame(list(bodies.items()), CLAIM_BATCHES_SCHEMA)


def _one(spark, element):
    rows = ingest_claim_batches(_batches(spark, {"f.json": json.dumps([element])})).collect()
    assert len(rows) == 1
    return rows[0]


def test_pretty_printed_and_one_line_bodies_give_the_same_rows(spark):
    elements = [ELEMENT, {**ELEMENT, "id": "e2"}]
    one_line = ingest_claim_batches(_batches(spark, {"f": json.dumps(elements)})).collect()
    pretty = ingest_claim_batches(_batches(spark, {"f": json.dumps(elements, indent=2)})).collect()
    assert one_line == pretty
    row = one_line[0]
    assert (row.id, row.ndc, row.npi, row.quantity, row.price) == ("e1", "00012345678", "0000000042", 15.0, 4.5)
    assert row.timestamp == datetime.datetime(2024, 3, 1, 10, 11, 12)
    assert row.source_file == "f"


@pytest.mark.parametrize(
    "value, expected",
    [("15", 15.0), ("8.5", 8.5), (8.5, 8.5), (-3, -3.0), ("x", None), ("", None), ("N/A", None),
     ("NaN", None), (None, None), (True, None)],
)
def test_numeric_fields_accept_numbers_and_numeric_text_only(spark, value, expected):
    assert _one(spark, {**ELEMENT, "quantity": value}).quantity == expected


def test_missing_keys_are_null_and_extra_keys_dropped(spark):
    element = {k: v for k, v in ELEMENT.items() if k not in ("ndc", "price")}
    row = _one(spark, {**element, "note": "x" * 500})
    assert row.ndc is None and row.price is None


@pytest.mark.parametrize("text", ["2024-02-30T01:02:03", "2024-03-01 10:11:12", "yesterday", None])
def test_unreadable_times_are_null(spark, text):
    assert _one(spark, {**ELEMENT, "timestamp": text}).timestamp is None


def test_empty_array_gives_no_rows(spark):
    assert ingest_claim_batches(_batches(spark, {"f": "[]"})).count() == 0


def test_body_that_is_not_json_fails_the_job(spark):
    with pytest.raises(Exception):
        ingest_claim_batches(_batches(spark, {"f": '[{"id": "e1", "quantity": 1'})).collect()


def test_file_audit_counts(spark):
    bodies = {
        "a": json.dumps([ELEMENT, {**ELEMENT, "quantity": "x"}, {**ELEMENT, "note": "n"},
                         {k: v for k, v in ELEMENT.items() if k != "npi"}, {**ELEMENT, "timestamp": "bad"}]),
        "b": "[]",
    }
    got = {r.source_file: r for r in claim_batch_file_audit(_batches(spark, bodies)).collect()}
    assert tuple(got["a"])[1:] == (5, 1, 1, 1, 1)
    assert tuple(got["b"])[1:] == (0, 0, 0, 0, 0)


def test_claim_files_keep_their_file_name_and_skip_hidden_files(spark, tmp_path):
    (tmp_path / "one.json").write_text(json.dumps([ELEMENT, {**ELEMENT, "id": "e2"}], indent=2))
    (tmp_path / "two.json").write_text("[]")
    (tmp_path / "_ignored.json").write_text(json.dumps([ELEMENT]))
    rows = read_claim_files(spark, str(tmp_path)).collect()
    assert sorted((r.source_file, r.id) for r in rows) == [("one.json", "e1"), ("one.json", "e2")]


def test_pharmacy_csv_keeps_leading_zeros(spark, tmp_path):
    (tmp_path / "p.csv").write_text("chain,npi\nhillside,0000000042\n")
    assert [tuple(r) for r in read_pharmacy_csv(spark, str(tmp_path)).collect()] == [("hillside", "0000000042")]


def test_pharmacy_csv_with_swapped_header_fails(spark, tmp_path):
    (tmp_path / "p.csv").write_text("npi,chain\n0000000042,hillside\n")
    with pytest.raises((AnalysisException, Exception)):
        read_pharmacy_csv(spark, str(tmp_path)).collect()


def test_reversal_files_as_arrays_or_lines(spark, tmp_path):
    # Made-up reversal rows, one re-sent with a later time.
    rows = [{"id": "r1", "claim_id": "c1", "timestamp": "2024-01-02T00:00:00"},
            {"id": "r1", "claim_id": "c1", "timestamp": "2024-01-05T00:00:00"}]
    (tmp_path / "arrays").mkdir()
    (tmp_path / "arrays" / "a.json").write_text(json.dumps(rows, indent=1))
    (tmp_path / "lines").mkdir()
    (tmp_path / "lines" / "b.json").write_text("\n".join(json.dumps(r) for r in rows))
    from rxledger.sources.claim_files import read_reversal_files

    arrays = read_reversal_files(spark, str(tmp_path / "arrays")).collect()
    lines = read_reversal_files(spark, str(tmp_path / "lines"), json_arrays=False).collect()
    assert [(r.id, r.claim_id, r.timestamp) for r in arrays] == [(r.id, r.claim_id, r.timestamp) for r in lines]
    assert {r.source_file for r in arrays} == {"a.json"}


def test_stored_report_array_reads_like_records(spark, tmp_path):
    # A made-up stored report written as one JSON array, reversal counts as floats.
    rows = [{"npi": "0000000042", "ndc": "00012345678", "reverted": 2.0, "fills": 3,
             "total_price": 16.5, "avg_price": 0.29999999999999993}]
    (tmp_path / "r.json").write_text(json.dumps(rows, indent=1))
    from rxledger.operators.metrics import normalize_metric_report
    from rxledger.sources.claim_files import read_metrics_report

    got = normalize_metric_report(read_metrics_report(spark, str(tmp_path), json_arrays=True)).collect()
    assert [tuple(r) for r in got] == [("0000000042", "00012345678", 2, 3, 16.5, 0.3)]


def test_union_batches_aligns_by_name(spark):
    from rxledger.sources.claim_files import union_batches

    a = spark.createDataFrame([("x", 1)], "id string, n int")
    b = spark.createDataFrame([(2, "y")], "n int, id string")
    c = spark.createDataFrame([("z",)], "id string")
    assert sorted(tuple(r) for r in union_batches(a, b, c).collect()) == [("x", 1), ("y", 2), ("z", None)]


BAD_JSON = ["", "  ", "[] []", '[{"id": "a"}] tail', "[{'id': 'a'}]", '[{"price": NaN}]', "[{"]


@pytest.mark.parametrize("ingest", [ingest_claim_batches, ingest_reversal_batches])
@pytest.mark.parametrize("body", BAD_JSON)
def test_a_body_that_is_not_json_fails(spark, ingest, body):
    with pytest.raises(Exception, match="not valid JSON"):
        ingest(_batches(spark, {"bad.json": body})).collect()


def test_reversal_elements_keep_their_text(spark):
    # Made-up reversals: odd ids, missing keys, an extra key, an unreadable time, one element twice.
    twice = {"claim_id": "C 1 ", "id": "é1", "timestamp": "2024-01-02T03:04:05", "reason": "x" * 300}
    bodies = {"a": json.dumps([twice, twice, {"timestamp": "soon"}, {"id": None, "claim_id": ""}], indent=2, ensure_ascii=False), "b": "[]"}
    at = datetime.datetime(2024, 1, 2, 3, 4, 5)
    got = [tuple(r) for r in ingest_reversal_batches(_batches(spark, bodies)).collect()]
    assert got == [("é1", "C 1 ", at, "a")] * 2 + [(None, None, None, "a"), (None, "", None, "a")]


def test_pharmacy_lines(spark):
    # Made-up pharmacies.
    bodies = {
        "a": 'chain,npi\r\nhill,0001\r\n"a ""b"" c","00,2"\r\n',
        "b": 'chain,npi\n"hill, east",3\n\n Hill ,4\n"",5\n,\nhill,""\nhill,0001\nhill,0001',
        "c": "chain,npi",
        "d": "chain,npi\r\n",
    }
    got = [tuple(r) for r in ingest_pharmacy_files(_batches(spark, bodies)).collect()]
    assert got == [
        ("hill", "0001", "a"), ('a "b" c', "00,2", "a"),
        ("hill, east", "3", "b"), (" Hill ", "4", "b"), (None, "5", "b"), (None, None, "b"), ("hill", None, "b"), ("hill", "0001", "b"), ("hill", "0001", "b"),
    ]


@pytest.mark.parametrize("body", ["", "npi,chain\n1,hill", "chain,npi,city\nhill,1,x", "hill,1", "Chain,npi\nhill,1", "chain;npi", "\nchain,npi\nhill,1"])
def test_a_pharmacy_file_without_its_header_fails(spark, body):
    with pytest.raises(Exception, match="no header chain,npi: bad.csv"):
        ingest_pharmacy_files(_batches(spark, {"good.csv": "chain,npi\n", "bad.csv": body})).collect()


def test_reports_from_delivered_files_equal_those_from_tables(spark, tmp_path):
    elements = [{**ELEMENT, "id": f"e{i}", "quantity": i % 3, "price": i - 1} for i in range(8)]
    for name, text in {
        "claims/a.json": json.dumps(elements[:5]),
        "claims/b.json": json.dumps(elements[5:]),
        "reversals/r.json": json.dumps([{"id": "r1", "claim_id": "e3", "timestamp": "2024-03-02T00:00:00"}]),
        "pharmacies/p.csv": "chain,npi\nhill,0000000042\n",
    }.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text)
    run_delivered_files(spark, *[str(tmp_path / d) for d in ("claims", "reversals", "pharmacies", "out")])
    (row,) = read_claim_report(spark, str(tmp_path / "out"), "claim_metrics").collect()
    # e0 has a negative price and e3 is reversed; six claims with 1+2+1+2+0+1 units remain.
    assert (row.reverted, row.fills, row.total_price) == (1, 6, 0 + 1 + 3 + 4 + 5 + 6)
    assert read_claim_report(spark, str(tmp_path / "out"), "quarantine").count() == 1
