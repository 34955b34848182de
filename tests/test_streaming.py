"""Streams over files arriving in several micro-batches, stopped and restarted,
end equal to the batch jobs over all rows."""

from __future__ import annotations

import datetime
import json
import math

import pytest

from rxledger.operators.metrics import claim_metrics
from rxledger.operators.quantities import most_prescribed_quantities
from rxledger.operators.quarantine import claim_quarantine
from rxledger.operators.reversals import claim_reversal_matches
from rxledger.operators.timeline import weekly_drug_fills
from rxledger.schemas import CLAIM_BATCHES_SCHEMA, CLAIMS_SCHEMA, DIRECTORY_SCHEMA, REVERSALS_SCHEMA
from rxledger.sources.claim_files import ingest_claim_batches
from rxledger.sources.tables import ClaimTables
from rxledger.streaming import aggregates as sa
from rxledger.streaming import files as sf
from rxledger.streaming import reversals as sr


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def arrivals(spark, odd_dir, tmp_path_factory):
    """The odd-rows tables as part files: claims in three parts (a file's rows
    together), reversals in two, written in two stages."""
    t = ClaimTables.load(spark, odd_dir)
    root = tmp_path_factory.mktemp("arrivals")
    claims_dir, reversals_dir = str(root / "claims"), str(root / "reversals")
    claim_parts = t.claims.repartitionByRange(3, "source_file").cache()
    reversal_parts = t.reversals.repartitionByRange(2, "source_file").cache()
    return t, claims_dir, reversals_dir, claim_parts, reversal_parts, root


def _stage(parts, path, first_stage):
    from pyspark.sql import functions as F

    part = F.spark_partition_id()
    chosen = parts.where(part == 0) if first_stage else parts.where(part != 0)
    chosen.write.mode("append").parquet(path)


def test_streams_over_staged_arrivals_equal_batch_jobs(spark, arrivals):
    t, claims_dir, reversals_dir, claim_parts, reversal_parts, root = arrivals
    # Stage one: every reversal but only the first part of the claims, so many
    # reversals arrive before their claims.
    _stage(claim_parts, claims_dir, True)
    _stage(reversal_parts, reversals_dir, True)
    _stage(reversal_parts, reversals_dir, False)

    def run_all():
        sr.stream_claim_metrics(spark, claims_dir, reversals_dir, t.directory, str(root / "m"), str(root / "mc"))
        sr.stream_reversal_matches(spark, claims_dir, reversals_dir, str(root / "p"), str(root / "pc"))
        sf.stream_claim_quarantine(spark, claims_dir, t.directory, str(root / "q"), str(root / "qc"))
        sa.stream_quantity_counts(spark, claims_dir, str(root / "n"), str(root / "nc"))
        sa.stream_weekly_drug_fills(spark, claims_dir, str(root / "w"), str(root / "wc"))

    run_all()
    _stage(claim_parts, claims_dir, False)
    run_all()
    run_all()  # a restart with nothing new changes nothing

    _same(sr.current_claim_metrics(spark, str(root / "m")), claim_metrics(t.claims, t.reversals, t.directory))
    pairs = spark.read.parquet(str(root / "p"))
    _same(
        sr.current_reversal_matches(pairs, spark.read.schema(CLAIMS_SCHEMA).parquet(claims_dir)),
        claim_reversal_matches(t.claims, t.reversals),
    )
    quarantine = spark.read.schema(claim_quarantine(t.claims, t.directory).schema).json(str(root / "q"))
    _same(quarantine.select(*claim_quarantine(t.claims, t.directory).columns), claim_quarantine(t.claims, t.directory))
    _same(sa.current_most_prescribed_quantities(spark, str(root / "n")), most_prescribed_quantities(t.claims))
    _same(sa.current_weekly_drug_fills(spark, str(root / "w")), weekly_drug_fills(t.claims))


def test_claim_file_stream_writes_each_file_once(spark, tmp_path):
    # Made-up raw claim files.
    element = {"id": "e1", "ndc": "1", "npi": "2", "quantity": 1, "price": 2, "timestamp": "2024-01-01T00:00:00"}
    source = tmp_path / "batches"
    first = spark.createDataFrame([("f1", json.dumps([element, element]))], CLAIM_BATCHES_SCHEMA)
    second = spark.createDataFrame([("f2", "[]"), ("f3", json.dumps([element], indent=1))], CLAIM_BATCHES_SCHEMA)
    first.write.parquet(str(source))
    sf.stream_claim_batch_ingest(spark, str(source), str(tmp_path / "rows"), str(tmp_path / "ck"))
    second.write.mode("append").parquet(str(source))
    sf.stream_claim_batch_ingest(spark, str(source), str(tmp_path / "rows"), str(tmp_path / "ck"))
    sf.stream_claim_batch_ingest(spark, str(source), str(tmp_path / "rows"), str(tmp_path / "ck"))
    got = spark.read.schema(CLAIMS_SCHEMA).parquet(str(tmp_path / "rows"))
    _same(got, ingest_claim_batches(first.unionByName(second)))


def test_matches_hold_every_claim_that_the_stream_has_read(spark, tmp_path):
    # Made-up claims: the second delivery repeats a reversed id, an open claim and a null id.
    time = datetime.datetime(2024, 1, 1)
    claims_dir, reversals_dir, found_dir = str(tmp_path / "claims dir"), str(tmp_path / "reversals"), str(tmp_path / "found")

    def deliver(*ids):
        spark.createDataFrame([(i, "d", "p", 1.0, 2.0, time, "f") for i in ids], CLAIMS_SCHEMA).coalesce(1).write.mode("append").parquet(claims_dir)

    def current():
        rows = sr.current_reversal_matches(spark.read.parquet(found_dir), spark.read.schema(CLAIMS_SCHEMA).parquet(claims_dir))
        return sorted((str(r.id), r.reverted) for r in rows.collect())

    deliver("reversed", "open", None)
    spark.createDataFrame([("r", "reversed", time, "f")], REVERSALS_SCHEMA).write.parquet(reversals_dir)
    sr.stream_reversal_matches(spark, claims_dir, reversals_dir, found_dir, str(tmp_path / "checkpoint"))
    first = [("None", 0), ("open", 0), ("reversed", 1)]
    assert current() == first
    deliver("reversed", "open", None)
    assert current() == first
    sr.stream_reversal_matches(spark, claims_dir, reversals_dir, found_dir, str(tmp_path / "checkpoint"))
    assert current() == sorted(first * 2)


def test_streamed_totals_of_infinite_and_very_large_prices(spark, tmp_path):
    # Made-up claims: one infinite price stays, another is reversed after it was counted.
    time = datetime.datetime(2024, 1, 1)
    rows = [("a", "stays", 1.0, math.inf), ("b", "stays", 1.0, 2.0), ("c", "goes", 1.0, math.inf), ("d", "goes", 2.0, 3.0), ("e", "large", 1.0, 1e29), ("f", "large", 1.0, 1e29), ("g", "huge", 4.0, 1e300)]
    claims = spark.createDataFrame([(i, ndc, "p", q, price, time, "f") for i, ndc, q, price in rows], CLAIMS_SCHEMA)
    reversals = spark.createDataFrame([("r", "c", time, "f")], REVERSALS_SCHEMA)
    directory = spark.createDataFrame([("chain", "p")], DIRECTORY_SCHEMA)
    paths = [str(tmp_path / name) for name in ("claims", "reversals")]
    claims.write.parquet(paths[0])
    reversals.limit(0).write.parquet(paths[1])
    for delivered in (reversals, reversals.limit(0)):
        sr.stream_claim_metrics(spark, *paths, directory, str(tmp_path / "totals"), str(tmp_path / "checkpoint"))
        delivered.write.mode("append").parquet(paths[1])
        sr.stream_claim_metrics(spark, *paths, directory, str(tmp_path / "totals"), str(tmp_path / "checkpoint"))
    got = sr.current_claim_metrics(spark, str(tmp_path / "totals"))
    assert {r.ndc: r.total_price for r in got.collect()} == {"stays": math.inf, "goes": 3.0, "large": 2e29, "huge": 1e300}
    _same(got, claim_metrics(claims, reversals, directory))


def test_claims_and_reversals_in_turns_need_no_memory_of_tasks(spark, tmp_path):
    # Made-up deliveries: claims before, with and after their reversals, repeated ids and reversals, and null ids.
    time = datetime.datetime(2024, 1, 1)
    deliveries = [(["a", "b", "b", None], []), ([], ["a", "b", None]), (["c", "a", "d"], ["a", "c", "c", "e"]), (["e", "f"], ["d", "b"])]
    directory = spark.createDataFrame([("chain", "p")], DIRECTORY_SCHEMA)
    at = {name: str(tmp_path / name) for name in ("claims", "reversals", "totals", "found", "totals_checkpoint", "found_checkpoint")}

    def run_both():
        return [
            sr.stream_claim_metrics(spark, at["claims"], at["reversals"], directory, at["totals"], at["totals_checkpoint"]),
            sr.stream_reversal_matches(spark, at["claims"], at["reversals"], at["found"], at["found_checkpoint"]),
        ]

    def check():
        claims, reversals = spark.read.schema(CLAIMS_SCHEMA).parquet(at["claims"]), spark.read.schema(REVERSALS_SCHEMA).parquet(at["reversals"])
        _same(sr.current_claim_metrics(spark, at["totals"]), claim_metrics(claims, reversals, directory))
        _same(sr.current_reversal_matches(spark.read.parquet(at["found"]), claims), claim_reversal_matches(claims, reversals))

    for n, (ids, reversed_ids) in enumerate(deliveries):
        spark.createDataFrame([(i, "x" if i in ("a", "c") else "y", "p", 2.0, 3.0 + n, time, "f") for i in ids], CLAIMS_SCHEMA).write.mode("append").parquet(at["claims"])
        spark.createDataFrame([("r", i, time, "f") for i in reversed_ids], REVERSALS_SCHEMA).write.mode("append").parquet(at["reversals"])
        for query in run_both():
            assert not any(progress["stateOperators"] for progress in query.recentProgress)
        check()
    # A stop before the last micro-batch was marked as done: it is replayed.
    for name in ("totals_checkpoint", "found_checkpoint"):
        last = max((tmp_path / name / "commits").glob("[0-9]*"), key=lambda path: int(path.name))
        last.unlink()
        last.with_name(f".{last.name}.crc").unlink(missing_ok=True)
    run_both()
    check()
