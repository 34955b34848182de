"""Jobs that store their output, run again after the input has changed."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rxledger.operators.directory import chain_overlap_groups
from rxledger.plans import claim_reports, stores
from rxledger.streaming.aggregates import current_most_prescribed_quantities, stream_quantity_counts

JOBS = [
    claim_reports.claim_quarantine_job,
    stores.per_file_claim_totals_job,
    stores.merge_quantity_counts_job,
    stores.refresh_batch_totals_job,
    stores.current_claim_versions_job,
    stores.latest_reversals_job,
]


@pytest.fixture(scope="module")
def folders(spark, odd_dir, tmp_path_factory):
    """Two data folders: one loses half of its claims between the runs, the other never had them."""
    root = tmp_path_factory.mktemp("tables")
    for name in ("claim_records", "claim_reversals", "pharmacy_directory", "batch_totals"):
        table = spark.read.parquet(f"{odd_dir}/{name}.parquet")
        half = table.where(F.crc32("source_file") % 2 == 0) if name == "claim_records" else table
        table.write.parquet(f"{root}/changed/{name}.parquet")
        half.write.parquet(f"{root}/fresh/{name}.parquet")
    for job in JOBS:
        job(spark, f"{root}/changed").count()
    spark.read.parquet(f"{root}/fresh/claim_records.parquet").write.mode("overwrite").parquet(f"{root}/changed/claim_records.parquet")
    return root


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_a_second_run_equals_a_first_one_over_the_same_tables(spark, folders, job):
    again, fresh = (sorted(map(str, job(spark, f"{folders}/{d}").collect())) for d in ("changed", "fresh"))
    assert again == fresh


def test_streamed_quantities_keep_files_that_arrive_in_pieces(spark, odd_dir, tmp_path):
    claims = spark.read.parquet(f"{odd_dir}/claim_records.parquet")
    for part in range(3):
        claims.where(F.pmod(F.hash("id", "price"), F.lit(3)) == part).write.mode("append").parquet(str(tmp_path / "claims"))
        stream_quantity_counts(spark, str(tmp_path / "claims"), str(tmp_path / "counts"), str(tmp_path / "checkpoint"))
    got = current_most_prescribed_quantities(spark, str(tmp_path / "counts"))
    want = claim_reports.most_prescribed_quantities_job(spark, odd_dir)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.select(*got.columns).collect()))


def test_a_long_line_of_linked_chains_is_one_group(spark):
    rows = [(f"chain {i:03}", f"{i + k}") for i in range(150) for k in (0, 1)]
    groups = chain_overlap_groups(spark.createDataFrame([*rows, ("alone", None)], "chain string, npi string")).collect()
    assert {(g.group_name, g.pharmacies) for g in groups} == {("chain 000", 151), ("alone", 0)}
