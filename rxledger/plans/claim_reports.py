"""The claim reports: metrics, cheapest chains, common quantities and quarantine."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from rxledger.operators.metrics import claim_metrics
from rxledger.operators.pricing import cheapest_chains
from rxledger.operators.quantities import most_prescribed_quantities
from rxledger.operators.quarantine import claim_quarantine
from rxledger.schemas import (
    CHEAPEST_CHAINS_SCHEMA,
    CLAIM_COLUMNS,
    METRICS_SCHEMA,
    QUANTITIES_SCHEMA,
    QUARANTINE_SCHEMA,
)
from rxledger.session import job_dir
from rxledger.sources.sinks import (
    current_run_dir,
    new_run_id,
    publish_run,
    read_json_report,
    write_json_report,
)
from rxledger.sources.claim_files import (
    ingest_claim_batches,
    ingest_pharmacy_files,
    ingest_reversal_batches,
    read_claim_files,
    read_pharmacy_csv,
    read_reversal_files,
)
from rxledger.sources.tables import ClaimTables, read_directory, read_table
from rxledger.operators.metrics import normalize_metric_report

REPORTS = ("claim_metrics", "cheapest_chains", "most_prescribed_quantities", "quarantine")


def run_claim_reports(
    claims: DataFrame,
    reversals: DataFrame,
    directory: DataFrame,
    out_dir: str,
    chains_top_n: int = 2,
    quantities_top_n: int = 5,
) -> str:
    """Write the four reports of one run under ``out_dir`` and publish them together.

    The claims are read once and kept (memory, spilling to disk) for the three
    reports that need them. Cheapest chains are built from the metrics as written,
    so they rank exactly the published prices. The three reports by key are sorted by it.
    The run writes into a folder of its own and is published only after every
    report is complete, so a failed run never replaces a complete set of reports.
    Returns the run's folder.
    """
    spark = claims.sparkSession
    run_id = new_run_id()
    run_dir = f"{out_dir}/runs/{run_id}"
    claims = claims.select(*CLAIM_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    directory = directory.select("chain", "npi").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        metrics = claim_metrics(claims, reversals, directory)
        write_json_report(metrics.orderBy("npi", "ndc"), f"{run_dir}/claim_metrics")
        written = read_json_report(spark, f"{run_dir}/claim_metrics", METRICS_SCHEMA)
        chains = cheapest_chains(written, directory, chains_top_n)
        write_json_report(chains.orderBy("ndc"), f"{run_dir}/cheapest_chains")
        quantities = most_prescribed_quantities(claims, quantities_top_n)
        write_json_report(quantities.orderBy("ndc"), f"{run_dir}/most_prescribed_quantities")
        quarantine = claim_quarantine(claims, directory)
        write_json_report(quarantine, f"{run_dir}/quarantine", partition_by="source_file")
        publish_run(spark, out_dir, run_id)
    finally:
        claims.unpersist()
        directory.unpersist()
    return run_dir


def run_delivered_files(spark: SparkSession, claims_dir: str, reversals_dir: str, pharmacies_dir: str, out_dir: str) -> str:
    """Write all reports from folders of delivered claim, reversal and pharmacy files."""
    return run_claim_reports(
        read_claim_files(spark, claims_dir), read_reversal_files(spark, reversals_dir), read_pharmacy_csv(spark, pharmacies_dir), out_dir
    )


def read_claim_report(spark: SparkSession, out_dir: str, report: str) -> DataFrame:
    """Read one report of the latest published run under ``out_dir``."""
    schemas = {
        "claim_metrics": METRICS_SCHEMA,
        "cheapest_chains": CHEAPEST_CHAINS_SCHEMA,
        "most_prescribed_quantities": QUANTITIES_SCHEMA,
        "quarantine": QUARANTINE_SCHEMA,
    }
    return read_json_report(spark, f"{current_run_dir(spark, out_dir)}/{report}", schemas[report])


def claim_reports_run_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all four reports from one read of the inputs; returns the published claim metrics."""
    t = ClaimTables.load(spark, tables_dir)
    out_dir = job_dir(spark, "claim_reports", tables_dir)
    run_claim_reports(t.claims, t.reversals, t.directory, out_dir)
    return read_claim_report(spark, out_dir, "claim_metrics")


def delivered_files_report_run_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all four reports from raw claim, reversal and pharmacy files; returns the published claim metrics.

    A file of any kind that cannot be read fails the run, and the reports of the previous run stay.
    """
    claims, reversals, pharmacies = (read_table(spark, tables_dir, name) for name in ("claim_batches", "reversal_batches", "pharmacy_files"))
    out_dir = job_dir(spark, "delivered_files_reports", tables_dir)
    run_claim_reports(ingest_claim_batches(claims), ingest_reversal_batches(reversals), ingest_pharmacy_files(pharmacies), out_dir)
    return read_claim_report(spark, out_dir, "claim_metrics")


def _write_and_read(df: DataFrame, path: str, schema, partition_by: str | None = None) -> DataFrame:
    write_json_report(df, path, partition_by)
    return read_json_report(df.sparkSession, path, schema)


def claim_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claim metrics per pharmacy and drug, written as a JSON report."""
    t = ClaimTables.load(spark, tables_dir)
    path = job_dir(spark, "claim_metrics", tables_dir)
    return _write_and_read(claim_metrics(t.claims, t.reversals, t.directory), path, METRICS_SCHEMA)


def claim_metrics_file_fills_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claim metrics with fills counted as delivered files, written as a JSON report."""
    t = ClaimTables.load(spark, tables_dir)
    path = job_dir(spark, "claim_metrics_file_fills", tables_dir)
    return _write_and_read(claim_metrics(t.claims, t.reversals, t.directory, fills="files"), path, METRICS_SCHEMA)


def cheapest_chains_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cheapest chains per drug from fresh claim metrics, written as a JSON report."""
    t = ClaimTables.load(spark, tables_dir)
    metrics = claim_metrics(t.claims, t.reversals, t.directory)
    path = job_dir(spark, "cheapest_chains", tables_dir)
    return _write_and_read(cheapest_chains(metrics, t.directory), path, CHEAPEST_CHAINS_SCHEMA)


def cheapest_chains_from_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cheapest chains per drug from a stored metrics report, without reading any claims."""
    stored = read_table(spark, tables_dir, "metric_reports")
    path = job_dir(spark, "cheapest_chains_from_report", tables_dir)
    return _write_and_read(cheapest_chains(stored, read_directory(spark, tables_dir)), path, CHEAPEST_CHAINS_SCHEMA)


def most_prescribed_quantities_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most prescribed quantities per drug, written as a JSON report."""
    t = ClaimTables.load(spark, tables_dir)
    path = job_dir(spark, "most_prescribed_quantities", tables_dir)
    return _write_and_read(most_prescribed_quantities(t.claims), path, QUANTITIES_SCHEMA)


def claim_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid claims of listed pharmacies, written as JSON in one folder per delivered file."""
    t = ClaimTables.load(spark, tables_dir)
    path = job_dir(spark, "claim_quarantine", tables_dir)
    return _write_and_read(claim_quarantine(t.claims, t.directory), path, QUARANTINE_SCHEMA, partition_by="source_file")


def normalized_metric_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the stored metrics report from its files with whole reversal counts and rounded prices."""
    return normalize_metric_report(read_table(spark, tables_dir, "metric_reports"))
