"""Stored tables that later runs update: per-file totals and counts, loaded claims,
current claim and reversal versions.

All of them are keyed tables (``rxledger.sources.keyed_table``): a merge rewrites only
the part that holds keys of the batch, and re-running a job after a stop, at any point,
merges every file once.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxledger.operators import batches as b
from rxledger.operators import metrics as m
from rxledger.operators import quantities as q
from rxledger.operators import versions as vs
from rxledger.operators import reversals as r
from rxledger.schemas import (
    BATCH_TOTALS_SCHEMA,
    CLAIMS_SCHEMA,
    METRICS_SCHEMA,
    QUANTITY_COUNTS_BY_FILE_SCHEMA,
    QUARANTINE_SCHEMA,
    REVERSALS_SCHEMA,
)
from rxledger.session import job_dir, reliable_checkpoint
from rxledger.sources.claim_files import ingest_claim_batches, ingest_pharmacy_files, ingest_reversal_batches
from rxledger.sources.keyed_table import KeyedTable
from rxledger.sources.sinks import read_json_report, write_json_report
from rxledger.sources.tables import ClaimTables, read_claims, read_reversals, read_table


def _fields(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]


def store_by_file(df: DataFrame, path: str, schema: T.StructType) -> DataFrame:
    """Store ``df``, a complete table of rows per file, at ``path`` and return the stored table."""
    table = KeyedTable(df.sparkSession, path, schema, ["source_file"])
    table.merge(df, df.sparkSession.createDataFrame([], "name string, digest long"), lambda _, rows: rows, replace_all=True)
    return table.rows()


# Per-file partial totals and counts.


def per_file_claim_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store partial metrics totals per delivered file, pharmacy and drug."""
    t = ClaimTables.load(spark, tables_dir)
    totals = m.per_file_claim_totals(t.claims, t.reversals, t.directory)
    return store_by_file(totals, job_dir(spark, "per_file_claim_totals", tables_dir), BATCH_TOTALS_SCHEMA)


def refresh_batch_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace stored per-file totals of re-delivered files; keep the others as stored."""
    t = ClaimTables.load(spark, tables_dir)
    refreshed = m.refresh_batch_totals(read_table(spark, tables_dir, "batch_totals"), t.claims, t.reversals, t.directory)
    return store_by_file(refreshed, job_dir(spark, "refresh_batch_totals", tables_dir), BATCH_TOTALS_SCHEMA)


def incremental_claim_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the stored per-file totals, roll them up and write the metrics report."""
    refreshed = refresh_batch_totals_job(spark, tables_dir)
    path = job_dir(spark, "incremental_claim_metrics", tables_dir)
    write_json_report(m.rollup_batch_totals(refreshed), path)
    return read_json_report(spark, path, METRICS_SCHEMA)


def rollup_batch_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roll stored per-file totals up into a metrics report."""
    path = job_dir(spark, "rollup_batch_totals", tables_dir)
    write_json_report(m.rollup_batch_totals(read_table(spark, tables_dir, "batch_totals")), path)
    return read_json_report(spark, path, METRICS_SCHEMA)


def quantity_counts_by_file_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store quantity counts per delivered file, drug and quantity."""
    counts = q.quantity_counts_by_file(read_claims(spark, tables_dir))
    return store_by_file(counts, job_dir(spark, "quantity_counts_by_file", tables_dir), QUANTITY_COUNTS_BY_FILE_SCHEMA)


def merge_quantity_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the stored per-file quantity counts into one count per drug and quantity."""
    return q.merge_quantity_counts(quantity_counts_by_file_job(spark, tables_dir))


# Raw claim files.


def ingest_claim_batches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_claim_batches(read_table(spark, tables_dir, "claim_batches"))


def reversal_files_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reversal rows of raw delivered reversal files."""
    return ingest_reversal_batches(read_table(spark, tables_dir, "reversal_batches"))


def pharmacy_files_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chain and pharmacy rows of raw delivered pharmacy files."""
    return ingest_pharmacy_files(read_table(spark, tables_dir, "pharmacy_files"))


def all_claim_sources_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return b.all_claim_sources(read_claims(spark, tables_dir), read_table(spark, tables_dir, "claim_batches"))


def claim_batch_file_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return b.claim_batch_file_audit(read_table(spark, tables_dir, "claim_batches"))


def claim_batch_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine invalid elements of raw files, one folder per file."""
    rows = b.claim_batch_quarantine(read_table(spark, tables_dir, "claim_batches"))
    path = job_dir(spark, "claim_batch_quarantine", tables_dir)
    write_json_report(rows, path, partition_by="source_file")
    return read_json_report(spark, path, QUARANTINE_SCHEMA)


def batch_claim_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claim metrics straight from raw claim files, written as a report."""
    t = ClaimTables.load(spark, tables_dir)
    claims = ingest_claim_batches(read_table(spark, tables_dir, "claim_batches"))
    path = job_dir(spark, "batch_claim_metrics", tables_dir)
    write_json_report(m.claim_metrics(claims, t.reversals, t.directory), path)
    return read_json_report(spark, path, METRICS_SCHEMA)


def load_claim_batches(batches: DataFrame, loaded_claims: DataFrame, claims_dir: str, quarantine_dir: str) -> DataFrame:
    """Load new raw claim files: valid rows into the table at ``claims_dir``, invalid rows into ``quarantine_dir``.

    Files already among ``loaded_claims`` or in the table are skipped whole. A file counts as
    loaded together with its rows, after its invalid rows are in quarantine, so a stop at any
    point and a re-run leave every file loaded exactly once. Returns the table's valid rows of
    all files that are not among ``loaded_claims``.
    """
    table = KeyedTable(batches.sparkSession, claims_dir, CLAIMS_SCHEMA, ["source_file"])
    open_files = b.new_claim_batches(batches, loaded_claims)
    names = open_files.select("source_file")
    # The names of the new files: one row per file, kept so later steps reuse them.
    new_files = reliable_checkpoint(names.join(table.merged().withColumnRenamed("name", "source_file"), "source_file", "left_anti"))
    if not new_files.isEmpty():
        parsed = ingest_claim_batches(batches.join(new_files, "source_file", "left_semi")).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            valid, invalid = b.split_loaded_rows(parsed)
            (
                invalid.hint("rebalance", "source_file")
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .option("ignoreNullFields", "false")
                .partitionBy("source_file")
                .json(quarantine_dir)
            )
            merged = new_files.select(F.col("source_file").alias("name"), F.lit(None).cast("long").alias("digest"))
            table.merge(valid, merged, lambda before, rows: before.unionByName(rows))
        finally:
            parsed.unpersist()
    return table.rows().join(names, "source_file", "left_semi").select(*_fields(CLAIMS_SCHEMA))


def load_claim_batches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = job_dir(spark, "load_claim_batches", tables_dir)
    return load_claim_batches(
        read_table(spark, tables_dir, "claim_batches"),
        read_claims(spark, tables_dir),
        f"{out}/claims",
        f"{out}/quarantine",
    )


# Current versions of claims and reversals.


_CLAIM_VERSIONS_SCHEMA = T.StructType([*CLAIMS_SCHEMA.fields, T.StructField("versions", T.LongType())])
_REVERSAL_VERSIONS_SCHEMA = T.StructType([*REVERSALS_SCHEMA.fields, T.StructField("copies", T.LongType())])


def claim_versions_table(spark: SparkSession, store_dir: str) -> KeyedTable:
    """The stored table of current claim versions."""
    return KeyedTable(spark, store_dir, _CLAIM_VERSIONS_SCHEMA, ["id"])


def latest_reversals_table(spark: SparkSession, store_dir: str) -> KeyedTable:
    """The stored table of current reversals."""
    return KeyedTable(spark, store_dir, _REVERSAL_VERSIONS_SCHEMA, ["id"])


def upsert_claim_versions(store_dir: str, batch: DataFrame, batch_id: str) -> DataFrame:
    """Merge a batch of claim rows into the current-claims table stored under ``store_dir``.

    The rows of one delivered file may come in several batches. A batch sent again
    under the same ``batch_id`` changes nothing.
    """
    table = claim_versions_table(batch.sparkSession, store_dir)
    table.merge_batch(batch, batch_id, vs.merge_claim_versions)
    return table.rows()


def current_claim_versions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge newly delivered claim files into the stored table of current claim versions."""
    table = claim_versions_table(spark, job_dir(spark, "current_claim_versions", tables_dir, layout="3"))
    return table.merge_new_files(read_claims(spark, tables_dir), vs.merge_claim_versions)


def claim_history_table(spark: SparkSession, store_dir: str) -> KeyedTable:
    """The stored rows, one per claim id and delivered file, from which the history is told."""
    return KeyedTable(spark, store_dir, CLAIMS_SCHEMA, ["id"])


def merge_claim_history(table: KeyedTable, claims: DataFrame) -> DataFrame:
    """Merge the delivered files of ``claims`` that are new to ``table``, in any order, and return the whole history."""
    return vs.claim_history(table.merge_new_files(claims, lambda before, rows: vs.claim_rows_by_file(before.unionByName(rows))))


def claim_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge newly delivered claim files into the stored history of claims."""
    return merge_claim_history(claim_history_table(spark, job_dir(spark, "claim_history", tables_dir)), read_claims(spark, tables_dir))


def upsert_latest_reversals(store_dir: str, batch: DataFrame, batch_id: str) -> DataFrame:
    """Merge a batch of reversal rows into the stored current reversals; see :func:`upsert_claim_versions`."""
    table = latest_reversals_table(batch.sparkSession, store_dir)
    table.merge_batch(batch, batch_id, r.merge_latest_reversals)
    return table.rows()


def latest_reversals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge newly delivered reversal files into the stored table of current reversals."""
    table = latest_reversals_table(spark, job_dir(spark, "latest_reversals", tables_dir, layout="3"))
    return table.merge_new_files(read_reversals(spark, tables_dir), r.merge_latest_reversals)


def apply_reversal_files(table: KeyedTable, claims: DataFrame, reversals: DataFrame, delivered: DataFrame, directory: DataFrame) -> DataFrame:
    """Apply newly ``delivered`` reversals to a stored claim metrics table.

    ``reversals`` are those that the metrics know. Only the keys whose metrics change are
    replaced, and delivered files are recorded with them, so that a rerun applies none twice.
    Returns the changed metrics, before and after.
    """
    spark = claims.sparkSession
    changed = reliable_checkpoint(m.restated_metrics(claims, reversals, delivered, directory))
    if table.rows().isEmpty():
        table.merge(m.claim_metrics(claims, reversals, directory), spark.createDataFrame([], "name string, digest long"), lambda _, rows: rows, replace_all=True)
    files = delivered.select(F.col("source_file").alias("name"), F.lit(None).cast("long").alias("digest")).distinct()
    files = reliable_checkpoint(files.join(table.merged(), "name", "left_anti"))
    if not files.isEmpty():
        now = changed.select("npi", "ndc", *[F.col(f"{c}_new").alias(c) for c in ("reverted", "fills", "total_price", "avg_price")])
        table.merge(now, files, m.replace_metrics)
    return changed


def delivered_reversal_restatement_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply newly delivered reversal files to the stored claim metrics; returns what changed."""
    t = ClaimTables.load(spark, tables_dir)
    table = KeyedTable(spark, job_dir(spark, "delivered_reversal_restatement", tables_dir), METRICS_SCHEMA, ["npi", "ndc"])
    delivered = read_table(spark, tables_dir, "reversal_batches").join(t.reversals.select("source_file").distinct(), "source_file", "left_anti")
    return apply_reversal_files(table, t.claims, t.reversals, ingest_reversal_batches(delivered), t.directory)


__all__ = [name for name in dir() if name.endswith("_job")] + [
    "apply_reversal_files",
    "claim_history_table",
    "claim_versions_table",
    "latest_reversals_table",
    "load_claim_batches",
    "merge_claim_history",
    "store_by_file",
    "upsert_claim_versions",
    "upsert_latest_reversals",
]
