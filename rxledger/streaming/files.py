"""Streams that append rows to file tables: parsed claim files and the quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rxledger.operators.quarantine import quarantine_rows
from rxledger.operators.validity import invalid_claims, known_pharmacy_claims
from rxledger.schemas import CLAIM_BATCHES_SCHEMA, CLAIMS_SCHEMA, QUARANTINE_SCHEMA
from rxledger.session import job_dir
from rxledger.sources.claim_files import ingest_claim_batches
from rxledger.sources.tables import read_directory, stream_path
from rxledger.streaming.common import STREAM_LAYOUT, read_stream, run


def stream_claim_batch_ingest(
    spark: SparkSession, batches_path: str, sink_dir: str, checkpoint_dir: str, until_done: bool = True
) -> StreamingQuery:
    """Parse raw claim files into claim rows as they arrive and append them to ``sink_dir``.

    The file sink commits each micro-batch once, recorded in its own log, so a
    restart neither loses nor duplicates files. A body that is not valid JSON
    fails the stream.
    """
    rows = ingest_claim_batches(read_stream(spark, batches_path, CLAIM_BATCHES_SCHEMA))
    query = (
        rows.writeStream.format("parquet")
        .option("path", sink_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    return run(query, until_done)


def stream_claim_quarantine(
    spark: SparkSession,
    claims_path: str,
    directory: DataFrame,
    sink_dir: str,
    checkpoint_dir: str,
    until_done: bool = True,
) -> StreamingQuery:
    """Append invalid claims of listed pharmacies to the quarantine, one folder per file."""
    claims = read_stream(spark, claims_path, CLAIMS_SCHEMA)
    rows = quarantine_rows(known_pharmacy_claims(invalid_claims(claims), directory))
    query = (
        rows.writeStream.format("json")
        .option("path", sink_dir)
        .option("checkpointLocation", checkpoint_dir)
        .option("ignoreNullFields", "false")
        .partitionBy("source_file")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    return run(query, until_done)


def streaming_claim_batch_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = job_dir(spark, "streaming_claim_batch_ingest", tables_dir, layout=STREAM_LAYOUT)
    stream_claim_batch_ingest(spark, stream_path(tables_dir, "claim_batches"), f"{out}/rows", f"{out}/checkpoint")
    return spark.read.schema(CLAIMS_SCHEMA).parquet(f"{out}/rows")


def streaming_claim_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = job_dir(spark, "streaming_claim_quarantine", tables_dir, layout=STREAM_LAYOUT)
    stream_claim_quarantine(
        spark, stream_path(tables_dir, "claim_records"), read_directory(spark, tables_dir), f"{out}/rows", f"{out}/checkpoint"
    )
    fields = [f.name for f in QUARANTINE_SCHEMA.fields]
    return spark.read.schema(QUARANTINE_SCHEMA).json(f"{out}/rows").select(*fields)
