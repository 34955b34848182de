"""Streams that keep aggregate tables current: quantities per drug and weekly fills."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rxledger.functions import exact_sum, is_valid, week_start
from rxledger.operators.quantities import (
    merge_quantity_counts,
    nest_quantities,
    quantity_counts_by_file,
    top_quantities_ranked,
)
from rxledger.operators.timeline import finish_weekly
from rxledger.schemas import CLAIMS_SCHEMA, QUANTITY_COUNTS_BY_FILE_SCHEMA
from rxledger.session import job_dir
from rxledger.sources.sinks import write_partitioned_parquet
from rxledger.sources.tables import stream_path
from rxledger.streaming.common import STREAM_LAYOUT, latest_version, read_stream, run, write_version


def stream_quantity_counts(
    spark: SparkSession, claims_path: str, counts_dir: str, checkpoint_dir: str, until_done: bool = True
) -> StreamingQuery:
    """Keep per-file quantity counts current as claim files arrive.

    The rows of a delivered file may arrive in several micro-batches. Each batch
    counts the files that it touches anew from all their rows so far, and replaces
    their partitions, so no row is lost and a replayed batch changes nothing.
    """

    def store(batch: DataFrame, epoch_id: int) -> None:
        touched = batch.select("source_file").distinct()
        so_far = batch.sparkSession.read.schema(CLAIMS_SCHEMA).parquet(claims_path)
        counts = quantity_counts_by_file(so_far.join(touched, "source_file", "left_semi"))
        write_partitioned_parquet(counts, counts_dir, "source_file")

    claims = read_stream(spark, claims_path, CLAIMS_SCHEMA)
    query = (
        claims.writeStream.foreachBatch(store)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    return run(query, until_done)


def current_most_prescribed_quantities(spark: SparkSession, counts_dir: str, top_n: int = 5) -> DataFrame:
    """Most prescribed quantities per drug from the stored per-file counts."""
    counts = spark.read.schema(QUANTITY_COUNTS_BY_FILE_SCHEMA).parquet(counts_dir)
    return nest_quantities(top_quantities_ranked(merge_quantity_counts(counts), top_n))


_WEEKLY_STATE = T.StructType(
    [
        T.StructField("ndc", T.StringType()),
        T.StructField("week", T.DateType()),
        T.StructField("claims", T.LongType()),
        T.StructField("sum_qty", T.DoubleType()),
        T.StructField("total_price", T.DoubleType()),
    ]
)


def stream_weekly_drug_fills(
    spark: SparkSession, claims_path: str, store_dir: str, checkpoint_dir: str, until_done: bool = True
) -> StreamingQuery:
    """Keep weekly per-drug fills current as claims arrive, late rows included.

    No watermark: a row weeks late still lands in its own week. The state holds one
    row per drug and week, which grows with the calendar, not with the claims;
    each micro-batch publishes the complete table as a new version.
    """
    claims = read_stream(spark, claims_path, CLAIMS_SCHEMA)
    weekly = (
        claims.where(is_valid() & F.col("timestamp").isNotNull())
        .groupBy("ndc", week_start("timestamp").alias("week"))
        .agg(
            F.count(F.lit(1)).alias("claims"),
            exact_sum("quantity").alias("sum_qty"),
            exact_sum("price").alias("total_price"),
        )
    )
    query = (
        weekly.writeStream.outputMode("complete")
        .foreachBatch(lambda batch, epoch_id: write_version(batch, store_dir, epoch_id))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    return run(query, until_done)


def current_weekly_drug_fills(spark: SparkSession, store_dir: str) -> DataFrame:
    """Weekly fills as of the latest published micro-batch."""
    table = latest_version(spark, store_dir, _WEEKLY_STATE)
    if table is None:
        table = spark.createDataFrame([], _WEEKLY_STATE)
    return finish_weekly(table)


def streaming_most_prescribed_quantities_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = job_dir(spark, "streaming_most_prescribed_quantities", tables_dir, layout=STREAM_LAYOUT)
    stream_quantity_counts(spark, stream_path(tables_dir, "claim_records"), f"{out}/counts", f"{out}/checkpoint")
    return current_most_prescribed_quantities(spark, f"{out}/counts")


def streaming_weekly_drug_fills_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = job_dir(spark, "streaming_weekly_drug_fills", tables_dir, layout=STREAM_LAYOUT)
    stream_weekly_drug_fills(spark, stream_path(tables_dir, "claim_records"), f"{out}/table", f"{out}/checkpoint")
    return current_weekly_drug_fills(spark, f"{out}/table")
