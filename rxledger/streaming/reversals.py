"""Streams that pair claims with reversals arriving in any order."""

from __future__ import annotations

import math
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rxledger.functions import unit_price
from rxledger.operators.joins import join_salting_nulls
from rxledger.operators.reversals import join_on_claim_id, merge_latest_reversals
from rxledger.operators.validity import counted_claims
from rxledger.plans.stores import latest_reversals_table
from rxledger.schemas import CLAIM_COLUMNS, CLAIMS_SCHEMA, REVERSALS_SCHEMA
from rxledger.session import bounded_broadcast, job_dir
from rxledger.sources.keyed_table import KeyedTable
from rxledger.sources.tables import read_directory, stream_path
from rxledger.streaming.common import STREAM_LAYOUT, latest_version, read_stream, run, write_version

# A total in parts that can be added up in any order, and from which an infinite amount can be taken away again.
_AMOUNT = T.StructType(
    [
        T.StructField("small", T.DecimalType(38, 10)),
        T.StructField("large", T.DecimalType(38, 0)),
        T.StructField("huge", T.DoubleType()),
        T.StructField("infinite", T.LongType()),
    ]
)
_TOTALS = T.StructType(
    [
        T.StructField("npi", T.StringType()),
        T.StructField("ndc", T.StringType()),
        T.StructField("claims", T.LongType()),
        T.StructField("reverted", T.LongType()),
        T.StructField("fills", T.LongType()),
        T.StructField("sum_qty", _AMOUNT),
        T.StructField("total_price", _AMOUNT),
    ]
)


def _amount(column: str) -> Column:
    """The parts of one signed value: up to ten decimals, whole numbers from 1e17, doubles from 1e30, infinities counted."""
    x, size = F.col(column), F.abs(column)
    parts = [size < 1e17, (size >= 1e17) & (size < 1e30), (size >= 1e30) & (size < math.inf)]
    return F.struct(*[F.when(part, x).otherwise(0.0) for part in parts], F.when(size == math.inf, F.signum(x)).otherwise(0.0)).cast(_AMOUNT)


def _added(column: str) -> Column:
    return F.struct(*[F.sum(f"{column}.{part}") for part in ("small", "large", "huge", "infinite")]).cast(_AMOUNT).alias(column)


def _value(column: str) -> Column:
    small, large, huge, infinite = (F.col(f"{column}.{part}").cast("double") for part in ("small", "large", "huge", "infinite"))
    return F.when(infinite > 0, math.inf).otherwise(small + large + huge)


def _with_reversed_ids(claims: DataFrame, reversals: DataFrame) -> DataFrame:
    """Both streams as one: claim rows, and rows with only ``reversed_id`` for the reversals that name a claim."""
    ids = reversals.where(F.col("claim_id").isNotNull()).select(F.col("claim_id").alias("reversed_id"))
    return claims.unionByName(ids, allowMissingColumns=True)


def _keep(batch: DataFrame, checkpoint_dir: str, epoch_id: int) -> tuple[DataFrame, DataFrame]:
    """Store a micro-batch of :func:`_with_reversed_ids` with the checkpoint; return the claims and the reversed ids so far.

    ``fresh`` marks the rows of this micro-batch. One that is replayed overwrites its own rows.
    """
    path = f"{checkpoint_dir}/arrived"
    batch.write.mode("overwrite").parquet(f"{path}/epoch={epoch_id}")
    schema = T.StructType([*batch.schema.fields, T.StructField("epoch", T.LongType())])
    rows = batch.sparkSession.read.schema(schema).parquet(path).withColumn("fresh", F.col("epoch") == epoch_id).drop("epoch")
    return rows.where(F.col("reversed_id").isNull()).drop("reversed_id"), rows.where(F.col("reversed_id").isNotNull()).select("reversed_id", "fresh")


def metric_changes(claims: DataFrame, reversed_ids: DataFrame) -> DataFrame:
    """Signed per-(npi, ndc) changes to the claim metrics that the ``fresh`` rows make.

    A fresh claim counts with all reversals so far. An earlier claim only changes if a fresh
    reversal names it; its first reversal withdraws its fill, quantity and price.
    """
    fresh, earlier = F.col("fresh"), F.col("earlier")
    tally = reversed_ids.groupBy(F.col("reversed_id").alias("_rev_claim_id")).agg(F.count_if(~fresh).alias("earlier"), F.count_if(fresh).alias("added"))
    amounts = ["npi", "ndc", "quantity", "price"]
    first = join_on_claim_id(claims.where(fresh), tally, "left").select(
        *amounts, F.lit(1).alias("claims"), F.coalesce(earlier + F.col("added"), F.lit(0)).alias("reverted"), F.when(earlier.isNull(), 1).otherwise(0).alias("fills")
    )
    again = join_on_claim_id(claims.where(~fresh & F.col("id").isNotNull()), tally.where("added > 0"), "inner").select(
        *amounts, F.lit(0).alias("claims"), F.col("added").alias("reverted"), F.when(earlier == 0, -1).otherwise(0).alias("fills")
    )

    def amount(column: str) -> Column:
        return F.when(F.col("fills") != 0, F.col(column) * F.col("fills")).otherwise(0.0)

    return first.unionByName(again).select("npi", "ndc", "claims", "reverted", "fills", amount("quantity").alias("sum_qty"), amount("price").alias("total_price"))


def stream_claim_metrics(
    spark: SparkSession,
    claims_path: str,
    reversals_path: str,
    directory: DataFrame,
    store_dir: str,
    checkpoint_dir: str,
    until_done: bool = True,
) -> StreamingQuery:
    """Keep claim metrics current while claims and reversals arrive, in any order.

    Each micro-batch adds its :func:`metric_changes` to the totals per (npi, ndc)
    published by the previous micro-batch and publishes the result as a new
    version; a replayed micro-batch rebuilds the same version. Counted claims and reversed
    ids are kept in files with the checkpoint, not in the memory of tasks. The totals equal the
    batch job's, whatever the arrival order; only finite amounts from 1e30 on are added
    and withdrawn as doubles, which may round away smaller ones.
    """
    claims = read_stream(spark, claims_path, CLAIMS_SCHEMA)
    reversals = read_stream(spark, reversals_path, REVERSALS_SCHEMA)

    def merge(batch: DataFrame, epoch_id: int) -> None:
        changes = metric_changes(*_keep(batch, checkpoint_dir, epoch_id)).withColumns({"sum_qty": _amount("sum_qty"), "total_price": _amount("total_price")})
        previous = latest_version(batch.sparkSession, store_dir, _TOTALS, before_epoch=epoch_id)
        if previous is not None:
            changes = previous.unionByName(changes)
        totals = changes.groupBy("npi", "ndc").agg(
            F.sum("claims").alias("claims"),
            F.sum("reverted").alias("reverted"),
            F.sum("fills").alias("fills"),
            _added("sum_qty"),
            _added("total_price"),
        )
        write_version(totals, store_dir, epoch_id)

    counted = counted_claims(claims, directory).select("id", "npi", "ndc", "quantity", "price")
    query = (
        _with_reversed_ids(counted, reversals)
        .writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    return run(query, until_done)


def current_claim_metrics(spark: SparkSession, store_dir: str) -> DataFrame:
    """Claim metrics as of the latest published micro-batch."""
    totals = latest_version(spark, store_dir, _TOTALS)
    if totals is None:
        totals = spark.createDataFrame([], _TOTALS)
    return totals.where(F.col("claims") > 0).select(
        "npi",
        "ndc",
        F.col("reverted").cast("long").alias("reverted"),
        F.col("fills").cast("long").alias("fills"),
        _value("total_price").alias("total_price"),
        unit_price(_value("total_price"), _value("sum_qty")).alias("avg_price"),
    )


def stream_reversal_matches(
    spark: SparkSession, claims_path: str, reversals_path: str, pairs_dir: str, checkpoint_dir: str, until_done: bool = True
) -> StreamingQuery:
    """Write claim-reversal pairs to ``pairs_dir`` as they are found.

    Claims and reversed ids are kept in files with the checkpoint, so a reversal finds a
    claim that arrived earlier and a claim finds an earlier reversal. Each micro-batch writes
    its pairs to a folder of its own, which it overwrites if it is replayed after a stop. Each
    claims file that the stream has read adds a row with only its path, ``claims_path``, beside the pairs.
    """
    claims = read_stream(spark, claims_path, CLAIMS_SCHEMA).select("*", F.col("_metadata.file_path").alias("claims_path"))
    reversals = read_stream(spark, reversals_path, REVERSALS_SCHEMA)

    def store(batch: DataFrame, epoch_id: int) -> None:
        arrived, ids = _keep(batch, checkpoint_dir, epoch_id)
        fresh = F.col("fresh")
        sides = [(arrived.where(fresh), ids), (arrived.where(~fresh), ids.where(fresh))]
        first, again = (c.drop("fresh").join(i.drop("fresh"), F.col("id") == F.col("reversed_id")).select(*CLAIM_COLUMNS, F.lit(1).alias("reverted")) for c, i in sides)
        files = arrived.where(fresh).select("claims_path").distinct()
        first.unionByName(again).unionByName(files, allowMissingColumns=True).write.mode("overwrite").parquet(f"{pairs_dir}/epoch={epoch_id}")

    query = (
        _with_reversed_ids(claims, reversals)
        .writeStream.foreachBatch(store)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    return run(query, until_done)


def current_reversal_matches(found: DataFrame, claims: DataFrame) -> DataFrame:
    """The pairs found so far plus, flagged 0, every claim row that the stream has read and not paired.

    ``found`` is what :func:`stream_reversal_matches` wrote, and ``claims`` the table of files that
    it reads. A reversal that the stream has not read yet hides no claim, and claims in files that
    it has not read yet wait for its next run.
    """
    pairs = found.where(F.col("claims_path").isNull())
    files = bounded_broadcast(found.select("claims_path").where(F.col("claims_path").isNotNull()))
    arrived = claims.select("*", F.col("_metadata.file_path").alias("claims_path")).join(files, "claims_path", "left_semi")
    paired = pairs.select(F.col("id").alias("_paired_id")).distinct()
    unpaired = join_salting_nulls(arrived, ["id"], paired, ["_paired_id"], "left_anti").select(
        *CLAIM_COLUMNS, F.lit(0).alias("reverted")
    )
    return pairs.select(*CLAIM_COLUMNS, F.col("reverted").cast("int")).unionByName(unpaired)


def stream_latest_reversals(reversals_path: str, table: KeyedTable, checkpoint_dir: str, until_done: bool = True) -> StreamingQuery:
    """Keep the stored table of current reversals up to date as reversals arrive, in any order.

    Each micro-batch rewrites only the part of the table that holds its ids. The table records
    the micro-batches merged into it, so one that is replayed after a stop changes nothing. The
    checkpoint and the table belong together; remove both to start anew.
    """

    def merge(batch: DataFrame, epoch_id: int) -> None:
        replace(table, spark=batch.sparkSession).merge_batch(batch, f"micro-batch {epoch_id}", merge_latest_reversals)

    query = (
        read_stream(table.spark, reversals_path, REVERSALS_SCHEMA)
        .writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    return run(query, until_done)


def streaming_latest_reversals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = job_dir(spark, "streaming_latest_reversals", tables_dir, layout=STREAM_LAYOUT)
    table = latest_reversals_table(spark, f"{out}/table")
    stream_latest_reversals(stream_path(tables_dir, "claim_reversals"), table, f"{out}/checkpoint")
    return table.rows()


def streaming_claim_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = job_dir(spark, "streaming_claim_metrics", tables_dir, layout=STREAM_LAYOUT)
    stream_claim_metrics(
        spark,
        stream_path(tables_dir, "claim_records"),
        stream_path(tables_dir, "claim_reversals"),
        read_directory(spark, tables_dir),
        f"{out}/totals",
        f"{out}/checkpoint",
    )
    return current_claim_metrics(spark, f"{out}/totals")


def streaming_reversal_matches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = job_dir(spark, "streaming_reversal_matches", tables_dir, layout=STREAM_LAYOUT)
    claims_path = stream_path(tables_dir, "claim_records")
    reversals_path = stream_path(tables_dir, "claim_reversals")
    stream_reversal_matches(spark, claims_path, reversals_path, f"{out}/pairs", f"{out}/checkpoint")
    found = T.StructType([*CLAIMS_SCHEMA.fields, T.StructField("reverted", T.IntegerType()), T.StructField("claims_path", T.StringType())])
    return current_reversal_matches(
        spark.read.schema(found).parquet(f"{out}/pairs"),
        spark.read.schema(CLAIMS_SCHEMA).parquet(claims_path),
    )
