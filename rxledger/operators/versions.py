"""Claim ids: current versions, duplicates and spelling conflicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxledger.functions import is_valid, nan_to_null, trim_white_space
from rxledger.schemas import CLAIM_COLUMNS
from rxledger.session import bounded_broadcast, reliable_checkpoint

# Digests of eight bytes each that every task may hold; more of them are joined by shuffle.
_BROADCAST_DIGESTS = 4_000_000

# Order of competing rows of one claim id: the latest file first, then valid rows,
# then the greatest timestamp, price and quantity, then the smallest ndc and npi;
# null and NaN last everywhere.
def _version_order() -> list[F.Column]:
    return [
        F.col("source_file").desc_nulls_last(),
        is_valid().desc(),
        F.col("timestamp").desc_nulls_last(),
        nan_to_null("price").desc_nulls_last(),
        nan_to_null("quantity").desc_nulls_last(),
        F.col("ndc").asc_nulls_last(),
        F.col("npi").asc_nulls_last(),
    ]


def _winners(rows: DataFrame) -> DataFrame:
    # row_number() <= 1 is planned as a group limit that keeps one row per id on
    # each map task before the shuffle, so a much re-delivered id stays cheap.
    order = Window.partitionBy("id").orderBy(*_version_order())
    return rows.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= 1).drop("_rank")


def current_claim_versions(claims: DataFrame) -> DataFrame:
    """One current row per claim id, from the latest file that delivered it, plus ``versions``."""
    keyed = claims.where(F.col("id").isNotNull()).select(*CLAIM_COLUMNS)
    counts = keyed.groupBy("id").agg(F.count(F.lit(1)).alias("versions"))
    return _winners(keyed).join(counts, "id").select(*CLAIM_COLUMNS, "versions")


def merge_claim_versions(current: DataFrame, batch: DataFrame) -> DataFrame:
    """The current-versions table ``current`` with the claim rows of ``batch`` merged in."""
    fresh = batch.where(F.col("id").isNotNull()).select(*CLAIM_COLUMNS)
    added = fresh.groupBy("id").agg(F.count(F.lit(1)).alias("_added"))
    winners = _winners(current.select(*CLAIM_COLUMNS).unionByName(fresh))
    counts = (
        current.select("id", F.col("versions").alias("_before"))
        .join(added, "id", "full")
        .select("id", (F.coalesce("_before", F.lit(0)) + F.coalesce("_added", F.lit(0))).alias("versions"))
    )
    return winners.join(counts, "id").select(*CLAIM_COLUMNS, "versions")


def duplicate_claim_ids(claims: DataFrame) -> DataFrame:
    """Claim ids held by two or more rows: rows, distinct files and distinct variants.

    Most ids occur once. Counting short digests of the ids first finds them, so that only rows
    of repeated ids are shuffled whole. An id that merely shares its digest with another one
    passes that step and is dropped by its exact count.
    """
    variant = F.struct("ndc", "npi", "quantity", "price", "timestamp")
    keyed = claims.where(F.col("id").isNotNull()).withColumn("_digest", F.xxhash64("id"))
    repeated = reliable_checkpoint(keyed.groupBy("_digest").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_digest"))
    stats = keyed.join(bounded_broadcast(repeated, _BROADCAST_DIGESTS), "_digest", "left_semi").groupBy("id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("source_file").alias("files"),
        F.count_distinct(variant).alias("variants"),
    )
    return stats.where(F.col("rows") >= 2)


def canonical_id(c: str) -> F.Column:
    """Trim Unicode white space, then lower-case."""
    return F.lower(trim_white_space(c))


def id_case_conflicts(claims: DataFrame, reversals: DataFrame) -> DataFrame:
    """Claim ids spelled in more than one way (case or surrounding white space) across claims and reversals."""
    raw = claims.select(F.col("id").alias("raw"), F.lit(1).alias("c"), F.lit(0).alias("r")).unionByName(
        reversals.select(F.col("claim_id").alias("raw"), F.lit(0).alias("c"), F.lit(1).alias("r"))
    )
    raw = raw.where(F.col("raw").isNotNull())
    grouped = raw.groupBy(canonical_id("raw").alias("canonical")).agg(
        F.array_sort(F.collect_set("raw")).alias("spellings"),
        F.sum("c").cast("long").alias("claim_rows"),
        F.sum("r").cast("long").alias("reversal_rows"),
    )
    return grouped.where(F.size("spellings") >= 2)


def _numbers_first(c: str) -> list[F.Column]:
    """Greatest first, then NaN, then null."""
    return [F.col(c).isNull(), F.isnan(c), F.col(c).desc()]


def claim_rows_by_file(claims: DataFrame) -> DataFrame:
    """One row per claim id and delivered file, which stands for all rows of the id in that file.

    Valid rows come first, then the latest, dearest and largest. Applied again, also
    together with further files, it changes nothing.
    """
    order = Window.partitionBy("id", "source_file").orderBy(
        is_valid().desc(),
        F.col("timestamp").desc_nulls_last(),
        *_numbers_first("price"),
        *_numbers_first("quantity"),
        F.col("ndc").asc_nulls_last(),
        F.col("npi").asc_nulls_last(),
    )
    keyed = claims.where(F.col("id").isNotNull()).select(*CLAIM_COLUMNS)
    return keyed.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= 1).drop("_rank")


def claim_history(rows_by_file: DataFrame) -> DataFrame:
    """Every version of each claim, with the file that starts it and the one that ends it.

    ``rows_by_file`` comes from :func:`claim_rows_by_file`. A version starts with the first file
    and wherever a file differs from the one before it; the last has no end.
    """
    values = ["ndc", "npi", "quantity", "price", "timestamp"]
    files = Window.partitionBy("id").orderBy("source_file")
    row = F.struct(*values)
    starts = rows_by_file.withColumn("_before", F.lag(row).over(files)).where(~row.eqNullSafe(F.col("_before")))
    return starts.select(
        "id",
        F.row_number().over(files).alias("version"),
        *values,
        F.col("source_file").alias("from_file"),
        F.lead("source_file").over(files).alias("until_file"),
    )
