"""Raw delivered claim files (``source_file, body``): audit, quarantine and loading."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.functions import is_invalid, is_valid
from rxledger.operators.quarantine import quarantine_rows
from rxledger.schemas import CLAIM_COLUMNS
from rxledger.sources.claim_files import CLAIM_FIELDS, ingest_claim_batches, json_elements, typed_claims


def claim_batch_file_audit(batches: DataFrame) -> DataFrame:
    """Per delivered file: elements, invalid elements, elements missing a key field,
    elements with an unreadable time, and elements carrying keys beyond the six claim fields."""
    typed = typed_claims(json_elements(batches)).withColumn("_keys", F.json_object_keys("element"))
    extra = F.size(F.array_except("_keys", F.array(*[F.lit(k) for k in CLAIM_FIELDS]))) > 0
    per_file = typed.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("elements"),
        F.count_if(is_invalid()).alias("invalid"),
        F.count_if(F.col("id").isNull() | F.col("ndc").isNull() | F.col("npi").isNull()).alias("missing_key"),
        F.count_if(F.col("timestamp").isNull()).alias("bad_time"),
        F.count_if(F.coalesce(extra, F.lit(False))).alias("extra_keys"),
    )
    counts = ["elements", "invalid", "missing_key", "bad_time", "extra_keys"]
    files = batches.select("source_file").distinct()
    return files.join(per_file, "source_file", "left").select(
        "source_file", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts]
    )


def claim_batch_quarantine(batches: DataFrame) -> DataFrame:
    """Invalid elements of raw files, every pharmacy, in quarantine layout."""
    return quarantine_rows(ingest_claim_batches(batches).where(is_invalid()))


def new_claim_batches(batches: DataFrame, loaded_claims: DataFrame) -> DataFrame:
    """Files whose name does not appear among the loaded claims (only their names are read)."""
    loaded = loaded_claims.select("source_file").distinct()
    return batches.join(loaded, "source_file", "left_anti")


def all_claim_sources(claims: DataFrame, batches: DataFrame) -> DataFrame:
    """Parsed claims plus the rows of raw claim files, aligned by column name; nothing merged."""
    return claims.select(*CLAIM_COLUMNS).unionByName(ingest_claim_batches(batches))


def split_loaded_rows(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid rows to load and invalid rows to quarantine."""
    return parsed.where(is_valid()), quarantine_rows(parsed.where(is_invalid()))
