"""Invalid claims kept for review."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.functions import epoch_millis, is_invalid
from rxledger.operators.validity import invalid_claims, known_pharmacy_claims, with_listed_flag


def quarantine_rows(invalid: DataFrame) -> DataFrame:
    """Quarantine layout of invalid claim rows: the timestamp as epoch milliseconds."""
    return invalid.select(
        "id", "ndc", "npi", "quantity", "price", epoch_millis("timestamp").alias("timestamp_ms"), "source_file"
    )


def claim_quarantine(claims: DataFrame, directory: DataFrame) -> DataFrame:
    """Invalid claims of listed pharmacies; unlisted or null pharmacies are not recorded."""
    return quarantine_rows(known_pharmacy_claims(invalid_claims(claims), directory))


def quarantine_file_summary(claims: DataFrame, directory: DataFrame) -> DataFrame:
    """Per delivered file: rows, invalid rows, quarantined rows and unlisted invalid rows."""
    flagged = with_listed_flag(claims.select("source_file", "npi", "quantity", "price"), directory)
    bad = is_invalid()
    return flagged.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(bad).alias("invalid"),
        F.count_if(bad & F.col("listed")).alias("quarantined"),
        F.count_if(bad & ~F.col("listed")).alias("unlisted_invalid"),
    )
