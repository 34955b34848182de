"""Parquet tables of a data folder: ``<tables_dir>/<name>.parquet``.

A table may be one Parquet file or a folder of part files; both read the same way.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rxledger.schemas import CLAIM_COLUMNS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def stream_path(tables_dir: str, name: str) -> str:
    """A one-entry glob for the table, which a file stream source accepts whether
    the table is a single file or a folder of part files."""
    path = table_path(tables_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "claim_records").select(*CLAIM_COLUMNS)


def read_reversals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "claim_reversals").select("id", "claim_id", "timestamp", "source_file")


def read_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "pharmacy_directory").select("chain", "npi")


@dataclass(frozen=True)
class ClaimTables:
    """The three inputs of the claim reports."""

    claims: DataFrame
    reversals: DataFrame
    directory: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, tables_dir: str) -> "ClaimTables":
        return cls(read_claims(spark, tables_dir), read_reversals(spark, tables_dir), read_directory(spark, tables_dir))
