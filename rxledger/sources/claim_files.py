"""Delivered files: JSON arrays of claims and of reversals, pharmacy CSV, stored reports.

Claim and reversal files arrive as one JSON array per file. Each element is read with
every field as text first and then converted, so one odd value (``"15"``, ``"x"``)
affects only its own field instead of marking the whole file corrupt. A body that is
not valid JSON, or a pharmacy file without its header, fails the job.

Files are parsed from rows of ``source_file, body``, so the same code serves folders of
files and tables that hold delivered files whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxledger.functions import parse_claim_time, parse_number_text
from rxledger.schemas import CLAIM_COLUMNS, STORED_METRICS_SCHEMA

# The six fields of a claim object.
CLAIM_FIELDS = ["id", "ndc", "npi", "quantity", "price", "timestamp"]

# The fields of a reversal object.
REVERSAL_FIELDS = ["id", "claim_id", "timestamp"]
PHARMACY_HEADER = "chain,npi"

_ELEMENT_TEXT_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in CLAIM_FIELDS])
_FAIL_ON_BAD_JSON = {"mode": "FAILFAST"}


def _file_name(prefix: str) -> F.Column:
    return F.concat(F.lit(prefix), F.coalesce("source_file", F.lit("a file without a name")))


def json_elements(batches: DataFrame) -> DataFrame:
    """One row per array element of each file body: ``source_file, element`` (raw JSON).

    ``[]`` and a null body give no rows; pretty-printed and one-line bodies give the same
    rows. Any other body that is not one JSON value, such as an empty one, fails the job.
    """
    # The JSON reader alone would overlook an empty body, text after the array and loose syntax.
    # One value is one that fits both into an object and into an array.
    fits = lambda before, after: F.try_parse_json(F.concat(F.lit(before), "body", F.lit(after))).isNotNull()
    is_json = F.col("body").isNull() | (fits('{"body":', "}") & fits("[", "]"))
    body = F.when(is_json, F.col("body")).otherwise(F.raise_error(_file_name("not valid JSON: ")).cast("string"))
    elements = F.from_json(body, T.ArrayType(T.StringType()), _FAIL_ON_BAD_JSON)
    return batches.select("source_file", F.explode(elements).alias("element"))


def typed_claims(elements: DataFrame) -> DataFrame:
    """Convert raw elements into claim rows with the claims table's columns.

    Numbers and numeric strings become doubles, other text null; the timestamp
    text becomes a zone-less timestamp, null if unreadable; unknown keys drop out.
    """
    fields = F.from_json("element", _ELEMENT_TEXT_SCHEMA, _FAIL_ON_BAD_JSON).alias("f")
    parsed = elements.select("source_file", "element", fields)
    return parsed.select(
        F.col("f.id").alias("id"),
        F.col("f.ndc").alias("ndc"),
        F.col("f.npi").alias("npi"),
        parse_number_text("f.quantity").alias("quantity"),
        parse_number_text("f.price").alias("price"),
        parse_claim_time("f.timestamp").alias("timestamp"),
        "source_file",
        "element",
    )


def ingest_claim_batches(batches: DataFrame) -> DataFrame:
    """Parse raw claim files (``source_file, body``) into typed claim rows."""
    return typed_claims(json_elements(batches)).select(*CLAIM_COLUMNS)


def ingest_reversal_batches(batches: DataFrame) -> DataFrame:
    """Parse raw reversal files (``source_file, body``) into reversal rows, one per element.

    Ids stay as written; a missing key gives null and the row stays. Reversals sent again
    are not merged.
    """
    schema = T.StructType([T.StructField(name, T.StringType()) for name in REVERSAL_FIELDS])
    fields = F.from_json("element", schema, _FAIL_ON_BAD_JSON).alias("f")
    rows = json_elements(batches).select("source_file", fields)
    return rows.select("f.id", "f.claim_id", parse_claim_time("f.timestamp").alias("timestamp"), "source_file")


def ingest_pharmacy_files(files: DataFrame) -> DataFrame:
    """Parse raw pharmacy CSV files (``source_file, body``) into ``chain, npi, source_file`` rows.

    The first line must be ``chain,npi``, and every other one that is not empty holds two fields;
    anything else fails the job. Text stays as written, leading zeros and outer spaces included.
    In a quoted field, commas count as text and two double quotes stand for one. Empty fields are
    null. Fields hold no line ends.
    """
    lines = F.split("body", "\r?\n")
    good = F.col("body").isNull() | (F.get(lines, F.lit(0)) == PHARMACY_HEADER)
    checked = F.when(good, lines).otherwise(F.raise_error(_file_name(f"no header {PHARMACY_HEADER}: ")).cast("array<string>"))
    rows = files.select("source_file", F.explode(F.slice(checked, 2, F.greatest(F.size(lines) - 1, F.lit(0)))).alias("line")).where("line <> ''")
    fields = F.from_csv("line", "chain string, npi string", {"escape": '"', "mode": "FAILFAST"})
    return rows.select(fields.alias("f"), "source_file").select(*[F.nullif(f"f.{c}", F.lit("")).alias(c) for c in ("chain", "npi")], "source_file")


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """Each file of a folder as one row of ``source_file, body``.

    A JSON array cannot be split, so parallelism follows the number of files.
    """
    files = spark.read.format("text").option("wholetext", "true").load(path)
    return files.select(F.col("_metadata.file_name").alias("source_file"), F.col("value").alias("body"))


def read_claim_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of JSON-array claim files into claim rows that keep their file name."""
    return ingest_claim_batches(read_whole_files(spark, path))


def read_reversal_files(spark: SparkSession, path: str, json_arrays: bool = True) -> DataFrame:
    """Read a folder of reversal files: one JSON array per file, or JSON Lines, which split across tasks."""
    if json_arrays:
        return ingest_reversal_batches(read_whole_files(spark, path))
    schema = ", ".join(f"{name} string" for name in REVERSAL_FIELDS)
    rows = spark.read.schema(schema).option("mode", "FAILFAST").json(path).select("*", F.col("_metadata.file_name").alias("source_file"))
    return rows.select("id", "claim_id", parse_claim_time("timestamp").alias("timestamp"), "source_file")


def read_pharmacy_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of pharmacy files; see :func:`ingest_pharmacy_files`."""
    return ingest_pharmacy_files(read_whole_files(spark, path)).select("chain", "npi")


def read_metrics_report(spark: SparkSession, path: str, json_arrays: bool = False) -> DataFrame:
    """Read a stored metrics report: JSON records (one object per line) as this
    library writes them, or one pretty-printed JSON array per file as older runs did.
    ``reverted`` is read as a float, the way those reports spell it."""
    return (
        spark.read.schema(STORED_METRICS_SCHEMA)
        .option("multiLine", str(json_arrays).lower())
        .option("mode", "FAILFAST")
        .json(path)
    )


def union_batches(*frames: DataFrame) -> DataFrame:
    """Stack batches of one table by column name; a column missing in a batch is null."""
    first, *rest = frames
    for frame in rest:
        first = first.unionByName(frame, allowMissingColumns=True)
    return first
