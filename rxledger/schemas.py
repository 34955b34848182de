"""Column lists and schemas of the input tables and the reports."""

from pyspark.sql import types as T

CLAIM_COLUMNS = ["id", "ndc", "npi", "quantity", "price", "timestamp", "source_file"]

CLAIMS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("ndc", T.StringType()),
        T.StructField("npi", T.StringType()),
        T.StructField("quantity", T.DoubleType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("source_file", T.StringType()),
    ]
)

REVERSALS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("claim_id", T.StringType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("source_file", T.StringType()),
    ]
)

DIRECTORY_SCHEMA = T.StructType([T.StructField("chain", T.StringType()), T.StructField("npi", T.StringType())])

CLAIM_BATCHES_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType()), T.StructField("body", T.StringType())]
)

METRICS_SCHEMA = T.StructType(
    [
        T.StructField("npi", T.StringType()),
        T.StructField("ndc", T.StringType()),
        T.StructField("reverted", T.LongType()),
        T.StructField("fills", T.LongType()),
        T.StructField("total_price", T.DoubleType()),
        T.StructField("avg_price", T.DoubleType()),
    ]
)

# A stored metrics report as earlier runs wrote it: reversal counts as floats.
STORED_METRICS_SCHEMA = T.StructType(
    [
        T.StructField("npi", T.StringType()),
        T.StructField("ndc", T.StringType()),
        T.StructField("reverted", T.DoubleType()),
        T.StructField("fills", T.LongType()),
        T.StructField("total_price", T.DoubleType()),
        T.StructField("avg_price", T.DoubleType()),
    ]
)

BATCH_TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("npi", T.StringType()),
        T.StructField("ndc", T.StringType()),
        T.StructField("reverted", T.LongType()),
        T.StructField("fills", T.LongType()),
        T.StructField("sum_qty", T.DoubleType()),
        T.StructField("total_price", T.DoubleType()),
    ]
)

CHEAPEST_CHAINS_SCHEMA = T.StructType(
    [
        T.StructField("ndc", T.StringType()),
        T.StructField(
            "chain",
            T.ArrayType(
                T.StructType([T.StructField("name", T.StringType()), T.StructField("avg_price", T.DoubleType())])
            ),
        ),
    ]
)

QUANTITIES_SCHEMA = T.StructType(
    [
        T.StructField("ndc", T.StringType()),
        T.StructField("most_prescribed_quantity", T.ArrayType(T.DoubleType())),
    ]
)

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("ndc", T.StringType()),
        T.StructField("npi", T.StringType()),
        T.StructField("quantity", T.DoubleType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("timestamp_ms", T.LongType()),
        T.StructField("source_file", T.StringType()),
    ]
)

QUANTITY_COUNTS_BY_FILE_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("ndc", T.StringType()),
        T.StructField("quantity", T.DoubleType()),
        T.StructField("cnt_qty_entries", T.LongType()),
    ]
)
