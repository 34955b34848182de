"""Stream sources, checkpoints and versioned tables shared by the streaming jobs."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

# Version of the streaming queries' shape. A checkpoint only resumes the query
# that wrote it, so a change of shape starts from a fresh checkpoint folder.
STREAM_LAYOUT = "5"


def read_stream(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Stream the Parquet files under ``path`` (a folder or a glob), oldest first."""
    return spark.readStream.schema(schema).option("latestFirst", "false").parquet(path)


def run(query: StreamingQuery, until_done: bool) -> StreamingQuery:
    """Wait for an available-now query to finish, surfacing its error if it failed."""
    if until_done:
        query.awaitTermination()
        error = query.exception()
        if error is not None:
            raise error
    return query


def write_version(df: DataFrame, store_dir: str, epoch_id: int) -> None:
    """Write the table as of micro-batch ``epoch_id`` and publish it.

    A replayed micro-batch rewrites the same version with the same content, so
    publishing stays exactly once.
    """
    version = f"{store_dir}/versions/{epoch_id:012d}"
    df.write.mode("overwrite").parquet(version)
    entry = df.sparkSession.createDataFrame([(int(epoch_id), version)], "epoch long, path string")
    entry.coalesce(1).write.mode("append").json(f"{store_dir}/published")


def latest_version(spark: SparkSession, store_dir: str, schema: T.StructType, before_epoch: int | None = None) -> DataFrame | None:
    """The latest published version (before ``before_epoch`` if given), or None."""
    try:
        log = spark.read.schema("epoch long, path string").json(f"{store_dir}/published")
    except AnalysisException:
        return None
    if before_epoch is not None:
        log = log.where(F.col("epoch") < before_epoch)
    latest = log.orderBy(F.desc("epoch")).select("path").first()
    if latest is None:
        return None
    return spark.read.schema(schema).parquet(latest["path"]).select(*[f.name for f in schema.fields])
