"""Session settings, shared folders and size-checked broadcasts."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings the jobs are designed for: adaptive execution re-plans joins and
# partition counts from real shuffle sizes and splits skewed join partitions
# (a hot claim id or a flood of null ids), and timestamps carry no zone.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}

# Largest side, in rows, that a job broadcasts after counting it.
DEFAULT_BROADCAST_ROWS = 1_000_000


def build_session(master: str | None = None, app_name: str = "rxledger", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings, overridden by ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Checkpoints, stream state and job outputs that must survive a lost executor
    live here; a machine-local temporary folder would not. Only a session with a
    local master and no setting falls back to a temporary folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.startswith("local"):
        # A single-machine session may keep its shared state in a temporary folder.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="rxledger-"))
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return path.rstrip("/")


def job_dir(spark: SparkSession, job: str, source: str, layout: str = "1") -> str:
    """Folder for the outputs of ``job`` over the input ``source``, under the shared folder.

    ``layout`` names the version of the job's stored layout, so a changed job
    never resumes from state written by an older one.
    """
    digest = hashlib.sha1(f"{source}|{layout}".encode("utf-8")).hexdigest()[:12]
    return f"{shared_dir(spark)}/rxledger/{job}/{digest}"


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """Whether ``df`` holds at most ``max_rows`` rows.

    The count stops after ``max_rows + 1`` rows, so the check stays cheap on a large
    side, which is then left to a shuffle join.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after proving it holds at most ``max_rows`` rows."""
    if fits_broadcast(df, max_rows):
        return F.broadcast(df)
    return df


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Unlike a local checkpoint, the data survives the loss of the executor that
    computed it.
    """
    spark = df.sparkSession
    base = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{base}/rxledger/rdd-checkpoints")
    return df.checkpoint(eager=True)
