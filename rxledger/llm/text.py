"""Words of a text, as Spark expressions and inside Python tasks."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxledger.session import shared_dir

# Words are runs of characters other than the ASCII spaces.
SPACES = r"[\x20\x09-\x0D]+"


def split_words(text: Column) -> Column:
    """The words of ``text`` as an array; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def byte_words(text: str | None) -> list[bytes]:
    """The same words inside a Python task, as UTF-8; ``bytes.split`` cuts at exactly the ASCII spaces."""
    return text.encode("utf-8").split() if text else []


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder in the shared checkpoint folder and read it back.

    This cuts the lineage at files that outlive any executor, and gives the reader
    the true size of the table, by which Spark picks its joins.
    """
    return _write(df, name)[0]


def _write(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    path = f"{shared_dir(df.sparkSession)}/rxledger/llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), path


@contextmanager
def stored_meanwhile(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Like :func:`stored`, for a large table that nothing needs after the ``with`` block."""
    table, path = _write(df, name)
    try:
        yield table
    finally:
        context = df.sparkSession.sparkContext
        folder = context._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)
