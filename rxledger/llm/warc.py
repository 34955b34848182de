"""Web archives (WARC files): write pages, make single records readable, and read them.

A gzip file that was compressed as one stream can only be read from its start. Normalising it
compresses every record by itself, as crawlers' tools expect, and lists the place of each record
in a sidecar index. Archive folders must be reachable by Spark and, under the same address, by
Arrow: a mounted folder, HDFS, S3 or Google Cloud Storage.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterable, Iterator
from itertools import groupby

import pandas as pd
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger.operators.joins import join_salting_nulls

# Ends a record's header, the header of a web server's answer, and a record.
BLANK = b"\r\n\r\n"
INDEX_SCHEMA = "archive string, offset long, length long, record_id string, record_type string"
RECORD_SCHEMA = "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, payload_length long, payload binary"
# Compressed bytes of records that one task reads, and bytes of records that leave it at once, about.
TASK_BYTES, BATCH_BYTES = 32 << 20, 32 << 20


def record_id(key: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.url_encode(F.coalesce(key.cast("string"), F.lit(""))), F.lit(">"))


def record_key(record: Column) -> Column:
    """The key that :func:`record_id` was made from, as text; null if there was none."""
    return F.url_decode(F.nullif(F.regexp_extract(record, "^<urn:page:(.*)>$", 1), F.lit("")))


def write_archives(df: DataFrame, path: str, date: str, key: str = "page_id", url: str = "url", html: str = "html", min_revisit_bytes: int = 1000) -> None:
    """Write a record per row of ``df`` to new archives under ``path``, each compressed as one stream.

    Of rows with the same payload of at least ``min_revisit_bytes`` bytes, that with the largest key
    holds it, and the others are revisits that refer to it. A null payload is an empty one. Rows
    without a key always hold their payload. ``date`` is the capture time, such as
    ``2024-05-01T00:00:00Z``.
    """
    pages = df.select(F.col(key).alias("key"), F.col(url).cast("string").alias("url"), F.coalesce(F.col(html), F.lit("")).alias("html"))
    pages = pages.withColumn("digest", F.sha1("html")).withColumn("size", F.octet_length("html"))
    pages = pages.withColumn("shared", F.when((F.col("size") >= min_revisit_bytes) & F.col("key").isNotNull(), F.col("digest")))
    holders = pages.where("shared is not null").groupBy(F.col("shared").alias("payload")).agg(F.max("key").alias("holder"), F.min("key").alias("least")).where("least < holder")
    rows = join_salting_nulls(pages, ["shared"], holders, ["payload"], "left")

    revisit = F.coalesce(F.col("key") < F.col("holder"), F.lit(False))
    answer = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "size", F.lit("\r\n\r\n"))
    block = F.concat(answer, F.when(revisit, "").otherwise(F.col("html")))
    field = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        field("WARC-Record-ID", record_id(F.col("key"))),
        field("WARC-Date", F.lit(date)),
        field("WARC-Target-URI", F.regexp_replace(F.coalesce("url", F.lit("about:blank")), r"[\x00-\x20\x7F]", "%20")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(revisit, F.concat(field("WARC-Refers-To", record_id(F.col("holder"))), field("WARC-Profile", F.lit(profile)))).otherwise(""),
        field("Content-Type", F.lit("application/http; msgtype=response")),
        field("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
    )
    # Each row ends with the blank lines that end a record.
    rows.select(F.concat(header, block)).write.option("compression", "gzip").option("lineSep", BLANK.decode()).text(path)


def _fields(header: bytes) -> dict[str, str]:
    lines = header.decode("utf-8", "replace").split("\r\n")
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:])}


def split_records(pieces: Iterable[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and bytes of each record in a stream that was cut at blank lines.

    Holds one record at a time. A record without a length, or cut short, raises ValueError.
    """
    held, fields, size = bytearray(), None, 0
    for piece in pieces:
        held += piece + BLANK
        while True:
            if fields is None:
                while held.startswith(b"\r\n"):
                    del held[:2]
                if (end := held.find(BLANK)) < 0:
                    break
                fields = _fields(bytes(held[:end]))
                if not held.startswith(b"WARC/") or not fields.get("content-length", "").isdigit():
                    raise ValueError(f"not a record of a web archive: {bytes(held[:80])!r}")
                size = end + len(BLANK) + int(fields["content-length"])
            if len(held) < size + len(BLANK):
                break
            yield fields, bytes(held[:size])
            del held[:size]
            fields = None
    if fields is not None or held.strip():
        raise ValueError("the last record of the archive is cut short")


def normalise_archives(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Rewrite the ``.gz`` archives under ``source`` so that each record can be read alone.

    Each archive is inflated once, as a stream, by one task; its records go to an archive under
    ``target``, each compressed by itself. The index names the archive, offset and length of every
    record. It is written to ``target/index`` and returned. A task that is run again writes to
    files of its own, and the index names only those of tasks that succeeded.
    """
    cut = spark.read.option("lineSep", BLANK.decode()).option("pathGlobFilter", "*.gz").text(source)

    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, folder = FileSystem.from_uri(target)
        files.create_dir(folder, recursive=True)
        pieces = ((file, piece) for batch in batches for file, piece in zip(batch["file"], batch["piece"]))
        for number, (file, group) in enumerate(groupby(pieces, key=lambda p: p[0])):
            name = f"{file.rsplit('/', 1)[-1].split('.')[0]}-{TaskContext.get().taskAttemptId()}-{number}.warc.gz"
            offset, rows = 0, []
            with files.open_output_stream(f"{folder}/{name}", compression=None) as out:
                for fields, record in split_records(piece for _, piece in group):
                    member = gzip.compress(record + BLANK, 6, mtime=0)
                    out.write(member)
                    rows.append((f"{target}/{name}", offset, len(member), fields.get("warc-record-id"), fields.get("warc-type")))
                    offset += len(member)
            yield pd.DataFrame(rows, columns=["archive", "offset", "length", "record_id", "record_type"])

    index = cut.select(F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("piece")).mapInPandas(rewrite, INDEX_SCHEMA)
    index.write.parquet(f"{target}/index")
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{target}/index")


def _read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = [field.split()[0] for field in RECORD_SCHEMA.split(", ")]
    for batch in batches:
        for archive, places in batch.groupby("archive", sort=False):
            files, path = FileSystem.from_uri(archive)
            rows, held = [], 0
            with files.open_input_file(path) as source:
                for offset, length in zip(places["offset"], places["length"]):
                    source.seek(offset)
                    [(fields, record)] = split_records([gzip.decompress(source.read(length))])
                    answer, _, payload = record.partition(BLANK)[2].partition(BLANK)
                    revisit = fields.get("warc-type") == "revisit"
                    size = _fields(answer).get("content-length")
                    names = ("warc-record-id", "warc-type", "warc-target-uri", "warc-refers-to", "warc-payload-digest")
                    rows.append((*map(fields.get, names), int(size) if size else None, None if revisit else payload))
                    held += len(payload)
                    if held > BATCH_BYTES:
                        yield pd.DataFrame(rows, columns=columns)
                        rows, held = [], 0
            yield pd.DataFrame(rows, columns=columns)


def read_records(index: DataFrame) -> DataFrame:
    """The records named by rows of an ``index``: header fields, and the payload of web servers' answers.

    Revisits have no payload of their own; ``payload_digest`` and ``payload_length`` describe the
    one they refer to.
    """
    size = index.agg(F.sum("length")).first()[0] or 0
    near = F.floor(F.col("offset") / TASK_BYTES)
    placed = index.repartition(size // TASK_BYTES + 1, "archive", near).sortWithinPartitions("archive", "offset")
    return placed.mapInPandas(_read, RECORD_SCHEMA)
