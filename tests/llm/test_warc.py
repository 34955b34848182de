"""Web archives: exact round trips. All pages are made up for the tests."""

from __future__ import annotations

import glob
import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from rxledger.llm.warc import normalise_archives, read_records, record_key, split_records, write_archives

BIG = "<p>é\r\n\r\n" * 200
PAGES = [
    (1, "http://a.test/ x\r\ny", BIG), (2, None, BIG), (9, "http://b.test", BIG), (3, "u", "small"), (4, "u", "small"), (5, "u", None),
    (6, "u", ""), (7, "u", "\r\n"), (8, "u", "a\r\n\r\n"), (10, "u", "\r\n\r\n\r\n"), (11, "u", "WARC/1.1\r\n\r\n"), (12, "u", "x" * 3_000_000), (None, "u", BIG),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    base = tmp_path_factory.mktemp("warc")
    pages = spark.createDataFrame([(*p, "old", 0) for p in PAGES], "page_id long, url string, html string, digest string, size int")
    write_archives(pages.repartition(3), f"{base}/whole", "2024-05-01T00:00:00Z")
    return base, normalise_archives(spark, f"{base}/whole", f"{base}/records")


def test_records_come_back_whole(archive):
    records = read_records(archive[1]).withColumn("page", record_key(F.col("record_id")).cast("long")).collect()
    got = {r.page: r for r in records}
    assert len(records) == len(PAGES)
    for page, _, html in PAGES:
        data = (html or "").encode()
        record = got[page]
        assert record.payload_length == len(data) and record.payload_digest == f"sha1:{hashlib.sha1(data).hexdigest()}"
        if page in (1, 2):
            assert (record.record_type, record.refers_to, record.payload) == ("revisit", "<urn:page:9>", None)
        else:
            assert (record.record_type, record.refers_to, bytes(record.payload)) == ("response", None, data)
    assert got[1].target_uri == "http://a.test/%20x%20%20y" and got[2].target_uri == "about:blank"


def test_each_record_is_a_gzip_member_at_its_place(archive):
    base, index = archive
    places = sorted(map(tuple, index.collect()))
    for name, offset, length, record_id, _ in places:
        with open(name, "rb") as file:
            file.seek(offset)
            [(fields, _)] = split_records([gzip.decompress(file.read(length))])
        assert fields["warc-record-id"] == record_id
    streams = lambda folder: sorted(gzip.open(f).read() for f in glob.glob(f"{base}/{folder}/*.gz"))
    assert streams("records") == [s for s in streams("whole") if s]


def test_normalised_archives_can_be_normalised_again(spark, archive):
    base, index = archive
    again = normalise_archives(spark, f"{base}/records", f"{base}/again")
    assert sorted(r.record_id for r in again.collect()) == sorted(r.record_id for r in index.collect())


def test_no_pages_give_no_records(spark, tmp_path):
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "whole"), "2024-05-01T00:00:00Z")
    assert read_records(normalise_archives(spark, str(tmp_path / "whole"), str(tmp_path / "records"))).count() == 0


@pytest.mark.parametrize("bad", [b"WARC/1.1\r\nContent-Length: 50\r\n\r\nshort", b"WARC/1.1\r\nA: b\r\n\r\nno length", b"<html>", b"WARC/1.1\r\nContent-Le"])
def test_broken_archives_fail(bad):
    with pytest.raises(ValueError):
        list(split_records([bad]))
