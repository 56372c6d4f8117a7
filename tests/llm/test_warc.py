"""WARC archives: round trip, revisits and split reading."""

from __future__ import annotations

import base64
import hashlib

from pyspark.sql import functions as F

from starload.llm import warc
from starload.session import new_run_dir

PAGES = [(1, "http://a/1", "<p>é same</p>"), (2, "http://a/2\n", "<p>é same</p>"), (3, None, None), (4, "http://a/4", ""), (5, "u", "x" * 300_000),
         (None, "http://a/n", "<p>é same</p>"), (6, "http://a/6", "\x1f only")]
SCHEMA = "page_id bigint, url string, html string"


def test_round_trip_stores_equal_payloads_once(spark):
    rows = {r.page_id: r for r in warc.archive_round_trip(spark.createDataFrame(PAGES, SCHEMA)).collect()}
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        assert rows[page_id].payload_bytes == len(payload)
        assert rows[page_id].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
    assert {i: r.refers_to for i, r in rows.items() if r.record_type == "revisit"} == {1: 2, 3: 4, None: 2}
    assert bytes(rows[2].payload) == "<p>é same</p>".encode() and rows[1].payload is None
    assert rows[2].target_uri == "http://a/2%0A" and rows[3].target_uri is None


def test_small_payloads_can_be_kept_apart(spark):
    rows = warc.archive_round_trip(spark.createDataFrame(PAGES, SCHEMA), least_bytes=1).where("record_type = 'revisit'").collect()
    assert {r.page_id for r in rows} == {1, None}


def test_every_split_size_reads_each_record_once(spark):
    pages = spark.createDataFrame([(i, "u", f"page {i} " * (i % 7 * 40)) for i in range(120)], SCHEMA).coalesce(2)
    folder = new_run_dir(spark, "warc-test")
    archives = warc.write_archives(warc.mark_revisits(pages, "page_id", "html", "url", least_bytes=1), folder)
    whole = warc.read_archives(archives, 1 << 30).orderBy("record_id").collect()
    assert len(whole) == 120
    for split in (50, 333, 4096):
        assert warc.read_archives(archives, split).orderBy("record_id").collect() == whole
    assert warc.list_archives(spark, folder).agg(F.sum("bytes")).first() == archives.agg(F.sum("bytes")).first()


def test_no_pages(spark):
    assert warc.archive_round_trip(spark.createDataFrame([], SCHEMA)).count() == 0


def test_object_store_names_are_translated():
    assert warc.arrow_uri("s3a://bucket/a/s3a://b") == "s3://bucket/a/s3a://b" and warc.arrow_uri("file:/tmp/x") == "file:/tmp/x"
