"""WARC archives: exact round trips, shared payloads and the order of the merged index."""

from __future__ import annotations

import datetime
import hashlib
import random

import pytest
from pyspark.sql import functions as F

from reelstats.llm import archives
from tests.conftest import small_dir, spark

__all__ = ["small_dir", "spark"]

SCHEMA = "page_id long, url string, captured_at timestamp_ntz, html string, digest string, n int"
# Made up: a page that looks like the end of one record and the start of the next.
TRAP = "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"


def made_pages(count: int) -> list[tuple]:
    made = random.Random(7)
    texts = [None, "", "short", TRAP, TRAP * 50, "é漢🎉" * 300, "<p>shared</p>" * 100]
    urls = [None, "", "http://www.example.com/a?b=1#top", "https://Blog.Example.org:443/é x\r\ny", "http://example.com/hot"]
    start = datetime.datetime(2024, 1, 1)
    return [(i, made.choice(urls) if i % 3 else urls[-1], start + datetime.timedelta(seconds=made.randrange(500)), made.choice(texts), "x", 1) for i in range(count)]


def test_records_come_back_and_equal_payloads_are_stored_once(spark):
    pages = made_pages(400)
    found = {r["page_id"]: r for r in archives.archive_and_index(spark.createDataFrame(pages, SCHEMA).repartition(5)).collect()}
    assert len(found) == len(pages)
    payloads = {i: (html or "").encode() for i, _, _, html, _, _ in pages}
    last = {p: i for i, p in sorted(payloads.items())}
    for i, payload in payloads.items():
        row = found[i]
        stored = last[payload] if len(payload) >= 1000 else i
        assert (row["payload_bytes"], row["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (row["record_type"], row["refers_to"]) == (("response", None) if stored == i else ("revisit", stored))


def test_runs_merge_into_one_global_order(spark, monkeypatch):
    monkeypatch.setattr(archives, "RANGE_ROWS", 60)
    monkeypatch.setattr(archives, "ARCHIVE_BYTES", 20_000)
    rows = archives.archive_and_index(spark.createDataFrame(made_pages(700), SCHEMA).repartition(7)).collect()
    assert len({r["archive"] for r in rows}) > 7 and len({r["range"] for r in rows}) > 8
    ordered = sorted(rows, key=lambda r: (r["range"], r["position"]))
    keys = [(r["url_key"], r["captured"], r["page_id"]) for r in ordered]
    assert keys == sorted(keys) and len(keys) == 700


@pytest.mark.parametrize("runs", range(9))
def test_merge_order_equals_sorting(runs):
    made = random.Random(runs)
    parts = [sorted(made.randrange(20) for _ in range(made.randrange(6))) for _ in range(runs)]
    keys, ends = [k for p in parts for k in p], [sum(map(len, parts[:i])) for i in range(runs + 1)]
    assert [keys[i] for i in archives.merge_order(keys, ends)] == sorted(keys)


def test_url_keys_start_with_the_reversed_host(spark):
    urls = ["http://www.Example.com:80/A?b#c", "https://user@blog.example.org", "example.net/x", ""]
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    assert [r[0] for r in df.select(archives.url_key(F.col("url"))).collect()] == ["com,example)/A?b", "org,example,blog)", "net,example)/x", ")"]


def test_repeated_rows_null_ids_and_empty_tables(spark):
    text, when = "a" * 1000, datetime.datetime(2024, 1, 1)
    rows = [(3, "u", when, text, None, None)] * 2 + [(None, "u", None, text, None, None), (1, "u", when, text, None, None)]
    found = archives.archive_and_index(spark.createDataFrame(rows, SCHEMA)).select("page_id", "record_type", "refers_to").collect()
    assert sorted(map(str, map(tuple, found))) == ["(1, 'revisit', 3)", "(3, 'response', None)", "(3, 'response', None)", "(None, 'revisit', 3)"]
    assert archives.archive_and_index(spark.createDataFrame([], SCHEMA)).isEmpty()
