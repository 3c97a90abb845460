"""Web pages as WARC archives, read back through an index in global capture order.

Pages are written as gzipped WARC 1.1 files, each payload once: later equal ones
become revisit records. Reading parses whole files in tasks, which trust only the
records' lengths, and checks every payload against its digest.

The captures found in an archive are sorted where they are, as runs. Keys sampled
from all captures cut the runs into ranges, and one task merges the pieces of a
range with a loser tree. Equal URLs are thus neighbours, in the order of their
capture times, however many archives they come from; a URL with very many
captures spreads over several ranges.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.arrow_rows import batches_of
from reelstats.llm.expressions import text_bytes
from reelstats.llm.tables import small_side, written
from reelstats.session import scratch_path

# Payloads below this size are stored each time.
LEAST_SHARED_BYTES = 1000
# Average size of an archive before compression, and captures merged by one task.
ARCHIVE_BYTES = 32 << 20
RANGE_ROWS = 100_000
SAMPLES_A_RANGE = 50
MOST_SAMPLES = 1_000_000
END = "\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURE = pa.schema(
    [("page_id", pa.int64()), ("url", pa.string()), ("captured", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())]
    + [("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("archive", pa.string()), ("offset", pa.int64())]
)
CAPTURE_COLUMNS = "page_id long, url string, captured string, record_type string, refers_to long, payload_bytes long, payload_digest string, archive string, offset long"
KEY = ["url_key", "captured", "page_id"]


def write_archives(pages: DataFrame, path: str) -> None:
    """Write a record for each row of ``page_id, url, captured_at, html`` under ``path``.

    Of equal payloads of at least 1,000 bytes, the one with the largest page_id
    is stored and the others refer to it; repeated rows of that page are all
    stored. A null text is an empty payload, a null URL an empty one. A null
    page_id never is the largest. Other columns are not read.
    """
    html = F.coalesce("html", F.lit(""))
    digest = F.sha1(html.cast("binary"))
    payloads = written(pages.groupBy(digest.alias("digest"), text_bytes(F.col("html")).alias("bytes")).agg(F.count("*").alias("n"), F.max("page_id").alias("stored")), "payloads")
    size = payloads.agg(F.sum("n").alias("rows"), F.sum(F.col("n") * F.col("bytes")).alias("bytes")).head()
    shared = payloads.where((F.col("n") > 1) & (F.col("bytes") >= LEAST_SHARED_BYTES)).select("digest", "stored")
    known = pages.select("page_id", "url", "captured_at", html.alias("html"), digest.alias("digest")).join(small_side(shared), "digest", "left")
    per_file = max(1, ARCHIVE_BYTES * (size["rows"] or 1) // max(1, size["bytes"] or 1))
    # The separator after every row is the end that the format asks for after every record.
    writer = known.select(_record().alias("value")).write.option("lineSep", END * 2).option("compression", "gzip")
    writer.option("maxRecordsPerFile", per_file).text(path)


def _record() -> Column:
    revisit = F.col("stored").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("stored"))
    name = lambda page: F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))
    field = lambda key, value: F.concat(F.lit(f"{key}: "), value, F.lit(END))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "), F.octet_length("html").cast("string"), F.lit(END * 2))
    url = F.replace(F.replace(F.coalesce("url", F.lit("")), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    block_bytes = F.octet_length(http) + F.when(revisit, 0).otherwise(F.octet_length("html"))
    return F.concat(
        F.lit(f"WARC/1.1{END}"),
        field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        field("WARC-Record-ID", name(F.col("page_id"))),
        field("WARC-Date", F.coalesce(F.date_format("captured_at", "yyyy-MM-dd'T'HH:mm:ss'Z'"), F.lit(""))),
        field("WARC-Target-URI", url),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(revisit, F.concat(field("WARC-Refers-To", name(F.col("stored"))), field("WARC-Profile", F.lit(REVISIT_PROFILE)))).otherwise(""),
        field("Content-Type", F.lit("application/http; msgtype=response")),
        field("Content-Length", block_bytes.cast("string")),
        F.lit(END),
        http,
        F.when(revisit, "").otherwise(F.col("html")),
    )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The captures in the archives under ``path``. Damaged records and wrong digests are errors."""
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(_captures_in, CAPTURE_COLUMNS)


def _captures_in(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    captures = (capture for batch in batches for name, content in zip(*batch.columns, strict=True) for capture in _parse(name.as_py(), content.as_buffer()))
    return batches_of(captures, CAPTURE)


def _fields(stream: io.BufferedIOBase) -> dict[str, str]:
    """The named fields up to the next empty line."""
    fields = {}
    while (line := stream.readline()) != b"\r\n":
        key, found, value = line.decode().partition(":")
        if not found or not line.endswith(b"\r\n"):
            raise ValueError(f"not a field of a record: {line[:80]!r}")
        fields[key.lower()] = value.strip()
    return fields


def _page(name: str | None) -> int | None:
    number = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def _parse(name: str, content: pa.Buffer) -> Iterator[tuple]:
    stream = io.BufferedReader(gzip.GzipFile(fileobj=pa.BufferReader(content)))
    offset = 0
    while version := stream.readline():
        if version != b"WARC/1.1\r\n":
            raise ValueError(f"{name}: no record at {offset}")
        fields = _fields(stream)
        block = io.BytesIO(stream.read(int(fields["content-length"])))
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"{name}: the record at {offset} is cut off")
        block.readline()
        http = _fields(block)
        payload, digest = block.read(), fields["warc-payload-digest"].removeprefix("sha1:")
        if fields["warc-type"] == "response" and hashlib.sha1(payload).hexdigest() != digest:
            raise ValueError(f"{name}: the payload at {offset} does not match its digest")
        length = int(http["content-length"])
        yield _page(fields["warc-record-id"]), fields["warc-target-uri"], fields["warc-date"], fields["warc-type"], _page(fields.get("warc-refers-to")), length, digest, name, offset
        offset = stream.tell()


def url_key(url: Column) -> Column:
    """The host's names from last to first, in lower case and without ``www``, then path and query."""
    parts = r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#]*)([^#]*)"
    host = F.regexp_replace(F.lower(F.regexp_extract(url, parts, 1)), r"^www\.|:(?:80|443)$", "")
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), F.regexp_extract(url, parts, 2))


def merge_captures(captures: DataFrame) -> DataFrame:
    """``captures`` in global order of URL key, time and page: by ``range``, then ``position``.

    Adds ``url_key, range, position``. Captures equal in all of the key keep any order; nulls come first.
    """
    keyed = written(captures.withColumn("url_key", F.coalesce(url_key(F.col("url")), F.lit(""))), "captures")
    count = keyed.count()
    ranges = max(1, -(-count // RANGE_ROWS))
    bounds = _bounds(keyed, count, ranges)
    listed = ", ".join(f"`{f.name}`: {f.dataType.simpleString()}" for f in keyed.schema)
    runs = keyed.sortWithinPartitions(*KEY).mapInArrow(partial(_cut, bounds=bounds), f"range int, run array<struct<{listed}>>")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in keyed.schema)
    return runs.groupBy("range").applyInArrow(_merge, f"{columns}, range int, position long")


def _comparable(values: tuple) -> tuple:
    return tuple((v is not None, v) for v in values)


def _bounds(keyed: DataFrame, count: int, ranges: int) -> list[tuple]:
    """Keys that cut all captures into about equal ranges, from a sample of at most about a million."""
    if ranges == 1:
        return []
    share = min(1.0, min(ranges * SAMPLES_A_RANGE, MOST_SAMPLES) / count)
    sample = sorted(_comparable(tuple(r)) for r in keyed.where(F.pmod(F.xxhash64(*KEY), F.lit(1 << 20)) < share * (1 << 20)).select(*KEY).collect())
    return [sample[len(sample) * i // ranges] for i in range(1, ranges)] if sample else []


def _cut(batches: Iterable[pa.RecordBatch], bounds: list[tuple]) -> Iterator[pa.RecordBatch]:
    """Sorted rows as pieces of one range each."""
    for batch in batches:
        keys = zip(*(batch.column(k).to_pylist() for k in KEY), strict=True)
        places = [bisect_right(bounds, _comparable(k)) for k in keys]
        rows = pa.StructArray.from_arrays(batch.columns, fields=list(batch.schema))
        starts = [i for i, place in enumerate(places) if not i or place != places[i - 1]]
        yield pa.RecordBatch.from_arrays([pa.array([places[i] for i in starts], pa.int32()), pa.ListArray.from_arrays(pa.array([*starts, len(places)], pa.int32()), rows)], ["range", "run"])


def _merge(table: pa.Table) -> pa.Table:
    runs = table["run"].combine_chunks()
    rows = pa.Table.from_struct_array(runs.flatten())
    keys = [_comparable(k) for k in zip(*(rows[k].to_pylist() for k in KEY), strict=True)]
    ends = [0]
    for run in runs:
        ends.append(ends[-1] + len(run))
    merged = rows.take(pa.array(merge_order(keys, ends), pa.int64()))
    place = table["range"][0].as_py()
    return merged.append_column("range", pa.array([place] * len(merged), pa.int32())).append_column("position", pa.array(range(len(merged)), pa.int64()))


def merge_order(keys: list, ends: list[int]) -> Iterator[int]:
    """Places of ``keys`` in sorted order; the runs between neighbouring ``ends`` are sorted already.

    A loser tree: every inner node holds the run that lost there, so the next key
    is found by replaying only the matches on its run's way to the top.
    """
    count, heads = len(ends) - 1, list(ends[:-1])
    losers: list[int | None] = [None] * count

    def before(a: int, b: int) -> bool:
        return heads[a] < ends[a + 1] and (heads[b] == ends[b + 1] or keys[heads[a]] < keys[heads[b]])

    winner = 0
    for run in range(count):
        node, winner = (run + count) // 2, run
        while node and losers[node] is not None:
            if before(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2
        if node:
            losers[node] = winner
    while count and heads[winner] < ends[winner + 1]:
        yield heads[winner]
        heads[winner] += 1
        node = (winner + count) // 2
        while node:
            if before(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2


def archive_and_index(pages: DataFrame) -> DataFrame:
    """``pages`` written as archives to the shared scratch folder and read back in capture order."""
    path = scratch_path(pages.sparkSession, "archives")
    write_archives(pages, path)
    return merge_captures(read_archives(pages.sparkSession, path))
