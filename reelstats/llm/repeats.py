"""Remove byte strings that occur earlier in the corpus, wherever they lie.

Positions to compare are chosen by content: of all short grams in a stretch, the
one with the smallest hash is its anchor, so equal stretches of ``min_bytes``
share an anchor at the same place. Anchors that occur once in the corpus end
there. For the others, the text around each occurrence is brought together by
anchor; a suffix array over these snippets with its common-prefix intervals
gives the maximal repeats with all their occurrences, and all but the first
occurrence are removed.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelstats.llm.arrow_rows import batches_of, rows_of
from reelstats.llm.shingles import mix
from reelstats.llm.tables import small_side, written

GRAM = 32
# Anchors with more distinct snippets are compared window by window instead.
SUFFIX_ARRAY_SNIPPETS = 500
_BASE = 0x9E3779B97F4A7C15


def _sliding(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """``best`` over every stretch of ``width`` values."""
    span, out = 1, values
    while 2 * span <= width:
        out = best(out[:-span], out[span:])
        span *= 2
    return best(out[: len(out) - (width - span)], out[width - span :]) if width > span else out


def anchors(text: bytes, min_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of a text's anchors; at least one lies in every ``min_bytes`` bytes."""
    if len(text) < min_bytes:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    hashes = np.frombuffer(text, dtype=np.uint8).astype(np.uint64) + np.uint64(1)
    span, power = 1, _BASE
    while span < GRAM:
        hashes = hashes[:-span] * np.uint64(power) + hashes[span:]
        span, power = 2 * span, power * power % (1 << 64)
    hashes = mix(hashes)
    width = min_bytes - GRAM + 1
    lowest = _sliding(hashes, width, np.minimum)
    edge = np.zeros(width - 1, np.uint64)
    chosen = np.flatnonzero(_sliding(np.concatenate([edge, lowest, edge]), width, np.maximum) == hashes)
    return chosen, hashes[chosen]


def maximal_repeats(texts: list[bytes], min_bytes: int) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """Every maximal repeat of at least ``min_bytes`` bytes as (length, [(text, start), ...]).

    Adjacent suffixes in sorted order are scanned with a stack of open
    common-prefix intervals. An interval is reported if its occurrences are
    preceded by different bytes (or a text's start); otherwise a longer repeat
    starting one byte earlier has them all.
    """
    windows = [[text[i : i + min_bytes] for i in range(len(text) - min_bytes + 1)] for text in texts]
    before: dict[bytes, int] = {}
    varied = set()
    for n, text in enumerate(texts):
        for window, left in zip(windows[n], (-1 - n, *text), strict=False):
            if before.setdefault(window, left) != left:
                varied.add(window)
    # Suffixes whose first bytes always follow the same byte start no maximal repeat.
    suffixes = sorted((texts[n][i:], n, i) for n, found in enumerate(windows) for i, window in enumerate(found) if window in varied)
    open_: list[tuple[int, int]] = []  # (common length, first suffix)
    for at in range(1, len(suffixes) + 1):
        common = 0
        if at < len(suffixes):
            a, b = suffixes[at - 1][0], suffixes[at][0]
            if a[:min_bytes] == b[:min_bytes]:
                common = _common_prefix(a, b)
        start = at - 1
        while open_ and open_[-1][0] > common:
            length, start = open_.pop()
            places = [(n, i) for _, n, i in suffixes[start:at]]
            before = {texts[n][i - 1] if i else -1 - n for n, i in places}
            if len(before) > 1:
                yield length, places
        if common and (not open_ or open_[-1][0] < common):
            open_.append((common, start))


def _common_prefix(a: bytes, b: bytes) -> int:
    n = min(len(a), len(b))
    differing = int.from_bytes(a[:n]) ^ int.from_bytes(b[:n])
    return n - (differing.bit_length() + 7) // 8


def _text_anchors(texts: DataFrame, min_bytes: int) -> DataFrame:
    """(text_id, anchor, again) for each distinct anchor of a text; ``again`` if it occurs twice in it."""
    schema = pa.schema([("text_id", pa.binary()), ("anchor", pa.list_(pa.int64())), ("again", pa.list_(pa.bool_()))])

    def found(rows: Iterator[tuple]) -> Iterator[tuple]:
        for text_id, text in rows:
            distinct, counts = np.unique(anchors(text, min_bytes)[1], return_counts=True)
            yield text_id, distinct.view(np.int64), counts > 1

    lists = texts.mapInArrow(lambda b: batches_of(found(rows_of(b)), schema), "text_id binary, anchor array<long>, again array<boolean>")
    return lists.select("text_id", F.explode(F.arrays_zip("anchor", "again")).alias("found")).select("text_id", "found.*")


def _snippets(texts: DataFrame, min_bytes: int) -> DataFrame:
    """The range and digest of the text around each wanted anchor.

    Where it repeats a snippet of the same text, only the range is given.
    ``texts`` has known and key (the text's rank), text_id, text and wanted.
    """
    key = texts.schema["key"].dataType
    kinds = {"known": "boolean", "key": key.simpleString(), "text_id": "binary", "anchor": "long", "start": "long", "end": "long"}
    kinds |= {"digest": "binary"}
    schema = to_arrow_schema(StructType.fromDDL(", ".join(f"{name} {kind}" for name, kind in kinds.items())))

    def around(rows: Iterator[tuple]) -> Iterator[tuple]:
        for *rank, text_id, text, wanted in rows:
            places, hashes = anchors(text, min_bytes)
            chosen = np.isin(hashes.view(np.int64), np.array(wanted, dtype=np.int64))
            seen, covered = set(), []
            for place, anchor in zip(places[chosen].tolist(), hashes.view(np.int64)[chosen].tolist(), strict=True):
                start, end = max(0, place + GRAM - min_bytes), min(len(text), place + min_bytes)
                digest = hashlib.blake2b(text[start:end], digest_size=16).digest()
                if (anchor, digest) not in seen:
                    seen.add((anchor, digest))
                    yield *rank, text_id, anchor, start, end, digest
                elif covered and start <= covered[-1][1]:
                    covered[-1] = covered[-1][0], end
                else:
                    covered.append((start, end))
            for start, end in covered:
                yield *rank, text_id, None, start, end, None

    ddl = ", ".join(f"{name} {kind}" for name, kind in kinds.items())
    return texts.mapInArrow(lambda b: batches_of(around(rows_of(b)), schema), ddl)


def merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The ranges in order, with overlapping and touching ones joined."""
    joined: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if joined and start <= joined[-1][1]:
            joined[-1] = joined[-1][0], max(end, joined[-1][1])
        else:
            joined.append((start, end))
    return joined


def _by_suffix_array(classes: DataFrame, min_bytes: int) -> DataFrame:
    """Ranges (text_id, start, end) of all but the first occurrence of each maximal repeat."""
    schema = pa.schema([("text_id", pa.binary()), ("start", pa.int64()), ("end", pa.int64())])
    columns = ("anchor", "snippet", "first.rank.known", "first.rank.key", "first.text_id", "first.start")

    def later(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, group in groupby(rows, key=lambda r: r[0]):
            snippets, firsts = [], []
            for _, snippet, known, key, text_id, start in group:
                snippets.append(snippet)
                firsts.append((known, key if known else 0, text_id, start))
            later_places = defaultdict(list)
            for length, places in maximal_repeats(snippets, min_bytes):
                # Snippets of one text may overlap, so a place can turn up twice.
                ordered = {(*firsts[n][:3], firsts[n][3] + i) for n, i in places}
                ordered.discard(min(ordered))
                for *_, text_id, start in ordered:
                    later_places[text_id].append((start, start + length))
            for text_id, ranges in later_places.items():
                for start, end in merged(ranges):
                    yield text_id, start, end

    dealt = classes.select(*columns).repartition("anchor").sortWithinPartitions("anchor")
    return dealt.mapInArrow(lambda b: batches_of(later(rows_of(b)), schema), "text_id binary, start long, end long")


def _by_windows(classes: DataFrame, min_bytes: int) -> DataFrame:
    """The same ranges from comparing every window of ``min_bytes`` bytes by its hash.

    For anchors with very many different surroundings: the windows of one
    anchor spread over all tasks.
    """
    offset = F.explode(F.sequence(F.lit(0), F.length("snippet") - min_bytes)).alias("offset")
    windows = classes.where(F.length("snippet") >= min_bytes).select("first", "snippet", offset)
    place = F.struct(F.col("first.rank").alias("rank"), F.col("first.text_id").alias("text_id"), (F.col("first.start") + F.col("offset")).alias("start"))
    hashed = windows.select(place.alias("place"), F.unhex(F.md5(F.substring("snippet", F.col("offset") + 1, F.lit(min_bytes)))).alias("window"))
    earliest = hashed.groupBy("window").agg(F.min("place").alias("earliest"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return hashed.join(earliest, "window").where("place != earliest").select("place.text_id", "place.start", (F.col("place.start") + min_bytes).alias("end"))


def repeated_ranges(texts: DataFrame, ranks: DataFrame, min_bytes: int) -> DataFrame:
    """Byte ranges (text_id, start, end) covered by strings that start earlier; they may overlap.

    ``texts`` has key, text_id and text (binary), one id for each distinct text;
    ``ranks`` has the id's place in the order of the corpus as (known, key).
    """
    found = _text_anchors(texts.select("text_id", "text"), min_bytes)
    mark = F.xxhash64("text_id")
    several = found.groupBy("anchor").agg(F.min(mark).alias("a"), F.max(mark).alias("b"), F.max("again").alias("again"))
    repeated = written(several.where("a != b or again").select("anchor"), "repeated-anchors")
    by_text = found.select("text_id", "anchor").join(small_side(repeated), "anchor").groupBy("text_id")
    wanted = written(by_text.agg(F.collect_set("anchor").alias("wanted")).join(ranks, "text_id"), "anchors-by-text")
    searched = texts.withColumnRenamed("key", "own_key").join(small_side(wanted, F.size("wanted")), "text_id")
    first_only = searched.where(F.col("own_key").eqNullSafe(F.col("key"))).select("known", "key", "text_id", "text", "wanted")
    snippets = written(_snippets(first_only, min_bytes), "repeat-snippets")

    within = snippets.where("anchor is null").select("text_id", "start", "end")
    place = F.struct(F.struct("known", "key").alias("rank"), "text_id", "start", "end").alias("place")
    placed = snippets.where("anchor is not null").select("anchor", "digest", place)
    classes = written(placed.groupBy("anchor", "digest").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("copies")), "distinct-snippets")
    again = classes.where("copies > 1").select("anchor", "digest", "first")
    copies = placed.join(small_side(again, F.lit(7)), ["anchor", "digest"]).where("place != first").select("place.text_id", "place.start", "place.end")
    sizes = classes.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    # Only snippets that differ from another one of their anchor are read, once each.
    differing = classes.join(sizes, "anchor").groupBy(F.col("first.text_id").alias("text_id"), F.col("first.rank.key").alias("key"))
    differing = written(differing.agg(F.collect_list(F.struct("anchor", "n", "first")).alias("places")), "differing-snippets")
    read = texts.withColumnRenamed("key", "own_key").join(small_side(differing, 8 * F.size("places")), "text_id").where(F.col("own_key").eqNullSafe(F.col("key")))

    def with_text(p: Column) -> Column:
        start = p["first"]["start"]
        snippet = F.substring("text", start.cast("int") + 1, (p["first"]["end"] - start).cast("int"))
        return F.struct(p["anchor"].alias("anchor"), p["n"].alias("n"), p["first"].alias("first"), snippet.alias("snippet"))

    sized = written(read.select(F.explode(F.transform("places", with_text)).alias("s")).select("s.*"), "compared-texts")
    few = _by_suffix_array(sized.where(F.col("n") <= SUFFIX_ARRAY_SNIPPETS), min_bytes)
    many = _by_windows(sized.where(F.col("n") > SUFFIX_ARRAY_SNIPPETS), min_bytes)
    return within.union(copies).union(few).union(many)


def _cut(text: bytes, ranges: list[tuple[int, int]]) -> tuple[bytes, int, int]:
    """The text without the ranges, the bytes removed and the number of gaps."""
    gaps = merged(ranges)
    ends = [0, *(end for _, end in gaps)]
    left = b"".join(text[end:start] for end, start in zip(ends, [*(start for start, _ in gaps), len(text)], strict=True))
    return left, len(text) - len(left), len(gaps)


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", min_bytes: int = 100) -> DataFrame:
    """Cut every byte covered by a string of ``min_bytes`` bytes that also starts earlier.

    Earlier means in a document with a smaller key (null first; equal keys in
    the order of their texts' hashes) or before in the same document; strings
    are judged on the input. Returns ``key``, n_bytes, n_removed, n_spans (gaps)
    and ``kept``, the remaining bytes. Null texts are empty. Rows equal in key
    and text are one document and get the same result.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    source = docs.select(F.col(key).alias("key"), F.unhex(F.md5(content)).alias("text_id"), content.cast("binary").alias("text"))
    # Copies of a text are removed whole, so only its first document is searched.
    order = F.min(F.struct(F.col("key").isNotNull().alias("known"), "key")).alias("rank")
    ranks = written(source.groupBy("text_id").agg(order, F.count(F.lit(1)).alias("n")).select("text_id", "rank.*", "n"), "text-ranks")
    ranges = repeated_ranges(source, ranks.select("text_id", "known", "key"), min_bytes)
    cuts = ranges.distinct().groupBy("text_id").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    copied = ranks.where("n > 1").select("text_id", F.col("key").alias("first_key"), "n")
    marks = written(copied.join(cuts, "text_id", "full"), "cuts")

    numbered = source.join(small_side(marks, 4 + F.greatest(F.lit(0), F.size("ranges")) * 2), "text_id", "left")
    names = ["key", "n_bytes", "n_removed", "n_spans", "kept"]
    kind = source.schema["key"].dataType.simpleString()

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                rows = zip(*[part.column(c).to_pylist() for c in ("text", "copy", "ranges")], strict=True)
                results = [_cut(t, [(0, len(t))] if copy else [(r["start"], r["end"]) for r in ranges or []]) for t, copy, ranges in rows]
                kept, removed, gaps = zip(*results, strict=True)
                numbers = [pa.array(x, pa.int64()) for x in ([len(k) + n for k, n in zip(kept, removed, strict=True)], removed, gaps)]
                yield pa.RecordBatch.from_arrays([part.column("key"), *numbers, pa.array(kept, pa.binary())], names=names)

    later = F.coalesce(~F.col("key").eqNullSafe(F.col("first_key")) & (F.col("n") > 1), F.lit(False)) & (F.length("text") >= min_bytes)
    return (
        numbered.select("key", "text", later.alias("copy"), "ranges")
        .mapInArrow(cut, f"key {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
        .withColumnRenamed("key", key)
    )
