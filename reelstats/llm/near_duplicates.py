"""Group near-duplicate documents with compressed MinHash registers.

A text's shingle set is summed up in registers; each keeps the smallest value of
one hash function as its count of leading zeros and the ten bits after them
(16 bits instead of 64). Bands of registers bring similar texts together, an
estimate from all registers, corrected for chance collisions, drops most other
pairs, and the rest are confirmed on the full shingle sets. Equal texts are
collapsed before any of this, so copies never pair up. Large groups of related
texts, where bands tell little, are joined on the rarest shingles of their texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.llm.shingles import mix, shingle_set
from reelstats.llm.tables import small_side, written

BANDS, ROWS = 30, 5
REGISTERS = BANDS * ROWS
MANTISSA_BITS = 10
MULTIPLIERS = np.random.default_rng(20240229).integers(0, 1 << 63, REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
# Groups up to this size are compared in full.
SMALL_GROUP = 32
# Texts of a block, compared with another block in one task. A family's texts are sent once for each of its blocks.
BLOCK = 1024
# So many of the most frequent shingles are ranked by frequency, the others count as equally rare.
RANKED_SHINGLES = 200_000
# The smallest set size of each size class; classes span about 3 %.
SIZE_CLASSES = np.unique((1.03 ** np.arange(1000)).astype(np.int64))
# The estimate's standard error is below 0.04; pairs this far under the limit are dropped.
ESTIMATE_SLACK = 0.14


def registers(shingles: np.ndarray) -> bytes:
    """The compressed minimum of every hash function over the shingles, big-endian."""
    lowest = np.full(REGISTERS, np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, len(shingles), 2048):
        values = shingles[start : start + 2048, None] * MULTIPLIERS[None, :]
        np.minimum(lowest, values.min(axis=0), out=lowest)
    zeros = np.minimum(63 - np.floor(np.log2(np.maximum(lowest, np.uint64(1)).astype(np.float64))), 48).clip(0).astype(np.uint64)
    mantissa = (lowest << (zeros + np.uint64(1))) >> np.uint64(64 - MANTISSA_BITS)
    return ((zeros << np.uint64(MANTISSA_BITS)) | mantissa).astype(">u2").tobytes()


def chance_collision(n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """How likely registers of unrelated sets with n and m shingles are equal."""
    zeros = np.arange(0, 49)[:, None]
    at = lambda k: (1 - 0.5 ** (zeros + 1)) ** k - (1 - 0.5**zeros) ** k
    return (at(n) * at(m)).sum(axis=0) / (1 << MANTISSA_BITS)


def _signatures(docs: DataFrame, key: str, text: str, size: int) -> DataFrame:
    source = docs.select(F.col(key).alias("key"), F.unhex(F.md5(F.coalesce(F.col(text), F.lit("")))).alias("text_id"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))

    def signed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = (shingle_set(t.as_py(), size) for t in batch.column("text"))
            rows = [(len(s), registers(s) if len(s) else None) for s in sets]
            columns = [batch.column("key"), batch.column("text_id"), pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["key", "text_id", "n_shingles", "registers"])

    kind = source.schema["key"].dataType.simpleString()
    return source.mapInArrow(signed, f"key {kind}, text_id binary, n_shingles long, registers binary")


def _labelled(texts: DataFrame, labels: DataFrame | None) -> DataFrame:
    """The texts with the label of their component, by default their own id."""
    if labels is None:
        return texts.withColumn("label", F.col("text_id"))
    return texts.join(labels, "text_id", "left").withColumn("label", F.coalesce("label", "text_id"))


def _groups(members: DataFrame) -> DataFrame:
    """The members of every band with several labels, with the group's size and extreme members.

    ``side`` is 0, or 1 and 2 in bands where only members of different sides can be similar.
    """
    counted = members.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.min("side").alias("first"), F.max("side").alias("last"))
    members = members.join(counted.where("n > 1 and (last = 0 or first != last)").select("band", "n"), "band")
    ends = members.groupBy("band").agg(F.min("member").alias("low"), F.max("member").alias("high")).where("low.label != high.label")
    return written(members.join(ends, "band"), "similar-groups")


def _banded(texts: DataFrame, labels: DataFrame | None) -> DataFrame:
    """Every text once for each band of its registers."""
    keys = [F.xxhash64(F.lit(k), F.substring("registers", 2 * ROWS * k + 1, 2 * ROWS)) for k in range(BANDS)]
    return _labelled(texts, labels).select(F.struct("label", "text_id").alias("member"), F.lit(0).alias("side"), F.explode(F.array(*keys)).alias("band"))


def _candidates(groups: DataFrame, full: int) -> DataFrame:
    """Pairs with different labels: all of a group with up to ``full`` members, else each member with the two extremes."""
    following = Window.partitionBy("band").orderBy("member").rowsBetween(1, SMALL_GROUP - 1)
    small = groups.where(F.col("n") <= full).select("member", F.collect_list("member").over(following).alias("others"))
    large = groups.where(F.col("n") > full).select("member", F.array("low", "high").alias("others"))
    pairs = small.union(large).select("member", F.explode("others").alias("other")).where("member.label != other.label")
    ids = "member.text_id", "other.text_id"
    return pairs.select(F.least(*ids).alias("a"), F.greatest(*ids).alias("b")).distinct()


def _likely(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose registers suggest a similarity near or above the limit."""
    side = lambda c: texts.select(F.col("text_id").alias(c), F.col("registers").alias(f"{c}_registers"), F.col("n_shingles").alias(f"{c}_n"))
    both = pairs.join(side("a"), "a").join(side("b"), "b").where(F.least("a_n", "b_n") >= similarity * F.greatest("a_n", "b_n"))

    def kept(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            left, right = (np.frombuffer(b"".join(batch.column(f"{c}_registers").to_pylist()), dtype=">u2").reshape(-1, REGISTERS) for c in "ab")
            chance = chance_collision(*(batch.column(f"{c}_n").to_numpy() for c in "ab"))
            estimate = ((left == right).mean(axis=1) - chance) / (1 - chance)
            yield batch.select(["a", "b"]).filter(pa.array(estimate >= similarity - ESTIMATE_SLACK))

    return both.select("a", "b", "a_n", "b_n", "a_registers", "b_registers").mapInArrow(kept, "a binary, b binary")


def _shingle_sets(ids: DataFrame, docs: DataFrame, text: str, size: int) -> DataFrame:
    """(text_id, shingles) with the full shingle set of every text in ``ids``."""
    source = docs.where(F.col(text).isNotNull()).select(F.unhex(F.md5(text)).alias("text_id"), F.col(text).cast("binary").alias("text"))

    def shingled(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                sets = [shingle_set(t.as_py(), size).view(np.int64) for t in part.column("text")]
                yield pa.RecordBatch.from_arrays([part.column("text_id"), pa.array(sets, pa.list_(pa.int64()))], names=["text_id", "shingles"])

    first = source.join(small_side(ids), "text_id").groupBy("text_id").agg(F.first("text").alias("text"))
    return first.mapInArrow(shingled, "text_id binary, shingles array<long>")


def _confirmed(pairs: DataFrame, docs: DataFrame, text: str, size: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets reach the similarity."""
    wanted = written(pairs.select(F.explode(F.array("a", "b")).alias("text_id")).distinct(), "near-duplicate-ids")
    sets = _shingle_sets(wanted, docs, text, size)
    side = lambda c: sets.select(F.col("text_id").alias(c), F.col("shingles").alias(f"{c}_set"))
    shared = F.size(F.array_intersect("a_set", "b_set"))
    return (
        pairs.join(side("a"), "a")
        .join(side("b"), "b")
        .where(100 * shared >= percent * (F.size("a_set") + F.size("b_set") - shared))
        .select("a", "b")
    )


def rare_shingle_keys(shingles: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys and sides of a set whose shingles are sorted from rare to frequent.

    Sets of n and m shingles with the similarity share at least
    percent * (n + m) / (100 + percent) of them, so one of these is among the
    first of both sets. How many of the first that takes depends on the other
    set's size; each key therefore holds a shingle and both size classes.
    """
    n = len(shingles)
    least, most = -(-percent * n // 100), 100 * n // percent
    own, first, last = np.searchsorted(SIZE_CLASSES, [n, least, most], side="right") - 1
    keys, sides = [], []
    for other in range(first, last + 1):
        shared = -(-percent * (n + max(int(SIZE_CLASSES[other]), least)) // (100 + percent))
        classes = np.uint64(min(own, other) * len(SIZE_CLASSES) + max(own, other))
        keys.append(mix(shingles[: n - shared + 1].view(np.uint64) + mix(np.array([classes + np.uint64(1)]))))
        sides.append(np.full(len(keys[-1]), (own < other) + 2 * (own > other), dtype=np.int32))
    return np.concatenate(keys).view(np.int64), np.concatenate(sides)


def _by_rare_shingles(sets: DataFrame, labels: DataFrame | None, percent: int) -> DataFrame:
    """Every text once for each key of its rarest shingles; two similar texts have one in common."""
    counts = sets.select(F.explode("shingles").alias("shingle")).groupBy("shingle").agg(F.count(F.lit(1)).alias("n"))
    ranked = counts.where(F.col("n") > SMALL_GROUP).orderBy(F.desc("n"), "shingle").limit(RANKED_SHINGLES).toArrow().sort_by("shingle")
    frequent, times = (np.append(ranked.column(c).to_numpy(), 0) for c in ("shingle", "n"))

    def keyed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                rows = []
                for values in part.column("shingles"):
                    shingles = values.values.to_numpy()
                    at = np.searchsorted(frequent[:-1], shingles)
                    order = np.lexsort((shingles, np.where(frequent[at] == shingles, times[at], 0)))
                    rows.append(rare_shingle_keys(shingles[order], percent))
                lengths = np.array([len(keys) for keys, _ in rows])
                ids = part.column("text_id").take(pa.array(np.repeat(np.arange(len(rows)), lengths)))
                yield pa.RecordBatch.from_arrays([ids, *(pa.array(np.concatenate(c)) for c in zip(*rows))], names=["text_id", "band", "side"])

    keys = sets.mapInArrow(keyed, "text_id binary, band long, side int")
    return _labelled(keys, labels).select(F.struct("label", "text_id").alias("member"), "side", "band")


def spanning_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between positions that connect what all similar pairs of the sets connect."""
    sizes = np.array([len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row, repeated = np.repeat(np.arange(len(sets)), sizes), times > 1
    row, column = row[repeated[column]], (np.cumsum(repeated) - 1)[column[repeated[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((len(sets), len(sets)))
    for start in range(0, int(repeated.sum()), 8192):
        low, high = np.searchsorted(column, [start, start + 8192])
        has = np.zeros((len(sets), 8192), dtype=np.float32)
        has[row[low:high], column[low:high] - start] = 1
        shared += has @ has.T
    similar = 100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared)
    links, new = [], np.ones(len(sets), dtype=bool)
    for root in range(len(sets)):
        reached = [root] if new[root] else []
        new[root] = False
        while reached:
            at = reached.pop()
            near = np.flatnonzero(similar[at] & new)
            new[near] = False
            links += [(at, int(k)) for k in near]
            reached += near.tolist()
    return links


def _linked_in_blocks(groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links that connect the similar texts of large groups, from comparing all their texts.

    Groups with common texts are one family. Its texts are dealt to blocks, and
    each task compares two blocks, so a family is spread over many tasks and
    gives no more links than there are texts in its blocks.
    """
    families = connected_labels(groups.select(F.col("member.text_id").alias("a"), F.col("low.text_id").alias("b")).distinct())
    blocks = families.groupBy("label").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    dealt = families.join(blocks, "label").withColumn("block", F.pmod(F.xxhash64("text_id"), "blocks").cast("int"))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cells = met.select("text_id", F.xxhash64("label", F.least("block", "other"), F.greatest("block", "other")).alias("cell"))

    def linked(cell: pa.Table) -> pa.Table:
        ids = cell.column("text_id").to_pylist()
        links = spanning_links([s.values.to_numpy() for s in cell.column("shingles")], percent)
        return pa.table({c: pa.array([ids[link[k]] for link in links], pa.binary()) for k, c in enumerate("ab")})

    return cells.join(sets, "text_id").groupBy("cell").applyInArrow(linked, "a binary, b binary")


def connected_labels(links: DataFrame) -> DataFrame:
    """(text_id, label) for every linked text; the label is the smallest id it can reach.

    Labels spread to neighbours and then jump to their label's label, so the
    number of rounds grows with the logarithm of the longest chain.
    """
    both = links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e")).select("e.*")
    labels = both.groupBy(F.col("a").alias("text_id")).agg(F.least(F.min("b"), F.first("a")).alias("label"))
    labels = written(labels, "labels")
    while True:
        spread = both.join(labels.select(F.col("text_id").alias("b"), "label"), "b").groupBy(F.col("a").alias("text_id")).agg(F.min("label").alias("near"))
        next_ = labels.join(spread, "text_id").select("text_id", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        jump = labels.select(F.col("text_id").alias("label"), F.col("label").alias("further"))
        moved = next_.join(jump, "label", "left").select("text_id", "old", F.least("label", F.coalesce("further", "label")).alias("label"))
        moved = written(moved, "labels")
        labels = moved.select("text_id", "label")
        if moved.where(F.col("label") != F.col("old")).isEmpty():
            return labels


def _unsettled(groups: DataFrame, labels: DataFrame | None, full: int) -> DataFrame:
    """The groups with more than ``full`` members that are not connected yet."""
    large = groups.where(F.col("n") > full)
    labelled = _labelled(large.select("band", "member.text_id"), labels)
    several = labelled.groupBy("band").agg(F.min("label").alias("least"), F.max("label").alias("most")).where("least != most")
    return written(large.join(several.select("band"), "band"), "unsettled")


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``key``, n_shingles, component_id and kept.

    Two texts are linked if their sets of ``size``-word shingles (A-Z in lower
    case, split at ASCII white space; all words as one shingle if there are
    fewer) have a Jaccard similarity of at least ``percent`` / 100.
    ``component_id`` is the smallest key that links lead to, and ``kept`` marks
    the document with it. Null texts and texts without words are linked with
    nothing. With repeated keys, all rows of the smallest key are kept.

    The texts of every group with an equal band are first compared with two of
    them, which connects most near copies. Texts of groups that are not connected
    then are compared in full where the group is small. Those of large groups are
    joined on their rarest shingles, which finds every similar pair among them.
    """
    signatures = written(_signatures(docs, key, text, size), "signatures")
    distinct = signatures.where("n_shingles > 0").groupBy("text_id")
    texts = written(distinct.agg(F.first("n_shingles").alias("n_shingles"), F.first("registers").alias("registers")), "distinct-texts")

    links, labels, open_texts = None, None, texts

    def confirmed(pairs: DataFrame) -> None:
        likely = written(_likely(pairs, texts, percent / 100), "likely-pairs")
        if not likely.isEmpty():
            linked(_confirmed(likely, docs, text, size, percent))

    def linked(found: DataFrame) -> None:
        nonlocal links, labels
        found = written(found, "links")
        if not found.isEmpty():
            links = found if links is None else links.union(found)
            labels = connected_labels(links)

    for full in (2, SMALL_GROUP):
        groups = _groups(_banded(open_texts, labels))
        confirmed(_candidates(groups, full))
        unsettled = _unsettled(groups, labels, full).select("member.text_id").distinct()
        open_texts = written(texts.join(unsettled, "text_id"), "open-texts")
    if not open_texts.isEmpty():
        sets = written(_shingle_sets(open_texts.select("text_id"), docs, text, size), "shingle-sets")
        groups = _groups(_by_rare_shingles(sets, labels, percent))
        confirmed(_candidates(groups, SMALL_GROUP))
        unsettled = _unsettled(groups, labels, SMALL_GROUP)
        if not unsettled.isEmpty():
            linked(_linked_in_blocks(unsettled, sets, percent))

    labelled = signatures.select(F.col("key").alias(key), "n_shingles", F.when(F.col("n_shingles") > 0, F.col("text_id")).alias("text_id"))
    if labels is not None:
        labelled = labelled.join(labels, "text_id", "left").withColumn("label", F.coalesce("label", "text_id"))
    else:
        labelled = labelled.withColumn("label", F.col("text_id"))
    smallest = labelled.where("label is not null").groupBy("label").agg(F.min(key).alias("component_id"))
    return (
        labelled.join(smallest, "label", "left")
        .withColumn("component_id", F.coalesce("component_id", key))
        .select(key, "n_shingles", "component_id", F.col(key).eqNullSafe(F.col("component_id")).alias("kept"))
    )


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group of near duplicates on five-word shingles, the one with the smallest key.

    Rows without a key are all kept, even exact copies; so are rows that repeat a kept key.
    """
    dropped = near_duplicate_groups(docs, key, text).where("not kept").select(key).distinct()
    return docs.join(dropped, key, "left_anti")
