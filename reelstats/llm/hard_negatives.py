"""Hard negatives for contrastive training: rows of other labels that score just below the positives.

Anchors are grouped by direction. Within a group, the angle between a candidate
and the group's centre, less the group's widest angle, bounds the candidate's
score with every member. So candidates are sorted by that bound once for each
group, and every member walks the shared list only until the bound proves that
nothing further down can enter its result.

Spark deals parts of the anchors and blocks of the candidates to tasks, each pair
of them once, and merges the few rows that every task keeps for an anchor.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.llm.tables import written

# Candidates and anchors that meet in one task, and candidates scored at once.
BLOCK_ROWS = 16_384
PART_ROWS = 2_048
STEP_ROWS = 1_024
# Anchors in a direction group; the groups are learned from a sample of this many anchors at most.
GROUP_ROWS = 64
SAMPLE_ROWS = 20_000
MAX_GROUPS = 256
_LIMIT = 2.0**53


def mine_hard_negatives(
    rows: DataFrame, is_anchor: Column, scale: int = 256, positives: int = 5, negatives: int = 3, band: tuple[int, int] = (50, 95)
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for ``vec_id, embedding, label`` rows.

    Scores are inner products of the components times ``scale``, rounded down, so
    equal scores are exactly equal; ties go to the smaller id. An anchor's
    positives are its best other rows of the same label. For each, the best rows
    of other labels count whose score is within ``band`` percent of the positive's.

    Rows with a null id, label, vector or component, or one that is not finite, take no
    part; of rows with the same id the one with the smallest label and vector
    does. Shorter vectors are filled up with zeros. Positives without a row in the
    band, and tables without anchors, give no rows. Other columns are not read.
    Scores of 2^53 or more in size are an error.
    """
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall("embedding", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False)))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    distinct = rows.where(usable).groupBy("vec_id").agg(F.min(F.struct("label", scaled.alias("vector"), is_anchor.alias("is_anchor"))).alias("row"))
    table = written(distinct.select(F.col("vec_id").alias("id"), "row.*"), "scaled_vectors")
    size = table.agg(F.count("*").alias("rows"), F.max(F.size("vector")).alias("width"), F.count_if("is_anchor").alias("anchors")).head()
    blocks = max(table.sparkSession.sparkContext.defaultParallelism, -(-size["rows"] // BLOCK_ROWS))
    anchors = written(_grouped(table.where("is_anchor"), size["anchors"], size["width"] or 0), "grouped_anchors")

    best = _search(anchors, table, blocks, partial(_walk_for_positives, wanted=positives), ["anchor_id", "id", "score"])
    place = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id"))
    chosen = best.withColumn("place", place).where(F.col("place") <= positives)
    lists = chosen.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("place", "id", "score"))).alias("positives"))
    asking = written(anchors.join(lists.withColumnRenamed("anchor_id", "id"), "id"), "anchors_with_positives")

    names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
    found = _search(asking, table, blocks, partial(_walk_for_negatives, wanted=negatives, band=band), names)
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id"))
    ranked = found.withColumn("rank", rank).where(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def _grouped(anchors: DataFrame, count: int, width: int) -> DataFrame:
    """Anchors with their direction group, and a part of bounded size that holds whole or split groups."""
    parts = max(1, -(-count // PART_ROWS))
    groups = min(MAX_GROUPS, -(-count // GROUP_ROWS))
    even = F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector")))
    pointing = anchors.where(F.exists("vector", lambda x: x != 0)).withColumn("features", array_to_vector(even))
    sample = pointing.orderBy(F.xxhash64("id")).limit(SAMPLE_ROWS) if count > SAMPLE_ROWS else pointing
    sample = written(sample.select("features"), "anchor_sample")
    if groups < 2 or sample.isEmpty():
        labelled = anchors.withColumn("group", F.lit(0))
    else:
        model = KMeans(k=groups, distanceMeasure="cosine", maxIter=5, seed=1, predictionCol="group").fit(sample)
        labelled = model.transform(pointing).drop("features").unionByName(anchors.where(~F.exists("vector", lambda x: x != 0)).withColumn("group", F.lit(-1)))
    return labelled.drop("is_anchor").withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)) if parts > 1 else F.lit(0).cast("long"))


def _search(anchors: DataFrame, table: DataFrame, blocks: int, walk: Callable, names: list[str]) -> DataFrame:
    """Every part of the anchors against every block of the candidates. ``names`` are those of the long columns that ``walk`` returns."""
    parts = (anchors.agg(F.max("part")).head()[0] or 0) + 1
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    asking = anchors.withColumn("block", every(blocks))
    offered = table.drop("is_anchor").withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))).withColumn("part", every(parts))
    meet = partial(_by_group, walk=walk, names=names)
    return asking.groupBy("part", "block").cogroup(offered.groupBy("part", "block")).applyInArrow(meet, ", ".join(f"{n} long" for n in names))


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    vectors = vectors.combine_chunks()
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


def _by_group(asking: pa.Table, offered: pa.Table, walk: Callable, names: list[str]) -> pa.Table:
    """``walk`` for each direction group, over the candidates sorted by their bound for that group."""
    found = [(np.empty(0, np.int64),) * len(names)]
    if len(asking) and len(offered):
        width = max(int(np.diff(t["vector"].combine_chunks().offsets.to_numpy()).max()) for t in (asking, offered))
        members, rows = _matrix(asking["vector"], width), _matrix(offered["vector"], width)
        long_, far = np.linalg.norm(members, axis=1), np.linalg.norm(rows, axis=1)
        if long_.max() * far.max() >= _LIMIT:
            raise ValueError("vectors are too long for exact scores")
        groups, labels = asking["group"].to_numpy(), offered["label"].to_numpy()
        ids = offered["id"].to_numpy()
        for group in np.unique(groups):
            own = np.flatnonzero(groups == group)
            bound = _bounds(members[own], long_[own], rows, far)
            order = np.argsort(-bound, kind="stable")
            listed = (ids[order], labels[order], rows[order], bound[order])
            found.append(walk(asking.take(own), members[own], long_[own], *listed))
    return pa.table([np.concatenate(c).astype(np.int64) for c in zip(*found, strict=True)], names=names)


def _bounds(members: np.ndarray, long_: np.ndarray, rows: np.ndarray, far: np.ndarray) -> np.ndarray:
    """For each row, at least its score with any member of the group divided by the member's length."""
    units = members / np.maximum(long_, 1e-300)[:, None]
    centre = units.sum(axis=0)
    centre /= max(np.linalg.norm(centre), 1e-300)
    widest = np.arccos(np.clip(units @ centre, -1, 1)).max()
    angle = np.arccos(np.clip(rows @ centre / np.maximum(far, 1e-300), -1, 1))
    return far * np.cos(np.maximum(0, angle - widest - 1e-6)) * (1 + 1e-9) + 1e-6


def _steps(members: np.ndarray, long_: np.ndarray, needed: np.ndarray, rows: np.ndarray, bound: np.ndarray) -> Iterator[tuple[np.ndarray, slice, np.ndarray]]:
    """Scores of the members still walking with the next rows. Callers raise ``needed`` as they go."""
    for start in range(0, len(rows), STEP_ROWS):
        walking = np.flatnonzero(long_ * bound[start] >= needed)
        if not len(walking):
            return
        step = slice(start, start + STEP_ROWS)
        yield walking, step, members[walking] @ rows[step].T


def _best(keys: np.ndarray, scores: np.ndarray, ids: np.ndarray, wanted: int) -> np.ndarray:
    """Positions of the ``wanted`` best of each key."""
    order = np.lexsort((ids, -scores, keys))
    ordered = keys[order]
    first = np.searchsorted(ordered, ordered)
    return order[np.arange(len(order)) - first < wanted]


def _merge(held: tuple, new: tuple, wanted: int, needed: np.ndarray) -> tuple:
    """The best of both lists of (key, score, id); ``needed`` rises to the last score of full keys."""
    keys, scores, ids = map(np.concatenate, zip(held, new, strict=True))
    best = _best(keys, scores, ids, wanted)
    keys, scores, ids = keys[best], scores[best], ids[best]
    full = np.bincount(keys, minlength=len(needed)) == wanted
    last = np.full(len(needed), np.inf)
    np.minimum.at(last, keys, scores)
    needed[full] = np.maximum(needed, last)[full]
    return keys, scores, ids


def _nothing() -> tuple:
    return np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64)


def _walk_for_positives(asking: pa.Table, members, long_, ids, labels, rows, bound, wanted: int) -> tuple:
    own_ids, own_labels = asking["id"].to_numpy(), asking["label"].to_numpy()
    needed, held = np.full(len(members), -np.inf), _nothing()
    for walking, step, scores in _steps(members, long_, needed, rows, bound):
        fits = (labels[step] == own_labels[walking][:, None]) & (ids[step] != own_ids[walking][:, None]) & (scores >= needed[walking][:, None])
        member, row = np.nonzero(fits)
        held = _merge(held, (walking[member], scores[member, row], ids[step][row]), wanted, needed)
    keys, scores, found = held
    return own_ids[keys], found, scores


def _walk_for_negatives(asking: pa.Table, members, long_, ids, labels, rows, bound, wanted: int, band: tuple[int, int]) -> tuple:
    own_ids, own_labels = asking["id"].to_numpy(), asking["label"].to_numpy()
    lists = asking["positives"].combine_chunks()
    owner = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    positive_ids, positive_scores = lists.flatten().field("id").to_numpy(), lists.flatten().field("score").to_numpy()
    least, most = band[0] * positive_scores / 100, band[1] * positive_scores
    # A positive's list needs at least its band's lower end; a band without room needs nothing.
    needed, held = np.where(positive_scores < 0, np.inf, least), _nothing()
    member_needs = np.full(len(members), np.inf)
    np.minimum.at(member_needs, owner, needed)
    for walking, step, scores in _steps(members, long_, member_needs, rows, bound):
        scores = np.where(labels[step] != own_labels[walking][:, None], scores, -np.inf)
        place = np.full(len(members), -1)
        place[walking] = np.arange(len(walking))
        asked = np.flatnonzero((place[owner] >= 0) & (needed < np.inf))
        offered = scores[place[owner[asked]]]
        fits = (100 * offered <= most[asked][:, None]) & (100 * offered >= (band[0] * positive_scores)[asked][:, None]) & (offered >= needed[asked][:, None])
        pair, row = np.nonzero(fits)
        held = _merge(held, (asked[pair], offered[pair, row], ids[step][row]), wanted, needed)
        member_needs[:] = np.inf
        np.minimum.at(member_needs, owner, needed)
    keys, scores, found = held
    return own_ids[owner[keys]], positive_ids[keys], positive_scores[keys], found, scores
