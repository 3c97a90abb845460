"""Score text quality by which of two compressors knows the text better.

One zstandard dictionary is built from good and one from bad labelled text. A
text is compressed with both; the difference of the sizes over their sum, with
the compression ratio (which gives away repetition), goes through a logistic
curve fitted on labelled text and becomes a score from 0 to 1.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

LEVEL = 1
BLOCK_BYTES = 8192
DICTIONARY_BYTES = 200_000
ROWS_AT_ONCE = 256


def _compressor(samples: list[bytes]) -> zstandard.ZstdCompressor:
    """A compressor that starts out knowing an even share of each sample."""
    share = max(64, DICTIONARY_BYTES // max(1, len(samples)))
    content = b"\n".join(s[:share] for s in samples)[:DICTIONARY_BYTES] or b"\n" * 8
    known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    known.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=known, write_checksum=False, write_content_size=False)


def _features(text: bytes, good: zstandard.ZstdCompressor, bad: zstandard.ZstdCompressor) -> tuple[float, ...]:
    """Size difference, compression ratio, their squares and product, and a weight for short texts."""
    sizes = [0, 0]
    for start in range(0, max(1, len(text)), BLOCK_BYTES):
        block = text[start : start + BLOCK_BYTES]
        sizes[0] += len(good.compress(block))
        sizes[1] += len(bad.compress(block))
    difference = 10 * (sizes[1] - sizes[0]) / (sizes[0] + sizes[1])
    ratio = 4 * min(sizes) / (len(text) + 16)
    return 1.0, difference, ratio, difference * difference, ratio * ratio, difference * ratio, 30 / (30 + len(text))


def _fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Ridge-regularised logistic regression by Newton's method."""
    beta = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (weight * (y - p)) - 1e-2 * beta
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(x.shape[1])
        beta += np.linalg.solve(curve, slope)
    return beta


@dataclass(frozen=True)
class CompressionModel:
    """Text samples for both dictionaries and the curve; small enough to send with each task."""

    good: list[bytes]
    bad: list[bytes]
    curve: list[float]

    def scorer(self):
        good, bad, curve = _compressor(self.good), _compressor(self.bad), np.array(self.curve)
        return lambda text: float(1 / (1 + np.exp(-np.clip(np.dot(_features(text, good, bad), curve), -30, 30))))


def fit_compression_model(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", sample: int = 2000
) -> CompressionModel:
    """Fit on at most ``sample`` labelled documents of each class, chosen by a hash of their key.

    ``label`` is 1 for good and 0 for bad text; other values and null keys are
    ignored, and a key with both labels counts as bad. Of a document longer than
    16,384 characters, that many from a place chosen by the hash are used. Every
    second document of a class feeds its dictionary; the others fit the curve.
    With a class missing, every text gets the share of good labels, smoothed.
    """
    classes = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).groupBy(key).agg(F.min(label).alias("_label"))
    order = F.xxhash64(F.lit("sample"), F.col(key))
    chosen = classes.where("_label = 0").orderBy(order, key).limit(sample).union(classes.where("_label = 1").orderBy(order, key).limit(sample))
    length = 16_384
    start = F.pmod(order, F.greatest(F.lit(1), F.char_length(text) - length)).cast("int") + 1
    rows = (
        docs.select(key, text)
        .join(F.broadcast(chosen), key)
        .where(F.col(text).isNotNull())
        .select("_label", order.alias("order"), F.substring(text, start, F.lit(length)).alias("text"))
        .collect()
    )
    rows.sort(key=lambda r: (r["order"], r["text"]))
    by_class = [[r["text"].encode() for r in rows if r["_label"] == k] for k in (0, 1)]
    bad, good = by_class[0][::2], by_class[1][::2]
    rest = [(t, k) for k in (0, 1) for t in by_class[k][1::2]]
    if not (bad and good) or len({k for _, k in rest}) < 2:
        share = (len(by_class[1]) + 1) / (len(rows) + 2)
        return CompressionModel([], [], [float(np.log(share / (1 - share))), 0, 0, 0, 0, 0, 0])
    compressors = _compressor(good), _compressor(bad)
    y = np.array([k for _, k in rest], dtype=float)
    balance = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
    curve = _fit_logistic(np.array([_features(t, *compressors) for t, _ in rest]), y, balance)
    return CompressionModel(good, bad, curve.tolist())


def score_quality(df: DataFrame, model: CompressionModel, text: str = "text", name: str = "score") -> DataFrame:
    """Add ``name``: how likely the whole text is good, from 0 to 1; null counts as empty.

    A column of that name is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)
    others = [c for c in df.columns if c != name]
    source = df.select(*others, F.coalesce(F.col(text), F.lit("")).cast("binary").alias(name))
    schema = StructType(source.schema.fields[:-1]).add(name, DoubleType())

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = shared.value.scorer()
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            scores = [
                score(t) for start in range(0, len(texts), ROWS_AT_ONCE) for t in texts.slice(start, ROWS_AT_ONCE).to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(scores, pa.float64())], names=[*others, name])

    return source.mapInArrow(scored, schema)
