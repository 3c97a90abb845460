"""Give documents sampling rates so that the corpus reaches target shares by domain.

A classifier fitted on labelled documents gives every document a soft
membership in each domain (naive Bayes over byte pairs, tempered so that it
stays soft). The rates then solve a nonnegative least-squares problem: the
expected tokens of each domain, summed over documents as rate times tokens
times membership, shall equal the domain's target. It is solved by projected
gradient descent whose steps are Spark aggregations.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructType

from reelstats.session import checkpoint_root

PAIRS = 1 << 16
ROWS_AT_ONCE = 256
# Evidence counts as if no text had more byte pairs than this.
EVIDENCE_PAIRS = 60
# Memberships are rounded to steps of this size.
MEMBERSHIP_STEPS = 50


@dataclass(frozen=True)
class DomainModel:
    domains: list[str]
    log_shares: np.ndarray  # domain x byte pair

    def measure(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Word counts and domain memberships of the texts."""
        data = np.frombuffer(b" ".join([b"", *texts, b""]), dtype=np.uint8)
        starts = np.cumsum([0, *(len(t) + 1 for t in texts)])[:-1]
        pairs = data[:-1].astype(np.int32) * 256 + data[1:]
        sizes = np.diff(starts, append=len(pairs))
        evidence = np.stack([np.add.reduceat(row[pairs], starts) for row in self.log_shares], axis=1)
        logits = evidence * (np.minimum(sizes, EVIDENCE_PAIRS) / sizes)[:, None]
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        blank = (data == 32) | ((data >= 9) & (data <= 13))
        words = np.add.reduceat((blank[:-1] & ~blank[1:]).astype(np.int64), starts)
        return words, odds / odds.sum(axis=1, keepdims=True)


def fit_domain_model(labelled: DataFrame, domains: list[str], text: str = "text", domain: str = "domain", sample: int = 500) -> DomainModel:
    """Fit on at most ``sample`` labelled texts of each domain, chosen by a hash of the text.

    At most 10,000 characters of a sampled text are used. Null texts and other
    domains are ignored; a domain without texts looks like random bytes.
    """
    log_shares = np.full((len(domains), PAIRS), -np.log(PAIRS), dtype=np.float32)
    usable = labelled.where(F.col(text).isNotNull()).select(domain, text)
    for k, name in enumerate(domains):
        of_domain = usable.where(F.col(domain) == name).select(text, F.xxhash64(text).alias("_order"))
        # The hashes are chosen before their texts, so only sampled texts leave the tasks.
        last = of_domain.select("_order").distinct().orderBy("_order").limit(sample).agg(F.max("_order")).head()[0]
        rows = of_domain.where(F.col("_order") <= last).dropDuplicates(["_order"]) if last is not None else of_domain.limit(0)
        texts = [r[0].encode() for r in rows.select(F.substring(text, 1, 10_000)).collect()]
        if texts:
            data = np.frombuffer(b" ".join([b"", *texts, b""]), dtype=np.uint8)
            counts = np.bincount(data[:-1].astype(np.int64) * 256 + data[1:], minlength=PAIRS) + 0.02
            log_shares[k] = np.log(counts / counts.sum())
    return DomainModel(domains, log_shares)


def domain_memberships(df: DataFrame, model: DomainModel, text: str = "text") -> DataFrame:
    """Replace ``text`` by ``n_words`` and ``membership`` (one share for each domain, summing to 1).

    Null and empty texts have no words and equal shares. Columns with the names
    of the results are replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)
    others = [c for c in df.columns if c not in (text, "n_words", "membership")]
    source = df.select(*others, F.coalesce(F.col(text), F.lit("")).cast("binary").alias("membership"))
    schema = StructType(source.schema.fields[:-1]).add("n_words", LongType()).add("membership", ArrayType(DoubleType()))

    def measured(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                words, shares = shared.value.measure(part.column(part.num_columns - 1).to_pylist())
                columns = [*part.columns[:-1], pa.array(words), pa.array(shares.tolist(), pa.list_(pa.float64()))]
                yield pa.RecordBatch.from_arrays(columns, names=[*others, "n_words", "membership"])

    return source.mapInArrow(measured, schema)


def _rate(membership: Column, steps: list[list[float]]) -> Column:
    """A document's rate after the given steps, each projected on rates of 0 or more."""
    prices = F.array(*[F.array(*[F.lit(float(x)) for x in step]) for step in steps])
    share_price = lambda step: F.aggregate(
        F.zip_with(membership, step, lambda m, x: m * x), F.lit(0.0), lambda total, x: total + x
    )
    return F.aggregate(prices, F.lit(1.0), lambda rate, step: F.greatest(F.lit(0.0), rate + share_price(step)))


def fit_rates(
    measured: DataFrame, weights: list[float], tokens: str = "n_words", total: float | None = None, tolerance: float = 1e-4, max_steps: int = 60
) -> list[list[float]]:
    """Gradient steps that lead every document from rate 1 to its fitted rate.

    ``weights`` are the target shares of the domains, in the order of the
    memberships; ``total`` is the expected size of the mix in tokens. By default
    it is the smallest one that leaves no domain with fewer tokens than it has.
    Documents with the same rounded membership share a rate, so they are summed
    once and each step aggregates these sums; only one number for each domain
    comes back. Steps end when every domain is within ``tolerance`` of its
    target, relative to the total.
    """
    spark = measured.sparkSession
    checkpoint_root(spark)
    cells = measured.groupBy("membership").agg(F.sum(tokens).cast("double").alias("tokens")).where("tokens > 0").coalesce(4).checkpoint()
    n = len(weights)

    def expected(steps: list[list[float]]) -> np.ndarray:
        rate = _rate(F.col("membership"), steps) if steps else F.lit(1.0)
        sums = [F.sum(F.col("tokens") * rate * F.col("membership")[k]) for k in range(n)]
        return np.array([x or 0.0 for x in cells.agg(*sums).head()])

    present = expected([])
    shares = np.array(weights, dtype=float) / sum(weights)
    if not present.sum():
        return []
    wanted = shares * (total if total is not None else max(h / s for h, s in zip(present, shares, strict=True) if s > 0))
    steps: list[list[float]] = []
    reached = present
    # Scaling each domain's equation by its tokens makes the problem well conditioned.
    scale = np.maximum(present, 1e-9 * present.sum())
    while len(steps) < max_steps and np.abs(reached - wanted).max() > tolerance * wanted.sum():
        steps.append(((wanted - reached) / scale).tolist())
        reached = expected(steps)
    return steps


def mix_to_weights(
    df: DataFrame, model: DomainModel, weights: dict[str, float], key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Replace ``text`` by ``n_words``, ``membership``, ``rate`` and ``copies``.

    ``rate`` is how often the document shall occur in the mix on average;
    ``copies`` is that number rounded up or down by a hash of the key, so that
    the expectation holds and a rerun gives the same mix. See ``fit_rates`` for
    the size of the mix.
    """
    rounded = F.transform("membership", lambda m: F.round(m * MEMBERSHIP_STEPS) / MEMBERSHIP_STEPS)
    whole = lambda shares: F.transform(shares, lambda m: m / F.aggregate(shares, F.lit(0.0), lambda total, x: total + x))
    measured = domain_memberships(df, model, text).withColumn("_near", rounded).withColumn("membership", whole(F.col("_near"))).drop("_near")
    steps = fit_rates(measured, [weights[name] for name in model.domains])
    draw = F.pmod(F.xxhash64(F.lit("mix"), key), F.lit(1 << 30)) / float(1 << 30)
    rated = measured.withColumn("rate", _rate(F.col("membership"), steps) if steps else F.lit(1.0))
    return rated.withColumn("copies", F.floor(F.col("rate") + draw).cast("int"))
