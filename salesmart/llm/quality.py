"""Quality classifier: random-indexing word vectors, pooled per document, and a small network.

Every token has a fixed sparse random index vector.  A token's word vector is
the sum of the index vectors of its neighbours over the whole corpus, so
tokens used alike get similar vectors without any matrix factorisation.  A
document is the mean of its word vectors, and a two-layer network with a
calibrated temperature turns it into the probability of good quality.

Tokens share a fixed number of hash buckets, so the vectors have the same size
for any corpus, and partial sums from all tasks simply add up.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.text import Block, blocks, row_sums, tokens
from salesmart.llm.training import labelled_sample

BUCKETS = 1 << 13
DIMS = 32
HIDDEN = 32
# Labelled documents to learn from; a fifth of them calibrates the temperature.
SAMPLE_ROWS = 20_000

_rng = np.random.default_rng(11)
INDEX = np.where(_rng.random((BUCKETS, DIMS)) < 0.25, _rng.choice([-1, 1], (BUCKETS, DIMS)), 0).astype(np.int8)


class Network(NamedTuple):
    """Standardisation, two layers and the temperature of the output."""

    mean: np.ndarray
    spread: np.ndarray
    first: np.ndarray
    first_bias: np.ndarray
    second: np.ndarray
    second_bias: float
    temperature: float


def token_buckets(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a block's tokens, and the bounds of its texts among them."""
    seen = tokens(block)
    return (seen.hash >> np.uint64(40)).astype(np.int64) % BUCKETS, seen.rows


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Unit word vectors of all buckets, learnt from every text of the corpus."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BUCKETS, DIMS), np.int64)
        for batch in batches:
            for block in blocks(batch.column(0)):
                bucket, rows = token_buckets(block)
                if not len(bucket):
                    continue
                # Neighbours on both sides within the same text.
                near = np.zeros((len(bucket), DIMS), np.int8)
                first = np.zeros(len(bucket) + 1, bool)
                first[rows] = True
                inner = ~first[1:-1]
                near[1:][inner] += INDEX[bucket[:-1][inner]]
                near[:-1][inner] += INDEX[bucket[1:][inner]]
                order = np.argsort(bucket, kind="stable")
                start = np.flatnonzero(np.r_[True, np.diff(bucket[order]) != 0])
                total[bucket[order[start]]] += np.add.reduceat(near[order], start, axis=0, dtype=np.int64)
        used = np.flatnonzero(total.any(axis=1))
        columns = [pa.array(used), *(pa.array(total[used, d]) for d in range(DIMS))]
        yield pa.RecordBatch.from_arrays(columns, ["bucket", *(f"v{d}" for d in range(DIMS))])

    schema = "bucket long, " + ", ".join(f"v{d} long" for d in range(DIMS))
    sums = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(summed, schema)
    # At most one row per bucket reaches the driver.
    table = sums.groupBy("bucket").agg(*(F.sum(f"v{d}").alias(f"v{d}") for d in range(DIMS))).toPandas()
    vectors = np.zeros((BUCKETS, DIMS), np.float32)
    found = table.drop(columns="bucket").to_numpy(np.float64)
    vectors[table["bucket"].to_numpy(np.int64)] = found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)
    return vectors


def pooled(column: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Mean word vector of each text; zeros where there is no token."""
    parts = [np.zeros((0, vectors.shape[1]))]
    for block in blocks(column, 1 << 19):
        bucket, rows = token_buckets(block)
        parts.append(row_sums(vectors[bucket], rows) / np.maximum(np.diff(rows), 1)[:, None])
    return np.concatenate(parts)


def logits(x: np.ndarray, net: Network) -> np.ndarray:
    hidden = np.maximum((x - net.mean) / net.spread @ net.first + net.first_bias, 0)
    return (hidden @ net.second + net.second_bias) / net.temperature


def fit_network(x: np.ndarray, good: np.ndarray, epochs: int = 60, batch: int = 256) -> Network:
    """Train on four fifths of the rows and set the temperature on the rest."""
    rng = np.random.default_rng(3)
    order = rng.permutation(len(x))
    held, used = order[: len(x) // 5], order[len(x) // 5 :]
    mean, spread = x[used].mean(axis=0), x[used].std(axis=0) + 1e-6
    z = (x - mean) / spread
    weights = [
        rng.standard_normal((x.shape[1], HIDDEN)) * np.sqrt(2 / x.shape[1]),
        np.zeros(HIDDEN),
        rng.standard_normal(HIDDEN) * np.sqrt(1 / HIDDEN),
        np.zeros(1),
    ]
    first, second = ([np.zeros_like(w) for w in weights] for _ in range(2))
    step = 0
    for _ in range(epochs):
        for at in np.array_split(rng.permutation(used), max(1, len(used) // batch)):
            step += 1
            raw = z[at] @ weights[0] + weights[1]
            hidden = np.maximum(raw, 0)
            error = (1 / (1 + np.exp(-(hidden @ weights[2] + weights[3]))) - good[at]) / max(len(at), 1)
            back = np.outer(error, weights[2]) * (raw > 0)
            slopes = [z[at].T @ back + 1e-4 * weights[0], back.sum(axis=0), hidden.T @ error, error.sum(keepdims=True)]
            for i, slope in enumerate(slopes):
                first[i] += 0.1 * (slope - first[i])
                second[i] += 0.001 * (slope**2 - second[i])
                weights[i] = weights[i] - 0.003 * (first[i] / (1 - 0.9**step)) / (
                    np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8
                )
    net = Network(mean, spread, weights[0], weights[1], weights[2], float(weights[3][0]), 1.0)
    if len(held):
        raw, sign = logits(x[held], net), np.where(good[held] > 0, 1, -1)
        choices = np.geomspace(0.25, 8, 41)
        losses = [np.logaddexp(0, -sign * raw / t).mean() for t in choices]
        net = net._replace(temperature=float(choices[int(np.argmin(losses))]))
    return net


def fit_quality(docs: DataFrame, labels: DataFrame, vectors: np.ndarray) -> Network | None:
    """Learn from a bounded sample of labelled documents (labels.quality: 0 or 1).

    None if the labels do not hold both values.
    """

    def summarised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = pa.array(list(pooled(batch.column(0), vectors)), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([x, batch.column(1)], ["x", "label"])

    sample = labelled_sample(docs, labels, "quality", SAMPLE_ROWS).orderBy("doc_id").select("text", "label")
    table = sample.mapInArrow(summarised, "x array<double>, label int").toPandas()
    if table["label"].nunique() < 2:
        return None
    return fit_network(np.stack(table["x"]), table["label"].to_numpy(float))


def score_quality(docs: DataFrame, vectors: np.ndarray, net: Network | None) -> DataFrame:
    """(doc_id, score) for each row of ``docs``: the probability of good quality.

    Null and empty texts score like a text without words.  Without a network
    every text scores one half.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = pooled(batch.column(1), vectors)
            score = 1 / (1 + np.exp(-np.clip(logits(x, net), -60, 60))) if net else np.full(len(x), 0.5)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score)], ["doc_id", "score"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(scored, "doc_id long, score double")
