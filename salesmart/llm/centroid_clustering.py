"""Exact k-means whose clusters keep their vectors in the order in which bounds expire.

A vector stays with its centroid while the second nearest one is farther away.
The gap between the two distances can only shrink by what the centroids move,
so a vector that joins a cluster expires when the cluster's accumulated drift
passes the drift at that time plus the gap.  Each cluster keeps its vectors in
a heap by that value, and a round pops and rescans only those that expired.

A heap may be larger than any memory, so it lies in storage as sorted runs:
each round appends the rescanned vectors as one run, ordered by cluster and
expiry, and pops the stretch of every run between the drift before and the
drift now.  Runs are never changed, so a lost executor repeats only its tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.storage import Scratch

# Beyond this, squared distances could exceed 64 bits.
LARGEST = 1 << 26
RUN = "vec_id long, x array<int>, was int, cluster int, expiry double"


def scaled_vectors(vectors: DataFrame, dims: int, scale: int) -> DataFrame:
    """(vec_id, x) with components floor(scale * value), for vectors of ``dims`` finite components."""
    x = F.transform("embedding", lambda v: v.cast("double") * scale)
    whole = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), x.alias("x")).where(
        (F.size("x") == dims) & F.forall("x", lambda v: v.isNotNull() & (F.abs(v) <= LARGEST))
    )
    return whole.select("vec_id", F.transform("x", lambda v: F.floor(v).cast("int")).alias("x"))


def matrix(column: pa.Array, dims: int) -> np.ndarray:
    """The vectors of an Arrow list column as rows of 64-bit integers."""
    return column.flatten().to_numpy().astype(np.int64).reshape(-1, dims)


def rescan(popped: DataFrame, centroids: np.ndarray, drift: np.ndarray) -> DataFrame:
    """Assign vectors exactly, each with the drift of its cluster at which it has to be looked at again."""
    dims = centroids.shape[1]

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column(1), dims)
            squares = np.stack([((x - c) ** 2).sum(axis=1) for c in centroids])
            cluster = squares.argmin(axis=0).astype(np.int32)
            away = np.sqrt(np.vstack([np.sort(squares, axis=0)[:2], np.full(len(x), np.inf)])[:2])
            # Whole-number centroids move by 1 at least, so half of that expires ties at the next move.
            gap = np.maximum(away[1] - away[0] - 1e-9 * (away[0] + drift[cluster] + 1), 0.5)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(cluster), pa.array(drift[cluster] + gap)],
                ["vec_id", "x", "was", "cluster", "expiry"],
            )

    return popped.select("vec_id", "x", F.col("cluster").alias("was")).mapInArrow(assigned, RUN)


def expires(after: np.ndarray, until: np.ndarray) -> Column:
    """Whether an entry's expiry lies between two states of its cluster's drift."""
    entry = F.col("expiry")
    return reduce(or_, (
        (F.col("cluster") == c) & (entry > float(a)) & (entry <= float(b))
        for c, (a, b) in enumerate(zip(after, until, strict=True))
    ))


def cluster_changes(run: DataFrame, k: int, dims: int) -> tuple[np.ndarray, np.ndarray]:
    """By how much a run's moves change the vector count and the component sums of each cluster."""
    sides = F.array(
        F.struct(F.col("cluster").alias("c"), F.lit(1).alias("sign")),
        F.struct(F.col("was").alias("c"), F.lit(-1).alias("sign")),
    )
    moved = run.where(~F.col("was").eqNullSafe(F.col("cluster"))).select("x", F.inline(sides))
    sums = [F.sum(F.col("x")[i] * F.col("sign")) for i in range(dims)]
    counts, totals = np.zeros(k, np.int64), np.zeros((k, dims), np.int64)
    # One row per cluster reaches the driver.
    for row in moved.where("c IS NOT NULL").groupBy("c").agg(F.sum("sign"), *sums).collect():
        counts[row[0]], totals[row[0]] = row[1], row[2:]
    return counts, totals


def cluster_vectors(
    vectors: DataFrame, k: int = 8, rounds: int = 10, dims: int = 64, scale: int = 1024, seed: int = 3
) -> DataFrame:
    """(vec_id, cluster, distance, centroid, cluster_inertia, inertia) for each row of ``vectors`` (vec_id, embedding).

    Components are taken as floor(scale * value), so all sums are exact and the
    result doesn't depend on how the table is dealt.  The ``k`` vectors that
    hash first under ``seed`` start as centroids.  A round assigns every vector
    to the nearest centroid (squared distance, ties to the smaller number) and
    moves each to the floor of its vectors' mean; a centroid without vectors
    stays.  After the last round vectors are assigned once more.

    Left out are vectors that are null, have another number of components, or
    hold one that is null, not finite or over 2**26 when scaled.  Rows that
    repeat a vector count as often as they occur.  With fewer than ``k``
    vectors there are as many centroids as vectors.
    """
    spark, scratch = vectors.sparkSession, Scratch(vectors.sparkSession, "clusters")
    kept = scaled_vectors(vectors, dims, scale)
    named = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit("")))
    first = kept.orderBy(F.sha2(named, 256), "x").limit(k).collect()
    if not first:
        return kept.select(
            "vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance"), F.col("x").alias("centroid"),
            F.lit(0).cast("long").alias("cluster_inertia"), F.lit(0).cast("long").alias("inertia"),
        )
    centroids = np.array([r["x"] for r in first], np.int64)
    k = len(centroids)
    counts, totals = np.zeros(k, np.int64), np.zeros((k, dims), np.int64)
    drift, runs = np.zeros(k), []
    popped = kept.withColumn("cluster", F.lit(None).cast("int"))
    for left in reversed(range(rounds + 1)):
        run, path = scratch.store(rescan(popped, centroids, drift).sortWithinPartitions("cluster", "expiry"))
        runs.append(path)
        if not left:
            break
        more = cluster_changes(run, k, dims)
        counts, totals = counts + more[0], totals + more[1]
        moved = np.where(counts[:, None] > 0, totals // np.maximum(counts, 1)[:, None], centroids)
        steps = np.sqrt(((moved - centroids) ** 2).sum(axis=1))
        if not steps.any():
            break
        others = np.array([np.delete(steps, c).max(initial=0) for c in range(k)])
        before, drift, centroids = drift, drift + steps + others, moved
        popped = spark.read.schema(RUN).parquet(*runs).where(expires(before, drift))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = matrix(batch.column(1), dims) - centroids[batch.column(2).to_numpy()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array((away**2).sum(axis=1))], ["vec_id", "cluster", "distance"]
            )

    held = spark.read.schema(RUN).parquet(*runs).where(expires(drift, np.full(k, np.inf)))
    found, _ = scratch.store(
        held.select("vec_id", "x", "cluster").mapInArrow(measured, "vec_id long, cluster int, distance long")
    )
    inertia = {r[0]: r[1] for r in found.groupBy("cluster").agg(F.sum("distance")).collect()}
    rows = [(c, centroids[c].tolist(), total, sum(inertia.values())) for c, total in inertia.items()]
    clusters = spark.createDataFrame(rows, "cluster int, centroid array<int>, cluster_inertia long, inertia long")
    # One row per cluster.
    return found.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "centroid", "cluster_inertia", "inertia"
    )
