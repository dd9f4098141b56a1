"""Near-duplicate embeddings by a forest of random-projection trees.

Every tree halves the vectors again and again along random directions.  A
vector close to a cut goes to both sides, so a similar pair is parted only if
its difference along the direction exceeds that overlap.  The overlap is a
fixed multiple of the spread which a random direction gives a pair at the
similarity threshold; with several trees the chance that all of them part a
pair is below one in a billion.  Pairs are compared within leaves in double
precision, counted in the first leaf they share, and joined into groups.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.components import connected_components, local_roots
from salesmart.llm.storage import Scratch

TREES = 5
# Width of the overlap in standard deviations of a threshold pair's difference.
OVERLAP_DEVIATIONS = 3.2
LEAF_VECTORS = 768
# Leaves beyond this size are compared in pairs of chunks.
CHUNK = 1024
# Vectors from which the cut points are learnt; every vector is indexed.
FIT_VECTORS = 20_000


def directions(tree: int, depth: int, dims: int) -> np.ndarray:
    """One random unit direction for each level of a tree."""
    found = np.random.default_rng((tree, dims)).standard_normal((depth, dims))
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def grow(vectors: np.ndarray, depth: int, tree: int) -> np.ndarray:
    """Median cut points of a tree's nodes, level by level, from sample vectors."""
    cuts = np.zeros((1 << depth) - 1)
    spots, node = vectors @ directions(tree, depth, vectors.shape[1]).T, np.zeros(len(vectors), int)
    for level in range(depth):
        for n in range((1 << level) - 1, (1 << (level + 1)) - 1):
            here = spots[node == n, level]
            cuts[n] = np.median(here) if len(here) else 0.0
        node = 2 * node + 1 + (spots[:, level] > cuts[node])
    return cuts


def leaves(vectors: np.ndarray, cuts: np.ndarray, tree: int, overlap: float) -> tuple[np.ndarray, np.ndarray]:
    """(row, leaf) for every leaf of one tree that a row belongs to."""
    depth = int(math.log2(len(cuts) + 1))
    spots = vectors @ directions(tree, depth, vectors.shape[1]).T
    row, node = np.arange(len(vectors)), np.zeros(len(vectors), int)
    for level in range(depth):
        past = spots[row, level] - cuts[node]
        low, high = past <= overlap / 2, past >= -overlap / 2
        row = np.r_[row[low], row[high]]
        node = np.r_[2 * node[low] + 1, 2 * node[high] + 2]
    return row, node


def usable(vector: Column) -> Column:
    """Whether a vector can be compared: no missing or non-finite component, not zero."""
    real = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(real & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_duplicate_vectors(vectors: DataFrame, threshold: float, trees: int = TREES) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row of ``vectors``.

    ``vectors`` has vec_id, embedding and label; only vectors of equal label
    and length are compared.  ``n_links`` counts the other vectors with cosine
    at or above ``threshold``, ``component_id`` is the smallest vec_id
    reachable over such links.  Rows without a label or a usable vector link
    with nothing.  An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    scratch = Scratch(spark, "embeddings")
    rows = vectors.select(
        "vec_id",
        F.col("embedding").cast("array<double>").alias("embedding"),
        F.col("label").cast("string").alias("label"),
    )
    # Equal vectors are compared once: a 128-bit name stands for the components.
    named = rows.where(usable(F.col("embedding")) & F.col("label").isNotNull()).select(
        "vec_id",
        F.concat_ws(
            "/", "label", F.size("embedding"), F.hex(F.xxhash64("embedding")), F.hex(F.xxhash64(F.lit(1), "embedding"))
        ).alias("name"),
    )
    named, _ = scratch.store(named)
    classes, _ = scratch.store(named.groupBy("name").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")))
    firsts = rows.withColumnRenamed("vec_id", "id").join(classes.select("id", "copies"), "id")
    firsts, _ = scratch.store(
        firsts.withColumn("space", F.concat_ws("/", "label", F.size("embedding"))).drop("label")
    )

    total = classes.count()
    sizes = firsts.sample(min(1.0, FIT_VECTORS / max(total, 1)), seed=5).select("space", "embedding").toPandas()
    forest: dict[str, list[np.ndarray]] = {}
    for space, part in sizes.groupby("space"):
        depth = round(math.log2(max(1.0, len(part) * total / len(sizes) / LEAF_VECTORS)))
        depth = min(depth, int(math.log2(len(part))))
        if depth > 0:
            sample = np.stack(part["embedding"])
            sample /= np.linalg.norm(sample, axis=1, keepdims=True)
            forest[space] = [grow(sample, depth, t) for t in range(trees)]
    apart = math.sqrt(max(0.0, 2 - 2 * threshold))

    def planted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for space, part in batch.groupby("space"):
                unit = np.stack(part["embedding"])
                unit = unit / np.linalg.norm(unit, axis=1, keepdims=True)
                found: list[list[int]] = [[] for _ in range(len(part))]
                if space in forest:
                    overlap = OVERLAP_DEVIATIONS * apart / math.sqrt(unit.shape[1])
                    for t, cuts in enumerate(forest[space]):
                        for row, leaf in zip(*leaves(unit, cuts, t, overlap), strict=True):
                            found[row].append((t << 32) + int(leaf))
                else:
                    found = [[0]] * len(part)
                yield part.assign(embedding=list(unit), leaves=found)

    planted_schema = "id long, embedding array<double>, copies long, space string, leaves array<long>"
    placed, _ = scratch.store(firsts.mapInPandas(planted, planted_schema))
    placed = placed.withColumn("leaf", F.explode("leaves"))
    crowded = (
        placed.groupBy("space", "leaf").count().where(F.col("count") > 2 * CHUNK)
        .select("space", "leaf", F.ceil(F.col("count") / CHUNK).cast("int").alias("chunks"))
    )
    chunks = F.coalesce("chunks", F.lit(1))
    placed = placed.join(crowded, ["space", "leaf"], "left").withColumn(
        "chunk", F.pmod(F.xxhash64("id"), chunks).cast("int")
    )
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), chunks - 1))).select(
        "id", "embedding", "copies", "leaves", "space", "leaf", "chunk",
        F.least("chunk", "other").alias("i"), F.greatest("chunk", "other").alias("j"),
    )

    def compared(part: pd.DataFrame) -> pd.DataFrame:
        unit, copies = np.stack(part["embedding"]), part["copies"].to_numpy()
        leaf, chunk = part["leaf"].iloc[0], part["chunk"].to_numpy()
        earlier = [[x for x in own if x < leaf] for own in part["leaves"]]
        known, column = np.unique(np.concatenate([*earlier, []]).astype(np.int64), return_inverse=True)
        shared = np.zeros((len(part), len(known)), np.float32)
        shared[np.repeat(np.arange(len(part)), [len(x) for x in earlier]), column] = 1
        links, lefts, rights = np.zeros(len(part), np.int64), [], []
        for at in range(0, len(part), 512):
            block = slice(at, at + 512)
            near = unit[block] @ unit.T >= threshold
            near[np.arange(near.shape[0]), np.arange(at, at + near.shape[0])] = False
            if part["i"].iloc[0] != part["j"].iloc[0]:
                near &= chunk[block, None] != chunk[None, :]
            if len(known):
                near &= shared[block] @ shared.T == 0
            links[block] += near @ copies
            left, right = np.nonzero(near)
            lefts.append(left + at)
            rights.append(right)
        ids = part["id"].to_numpy()
        root = local_roots(len(part), np.concatenate(lefts), np.concatenate(rights))
        found = pd.DataFrame({"id": ids, "links": links, "root": ids[root]})
        return found[found["links"] > 0]

    linked, _ = scratch.store(
        placed.groupBy("space", "leaf", "i", "j").applyInPandas(compared, "id long, links long, root long")
    )
    groups = connected_components(linked.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counted = linked.groupBy("id").agg(F.sum("links").alias("links"))
    known, _ = scratch.store(
        classes.join(counted, "id", "left")
        .join(groups.withColumnRenamed("node", "id"), "id", "left")
        .select(
            "name",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    found = named.join(known, "name").select("vec_id", "n_links", "component_id")
    lone = rows.where(~(usable(F.col("embedding")) & F.col("label").isNotNull())).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")
    )
    return found.unionByName(lone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
