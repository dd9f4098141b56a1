"""Connected components of a link table, within a task and across the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.storage import Scratch


def local_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Smallest index reachable from each of ``size`` items over the given pairs."""
    root = np.arange(size)
    while len(left):
        low = np.minimum(root[left], root[right])
        before = root.copy()
        np.minimum.at(root, root[left], low)
        np.minimum.at(root, root[right], low)
        root = root[root]
        if np.array_equal(root, before):
            break
    return root


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns a, b) that has a smaller one.

    The component is the smallest node reachable.  Each pass points a node to
    its smallest neighbour, links its other neighbours to that one, and then
    skips a step towards the root, so passes grow with the logarithm of the
    longest chain.  Passes are stored tables: a lost executor repeats tasks,
    never passes.  Nulls and links of a node to itself are ignored.
    """
    scratch = Scratch(edges.sparkSession, "components")
    links = edges.where("a <> b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")
    )
    links, links_path = scratch.store(links.distinct())
    while True:
        parents, parents_path = scratch.store(
            links.groupBy("node").agg(F.min("low").alias("parent"), F.count("low").alias("n"))
        )
        above = parents.select(F.col("node").alias("parent"), F.col("parent").alias("grandparent"))
        others = (
            links.join(parents.where("n > 1").select("node", "parent"), "node")
            .where("low <> parent")
            .select(F.col("low").alias("node"), F.col("parent").alias("low"))
        )
        jumped = parents.join(above, "parent", "left").select(
            "node", F.coalesce("grandparent", "parent").alias("low"), "grandparent"
        )
        open_ends = parents.where("n > 1").select("node").union(
            parents.join(above, "parent", "left_semi").select("node")
        )
        if open_ends.isEmpty():
            scratch.drop(links_path)
            return parents.select("node", F.col("parent").alias("component"))
        following, path = scratch.store(jumped.select("node", "low").union(others).distinct())
        scratch.drop(links_path)
        scratch.drop(parents_path)
        links, links_path = following, path
