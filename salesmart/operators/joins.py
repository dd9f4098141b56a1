"""Joining a large fact to a dimension.

A small dimension (proven by a bounded row count) is broadcast and the fact is
never shuffled.  A larger one takes a shuffled hash join: each task holds its share of
the dimension in memory and streams the fact past it.  One key can hold a large
share of the fact (the guest-checkout customer holds about a tenth of all sales), so
sorting the fact for a merge join would need memory for all rows of that key at once.
Adaptive execution also splits such a partition by its measured size, so the fact is
read once and never scanned ahead for hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.session import BROADCAST_ROW_LIMIT, checkpointed, fits_broadcast


def dimension_join(
    fact: DataFrame,
    dim: DataFrame,
    key: str | list[str],
    how: str = "inner",
    max_rows: int = BROADCAST_ROW_LIMIT,
    bound: DataFrame | None = None,
    small: bool | None = None,
) -> DataFrame:
    """Join ``fact`` to ``dim`` on ``key`` (inner, left, left_semi or left_anti).

    ``bound`` is a frame with at least as many rows as ``dim`` whose count
    proves ``dim`` small enough to broadcast; ``small`` passes a proof
    already made (see ``session.prove_small``).
    """
    if small is None:
        small = fits_broadcast(dim, max_rows, bound)
    return fact.join(F.broadcast(dim) if small else dim.hint("shuffle_hash"), key, how)


def mark_unknown(fact: DataFrame, parent: DataFrame, key: str, mark: str) -> DataFrame:
    """``fact`` with a boolean column ``mark``: whether its ``key`` is a value that no ``id`` of ``parent`` has.

    It is false for null keys.  The rows of ``fact`` are not moved for a large parent:
    only the different keys are compared with it, and those it lacks, usually few, are
    looked up.
    """
    known = parent.select(F.col("id").alias(key)).distinct()
    if fits_broadcast(known, bound=parent):
        found = fact.join(F.broadcast(known.withColumn("_known", F.lit(True))), key, "left")
        return found.withColumn(mark, F.col(key).isNotNull() & F.col("_known").isNull()).drop("_known")
    asked = fact.where(F.col(key).isNotNull()).select(key).distinct()
    lacking = checkpointed(asked.join(known, key, "left_anti")).withColumn(mark, F.lit(True))
    return dimension_join(fact, lacking, key, "left").withColumn(mark, F.coalesce(mark, F.lit(False)))
