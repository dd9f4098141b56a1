"""Gap-free sequential ids over a distributed, ordered table.

``sequential_ids`` numbers rows 1..n in a total order and adds a start value,
without a single-partition window: the rows are range-partitioned and sorted
on the order key (a hot file is split across partitions because the key
includes the line number), tagged with ``monotonically_increasing_id`` (whose
upper bits are the partition index and lower bits the position in it), and
checkpointed so the numbering cannot change if tasks are recomputed.  The
per-partition row counts — one row per partition — give each partition its
offset; that small table is broadcast back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.session import checkpointed

_ROW_BITS = 33


def sequential_ids(
    df: DataFrame,
    order: list[str],
    start: int,
    id_col: str = "id",
    partitions: int | None = None,
) -> DataFrame:
    """``df`` with ``id_col`` = start + k for the k-th row (from 1) in ``order``.

    ``partitions`` sets how many ranges the rows are split into (the
    session's shuffle partitions by default); size it so one range fits a
    task comfortably.
    """
    ranged = (
        df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    )
    tagged = (
        ranged
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    tagged = checkpointed(tagged)
    part = F.shiftright(F.col("_mid"), _ROW_BITS)
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a proven bound, so the offsets are broadcast.
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset")
    )
    pos = F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return (
        tagged.join(F.broadcast(offsets), part == F.col("_part"))
        .withColumn(id_col, (F.lit(start) + F.col("_offset") + pos + 1).cast("bigint"))
        .drop("_mid", "_part", "_offset")
    )
