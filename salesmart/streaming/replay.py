"""Replaying a stored table into a folder a file stream reads, in load order.

Used to backfill a streaming job from history: the rows are range-partitioned
on the order columns into Parquet files, as many as their size asks for, and the new
files' modification times are set in slice order, after every file already
there — the order Spark's file stream source takes them in.  Only file
metadata is touched on the driver.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame

from salesmart.session import hadoop_fs


def _parts(spark, folder: str) -> dict[str, int]:
    fs, root = hadoop_fs(spark, folder)
    if not fs.exists(root):
        return {}
    return {
        s.getPath().getName(): s.getModificationTime()
        for s in fs.listStatus(root)
        if s.getPath().getName().startswith("part-")
    }


def append_slices(df: DataFrame, folder: str, order: list[str], slices: int | None = None) -> None:
    """Append ``df`` to ``folder`` as files ordered by ``order``: about ``slices``, if given."""
    spark = df.sparkSession
    before = _parts(spark, folder)
    ordered = df.repartitionByRange(slices, *order) if slices else df.repartitionByRange(*order)
    ordered.write.mode("append").parquet(folder)
    fresh = sorted(set(_parts(spark, folder)) - set(before))
    start = max([int(time.time() * 1000), *[t + 1000 for t in before.values()]])
    fs, root = hadoop_fs(spark, folder)
    jvm = spark.sparkContext._jvm
    for i, name in enumerate(fresh):
        fs.setTimes(jvm.org.apache.hadoop.fs.Path(root, name), start + i * 1000, -1)
