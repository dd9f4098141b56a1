"""Helpers that read what the running session provides.

Jobs that write intermediate or output tables need a folder every executor can
reach.  On a cluster that is the folder named by ``spark.checkpoint.dir``;
these helpers read it from the session and only fall back to a private
temporary folder when Spark runs in local mode without one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Most rows a broadcast side may have, whatever its width, and the byte
# budget that lowers the limit for wide rows (row width estimated from types).
BROADCAST_ROW_LIMIT = 1_000_000
BROADCAST_BYTE_LIMIT = 64 * 1024 * 1024


def row_width(schema: T.StructType) -> int:
    """A rough width in bytes of one row of ``schema``, for broadcast budgets."""
    width = 0
    for f in schema.fields:
        if isinstance(f.dataType, (T.StringType, T.BinaryType)):
            width += 32
        elif isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            width += 64
        else:
            width += 8
    return max(width, 8)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide scratch folder: the session's checkpoint directory.

    When the session has none and runs in local mode, a private temporary
    folder is created and registered as the checkpoint directory.  On a
    cluster without one an error is raised, because a machine-local folder
    would not be visible to executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="salesmart-"))
    return sc.getCheckpointDir().rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    For small intermediate tables read by several consumers: each reads the
    stored copy instead of recomputing (and rescanning) its inputs, and a lost
    executor cannot change what was already computed.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared scratch folder for one run."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def is_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    Reads at most ``max_rows + 1`` rows, so the check stays cheap for large
    tables.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def sized_broadcast(
    df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, bound: DataFrame | None = None
) -> DataFrame:
    """Mark ``df`` for broadcast only if its size is proven small.

    The row limit is ``max_rows`` or what fits ``BROADCAST_BYTE_LIMIT`` at
    ``df``'s estimated row width, whichever is lower.  ``bound`` is an
    optional cheaper frame known to have at least as many rows as ``df`` (for
    example the stored table ``df`` was projected, filtered or aggregated
    from); its count is checked instead, so the check does not execute
    ``df`` itself.  Above the limit the frame is returned unchanged and the
    planner picks a shuffle join instead.
    """
    return F.broadcast(df) if fits_broadcast(df, max_rows, bound) else df


def broadcast_limit(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> int:
    """Most rows ``df`` may have to be broadcast, given its row width."""
    return min(max_rows, BROADCAST_BYTE_LIMIT // row_width(df.schema))


def fits_broadcast(
    df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, bound: DataFrame | None = None
) -> bool:
    """Whether ``df`` is proven small enough to broadcast (see ``sized_broadcast``)."""
    return is_small(bound if bound is not None else df, broadcast_limit(df, max_rows))


def prove_small(checks: list[tuple[DataFrame, int]]) -> list[bool]:
    """For each (frame, limit), whether the frame has at most ``limit`` rows.

    All frames are counted in one Spark job (a union of bounded counts), so
    a query joining several dimensions proves their sizes at once.
    """
    parts = [
        frame.limit(limit + 1).select(F.lit(i).alias("_check"))
        for i, (frame, limit) in enumerate(checks)
    ]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    counts = {r["_check"]: r["count"] for r in union.groupBy("_check").count().collect()}
    return [counts.get(i, 0) <= limit for i, (_, limit) in enumerate(checks)]


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop FileSystem that serves ``path``, and the JVM Path for it."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct subfolders of ``path``; empty when it does not exist."""
    fs, jpath = hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory())


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = hadoop_fs(spark, path)
    return bool(fs.exists(jpath))
