"""Verdicts of landing files that arrive in pieces, such as uploads that a till resumes.

The stream carries landing lines (path, file_name, arrived_at, line_number, text) in any
order; a file's lines may be spread over many micro-batches and over restarts.  A file
counts as whole once no line of it has arrived for a quiet time, and is judged then, once.

Two stateful steps keep what a verdict needs, never the lines themselves:

* counts per file, field position and minute of arrival, combined before they are
  shuffled, so that a very large file fills no single task;
* one session per file that gathers these counts and closes after the quiet time.

Closed files go to a Parquet folder whose log records each micro-batch once.  Time
passes only as rows arrive: when a landing zone falls silent, a ``heartbeat`` row closes
its last files.  Lines that arrive after their file was closed open it anew, and the rest
is judged as a file of its own, so choose a quiet time longer than any upload's pause.
Files without lines never appear in a stream of lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesmart.functions.keys import is_csv_name
from salesmart.operators import validate
from salesmart.session import path_exists

PANE = dt.timedelta(minutes=1)
QUIET = dt.timedelta(minutes=10)

CLOSED_SCHEMA = """
    path string, file_name string, pieces array<struct<
        pos: int, name: string, _lines: bigint, _data: bigint, _header_rows: bigint,
        present: bigint, null_tokens: bigint, non_numeric: bigint>>
"""


def _span(length: dt.timedelta) -> str:
    return f"{int(length.total_seconds())} seconds"


def closed_files(stream: DataFrame, quiet: dt.timedelta = QUIET) -> DataFrame:
    """One row per file that has been quiet for ``quiet``, with the counts of its pieces."""
    lines = stream.withWatermark("arrived_at", "0 seconds").where(
        F.col("file_name").isNull() | is_csv_name(F.col("file_name"))
    )
    # A set of texts keeps the aggregate hashed; the largest text would have it sort every field.
    names = F.collect_set(F.when(F.col("line_number") == 1, F.col("value")))
    panes = (
        validate.field_rows(lines)
        .groupBy("path", "file_name", "pos", F.window("arrived_at", _span(PANE)))
        .agg(F.array_max(names).alias("name"), *validate.field_counts())
    )
    kept = [c for c in panes.columns if c not in ("path", "file_name", "window")]
    return (
        panes.withColumn("at", F.window_time("window"))
        .groupBy("path", "file_name", F.session_window("at", _span(quiet)))
        .agg(F.collect_list(F.struct(*kept)).alias("pieces"))
        .select("path", "file_name", "pieces")
    )


def heartbeat(spark: SparkSession, after: dt.datetime, quiet: dt.timedelta = QUIET) -> DataFrame:
    """A row without a file that tells the stream that nothing came for a quiet time after ``after``."""
    schema = "path string, file_name string, arrived_at timestamp, line_number int, text string"
    return spark.createDataFrame([(None, None, after + quiet + 2 * PANE, None, None)], schema)


def run_pieces(stream: DataFrame, checkpoint: str, target: str, quiet: dt.timedelta = QUIET) -> StreamingQuery:
    """Take everything available on ``stream``, store the files that it closes, then stop."""
    query = (
        closed_files(stream, quiet)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(target)
    )
    query.awaitTermination()
    return query


def piece_verdicts(spark: SparkSession, target: str) -> DataFrame:
    """Verdicts of all files closed so far, with the columns of ``validate.verdicts``."""
    if path_exists(spark, target):
        closed = spark.read.schema(CLOSED_SCHEMA).parquet(target)
    else:
        closed = spark.createDataFrame([], CLOSED_SCHEMA)
    closed = closed.where("path IS NOT NULL")
    pieces = closed.select("path", F.inline("pieces"))
    counts = [c for c in pieces.columns if c not in ("path", "pos", "name")]
    stats = pieces.groupBy("path", "pos").agg(F.max("name").alias("name"), *[F.sum(c).alias(c) for c in counts])
    named = F.when(F.col("name").isNotNull(), F.struct("pos", "name"))
    headers = stats.groupBy("path").agg(F.array_sort(F.collect_list(named))["name"].alias("_fields"))
    return validate.judged(closed.select("path", "file_name").distinct(), *validate.summarised(stats, headers))
