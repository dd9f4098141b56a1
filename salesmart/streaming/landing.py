"""Streaming ingest of landing CSV files, judged whole and loaded exactly once.

The stream carries landing lines (path, file_name, line_number, text) with
every file's lines inside one micro-batch.  Each micro-batch is validated with
the same batch operators as the landing job; accepted files' sale lines are
written to ``<target>/rows/batch=<id>`` and rejected files' lines to the
quarantine under their reason.  Writing by batch id with overwrite makes a
re-run batch replace its own output, and the checkpoint records which input
files each batch took, so a stop and restart neither skips nor repeats a
file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesmart.functions.csvtext import is_null_token
from salesmart.operators import conform, validate
from salesmart.schemas import SALE_COLUMNS
from salesmart.functions.keys import base_name
from salesmart.session import path_exists
from salesmart.sources.landing_folder import decode_uri_path, number_lines
from salesmart.sinks.files import write_quarantine


def ingest_batch(batch: DataFrame, batch_id: int, target: str) -> None:
    """Judge and load the files of one micro-batch."""
    lines = batch.select("path", "line_number", "text")
    files = batch.select("path", "file_name").distinct()
    verdict = validate.csv_verdicts(files, lines)
    kept = ("path", "file_name", "header", "is_valid", "reason", "errors", "line_count")
    verdict.select(*kept).write.mode("overwrite").parquet(f"{target}/verdicts/batch={batch_id}")
    verdict = batch.sparkSession.read.parquet(f"{target}/verdicts/batch={batch_id}")
    accepted = verdict.where("is_valid").select("path", "file_name", "header")
    rows = conform.sale_text_rows(files, lines, empty_as_null=False, headers=accepted)
    rows = rows.select(
        "path",
        "line_number",
        *[F.when(~is_null_token(F.col(c)), F.col(c)).alias(c) for c in SALE_COLUMNS],
    )
    rows.write.mode("overwrite").parquet(f"{target}/rows/batch={batch_id}")
    rejected = verdict.where(~F.col("is_valid"))
    manifest = validate.quarantine_manifest(rejected)
    write_quarantine(lines, manifest, f"{target}/quarantine/batch={batch_id}")


def run_ingest(stream: DataFrame, checkpoint: str, target: str) -> StreamingQuery:
    """Ingest everything available on ``stream``, then stop."""
    query = (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: ingest_batch(batch, batch_id, target))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def ingest_folder_batch(batch: DataFrame, batch_id: int, target: str) -> None:
    """One micro-batch of a text stream over a landing folder: number the
    lines of the files it brought, then judge and load them."""
    # Tagged straight on the batch's file scan, so tags follow read order.
    raw = batch.withColumn("_row", F.monotonically_increasing_id())
    lines = number_lines(raw.select("text", "path", "_block", "_row"))
    files = raw.select(
        "path", base_name(F.col("path")).alias("file_name"), F.col("_modified").alias("modified_at")
    ).distinct()
    ingest_batch(lines.join(files, "path"), batch_id, target)


def watch_folder(spark, root: str, checkpoint: str, target: str,
                 files_per_batch: int = 100) -> StreamingQuery:
    """Ingest every file that has arrived under ``root`` (a folder of landing
    CSVs; one level of files, or a glob), then stop.  Run it again, or on a
    trigger, to take later arrivals; the checkpoint remembers which files
    were taken.  Zero-byte files have no lines and are not seen."""
    stream = spark.readStream.option("maxFilesPerTrigger", files_per_batch).text(root).select(
        F.col("value").alias("text"),
        decode_uri_path(F.col("_metadata.file_path")).alias("path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_size").alias("_size"),
        F.col("_metadata.file_modification_time").alias("_modified"),
    )
    query = (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: ingest_folder_batch(batch, batch_id, target))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def ingested_rows(spark, target: str, schema) -> DataFrame:
    """All rows loaded so far, across batches (empty before the first batch)."""
    if not path_exists(spark, f"{target}/rows"):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(f"{target}/rows").select(*schema.fieldNames())
