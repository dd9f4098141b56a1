"""Reading a landing folder of CSV files into the landing tables.

Every operator that validates or loads landing files works on two tables:
``files`` (path, file_name, size_bytes, modified_at) and ``lines`` (path,
line_number, text).  This module builds both from a folder tree in any
Hadoop-compatible file system, so the same jobs run on a real landing zone.

* The inventory comes from the ``binaryFile`` source without selecting file
  contents, so no bytes are read.  That source skips zero-byte files, so those
  are added from Spark's file index.
* Lines come from the ``text`` source.  Line numbers are computed per input
  split: a split is read in order by one task, so its rows carry consecutive
  ``monotonically_increasing_id`` values; the per-split row counts (one row
  per split) give each split its offset within its file.  No task ever holds
  a whole file, however large.
* Paths from the text source are percent-encoded; they are decoded so both
  tables name a file the same way.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions.keys import base_name
from salesmart.session import hadoop_fs

FILES_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("modified_at", T.TimestampType()),
    ]
)


def decode_uri_path(uri) -> F.Column:
    """Undo percent-encoding of a file URI, keeping literal ``+`` signs."""
    return F.url_decode(F.regexp_replace(uri, r"\+", "%2B"))


def _empty_files(spark: SparkSession, root: str, listed: DataFrame) -> DataFrame:
    """Zero-byte files under ``root``: those in Spark's file index that ``listed`` lacks."""
    index = spark.read.option("recursiveFileLookup", "true").text(root).inputFiles()
    named = spark.createDataFrame([(p,) for p in index], "uri string").select(
        F.regexp_replace(decode_uri_path(F.col("uri")), "^file:/+", "file:/").alias("path")
    )
    found = []
    # Only empty files are looked up one by one.
    for row in named.join(listed.select("path"), "path", "left_anti").collect():
        fs, path = hadoop_fs(spark, row["path"])
        when = dt.datetime.fromtimestamp(
            fs.getFileStatus(path).getModificationTime() / 1000, tz=dt.timezone.utc
        )
        found.append((row["path"], path.getName(), 0, when))
    return spark.createDataFrame(found, FILES_SCHEMA)


def landing_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root``: path, file_name, size_bytes, modified_at."""
    listed = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select(
            "path",
            base_name(F.col("path")).alias("file_name"),
            F.col("length").cast("bigint").alias("size_bytes"),
            F.col("modificationTime").alias("modified_at"),
        )
    )
    return listed.unionByName(_empty_files(spark, root, listed))


def text_rows(text: DataFrame) -> DataFrame:
    """Raw text-source rows with the columns line numbering needs."""
    return text.select(
        F.col("value").alias("text"),
        decode_uri_path(F.col("_metadata.file_path")).alias("path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
    )


def number_lines(raw: DataFrame) -> DataFrame:
    """Give rows from ``text_rows`` their line number within their file.

    Every split of a file must be present in ``raw`` (true for a whole
    folder, and for a file-stream micro-batch, which takes whole files).
    """
    splits = raw.groupBy("path", "_block").agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_rows")
    )
    earlier = Window.partitionBy("path").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = splits.select(
        "path",
        "_block",
        "_first",
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"),
    )
    # One row per split: adaptive execution broadcasts it from its measured size.
    numbered = raw.join(offsets, ["path", "_block"])
    line_number = F.col("_offset") + F.col("_row") - F.col("_first") + 1
    return numbered.select("path", line_number.cast("int").alias("line_number"), "text")


def landing_lines(spark: SparkSession, root: str | list[str]) -> DataFrame:
    """Every text line of every file under ``root``, or of the listed files alone:
    path, line_number, text."""
    text = spark.read.option("recursiveFileLookup", "true").text(root)
    return number_lines(text_rows(text))


def landing_zone(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The landing tables for a folder: (files, lines)."""
    return landing_files(spark, root), landing_lines(spark, root)
