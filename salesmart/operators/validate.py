"""Validating landing CSV files as whole files.

The landing zone is two tables: ``files`` (one row per object: path,
file_name, size_bytes, modified_at) and ``lines`` (one row per text line:
path, line_number from 1, text).  A sales CSV is an object whose name ends in
``.csv`` (case-sensitive).  A file is valid when its header (line 1) names all
eight sale columns as exact text, in any order with extras allowed, and no
data line holds a null token in those columns or a non-numeric price or
quantity.

Scale: the per-column statistics are computed by exploding each data line's
fields by *position* and aggregating per (file, position).  That aggregate is
combined map-side, so raw lines are never shuffled, and a hot file (one
holding a large share of all lines) only adds rows to partial aggregates.
Only the small per-file tables are then joined to the headers to give the
positions their column names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.csvtext import (
    is_null_token,
    is_number_text,
    split_fields,
    strip_carriage_return,
)
from salesmart.functions.keys import error_key, is_csv_name
from salesmart.schemas import SALE_COLUMNS
from salesmart.operators.joins import dimension_join
from salesmart.session import checkpointed

# Error texts reported for a rejected file, in the order they are checked.
NO_COLUMNS_ERROR = "No columns to parse from file"
MISSING_COLUMNS_PREFIX = "Missing mandatory columns: "
NUMERIC_COLUMNS = ("price", "quantity")

REASON_SCHEMA = "schema"
REASON_NULLS = "nulls"
REASON_TYPE = "type"


def required_columns() -> Column:
    return F.array(*[F.lit(c) for c in SALE_COLUMNS])


def csv_objects(files: DataFrame) -> DataFrame:
    """Landing objects that are sales CSV files (case-sensitive ``.csv``)."""
    return files.where(is_csv_name(F.col("file_name")))


def split_objects(files: DataFrame) -> DataFrame:
    """Every landing object with ``is_csv`` telling which side it falls on."""
    return files.select("path", "file_name", is_csv_name(F.col("file_name")).alias("is_csv"))


def file_headers(files: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per file: path, file_name, has_lines, readable and header fields.

    ``header`` is line 1 split by CSV rules, or null when the file has no lines.
    """
    first = lines.where(F.col("line_number") == 1).select(
        "path",
        F.lit(True).alias("has_lines"),
        (F.length(strip_carriage_return(F.col("text"))) > 0).alias("readable"),
        split_fields(F.col("text")).alias("header"),
    )
    return files.select("path", "file_name").join(first, "path", "left").select(
        "path",
        "file_name",
        F.coalesce(F.col("has_lines"), F.lit(False)).alias("has_lines"),
        F.coalesce(F.col("readable"), F.lit(False)).alias("readable"),
        "header",
    )


def header_report(headers: DataFrame) -> DataFrame:
    """Missing required columns (in required order) and extra header columns.

    A file without lines is invalid with two empty lists.
    """
    header = F.col("header")
    missing = F.filter(required_columns(), lambda c: ~F.array_contains(header, c))
    extra = F.filter(header, lambda c: ~F.array_contains(required_columns(), c))
    empty = F.array().cast("array<string>")
    return headers.select(
        "path",
        "file_name",
        "has_lines",
        "readable",
        "header",
        F.when(header.isNull(), empty).otherwise(missing).alias("missing"),
        F.when(header.isNull(), empty).otherwise(extra).alias("extra"),
    ).withColumn("is_valid", F.col("has_lines") & (F.size("missing") == 0))


def complete_headers(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Sales CSV files whose header names all eight sale columns."""
    return header_report(file_headers(csv_objects(files), lines)).where("is_valid")


def field_rows(lines: DataFrame) -> DataFrame:
    """Every field of every line with its position from 1; ``present`` is false for the
    one row that an empty line keeps.  Other columns of ``lines`` stay."""
    kept = [c for c in lines.columns if c != "text"]
    fields = lines.select(*kept, F.posexplode_outer(split_fields(F.col("text"))).alias("_at", "value"))
    return fields.withColumns(
        {"pos": F.coalesce(F.col("_at"), F.lit(0)) + 1, "present": F.col("_at").isNotNull()}
    ).drop("_at")


def field_counts() -> list[Column]:
    """What a file's verdict needs to know of its fields at one position; counts of parts add up."""
    value = F.col("value")
    is_data = F.col("line_number") > 1
    filled = F.col("present") & is_data
    one_per_line = F.col("pos") == 1
    return [
        F.count_if(one_per_line).alias("_lines"),
        F.count_if(one_per_line & is_data).alias("_data"),
        F.count_if(F.col("line_number") == 1).alias("_header_rows"),
        F.count_if(filled).alias("present"),
        F.count_if(filled & is_null_token(value)).alias("null_tokens"),
        F.count_if(
            filled & ~is_null_token(value) & ~F.coalesce(is_number_text(value), F.lit(False))
        ).alias("non_numeric"),
    ]


def file_stats(
    files: DataFrame, lines: DataFrame, bound: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Everything the checks need from the given files' lines, in one scan.

    Each line's fields are exploded by position (an empty line keeps one row
    with no field) and aggregated per (file, position): lines, data lines,
    present fields, null tokens and non-numeric values.  Only counts take part,
    which keeps the aggregate hashed; headers are read from first lines alone.
    That small table yields:

    * per file: path, has_lines, readable, header (line 1's fields, or null
      when the file has no lines), line_count, data_rows;
    * per (file, position): present, null_tokens, non_numeric.

    ``bound`` is a frame with at least as many rows as ``files`` (such as the
    landing inventory), used to prove ``files`` small enough to broadcast.
    """
    scoped = dimension_join(lines, files.select("path"), "path", "left_semi", bound=bound)
    stats = field_rows(scoped).groupBy("path", "pos").agg(*field_counts())
    # One row per file and field position: stored once, read by every check.
    stats = checkpointed(stats)
    headers = (
        scoped.where("line_number = 1")
        .groupBy("path")
        .agg(F.max(split_fields(F.col("text"))).alias("_fields"))
    )
    return summarised(stats, headers)


def summarised(stats: DataFrame, headers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The two results of ``file_stats`` from counts per (file, position) and each
    file's header fields (path, _fields)."""
    per_file = stats.groupBy("path").agg(
        F.sum("_lines").alias("line_count"),
        F.sum("_data").alias("data_rows"),
        (F.sum("_header_rows") > 0).alias("has_lines"),
    )
    per_file = per_file.join(headers, "path", "left").withColumn(
        "_fields", F.coalesce("_fields", F.array().cast("array<string>"))
    )
    per_file = per_file.select(
        "path",
        "has_lines",
        (F.size("_fields") > 0).alias("readable"),
        F.when(F.col("has_lines"), F.col("_fields")).alias("header"),
        "line_count",
        "data_rows",
    )
    per_position = stats.select("path", "pos", "present", "null_tokens", "non_numeric")
    return per_file, per_position


def _reported(files: DataFrame, per_file: DataFrame) -> DataFrame:
    """Header report for the given files from their per-file statistics."""
    headers = files.select("path", "file_name").join(
        per_file.select("path", "has_lines", "readable", "header"), "path", "left"
    )
    return header_report(
        headers.select(
            "path",
            "file_name",
            F.coalesce(F.col("has_lines"), F.lit(False)).alias("has_lines"),
            F.coalesce(F.col("readable"), F.lit(False)).alias("readable"),
            "header",
        )
    )


def column_checks(headers: DataFrame, per_file: DataFrame, per_position: DataFrame) -> DataFrame:
    """Per file with a complete header and per sale column: null and bad counts.

    ``null_count``: data rows whose field is a null token or absent.
    ``bad_count``: null_count plus present values that are not numbers.
    """
    order = F.array(*[F.lit(c) for c in SALE_COLUMNS])
    cols = headers.select(
        "path",
        F.posexplode(order).alias("column_order", "column_name"),
        "header",
    ).select(
        "path",
        "column_order",
        "column_name",
        F.array_position(F.col("header"), F.col("column_name")).cast("int").alias("pos"),
    )
    joined = cols.join(per_file, "path", "left").join(per_position, ["path", "pos"], "left")
    rows = F.coalesce(F.col("data_rows"), F.lit(0))
    present = F.coalesce(F.col("present"), F.lit(0))
    nulls = F.coalesce(F.col("null_tokens"), F.lit(0)) + rows - present
    return joined.select(
        "path",
        "column_order",
        "column_name",
        nulls.cast("bigint").alias("null_count"),
        (nulls + F.coalesce(F.col("non_numeric"), F.lit(0))).cast("bigint").alias("bad_count"),
    )


def _complete_checks(files: DataFrame, lines: DataFrame) -> DataFrame:
    candidates = csv_objects(files)
    per_file, per_position = file_stats(candidates, lines, bound=files)
    complete = _reported(candidates, per_file).where("is_valid")
    return column_checks(complete, per_file, per_position)


def null_counts(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Null tokens per sales CSV with a complete header and per sale column."""
    return _complete_checks(files, lines).select("path", "column_name", "null_count")


def numeric_checks(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Price and quantity fields that are null or not numbers, per file."""
    checks = _complete_checks(files, lines)
    return checks.where(F.col("column_name").isin(*NUMERIC_COLUMNS)).select(
        "path", "column_name", "bad_count", (F.col("bad_count") > 0).alias("flagged")
    )


def verdicts(files: DataFrame, lines: DataFrame, bound: DataFrame | None = None) -> DataFrame:
    """Accept or reject each given file from its header, null and numeric checks.

    Columns: path, file_name, has_lines, readable, header, missing, extra,
    line_count, errors (in check order), is_valid, reason ('schema', 'nulls',
    'type'; null when valid).  ``files`` is not filtered by name here;
    ``bound`` is as for ``file_stats``.  The lines are scanned once.
    """
    return judged(files, *file_stats(files, lines, bound=bound))


def judged(files: DataFrame, per_file: DataFrame, per_position: DataFrame) -> DataFrame:
    """``verdicts`` of the given files from their statistics, as ``file_stats`` returns them."""
    report = _reported(files, per_file)
    complete = report.where("is_valid")
    checks = column_checks(complete.select("path", "header"), per_file, per_position)
    nulls_msg = F.when(
        F.col("null_count") > 0,
        F.concat(
            F.lit("Column '"), F.col("column_name"), F.lit("' has "),
            F.col("null_count").cast("string"), F.lit(" null values"),
        ),
    )
    checks_by_file = checks.groupBy("path").agg(
        F.array_sort(F.collect_list(F.struct("column_order", nulls_msg.alias("msg")))).alias("_n"),
        F.sum("null_count").alias("_nulls"),
        F.max(F.when(F.col("column_name") == "price", F.col("bad_count"))).alias("_price_bad"),
        F.max(F.when(F.col("column_name") == "quantity", F.col("bad_count"))).alias("_qty_bad"),
    )
    line_counts = per_file.select("path", "line_count")
    joined = report.join(checks_by_file, "path", "left").join(line_counts, "path", "left")
    missing_msg = F.concat(
        F.lit(MISSING_COLUMNS_PREFIX + "["),
        F.array_join(F.transform("missing", lambda c: F.concat(F.lit("'"), c, F.lit("'"))), ", "),
        F.lit("]"),
    )
    content_errors = F.array_compact(
        F.concat(
            F.transform(F.coalesce(F.col("_n"), F.array()), lambda s: s["msg"]),
            F.array(
                F.when(F.col("_price_bad") > 0, F.lit("Invalid price values detected")),
                F.when(F.col("_qty_bad") > 0, F.lit("Invalid quantity values detected")),
            ),
        )
    )
    errors = (
        F.when(~F.col("has_lines"), F.array(F.lit(NO_COLUMNS_ERROR)))
        .when(F.size("missing") > 0, F.array(missing_msg))
        .otherwise(content_errors)
    )
    out = joined.select(
        "path",
        "file_name",
        "has_lines",
        "readable",
        "header",
        "missing",
        "extra",
        F.coalesce(F.col("line_count"), F.lit(0)).cast("bigint").alias("line_count"),
        errors.alias("errors"),
        F.coalesce(F.col("_nulls"), F.lit(0)).alias("_nulls"),
    )
    reason = (
        F.when(~F.col("has_lines") | (F.size("missing") > 0), F.lit(REASON_SCHEMA))
        .when(F.col("_nulls") > 0, F.lit(REASON_NULLS))
        .when(F.size("errors") > 0, F.lit(REASON_TYPE))
    )
    return out.select(
        "*", (F.size("errors") == 0).alias("is_valid"), reason.alias("reason")
    ).drop("_nulls")


def csv_verdicts(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Verdicts for the sales CSV files of the landing zone."""
    return verdicts(csv_objects(files), lines, bound=files)


def quarantine_manifest(verdict: DataFrame, prefix: str = "errors/") -> DataFrame:
    """Rejected files with their reason, quarantine key and line count."""
    return verdict.where(~F.col("is_valid")).select(
        "path",
        "reason",
        error_key(F.col("file_name"), F.col("reason"), prefix).alias("error_key"),
        "line_count",
    )


def repeated_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Data lines that repeat another line of the same sales CSV.

    One row per sales CSV with data lines: data_lines, distinct_lines and
    repeated_lines (copies beyond the first of each line).  Lines compare
    as text with a trailing carriage return dropped.  Counting per (file,
    line) is combined map-side, so a large file never gathers in one task.
    """
    csv = csv_objects(files)
    data = dimension_join(
        lines.where(F.col("line_number") > 1), csv.select("path"), "path", "left_semi", bound=files
    )
    per_line = data.groupBy("path", strip_carriage_return(F.col("text")).alias("_t")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    return per_line.groupBy("path").agg(
        F.sum("_n").cast("bigint").alias("data_lines"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_lines"),
        F.sum(F.col("_n") - 1).cast("bigint").alias("repeated_lines"),
    )
