"""Landed sales that need a second look: sent again by the tills, or held back by a
few bad lines in their file."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.csvtext import is_null_token, is_number_text
from salesmart.operators.conform import sale_text_rows
from salesmart.operators.joins import dimension_join
from salesmart.operators.validate import NUMERIC_COLUMNS, complete_headers
from salesmart.schemas import SALE_COLUMNS
from salesmart.session import checkpointed

# What tells one sale from another: tills correct the salesperson later.
SALE_IDENTITY = tuple(c for c in SALE_COLUMNS if c != "sales_person_id")


def merge_resent(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Each real sale of the landing zone once, as its latest export states it.

    Lines that agree in all but the salesperson are separate sales within one file, and
    the same sales again in another.  The file with most of them counts; on a tie the
    latest, then the greatest path.  Lines are counted per file before files meet, and only
    sales that several files hold are joined back.  Empty fields are null; nulls are alike.
    """
    rows = sale_text_rows(files, lines)
    held = rows.groupBy("path", *SALE_IDENTITY).agg(F.count(F.lit(1)).alias("n"))
    dated = dimension_join(held, files.select("path", "modified_at"), "path", bound=files)
    contested = (
        dated.groupBy(*SALE_IDENTITY)
        .agg(
            F.max(F.struct("n", "modified_at", "path")).alias("_best"),
            F.count(F.lit(1)).alias("_files"),
        )
        .where("_files > 1")
        .select(*[F.col(c).alias(f"_{c}") for c in SALE_IDENTITY], F.col("_best.path").alias("_kept"))
    )
    same = reduce(and_, [rows[c].eqNullSafe(contested[f"_{c}"]) for c in SALE_IDENTITY])
    return (
        rows.join(contested, same, "left")
        .where(F.col("_kept").isNull() | (F.col("_kept") == F.col("path")))
        .select(*rows.columns)
    )


def lines_of_spoilt_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Data lines of sales CSVs that have a complete header and at least one bad line.

    ``bad_columns`` lists the sale columns in which a line has no value, or no number
    where one is needed; it is empty for a sound line.  The first pass only finds the
    files, so that the lines of sound files are not carried further.
    """
    headers = checkpointed(complete_headers(files, lines).select("path", "file_name", "header"))

    def marked(wanted: DataFrame) -> DataFrame:
        rows = sale_text_rows(
            files, lines, empty_as_null=False, with_file_name=True, headers=wanted
        )
        bad = {
            c: is_null_token(F.col(c)) | ~is_number_text(F.col(c))
            if c in NUMERIC_COLUMNS
            else is_null_token(F.col(c))
            for c in SALE_COLUMNS
        }
        found = F.array_compact(F.array(*[F.when(bad[c], F.lit(c)) for c in SALE_COLUMNS]))
        return rows.withColumn("bad_columns", found)

    spoilt = marked(headers).where(F.size("bad_columns") > 0).select("path").distinct()
    return marked(checkpointed(headers.join(spoilt, "path", "left_semi")))
