"""Jobs that bring corrected and held-back till exports into the sales."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.fit import STORED_INTEGER_DIGITS
from salesmart.operators import conform, corrections, ids
from salesmart.plans.audits import WHOLE_ZONE_CTES
from salesmart.plans.jobs import JobFailed, warehouse_sales
from salesmart.plans.landing import LANDING_CTES, _IS_NULL, _IS_NUMBER, _SCAN_ROWS
from salesmart.plans.ledger import DEFAULT_RUN_TIME
from salesmart.schemas import SALE_COLUMNS, SALE_TYPES
from salesmart.session import list_subfolders, path_exists, run_dir
from salesmart.sources.tables import SALE_FACTS, landing, max_id, whole_landing


def _stored_form(text: DataFrame, start: int, run_time: dt.datetime, *extra: str) -> DataFrame:
    """Landed text rows as stored sales: typed, with ids after ``start``."""
    typed = conform.typed_rows(text, STORED_INTEGER_DIGITS)
    return ids.sequential_ids(typed, ["path", "line_number"], start).select(
        "id",
        *[F.col(c).cast(SALE_TYPES[c]).alias(c) for c in SALE_COLUMNS],
        F.lit(run_time).cast("timestamp").alias("created_date"),
        F.substring_index("path", "/", -1).alias("source_file"),
        *extra,
    )


def resent_sales_merge_job(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    run_time: dt.datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Merge landed exports with those the tills sent again; each real sale stays once.

    Writes the merged lines as text, and as stored sales under the name that every mart
    reads (``marts.customer_purchases(spark, target)``).  A rerun replaces both.  Returns
    the merged lines.
    """
    out = target or run_dir(spark, "merged-sales")
    try:
        merged = corrections.merge_resent(*whole_landing(spark, folder))
        merged.write.mode("overwrite").parquet(f"{out}/merged_lines")
        merged = spark.read.parquet(f"{out}/merged_lines")
        _stored_form(merged, 0, run_time).write.mode("overwrite").parquet(
            f"{out}/{SALE_FACTS}.parquet"
        )
        return merged
    except Exception as exc:
        raise JobFailed("landed and resent sales were not merged") from exc


def rejected_file_salvage_job(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    run_time: dt.datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Load the sound lines of files that a few bad lines keep out of the sales.

    Sound lines join the sales under ``target`` (``jobs.warehouse_sales`` reads them) with
    their path and line number, by which a rerun knows them: it adds only lines that were
    mended in place since.  Bad lines are written apart with the columns to correct.
    Returns every data line of these files with its bad columns.
    """
    out = target or run_dir(spark, "salvaged-sales")
    try:
        corrections.lines_of_spoilt_files(*landing(spark, folder)).write.mode("overwrite").parquet(
            f"{out}/spoilt_files"
        )
        marked = spark.read.parquet(f"{out}/spoilt_files")
        marked.where(F.size("bad_columns") > 0).write.mode("overwrite").parquet(f"{out}/bad_lines")
        _append_sound_lines(spark, folder, out, marked.where(F.size("bad_columns") == 0), run_time)
        return marked.select("path", "line_number", "bad_columns")
    except Exception as exc:
        raise JobFailed("sound lines of rejected files were not loaded") from exc


def _append_sound_lines(
    spark: SparkSession, folder: str, out: str, sound: DataFrame, run_time: dt.datetime
) -> None:
    """Append the lines that no earlier run has appended, in one folder per run.

    A run that failed left no success mark, so the next one takes its folder over.
    """
    done = [
        r
        for r in list_subfolders(spark, f"{out}/sale_facts")
        if r.startswith("run=salvage-") and path_exists(spark, f"{out}/sale_facts/{r}/_SUCCESS")
    ]
    own = f"run=salvage-{len(done)}"
    if done:
        loaded = spark.read.parquet(*[f"{out}/sale_facts/{r}" for r in done])
        sound = sound.join(loaded.select("path", "line_number"), ["path", "line_number"], "left_anti")
    if sound.isEmpty():
        return
    start = max_id(warehouse_sales(spark, folder, out, without=own)).first()["max_id"]
    _stored_form(sound, start, run_time, "path", "line_number").write.mode("overwrite").parquet(
        f"{out}/sale_facts/{own}"
    )


# --- reference SQL -------------------------------------------------------------

_IDENTITY = ", ".join(corrections.SALE_IDENTITY)

RESENT_SALES_MERGE_JOB_SQL = f"""
WITH {WHOLE_ZONE_CTES}, text_rows AS ({_SCAN_ROWS}),
counted AS (
    SELECT t.*, f.modified_at, count(*) OVER (PARTITION BY path, {_IDENTITY}) AS n
    FROM text_rows t JOIN zone_files f USING (path))
SELECT path, line_number, {", ".join(SALE_COLUMNS)} FROM counted
QUALIFY path = first_value(path) OVER (
    PARTITION BY {_IDENTITY} ORDER BY n DESC, modified_at DESC, path DESC)
"""

REJECTED_FILE_SALVAGE_JOB_SQL = f"""
WITH {LANDING_CTES},
marked AS (
    SELECT path, line_number,
           coalesce(list(col ORDER BY ord) FILTER (
               WHERE {_IS_NULL} OR (col IN ('price', 'quantity') AND NOT {_IS_NUMBER})), [])
               AS bad_columns
    FROM cells GROUP BY path, line_number)
SELECT * FROM marked WHERE path IN (SELECT path FROM marked WHERE len(bad_columns) > 0)
"""
