"""Reports that explain differences: between tills and products, between the
ledger and the landing zone, between landing files, and between load months."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.dates import month_key, utc_date
from salesmart.functions.money import money, sum_money
from salesmart.operators.conform import sale_text_rows
from salesmart.operators.ids import sequential_ids
from salesmart.operators.ledger import with_path
from salesmart.operators.validate import complete_headers, csv_objects, csv_verdicts
from salesmart.schemas import (
    SALE_COLUMNS,
    STATUS_ACCEPTED,
    STATUS_FAILED,
    STATUS_IN_PROGRESS,
)
from salesmart.session import checkpointed, sized_broadcast


def unmatched_product_names(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Product names in the sales that no product carries, with what they cost.

    One row per name: its sales, their summed cost, how many products carry the
    name apart from case and outer spaces, and the one of these with the smallest id.
    The sales are aggregated by name first, so the joins only see distinct names.
    """
    names = (
        sales.where(F.col("product_name").isNotNull())
        .groupBy("product_name")
        .agg(
            F.count(F.lit(1)).alias("sale_count"),
            sum_money(F.col("total_cost")).alias("lost_sales"),
        )
    )
    known = products.select(F.col("name").alias("product_name"))
    similar = products.groupBy(F.lower(F.trim("name")).alias("_plain")).agg(
        F.count(F.lit(1)).alias("candidates"), F.min(F.struct("id", "name")).alias("_first")
    )
    unmatched = names.join(sized_broadcast(known, bound=products), "product_name", "left_anti")
    return (
        unmatched.withColumn("_plain", F.lower(F.trim("product_name")))
        .join(sized_broadcast(similar, bound=products), "_plain", "left")
        .select(
            "product_name",
            "sale_count",
            "lost_sales",
            F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"),
            F.col("_first.id").alias("suggested_id"),
            F.col("_first.name").alias("suggested_name"),
        )
    )


def monthly_restatement(sales: DataFrame) -> DataFrame:
    """Each sales month's total as known after every month in which rows arrived.

    The window runs over the aggregate, which has one row per pair of months.
    """
    loads = sales.groupBy(
        month_key(F.col("sales_date")).alias("sales_month"),
        month_key(utc_date(F.col("created_date"))).alias("load_month"),
    ).agg(
        F.count(F.lit(1)).alias("loaded_count"),
        sum_money(F.col("total_cost")).alias("loaded_sales"),
    )
    so_far = (
        Window.partitionBy("sales_month")
        .orderBy("load_month")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return loads.select(
        "*",
        F.sum("loaded_count").over(so_far).alias("known_count"),
        money(F.sum("loaded_sales").over(so_far)).alias("known_sales"),
    )


def ledger_findings(ledger: DataFrame, files: DataFrame, lines: DataFrame) -> DataFrame:
    """Where the ledger and the landing zone disagree: one row per path and finding.

    Ledger rows, landing files and verdicts are stacked and grouped by path once,
    instead of being joined in pairs.
    """
    recorded = with_path(ledger).select("path", "status")
    present = files.select("path", F.lit(True).alias("landed"))
    sales_files = csv_objects(files).select("path", F.lit(True).alias("is_csv"))
    judged = csv_verdicts(files, lines).select("path", F.col("is_valid").alias("valid"))
    stacked = recorded
    for part in (present, sales_files, judged):
        stacked = stacked.unionByName(part, allowMissingColumns=True)

    def has(status: str):
        return F.count_if(F.col("status") == status) > 0

    by_path = stacked.groupBy("path").agg(
        F.count("status").alias("rows"),
        has(STATUS_ACCEPTED).alias("accepted"),
        has(STATUS_FAILED).alias("failed"),
        has(STATUS_IN_PROGRESS).alias("in_progress"),
        (F.count("landed") > 0).alias("landed"),
        (F.count("is_csv") > 0).alias("is_csv"),
        F.bool_or("valid").alias("valid"),
    )
    findings = {
        "gone": (F.col("rows") > 0) & ~F.col("landed"),
        "unrecorded": F.col("is_csv") & (F.col("rows") == 0),
        "repeated": F.col("rows") > 1,
        "in_progress": F.col("in_progress"),
        "accepted_invalid": F.col("accepted") & ~F.col("valid"),
        "failed_valid": F.col("failed") & F.col("valid"),
    }
    named = F.array_compact(F.array(*[F.when(c, F.lit(name)) for name, c in findings.items()]))
    return by_path.select("path", F.explode(named).alias("finding"))


def repeated_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Sales CSVs holding data lines that an earlier file holds already.

    Lines are compared by their eight sale values, so column order and extra columns
    do not matter.  A record's origin is the first file, by time and then path, that
    holds it.  One row per file with lines from elsewhere: its data lines, how many
    of them come from other files, the origin of most, and whether all do.

    Files are numbered in order, so a record's origin is a plain minimum.  Records
    are counted per file before they meet; a record that most files hold is
    split by adaptive execution where the counts join their origins.
    """
    headers = complete_headers(files, lines)
    dated = headers.join(files.select("path", "modified_at"), "path")
    numbered = sequential_ids(
        dated.select("path", "modified_at"), ["modified_at", "path"], 0, id_col="file_no"
    ).select("path", "file_no")
    rows = sale_text_rows(files, lines, empty_as_null=False, headers=headers)
    records = (
        rows.join(sized_broadcast(numbered, bound=files), "path")
        .select("file_no", *[F.coalesce(c, F.lit("")).alias(c) for c in SALE_COLUMNS])
        .groupBy("file_no", *SALE_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    origins = records.groupBy(*SALE_COLUMNS).agg(F.min("file_no").alias("origin"))
    shared = (
        records.join(origins, list(SALE_COLUMNS))
        .groupBy("file_no", "origin")
        .agg(F.sum("n").alias("n"))
    )
    elsewhere = F.col("origin") != F.col("file_no")
    found = (
        shared.groupBy("file_no")
        .agg(
            F.sum("n").alias("line_count"),
            F.sum(F.when(elsewhere, F.col("n"))).alias("repeated_lines"),
            F.max(F.when(elsewhere, F.struct("n", -F.col("origin")))).alias("_most"),
        )
        .where(F.col("repeated_lines") > 0)
        .withColumn("_origin", -F.col("_most.col2"))
    )
    originals = numbered.select(
        F.col("file_no").alias("_origin"), F.col("path").alias("original_path")
    )
    return (
        found.join(numbered, "file_no")
        .join(originals, "_origin")
        .select(
            "path",
            "original_path",
            "line_count",
            "repeated_lines",
            (F.col("line_count") == F.col("repeated_lines")).alias("is_full"),
        )
    )


def landing_changes(log: DataFrame, since: dt.datetime) -> DataFrame:
    """Files added, changed or removed since a time, from the object store's upload log.

    ``log`` has event_id, event_time, path, is_removal and checksum.  A path's state is
    its latest event by time, then id; putting the same content again changes nothing.
    ``known_path`` is the first path that held the new content before.  No file is read.
    """
    event = F.struct("event_time", "event_id", "is_removal", "checksum")
    earlier = F.col("event_time") < F.lit(since).cast("timestamp")
    states = log.groupBy("path").agg(F.max(F.when(earlier, event)).alias("old"), F.max(event).alias("new"))
    had = F.col("old").isNotNull() & ~F.col("old.is_removal")
    has = ~F.col("new.is_removal")
    change = (
        F.when(~had & has, "added").when(had & ~has, "removed")
        .when(had & has & ~F.col("old.checksum").eqNullSafe(F.col("new.checksum")), "changed")
    )
    # Read twice below: one row per path.
    states = checkpointed(
        states.select(
            "path", change.alias("change"), F.when(has, F.col("new.checksum")).alias("checksum"), had.alias("had"),
            F.col("old.checksum").alias("before"),
        )
    )
    known = states.where("had").groupBy("before").agg(F.min("path").alias("known_path"))
    changed = states.where("change IS NOT NULL").select("path", "change", "checksum")
    same = changed["checksum"].eqNullSafe(known["before"]) & (changed["change"] != "removed")
    return changed.join(known, same, "left").select("path", "change", "checksum", "known_path")
