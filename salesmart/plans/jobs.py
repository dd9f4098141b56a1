"""End-to-end jobs: read, compute and publish, failing loudly.

Each job takes the folder of stored tables and a ``target`` folder to publish
into (a new folder under the session's shared checkpoint folder when none is
given), and returns what it published, read back.  Any failure to read or
write raises ``JobFailed``; the command line turns that into exit status 1.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.operators import checks, conform, ids, ledger, marts, validate
from salesmart.operators.generate import generate_sales
from salesmart.plans.landing import LANDING_CTES, _SCAN_ROWS, _typed_sql
from salesmart.plans.ledger import DEFAULT_RUN_TIME
from salesmart.plans.marts import CUSTOMER_MONTHLY_PURCHASES_SQL, CUSTOMER_PURCHASES_SQL
from salesmart.plans.sql import MONTH_SQL, half_up_sql
from salesmart.plans.storage import CUSTOMER_MONTH_SCHEMA
from salesmart.schemas import MART_MONEY, SALE_COLUMNS, SALE_TYPES
from salesmart.session import checkpointed, list_subfolders, path_exists, run_dir
from salesmart.sinks import database as db
from salesmart.sinks.files import (
    read_csv,
    read_partitioned,
    write_csv,
    write_partitioned,
    write_quarantine,
)
from salesmart.sources.tables import dimensions, file_ledger, landing, max_id, sale_facts

log = logging.getLogger(__name__)

# Loads before this instant built the existing month-partitioned mart; the
# incremental refresh recomputes the months touched by later loads.
DEFAULT_CUTOFF = dt.datetime(2025, 4, 1, tzinfo=dt.timezone.utc)

# The states in which a new database receives the marts: as of this load time, then
# all sales, and once more as after a run whose end was not recorded.
PUBLISHED_STATES = (dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc), None, None)

CUSTOMER_MONTH_MART_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("purchase_month", T.StringType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("total_purchases", MART_MONEY),
        T.StructField("purchase_count", T.LongType()),
        T.StructField("avg_purchase_amount", MART_MONEY),
    ]
)

GENERATED_SCHEMA = T.StructType(
    [T.StructField("row_id", T.LongType())]
    + [
        T.StructField(c, MART_MONEY if c in ("price", "total_cost") else SALE_TYPES[c])
        for c in SALE_COLUMNS
    ]
)


class JobFailed(RuntimeError):
    """A job could not read its input or publish its output."""


def _empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


# --- lifetime and monthly marts ----------------------------------------------


def lifetime_marts_job(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    database: db.Database | None = None,
) -> DataFrame:
    """Replace the customer lifetime mart and the salesperson commission mart.

    Both are written in overwrite mode, so a rerun leaves the same rows.
    Returns the customer mart as published.
    """
    out = target or run_dir(spark, "lifetime-marts")
    try:
        return publish_lifetime_marts(sale_facts(spark, folder), out, database)
    except Exception as exc:
        raise JobFailed("lifetime marts were not published") from exc


def publish_lifetime_marts(
    sales: DataFrame, out: str, database: db.Database | None = None
) -> DataFrame:
    """Replace both lifetime marts under ``out`` from one pass over ``sales``.

    Returns the customer mart as published.
    """
    sets = checkpointed(marts.spend_by_customer_and_person(sales, monthly=False))
    customers = marts.customer_lifetime_from_sets(sets)
    commission = marts.commission_from_sets(sets)
    customers.write.mode("overwrite").parquet(f"{out}/customer_lifetime")
    commission.write.mode("overwrite").parquet(f"{out}/salesperson_commission")
    if database is not None:
        db.overwrite_table(customers, database, "CUSTOMER_LIFETIME")
        db.overwrite_table(commission, database, "SALES_TEAM_INCENTIVES")
    return sales.sparkSession.read.parquet(f"{out}/customer_lifetime")


def monthly_marts_job(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    database: db.Database | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Append the customer-month and salesperson-month marts.

    Each run's rows go to their own ``run_id`` partition of the mart tables,
    so the tables accumulate every run while a rerun of the same run id
    (after a failure part-way) replaces its own rows instead of doubling
    them.  Both marts come from one grouping-sets pass over the sales.
    Writes nothing when the input has no rows.  Input and mart row counts are
    observed while the data is processed (no extra pass) and appended to a
    run log.  Returns this run's customer-month rows as published.
    """
    out = target or run_dir(spark, "monthly-marts")
    run = run_id or uuid.uuid4().hex
    try:
        append_monthly_marts(sale_facts(spark, folder), out, run, database)
    except Exception as exc:
        raise JobFailed("monthly marts were not published") from exc
    return appended_rows(spark, f"{out}/customer_monthly_purchases", run, CUSTOMER_MONTH_SCHEMA)


def append_monthly_marts(
    sales: DataFrame, out: str, run: str, database: db.Database | None = None
) -> None:
    """Append both monthly marts of ``sales`` to the tables under ``out``, as the rows of ``run``."""
    spark = sales.sparkSession
    if sales.isEmpty():
        log.info("no sales to aggregate; nothing written")
        return
    seen = Observation("input")
    customer_rows, person_rows = Observation("customer_monthly"), Observation("salesperson")
    observed = sales.observe(seen, F.count(F.lit(1)).alias("rows"))
    sets = checkpointed(marts.spend_by_customer_and_person(observed, monthly=True))
    customer = marts.customer_monthly_from_sets(sets).observe(
        customer_rows, F.count(F.lit(1)).alias("rows")
    )
    person = marts.salesperson_monthly_from_sets(sets).observe(
        person_rows, F.count(F.lit(1)).alias("rows")
    )
    tables = {"customer_monthly_purchases": customer, "sales_team_incentives": person}
    for table, mart in tables.items():
        writer = mart.withColumn("run_id", F.lit(run)).write.mode("overwrite")
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy("run_id")
        writer.parquet(f"{out}/{table}")
    counts = [
        ("input", seen.get["rows"]),
        ("customer_monthly", customer_rows.get["rows"]),
        ("salesperson_monthly", person_rows.get["rows"]),
    ]
    log.info("monthly marts: %s", counts)
    spark.createDataFrame(counts, "stage string, row_count bigint").withColumn(
        "logged_at", F.current_timestamp()
    ).withColumn("run_id", F.lit(run)).write.mode("append").parquet(f"{out}/run_log")
    if database is not None:
        db.append_table(customer, database, "CUSTOMER_MONTHLY_PURCHASES")
        db.append_table(person, database, "SALES_TEAM_INCENTIVES")


def appended_rows(spark: SparkSession, table: str, run: str, schema: T.StructType) -> DataFrame:
    """The rows that one run appended to a mart table; none if it wrote nothing."""
    if not path_exists(spark, table):
        return _empty(spark, schema)
    with_run = T.StructType([*schema.fields, T.StructField("run_id", T.StringType())])
    published = spark.read.schema(with_run).parquet(table)
    return published.where(F.col("run_id") == run).select(*schema.fieldNames())


def both_marts(customers: DataFrame, people: DataFrame) -> DataFrame:
    """The two monthly marts as one table: mart, entity_id, month, total, sale_count, average."""
    names = ("entity_id", "month", "total", "sale_count", "average")
    tables = {"customer_monthly_purchases": customers, "sales_team_incentives": people}
    first, second = (df.toDF(*names).select(F.lit(t).alias("mart"), "*") for t, df in tables.items())
    return first.unionByName(second)


def monthly_marts_publish_job(
    spark: SparkSession,
    folder: str,
    database: db.Database | None = None,
    loaded_before: Sequence[dt.datetime | None] = PUBLISHED_STATES,
) -> DataFrame:
    """Publish both monthly marts to a database, one current row per key.

    Publishes in turn the sales loaded before each given time (None: all), as when
    the history of a new database is built up.  Each run changes both tables or
    neither and may be repeated.  The tables are then counted by their own rows, and
    the job fails unless both have some.  Returns them as read back.
    """
    target = database or db.embedded_database(f"marts_{uuid.uuid4().hex[:12]}")
    published = {}
    try:
        for moment in loaded_before:
            sales = sale_facts(spark, folder)
            if moment is not None:
                sales = sales.where(F.col("created_date") < F.lit(moment).cast("timestamp"))
            sets = checkpointed(marts.spend_by_customer_and_person(sales, monthly=True))
            db.publish_periods(
                {
                    "CUSTOMER_MONTHLY_PURCHASES": (marts.customer_monthly_from_sets(sets), "purchase_month"),
                    "SALES_TEAM_INCENTIVES": (marts.salesperson_monthly_from_sets(sets), "sales_month"),
                },
                target,
            )
        for table in ("CUSTOMER_MONTHLY_PURCHASES", "SALES_TEAM_INCENTIVES"):
            published[table] = db.read_table(spark, target, table)
    except Exception as exc:
        raise JobFailed("monthly marts were not published") from exc
    empty = [table for table, df in published.items() if df.isEmpty()]
    if empty and not sale_facts(spark, folder).isEmpty():
        raise JobFailed(f"published without rows: {empty}")
    return both_marts(*published.values())


def store_customers_by_period(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Estimated distinct customers per store and month, quarter and year.

    One summary per store and month is stored under ``target``, unless it is there
    already; every period is answered from those summaries, without reading the sales.
    """
    out = f"{target or run_dir(spark, 'store-customers')}/store_month_customers"
    if not path_exists(spark, f"{out}/_SUCCESS"):
        marts.store_month_customers(sale_facts(spark, folder)).write.mode("overwrite").parquet(out)
    return marts.customers_by_period(spark.read.parquet(out))


def mart_verification_job(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Publish both monthly marts, then count them; passed only if both have rows.

    The first five rows of each mart, in key order, are logged.
    """
    out = target or run_dir(spark, "verified-marts")
    sets = checkpointed(
        marts.spend_by_customer_and_person(sale_facts(spark, folder), monthly=True)
    )
    published = {
        "customer_monthly_purchases": (
            marts.customer_monthly_from_sets(sets), ["customer_id", "purchase_month"]),
        "sales_team_incentives": (
            marts.salesperson_monthly_from_sets(sets), ["sales_person_id", "sales_month"]),
    }
    tables = {}
    for name, (mart, keys) in published.items():
        mart.write.mode("overwrite").parquet(f"{out}/{name}")
        tables[name] = spark.read.parquet(f"{out}/{name}")
        preview = marts.mart_preview(tables[name], keys).collect()
        log.info("%s preview: %s", name, preview)
    return marts.mart_row_counts(tables)


def sales_in_months(sales: DataFrame, months: list[dt.date | None]) -> DataFrame:
    """Sales dated in the given months (first days; None stands for undated sales).

    Months become date ranges, neighbours merged, so that the scan can skip data.
    """
    wanted = F.col("sales_date").isNull() if None in months else F.lit(False)
    ranges: list[list[dt.date]] = []
    for first in sorted(m for m in months if m is not None):
        following = (first + dt.timedelta(days=32)).replace(day=1)
        if ranges and ranges[-1][1] == first:
            ranges[-1][1] = following
        else:
            ranges.append([first, following])
    for start, end in ranges:
        wanted |= (F.col("sales_date") >= F.lit(start)) & (F.col("sales_date") < F.lit(end))
    return sales.where(wanted)


def refresh_touched_months(sales: DataFrame, target: str, cutoff: dt.datetime) -> DataFrame:
    """Rewrite the month partitions of the customer-month mart at ``target``
    that hold any sale loaded at or after ``cutoff`` (late rows included).

    Each touched month is recomputed from all of its rows; other month
    folders are not touched.  Returns the touched months.
    """
    stamp = F.lit(cutoff).cast("timestamp")
    first_day = F.trunc("sales_date", "month").alias("_m")
    touched = sales.where(F.col("created_date") >= stamp).select(first_day).distinct()
    # One value per calendar month, so the list stays short at any number of sales.
    months = [r["_m"] for r in touched.collect()]
    if months:
        mart = marts.customer_monthly_purchases(sales_in_months(sales, months))
        write_partitioned(mart, target, "purchase_month", only_touched=True)
    labels = [(m.strftime("%Y-%m") if m else None,) for m in months]
    return sales.sparkSession.createDataFrame(labels, "purchase_month string")


def monthly_mart_incremental_refresh(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    cutoff: dt.datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Refresh only the months touched by sales loaded at or after ``cutoff``.

    When ``target`` holds no mart yet, the mart as it stood before ``cutoff``
    is written first (one folder per month).  Then the touched months are
    rewritten by ``refresh_touched_months``.  Returns the whole mart
    afterwards.
    """
    out = target or run_dir(spark, "customer-monthly-refresh")
    sales = sale_facts(spark, folder)
    if not path_exists(spark, f"{out}/_SUCCESS"):
        stamp = F.lit(cutoff).cast("timestamp")
        before = marts.customer_monthly_purchases(sales.where(F.col("created_date") < stamp))
        write_partitioned(before, out, "purchase_month")
    refresh_touched_months(sales, out, cutoff)
    return read_partitioned(spark, out, CUSTOMER_MONTH_SCHEMA)


# --- landing zone to marts ----------------------------------------------------


def landing_to_marts_job(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    database: db.Database | None = None,
    run_time: dt.datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Validate, quarantine, record, load, enrich and publish landing files.

    See ``_landing_to_marts``; any failure to read or publish raises
    ``JobFailed``.
    """
    try:
        return _landing_to_marts(spark, folder, target, database, run_time)
    except JobFailed:
        raise
    except Exception as exc:
        raise JobFailed("landing files were not loaded into the marts") from exc


def _landing_to_marts(
    spark: SparkSession,
    folder: str,
    target: str | None,
    database: db.Database | None,
    run_time: dt.datetime,
) -> DataFrame:
    """Validate landing CSVs, quarantine bad ones, record verdicts in the
    ledger, load accepted files by column name, enrich them and publish the
    customer-month mart and the per-sale detail mart.

    Verdicts and accepted rows are written once and read back, so the several
    outputs do not recompute the validation.  When no file is accepted, no
    mart is written and an empty mart is returned.
    """
    out = target or run_dir(spark, "landing-marts")
    target_db = database or db.embedded_database(out.rsplit("/", 1)[-1].replace("-", "_"))
    files, lines = landing(spark, folder)

    validate.csv_verdicts(files, lines).write.mode("overwrite").parquet(f"{out}/verdicts")
    verdict = spark.read.parquet(f"{out}/verdicts")

    write_quarantine(lines, validate.quarantine_manifest(verdict), f"{out}/quarantine")
    store = ledger.LedgerStore(spark, f"{out}/ledger")
    store.write(
        ledger.record_verdicts(file_ledger(spark, folder), files, lines, verdict, run_time)
    )

    accepted = verdict.where("is_valid").select("path", "file_name", "header")
    if accepted.isEmpty():
        log.info("no landing file accepted; no mart written")
        return _empty(spark, CUSTOMER_MONTH_MART_SCHEMA)

    rows = conform.typed_rows(conform.sale_text_rows(files, lines, headers=accepted))
    rows.write.mode("overwrite").parquet(f"{out}/accepted_rows")
    rows = spark.read.parquet(f"{out}/accepted_rows")

    dims = dimensions(spark, folder)
    write_partitioned(
        marts.customer_monthly_mart(rows, dims), f"{out}/customer_monthly_mart", "purchase_month"
    )
    marts.sales_detail_mart(rows, dims).write.mode("overwrite").parquet(f"{out}/sales_detail")
    mart = read_partitioned(spark, f"{out}/customer_monthly_mart", CUSTOMER_MONTH_MART_SCHEMA)

    db.append_table(mart, target_db, "CUSTOMER_MONTHLY_MART")
    db.append_table(spark.read.parquet(f"{out}/sales_detail"), target_db, "SALES_DETAIL")
    return mart


# --- loading landed lines into the stored sales --------------------------------


def warehouse_load_job(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    run_time: dt.datetime = DEFAULT_RUN_TIME,
    run_id: str | None = None,
) -> DataFrame:
    """Conform landed sale lines and append them to the stored sales.

    See ``_warehouse_load``; any failure to read or publish, or a null or
    repeated new id, raises ``JobFailed``.
    """
    try:
        return _warehouse_load(spark, folder, target, run_time, run_id)
    except JobFailed:
        raise
    except Exception as exc:
        raise JobFailed("landed sale lines were not loaded") from exc


def _warehouse_load(
    spark: SparkSession,
    folder: str,
    target: str | None,
    run_time: dt.datetime,
    run_id: str | None,
) -> DataFrame:
    """Conform landed sale lines, give them new ids and append them to the
    stored sales table under ``target``.

    Lines with a field that does not fit its stored type are reported with
    the failing columns; loaded rows whose customer or store is unknown are
    reported but still loaded.  The job fails if any new id is null or
    repeated.  Returns the rows that this run loaded.

    Each run keeps its rows in a folder of its own, so repeating a ``run_id``
    replaces what it loaded before, and new ids start above those of the stored
    sales and of every other run.  ``warehouse_sales`` reads all of them.
    """
    out = target or run_dir(spark, "warehouse-load")
    own = f"run={run_id or uuid.uuid4().hex}"
    files, lines = landing(spark, folder)
    text = conform.sale_text_rows(files, lines, empty_as_null=False, with_file_name=True)
    # Parse and type every line once; the reports and the load read the result.
    conform.marked_rows(text).write.mode("overwrite").parquet(f"{out}/conformed")
    loaded, unfit = conform.split_marked(spark.read.parquet(f"{out}/conformed"))
    unfit.write.mode("overwrite").parquet(f"{out}/unfit_lines")

    start = max_id(warehouse_sales(spark, folder, out, without=own)).first()["max_id"]
    numbered = ids.sequential_ids(loaded, ["path", "line_number"], start)
    rows = numbered.select(
        "id",
        *SALE_COLUMNS,
        F.lit(run_time).cast("timestamp").alias("created_date"),
        F.col("file_name").alias("source_file"),
    )
    bad_keys = checks.repeated_keys(rows, "sale_facts", "id")
    if not bad_keys.isEmpty():
        raise JobFailed(f"new sale ids are null or repeated: {bad_keys.limit(5).collect()}")

    checks.unknown_parties(rows, dimensions(spark, folder)).write.mode("overwrite").parquet(
        f"{out}/unknown_references"
    )
    rows.write.mode("overwrite").parquet(f"{out}/sale_facts/{own}")
    return spark.read.parquet(f"{out}/sale_facts/{own}")


def warehouse_sales(
    spark: SparkSession, folder: str, target: str, without: str | None = None
) -> DataFrame:
    """The stored sales together with all rows that load runs appended under ``target``.

    ``without`` leaves out one run's folder.  The marts take this table in place
    of the stored sales.
    """
    stored = sale_facts(spark, folder)
    runs = [r for r in list_subfolders(spark, f"{target}/sale_facts") if r != without]
    if not runs:
        return stored
    loaded = spark.read.parquet(*[f"{target}/sale_facts/{r}" for r in runs])
    return stored.unionByName(loaded.select(*stored.columns))


# --- synthetic sales --------------------------------------------------------------


def sales_generation_job(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    n: int = 1000,
    seed: int = 42,
    end_date: dt.date = dt.date(2025, 6, 30),
) -> DataFrame:
    """Draw n sale rows over the stored dimensions and land them as CSV.

    The CSV (with a header) replaces earlier output at ``target``; the rows
    are returned as read back from it.
    """
    out = target or run_dir(spark, "generated-sales")
    dims = dimensions(spark, folder)
    rows = generate_sales(spark, dims.customers, dims.stores, dims.products, n, seed, end_date)
    try:
        write_csv(rows, out)
    except Exception as exc:
        raise JobFailed(f"generated sales were not written to {out}") from exc
    return read_csv(spark, out, GENERATED_SCHEMA)


# --- reference SQL -------------------------------------------------------------

LIFETIME_MARTS_JOB_SQL = CUSTOMER_PURCHASES_SQL
MONTHLY_MARTS_JOB_SQL = CUSTOMER_MONTHLY_PURCHASES_SQL
MONTHLY_MART_INCREMENTAL_REFRESH_SQL = CUSTOMER_MONTHLY_PURCHASES_SQL

MART_VERIFICATION_JOB_SQL = f"""
WITH counts AS (
    SELECT 'customer_monthly_purchases' AS mart_name, count(*) AS row_count
    FROM (SELECT DISTINCT customer_id, {MONTH_SQL} FROM sale_facts)
    UNION ALL
    SELECT 'sales_team_incentives', count(*)
    FROM (SELECT DISTINCT sales_person_id, {MONTH_SQL} FROM sale_facts))
SELECT mart_name, row_count, min(row_count) OVER () > 0 AS passed FROM counts
"""

LANDING_TO_MARTS_JOB_SQL = f"""
WITH {LANDING_CTES},
accepted_cells AS (
    SELECT * FROM cells WHERE path IN (SELECT path FROM verdicts WHERE len(errors) = 0)),
text_rows AS ({_SCAN_ROWS.replace("FROM cells", "FROM accepted_cells")}),
typed AS (
    SELECT {", ".join(_typed_sql(c, c) + " AS " + c for c in SALE_COLUMNS)} FROM text_rows),
enriched AS (
    SELECT t.*, c.name AS customer_name
    FROM typed t
    JOIN shoppers c ON t.customer_id = c.id
    JOIN shops s ON t.store_id = s.id
    JOIN products p ON t.product_name = p.name)
SELECT customer_id, {MONTH_SQL} AS purchase_month, customer_name,
       CAST(sum(total_cost) AS DECIMAL(18,2)) AS total_purchases, count(*) AS purchase_count,
       {half_up_sql("sum(total_cost)", "count(total_cost)")} AS avg_purchase_amount
FROM enriched GROUP BY customer_id, purchase_month, customer_name
"""

_MART_COLUMNS = f"""{MONTH_SQL} AS month, CAST(sum(total_cost) AS DECIMAL(18,2)) AS total,
       count(*) AS sale_count, {half_up_sql("sum(total_cost)", "count(total_cost)")} AS average"""


def both_marts_sql(sales: str) -> str:
    """Both monthly marts of a table of sales, as ``both_marts`` returns them."""
    return f"""
SELECT 'customer_monthly_purchases' AS mart, customer_id AS entity_id, {_MART_COLUMNS}
FROM {sales} GROUP BY customer_id, month
UNION ALL
SELECT 'sales_team_incentives', sales_person_id, {_MART_COLUMNS}
FROM {sales} GROUP BY sales_person_id, month
"""


MONTHLY_MARTS_PUBLISH_JOB_SQL = both_marts_sql("sale_facts")
