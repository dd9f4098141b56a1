"""Jobs that keep a lasting warehouse: built afresh, or extended by new till exports.

The landing zone is the stored landing tables, or a real folder of CSV files when
``landing_root`` names one.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.fit import STORED_INTEGER_DIGITS
from salesmart.functions.money import sum_money
from salesmart.operators import conform, ids, ledger, marts, validate
from salesmart.operators import warehouse as rules
from salesmart.operators.enrich import SALE_OUTPUT, customer_dim
from salesmart.plans.jobs import (
    JobFailed,
    append_monthly_marts,
    appended_rows,
    both_marts,
    both_marts_sql,
    publish_lifetime_marts,
)
from salesmart.plans.landing import LANDING_CTES, _SCAN_ROWS, _typed_sql
from salesmart.plans.ledger import DEFAULT_RUN_TIME
from salesmart.plans.marts import JOIN_CUSTOMER_SQL
from salesmart.plans.sql import MONTH_SQL, half_up_sql
from salesmart.plans.storage import CUSTOMER_MONTH_SCHEMA, SALESPERSON_MONTH_SCHEMA
from salesmart.schemas import SALE_COLUMNS, SALE_TYPES, STATUS_ACCEPTED
from salesmart.session import checkpointed, list_subfolders, run_dir, sized_broadcast
from salesmart.sinks import buckets, catalog
from salesmart.sinks.files import read_partitioned, write_quarantine
from salesmart.sinks.summaries import SpendSummaries
from salesmart.sources.landing_folder import landing_files, landing_lines, landing_zone
from salesmart.sources.tables import (
    SALE_FACTS,
    dimensions,
    file_ledger,
    landing,
    sale_columns,
    sale_facts,
)


def _landing(spark: SparkSession, folder: str, root: str | None) -> tuple[DataFrame, DataFrame]:
    return landing_zone(spark, root) if root else landing(spark, folder)


# --- lifetime marts from landed files -------------------------------------------


def landed_csv_lifetime_job(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    landing_root: str | None = None,
) -> DataFrame:
    """Replace both lifetime marts from landed sales CSVs, without stored sales.

    Files need a complete header and are not validated further; values that do not
    fit their type become null and the sale still counts.  Returns the customer mart.
    """
    out = target or run_dir(spark, "landed-lifetime-marts")
    try:
        files, lines = _landing(spark, folder, landing_root)
        sales = conform.typed_rows(conform.sale_text_rows(files, lines))
        return publish_lifetime_marts(sales, out)
    except Exception as exc:
        raise JobFailed("landed sales were not turned into lifetime marts") from exc


def landed_csv_monthly_job(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    landing_root: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Append both monthly marts of landed sales CSVs, without stored sales.

    Files are read as by ``landed_csv_lifetime_job``.  Each run's rows keep its
    ``run_id``, so repeating a run replaces them, and earlier runs stay.  Input and
    mart row counts go to a run log.  Returns the appended rows of both marts.
    """
    out, run = target or run_dir(spark, "landed-monthly-marts"), run_id or uuid.uuid4().hex
    try:
        files, lines = _landing(spark, folder, landing_root)
        append_monthly_marts(conform.typed_rows(conform.sale_text_rows(files, lines)), out, run)
        return both_marts(
            appended_rows(spark, f"{out}/customer_monthly_purchases", run, CUSTOMER_MONTH_SCHEMA),
            appended_rows(spark, f"{out}/sales_team_incentives", run, SALESPERSON_MONTH_SCHEMA),
        )
    except Exception as exc:
        raise JobFailed("landed sales were not turned into monthly marts") from exc


# --- the warehouse built afresh -------------------------------------------------

DIMENSIONS = ("customer", "store", "product")
# Mart tables, and the column of each that adds up to all sales.
MART_AMOUNTS = {
    "customer_monthly_purchases": "total_purchases",
    "sales_team_incentives": "total_sales",
    "store_performance": "total_sales",
    "product_performance": "total_sales",
}
AMOUNTS = {"sales": "total_cost", **MART_AMOUNTS}
BUILD_REPORT = "table_name string, loaded_rows bigint, refused_rows bigint, amount decimal(18,2)"


def warehouse_build_job(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Replace the three dimensions, the sales and the four monthly marts.

    Rows that break a rule are left out and listed in ``refused_rows`` with their
    table, id and reason.  The marts are computed from the sales as stored.  Returns
    one row per table: rows loaded and refused, and the money it adds up to.
    """
    out = target or run_dir(spark, "warehouse")
    try:
        totals: dict[str, Observation] = {}
        refused = _load(spark, folder, out, totals=totals).drop("created_date")
        by_table = [F.count_if(F.col("table_name") == t).alias(t) for t in totals]
        left_out = Observation()
        refused.observe(left_out, *by_table).write.mode("overwrite").parquet(f"{out}/refused_rows")
        _fill_marts(spark, out, totals)
        rows = [
            (t, seen.get["loaded_rows"], left_out.get.get(t, 0), seen.get["amount"])
            for t, seen in totals.items()
        ]
        return spark.createDataFrame(rows, BUILD_REPORT)
    except Exception as exc:
        raise JobFailed("the warehouse was not built") from exc


def _store(rows: DataFrame, out: str, table: str, totals: dict[str, Observation] | None) -> None:
    """Replace ``table`` with ``rows``; ``totals``, if given, gets their number and money.

    They are counted while the rows are written, so that no table is read back for them.
    """
    if totals is not None:
        amount = F.col(AMOUNTS[table]) if table in AMOUNTS else F.lit(None)
        totals[table] = Observation()
        rows = rows.observe(
            totals[table],
            F.count(F.lit(1)).alias("loaded_rows"),
            sum_money(amount.cast("decimal(18,2)")).alias("amount"),
        )
    rows.write.mode("overwrite").parquet(f"{out}/{table}")


def _loaded_before(moment: dt.datetime) -> Column:
    return F.col("created_date") < F.lit(moment).cast("timestamp")


def _load(
    spark: SparkSession,
    folder: str,
    out: str,
    loaded_before: dt.datetime | None = None,
    totals: dict[str, Observation] | None = None,
) -> DataFrame:
    """Replace the dimensions and the sales; returns the rows left out, with reason and load time."""
    refused = []

    def load(table: str, marked: DataFrame) -> DataFrame:
        _store(marked.where("refused IS NULL").drop("refused"), out, table, totals)
        refused.append(
            marked.where("refused IS NOT NULL").select(
                F.lit(table).alias("table_name"), "id", F.col("refused").alias("reason"), "created_date"
            )
        )
        return spark.read.parquet(f"{out}/{table}")

    dims = dimensions(spark, folder)
    customers = load("customer", rules.customer_rows(dims.customers))
    stores = load("store", rules.store_rows(dims.stores))
    load("product", rules.product_rows(dims.products))
    facts = sale_facts(spark, folder)
    if loaded_before is not None:
        facts = facts.where(_loaded_before(loaded_before))
    load("sales", rules.sale_rows(facts, customers, stores))
    return reduce(DataFrame.unionByName, refused)


def _fill_marts(
    spark: SparkSession, out: str, totals: dict[str, Observation] | None = None
) -> None:
    """Replace the four monthly marts with those of the sales as stored."""
    sales = spark.read.parquet(f"{out}/sales")
    sets = checkpointed(marts.spend_by_customer_and_person(sales, monthly=True))
    once = sales.withColumn("matches", F.lit(1).cast("bigint"))
    built = {
        "customer_monthly_purchases": marts.customer_monthly_from_sets(sets),
        "sales_team_incentives": marts.salesperson_monthly_from_sets(sets),
        "store_performance": marts.store_measures(once),
        "product_performance": marts.product_measures(once),
    }
    for table, mart in built.items():
        _store(mart, out, table, totals)


# The sales that the first two published versions hold: as of this load time, then all.
PUBLISHED_VERSIONS = (dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc), None)


def warehouse_publish_job(
    spark: SparkSession,
    folder: str,
    name: str | None = None,
    target: str | None = None,
    loaded_before: Sequence[dt.datetime | None] = PUBLISHED_VERSIONS,
) -> DataFrame:
    """Publish the warehouse as tables that SQL reads by name, one version per given load time.

    Every version is built whole under ``target`` before it comes into force, all
    eight tables at once (``sinks.catalog``).  Rows are checked once: the versions share
    the dimensions' folders, and earlier ones take their sales from those of the latest.
    Returns each table's rows and money by version, read by name.
    """
    out = target or run_dir(spark, "published-warehouse")
    name = name or f"warehouse_{uuid.uuid4().hex[:12]}"
    parts = []
    try:
        latest = None if None in loaded_before else max(loaded_before, key=dt.datetime.timestamp)
        whole = f"{out}/{uuid.uuid4().hex}"
        refused = checkpointed(_load(spark, folder, whole, latest))
        builds = {}
        for moment in loaded_before:
            if moment not in builds:
                builds[moment] = whole if moment == latest else f"{out}/{uuid.uuid4().hex}"
                _fill_version(spark, whole, refused, builds[moment], moment)
            folders = {t: f"{whole}/{t}" for t in DIMENSIONS}
            folders |= {t: f"{builds[moment]}/{t}" for t in ("sales", *MART_AMOUNTS)}
            version = catalog.publish_version(spark, name, folders, f"{out}/databases")
            for table in folders:
                amount = "total_cost" if table == "sales" else MART_AMOUNTS.get(table, "CAST(NULL AS DECIMAL(18,2))")
                parts.append(
                    f"SELECT {version} AS version, '{table}' AS table_name, count(*) AS row_count, "
                    f"CAST(sum({amount}) AS DECIMAL(18,2)) AS amount FROM {catalog.database(name, version)}.{table}"
                )
        return spark.sql(" UNION ALL ".join(parts))
    except Exception as exc:
        raise JobFailed("the warehouse was not published") from exc


def _fill_version(
    spark: SparkSession, whole: str, refused: DataFrame, out: str, loaded_before: dt.datetime | None
) -> None:
    """Complete the version in ``out`` from the checked rows in ``whole``, which may be the same folder."""
    if out != whole:
        sales = spark.read.parquet(f"{whole}/sales").where(_loaded_before(loaded_before))
        sales.write.mode("overwrite").parquet(f"{out}/sales")
        refused = refused.where((F.col("table_name") != "sales") | _loaded_before(loaded_before))
    refused.drop("created_date").write.mode("overwrite").parquet(f"{out}/refused_rows")
    _fill_marts(spark, out)


def bucketed_sales_job(
    spark: SparkSession, folder: str, target: str | None = None, name: str | None = None
) -> DataFrame:
    """Store sales and customers in matching buckets, for chains with too many customers to broadcast.

    The tables ``fact`` and ``dimension`` of the database ``name`` can then be joined any number
    of times without a shuffle (``sinks.buckets``).  Returns each sale with its customer's name
    and email, read from them.
    """
    out = target or run_dir(spark, "bucketed-sales")
    name = name or f"sales_{uuid.uuid4().hex[:12]}"
    try:
        customers = customer_dim(dimensions(spark, folder).customers)
        buckets.store_matching(sale_columns(sale_facts(spark, folder)), customers, "customer_id", name, out)
        joined = buckets.join_matching(spark, name, "customer_id")
        return joined.select(*SALE_OUTPUT, "customer_name", "customer_email")
    except Exception as exc:
        raise JobFailed("sales and customers were not stored in buckets") from exc


# --- new till exports -------------------------------------------------------------


def incremental_sales_load_job(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    landing_root: str | None = None,
    run_time: dt.datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Load the landing files that the ledger does not know as accepted, once each.

    Under ``target``: accepted rows join the sales table (``jobs.warehouse_sales`` reads
    it), rejected files are set apart with their reason, both monthly marts are
    brought up to date, and a new ledger version records every verdict.  Returns the
    salesperson-month mart.

    ``judged`` lists the size and modification time of every file judged here.  A file
    is read again only if they changed and it was not accepted, so a rerun over an
    unchanged folder reads no file and writes nothing.  The marts come from stored
    summaries (``sinks.summaries``), so only new sales are read.

    The ledger version is written last and completes the load.  Until then a load's
    rows lie in a folder named for the version it started from, so that a run after a
    failure replaces them instead of adding them again.
    """
    out = target or run_dir(spark, "sales-loads")
    try:
        return _load_new_files(spark, folder, out, landing_root, run_time)
    except Exception as exc:
        raise JobFailed("new landing files were not loaded") from exc


JUDGED = "path string, size_bytes long, modified_at timestamp"


def unread_files(
    spark: SparkSession, files: DataFrame, known: DataFrame, judged: list[str]
) -> DataFrame:
    """Sales CSVs of ``files`` that ``known`` doesn't list as accepted and whose content
    has not been judged before: ``judged`` names the tables of judged files."""
    accepted = ledger.with_path(known).where(F.col("status") == STATUS_ACCEPTED).select("path")
    new = validate.csv_objects(files).join(
        sized_broadcast(accepted, bound=known), "path", "left_anti"
    )
    if not judged:
        return new
    seen = spark.read.schema(JUDGED).parquet(*judged)
    return new.join(seen, ["path", "size_bytes", "modified_at"], "left_anti").select(*new.columns)


def _load_new_files(
    spark: SparkSession, folder: str, out: str, landing_root: str | None, run_time: dt.datetime
) -> DataFrame:
    store = ledger.LedgerStore(spark, f"{out}/ledger")
    version = max(store.versions(), default=0)
    known = store.read(version) if version else file_ledger(spark, folder)
    own, summaries = f"run=after-{version}", SpendSummaries(spark, out)

    files = landing_files(spark, landing_root) if landing_root else landing(spark, folder)[0]
    # What an unfinished run judged doesn't count.
    judged = [f"{out}/judged/{r}" for r in list_subfolders(spark, f"{out}/judged") if r != own]
    new = checkpointed(unread_files(spark, files, known, judged))
    loads = {r: f"{out}/sale_facts/{r}" for r in list_subfolders(spark, f"{out}/sale_facts") if r != own}
    loads = {"stored": f"{folder.rstrip('/')}/{SALE_FACTS}.parquet", **loads}
    if not new.isEmpty():
        if landing_root:
            # Spark's file index holds the names of all files it reads on the driver, too.
            lines = landing_lines(spark, [r["path"] for r in new.select("path").collect()])
        else:
            lines = landing(spark, folder)[1]
        verdict = checkpointed(validate.verdicts(new, lines, bound=new))
        write_quarantine(lines, validate.quarantine_manifest(verdict), f"{out}/quarantine/{own}")

        headers = verdict.where("is_valid").select("path", "file_name", "header")
        text = conform.sale_text_rows(new, lines, with_file_name=True, headers=headers)
        typed = conform.typed_rows(text, STORED_INTEGER_DIGITS)
        start = summaries.last_id(summaries.summarise(loads))
        rows = ids.sequential_ids(typed, ["path", "line_number"], start).select(
            "id",
            *[F.col(c).cast(SALE_TYPES[c]).alias(c) for c in SALE_COLUMNS],
            F.lit(run_time).cast("timestamp").alias("created_date"),
            F.col("file_name").alias("source_file"),
        )
        loads[own] = f"{out}/sale_facts/{own}"
        rows.write.mode("overwrite").parquet(loads[own])
    summaries.publish(summaries.summarise(loads))
    if not new.isEmpty():
        new.select("path", "size_bytes", "modified_at").write.mode("overwrite").parquet(
            f"{out}/judged/{own}"
        )
        store.write(ledger.record_verdicts(known, new, lines, verdict, run_time))
    return read_partitioned(spark, f"{out}/sales_team_incentives", SALESPERSON_MONTH_SCHEMA)


# --- reference SQL -------------------------------------------------------------

BUCKETED_SALES_JOB_SQL = JOIN_CUSTOMER_SQL

LANDED_CSV_LIFETIME_JOB_SQL = f"""
WITH {LANDING_CTES}, text_rows AS ({_SCAN_ROWS}),
typed AS (
    SELECT {_typed_sql("customer_id", "customer_id")} AS customer_id,
           {_typed_sql("total_cost", "total_cost")} AS total_cost
    FROM text_rows)
SELECT customer_id, CAST(sum(total_cost) AS DECIMAL(18,2)) AS total_purchases,
       {half_up_sql("sum(total_cost)", "count(total_cost)")} AS avg_purchase,
       count(*) AS purchase_count
FROM typed GROUP BY customer_id
"""

LANDED_CSV_MONTHLY_JOB_SQL = f"""
WITH {LANDING_CTES}, text_rows AS ({_SCAN_ROWS}),
typed AS (
    SELECT {", ".join(f"{_typed_sql(c, c)} AS {c}" for c in
                      ("customer_id", "sales_person_id", "sales_date", "total_cost"))}
    FROM text_rows)
{both_marts_sql("typed")}
"""

_PRESENT = " AND ".join(f"{c} IS NOT NULL" for c in SALE_COLUMNS)

WAREHOUSE_BUILD_JOB_SQL = f"""
WITH customer AS (
    SELECT id FROM shoppers
    WHERE coalesce(length(name), 0) <= 255 AND coalesce(length(email), 0) <= 255),
store AS (
    SELECT id FROM shops
    WHERE coalesce(length(name), 0) <= 255 AND coalesce(length(location), 0) <= 255),
product AS (SELECT id FROM products WHERE coalesce(length(name), 0) <= 255),
sales AS (
    SELECT *, {MONTH_SQL} AS month FROM sale_facts
    WHERE {_PRESENT} AND length(product_name) <= 255
      AND customer_id IN (SELECT id FROM customer) AND store_id IN (SELECT id FROM store)),
amounts AS (SELECT CAST(sum(total_cost) AS DECIMAL(18,2)) AS amount FROM sales)
SELECT 'customer' AS table_name, (SELECT count(*) FROM customer) AS loaded_rows,
       (SELECT count(*) FROM shoppers) - (SELECT count(*) FROM customer) AS refused_rows,
       CAST(NULL AS DECIMAL(18,2)) AS amount
UNION ALL
SELECT 'store', (SELECT count(*) FROM store),
       (SELECT count(*) FROM shops) - (SELECT count(*) FROM store), NULL
UNION ALL
SELECT 'product', (SELECT count(*) FROM product),
       (SELECT count(*) FROM products) - (SELECT count(*) FROM product), NULL
UNION ALL
SELECT 'sales', (SELECT count(*) FROM sales),
       (SELECT count(*) FROM sale_facts) - (SELECT count(*) FROM sales), amount FROM amounts
UNION ALL
SELECT 'customer_monthly_purchases',
       (SELECT count(*) FROM (SELECT DISTINCT customer_id, month FROM sales)), 0, amount
FROM amounts
UNION ALL
SELECT 'sales_team_incentives',
       (SELECT count(*) FROM (SELECT DISTINCT sales_person_id, month FROM sales)), 0, amount
FROM amounts
UNION ALL
SELECT 'store_performance',
       (SELECT count(*) FROM (SELECT DISTINCT store_id, month FROM sales)), 0, amount
FROM amounts
UNION ALL
SELECT 'product_performance',
       (SELECT count(*) FROM (SELECT DISTINCT product_name, month FROM sales)), 0, amount
FROM amounts
"""

_EARLY_SALES = f"(SELECT * FROM sale_facts WHERE created_date < TIMESTAMPTZ '{PUBLISHED_VERSIONS[0].isoformat()}')"
WAREHOUSE_PUBLISH_JOB_SQL = f"""
SELECT 1 AS version, table_name, loaded_rows AS row_count, amount
FROM ({WAREHOUSE_BUILD_JOB_SQL.replace("sale_facts", _EARLY_SALES)})
UNION ALL
SELECT 2, table_name, loaded_rows, amount FROM ({WAREHOUSE_BUILD_JOB_SQL})
"""

_STORED_TYPES = {"sales_person_id": 8, "sales_date": 8, "total_cost": 8}
_STORED = ", ".join(f"{_typed_sql(c, c, n)} AS {c}" for c, n in _STORED_TYPES.items())

INCREMENTAL_SALES_LOAD_JOB_SQL = f"""
WITH {LANDING_CTES}, text_rows AS ({_SCAN_ROWS}),
accepted AS (
    SELECT regexp_replace(file_location, '/+$', '') || '/' || file_name AS path
    FROM file_ledger WHERE status = 'A'),
whole AS (
    SELECT sales_person_id, sales_date, total_cost FROM sale_facts
    UNION ALL
    SELECT {_STORED} FROM text_rows
    WHERE path IN (SELECT path FROM verdicts WHERE len(errors) = 0)
      AND path NOT IN (SELECT path FROM accepted))
SELECT sales_person_id, {MONTH_SQL} AS sales_month,
       CAST(sum(total_cost) AS DECIMAL(18,2)) AS total_sales, count(*) AS transaction_count,
       {half_up_sql("sum(total_cost)", "count(total_cost)")} AS avg_transaction_value
FROM whole GROUP BY sales_person_id, sales_month
"""
