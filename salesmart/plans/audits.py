"""Named queries that audit the stored sales, the landing zone and the ledger."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators import audits
from salesmart.operators.known_keys import key_filter, repeats_with_load
from salesmart.plans.landing import LANDING_CTES
from salesmart.plans.sql import MONTH_SQL
from salesmart.schemas import SALE_COLUMNS
from salesmart.session import path_exists, run_dir
from salesmart.sources.tables import (
    UPLOAD_LOG,
    dimensions,
    file_ledger,
    landing,
    read_table,
    sale_facts,
    whole_landing,
)

# The last load that the report of changed landing files compares with by default.
LAST_LOAD = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
# Sales stored from here on are the new load whose repeats are reported by default.
NEW_SALES = dt.datetime(2025, 4, 1, tzinfo=dt.timezone.utc)


def unmatched_product_names(spark: SparkSession, folder: str) -> DataFrame:
    """Till product names without a product, the sales lost by them and the likely product."""
    return audits.unmatched_product_names(
        sale_facts(spark, folder), dimensions(spark, folder).products
    )


def monthly_sales_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """How each month's total grew with every later load month."""
    return audits.monthly_restatement(sale_facts(spark, folder))


def ledger_landing_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Paths on which the file ledger and the landing zone disagree, and how."""
    files, lines = landing(spark, folder)
    return audits.ledger_findings(file_ledger(spark, folder), files, lines)


def landing_file_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Landing and resent files whose data lines an earlier file holds already."""
    return audits.repeated_files(*whole_landing(spark, folder))


def landing_changes(
    spark: SparkSession, folder: str, since: dt.datetime = LAST_LOAD
) -> DataFrame:
    """Landing files added, changed or removed since the last load, told from the upload log."""
    return audits.landing_changes(read_table(spark, folder, UPLOAD_LOG), since)


def repeated_sales_of_load(
    spark: SparkSession, folder: str, target: str | None = None, since: dt.datetime = NEW_SALES
) -> DataFrame:
    """Sales stored more than once of which a copy came at or after ``since``.

    ``target`` keeps the key filters of all sales checked so far, one folder per load;
    without any, that of the sales before ``since`` is made first.  The new load's own
    filter is added at the end, so the next load compares with it too.  Loads must follow
    one another without a gap: sales between two of them would be in no filter.
    """
    filters = f"{target or run_dir(spark, 'known-sales')}/keys"
    sales, stamp = sale_facts(spark, folder), F.lit(since).cast("timestamp")
    stored, load = sales.where(F.col("created_date") < stamp), sales.where(F.col("created_date") >= stamp)
    if not path_exists(spark, f"{filters}/load=0/_SUCCESS"):
        key_filter(stored, SALE_COLUMNS).write.mode("overwrite").parquet(f"{filters}/load=0")
    # A load that is checked again does not meet its own filter.
    number = int(since.timestamp())
    earlier = spark.read.parquet(filters).where(F.col("load") < number)
    repeats = repeats_with_load(load, stored, earlier, SALE_COLUMNS)
    key_filter(load, SALE_COLUMNS).write.mode("overwrite").parquet(f"{filters}/load={number}")
    return repeats


# --- reference SQL -------------------------------------------------------------

UNMATCHED_PRODUCT_NAMES_SQL = """
WITH lost AS (
    SELECT product_name, count(*) AS sale_count,
           CAST(sum(total_cost) AS DECIMAL(18,2)) AS lost_sales
    FROM sale_facts
    WHERE product_name IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM products p WHERE p.name = sale_facts.product_name)
    GROUP BY product_name)
SELECT l.product_name, l.sale_count, l.lost_sales, count(p.id) AS candidates,
       min(p.id) AS suggested_id, arg_min(p.name, p.id) AS suggested_name
FROM lost l LEFT JOIN products p ON lower(trim(p.name, ' ')) = lower(trim(l.product_name, ' '))
GROUP BY l.product_name, l.sale_count, l.lost_sales
"""

MONTHLY_SALES_RESTATEMENT_SQL = f"""
WITH dated AS (
    SELECT {MONTH_SQL} AS sales_month, strftime(created_date, '%Y-%m') AS load_month, total_cost
    FROM sale_facts),
pairs AS (SELECT DISTINCT sales_month, load_month FROM dated)
SELECT p.sales_month, p.load_month,
       count(*) FILTER (WHERE d.load_month = p.load_month) AS loaded_count,
       CAST(sum(d.total_cost) FILTER (WHERE d.load_month = p.load_month) AS DECIMAL(18,2))
           AS loaded_sales,
       count(*) AS known_count, CAST(sum(d.total_cost) AS DECIMAL(18,2)) AS known_sales
FROM pairs p JOIN dated d
  ON d.sales_month IS NOT DISTINCT FROM p.sales_month AND d.load_month <= p.load_month
GROUP BY p.sales_month, p.load_month
"""

LEDGER_LANDING_AUDIT_SQL = f"""
WITH {LANDING_CTES},
ledger AS (
    SELECT regexp_replace(file_location, '/+$', '') || '/' || file_name AS path, status
    FROM file_ledger)
SELECT DISTINCT path, 'gone' AS finding FROM ledger
WHERE path NOT IN (SELECT path FROM landing_files)
UNION ALL
SELECT DISTINCT path, 'unrecorded' FROM csv_files WHERE path NOT IN (SELECT path FROM ledger)
UNION ALL
SELECT path, 'repeated' FROM ledger GROUP BY path HAVING count(*) > 1
UNION ALL
SELECT DISTINCT path, 'in_progress' FROM ledger WHERE status = 'P'
UNION ALL
SELECT DISTINCT path, 'accepted_invalid' FROM ledger JOIN verdicts USING (path)
WHERE status = 'A' AND len(errors) > 0
UNION ALL
SELECT DISTINCT path, 'failed_valid' FROM ledger JOIN verdicts USING (path)
WHERE status = 'I' AND len(errors) = 0
"""

_VALUES = ", ".join(f"max(coalesce(value, '')) FILTER (WHERE col = '{c}')" for c in SALE_COLUMNS)
_ZONE = LANDING_CTES.replace("landing_files", "zone_files").replace("landing_lines", "zone_lines")
WHOLE_ZONE_CTES = f"""
zone_files AS (SELECT * FROM landing_files UNION ALL SELECT * FROM resent_files),
zone_lines AS (SELECT * FROM landing_lines UNION ALL SELECT * FROM resent_lines),
{_ZONE}"""

LANDING_FILE_DUPLICATES_SQL = f"""
WITH {WHOLE_ZONE_CTES},
records AS (
    SELECT path, line_number, [{_VALUES}] AS record FROM cells GROUP BY path, line_number),
ordered AS (SELECT path, row_number() OVER (ORDER BY modified_at, path) AS file_no FROM zone_files),
traced AS (
    SELECT file_no, min(file_no) OVER (PARTITION BY record) AS origin
    FROM records JOIN ordered USING (path)),
shares AS (SELECT file_no, origin, count(*) AS n FROM traced GROUP BY file_no, origin),
best AS (
    SELECT file_no, origin FROM shares WHERE origin <> file_no
    QUALIFY row_number() OVER (PARTITION BY file_no ORDER BY n DESC, origin) = 1),
totals AS (
    SELECT file_no, CAST(sum(n) AS BIGINT) AS line_count,
           CAST(sum(n) FILTER (WHERE origin <> file_no) AS BIGINT) AS repeated_lines
    FROM shares GROUP BY file_no)
SELECT f.path, o.path AS original_path, line_count, repeated_lines,
       line_count = repeated_lines AS is_full
FROM totals JOIN best USING (file_no) JOIN ordered f USING (file_no)
JOIN ordered o ON o.file_no = best.origin
"""

_STATE_SQL = """
SELECT path, arg_max(checksum, (event_time, event_id)) AS checksum FROM (
    SELECT path, event_time, event_id, is_removal, coalesce(checksum, '-') AS checksum FROM upload_log {where})
GROUP BY path HAVING NOT arg_max(is_removal, (event_time, event_id))
"""

LANDING_CHANGES_SQL = f"""
WITH had AS ({_STATE_SQL.format(where=f"WHERE event_time < TIMESTAMPTZ '{LAST_LOAD.isoformat()}'")}),
has AS ({_STATE_SQL.format(where="")}),
both_states AS (
    SELECT coalesce(n.path, o.path) AS path, o.checksum AS before, n.checksum AS checksum,
           CASE WHEN o.path IS NULL THEN 'added' WHEN n.path IS NULL THEN 'removed' ELSE 'changed' END AS change
    FROM had o FULL JOIN has n ON o.path = n.path
    WHERE o.checksum IS DISTINCT FROM n.checksum)
SELECT path, change, nullif(checksum, '-') AS checksum,
       (SELECT min(h.path) FROM had h WHERE h.checksum = c.checksum) AS known_path
FROM both_states c
"""

_SALE = ", ".join(SALE_COLUMNS)
REPEATED_SALES_OF_LOAD_SQL = f"""
SELECT {_SALE}, count(*) AS copies, min(id) AS first_id, max(id) AS last_id
FROM sale_facts GROUP BY {_SALE}
HAVING count(*) > 1 AND max(created_date) >= TIMESTAMPTZ '{NEW_SALES.isoformat()}'
"""
