"""Named queries that answer what shops ask of the stored sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.operators import insights
from salesmart.plans.jobs import JobFailed
from salesmart.plans.sql import MONTH_SQL, commission_sql
from salesmart.schemas import MART_MONEY, SALE_COLUMNS
from salesmart.session import list_subfolders, run_dir
from salesmart.sinks.files import read_partitioned, write_partitioned
from salesmart.sources.tables import sale_facts

PAYOUT_SCHEMA = T.StructType(
    [
        T.StructField("sales_person_id", T.LongType()),
        T.StructField("payout_month", T.StringType()),
        T.StructField("sale_count", T.LongType()),
        T.StructField("month_sales", MART_MONEY),
        T.StructField("late_sales", MART_MONEY),
        T.StructField("payout", MART_MONEY),
    ]
)


def product_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Products that the same customers buy, for offers and shelf planning."""
    return insights.product_affinity(sale_facts(spark, folder))


def missing_sales_days(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of days without sales by store, so that missing exports can be fetched."""
    return insights.missing_sales_days(sale_facts(spark, folder))


def incentive_payout_job(
    spark: SparkSession, folder: str, target: str | None = None, through: str | None = None
) -> DataFrame:
    """Pay salespeople for the sales first loaded in each month; late sales are paid when they come.

    Payouts lie under ``target`` in one folder per month.  Months paid before stay as they
    are, whatever was loaded since, and only files with newer loads are read in full.
    ``through`` ('yyyy-MM') is the last month to pay: name the last one that has ended, since
    a paid month is closed.  Returns all payouts.
    """
    out = target or run_dir(spark, "incentive-payouts")
    month = "payout_month"
    try:
        paid = [p.partition("=")[2] for p in list_subfolders(spark, out) if p.startswith(f"{month}=")]
        sales = insights.sales_that_may_be_new(sale_facts(spark, folder), paid)
        due = insights.salesperson_payouts(sales).where(~F.col(month).isin(paid))
        if through is not None:
            due = due.where(F.col(month) <= through)
        write_partitioned(due, out, month, only_touched=True)
        return read_partitioned(spark, out, PAYOUT_SCHEMA)
    except Exception as exc:
        raise JobFailed("incentive payouts were not written") from exc


# --- reference SQL -------------------------------------------------------------

PRODUCT_AFFINITY_SQL = """
WITH bought AS (
    SELECT DISTINCT customer_id, product_name FROM sale_facts
    WHERE customer_id IS NOT NULL AND product_name IS NOT NULL),
sizes AS (SELECT product_name, count(*) AS n FROM bought GROUP BY product_name),
pairs AS (
    SELECT a.product_name AS product_a, b.product_name AS product_b, count(*) AS customers_both
    FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_name < b.product_name
    GROUP BY ALL)
SELECT product_a, product_b, customers_both, a.n AS customers_a, b.n AS customers_b,
       CAST(customers_both AS DOUBLE) * (SELECT count(DISTINCT customer_id) FROM bought)
           / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs JOIN sizes a ON a.product_name = product_a JOIN sizes b ON b.product_name = product_b
"""

MISSING_SALES_DAYS_SQL = """
WITH sold AS (
    SELECT DISTINCT store_id, sales_date FROM sale_facts
    WHERE store_id IS NOT NULL AND sales_date IS NOT NULL),
ranges AS (
    SELECT store_id, min(sales_date) AS first_date, (SELECT max(sales_date) FROM sold) AS last_date
    FROM sold GROUP BY store_id),
missing AS (
    SELECT store_id, CAST(unnest(generate_series(first_date, last_date, INTERVAL 1 DAY)) AS DATE) AS day
    FROM ranges
    EXCEPT SELECT store_id, sales_date FROM sold),
numbered AS (
    SELECT store_id, day, day - CAST(row_number() OVER (PARTITION BY store_id ORDER BY day) AS INTEGER) AS span
    FROM missing)
SELECT store_id, min(day) AS first_day, max(day) AS last_day, count(*) AS days
FROM numbered GROUP BY store_id, span
"""

_IN_MONTH = f"coalesce({MONTH_SQL} = payout_month, false)"

INCENTIVE_PAYOUT_JOB_SQL = f"""
WITH once AS (
    SELECT {", ".join(SALE_COLUMNS)}, strftime(min(created_date), '%Y-%m') AS payout_month
    FROM sale_facts GROUP BY {", ".join(SALE_COLUMNS)}, source_file),
sums AS (
    SELECT sales_person_id, payout_month, count(*) AS sale_count,
           CAST(coalesce(sum(total_cost) FILTER (WHERE {_IN_MONTH}), 0) AS DECIMAL(18,2)) AS month_sales,
           CAST(coalesce(sum(total_cost) FILTER (WHERE NOT {_IN_MONTH}), 0) AS DECIMAL(18,2)) AS late_sales
    FROM once GROUP BY sales_person_id, payout_month)
SELECT *, {commission_sql("month_sales + late_sales")} AS payout FROM sums
"""
