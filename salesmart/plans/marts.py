"""Named queries over the stored sales and dimensions.

Each function takes a SparkSession and the folder holding the stored tables
and returns a lazy DataFrame.  The ``*_SQL`` constants state the same results
in DuckDB SQL over the tables registered under their own names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators import checks, enrich, marts
from salesmart.plans.sql import ENRICHED_SQL, MONTH_SQL, commission_sql, half_up_sql
from salesmart.sources.tables import dimensions, sale_facts

# --- joins -----------------------------------------------------------------


def join_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Stored sales with a known customer, plus its name and email."""
    return enrich.join_customer(sale_facts(spark, folder), dimensions(spark, folder).customers)


def join_store(spark: SparkSession, folder: str) -> DataFrame:
    """Stored sales with a known store, plus name, location and manager."""
    return enrich.join_store(sale_facts(spark, folder), dimensions(spark, folder).stores)


def join_product(spark: SparkSession, folder: str) -> DataFrame:
    """Stored sales paired with every product carrying the sale's product name."""
    return enrich.join_product(sale_facts(spark, folder), dimensions(spark, folder).products)


def enrich_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The star join feeding the enriched marts."""
    return enrich.enrich_sales(sale_facts(spark, folder), dimensions(spark, folder))


def dimension_load(spark: SparkSession, folder: str) -> DataFrame:
    """The three dimensions, renamed for the joins, stacked into one frame."""
    return enrich.stacked_dimensions(dimensions(spark, folder))


_SALE_COLS = ("s.id, s.customer_id, s.store_id, s.product_name, s.sales_date, "
              "s.sales_person_id, s.price, s.quantity, s.total_cost")

JOIN_CUSTOMER_SQL = f"""
SELECT {_SALE_COLS}, c.name AS customer_name, c.email AS customer_email
FROM sale_facts s JOIN shoppers c ON s.customer_id = c.id
"""

JOIN_STORE_SQL = f"""
SELECT {_SALE_COLS}, st.name AS store_name, st.location AS store_location,
       st.store_manager_name
FROM sale_facts s JOIN shops st ON s.store_id = st.id
"""

JOIN_PRODUCT_SQL = f"""
SELECT {_SALE_COLS}, p.id AS product_id, p.price AS product_price
FROM sale_facts s JOIN products p ON s.product_name = p.name
"""

ENRICH_SALES_SQL = f"WITH {ENRICHED_SQL} SELECT * FROM enriched"

DIMENSION_LOAD_SQL = """
SELECT 'customer' AS dimension, id AS key_id, name AS display_name, email AS detail FROM shoppers
UNION ALL
SELECT 'store', id, name, location FROM shops
UNION ALL
SELECT 'product', id, name, CAST(CAST(price AS DECIMAL(18,2)) AS VARCHAR) FROM products
"""

# --- marts over all stored sales ---------------------------------------------


def customer_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Lifetime spend per customer over all stored sales."""
    return marts.customer_purchases(sale_facts(spark, folder))


def sales_commission(spark: SparkSession, folder: str) -> DataFrame:
    """Lifetime sales per salesperson with a flat five percent commission."""
    return marts.sales_commission(sale_facts(spark, folder))


def customer_monthly_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Spend per customer and calendar month over all stored sales."""
    return marts.customer_monthly_purchases(sale_facts(spark, folder))


def salesperson_monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per salesperson and calendar month over all stored sales."""
    return marts.salesperson_monthly_sales(sale_facts(spark, folder))


def salesperson_monthly_commission(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sales and five percent commission per salesperson."""
    return marts.salesperson_monthly_commission(sale_facts(spark, folder))


def top_customers_lifetime(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k customers with the highest lifetime spend."""
    return marts.top_customers(sale_facts(spark, folder), k)


def mart_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first five rows of the customer-month mart in key order."""
    mart = marts.customer_monthly_purchases(sale_facts(spark, folder))
    return marts.mart_preview(mart, ["customer_id", "purchase_month"])


def store_customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each store's monthly customers who buy there again next month."""
    return marts.store_customer_retention(sale_facts(spark, folder))


def stage_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Input rows and the row counts of both monthly marts."""
    return marts.stage_row_counts(sale_facts(spark, folder))


def mart_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each customer's months add up to their lifetime totals."""
    sales = sale_facts(spark, folder)
    lifetime = marts.customer_purchases(sales)
    monthly = marts.customer_monthly_purchases(sales)
    return marts.reconcile_customer_marts(lifetime, monthly)


_SPEND = "sum(total_cost)", "count(total_cost)"

CUSTOMER_PURCHASES_SQL = f"""
SELECT customer_id, CAST(sum(total_cost) AS DECIMAL(18,2)) AS total_purchases,
       {half_up_sql(*_SPEND)} AS avg_purchase, count(*) AS purchase_count
FROM sale_facts GROUP BY customer_id
"""

SALES_COMMISSION_SQL = f"""
SELECT sales_person_id, CAST(sum(total_cost) AS DECIMAL(18,2)) AS total_sales,
       {commission_sql("sum(total_cost)")} AS commission
FROM sale_facts GROUP BY sales_person_id
"""

CUSTOMER_MONTHLY_PURCHASES_SQL = f"""
SELECT customer_id, {MONTH_SQL} AS purchase_month,
       CAST(sum(total_cost) AS DECIMAL(18,2)) AS total_purchases, count(*) AS purchase_count,
       {half_up_sql(*_SPEND)} AS avg_purchase_amount
FROM sale_facts GROUP BY 1, 2
"""

SALESPERSON_MONTHLY_SALES_SQL = f"""
SELECT sales_person_id, {MONTH_SQL} AS sales_month,
       CAST(sum(total_cost) AS DECIMAL(18,2)) AS total_sales, count(*) AS transaction_count,
       {half_up_sql(*_SPEND)} AS avg_transaction_value
FROM sale_facts GROUP BY 1, 2
"""

SALESPERSON_MONTHLY_COMMISSION_SQL = f"""
SELECT sales_person_id, {MONTH_SQL} AS sales_month,
       CAST(sum(total_cost) AS DECIMAL(18,2)) AS total_sales,
       {commission_sql("sum(total_cost)")} AS commission
FROM sale_facts GROUP BY 1, 2
"""

TOP_CUSTOMERS_LIFETIME_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total DESC, customer_id) AS INTEGER) AS rank,
       customer_id, CAST(total AS DECIMAL(18,2)) AS total_purchases, n AS purchase_count
FROM (SELECT customer_id, sum(total_cost) AS total, count(*) AS n
      FROM sale_facts WHERE customer_id IS NOT NULL GROUP BY customer_id) t
WHERE total IS NOT NULL
QUALIFY rank <= 10
"""

MART_PREVIEW_SQL = f"""
SELECT * FROM ({CUSTOMER_MONTHLY_PURCHASES_SQL}) m
ORDER BY customer_id NULLS FIRST, purchase_month NULLS FIRST LIMIT 5
"""

STAGE_ROW_COUNTS_SQL = f"""
SELECT 'input' AS stage, count(*) AS row_count FROM sale_facts
UNION ALL
SELECT 'customer_monthly', count(*) FROM (SELECT DISTINCT customer_id, {MONTH_SQL} FROM sale_facts)
UNION ALL
SELECT 'salesperson_monthly', count(*)
FROM (SELECT DISTINCT sales_person_id, {MONTH_SQL} FROM sale_facts)
"""

MART_RECONCILIATION_SQL = f"""
WITH months AS (
    SELECT customer_id, {MONTH_SQL} AS m, sum(total_cost) AS t, count(*) AS n
    FROM sale_facts GROUP BY 1, 2),
summed AS (SELECT customer_id, sum(t) AS t, sum(n) AS n FROM months GROUP BY 1),
life AS (SELECT customer_id, sum(total_cost) AS t, count(*) AS n FROM sale_facts GROUP BY 1)
SELECT l.customer_id, CAST(l.t AS DECIMAL(18,2)) AS lifetime_total,
       CAST(s.t AS DECIMAL(18,2)) AS monthly_sum, l.n AS lifetime_count,
       CAST(s.n AS BIGINT) AS monthly_count,
       (l.t IS NOT DISTINCT FROM s.t AND l.n = s.n) AS balanced
FROM life l JOIN summed s ON l.customer_id IS NOT DISTINCT FROM s.customer_id
"""

# --- marts over enriched sales -----------------------------------------------


def customer_monthly_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Spend per customer and month over enriched sales, with the customer's name."""
    return marts.customer_monthly_mart(sale_facts(spark, folder), dimensions(spark, folder))


def customer_lifetime_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Lifetime spend per customer over enriched sales, with the customer's name."""
    return marts.customer_lifetime_mart(sale_facts(spark, folder), dimensions(spark, folder))


def store_monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per store and month over enriched sales."""
    return marts.store_monthly_sales(sale_facts(spark, folder), dimensions(spark, folder))


def store_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Store-month performance with exact distinct customers."""
    return marts.store_performance(sale_facts(spark, folder), dimensions(spark, folder))


def store_performance_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Store-month performance with an approximate distinct customer count."""
    return marts.store_performance(
        sale_facts(spark, folder), dimensions(spark, folder), approximate=True
    )


def product_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Product-month revenue, units, transactions and average sale price."""
    return marts.product_performance(sale_facts(spark, folder), dimensions(spark, folder))


def sales_detail_mart(spark: SparkSession, folder: str) -> DataFrame:
    """One row per enriched sale for incentive review."""
    return marts.sales_detail_mart(sale_facts(spark, folder), dimensions(spark, folder))


CUSTOMER_MONTHLY_MART_SQL = f"""
WITH {ENRICHED_SQL}
SELECT customer_id, {MONTH_SQL} AS purchase_month, customer_name,
       CAST(sum(total_cost) AS DECIMAL(18,2)) AS total_purchases, count(*) AS purchase_count,
       {half_up_sql(*_SPEND)} AS avg_purchase_amount
FROM enriched GROUP BY customer_id, purchase_month, customer_name
"""

CUSTOMER_LIFETIME_MART_SQL = f"""
WITH {ENRICHED_SQL}
SELECT customer_id, customer_name,
       CAST(sum(total_cost) AS DECIMAL(18,2)) AS total_purchases, count(*) AS purchase_count,
       {half_up_sql(*_SPEND)} AS avg_purchase_amount
FROM enriched GROUP BY customer_id, customer_name
"""

STORE_MONTHLY_SALES_SQL = f"""
WITH {ENRICHED_SQL}
SELECT store_id, {MONTH_SQL} AS sales_month,
       CAST(sum(total_cost) AS DECIMAL(18,2)) AS total_sales, count(*) AS transaction_count,
       {half_up_sql(*_SPEND)} AS avg_transaction_value
FROM enriched GROUP BY 1, 2
"""

STORE_PERFORMANCE_SQL = f"""
WITH {ENRICHED_SQL}
SELECT store_id, {MONTH_SQL} AS sales_month,
       CAST(sum(total_cost) AS DECIMAL(18,2)) AS total_sales, count(*) AS transaction_count,
       {half_up_sql(*_SPEND)} AS avg_transaction_value,
       count(DISTINCT customer_id) AS unique_customers
FROM enriched GROUP BY 1, 2
"""

PRODUCT_PERFORMANCE_SQL = f"""
WITH {ENRICHED_SQL}
SELECT product_name, {MONTH_SQL} AS sales_month,
       CAST(sum(total_cost) AS DECIMAL(18,2)) AS total_sales,
       CAST(sum(quantity) AS BIGINT) AS total_quantity, count(*) AS transaction_count,
       {half_up_sql("sum(price)", "count(price)")} AS avg_price
FROM enriched GROUP BY 1, 2
"""

SALES_DETAIL_MART_SQL = f"""
WITH {ENRICHED_SQL}
SELECT store_id, {MONTH_SQL} AS sales_month, sales_person_id, total_cost, store_manager_name
FROM enriched
"""

# --- checks ------------------------------------------------------------------


def foreign_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Stored sales referring to a customer, store or product that does not exist."""
    return checks.foreign_key_check(sale_facts(spark, folder), dimensions(spark, folder))


def dimension_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Null or repeated keys in the sales and dimension tables."""
    return checks.dimension_key_check(sale_facts(spark, folder), dimensions(spark, folder))


def line_total_check(spark: SparkSession, folder: str) -> DataFrame:
    """Stored sales whose total is not price times quantity in cents."""
    return checks.line_total_check(sale_facts(spark, folder))


def sales_without_reloads(spark: SparkSession, folder: str) -> DataFrame:
    """Stored sales with re-loaded copies removed, keeping each earliest load."""
    return checks.without_reloads(sale_facts(spark, folder))


def duplicate_sale_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Sales stored more than once, with copy counts and id range."""
    return checks.duplicate_sale_rows(sale_facts(spark, folder))


FOREIGN_KEY_CHECK_SQL = """
SELECT id, 'customer_id' AS fk_column, CAST(customer_id AS VARCHAR) AS fk_value FROM sale_facts s
WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shoppers c WHERE c.id = s.customer_id)
UNION ALL
SELECT id, 'store_id', CAST(store_id AS VARCHAR) FROM sale_facts s
WHERE store_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shops t WHERE t.id = s.store_id)
UNION ALL
SELECT id, 'product_name', product_name FROM sale_facts s
WHERE product_name IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM products p WHERE p.name = s.product_name)
"""


def _repeated_sql(table: str, column: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS key_column, "
        f"CAST({column} AS VARCHAR) AS key_value, count(*) AS row_count FROM {table} "
        f"GROUP BY {column} HAVING {column} IS NULL OR count(*) > 1"
    )


DIMENSION_KEY_CHECK_SQL = "\nUNION ALL\n".join(
    _repeated_sql(t, c)
    for t, c in [
        ("sale_facts", "id"),
        ("shoppers", "id"),
        ("shops", "id"),
        ("products", "id"),
        ("products", "name"),
    ]
)

LINE_TOTAL_CHECK_SQL = """
SELECT id, price, quantity, total_cost, expected_total,
       CAST(total_cost - expected_total AS DECIMAL(18,2)) AS difference
FROM (SELECT id, price, quantity, total_cost,
             CAST(price * quantity AS DECIMAL(18,2)) AS expected_total
      FROM sale_facts
      WHERE price IS NOT NULL AND quantity IS NOT NULL AND total_cost IS NOT NULL) t
WHERE total_cost <> expected_total
"""

DUPLICATE_SALE_ROWS_SQL = """
SELECT customer_id, store_id, product_name, sales_date, sales_person_id, price, quantity,
       total_cost, count(*) AS copies, min(id) AS first_id, max(id) AS last_id
FROM sale_facts
GROUP BY customer_id, store_id, product_name, sales_date, sales_person_id, price, quantity,
         total_cost
HAVING count(*) > 1
"""

SALES_WITHOUT_RELOADS_SQL = """
SELECT id, customer_id, store_id, product_name, sales_date, sales_person_id, price, quantity,
       total_cost, created_date, source_file
FROM (SELECT *, min(created_date) OVER (
          PARTITION BY customer_id, store_id, product_name, sales_date, sales_person_id, price,
                       quantity, total_cost, source_file) AS first_load
      FROM sale_facts) t
WHERE created_date = first_load
"""

STORE_CUSTOMER_RETENTION_SQL = """
WITH visits AS (
    SELECT DISTINCT store_id, CAST(date_trunc('month', sales_date) AS DATE) AS m, customer_id
    FROM sale_facts
    WHERE store_id IS NOT NULL AND customer_id IS NOT NULL AND sales_date IS NOT NULL)
SELECT a.store_id, strftime(a.m, '%Y-%m') AS sales_month, count(*) AS customers,
       count(b.customer_id) AS returning_customers,
       count(b.customer_id) / count(*) AS returning_share
FROM visits a
LEFT JOIN visits b
  ON b.store_id = a.store_id AND b.customer_id = a.customer_id
 AND b.m = CAST(a.m + INTERVAL 1 MONTH AS DATE)
GROUP BY a.store_id, a.m
"""
