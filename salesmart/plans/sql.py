"""Building blocks for the reference SQL kept beside each query.

The reference SQL states, in DuckDB's dialect, what a query returns over the
stored tables registered as views under their own names.  Tests run it and
compare with the Spark result.
"""

from __future__ import annotations


def half_up_sql(total: str, count: str) -> str:
    """``total / count`` rounded half up (away from zero) to cents, as decimal(18,2).

    Computed in integer cents so it is exact for any count.
    """
    cents = f"CAST(({total}) * 100 AS HUGEINT)"
    return (
        f"CAST(CAST(CASE WHEN ({count}) = 0 OR ({total}) IS NULL THEN NULL "
        f"ELSE sign({cents}) * ((2 * abs({cents}) + ({count})) // (2 * ({count}))) END "
        f"AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2))"
    )


def commission_sql(total: str) -> str:
    """Five percent of ``total``, half up to cents: total / 20."""
    return half_up_sql(total, "20")


MONTH_SQL = "strftime(sales_date, '%Y-%m')"

ENRICHED_SQL = """
enriched AS (
    SELECT s.id, s.customer_id, s.store_id, s.product_name, s.sales_date,
           s.sales_person_id, s.price, s.quantity, s.total_cost,
           c.name AS customer_name, st.name AS store_name, st.location AS store_location,
           st.store_manager_name, p.id AS product_id, p.price AS product_price
    FROM sale_facts s
    JOIN shoppers c ON s.customer_id = c.id
    JOIN shops st ON s.store_id = st.id
    JOIN products p ON s.product_name = p.name
)
"""
