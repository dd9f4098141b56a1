"""Every mart, join and check equals its reference SQL run by DuckDB."""

from __future__ import annotations

import pytest

from salesmart.plans import marts as q
from tests.compare import assert_same

CASES = [
    (q.join_customer, q.JOIN_CUSTOMER_SQL),
    (q.join_store, q.JOIN_STORE_SQL),
    (q.join_product, q.JOIN_PRODUCT_SQL),
    (q.enrich_sales, q.ENRICH_SALES_SQL),
    (q.dimension_load, q.DIMENSION_LOAD_SQL),
    (q.customer_purchases, q.CUSTOMER_PURCHASES_SQL),
    (q.sales_commission, q.SALES_COMMISSION_SQL),
    (q.customer_monthly_purchases, q.CUSTOMER_MONTHLY_PURCHASES_SQL),
    (q.salesperson_monthly_sales, q.SALESPERSON_MONTHLY_SALES_SQL),
    (q.salesperson_monthly_commission, q.SALESPERSON_MONTHLY_COMMISSION_SQL),
    (q.top_customers_lifetime, q.TOP_CUSTOMERS_LIFETIME_SQL),
    (q.mart_preview, q.MART_PREVIEW_SQL),
    (q.stage_row_counts, q.STAGE_ROW_COUNTS_SQL),
    (q.mart_reconciliation, q.MART_RECONCILIATION_SQL),
    (q.customer_monthly_mart, q.CUSTOMER_MONTHLY_MART_SQL),
    (q.customer_lifetime_mart, q.CUSTOMER_LIFETIME_MART_SQL),
    (q.store_monthly_sales, q.STORE_MONTHLY_SALES_SQL),
    (q.store_performance, q.STORE_PERFORMANCE_SQL),
    (q.product_performance, q.PRODUCT_PERFORMANCE_SQL),
    (q.sales_detail_mart, q.SALES_DETAIL_MART_SQL),
    (q.foreign_key_check, q.FOREIGN_KEY_CHECK_SQL),
    (q.dimension_key_check, q.DIMENSION_KEY_CHECK_SQL),
    (q.line_total_check, q.LINE_TOTAL_CHECK_SQL),
    (q.duplicate_sale_rows, q.DUPLICATE_SALE_ROWS_SQL),
    (q.store_customer_retention, q.STORE_CUSTOMER_RETENTION_SQL),
    (q.sales_without_reloads, q.SALES_WITHOUT_RELOADS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, mid_dir, query, sql):
    assert_same(query(spark, mid_dir), mid_dir, sql)


ODD = CASES[5:15] + CASES[-2:]


@pytest.mark.parametrize("query,sql", ODD, ids=[c[0].__name__ for c in ODD])
def test_matches_reference_sql_on_odd_rows(spark, query, sql):
    import os

    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same(query(spark, odd), odd, sql)
