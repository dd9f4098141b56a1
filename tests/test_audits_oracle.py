"""Audit queries equal their reference SQL run by DuckDB."""

from __future__ import annotations

import os

import pytest

from salesmart.plans import audits as q
from tests.compare import assert_same

CASES = [
    (q.unmatched_product_names, q.UNMATCHED_PRODUCT_NAMES_SQL),
    (q.monthly_sales_restatement, q.MONTHLY_SALES_RESTATEMENT_SQL),
    (q.ledger_landing_audit, q.LEDGER_LANDING_AUDIT_SQL),
    (q.landing_file_duplicates, q.LANDING_FILE_DUPLICATES_SQL),
    (q.landing_changes, q.LANDING_CHANGES_SQL),
    (q.repeated_sales_of_load, q.REPEATED_SALES_OF_LOAD_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, query, sql, tables):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    assert assert_same(query(spark, folder), folder, sql) > 0
