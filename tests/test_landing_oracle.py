"""Landing-zone queries equal their reference SQL run by DuckDB."""

from __future__ import annotations

import os

import pytest

from salesmart.plans import landing as q
from tests.compare import assert_same

CASES = [
    (q.file_inventory, q.FILE_INVENTORY_SQL),
    (q.landing_file_split, q.LANDING_FILE_SPLIT_SQL),
    (q.csv_readable, q.CSV_READABLE_SQL),
    (q.header_check, q.HEADER_CHECK_SQL),
    (q.landing_null_counts, q.LANDING_NULL_COUNTS_SQL),
    (q.landing_numeric_check, q.LANDING_NUMERIC_CHECK_SQL),
    (q.file_verdict, q.FILE_VERDICT_SQL),
    (q.quarantine_manifest, q.QUARANTINE_MANIFEST_SQL),
    (q.landing_repeated_lines, q.LANDING_REPEATED_LINES_SQL),
    (q.csv_scan_multi, q.CSV_SCAN_MULTI_SQL),
    (q.csv_scan_typed, q.CSV_SCAN_TYPED_SQL),
    (q.conform_sales_types, q.CONFORM_SALES_TYPES_SQL),
    (q.assign_sale_ids, q.ASSIGN_SALE_IDS_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_matches_reference_sql(spark, mid_dir, query, sql):
    assert_same(query(spark, mid_dir), mid_dir, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_matches_reference_sql_on_odd_rows(spark, query, sql):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same(query(spark, odd), odd, sql)
