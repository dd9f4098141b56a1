"""Streaming marts and ingest, after a stop and restart, equal the batch results."""

from __future__ import annotations

import os

import pytest

from salesmart.plans import streams as st
from tests.compare import assert_same

CASES = [
    (st.monthly_marts_stream, st.MONTHLY_MARTS_STREAM_SQL),
    (st.store_customers_stream, st.STORE_CUSTOMERS_STREAM_SQL),
    (st.landing_stream_ingest, st.LANDING_STREAM_INGEST_SQL),
    (st.landing_pieces_stream, st.LANDING_PIECES_STREAM_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_matches_reference_sql(spark, mid_dir, query, sql):
    assert_same(query(spark, mid_dir), mid_dir, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_matches_reference_sql_on_odd_rows(spark, query, sql):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same(query(spark, odd), odd, sql)
