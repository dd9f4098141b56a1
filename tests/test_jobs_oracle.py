"""End-to-end jobs publish what their reference SQL states."""

from __future__ import annotations

import os

import pytest

from salesmart.plans import jobs as jq
from tests.compare import assert_same

CASES = [
    (jq.lifetime_marts_job, jq.LIFETIME_MARTS_JOB_SQL),
    (jq.monthly_marts_job, jq.MONTHLY_MARTS_JOB_SQL),
    (jq.monthly_mart_incremental_refresh, jq.MONTHLY_MART_INCREMENTAL_REFRESH_SQL),
    (jq.mart_verification_job, jq.MART_VERIFICATION_JOB_SQL),
    (jq.landing_to_marts_job, jq.LANDING_TO_MARTS_JOB_SQL),
    (jq.monthly_marts_publish_job, jq.MONTHLY_MARTS_PUBLISH_JOB_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_matches_reference_sql(spark, mid_dir, query, sql):
    assert_same(query(spark, mid_dir), mid_dir, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_matches_reference_sql_on_odd_rows(spark, query, sql):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same(query(spark, odd), odd, sql)
