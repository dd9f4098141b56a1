"""Marts whose customers are too many to broadcast: same rows, and no sort of the sales."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from salesmart import session
from salesmart.plans import marts

QUERIES = [
    marts.join_customer,
    marts.foreign_key_check,
    marts.product_performance,
    marts.store_performance,
    marts.store_monthly_sales,
    marts.store_performance_approx,
    marts.sales_detail_mart,
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_sales_stream_past_a_large_dimension(spark, small_dir, monkeypatch, query):
    expected = Counter(map(tuple, query(spark, small_dir).collect()))
    monkeypatch.setattr(session, "BROADCAST_BYTE_LIMIT", 0)
    found = query(spark, small_dir)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
    assert Counter(map(tuple, found.collect())) == expected


def test_estimates_take_registers_only_for_the_stores_of_their_task(spark, small_dir):
    plan = marts.store_performance_approx(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    # The plan lists the last step first.
    assert plan.index("partial_approx_count_distinct") < plan.index("hashpartitioning(store_id")
