"""Sales are compared with large parent tables by their different keys, without being moved."""

from __future__ import annotations

from salesmart import session
from salesmart.operators.joins import mark_unknown
from salesmart.plans import warehouse
from tests.compare import assert_same


def test_sales_are_not_moved_for_a_large_parent(spark, monkeypatch):
    # Room for ten keys: the parent is too large to broadcast, the unknown keys are not.
    monkeypatch.setattr(session, "BROADCAST_BYTE_LIMIT", 80)
    fact = spark.createDataFrame([(1, 5), (2, 5), (3, 500), (4, None), (5, 501)], "n long, k long")
    marked = mark_unknown(fact, spark.range(100), "k", "unknown")
    assert "hashpartitioning" not in marked._jdf.queryExecution().executedPlan().toString()
    assert {r["n"]: r["unknown"] for r in marked.collect()} == {1: False, 2: False, 3: True, 4: False, 5: True}


def test_warehouse_of_many_customers(spark, small_dir, monkeypatch):
    # Fewer keys than there are customers fit a broadcast.
    monkeypatch.setattr(session, "BROADCAST_BYTE_LIMIT", 1600)
    assert spark.read.parquet(f"{small_dir}/shoppers.parquet").count() > 200
    built = warehouse.warehouse_build_job(spark, small_dir)
    assert assert_same(built, small_dir, warehouse.WAREHOUSE_BUILD_JOB_SQL) > 0
