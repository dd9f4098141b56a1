"""Stores that several runs share, or that a failed run must leave as they were."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F
from salesmart.plans import jobs, marts, storage
from salesmart.schemas import LEDGER_SCHEMA, SALE_FACTS_SCHEMA


def test_empty_tables_load_into_a_database(spark, tmp_path):
    spark.createDataFrame([], SALE_FACTS_SCHEMA).write.parquet(str(tmp_path / "sale_facts.parquet"))
    spark.createDataFrame([], LEDGER_SCHEMA).write.parquet(str(tmp_path / "file_ledger.parquet"))
    for query in (
        storage.database_create_and_load, storage.ledger_database_read, jobs.monthly_marts_publish_job,
        jobs.monthly_marts_job, jobs.store_customers_by_period,
    ):
        assert query(spark, str(tmp_path)).count() == 0


def test_customers_are_estimated_from_stored_summaries(spark, mid_dir, tmp_path):
    found = jobs.store_customers_by_period(spark, mid_dir, str(tmp_path))
    # With the summaries in place the sales are not needed any more.
    again = jobs.store_customers_by_period(spark, "/no/such/folder", str(tmp_path))
    assert sorted(found.collect(), key=str) == sorted(again.collect(), key=str)
    sales = marts.sale_facts(spark, mid_dir).where("sales_date IS NOT NULL")
    exact = {}
    for kind, period in {"month": "date_format(sales_date, 'yyyy-MM')", "year": "string(year(sales_date))",
                         "quarter": "concat(year(sales_date), '-Q', quarter(sales_date))"}.items():
        grouped = sales.groupBy("store_id", F.expr(period).alias("p")).agg(F.count("*"), F.count_distinct("customer_id"))
        exact |= {(r[0], kind, r[1]): (r[2], r[3]) for r in grouped.collect()}
    rows = {tuple(r)[:3]: tuple(r)[3:] for r in found.collect()}
    assert rows.keys() == exact.keys()
    assert all(n == exact[k][0] and abs(c - exact[k][1]) <= max(2, 0.05 * exact[k][1]) for k, (n, c) in rows.items())
