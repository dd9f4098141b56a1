"""Merged, salvaged and paid sales, product pairs and missing days: against DuckDB running
their reference SQL, and over repeated runs."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from salesmart.plans import corrections, insights, marts
from salesmart.plans.jobs import warehouse_sales
from salesmart.schemas import SALE_FACTS_SCHEMA
from tests.compare import assert_same

CASES = [
    (corrections.resent_sales_merge_job, corrections.RESENT_SALES_MERGE_JOB_SQL),
    (corrections.rejected_file_salvage_job, corrections.REJECTED_FILE_SALVAGE_JOB_SQL),
    (insights.incentive_payout_job, insights.INCENTIVE_PAYOUT_JOB_SQL),
    (insights.product_affinity, insights.PRODUCT_AFFINITY_SQL),
    (insights.missing_sales_days, insights.MISSING_SALES_DAYS_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, query, sql, tables):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    assert assert_same(query(spark, folder), folder, sql) > 0


def test_merged_sales_feed_the_marts(spark, small_dir, scratch):
    merged = corrections.resent_sales_merge_job(spark, small_dir, scratch)
    counted = marts.customer_purchases(spark, scratch).agg({"purchase_count": "sum"}).first()[0]
    assert counted == merged.count() > 0


def test_salvaged_lines_are_loaded_once(spark, small_dir, scratch):
    stored = marts.sale_facts(spark, small_dir).count()
    lines = corrections.rejected_file_salvage_job(spark, small_dir, scratch)
    sound = lines.where("size(bad_columns) = 0").count()
    assert spark.read.parquet(f"{scratch}/bad_lines").count() == lines.count() - sound > 0
    for _ in range(2):
        sales = warehouse_sales(spark, small_dir, scratch)
        assert sales.count() == stored + sound
        assert sales.select("id").distinct().count() == stored + sound
        corrections.rejected_file_salvage_job(spark, small_dir, scratch)


def _sale(number: int, day: dt.date | None, loaded: dt.date, cost: str, file: str | None = "a.csv"):
    stamp = dt.datetime(loaded.year, loaded.month, loaded.day, tzinfo=dt.timezone.utc)
    return (number, 1, 1, "tea", day, 7, Decimal(cost), 1, Decimal(cost), stamp, file)


def test_paid_months_stay_and_late_sales_are_paid_once(spark, scratch):
    # Sales made up for the test.
    may, june = dt.date(2024, 5, 3), dt.date(2024, 6, 2)
    first = [_sale(1, may, may, "10.10"), _sale(2, None, may, "5.00", None)]
    later = [
        _sale(3, may, june, "10.10"),  # loaded again
        _sale(4, None, june, "5.00", None),  # loaded again, from no known file
        _sale(5, may, june, "30.00"),  # late
        _sale(6, june, june, "4.00", "b.csv"),
    ]
    target = f"{scratch}/payouts"
    for rows in (first, first + later, first + later):
        spark.createDataFrame(rows, SALE_FACTS_SCHEMA).write.mode("overwrite").parquet(
            f"{scratch}/sale_facts.parquet"
        )
        paid = insights.incentive_payout_job(spark, scratch, target)
        got = {r["payout_month"]: tuple(map(str, r[2:])) for r in paid.collect()}
        assert got["2024-05"] == ("2", "10.10", "5.00", "0.76")
    assert got["2024-06"] == ("2", "4.00", "30.00", "1.70")
    assert len(got) == 2


@pytest.mark.parametrize("query", [c[0] for c in CASES[2:]], ids=[c[0].__name__ for c in CASES[2:]])
def test_no_sales_give_no_rows(spark, scratch, query):
    spark.createDataFrame([], SALE_FACTS_SCHEMA).write.parquet(f"{scratch}/sale_facts.parquet")
    assert query(spark, scratch).count() == 0
