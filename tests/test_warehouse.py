"""Warehouse jobs equal their reference SQL, and may be repeated."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from salesmart.operators import marts
from salesmart.plans import jobs
from salesmart.plans import warehouse as q
from salesmart.schemas import SALE_FACTS_SCHEMA
from salesmart.sinks import catalog
from tests.compare import assert_same, normalise

CASES = [
    (q.landed_csv_lifetime_job, q.LANDED_CSV_LIFETIME_JOB_SQL),
    (q.landed_csv_monthly_job, q.LANDED_CSV_MONTHLY_JOB_SQL),
    (q.warehouse_build_job, q.WAREHOUSE_BUILD_JOB_SQL),
    (q.warehouse_publish_job, q.WAREHOUSE_PUBLISH_JOB_SQL),
    (q.incremental_sales_load_job, q.INCREMENTAL_SALES_LOAD_JOB_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, query, sql, tables):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    assert assert_same(query(spark, folder), folder, sql) > 0


def test_generated_sales_become_lifetime_marts(spark, small_dir, tmp_path):
    landed = str(tmp_path / "landed")
    made = jobs.sales_generation_job(spark, small_dir, landed, n=500)
    mart = q.landed_csv_lifetime_job(spark, small_dir, str(tmp_path / "marts"), landed)
    want = made.groupBy("customer_id").agg({"total_cost": "sum", "*": "count"}).collect()
    assert normalise((r["customer_id"], r["total_purchases"], r["purchase_count"])
                     for r in mart.collect()) == normalise(
        (r["customer_id"], r["sum(total_cost)"], r["count(1)"]) for r in want)


def test_a_failed_version_leaves_the_one_before_in_force(spark, small_dir, tmp_path):
    q.warehouse_publish_job(spark, small_dir, "shop", str(tmp_path), loaded_before=[None])
    root, built = str(tmp_path / "databases"), next(p.parent for p in tmp_path.glob("*/customer"))
    with pytest.raises(Exception, match="(?i)path"):
        catalog.publish_version(spark, "shop", {"customer": f"{built}/customer", "sales": f"{built}/missing"}, root)
    try:
        assert catalog.use_current(spark, "shop") == "shop_v1"
        joined = spark.sql("SELECT count(*) FROM sales s JOIN customer c ON s.customer_id = c.id").first()[0]
        assert joined == spark.table("sales").count() > 0
        assert catalog.publish_version(spark, "shop", {"customer": f"{built}/customer"}, root) == 3
        assert catalog.version_in_force(spark, "shop") == 3 and spark.table("shop_v1.sales").count() == joined
    finally:
        spark.catalog.setCurrentDatabase("default")


EARLY, LATE = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc), dt.datetime(2025, 5, 1, tzinfo=dt.timezone.utc)


def odd_tables(spark, folder) -> str:
    """Made-up tables with repeated ids, nulls, long names, and sales of unknown customers and stores."""
    people = [(1, "Ann", None, EARLY), (1, "Ann", None, EARLY), (2, "x" * 256, "b@example.org", LATE)]
    shops = [(7, "North", "Hill", "Bo", EARLY), (8, "South", "y" * 256, None, EARLY)]
    sale = (1, 7, "tea", dt.date(2024, 4, 2), 5, Decimal("1.50"), 2, Decimal("3.00"))
    sales = [(1, *sale, EARLY, "a.csv"), (1, *sale, EARLY, "a.csv"), (2, *sale, LATE, None), (3, *sale, None, "a.csv")]
    changes = [{0: 2}, {0: 9}, {1: 8}, {2: None}, {2: "z" * 256}, {3: None}, {7: None}, {0: None, 1: None}]
    for n, changed in enumerate(changes, 10):
        row = [changed.get(i, v) for i, v in enumerate(sale)]
        sales.append((n, *row, EARLY if n % 2 else LATE, "b.csv"))
    loaded = "created_date timestamp"
    for name, rows, schema in (
        ("shoppers", people, f"id long, name string, email string, {loaded}"),
        ("shops", shops, f"id long, name string, location string, store_manager_name string, {loaded}"),
        ("products", [], f"id long, name string, price decimal(10,2), {loaded}"),
        ("sale_facts", sales, SALE_FACTS_SCHEMA),
    ):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_versions_published_together_check_rows_once(spark, tmp_path, monkeypatch):
    folder, cut = odd_tables(spark, tmp_path / "tables"), dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)

    def version(name, number):
        tables = {t: spark.table(f"{name}_v{number}.{t}") for t in ("customer", "store", "product", "sales", *q.MART_AMOUNTS)}
        beside = os.path.dirname(os.path.dirname(tables["sales"].inputFiles()[0]))
        tables["refused"] = spark.read.parquet(f"{beside}/refused_rows")
        return {t: (df.columns, normalise(map(tuple, df.collect()))) for t, df in tables.items()}

    q.warehouse_publish_job(spark, folder, "early_alone", str(tmp_path / "a"), [cut])
    q.warehouse_publish_job(spark, folder, "all_alone", str(tmp_path / "b"), [None])
    checks, rule = [], q.rules.sale_rows
    monkeypatch.setattr(q.rules, "sale_rows", lambda *a: checks.append(a) or rule(*a))
    found = q.warehouse_publish_job(spark, folder, "both", str(tmp_path / "c"), [cut, None, cut])
    assert len(checks) == 1
    early, whole = version("early_alone", 1), version("all_alone", 1)
    assert [version("both", n) for n in (1, 2, 3)] == [early, whole, early]
    assert sum(early["sales"][1].values()) == 2 and sum(whole["sales"][1].values()) == 4
    assert sum(early["refused"][1].values()) == 6 and sum(whole["refused"][1].values()) == 10
    assert {(r[0], r[2]) for r in found.collect() if r[1] == "sales"} == {(1, 2), (2, 4), (3, 2)}


@pytest.mark.parametrize("empty", [False, True])
def test_a_build_counts_rows_while_writing_them(spark, tmp_path, empty):
    folder, out = odd_tables(spark, tmp_path / "tables"), str(tmp_path / "out")
    if empty:
        spark.createDataFrame([], SALE_FACTS_SCHEMA).write.mode("overwrite").parquet(f"{folder}/sale_facts.parquet")
    built = q.warehouse_build_job(spark, folder, out)
    # The stored tables are not read again for their totals.
    assert not built.inputFiles()
    refused = [r["table_name"] for r in spark.read.parquet(f"{out}/refused_rows").collect()]
    want = []
    for table in ("customer", "store", "product", "sales", *q.MART_AMOUNTS):
        rows = spark.read.parquet(f"{out}/{table}").collect()
        costs = [r[q.AMOUNTS[table]] for r in rows] if table in q.AMOUNTS else []
        want.append((table, len(rows), refused.count(table), sum(costs) if costs else None))
    assert normalise(map(tuple, built.collect())) == normalise(want)
    assert want[3] == (("sales", 0, 0, None) if empty else ("sales", 4, 8, Decimal("12.00")))
