"""Laws for queries whose results SQL cannot state exactly, and plan shapes."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from salesmart.operators import protect
from salesmart.plans import jobs, landing, marts, storage
from salesmart.sources.tables import read_table, sale_facts


def test_approximate_distinct_customers_within_budget(spark, mid_dir):
    approx = marts.store_performance_approx(spark, mid_dir)
    exact = marts.store_performance(spark, mid_dir)
    keys = ["store_id", "sales_month"]
    joined = approx.join(exact, [approx[k].eqNullSafe(exact[k]) for k in keys])
    rows = joined.select(
        approx["unique_customers_approx"].alias("a"), exact["unique_customers"].alias("e"),
        (approx["total_sales"] == exact["total_sales"]).alias("same_sales"),
        (approx["transaction_count"] == exact["transaction_count"]).alias("same_count"),
    ).collect()
    assert len(rows) == exact.count() == approx.count()
    for r in rows:
        assert abs(r["a"] - r["e"]) <= max(0.1 * r["e"], 2)
        assert r["same_count"] and r["same_sales"] is not False


def test_encryption_laws(spark, small_dir):
    key = bytes(range(32))  # a made-up key for the test
    keys = protect.key_frame(spark, key)
    once = storage.shopper_email_encrypt(spark, small_dir, key)
    again = storage.shopper_email_encrypt(spark, small_dir, key)
    shoppers = read_table(spark, small_dir, "shoppers").select("id", "email")
    rows = (
        once.join(again.withColumnRenamed("email_encrypted", "again"), "id")
        .join(shoppers, "id")
        .select(
            "email",
            F.octet_length("email").alias("n"),
            F.octet_length("email_encrypted").alias("c"),
            protect.decrypt(F.col("email_encrypted"), keys).alias("back"),
            (F.col("email_encrypted") == F.col("again")).alias("same"),
        )
        .collect()
    )
    assert rows
    for r in rows:
        if r["email"] is None:
            assert r["c"] is None and r["back"] is None
        else:
            assert r["c"] == r["n"] + 28
            assert r["back"] == r["email"]
            assert r["same"] is False


def test_key_stays_out_of_the_plan(spark, small_dir):
    key = b"K" * 32  # a made-up key for the test
    df = storage.shopper_email_encrypt(spark, small_dir, key)
    plan = df._jdf.queryExecution().toString()
    assert "KKKKKKKK" not in plan and key.hex() not in plan.lower()


def test_decrypt_with_wrong_key_or_tampering_gives_null(spark, small_dir):
    out = storage.shopper_email_decrypt(spark, small_dir)
    shoppers = read_table(spark, small_dir, "shoppers").select("id", F.col("email").alias("stored"))
    rows = out.join(shoppers, "id").collect()
    assert rows
    assert all(r["email"] == r["stored"] for r in rows)
    assert all(r["wrong_key_email"] is None and r["tampered_email"] is None for r in rows)


def test_generated_sales_follow_their_ranges_and_seed(spark, small_dir):
    end = dt.date(2025, 6, 30)
    a = jobs.sales_generation_job(spark, small_dir, n=500, seed=3, end_date=end)
    b = jobs.sales_generation_job(spark, small_dir, n=500, seed=3, end_date=end)
    assert sorted(a.collect()) == sorted(b.collect())
    rows = a.collect()
    assert sorted(r["row_id"] for r in rows) == list(range(500))
    customers = {r[0] for r in read_table(spark, small_dir, "shoppers").select("id").collect()}
    stores = {r[0] for r in read_table(spark, small_dir, "shops").select("id").collect()}
    products = {r[0] for r in read_table(spark, small_dir, "products").select("name").collect()}
    for r in rows:
        assert r["customer_id"] in customers and r["store_id"] in stores
        assert r["product_name"] in products
        assert 1 <= r["sales_person_id"] <= 9 and 1 <= r["quantity"] <= 9
        assert end - dt.timedelta(days=90) <= r["sales_date"] <= end
        assert 10 <= r["price"] <= 200
        assert r["total_cost"] == (r["price"] * r["quantity"]).quantize(r["price"])
    assert len({r["sales_date"] for r in rows}) > 30


def test_warehouse_load_accounts_for_every_line(spark, mid_dir, tmp_path):
    target = str(tmp_path / "load")
    run = dt.datetime(2025, 12, 1, tzinfo=dt.timezone.utc)
    loaded = jobs.warehouse_load_job(spark, mid_dir, target, run)
    unfit = spark.read.parquet(f"{target}/unfit_lines")
    lines = landing.csv_scan_multi(spark, mid_dir)
    assert loaded.count() + unfit.count() == lines.count()
    top = sale_facts(spark, mid_dir).agg(F.max("id")).first()[0]
    ids = loaded.agg(F.min("id"), F.count("id"), F.count_distinct("id")).first()
    assert ids[0] > top and ids[1] == ids[2] == loaded.count()
    assert loaded.where(F.col("created_date") != F.lit(run)).count() == 0
    assert loaded.where(F.col("source_file").isNull()).count() == 0


def test_inferred_types_follow_the_values(spark, mid_dir):
    df = landing.csv_scan_inferred(spark, mid_dir)
    assert df.count() == landing.csv_scan_multi(spark, mid_dir).count()
    types = dict(df.dtypes)
    assert types["product_name"] == "string"
    assert set(types) >= {"customer_id", "price", "sales_date"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_mart_plans_stay_in_the_jvm_and_avoid_cartesian_products(spark, mid_dir):
    for query in (marts.customer_monthly_mart, marts.store_performance, marts.product_performance,
                  marts.foreign_key_check, landing.file_verdict, landing.csv_scan_typed):
        plan = _plan(query(spark, mid_dir))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_scans_read_only_the_columns_they_need(spark, mid_dir):
    plan = _plan(marts.salesperson_monthly_sales(spark, mid_dir))
    schema_line = next(x for x in plan.splitlines() if "ReadSchema" in x)
    read = schema_line.split("ReadSchema:")[1]
    assert "total_cost" in read and "sales_date" in read
    assert "product_name" not in read and "created_date" not in read



def plan_text(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("simple"))


def test_join_to_a_large_dimension_reads_the_fact_once(spark, mid_dir):
    from salesmart.operators.joins import dimension_join

    sales = sale_facts(spark, mid_dir).select("id", "customer_id", "total_cost")
    customers = read_table(spark, mid_dir, "shoppers").select(
        F.col("id").alias("customer_id"), "name")
    for how in ("inner", "left_semi", "left_anti"):
        split = dimension_join(sales, customers, "customer_id", how, max_rows=0)
        assert plan_text(split).count("sale_facts.parquet") == 1
        plain = sales.join(customers, "customer_id", how)
        assert Counter(map(tuple, split.collect())) == Counter(map(tuple, plain.collect()))


def test_references_are_checked_in_one_scan_of_the_sales(spark, mid_dir):
    report = marts.foreign_key_check(spark, mid_dir)
    assert plan_text(report).count("sale_facts.parquet") == 1


def test_refresh_reads_only_the_dates_of_touched_months(spark, small_dir):
    touched = jobs.sales_in_months(
        sale_facts(spark, small_dir), [dt.date(2025, 3, 1), dt.date(2025, 4, 1)])
    assert "GreaterThanOrEqual(sales_date,2025-03-01)" in plan_text(touched)
    assert "LessThan(sales_date,2025-05-01)" in plan_text(touched)


def test_csv_export_twice_leaves_one_copy(spark, small_dir, tmp_path):
    target = str(tmp_path / "sales")
    once = storage.sales_csv_export(spark, small_dir, target).count()
    twice = storage.sales_csv_export(spark, small_dir, target).count()
    assert once == twice == sale_facts(spark, small_dir).count()


def test_monthly_job_rerun_replaces_its_own_rows(spark, small_dir, tmp_path):
    target = str(tmp_path / "monthly")
    first = jobs.monthly_marts_job(spark, small_dir, target, run_id="r1").count()
    jobs.monthly_marts_job(spark, small_dir, target, run_id="r1")
    jobs.monthly_marts_job(spark, small_dir, target, run_id="r2")
    table = spark.read.parquet(f"{target}/customer_monthly_purchases")
    assert table.count() == 2 * first
    assert table.where("run_id = 'r1'").count() == first


def test_empty_sales_give_zero_counts_and_no_monthly_output(spark, tmp_path):
    from salesmart.schemas import SALE_FACTS_SCHEMA

    folder = tmp_path / "tables"
    spark.createDataFrame([], SALE_FACTS_SCHEMA).write.parquet(str(folder / "sale_facts.parquet"))
    counts = {r["stage"]: r["row_count"]
              for r in marts.stage_row_counts(spark, str(folder)).collect()}
    assert counts == {"input": 0, "customer_monthly": 0, "salesperson_monthly": 0}
    target = tmp_path / "monthly"
    assert jobs.monthly_marts_job(spark, str(folder), str(target)).count() == 0
    assert not target.exists()


def test_refresh_rewrites_only_touched_months(spark, small_dir, tmp_path):
    target = str(tmp_path / "mart")
    cutoff = dt.datetime(2025, 4, 1, tzinfo=dt.timezone.utc)
    full = jobs.monthly_mart_incremental_refresh(spark, small_dir, target, cutoff)
    expected = marts.customer_monthly_purchases(spark, small_dir)
    assert Counter(map(tuple, full.collect())) == Counter(map(tuple, expected.collect()))
    sales = sale_facts(spark, small_dir)
    touched = {r[0] for r in jobs.refresh_touched_months(sales, target, cutoff).collect()}
    late = sales.where(F.col("created_date") >= F.lit(cutoff)).where(
        F.col("sales_date") < F.lit(dt.date(2025, 1, 1))).count()
    assert touched and (late == 0 or any(m < "2025-01" for m in touched if m))


def test_enriched_marts_aggregate_before_their_shuffle(spark, mid_dir):
    import re

    for query in (marts.customer_monthly_mart, marts.store_monthly_sales,
                  marts.product_performance):
        df = query(spark, mid_dir)
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" not in plan
        lines = plan.splitlines()
        exchanges = [i for i, x in enumerate(lines) if re.search(r"Exchange hashpartitioning", x)]
        assert exchanges
        below = "\n".join(lines[exchanges[0]:])
        assert "HashAggregate" in below and "partial_" in below
