"""CSV splitting, repeated loads and ledger verdicts on small tables with known answers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from salesmart.functions.csvtext import split_fields
from salesmart.operators import checks
from salesmart.plans import jobs
from salesmart.sources.tables import sale_facts

EARLY = dt.datetime(2025, 1, 1)
LATE = dt.datetime(2025, 1, 9)


def fields(spark, *texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    return [r[0] for r in df.orderBy("i").select(split_fields(F.col("text"))).collect()]


def test_empty_first_fields_keep_their_place(spark):
    assert fields(spark, ",a,b", ",,a", "", "a,", '"",b', ',"x,y",z\r') == [
        ["", "a", "b"], ["", "", "a"], [""], ["a", ""], ["", "b"], ["", "x,y", "z"],
    ]


def test_very_long_quoted_fields_split(spark):
    long = "x," * 100_000
    assert fields(spark, f'a,"{long}",b', f'"{long}""q"') == [["a", long, "b"], [f'{long}"q']]


def test_only_later_loads_are_removed(spark, small_dir):
    schema = sale_facts(spark, small_dir).select(
        "id", "customer_id", "store_id", "product_name", "sales_date", "sales_person_id", "price",
        "quantity", "total_cost", "created_date", "source_file",
    ).schema
    sale = (1, 101, None, dt.date(2024, 5, 1), 10101, None, 2, None)
    rows = [(1, *sale, EARLY, "a.csv"), (2, *sale, EARLY, "a.csv"), (3, *sale, LATE, "a.csv"),
            (4, *sale, LATE, "b.csv")]
    kept = checks.without_reloads(spark.createDataFrame(rows, schema))
    assert sorted(r["id"] for r in kept.collect()) == [1, 2, 4]


def test_a_second_load_continues_the_ids_and_a_rerun_replaces_its_rows(spark, small_dir, tmp_path):
    target = str(tmp_path / "warehouse")
    first = jobs.warehouse_load_job(spark, small_dir, target, run_id="one").count()
    second = jobs.warehouse_load_job(spark, small_dir, target, run_id="two")
    assert second.count() == first
    jobs.warehouse_load_job(spark, small_dir, target, run_id="two")
    table = jobs.warehouse_sales(spark, small_dir, target)
    assert table.count() == sale_facts(spark, small_dir).count() + 2 * first
    assert table.select("id").distinct().count() == table.count()
