"""Sales and customers in matching buckets: joined right, without a shuffle, and evenly."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from salesmart.plans import warehouse
from salesmart.schemas import SALE_FACTS_SCHEMA
from salesmart.session import row_width
from salesmart.sinks import buckets
from tests.compare import assert_same


@pytest.fixture
def no_broadcast(spark):
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    yield
    spark.conf.set(key, before)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_join_needs_no_shuffle(spark, no_broadcast, tables):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    joined = warehouse.bucketed_sales_job(spark, folder)
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    assert assert_same(joined, folder, warehouse.BUCKETED_SALES_JOB_SQL) > 0


def test_a_crowded_key_is_spread_over_buckets(spark, scratch):
    # Half of the rows have one key and a quarter have none.
    key = F.when(F.col("n") % 2 == 0, 7).when(F.col("n") % 4 == 1, F.col("n"))
    fact = spark.range(8000).withColumnRenamed("id", "n").withColumn("k", key)
    known = spark.range(0, 8000).select(F.col("id").alias("k"), F.lit("x").alias("name"))
    number = buckets.store_matching(fact, known.union(known.where("k = 7")), "k", "crowded", scratch, 500)
    assert number == 16
    stored = spark.table("crowded.fact")
    assert stored.count() == 8000
    sizes = stored.groupBy("k", "slice").count().agg(F.max("count")).first()[0]
    assert sizes < 700
    assert buckets.join_matching(spark, "crowded", "k").count() == 2 * 4000 + 2000


def test_empty_tables(spark, scratch):
    none = spark.createDataFrame([], "k long, v string")
    buckets.store_matching(none, none.withColumnRenamed("v", "w"), "k", "nothing", scratch)
    assert buckets.join_matching(spark, "nothing", "k").count() == 0


def test_a_bucket_of_sales_fits_the_memory_of_one_task():
    assert buckets.BUCKET_ROWS * row_width(SALE_FACTS_SCHEMA) <= 300 << 20
