"""Repeats found through key filters equal those of grouping all rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from salesmart.operators.known_keys import key_filter, possibly_known, repeats_with_load
from salesmart.plans.audits import repeated_sales_of_load

ROWS = "id long, shop long, item string"


def test_filters_miss_no_key_and_raise_few_false_alarms(spark):
    keys = spark.range(40_000).select(F.col("id"), F.xxhash64("id").alias("_key"))
    # Two loads of different sizes.
    known = key_filter(keys.where("id < 15000"), ["id"]).union(key_filter(keys.where("id BETWEEN 15000 AND 19999"), ["id"]))
    found = {r["_key"] for r in possibly_known(keys.select("_key"), known).collect()}
    stored = {r["_key"] for r in keys.where("id < 20000").collect()}
    assert stored <= found
    assert len(found - stored) < 0.1 * 20_000


def test_repeats_equal_a_full_regroup(spark):
    stored = [(1, 7, "tea"), (2, None, "tea"), (3, 7, None), (4, 7, "tea"), (5, 8, "milk"), (6, 9, "jam"), (7, 9, "jam")]
    load = [(10, 7, "tea"), (11, None, "tea"), (12, None, None), (13, 5, "rice"), (14, 5, "rice"), (15, 8, "soap")]
    old, new = spark.createDataFrame(stored, ROWS), spark.createDataFrame(load, ROWS)
    columns = ["shop", "item"]
    found = repeats_with_load(new, old, key_filter(old, columns), columns)
    # The jam is stored twice, but not by the new load.
    assert {tuple(r) for r in found.collect()} == {
        (7, "tea", 3, 1, 10), (None, "tea", 2, 2, 11), (5, "rice", 2, 13, 14),
    }


def test_first_load_has_nothing_to_compare_with(spark):
    new = spark.createDataFrame([(1, 7, "tea"), (2, 7, "tea")], ROWS)
    none = new.limit(0)
    found = repeats_with_load(new, none, key_filter(none, ["shop"]), ["shop"])
    assert [tuple(r) for r in found.collect()] == [(7, 2, 1, 2)]
    assert repeats_with_load(none, new, key_filter(new, ["shop"]), ["shop"]).count() == 0


def test_loads_that_follow_or_repeat_use_the_stored_filters(spark, small_dir, scratch):
    def repeats(target, month):
        since = dt.datetime(2025, month, 1, tzinfo=dt.timezone.utc)
        return sorted(map(tuple, repeated_sales_of_load(spark, small_dir, target, since).collect()), key=str)

    kept = f"{scratch}/kept"
    first = repeats(kept, 4)
    assert repeats(kept, 4) == first
    assert repeats(kept, 7) == repeats(f"{scratch}/fresh", 7)
