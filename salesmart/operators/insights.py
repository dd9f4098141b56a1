"""Questions that shops ask of the stored sales: what sells together, which days are
missing, and what each salesperson is owed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.dates import month_key, utc_date
from salesmart.functions.money import commission, money, sum_money
from salesmart.operators.ids import sequential_ids
from salesmart.operators.joins import dimension_join
from salesmart.schemas import SALE_COLUMNS
from salesmart.session import checkpointed


def product_affinity(sales: DataFrame) -> DataFrame:
    """Pairs of products that the same customers buy, and how much more often than by chance.

    A customer buys a product or does not; quantities and repeats don't count, and rows
    without a customer or product are left out.  ``lift`` is 1 where two products meet as
    often as chance has it.  Products are numbered in the order of their names, so pairs are
    two whole numbers until they are counted.  A customer of many rows, such as the guest
    checkout, has at most one row per product by then.
    """
    known = F.col("customer_id").isNotNull() & F.col("product_name").isNotNull()
    bought = checkpointed(sales.where(known).select("customer_id", "product_name").distinct())
    customers = bought.select("customer_id").distinct().count()
    sizes = bought.groupBy("product_name").agg(F.count(F.lit(1)).alias("customers"))
    products = checkpointed(sequential_ids(sizes, ["product_name"], 0, id_col="product"))
    baskets = dimension_join(bought, products.select("product_name", "product"), "product_name")
    first = baskets.select("customer_id", F.col("product").alias("a"))
    second = baskets.select("customer_id", F.col("product").alias("b"))
    pairs = (
        first.join(second, "customer_id")
        .where("a < b")
        .groupBy("a", "b")
        .agg(F.count(F.lit(1)).alias("customers_both"))
    )
    for side in ("a", "b"):
        named = products.select(
            F.col("product").alias(side),
            F.col("product_name").alias(f"product_{side}"),
            F.col("customers").alias(f"customers_{side}"),
        )
        pairs = dimension_join(pairs, named, side)
    by_chance = F.col("customers_a").cast("double") * F.col("customers_b")
    return pairs.select(
        "product_a",
        "product_b",
        "customers_both",
        "customers_a",
        "customers_b",
        (F.col("customers_both").cast("double") * F.lit(customers) / by_chance).alias("lift"),
    )


def missing_sales_days(sales: DataFrame) -> DataFrame:
    """Spans of days on which a store has no sales, from its first day to the latest of all.

    Sales shrink to one row per store and day before the window runs, so a store's share of
    it is bounded by the calendar.
    """
    dated = sales.where("store_id IS NOT NULL AND sales_date IS NOT NULL")
    days = checkpointed(dated.select("store_id", "sales_date").distinct())
    latest: dt.date | None = days.agg(F.max("sales_date")).first()[0]
    end = F.date_add(F.lit(latest).cast("date"), 1)
    following = F.lead("sales_date").over(Window.partitionBy("store_id").orderBy("sales_date"))
    return (
        days.withColumn("_next", F.coalesce(following, end))
        .select(
            "store_id",
            F.date_add("sales_date", 1).alias("first_day"),
            F.date_sub("_next", 1).alias("last_day"),
            (F.datediff("_next", "sales_date") - 1).cast("bigint").alias("days"),
        )
        .where("days > 0")
    )


def load_month() -> Column:
    """The month, in UTC, in which a stored sale was loaded."""
    return month_key(utc_date(F.col("created_date")))


def salesperson_payouts(sales: DataFrame) -> DataFrame:
    """What each salesperson earns by the month in which their sales were first loaded.

    Rows that agree in all sale columns and their source file are one sale, loaded again.
    ``late_sales`` are those dated in another month than they are paid in, or not at all.
    """
    once = sales.groupBy(*SALE_COLUMNS, "source_file").agg(
        F.min("created_date").alias("created_date")
    )
    paid = once.withColumn("payout_month", load_month())
    on_time = F.coalesce(month_key(F.col("sales_date")) == F.col("payout_month"), F.lit(False))

    def total(rows: Column) -> Column:
        return F.coalesce(sum_money(F.when(rows, F.col("total_cost"))), money(F.lit(0)))

    return (
        paid.groupBy("sales_person_id", "payout_month")
        .agg(
            F.count(F.lit(1)).alias("sale_count"),
            total(on_time).alias("month_sales"),
            total(~on_time).alias("late_sales"),
        )
        .withColumn("payout", commission(F.col("month_sales") + F.col("late_sales")))
    )


def sales_that_may_be_new(sales: DataFrame, settled: list[str]) -> DataFrame:
    """All sales of files from which rows were loaded outside the ``settled`` months.

    Only these can hold sales first loaded in other months, or copies that tell a
    repeated load from a new sale.
    """
    if not settled:
        return sales
    file = F.coalesce("source_file", F.lit("")).alias("_file")
    recent = sales.where(~load_month().isin(settled)).select(file).distinct()
    return dimension_join(sales.select("*", file), recent, "_file", "left_semi").drop("_file")
