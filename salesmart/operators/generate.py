"""Synthetic sale lines over the known customers, stores and products.

Rows come from ``spark.range(n)``; every value is drawn from a 64-bit hash of
(seed, row id, column name), so the same seed and parameters give the same
rows on any cluster layout, and each column is drawn independently and about
uniformly over its range.  Dimension members are picked by a dense index:
each dimension is numbered 0..k-1 (distributed, see ``ids.sequential_ids``)
and the generated rows join to it on the drawn index, so no dimension is
collected to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.money import line_total
from salesmart.operators.ids import sequential_ids
from salesmart.session import sized_broadcast

# The window of sale dates: the end date and the 90 days before it.
WINDOW_DAYS = 91
# Unit prices are drawn in cents from 10.00 to 200.00; quantities and
# salesperson numbers from 1 to 9.
PRICE_CENTS = (1000, 20000)
QUANTITY = (1, 9)
SALESPERSON = (1, 9)


def _draw(seed: int, column: str, size: int | Column) -> Column:
    """A uniform integer in [0, size) from the hash of seed, row id and column."""
    h = F.xxhash64(F.lit(seed), F.col("row_id"), F.lit(column))
    return F.pmod(h, size if isinstance(size, Column) else F.lit(size))


def _indexed(df: DataFrame, key: str, value: str) -> DataFrame:
    """A dimension's values numbered densely from 0 in key order."""
    numbered = sequential_ids(df.select(key, value), [key], -1, "_idx")
    return numbered.select("_idx", value)


def _pick(rows: DataFrame, dim: DataFrame, key: str, value: str, seed: int) -> DataFrame:
    size = dim.count()
    if size == 0:
        raise ValueError(f"cannot draw {value}: the dimension is empty")
    indexed = sized_broadcast(_indexed(dim, key, value), bound=dim)
    drawn = rows.withColumn("_idx", _draw(seed, value, size))
    return drawn.join(indexed, "_idx").drop("_idx")


def generate_sales(
    spark: SparkSession,
    customers: DataFrame,
    stores: DataFrame,
    products: DataFrame,
    n: int,
    seed: int,
    end_date: dt.date,
) -> DataFrame:
    """Exactly n sale rows, row_id 0..n-1, over the given dimensions."""
    rows = spark.range(n).withColumnRenamed("id", "row_id")
    picks = (
        (customers, "id", "customer_id"),
        (stores, "id", "store_id"),
        (products, "name", "product_name"),
    )
    for dim, source, value in picks:
        keyed = dim.select(F.col("id").alias("_k"), F.col(source).alias(value))
        rows = _pick(rows, keyed, "_k", value, seed)
    lo, hi = PRICE_CENTS
    price = ((_draw(seed, "price", hi - lo + 1) + lo) / 100).cast("decimal(18,2)")
    quantity = (_draw(seed, "quantity", QUANTITY[1] - QUANTITY[0] + 1) + QUANTITY[0]).cast("int")
    person = (_draw(seed, "sales_person_id", SALESPERSON[1] - SALESPERSON[0] + 1) + SALESPERSON[0])
    start = F.date_sub(F.lit(end_date), WINDOW_DAYS - 1)
    out = rows.select(
        "row_id",
        "customer_id",
        "store_id",
        "product_name",
        F.date_add(start, _draw(seed, "sales_date", WINDOW_DAYS).cast("int")).alias("sales_date"),
        person.cast("bigint").alias("sales_person_id"),
        price.alias("price"),
        quantity.alias("quantity"),
    )
    return out.withColumn("total_cost", line_total(F.col("price"), F.col("quantity")))
