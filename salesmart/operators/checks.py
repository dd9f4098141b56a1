"""Data-quality checks on the stored sales and dimensions.

Each check returns the offending rows as a DataFrame, so it can be written
as a report, counted, or asserted empty before a load is published.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.money import line_total
from salesmart.schemas import SALE_COLUMNS
from salesmart.operators.joins import dimension_join
from salesmart.session import broadcast_limit, prove_small
from salesmart.sources.tables import Dimensions


def _broken_references(sales: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """Sales whose non-null value in a column matches no key of that column's parent.

    ``parents`` gives each column a frame holding its keys.  All references are looked
    up while the sales are read once, then the broken ones become rows.
    """
    marked = sales.select("id", *parents)
    broken = []
    small = prove_small([(p, broadcast_limit(p)) for p in parents.values()])
    for (column, parent), fits in zip(parents.items(), small, strict=True):
        keys = parent.select(F.col(parent.columns[0]).alias(column)).distinct()
        keys = keys.withColumn(f"_{column}", F.lit(True))
        marked = dimension_join(marked, keys, column, "left", small=fits)
        missing = F.col(column).isNotNull() & F.col(f"_{column}").isNull()
        entry = F.struct(
            F.lit(column).alias("fk_column"), F.col(column).cast("string").alias("fk_value")
        )
        broken.append(F.when(missing, entry))
    found = marked.select("id", F.explode(F.array_compact(F.array(*broken))).alias("_r"))
    return found.select("id", "_r.fk_column", "_r.fk_value")


def unknown_parties(sales: DataFrame, dims: Dimensions) -> DataFrame:
    """Sales whose customer or store does not exist (null references skipped)."""
    parents = {"customer_id": dims.customers.select("id"), "store_id": dims.stores.select("id")}
    return _broken_references(sales, parents)


def foreign_key_check(sales: DataFrame, dims: Dimensions) -> DataFrame:
    """Sales that refer to a customer, store or product that does not exist.

    One row per sale and broken reference (``fk_column``, ``fk_value``); null
    references are not reported.
    """
    parents = {
        "store_id": dims.stores.select("id"),
        "product_name": dims.products.select("name"),
        "customer_id": dims.customers.select("id"),
    }
    return _broken_references(sales, parents)


def repeated_keys(df: DataFrame, table: str, column: str) -> DataFrame:
    """Values of ``column`` that are null or held by more than one row."""
    return (
        df.groupBy(F.col(column).alias("_k"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("_k").isNull() | (F.col("row_count") > 1))
        .select(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("key_column"),
            F.col("_k").cast("string").alias("key_value"),
            F.col("row_count").cast("bigint"),
        )
    )


def dimension_key_check(sales: DataFrame, dims: Dimensions) -> DataFrame:
    """Null or repeated keys in the sales and dimension tables.

    Checks sale ids, the three dimension ids and product names, which the
    product join uses as its key.
    """
    return (
        repeated_keys(sales, "sale_facts", "id")
        .unionByName(repeated_keys(dims.customers, "shoppers", "id"))
        .unionByName(repeated_keys(dims.stores, "shops", "id"))
        .unionByName(repeated_keys(dims.products, "products", "id"))
        .unionByName(repeated_keys(dims.products, "products", "name"))
    )


def line_total_check(sales: DataFrame) -> DataFrame:
    """Sales whose total cost is not unit price times quantity, in cents."""
    expected = line_total(F.col("price"), F.col("quantity"))
    return (
        sales.where(
            F.col("price").isNotNull()
            & F.col("quantity").isNotNull()
            & F.col("total_cost").isNotNull()
        )
        .select("id", "price", "quantity", "total_cost", expected.alias("expected_total"))
        .where(F.col("total_cost") != F.col("expected_total"))
        .withColumn(
            "difference", (F.col("total_cost") - F.col("expected_total")).cast("decimal(18,2)")
        )
    )


def duplicate_sale_rows(sales: DataFrame) -> DataFrame:
    """Groups of stored sales that agree on all eight sale columns.

    Nulls compare equal (``groupBy`` semantics).  The aggregate combines
    copies map-side, so a hot group costs one row per partition in the
    shuffle.
    """
    return (
        sales.groupBy(*SALE_COLUMNS)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
        )
        .where(F.col("copies") > 1)
        .withColumn("copies", F.col("copies").cast("bigint"))
    )


def without_reloads(sales: DataFrame) -> DataFrame:
    """The stored sales with re-loaded copies removed.

    A re-load stores the same eight sale columns from the same source file
    again under new ids and a later load time.  Every row of the earliest load is
    kept, so sales that repeat within one load stay.  Nulls compare equal.  Only
    groups with more than one load time are joined back to the sales.
    """
    keys = [*SALE_COLUMNS, "source_file"]
    loads = sales.groupBy(*keys).agg(
        F.min("created_date").alias("_first"), F.max("created_date").alias("_last")
    )
    reloaded = loads.where("_first < _last").select(
        *[F.col(c).alias(f"_{c}") for c in keys], "_first"
    )
    same = reduce(and_, [sales[c].eqNullSafe(reloaded[f"_{c}"]) for c in keys])
    later = F.col("_first").isNotNull() & (F.col("created_date") > F.col("_first"))
    return (
        sales.join(reloaded, same, "left")
        .where(~later)
        .select("id", *SALE_COLUMNS, "created_date", "source_file")
    )
