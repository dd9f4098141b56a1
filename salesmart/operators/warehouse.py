"""The rules that rows must keep to enter the star-schema warehouse.

Each ``*_rows`` function adds ``refused``: why a row may not be stored, or null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.joins import mark_unknown
from salesmart.schemas import SALE_COLUMNS

# The longest text that a warehouse column holds.
TEXT_LIMIT = 255


def _too_long(*columns: str):
    reasons = [F.when(F.length(c) > TEXT_LIMIT, F.lit(f"{c} too long")) for c in columns]
    return F.coalesce(*reasons, F.lit(None).cast("string"))


def customer_rows(shoppers: DataFrame) -> DataFrame:
    """Customers; a missing email is stored as empty text."""
    return shoppers.withColumn("email", F.coalesce("email", F.lit(""))).withColumn(
        "refused", _too_long("name", "email")
    )


def store_rows(shops: DataFrame) -> DataFrame:
    return shops.withColumn("refused", _too_long("name", "location"))


def product_rows(products: DataFrame) -> DataFrame:
    return products.withColumn("refused", _too_long("name"))


def sale_rows(sales: DataFrame, customers: DataFrame, stores: DataFrame) -> DataFrame:
    """Sales; all eight values are needed, and the customer and store must be loaded.

    The sales are not moved to be compared with the customers, however many there are.
    """
    marked = sales
    for column, parent in (("customer_id", customers), ("store_id", stores)):
        marked = mark_unknown(marked, parent, column, f"_{column}")
    missing = [F.when(F.col(c).isNull(), F.lit(f"{c} missing")) for c in SALE_COLUMNS]
    unknown = [F.when(F.col(f"_{c}"), F.lit(f"{c} unknown")) for c in ("customer_id", "store_id")]
    refused = F.coalesce(*missing, _too_long("product_name"), *unknown)
    return marked.select(*sales.columns, refused.alias("refused"))
