"""Column names and types shared by every module."""

from __future__ import annotations

from pyspark.sql import types as T

# The eight columns of a sale line, in the order the till export writes them.
SALE_COLUMNS = (
    "customer_id",
    "store_id",
    "product_name",
    "sales_date",
    "sales_person_id",
    "price",
    "quantity",
    "total_cost",
)

# Money as stored in the sales fact and as computed in marts.
STORED_MONEY = T.DecimalType(10, 2)
MART_MONEY = T.DecimalType(18, 2)

SALE_TYPES = {
    "customer_id": T.LongType(),
    "store_id": T.LongType(),
    "product_name": T.StringType(),
    "sales_date": T.DateType(),
    "sales_person_id": T.LongType(),
    "price": STORED_MONEY,
    "quantity": T.IntegerType(),
    "total_cost": STORED_MONEY,
}

SALE_FACTS_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType())]
    + [T.StructField(c, SALE_TYPES[c]) for c in SALE_COLUMNS]
    + [
        T.StructField("created_date", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
    ]
)

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("file_location", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("created_date", T.TimestampType()),
        T.StructField("updated_date", T.TimestampType()),
    ]
)

# Ledger statuses: accepted, failed (may be retried), in progress.
STATUS_ACCEPTED = "A"
STATUS_FAILED = "I"
STATUS_IN_PROGRESS = "P"
