"""Publishing tables: CSV export, month-partitioned Parquet, database tables,
and encrypted customer columns.  Each query writes and returns what it reads
back, so a result equal to its input proves the round trip lossless."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.operators import marts, protect
from salesmart.plans.marts import CUSTOMER_MONTHLY_PURCHASES_SQL, SALESPERSON_MONTHLY_SALES_SQL
from salesmart.plans.marts import SALES_COMMISSION_SQL
from salesmart.schemas import LEDGER_SCHEMA, MART_MONEY, SALE_FACTS_SCHEMA
from salesmart.session import run_dir
from salesmart.sinks import database as db
from salesmart.sinks.files import read_csv, read_partitioned, write_csv, write_partitioned
from salesmart.sources.tables import file_ledger, read_table, sale_facts

CUSTOMER_MONTH_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("purchase_month", T.StringType()),
        T.StructField("total_purchases", MART_MONEY),
        T.StructField("purchase_count", T.LongType()),
        T.StructField("avg_purchase_amount", MART_MONEY),
    ]
)

SALESPERSON_MONTH_SCHEMA = T.StructType(
    [
        T.StructField("sales_person_id", T.LongType()),
        T.StructField("sales_month", T.StringType()),
        T.StructField("total_sales", MART_MONEY),
        T.StructField("transaction_count", T.LongType()),
        T.StructField("avg_transaction_value", MART_MONEY),
    ]
)


def _database(database: db.Database | None) -> db.Database:
    return database or db.embedded_database(f"salesmart_{uuid.uuid4().hex[:12]}")


def sales_csv_export(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Export the stored sales as CSV, replacing earlier output, and read them
    back with the stored types."""
    out = target or run_dir(spark, "sales-csv")
    write_csv(sale_facts(spark, folder).select(*SALE_FACTS_SCHEMA.fieldNames()), out)
    return read_csv(spark, out, SALE_FACTS_SCHEMA)


def monthly_mart_partitioned_write(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write the customer-month mart partitioned by month and read it back.

    After the full write, the months of the first sales year are rewritten
    with ``only_touched``; every other month folder is left as it was.
    """
    out = target or run_dir(spark, "customer-monthly")
    mart = marts.customer_monthly_purchases(sale_facts(spark, folder))
    write_partitioned(mart, out, "purchase_month")
    year = mart.agg(F.min(F.substring("purchase_month", 1, 4))).first()[0]
    if year is not None:
        first_year = mart.where(F.substring("purchase_month", 1, 4) == year)
        write_partitioned(first_year, out, "purchase_month", only_touched=True)
    return read_partitioned(spark, out, CUSTOMER_MONTH_SCHEMA)


def mart_database_overwrite(
    spark: SparkSession, folder: str, database: db.Database | None = None
) -> DataFrame:
    """Replace a database table with the commission mart twice; read it back."""
    target = _database(database)
    mart = marts.sales_commission(sale_facts(spark, folder))
    types = "total_sales DECIMAL(18,2), commission DECIMAL(18,2)"
    db.overwrite_table(mart, target, "SALES_COMMISSION", types)
    db.overwrite_table(mart, target, "SALES_COMMISSION", types)
    return db.read_table(spark, target, "SALES_COMMISSION")


def mart_database_append(
    spark: SparkSession, folder: str, database: db.Database | None = None
) -> DataFrame:
    """Append the salesperson-month mart to an empty table twice; read it back."""
    target = _database(database)
    mart = marts.salesperson_monthly_sales(sale_facts(spark, folder))
    db.append_table(mart, target, "SALESPERSON_MONTHLY")
    db.append_table(mart, target, "SALESPERSON_MONTHLY")
    return db.read_table(spark, target, "SALESPERSON_MONTHLY")


def database_create_and_load(
    spark: SparkSession, folder: str, database: db.Database | None = None
) -> DataFrame:
    """Load the lifetime customer mart into a table created from its types.

    Without sales no table is created and the result is empty.
    """
    target = _database(database)
    mart = marts.customer_purchases(sale_facts(spark, folder)).select(
        "customer_id",
        F.col("total_purchases").cast("double").alias("total_purchases"),
        "purchase_count",
    )
    embedded = target.url.startswith("jdbc:derby:")
    type_map = {"timestamp": "TIMESTAMP"} if embedded else None
    if not db.create_and_load(mart, target, "CUSTOMER_LIFETIME", type_map):
        return mart
    return db.read_table(spark, target, "CUSTOMER_LIFETIME")


def ledger_database_read(
    spark: SparkSession, folder: str, database: db.Database | None = None, ranges: int = 4
) -> DataFrame:
    """Write the ledger to a database table and read it back in parallel ranges."""
    target = _database(database)
    ledger = file_ledger(spark, folder).select(*LEDGER_SCHEMA.fieldNames())
    db.overwrite_table(ledger, target, "FILE_LEDGER")
    cuts = db.even_ranges(ledger, "created_date", ranges)
    return db.read_ranges(spark, target, "FILE_LEDGER", "created_date", cuts)


def shopper_email_encrypt(spark: SparkSession, folder: str, key: bytes | None = None) -> DataFrame:
    """Shoppers with their email encrypted under ``key`` (a new random key by default)."""
    keys = protect.key_frame(spark, key or os.urandom(protect.KEY_BYTES))
    shoppers = read_table(spark, folder, "shoppers")
    sealed = protect.encrypt(F.col("email"), keys).alias("email_encrypted")
    return shoppers.select("id", "name", sealed)


def shopper_email_decrypt(
    spark: SparkSession, folder: str, key: bytes | None = None, wrong_key: bytes | None = None
) -> DataFrame:
    """Decrypt shopper emails encrypted under ``key``: with the right key, a
    wrong key and after tampering (the last two give null, never an error)."""
    right = protect.key_frame(spark, key or os.urandom(protect.KEY_BYTES))
    wrong = protect.key_frame(spark, wrong_key or os.urandom(protect.KEY_BYTES))
    shoppers = read_table(spark, folder, "shoppers")
    sealed = shoppers.select("id", protect.encrypt(F.col("email"), right).alias("_c"))
    return sealed.select(
        "id",
        protect.decrypt(F.col("_c"), right).alias("email"),
        protect.decrypt(F.col("_c"), wrong).alias("wrong_key_email"),
        protect.decrypt(protect.flip_last_byte(F.col("_c")), right).alias("tampered_email"),
    )


SALES_CSV_EXPORT_SQL = """
SELECT id, customer_id, store_id, product_name, sales_date, sales_person_id, price, quantity,
       total_cost, created_date, source_file
FROM sale_facts
"""

MONTHLY_MART_PARTITIONED_WRITE_SQL = CUSTOMER_MONTHLY_PURCHASES_SQL
MART_DATABASE_OVERWRITE_SQL = SALES_COMMISSION_SQL
MART_DATABASE_APPEND_SQL = (
    f"SELECT * FROM ({SALESPERSON_MONTHLY_SALES_SQL}) UNION ALL "
    f"SELECT * FROM ({SALESPERSON_MONTHLY_SALES_SQL})"
)

DATABASE_CREATE_AND_LOAD_SQL = """
SELECT customer_id, CAST(sum(total_cost) AS DOUBLE) AS total_purchases, count(*) AS purchase_count
FROM sale_facts GROUP BY customer_id
"""

LEDGER_DATABASE_READ_SQL = """
SELECT file_name, file_location, status, created_date, updated_date FROM file_ledger
"""

SHOPPER_EMAIL_DECRYPT_SQL = """
SELECT id, email, CAST(NULL AS VARCHAR) AS wrong_key_email, CAST(NULL AS VARCHAR) AS tampered_email
FROM shoppers
"""
