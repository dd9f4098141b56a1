"""Reading the stored tables.

Tables live as Parquet under one folder, one dataset per table name
(``<folder>/<name>.parquet``).  Reads are lazy, so later projections and
filters reach the Parquet scan (column pruning and predicate pushdown).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SALE_FACTS = "sale_facts"
SHOPPERS = "shoppers"
SHOPS = "shops"
PRODUCTS = "products"
LANDING_FILES = "landing_files"
LANDING_LINES = "landing_lines"
UPLOAD_LOG = "upload_log"
RESENT_FILES = "resent_files"
RESENT_LINES = "resent_lines"
FILE_LEDGER = "file_ledger"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored table as a DataFrame."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def sale_facts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SALE_FACTS)


@dataclass(frozen=True)
class Dimensions:
    """The customer, store and product dimensions, as stored."""

    customers: DataFrame
    stores: DataFrame
    products: DataFrame


def dimensions(spark: SparkSession, folder: str) -> Dimensions:
    return Dimensions(
        customers=read_table(spark, folder, SHOPPERS),
        stores=read_table(spark, folder, SHOPS),
        products=read_table(spark, folder, PRODUCTS),
    )


def spread(df: DataFrame) -> DataFrame:
    """Spread a table read as fewer splits than the cluster has cores.

    Parsing landing lines is CPU-bound; a small table stored as one
    unsplittable Parquet row group would otherwise be parsed by one task.
    Large tables already arrive in many splits and are returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def landing(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The landing zone: its object inventory and the text lines of each object."""
    files = read_table(spark, folder, LANDING_FILES)
    return files, spread(read_table(spark, folder, LANDING_LINES))


def resent(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The exports that tills sent again, as the landing zone's two tables."""
    return read_table(spark, folder, RESENT_FILES), spread(read_table(spark, folder, RESENT_LINES))


def whole_landing(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The landing zone together with the exports that tills sent again."""
    files, lines = landing(spark, folder)
    return (
        files.unionByName(read_table(spark, folder, RESENT_FILES)),
        lines.unionByName(spread(read_table(spark, folder, RESENT_LINES))),
    )


def file_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, FILE_LEDGER)


def sale_columns(df: DataFrame) -> DataFrame:
    """The stored sale id and the eight sale columns."""
    return df.select(
        "id",
        "customer_id",
        "store_id",
        "product_name",
        "sales_date",
        "sales_person_id",
        "price",
        "quantity",
        "total_cost",
    )


def max_id(df: DataFrame, column: str = "id") -> DataFrame:
    """One row holding the largest id (0 for an empty table)."""
    return df.agg(F.coalesce(F.max(column), F.lit(0)).cast("bigint").alias("max_id"))
