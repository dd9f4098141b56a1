"""Sets of tables published together, as versions that SQL reads by name.

Each version is a database of its own, ``<name>_v<n>``, whose tables lie over
stored Parquet folders.  The database ``<name>`` holds no tables; its property
``version`` says which version is in force.  Setting that one property switches
all tables at once, and earlier versions stay readable.  A cluster needs a
lasting metastore for other sessions to see the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The longest text that a table declares.
TEXT_TYPE = "VARCHAR(255)"


def version_in_force(spark: SparkSession, name: str) -> int:
    """The version that readers use; 0 before the first is published."""
    if not spark.catalog.databaseExists(name):
        return 0
    rows = spark.sql(f"DESCRIBE DATABASE EXTENDED `{name}`").collect()
    properties = next((r[1] for r in rows if r[0] == "Properties"), "")
    found = [p for p in properties.strip("()").split("), (") if p.startswith("version,")]
    return int(found[0].partition(",")[2]) if found else 0


def database(name: str, version: int) -> str:
    return f"{name}_v{version}"


def use_current(spark: SparkSession, name: str) -> str:
    """Let the session's SQL find the tables in force by their own names; returns their database."""
    current = database(name, version_in_force(spark, name))
    spark.catalog.setCurrentDatabase(current)
    return current


def columns_of(df: DataFrame) -> str:
    """The declared columns of a table that holds ``df``."""
    kinds = [TEXT_TYPE if isinstance(f.dataType, T.StringType) else f.dataType.simpleString() for f in df.schema]
    return ", ".join(f"`{c}` {k}" for c, k in zip(df.columns, kinds, strict=True))


def publish_version(spark: SparkSession, name: str, folders: dict[str, str], root: str) -> int:
    """Publish the Parquet folder of each table as the next version, and put it in force.

    The databases' own folders lie under ``root``.
    If anything fails, the version before stays in force; the number is not used again.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{root}/{name}'")
    version = version_in_force(spark, name) + 1
    while spark.catalog.databaseExists(database(name, version)):
        version += 1
    spark.sql(f"CREATE DATABASE `{database(name, version)}` LOCATION '{root}/{database(name, version)}'")
    for table, folder in folders.items():
        columns = columns_of(spark.read.parquet(folder))
        spark.sql(f"CREATE TABLE `{database(name, version)}`.`{table}` ({columns}) USING parquet LOCATION '{folder}'")
    spark.sql(f"ALTER DATABASE `{name}` SET DBPROPERTIES ('version' = '{version}')")
    return version
