"""A large fact and a large dimension stored in matching buckets.

Joins of the two then read bucket by bucket and move neither table.  A key that
holds more than one bucket's share of the fact would make its bucket the slowest
task of every join, so its rows are dealt to several slices, and its dimension rows
are stored once for each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.session import checkpointed

# Rows of the fact that one bucket should hold, and the fewest buckets.  One task sorts
# a whole bucket, when it is stored and when it is joined.
BUCKET_ROWS = 2_000_000
LEAST_BUCKETS = 8


def crowded_keys(fact: DataFrame, key: str, share: int) -> DataFrame:
    """Keys with over ``share`` rows (null too), and the slices that bring each below it.

    There are fewer of them than rows of the fact divided by ``share``.
    """
    counts = fact.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_n"))
    return counts.where(F.col("_n") > share).select(
        "_key", F.ceil(F.col("_n") / F.lit(share)).cast("int").alias("_slices")
    )


def store_matching(
    fact: DataFrame,
    dimension: DataFrame,
    key: str,
    database: str,
    root: str,
    bucket_rows: int = BUCKET_ROWS,
) -> int:
    """Store both frames under ``root`` as tables ``fact`` and ``dimension`` of ``database``.

    Both need the column ``key``; repeated and null keys stay as they are.  Earlier tables
    of these names are replaced.  Returns the number of buckets.
    """
    spark, rows = fact.sparkSession, fact.count()
    buckets = max(LEAST_BUCKETS, -(-rows // bucket_rows))
    # Fewer rows than there are buckets, so they may be broadcast.
    crowded = F.broadcast(checkpointed(crowded_keys(fact, key, max(1, -(-rows // buckets)))))

    def sliced(df: DataFrame) -> DataFrame:
        found = df.join(crowded, df[key].eqNullSafe(crowded["_key"]), "left")
        return found.withColumn("_slices", F.coalesce("_slices", F.lit(1)))

    spot = F.pmod(F.xxhash64(*fact.columns), F.col("_slices")).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("_slices") - 1))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{root}/{database}'")
    for table, df, slices in (("fact", fact, spot), ("dimension", dimension, every)):
        (
            # Dealt as the buckets are, so that each is written whole by one task.
            sliced(df).select(*df.columns, slices.alias("slice")).repartition(buckets, key, "slice")
            .write.mode("overwrite")
            .option("path", f"{root}/{table}")
            .bucketBy(buckets, key, "slice")
            .sortBy(key, "slice")
            .saveAsTable(f"`{database}`.`{table}`")
        )
    return buckets


def join_matching(spark: SparkSession, database: str, key: str) -> DataFrame:
    """The stored fact with the columns of its dimension; rows without a match are left out."""
    fact, dimension = spark.table(f"`{database}`.fact"), spark.table(f"`{database}`.dimension")
    return fact.join(dimension, [key, "slice"]).drop("slice")
