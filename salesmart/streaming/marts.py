"""Streaming marts kept current while sale rows arrive.

No watermark is set: a sale arriving months after its sale date still lands
in its month, which the marts require.  The aggregation state lives in the
query's checkpoint (Spark's state store, partitioned by key), so a stop and
restart continues exactly where it left off.  Each micro-batch replaces the
published snapshot with the complete result (``complete`` output mode into
an overwrite), so a batch that is re-run after a failure writes the same
snapshot again and nothing is counted twice.  The published tables are
small — one row per key and month — even when the stream is not.

Snapshots are versioned: batch ``n`` writes ``<target>/batch=<n>`` and
readers take the newest complete one (``latest_snapshot``), so a batch that
fails part-way never leaves readers without a whole result.  Old snapshots
are kept; prune them by age as the team's retention rules say.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesmart.functions.dates import month_key
from salesmart.functions.money import half_up_ratio, money, sum_money
from salesmart.session import list_subfolders, path_exists


def _snapshot_path(target: str, batch_id: int) -> str:
    return f"{target}/batch={batch_id:012d}"


def _snapshot_writer(target: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_snapshot_path(target, batch_id))

    return write


def latest_snapshot(spark: SparkSession, target: str) -> DataFrame:
    """The newest complete snapshot published under ``target``."""
    done = [
        name
        for name in list_subfolders(spark, target)
        if name.startswith("batch=") and path_exists(spark, f"{target}/{name}/_SUCCESS")
    ]
    if not done:
        raise FileNotFoundError(f"no complete snapshot under {target}")
    return spark.read.parquet(f"{target}/{max(done)}")


def publish_complete(aggregated: DataFrame, checkpoint: str, target: str) -> StreamingQuery:
    """Run a streaming aggregate over everything available, publishing the
    complete result to ``target`` after every micro-batch."""
    writer = (
        aggregated.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_snapshot_writer(target))
        .trigger(availableNow=True)
    )
    query = writer.start()
    query.awaitTermination()
    return query


def salesperson_month_state(sales: DataFrame) -> DataFrame:
    """Streaming partial measures per salesperson and month."""
    month = month_key(F.col("sales_date")).alias("sales_month")
    return sales.groupBy("sales_person_id", month).agg(
        sum_money(F.col("total_cost")).alias("_sum"),
        F.count(F.lit(1)).alias("_rows"),
        F.count("total_cost").alias("_costed"),
    )


def salesperson_month_result(state: DataFrame) -> DataFrame:
    """The salesperson-month mart from a published state snapshot."""
    return state.select(
        "sales_person_id",
        "sales_month",
        money(F.col("_sum")).alias("total_sales"),
        F.col("_rows").cast("bigint").alias("transaction_count"),
        half_up_ratio(F.col("_sum"), F.col("_costed")).alias("avg_transaction_value"),
    )


def store_month_rows(sales: DataFrame) -> DataFrame:
    """Streaming transaction counts per store and month."""
    return sales.groupBy("store_id", month_key(F.col("sales_date")).alias("sales_month")).agg(
        F.count(F.lit(1)).alias("transaction_count")
    )


def store_month_customers(sales: DataFrame) -> DataFrame:
    """Streaming exact distinct customers per store and month.

    Each (store, month, customer) is kept once in the deduplication state,
    partitioned across the cluster by that key; the count per store-month is
    then a plain streaming aggregate over the first sightings.
    """
    keyed = sales.select(
        "store_id", month_key(F.col("sales_date")).alias("sales_month"), "customer_id"
    )
    return (
        keyed.dropDuplicates(["store_id", "sales_month", "customer_id"])
        .groupBy("store_id", "sales_month")
        .agg(F.count("customer_id").alias("unique_customers"))
    )


def store_customers_result(rows: DataFrame, customers: DataFrame) -> DataFrame:
    """Join the two published snapshots into the store-customers mart."""
    joined = rows.join(
        customers,
        rows["store_id"].eqNullSafe(customers["store_id"])
        & rows["sales_month"].eqNullSafe(customers["sales_month"]),
        "left",
    )
    return joined.select(
        rows["store_id"],
        rows["sales_month"],
        rows["transaction_count"].cast("bigint").alias("transaction_count"),
        F.coalesce(customers["unique_customers"], F.lit(0))
        .cast("bigint")
        .alias("unique_customers"),
    )


def read_stream(spark: SparkSession, folder: str, schema) -> DataFrame:
    """A file stream over Parquet files in ``folder``; all that is there forms one batch."""
    return spark.readStream.schema(schema).parquet(folder)
