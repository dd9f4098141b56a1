"""Streaming queries, run as a backfill of the stored tables.

Each query replays its input table into a stream folder in load order, in two
arrivals: the first half is processed and the query stops, then the second
half arrives and the query restarts from its checkpoint.  The result read at
the end is therefore the state after a stop and restart, which must equal the
batch mart over all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.plans.landing import _IS_NULL, LANDING_CTES
from salesmart.plans.marts import SALESPERSON_MONTHLY_SALES_SQL
from salesmart.plans.sql import MONTH_SQL
from salesmart.schemas import SALE_COLUMNS
from salesmart.session import run_dir
from salesmart.sources.tables import landing, sale_facts
from salesmart.streaming import landing as landing_stream
from salesmart.streaming import marts as stream_marts
from salesmart.streaming import pieces as piece_stream
from salesmart.streaming.replay import append_slices

def _midpoint(df: DataFrame, column: str):
    row = df.agg(
        ((F.unix_micros(F.min(column)) + F.unix_micros(F.max(column))) / 2)
        .cast("long")
        .alias("mid")
    ).first()
    return F.timestamp_micros(F.lit(row["mid"]))


def _two_arrivals(
    df: DataFrame, order: list[str], source: str, run_leg, slices: int | None = None
) -> None:
    """Replay ``df`` in two arrivals split at the midpoint of ``order[0]``,
    running ``run_leg`` (start, process everything available, stop) after each.

    A stream takes all files of an arrival in one micro-batch, unless it limits them;
    ``slices`` sets about how many there are.
    """
    split = _midpoint(df, order[0])
    append_slices(df.where(F.col(order[0]) < split), source, order, slices)
    run_leg()
    append_slices(df.where(F.col(order[0]) >= split), source, order, slices)
    run_leg()


def monthly_marts_stream(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """The salesperson-month sales mart kept current by a stream of sale rows."""
    out = work or run_dir(spark, "salesperson-stream")
    sales = sale_facts(spark, folder).select(
        "sales_person_id", "sales_date", "total_cost", "created_date"
    )

    def leg():
        stream = stream_marts.read_stream(spark, f"{out}/source", sales.schema)
        stream_marts.publish_complete(
            stream_marts.salesperson_month_state(stream), f"{out}/checkpoint", f"{out}/state"
        )

    _two_arrivals(sales, ["created_date", "id"], f"{out}/source", leg)
    return stream_marts.salesperson_month_result(
        stream_marts.latest_snapshot(spark, f"{out}/state")
    )


def store_customers_stream(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Per store and month: transactions and exact distinct customers, streamed."""
    out = work or run_dir(spark, "store-customers-stream")
    sales = sale_facts(spark, folder).select(
        "store_id", "customer_id", "sales_date", "created_date"
    )

    def leg():
        rows = stream_marts.read_stream(spark, f"{out}/source", sales.schema)
        stream_marts.publish_complete(
            stream_marts.store_month_rows(rows), f"{out}/checkpoint-rows", f"{out}/rows"
        )
        customers = stream_marts.read_stream(spark, f"{out}/source", sales.schema)
        stream_marts.publish_complete(
            stream_marts.store_month_customers(customers),
            f"{out}/checkpoint-customers",
            f"{out}/customers",
        )

    _two_arrivals(sales, ["created_date", "id"], f"{out}/source", leg)
    return stream_marts.store_customers_result(
        stream_marts.latest_snapshot(spark, f"{out}/rows"),
        stream_marts.latest_snapshot(spark, f"{out}/customers"),
    )


INGESTED_SCHEMA = T.StructType(
    [T.StructField("path", T.StringType()), T.StructField("line_number", T.IntegerType())]
    + [T.StructField(c, T.StringType()) for c in SALE_COLUMNS]
)


def landing_stream_ingest(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Landing files ingested as they arrive (by modification time), judged
    whole, accepted rows loaded exactly once across a stop and restart."""
    out = work or run_dir(spark, "landing-stream")
    files, lines = landing(spark, folder)
    arriving = lines.join(files.select("path", "file_name", "modified_at"), "path").select(
        "path", "file_name", "modified_at", "line_number", "text"
    )

    def leg():
        stream = stream_marts.read_stream(spark, f"{out}/source", arriving.schema)
        landing_stream.run_ingest(stream, f"{out}/checkpoint", f"{out}/sink")

    _two_arrivals(arriving, ["modified_at", "path", "line_number"], f"{out}/source", leg)
    return landing_stream.ingested_rows(spark, f"{out}/sink", INGESTED_SCHEMA)


# Micro-batches that each arrival of landing pieces is taken in.
PIECE_BATCHES = 3


def landing_pieces_stream(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Verdicts of landing files whose lines are spread over several micro-batches and a
    restart, each file judged once when it has arrived whole."""
    out = work or run_dir(spark, "landing-pieces")
    files, lines = landing(spark, folder)
    arriving = lines.join(files.select("path", "file_name", "modified_at"), "path").select(
        "path", "file_name", F.col("modified_at").alias("arrived_at"), "line_number", "text"
    )
    slices = max(int(spark.conf.get("spark.sql.shuffle.partitions")), PIECE_BATCHES)

    def leg():
        source = spark.readStream.schema(arriving.schema)
        stream = source.option("maxFilesPerTrigger", -(-slices // PIECE_BATCHES)).parquet(f"{out}/source")
        piece_stream.run_pieces(stream, f"{out}/checkpoint", f"{out}/closed")

    order = ["arrived_at", "path", "line_number"]
    _two_arrivals(arriving, order, f"{out}/source", leg, slices)
    last = files.agg(F.max("modified_at")).first()[0]
    if last is not None:
        append_slices(piece_stream.heartbeat(spark, last), f"{out}/source", order)
        leg()
    return piece_stream.piece_verdicts(spark, f"{out}/closed").select("path", "is_valid", "errors")


MONTHLY_MARTS_STREAM_SQL = SALESPERSON_MONTHLY_SALES_SQL

STORE_CUSTOMERS_STREAM_SQL = f"""
SELECT store_id, {MONTH_SQL} AS sales_month, count(*) AS transaction_count,
       count(DISTINCT customer_id) AS unique_customers
FROM sale_facts GROUP BY 1, 2
"""

LANDING_STREAM_INGEST_SQL = f"""
WITH {LANDING_CTES}
SELECT path, line_number, {", ".join(
    f"max(CASE WHEN col = '{c}' AND NOT {_IS_NULL} THEN value END) AS {c}" for c in SALE_COLUMNS
)}
FROM cells WHERE path IN (SELECT path FROM verdicts WHERE len(errors) = 0)
GROUP BY path, line_number
"""

LANDING_PIECES_STREAM_SQL = f"""
WITH {LANDING_CTES}
SELECT path, len(errors) = 0 AS is_valid, errors FROM verdicts
WHERE path IN (SELECT path FROM landing_lines)
"""
