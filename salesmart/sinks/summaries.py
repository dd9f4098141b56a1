"""Monthly spend summaries of every load, from which the monthly marts are kept up to date.

The sales table is a set of loads, each written once.  For each load this
module stores its partial sums per customer, per salesperson and month.  A
month of a mart is the merged partial sums of that month, so bringing the marts
up to date reads the sales of new loads and the summaries of the months they
touch, never the sales loaded before.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators import marts
from salesmart.session import hadoop_fs, list_subfolders, path_exists
from salesmart.sinks.files import write_partitioned

SPEND = (
    "customer_id long, sales_person_id long, _sum decimal(18,2), _rows long, _costed long, "
    "_set long, max_id long, _month date"
)
MARTS: dict[str, tuple[Callable[[DataFrame], DataFrame], str]] = {
    "customer_monthly_purchases": (marts.customer_monthly_from_sets, "purchase_month"),
    "sales_team_incentives": (marts.salesperson_monthly_from_sets, "sales_month"),
}


class SpendSummaries:
    """The summaries under ``<root>/spend`` and the marts beside them.

    A summary is named for its load and the time at which that was written, so
    a load that is written again gets a new one.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _name(self, load: str, path: str) -> str:
        done = f"{path}/_SUCCESS"
        fs, written = hadoop_fs(self.spark, done if path_exists(self.spark, done) else path)
        return f"summary={load.replace('=', '-')}-{fs.getFileStatus(written).getModificationTime()}"

    def _read(self, names: list[str]) -> DataFrame:
        reader = self.spark.read.schema(SPEND).option("basePath", f"{self.root}/spend")
        return reader.parquet(*[f"{self.root}/spend/{n}" for n in names])

    def summarise(self, loads: dict[str, str]) -> list[str]:
        """Summarise each load (name to folder) that has no summary yet; names of all their summaries."""
        names = []
        for load, path in loads.items():
            name = self._name(load, path)
            names.append(name)
            target = f"{self.root}/spend/{name}"
            if not path_exists(self.spark, f"{target}/_SUCCESS"):
                sales = self.spark.read.parquet(path)
                spend = marts.spend_by_customer_and_person(sales, monthly=True, extra=[F.max("id").alias("max_id")])
                write_partitioned(spend, target, "_month")
        return names

    def last_id(self, names: list[str]) -> int:
        """The largest sale id among the summarised loads."""
        return self._read(names).agg(F.max("max_id")).first()[0] or 0

    def publish(self, names: list[str]) -> list[str]:
        """Bring both marts in line with the given summaries, rewriting only months that changed.

        ``<root>/published`` lists every summary that the marts have met and whether
        they include it.  Months of any other summary, such as one left by a run
        that failed, are computed anew.  Returns the rewritten months.
        """
        log, known = f"{self.root}/published", {}
        if path_exists(self.spark, f"{log}/_SUCCESS"):
            known = dict(self.spark.read.parquet(log).select("summary", "included").collect())
        met = {n: n in names for n in list_subfolders(self.spark, f"{self.root}/spend")}
        changed = [n for n, included in met.items() if known.get(n) != included]
        # Folder names alone tell the months; there are few, however many sales.
        months = {m for n in changed for m in list_subfolders(self.spark, f"{self.root}/spend/{n}")}
        first = not known
        if not changed:
            return []
        days = [m.partition("=")[2] for m in months]
        dated = [d for d in days if d[:1].isdigit()]
        touched = F.col("_month").isin([F.lit(d).cast("date") for d in dated]) if dated else F.lit(False)
        if len(dated) < len(days):
            touched |= F.col("_month").isNull()
        merged = marts.merge_spend(self._read(names).where(touched))
        for table, (mart, month) in MARTS.items():
            write_partitioned(mart(merged), f"{self.root}/{table}", month, only_touched=not first)
        self.spark.createDataFrame(list(met.items()), "summary string, included boolean").coalesce(1).write.mode(
            "overwrite"
        ).parquet(log)
        return sorted(days)
