"""Tables that a job stores on the way, in the folder all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.session import hadoop_fs, run_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The stored table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Scratch:
    """Intermediate tables of one job; ``drop`` deletes one that this object wrote."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark, self.folder, self.written = spark, run_dir(spark, label), 0

    def store(self, df: DataFrame) -> tuple[DataFrame, str]:
        """Write ``df`` and read it back: later steps no longer depend on its inputs."""
        self.written += 1
        path = f"{self.folder}/{self.written}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path), path

    def drop(self, path: str) -> None:
        if path.startswith(f"{self.folder}/"):
            fs, jpath = hadoop_fs(self.spark, path)
            fs.delete(jpath, True)
