"""Prepares the documents of a corpus for training a language model, stage by stage.

``STAGES`` lists the stages in order.  Each takes (spark, docs, folder), works on
all that the one before kept, and returns the rows it keeps with the columns of
``documents``; the last returns the encoded corpus.  ``run`` applies them, and
stores the result of each stage before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.llm import chunk_codec, decontamination, secret_scan, simhash_dedup, toxicity
from salesmart.llm.encoding import vocabulary_path
from salesmart.llm.storage import Scratch, read_table


def reject_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose expected toxicity severity is too high."""
    model = toxicity.fit_severity(docs, read_table(spark, folder, "labels"))
    return toxicity.without_toxic(docs, model)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash_dedup.without_near_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a test item of the benchmark."""
    return decontamination.without_contaminated(docs, read_table(spark, folder, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets within the texts."""
    return secret_scan.redact_secrets(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with their decoding."""
    return chunk_codec.encode_and_decode(docs, vocabulary_path())


STAGES = [
    ("toxicity", reject_toxic),
    ("simhash near-dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scans", redact_secrets),
    ("bpe encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The corpus in ``sf_dir`` after all stages."""
    docs, scratch = read_table(spark, sf_dir, "documents"), Scratch(spark, "corpus")
    for _, stage in STAGES:
        docs, _ = scratch.store(stage(spark, docs, sf_dir))
    return docs
