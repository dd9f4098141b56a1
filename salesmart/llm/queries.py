"""The corpus operators applied to the stored tables, each a function of (spark, folder)."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import (
    centroid_clustering, chunk_codec, decontamination, embedding_dedup, fill_in_middle, language_id, quality,
    quality_rules, secret_scan, simhash_dedup, suffix_dedup, token_files, toxicity,
)
from salesmart.llm.encoding import vocabulary_path
from salesmart.llm.storage import read_table
from salesmart.llm.training import fold

LANGUAGE_PIECES = "byte_bpe_multi_50k.tiktoken"


def toxicity_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of every document, and whether it counts as toxic."""
    docs = read_table(spark, folder, "documents")
    return toxicity.score_severity(docs, toxicity.fit_severity(docs, read_table(spark, folder, "labels")))


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings of one label with cosine 0.98 or more."""
    return embedding_dedup.near_duplicate_vectors(read_table(spark, folder, "embeddings"), 0.98)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by kind, and their places."""
    found = secret_scan.with_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    kinds = F.array(*(F.lit(r.kind) for r in secret_scan.RULES))
    listed = F.transform("secret_spans", lambda s: F.concat_ws(":", kinds[s["kind"]], s["start"], s["end"]))
    held = F.transform("secret_spans", lambda s: s["kind"])
    counts = [
        (F.size(held) - F.size(F.array_remove(held, kind))).cast("long").alias(f"n_{rule.kind}")
        for kind, rule in enumerate(secret_scan.RULES)
    ]
    spans = F.array_join(listed, ",")
    return found.select("doc_id", *counts, F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash_dedup.simhash_groups(read_table(spark, folder, "documents"))
    return groups.select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id", "kept"
    )


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, written to binary files and read back."""
    manifest = token_files.write_token_files(read_table(spark, folder, "documents"), vocabulary_path())

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, bounds = batch.column(2).values.to_numpy(), batch.column(2).offsets.to_numpy()
            sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(bounds, bounds[1:], strict=False)]
            sizes = pa.array(bounds[1:] - bounds[:-1], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), sizes, pa.array(sums, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"],
            )

    read = token_files.read_token_files(manifest)
    return read.mapInArrow(summed, "doc_id long, start long, n_tokens long, ids_crc32 long")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the tokens of every document and of their decoding."""
    coded = chunk_codec.encode_and_decode(read_table(spark, folder, "documents"), vocabulary_path())
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that earlier documents hold."""
    found = suffix_dedup.without_repeats(read_table(spark, folder, "documents"))
    size = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id", "n_bytes", size.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of good quality of every document; one fold of five is never learnt from."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    vectors = quality.word_vectors(docs)
    network = quality.fit_quality(docs, labels.where(fold(F.col("doc_id"), 5) != 0), vectors)
    return quality.score_quality(docs, vectors, network).select(
        "doc_id",
        (fold(F.col("doc_id"), 5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; one fold of four is never learnt from."""
    docs = read_table(spark, folder, "documents")
    pieces = language_id.public_pieces(os.path.join(os.environ["TOKENIZER_DIR"], LANGUAGE_PIECES))
    model = language_id.fit_languages(docs.where(fold(F.col("doc_id"), 4) != 2), pieces)
    return language_id.identify(docs, model).select(
        "doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"), "lang_pred", "score"
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a test item of the benchmark, with the item."""
    return decontamination.contaminated(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every embedding, with its distance from the centroid and the inertia."""
    found = centroid_clustering.cluster_vectors(read_table(spark, folder, "embeddings"))
    return found.select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia",
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"),
    )


def fill_in_middle_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document rewritten for filling in its middle, and of the text rebuilt from that."""
    moved = fill_in_middle.rearrange(read_table(spark, folder, "documents"))
    text = fill_in_middle.restored(F.col("output"), F.col("form"))
    return moved.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(text, 256).alias("restored_sha256"),
    )


def document_repetition(spark: SparkSession, folder: str) -> DataFrame:
    """How much every document repeats itself, and whether it passes the quality rules."""
    found = quality_rules.measure_repetition(read_table(spark, folder, "documents"))
    base = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return found.select(
        *base, quality_rules.too_short_or_repeated().alias("base_failed"), quality_rules.acceptable().alias("kept"),
        *(c for c in found.columns if c not in base),
    )
