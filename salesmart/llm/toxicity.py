"""Toxicity severity by cumulative-link ordinal regression over sparse word features.

Severity grades are ordered: 0 is clean, and toxic documents have a grade for
each further step in how dense their telling words are.  One weight per word
serves all thresholds between grades, so the chance of reaching grade k is
``sigmoid(words . weights - threshold[k])``, and the sum of these chances is the
expected severity.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.storage import Scratch
from salesmart.llm.text import Block, blocks, filter_texts, find, prefix_hashes, span_hashes, tokens
from salesmart.llm.training import labelled_sample

GRADES = 3
# Labelled documents to learn from.
SAMPLE_ROWS = 8_000
# A word counts as telling when its documents are toxic this much beyond chance.
LEAST_DOCUMENTS = 3
LEAST_DEVIATIONS = 5.0
# Words also count by these leading bytes, so that inflected forms share a weight.
STEM_BYTES = (4, 5, 6)


class Severity(NamedTuple):
    """Sorted word hashes with their shared weights, the ascending thresholds of the
    grades, and the expected severity from which a document counts as toxic."""

    words: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray
    reject_from: float


def dampened(hits: np.ndarray) -> np.ndarray:
    """Scale of a document's telling words: many say more than few, but less than in proportion."""
    return 1 / np.sqrt(np.maximum(hits, 1))


def best_cut(severity: np.ndarray, bad: np.ndarray) -> float:
    """The cut between two severities that parts bad from other documents best (F1)."""
    order = np.argsort(-severity, kind="stable")
    right = np.cumsum(bad[order])
    f1 = 2 * right / (np.arange(1, len(bad) + 1) + bad.sum())
    last = np.r_[severity[order][1:] != severity[order][:-1], True]
    at = int(np.argmax(np.where(last, f1, 0)))
    below = severity[order][min(at + 1, len(bad) - 1)]
    return float((severity[order][at] + below) / 2)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def word_sums(at: np.ndarray, word: np.ndarray, weights: np.ndarray, size: int) -> np.ndarray:
    """Dampened sum of the weights of each document's words; document ``at[i]`` holds ``word[i]``."""
    return np.bincount(at, weights[word], size) * dampened(np.bincount(at, minlength=size))


def fit_cumulative_link(
    at: np.ndarray, word: np.ndarray, words: int, grade: np.ndarray, grades: int,
    steps: int = 600, rate: float = 0.1, ridge: float = 1e-4,
) -> tuple[np.ndarray, np.ndarray]:
    """Shared weights and ascending thresholds that maximise the likelihood of ``grade``.

    Document ``at[i]`` holds ``word[i]``, a number below ``words``; only these pairs take memory.
    """
    # Rows without any word differ by grade alone and are counted, not repeated.
    total, bare = len(grade), np.bincount(at, minlength=len(grade)) == 0
    kinds, counts = np.unique(grade[bare], return_counts=True)
    share_of = np.r_[np.ones(int((~bare).sum())), counts] / total
    at, grade = (np.cumsum(~bare) - 1)[at], np.r_[grade[~bare], kinds]
    size, row = len(grade), np.arange(len(grade))
    scale = dampened(np.bincount(at, minlength=size))
    weights, base, gaps = np.zeros(words), 0.0, np.zeros(grades - 1)
    moments = [np.zeros(words + grades) for _ in range(2)]
    for step in range(1, steps + 1):
        thresholds = base + np.r_[0.0, np.cumsum(np.exp(gaps))]
        score = np.bincount(at, weights[word], size) * scale
        reach = np.c_[np.ones(size), sigmoid(score[:, None] - thresholds), np.zeros(size)]
        share = np.maximum(reach[row, grade] - reach[row, grade + 1], 1e-12)
        slope = reach * (1 - reach)
        by_score = -(slope[row, grade] - slope[row, grade + 1]) / share * share_of
        by_threshold = np.zeros((size, grades + 2))
        by_threshold[row, grade] += slope[row, grade] / share * share_of
        by_threshold[row, grade + 1] -= slope[row, grade + 1] / share * share_of
        by_threshold = by_threshold.sum(axis=0)[1:-1]
        later = np.cumsum(by_threshold[::-1])[::-1]
        by_word = np.bincount(word, (by_score * scale)[at], words)
        gradient = np.r_[by_word + ridge * weights, later[0], later[1:] * np.exp(gaps)]
        moments[0] += 0.1 * (gradient - moments[0])
        moments[1] += 0.001 * (gradient**2 - moments[1])
        move = rate * moments[0] / (1 - 0.9**step) / (np.sqrt(moments[1] / (1 - 0.999**step)) + 1e-8)
        weights, base, gaps = weights - move[: len(weights)], base - move[len(weights)], gaps - move[len(weights) + 1 :]
    return weights, base + np.r_[0.0, np.cumsum(np.exp(gaps))]


def features(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of the words of each text in a block and of their stems."""
    seen = tokens(block)
    row = np.searchsorted(seen.rows, np.arange(len(seen.start)), "right") - 1
    sums = prefix_hashes(block.data)
    found = [(row, seen.hash)]
    for size in STEM_BYTES:
        long = np.flatnonzero(seen.end - seen.start > size)
        found.append((row[long], span_hashes(sums, seen.start[long], seen.start[long] + size)))
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def fit_severity(docs: DataFrame, labels: DataFrame, grades: int = GRADES) -> Severity:
    """Learn from a bounded sample of labelled documents (labels.toxic: 0 or 1).

    Copies of a text say no more than the text itself, so each distinct text
    counts once, with the label that most of its copies have.
    """

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                row, word = features(block)
                order = np.lexsort((word, row))
                row, word = row[order], word[order]
                fresh = np.ones(len(row), bool)
                fresh[1:] = (row[1:] != row[:-1]) | (word[1:] != word[:-1])
                row = pa.array(block.first + row[fresh])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(row), batch.column(2).take(row), pa.array(word[fresh].view(np.int64))],
                    ["name", "label", "word"],
                )

    scratch = Scratch(docs.sparkSession, "toxicity")
    toxic = (F.col("label") > 0).cast("int")
    copies = labelled_sample(docs, labels, "toxic", SAMPLE_ROWS)
    texts = copies.groupBy("text").agg((F.avg(toxic) >= 0.5).cast("int").alias("label"))
    sample, _ = scratch.store(texts.select(F.xxhash64("text").alias("name"), "text", "label"))
    bad_rate = sample.agg(F.coalesce(F.avg("label"), F.lit(0.0))).first()[0]
    nothing = Severity(np.zeros(0, np.uint64), np.zeros(0), np.full(grades, 60.0), np.inf)
    if bad_rate in (0.0, 1.0):
        return nothing
    held, _ = scratch.store(sample.mapInArrow(words, "name long, label int, word long"))
    seen = held.groupBy("word").agg(F.count("*").alias("n"), F.sum("label").alias("bad"))
    beyond = (F.col("bad") - F.col("n") * bad_rate) / F.sqrt(F.col("n") * bad_rate * (1 - bad_rate))
    telling = seen.where((F.col("bad") >= LEAST_DOCUMENTS) & (beyond >= LEAST_DEVIATIONS)).select("word")
    hits = held.join(F.broadcast(telling), "word").select("name", "word").toArrow()
    if not len(hits):
        return nothing
    each = sample.select("name", "label", F.coalesce(F.length("text"), F.lit(0)).alias("size")).toArrow()
    name, bad, size = (column.to_numpy() for column in each.sort_by("name").columns)
    at = np.searchsorted(name, hits["name"].to_numpy())
    word, column = np.unique(hits["word"].to_numpy().view(np.uint64), return_inverse=True)
    order = np.lexsort((column, at))
    at, column, bad = at[order], column[order], bad > 0
    # Toxic documents are graded by how many telling words they hold for their length.
    dense = np.bincount(at, minlength=len(name)) / np.maximum(size, 1)
    known = dense[bad & (dense > 0)]
    steps = np.quantile(known, np.arange(1, grades) / grades) if len(known) else np.zeros(0)
    grade = np.where(bad, 1 + np.searchsorted(steps, dense, "right"), 0)
    weights, thresholds = fit_cumulative_link(at, column, len(word), grade, grades)
    severity = sigmoid(word_sums(at, column, weights, len(name))[:, None] - thresholds).sum(axis=1)
    return Severity(word, weights, thresholds, best_cut(severity, bad))


def grade_chances(texts: pa.Array, model: Severity) -> np.ndarray:
    """Chance of each text to reach each grade above clean; repeated words count once."""
    sums = [np.zeros(0)]
    for block in blocks(texts):
        row, word = features(block)
        at = find(model.words, word)
        hit = at < len(model.words)
        row, word = np.divmod(np.unique(row[hit] * len(model.words) + at[hit]), max(len(model.words), 1))
        size = len(block.bounds) - 1
        sums.append(word_sums(row, word, model.weights, size))
    return sigmoid(np.concatenate(sums)[:, None] - model.thresholds)


def without_toxic(docs: DataFrame, model: Severity) -> DataFrame:
    """The rows of ``docs`` whose texts the model does not reject, with all their columns."""
    return filter_texts(docs, lambda texts: grade_chances(texts, model).sum(axis=1) < model.reject_from)


def score_severity(docs: DataFrame, model: Severity) -> DataFrame:
    """``docs`` (doc_id, text) as (doc_id, severity, p_toxic, toxic), one row each.

    Null and empty texts have no words and get the base severity.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            reach = grade_chances(batch.column(1), model)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(reach.sum(axis=1)), pa.array(reach[:, 0])], ["doc_id", "severity", "p_toxic"]
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = rows.mapInArrow(scored, "doc_id long, severity double, p_toxic double")
    return found.withColumn("toxic", F.col("severity") >= model.reject_from)
