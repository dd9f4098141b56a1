"""Clustering, fill-in-middle and repetition rules on rows made up to be odd: nulls, repeats, ties, long texts."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pytest

from salesmart.llm import centroid_clustering, fill_in_middle, quality_rules
from salesmart.llm.encoding import block_encoder, vocabulary_path
from salesmart.llm.text import blocks

LONG = "Wörter und Zeilen,\n" * 40_000
TEXTS = [
    None, "", " \n\t", "é", "  two  words ", "one\ntwo\n\nthree\n", "has <P> a mark", "中文 text\r\nmore", "same", "same",
    "a b c d e f g h i j " * 3, LONG,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "form", 1, 2) for i, t in enumerate(TEXTS)] + [(9, "same", "x", None, None), (None, "no id", "x", 1, 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, form string, n int, output int").repartition(3)


def starts(text: str, unit: str) -> list[int]:
    """Where units begin."""
    pattern = {"characters": r"(?s).", "words": r"[^ \t-\r]+", "lines": r"(?s)[^\n]*\n|[^\n]+$"}[unit]
    return [m.start() for m in re.finditer(pattern, text)]


@pytest.mark.parametrize("unit", ["characters", "words", "lines"])
def test_middle_is_cut_between_units(docs, unit):
    moved = fill_in_middle.rearrange(docs, unit, moved_percent=100)
    rows = moved.withColumn("text", fill_in_middle.restored(moved["output"], moved["form"])).collect()
    assert len(rows) == len(TEXTS) + 2
    for row in rows:
        text = "no id" if row["doc_id"] is None else TEXTS[row["doc_id"]] or ""
        begins = starts(text, unit)
        assert (row["text"], row["n"]) == (text, len(begins))
        assert (row["form"] == "plain") == (not text or "<P>" in text)
        if row["form"] != "plain":
            cuts = {row["prefix_chars"], row["prefix_chars"] + row["middle_chars"]}
            assert cuts <= {*begins, len(text)}


def test_wavelet_ranks_count_every_class():
    values = np.random.default_rng(1).integers(0, 5, 1000).astype(np.uint8)
    matrix, at = fill_in_middle.WaveletMatrix.build(values, 3), np.arange(1001)
    for value in range(5):
        assert matrix.rank(value, at).tolist() == np.r_[0, np.cumsum(values == value)].tolist()


def test_repetition_of_odd_texts(docs):
    found = quality_rules.measure_repetition(docs)
    found = found.withColumn("kept", quality_rules.acceptable())
    rows = {r["doc_id"]: r for r in found.collect()}
    assert found.count() == len(TEXTS) + 2
    assert all(v == 0 for i in range(3) for k, v in rows[i].asDict().items() if k not in ("doc_id", "kept"))
    long = rows[len(TEXTS) - 1]
    assert (long["n_words"], long["n_dup_lines"], long["n_repeat_words"]) == (120_000, 39_999, 120_000)
    assert long["dup_line_chars"] == 39_999 * 16 and long["repeat_chars_5"] == long["word_chars"] == 40_000 * 16
    assert rows[10]["repeat_chars_10"] == 30 and rows[5]["n_dup_lines"] == 0
    assert not any(r["kept"] for r in rows.values())


def test_a_phrase_used_again_and_again_fails_at_short_lengths_only(spark):
    rng = np.random.default_rng(2)
    varied = [" ".join(f"w{x}" for x in rng.integers(0, 10**6, 400)), " ".join(f"on the other hand we w{i}" for i in range(80))]
    frame = spark.createDataFrame(list(enumerate(varied)), "doc_id long, text string")
    measured = quality_rules.measure_repetition(frame)
    rows = measured.withColumn("kept", quality_rules.acceptable()).orderBy("doc_id").collect()
    assert rows[0]["kept"] and not rows[1]["kept"]
    assert rows[1]["n_repeat_words"] == 0 and rows[1]["repeat_chars_5"] > rows[1]["repeat_chars_6"] == 0


def lloyd(x: np.ndarray, first: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    centroids = first
    for turn in range(rounds + 1):
        squares = ((x[:, None] - centroids) ** 2).sum(axis=2)
        near = squares.argmin(axis=1)
        if turn < rounds:
            centroids = np.array([x[near == c].sum(0) // (near == c).sum() if (near == c).any() else v for c, v in enumerate(centroids)])
    return near, squares.min(axis=1)


@pytest.mark.parametrize("rounds", [0, 1, 7, 40])
def test_clusters_equal_plain_rounds(spark, rounds):
    rng = np.random.default_rng(rounds)
    # Whole numbers on a small grid, so that many distances tie.
    x = np.r_[rng.integers(-3, 4, (900, 2)), np.tile([[9, 9]], (300, 1)), np.tile([[-9, 9]], (5, 1))]
    rows = [(i, [float(a), float(b)], 1) for i, (a, b) in enumerate(x.tolist())]
    odd = [(2000, None, 1), (2001, [1.0], 1), (2002, [1.0, None], 1), (2003, [1.0, float("nan")], 1), (2004, [1e300, 1.0], 1)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, cluster int").repartition(5)
    found = centroid_clustering.cluster_vectors(frame, k=6, rounds=rounds, dims=2, scale=1).collect()
    got = {r["vec_id"]: (r["cluster"], r["distance"]) for r in found}
    assert len(found) == len(got) == len(x)
    start = centroid_clustering.cluster_vectors(frame, k=6, rounds=0, dims=2, scale=1).collect()
    first = np.array([next(r["centroid"] for r in start if r["cluster"] == c) for c in sorted({r["cluster"] for r in start})])
    if len(first) == 6:
        near, away = lloyd(x, first, rounds)
        assert got == {i: (int(c), int(d)) for i, (c, d) in enumerate(zip(near, away, strict=True))}
    assert {r["inertia"] for r in found} == {sum(d for _, d in got.values())}


def test_few_or_no_vectors(spark):
    frame = spark.createDataFrame([(1, [0.5, 0.5], 0), (1, [0.5, 0.5], 0), (2, [-2.0, 3.0], 0)], "vec_id long, embedding array<float>, x int")
    found = centroid_clustering.cluster_vectors(frame, dims=2).collect()
    assert sorted((r["vec_id"], r["distance"]) for r in found) == [(1, 0), (1, 0), (2, 0)]
    none = centroid_clustering.cluster_vectors(frame.limit(0), dims=2)
    assert none.count() == 0 and none.columns == ["vec_id", "cluster", "distance", "centroid", "cluster_inertia", "inertia"]
    for empty in (quality_rules.measure_repetition, fill_in_middle.rearrange):
        assert empty(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("size", [50, 5000])
def test_blocks_encode_as_the_library_does(size):
    rng, letters = np.random.default_rng(size), list("abAB.,!-'é É×÷ßñ中 \n\tz9_😀ÃàÃ\x1c")
    texts = ["".join(rng.choice(letters, rng.integers(0, 40))) for _ in range(2000)]
    encoder = block_encoder(vocabulary_path())
    for block in blocks(pa.array(texts), size, lower=False):
        ids, ends = encoder.encode(block, 1)
        for text, found in zip(texts[block.first :], np.split(ids, ends[:-1]), strict=False):
            assert found.tolist() == [*encoder.words.tokenizer.encode(text, add_special_tokens=False).ids, 1]
