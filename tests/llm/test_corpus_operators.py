"""Corpus operators against brute-force versions, round trips and held-out labels.

All texts, credentials among them, are made up for the tests.
"""

from __future__ import annotations

import os
import re
import time
import tracemalloc

import numpy as np
import pytest
import xxhash
import zstandard
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salesmart.llm import (
    chunk_codec, components, decontamination, embedding_dedup, language_id, quality, secret_scan, simhash_dedup,
    suffix_dedup, token_files, toxicity, training,
)
from salesmart.llm.encoding import vocabulary_path
from salesmart.llm.storage import read_table
from salesmart.llm.suffix_sort import suffix_array

WORDS = "harbour lantern quietly seventeen copper window gather winter orchard silver morning anchor".split()
TEST_ITEM = "Which copper lantern hung above the old harbour gate in winter? The seventeenth one, made by Anna."


def passage(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


TEXTS = [
    None, "", " \t\n", "one", "one", "a b", passage(1, 60), passage(1, 60), passage(1, 59) + " extra",
    "Prefix first. " + passage(1, 60) + " And then. " + passage(2, 40), passage(2, 40).upper(),
    "Éa naïve “quotes” 中文 text\x1c with <|endoftext|> and 's marks", "a" * 3000, "x y " * 5000,
    f"Some words before. {TEST_ITEM} Some words after.",
    'api_key = "Zk3/9x+Qq1", token=ab; password: token = abcdefgh ' + "AKIA" + "Q" * 16 + " é" + "0a" * 12,
]
SCHEMA = "doc_id long, text string, lang string, label string, word string, spans int, n_chars long"


@pytest.fixture(scope="module")
def docs(spark):
    """Odd documents with extra columns whose names operators use themselves."""
    rows = [(i, t, "en", "x", None, 1, len(t or "")) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}


def grouped(size: int, pairs) -> list[int]:
    root = list(range(size))
    for _ in range(size):
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3), (200, 150)]
    found = components.connected_components(spark.createDataFrame(edges, "a long, b long"))
    roots = {r["node"]: r["component"] for r in found.collect()}
    assert roots == {i: 1 for i in range(2, 41)} | {i: 100 for i in range(101, 140)} | {200: 150}


def test_simhash_groups_match_brute_force(docs, empty):
    def fingerprint(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        if not words:
            return 0
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(t) for t in TEXTS]
    close = [(i, j) for i, a in enumerate(prints) for j, b in enumerate(prints) if i < j and (a ^ b).bit_count() <= 3]
    found = by_id(simhash_dedup.simhash_groups(docs))
    assert [found[i]["print"] % 2**64 for i in range(len(TEXTS))] == prints
    assert [found[i]["component_id"] for i in range(len(TEXTS))] == grouped(len(TEXTS), close)
    assert simhash_dedup.simhash_groups(empty).count() == 0


def test_rows_that_repeat_a_doc_id_leave_one_row_a_group(spark):
    a, b, c = passage(1, 60), passage(2, 60), passage(3, 60)
    rows = [(1, a), (1, a), (1, b), (2, a), (3, c), (4, c), (4, passage(4, 60)), (5, None), (5, None), (None, passage(5, 60))]
    left = simhash_dedup.without_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, left), key=str) == sorted([(1, a), (1, b), (3, c), rows[6], (5, None), rows[9]], key=str)


def test_gray_index_loses_no_pair():
    rng = np.random.default_rng(4)
    base = rng.integers(0, 1 << 62, 60, dtype=np.uint64)
    near = base[rng.integers(0, 60, 400)]
    for _ in range(4):
        near = near ^ (np.uint64(1) << rng.integers(0, 64, 400).astype(np.uint64))
    prints, group = np.unique(np.r_[base, near]), None
    group = rng.integers(0, 2, len(prints))
    left, right = simhash_dedup.close_pairs(group, prints, 3)
    found = {tuple(sorted(p)) for p in zip(left.tolist(), right.tolist(), strict=True)}
    apart = np.bitwise_count(prints[:, None] ^ prints)
    wanted = np.argwhere((apart <= 3) & (group[:, None] == group))
    assert found == {(a, b) for a, b in wanted.tolist() if a < b}


def test_similar_vectors_link_and_odd_ones_do_not(spark):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((30, 16))
    vectors = centres[rng.integers(0, 30, 3000)] + 0.09 * rng.standard_normal((3000, 16))
    rows = [(i, v.tolist(), int(i % 2)) for i, v in enumerate(vectors)]
    rows += [(3000, rows[0][1], 0), (3001, None, 0), (3002, [0.0] * 16, 0), (3003, [float("nan")] * 16, 0)]
    rows += [(3004, [None] + [1.0] * 15, 0), (3005, rows[0][1], None), (3006, [1.0, 2.0], 0)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r["vec_id"]: r for r in embedding_dedup.near_duplicate_vectors(frame, 0.98).collect()}
    unit = np.r_[vectors, vectors[:1]]
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.r_[np.arange(3000) % 2, 0]
    near = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(near, False)
    assert near.sum() > 1000
    assert [found[i]["n_links"] for i in range(3001)] == near.sum(axis=1).tolist()
    root = components.local_roots(3001, *np.nonzero(near))
    assert [found[i]["component_id"] for i in range(3001)] == root.tolist()
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in range(3001, 3007))
    assert embedding_dedup.near_duplicate_vectors(frame.limit(0), 0.98).count() == 0


def test_secrets_are_found_once_per_blob_and_redacted(spark, docs, empty, tmp_path):
    patterns = [
        (re.compile(r"(?ai:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"), 1, 6),
        (re.compile("AKIA[A-Z0-9]+"), 0, 20),
        (re.compile("[0-9a-f]+"), 0, 24),
    ]

    def brute(text):
        return sorted(
            (m.start(), k, m.end())
            for k, (p, group, least) in enumerate(patterns) for m in p.finditer(text or "") if len(m[group]) >= least
        )

    found = by_id(secret_scan.with_secrets(docs))
    assert [[tuple(s) for s in found[i]["secret_spans"]] for i in range(len(TEXTS))] == [brute(t) for t in TEXTS]
    assert len(brute(TEXTS[-1])) == 3
    ledger = secret_scan.scan_blobs(docs)
    assert ledger.count() == len({t or "" for t in TEXTS})
    later = docs.union(spark.createDataFrame([(99, "new text", "en", "x", None, 1, 8)], SCHEMA))
    assert secret_scan.scan_blobs(later, ledger).count() == 1
    folder = str(tmp_path / "ledger")
    secret_scan.update_ledger(docs, folder)
    assert by_id(secret_scan.with_secrets(later, folder))[15]["secret_spans"] == found[15]["secret_spans"]
    assert secret_scan.update_ledger(later, folder).count() == ledger.count() + 1
    clean = by_id(secret_scan.redact_secrets(docs))
    assert clean[15]["text"].count("[secret]") == 3 and "Zk3" not in clean[15]["text"]
    assert clean[15]["n_chars"] == len(clean[15]["text"]) and clean[6]["text"] == TEXTS[6]
    assert secret_scan.with_secrets(empty).count() == 0


def test_a_long_text_full_of_secrets_is_redacted_whole(spark):
    # Made-up credentials; some run over the joints between pieces, some hold others.
    part = "é" * 50 + " password=" + "0a" * 15 + " and " + "0b" * 700 + "\n"
    text = part * 3000
    rows = [(1, text, [(0, 1, 2)], 9), (1, text, None, None), (2, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, secret_spans array<struct<a:int,b:int,c:int>>, cuts int")
    began = time.perf_counter()
    clean = secret_scan.redact_secrets(docs).collect()
    assert time.perf_counter() - began < 60
    wanted = ("é" * 50 + " [secret] and [secret]\n") * 3000
    assert [r["text"] or "" for r in clean if r["doc_id"] == 2] == [""]
    assert all(r["text"] == wanted for r in clean if r["doc_id"] == 1) and len(clean) == 3
    assert clean[0].asDict().keys() == set(docs.columns) and {r["cuts"] for r in clean} == {9, None}


def test_token_files_and_chunks_agree_with_the_library(docs, empty):
    library = Tokenizer.from_file(vocabulary_path())
    ids = [library.encode(t or "", add_special_tokens=False).ids for t in TEXTS]
    coded = by_id(chunk_codec.encode_and_decode(docs, vocabulary_path()))
    assert [coded[i]["ids"] for i in range(len(TEXTS))] == ids
    assert [coded[i]["decoded"] for i in range(len(TEXTS))] == [
        library.decode(x, skip_special_tokens=False) for x in ids
    ]
    read = by_id(token_files.read_token_files(token_files.write_token_files(docs, vocabulary_path())))
    assert [read[i]["ids"] for i in range(len(TEXTS))] == [[*x, 1] for x in ids]
    assert [read[i]["start"] for i in range(len(TEXTS))] == [sum(len(x) + 1 for x in ids[:i]) for i in range(len(ids))]
    assert chunk_codec.encode_and_decode(empty, vocabulary_path()).count() == 0
    assert token_files.read_token_files(token_files.write_token_files(empty, vocabulary_path())).count() == 0


@pytest.mark.parametrize("top", [1, 50, 10**12])
def test_elias_fano_returns_every_value(top):
    values = np.sort(np.random.default_rng(top % 97).integers(0, top, 700))
    coded = token_files.EliasFano.encode(values)
    assert coded.select(0, 700).tolist() == values.tolist() == [int(coded.select(i, i + 1)[0]) for i in range(700)]


def test_suffix_array_sorts_suffixes():
    rng = np.random.default_rng(6)
    for _ in range(300):
        text = rng.integers(0, rng.integers(1, 5), rng.integers(0, 40)).tolist()
        assert suffix_array(np.array(text, np.int64)).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def check_passages(found: dict, texts: list) -> None:
    seen = set()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        strings = [data[k : k + 50] for k in range(len(data) - 49)]
        gone = {k + j for k, s in enumerate(strings) if s in seen for j in range(50)}
        seen.update(strings)
        assert found[i]["kept"] == bytes(b for k, b in enumerate(data) if k not in gone)
        assert sum(s["end"] - s["start"] for s in found[i]["spans"]) == len(gone)


def test_repeated_passages_go_byte_by_byte(docs, empty):
    check_passages(by_id(suffix_dedup.without_repeats(docs)), TEXTS)
    assert suffix_dedup.without_repeats(empty).count() == 0


def test_a_passage_of_very_many_documents_is_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "CROWD", 8)
    monkeypatch.setattr(suffix_dedup, "SORTED_ROWS", 300)
    line = "Licensed to everyone: copy, change and share this text as you like, but keep this line."
    texts = [f"{passage(i, 9)} {line[i % 7 :]} {passage(i % 90, 12)}" if i % 3 else passage(i, 20) for i in range(900)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    crowded = spark.sparkContext.broadcast(suffix_dedup.crowded_anchors(frame))
    assert len(crowded.value)
    dealt = suffix_dedup.shared_anchors(suffix_dedup.packed_anchors(frame, 1, crowded), 1)
    assert dealt.groupBy("anchor").count().agg(F.max("count")).first()[0] < 600
    check_passages(by_id(suffix_dedup.without_repeats(frame)), texts)


def test_a_passage_of_very_many_documents_is_moved_a_few_times(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "CROWD", 8)
    line = "Licensed to everyone: copy, change and share this text as you like, but keep this line."
    frame = spark.createDataFrame([(i, line) for i in range(900)], "doc_id long, text string").repartition(5)
    crowded = spark.sparkContext.broadcast(suffix_dedup.crowded_anchors(frame))
    held = suffix_dedup.crowded_surroundings(frame, crowded)
    rows, places = held.agg(F.count("*"), F.sum(F.size("places"))).first()
    assert places == 900 * len(crowded.value) and rows == 5 * len(crowded.value)


def test_surroundings_of_a_cell_are_held_once():
    rng, rows, count = np.random.default_rng(8), [], 10_000
    for _ in range(20):
        sizes = np.full(count, 84, np.uint8)
        columns = [np.arange(count), np.arange(count, dtype=np.int32), sizes // 2, sizes]
        data = b"".join([*map(suffix_dedup.planes, columns), rng.bytes(84 * count)])
        rows.append({"count": count, "packed": zstandard.ZstdCompressor().compress(data)})
    tracemalloc.start()
    try:
        found = suffix_dedup.unpack(rows)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert [len(x) for x in found] == [20 * count] * 4 + [20 * 84 * count]
    assert peak < 1.5 * sum(x.nbytes for x in found)


def test_anchors_are_compared_in_slices_that_keep_equal_ones_together(monkeypatch):
    monkeypatch.setattr(suffix_dedup, "COMPARED", 100)
    keys = np.random.default_rng(9).integers(0, 1000, 3000).astype(np.uint64)
    found = list(suffix_dedup.slices(keys))
    assert sorted(np.concatenate(found).tolist()) == list(range(3000)) and max(map(len, found)) < 200
    assert sum(len(np.unique(keys[own])) for own in found) == len(np.unique(keys))


def test_benchmark_items_are_found_and_nothing_else(spark, docs, empty):
    items = spark.createDataFrame([(7, TEST_ITEM), (8, None), (9, ""), (None, "x")], "item_id long, text string")
    assert [(r["doc_id"], r["item_id"]) for r in decontamination.contaminated(docs, items).collect()] == [(14, 7)]
    left = decontamination.without_contaminated(docs, items)
    assert left.columns == docs.columns and left.count() == len(TEXTS) - 1
    assert decontamination.contaminated(docs, items.limit(0)).count() == 0
    assert decontamination.contaminated(empty, items).count() == 0


def test_short_benchmark_items_are_found_word_by_word(spark):
    items = [(1, "Capital of Peru? Lima."), (2, "capital of peru? lima."), (3, "法国的首都是哪里？巴黎"), (4, "ที่ไหน"), (5, "海")]
    items += [(6, "7+8=15"), (7, " \n"), (8, "水在标准大气压下加热到一百度时会发生什么变化？它会沸腾并变成水蒸气。")]
    texts = [
        "He asked: “Capital of Peru? Lima.” Then he left.", "The capital of Peru is not far; Lima it is.",
        "请看这道题：法国的首都是哪里？巴黎。谢谢", "巴黎是法国的首都", "เขาอยู่ที่ไหนครับ", "(7+8=15)", "17+8=15", "7+8=1", "大海很蓝",
        "题目如下：水在标准大气压下加热到一百度时会发生什么变化？它会沸腾并变成水蒸气。下一题", None, "Capital of Peru?", "Lima.",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.contaminated(docs, benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(0, 1), (0, 2), (2, 3), (4, 4), (5, 6), (8, 5), (9, 8)}
    left = decontamination.without_contaminated(docs, benchmark.where("item_id < 4"))
    assert sorted(r["doc_id"] for r in left.collect()) == [1, *range(3, 13)]


def test_classifiers_hold_on_documents_they_never_saw(spark, mid_dir, docs, empty):
    stored, labels = read_table(spark, mid_dir, "documents"), read_table(spark, mid_dir, "labels")
    held = training.fold(F.col("doc_id"), 5) == 0
    vectors = quality.word_vectors(stored)
    network = quality.fit_quality(stored, labels.where(~held), vectors)
    scored = quality.score_quality(stored, vectors, network).join(labels.where(held), "doc_id").toPandas()
    assert ((scored["score"] >= 0.3) == (scored["quality"] == 1)).mean() > 0.9
    assert quality.score_quality(docs, vectors, network).count() == len(TEXTS)
    assert quality.fit_quality(stored, labels.limit(0), vectors) is None

    model = toxicity.fit_severity(stored, labels.where(~held))
    marked = labels.where(held).select("doc_id", F.col("toxic").alias("label"))
    scored = toxicity.score_severity(stored, model).join(marked, "doc_id").toPandas()
    assert scored.loc[scored["label"] == 0, "toxic"].mean() < 0.02
    assert scored.loc[scored["label"] == 1, "toxic"].mean() > 0.5
    assert toxicity.score_severity(docs, model).where("toxic").count() == 0
    assert toxicity.without_toxic(docs, model).columns == docs.columns
    assert toxicity.score_severity(empty, model).count() == 0
    assert toxicity.score_severity(docs, toxicity.fit_severity(stored, labels.limit(0))).where("toxic").count() == 0

    fold = training.fold(F.col("doc_id"), 4) == 2
    pieces = language_id.public_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    languages = language_id.fit_languages(stored.where(~fold), pieces)
    found = language_id.identify(stored, languages).join(stored.where(fold).select("doc_id", "lang"), "doc_id")
    assert found.where("lang = lang_pred").count() > 0.97 * found.count()
    odd = by_id(language_id.identify(docs, languages))
    assert [odd[i]["lang_pred"] for i in range(3)] == ["und"] * 3
    assert language_id.identify(empty, language_id.fit_languages(empty, pieces)).count() == 0


def test_a_much_copied_toxic_text_hides_no_other_toxic_words(spark):
    # Made-up words stand for toxic ones.
    rng = np.random.default_rng(8)
    bad = [3 * c for c in "abcdefghij"]
    copied = " ".join("".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), 7)) for _ in range(400)) + " " + " ".join(bad[:5])
    toxic = [f"{passage(i, 30)} {' '.join(rng.choice(bad[5 * (i >= 40) :], 4, replace=False))}" for i in range(60)]
    texts = [passage(1000 + i, 34) for i in range(600)] + toxic + [copied] * 300
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = frame.select("doc_id", (F.col("doc_id") >= 600).cast("int").alias("toxic"))
    held = (F.col("doc_id") >= 640) & (F.col("doc_id") < 660)
    found = by_id(toxicity.score_severity(frame, toxicity.fit_severity(frame, labels.where(~held))))
    assert all(found[i]["toxic"] for i in range(640, 661))
    assert not any(found[i]["toxic"] for i in range(600))


def test_pipeline_stages_keep_columns_and_clean_documents(spark, small_dir):
    import corpus_pipeline

    docs = read_table(spark, small_dir, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, small_dir)
        assert left.columns == docs.columns and 0 < left.count() <= docs.count()
        assert stage(spark, docs.limit(0), small_dir).count() == 0
