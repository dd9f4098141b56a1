"""Every corpus query by its output columns, against plain Python over the same small tables."""

from __future__ import annotations

import hashlib
import re
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from tokenizers import Tokenizer

from salesmart.llm import queries
from salesmart.llm.components import local_roots
from salesmart.llm.encoding import vocabulary_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sha(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


@pytest.fixture(scope="module")
def texts(mid_dir) -> dict[int, str]:
    table = pq.read_table(f"{mid_dir}/documents.parquet", columns=["doc_id", "text"]).to_pylist()
    return {r["doc_id"]: r["text"] or "" for r in sorted(table, key=lambda r: r["doc_id"])}


def rows_of(df, key: str = "doc_id") -> dict:
    found = df.collect()
    rows = {r[key]: r for r in found}
    assert len(rows) == len(found)
    return rows


def test_secrets(spark, mid_dir, texts):
    rules = [
        ("assign", re.compile(r"(?a:((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+))"), 2, 6),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
        ("hex", re.compile("[0-9a-f]+"), 0, 24),
    ]
    found = queries.document_secrets(spark, mid_dir)
    assert found.columns[:6] == ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"]
    rows, hits = rows_of(found), 0
    assert rows.keys() == texts.keys()
    for doc_id, text in texts.items():
        spans = sorted(
            (m.start(), i, m.end(), kind)
            for i, (kind, rule, group, least) in enumerate(rules) for m in rule.finditer(text) if len(m[group]) >= least
        )
        listed = ",".join(f"{kind}:{a}:{b}" for a, _, b, kind in spans)
        counts = tuple(sum(s[1] == i for s in spans) for i in range(3))
        assert tuple(rows[doc_id]) == (doc_id, *counts, sha(listed), listed)
        hits += bool(spans)
    assert hits


def test_simhash(spark, mid_dir, texts):
    prints = []
    for text in texts.values():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = np.array([xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64)
        bits = (hashes[:, None] >> np.arange(64, dtype=np.uint64)) & np.uint64(1)
        prints.append(sum(1 << b for b in range(64) if 2 * int(bits[:, b].sum()) > len(hashes)) if len(hashes) else 0)
    prints, ids = np.array(prints, np.uint64), list(texts)
    root = local_roots(len(ids), *np.nonzero(np.bitwise_count(prints[:, None] ^ prints) <= 3))
    rows = rows_of(queries.simhash_near_duplicates(spark, mid_dir))
    assert {i: (r["fingerprint"], r["component_id"]) for i, r in rows.items()} == {
        i: (f"{p:016x}", ids[r]) for i, p, r in zip(ids, prints.tolist(), root, strict=True)
    }


def test_tokens_in_files_and_columns(spark, mid_dir, texts):
    library, start = Tokenizer.from_file(vocabulary_path()), 0
    library.no_truncation()
    library.no_padding()
    files = rows_of(queries.token_file_contents(spark, mid_dir))
    coded = rows_of(queries.encoded_documents(spark, mid_dir))
    assert files.keys() == coded.keys() == texts.keys()
    for doc_id, text in texts.items():
        ids = library.encode(text, add_special_tokens=False).ids
        digest = sha(" ".join(map(str, ids)))
        assert tuple(coded[doc_id]) == (doc_id, len(ids), digest, sha(library.decode(ids, skip_special_tokens=False)))
        ids.append(1)
        assert tuple(files[doc_id]) == (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_repeated_passages(spark, mid_dir, texts):
    first, wanted = {}, {}
    for doc_id, text in texts.items():
        data = text.encode()
        marks = np.zeros(len(data) + 1, bool)
        for i in range(len(data) - 49):
            if first.setdefault(data[i : i + 50], doc_id) < doc_id:
                marks[i : i + 50] = True
        kept = bytes(np.frombuffer(data, np.uint8)[~marks[:-1]])
        wanted[doc_id] = (doc_id, len(data), int(marks.sum()), int((np.diff(marks.astype(int)) < 0).sum()), sha(kept))
    assert {i: tuple(r)[:5] for i, r in rows_of(queries.repeated_passages(spark, mid_dir)).items()} == wanted


def test_similar_embeddings(spark, mid_dir):
    table = pq.read_table(f"{mid_dir}/embeddings.parquet").sort_by("vec_id")
    x = np.array(table["embedding"].to_pylist(), float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label, ids = np.array(table["label"].to_pylist(), float), table["vec_id"].to_pylist()
    near = (x @ x.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(near, False)
    root = [ids[r] for r in local_roots(len(ids), *np.nonzero(near))]
    rows = rows_of(queries.embedding_near_duplicates(spark, mid_dir), "vec_id")
    assert {i: tuple(rows[i][c] for c in ("n_links", "component_id", "kept")) for i in rows} == {
        i: (int(n), r, r == i) for i, n, r in zip(ids, near.sum(axis=1), root, strict=True)
    }


@pytest.mark.parametrize("query", [queries.document_quality, queries.document_language, queries.toxicity_severity])
def test_scores_cover_every_document(spark, mid_dir, texts, query):
    rows = rows_of(query(spark, mid_dir))
    assert rows.keys() == texts.keys()
    if "held_out" in next(iter(rows.values())):
        folds = 5 if query is queries.document_quality else 4
        held = {i for i in texts if zlib.crc32(str(i).encode()) % folds == (0 if folds == 5 else 2)}
        assert {i for i, r in rows.items() if r["held_out"]} == held
        assert all(0 <= r["score"] <= 1 for r in rows.values())


def test_embedding_clusters(spark, mid_dir):
    table = pq.read_table(f"{mid_dir}/embeddings.parquet").to_pylist()
    rows = rows_of(queries.embedding_clusters(spark, mid_dir), "vec_id")
    x = {r["vec_id"]: np.floor(np.array(r["embedding"], float) * 1024).astype(int) for r in table}
    first = sorted(x, key=lambda i: sha(f"3:{i}"))[:8]
    centroids, ids, points = np.array([x[i] for i in first]), list(x), np.array(list(x.values()))
    for turn in range(11):
        squares = ((points[:, None] - centroids) ** 2).sum(axis=2)
        near = squares.argmin(axis=1)
        if turn < 10:
            centroids = np.array([points[near == c].sum(0) // (near == c).sum() if (near == c).any() else centroids[c] for c in range(8)])
    away = squares.min(axis=1)
    assert {i: tuple(r) for i, r in rows.items()} == {
        i: (i, int(c), int(d), int(away[near == c].sum()), int(away.sum()), sha(",".join(map(str, centroids[c]))))
        for i, c, d in zip(ids, near, away, strict=True)
    }


def test_fill_in_middle(spark, mid_dir, texts):
    rows, forms = rows_of(queries.fill_in_middle_documents(spark, mid_dir)), set()
    for doc_id, text in texts.items():
        digest, n = sha(f"1:{doc_id}"), len(text)
        h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
        a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
        wanted = ("plain", None, None, sha(text))
        if text and not re.search("<[PSM]>", text) and h[2] % 100 < 90:
            prefix, middle, suffix = f"<P>{text[:a]}", f"<M>{text[a:b]}", f"<S>{text[b:]}"
            spm = h[3] % 100 < 20
            wanted = ("spm" if spm else "psm", a, b - a, sha((suffix + prefix if spm else prefix + suffix) + middle))
        assert tuple(rows[doc_id]) == (doc_id, n, *wanted, sha(text))
        forms.add(wanted[0])
    assert forms == {"plain", "spm", "psm"}


def test_document_repetition(spark, mid_dir, texts):
    rows = rows_of(queries.document_repetition(spark, mid_dir))
    assert rows.keys() == texts.keys()
    for doc_id, text in texts.items():
        words, seen, lines, where = WORD.findall(text), set(), 0, {}
        for line in text.split("\n"):
            lines += bool(WORD.search(line)) and line in seen
            seen.add(line)
        for i in range(len(words) - 7):
            where.setdefault(tuple(words[i : i + 8]), []).append(i)
        repeats = len({i + k for at in where.values() if len(at) > 1 for i in at for k in range(8)})
        failed = len(words) < 20 or 100 * repeats > 30 * len(words)
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        assert tuple(rows[doc_id])[:7] == (doc_id, len(words), sum(map(len, words)), symbols, lines, repeats, failed)
        assert not (failed and rows[doc_id]["kept"])
