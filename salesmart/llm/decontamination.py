"""Benchmark decontamination: BM25 retrieval of test items with block-max pruning.

The test items form an inverted index whose posting lists are cut into blocks
of items, each with the highest impact of every term in it.  Every passage of
every document is a query.  A passage is dropped when even the best impacts of
its terms cannot reach the threshold, first over all items, then block by
block; only the rest is scored.  A retrieved item counts when the passage also
holds the item's question and its answer.

Impacts are divided by the item's score for its own text, so that the
threshold is the same share for short and long items.

Items of a few words share them with many passages by chance.  These count only
where a document holds all their words and signs, one after another.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.text import (
    BASE, KIND, SYMBOL, Block, Tokens, blocks, filter_texts, find, powers, span_hashes, tokens,
)

# Tokens per indexed part of an item.  A passage is twice as long and starts every PART
# tokens, so that some passage holds any copied part whole.
PART = 96
ITEM_BLOCK = 8
K1, B = 1.2, 0.75
# Least share of an item's own score, and of its question's and answer's weighted words.
LEAST_SCORE = 0.6
LEAST_OVERLAP = 0.75
# The last share of an item's tokens is its answer.
ANSWER_SHARE = 0.25
# Items with fewer tokens than this are searched word by word.
LEAST_TOKENS = 8
# Largest benchmark, in tokens, that the index may hold on every executor.
MOST_TOKENS = 20_000_000


class Index(NamedTuple):
    """Postings sorted by term: ``items[at[t]:at[t + 1]]`` with impacts and overlap weights."""

    terms: np.ndarray
    at: np.ndarray
    items: np.ndarray
    impacts: np.ndarray
    question: np.ndarray
    answer: np.ndarray
    best: np.ndarray
    block_best: np.ndarray
    names: np.ndarray


class Phrases(NamedTuple):
    """Short items: their first words, their numbers of words, and by sorted hash of all words their ids."""

    first: np.ndarray
    sizes: np.ndarray
    keys: np.ndarray
    names: np.ndarray


class Items(NamedTuple):
    """All test items, the long ones indexed and the short ones as phrases."""

    index: Index | None
    phrases: Phrases | None


def characters(data: np.ndarray, signs: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the characters that are words of their own.

    These are the characters of scripts without spaces between words, such as
    Chinese, Japanese and Thai, and with ``signs`` all punctuation.
    """
    lead = np.flatnonzero(data >= (0xC2 if signs else 0xE0))
    kind, follow = data[lead], data[lead + 1]
    # From U+3000 on; Thai, Lao and Tibetan; Burmese and Khmer.
    own = (kind >= 0xE3) | ((kind == 0xE0) & (follow >= 0xB8))
    own |= (kind == 0xE1) & np.isin(follow, (0x80, 0x81, 0x82, 0x9E, 0x9F))
    if signs:
        own |= (kind == 0xC2) | (kind == 0xE2)
    start, kind = lead[own], kind[own]
    end = start + 2 + (kind >= 0xE0) + (kind >= 0xF0)
    if signs:
        plain = np.flatnonzero(KIND[data] == SYMBOL)
        start, end = np.r_[start, plain], np.r_[end, plain + 1]
    return start, end


def terms_of(block: Block) -> Tokens:
    """The tokens of a block under the hashes that the index knows.

    Single characters say little, so one that is a word of its own goes by the
    hash of itself and the next; the last of a run goes by that of its pair.
    """
    start, end = characters(block.data)
    if not len(start):
        return tokens(block)
    seen = tokens(block, np.r_[start, end])
    single = np.zeros(len(block.data) + 1, bool)
    single[start] = True
    single = single[seen.start]
    joined = np.zeros(len(single) + 1, bool)
    joined[1:-1] = single[1:] & single[:-1] & (seen.start[1:] == seen.end[:-1])
    joined[seen.rows] = False
    before, after = joined[:-1], joined[1:]
    pair = seen.hash.copy()
    pair[:-1] = seen.hash[:-1] * np.uint64(BASE) + seen.hash[1:]
    found = np.where(after, pair, seen.hash)
    last = np.flatnonzero(before & ~after)
    found[last] = pair[last - 1]
    return seen._replace(hash=found)


def words_of(block: Block) -> tuple[Tokens, np.ndarray]:
    """The words and single signs of a block, and the sums that ``span_hashes`` needs for runs of them."""
    seen = tokens(block, np.concatenate(characters(block.data, signs=True)))
    sums = np.zeros(len(seen.hash) + 1, np.uint64)
    np.cumsum(seen.hash * powers(BASE, len(seen.hash))[: len(seen.hash)], out=sums[1:])
    return seen, sums


def build_items(benchmark: DataFrame) -> Items | None:
    """Prepare the test items (item_id, text) for the search; None when no item has a word or sign."""
    rows = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select(
        F.col("item_id").cast("long"), F.col("text").cast("string")
    )
    size = rows.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    if size > 8 * MOST_TOKENS:
        raise ValueError("the benchmark is too large for one index; pass it in several parts")
    table = rows.distinct().orderBy("item_id", "text").toArrow().combine_chunks()
    parts, short = [], []
    column = table.column(1).combine_chunks()
    for block in blocks(column):
        seen, (words, sums) = terms_of(block), words_of(block)
        whole = span_hashes(sums, words.rows[:-1], words.rows[1:])
        for i, (a, b) in enumerate(zip(seen.rows, seen.rows[1:], strict=False)):
            name = table.column(0)[block.first + i].as_py()
            if b - a >= LEAST_TOKENS:
                parts += [(name, part) for part in np.array_split(seen.hash[a:b], -(-(b - a) // PART))]
            elif b > a:
                begin, end = words.rows[i : i + 2]
                short.append((whole[i], name, words.hash[begin], end - begin))
    if not parts and not short:
        return None
    return Items(build_index(parts) if parts else None, build_phrases(short) if short else None)


def build_phrases(short: list[tuple]) -> Phrases:
    """Phrases from (hash of all words, item id, hash of the first word, number of words) of each item."""
    keys, names, first, sizes = map(np.array, zip(*short, strict=True))
    order = np.lexsort((names, keys))
    return Phrases(np.unique(first), np.unique(sizes), keys[order], names[order])


def build_index(parts: list[tuple[int, np.ndarray]]) -> Index:
    """Index (item id, terms) of the long items; those longer than a part have several of the same id."""
    # Items of similar length share a block, which keeps its bounds close.
    parts.sort(key=lambda x: len(x[1]))
    names, sizes = [name for name, _ in parts], [len(part) for _, part in parts]
    item, word = np.repeat(np.arange(len(parts)), sizes), np.concatenate([part for _, part in parts])
    tail = np.concatenate([np.arange(n) >= n * (1 - ANSWER_SHARE) for n in sizes])
    terms, term = np.unique(word, return_inverse=True)
    pair, uses = np.unique(term * len(names) + item, return_counts=True)
    term, items = np.divmod(pair, len(names))
    in_answer = np.zeros(len(pair), bool)
    both = np.searchsorted(pair, np.searchsorted(terms, word) * len(names) + item)
    in_answer[both[tail]] = True
    in_question = np.zeros(len(pair), bool)
    in_question[both[~tail]] = True
    length = np.bincount(item, minlength=len(names))
    count = np.bincount(term, minlength=len(terms))
    rare = np.log1p((len(names) - count + 0.5) / (count + 0.5))[term]
    impact = rare * uses * (K1 + 1) / (uses + K1 * (1 - B + B * length[items] / length.mean()))
    shares = [impact, rare * in_question, rare * in_answer]
    impact, question, answer = (x / np.maximum(np.bincount(items, x, len(names)), 1e-9)[items] for x in shares)
    block_best = np.zeros((len(terms), -(-len(names) // ITEM_BLOCK)), np.float32)
    np.maximum.at(block_best, (term, items // ITEM_BLOCK), impact)
    return Index(
        terms, np.searchsorted(term, np.arange(len(terms) + 1)), items, impact, question, answer,
        block_best.max(axis=1), block_best, np.array(names),
    )


def passage_terms(term: np.ndarray, rows: np.ndarray, known: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct index terms of every passage: (passage, term) pairs, and each passage's text.

    ``term`` has the index term of each token, ``known`` or more for others;
    ``rows`` bounds the texts.  A passage is two neighbouring parts of a text.
    """
    size = np.diff(rows)
    count = np.where(size > 0, np.maximum(-(-size // PART) - 1, 1), 0)
    offset = np.cumsum(count) - count
    at = np.flatnonzero(term < known)
    row = np.searchsorted(rows, at, "right") - 1
    part, term = (at - rows[row]) // PART, term[at]
    pairs = []
    for nth in (part, part - 1):
        inside = (nth >= 0) & (nth < count[row])
        pairs.append((offset[row] + nth)[inside] * known + term[inside])
    passage, term = np.divmod(np.unique(np.concatenate(pairs)), max(known, 1))
    return passage, term, np.repeat(np.arange(len(count)), count)


def matches(term: np.ndarray, rows: np.ndarray, index: Index) -> Iterator[tuple[int, int, float]]:
    """(text, part of an item, score) for each item part found in a passage of a text."""
    passage, term, row = passage_terms(term, rows, len(index.terms))
    hopeful = np.bincount(passage, index.best[term], len(row)) >= LEAST_SCORE
    kept = hopeful[passage]
    passage, term = passage[kept], term[kept]
    start = np.flatnonzero(np.r_[True, passage[1:] != passage[:-1]]) if len(passage) else np.zeros(0, np.int64)
    for at in range(0, len(start), 1024):
        some = start[at : at + 1024]
        end = np.r_[some[1:], start[at + 1024] if at + 1024 < len(start) else len(passage)]
        bounds = np.add.reduceat(index.block_best[term[some[0] : end[-1]]], some - some[0], axis=0)
        for i in np.flatnonzero((bounds >= LEAST_SCORE).any(axis=1)):
            held = term[some[i] : end[i]]
            found = score_items(held, bounds[i] >= LEAST_SCORE, index)
            for item, score in found:
                yield int(row[passage[some[i]]]), item, score


def score_items(held: np.ndarray, hopeful: np.ndarray, index: Index) -> Iterator[tuple[int, float]]:
    """Items of the hopeful blocks that a passage with the terms ``held`` really holds."""
    size = index.at[held + 1] - index.at[held]
    post = np.repeat(index.at[held] - np.cumsum(size) + size, size) + np.arange(size.sum())
    post = post[hopeful[index.items[post] // ITEM_BLOCK]]
    item = index.items[post]
    score = np.bincount(item, index.impacts[post], len(index.names))
    for i in np.flatnonzero(score >= LEAST_SCORE):
        own = post[item == i]
        if min(index.question[own].sum(), index.answer[own].sum()) >= LEAST_OVERLAP:
            yield int(i), float(score[i])


def phrases_in(block: Block, phrases: Phrases) -> Iterator[tuple[int, int]]:
    """(text, item id) for each short item whose words follow one another in a text of the block."""
    seen, sums = words_of(block)
    begin = np.flatnonzero(find(phrases.first, seen.hash) < len(phrases.first))
    row = np.searchsorted(seen.rows, begin, "right") - 1
    for size in phrases.sizes:
        fits = begin + size <= seen.rows[row + 1]
        keys = span_hashes(sums, begin[fits], begin[fits] + size)
        at = find(phrases.keys, keys)
        held = at < len(phrases.keys)
        for pair in np.unique(row[fits][held] * len(phrases.keys) + at[held]):
            text, at_first = divmod(int(pair), len(phrases.keys))
            same = np.searchsorted(phrases.keys, phrases.keys[at_first], "right")
            for name in phrases.names[at_first:same]:
                yield text, int(name)


def items_in(texts: pa.Array, items: Items) -> dict[tuple[int, int], float]:
    """Best score by (row, item id) over all passages of each text."""
    found: dict[tuple[int, int], float] = {}
    for block in blocks(texts):
        if items.index:
            seen = terms_of(block)
            for row, item, score in matches(find(items.index.terms, seen.hash), seen.rows, items.index):
                key = block.first + row, int(items.index.names[item])
                found[key] = max(score, found.get(key, 0.0))
        if items.phrases:
            found.update({(block.first + row, name): 1.0 for row, name in phrases_in(block, items.phrases)})
    return found


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no test item, with all their columns."""
    items = build_items(benchmark)
    if items is None:
        return docs
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def clean(texts: pa.Array) -> np.ndarray:
        keep = np.ones(len(texts), bool)
        keep[[row for row, _ in items_in(texts, shared.value)]] = False
        return keep

    return filter_texts(docs, clean)


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, score) for every test item that a document of ``docs`` holds.

    ``score`` is the best passage's share of the item's own BM25 score, and 1
    for items of a few words, which are found word by word: an item of one word
    is in every document with that word.  Null and empty texts hold nothing;
    without usable items the result is empty.  The index of the benchmark is sent to every executor; its size is checked.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = build_items(benchmark)
    if items is None:
        return rows.select("doc_id", F.lit(0).cast("long").alias("item_id"), F.lit(0.0).alias("score")).limit(0)
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = items_in(batch.column(1), shared.value)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array([row for row, _ in found], pa.int64())),
                    pa.array([item for _, item in found], pa.int64()),
                    pa.array(list(found.values()), pa.float64()),
                ],
                ["doc_id", "item_id", "score"],
            )

    return rows.mapInArrow(searched, "doc_id long, item_id long, score double")
