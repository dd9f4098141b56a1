"""Quality rules on repetition: how much of a text lies inside n-grams and lines that it repeats.

Every word of a block of texts is hashed at once, and a rolling hash over the
word hashes names each window of n words, for several n.  Windows that a text
holds twice or more mark their words; the characters of marked words, as a
share of all characters in words, measure the repetition at that length.
Long copied passages show at every length, stock phrases only at short ones,
so each length has its own limit.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from types import MappingProxyType
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.text import BASE, WORD_KIND, Block, Tokens, blocks, powers, prefix_hashes, span_hashes, tokens

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
NEWLINE = 10
# Windows of so many words count towards ``n_repeat_words``.
WINDOW_WORDS = 8


class Limits(NamedTuple):
    """What a text may hold; anything above rejects it.

    ``ngrams`` gives for each n the share of characters inside repeated n-grams,
    ``lines`` the share inside lines equal to an earlier one.
    """

    least_words: int = 20
    repeated_percent: int = 30
    lines: float = 0.3
    ngrams: Mapping[int, float] = MappingProxyType({5: 0.4, 6: 0.38, 7: 0.36, 9: 0.3, 10: 0.28})


def repeated(keys: np.ndarray) -> np.ndarray:
    """Marks every key that occurs twice or more."""
    order = np.argsort(keys)
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = keys[order[1:]] == keys[order[:-1]]
    marks = np.empty(len(keys), bool)
    marks[order] = same[1:] | same[:-1]
    return marks


def per_text(keys: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Keys that differ between texts, so that one sort serves a whole block."""
    return keys ^ (text.astype(np.uint64) + np.uint64(1)) * np.uint64(BASE)


def repeated_words(words: Tokens, text: np.ndarray, n: int) -> np.ndarray:
    """Marks the words inside windows of ``n`` words that their text holds twice or more."""
    size = len(words.hash)
    marks = np.zeros(size + 1, np.int64)
    if size < n:
        return marks[:-1] > 0
    rolling = np.zeros(size + 1, np.uint64)
    np.cumsum(words.hash * powers(BASE, size)[:size], out=rolling[1:])
    start = np.flatnonzero(text[: size - n + 1] == text[n - 1 :])
    start = start[repeated(per_text(span_hashes(rolling, start, start + n), text[start]))]
    marks[start] += 1
    marks[start + n] -= 1
    return np.cumsum(marks[:-1]) > 0


def repeated_lines(block: Block, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per text: lines with a word that equal an earlier one, and the characters in their words.

    ``chars`` counts the characters in words before each byte.
    """
    fresh = np.zeros(len(block.data) + 1, bool)
    fresh[1:] = block.data == NEWLINE
    fresh[block.bounds] = True
    start = np.flatnonzero(fresh)
    start, end = start[:-1], start[1:] - (block.data[start[1:] - 1] == NEWLINE)
    worded = chars[end] > chars[start]
    start, end = start[worded], end[worded]
    text = np.searchsorted(block.bounds, start, "right") - 1
    keys = per_text(span_hashes(prefix_hashes(block.data), start, end), text)
    again = np.ones(len(keys), bool)
    again[np.unique(keys, return_index=True)[1]] = False
    texts = len(block.bounds) - 1
    inside = (chars[end] - chars[start])[again]
    return (
        np.bincount(text[again], minlength=texts),
        np.bincount(text[again], weights=inside, minlength=texts).astype(np.int64),
    )


def measure_block(block: Block, lengths: tuple[int, ...]) -> dict[str, np.ndarray]:
    """All measures of the texts of a block."""
    texts = len(block.bounds) - 1
    words = tokens(block, kinds=WORD_KIND)
    text = np.repeat(np.arange(texts), np.diff(words.rows))

    def before(marks: np.ndarray) -> np.ndarray:
        return np.r_[0, np.cumsum(marks)]

    # A character is counted at its first byte.
    chars = before((WORD_KIND[block.data] > 0) & (block.data & 0xC0 != 0x80))
    symbols = before(SYMBOLS[block.data])
    size = chars[words.end] - chars[words.start]
    n_lines, line_chars = repeated_lines(block, chars) if len(block.data) else (np.zeros(texts, np.int64),) * 2
    found = {
        "n_words": np.diff(words.rows),
        "word_chars": np.diff(chars[block.bounds]),
        "n_symbols": np.diff(symbols[block.bounds]),
        "n_dup_lines": n_lines,
        "n_repeat_words": np.bincount(text[repeated_words(words, text, WINDOW_WORDS)], minlength=texts),
        "dup_line_chars": line_chars,
    }
    for n in lengths:
        marked = repeated_words(words, text, n)
        found[f"repeat_chars_{n}"] = np.bincount(text[marked], size[marked], texts).astype(np.int64)
    return found


def measure_repetition(docs: DataFrame, lengths: tuple[int, ...] = tuple(Limits().ngrams)) -> DataFrame:
    """Repetition measures of the whole text of each row of ``docs`` (doc_id, text).

    Words are runs of anything but ASCII white space.  ``word_chars`` counts
    their characters, ``n_symbols`` the characters ``#*$%&|<>`` of the text,
    ``n_dup_lines`` the lines with a word that equal an earlier line,
    ``n_repeat_words`` the words in windows of eight that the text holds twice
    or more, the first included.  ``dup_line_chars`` and ``repeat_chars_<n>``
    count the characters inside repeated lines and repeated n-grams.  Null
    reads as empty, and an empty text measures zero throughout.  Rows that
    repeat a doc_id are each measured.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "dup_line_chars"]
    names += [f"repeat_chars_{n}" for n in lengths]

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1), lower=False):
                found = measure_block(block, lengths)
                ids = batch.column(0).slice(block.first, len(block.bounds) - 1)
                columns = [pa.array(found[name], pa.int64()) for name in names]
                yield pa.RecordBatch.from_arrays([ids, *columns], ["doc_id", *names])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(measured, "doc_id long, " + ", ".join(f"{name} long" for name in names))


def too_short_or_repeated(limits: Limits = Limits()) -> Column:
    """Whether a measured text has too few words, or too many in repeated windows."""
    return (F.col("n_words") < limits.least_words) | (
        100 * F.col("n_repeat_words") > limits.repeated_percent * F.col("n_words")
    )


def acceptable(limits: Limits = Limits()) -> Column:
    """Whether a measured text keeps within every limit."""
    passes = ~too_short_or_repeated(limits) & (F.col("dup_line_chars") <= limits.lines * F.col("word_chars"))
    for n, share in limits.ngrams.items():
        passes &= F.col(f"repeat_chars_{n}") <= share * F.col("word_chars")
    return passes
