"""Vectorised access to the texts of an Arrow batch: byte blocks and hashed tokens.

A token is a run of letters, of digits or of other visible characters; white
space only separates.  Every byte outside ASCII counts as a letter, so no table
of scripts is needed.  Token hashes are
64-bit polynomials over whole blocks of text, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

SPACE, LETTER, DIGIT, SYMBOL = 0, 1, 2, 3

KIND = np.full(256, SYMBOL, np.uint8)
KIND[[32, 9, 10, 11, 12, 13]] = SPACE
KIND[48:58] = DIGIT
KIND[97:123] = KIND[65:91] = KIND[128:] = LETTER
# Kinds that part a text at white space alone.
WORD_KIND = np.where(KIND == SPACE, SPACE, LETTER).astype(np.uint8)

# An odd multiplier, its inverse modulo 2**64, and one random value per byte.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
CODE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)

BLOCK_BYTES = 1 << 20


class Block(NamedTuple):
    """Consecutive texts: ``data[bounds[i]:bounds[i + 1]]`` is row ``first + i``."""

    first: int
    bounds: np.ndarray
    data: np.ndarray


class Tokens(NamedTuple):
    """Tokens of a block; those of its i-th text are ``rows[i]`` to ``rows[i + 1]``."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    rows: np.ndarray


def blocks(column: pa.Array, size: int = BLOCK_BYTES, lower: bool = True) -> Iterator[Block]:
    """Cut a string column into blocks of about ``size`` bytes; null reads as empty.

    Texts are lower-cased unless ``lower`` is false.  A longer text forms a
    block of its own, whole.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    column = pc.utf8_lower(column) if lower else column
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + size, "right")) - 1)
        yield Block(at, bounds[at : to + 1] - bounds[at], data[bounds[at] : bounds[to]])
        at = to


_powers: dict[int, np.ndarray] = {}


def powers(base: int, length: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i up to ``length``."""
    have = _powers.get(base)
    if have is None or len(have) <= length:
        steps = np.full(max(length, BLOCK_BYTES) + 1, base, np.uint64)
        steps[0] = 1
        have = _powers[base] = np.multiply.accumulate(steps)
    return have


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Sums from which ``span_hashes`` derives the hash of any span of ``data``."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(CODE[data] * powers(BASE, len(data))[: len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans; equal bytes have equal hashes wherever they stand."""
    value = (sums[end] - sums[start]) * powers(INVERSE, len(sums))[start]
    value ^= value >> np.uint64(32)
    value *= np.uint64(0xD6E8FEB86659FD93)
    return value ^ (value >> np.uint64(29))


def tokens(block: Block, cuts: np.ndarray | None = None, kinds: np.ndarray = KIND) -> Tokens:
    """Every token of a block with its span and hash, in reading order.

    ``cuts`` are further bytes at which a new token starts; ``kinds`` gives the kind of each byte.
    """
    size = len(block.data)
    if not size:
        none = np.zeros(0, np.int64)
        return Tokens(none, none, none.astype(np.uint64), np.zeros(len(block.bounds), np.int64))
    kind = kinds[block.data]
    fresh = np.ones(size + 1, bool)
    np.not_equal(kind[1:], kind[:-1], out=fresh[1:size])
    fresh[block.bounds] = True
    if cuts is not None:
        fresh[cuts] = True
    cut = np.flatnonzero(fresh)
    visible = kind[cut[:-1]] != SPACE
    start, end = cut[:-1][visible], cut[1:][visible]
    sums = prefix_hashes(block.data)
    return Tokens(start, end, span_hashes(sums, start, end), np.searchsorted(start, block.bounds))


def find(sorted_keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Index of each wanted key among the sorted keys; the number of keys where absent."""
    if not len(sorted_keys):
        return np.zeros(len(wanted), np.int64)
    at = np.minimum(np.searchsorted(sorted_keys, wanted), len(sorted_keys) - 1)
    return np.where(sorted_keys[at] == wanted, at, len(sorted_keys))


def filter_texts(docs: DataFrame, keep: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """The rows of ``docs`` whose texts ``keep`` marks, with all their columns."""

    def filtered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(keep(batch.column("text")), pa.bool_()))

    return docs.mapInArrow(filtered, docs.schema)


def row_sums(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Sum of ``values`` (first axis) between consecutive ``rows``; zero for empty rows."""
    sums = np.zeros((len(values) + 1, *values.shape[1:]), np.float64)
    np.cumsum(values, axis=0, out=sums[1:])
    return sums[rows[1:]] - sums[rows[:-1]]
