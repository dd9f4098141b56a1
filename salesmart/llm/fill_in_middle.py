"""Fill-in-the-middle rewriting: a text is cut twice and its middle moved to the end.

Cuts are drawn in whole units (characters, words or lines), but texts are
UTF-8 bytes.  A wavelet matrix over the classes of a block's bytes answers how
many bytes of a class stand before any position.  The ranks of the classes
that begin a unit add up to the number of units before it, and bisection on
that sum finds the byte at which a unit starts, for all texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.text import KIND, SPACE, Block, blocks

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

# Classes of bytes: a later byte of a character, a character that begins nothing
# else, and characters that begin a word, a line, or both.
LATER, INNER, WORD, LINE, LINE_WORD = range(5)
UNITS = {"characters": (INNER, WORD, LINE, LINE_WORD), "words": (WORD, LINE_WORD), "lines": (LINE, LINE_WORD)}


class Bits(NamedTuple):
    """A bit vector with the number of ones before each 64-bit word."""

    words: np.ndarray
    before: np.ndarray

    @classmethod
    def pack(cls, bits: np.ndarray) -> Bits:
        words = np.zeros(len(bits) // 64 + 1, np.uint64)
        packed = np.packbits(bits, bitorder="little")
        words.view(np.uint8)[: len(packed)] = packed
        return cls(words, np.r_[0, np.cumsum(np.bitwise_count(words), dtype=np.int64)])

    def rank(self, at: np.ndarray) -> np.ndarray:
        """Ones before each position."""
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        below = self.words[word] & ((np.uint64(1) << bit) - np.uint64(1))
        return self.before[word] + np.bitwise_count(below)


class WaveletMatrix(NamedTuple):
    """Bit planes of a sequence, the highest first; each plane orders the next, zeros before ones."""

    planes: list[Bits]
    zeros: list[int]

    @classmethod
    def build(cls, values: np.ndarray, width: int) -> WaveletMatrix:
        planes, zeros = [], []
        for shift in reversed(range(width)):
            bits = (values >> shift & 1).astype(bool)
            planes.append(Bits.pack(bits))
            zeros.append(len(bits) - int(np.count_nonzero(bits)))
            values = np.concatenate([values[~bits], values[bits]])
        return cls(planes, zeros)

    def rank(self, value: int, at: np.ndarray) -> np.ndarray:
        """How often ``value`` stands before each position."""
        start = np.zeros(1, np.int64)
        for plane, zeros, shift in zip(self.planes, self.zeros, reversed(range(len(self.planes))), strict=True):
            ones, first = plane.rank(at), plane.rank(start)
            at, start = (zeros + ones, zeros + first) if value >> shift & 1 else (at - ones, start - first)
        return at - start

    def count(self, values: tuple[int, ...], at: np.ndarray) -> np.ndarray:
        """How many of ``values`` stand before each position."""
        return np.sum([self.rank(v, at) for v in values], axis=0)

    def find(self, values: tuple[int, ...], low: np.ndarray, high: np.ndarray, most: np.ndarray) -> np.ndarray:
        """The last position from ``low`` to ``high`` before which at most ``most`` of ``values`` stand."""
        while (open_ := low < high).any():
            mid = (low + high + 1) // 2
            fits = self.count(values, mid) <= most
            low, high = np.where(open_ & fits, mid, low), np.where(open_ & ~fits, mid - 1, high)
        return low


def byte_classes(block: Block) -> np.ndarray:
    """The class of every byte of a block."""
    white, line = KIND[block.data] == SPACE, np.zeros(len(block.data) + 1, bool)
    line[1:] = block.data == 10
    after_white = np.r_[True, white]
    line[block.bounds] = after_white[block.bounds] = True
    line, word = line[:-1], after_white[:-1] & ~white
    found = np.select([line & word, line, word], [LINE_WORD, LINE, WORD], INNER).astype(np.uint8)
    found[block.data & 0xC0 == 0x80] = LATER
    return found


def draw(doc_id: Column, seed: int) -> list[Column]:
    """Four numbers below 2**32 that depend on the seed and the document's id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"draw{i}") for i in range(4)]


def rearrange(
    docs: DataFrame, unit: str = "characters", seed: int = 1, moved_percent: int = 90, suffix_first_percent: int = 20
) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output) for each row of ``docs`` (doc_id, text).

    ``n`` is the number of units of the whole text.  Two draws from 0 to ``n``
    end the prefix and the middle.  Form ``psm`` puts prefix, suffix and middle
    after their marks, ``spm`` the suffix first.  Texts that are empty or hold
    a mark, and those beyond ``moved_percent``, stay ``plain``: unchanged, with
    null lengths.  Null reads as empty.  Rows that repeat a doc_id draw alike.
    """
    begins = UNITS[unit]
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]

    def rearranged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            draws = np.stack([batch.column(i).to_numpy() for i in range(2, 6)])
            for block in blocks(batch.column(1), lower=False):
                ids = batch.column(0).slice(block.first, len(block.bounds) - 1)
                yield cut_block(block, ids, draws[:, block.first : block.first + len(ids)])

    def cut_block(block: Block, ids: pa.Array, drawn: np.ndarray) -> pa.RecordBatch:
        matrix = WaveletMatrix.build(byte_classes(block), 3)
        low, high = block.bounds[:-1], block.bounds[1:]
        before = matrix.count(begins, block.bounds)
        n = np.diff(before)
        ends = np.sort(drawn[:2] % (n + 1), axis=0)
        # All units make the whole text, whatever stands before the first one or after the last.
        cut = np.where(ends < n, matrix.find(begins, *np.broadcast_arrays(low, high, before[:-1] + ends)), high)
        chars = np.diff(matrix.count(UNITS["characters"], np.stack([low, *cut])), axis=0)
        data, form, output = block.data.tobytes(), [], []
        for a, b, c, d, turn, side in zip(low, *cut, high, drawn[2] % 100, drawn[3] % 100, strict=True):
            text = data[a:d]
            if not text or turn >= moved_percent or any(m in text for m in marks):
                form.append("plain")
                output.append(text)
                continue
            prefix, middle, suffix = marks[0] + data[a:b], marks[2] + data[b:c], marks[1] + data[c:d]
            form.append("spm" if side < suffix_first_percent else "psm")
            output.append((suffix + prefix if form[-1] == "spm" else prefix + suffix) + middle)
        plain = np.array([f == "plain" for f in form])
        return pa.RecordBatch.from_arrays(
            [
                ids, pa.array(n), pa.array(form), *(pa.array(x, pa.int64(), mask=plain) for x in chars),
                pa.array(output, pa.binary()).cast(pa.string()),
            ],
            ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
        )

    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
        *draw(F.col("doc_id"), seed),
    )
    return rows.mapInArrow(
        rearranged, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"
    )


def restored(output: Column, form: Column) -> Column:
    """The text from which ``rearrange`` made ``output``."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )
