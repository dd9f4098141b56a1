"""Language identification by unigram pieces, summed over every segmentation.

Each language has a probability for every piece of one fixed public
vocabulary.  The chance of a word is the sum over all ways to cut it into
pieces, which a forward pass over its bytes computes without listing them; a
text's language is the one under which its words are likeliest.  All letter pieces
and whole words take part, however long.  The piece probabilities are learnt by
expectation maximisation with the same passes.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.storage import Scratch
from salesmart.llm.text import (
    KIND, LETTER, Block, blocks, find, prefix_hashes, span_hashes, tokens,
)

# The sums of words over this many bytes are rescaled on the way, since their chances would
# vanish.  Learning cuts them into stretches of this length.
WORD_BYTES = 32
# Long words are summed so many at a time, rescaled after so many bytes, and their pieces
# looked up for so many ends at once.
SIDE_BY_SIDE = 64
RESCALE_BYTES = 16
STRETCH = 4096
# Documents per language to learn from, and passes over them.
SAMPLE_ROWS = 400
PASSES = 4
UNKNOWN = "und"


class Pieces(NamedTuple):
    """Sorted hashes of a vocabulary's letter pieces, and the bytes of the longest."""

    hashes: np.ndarray
    longest: int


class Languages(NamedTuple):
    """The pieces and the probability of each (last row: none) per language."""

    pieces: Pieces
    chances: np.ndarray
    names: list[str]


def public_pieces(path: str) -> Pieces:
    """The letter pieces of a vocabulary file (base64 piece and rank per line).

    Single bytes always belong, so that every word can be cut.
    """
    found = {bytes([b]) for b in range(256)}
    with open(path, "rb") as lines:
        for line in lines:
            piece = base64.b64decode(line.split()[0]).strip().lower()
            if piece and all(KIND[b] == LETTER for b in piece):
                found.add(piece)
    hashes, sizes = [], {len(p) for p in found}
    for size in sizes:
        data = np.frombuffer(b"".join(p for p in sorted(found) if len(p) == size), np.uint8)
        start = np.arange(0, len(data), size)
        hashes.append(span_hashes(prefix_hashes(data), start, start + size))
    return Pieces(np.unique(np.concatenate(hashes)), max(sizes))


class Words(NamedTuple):
    """Distinct words of a block: where they stand, and each occurrence's word and text."""

    start: np.ndarray
    size: np.ndarray
    each: np.ndarray
    row: np.ndarray
    sums: np.ndarray


def letter_words(block: Block, cut: bool = False) -> Words:
    """The runs of letters in a block; ``cut`` divides those over ``WORD_BYTES``."""
    seen = tokens(block)
    letters = KIND[block.data[seen.start]] == LETTER
    start, end = seen.start[letters], seen.end[letters]
    row = np.searchsorted(seen.rows, np.flatnonzero(letters), "right") - 1
    if cut:
        cuts = (end - start - 1) // WORD_BYTES + 1
        nth = np.arange(cuts.sum()) - np.repeat(np.cumsum(cuts) - cuts, cuts)
        start, end, row = np.repeat(start, cuts) + nth * WORD_BYTES, np.repeat(end, cuts), np.repeat(row, cuts)
        end = np.minimum(end, start + WORD_BYTES)
    sums = prefix_hashes(block.data)
    _, first, each = np.unique(span_hashes(sums, start, end), return_index=True, return_inverse=True)
    return Words(start[first], (end - start)[first], each, row, sums)


def lattices(words: Words, pieces: Pieces) -> Iterator[tuple[np.ndarray, list[list[np.ndarray]]]]:
    """For each length up to ``WORD_BYTES``: the words of it, and the piece index for every
    end and piece length."""
    for size in np.unique(words.size[words.size <= WORD_BYTES]):
        at = np.flatnonzero(words.size == size)
        start = words.start[at]
        ends = [
            [
                find(pieces.hashes, span_hashes(words.sums, start + e - k, start + e))
                for k in range(1, min(e, pieces.longest) + 1)
            ]
            for e in range(1, size + 1)
        ]
        yield at, ends


def forward(ends: list[list[np.ndarray]], chances: np.ndarray) -> list[np.ndarray]:
    """Summed probability of all segmentations of each prefix, per word and language."""
    reach = [np.ones((len(ends[0][0]), chances.shape[1]))]
    for e, by_size in enumerate(ends, 1):
        reach.append(sum(reach[e - k] * chances[index] for k, index in enumerate(by_size, 1)))
    return reach


def long_words(sums: np.ndarray, start: np.ndarray, size: np.ndarray, model: Languages) -> np.ndarray:
    """Logarithm of the summed probability of all segmentations of each word, per language.

    The words advance side by side, byte by byte, so they should be of similar length.
    Memory is bounded by ``STRETCH``, whatever their length.
    """
    longest, none = model.pieces.longest, len(model.chances) - 1
    shape = (len(start), model.chances.shape[1])
    scale, found = np.zeros(shape), np.zeros(shape)
    # The sums of the last ``longest`` prefixes, the latest at the end.
    last = np.zeros((longest, *shape))
    last[-1] = 1
    back = np.arange(longest, 0, -1)[None, :, None]
    step = max(1, STRETCH // len(start))
    for first in range(1, int(size.max()) + 1, step):
        ends = np.arange(first, min(first + step, int(size.max()) + 1))
        begins, stops, starts = np.broadcast_arrays(
            ends[:, None, None] - back, ends[:, None, None], start[None, None, :]
        )
        fits = (begins >= 0) & (stops <= size)
        index = np.full(fits.shape, none)
        index[fits] = find(
            model.pieces.hashes, span_hashes(sums, (starts + begins)[fits], (starts + stops)[fits])
        )
        reach = np.concatenate([last, np.zeros((len(ends), *shape))])
        for i, end in enumerate(ends):
            now = reach[longest + i] = (reach[i : i + longest] * model.chances[index[i]]).sum(axis=0)
            done = size == end
            if done.any():
                found[done] = np.log(now[done]) + scale[done]
            if end % RESCALE_BYTES == 0:
                top = reach[i + 1 : i + 1 + longest].max(axis=0)
                top[top == 0] = 1  # words that have ended
                reach[i + 1 : i + 1 + longest] /= top
                scale += np.log(top)
        last = reach[-longest:]
    return found


def free_parts(words: Words, at: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, Words]:
    """Cut words where no piece of two or more bytes reaches across.

    Every segmentation cuts there too, so a word's sum is the product of its parts' sums.
    Returns the word of each part, and the parts as words of their own.
    """
    size = words.size[at]
    owner = np.repeat(np.arange(len(at)), size)
    place = np.arange(size.sum())
    stop = np.cumsum(size)[owner]
    byte = place - np.repeat(np.cumsum(size) - size, size) + np.repeat(words.start[at], size)
    across = np.zeros(len(place) + 1, np.int64)
    for k in range(2, pieces.longest + 1):
        begin = place[place + k <= stop]
        begin = begin[
            find(pieces.hashes, span_hashes(words.sums, byte[begin], byte[begin] + k)) < len(pieces.hashes)
        ]
        across[begin + 1] += 1
        across[begin + k] -= 1
    cuts = np.flatnonzero(np.cumsum(across)[:-1] == 0)
    start, length = byte[cuts], np.diff(np.append(cuts, len(place)))
    _, first, each = np.unique(
        span_hashes(words.sums, start, start + length), return_index=True, return_inverse=True
    )
    return owner[cuts], Words(start[first], length[first], each, owner[cuts], words.sums)


def word_chances(words: Words, model: Languages) -> np.ndarray:
    """Logarithm of each distinct word's probability per language."""
    likely = np.zeros((len(words.size), len(model.names)))
    for at, ends in lattices(words, model.pieces):
        likely[at] = np.log(np.maximum(forward(ends, model.chances)[-1], 1e-300))
    long = np.flatnonzero(words.size > WORD_BYTES)
    if not len(long):
        return likely
    owner, parts = free_parts(words, long, model.pieces)
    by_part = np.zeros((len(parts.size), len(model.names)))
    for at, ends in lattices(parts, model.pieces):
        by_part[at] = np.log(np.maximum(forward(ends, model.chances)[-1], 1e-300))
    whole = np.flatnonzero(parts.size > WORD_BYTES)
    whole = whole[np.argsort(parts.size[whole], kind="stable")]
    for first in range(0, len(whole), SIDE_BY_SIDE):
        at = whole[first : first + SIDE_BY_SIDE]
        by_part[at] = long_words(parts.sums, parts.start[at], parts.size[at], model)
    for i in range(len(model.names)):
        likely[long, i] = np.bincount(owner, by_part[parts.each, i], len(long))
    return likely


def fit_languages(docs: DataFrame, pieces: Pieces) -> Languages:
    """Learn piece probabilities from a bounded sample of ``docs`` (doc_id, text, lang) per language."""
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    names = sorted(counts)
    if not names:
        return Languages(pieces, np.ones((len(pieces.hashes) + 1, 0)), names)
    shares = {name: min(1.0, SAMPLE_ROWS / counts[name]) for name in names}
    spot = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    chosen = F.lit(False)
    for name, share in shares.items():
        chosen = chosen | ((F.col("lang") == name) & (spot < share))
    scratch = Scratch(docs.sparkSession, "languages")
    sample, _ = scratch.store(known.where(chosen).select("text", "lang"))
    chances = np.full((len(pieces.hashes) + 1, len(names)), 1.0 / len(pieces.hashes))
    chances[-1] = 0

    for _ in range(PASSES):

        def expected(batches: Iterator[pa.RecordBatch], chances: np.ndarray = chances) -> Iterator[pd.DataFrame]:
            total = np.zeros_like(chances)
            for batch in batches:
                lang = np.array([names.index(x) for x in batch.column(1).to_pylist()])
                for block in blocks(batch.column(0)):
                    words = letter_words(block, cut=True)
                    use = np.zeros((len(words.size), len(names)))
                    np.add.at(use, (words.each, lang[block.first + words.row]), 1)
                    for at, ends in lattices(words, pieces):
                        ahead = forward(ends, chances)
                        size = len(ends)
                        back = [np.zeros_like(ahead[0]) for _ in range(size)] + [np.ones_like(ahead[0])]
                        whole = use[at] / np.maximum(ahead[-1], 1e-300)
                        found, gains = [], []
                        for e in range(size, 0, -1):
                            for k, index in enumerate(ends[e - 1], 1):
                                part = chances[index] * back[e]
                                back[e - k] += part
                                found.append(index)
                                gains.append(ahead[e - k] * part * whole)
                        found, gains = np.concatenate(found), np.concatenate(gains)
                        for i in range(len(names)):
                            total[:, i] += np.bincount(found, gains[:, i], len(total))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "uses"]
            )

        # One row per piece and language, whatever the corpus.
        uses = sample.mapInArrow(expected, "cell long, uses double").groupBy("cell").agg(F.sum("uses").alias("uses"))
        table = uses.toPandas()
        total = np.zeros(chances.size)
        total[table["cell"].to_numpy()] = table["uses"]
        total = total.reshape(chances.shape) + 0.01
        total[-1] = 0
        chances = total / total.sum(axis=0)
    return Languages(pieces, chances, names)


def identify(docs: DataFrame, model: Languages) -> DataFrame:
    """(doc_id, lang_pred, score) for each row of ``docs`` (doc_id, text).

    ``score`` is the posterior probability of the predicted language.  Null
    texts and texts without letters are ``und`` with score 0; ties go to the
    first language in alphabetical order.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = [], []
            for block in blocks(batch.column(1), 1 << 22):
                words, rows = letter_words(block), len(block.bounds) - 1
                likely = word_chances(words, model)
                sums = np.stack([np.bincount(words.row, likely[words.each, i], rows) for i in range(len(model.names))], 1)
                sums = np.exp(sums - sums.max(axis=1, keepdims=True))
                sums /= sums.sum(axis=1, keepdims=True)
                best, plain = sums.argmax(axis=1), np.zeros(rows, bool)
                plain[words.row[block.data[words.start[words.each]] < 128]] = True
                for i in range(rows):
                    letters = plain[i] or any(
                        map(str.isalpha, block.data[block.bounds[i] : block.bounds[i + 1]].tobytes().decode())
                    )
                    names.append(model.names[best[i]] if letters else UNKNOWN)
                    scores.append(float(sums[i, best[i]]) if letters else 0.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                ["doc_id", "lang_pred", "score"],
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    if not model.names:
        return rows.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    return rows.mapInArrow(scored, "doc_id long, lang_pred string, score double")
