"""BPE encoding and decoding with content-defined chunk reuse.

A rolling hash over the text itself decides where chunks end, so passages that
documents share fall into the same chunks wherever they stand, and a chunk is
encoded once.  A cut may fall inside a word; the pieces of a word on both sides
of a join are put together again and re-encoded, growing over further joins
until white space stands on both sides, where the tokens agree with those of
the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.encoding import WordEncoder, encoder
from salesmart.llm.text import BASE, CODE, Block, blocks

# Bytes that decide on a cut (a power of two), and the mean length of a chunk.
WINDOW = 16
CHUNK_BYTES = 512
# Bytes of chunks that a Python worker remembers at most; beyond that it starts afresh.
REMEMBERED_BYTES = 48 << 20


def cuts(block: Block) -> np.ndarray:
    """Where chunks end: positions at which the rolling hash of the last bytes is zero."""
    if len(block.data) < WINDOW:
        return np.zeros(0, np.int64)
    # Hashes of neighbouring spans combine, so each step doubles the window.
    rolling, size = CODE[block.data], 1
    while size < WINDOW:
        rolling = rolling[:-size] * np.uint64(pow(BASE, size, 1 << 64)) + rolling[size:]
        size *= 2
    return np.flatnonzero((rolling >> np.uint64(32)) % np.uint64(CHUNK_BYTES) == 0) + WINDOW


def parted(chunk: bytes) -> tuple[bytes, list[bytes] | None, bytes]:
    """A chunk as its open first word, whole words and open last word.

    The whole words are None when no white space stands in the chunk.
    """
    words = chunk.split()
    if len(words) < 2 and not (chunk[:1].isspace() or chunk[-1:].isspace()):
        return chunk, None, b""
    first = b"" if chunk[:1].isspace() else words.pop(0)
    last = b"" if chunk[-1:].isspace() or not words else words.pop()
    return first, words, last


class ChunkEncoder:
    """Encodes texts chunk by chunk; a known chunk is its open first word, core ids and open last word."""

    def __init__(self, words: WordEncoder):
        self.words, self.known, self.size = words, {}, 0

    def learn(self, chunks: list[bytes]) -> None:
        """Encode the chunks not yet known; words of known ones are not looked at."""
        if self.size > REMEMBERED_BYTES:
            self.known.clear()
            self.size = 0
        fresh = {chunk: parted(chunk) for chunk in set(chunks).difference(self.known)}
        self.words.learn([word for _, words, _ in fresh.values() for word in words or ()])
        for chunk, (first, words, last) in fresh.items():
            core = None if words is None else self.words.encode(words).tobytes()
            self.known[chunk] = first, core, last
            self.size += len(chunk) + len(core or b"") + 200

    def joins(self, chunks: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """(word, core) for each join of a text's chunks: the word that it may cut, whole
        again, and the ids after it."""
        word = []
        for chunk in chunks:
            first, core, last = self.known[chunk]
            word.append(first)
            if core is not None:
                yield b"".join(word), core
                word = [last]
        yield b"".join(word), b""

    def encode(self, texts: list[list[bytes]]) -> list[np.ndarray]:
        """Ids of whole texts, each given as its chunks."""
        self.learn([chunk for chunks in texts for chunk in chunks])
        joined = [list(self.joins(chunks)) for chunks in texts]
        self.words.learn([word for joins in joined for word, _ in joins if word])
        return [
            np.frombuffer(b"".join([ids for word, core in joins for ids in (self.word(word), core)]), "<u4")
            for joins in joined
        ]

    def word(self, word: bytes) -> bytes:
        return self.words.encode([word]).tobytes() if word else b""


_chunks: dict[str, ChunkEncoder] = {}


def encode_and_decode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, ids, decoded) for each row of ``docs`` (doc_id, text).

    ``ids`` equal the tokenizers library's for the whole text without special
    tokens, ``decoded`` is its decoding of them.  Null reads as empty; empty
    texts have no ids and decode to an empty text.
    """

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer not in _chunks:
            _chunks[tokenizer] = ChunkEncoder(encoder(tokenizer))
        chunks = _chunks[tokenizer]
        for batch in batches:
            for block in blocks(batch.column(1), lower=False):
                data, cut = block.data.tobytes(), cuts(block)
                ends = np.union1d(cut, block.bounds).tolist()
                pieces = [data[a:b] for a, b in zip(ends, ends[1:], strict=False)]
                at = np.searchsorted(ends, block.bounds).tolist()
                ids = chunks.encode([pieces[a:b] for a, b in zip(at, at[1:], strict=False)])
                bounds = np.r_[0, np.cumsum([len(x) for x in ids])].astype(np.int32)
                values = pa.array(np.concatenate(ids).astype(np.int32))
                rows = batch.column(0).slice(block.first, len(ids))
                lists = pa.ListArray.from_arrays(bounds, values)
                yield pa.RecordBatch.from_arrays([rows, lists, chunks.words.decode(lists)], ["doc_id", "ids", "decoded"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(coded, "doc_id long, ids array<int>, decoded string")
