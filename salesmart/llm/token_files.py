"""Token ids as binary files with Elias-Fano encoded document boundaries.

A shard is one file: the ids of consecutive documents one after another, then
two monotone sequences, the document ends and the document ids.  Elias-Fano
coding stores such a sequence in about two bits per entry plus the low bits,
and a select structure over the high bits gives any entry directly, so a
reader finds a document without a table of 64-bit offsets.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.encoding import block_encoder
from salesmart.llm.storage import Scratch
from salesmart.llm.text import blocks

END_OF_TEXT = 1
# One in so many set bits has its position stored for select.
SELECT_STEP = 256


class EliasFano(NamedTuple):
    """A non-decreasing sequence of ``size`` non-negative integers below ``2**63``."""

    size: int
    width: int
    low: np.ndarray
    high: np.ndarray
    marks: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        size, top = len(values), int(values[-1]) if len(values) else 0
        width = max(0, (top // max(size, 1)).bit_length() - 1)
        shifts = np.arange(width, dtype=np.uint64)
        bits = (values.astype(np.uint64)[:, None] >> shifts) & np.uint64(1)
        places = (values >> width) + np.arange(size)
        high = np.zeros(int(places[-1]) + 1 if size else 0, np.uint8)
        high[places] = 1
        low = np.packbits(bits.astype(np.uint8).ravel(), bitorder="little")
        return cls(size, width, low, np.packbits(high, bitorder="little"), places[::SELECT_STEP].astype(np.uint32))

    def select(self, first: int, last: int) -> np.ndarray:
        """The values from the ``first`` to before the ``last``."""
        if first >= last:
            return np.zeros(0, np.int64)
        # The nearest stored position before the first bit, and the one after the last.
        mark, end = first // SELECT_STEP, -(-last // SELECT_STEP)
        low = int(self.marks[mark]) // 8
        high = int(self.marks[end]) // 8 + 1 if end < len(self.marks) else len(self.high)
        places = np.flatnonzero(np.unpackbits(self.high[low:high], bitorder="little")) + 8 * low
        places = places[places >= self.marks[mark]][first - mark * SELECT_STEP :][: last - first]
        byte = first * self.width // 8
        bits = np.unpackbits(self.low[byte : (last * self.width + 7) // 8], bitorder="little")
        bits = bits[first * self.width - 8 * byte :][: (last - first) * self.width].reshape(last - first, self.width)
        rest = (bits.astype(np.int64) << np.arange(self.width)).sum(axis=1, dtype=np.int64)
        return ((places - np.arange(first, last)) << self.width) + rest

    def write(self, out) -> dict[str, int]:
        for part in (self.low, self.high, self.marks):
            out.write(part.tobytes())
        return {"size": self.size, "width": self.width, "low": len(self.low), "high": len(self.high)}

    @classmethod
    def read(cls, source, sizes: dict[str, int]) -> EliasFano:
        low, high = (np.frombuffer(source.read(sizes[k]), np.uint8) for k in ("low", "high"))
        marks = np.frombuffer(source.read(4 * -(-sizes["size"] // SELECT_STEP)), np.uint32)
        return cls(sizes["size"], sizes["width"], low, high, marks)


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system behind a folder's address, and the folder's path in it."""
    return fs.FileSystem.from_uri(uri if ":/" in uri else f"file://{uri}")


def write_token_files(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Write the tokens of ``docs`` (doc_id, text) in ascending doc_id order.

    Returns the manifest: one row per shard with its file, first doc_id,
    numbers of documents and ids, and the number of ids before it.  Shards are
    named afresh by every attempt and count only once the manifest lists them,
    so a lost or repeated task leaves no trace in the result.  Null and empty
    texts have only the end id; rows without a doc_id come first, as -1.
    Rows that repeat a doc_id are written as often as they occur.
    """
    scratch = Scratch(docs.sparkSession, "tokens")
    folder = f"{scratch.folder}/shards"

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words_of = block_encoder(tokenizer)
        wide = 2 if words_of.words.tokenizer.get_vocab_size() <= 1 << 16 else 4
        system, path = open_folder(folder)
        out, ends, names = None, [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        file, total = f"{path}/{uuid.uuid4().hex}.ids", 0
        for batch in batches:
            if out is None:
                system.create_dir(path, recursive=True)
                out = system.open_output_stream(file)
            for block in blocks(batch.column(1), lower=False):
                ids, bounds = words_of.encode(block, END_OF_TEXT)
                ends.append(total + bounds)
                total = int(ends[-1][-1])
                out.write(ids.astype(f"<u{wide}").tobytes())
            names.append(batch.column(0).to_numpy(zero_copy_only=False))
        if out is None:
            return
        name = np.concatenate(names)
        sizes = [EliasFano.encode(np.concatenate(ends)).write(out), EliasFano.encode(name - name[0]).write(out)]
        out.close()
        head = json.dumps({"wide": wide, "ids": total, "first": int(name[0]), "ends": sizes[0], "names": sizes[1]})
        yield pa.RecordBatch.from_arrays(
            [pa.array([x]) for x in (file.rpartition("/")[2], int(name[0]), len(name), total, head)],
            ["file", "first_doc", "n_docs", "n_ids", "head"],
        )

    rows = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("doc_id"), F.col("text").cast("string").alias("text")
    )
    shards = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(
        written, "file string, first_doc long, n_docs long, n_ids long, head string"
    )
    # One row per file: numbering them in one place stays small.
    manifest, _ = scratch.store(shards)
    before = F.sum("n_ids").over(Window.orderBy("first_doc").rowsBetween(Window.unboundedPreceding, -1))
    return manifest.select(
        F.concat(F.lit(f"{folder}/"), "file").alias("file"), "first_doc", "n_docs", "n_ids", "head",
        F.coalesce(before, F.lit(0)).alias("start"),
    )


def read_documents(source, head: dict) -> Iterator[tuple[np.ndarray, np.ndarray, list[np.ndarray]]]:
    """(doc_ids, starts within the shard, ids of each) of a shard, some hundred documents at a time."""
    source.seek(head["ids"] * head["wide"])
    ends, names = EliasFano.read(source, head["ends"]), EliasFano.read(source, head["names"])
    source.seek(0)
    start = 0
    for at in range(0, ends.size, SELECT_STEP):
        to = min(at + SELECT_STEP, ends.size)
        bounds = np.r_[start, ends.select(at, to)]
        start = int(bounds[-1])
        part = np.frombuffer(source.read((start - int(bounds[0])) * head["wide"]), f"<u{head['wide']}")
        yield names.select(at, to) + head["first"], bounds[:-1], np.split(part, (bounds[1:-1] - bounds[0]).tolist())


def read_token_files(manifest: DataFrame) -> DataFrame:
    """(doc_id, start, ids) for each document of the shards that a manifest lists."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                system, path = open_folder(shard["file"])
                with system.open_input_file(path) as source:
                    for names, starts, ids in read_documents(source, json.loads(shard["head"])):
                        lengths = np.r_[0, np.cumsum([len(x) for x in ids])].astype(np.int32)
                        values = pa.array(np.concatenate(ids).astype(np.int32))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(names), pa.array(starts + shard["start"]), pa.ListArray.from_arrays(lengths, values)],
                            ["doc_id", "start", "ids"],
                        )

    # Files are dealt out one by one, whatever the size of the manifest's table.
    files = manifest.select("file", "start", "head").repartition(max(1, manifest.count()), "file")
    return files.mapInArrow(read, "doc_id long, start long, ids array<int>")
