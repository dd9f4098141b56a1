"""Near-duplicate documents by SimHash, found with a Gray-order hierarchical index.

A document's fingerprint has one bit per position of its shingles' 64-bit
hashes: set when more than half of them have it set.  Documents whose
fingerprints differ in few bits belong together.

The index works on distinct fingerprints.  Two that differ in at most d bits
agree on at least one of d + 1 bit fields, so each is dealt once per field to
the task that holds its value there: no link is lost, and no task sees all
fingerprints.  There they are sorted by Gray rank, which places patterns that
share leading bits side by side; runs that share more and more of them are the
nodes of a tree.  Node pairs are compared from the top, the differences of
their shared patterns add up on the way down, and a pair of whole groups is
dropped as soon as the sum exceeds the limit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from salesmart.llm.components import connected_components, local_roots
from salesmart.llm.storage import Scratch

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

# Fingerprints that share a field value are compared in pairs of chunks of this size.
CHUNK = 1024
# Bits of a rotated fingerprint that each level of the tree adds.
LEVELS = (8, 8, 8, 8, 16, 16)



def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """SimHash of one text: ASCII letters lower-cased, words cut at ASCII white space.

    A text with fewer words than a shingle hashes as a whole; one without
    words has fingerprint zero.
    """
    found = text.lower().split()
    if not found:
        return 0
    if len(found) <= words:
        return xxhash.xxh64_intdigest(b" ".join(found), HASH_SEED)
    shingles = map(b" ".join, zip(*(found[i:] for i in range(words)), strict=False))
    total, count = np.zeros(64, np.int64), 0
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), np.uint64, len(found) - words + 1
    )
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)]
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        total += np.add.reduce(bits, axis=0, dtype=np.int32)
        count += len(part)
    return int.from_bytes(np.packbits(total * 2 > count, bitorder="little").tobytes(), "little")


def text_prints(column: pa.Array, words: int) -> pa.Array:
    """Fingerprint of each text as a signed number; null reads as empty."""
    texts = pc.fill_null(column.cast(pa.large_binary()), b"")
    return pa.array(np.fromiter((fingerprint(t.as_py(), words) for t in texts), np.uint64, len(texts)).view(np.int64))


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, print) for each document; null texts read as empty."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), text_prints(batch.column(1), words)], ["doc_id", "print"])

    kept = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string"))
    return kept.mapInArrow(hashed, "doc_id long, print long")


def gray_rank(bits: np.ndarray) -> np.ndarray:
    """Position of each 64-bit pattern in the reflected Gray sequence."""
    rank = bits.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def close_pairs(group: np.ndarray, prints: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of prints in the same group that differ in at most ``limit`` bits."""
    order = np.lexsort((gray_rank(prints), group))
    group, prints = group[order], prints[order]
    size = len(prints)
    # Tops: one node per group, compared with itself.
    start = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    end = np.r_[start[1:], size]
    left = right = np.arange(len(start))
    apart = np.zeros(len(start), np.int64)
    done = 0
    for width in LEVELS:
        done += width
        lead = prints >> np.uint64(64 - done)
        own = np.flatnonzero(np.r_[True, (group[1:] != group[:-1]) | (lead[1:] != lead[:-1])])
        first, last = np.searchsorted(own, start), np.searchsorted(own, end)
        pattern = lead[own] & np.uint64((1 << width) - 1)
        keep_left, keep_right, keep_apart = [], [], []
        sizes = (last - first)[left] * (last - first)[right]
        cuts = np.searchsorted(np.cumsum(sizes), np.arange(1 << 21, sizes.sum() + (1 << 21), 1 << 21))
        at = 0
        for to in [*np.unique(cuts + 1).tolist(), len(left)]:
            to = min(to, len(left))
            if to <= at:
                continue
            # All child pairs of the node pairs at..to.
            pair = np.repeat(np.arange(at, to), sizes[at:to])
            nth = np.arange(len(pair)) - np.repeat(np.cumsum(sizes[at:to]) - sizes[at:to], sizes[at:to])
            across = (last - first)[right[pair]]
            a, b = first[left[pair]] + nth // across, first[right[pair]] + nth % across
            sums = apart[pair] + np.bitwise_count(pattern[a] ^ pattern[b])
            near = (sums <= limit) & (a <= b)
            keep_left.append(a[near])
            keep_right.append(b[near])
            keep_apart.append(sums[near])
            at = to
        left, right, apart = map(np.concatenate, (keep_left, keep_right, keep_apart))
        start, end = own, np.r_[own[1:], size]
    # Equal prints of a group share a leaf, so leaves stand for single prints here.
    other = left != right
    return order[start[left[other]]], order[start[right[other]]]


def print_links(prints: DataFrame, limit: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) that connect all ``prints`` within ``limit`` bits of each other.

    ``prints`` has distinct values of ``print`` and an ``id`` each.  Instead of
    every close pair, each task returns the links that join its connected
    prints to the first of them.
    """
    fields = limit + 1
    width = 64 // fields
    value = F.expr(f"shiftrightunsigned(print, field * {width}) & {(1 << width) - 1}L")
    dealt = prints.select("id", "print", F.explode(F.sequence(F.lit(0), F.lit(limit))).alias("field"))
    dealt = dealt.withColumn("value", value)
    # A field value that very many fingerprints share is compared chunk by chunk.
    crowded = (
        dealt.groupBy("field", "value").count().where(F.col("count") > 2 * CHUNK)
        .select("field", "value", F.ceil(F.col("count") / CHUNK).cast("int").alias("chunks"))
    )
    chunk = F.pmod(F.xxhash64("print"), F.col("chunks")).cast("int")
    cells = F.when(
        F.col("chunks").isNotNull(),
        F.transform(
            F.sequence(F.lit(0), F.col("chunks") - 1),
            lambda x: F.struct(F.least(x, chunk).alias("i"), F.greatest(x, chunk).alias("j")),
        ),
    ).otherwise(F.array(F.struct(F.lit(0).alias("i"), F.lit(0).alias("j"))))
    dealt = dealt.join(crowded, ["field", "value"], "left").withColumn("cell", F.explode(cells))

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [[c.to_numpy(zero_copy_only=False) for c in b.columns] for b in batches if b.num_rows]
        if not parts:
            return
        ids, bits, group = (np.concatenate(x) for x in zip(*parts, strict=True))
        left, right = close_pairs(group, bits.view(np.uint64), limit)
        root = local_roots(len(ids), left, right)
        moved = np.flatnonzero(root != np.arange(len(root)))
        yield pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[root[moved]])], ["a", "b"])

    key = F.xxhash64("field", "value", "cell.i", "cell.j").alias("cell_key")
    return (
        dealt.select("id", "print", key).repartition("cell_key").mapInArrow(linked, "a long, b long")
    )


def grouped_prints(docs: DataFrame, words: int, limit: int) -> tuple[DataFrame, DataFrame]:
    """(doc_id, print) of all rows, and (print, component, component_id) of each distinct print.

    ``component`` names the group; a doc_id that several texts have can be the
    smallest of several groups.
    """
    scratch = Scratch(docs.sparkSession, "simhash")
    marked, _ = scratch.store(fingerprints(docs, words))
    distinct, _ = scratch.store(marked.groupBy("print").agg(F.min("doc_id").alias("id")))
    # Ids that two prints share, or that are missing, would mislead the links: prints name themselves.
    roots = connected_components(print_links(distinct.select(F.col("print").alias("id"), "print"), limit))
    named = distinct.join(
        roots.select(F.col("node").alias("print"), "component"), "print", "left"
    ).select("print", "id", F.coalesce("component", "print").alias("component"))
    smallest = named.groupBy("component").agg(F.min("id").alias("component_id"))
    groups, _ = scratch.store(named.join(smallest, "component").select("print", "component", "component_id"))
    return marked, groups


def simhash_groups(
    docs: DataFrame, words: int = SHINGLE_WORDS, limit: int = MAX_DISTANCE
) -> DataFrame:
    """(doc_id, print, component_id, kept) for each row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id reachable over documents whose
    fingerprints differ in at most ``limit`` bits; ``kept`` marks that document.
    Null and empty texts have fingerprint zero and link like any other.  Rows
    that repeat a doc_id are returned as often as they occur; an empty table
    gives an empty result.
    """
    marked, groups = grouped_prints(docs, words, limit)
    return marked.join(groups, "print").select(
        "doc_id", "print", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    )


def without_near_copies(docs: DataFrame, words: int = SHINGLE_WORDS, limit: int = MAX_DISTANCE) -> DataFrame:
    """The documents left when one row of each SimHash group stays, that of the smallest doc_id.

    Where several rows of a group have that doc_id, the one with the smallest text stays.
    """
    marked, groups = grouped_prints(docs, words, limit)
    first = F.col("doc_id").eqNullSafe(F.col("component_id"))
    ids = marked.join(groups, "print").groupBy(F.col("doc_id").alias("_kept")).agg(
        F.count("*").alias("rows"), F.max(first).alias("first")
    )
    kept, _ = Scratch(docs.sparkSession, "simhash").store(ids.where("first").select("_kept", "rows"))

    def rows_of(ids: DataFrame) -> DataFrame:
        # The small side is hashed, so the texts pass through without being sorted.
        return docs.join(ids.hint("shuffle_hash"), docs["doc_id"].eqNullSafe(ids["_kept"]), "left_semi")

    if kept.where("rows > 1").isEmpty():
        return rows_of(kept)

    def printed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("_print", text_prints(batch.column("text"), words))

    repeated = rows_of(kept.where("rows > 1"))
    repeated = repeated.mapInArrow(printed, StructType([*docs.schema.fields, StructField("_print", LongType())]))
    # An aggregate picks the row, so many repeats of one document never meet in one task.
    one = (
        repeated.join(groups.withColumnRenamed("print", "_print"), "_print").where(first).groupBy("component")
        .agg(F.min_by(F.struct(*docs.columns), F.coalesce("text", F.lit(""))).alias("row"))
    )
    return rows_of(kept.where("rows = 1")).unionByName(one.select("row.*"))
