"""Removal of passages that an earlier document already holds, byte for byte.

A byte goes if it lies in a string of 50 bytes that also starts in a document
with a smaller doc_id.  Suffix arrays find such strings, but only where there
can be any:

1.  Every 50 bytes hold an anchor: the 16 bytes with the smallest hash among
    those within them.  Equal strings have equal anchors, so only anchors that
    different texts share need a closer look.  They are dealt out as packed
    hashes, a few bytes for some eighteen of text.
2.  The surroundings of shared anchors meet in one task per anchor.  Where all
    are alike, the whole stretch repeats, and two that differ are compared byte
    by byte.  Where more differ, their suffixes are sorted, and equal strings
    stand side by side.

Exact copies of a text count once, as the smallest doc_id that holds it.

An anchor of very many documents would overfill its task.  Around such crowded
anchors, which a sample of the documents shows, equal surroundings are first
reduced to one row, and the strings of those that differ are grouped over all
tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.storage import Scratch
from salesmart.llm.suffix_sort import suffix_array
from salesmart.llm.text import blocks, find, prefix_hashes, span_hashes

LENGTH = 50
ANCHOR = 16
# Anchors that begin in a string of LENGTH bytes and end in it.
REACH = LENGTH - ANCHOR + 1
AROUND = 2 * LENGTH - ANCHOR
# Bytes of text whose anchors one task compares.
CELL_BYTES = 32 << 20
# Anchors of a cell, or surroundings of them, that are compared at a time: about so many, and whole groups.
COMPARED = 1 << 16
# Surroundings that one suffix sort takes.
SORTED_ROWS = 4096
# One document in SAMPLED shows which anchors are crowded: those it finds CROWD times or more.
SAMPLED = 32
CROWD = 512
# Places of crowded surroundings, or of strings in them, that one task gathers at a time.
GATHERED = 1 << 17

# Bytes of a batch whose texts are copied at a time.
COPIED = 1 << 22

SPANS = "array<struct<start: int, end: int>>"


def planes(values: np.ndarray) -> bytes:
    """The bytes of whole numbers, all lowest ones first: high bytes repeat and compress well together."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def from_planes(data: bytes, kind: str, count: int = -1, offset: int = 0) -> np.ndarray:
    """``count`` numbers of the type ``kind`` that ``planes`` wrote; all of them by default."""
    width = np.dtype(kind).itemsize
    found = np.frombuffer(data, np.uint8, -1 if count < 0 else count * width, offset)
    return found.reshape(width, -1).T.copy().view(kind).ravel()


def sliding(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """``best`` over every window of ``width`` values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = best(values[:-step], values[step:])
        done += step
    return values


def small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about COPIED bytes, or one row where that is longer."""
    for batch in batches:
        rows = max(1, batch.num_rows * COPIED // max(batch.nbytes, COPIED))
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def slices(keys: np.ndarray) -> Iterator[np.ndarray]:
    """Positions of all ``keys``, about COMPARED at a time; equal keys come together."""
    parts = 1 + len(keys) // COMPARED
    part = (keys % np.uint64(parts)).astype(np.uint32)
    order = np.argsort(part, kind="stable")
    edges = np.searchsorted(part[order], np.arange(parts + 1))
    for a, b in zip(edges, edges[1:], strict=False):
        if a < b:
            yield order[a:b]


def anchors(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions and hashes of the anchors of the texts ``data[bounds[i]:bounds[i + 1]]``.

    The third array has the least hash of the REACH strings that hold each
    position as a start, from the earliest string on.
    """
    if len(data) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros((0, REACH), np.uint64)
    start = np.arange(len(data) - ANCHOR + 1)
    hashes = span_hashes(prefix_hashes(data), start, start + ANCHOR)
    least = sliding(hashes, REACH, np.minimum)
    # Strings that would cross the end of a text have no anchor.
    inside = np.zeros(len(data) + 1, np.int64)
    for begin, end in zip(bounds, bounds[1:], strict=False):
        if end - begin >= LENGTH:
            inside[begin] += 1
            inside[end - LENGTH + 1] -= 1
    least[np.cumsum(inside)[: len(least)] == 0] = 0
    edge = np.zeros(REACH - 1, np.uint64)
    padded = np.r_[edge, least, edge]
    chosen = np.flatnonzero((sliding(padded, REACH, np.maximum) == hashes) & (hashes > 0))
    return chosen, hashes[chosen], np.lib.stride_tricks.sliding_window_view(padded, REACH)


def crowded_anchors(docs: DataFrame) -> np.ndarray:
    """Sorted hashes of the anchors that very many places of the documents hold."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(0), 1 << 19, lower=False):
                found, n = np.unique(anchors(block.data, block.bounds)[1], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["anchor", "n"])

    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLED)) == 0).select("text")
    counts = sample.mapInArrow(counted, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n"))
    found = counts.where(F.col("n") >= CROWD).select("anchor").toArrow()
    return np.sort(found["anchor"].to_numpy().view(np.uint64))


def gathered(chunk: int, keys: list[bytes], docs: np.ndarray, **more: np.ndarray) -> pa.RecordBatch:
    """(chunk, bytes, least, most, places): one row per different key, with the smallest and
    largest doc_id that hold it and all its places.  ``chunk`` counts the calls of a task."""
    index: dict[bytes, int] = {}
    kind = np.array([index.setdefault(key, len(index)) for key in keys])
    order = np.argsort(kind, kind="stable")
    edges = np.searchsorted(kind[order], np.arange(len(index) + 1))
    columns = {"doc_id": docs[order], **{name: values[order] for name, values in more.items()}}
    places = pa.StructArray.from_arrays([pa.array(c) for c in columns.values()], list(columns))
    chunk += TaskContext.get().partitionId() << 32
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.full(len(index), chunk)), pa.array(list(index), pa.binary()), pa.array(np.minimum.reduceat(docs[order], edges[:-1])),
            pa.array(np.maximum.reduceat(docs[order], edges[:-1])),
            pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), places),
        ],
        ["chunk", "bytes", "least", "most", "places"],
    )


def later_stretches(found: DataFrame, name: str) -> DataFrame:
    """(``name``, start, end) of all places in documents after the first that holds the same bytes.

    ``found`` has rows (chunk, size, first, places), and ``name`` is the field of a place that
    tells what it lies in.  The places of a chunk were gathered by one task and come together
    again, so stretches that touch leave as one row.
    """

    def merged(chunk: pa.Table) -> pa.Table:
        lists = chunk["places"].combine_chunks()
        places, row = lists.flatten(), np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
        later = np.flatnonzero(places.field("doc_id").to_numpy() > chunk["first"].to_numpy()[row])
        start, names = places.field("start").to_numpy()[later].astype(np.int64), places.field(name).to_numpy()[later]
        end = start + chunk["size"].to_numpy()[row[later]]
        order = np.lexsort((start, names))
        names, start, end = names[order], start[order], end[order]
        # Each name gets numbers of its own, so one pass finds the gaps of all.
        shift = np.cumsum(np.r_[False, names[1:] != names[:-1]][: len(names)]) << 32
        reach = np.maximum.accumulate(end + shift)
        head = np.flatnonzero(np.r_[True, (start + shift)[1:] > reach[:-1]][: len(names)])
        tail = np.r_[head[1:], len(names)][: len(head)] - 1
        columns = [names[head], start[head].astype(np.int32), (reach - shift)[tail].astype(np.int32)]
        return pa.table(columns, [name, "start", "end"])

    return found.groupBy("chunk").applyInArrow(merged, f"{name} long, start int, end int")


def crowded_surroundings(docs: DataFrame, crowded: Broadcast) -> DataFrame:
    """(chunk, bytes, least, most, places) of the surroundings of crowded anchors.

    Equal ones of up to GATHERED places that a task reads in a row share one row, so a
    passage of very many documents is moved a few times and not once per document.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        around, ids, starts, chunk = [], [], [], 0
        for batch in batches:
            names = batch.column(0).to_numpy()
            for block in blocks(batch.column(1), 1 << 19, lower=False):
                at, hashes, least = anchors(block.data, block.bounds)
                at = at[find(crowded.value, hashes) < len(crowded.value)]
                own = least[at] == least[at].max(axis=1, keepdims=True)
                begin, end = at - (REACH - 1) + own.argmax(axis=1), at - own[:, ::-1].argmax(axis=1) + LENGTH
                row, data = np.searchsorted(block.bounds, at, "right") - 1, block.data.tobytes()
                around += [data[a:b] for a, b in zip(begin.tolist(), end.tolist(), strict=True)]
                ids.append(names[block.first + row])
                starts.append((begin - block.bounds[row]).astype(np.int32))
                if len(around) >= GATHERED:
                    yield gathered(chunk, around, np.concatenate(ids), start=np.concatenate(starts))
                    around, ids, starts, chunk = [], [], [], chunk + 1
        if around:
            yield gathered(chunk, around, np.concatenate(ids), start=np.concatenate(starts))

    schema = "chunk long, bytes binary, least long, most long, places array<struct<doc_id: long, start: int>>"
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def strings_within(versions: DataFrame) -> DataFrame:
    """(chunk, bytes, least, most, places) of the strings in different surroundings (version, around, first)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = 0
        for batch in batches:
            for at in range(0, batch.num_rows, GATHERED // REACH):
                part = batch.slice(at, GATHERED // REACH)
                around = part.column(1).to_pylist()
                sizes = np.array([len(x) - LENGTH + 1 for x in around])
                row = np.repeat(np.arange(len(around)), sizes)
                offset = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                strings = [around[r][o : o + LENGTH] for r, o in zip(row.tolist(), offset.tolist(), strict=True)]
                yield gathered(
                    chunk, strings, part.column(2).to_numpy()[row],
                    version=part.column(0).to_numpy()[row], start=offset.astype(np.int32),
                )
                chunk += 1

    places = "array<struct<doc_id: long, version: long, start: int>>"
    return versions.select("version", "around", "first").mapInArrow(
        cut, f"chunk long, bytes binary, least long, most long, places {places}"
    )


def crowded_stretches(docs: DataFrame, crowded: Broadcast, scratch: Scratch) -> DataFrame:
    """(doc_id, start, end) of the strings with a crowded anchor that a smaller doc_id holds.

    Equal surroundings of an anchor become one version with their smallest doc_id before
    anything is compared, so a passage of very many documents costs a few rows.  In
    later documents they repeat as a whole; in the first one only strings do that
    other, earlier surroundings hold.  All comparisons are of the bytes themselves.
    """
    held, _ = scratch.store(crowded_surroundings(docs, crowded).withColumnRenamed("bytes", "around"))
    versions = held.groupBy("around").agg(F.min("least").alias("first"), F.max("most").alias("last"))
    versions, _ = scratch.store(versions.withColumn("version", F.monotonically_increasing_id()))
    later = held.join(versions.where("first < last"), "around").where("most > first")
    later = later_stretches(later.select("chunk", F.length("around").alias("size"), "first", "places"), "doc_id")
    # Each chunk has one row for a string, so a window over equal strings is short and moves them once.
    first = F.min("least").over(Window.partitionBy("bytes"))
    earlier = strings_within(versions).withColumn("first", first).where("most > first")
    # Surroundings are shorter than two strings, so all strings in them touch and make one stretch.
    runs = later_stretches(earlier.select("chunk", F.lit(LENGTH).alias("size"), "first", "places"), "version")
    runs = versions.join(runs.withColumnRenamed("start", "head"), "version").select(
        "around", F.col("first").alias("least"), "head", F.col("end").alias("tail")
    )
    # The row with the smallest doc_id of all has every place of that document.
    first = held.join(runs, ["around", "least"]).select(
        "head", "tail", F.inline(F.filter("places", lambda p: p["doc_id"] == F.col("least")))
    )
    return later.unionByName(
        first.select("doc_id", (F.col("start") + F.col("head")).alias("start"), (F.col("start") + F.col("tail")).alias("end"))
    )


def packed_anchors(docs: DataFrame, cells: int, crowded: Broadcast) -> DataFrame:
    """(cell, ids, texts, counts, places, hashes): the anchors of some documents by hash cell.

    The columns besides ``cell`` are packed integers: doc_id and text hash of
    the documents, their numbers of anchors, and place and hash of each anchor.
    Crowded anchors are left out.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column(0).to_numpy(zero_copy_only=False)
            for block in blocks(batch.column(1), 1 << 22, lower=False):
                at, hashes, texts = [], [], []
                # Smaller pieces keep the intermediate arrays small.
                cut = np.unique(np.searchsorted(block.bounds, np.arange(0, len(block.data) + (1 << 19), 1 << 19)))
                cut = np.unique(np.clip(np.r_[0, cut, len(block.bounds) - 1], 0, len(block.bounds) - 1))
                for a, b in zip(cut, cut[1:], strict=False):
                    low, high = block.bounds[a], block.bounds[b]
                    found, value, _ = anchors(block.data[low:high], block.bounds[a : b + 1] - low)
                    if len(crowded.value):
                        other = find(crowded.value, value) == len(crowded.value)
                        found, value = found[other], value[other]
                    at.append(found + low)
                    hashes.append(value)
                    sums = prefix_hashes(block.data[low:high])
                    texts.append(span_hashes(sums, block.bounds[a:b] - low, block.bounds[a + 1 : b + 1] - low))
                texts = np.concatenate([*texts, np.zeros(0, np.uint64)])
                at, hashes = np.concatenate([*at, np.zeros(0, np.int64)]), np.concatenate([*hashes, np.zeros(0, np.uint64)])
                row = np.searchsorted(block.bounds, at, "right") - 1
                cell = ((hashes >> np.uint64(32)) % np.uint64(cells)).astype(np.int64)
                order = np.argsort(cell, kind="stable")
                edges = np.searchsorted(cell[order], np.arange(cells + 1))
                columns: list[list] = [[] for _ in range(6)]
                for c in np.flatnonzero(np.diff(edges)):
                    own = order[edges[c] : edges[c + 1]]
                    rows, counts = np.unique(row[own], return_counts=True)
                    values = (
                        names[block.first + rows].astype("<i8"), texts[rows], counts.astype("<u4"),
                        (at[own] - block.bounds[row[own]]).astype("<u4"), hashes[own].astype("<u4"),
                    )
                    for column, value in zip(columns, (int(c), *map(planes, values)), strict=True):
                        column.append(value)
                kinds = [pa.int32(), *[pa.binary()] * 5]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                    ["cell", "ids", "texts", "counts", "places", "hashes"],
                )

    schema = "cell int, ids binary, texts binary, counts binary, places binary, hashes binary"
    return docs.select("doc_id", "text").mapInArrow(packed, schema)


def by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """The rows of each cell, from batches sorted by ``cell``."""
    rows: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            if rows and rows[0]["cell"] != row["cell"]:
                yield rows
                rows = []
            rows.append(row)
    if rows:
        yield rows


def shared_anchors(packed: DataFrame, cells: int) -> DataFrame:
    """(doc_id, place, anchor) for anchors that different texts hold, once per text."""

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in by_cell(batches):
            yield from in_cell(rows)

    def in_cell(rows: list[dict]) -> Iterator[pa.RecordBatch]:
        parts, before = [], 0
        for row in rows:
            kinds = {"ids": "<i8", "texts": "<u8", "counts": "<u4", "places": "<u4", "hashes": "<u4"}
            ids, texts, counts, places, hashes = (from_planes(row[k], kind) for k, kind in kinds.items())
            parts.append((ids, texts, np.repeat(np.arange(before, before + len(ids), dtype=np.uint32), counts), places, hashes))
            before += len(ids)
        names, versions, holder, spots, hashes = (np.concatenate(x) for x in zip(*parts, strict=True))
        del parts
        for own in slices(hashes):
            anchor = (np.int64(rows[0]["cell"]) << 32) | hashes[own].astype(np.int64)
            yield from compared(names[holder[own]], versions[holder[own]], spots[own], anchor)

    def compared(ids: np.ndarray, texts: np.ndarray, places: np.ndarray, anchor: np.ndarray) -> Iterator[pa.RecordBatch]:
        order = np.lexsort((ids, texts, anchor))
        ids, texts, places, anchor = ids[order], texts[order], places[order], anchor[order]
        fresh = np.r_[True, anchor[1:] != anchor[:-1]]
        text_fresh = fresh | np.r_[True, texts[1:] != texts[:-1]]
        group, version = np.cumsum(fresh) - 1, np.cumsum(text_fresh) - 1
        several = np.bincount(group, text_fresh) > 1
        keep = several[group] & (ids == ids[np.flatnonzero(text_fresh)][version])
        some = np.flatnonzero(keep)
        if len(some):
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[some]), pa.array(places[some].astype(np.int32)), pa.array(anchor[some])],
                ["doc_id", "place", "anchor"],
            )

    dealt = packed.repartition(cells, "cell").sortWithinPartitions("cell")
    return dealt.mapInArrow(shared, "doc_id long, place int, anchor long")


def packed_texts(docs: DataFrame) -> DataFrame:
    """(doc_id, text) with compressed texts, for joins that have to move them."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze = zstandard.ZstdCompressor().compress
        for batch in small(batches):
            texts = [squeeze(t.as_buffer()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.binary())], ["doc_id", "text"])

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        packed, "doc_id long, text binary"
    )


def surroundings(texts: DataFrame, shared: DataFrame, cells: int) -> DataFrame:
    """(cell, count, packed): the strings that have each shared anchor, by cell of the anchor.

    For each anchor there are its document and place, the bytes that cover all
    its strings, and how far into them the anchor starts.
    """
    places = shared.groupBy("doc_id").agg(F.collect_list("place").alias("shared"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expand, squeeze = zstandard.ZstdDecompressor().decompress, zstandard.ZstdCompressor().compress
        for batch in small(batches):
            column = pa.array([expand(t.as_buffer()) for t in batch.column(1)], pa.large_binary())
            for block in blocks(column, 1 << 19, lower=False):
                lists = batch.column(2).slice(block.first, len(block.bounds) - 1)
                place, sizes = lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
                at = place + np.repeat(block.bounds[:-1], sizes)
                _, _, least = anchors(block.data, block.bounds)
                anchor = least[at].max(axis=1)
                # The strings whose least hash is the anchor's own follow one another.
                own = least[at] == anchor[:, None]
                begin = at - (REACH - 1) + own.argmax(axis=1)
                end = at - own[:, ::-1].argmax(axis=1) + LENGTH
                ids = np.repeat(batch.column(0).slice(block.first, len(sizes)).to_numpy(), sizes)
                data, cell = block.data.tobytes(), (anchor % np.uint64(cells)).astype(np.int64)
                order = np.argsort(cell, kind="stable")
                edges = np.searchsorted(cell[order], np.arange(cells + 1))
                used, packed = np.flatnonzero(np.diff(edges)), []
                for c in used:
                    one = order[edges[c] : edges[c + 1]]
                    values = (
                        ids[one].astype("<i8"), place[one].astype("<i4"),
                        (at - begin)[one].astype(np.uint8), (end - begin)[one].astype(np.uint8),
                    )
                    around = [data[a:b] for a, b in zip(begin[one].tolist(), end[one].tolist(), strict=True)]
                    packed.append(squeeze(b"".join([*map(planes, values), *around])))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(used.astype(np.int32)), pa.array(np.diff(edges)[used].astype(np.int32)), pa.array(packed, pa.binary())],
                    ["cell", "count", "packed"],
                )

    return texts.join(places.hint("shuffle_hash"), "doc_id").mapInArrow(
        cut, "cell int, count int, packed binary"
    )


def common_reach(group: np.ndarray, side: np.ndarray) -> np.ndarray:
    """How many leading bytes each row of ``side`` shares with another row of its group, at most."""
    words = np.pad(side, ((0, 0), (0, -side.shape[1] % 8))).view(">u8")
    order = np.lexsort((*words.T[::-1], group))
    same = (side[order[1:]] == side[order[:-1]]) & (group[order[1:]] == group[order[:-1]])[:, None]
    shared = np.where(same.all(axis=1), side.shape[1], same.argmin(axis=1))
    reach = np.zeros(len(side), np.int64)
    reach[order[1:]] = shared
    reach[order[:-1]] = np.maximum(reach[order[:-1]], shared)
    return reach


def first_holders(around: np.ndarray, inside: np.ndarray, usable: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each usable start in each row of ``around``: the smallest id of a row that holds
    the same LENGTH bytes, found by sorting the suffixes of what is ``inside``."""
    row, start = np.nonzero(inside)
    ranked = suffix_array(around[row, start])
    row, start = row[ranked], start[ranked]
    wanted = start < REACH
    row, start = row[wanted], start[wanted]
    wanted = usable[row, start]
    row, start = row[wanted], start[wanted]
    first = np.full((len(around), REACH), np.iinfo(np.int64).max)
    if len(row):
        strings = np.lib.stride_tricks.sliding_window_view(around, LENGTH, axis=1)
        fresh = np.ones(len(row), bool)
        for at in range(1, len(row), 1 << 15):
            here = np.arange(at, min(at + (1 << 15), len(row)))
            fresh[here] = (strings[row[here], start[here]] != strings[row[here - 1], start[here - 1]]).any(axis=1)
        first[row, start] = np.minimum.reduceat(ids[row], np.flatnonzero(fresh))[np.cumsum(fresh) - 1]
    return first


def first_holders_by_hash(around: np.ndarray, _: np.ndarray, usable: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Like ``first_holders`` for an anchor with more surroundings than one suffix sort takes.

    Equal strings hold the anchor at the same place, so each start is grouped by
    64-bit hashes on its own.
    """
    rows, width = around.shape
    first = np.full((rows, REACH), np.iinfo(np.int64).max)
    sums = prefix_hashes(around.ravel())
    for start in range(REACH):
        own = np.flatnonzero(usable[:, start])
        begin = own * width + start
        _, group = np.unique(span_hashes(sums, begin, begin + LENGTH), return_inverse=True)
        least = np.full(len(own), np.iinfo(np.int64).max)
        np.minimum.at(least, group, ids[own])
        first[own, start] = least[group]
    return first


def unpack(rows: list[dict]) -> tuple[np.ndarray, ...]:
    """(ids, places, before, sizes, bytes) of all packed surroundings of a cell."""
    expand, parts, around = zstandard.ZstdDecompressor().decompress, [], bytearray()
    for row in rows:
        # Each row gives up its bytes, so a cell is never held twice.
        data, at, columns = expand(row.pop("packed")), 0, []
        for kind in ("<i8", "<i4", "u1", "u1"):
            columns.append(from_planes(data, kind, row["count"], at))
            at += columns[-1].nbytes
        parts.append(columns)
        around += memoryview(data)[at:]
    return (*(np.concatenate(x) for x in zip(*parts, strict=True)), np.frombuffer(around, np.uint8))


def repeated_stretches(near: DataFrame, cells: int) -> DataFrame:
    """(doc_id, start, end) of stretches near shared anchors that a smaller doc_id holds."""

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in by_cell(batches):
            yield from in_cell(rows)

    def in_cell(rows: list[dict]) -> Iterator[pa.RecordBatch]:
        ids, place, before, sizes, data = unpack(rows)
        before, offsets = before.astype(np.int64), np.r_[0, np.cumsum(sizes, dtype=np.int64)]
        name, anchor = np.empty(len(ids), np.uint64), np.empty(len(ids), np.uint64)
        for at in range(0, len(ids), 1 << 14):
            part = offsets[at : at + (1 << 14) + 1]
            sums, part = prefix_hashes(data[part[0] : part[-1]]), part - part[0]
            start = part[:-1] + before[at : at + (1 << 14)]
            name[at : at + (1 << 14)] = span_hashes(sums, part[:-1], part[1:])
            anchor[at : at + (1 << 14)] = span_hashes(sums, start, start + ANCHOR)
        name ^= anchor * np.uint64(0x9E3779B97F4A7C15) + before.astype(np.uint64)
        sizes = sizes.astype(np.int64)
        # The cell is a remainder of the anchor's hash, so its high bits part the anchors of a cell.
        for own in slices(anchor >> np.uint64(32)):
            yield from in_groups(ids[own], place[own], before[own], offsets[own], sizes[own], data, name[own], anchor[own])

    def in_groups(
        ids: np.ndarray, place: np.ndarray, before: np.ndarray, offsets: np.ndarray, sizes: np.ndarray,
        data: np.ndarray, name: np.ndarray, anchor: np.ndarray,
    ) -> Iterator[pa.RecordBatch]:
        _, shown, version = np.unique(name, return_index=True, return_inverse=True)
        least = np.full(len(shown), np.iinfo(np.int64).max)
        np.minimum.at(least, version, ids)
        start, left, size = np.arange(REACH), REACH - 1 - before[shown, None], sizes[shown, None]
        usable = (start >= left) & (start + LENGTH <= left + size)
        first = np.where(usable, least[:, None], np.iinfo(np.int64).max)
        _, group, many = np.unique(anchor[shown], return_inverse=True, return_counts=True)
        mixed = np.flatnonzero(many[group] > 1)
        mixed = mixed[np.argsort(group[mixed], kind="stable")]
        # Whole groups share a suffix sort of bounded size.
        edge = np.flatnonzero(np.r_[True, np.diff(group[mixed]) != 0, True]) if len(mixed) else np.zeros(1, np.int64)
        at = 0
        while at < len(edge) - 1:
            to = max(at + 1, int(np.searchsorted(edge, edge[at] + SORTED_ROWS, "right")) - 1)
            own = mixed[edge[at] : edge[to]]
            at = to
            # Row layout: the anchor starts at REACH - 1; bytes outside the text stay zero.
            around = np.zeros((len(own), AROUND), np.uint8)
            row = np.repeat(np.arange(len(own)), size[own, 0])
            nth = np.arange(len(row)) - np.repeat(np.cumsum(size[own, 0]) - size[own, 0], size[own, 0])
            around[row, nth + left[own, 0][row]] = data[offsets[shown[own]][row] + nth]
            # Only what reaches as far as in some other row can hold a shared string.
            back = np.minimum(common_reach(group[own], np.ascontiguousarray(around[:, REACH - 2 :: -1])), before[shown[own]])
            ahead = common_reach(group[own], np.ascontiguousarray(around[:, REACH - 1 + ANCHOR :]))
            ahead = np.minimum(ahead, (left + size)[own, 0] - (REACH - 1 + ANCHOR))
            near = np.flatnonzero(back + ahead >= LENGTH - ANCHOR)
            if not len(near):
                continue
            own, around, low, high = own[near], around[near], REACH - 1 - back[near], REACH - 1 + ANCHOR + ahead[near]
            spot = np.arange(AROUND)
            inside = (spot >= low[:, None]) & (spot < high[:, None])
            held = usable[own] & (start >= low[:, None]) & (start + LENGTH <= high[:, None])
            # Two surroundings that differ share just the stretch around their anchor.
            _, among, left_over = np.unique(group[own], return_inverse=True, return_counts=True)
            two = (many[group[own]] == 2) & (left_over[among] == 2)
            pair = own[two].reshape(-1, 2)
            both = held[two].reshape(-1, 2, REACH).all(axis=1)
            first[pair] = np.where(both[:, None], least[pair].min(axis=1)[:, None, None], first[pair])
            own, more = own[~two], ~two
            if len(own):
                search = first_holders if len(own) <= SORTED_ROWS else first_holders_by_hash
                first[own] = np.minimum(first[own], search(around[more], inside[more], held[more], least[own]))
        repeated = first[version] < ids[:, None]
        row, begin = np.nonzero(repeated)
        if not len(row):
            return
        fresh = np.r_[True, (row[1:] != row[:-1]) | (begin[1:] != begin[:-1] + 1)]
        head, tail = np.flatnonzero(fresh), np.r_[np.flatnonzero(fresh)[1:] - 1, len(row) - 1]
        shift = place[row[head]] - (REACH - 1)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(ids[row[head]]), pa.array((shift + begin[head]).astype(np.int32)),
                pa.array((shift + begin[tail] + LENGTH).astype(np.int32)),
            ],
            ["doc_id", "start", "end"],
        )

    dealt = near.repartition(cells, "cell").sortWithinPartitions("cell")
    return dealt.mapInArrow(compared, "doc_id long, start int, end int")


def without_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, spans, kept) for each row of ``docs`` (doc_id, text).

    ``spans`` are the maximal runs of removed bytes of the UTF-8 text, ``kept``
    is the rest.  Null reads as empty.  Rows that repeat a doc_id do not count
    as earlier for each other; rows without a doc_id are returned whole and take
    nothing from others.
    """
    scratch = Scratch(docs.sparkSession, "passages")
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    )
    known = rows.where("doc_id IS NOT NULL")
    named = known.select("doc_id", F.octet_length("text").alias("size"), F.unhex(F.sha2("text", 256)).alias("name"))
    named, _ = scratch.store(named)
    total = named.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    cells = 1 + total // CELL_BYTES
    crowded = docs.sparkSession.sparkContext.broadcast(crowded_anchors(known))
    shared = shared_anchors(packed_anchors(known, cells, crowded), cells)
    # Both joins take the texts in this same form, so that Spark moves them once.
    texts = packed_texts(known).where("doc_id IS NOT NULL")
    stretches = repeated_stretches(surroundings(texts, shared, 4 * cells), 4 * cells)
    if len(crowded.value):
        stretches = stretches.unionByName(crowded_stretches(known, crowded, scratch))
    # Later copies of a whole text go entirely.
    firsts, _ = scratch.store(
        named.where(F.col("size") >= LENGTH).groupBy("name").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
        .where("n > 1").select("name", "first")
    )
    copies = named.join(firsts, "name").where("doc_id > first").select(
        "doc_id", F.lit(0).alias("start"), F.col("size").cast("int").alias("end")
    )
    spans = stretches.unionByName(copies).groupBy("doc_id").agg(
        F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans")
    )

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expand = zstandard.ZstdDecompressor().decompress
        for batch in small(batches):
            sizes, runs, kept = [], [], []
            for text, found in zip(batch.column(1), batch.column(2), strict=True):
                data, merged = expand(text.as_buffer()), []
                if found.is_valid:
                    begin, end = (found.values.field(k).to_numpy() for k in (0, 1))
                    reach = np.maximum.accumulate(end)
                    fresh = np.flatnonzero(np.r_[True, begin[1:] > reach[:-1]])
                    merged = list(zip(begin[fresh].tolist(), reach[np.r_[fresh[1:] - 1, -1]].tolist(), strict=True))
                edges = [0, *(x for run in merged for x in run), len(data)]
                sizes.append(len(data))
                runs.append([{"start": a, "end": b} for a, b in merged])
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(runs, kind), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "spans", "kept"],
            )

    unnamed = packed_texts(rows.where("doc_id IS NULL"))
    found = texts.join(spans.hint("shuffle_hash"), "doc_id", "left").unionByName(unnamed, allowMissingColumns=True)
    return found.mapInArrow(removed, f"doc_id long, n_bytes long, spans {SPANS}, kept binary")
