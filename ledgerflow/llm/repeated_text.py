"""Removal of long byte strings that repeat anywhere in a corpus.

Every byte covered by a string of ``length`` bytes that also starts earlier goes.
Earlier means in a document with a smaller id, or further left in the same one.

1. Each string is assigned to an anchor: the piece of ANCHOR bytes in it with the
   least hash. Equal strings have equal anchors. The strings that share an anchor
   in a document form one block, and equal blocks are found by hash.
2. Only blocks that share their anchor with a different block can still hold
   strings that are repeated in part. For these, common prefixes are derived on a
   Burrows-Wheeler transform: intervals of equal strings are extended backwards by
   one byte at a time, breadth first, and stop at the minimum length.
3. Anchors with very many different blocks are split first: their blocks go through
   the same steps again with longer anchors, at last with whole strings as anchors,
   which need no comparison.

Defined cases: a null text is empty; shorter texts than ``length`` stay whole; a null
id is smaller than all others. Documents with the same id are ordered by a hash of
their text, and repeated rows are one document, whose rows all get its result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerflow.llm.common import broadcast_if_small, mix64, stored, text_slices, utf8
from ledgerflow.sources.tables import read_table

LENGTH = 100
ANCHOR = 32

#: Blocks of one anchor that are compared in one task.
MOST_BLOCKS = 2000

#: Bytes of blocks for one Burrows-Wheeler transform; more only for one anchor.
TRANSFORM_BYTES = 1 << 22

#: Bytes of a text whose anchors are worked out at once.
PIECE = 1 << 21

#: Entries of lists that are broadcast, each of at most 50 bytes.
MOST_LISTED = 4_000_000

#: Separates blocks. It never occurs in UTF-8.
END = 0xFF


def anchor_sizes(length: int) -> list[int]:
    """Bytes of an anchor at each split; the last anchors are whole strings."""
    return sorted({ANCHOR, length - (length - ANCHOR) // 4, length})


def string_hashes(data: np.ndarray, length: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the ``size`` bytes and of the ``length`` bytes that start at each
    position; zeros stand in for what lies behind the end."""
    wide = np.concatenate((data, np.zeros(length + ANCHOR, np.uint8))).astype(np.uint64)
    for step in (1, 2, 4):
        wide[:-step] |= wide[step:] << np.uint64(8 * step)
    n, odd = len(data) + length, mix64(np.arange(1, 5, dtype=np.uint64)) | np.uint64(1)
    short = mix64(sum(mix64(wide[8 * k:8 * k + n]) * odd[k] for k in range(ANCHOR // 8)))

    def joined(size: int, factor: np.uint64) -> np.ndarray:
        total = np.zeros(len(data), np.uint64)
        for k in [*range(0, size - ANCHOR, ANCHOR), size - ANCHOR]:
            total = (total ^ short[k:k + len(data)]) * factor
            total ^= total >> np.uint64(31)
        return total

    return short[:len(data)] if size == ANCHOR else joined(size, odd[1]), joined(length, odd[0])


def blocks(data: np.ndarray, offsets: np.ndarray, length: int, size: int = ANCHOR) -> tuple[np.ndarray, ...]:
    """Text number, first start, number of starts, anchor hash and block hash of
    every run of strings with a common anchor of ``size`` bytes."""
    found = []
    last = np.repeat(offsets[1:], np.diff(offsets)) - length
    for start in range(0, len(data), PIECE):
        part = data[start:start + PIECE + length]
        short, long = string_hashes(part, length, size)
        place = np.arange(len(part), dtype=np.uint64)
        least = short >> np.uint64(24) << np.uint64(24) | place
        width, span = 1, length - size + 1
        while width < span:
            step = min(width, span - width)
            least[:-step] = np.minimum(least[:-step], least[step:])
            width += step
        at = np.flatnonzero(np.arange(start, min(start + PIECE, len(data))) <= last[start:start + PIECE])
        if not len(at):
            continue
        anchor = (least[at] & np.uint64((1 << 24) - 1)).astype(np.int64)
        text = np.searchsorted(offsets, at + start, side="right") - 1
        first = np.flatnonzero((np.diff(anchor, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0))
        count = np.diff(first, append=len(at))
        power = mix64(np.arange(1, length + 1, dtype=np.uint64)) | np.uint64(1)
        within = np.arange(len(at)) - np.repeat(first, count)
        whole = mix64(np.add.reduceat(long[at] * power[within], first) + count.astype(np.uint64))
        found.append((text[first], at[first] + start - offsets[text[first]], count, short[anchor[first]].astype(np.int64), whole.astype(np.int64)))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 5


def suffix_order(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of ``data`` in the order of the ``length`` bytes from there on, and
    for each position the rank of its first ANCHOR bytes."""
    wide = np.concatenate((data, np.full(8, END, np.uint8))).astype(np.uint64)
    for step in (1, 2, 4):
        wide[:-step] = wide[:-step] << np.uint64(8 * step) | wide[step:]
    key, known = wide[:len(data)], 8
    while True:
        order = np.argsort(key)
        if known >= length:
            return order, anchors
        rank = np.empty(len(data), np.uint64)
        rank[order] = np.cumsum(np.diff(key[order], prepend=key[order[:1]]) != 0)
        anchors = rank if known == ANCHOR else None if known < ANCHOR else anchors
        step = min(known, length - known)
        key = rank << np.uint64(32) | np.concatenate((rank[step:], np.zeros(step, np.uint64)))
        known += step


def repeated_strings(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and class of each string of ``length`` bytes, without END, that occurs
    more than once in ``data``; equal strings have one class.

    Starts from the intervals of equal strings of ANCHOR bytes. The members of an
    interval that have the same byte before them are the next, longer one."""
    order, anchors = suffix_order(data, length)
    rank = np.empty(len(data), np.int64)
    rank[order] = np.arange(len(data))
    transform, back = data[order - 1], rank[order - 1]
    next_end = np.minimum.accumulate(np.where(data == END, np.arange(len(data)), len(data))[::-1])[::-1]
    members = np.flatnonzero((next_end - np.arange(len(data)) >= ANCHOR)[order])
    interval = anchors[order[members]].astype(np.int64)
    for known in range(ANCHOR, length + 1):
        starts = np.diff(interval, prepend=-1) != 0
        several = ~(starts & np.append(starts[1:], True))
        members, interval = members[several], np.cumsum(starts)[several]
        if known < length:
            before = transform[members]
            by_byte = np.argsort(before, kind="stable")
            by_byte = by_byte[:np.searchsorted(before[by_byte], END)]
            members, interval = back[members[by_byte]], interval[by_byte] << 8 | before[by_byte]
    return order[members], interval


def _texts(docs: DataFrame, text: str, doc_id: str) -> DataFrame:
    column = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    return docs.select(F.coalesce(F.col(f"`{doc_id}`").cast("long"), F.lit(-(1 << 63))).alias("doc"), F.xxhash64(column).alias("version"), column.alias("text"))


def _with_lists(texts: DataFrame, lists: DataFrame, keys: list[str], how: str) -> DataFrame:
    """``texts`` with the list of each, the last column of ``lists``. The lists are
    broadcast if they have at most MOST_LISTED entries in all."""
    lists = stored(lists, "repeated_text")
    entries = lists.agg(F.sum(F.size(lists.columns[-1]))).first()[0] or 0
    return texts.join(broadcast_if_small(lists, 300_000) if entries <= MOST_LISTED else lists, keys, how)


def _spans(starts: DataFrame, length: int) -> DataFrame:
    """For each document the list of its maximal ``spans`` that the strings cover."""

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("runs")
            start, count = (x.to_numpy() for x in lists.flatten().flatten())
            own = np.repeat(np.arange(batch.num_rows), pa.compute.list_value_length(lists).to_numpy())
            by = np.lexsort((start, own))
            own, start, end = own[by], start[by], (start + count + length - 1)[by]
            far = own * (1 << 40)
            reach = np.maximum.accumulate(far + end)
            first = np.flatnonzero(np.append(True, (far + start)[1:] > reach[:-1]))
            spans = pa.StructArray.from_arrays([pa.array(start[first]), pa.array((reach - far)[np.append(first[1:], len(own)) - 1])], ["start", "end"])
            bounds = np.searchsorted(own[first], np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("doc"), batch.column("version"), pa.ListArray.from_arrays(pa.array(bounds), spans)],
                                             ["doc", "version", "spans"])

    runs = starts.groupBy("doc", "version").agg(F.collect_list(F.struct("start", "count")).alias("runs"))
    return runs.mapInArrow(merged, "doc long, version long, spans array<struct<start: long, end: long>>")


def _repeated_starts(docs: DataFrame, length: int, most_blocks: int) -> DataFrame:
    """``doc``, ``version``, ``start`` and ``count``: runs of strings that also start earlier."""
    texts, starts = docs.withColumn("base", F.lit(0).cast("long")), []
    for size in anchor_sizes(length):
        found, texts = _split_by_anchor(texts, length, size, most_blocks)
        starts.append(found)
        if texts.isEmpty():
            break
    return reduce(DataFrame.unionByName, starts)


def _split_by_anchor(texts: DataFrame, length: int, size: int, most_blocks: int) -> tuple[DataFrame, DataFrame]:
    """The repeated starts in ``texts`` (pieces of documents from ``base`` on) but for
    anchors with more than ``most_blocks`` blocks, and the blocks of those as texts."""

    def anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            text, start, *rest = blocks(*utf8(part.column("text")), length, size)
            base = part.column("base").to_numpy()[text]
            own = [part.column(c).take(pa.array(text)) for c in keys]
            yield pa.RecordBatch.from_arrays([*own, *map(pa.array, (base + start, *rest))], [*keys, "start", "count", "anchor", "block"])

    keys = ["doc", "version", "base"]
    kind = "doc long, version long, base long, start long, count long, anchor long, block long"
    order = ["doc", "version", "start"]
    same_anchor = Window.partitionBy("anchor").orderBy("block", *order).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    same_block = Window.partitionBy("anchor", "block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    found = stored(texts.mapInArrow(anchored, kind)
                   .withColumns({"least": F.min("block").over(same_anchor), "most": F.max("block").over(same_anchor), "size": F.count("*").over(same_anchor)})
                   .withColumn("first", F.first(F.struct(*order)).over(same_block))
                   .withColumn("repeated", F.struct(*order) != F.col("first"))
                   .where("repeated or least <> most").select(*order, "base", "count", "anchor", "size", "repeated"), "repeated_text")
    whole = found.where("repeated").select(*order, "count")
    open_blocks = found.where("not repeated").distinct()

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            data, offsets = utf8(part.column("text"))
            lists = part.column("blocks")
            start, count, anchor, n_blocks = (x.to_numpy() for x in lists.flatten().flatten())
            text = np.repeat(np.arange(part.num_rows), pa.compute.list_value_length(lists).to_numpy())
            at = offsets[text] + start - part.column("base").to_numpy()[text]
            strings = [data[a:a + n + length - 1].tobytes() for a, n in zip(at, count)]
            own = pa.array(text)
            yield pa.RecordBatch.from_arrays([part.column("doc").take(own), part.column("version").take(own), pa.array(start), pa.array(anchor),
                                              pa.array(n_blocks), pa.array(strings, pa.binary())], ["doc", "version", "start", "anchor", "size", "bytes"])

    lists = open_blocks.groupBy(*keys).agg(F.collect_list(F.struct("start", "count", "anchor", "size")).alias("blocks"))
    cut = stored(_with_lists(texts, lists, keys, "inner")
                 .mapInArrow(cut_out, "doc long, version long, start long, anchor long, size long, bytes binary"), "repeated_text")

    def expanded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_anchors(batches):
            data, offsets = utf8(batch.column("bytes").cast(pa.large_binary()).view(pa.large_string()))
            ends = offsets[1:] + np.arange(1, len(offsets))
            joined = np.full(len(data) + len(ends), END, np.uint8)
            filled = np.ones(len(joined), bool)
            filled[ends - 1] = False
            joined[filled] = data
            at, group = repeated_strings(joined, length)
            own = np.searchsorted(ends, at, side="right")
            doc, version, start = (batch.column(c).to_numpy() for c in order)
            place = np.stack((doc[own], version[own], start[own] + at - (ends[own] - np.diff(offsets)[own] - 1)))
            by = np.lexsort((*place[::-1], group))
            place = place[:, by]
            new = np.diff(group[by], prepend=-1) != 0
            first = np.maximum.accumulate(np.where(new, np.arange(len(by)), 0))
            later = place[:, (place != place[:, first]).any(axis=0)]
            yield pa.RecordBatch.from_arrays([*map(pa.array, later), pa.array(np.ones(later.shape[1], np.int64))], [*order, "count"])

    partly = (cut.where(F.col("size") <= most_blocks).repartition("anchor").sortWithinPartitions("anchor")
              .mapInArrow(expanded, "doc long, version long, start long, count long"))

    many = cut.where(F.col("size") > most_blocks).select("doc", "version", F.col("start").alias("base"), F.col("bytes").alias("text"))
    return whole.unionByName(partly), many


def whole_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by anchor, in new batches of about TRANSFORM_BYTES that never
    split an anchor."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        while batch.num_rows:
            anchor = batch.column("anchor").to_numpy()
            total = np.cumsum(pa.compute.binary_length(batch.column("bytes")).to_numpy()) + sum(b.column("bytes").nbytes for b in waiting)
            full = int(np.searchsorted(total, TRANSFORM_BYTES))
            before = waiting[-1].column("anchor")[-1].as_py() if waiting else None
            changes = np.flatnonzero(np.append(before is not None and anchor[0] != before, np.diff(anchor) != 0))
            cut = changes[changes >= full] if full < len(anchor) else []
            if not len(cut):
                waiting.append(batch)
                break
            waiting.append(batch.slice(0, cut[0]))
            yield pa.concat_batches(waiting)
            waiting, batch = [], batch.slice(cut[0])
    if waiting:
        yield pa.concat_batches(waiting)


def remove_repeats(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", length: int = LENGTH,
                   most_blocks: int = MOST_BLOCKS) -> DataFrame:
    """A row per row of ``docs``: ``doc_id``, ``n_bytes``, the removed ``spans`` as
    (start, end) in bytes, and the ``kept`` bytes."""
    texts = _texts(docs, text, doc_id)
    starts = _repeated_starts(texts, length, most_blocks)

    def without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            data, offsets = utf8(part.column("text"))
            lists = part.column("spans")
            start, end = (x.to_numpy() for x in lists.flatten().flatten())
            own = np.repeat(np.arange(part.num_rows), pa.compute.list_value_length(lists).to_numpy())
            edges = np.zeros(len(data) + 1, np.int8)
            np.add.at(edges, offsets[own] + start, 1)
            np.add.at(edges, offsets[own] + end, -1)
            stays = np.cumsum(edges[:-1], dtype=np.int8) == 0
            kept = [data[a:b][stays[a:b]].tobytes() for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(np.diff(offsets)), lists, pa.array(kept, pa.binary())],
                                             ["doc_id", "n_bytes", "spans", "kept"])

    spans = "array<struct<start: long, end: long>>"
    joined = _with_lists(texts, _spans(starts, length), ["doc", "version"], "left")
    name = F.when(F.col("doc") != -(1 << 63), F.col("doc")).alias("doc_id")
    return joined.select(name, "text", F.coalesce("spans", F.array().cast(spans)).alias("spans")).mapInArrow(
        without, f"doc_id long, n_bytes long, spans {spans}, kept binary")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without strings of 100 bytes that occur earlier."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
