"""Similarity join on word n-grams by chosen paths.

A text is the set of its runs of five words. Each run of the join splits the sets
into buckets by tokens that are chosen by hash, so that sets which share a token
choose it together; buckets that stay large are split again by further tokens.
Small buckets are compared by brute force, and runs repeat until a pair at the
threshold is missed no more often than the target recall allows. A bucket that is
still large after the last split is compared in blocks, so that none is left out.

Buckets compare short sketches and only link the sets of a bucket to each other.
Linked sets are then compared exactly, all with all, in blocks of bounded size.
Texts with equal sets are one class from the start, and never compared.

Defined cases: letter case and ASCII punctuation don't count. A text of fewer than
five words is one run. Null texts and texts without words have no links; each is a
class of its own. Repeated rows link to each other like other equal texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.common import (broadcast_if_small, mix64, simple_bytes, simple_text, stored, text_slices, word_hashes,
                                   words)
from ledgerflow.llm.components import components
from ledgerflow.sources.tables import read_table
from ledgerflow.sources.workspace import materialize

WORDS = 5
THRESHOLD = 0.8
RECALL = 0.995

#: Times that a bucket is split at most.
LEVELS = 3

#: Sets per bucket that are compared by brute force.
BUCKET = 1000

#: Sketches of so many bytes estimate the similarity in a bucket. Pairs are linked
#: from ``SLACK`` below the threshold on, about four standard errors.
SKETCH = 64
SLACK = 0.2

#: Tokens in a block of the exact comparison.
BLOCK_TOKENS = 1 << 20

TOKEN_BITS = 43


def runs_needed(threshold: float, recall: float, levels: int = LEVELS) -> int:
    """Runs after which a pair at the threshold has met with probability ``recall``
    even if all its buckets are split to the last level. The pair follows one shared
    token per node on average where one set holds the other, and more otherwise."""
    meet = 1.0
    for _ in range(levels):
        meet = 1 - math.exp(-meet)
    return math.ceil(math.log(1 - recall) / math.log(1 - meet))


def token_sets(column: pa.Array, n: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-word tokens of all texts, sorted and without repeats in a text, and
    the number of tokens of each text."""
    data, offsets = simple_bytes(column)
    starts, ends, own = words(data, offsets)
    hashes = word_hashes(data, starts, ends)
    sizes = np.bincount(own, minlength=len(column))
    total = np.zeros(len(hashes), np.uint64)
    for k in range(min(n, len(hashes))):
        same = own[k:] == own[:len(own) - k]
        total[:len(own) - k] += np.where(same, hashes[k:] * np.uint64(2 * k + 1) ^ np.uint64(k), np.uint64(0))
    counts = np.where(sizes >= n, sizes - n + 1, np.minimum(sizes, 1))
    text = np.repeat(np.arange(len(column)), counts)
    at = np.arange(len(text)) + np.repeat(np.cumsum(sizes) - sizes - np.cumsum(counts) + counts, counts)
    both = np.unique(text.astype(np.uint64) << np.uint64(TOKEN_BITS) | mix64(total[at]) >> np.uint64(64 - TOKEN_BITS))
    return both & np.uint64((1 << TOKEN_BITS) - 1), np.bincount((both >> np.uint64(TOKEN_BITS)).astype(np.int64), minlength=len(column))


def sketches(tokens: np.ndarray, first: np.ndarray) -> np.ndarray:
    """SKETCH bytes per set; two sets agree in each with about the probability of
    their Jaccard similarity."""
    short = mix64(tokens).astype(np.uint32)
    factors = mix64(np.arange(1, SKETCH + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
    return np.stack([np.minimum.reduceat((short ^ short >> np.uint32(15)) * f, first).astype(np.uint8) for f in factors], axis=1)


def chosen_paths(tokens: np.ndarray, sizes: np.ndarray, runs: int, threshold: float, levels: int = LEVELS) -> tuple[np.ndarray, np.ndarray]:
    """Set numbers and, one row each, the keys of the path's nodes at every level,
    0 from where it ends. A set follows 1 / threshold tokens at each node on average."""
    first = np.cumsum(sizes) - sizes
    limit = np.minimum(2.0 ** 64 / (threshold * np.maximum(sizes, 1)), 2.0 ** 64 - 2048).astype(np.uint64)
    tokens, odd = mix64(tokens), np.uint64(0x9E3779B97F4A7C15)
    owners, keys = [], []
    for run in range(runs):
        own = np.flatnonzero(sizes)
        path = np.zeros((len(own), levels), np.uint64)
        node = np.full(len(own), mix64(np.array([run + 1], np.uint64))[0])
        for level in range(levels):
            n = sizes[own]
            above = np.repeat(np.arange(len(own)), n)
            place = np.arange(len(above)) - np.repeat(np.cumsum(n) - n, n) + first[own][above]
            drawn = (tokens[place] ^ node[above]) * odd
            drawn ^= drawn >> np.uint64(32)
            drawn *= odd
            taken = np.flatnonzero(drawn <= limit[own][above])
            ended = np.ones(len(own), bool)
            ended[above[taken]] = False
            if level:
                owners.append(own[ended])
                keys.append(path[ended])
            above = above[taken]
            node = mix64(drawn[taken] ^ node[above]) | np.uint64(1)
            own, path = own[above], path[above]
            path[:, level] = node
        owners.append(own)
        keys.append(path)
    return np.concatenate(owners), np.concatenate(keys)


def _sets(docs: DataFrame, text: str, runs: int, threshold: float) -> DataFrame:
    """Per row: ``text_key`` (hash of the text), ``set_id``, ``n``, ``sketch`` and ``paths``."""
    levels = [f"k{i}" for i in range(LEVELS)]

    def of_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            tokens, sizes = token_sets(part.column("text"))
            full = np.flatnonzero(sizes)
            if not len(full):
                continue
            sizes = sizes[full]
            first = np.cumsum(sizes) - sizes
            ids = mix64(np.add.reduceat(mix64(tokens + np.uint64(1)), first) ^ sizes.astype(np.uint64)).astype(np.int64)
            own, keys = chosen_paths(tokens, sizes, runs, threshold)
            order = np.argsort(own, kind="stable")
            bounds = np.concatenate(([0], np.cumsum(np.bincount(own, minlength=len(full))))).astype(np.int32)
            paths = pa.StructArray.from_arrays([pa.array(keys[order, i].astype(np.int64)) for i in range(LEVELS)], levels)
            sketch = pa.array([row.tobytes() for row in sketches(tokens, first)], pa.binary())
            yield pa.RecordBatch.from_arrays([part.column("text_key").take(pa.array(full)), pa.array(ids), pa.array(sizes.astype(np.int32)),
                                              sketch, pa.ListArray.from_arrays(pa.array(bounds), paths)],
                                             ["text_key", "set_id", "n", "sketch", "paths"])

    column = F.col(f"`{text}`")
    texts = docs.select(F.xxhash64(column).alias("text_key"), simple_text(column).alias("text"))
    path_type = ", ".join(f"{k}: long" for k in levels)
    return texts.mapInArrow(of_texts, f"text_key long, set_id long, n int, sketch binary, paths array<struct<{path_type}>>")


def _buckets(sets: DataFrame, most: int) -> DataFrame:
    """``bucket`` and ``set_id`` of every bucket with several sets."""
    paths = sets.select("set_id", F.explode("paths").alias("path")).select("set_id", "path.*")
    leaves = []
    for level in range(LEVELS):
        key, last = f"k{level}", level == LEVELS - 1
        sizes = (paths.where(F.col(key) != 0).groupBy(key).agg(F.count("*").alias("size"), F.min("set_id").alias("least"), F.max("set_id").alias("most"))
                 .where("least <> most").select(key, "size"))
        paths = materialize(paths.join(sizes, key))
        small = paths.where(F.col("size") <= most).select(F.col(key).alias("bucket"), "set_id")
        leaves.append(small)
        paths = paths.where(F.col("size") > most)
        if last:
            blocks = F.ceil(F.col("size") * 2 / most).cast("int")
            leaves.append(_in_blocks(paths.withColumn("blocks", blocks), key).select("bucket", "set_id"))
        paths = paths.drop("size", key)
    together = leaves[0]
    for more in leaves[1:]:
        together = together.unionByName(more)
    return together.distinct()


def _in_blocks(rows: DataFrame, key: str) -> DataFrame:
    """Deal the sets of each key into ``blocks`` blocks and repeat them so that any
    two blocks meet in one ``bucket``; ``block`` is the set's own."""
    block = F.pmod(F.xxhash64("set_id", F.lit(7)), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    met = rows.withColumn("block", block).withColumn("other", other)
    return met.withColumn("bucket", F.xxhash64(key, F.least("block", "other"), F.greatest("block", "other")))


def roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The least of 0 to n - 1 that each is connected with by the pairs (a, b)."""
    root = np.arange(n)
    while True:
        least = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], least)
        np.minimum.at(new, root[b], least)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _candidate_links(buckets: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Links (a, b) that connect all sets of a bucket whose sketches are similar. They
    lead to the least set, so that the buckets of a large group yield the same ones."""
    members = buckets.join(sets.select("set_id", "n", "sketch"), "set_id").groupBy("bucket").agg(
        F.array_sort(F.collect_list(F.struct("set_id", "n", "sketch"))).alias("sets")).select("sets")

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("sets")
            ids, n, sketch = lists.flatten().flatten()
            ids, n = ids.to_numpy(), n.to_numpy()
            bytes_ = np.frombuffer(b"".join(sketch.to_pylist()), np.uint8).reshape(-1, SKETCH)
            own = np.repeat(np.arange(len(lists)), pa.compute.list_value_length(lists).to_numpy())
            a, b, here = [np.zeros(0, int)], [np.zeros(0, int)], np.arange(len(own))
            for step in range(1, len(own)):
                here = here[here + step < len(own)]
                here = here[own[here] == own[here + step]]
                if not len(here):
                    break
                sized = here[np.minimum(n[here], n[here + step]) >= threshold * np.maximum(n[here], n[here + step])]
                alike = (bytes_[sized] == bytes_[sized + step]).sum(axis=1) >= (threshold - SLACK) * SKETCH
                a.append(sized[alike])
                b.append(sized[alike] + step)
            root = roots(len(own), np.concatenate(a), np.concatenate(b))
            moved = np.flatnonzero(root != np.arange(len(own)))
            yield pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[root[moved]])], ["a", "b"])

    return members.mapInArrow(linked, "a long, b long")


def similar_pairs(tokens: list[np.ndarray], threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (a < b) of token sets whose Jaccard similarity reaches the threshold."""
    sizes = np.array([len(t) for t in tokens])
    values, column = np.unique(np.concatenate(tokens), return_inverse=True)
    row = np.repeat(np.arange(len(tokens)), sizes)
    shared = np.bincount(column) > 1
    column, row = (np.cumsum(shared) - 1)[column[shared[column]]], row[shared[column]]
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    common = np.zeros((len(tokens), len(tokens)), np.float32)
    width = max(1, (1 << 22) // len(tokens))
    for start in range(0, int(shared.sum()), width):
        part = slice(*np.searchsorted(column, (start, start + width)))
        has = np.zeros((len(tokens), width), np.float32)
        has[row[part], column[part] - start] = 1
        common += has @ has.T
    either = sizes[:, None] + sizes - common
    return np.nonzero(np.triu(common >= threshold * either - 1e-6, 1))


def _exact_links(docs: DataFrame, text: str, sets: DataFrame, groups: DataFrame, threshold: float) -> DataFrame:
    """``set_id``, a ``root`` that it is connected with, and its ``links`` to texts
    with other sets, for the linked sets of ``groups`` (node, root)."""
    members = materialize(sets.join(groups.withColumnRenamed("node", "set_id"), "set_id").select("set_id", "root", "copies", "n", "text_key"))
    sizes = members.groupBy("root").agg(F.sum("n").alias("tokens"), F.count("*").alias("sets"))
    most = F.greatest(F.col("tokens") / BLOCK_TOKENS, F.col("sets") / BUCKET)
    blocks = F.when(most <= 1, 1).otherwise(F.ceil(2 * most)).cast("int")
    dealt = members.join(sizes.select("root", blocks.alias("blocks")), "root")

    def tokens_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            tokens, counts = token_sets(part.column("text"))
            bounds = np.concatenate(([0], np.cumsum(counts))).astype(np.int32)
            yield pa.RecordBatch.from_arrays([part.column("text_key"), pa.ListArray.from_arrays(
                pa.array(bounds), pa.array(tokens.astype(np.uint32).view(np.int32)))], ["text_key", "tokens"])

    column = F.col(f"`{text}`")
    texts = (docs.select(F.xxhash64(column).alias("text_key"), simple_text(column).alias("text"))
             .join(broadcast_if_small(members.select("text_key"), 1_000_000), "text_key", "left_semi")
             .mapInArrow(tokens_of, "text_key long, tokens array<int>").groupBy("text_key").agg(F.first("tokens").alias("tokens")))
    grouped = _in_blocks(dealt, "root").join(texts, "text_key").groupBy("bucket").agg(
        F.array_sort(F.collect_list(F.struct("set_id", "copies", "block", "other", "tokens"))).alias("sets")).select("sets")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[np.zeros(0, np.int64)] * 3]
            for group in range(batch.num_rows):
                ids, copies, block, other, tokens = batch.column("sets").slice(group, 1).flatten().flatten()
                ids, copies, block, other = (x.to_numpy() for x in (ids, copies, block, other))
                ends = np.cumsum(pa.compute.list_value_length(tokens).to_numpy())
                a, b = similar_pairs(np.split(tokens.flatten().to_numpy(), ends[:-1]), threshold)
                once = (block[a] != block[b]) | (block[a] == other[a])
                a, b = a[once], b[once]
                links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
                linked = np.flatnonzero(links)
                found.append([ids[linked], ids[roots(len(ids), a, b)[linked]], links[linked].astype(np.int64)])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], ["set_id", "root", "links"])

    return grouped.mapInArrow(compared, "set_id long, root long, links long")


def similarity_classes(docs: DataFrame, text: str = "text", threshold: float = THRESHOLD, recall: float = RECALL,
                       bucket: int = BUCKET) -> DataFrame:
    """For each distinct text with words, by its hash ``text_key``: ``class_key``,
    equal for texts that are connected by links, and ``n_links``, the number of
    rows with a similar text, itself not counted."""
    rows = stored(_sets(docs, text, runs_needed(threshold, recall), threshold), "jaccard_sets")
    sets = stored(rows.groupBy("set_id").agg(F.count("*").alias("copies"), F.min("text_key").alias("text_key"), F.first("n").alias("n"),
                                             F.first("sketch").alias("sketch"), F.first("paths").alias("paths")), "jaccard_sets")
    near = components(_candidate_links(_buckets(sets, bucket), sets, threshold))
    exact = materialize(_exact_links(docs, text, sets, near, threshold))
    classes = components(exact.select(F.col("set_id").alias("a"), F.col("root").alias("b")))
    links = exact.groupBy("set_id").agg(F.sum("links").alias("links"))
    per_set = (sets.select("set_id", "copies").join(links, "set_id", "left").join(classes.withColumnRenamed("node", "set_id"), "set_id", "left")
               .select("set_id", F.coalesce("root", "set_id").alias("class_key"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return materialize(rows.select("text_key", "set_id").distinct().join(per_set, "set_id").select("text_key", "class_key", "n_links"))


def drop_similar(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with one row of each class: the smallest id, null last. Rows without
    links are passed on as they are."""
    linked = similarity_classes(docs, text).where("n_links > 0").select(F.col("text_key").alias("key"), "class_key")
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64(F.col(f"`{text}`")).alias("text_key"))
    rows = rows.join(broadcast_if_small(linked, 1_000_000), F.col("text_key") == F.col("key"), "left")
    name = F.col("row").getField(doc_id)
    best = rows.where("key is not null").groupBy("class_key").agg(F.min_by("row", F.struct(name.isNull(), name, "text_key")).alias("row"))
    return rows.where("key is null").select("row.*").unionByName(best.select("row.*"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class and number of links of every document. The class is named by its
    smallest document id."""
    docs = read_table(spark, data_dir, "documents")
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"))
    joined = materialize(rows.join(similarity_classes(docs), "text_key", "left"))
    names = joined.where("class_key is not null").groupBy("class_key").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    return joined.join(names, "class_key", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("class_size", F.lit(1)).alias("class_size"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))
