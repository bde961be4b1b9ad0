"""Ranked search of all documents for a set of query texts, by Block-Max MaxScore.

Documents are cut into segments of a few megabytes. A segment's index holds one block
of postings for each query term that occurs in it, with the block's greatest number of
occurrences and its shortest document, from which follows the most that the term can
add to a score there. Each task then searches a shard of segments, one after the other,
and keeps the best documents of every query so far, whose last score is the threshold:

* terms whose bounds over all segments add up to less than the threshold can't bring a
  document into the result alone; only documents with one of the others are candidates;
* the blocks of these terms are decompressed only while a candidate can still reach the
  threshold by what the segment's own bounds leave.

The best documents of all shards are merged in two steps. All bounds are safe: the
result is that of scoring every document.

Terms are runs of ASCII letters and digits and of characters beyond ASCII, A to Z in
lower case. Scores are whole numbers, of the BM25 kind: see :func:`gains`.

Defined cases: null and empty texts, and texts without terms, are never found and don't
count as documents. Repeated documents are found each by itself; equal scores are ranked
by document id, null last. Query texts that share an id are one query; a query without
terms, or without a document that holds one, has no rows.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.common import stored, text_slices, utf8, word_hashes, words
from ledgerflow.sources.tables import read_table

#: Documents returned for each query.
BEST = 50

#: Queries, and bytes of their texts, that one pass over the documents answers.
QUERIES_A_PASS = 2000
QUERY_BYTES = 1 << 24

#: Parts into which each query's results are dealt before the last merge.
MERGE_PARTS = 32

_NO_ID = np.iinfo(np.int64).max
_LOWER = np.array([b if b >= 128 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256)], np.uint8)
_BLOCKS = {"term": pa.int32(), "df": pa.int32(), "most": pa.int32(), "least": pa.int32(), "docs": pa.binary(), "times": pa.binary()}
_SEGMENT = ("ids binary, sizes binary, n_docs long, n_terms long, blocks struct<term: array<int>, df: array<int>, "
            "most: array<int>, least: array<int>, docs: array<binary>, times: array<binary>>")


def terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash and the text's number for each term of texts that end with a space."""
    data, offsets = utf8(column)
    data = _LOWER[data]
    starts, ends, own = words(data, offsets)
    return word_hashes(data, starts, ends), own


def packed(numbers: np.ndarray) -> bytes:
    """Numbers in as few bytes each as the greatest needs, which the first byte tells."""
    width = next(w for w in (1, 2, 4, 8) if int(numbers.max(initial=0)) < 1 << 8 * w)
    return bytes([width]) + numbers.astype(f"<u{width}").tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, f"<u{data[0]}", offset=1).astype(np.int64)


def gains(weight: np.ndarray, times: np.ndarray, size: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
    """What a term adds to the score of a document of ``size`` terms that holds it so many
    ``times``: more with its weight and frequency, less with the document's length."""
    length = 50 + (50 * size * n_docs) // n_terms
    return weight * ((1_000_000_000 * times) // (1000 * times + 20 * length))


def _index(docs: DataFrame, text: str, doc_id: str, known: np.ndarray) -> DataFrame:
    """A row per segment, with the postings of the terms in ``known`` (sorted hashes)."""

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            hashes, own = terms(part.column("text"))
            sizes = np.bincount(own, minlength=part.num_rows)
            at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            hit = known[at] == hashes
            pairs, times = np.unique(at[hit] << 32 | own[hit], return_counts=True)
            term, doc = pairs >> 32, pairs & 0xFFFFFFFF
            first = np.flatnonzero(np.diff(term, prepend=-1))
            gaps = np.diff(doc, prepend=0)
            gaps[first] = doc[first]
            cut = slice(None) if len(first) else slice(0, 0)
            blocks = [term[first], np.diff(first, append=len(term)), np.maximum.reduceat(times, first[cut]) if len(first) else first,
                      np.minimum.reduceat(sizes[doc], first[cut]) if len(first) else first,
                      [packed(x) for x in np.split(gaps, first[1:])][cut], [packed(x) for x in np.split(times, first[1:])][cut]]
            lists = [pa.array([list(x)], pa.list_(kind)) for x, kind in zip(blocks, _BLOCKS.values())]
            ids = part.column("id").fill_null(_NO_ID).to_numpy()
            yield pa.RecordBatch.from_arrays(
                [pa.array([ids.tobytes()]), pa.array([packed(sizes)]), pa.array([int((sizes > 0).sum())]), pa.array([int(sizes.sum())]),
                 pa.StructArray.from_arrays(lists, list(_BLOCKS))], ["ids", "sizes", "n_docs", "n_terms", "blocks"])

    texts = docs.select(F.col(f"`{doc_id}`").cast("long").alias("id"), F.concat(F.coalesce(F.col(f"`{text}`"), F.lit("")), F.lit(" ")).alias("text"))
    return texts.mapInArrow(indexed, _SEGMENT)


class Segment:
    """One segment's documents and blocks. A block is decompressed when it is first needed."""

    def __init__(self, row: dict, weights: np.ndarray, totals: tuple[int, int]):
        self.ids, self.sizes = np.frombuffer(row["ids"], np.int64), unpacked(row["sizes"])
        self.weights, self.totals, self.blocks = weights, totals, row["blocks"]
        term, most, least = (np.array(row["blocks"][k], np.int64) for k in ("term", "most", "least"))
        self.block = dict(zip(term.tolist(), range(len(term))))
        self.bounds = np.zeros(len(weights), np.int64)
        self.bounds[term] = gains(weights[term], most, least, *totals)
        self.read: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """The documents that hold a term, and what it adds to the score of each."""
        if term not in self.read:
            at = self.block[term]
            doc = np.cumsum(unpacked(self.blocks["docs"][at]))
            self.read[term] = doc, gains(self.weights[term], unpacked(self.blocks["times"][at]), self.sizes[doc], *self.totals)
        return self.read[term]

    def best(self, asked: np.ndarray, sums: np.ndarray, threshold: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that reach the threshold, and their scores, for the terms ``asked``
        by ascending bounds over all segments, which add up to ``sums``."""
        here = self.bounds[asked]
        if here.sum() < threshold or not here.any():
            return self.ids[:0], self.ids[:0]
        essential = int(np.searchsorted(sums, threshold))
        scores = np.zeros(len(self.ids), np.int64)
        for term in asked[essential:][here[essential:] > 0].tolist():
            doc, gain = self.postings(term)
            scores[doc] += gain
        left = int(here[:essential].sum())
        candidates = np.flatnonzero((scores > 0) & (scores + left >= threshold))
        for i in np.argsort(-here[:essential]).tolist():
            if not len(candidates) or not here[i]:
                break
            doc, gain = self.postings(int(asked[i]))
            scores[doc] += gain
            left -= int(here[i])
            candidates = candidates[scores[candidates] + left >= threshold]
        return self.ids[candidates], scores[candidates]


def _weights(index: DataFrame, n_known: int) -> tuple[tuple[int, int], np.ndarray, np.ndarray]:
    """Number of documents and terms, and for each known term its weight, which falls with
    the number of documents that hold it, and the most that it adds to any score."""
    n_docs, n_terms = index.agg(F.coalesce(F.sum("n_docs"), F.lit(0)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    weights, most = np.zeros(n_known, np.int64), np.zeros(n_known, np.int64)
    if n_terms:
        block = index.select(F.inline(F.arrays_zip("blocks.term", "blocks.df", "blocks.most", "blocks.least")))
        length = F.expr(f"50 + (50L * least * {n_docs}L) div {n_terms}L")
        bound = F.expr("(1000000000L * most) div (1000L * most + 20L * length)")
        of_terms = block.withColumn("length", length).groupBy("term").agg(F.sum("df").alias("df"), F.max(bound).alias("most")).toArrow()
        term, df = of_terms.column("term").to_numpy(), of_terms.column("df").to_pylist()
        weights[term] = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in df]
        most[term] = weights[term] * of_terms.column("most").to_numpy()
    return (n_docs, n_terms), weights, most


def _search(docs: DataFrame, texts: list[str], text: str, doc_id: str, best: int) -> DataFrame:
    """``query`` (its place in ``texts``), ``id`` and ``score`` of each shard's best documents."""
    hashes, own = terms(pa.array([t + " " for t in texts], pa.large_string()))
    known, at = np.unique(hashes, return_inverse=True)
    if not len(known):
        return docs.sparkSession.createDataFrame([], "query int, id long, score long")
    index = stored(_index(docs, text, doc_id, known), "search_index")
    totals, weights, most = _weights(index, len(known))
    queries = []
    for i in range(len(texts)):
        asked = np.unique(at[own == i])
        asked = asked[np.argsort(most[asked], kind="stable")]
        queries.append((asked, np.cumsum(most[asked])))
    shared = docs.sparkSession.sparkContext.broadcast((queries, weights))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights = shared.value
        none = np.zeros(0, np.int64)
        found: dict[int, tuple[np.ndarray, np.ndarray]] = defaultdict(lambda: (none, none))
        for batch in batches:
            for i in range(batch.num_rows):
                segment = Segment(batch.slice(i, 1).to_pylist()[0], weights, totals)
                for query, (asked, sums) in enumerate(queries):
                    ids, scores = found[query]
                    new = segment.best(asked, sums, max(1, int(scores[-1])) if len(scores) == best else 1)
                    if len(new[0]):
                        ids, scores = np.append(ids, new[0]), np.append(scores, new[1])
                        order = np.lexsort((ids, -scores))[:best]
                        found[query] = ids[order], scores[order]
        for query, (ids, scores) in found.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), query, np.int32)), pa.array(ids), pa.array(scores)], ["query", "id", "score"])

    return index.select("ids", "sizes", "blocks").mapInArrow(searched, "query int, id long, score long")


def search(docs: DataFrame, queries: DataFrame, text: str = "text", doc_id: str = "doc_id", query_id: str = "item_id", query_text: str = "text",
           best: int = BEST, queries_a_pass: int = QUERIES_A_PASS) -> DataFrame:
    """The ``best`` documents for each query by score: ``query_id``, ``rank`` from 1,
    ``doc_id`` and ``score``."""
    asked = queries.select(F.col(f"`{query_id}`").alias("query_id"), F.coalesce(F.col(f"`{query_text}`"), F.lit("")).alias("text")).distinct()
    asked = stored(asked.groupBy("query_id").agg(F.array_join(F.array_sort(F.collect_list("text")), " ").alias("text")), "search_queries")
    n, size = asked.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    passes = max(1, -(-n // queries_a_pass), -(-size // QUERY_BYTES))
    found = []
    for i in range(passes):
        mine = asked.where(F.pmod(F.xxhash64("query_id"), F.lit(passes)) == i).orderBy("query_id").toArrow()
        names = docs.sparkSession.createDataFrame(mine.select(["query_id"]).append_column("query", pa.array(range(mine.num_rows), pa.int32())))
        found.append(_search(docs, mine.column("text").to_pylist(), text, doc_id, best).join(F.broadcast(names), "query").drop("query"))
    rows = found[0]
    for more in found[1:]:
        rows = rows.unionByName(more)
    order = [F.desc("score"), F.asc("id")]
    for part in (["query_id", F.pmod(F.xxhash64("id"), F.lit(MERGE_PARTS))], ["query_id"]):
        rows = rows.withColumn("rank", F.row_number().over(Window.partitionBy(*part).orderBy(*order))).where(F.col("rank") <= best)
    return rows.select(F.col("query_id").alias(query_id), "rank", F.when(F.col("id") != _NO_ID, F.col("id")).alias(doc_id), "score")


def benchmark_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    return search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
