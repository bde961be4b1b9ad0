"""Toxicity scores from a linear classifier on character n-grams.

Each n-gram of a word, its edges included, is a feature that a text has or
hasn't. Features are scaled by their naive Bayes log-count ratio between toxic
and other texts, and a logistic regression weighs them.

Defined cases: a null text is an empty text, whose score is the model's constant.
Without labelled texts of both classes every score is the share of toxic labels
(0 without labels). Ids that are null or have no text aren't learned from; an id
with several labels is toxic if one of them says so.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.common import in_fold, mix64, simple_bytes, simple_text, stored, text_slices
from ledgerflow.sources.tables import read_table

#: Characters per n-gram, a space at a word's edge included.
SIZES = (5, 7, 9)

#: Bytes of text cut into n-grams at a time, which take about 100 times the memory.
SLICE_BYTES = 1 << 18

#: Cells into which n-grams are hashed.
CELLS_LOG2 = 20

#: Features of the regression: the n-grams that tell the classes apart best.
FEATURES = 4096

#: Labelled texts that are learned from, about. Above it, ids are sampled by hash,
#: so that the labels can be broadcast to the texts.
MOST_LABELS = 500_000


def text_features(column: pa.Array, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Text numbers and cells of the n-grams in each text, without repeats. With
    ``wanted``, only of the cells for which it isn't 0."""
    data, offsets = simple_bytes(column)
    offsets = np.concatenate(([0], np.cumsum(data & 0xC0 != 0x80)))[offsets]
    letters = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    n = len(letters)
    space = np.where(letters == 32, np.arange(n), n)
    next_space = np.minimum.accumulate(np.append(space[1:], n)[::-1])[::-1]
    room = next_space - np.arange(n)
    gram, found = np.zeros(n, np.uint64), []
    for size in range(1, max(SIZES) + 1):
        gram[:n - size + 1] = gram[:n - size + 1] * np.uint64(0x9E3779B97F4A7C15) + letters[size - 1:]
        if size not in SIZES:
            continue
        at = np.flatnonzero(room >= size - 1)
        cell = (mix64(gram[at] + np.uint64(size)) >> np.uint64(64 - CELLS_LOG2)).astype(np.int64)
        if wanted is not None:
            keep = np.flatnonzero(wanted[cell])
            at, cell = at[keep], cell[keep]
        found.append((np.searchsorted(offsets, at, side="right") - 1) << CELLS_LOG2 | cell)
    both = np.unique(np.concatenate(found))
    return both >> CELLS_LOG2, both & ((1 << CELLS_LOG2) - 1)


def _class_counts(texts: DataFrame) -> DataFrame:
    """In how many toxic and other texts each cell occurs."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros((2, 1 << CELLS_LOG2), np.int64)
        for part in text_slices(batches, "text", SLICE_BYTES):
            text, cell = text_features(part.column("text"))
            toxic = part.column("toxic").to_numpy(zero_copy_only=False)[text]
            for k in (0, 1):
                n[k] += np.bincount(cell[toxic == k], minlength=n.shape[1])
        cells = np.flatnonzero(n.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(n[0, cells]), pa.array(n[1, cells])], ["cell", "other", "toxic"])

    counts = texts.mapInArrow(counted, "cell long, other long, toxic long")
    return counts.groupBy("cell").agg(F.sum("other").alias("other"), F.sum("toxic").alias("toxic"))


def learn_toxicity(docs: DataFrame, labels: DataFrame, most_labels: int = MOST_LABELS) -> dict:
    """Weights per cell and the constant, from ``docs`` (doc_id, text) and
    ``labels`` (doc_id, toxic)."""
    marks = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
    share = min(1.0, most_labels / max(1, marks.count()))
    marks = marks.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    texts = docs.select("doc_id", simple_text(F.col("text")).alias("text")).join(F.broadcast(marks), "doc_id").select("text", "toxic")
    n = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    total = max(1, sum(n.values()))
    if len(n) < 2:
        return {"cells": np.zeros(0, np.int64), "weights": np.zeros(0), "constant": None, "share": n.get(1, 0) / total}
    p, q = (F.col("toxic") + 1.0) / (n[1] + 2.0), (F.col("other") + 1.0) / (n[0] + 2.0)
    even = (F.col("toxic") + F.col("other") + 2.0) / (total + 4.0)
    distance = F.abs(p - q) / F.sqrt(even * (1 - even) * (1 / n[1] + 1 / n[0]))
    best = (_class_counts(texts).where(F.col("toxic") + F.col("other") >= 3)
            .select("cell", F.log(p / q).alias("ratio"), distance.alias("distance"))
            .orderBy(F.desc("distance"), "cell").limit(FEATURES).toPandas().sort_values("cell"))
    cells, ratios = best["cell"].to_numpy(), best["ratio"].to_numpy()
    wanted = np.zeros(1 << CELLS_LOG2, bool)
    wanted[cells] = True

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", SLICE_BYTES):
            text, cell = text_features(part.column("text"), wanted)
            bounds = np.searchsorted(text, np.arange(part.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([part.column("toxic"), pa.ListArray.from_arrays(pa.array(bounds), pa.array(cell.astype(np.int32)))],
                                             ["label", "cells"])

    rows = stored(texts.mapInArrow(featured, "label int, cells array<int>"), "toxicity_features")
    present = CountVectorizerModel.from_vocabulary([str(c) for c in cells], "cells", "present")
    scaled = ElementwiseProduct(scalingVec=Vectors.dense(ratios), inputCol="present", outputCol="features")
    counted = present.transform(rows.withColumn("cells", F.col("cells").cast("array<string>")))
    fitted = LogisticRegression(regParam=1e-3, maxIter=40, standardization=False).fit(scaled.transform(counted))
    return {"cells": cells, "weights": fitted.coefficients.toArray() * ratios, "constant": float(fitted.intercept), "share": n[1] / total}


def score_toxicity(docs: DataFrame, model: dict, text: str = "text") -> DataFrame:
    """``docs`` with a ``score`` from 0 to 1, higher where the text is likelier toxic. It
    replaces a column of that name."""
    if model["constant"] is None:
        return docs.withColumn("score", F.lit(float(model["share"])))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scored(column: pa.Array) -> pa.Array:
        model = shared.value
        weights = np.zeros(1 << CELLS_LOG2, np.float32)
        weights[model["cells"]] = model["weights"]
        sums = [np.zeros(0)]
        for part in text_slices(iter([pa.record_batch([column], ["text"])]), "text", SLICE_BYTES):
            own, cell = text_features(part.column(0), weights)
            sums.append(np.bincount(own, weights=weights[cell], minlength=part.num_rows))
        return pa.array(1 / (1 + np.exp(-np.clip(np.concatenate(sums) + model["constant"], -500, 500))))

    return docs.withColumn("score", scored(simple_text(F.col(f"`{text}`"))))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = in_fold(F.col("doc_id"), 5, 0)
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic").where(~held_out)
    scored = score_toxicity(docs, learn_toxicity(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
