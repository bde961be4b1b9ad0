"""Language identification with spans for mixed-language text.

A word's script narrows the languages that it may belong to. Each candidate
scores the word by the log-probabilities of its three-byte pieces, and the best
sequence of languages over a text is found by Viterbi's method, where each change
of language costs a penalty. The language with the most letters names the text.

Defined cases: a null text, and one without any letter, is ``und`` with score 0
and no spans. Where no learned language uses a word's script, all are candidates.
With nothing to learn from, every text is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.llm.common import in_fold, simple_bytes, simple_text, text_slices, words
from ledgerflow.sources.tables import read_table

UNKNOWN = "und"

#: First code point of each script's main range; 0 stands for all before Greek.
SCRIPTS = (0, 0x370, 0x400, 0x530, 0x590, 0x600, 0x700, 0x900, 0x980, 0xA00, 0xA80, 0xB00, 0xB80, 0xC00, 0xC80, 0xD00,
           0xD80, 0xE00, 0xE80, 0xF00, 0x1000, 0x10A0, 0x1100, 0x1200, 0x1780, 0x1E00, 0x1F00, 0x3040, 0x3400, 0xAC00, 0xD7B0)

#: Cells into which three-byte pieces are hashed. With the number of languages it
#: bounds the model, which is broadcast.
CELLS = 1 << 16
MOST_LANGUAGES = 200

SWITCH_PENALTY = 12.0

#: A language is a candidate for a script that at least this share of its words use.
SCRIPT_SHARE = 0.01

#: Letters (up to here) whose text is worked on at once.
SLICE = 1 << 22

SPANS = T.ArrayType(T.StructType([T.StructField("lang", T.StringType()), T.StructField("first_word", T.IntegerType()),
                                  T.StructField("n_words", T.IntegerType())]))


def pieces(data: np.ndarray) -> np.ndarray:
    """For each byte, the cell of the three bytes that it is the middle of."""
    wide = np.concatenate(([32], data, [32])).astype(np.uint32)
    return ((wide[:-2] | wide[1:-1] << np.uint32(8) | wide[2:] << np.uint32(16)) * np.uint32(2654435761)) >> np.uint32(16)


def word_scripts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Number of the script range that each word's first character lies in."""
    wide = np.concatenate((data, [0, 0, 0])).astype(np.int64)
    a, b, c, d = (wide[starts + k] for k in range(4))
    b, c, d = b & 63, c & 63, d & 63
    point = np.where(a < 0x80, a, np.where(a < 0xE0, (a & 31) << 6 | b, np.where(
        a < 0xF0, (a & 15) << 12 | b << 6 | c, (a & 7) << 18 | b << 12 | c << 6 | d)))
    return np.searchsorted(SCRIPTS, point, side="right") - 1


def _counts(docs: DataFrame) -> DataFrame:
    """How often each piece (and, numbered from CELLS on, each script) occurs per language."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for part in text_slices(batches, "text", SLICE):
            data, offsets = simple_bytes(part.column("text"))
            starts, _, own = words(data, offsets)
            cells, scripts = pieces(data), word_scripts(data, starts)
            letters = data != 32
            langs = part.column("lang").dictionary_encode()
            of_doc = langs.indices.to_numpy(zero_copy_only=False)
            of_byte = np.repeat(of_doc, np.diff(offsets))
            for k, lang in enumerate(langs.dictionary.to_pylist()):
                here = np.bincount(cells[letters & (of_byte == k)], minlength=CELLS + len(SCRIPTS))
                here[CELLS:] += np.bincount(scripts[of_doc[own] == k], minlength=len(SCRIPTS))
                total[lang] = total.get(lang, 0) + here
        for lang, n in total.items():
            cell = np.flatnonzero(n)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(cell), pa.string()), "cell": pa.array(cell, pa.int32()),
                                              "n": pa.array(n[cell], pa.int64())})

    return docs.mapInArrow(counted, "lang string, cell int, n long").groupBy("lang", "cell").agg(F.sum("n").alias("n"))


def fit_model(langs: list[str], n: np.ndarray) -> dict:
    """``langs``, the log-probability of each piece (``logs``), and what bars the
    languages that aren't candidates of a script (``barred``)."""
    pieces_seen, scripts_seen = n[:CELLS] + 0.5, n[CELLS:]
    fits = scripts_seen >= SCRIPT_SHARE * np.maximum(1, scripts_seen.sum(axis=0))
    fits[~fits.any(axis=1)] = True
    return {"langs": langs, "logs": np.log(pieces_seen / pieces_seen.sum(axis=0)).astype(np.float32),
            "barred": np.where(fits, 0, -1e6).astype(np.float32)}


def word_scores(model: dict, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One row per word, one column per language."""
    logs = model["logs"][pieces(data)]
    sums = np.add.reduceat(logs, np.stack((starts, ends), 1).ravel()[:-1], axis=0)[::2]
    return sums + model["barred"][word_scripts(data, starts)]


def best_languages(scores: np.ndarray, first: np.ndarray, sizes: np.ndarray, penalty: float) -> np.ndarray:
    """The best language of each word, for texts that start at row ``first`` and
    have ``sizes`` words. All texts take each step together, longest first."""
    order = np.argsort(-sizes, kind="stable")
    first, sizes = first[order], sizes[order]
    running = np.searchsorted(-sizes, -np.arange(1, sizes[0] + 1), side="right") if len(sizes) else []
    came = np.zeros(scores.shape, np.uint8)
    stay = np.arange(scores.shape[1], dtype=np.uint8)
    labels = np.zeros(len(scores), np.uint8)
    total = np.zeros((len(first), scores.shape[1]), np.float32)
    for step, k in enumerate(running):
        rows, now = first[:k] + step, total[:k]
        if step:
            best = now.argmax(axis=1)
            change = (now[np.arange(k), best] - penalty)[:, None]
            came[rows] = np.where(now >= change, stay, best[:, None].astype(np.uint8))
            np.maximum(now, change, out=now)
        now += scores[rows]
        now -= now.max(axis=1, keepdims=True)
    last = total.argmax(axis=1)
    for step in range(len(running) - 1, -1, -1):
        rows = first[:running[step]] + step
        labels[rows] = last[:running[step]]
        last[:running[step]] = came[rows, labels[rows]]
    return labels


def learn_languages(docs: DataFrame, text: str = "text", lang: str = "lang") -> dict | None:
    """A model of the languages that ``docs`` name; rows without one don't count."""
    named = docs.select(simple_text(F.col(f"`{text}`")).alias("text"), F.col(f"`{lang}`").alias("lang")).where("lang is not null")
    found = _counts(named).persist()
    langs = sorted(r["lang"] for r in found.select("lang").distinct().limit(MOST_LANGUAGES + 1).collect())
    if len(langs) > MOST_LANGUAGES:
        raise ValueError(f"more than {MOST_LANGUAGES} languages to learn")
    rows = found.toArrow()
    found.unpersist()
    if not langs:
        return None
    n = np.zeros((CELLS + len(SCRIPTS), len(langs)))
    column = pa.compute.index_in(rows["lang"], pa.array(langs, pa.string()))
    n[rows["cell"].to_numpy(), column.to_numpy()] = rows["n"].to_numpy()
    return fit_model(langs, n)


def identify_languages(docs: DataFrame, model: dict | None, text: str = "text", penalty: float = SWITCH_PENALTY) -> DataFrame:
    """``docs`` with a column ``found``: the text's language, the share of its
    letters that are in that language as score, and the spans of words by language."""
    has_letter = F.coalesce(F.col(f"`{text}`").rlike(r"\p{L}"), F.lit(False))
    kind = T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("spans", SPANS)])
    nothing = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.array().cast(SPANS).alias("spans"))
    if model is None:
        return docs.withColumn("found", nothing)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(kind)
    def labelled(column: pa.Array) -> pa.Array:
        parts = [_label(shared.value, p.column(0), penalty) for p in text_slices(iter([pa.record_batch([column], ["text"])]), "text", SLICE)]
        return pa.concat_arrays(parts) if parts else pa.array([], parts_type)

    parts_type = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("spans", pa.list_(
        pa.struct([("lang", pa.string()), ("first_word", pa.int32()), ("n_words", pa.int32())])))])
    return docs.withColumn("found", F.when(has_letter, labelled(simple_text(F.col(f"`{text}`")))).otherwise(nothing))


def _label(model: dict, column: pa.Array, penalty: float) -> pa.Array:
    data, offsets = simple_bytes(column)
    starts, ends, own = words(data, offsets)
    langs = model["langs"]
    names = pa.array(langs, pa.string())
    docs = len(column)
    sizes = np.bincount(own, minlength=docs)
    first = np.cumsum(sizes) - sizes
    if len(starts):
        labels = best_languages(word_scores(model, data, starts, ends), first, sizes, penalty)
    else:
        labels = np.zeros(0, np.uint8)
    letters = np.bincount(own * len(langs) + labels, weights=ends - starts, minlength=docs * len(langs)).reshape(docs, -1)
    lang = letters.argmax(axis=1)
    score = letters[np.arange(docs), lang] / np.maximum(1, letters.sum(axis=1))
    change = np.flatnonzero(np.diff(own, prepend=-1).astype(bool) | np.diff(labels.astype(int), prepend=-1).astype(bool))
    spans = pa.StructArray.from_arrays(
        [names.take(pa.array(labels[change])), pa.array((change - first[own[change]]).astype(np.int32)),
         pa.array(np.diff(change, append=len(labels)).astype(np.int32))], ["lang", "first_word", "n_words"])
    bounds = np.concatenate(([0], np.cumsum(np.bincount(own[change], minlength=docs)))).astype(np.int32)
    return pa.StructArray.from_arrays([names.take(pa.array(lang)), pa.array(score), pa.ListArray.from_arrays(pa.array(bounds), spans)],
                                      ["lang", "score", "spans"])


def drop_unidentified(docs: DataFrame, held_out: Column | None = None) -> DataFrame:
    """The rows of ``docs`` that have a language, learned from their own ``lang``
    column. Text in any learned language stays, also where it is mixed."""
    known = docs if held_out is None else docs.where(~held_out)
    rows = docs.select(F.struct("*").alias("row"), F.col("text"))
    return identify_languages(rows, learn_languages(known)).where(F.col("found.lang") != UNKNOWN).select("row.*")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(F.col("doc_id"), 4, 2)
    model = learn_languages(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"), "found.spans")
