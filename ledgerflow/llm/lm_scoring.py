"""Cross-entropy difference between two language models.

A target and a background model of word pairs are counted with one vocabulary and
the same smoothing. A text's score is its loss per word under the background model
minus that under the target model: the higher, the more it reads like the target.

The models are matched: the background, counted over all texts, has its counts scaled
down to the size of the target, so that smoothing weighs alike in both. And no text is
scored by what the models know from itself: its own counts are taken away from each
model that it was counted for. So a text scores alike whether or not it is in the target.

Every word and pair is counted by itself, under a 64-bit hash. The counts stay
spread over the cluster: texts are dealt to parts, and so are the counts. Each part
of the texts sends its distinct words and pairs to the parts that count them, and
gets their totals back. So a frequent word is sent once by each part, not by each
text, and no task holds a whole model.

Defined cases: a null text is an empty text; texts without words have 0 words,
losses and score. Without target texts the target model knows every word equally, and
the background isn't scaled. Copies of a text are other texts: each knows of the rest.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.common import broadcast_if_small, mix64, simple_bytes, simple_text, text_slices, word_hashes, words
from ledgerflow.sources.tables import read_table

#: Bytes of text in a part, and the least number of parts.
PART_BYTES = 1 << 23
LEAST_PARTS = 16

#: Weight of the pair's probability; the rest is the single word's.
PAIR_SHARE = 0.6


def word_keys(texts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """For each word its text's number and, one row each, the keys of the word, of the
    word before it (or the text's start) as such, and of the pair. Only keys of words are even."""
    owners, keys, done = [np.zeros(0, np.int64)], [np.zeros((3, 0), np.uint64)], 0
    for part in text_slices(iter(texts.select(["text"]).to_batches()), "text"):
        data, offsets = simple_bytes(part.column("text"))
        starts, ends, own = words(data, offsets)
        word = word_hashes(data, starts, ends)
        before = np.roll(word, 1) * np.uint64(0x9E3779B97F4A7C15)
        before[np.flatnonzero(np.diff(own, prepend=-1))] = 0
        odd = np.uint64(1)
        owners.append(own + done)
        keys.append(np.stack([word & ~odd, mix64(before) | odd, mix64(before + word) | odd]))
        done += part.num_rows
    return np.concatenate(owners), np.concatenate(keys, axis=1)


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys in ascending order, and how often each occurs."""
    keys = np.sort(keys, axis=None)
    first = np.flatnonzero(np.concatenate((np.ones(min(1, len(keys)), bool), keys[1:] != keys[:-1])))
    return keys[first], np.diff(first, append=len(keys))


def packed(numbers: np.ndarray) -> bytes:
    """The lowest bytes of all numbers, then the next ones, up to the highest that is
    needed. As most numbers are small, Spark compresses the higher bytes to nothing."""
    planes = numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T
    return planes[:-(-int(numbers.max(initial=0)).bit_length() // 8)].tobytes()


def unpacked(data: bytes, n: int) -> np.ndarray:
    """The ``n`` numbers that :func:`packed` has made ``data`` of."""
    planes = np.zeros((8, n), np.uint8)
    planes.reshape(-1)[:len(data)] = np.frombuffer(data, np.uint8)
    return np.ascontiguousarray(planes.T).view("<u8").reshape(-1)


def own_counts(own: np.ndarray, place: np.ndarray) -> np.ndarray:
    """For each word of the texts ``own``, how often its text has the key at ``place``."""
    _, at, times = np.unique(own << 32 | place, return_inverse=True, return_counts=True)
    return times[at]


def losses(n_words: np.ndarray, vocabulary: int, scale: float, word: np.ndarray, before: np.ndarray, pair: np.ndarray) -> np.ndarray:
    """Negative log-probability of each word under a model of ``n_words`` words that has
    counted the word, the one before it and the pair so often. All words that the models
    don't know share one place in the vocabulary."""
    single = (scale * word + 0.1) / (scale * n_words + 0.1 * (vocabulary + 1))
    return -np.log(PAIR_SHARE * (scale * pair + single) / (scale * before + 1) + (1 - PAIR_SHARE) * single)


def with_losses(texts: DataFrame) -> DataFrame:
    """``texts`` with ``lm`` in place of ``text``: words, loss per word under the
    background and the target model, and the score (their difference). The models
    are learned from the same rows: the background from all whose ``target`` isn't
    null, the target from those where it is 1."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(LEAST_PARTS, -(-size // PART_BYTES))
    least = np.arange(parts, dtype=np.uint64) * np.uint64((1 << 64) // parts)
    dealt = texts.withColumn("part", F.pmod(F.xxhash64(*texts.columns), F.lit(parts)).cast("int"))
    kept = [c for c in texts.columns if c != "text"]

    def sent(part: pa.Table) -> pa.Table:
        own, keys = word_keys(part)
        target = part.column("target").fill_null(-1).to_numpy()[own]
        known, _ = distinct(keys)
        n = np.zeros((2, len(known)), np.int64)
        for k in (0, 1):
            learned, times = distinct(keys[:, target >= k])
            n[k, np.searchsorted(known, learned)] = times
        cuts = [0, *np.searchsorted(known, least[1:]), len(known)]
        pieces = [slice(a, b) for a, b in zip(cuts[:-1], cuts[1:])]
        return pa.table({"part": pa.array([part.column("part")[0].as_py()] * parts, pa.int32()), "counter": pa.array(range(parts), pa.int32()),
                         "n_keys": pa.array([p.stop - p.start for p in pieces], pa.int32()),
                         "keys": pa.array([packed(np.diff(known[p], prepend=low)) for p, low in zip(pieces, least)], pa.binary()),
                         "background": pa.array([packed(n[0, p]) for p in pieces], pa.binary()),
                         "target": pa.array([packed(n[1, p]) for p in pieces], pa.binary())})

    def summed(counter: pa.Table) -> pa.Table:
        low = least[counter.column("counter")[0].as_py()]
        keys = [np.cumsum(unpacked(k, n)) + low for k, n in zip(counter.column("keys").to_pylist(), counter.column("n_keys").to_pylist())]
        known, _ = distinct(np.concatenate(keys))
        places = [np.searchsorted(known, k) for k in keys]
        n = np.zeros((2, len(known)), np.int64)
        for k, name in enumerate(("background", "target")):
            for at, counts in zip(places, counter.column(name).to_pylist()):
                n[k, at] += unpacked(counts, len(at)).view(np.int64)
        of_words = n[:, known & np.uint64(1) == 0]
        totals = [int((of_words[0] > 0).sum()), *of_words.sum(axis=1).tolist()]
        return pa.table({"part": counter.column("part"), "counter": counter.column("counter"),
                         "n_keys": counter.column("n_keys"),
                         "background": pa.array([packed(n[0, at]) for at in places], pa.binary()),
                         "target": pa.array([packed(n[1, at]) for at in places], pa.binary()),
                         "totals": pa.array([totals] * len(places), pa.list_(pa.int64()))})

    def scored(counts: pa.Table, part: pa.Table) -> pa.Table:
        own, keys = word_keys(part)
        known, _ = distinct(keys)
        places = [np.searchsorted(known, k) for k in keys]
        counts = counts.sort_by("counter")
        vocabulary, *n_words = np.sum(counts.column("totals").to_pylist(), axis=0).tolist()
        sizes = counts.column("n_keys").to_pylist()
        n = np.bincount(own, minlength=part.num_rows)
        mine, of_models = [own_counts(own, at) for at in places], []
        for k, name in enumerate(("background", "target")):
            times = np.concatenate([unpacked(c, k) for c, k in zip(counts.column(name).to_pylist(), sizes)]).astype(np.int64)
            learned = (part.column("target").fill_null(-1).to_numpy() >= k)[own]
            scale = n_words[1] / n_words[0] if k == 0 < n_words[1] else 1.0
            loss = losses(n_words[k] - learned * n[own], vocabulary, scale, *(times[at] - learned * m for at, m in zip(places, mine)))
            of_models.append(np.bincount(own, loss, minlength=part.num_rows) / np.maximum(1, n))
        background, target = of_models
        lm = pa.StructArray.from_arrays([pa.array(n), pa.array(background), pa.array(target), pa.array(background - target)],
                                        ["n_words", "background_loss", "target_loss", "score"])
        return part.select(kept).append_column("lm", lm)

    counts = (dealt.groupBy("part").applyInArrow(sent, "part int, counter int, n_keys int, keys binary, background binary, target binary")
              .groupBy("counter").applyInArrow(summed, "part int, counter int, n_keys int, background binary, target binary, totals array<long>"))
    types = ", ".join(f"`{c}` {texts.schema[c].dataType.simpleString()}" for c in kept)
    return counts.groupBy("part").cogroup(dealt.groupBy("part")).applyInArrow(
        scored, f"{types}, lm struct<n_words: long, background_loss: double, target_loss: double, score: double>")


def score_texts(docs: DataFrame, learned: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the column ``lm`` of :func:`with_losses`, by models of the texts
    ``learned``, as :func:`with_target` gives them."""
    simple = simple_text(F.col(f"`{text}`"))
    asked = docs.select(simple.alias("text")).distinct().select("text", F.xxhash64("text").alias("text_key"), F.lit(None).cast("int").alias("target"))
    both = learned.withColumn("text_key", F.lit(None).cast("long")).unionByName(asked, allowMissingColumns=True)
    found = with_losses(both).where("text_key is not null").select("text_key", "lm")
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64(simple).alias("text_key"))
    return rows.join(found, "text_key", "left").select("row.*", "lm")


def with_target(docs: DataFrame, target_ids: DataFrame) -> DataFrame:
    """Id and text of ``docs`` as :func:`with_losses` takes them; ``target`` is 1 for
    the ids in ``target_ids``, else 0."""
    ids = target_ids.where("doc_id is not null").select("doc_id").distinct().withColumn("target", F.lit(1))
    joined = docs.join(broadcast_if_small(ids, 2_000_000), "doc_id", "left")
    is_target: Column = F.coalesce("target", F.lit(0))
    return joined.select("doc_id", simple_text(F.col("text")).alias("text"), is_target.alias("target"))


def document_lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much every document reads like those labelled as good, against all documents."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    good = read_table(spark, data_dir, "labels").where("quality = 1")
    return with_losses(with_target(docs, good)).select("doc_id", "lm.*")
