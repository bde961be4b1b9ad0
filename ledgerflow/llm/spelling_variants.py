"""Groups the spelling variants of a corpus by their most frequent form.

Two words are near if one inserted, deleted or replaced letter leads from one to the
other. Instead of comparing words with each other, each word generates its own edits.
A blocked Bloom filter for each word length, broadcast to all tasks, says which edits
may be words; only those are shuffled, to a join with the vocabulary that removes the
filter's false positives. Near pairs are found from one side alone: by the deletions of
the longer word, and by replacements with a later letter.

Words are runs of Latin letters (A to Z and U+00C0 to U+00FF), A to Z in lower case,
and are kept in Latin-1, one byte a letter, until the result.

Defined cases: null and empty texts have no words. Repeated rows count each time. An
empty table, or one whose words are all too rare, gives no rows. Of equally frequent
near words the first in code-point order is the form.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.common import stored, text_slices, utf8

#: Letters that a word has at least, and its least number of occurrences.
LEAST_LETTERS = 7
LEAST_COUNT = 2

#: How many times as frequent as a word its form must be.
FORM_RATIO = 10

#: Different words that a task counts before it passes them on.
WORDS_AT_ONCE = 1 << 18

#: Words of at least this length share a filter.
LONGEST = 48

#: Words in the filters of one pass, which take 4 bytes each. A larger vocabulary takes
#: several passes, each with the filters of a part of it.
WORDS_A_PASS = 1 << 24

#: All letters, in code-point order.
ALPHABET = np.array([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)], np.uint8)

_ODD = 0x9E3779B97F4A7C15
_BASE = 0xD6E8FEB86659FD93
_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
_TWO_BITS = np.array([1 << (i & 63) | 1 << (i >> 6) for i in range(4096)], np.uint64)


def count_words(docs: DataFrame, text: str = "text", least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """``word`` (Latin-1) and its number ``n`` of occurrences in all texts."""
    word = re.compile(rb"[a-z\xc0-\xff]{%d,}" % least_letters)

    def batch(found: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], ["word", "n"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for part in text_slices(batches, "text"):
            found.update(word.findall("\n".join(part.column("text").to_pylist()).encode("latin-1", "replace").lower()))
            if len(found) >= WORDS_AT_ONCE:
                yield batch(found)
                found.clear()
        yield batch(found)

    texts = docs.select(F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    return texts.mapInArrow(counted, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


class Letters:
    """The letters of many words end to end, with sums from which the hash of any edit
    of a word follows without reading the word again."""

    def __init__(self, words: pa.Array):
        self.data, self.offsets = utf8(words)
        self.sizes = np.diff(self.offsets)
        self.own = np.repeat(np.arange(len(self.sizes)), self.sizes)
        self.place = np.arange(len(self.data)) - self.offsets[self.own]
        powers = np.full(int(self.sizes.max(initial=0)) + 1, _BASE, np.uint64)
        powers[0] = 1
        self.power = np.cumprod(powers)[self.place]
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_VALUES[self.data] * self.power)))
        self.whole = self.sums[self.offsets[1:]] - self.sums[self.offsets[:-1]]

    def deletions(self) -> tuple[np.ndarray, np.ndarray]:
        """Places of the letters to delete, and the hashes without them. Of a run of
        equal letters only the first is deleted, as all lead to the same word."""
        first = np.ones(len(self.data), bool)
        first[1:] = (self.data[1:] != self.data[:-1]) | (self.place[1:] == 0)
        at = np.flatnonzero(first)
        own = self.own[at]
        behind = (self.sums[self.offsets[own + 1]] - self.sums[at + 1]) * np.uint64(pow(_BASE, -1, 1 << 64))
        return at, self.sums[at] - self.sums[self.offsets[own]] + behind

    def replacements(self, letter: int) -> tuple[np.ndarray, np.ndarray]:
        """Places of all earlier letters, and the hashes with ``letter`` there."""
        at = np.flatnonzero(self.data < letter)
        return at, self.whole[self.own[at]] + (_VALUES[letter] - _VALUES[self.data[at]]) * self.power[at]

    def edited(self, at: np.ndarray, letter: int | None) -> pa.Array:
        """The words with the letters at ``at`` replaced, or deleted where ``letter`` is None."""
        own, gone = self.own[at], int(letter is None)
        sizes = self.sizes[own] - gone
        ends = np.cumsum(sizes)
        row = np.repeat(np.arange(len(at)), sizes)
        place = np.arange(len(row)) - (ends - sizes)[row]
        here = self.place[at]
        data = self.data[self.offsets[own][row] + place + (gone * (place >= here[row]))]
        if letter is not None:
            data[ends - sizes + here] = letter
        offsets = np.concatenate(([0], ends)).astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


class Filters:
    """Where the words of one pass are in its filters: for each word length a row of
    64-bit blocks, in one of which a word sets up to four bits."""

    def __init__(self, sizes: dict[int, int], passes: int, this_pass: int):
        self.passes, self.this_pass = passes, this_pass
        self.blocks = np.zeros(LONGEST + 1, np.uint64)
        for size, n in sizes.items():
            self.blocks[size] = n // (2 * passes) + 1
        self.first = np.cumsum(self.blocks) - self.blocks

    def find(self, hashes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which hashes belong to this pass and have a filter, and the block and bits of these."""
        sizes = np.minimum(sizes, LONGEST)
        key = (hashes ^ hashes >> np.uint64(32)) * np.uint64(_ODD)
        blocks = self.blocks[sizes]
        taken = blocks > 0
        if self.passes > 1:
            taken &= (key >> np.uint64(24) & np.uint64(255)) * np.uint64(self.passes) >> np.uint64(8) == self.this_pass
        taken = np.flatnonzero(taken)
        key = key[taken]
        block = self.first[sizes[taken]] + ((key >> np.uint64(32)) * blocks[taken] >> np.uint64(32))
        return taken, block.astype(np.int64), _TWO_BITS[key & np.uint64(4095)] | _TWO_BITS[key >> np.uint64(12) & np.uint64(4095)]


def _filled(vocabulary: DataFrame, filters: Filters) -> np.ndarray:
    """All blocks of the filters, with the bits of the vocabulary set."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "word"):
            words = Letters(part.column("word"))
            _, block, bits = filters.find(words.whole, words.sizes)
            yield pa.RecordBatch.from_arrays([pa.array(block), pa.array(bits.view(np.int64))], ["block", "bits"])

    rows = vocabulary.select("word").mapInArrow(hashed, "block long, bits long").groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow()
    blocks = np.zeros(int(filters.blocks.sum()), np.uint64)
    blocks[rows.column("block").to_numpy()] = rows.column("bits").to_numpy().view(np.uint64)
    return blocks


def _likely_edits(vocabulary: DataFrame, filters: Filters) -> DataFrame:
    """``word``, ``n`` and ``near``: each edit of a word that the filters let pass."""
    blocks = vocabulary.sparkSession.sparkContext.broadcast(_filled(vocabulary, filters))

    def probed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = blocks.value
        for part in text_slices(batches, "word", 1 << 18):
            words = Letters(part.column("word"))
            for letter in (None, *ALPHABET.tolist()):
                at, hashes = words.deletions() if letter is None else words.replacements(letter)
                taken, block, bits = filters.find(hashes, words.sizes[words.own[at]] - int(letter is None))
                at = at[taken[known[block] & bits == bits]]
                if len(at):
                    own = part.take(pa.array(words.own[at]))
                    yield pa.RecordBatch.from_arrays([own.column("word"), own.column("n"), words.edited(at, letter)], ["word", "n", "near"])

    return vocabulary.select("word", "n").mapInArrow(probed, "word binary, n long, near binary")


def near_words(vocabulary: DataFrame, words_a_pass: int = WORDS_A_PASS) -> DataFrame:
    """Every pair of near words once: ``word``, ``n``, ``near`` and ``near_n``, from a
    stored ``vocabulary`` (word, n)."""
    size = F.least(F.octet_length("word"), F.lit(LONGEST))
    sizes = {r["size"]: r["count"] for r in vocabulary.groupBy(size.alias("size")).count().collect()}
    passes = max(1, -(-sum(sizes.values()) // words_a_pass))
    if passes > 256:
        raise ValueError(f"a vocabulary of {sum(sizes.values())} words needs more than {words_a_pass} words a pass")
    found = [stored(_likely_edits(vocabulary, Filters(sizes, passes, i)), "spelling_edits") for i in range(passes)]
    likely = found[0]
    for more in found[1:]:
        likely = likely.unionByName(more)
    return likely.join(vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and the ``root`` to which its ``form``, that one's form and so on lead.
    Each round doubles the steps; as every step multiplies the count, there are few."""
    now = stored(forms.select("word", F.col("form").alias("root")), "spelling_roots")
    while True:
        further = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        after = stored(now.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
                       "spelling_roots")
        now = after.select("word", "root")
        if after.where("moved").isEmpty():
            return now


def spelling_forms(docs: DataFrame, text: str = "text", least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT,
                   ratio: int = FORM_RATIO, words_a_pass: int = WORDS_A_PASS) -> DataFrame:
    """Every word of the texts with its number ``n`` of occurrences and ``n_near`` of near
    words, its ``form`` (the most frequent near word, if at least ``ratio`` times as
    frequent; else null) with that one's ``form_n``, and the ``root``, where following the
    forms ends."""
    vocabulary = stored(count_words(docs, text, least_letters, least_count), "spelling_words")
    both = F.array(F.struct("word", F.col("n"), F.col("near"), "near_n"),
                   F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    best = (near_words(vocabulary, words_a_pass).select(F.inline(both)).groupBy("word")
            .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")))
    words = vocabulary.join(best, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.col("best.near").alias("form"),
                                                         (-F.col("best.less")).alias("form_n"))
    has_form = F.coalesce(F.col("form_n") >= ratio * F.col("n"), F.lit(False))
    words = stored(words.select("word", "n", "n_near", *(F.when(has_form, F.col(c)).alias(c) for c in ("form", "form_n"))), "spelling_forms")
    rooted = words.join(_roots(words.where("form is not null")), "word", "left")
    plain = [F.decode(c, "ISO-8859-1").alias(name) for c, name in
             ((F.col("word"), "word"), (F.col("form"), "form"), (F.coalesce("root", "word"), "root"))]
    return rooted.select(*plain, "n", "n_near", "form_n")
