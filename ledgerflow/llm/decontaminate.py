"""Benchmark decontamination by templates.

Numbers, names and units are replaced by placeholders of their type, and windows
of the resulting template words are joined by hash with those of the benchmark.
A match counts if the replaced values agree in one respect: wherever the benchmark
item repeats a value, the document repeats the value that stands in its place.
This finds verbatim copies and questions with other numbers or names alike.

Templates are too vague for items that are short or consist mostly of numbers. So
items are also looked for word for word, as a whole, however short they are.

A name is any capitalised word, as the first word of a sentence may be one too.

Defined cases: null and empty texts match nothing. Items with fewer words than a
window match only word for word, as do windows that consist mostly of placeholders.
Letter case doesn't count where an item is matched word for word, nor does punctuation.
Repeated rows are reported, or dropped, alike. Very short items are reported, but no
reason to drop a document. Without benchmark items all documents stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.common import broadcast_if_small
from ledgerflow.sources.tables import read_table
from ledgerflow.sources.workspace import materialize

#: Template words per window, and how many of them must not be placeholders.
WINDOW = 8
PLAIN_WORDS = 4

#: Words of an item that a document must have in a row of matching windows. Where an
#: item has fewer windows that aren't mostly placeholders, all of those must match.
LEAST_WORDS = 13

#: Words that an item must have for documents with it to be dropped. Shorter ones occur
#: in texts that have nothing to do with the benchmark.
DROPPED_WORDS = 5

#: Different pairs of first words of the items up to which other places are skipped by a
#: lookup. With more items, all places are hashed; the result is the same.
MOST_OPENINGS = 50_000

NAME = r"\p{Lu}(?<![\p{L}\p{M}\p{Nd}]\p{Lu})[\p{L}\p{M}]*+"
NUMBER = r"\p{Nd}++(?:[.,:]\p{Nd}++)*+"
UNITS = ("mm|cm|dm|km|m|mg|kg|g|t|ml|cl|l|ms|s|sec|min|h|hours?|minutes?|seconds?|days?|weeks?|months?|years?|miles?|feet|foot|ft|inch(?:es)?|in|"
         "yards?|lbs?|pounds?|oz|ounces?|tons?|gallons?|lit(?:er|re)s?|met(?:er|re)s?|grams?|percent|dollars?|cents?|euros?|usd|eur|mph|kmh|kw|kwh|w|v|hz|mb|gb|tb")
#: Placeholders are private-use characters, so no text has them as words.
NUMBER_MARK, NAME_MARK, UNIT_MARK = "\uE000", "\uE001", "\uE002"
MARKS = (NUMBER_MARK, NAME_MARK, UNIT_MARK)


def template_words(text: Column) -> Column:
    """The text's words in lower case, with placeholders for names, numbers and units."""
    text = F.regexp_replace(F.coalesce(text, F.lit("")), NAME, f" {NAME_MARK} ")
    text = F.regexp_replace(text, NUMBER, f" {NUMBER_MARK} ")
    text = F.regexp_replace(text, rf"{NUMBER_MARK}\s{{1,2}}(?:{UNITS})\b", f"{NUMBER_MARK} {UNIT_MARK} ")
    text = F.regexp_replace(F.lower(text), rf"[^\p{{L}}\p{{M}}{NUMBER_MARK}-{UNIT_MARK}]+", " ")
    return F.array_remove(F.split(text, " "), "")


def slot_values(text: Column) -> Column:
    """What the placeholders of :func:`template_words` stand for, in their order."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(rf"{NAME}|{NUMBER}|(?<=\p{{Nd}}\s?)(?:{UNITS})\b"), F.lit(0))


def _window(words: Column, start: Column) -> Column:
    return F.slice(words, start, WINDOW)


def _starts(words: Column) -> Column:
    """Positions (from 1) at which windows start."""
    return F.when(F.size(words) >= WINDOW, F.sequence(F.lit(1), F.size(words) - (WINDOW - 1))).otherwise(F.array().cast("array<int>"))


def _slotted(rows: DataFrame, text: str) -> DataFrame:
    """``rows`` exploded to windows: ``at``, ``hash``, and ``slots``, the values in
    the window with the place where they stand. Only the finished windows are
    exploded, so that no row carries its text's word lists along."""
    words = rows.withColumn("words", template_words(F.col(text))).withColumn("values", slot_values(F.col(text)))
    marked = words.withColumn("marked", F.filter(F.transform("words", lambda w, i: F.when(w.isin(*MARKS), i + 1)), lambda i: i.isNotNull()))

    def window(at: Column) -> Column:
        places = F.filter(F.sequence(at, at + (WINDOW - 1)), lambda i: F.get("words", i - 1).isin(*MARKS))
        slots = F.transform(places, lambda i: F.struct(
            (i - at).alias("place"), F.get("values", (F.array_position("marked", i) - 1).cast("int")).alias("value")))
        return F.struct(at.alias("at"), F.xxhash64(_window(F.col("words"), at)).alias("hash"), slots.alias("slots"))

    kept = [c for c in rows.columns if c != text]
    windows = marked.select(*kept, F.explode(F.transform(_starts(F.col("words")), window)).alias("window"))
    return windows.select(*kept, "window.*").where(F.size("slots") <= WINDOW - PLAIN_WORDS)


def _item_windows(benchmark: DataFrame) -> DataFrame:
    """The windows of all items, with ``n_windows``, how many the item has."""
    windows = materialize(_slotted(benchmark.withColumn("text_key", F.xxhash64("text")), "text"))
    return windows.join(windows.groupBy("text_key").agg(F.countDistinct("at").alias("n_windows")), "text_key").drop("text_key")


def literal_words(text: Column) -> Column:
    """The text's words and numbers in lower case, as they stand there."""
    text = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{Nd}]+", " ")
    return F.array_remove(F.split(text, " "), "")


def _openings(words: Column, at: Column) -> Column:
    """A hash of the word at a place (from 1) and the next one."""
    return F.xxhash64(F.get(words, at - 1), F.get(words, at))


def _heads(words: Column, places: Column, length: int) -> Column:
    """Each place with a hash of the ``length`` words from there on."""
    return F.transform(places, lambda at: F.struct(at.alias("at"), F.xxhash64(F.slice(words, at, length)).alias("hash")))


def _held_whole(texts: DataFrame, benchmark: DataFrame, most: int) -> DataFrame:
    """``doc_id``, ``text_hash``, ``item_id`` and the item's template ``words`` for the
    items that a text holds word for word. Texts are hashed where an item may open, over
    the item's first ``most`` words; where these match, the whole item is compared."""
    sized = benchmark.select("item_id", F.size(template_words(F.col("text"))).alias("n_words"), literal_words(F.col("text")).alias("item"))
    sized = sized.where(F.size("item") > 0).withColumn("length", F.least(F.size("item"), F.lit(most)))
    items = materialize(sized.withColumn("hash", F.xxhash64(F.slice("item", F.lit(1), F.col("length")))))
    lengths = [row["length"] for row in items.select("length").distinct().collect()]
    openings = [row["opening"] for row in items.where("length > 1").select(_openings(F.col("item"), F.lit(1)).alias("opening")).distinct().limit(MOST_OPENINGS + 1).collect()]

    def heads(words: Column) -> Column:
        places = F.sequence(F.lit(1), F.greatest(F.size(words), F.lit(1)))
        opens = places if len(openings) > MOST_OPENINGS else F.filter(places, lambda at: _openings(words, at).isin(openings))
        return F.concat(F.array().cast("array<struct<at: int, hash: bigint>>"), *(_heads(words, places if n == 1 else opens, n) for n in lengths))

    words = texts.select("doc_id", "text_hash", literal_words(F.col("text")).alias("words"))
    known = broadcast_if_small(items.select("hash").distinct(), 2_000_000)
    hits = materialize(words.select("text_hash", F.explode(heads(F.col("words"))["hash"]).alias("hash")).join(known, "hash", "left_semi").select("text_hash").distinct())
    own = words.join(broadcast_if_small(hits, 1_000_000), "text_hash", "left_semi").distinct().select("*", F.inline(heads(F.col("words"))))
    held = own.join(broadcast_if_small(items), "hash").where(F.slice("words", F.col("at"), F.size("item")) == F.col("item"))
    return held.select("doc_id", "text_hash", "item_id", F.col("n_words").alias("words"))


def contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", doc_id: str = "doc_id",
                 least_words: int = LEAST_WORDS) -> DataFrame:
    """A row for each document and benchmark item found in it: ``doc_id``,
    ``text_hash``, ``item_id``, the number of matching ``words`` and whether all
    values are ``verbatim``."""
    benchmark = benchmark.select("item_id", "text").distinct()
    items = materialize(_item_windows(benchmark))
    known = broadcast_if_small(items.select("hash").distinct(), 2_000_000)
    texts = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    keyed = texts.withColumn("text_hash", F.xxhash64("text"))
    words = keyed.select("text_hash", template_words(F.col("text")).alias("words"))
    hashes = words.select("text_hash", F.explode(F.transform(_starts(F.col("words")), lambda i: F.xxhash64(_window(F.col("words"), i)))).alias("hash"))
    hits = materialize(hashes.join(known, "hash", "left_semi").select("text_hash").distinct())
    found = keyed.join(broadcast_if_small(hits, 1_000_000), "text_hash", "left_semi").distinct()

    windows = _slotted(found, "text").select("doc_id", "text_hash", "at", "hash", F.col("slots").alias("own"))
    pairs = windows.join(items, "hash").select(
        "doc_id", "text_hash", "item_id", (windows["at"] - items["at"]).alias("shift"), items["at"].alias("item_at"), items["n_windows"],
        F.zip_with("slots", "own", lambda a, b: F.struct(a["value"].alias("item"), b["value"].alias("own"))).alias("values"))
    runs = pairs.groupBy("doc_id", "text_hash", "item_id", "shift").agg(
        F.min("n_windows").alias("n_windows"), F.countDistinct("item_at").alias("windows"),
        F.array_distinct(F.flatten(F.collect_set("values"))).alias("values"))
    consistent = F.size("values") == F.size(F.array_distinct(F.transform("values", lambda v: v["item"])))
    long_enough = F.col("windows") >= F.least(F.col("n_windows"), F.lit(least_words - (WINDOW - 1)))
    alike = runs.where(consistent & long_enough).select(
        "doc_id", "text_hash", "item_id", (F.col("windows") + (WINDOW - 1)).alias("words"),
        F.forall("values", lambda v: v["item"] == v["own"]).alias("verbatim"))
    whole = _held_whole(keyed, benchmark, least_words).withColumn("verbatim", F.lit(True))
    return alike.unionByName(whole).groupBy("doc_id", "text_hash", "item_id").agg(F.max("words").alias("words"), F.bool_or("verbatim").alias("verbatim"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", doc_id: str = "doc_id",
                      least_words: int = DROPPED_WORDS) -> DataFrame:
    """The rows of ``docs`` in which no benchmark item of ``least_words`` is found."""
    found = materialize(contaminated(docs, benchmark, text, doc_id).where(F.col("words") >= least_words).select(F.col("text_hash").alias("found")).distinct())
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64(F.col(f"`{text}`")).alias("text_hash"))
    return rows.join(broadcast_if_small(found, 1_000_000), F.col("text_hash") == F.col("found"), "left_anti").select("row.*")


def leaked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds benchmark items, with those items."""
    found = contaminated(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.groupBy("doc_id").agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"), F.max("words").alias("most_words"),
                                       F.bool_or("verbatim").alias("verbatim"))
