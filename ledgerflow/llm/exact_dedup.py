"""Exact duplicates by progressive refinement.

Texts count as equal when they are identical without white space. Rows are first
grouped by length, then by a hash of their first characters, and only texts that
may still have an equal are hashed in full.

Defined cases: a null text is an empty text, and all empty texts are equal. Of
equal texts the one with the most characters stays, then the smallest id (null
last), then one of the repeated rows. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.common import WHITE_SPACE
from ledgerflow.sources.tables import read_table
from ledgerflow.sources.workspace import materialize

#: Most cells into which groups are hashed to mark those with several rows. The
#: marks are broadcast as one bit a cell, 128 MB at most. Two groups that share a
#: cell are only refined further than they need to be; with 32 cells a row, as long
#: as the bound allows, few do.
MOST_CELLS = 1 << 30

#: A text that more than one in so many rows share is joined by a broadcast. There
#: can't be more such texts than this.
COMMON_TEXTS = 1000


def without_space(text: Column) -> Column:
    text = F.coalesce(text, F.lit(""))
    for space in WHITE_SPACE:
        text = F.replace(text, F.lit(space), F.lit(""))
    return text


def _cell(cells: int, *key: str) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(cells))


def _with_marks(rows: DataFrame, groups: DataFrame, cells: int, *key: str) -> DataFrame:
    """``rows`` with ``shared``: whether their cell of ``key`` holds several rows of
    ``groups``. The bits of all cells travel in maps of 4 KB."""
    full = groups.groupBy(_cell(cells, *key).alias("cell")).count().where("count > 1")
    maps = full.groupBy(F.bitmap_bucket_number("cell").alias("map")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias("bits"))
    cell = _cell(cells, *key)
    bit = F.bitmap_bit_position(cell)
    byte = F.conv(F.hex(F.substring("bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (rows.withColumn("map", F.bitmap_bucket_number(cell)).join(F.broadcast(maps), "map", "left")
            .withColumn("shared", F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False)))
            .drop("map", "bits"))


def _hashed(docs: DataFrame, text: str, prefix: int, hash_all: bool) -> DataFrame:
    """``row`` (all columns of docs), ``plain_length``, ``head``, ``shared`` (an
    equal text is still possible) and ``full``, the SHA-256 of texts with
    ``shared``, or of all with ``hash_all``."""
    plain = docs.select(F.struct("*").alias("row"), without_space(F.col(f"`{text}`")).alias("plain"))
    keyed = plain.select("row", "plain", F.length("plain").alias("plain_length"),
                         F.xxhash64(F.substring("plain", 1, prefix)).alias("head"))
    keys = materialize(keyed.select("plain_length", "head"))
    cells = min(MOST_CELLS, 1 << max(15, (32 * keys.count()).bit_length()))
    survivors = _with_marks(keys, keys, cells, "plain_length").where("shared")
    marked = _with_marks(keyed, survivors, cells, "plain_length", "head")
    full = F.sha2("plain", 256)
    return marked.select("row", "plain_length", "shared", (full if hash_all else F.when(F.col("shared"), full)).alias("full"))


def _preference(text: Column, doc_id: Column) -> list[Column]:
    return [-F.coalesce(F.length(text), F.lit(0)), doc_id.isNull(), doc_id]


def copy_groups(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", prefix: int = 64,
                hash_all: bool = False) -> DataFrame:
    """One row per input row: its id, the id that stays for its text, the number
    of equal texts, whether this row stays, and the hash of its text without
    white space (null where no other text can equal it, unless ``hash_all``)."""
    name = F.col("row").getField(doc_id)
    rows = materialize(_hashed(docs, text, prefix, hash_all).select(
        name.alias("doc_id"), "shared", "full",
        F.struct(*_preference(F.col("row").getField(text), name), F.monotonically_increasing_id()).alias("order")))
    groups = (rows.where("shared").groupBy(F.col("full").alias("key"))
              .agg(F.min_by("doc_id", "order").alias("keep_id"), F.min("order").alias("first"), F.count("*").alias("group_size"))
              .where("group_size > 1"))
    common = F.broadcast(groups.where(F.col("group_size") * COMMON_TEXTS > rows.count()))
    same = F.col("shared") & (F.col("full") == F.col("key"))
    joined = rows.join(common, same).unionByName(rows.join(common, same, "left_anti").join(groups, same, "left"))
    alone = F.col("key").isNull()
    return joined.select(
        "doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        (alone | (F.col("order") == F.col("first"))).alias("kept"), F.col("full").alias("text_sha256"))


def drop_copies(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", prefix: int = 64) -> DataFrame:
    """The rows of ``docs`` without those whose text equals that of a preferred
    row. Rows that can't have an equal are passed on without a shuffle; of the
    others each task sends at most one row per text."""
    rows = _hashed(docs, text, prefix, hash_all=False)
    row = F.col("row")
    order = F.struct(*_preference(row.getField(text), row.getField(doc_id)), F.xxhash64("row"))
    best = rows.where("shared").groupBy("full").agg(F.min_by("row", order).alias("row"))
    return rows.where("not shared").select("row.*").unionByName(best.select("row.*"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy group, surviving copy and text hash of every document."""
    return copy_groups(read_table(spark, data_dir, "documents"), hash_all=True)
