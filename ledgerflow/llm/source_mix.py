"""Mixing sources to target weights.

Sizes are summed per source, each source gets a target, and its repetition rate
is target / size. A document is emitted floor(rate) times, plus once more if a
draw seeded by its hash falls below the fraction.

Defined cases: a null text has size 0; rows without a source form one source of
their own, the last; a source without words has target 0 and is left out. Equal
rows draw alike. An empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerflow.llm.common import WHITE_SPACE, broadcast_if_small
from ledgerflow.sources.tables import read_table
from ledgerflow.sources.workspace import materialize

#: A source is repeated this often at most.
MOST_REPEATS = 3

#: Seeds tried per source. Each source uses the one whose draws come nearest to
#: its target, which matters where it has few or very unequal documents.
SEEDS = 32


def count_words(text: Column) -> Column:
    """Number of maximal runs without ASCII white space; null counts 0."""
    text = F.coalesce(text, F.lit(""))
    for space in WHITE_SPACE[1:]:
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.size(F.array_remove(F.split(text, " "), "")).cast("long")


def _numbered(sources: DataFrame) -> DataFrame:
    """``place``: position of each source by code point from 0, null last. Sorted
    by range over many tasks; only the partitions' counts meet in one window."""
    ordered = materialize(sources.orderBy(F.col("source").asc_nulls_last())
                          .withColumn("part", F.spark_partition_id())
                          .withColumn("row", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))))
    before = (ordered.groupBy("part").agg(F.count("*").alias("n"))
              .withColumn("before", F.sum("n").over(Window.orderBy("part")) - F.col("n")).drop("n"))
    return ordered.join(before, "part").withColumn("place", F.col("before") + F.col("row")).drop("part", "row", "before")


def source_targets(sizes: DataFrame, weights: Sequence[float], most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Target of each source from ``sizes`` (source, source_size). ``weights``
    are given out in the order of the sources' names, again and again. Targets add up to the total size. None is above ``most_repeats`` times its
    source's size; what is cut off goes to the others by weight."""
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights) + 1).cast("int"))
    rows = materialize(_numbered(sizes).select("source", "source_size", weight.alias("weight"),
                                               (F.col("source_size") * most_repeats).cast("double").alias("top")))
    share, full = 0.0, -1
    while True:
        capped = F.col("top") <= F.col("weight") * share
        got = rows.agg(F.sum("source_size").alias("total"), F.count_if(capped).alias("full"),
                       F.sum(F.when(capped, F.col("top")).otherwise(0.0)).alias("given"),
                       F.sum(F.when(capped, 0.0).otherwise(F.col("weight"))).alias("open")).first()
        if got["full"] == full or not got["open"]:
            break
        full, share = got["full"], (got["total"] - got["given"]) / got["open"]
    return rows.select("source", "source_size", F.least("top", F.col("weight") * share).alias("target"))


def _copies(rate: Column, seed: Column | int, draw: Column) -> Column:
    """floor(rate), plus one with the probability of the fraction."""
    seed = F.lit(seed).cast("long") if isinstance(seed, int) else seed
    chance = F.pmod(F.xxhash64(seed, draw), F.lit(1 << 52)) / float(1 << 52)
    return F.floor(rate) + (chance < rate - F.floor(rate)).cast("long")


def with_copies(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), text: str = "text", source: str = "source",
                seeds: int = SEEDS) -> DataFrame:
    """``row`` (all columns of ``docs``) with its ``size`` in words, its source's
    ``source_size`` and ``target``, and the number of ``copies`` the mix takes."""
    rows = docs.select(F.struct("*").alias("row"), F.col(f"`{source}`").alias("source"),
                       count_words(F.col(f"`{text}`")).alias("size"), F.xxhash64(F.struct("*")).alias("draw"))
    sizes = materialize(rows.select("source", "size", "draw"))
    targets = source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights)
    rates = materialize(targets.withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)))

    def rated(left: DataFrame, right: DataFrame) -> DataFrame:
        right = broadcast_if_small(right.withColumnRenamed("source", "name"))
        return left.join(right, left["source"].eqNullSafe(right["name"])).drop("name")

    taken = rated(sizes, rates).groupBy("source").agg(
        F.first("target").alias("target"),
        *[F.sum(F.col("size") * _copies(F.col("rate"), k, F.col("draw"))).alias(f"taken_{k}") for k in range(seeds)])
    nearest = F.array_min(F.array(*[F.struct(F.abs(F.col(f"taken_{k}") - F.col("target")), F.lit(k).cast("long").alias("seed"))
                                    for k in range(seeds)]))
    chosen = taken.select(F.col("source").alias("of"), nearest["seed"].alias("seed"))
    plan = materialize(rates.join(chosen, F.col("source").eqNullSafe(F.col("of"))).drop("of"))
    return rated(rows, plan).select("row", "size", "source_size", "target",
                                    _copies(F.col("rate"), F.col("seed"), F.col("draw")).alias("copies"))


def mixed(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), text: str = "text", source: str = "source") -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as it is taken."""
    rows = with_copies(docs, weights, text, source)
    return rows.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("row.*")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix with weights 1, 2, 3 takes of every document."""
    rows = with_copies(read_table(spark, data_dir, "documents"))
    return rows.select("row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")
