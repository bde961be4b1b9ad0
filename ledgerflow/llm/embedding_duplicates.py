"""Near duplicates among embedding vectors, by product quantisation.

A coarse quantiser deals the vectors to inverted lists. What is left of a vector after
its list's centre is taken away is cut into subspaces, and each part coded by the nearest
of 256 centres. Pairs are searched within the lists, where vectors of other lists visit:
squared distances between a vector and the codes of a list are sums of table lookups, and
pairs that may be near by them are compared exactly, by cosine in double precision.

The lookups miss no pair: a code's distance from its own vector is stored and added to
the limit (triangle inequality). Only probing can. The vectors of a pair in two lists are
on two sides of the plane midway between the lists' centres, so one of them is at most
half their distance from it. A vector visits all lists whose plane is that near, or as
near as all but few directions of the pair's difference need. If both visit, the pair
counts in the list with the higher number.

Equal vectors are one vector with several copies from the start. Large lists are compared
in blocks, so a hot list is spread over many tasks.

Defined cases: vectors that are null, empty or zero, or hold null or non-finite components,
link with nothing, nor do vectors of different lengths with each other. Repeated rows link
to each other like other equal vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.common import broadcast_if_small, stored
from ledgerflow.llm.components import components
from ledgerflow.llm.jaccard_join import roots
from ledgerflow.sources.tables import read_table
from ledgerflow.sources.workspace import materialize

THRESHOLD = 0.9

#: Vectors per inverted list, about, and the most lists.
LIST_SIZE = 500
MOST_LISTS = 4096

#: Vectors, and bytes of them, on which the quantisers are fitted. Every vector is indexed.
SAMPLE = 1 << 16
SAMPLE_BYTES = 1 << 26

SUBSPACES = 8

#: How many standard deviations of a random direction a pair's difference may point
#: across the plane between two lists before the pair is missed.
PROBE_DEVIATIONS = 3.0

#: Vectors of a list in a block, vectors that are compared with them in one task, and how
#: many of these look up distances at a time.
BLOCK = 2048
QUERIES = 16384
ROWS = 256


def centres(x: np.ndarray, k: int, steps: int = 8) -> np.ndarray:
    """k-means centres of the rows of ``x``, from evenly spaced rows."""
    found = x[np.linspace(0, len(x) - 1, k).astype(int)]
    for _ in range(steps):
        own = nearest(x, found)
        order = np.argsort(own, kind="stable")
        full, first = np.unique(own[order], return_index=True)
        found = found.copy()
        found[full] = np.add.reduceat(x[order], first) / np.diff(first, append=len(x))[:, None]
    return found


def nearest(x: np.ndarray, found: np.ndarray) -> np.ndarray:
    return np.concatenate([distances(x[i:i + 4096], found).argmin(axis=1) for i in range(0, len(x), 4096)])


def distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of ``x`` from all rows of ``y``."""
    return np.maximum((x * x).sum(axis=1)[:, None] + (y * y).sum(axis=1) - 2 * (x @ y.T), 0)


class Quantiser:
    """Coarse centres and the codes' centres, fitted on unit vectors."""

    def __init__(self, sample: np.ndarray, lists: int):
        self.lists = centres(sample, min(lists, len(sample)))
        rest = self.parts(sample - self.lists[nearest(sample, self.lists)])
        self.codes = [centres(part, min(256, len(part))) for part in rest]
        self.between = np.sqrt(distances(self.lists, self.lists))

    def parts(self, x: np.ndarray) -> list[np.ndarray]:
        return np.array_split(x, min(SUBSPACES, x.shape[1]), axis=1)

    def encoded(self, x: np.ndarray, home: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The codes of each vector, and its distance from what they stand for."""
        parts = self.parts(x - self.lists[home])
        codes = [nearest(part, found) for part, found in zip(parts, self.codes)]
        error = sum(((part - found[code]) ** 2).sum(axis=1) for part, found, code in zip(parts, self.codes, codes))
        return np.stack(codes, axis=1).astype(np.uint8), np.sqrt(error)

    def visited(self, x: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The home list of each vector, and the vectors' numbers and the lists of all
        visits: to the other lists whose plane is within ``reach``."""
        to = distances(x, self.lists)
        home = to.argmin(axis=1)
        across = to - to[np.arange(len(x)), home][:, None] <= 2 * reach * self.between[home]
        across[np.arange(len(x)), home] = False
        return home, *np.nonzero(across)

    def lookups(self, x: np.ndarray, home: int, codes: np.ndarray) -> np.ndarray:
        """Squared distances of the rows of ``x`` from what the codes of a list stand for."""
        tables = [distances(part, found) for part, found in zip(self.parts(x - self.lists[home]), self.codes)]
        total = np.take(tables[0], codes[:, 0], axis=1)
        for i, table in enumerate(tables[1:], 1):
            total += np.take(table, codes[:, i], axis=1)
        return total


def units(column: pa.Array, kind: type = np.float64) -> np.ndarray:
    """Vectors of equal length as rows of length 1."""
    x = np.stack(column.to_numpy(zero_copy_only=False)).astype(np.float64)
    x /= np.abs(x).max(axis=1)[:, None]
    return (x / np.sqrt((x * x).sum(axis=1))[:, None]).astype(kind)


def usable(vector: str) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and one that isn't 0."""
    finite = F.forall(vector, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda v: v != 0), F.lit(False))


def _links(sets: DataFrame, dimension: int, n: int, threshold: float, list_size: int) -> DataFrame:
    """``set_id``, a ``root`` that it is connected with, and its ``links`` to other
    vectors, for the linked ones of ``sets``, which are ``n`` of one dimension."""
    spark = sets.sparkSession
    most = min(SAMPLE, max(256, SAMPLE_BYTES // (4 * dimension)))
    share = F.pmod(F.xxhash64("set_id"), F.lit(1 << 30)) <= int(min(1.0, most / n) * (1 << 30))
    sample = sets.where(share).select("set_id", "vector").orderBy("set_id").toArrow().combine_chunks()
    lists = max(1, min(MOST_LISTS, n // list_size, sample.num_rows // 16))
    shared = spark.sparkContext.broadcast(Quantiser(units(sample.column("vector").combine_chunks(), np.float32), lists))
    far = float(np.sqrt(2 - 2 * threshold))
    reach = far / 2 * min(1.0, PROBE_DEVIATIONS / np.sqrt(dimension))
    kind = sets.schema["vector"].dataType.simpleString()

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        quantiser = shared.value
        for batch in batches:
            for part in (batch.slice(at, 2048) for at in range(0, batch.num_rows, 2048)):
                x = units(part.column("vector"), np.float32)
                home, row, other = quantiser.visited(x, reach)
                codes, error = quantiser.encoded(x, home)
                bounds = np.searchsorted(row, np.arange(len(x) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(home.astype(np.int32)), pa.ListArray.from_arrays(pa.array(bounds), pa.array(other.astype(np.int32))),
                     pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error)],
                    [*part.schema.names, "home", "visits", "codes", "error"])

    placed = stored(sets.select("set_id", "copies", "vector").mapInArrow(
        assigned, f"set_id long, copies long, vector {kind}, home int, visits array<int>, codes binary, error float"), "vector_lists")
    everywhere = F.explode(F.concat(F.array("home"), "visits")).alias("list")
    own = F.count_if(F.col("list") == F.col("home"))
    sizes = placed.select("home", everywhere).groupBy("list").agg(F.ceil(own / BLOCK).alias("blocks"), F.ceil(F.count("*") / QUERIES).alias("rounds"))
    spread = placed.select("*", everywhere).join(F.broadcast(sizes), "list").where("blocks > 0")
    spread = spread.withColumns({"own_block": F.pmod(F.xxhash64("set_id", F.lit(7)), "blocks"), "own_round": F.pmod(F.xxhash64("set_id", F.lit(8)), "rounds")})
    asks = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: F.struct(b.alias("block"), F.col("own_round").alias("round")))
    is_asked = F.transform(F.sequence(F.lit(0), F.col("rounds") - 1), lambda r: F.struct(F.col("own_block").alias("block"), r.alias("round")))
    met = spread.select("*", F.inline(F.when(F.col("list") == F.col("home"), F.array_union(asks, is_asked)).otherwise(asks)))

    def compared(group: pa.Table) -> pa.Table:
        quantiser, group = shared.value, group.combine_chunks()
        this, block, round_ = (group.column(c)[0].as_py() for c in ("list", "block", "round"))
        ids, copies, home, error = (group.column(c).to_numpy() for c in ("set_id", "copies", "home", "error"))
        at = np.flatnonzero((home == this) & (group.column("own_block").to_numpy() == block))
        asking = np.flatnonzero(group.column("own_round").to_numpy() == round_)
        codes = np.frombuffer(b"".join(group.column("codes").take(pa.array(at)).to_pylist()), np.uint8).reshape(len(at), -1)
        limit = (far + error[at] + 1e-4) ** 2
        visits = group.column("visits").take(pa.array(at)).combine_chunks()
        guests = np.repeat(np.arange(len(at)), visits.value_lengths().to_numpy()) << 32 | visits.flatten().to_numpy()
        x = units(group.column("vector").combine_chunks())
        links, a, b = np.zeros(len(ids), np.int64), [], []
        for start in range(0, len(asking) if len(at) else 0, ROWS):
            rows = asking[start:start + ROWS]
            near = quantiser.lookups(x[rows].astype(np.float32), this, codes) <= limit
            near &= (home[rows, None] != this) | (ids[rows, None] < ids[at])
            rows, near = rows[near.any(axis=1)], near[near.any(axis=1)]
            columns = np.flatnonzero(near.any(axis=0))
            i, j = np.nonzero(near[:, columns] & (x[rows] @ x[at[columns]].T >= threshold))
            i, j = rows[i], columns[j]
            once = (home[i] <= this) | ~np.isin(j << 32 | home[i], guests)
            i, j = i[once], at[j[once]]
            links += np.bincount(i, copies[j], len(ids)).astype(np.int64) + np.bincount(j, copies[i], len(ids)).astype(np.int64)
            root = roots(len(ids), i, j)
            a.append(np.flatnonzero(root != np.arange(len(ids))))
            b.append(root[a[-1]])
        found = np.flatnonzero(links)
        root = roots(len(ids), np.concatenate(a), np.concatenate(b))[found] if len(found) else found
        return pa.table({"set_id": ids[found], "root": ids[root], "links": links[found]})

    return met.groupBy("list", "block", "round").applyInArrow(compared, "set_id long, root long, links long")


def vector_classes(vectors: DataFrame, vector: str = "embedding", vec_id: str = "vec_id", threshold: float = THRESHOLD,
                   list_size: int = LIST_SIZE) -> DataFrame:
    """Per row its id, ``n_links``, the number of other rows whose cosine with it is at
    least ``threshold``, and ``component_id``, the smallest id that links lead to."""
    column = F.col(f"`{vector}`")
    rows = vectors.select(F.col(f"`{vec_id}`").alias("vec_id"), column.alias("vector")).withColumn("usable", usable("vector"))
    keys = [F.xxhash64("vector").alias("key"), F.hash("vector").alias("key2")]
    sets = stored(rows.where("usable").select("vec_id", "vector", *keys).groupBy("key", "key2")
                  .agg(F.count("*").alias("copies"), F.min("vec_id").alias("least_id"), F.first("vector").alias("vector"))
                  .withColumn("set_id", F.monotonically_increasing_id()), "vector_sets")
    parts = [_links(sets.where(F.size("vector") == r["size"]), r["size"], r["count"], threshold, list_size)
             for r in sets.groupBy(F.size("vector").alias("size")).count().where("count > 1").collect()]
    found = sets.select("set_id", F.col("set_id").alias("root"), F.lit(0).cast("long").alias("links")).limit(0)
    for part in parts:
        found = found.unionByName(part)
    found = materialize(found)
    ties = components(found.select(F.col("set_id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("set_id").agg(F.sum("links").alias("links"))
    linked = (sets.drop("vector").join(links, "set_id", "left").join(ties.withColumnRenamed("node", "set_id"), "set_id", "left")
              .where("links > 0 or copies > 1").withColumn("root", F.coalesce("root", "set_id")))
    names = linked.groupBy("root").agg(F.min("least_id").alias("component_id"))
    linked = materialize(linked.join(names, "root").select("key", "key2", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    keyed = rows.select("vec_id", *(F.when(F.col("usable"), k).alias(n) for k, n in zip((F.xxhash64("vector"), F.hash("vector")), ("key", "key2"))))
    return keyed.join(broadcast_if_small(linked, 1_000_000), ["key", "key2"], "left").select(
        F.col("vec_id").alias(vec_id), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))


def duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and component of every embedding; the first of each component is kept."""
    found = vector_classes(read_table(spark, data_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
