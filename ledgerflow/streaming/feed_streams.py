"""Structured Streaming jobs over the arriving order line feed.

Arrivals are Parquet files landing in a folder, read with a file stream source
against the declared schema. Every job keeps its progress in a checkpoint under
its state folder and can be stopped and started again at any point:

* Exact repeats (re-deliveries) are dropped by comparing each micro-batch with the
  stored hashes of earlier rows that arrived in the same months. Files may land in any
  order.
* Each micro-batch is reduced to a small aggregate and merged into a result table
  that commits one snapshot per batch id. A batch replayed after a restart finds
  its id already committed and is skipped, so nothing is lost or counted twice.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.columns import revenue, strict_date
from ledgerflow.operators.sales import LATE_AFTER_MICROS, lateness_micros
from ledgerflow.plans.current import current_lines_table, merge_current
from ledgerflow.sources.snapshots import VersionedTable
from ledgerflow.sources.tables import ORDER_LINES_SCHEMA, literal_rows

#: Orders with consecutive ids share a part of the stored order ids. A batch mostly holds
#: recent orders, so it reads and writes few of the parts.
ORDERS_PER_PART = 1_000_000
ORDER_PARTS = 1024

#: Landed files per micro-batch, so that a backlog is worked off in bounded steps.
FILES_PER_BATCH = 1000


def arrivals(spark: SparkSession, landing_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Streaming DataFrame of order lines landing as Parquet files in ``landing_dir``."""
    return (spark.readStream.schema(ORDER_LINES_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing_dir))


class SeenKeys:
    """The rows that brought new keys, stored with hashes of those keys.

    Unlike a watermark, this forgets nothing: a first delivery counts however late
    its file lands. Rows are split by ``part``, so a batch reads only the parts that
    its own rows belong to, and of those only the hashes. A replayed batch ignores
    what it stored itself."""

    def __init__(self, spark: SparkSession, root: str, keys: list[str], part: Column):
        self.spark, self.root, self.keys, self.part = spark, root, keys, part

    def new(self, batch: DataFrame, batch_id: int, *columns: str | Column) -> DataFrame:
        """The rows of ``batch`` whose keys are new, one for each key. They are found
        once and read from where they are stored, however often the caller uses them.

        Only ``columns`` (default: the keys) are moved and stored beside the hashes.
        They must follow from the keys, so that rows with equal keys are equal."""
        rows = self._unseen(batch, batch_id, *(columns or self.keys))
        folder = os.path.join(self.root, f"batch={batch_id}")
        rows.write.mode("overwrite").partitionBy("_part").parquet(folder)
        return self.spark.read.schema(rows.schema).parquet(folder).drop("_part", "_a", "_b")

    def _unseen(self, batch: DataFrame, batch_id: int, *columns: str | Column) -> DataFrame:
        """The new rows with the part and hashes of their keys. The batch is dealt out by
        these in ranges, together with the hashes stored before: rows move once, equal
        keys meet in one task, and a part is written to one file, or to several if large."""
        values = [v for c in self.keys for v in (F.col(c), F.col(c).isNull())]
        part = F.coalesce(self.part.cast("string"), F.lit("none")).alias("_part")
        key = ["_part", "_a", "_b"]
        rows = batch.select(part, F.xxhash64(*values).alias("_a"), F.xxhash64(F.lit(1), *values).alias("_b"), F.struct(*columns).alias("_row"))
        if batch_id:
            parts = F.broadcast(batch.select(part).distinct())
            seen = (self.spark.read.schema("_a long, _b long, batch long, _part string").parquet(self.root)
                    .filter(F.col("batch") < batch_id).join(parts, "_part", "left_semi").select(*key))
            rows = rows.unionByName(seen, allowMissingColumns=True)
        found = rows.repartitionByRange(*key).groupBy(*key).agg(F.first("_row").alias("_row"), F.max(F.isnull("_row")).alias("_seen"))
        return found.filter(~F.col("_seen")).select(*key, "_row.*")


def distinct_arrivals(spark: SparkSession, state_dir: str) -> SeenKeys:
    """Exact repeats (re-deliveries) carry the same ``ingested_at`` as the original,
    so each batch is compared with what arrived in the same months."""
    return SeenKeys(spark, os.path.join(state_dir, "seen_rows"), ORDER_LINES_SCHEMA.names,
                    F.trunc(F.to_date("ingested_at"), "month"))


def run_until_caught_up(stream: DataFrame, checkpoint: str, on_batch: Callable[[DataFrame, int], None]) -> None:
    """Process everything that has landed, one micro-batch at a time, then stop."""
    query = (stream.writeStream
             .option("checkpointLocation", checkpoint)
             .foreachBatch(on_batch)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


class SummedTable:
    """A result table of additive measures per key, merged batch by batch."""

    def __init__(self, spark: SparkSession, root: str, keys: list[str], sums: list[str],
                 maxes: list[str] | None = None):
        self.table = VersionedTable(spark, root)
        self.keys, self.sums, self.maxes = keys, sums, maxes or []

    def merge(self, part: DataFrame, batch_id: int) -> None:
        aggs = [F.sum(c).alias(c) for c in self.sums] + [F.max(c).alias(c) for c in self.maxes]

        def add(current: DataFrame | None) -> DataFrame:
            combined = part if current is None else current.unionByName(part)
            return combined.groupBy(*self.keys).agg(*aggs) if self.keys else combined.agg(*aggs)

        self.table.update(add, str(batch_id))

    def read(self) -> DataFrame | None:
        return self.table.read()


def _daily(batch: DataFrame) -> DataFrame:
    zero = F.lit(0).cast("long")
    dated = batch.withColumn("order_day", strict_date("order_date")).filter(F.col("order_day").isNotNull())
    return dated.groupBy("order_day", "channel").agg(
        F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum(revenue()), zero).alias("revenue"))


class DailyRevenueStream:
    """Daily revenue per channel over distinct arrivals with a valid order date.

    With ``late_after_micros`` set, rows arriving later than that after the start
    of their order day are diverted to a late-row table instead of being counted.
    """

    def __init__(self, spark: SparkSession, landing_dir: str, state_dir: str,
                 late_after_micros: int | None = None):
        self.spark, self.landing, self.state = spark, landing_dir, state_dir
        self.late_after = late_after_micros
        self.result = SummedTable(spark, os.path.join(state_dir, "daily"), ["order_day", "channel"],
                                  ["lines", "revenue"])
        self.late_dir = os.path.join(state_dir, "late_rows")
        self.seen = distinct_arrivals(spark, state_dir)

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        counted = ["order_date", "channel", "price", "quantity"]
        if self.late_after is None:
            self.result.merge(_daily(self.seen.new(batch, batch_id, *counted)), batch_id)
            return
        # Late rows are diverted as they arrived; of the others only the counted columns are needed.
        late = lateness_micros(strict_date("order_date"), F.col("ingested_at")) > self.late_after
        new = self.seen.new(batch, batch_id, *counted, F.when(late, F.struct(*batch.columns)).alias("late"))
        new.filter("late is not null").select("late.*").write.mode("overwrite").parquet(os.path.join(self.late_dir, f"batch={batch_id}"))
        self.result.merge(_daily(new.filter("late is null")), batch_id)

    def run(self) -> None:
        run_until_caught_up(arrivals(self.spark, self.landing), os.path.join(self.state, "_checkpoint"),
                            self._on_batch)

    def read(self) -> DataFrame:
        out = self.result.read()
        if out is None:
            return literal_rows(self.spark, [], "order_day date, channel string, lines long, revenue long")
        return out.select("order_day", "channel", "lines", "revenue")

    def late_rows(self) -> DataFrame:
        return self.spark.read.parquet(self.late_dir).drop("batch")


def daily_revenue_stream(spark, landing_dir, state_dir) -> DailyRevenueStream:
    return DailyRevenueStream(spark, landing_dir, state_dir)


def daily_revenue_on_time_stream(spark, landing_dir, state_dir,
                                 late_after_micros: int = LATE_AFTER_MICROS) -> DailyRevenueStream:
    return DailyRevenueStream(spark, landing_dir, state_dir, late_after_micros)


class HourlyIngestStream:
    """Records and revenue per hour of arrival, repeats included."""

    def __init__(self, spark: SparkSession, landing_dir: str, state_dir: str):
        self.spark, self.landing, self.state = spark, landing_dir, state_dir
        self.result = SummedTable(spark, os.path.join(state_dir, "hourly"), ["window_start"],
                                  ["records", "revenue"])

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        zero = F.lit(0).cast("long")
        part = batch.groupBy(F.window("ingested_at", "1 hour").start.alias("window_start")).agg(
            F.count(F.lit(1)).alias("records"), F.coalesce(F.sum(revenue()), zero).alias("revenue"))
        self.result.merge(part, batch_id)

    def run(self) -> None:
        run_until_caught_up(arrivals(self.spark, self.landing), os.path.join(self.state, "_checkpoint"),
                            self._on_batch)

    def read(self) -> DataFrame:
        out = self.result.read()
        if out is None:
            return literal_rows(self.spark, [], "window_start timestamp_ntz, records long, revenue long")
        return out.select("window_start", "records", "revenue")


class KpiTotalsStream:
    """Running totals over distinct arrivals: records, distinct orders, revenue and
    the latest arrival time.

    Distinct orders need all order ids so far (an order's lines arrive over months);
    they are stored as hashes, in parts by id, and each new id counts once.
    """

    def __init__(self, spark: SparkSession, landing_dir: str, state_dir: str):
        self.spark, self.landing, self.state = spark, landing_dir, state_dir
        self.totals = SummedTable(spark, os.path.join(state_dir, "totals"), [], ["records", "revenue"],
                                  ["last_ingested_at"])
        self.orders = SummedTable(spark, os.path.join(state_dir, "orders"), [], ["orders"])

        self.seen = distinct_arrivals(spark, state_dir)
        self.seen_orders = SeenKeys(spark, os.path.join(state_dir, "seen_orders"), ["order_id"],
                                    F.pmod(F.floor(F.col("order_id") / ORDERS_PER_PART), F.lit(ORDER_PARTS)))

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        rows = self.seen.new(batch, batch_id, "price", "quantity", "ingested_at")
        part = rows.agg(F.count(F.lit(1)).alias("records"),
                        F.coalesce(F.sum(revenue()), F.lit(0).cast("long")).alias("revenue"),
                        F.max("ingested_at").alias("last_ingested_at"))
        self.totals.merge(part, batch_id)
        orders = self.seen_orders.new(batch.filter(F.col("order_id").isNotNull()).select("order_id"), batch_id)
        self.orders.merge(orders.agg(F.count(F.lit(1)).alias("orders")), batch_id)

    def run(self) -> None:
        run_until_caught_up(arrivals(self.spark, self.landing), os.path.join(self.state, "_checkpoint"),
                            self._on_batch)

    def read(self) -> DataFrame:
        totals, orders = self.totals.read(), self.orders.read()
        if totals is None:
            return literal_rows(self.spark, [(0, 0, 0, None)],
                                "records long, orders long, revenue long, last_ingested_at timestamp_ntz")
        n_orders = orders.agg(F.sum("orders")).scalar() if orders is not None else F.lit(0).cast("long")
        return totals.select(
            F.coalesce(F.col("records"), F.lit(0).cast("long")).alias("records"),
            F.coalesce(n_orders, F.lit(0).cast("long")).alias("orders"),
            F.coalesce(F.col("revenue"), F.lit(0).cast("long")).alias("revenue"),
            "last_ingested_at")


class UpsertStream:
    """Keeps the current-version order line table up to date from arrivals."""

    def __init__(self, spark: SparkSession, landing_dir: str, state_dir: str):
        self.spark, self.landing, self.state = spark, landing_dir, state_dir
        self.table = current_lines_table(spark, os.path.join(state_dir, "current"))

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        merge_current(self.table, batch, str(batch_id))

    def run(self) -> None:
        run_until_caught_up(arrivals(self.spark, self.landing), os.path.join(self.state, "_checkpoint"),
                            self._on_batch)

    def read(self) -> DataFrame:
        out = self.table.read()
        return out if out is not None else literal_rows(self.spark, [], ORDER_LINES_SCHEMA)


class IncrementalCopy:
    """Copies arrivals into a target Parquet table exactly once.

    The file sink records each committed batch in its own log; readers of the
    target see only committed files, and a restart resumes after the last commit.
    """

    def __init__(self, spark: SparkSession, landing_dir: str, state_dir: str):
        self.spark, self.landing, self.state = spark, landing_dir, state_dir
        self.target = os.path.join(state_dir, "target")

    def run(self) -> None:
        query = (arrivals(self.spark, self.landing).writeStream
                 .format("parquet")
                 .option("path", self.target)
                 .option("checkpointLocation", os.path.join(self.state, "_checkpoint"))
                 .trigger(availableNow=True)
                 .start())
        query.awaitTermination()

    def read(self) -> DataFrame:
        return self.spark.read.schema(ORDER_LINES_SCHEMA).parquet(self.target)
