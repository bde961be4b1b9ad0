"""Dashboard figures that stay right while order lines arrive and are restated."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.columns import revenue, strict_date
from ledgerflow.operators.dashboard import ROLLUP_KEYS, datasets, kpi_cards
from ledgerflow.operators.quality import latest_per_key
from ledgerflow.plans.current import ORDER_LINE_KEYS, current_lines_table
from ledgerflow.sources.snapshots import VersionedTable
from ledgerflow.sources.tables import literal_rows
from ledgerflow.sources.workspace import materialize
from ledgerflow.streaming.feed_streams import arrivals, run_until_caught_up

_MEASURES = ["rows", "orders", "units", "units_n", "revenue", "revenue_n"]


def _measures(lines: DataFrame, sign: int) -> DataFrame:
    """Additive figures per label combination and month, to add or (``sign`` -1) take away."""
    units, value = F.col("quantity").cast("long"), revenue()
    sums = [F.count("*"), F.count("order_id"), F.sum(units), F.count(units), F.sum(value), F.count(value)]
    return (lines.withColumn("month_start", F.trunc(strict_date("order_date"), "month")).groupBy(*ROLLUP_KEYS)
            .agg(*((sign * F.coalesce(s, F.lit(0))).alias(name) for s, name in zip(sums, _MEASURES))))


class LiveDashboard:
    """Keeps a rollup of the current order lines and the dashboard's datasets.

    For each micro-batch, the lines that it restates are looked up in the table of current
    lines. Their old figures are taken from the rollup and the new ones added, so a batch
    costs no scan of the history beyond that lookup. The rollup is committed before the
    table, both under the batch's id: a batch replayed after a stop at any point repeats
    only what it hadn't committed."""

    def __init__(self, spark: SparkSession, landing_dir: str, state_dir: str):
        self.spark, self.landing, self.state = spark, landing_dir, state_dir
        self.lines = current_lines_table(spark, os.path.join(state_dir, "current"))
        self.rollup = VersionedTable(spark, os.path.join(state_dir, "rollup"))

    def _corrected(self, latest: DataFrame, rollup: DataFrame | None) -> DataFrame:
        held = self.lines.read()
        change = _measures(latest, 1)
        if held is not None:
            old = materialize(held.join(latest.select(*ORDER_LINE_KEYS), ORDER_LINE_KEYS, "left_semi").select(*latest.columns))
            now = latest_per_key(old.unionByName(latest), ORDER_LINE_KEYS, "ingested_at")
            change = _measures(now, 1).unionByName(_measures(old, -1))
        both = change if rollup is None else rollup.unionByName(change)
        return both.groupBy(*ROLLUP_KEYS).agg(*(F.sum(m).alias(m) for m in _MEASURES)).where("rows <> 0")

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        latest = materialize(latest_per_key(batch, ORDER_LINE_KEYS, "ingested_at"))
        self.rollup.update(lambda rollup: self._corrected(latest, rollup), str(batch_id))
        self.lines.merge(latest, str(batch_id), one_per_key=True)
        rollup = self._shown()
        for name, df in {"kpi_cards": kpi_cards(rollup), **datasets(rollup)}.items():
            df.write.mode("overwrite").parquet(os.path.join(self._datasets(), name))

    def run(self) -> None:
        run_until_caught_up(arrivals(self.spark, self.landing), os.path.join(self.state, "_checkpoint"), self._on_batch)

    def _datasets(self) -> str:
        return os.path.join(self.state, "datasets", f"batch={self.rollup.log.entries()[-1].batch_id}")

    def _shown(self) -> DataFrame:
        """The rollup as the datasets read it: sums without any value are null."""
        return self.rollup.read().withColumns({m: F.when(F.col(f"{m}_n") > 0, F.col(m)) for m in ("units", "revenue")})

    def dataset(self, name: str) -> DataFrame:
        """One of the datasets, as of the last batch."""
        return self.spark.read.parquet(os.path.join(self._datasets(), name))

    def read(self) -> DataFrame:
        """Current lines and their revenue per month, category, region and channel."""
        rollup = self.rollup.read()
        if rollup is None:
            return literal_rows(self.spark, [], "month date, category string, region string, channel string, lines long, revenue long")
        return rollup.groupBy(F.col("month_start").alias("month"), "category", "region", "channel").agg(
            F.sum("rows").alias("lines"), F.sum("revenue").alias("revenue"))
