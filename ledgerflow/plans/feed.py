"""Loading of uploaded sales CSV files (stored one row per line).

``ingest_order_feed`` appends good rows to a sales table, quarantines bad lines
and records every loaded file in a ledger, so a rerun after a stop loads exactly
the files not yet recorded. Each run writes its rows under its own run folder and
only then appends its ledger entries; readers take rows from recorded runs only,
so a run that dies half-way leaves nothing visible and its files load again.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.sources import feed
from ledgerflow.sources.tables import SALES_FEED_SCHEMA, read_table, rows_so_far
from ledgerflow.sources.workspace import run_dir

_LEDGER_SCHEMA = "file_name string, run_id string"
_LINES_SCHEMA = ", ".join([
    "file_name string, line_no long, line string, reason string",
    *[f"{f.name} {f.dataType.simpleString()}" for f in SALES_FEED_SCHEMA.fields],
    "run_id string, kind string",
])


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_feed_text")


def order_feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploaded lines that fail parsing, each with the first rule it breaks."""
    return feed.rejected_lines(feed.classify_lines(_lines(spark, data_dir)))


def feed_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per uploaded file: lines, header flag, skipped, parsed and rejected counts."""
    return feed.file_summary(feed.classify_lines(_lines(spark, data_dir)))


class FeedLoader:
    """Loads uploaded files into ``target``: parsed lines under ``lines/``
    (partitioned by run and by kind, ``good`` or ``rejected``) and the
    ``_loaded_files`` ledger."""

    def __init__(self, spark: SparkSession, target: str):
        self.spark = spark
        self.target = target
        self.lines_dir = os.path.join(target, "lines")
        self.ledger_dir = os.path.join(target, "_loaded_files")

    def ledger(self) -> DataFrame:
        return rows_so_far(self.spark, self.ledger_dir, "parquet", _LEDGER_SCHEMA)

    def load(self, lines: DataFrame) -> int:
        """Load every file of ``lines`` not yet in the ledger; returns how many.

        The parsed lines of the run are written once (good rows and rejects side by
        side, split by a ``kind`` partition) before the run's ledger entries."""
        run_id = f"run-{uuid.uuid4().hex}"
        new = lines.join(self.ledger().select("file_name"), "file_name", "left_anti")
        files_dir = os.path.join(self.target, "_pending", run_id)
        new.select("file_name").distinct().write.mode("overwrite").parquet(files_dir)
        pending = self.spark.read.parquet(files_dir)
        count = pending.count()
        if count == 0:
            return 0
        classified = feed.classify_lines(lines.join(pending, "file_name", "left_semi"))
        (classified.filter(F.col("kind").isin("good", "rejected"))
         .select("file_name", "line_no", "line", "reason", *feed.FEED_COLUMNS, "kind")
         .write.mode("overwrite").partitionBy("kind")
         .parquet(os.path.join(self.lines_dir, f"run_id={run_id}")))
        pending.withColumn("run_id", F.lit(run_id)).write.mode("append").parquet(self.ledger_dir)
        return count

    def _committed(self, kind: str, columns: list[str]) -> DataFrame:
        runs = self.ledger().select("run_id").distinct()
        rows = rows_so_far(self.spark, self.lines_dir, "parquet", _LINES_SCHEMA)
        return rows.filter(F.col("kind") == kind).join(runs, "run_id", "left_semi").select(*columns)

    def sales(self) -> DataFrame:
        """Committed good rows, typed by the declared sales schema."""
        return self._committed("good", ["file_name", "line_no", *feed.FEED_COLUMNS])

    def rejects(self) -> DataFrame:
        """Committed rejected lines with the first rule each breaks."""
        return self._committed("rejected", ["file_name", "line_no", "line", "reason"])


def ingest_order_feed(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Load all uploaded files into a sales table and return its committed rows.

    The load runs twice: the second run finds every file in the ledger and loads
    nothing, as a restart after a completed load must.
    """
    loader = FeedLoader(spark, target or run_dir(spark, "ingest_order_feed"))
    lines = _lines(spark, data_dir)
    loader.load(lines)
    loader.load(lines)
    return loader.sales()
