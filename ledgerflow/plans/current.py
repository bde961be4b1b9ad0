"""Batch jobs that maintain tables from the raw order line feed.

* ``upsert_current_order_lines`` merges the feed into the current-version table.
* ``clean_order_lines`` writes the clean sales table and quarantines the current
  lines it drops.
* ``quarantine_order_lines`` splits raw lines into valid rows and a quarantine.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.columns import revenue
from ledgerflow.operators import quality
from ledgerflow.plans.analytics import CURRENT_LINES_SQL
from ledgerflow.plans.sql_parts import ORDER_DATE, REVENUE
from ledgerflow.sources.snapshots import LatestVersionTable
from ledgerflow.sources.tables import read_table
from ledgerflow.sources.workspace import run_dir

ORDER_LINE_KEYS = ["order_id", "line_no"]


def current_lines_table(spark: SparkSession, root: str) -> LatestVersionTable:
    """The current-version order line table kept under ``root``."""
    return LatestVersionTable(spark, root, ORDER_LINE_KEYS, "ingested_at")


def merge_current(table: LatestVersionTable, batch: DataFrame, batch_id: str) -> bool:
    """Merge a batch of raw lines into the current-version table; newer arrivals
    replace older ones and a batch id already merged is skipped."""
    return table.merge(batch, batch_id)


def upsert_current_order_lines(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge the whole feed into a current-version table and return the table.
    Merging the same feed again (a rerun) leaves it unchanged."""
    table = current_lines_table(spark, table_dir or run_dir(spark, "current_order_lines"))
    lines = read_table(spark, data_dir, "order_lines")
    merge_current(table, lines, "full-feed")
    merge_current(table, lines, "full-feed")
    return table.read()


UPSERT_CURRENT_ORDER_LINES_SQL = f"SELECT * FROM {CURRENT_LINES_SQL}"


def clean_order_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean, current, validated and enriched sales table and a
    quarantine of the current lines it drops; return the clean table.

    Both outputs come from one write partitioned by ``status`` (``clean`` or
    ``quarantine``), so the current lines are computed once."""
    out = out_dir or run_dir(spark, "clean_order_lines")
    lines = read_table(spark, data_dir, "order_lines")
    catalog = read_table(spark, data_dir, "product_catalog")
    current = quality.latest_per_key(lines, ORDER_LINE_KEYS, "ingested_at")
    flagged = quality.flag_clean_order_lines(current, catalog)
    status = F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    enriched = (flagged.withColumn("revenue", F.when(F.col("reason").isNull(), revenue()))
                .withColumn("month", F.when(F.col("reason").isNull(), F.month("order_date")))
                .withColumn("status", status))
    enriched.write.mode("overwrite").partitionBy("status").parquet(out)
    return _part(spark, out, enriched, "clean").select(*quality.CLEAN_ORDER)


def written_part(spark: SparkSession, folder: str, status: str) -> DataFrame:
    """One ``status`` partition (``clean``/``quarantine`` or ``valid``/``quarantine``)
    of a table written by :func:`clean_order_lines` or :func:`quarantine_order_lines`."""
    return spark.read.parquet(folder).filter(F.col("status") == status).drop("status")


def _part(spark: SparkSession, folder: str, written: DataFrame, status: str) -> DataFrame:
    """One ``status`` partition of a table written by this module (empty if the
    partition has no rows); the filter prunes the other partitions' files."""
    return (spark.read.schema(written.schema).parquet(folder)
            .filter(F.col("status") == status).drop("status"))


_TRIM = "'^[ \\t\\r\\n\\x{00A0}]+|[ \\t\\r\\n\\x{00A0}]+$'"


def _canon(col: str, labels: str) -> str:
    key = f"lower(regexp_replace({col}, {_TRIM}, '', 'g'))"
    return f"(SELECT l FROM (SELECT unnest({labels}) AS l) WHERE lower(l) = {key} LIMIT 1)"


CLEAN_ORDER_LINES_SQL = f"""
WITH cur AS {CURRENT_LINES_SQL},
cats AS (SELECT DISTINCT category AS l FROM product_catalog),
c AS (
  SELECT order_id, line_no, customer_id, product_id,
         (SELECT l FROM cats WHERE lower(l) = lower(regexp_replace(cur.category, {_TRIM}, '', 'g'))) AS category,
         product, price, quantity, {_canon('cur.region', "['North', 'South', 'East', 'West']")} AS region,
         {ORDER_DATE.replace('order_date', 'cur.order_date')} AS order_date,
         {_canon('cur.channel', "['Online', 'Store']")} AS channel, ingested_at
  FROM cur
)
SELECT order_id, line_no, customer_id, product_id, category, product, price, quantity, region, order_date,
       channel, ingested_at, {REVENUE} AS revenue, CAST(month(order_date) AS INTEGER) AS month
FROM c
WHERE order_date IS NOT NULL AND price IS NOT NULL AND price >= 0 AND quantity IS NOT NULL AND quantity <> 0
  AND channel IS NOT NULL AND region IS NOT NULL
"""


def quarantine_order_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split raw lines into ``status=valid`` and ``status=quarantine`` (with the
    first broken rule) under ``out_dir``; return the quarantine.

    Each part is written by itself, as the lines are read: one write for both would
    first sort them by status in memory."""
    out = out_dir or run_dir(spark, "invalid_order_lines")
    flagged = quality.flag_invalid_order_lines(read_table(spark, data_dir, "order_lines"))
    for status, rows in (("valid", flagged.where("reason is null")), ("quarantine", flagged.where("reason is not null"))):
        rows.write.mode("overwrite").parquet(os.path.join(out, f"status={status}"))
    return _part(spark, out, flagged.withColumn("status", F.lit("")), "quarantine")
