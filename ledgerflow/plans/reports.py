"""The full sales report: every analysis table written in one run.

The raw feed is read against the declared all-nullable schema and reduced once
to the sales rollup (additive measures per label combination and month), which
is written and then serves every aggregate report. Only the two row-level
reports (high-value lines and the top line per category) read the feed again,
each with a pruned scan and no wide shuffle of whole rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.columns import ratio_half_up
from ledgerflow.operators import dashboard, ranking
from ledgerflow.operators import sales as ops
from ledgerflow.plans.sales import SALES_SUMMARY_SQL
from ledgerflow.sources.tables import read_table
from ledgerflow.sources.workspace import run_dir


def _avg(rollup_sum: str = "revenue", rollup_n: str = "revenue_n"):
    return ratio_half_up(F.sum(rollup_sum), F.sum(rollup_n), 2)


def report_tables(rollup: DataFrame) -> dict[str, DataFrame]:
    """The aggregate reports, each derived from the rollup with the same columns
    and order as the single-table queries."""
    by_channel = rollup.groupBy("channel").agg(
        F.sum("orders").alias("total_orders"), F.sum("revenue").alias("total_revenue"),
        _avg().alias("avg_revenue")).orderBy(F.desc("total_revenue"), "channel")
    by_category = rollup.groupBy("category").agg(
        F.sum("orders").alias("total_orders"), F.sum("units").alias("total_units_sold"),
        F.sum("revenue").alias("total_revenue"), _avg().alias("avg_order_value"),
        F.max("revenue_max").alias("max_single_order")).orderBy(F.desc("total_revenue"), "category")
    by_region = rollup.groupBy("region").agg(
        F.sum("orders").alias("orders"), F.sum("revenue").alias("total_revenue"),
        _avg().alias("avg_revenue")).orderBy(F.desc("total_revenue"), "region")
    monthly = rollup.groupBy(F.month("month_start").alias("month")).agg(
        F.sum("orders").alias("orders"), F.sum("revenue").alias("monthly_revenue")).orderBy("month")
    products = dashboard.product_totals_from(rollup)
    cat_region = rollup.groupBy("category", "region").agg(
        F.sum("orders").alias("orders"), F.sum("revenue").alias("total_revenue"),
        _avg().alias("avg_revenue")).orderBy("category", F.desc("total_revenue"), "region")
    return {
        "sales_by_channel": by_channel,
        "sales_by_category": by_category,
        "sales_by_region": by_region,
        "monthly_revenue": monthly,
        "product_totals": products,
        "top_products": ranking.top_products(products, 5),
        "category_region_sales": cat_region,
    }


def summary_from(rollup: DataFrame) -> DataFrame:
    return rollup.agg(
        F.coalesce(F.sum("rows"), F.lit(0).cast("long")).alias("total_orders"),
        F.sum("revenue").alias("total_revenue"),
        _avg().alias("avg_order_value"),
        F.max("revenue_max").alias("max_order_revenue"),
    )


def sales_report_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every sales analysis table under ``out_dir`` and return the overall
    summary row (rows, revenue, mean and largest line revenue)."""
    out = out_dir or run_dir(spark, "sales_report_run")
    lines = read_table(spark, data_dir, "order_lines")
    dashboard.sales_rollup(lines).write.mode("overwrite").parquet(os.path.join(out, "_rollup"))
    rollup = spark.read.parquet(os.path.join(out, "_rollup"))
    tables = report_tables(rollup)
    tables["high_value_orders"] = ops.high_value_orders(lines)
    tables["top_order_per_category"] = ranking.top_within(
        ops.with_revenue(lines).select("category", "product", "revenue"), "category", "revenue", 1)
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(os.path.join(out, name))
    return summary_from(rollup)


SALES_REPORT_RUN_SQL = SALES_SUMMARY_SQL
