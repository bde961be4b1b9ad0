"""Dashboard datasets and the job that refreshes them all.

Each query function takes ``(spark, data_dir)`` and derives its dataset from the
sales rollup of the raw order lines. ``dashboard_refresh`` writes the rollup once
and builds every dataset from the written copy, so the raw feed is scanned once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import dashboard as ops
from ledgerflow.operators import sales as sales_ops
from ledgerflow.operators import timeseries
from ledgerflow.plans.sql_parts import ORDER_DATE, REVENUE, big_sum, mean_half_up, ratio_half_up
from ledgerflow.sources.tables import read_table
from ledgerflow.sources.workspace import materialize, run_dir


def _rollup(spark: SparkSession, data_dir: str, keys: list[str]) -> DataFrame:
    """A narrow rollup of the raw feed, computed once and read by every branch."""
    return materialize(ops.sales_rollup(read_table(spark, data_dir, "order_lines"), keys))


def kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures: revenue, rows, regions, mean line revenue, top category."""
    return ops.kpi_cards(_rollup(spark, data_dir, ["category", "region"]))


KPI_CARDS_SQL = f"""
SELECT {big_sum(REVENUE)} AS total_revenue, count(*) AS total_orders,
       count(DISTINCT region) AS region_count, {mean_half_up(REVENUE)} AS avg_order_value,
       (SELECT category FROM order_lines WHERE category IS NOT NULL GROUP BY category
        ORDER BY sum({REVENUE}) DESC NULLS LAST, category LIMIT 1) AS top_category
FROM order_lines
"""


def quarter_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per quarter against the quarter before, in percent."""
    return timeseries.quarter_growth(read_table(spark, data_dir, "order_lines"))


QUARTER_GROWTH_SQL = f"""
WITH q AS (
  SELECT date_trunc('quarter', d)::DATE AS quarter_start, {big_sum('r')} AS revenue
  FROM (SELECT {ORDER_DATE} AS d, {REVENUE} AS r FROM order_lines) WHERE d IS NOT NULL GROUP BY 1
)
SELECT a.quarter_start, a.revenue, b.revenue AS prev_revenue,
       {ratio_half_up('(a.revenue - b.revenue) * 100', 'b.revenue', 1)} AS growth_pct
FROM q a LEFT JOIN q b ON b.quarter_start = (a.quarter_start - INTERVAL 3 MONTH)::DATE
ORDER BY 1
"""


def monthly_series(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Twelve monthly revenue points of one year for the line chart."""
    return timeseries.monthly_series(read_table(spark, data_dir, "order_lines"), year)


MONTHLY_SERIES_SQL = f"""
WITH m AS (
  SELECT CAST(month(d) AS INTEGER) AS position, {big_sum('r')} AS v
  FROM (SELECT {ORDER_DATE} AS d, {REVENUE} AS r FROM order_lines) WHERE year(d) = 2024 GROUP BY 1
)
SELECT CAST(p.position AS INTEGER) AS position,
       ['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'][p.position] AS label,
       coalesce(m.v, 0) AS value
FROM (SELECT unnest(range(1, 13)) AS position) p LEFT JOIN m ON m.position = p.position
ORDER BY 1
"""


def category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.category_distribution(_rollup(spark, data_dir, ["category"]))


def _positioned_sql(label: str, value_sql: str, share: bool) -> str:
    share_col = f", {ratio_half_up('value * 100', 'sum(value) OVER ()', 1)} AS share_pct" if share else ""
    return f"""
SELECT CAST(row_number() OVER (ORDER BY value DESC, label NULLS FIRST) AS INTEGER) AS position,
       label, value{share_col}
FROM (SELECT {label} AS label, {value_sql} AS value FROM order_lines GROUP BY 1)
ORDER BY 1
"""


CATEGORY_DISTRIBUTION_SQL = _positioned_sql("category", f"coalesce({big_sum(REVENUE)}, 0)", True)


def region_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.region_series(_rollup(spark, data_dir, ["region"]))


REGION_SERIES_SQL = _positioned_sql("region", f"coalesce({big_sum(REVENUE)}, 0)", False)


def channel_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.channel_split(_rollup(spark, data_dir, ["channel"]))


CHANNEL_SPLIT_SQL = _positioned_sql(
    "CASE WHEN channel = 'Store' THEN 'In-Store' ELSE channel END", "count(order_id)", True)


def product_revenue_share(spark: SparkSession, data_dir: str, k: int = 6) -> DataFrame:
    return ops.product_revenue_share(_rollup(spark, data_dir, ["product", "category"]), k)


PRODUCT_REVENUE_SHARE_SQL = f"""
SELECT product, category, total_units, total_revenue,
       {ratio_half_up('total_revenue * 100', f'(SELECT {big_sum(REVENUE)} FROM order_lines)', 1)} AS share_pct
FROM (SELECT product, category, {big_sum('quantity')} AS total_units, {big_sum(REVENUE)} AS total_revenue
      FROM order_lines GROUP BY 1, 2
      ORDER BY total_revenue DESC NULLS LAST, product NULLS FIRST, category NULLS FIRST LIMIT 6)
"""


def money_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    per_category = sales_ops.sales_by_category(read_table(spark, data_dir, "order_lines"))
    return ops.money_labels(per_category)


def _indian_sql(digits: str) -> str:
    """Indian grouping of a digit string: last three digits, then pairs."""
    head = f"substr({digits}, 1, length({digits}) - 3)"
    tail = f"substr({digits}, length({digits}) - 2)"
    pairs = f"reverse(rtrim(regexp_replace(reverse({head}), '(\\d\\d)', '\\1,', 'g'), ','))"
    return f"(CASE WHEN length({digits}) <= 3 THEN {digits} ELSE concat({pairs}, ',', {tail}) END)"


def _labels_sql() -> str:
    v = "total_revenue"
    mag = f"abs(CAST({v} AS HUGEINT))"
    digits = f"CAST({mag} AS VARCHAR)"
    sign = f"CASE WHEN {v} < 0 THEN '-' ELSE '' END"
    lakh = f"printf('%.1f', {ratio_half_up(mag, '100000', 1)})"
    thousands = f"regexp_replace(printf('%.1f', {ratio_half_up(mag, '1000', 1)}), '\\.0$', '')"
    western = f"format('{{:,}}', CAST({mag} AS BIGINT))"

    def lab(body: str) -> str:
        return f"CASE WHEN {v} IS NULL THEN NULL ELSE concat({sign}, '₹', {body}) END"

    return f"""
SELECT category, total_revenue,
       {lab(f"{lakh}, 'L'")} AS lakh,
       {lab(f"{thousands}, 'K'")} AS thousands,
       {lab(_indian_sql(digits))} AS indian,
       {lab(western)} AS western
FROM (SELECT category, {big_sum(REVENUE)} AS total_revenue FROM order_lines GROUP BY category)
"""


MONEY_LABELS_SQL = _labels_sql()


def dashboard_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild every dashboard dataset and return the KPI card row with the growth
    figure of the latest quarter.

    The rollup of the raw feed is written once; each dataset is then computed from
    that written copy and saved under ``out_dir``.
    """
    out = out_dir or run_dir(spark, "dashboard_refresh")
    ops.sales_rollup(read_table(spark, data_dir, "order_lines")).write.mode("overwrite") \
        .parquet(os.path.join(out, "sales_rollup"))
    rollup = spark.read.parquet(os.path.join(out, "sales_rollup"))

    for name, df in ops.datasets(rollup).items():
        df.write.mode("overwrite").parquet(os.path.join(out, name))
    written_growth = spark.read.parquet(os.path.join(out, "quarter_growth"))
    last = written_growth.agg(F.max_by("growth_pct", "quarter_start")).scalar()
    return ops.kpi_cards(rollup).withColumn("growth_pct", last)


DASHBOARD_REFRESH_SQL = f"""
SELECT k.*, (SELECT growth_pct FROM ({QUARTER_GROWTH_SQL}) ORDER BY quarter_start DESC LIMIT 1) AS growth_pct
FROM ({KPI_CARDS_SQL}) k
"""
