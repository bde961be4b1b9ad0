"""Sales analysis jobs over the raw order line feed.

Each function takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns a lazy DataFrame. Every raw row counts as stored:
repeats and restatements included, labels grouped exactly as stored, null its
own group. The ``*_SQL`` constants state the same results in DuckDB SQL over
views named after the raw tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import quality, ranking
from ledgerflow.operators.cleaning import null_profile
from ledgerflow.operators import sales as ops
from ledgerflow.plans.sql_parts import ORDER_DATE, REVENUE, big_sum, mean_half_up, ratio_half_up
from ledgerflow.sources.tables import read_table


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_lines")


def enrich_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line with revenue, the strictly parsed order date and its month."""
    return ops.enrich_order_lines(order_lines(spark, data_dir))


ENRICH_ORDER_LINES_SQL = f"""
SELECT order_id, line_no, customer_id, product_id, category, product, price, quantity,
       region, channel, ingested_at, {ORDER_DATE} AS order_date, {REVENUE} AS revenue,
       CAST(month({ORDER_DATE}) AS INTEGER) AS month
FROM order_lines
"""


def order_lines_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count of every column of the raw feed, in one row (blank text is not null)."""
    return null_profile(order_lines(spark, data_dir))


ORDER_LINES_NULL_PROFILE_SQL = "SELECT " + ", ".join(
    f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in (
        "order_id", "line_no", "customer_id", "product_id", "category", "product", "price", "quantity",
        "region", "order_date", "channel", "ingested_at")) + " FROM order_lines"


def high_value_orders(spark: SparkSession, data_dir: str, threshold: int = 50000) -> DataFrame:
    """Lines with revenue strictly above the threshold, largest first."""
    return ops.high_value_orders(order_lines(spark, data_dir), threshold)


HIGH_VALUE_ORDERS_SQL = f"""
SELECT order_id, category, product, price, quantity, {REVENUE} AS revenue
FROM order_lines WHERE {REVENUE} > 50000
ORDER BY revenue DESC, order_id NULLS FIRST, category NULLS FIRST, product NULLS FIRST,
         price NULLS FIRST, quantity NULLS FIRST
"""


def sales_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.sales_by_channel(order_lines(spark, data_dir))


SALES_BY_CHANNEL_SQL = f"""
SELECT channel, count(order_id) AS total_orders, {big_sum(REVENUE)} AS total_revenue,
       {mean_half_up(REVENUE)} AS avg_revenue
FROM order_lines GROUP BY channel
ORDER BY total_revenue DESC NULLS LAST, channel NULLS FIRST
"""


def sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.sales_by_category(order_lines(spark, data_dir))


SALES_BY_CATEGORY_SQL = f"""
SELECT category, count(order_id) AS total_orders, {big_sum('quantity')} AS total_units_sold,
       {big_sum(REVENUE)} AS total_revenue, {mean_half_up(REVENUE)} AS avg_order_value,
       max({REVENUE}) AS max_single_order
FROM order_lines GROUP BY category
ORDER BY total_revenue DESC NULLS LAST, category NULLS FIRST
"""


def sales_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.sales_by_region(order_lines(spark, data_dir))


SALES_BY_REGION_SQL = f"""
SELECT region, count(order_id) AS orders, {big_sum(REVENUE)} AS total_revenue,
       {mean_half_up(REVENUE)} AS avg_revenue
FROM order_lines GROUP BY region
ORDER BY total_revenue DESC NULLS LAST, region NULLS FIRST
"""


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months of the year with all years pooled; undated rows form a null month."""
    return ops.monthly_revenue(order_lines(spark, data_dir))


MONTHLY_REVENUE_SQL = f"""
SELECT CAST(month({ORDER_DATE}) AS INTEGER) AS month, count(order_id) AS orders,
       {big_sum(REVENUE)} AS monthly_revenue
FROM order_lines GROUP BY 1 ORDER BY 1 NULLS FIRST
"""


def monthly_revenue_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.monthly_revenue(order_lines(spark, data_dir), by_year=True)


MONTHLY_REVENUE_BY_YEAR_SQL = f"""
SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       count(order_id) AS orders, {big_sum(REVENUE)} AS monthly_revenue
FROM (SELECT *, {ORDER_DATE} AS d FROM order_lines) WHERE d IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2
"""


def product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.product_totals(order_lines(spark, data_dir))


PRODUCT_TOTALS_SQL = f"""
SELECT product, category, {big_sum('quantity')} AS total_units, {big_sum(REVENUE)} AS total_revenue
FROM order_lines GROUP BY product, category
"""


def top_products(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k product and category pairs with the highest revenue."""
    return ranking.top_products(product_totals(spark, data_dir), k)


TOP_PRODUCTS_SQL = f"""
SELECT * FROM ({PRODUCT_TOTALS_SQL})
ORDER BY total_revenue DESC NULLS LAST, product NULLS FIRST, category NULLS FIRST LIMIT 5
"""


def category_region_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.category_region_sales(order_lines(spark, data_dir))


CATEGORY_REGION_SALES_SQL = f"""
SELECT category, region, count(order_id) AS orders, {big_sum(REVENUE)} AS total_revenue,
       {mean_half_up(REVENUE)} AS avg_revenue
FROM order_lines GROUP BY category, region
ORDER BY category NULLS FIRST, total_revenue DESC NULLS LAST, region NULLS FIRST
"""


def sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.sales_summary(order_lines(spark, data_dir))


SALES_SUMMARY_SQL = f"""
SELECT count(*) AS total_orders, {big_sum(REVENUE)} AS total_revenue,
       {mean_half_up(REVENUE)} AS avg_order_value, max({REVENUE}) AS max_order_revenue
FROM order_lines
"""


def preview_order_lines(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first n enriched lines by arrival, then by every column."""
    enriched = enrich_order_lines(spark, data_dir)
    order = ["ingested_at", "order_id", "line_no"] + [
        c for c in enriched.columns if c not in ("ingested_at", "order_id", "line_no")]
    return ranking.preview(enriched, [F.asc_nulls_first(c) for c in order], n)


PREVIEW_ORDER_LINES_SQL = f"""
SELECT * FROM ({ENRICH_ORDER_LINES_SQL})
ORDER BY ingested_at NULLS FIRST, order_id NULLS FIRST, line_no NULLS FIRST,
         customer_id NULLS FIRST, product_id NULLS FIRST, category NULLS FIRST,
         product NULLS FIRST, price NULLS FIRST, quantity NULLS FIRST, region NULLS FIRST,
         channel NULLS FIRST, order_date NULLS FIRST, revenue NULLS FIRST, month NULLS FIRST
LIMIT 5
"""


def rank_orders_within_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line ranked within its category by revenue, highest first."""
    lines = ops.with_revenue(order_lines(spark, data_dir)).select(
        "order_id", "line_no", "category", "product", "revenue")
    return ranking.rank_within(lines, "category", "revenue")


RANK_ORDERS_WITHIN_CATEGORY_SQL = f"""
SELECT order_id, line_no, category, product, {REVENUE} AS revenue,
       CAST(rank() OVER (PARTITION BY category ORDER BY {REVENUE} DESC NULLS LAST) AS INTEGER) AS rank
FROM order_lines
"""


def top_order_per_category(spark: SparkSession, data_dir: str, n: int = 1) -> DataFrame:
    """The highest-revenue line(s) of each category, ties kept."""
    lines = ops.with_revenue(order_lines(spark, data_dir)).select("category", "product", "revenue")
    return ranking.top_within(lines, "category", "revenue", n)


TOP_ORDER_PER_CATEGORY_SQL = f"""
SELECT category, product, revenue, rank FROM ({RANK_ORDERS_WITHIN_CATEGORY_SQL}) WHERE rank <= 1
"""


def distinct_orders_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.distinct_orders_by_channel(order_lines(spark, data_dir))


DISTINCT_ORDERS_BY_CHANNEL_SQL = """
SELECT channel, count(DISTINCT order_id) AS orders, count(*) AS lines
FROM order_lines GROUP BY channel
"""


def region_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.region_revenue_share(order_lines(spark, data_dir))


REGION_REVENUE_SHARE_SQL = f"""
WITH per AS (SELECT region, coalesce({big_sum(REVENUE)}, 0) AS revenue FROM order_lines GROUP BY region),
     tot AS (SELECT {big_sum(REVENUE)} AS t FROM order_lines)
SELECT region, revenue, {ratio_half_up('revenue * 100', 't', 2)} AS share_pct FROM per, tot
"""


def category_channel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each category's revenue shifts between online and store sales by month."""
    return ops.category_channel_mix(order_lines(spark, data_dir))


CATEGORY_CHANNEL_MIX_SQL = f"""
WITH per AS (
  SELECT category, CAST(date_trunc('month', {ORDER_DATE}) AS DATE) AS month, coalesce({big_sum(REVENUE)}, 0) AS revenue,
         CAST(coalesce(sum({REVENUE}) FILTER (WHERE channel = 'Online'), 0) AS BIGINT) AS online_revenue,
         CAST(coalesce(sum({REVENUE}) FILTER (WHERE channel IN ('Store', 'In-Store')), 0) AS BIGINT) AS store_revenue
  FROM order_lines GROUP BY 1, 2
)
SELECT *, {ratio_half_up('online_revenue * 100', 'revenue', 1)} AS online_pct,
       {ratio_half_up('store_revenue * 100', 'revenue', 1)} AS store_pct
FROM per
"""


def returns_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.returns_by_category(order_lines(spark, data_dir))


RETURNS_BY_CATEGORY_SQL = f"""
SELECT category, count(*) AS lines, count(*) FILTER (WHERE quantity < 0) AS return_lines,
       coalesce(CAST(sum(-CAST(quantity AS BIGINT)) FILTER (WHERE quantity < 0) AS BIGINT), 0) AS returned_units,
       coalesce(CAST(sum({REVENUE}) FILTER (WHERE quantity < 0) AS BIGINT), 0) AS return_revenue,
       {ratio_half_up('count(*) FILTER (WHERE quantity < 0)', 'count(*)', 4)} AS return_rate
FROM order_lines GROUP BY category
"""


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.late_arrivals(order_lines(spark, data_dir))


LATE_ARRIVALS_SQL = f"""
WITH d AS (
  SELECT {ORDER_DATE} AS od, ingested_at FROM order_lines
), l AS (
  SELECT od, epoch_us(ingested_at) - epoch_us(CAST(od AS TIMESTAMP)) AS late FROM d WHERE od IS NOT NULL
)
SELECT CAST(year(od) AS INTEGER) AS year, CAST(month(od) AS INTEGER) AS month, count(*) AS rows,
       count(*) FILTER (WHERE late > 604800000000) AS late_rows,
       {ratio_half_up('count(*) FILTER (WHERE late > 604800000000)', 'count(*)', 4)} AS late_share,
       CAST(floor(max(late) / 86400000000) AS INTEGER) AS max_lateness_days
FROM l GROUP BY 1, 2 ORDER BY 1, 2
"""


def invalid_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines that break a validity rule, with the first rule broken."""
    return quality.invalid_order_lines(order_lines(spark, data_dir))


INVALID_ORDER_LINES_SQL = f"""
SELECT * FROM (
  SELECT *, CASE
    WHEN order_id IS NULL THEN 'order_id'
    WHEN {ORDER_DATE} IS NULL THEN 'order_date'
    WHEN price IS NULL OR price < 0 THEN 'price'
    WHEN quantity IS NULL OR quantity = 0 THEN 'quantity'
    WHEN channel IS NULL OR channel NOT IN ('Online', 'Store') THEN 'channel'
    WHEN region IS NULL OR region NOT IN ('North', 'South', 'East', 'West') THEN 'region'
  END AS reason FROM order_lines
) WHERE reason IS NOT NULL
"""


def catalog_mismatch_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.catalog_mismatch_lines(order_lines(spark, data_dir),
                                          read_table(spark, data_dir, "product_catalog"))


_TRIM = "'^[ \\t\\r\\n\\x{00A0}]+|[ \\t\\r\\n\\x{00A0}]+$'"

CATALOG_MISMATCH_LINES_SQL = f"""
SELECT order_id, line_no, product_id, category, product, ingested_at, reason FROM (
  SELECT o.*, CASE
    WHEN c.product_id IS NULL THEN 'unknown_product'
    WHEN o.category IS NULL OR lower(regexp_replace(o.category, {_TRIM}, '', 'g')) <> lower(c.category) THEN 'category'
    WHEN o.product IS NULL OR lower(regexp_replace(o.product, {_TRIM}, '', 'g')) <> lower(c.product) THEN 'product'
  END AS reason
  FROM order_lines o LEFT JOIN product_catalog c ON o.product_id = c.product_id
) WHERE reason IS NOT NULL
"""


def sales_label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.sales_label_variants(order_lines(spark, data_dir),
                                        read_table(spark, data_dir, "product_catalog"))


SALES_LABEL_VARIANTS_SQL = f"""
WITH s AS (
  SELECT 'category' AS column_name, category AS raw_value FROM order_lines
  UNION ALL SELECT 'region', region FROM order_lines
  UNION ALL SELECT 'channel', channel FROM order_lines
), c AS (SELECT column_name, raw_value, count(*) AS rows FROM s GROUP BY 1, 2),
labels AS (
  SELECT DISTINCT 'category' AS column_name, category AS canonical FROM product_catalog
  UNION ALL SELECT 'region', unnest(['North', 'South', 'East', 'West'])
  UNION ALL SELECT 'channel', unnest(['Online', 'Store'])
)
SELECT c.column_name, c.raw_value, c.rows, l.canonical
FROM c LEFT JOIN labels l ON c.column_name = l.column_name
  AND lower(regexp_replace(c.raw_value, {_TRIM}, '', 'g')) = lower(l.canonical)
"""
