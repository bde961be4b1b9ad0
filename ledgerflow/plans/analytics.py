"""Trend, customer, ranking and approximate analyses of the order feed.

Each function takes ``(spark, data_dir)`` and returns a lazy DataFrame; the
``*_SQL`` constants state the exact results in DuckDB SQL. Approximate queries
have no statement: their tests check the error bounds instead.
"""

from __future__ import annotations

import os
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.columns import revenue, strict_date
from ledgerflow.operators import approx, as_reported, baskets, customers, ranking, recommend, returning, segments, timeseries
from ledgerflow.operators import sales as sales_ops
from ledgerflow.plans.sql_parts import ORDER_DATE, REVENUE, big_sum, ratio_half_up
from ledgerflow.sources.tables import read_table
from ledgerflow.sources.workspace import run_dir


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_lines")


def revenue_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.revenue_running_total(_lines(spark, data_dir))


_MONTHLY = f"""
SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, coalesce({big_sum('r')}, 0) AS revenue
FROM (SELECT {ORDER_DATE} AS d, {REVENUE} AS r FROM order_lines) WHERE d IS NOT NULL GROUP BY 1, 2
"""

REVENUE_RUNNING_TOTAL_SQL = f"""
SELECT year, month, revenue,
       CAST(sum(revenue) OVER (PARTITION BY year ORDER BY month ROWS UNBOUNDED PRECEDING) AS BIGINT) AS ytd_revenue
FROM ({_MONTHLY}) ORDER BY 1, 2
"""


def month_over_month_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.month_over_month_growth(_lines(spark, data_dir))


MONTH_OVER_MONTH_GROWTH_SQL = f"""
WITH m AS ({_MONTHLY})
SELECT a.year, a.month, a.revenue, b.revenue AS prev_revenue,
       {ratio_half_up('(a.revenue - b.revenue) * 100', 'b.revenue', 1)} AS growth_pct
FROM m a LEFT JOIN m b
  ON make_date(b.year, b.month, 1) = CAST(make_date(a.year, a.month, 1) - INTERVAL 1 MONTH AS DATE)
ORDER BY 1, 2
"""


def category_yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.category_yoy_growth(_lines(spark, data_dir))


CATEGORY_YOY_GROWTH_SQL = f"""
WITH c AS (
  SELECT category, CAST(year(d) AS INTEGER) AS year, coalesce({big_sum('r')}, 0) AS revenue
  FROM (SELECT category, {ORDER_DATE} AS d, {REVENUE} AS r FROM order_lines)
  WHERE d IS NOT NULL AND category IS NOT NULL GROUP BY 1, 2
)
SELECT a.category, a.year, a.revenue, b.revenue AS prev_revenue,
       {ratio_half_up('(a.revenue - b.revenue) * 100', 'b.revenue', 1)} AS growth_pct
FROM c a LEFT JOIN c b ON a.category = b.category AND b.year = a.year - 1
"""


def monthly_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three months of straight-line revenue forecast per category."""
    return timeseries.monthly_revenue_forecast(_lines(spark, data_dir))


MONTHLY_REVENUE_FORECAST_SQL = f"""
WITH d AS (SELECT category, {ORDER_DATE} AS od, {REVENUE} AS r FROM order_lines),
span AS (SELECT CAST(min(date_trunc('month', od)) AS DATE) AS lo, CAST(max(date_trunc('month', od)) AS DATE) AS hi FROM d),
months AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS m FROM span),
cats AS (SELECT DISTINCT category FROM order_lines WHERE category IS NOT NULL),
per AS (SELECT category, CAST(date_trunc('month', od) AS DATE) AS m, sum(r) AS y FROM d
        WHERE od IS NOT NULL AND category IS NOT NULL GROUP BY 1, 2),
grid AS (SELECT c.category, CAST(coalesce(p.y, 0) AS DOUBLE) AS y,
                CAST(datediff('month', (SELECT lo FROM span), mo.m) AS DOUBLE) AS t
         FROM cats c CROSS JOIN months mo LEFT JOIN per p ON p.category = c.category AND p.m = mo.m),
fit AS (SELECT category, count(*) AS n, CASE WHEN count(*) > 1 THEN regr_slope(y, t) ELSE 0 END AS b,
               avg(y) AS ybar, avg(t) AS tbar FROM grid GROUP BY 1)
SELECT category, CAST((SELECT hi FROM span) + to_months(CAST(k AS INTEGER)) AS DATE) AS forecast_month,
       (ybar - b * tbar) + b * (n - 1 + k) AS forecast
FROM fit CROSS JOIN (SELECT unnest(range(1, 4)) AS k)
"""


def revenue_anomaly_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.revenue_anomaly_days(_lines(spark, data_dir))


REVENUE_ANOMALY_DAYS_SQL = f"""
WITH per AS (SELECT od AS order_day, sum(r) AS v FROM (SELECT {ORDER_DATE} AS od, {REVENUE} AS r FROM order_lines)
             WHERE od IS NOT NULL GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series((SELECT min(order_day) FROM per), (SELECT max(order_day) FROM per),
                                           INTERVAL 1 DAY)) AS DATE) AS order_day),
daily AS (SELECT c.order_day, CAST(coalesce(p.v, 0) AS BIGINT) AS revenue FROM cal c LEFT JOIN per p USING (order_day)),
st AS (SELECT order_day, revenue, count(*) OVER w AS n, avg(revenue) OVER w AS trailing_mean,
              stddev_pop(revenue) OVER w AS trailing_std
       FROM daily WINDOW w AS (ORDER BY order_day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT order_day, revenue, trailing_mean, trailing_std, (revenue - trailing_mean) / trailing_std AS z_score
FROM st WHERE n = 28 AND trailing_std > 0 AND abs((revenue - trailing_mean) / trailing_std) > 3
ORDER BY 1
"""

# Latest version of each order line, as DuckDB SQL (ties broken like the Spark job).
CURRENT_LINES_SQL = """
(SELECT * FROM (SELECT DISTINCT * FROM order_lines WHERE order_id IS NOT NULL)
 QUALIFY row_number() OVER (PARTITION BY order_id, line_no ORDER BY ingested_at DESC NULLS LAST,
   customer_id DESC NULLS LAST, product_id DESC NULLS LAST, category DESC NULLS LAST, product DESC NULLS LAST,
   price DESC NULLS LAST, quantity DESC NULLS LAST, region DESC NULLS LAST, order_date DESC NULLS LAST,
   channel DESC NULLS LAST) = 1)
"""


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.current_lines(_lines(spark, data_dir))


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order, its current lines, units, revenue and order date."""
    return customers.order_totals(_current(spark, data_dir))


ORDER_TOTALS_SQL = f"""
SELECT order_id, count(*) AS lines, {big_sum('quantity')} AS units, {big_sum(REVENUE)} AS revenue,
       min({ORDER_DATE}) AS order_date
FROM {CURRENT_LINES_SQL} GROUP BY order_id
"""


def order_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, lines and revenue by the number of units in an order."""
    return customers.order_size_distribution(_current(spark, data_dir))


ORDER_SIZE_DISTRIBUTION_SQL = f"""
SELECT CASE WHEN units IS NULL THEN NULL WHEN units <= 0 THEN '0 or less' WHEN units <= 2 THEN CAST(units AS VARCHAR)
            WHEN units <= 5 THEN '3-5' WHEN units <= 10 THEN '6-10' WHEN units <= 20 THEN '11-20'
            WHEN units <= 100 THEN '21-100' ELSE '101 or more' END AS band,
       count(*) AS orders, {big_sum('lines')} AS lines, coalesce({big_sum('revenue')}, 0) AS revenue
FROM ({ORDER_TOTALS_SQL}) GROUP BY 1
"""


def customer_revenue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_revenue_summary(_current(spark, data_dir))


CUSTOMER_REVENUE_SUMMARY_SQL = f"""
SELECT customer_id, count(DISTINCT order_id) AS orders, count(*) AS lines, {big_sum('quantity')} AS units,
       {big_sum(REVENUE)} AS revenue, min({ORDER_DATE}) AS first_order_date, max({ORDER_DATE}) AS last_order_date
FROM {CURRENT_LINES_SQL} WHERE customer_id IS NOT NULL GROUP BY customer_id
"""


def repeat_customer_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.repeat_customer_rate(_current(spark, data_dir))


REPEAT_CUSTOMER_RATE_SQL = f"""
WITH pc AS (
  SELECT CAST(year(d) AS INTEGER) AS year, customer_id, count(DISTINCT order_id) AS n
  FROM (SELECT *, {ORDER_DATE} AS d FROM {CURRENT_LINES_SQL}) WHERE customer_id IS NOT NULL AND d IS NOT NULL
  GROUP BY 1, 2
)
SELECT year, count(*) AS customers, count(*) FILTER (WHERE n >= 2) AS repeat_customers,
       {ratio_half_up('count(*) FILTER (WHERE n >= 2)', 'count(*)', 4)} AS repeat_rate
FROM pc GROUP BY 1 ORDER BY 1
"""


def product_rank_in_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products ranked within their category by total revenue, ties sharing a rank."""
    totals = sales_ops.product_totals(_lines(spark, data_dir))
    return ranking.rank_within(totals, "category", "total_revenue").select(
        "category", "product", "total_revenue", "rank")


_PRODUCT_RANK = f"""
SELECT category, product, total_revenue,
       CAST(rank() OVER (PARTITION BY category ORDER BY total_revenue DESC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT product, category, {big_sum(REVENUE)} AS total_revenue FROM order_lines GROUP BY 1, 2)
"""

PRODUCT_RANK_IN_CATEGORY_SQL = _PRODUCT_RANK


def top3_products_per_category(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k highest-revenue products of each category, ties at the k-th kept."""
    totals = sales_ops.product_totals(_lines(spark, data_dir))
    return ranking.top_within(totals, "category", "total_revenue", k).select(
        "category", "product", "total_revenue", "rank")


TOP3_PRODUCTS_PER_CATEGORY_SQL = f"SELECT * FROM ({_PRODUCT_RANK}) WHERE rank <= 3"


def pareto_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products by revenue with cumulative share and the 80% mark."""
    per = (_lines(spark, data_dir).filter(F.col("product_id").isNotNull())
           .groupBy("product_id")
           .agg(F.coalesce(F.sum(revenue()), F.lit(0).cast("long")).alias("revenue")))
    return ranking.pareto(per, "product_id", "revenue")


PARETO_PRODUCTS_SQL = f"""
WITH p AS (SELECT product_id, coalesce({big_sum(REVENUE)}, 0) AS revenue FROM order_lines
           WHERE product_id IS NOT NULL GROUP BY 1),
c AS (SELECT product_id, revenue,
             CAST(row_number() OVER (ORDER BY revenue DESC, product_id) AS INTEGER) AS position,
             sum(revenue) OVER (ORDER BY revenue DESC, product_id ROWS UNBOUNDED PRECEDING) AS cum,
             sum(revenue) OVER () AS total FROM p)
SELECT product_id, revenue, position, {ratio_half_up('cum', 'total', 4)} AS cum_share,
       CASE WHEN total > 0 THEN 5 * (cum - revenue) < 4 * total
            WHEN total < 0 THEN 5 * (cum - revenue) > 4 * total END AS in_top80
FROM c
"""


def approx_distinct_customers_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct known customers per region (about 1% standard error)."""
    return approx.approx_distinct(_lines(spark, data_dir), ["region"], "customer_id", out="customers")


def approx_distinct_orders_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct orders per calendar month of valid order dates."""
    dated = _lines(spark, data_dir).withColumn("_d", strict_date("order_date")).filter(F.col("_d").isNotNull())
    keyed = dated.withColumn("year", F.year("_d")).withColumn("month", F.month("_d"))
    return approx.approx_distinct(keyed, ["year", "month"], "order_id", out="orders")


def approx_revenue_quantiles_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile line revenue per category."""
    lines = sales_ops.with_revenue(_lines(spark, data_dir))
    return approx.approx_quantiles(lines, "category", "revenue", {"p50": 0.5, "p90": 0.9, "p99": 0.99})


def approx_hot_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products holding more than 1% of the order lines, with their counts and share."""
    return approx.hot_keys(_lines(spark, data_dir), "product_id", 0.01)


def customer_segments(spark: SparkSession, data_dir: str, k: int = 4, out_dir: str | None = None) -> DataFrame:
    """Customers grouped by recency, frequency and spend with k-means over their
    current order lines; segment 1 has the highest mean spend. Recency counts days
    back from the latest valid order date in the feed.

    The per-customer features are written once; scaling, every k-means iteration
    and the final assignment read that table instead of recomputing the current
    lines from the raw feed."""
    out = out_dir or run_dir(spark, "customer_segments")
    lines = _lines(spark, data_dir)
    as_of = lines.agg(F.max(strict_date("order_date"))).scalar()
    features = customers.rfm_features(customers.current_lines(lines), as_of)
    features.write.mode("overwrite").parquet(os.path.join(out, "features"))
    features = spark.read.parquet(os.path.join(out, "features"))
    return segments.kmeans_segments(features, k)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products that share orders, for recommendations and bundles."""
    return baskets.bought_together(_lines(spark, data_dir))


PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH held AS (SELECT DISTINCT order_id, product_id FROM order_lines WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
orders AS (SELECT product_id, count(*) AS n FROM held GROUP BY 1),
pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_both
          FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2)
SELECT product_a, product_b, orders_both, a.n AS orders_a, b.n AS orders_b,
       {ratio_half_up('orders_both * (SELECT count(DISTINCT order_id) FROM held)', '(a.n * b.n)', 4)} AS lift
FROM pairs JOIN orders a ON a.product_id = product_a JOIN orders b ON b.product_id = product_b
"""


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """What share of the customers won in a month order again in each later month."""
    return customers.cohort_retention(_lines(spark, data_dir))


CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH active AS (SELECT DISTINCT customer_id, date_trunc('month', {ORDER_DATE}) AS month FROM order_lines
                WHERE customer_id IS NOT NULL AND {ORDER_DATE} IS NOT NULL),
cohorts AS (SELECT customer_id, min(month) AS cohort FROM active GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS n FROM cohorts GROUP BY 1)
SELECT CAST(cohort AS DATE) AS cohort_month, CAST(datediff('month', cohort, month) AS INTEGER) AS months_since, n AS cohort_size,
       count(*) AS active_customers, {ratio_half_up('count(*)', 'n', 4)} AS retention
FROM active JOIN cohorts USING (customer_id) JOIN sizes USING (cohort) GROUP BY cohort, month, n
"""


def revenue_as_reported(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's revenue as it stood at every later month end, to reproduce past
    reports and see what late and corrected lines changed."""
    return as_reported.revenue_as_reported(_lines(spark, data_dir))


REVENUE_AS_REPORTED_SQL = f"""
WITH rows AS (SELECT *, CAST(date_trunc('month', {ORDER_DATE}) AS DATE) AS order_month FROM order_lines WHERE order_id IS NOT NULL),
reports AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(ingested_at)), date_trunc('month', max(ingested_at)),
                                               INTERVAL 1 MONTH)) AS DATE) AS report_month FROM rows),
known AS (SELECT * FROM reports JOIN rows ON ingested_at < report_month + INTERVAL 1 MONTH
          QUALIFY row_number() OVER (PARTITION BY report_month, order_id, line_no ORDER BY ingested_at DESC,
            price DESC NULLS LAST, quantity DESC NULLS LAST, order_date DESC NULLS LAST) = 1),
totals AS (SELECT order_month, report_month, count(*) AS lines, {big_sum(REVENUE)} AS revenue FROM known GROUP BY 1, 2),
months AS (SELECT order_month, min(ingested_at) AS first FROM rows WHERE order_month IS NOT NULL GROUP BY 1)
SELECT order_month, report_month, coalesce(lines, 0) AS lines, coalesce(revenue, 0) AS revenue,
       coalesce(revenue, 0) - lag(coalesce(revenue, 0)) OVER (PARTITION BY order_month ORDER BY report_month) AS revision
FROM months JOIN reports ON report_month >= date_trunc('month', first) LEFT JOIN totals USING (order_month, report_month)
"""


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five products for each known customer that they haven't bought, judged by what
    customers with similar purchases bought."""
    return recommend.recommend_products(_lines(spark, data_dir), read_table(spark, data_dir, "product_catalog"))


RECOMMEND_PRODUCTS_SQL = """
WITH bought AS (SELECT DISTINCT customer_id, product_id FROM order_lines WHERE customer_id IS NOT NULL AND product_id IS NOT NULL),
buyers AS (SELECT product_id, count(*) AS n FROM bought GROUP BY 1),
both_bought AS (SELECT a.product_id AS a, b.product_id AS b, count(*) AS n
                FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id GROUP BY 1, 2),
close AS (SELECT a, b, CAST(round(p.n / sqrt(x.n * y.n), 6) AS DECIMAL(7, 6)) AS closeness
          FROM both_bought p JOIN buyers x ON x.product_id = a JOIN buyers y ON y.product_id = b),
scores AS (SELECT customer_id, b AS product_id, sum(closeness) AS score FROM bought JOIN close ON a = product_id GROUP BY 1, 2)
SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product_id) AS INTEGER) AS position,
       product_id, CAST(score AS DOUBLE) AS score
FROM scores ANTI JOIN bought USING (customer_id, product_id)
WHERE score > 0 AND product_id IN (SELECT product_id FROM product_catalog WHERE active)
QUALIFY position <= 5
"""


def predict_returning_customers(spark: SparkSession, data_dir: str, as_of: date = date(2024, 10, 1)) -> DataFrame:
    """How likely each customer known before ``as_of`` is to order again within 90 days, so
    that offers reach those about to be lost."""
    return returning.return_probabilities(_lines(spark, data_dir), as_of)
