"""Trend, customer and ranking analyses against DuckDB; approximate ones against
exact answers within their stated error bounds."""

from __future__ import annotations

import math

import pytest

from ledgerflow.operators import approx
from ledgerflow.plans import analytics
from tests.compare import assert_same, duckdb_rows

CASES = [
    (analytics.revenue_running_total, analytics.REVENUE_RUNNING_TOTAL_SQL),
    (analytics.month_over_month_growth, analytics.MONTH_OVER_MONTH_GROWTH_SQL),
    (analytics.category_yoy_growth, analytics.CATEGORY_YOY_GROWTH_SQL),
    (analytics.monthly_revenue_forecast, analytics.MONTHLY_REVENUE_FORECAST_SQL),
    (analytics.revenue_anomaly_days, analytics.REVENUE_ANOMALY_DAYS_SQL),
    (analytics.order_totals, analytics.ORDER_TOTALS_SQL),
    (analytics.order_size_distribution, analytics.ORDER_SIZE_DISTRIBUTION_SQL),
    (analytics.customer_revenue_summary, analytics.CUSTOMER_REVENUE_SUMMARY_SQL),
    (analytics.repeat_customer_rate, analytics.REPEAT_CUSTOMER_RATE_SQL),
    (analytics.product_rank_in_category, analytics.PRODUCT_RANK_IN_CATEGORY_SQL),
    (analytics.top3_products_per_category, analytics.TOP3_PRODUCTS_PER_CATEGORY_SQL),
    (analytics.pareto_products, analytics.PARETO_PRODUCTS_SQL),
    (analytics.products_bought_together, analytics.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (analytics.customer_cohort_retention, analytics.CUSTOMER_COHORT_RETENTION_SQL),
    (analytics.revenue_as_reported, analytics.REVENUE_AS_REPORTED_SQL),
    (analytics.recommend_products, analytics.RECOMMEND_PRODUCTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(query(spark, data_dir), data_dir, sql)


def _by_key(rows, nkeys):
    return {tuple(r[:nkeys]): r[nkeys:] for r in rows}


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_approx_distinct_within_five_percent(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = _by_key([tuple(r) for r in analytics.approx_distinct_customers_by_region(spark, data_dir).collect()], 1)
    _, exact = duckdb_rows(data_dir, "SELECT region, count(DISTINCT customer_id) FROM order_lines GROUP BY 1")
    assert set(got) == {(r[0],) for r in exact}
    for region, n in exact:
        assert abs(got[(region,)][0] - n) <= 0.05 * n

    got = _by_key([tuple(r) for r in analytics.approx_distinct_orders_by_month(spark, data_dir).collect()], 2)
    _, exact = duckdb_rows(data_dir, f"""
        SELECT year(d), month(d), count(DISTINCT order_id) FROM (
          SELECT order_id, {analytics.ORDER_DATE} AS d FROM order_lines) WHERE d IS NOT NULL GROUP BY 1, 2""")
    assert len(got) == len(exact)
    for y, m, n in exact:
        assert abs(got[(y, m)][0] - n) <= 0.05 * n


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_approx_quantiles_rank_bound(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = _by_key([tuple(r) for r in analytics.approx_revenue_quantiles_by_category(spark, data_dir).collect()], 1)
    _, rows = duckdb_rows(data_dir, f"SELECT category, {analytics.REVENUE} FROM order_lines")
    groups: dict = {}
    for cat, rev in rows:
        groups.setdefault(cat, [])
        if rev is not None:
            groups[cat].append(rev)
    assert set(got) == {(c,) for c in groups}
    for cat, values in groups.items():
        values.sort()
        n = len(values)
        p = got[(cat,)]
        if n == 0:
            assert p == (None, None, None)
            continue
        assert p[0] <= p[1] <= p[2]
        for q, v in zip((0.5, 0.9, 0.99), p):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_hot_products(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = {r.product_id: r for r in analytics.approx_hot_products(spark, data_dir).collect()}
    _, rows = duckdb_rows(data_dir, "SELECT product_id, count(*) FROM order_lines WHERE product_id IS NOT NULL GROUP BY 1")
    total = sum(n for _, n in rows)
    for pid, n in rows:
        if n > 0.01 * total:
            assert pid in got
        if n < 0.005 * total:
            assert pid not in got
        if pid in got:
            assert abs(got[pid].est_lines - n) <= 0.001 * total
            assert math.isclose(got[pid].est_share, got[pid].est_lines / total)


def test_customer_segments_cover_every_customer(spark, sf_small):
    seg = analytics.customer_segments(spark, sf_small)
    rows = seg.collect()
    ids = [r.customer_id for r in rows]
    assert len(ids) == len(set(ids)) and len(ids) > 0
    assert {r.segment for r in rows} <= {1, 2, 3, 4}
    _, exact = duckdb_rows(sf_small, f"""
        SELECT count(DISTINCT customer_id) FROM {analytics.CURRENT_LINES_SQL}
        WHERE customer_id IS NOT NULL""")
    assert len(ids) == exact[0][0]
    means = {}
    for r in rows:
        means.setdefault(r.segment, []).append(r.monetary)
    avg = [sum(v) / len(v) for _, v in sorted(means.items())]
    assert avg == sorted(avg, reverse=True)


def test_approximate_counts_of_small_groups_are_exact(spark):
    rows = spark.range(2000 * 19).selectExpr("id % 2000 AS k", "id * 7919 AS v")
    found = approx.approx_distinct(rows, ["k"], "v")
    assert found.filter("distinct = 19").count() == 2000
    nulls = spark.range(3).selectExpr("1 AS k", "CAST(NULL AS BIGINT) AS v")
    assert approx.approx_distinct(nulls, ["k"], "v").first()["distinct"] == 0
