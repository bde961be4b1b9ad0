"""Laws that tie the reports together, and independence from partitioning."""

from __future__ import annotations

from collections import Counter

import pytest

from ledgerflow.plans import analytics, dashboard, employees, feed, sales


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_breakdowns_sum_to_total(spark, request, which):
    d = request.getfixturevalue(which)
    total = sales.sales_summary(spark, d).first().total_revenue
    for q in (sales.sales_by_channel, sales.sales_by_category, sales.sales_by_region,
              sales.category_region_sales, sales.product_totals):
        col = "total_revenue"
        assert sum(r[col] or 0 for r in q(spark, d).collect()) == total, q.__name__
    assert sum(r.revenue for r in sales.region_revenue_share(spark, d).collect()) == total
    assert sum(r.value for r in dashboard.category_distribution(spark, d).collect()) == total
    kpi = dashboard.kpi_cards(spark, d).first()
    assert kpi.total_revenue == total
    rows = sales.order_lines(spark, d).count()
    assert kpi.total_orders == rows
    monthly = sum(r.monthly_revenue or 0 for r in sales.monthly_revenue(spark, d).collect())
    assert monthly == total


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_audits_balance(spark, request, which):
    d = request.getfixturevalue(which)
    a = employees.employee_cleaning_audit(spark, d).first()
    assert a.original_rows == a.duplicates_removed + a.empty_removed + a.invalid_removed + a.final_rows
    assert a.final_rows == employees.clean_employees(spark, d).count()
    assert a.invalid_removed == employees.rejected_employee_rows(spark, d).count()
    for r in feed.feed_file_summary(spark, d).collect():
        assert r.total_lines == int(r.has_header) + r.skipped_lines + r.parsed_rows + r.rejected_rows


def test_results_do_not_depend_on_partitioning(spark, sf_small):
    queries = (sales.rank_orders_within_category, sales.top_order_per_category, analytics.order_totals,
               analytics.pareto_products, employees.clean_employees, dashboard.kpi_cards)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = {}
    try:
        for n in ("1", "5"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            for q in queries:
                results.setdefault(q.__name__, []).append(Counter(map(tuple, q(spark, sf_small).collect())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    for name, (one, five) in results.items():
        assert one == five, name
