"""Sales queries against their DuckDB statements on the test tables."""

from __future__ import annotations

import pytest

from ledgerflow.plans import sales
from tests.compare import assert_same

CASES = [
    (sales.enrich_order_lines, sales.ENRICH_ORDER_LINES_SQL, False),
    (sales.order_lines_null_profile, sales.ORDER_LINES_NULL_PROFILE_SQL, False),
    (sales.high_value_orders, sales.HIGH_VALUE_ORDERS_SQL, True),
    (sales.sales_by_channel, sales.SALES_BY_CHANNEL_SQL, True),
    (sales.sales_by_category, sales.SALES_BY_CATEGORY_SQL, True),
    (sales.sales_by_region, sales.SALES_BY_REGION_SQL, True),
    (sales.monthly_revenue, sales.MONTHLY_REVENUE_SQL, True),
    (sales.monthly_revenue_by_year, sales.MONTHLY_REVENUE_BY_YEAR_SQL, True),
    (sales.product_totals, sales.PRODUCT_TOTALS_SQL, False),
    (sales.top_products, sales.TOP_PRODUCTS_SQL, True),
    (sales.category_region_sales, sales.CATEGORY_REGION_SALES_SQL, True),
    (sales.sales_summary, sales.SALES_SUMMARY_SQL, False),
    (sales.preview_order_lines, sales.PREVIEW_ORDER_LINES_SQL, True),
    (sales.rank_orders_within_category, sales.RANK_ORDERS_WITHIN_CATEGORY_SQL, False),
    (sales.top_order_per_category, sales.TOP_ORDER_PER_CATEGORY_SQL, False),
    (sales.distinct_orders_by_channel, sales.DISTINCT_ORDERS_BY_CHANNEL_SQL, False),
    (sales.region_revenue_share, sales.REGION_REVENUE_SHARE_SQL, False),
    (sales.category_channel_mix, sales.CATEGORY_CHANNEL_MIX_SQL, False),
    (sales.returns_by_category, sales.RETURNS_BY_CATEGORY_SQL, False),
    (sales.late_arrivals, sales.LATE_ARRIVALS_SQL, True),
    (sales.invalid_order_lines, sales.INVALID_ORDER_LINES_SQL, False),
    (sales.catalog_mismatch_lines, sales.CATALOG_MISMATCH_LINES_SQL, False),
    (sales.sales_label_variants, sales.SALES_LABEL_VARIANTS_SQL, False),
]


@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_sql(spark, request, which, query, sql, ordered):
    data_dir = request.getfixturevalue(which)
    assert_same(query(spark, data_dir), data_dir, sql, ordered)


def test_region_shares_read_the_lines_once(spark, sf_small):
    plan = sales.region_revenue_share(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1
