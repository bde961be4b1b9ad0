"""Dashboard datasets against their DuckDB statements."""

from __future__ import annotations

import pytest

from ledgerflow.plans import dashboard
from tests.compare import assert_same

CASES = [
    (dashboard.kpi_cards, dashboard.KPI_CARDS_SQL),
    (dashboard.quarter_growth, dashboard.QUARTER_GROWTH_SQL),
    (dashboard.monthly_series, dashboard.MONTHLY_SERIES_SQL),
    (dashboard.category_distribution, dashboard.CATEGORY_DISTRIBUTION_SQL),
    (dashboard.region_series, dashboard.REGION_SERIES_SQL),
    (dashboard.channel_split, dashboard.CHANNEL_SPLIT_SQL),
    (dashboard.product_revenue_share, dashboard.PRODUCT_REVENUE_SHARE_SQL),
    (dashboard.money_labels, dashboard.MONEY_LABELS_SQL),
    (dashboard.dashboard_refresh, dashboard.DASHBOARD_REFRESH_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(query(spark, data_dir), data_dir, sql)
