"""The report and dashboard jobs write tables equal to the single queries."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest

from ledgerflow.plans import dashboard, reports, sales
from tests.compare import _norm, assert_same


def rows(df):
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_report_tables_equal_queries(spark, request, which):
    data_dir = request.getfixturevalue(which)
    out = tempfile.mkdtemp(prefix="report-")
    summary = reports.sales_report_run(spark, data_dir, out)
    assert_same(summary, data_dir, reports.SALES_REPORT_RUN_SQL)
    for name in ["high_value_orders", "sales_by_channel", "sales_by_category", "sales_by_region",
                 "monthly_revenue", "product_totals", "top_products", "category_region_sales",
                 "top_order_per_category"]:
        written = spark.read.parquet(os.path.join(out, name))
        expected = getattr(sales, name)(spark, data_dir)
        assert written.columns == expected.columns, name
        assert rows(written) == rows(expected), name


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_dashboard_tables_equal_queries(spark, request, which):
    data_dir = request.getfixturevalue(which)
    out = tempfile.mkdtemp(prefix="dash-")
    dashboard.dashboard_refresh(spark, data_dir, out).collect()
    latest_year = max(r.year for r in sales.monthly_revenue_by_year(spark, data_dir).collect())
    expected = {
        "quarter_growth": dashboard.quarter_growth(spark, data_dir),
        "monthly_series": dashboard.monthly_series(spark, data_dir, latest_year),
        "category_distribution": dashboard.category_distribution(spark, data_dir),
        "region_series": dashboard.region_series(spark, data_dir),
        "channel_split": dashboard.channel_split(spark, data_dir),
        "product_revenue_share": dashboard.product_revenue_share(spark, data_dir),
        "money_labels": dashboard.money_labels(spark, data_dir),
    }
    for name, df in expected.items():
        written = spark.read.parquet(os.path.join(out, name))
        assert written.columns == df.columns, name
        assert rows(written) == rows(df), name


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_employee_cleaning_job_outputs(spark, request, which):
    from ledgerflow.plans import employees

    data_dir = request.getfixturevalue(which)
    out = tempfile.mkdtemp(prefix="emp-")
    clean = employees.clean_employee_records(spark, data_dir, out)
    assert rows(clean) == rows(employees.clean_employees(spark, data_dir))
    expected = {
        "null_profile": employees.employee_null_profile(spark, data_dir),
        "audit": employees.employee_cleaning_audit(spark, data_dir),
        "rejected": employees.rejected_employee_rows(spark, data_dir),
    }
    for name, df in expected.items():
        written = spark.read.parquet(os.path.join(out, name))
        assert written.columns == df.columns, name
        assert rows(written) == rows(df), name
