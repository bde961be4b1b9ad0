"""Results on two small tables made up for the tests, with figures worked out by hand."""

from __future__ import annotations

import pytest

from ledgerflow.operators import cleaning, dashboard, ranking, sales, timeseries

EMPLOYEES = [
    (21, "Asha", 30, "F", 1000.0, "Support", "2020-02-01"),
    (21, "Asha", 30, "F", 1000.0, "Support", "2020-02-01"),
    (22, " Ben ", 50, "M", None, "support", "2021-04-05"),
    (23, "Chen", None, "M", 4000.0, "R&D", "2022-06-07"),
    (24, "Dora", 17, "F", 1000.0, None, "2023-08-09"),
    (25, "Emil", 41, None, -3.0, "Legal", "2019-01-02"),
    (None, None, None, None, None, None, None),
    (None, "Fay", 22, "F", 2000.0, "Legal", "2018-03-04"),
]
EMPLOYEE_SCHEMA = ("emp_id long, name string, age long, gender string, salary double, "
                   "department string, join_date string")

# Revenues: 300, 100, 900, -200, 1100, 1800.
SALES = [
    (1, "Toys", "Kite", 100, 3, "North", "2023-01-10", "Online"),
    (2, "Toys", "Ball", 50, 2, "South", "2023-02-11", "Store"),
    (3, "Books", "Atlas", 900, 1, "North", "2023-02-12", "Online"),
    (4, "Books", "Novel", 200, -1, "East", "2023-04-13", "Store"),
    (5, "Toys", "Kite", 110, 10, "East", "2023-05-14", "Online"),
    (None, "Books", "Atlas", 900, 2, "South", "2023-05-15", "Store"),
]
SALES_SCHEMA = ("order_id long, category string, product string, price int, quantity int, "
                "region string, order_date string, channel string")


@pytest.fixture(scope="module")
def employees(spark):
    return spark.createDataFrame(EMPLOYEES, EMPLOYEE_SCHEMA)


@pytest.fixture(scope="module")
def orders(spark):
    return spark.createDataFrame(SALES, SALES_SCHEMA)


def test_cleaning(employees):
    fills = cleaning.fill_values(cleaning.drop_empty_rows(cleaning.drop_duplicates(employees)),
                                 {"salary": 2, "age": 0}).first()
    assert (fills.salary, fills.age) == (1599.4, 32)
    clean = {r.emp_id: (r.name, r.age, r.department) for r in cleaning.clean_table(employees).collect()}
    assert clean == {21: ("Asha", 30, "Support"), 22: ("Ben", 50, "Support"), 23: ("Chen", 32, "Rd")}
    assert {r.emp_id: r.reason for r in cleaning.rejected_rows(employees).collect()} == {24: "age", 25: "salary", None: "emp_id"}
    assert tuple(cleaning.cleaning_audit(employees).first()) == (8, 1, 1, 3, 3)


def test_breakdowns(orders):
    assert [(r.order_id, r.revenue) for r in sales.high_value_orders(orders, 1000).collect()] == [(None, 1800), (5, 1100)]
    assert [tuple(r) for r in sales.sales_by_channel(orders).collect()] == [("Online", 3, 2300, 766.67), ("Store", 2, 1700, 566.67)]
    assert [tuple(r) for r in sales.sales_by_category(orders).collect()] == [
        ("Books", 2, 2, 2500, 833.33, 1800), ("Toys", 3, 15, 1500, 500.0, 1100)]
    assert [tuple(r) for r in sales.sales_by_region(orders).collect()] == [
        ("South", 1, 1900, 950.0), ("North", 2, 1200, 600.0), ("East", 2, 900, 450.0)]
    assert [tuple(r) for r in sales.monthly_revenue(orders).collect()] == [(1, 1, 300), (2, 2, 1000), (4, 1, -200), (5, 1, 2900)]
    assert tuple(sales.sales_summary(orders).first()) == (6, 4000, 666.67, 1800)
    returns = {r.category: (r.lines, r.return_lines, r.returned_units, r.return_revenue) for r in sales.returns_by_category(orders).collect()}
    assert returns == {"Books": (3, 1, 1, -200), "Toys": (3, 0, 0, 0)}


def test_rankings_and_dashboard(orders):
    top = ranking.top_products(sales.product_totals(orders), 2).collect()
    assert [(r["product"], r.total_units, r.total_revenue) for r in top] == [("Atlas", 3, 2700), ("Kite", 13, 1400)]
    lines = sales.with_revenue(orders).select("category", "product", "revenue")
    assert sorted(tuple(r) for r in ranking.top_within(lines, "category", "revenue", 1).collect()) == [
        ("Books", "Atlas", 1800, 1), ("Toys", "Kite", 1100, 1)]
    rollup = dashboard.sales_rollup(orders)
    assert tuple(dashboard.kpi_cards(rollup).first()) == (4000, 6, 3, 666.67, "Books")
    assert [(r.revenue, r.growth_pct) for r in timeseries.quarter_growth(orders).collect()] == [(1300, None), (2700, 107.7)]
    assert [(r["product"], r.share_pct) for r in dashboard.product_revenue_share(rollup).collect()] == [
        ("Atlas", 67.5), ("Kite", 35.0), ("Ball", 2.5), ("Novel", -5.0)]
