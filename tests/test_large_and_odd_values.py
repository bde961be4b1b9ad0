"""Totals near the 64-bit limit, huge groups, very wide lines, time zones and stored values.
All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from ledgerflow.operators import dashboard, quality, ranking, sales, timeseries
from ledgerflow.plans.building_blocks import query_views
from ledgerflow.sources.feed import classify_lines
from ledgerflow.sources.tables import ORDER_LINES_SCHEMA

BIG = 2_000_000_000


def test_shares_and_growth_of_huge_totals(spark):
    rows = [(1, "A", "p", BIG, BIG // 2, "North", "2023-01-01", "Online"), (2, "B", "q", BIG, BIG // 4, "South", "2023-04-01", "Store")]
    orders = spark.createDataFrame(rows, "order_id long, category string, product string, price int, quantity int, "
                                         "region string, order_date string, channel string")
    assert {r.region: r.share_pct for r in sales.region_revenue_share(orders).collect()} == {"North": 66.67, "South": 33.33}
    rollup = dashboard.sales_rollup(orders)
    assert [r.share_pct for r in dashboard.category_distribution(rollup).collect()] == [66.7, 33.3]
    assert [r.share_pct for r in dashboard.product_revenue_share(rollup).collect()] == [66.7, 33.3]
    assert [r.growth_pct for r in timeseries.quarter_growth(orders).collect()] == [None, -50.0]


def test_top_values_of_groups_beyond_32_bits(spark):
    counts = spark.createDataFrame([("a", 9, 3_000_000_000), ("a", 5, 2), ("b", None, 4_000_000_000), ("c", 7, 2), ("c", 6, 1), ("c", 5, 1)],
                                   "k string, v int, _n long")
    got = sorted((r._p, r._o, r["rank"]) for r in ranking.top_values(counts, "k", "v", 3, "rank").collect())
    assert got == [("a", 9, 1), ("b", None, 1), ("c", 6, 3), ("c", 7, 1)]


def test_lines_with_very_many_separators(spark):
    lines = [("f", 2, "," * 200_000), ("f", 3, "1;" * 100_000), ("f", 4, '1,"open' + "," * 100_000)]
    got = {r.line_no: r.reason for r in classify_lines(spark.createDataFrame(lines, "file_name string, line_no long, line string")).collect()}
    assert got == {2: "field_count", 3: "field_count", 4: "bad_quote"}


def test_dropped_lines_keep_their_stored_values(spark):
    row = (1, 1, 7, 100, " toys", "Ball", 10, 2, "W", "2024-3-1", "In-Store", dt.datetime(2024, 3, 1, 9))
    catalog = spark.createDataFrame([(100, "Ball", "Toys")], "product_id long, product string, category string")
    _, dropped = quality.clean_order_lines(spark.createDataFrame([row], ORDER_LINES_SCHEMA), catalog)
    got = dropped.first().asDict()
    assert got["order_date"] is None and got["reason"] == "order_date"
    got["order_date"] = got["order_date_text"]
    assert tuple(got[c] for c in ORDER_LINES_SCHEMA.names) == row


def test_lateness_ignores_clock_changes(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = spark.createDataFrame([("2024-03-10", dt.datetime(2024, 3, 17, 0, 0, 0, 1))], "order_date string, ingested_at timestamp_ntz")
        assert tuple(sales.late_arrivals(rows).first())[2:] == (1, 1, 1.0, 7)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_views_of_the_session_stay(spark):
    spark.range(3).createOrReplaceTempView("sales")
    assert query_views(spark, "SELECT count(*) AS n FROM {sales}", sales=spark.range(5)).first().n == 5
    assert spark.table("sales").count() == 3
    spark.catalog.dropTempView("sales")
