"""Revenue as reported, recommendations and returning customers on small tables made up
for the tests, with results worked out by hand."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from ledgerflow.functions.columns import strict_date
from ledgerflow.operators import as_reported, recommend, returning
from ledgerflow.plans import analytics
from ledgerflow.sources.tables import read_table

LINES = "order_id long, line_no int, price int, quantity int, order_date string, ingested_at timestamp_ntz"
ARRIVALS = [
    (1, 1, 10, 1, "2024-01-05", datetime(2024, 1, 6)),
    (1, 1, 10, 1, "2024-01-05", datetime(2024, 1, 6)),  # delivered twice
    (1, 1, 10, 3, "2024-01-05", datetime(2024, 3, 1)),  # restated
    (2, 1, 7, 1, "2024-01-09", datetime(2024, 1, 10)),
    (2, 1, 7, 1, "2024-02-09", datetime(2024, 4, 10)),  # moved to another month
    (3, 1, None, 2, "2024-01-31", datetime(2024, 2, 1)),
    (4, 1, 5, 1, "2024-1-31", datetime(2024, 5, 1)),  # belongs to no month, but is the last arrival
    (None, 1, 99, 1, "2023-01-01", datetime(2023, 1, 1)),
]


def reported(rows) -> set:
    return {(r[0].month, r[1].month, *r[2:]) for r in rows}


def test_reports_show_what_was_known_at_their_month_end(spark):
    got = as_reported.revenue_as_reported(spark.createDataFrame(ARRIVALS, LINES)).collect()
    assert reported(got) == {
        (1, 1, 2, 17, None), (1, 2, 3, 17, 0), (1, 3, 3, 37, 20), (1, 4, 2, 30, -7), (1, 5, 2, 30, 0), (2, 4, 1, 7, None), (2, 5, 1, 7, 0)}
    assert len(got) == 7
    assert as_reported.revenue_as_reported(spark.createDataFrame([], LINES)).count() == 0


def test_later_arrivals_never_change_earlier_reports(spark, odd_dir):
    lines, may = read_table(spark, odd_dir, "order_lines"), F.lit(date(2023, 5, 1))
    early = as_reported.revenue_as_reported(lines.where(F.col("ingested_at") < may.cast("timestamp_ntz")))
    late = as_reported.revenue_as_reported(lines).where(F.col("report_month") < may)
    assert early.count() == late.count() > 100 and early.exceptAll(late).isEmpty()


@pytest.mark.parametrize("block", [500, 2])
def test_recommendations_follow_shared_purchases(spark, block):
    bought = [(1, 10), (1, 11), (1, 12), (2, 10), (2, 11), (3, 10), (4, 13), (5, 10), (5, 14), (None, 13), (4, None), (3, 10)]
    sales = spark.createDataFrame(bought, "customer_id long, product_id long")
    catalog = spark.createDataFrame([(10, True), (11, True), (12, True), (13, True), (14, False)], "product_id long, active boolean")
    got = {tuple(r) for r in recommend.recommend_products(sales, catalog, block=block).collect()}
    # 10 has four buyers, 11 two, 12 and 14 one each; 13 shares none, 14 is not active.
    assert got == {(2, 1, 12, 1.207107), (3, 1, 11, 0.707107), (3, 2, 12, 0.5), (5, 1, 11, 0.707107), (5, 2, 12, 0.5)}
    assert recommend.recommend_products(sales.limit(0), catalog).count() == 0


def test_recommendations_by_matrix_equal_those_by_joins(spark, sf_mid, monkeypatch):
    lines, catalog = (read_table(spark, sf_mid, t) for t in ("order_lines", "product_catalog"))
    by_matrix = {tuple(r) for r in recommend.recommend_products(lines, catalog, k=7).collect()}
    monkeypatch.setattr(recommend, "MOST_CELLS", 0)
    assert by_matrix == {tuple(r) for r in recommend.recommend_products(lines, catalog, k=7).collect()}
    assert len(by_matrix) > 1000


def chance_of_right_order(rows: list[tuple[float, bool]]) -> float:
    """Share of pairs of a returning and another customer that the score ranks rightly."""
    yes, no = ([s for s, r in rows if r is want] for want in (True, False))
    return sum((a > b) + (a == b) / 2 for a in yes for b in no) / (len(yes) * len(no))


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_returning_customers_rank_above_others(spark, request, which):
    data_dir, as_of = request.getfixturevalue(which), date(2024, 10, 1)
    lines = read_table(spark, data_dir, "order_lines").withColumn("day", strict_date("order_date")).where("customer_id is not null and day is not null")
    known = lines.where("day < '2024-10-01' and ingested_at < timestamp_ntz '2024-10-01'")
    orders = dict(known.groupBy("customer_id").agg(F.count_distinct("order_id")).collect())
    back = {r[0] for r in lines.where("day between '2024-10-01' and '2024-12-29'").select("customer_id").distinct().collect()}
    got = dict(analytics.predict_returning_customers(spark, data_dir, as_of).collect())
    assert set(got) == set(orders)
    assert all(0 <= p <= 1 for p in got.values())
    assert chance_of_right_order([(p, c in back) for c, p in got.items()]) > chance_of_right_order([(orders[c], c in back) for c in got]) - 0.02
    assert abs(sum(got.values()) / len(got) - sum(c in back for c in got) / len(got)) < 0.1
    unseen = dict(returning.return_probabilities(known, as_of).collect())
    assert all(abs(unseen[c] - p) < 0.01 for c, p in got.items())


def test_order_habits_take_one_group_per_customer(spark, capsys):
    schema = "customer_id long, order_id long, order_date string, ingested_at timestamp_ntz"
    lines = [(1, 1, "2024-01-01", datetime(2024, 1, 2)), (1, 1, "2024-01-01", datetime(2024, 1, 3)), (1, 2, "2024-09-01", datetime(2024, 9, 1)),
             (2, 3, "2024-06-01", datetime(2024, 9, 1)), (3, 4, "2024-09-30", datetime(2024, 9, 30))]
    habits = returning.order_habits(spark.createDataFrame(lines, schema), date(2024, 10, 1), 90, 1)
    habits.explain()
    plan = capsys.readouterr().out
    assert "Generate" in plan.partition("Aggregate")[0] and "Generate" not in plan.partition("Aggregate")[2]
    now, before = date(2024, 10, 1), date(2024, 7, 3)
    assert {tuple(r) for r in habits.collect()} == {
        (1, now, 2, 1, 2, 274, 30, 0.0), (1, before, 1, 0, 1, 184, 184, 1.0), (2, now, 1, 0, 1, 122, 122, 0.0), (3, now, 1, 1, 1, 1, 1, 0.0)}


def test_return_chances_without_a_past_to_learn_from(spark):
    schema = "customer_id long, order_id long, order_date string, ingested_at timestamp_ntz"
    lines = [(1, 1, "2024-09-30", datetime(2024, 9, 30)), (2, None, "2024-09-29", datetime(2024, 9, 30)), (3, 3, "2024-9-1", datetime(2024, 9, 2)),
             (4, 4, "2024-10-01", datetime(2024, 9, 2)), (5, 5, "2024-09-01", datetime(2024, 10, 1)), (None, 6, "2024-09-01", datetime(2024, 9, 2))]
    got = returning.return_probabilities(spark.createDataFrame(lines, schema), date(2024, 10, 1))
    assert {tuple(r) for r in got.collect()} == {(1, 0.5), (2, 0.5)}
    assert returning.return_probabilities(spark.createDataFrame([], schema), date(2024, 10, 1)).count() == 0
