"""Edge cases on small tables built here, and plan-shape checks."""

from __future__ import annotations

import datetime
import tempfile

from pyspark.sql import functions as F

from ledgerflow.functions.columns import money_label, normalize_label, ratio_half_up, strict_date
from ledgerflow.operators import cleaning, dashboard, ranking, sales, timeseries
from ledgerflow.plans import sales as sales_plans
from ledgerflow.sources.csv_io import read_csv, write_csv

EMP = "emp_id long, name string, age long, gender string, salary double, department string, join_date string"


def emp(spark, rows):
    return spark.createDataFrame(rows, EMP)


def test_validity_bounds(spark):
    rows = [(1, "a", 17, "F", 1.0, "X", None), (2, "b", 18, "F", 0.0, "X", None),
            (3, "c", 80, "F", 1.0, "X", None), (4, "d", 81, "F", 1.0, "X", None),
            (5, "e", 30, "F", -0.01, "X", None)]
    kept = sorted(r.emp_id for r in cleaning.clean_table(emp(spark, rows)).collect())
    assert kept == [2, 3]


def test_strict_threshold(spark):
    df = spark.createDataFrame([(1, "c", "p", 50000, 1), (2, "c", "p", 50001, 1)],
                               "order_id long, category string, product string, price int, quantity int")
    assert [r.order_id for r in sales.high_value_orders(df).collect()] == [2]


def test_half_even_fill_and_nan(spark):
    ages = emp(spark, [(1, "a", 20, "F", 1.0, "X", None), (2, "b", 21, "F", 3.0, "X", None),
                       (3, "c", None, "F", float("nan"), "X", None), (4, "d", 22, "F", None, "X", None)])
    fills = cleaning.fill_values(ages, {"salary": 2, "age": 0}).first()
    assert fills.age == 21 and fills.salary == 2.0
    assert cleaning.null_profile(ages).first().salary == 1
    filled = {r.emp_id: r.salary for r in cleaning.impute_mean(ages, {"salary": 2}).collect()}
    assert filled[3] == 2.0 and filled[4] == 2.0
    two = emp(spark, [(1, "a", 20, "F", 1.0, "X", None), (2, "b", 21, "F", 1.0, "X", None),
                      (3, "c", None, "F", 1.0, "X", None)])
    assert cleaning.fill_values(two, {"age": 0}).first().age == 20


def test_all_null_column_and_empty_table(spark):
    df = emp(spark, [(1, "a", None, "F", 1.0, "X", None), (2, "b", None, "M", 2.0, "Y", None)])
    out = cleaning.impute_mean(df, {"age": 0}).collect()
    assert all(r.age is None for r in out)
    empty = emp(spark, [])
    assert tuple(cleaning.cleaning_audit(empty).first()) == (0, 0, 0, 0, 0)
    assert tuple(cleaning.null_profile(empty).first()) == (0,) * 7


def test_padding_survives_and_labels(spark):
    rows = [(1, "a", 30, "F", 1.0, "HR", None), (1, "a", 30, "F", 1.0, " HR", None)]
    assert cleaning.clean_table(emp(spark, rows)).count() == 2
    labels = spark.createDataFrame([("QA",), ("R&D 1",), ("Café",)], "d string")
    assert [r[0] for r in labels.select(normalize_label("d")).collect()] == ["Qa", "Rd ", "Caf"]


def test_two_empty_rows_audit(spark):
    rows = [(None,) * 7, (None,) * 7, (1, "a", 30, "F", 1.0, "HR", None)]
    assert tuple(cleaning.cleaning_audit(emp(spark, rows)).first()) == (3, 1, 1, 0, 1)


def test_dates_and_wide_revenue(spark):
    df = spark.createDataFrame([("2021-02-30",), ("2021-3-5",), (" 2021-03-05",), ("2021-03-05",)], "s string")
    assert [r[0] for r in df.select(strict_date("s")).collect()] == [None, None, None, datetime.date(2021, 3, 5)]
    big = spark.createDataFrame([(100000, 100000)], "price int, quantity int")
    assert sales.with_revenue(big).first().revenue == 10_000_000_000


def test_month_pooling(spark):
    df = spark.createDataFrame([(1, 1, 1, "2023-01-05"), (2, 1, 1, "2024-01-05")],
                               "order_id long, price int, quantity int, order_date string")
    assert sales.monthly_revenue(df).count() == 1
    assert sales.monthly_revenue(df, by_year=True).count() == 2


def test_ties(spark):
    df = spark.createDataFrame([("A", "p1", 10), ("A", "p2", 10), ("A", "p3", 5), ("B", "q", None)],
                               "category string, product string, revenue long")
    top = sorted(tuple(r) for r in ranking.top_within(df, "category", "revenue", 1).collect())
    assert top == [("A", "p1", 10, 1), ("A", "p2", 10, 1), ("B", "q", None, 1)]
    ranks = sorted(tuple(r) for r in ranking.rank_within(df, "category", "revenue").collect())
    assert ranks == [("A", "p1", 10, 1), ("A", "p2", 10, 1), ("A", "p3", 5, 3), ("B", "q", None, 1)]
    totals = spark.createDataFrame([("b", "c", 1, 10), ("a", "c", 1, 10), ("z", "c", 1, 20)],
                                   "product string, category string, total_units long, total_revenue long")
    assert [r.product for r in ranking.top_products(totals, 2).collect()] == ["z", "a"]


def test_growth_gaps(spark):
    df = spark.createDataFrame([(1, 1, "2024-01-10"), (0, 1, "2024-04-10"), (5, 1, "2024-07-10"),
                                (7, 1, "2025-01-10")],
                               "price int, quantity int, order_date string")
    rows = [(r.prev_revenue, r.growth_pct) for r in timeseries.quarter_growth(df).collect()]
    assert rows == [(None, None), (1, -100.0), (0, None), (None, None)]


def test_rounding_and_money(spark):
    df = spark.createDataFrame([(1, 8), (-1, 8), (5, 2), (2, 3), (1, 0)], "a long, b long")
    got = [r[0] for r in df.select(ratio_half_up("a", "b", 2)).collect()]
    assert got == [0.13, -0.13, 2.5, 0.67, None]
    money = spark.createDataFrame([(870000,), (34900,), (75000,), (418000,), (12345678,), (-5,), (None,)], "v long")
    out = money.select(*[money_label("v", s).alias(s) for s in ("lakh", "thousands", "indian", "western")]).collect()
    assert tuple(out[0]) == ("₹8.7L", "₹870K", "₹8,70,000", "₹870,000")
    assert out[1].thousands == "₹34.9K" and out[2].thousands == "₹75K"
    assert out[3].indian == "₹4,18,000" and out[3].western == "₹418,000"
    assert out[4].indian == "₹1,23,45,678"
    assert tuple(out[5]) == ("-₹0.0L", "-₹0K", "-₹5", "-₹5")
    assert tuple(out[6]) == (None, None, None, None)


def test_csv_round_trip_cells(spark):
    rows = [(1, " a ", None, "", 1.5, 'x "q"\ny', "2020-01-01"),
            (2, "\\N", None, "\\", None, "\\\\N", "\\x"),
            (3, "a\\b", 40, "\\\\", 2.5, "N\\", None)]
    df = emp(spark, rows)
    path = tempfile.mkdtemp(prefix="csv-") + "/out"
    write_csv(df, path)
    assert [tuple(r) for r in read_csv(spark, path, df.schema).collect()] == rows


def test_channel_split_merges_in_store(spark):
    df = spark.createDataFrame([(1, "Store"), (2, "In-Store"), (3, "Online"), (None, "Online")],
                               "order_id long, channel string")
    rollup = dashboard.sales_rollup(df.withColumn("category", F.lit("c")).withColumn("region", F.lit("r"))
                                    .withColumn("product", F.lit("p")).withColumn("price", F.lit(1))
                                    .withColumn("quantity", F.lit(1)).withColumn("order_date", F.lit(None).cast("string")))
    rows = [tuple(r) for r in dashboard.channel_split(rollup).collect()]
    assert rows == [(1, "In-Store", 2, 66.7), (2, "Online", 1, 33.3)]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm(spark, sf_small):
    for q in (sales_plans.sales_by_category, sales_plans.rank_orders_within_category,
              sales_plans.top_order_per_category, sales_plans.catalog_mismatch_lines):
        plan = _plan(q(spark, sf_small))
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    top = _plan(sales_plans.top_order_per_category(spark, sf_small))
    assert "Window " in top and "HashAggregate" in top
    assert "TakeOrderedAndProject" in _plan(sales_plans.top_products(spark, sf_small))
    scan = _plan(sales_plans.sales_by_channel(spark, sf_small))
    assert "ReadSchema: struct<order_id:bigint,price:int,quantity:int,channel:string>" in scan


def test_filters_reach_the_scan(spark, sf_small):
    from ledgerflow.plans import building_blocks as bb

    plan = _plan(bb.require_working_age(spark, sf_small))
    assert "PushedFilters: [IsNotNull(age), GreaterThanOrEqual(age,18), LessThanOrEqual(age,80)]" in plan
    plan = _plan(bb.require_emp_id(spark, sf_small))
    assert "PushedFilters: [IsNotNull(emp_id)]" in plan


def test_cleaning_handles_awkward_column_names(spark):
    df = spark.createDataFrame(
        [(1, 2.0, " x ", "HR", "keep"), (None, None, None, None, None), (3, None, "y", None, None),
         (None, 5.0, "z", "Ops", None)],
        "`emp.id` long, `pay rate` double, `full name` string, `dept.name` string, `_reason` string")
    spec = cleaning.CleaningSpec(mean_fills={"pay rate": 2}, constant_fills={"dept.name": "Unknown"},
                                 trimmed=("full name",), labels=("dept.name",),
                                 rules=(cleaning.Rule("id", "emp.id", "not_null"),), casts={"emp.id": "int"})
    clean = cleaning.clean_table(df, spec).collect()
    assert sorted((r["emp.id"], r["pay rate"], r["full name"], r["dept.name"], r["_reason"]) for r in clean) == [
        (1, 2.0, "x", "Hr", "keep"), (3, 3.5, "y", "Unknown", None)]
    assert tuple(cleaning.cleaning_audit(df, spec).first()) == (4, 0, 1, 1, 2)
    assert [r.reason for r in cleaning.rejected_rows(df, spec).collect()] == ["id"]
    assert tuple(cleaning.null_profile(df).first()) == (2, 2, 1, 2, 3)
