"""Dated versions, shared orders and cohorts on small tables made up for the tests,
with results worked out by hand."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import baskets, history
from ledgerflow.plans import employees

NAN = float("nan")


def at(day: int, hour: int = 0) -> datetime:
    return datetime(2024, 3, day, hour)


CAPTURES = [
    (1, "Asha", 10.0, None), (1, "Asha", 10.0, at(1)), (1, "Asha", 12.0, at(1, 5)), (1, "Asha", 12.0, at(1, 9)),
    (1, "Asha", 12.0, at(4)), (1, "Asha", 10.0, at(4, 1)), (1, "Asha", 10.0, at(6)), (1, "Asha", 10.0, at(6)),
    (2, None, NAN, at(2)), (2, None, NAN, at(3)), (2, None, None, at(5)),
    (None, "Nobody", 1.0, at(1)),
]
VERSIONS = [
    (1, "Asha", 10.0, None, at(1, 5)), (1, "Asha", 12.0, at(1, 5), at(4, 1)), (1, "Asha", 10.0, at(4, 1), None),
    (2, None, "NaN", at(2), at(5)), (2, None, None, at(5), None),
]


@pytest.mark.parametrize("backwards", [False, True])
def test_a_change_starts_a_version_and_load_order_does_not_matter(spark, backwards):
    rows = CAPTURES[::-1] if backwards else CAPTURES
    records = spark.createDataFrame(rows, "emp_id long, name string, salary double, extract_ts timestamp_ntz")
    got = [tuple("NaN" if v != v else v for v in r) for r in history.dated_versions(records, "emp_id", "extract_ts").collect()]
    assert sorted(got, key=repr) == sorted(VERSIONS, key=repr)
    assert history.dated_versions(records.limit(0), "emp_id", "extract_ts").count() == 0


def test_the_last_versions_are_the_employee_master(spark, odd_dir):
    last = employees.employee_history(spark, odd_dir).where("valid_to is null").drop("valid_from", "valid_to")
    master = employees.upsert_employee_master(spark, odd_dir).drop("extract_ts")
    assert last.count() == master.count() and last.exceptAll(master).isEmpty()


@pytest.mark.parametrize("block", [500, 7])
def test_an_order_of_thousands_of_products(spark, block):
    size = 60 if block == 7 else 1200
    large = [(1, p) for p in range(size)]
    lines = [*large, *large[:9], (2, 0), (2, 1), (3, 1), (4, None), (None, 5), (None, 6)]
    got = {(r["product_a"], r["product_b"]): tuple(r)[2:] for r in baskets.bought_together(
        spark.createDataFrame(lines, "order_id long, product_id long"), block).where("product_a < 3 or product_b > 50").collect()}
    assert got[0, 1] == (2, 2, 3, 1.0) and got[0, 2] == (1, 2, 1, 1.5) and got[1, size - 1] == (1, 3, 1, 1.0) and got[2, 51] == (1, 1, 1, 3.0)
    assert len(got) == sum(a < 3 or b > 50 for a in range(size) for b in range(a + 1, size))


def test_cohorts_cover_all_customers(spark, odd_dir):
    from ledgerflow.functions.columns import strict_date
    from ledgerflow.plans import analytics
    first = analytics.customer_cohort_retention(spark, odd_dir).where("months_since = 0")
    assert first.where("retention <> 1").isEmpty()
    lines = spark.read.parquet(f"{odd_dir}/order_lines.parquet").where(strict_date("order_date").isNotNull())
    assert first.agg(F.sum("cohort_size")).first()[0] == lines.agg(F.count_distinct("customer_id")).first()[0]
