"""Single-operator queries against their DuckDB statements."""

from __future__ import annotations

import pytest

from ledgerflow.plans import building_blocks as bb
from ledgerflow.sources import csv_io
from tests.compare import assert_same

CASES = [
    (bb.load_inferred_order_lines, bb.ORDER_LINES_SQL, False),
    (bb.load_typed_order_lines, bb.ORDER_LINES_SQL, False),
    (bb.order_lines_csv_roundtrip, bb.ORDER_LINES_SQL, False),
    (bb.category_region_by_sql, bb.QUERY_VIEWS_SQL, True),
    (bb.project_lines, bb.PROJECT_SQL, False),
    (bb.with_revenue, bb.WITH_REVENUE_SQL, False),
    (bb.require_min_salary, bb.REQUIRE_MIN_SQL, False),
    (bb.require_working_age, bb.REQUIRE_BETWEEN_SQL, False),
    (bb.require_emp_id, bb.REQUIRE_NOT_NULL_SQL, False),
    (bb.impute_mean, bb.IMPUTE_MEAN_SQL, False),
    (bb.fill_constants, bb.FILL_CONSTANTS_SQL, False),
    (bb.cast_columns, bb.CAST_COLUMNS_SQL, False),
    (bb.row_count, bb.ROW_COUNT_SQL, False),
    (bb.sort_lines, bb.SORT_ROWS_SQL, True),
    (bb.trim_names, bb.TRIM_TEXT_SQL, False),
    (bb.lower_departments, bb.LOWER_TEXT_SQL, False),
    (bb.letters_only_departments, bb.STRIP_PATTERN_SQL, False),
    (bb.title_case_names, bb.TITLE_CASE_SQL, False),
    (bb.parse_order_dates, bb.PARSE_DATE_SQL, False),
    (bb.order_months, bb.EXTRACT_MONTH_SQL, False),
    (bb.rounded_region_prices, bb.ROUND_MEASURE_SQL, False),
]


@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_sql(spark, request, which, query, sql, ordered):
    data_dir = request.getfixturevalue(which)
    assert_same(query(spark, data_dir), data_dir, sql, ordered)


def test_csv_is_written_in_files_of_bounded_length(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_io, "ROWS_PER_FILE", 10)
    rows = spark.range(95).selectExpr("id", "concat('a\n', id) as text").coalesce(1)
    csv_io.write_csv(rows, str(tmp_path / "out"))
    read = csv_io.read_csv(spark, str(tmp_path / "out"), rows.schema)
    assert len(read.inputFiles()) == 10 and sorted(read.collect()) == rows.collect()
