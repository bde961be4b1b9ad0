"""Single operators applied to whole raw tables.

Loading with inferred or declared types, SQL over a named view, projection,
row filters, fills, casts, sorting and the text, date and rounding built-ins that
the cleaning and reporting jobs are made of. Each function takes
``(spark, data_dir)``; the ``*_SQL`` constants state the results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.columns import ratio_half_up as half_up
from ledgerflow.functions.columns import strict_date
from ledgerflow.operators import cleaning, ranking
from ledgerflow.operators import sales as ops
from ledgerflow.plans.sales import CATEGORY_REGION_SALES_SQL
from ledgerflow.plans.sql_parts import ORDER_DATE, REVENUE, ratio_half_up
from ledgerflow.plans.sql_parts import strict_date as strict_date_sql
from ledgerflow.sources.csv_io import read_csv, write_csv
from ledgerflow.sources.tables import ORDER_LINES_SCHEMA, load_inferred, load_typed, read_table, table_path
from ledgerflow.sources.workspace import run_dir


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_lines")


def _employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "employee_records")


def load_inferred_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order lines with column types taken from the file itself."""
    return load_inferred(spark, table_path(data_dir, "order_lines"))


def load_typed_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order lines read against the declared all-nullable schema."""
    return load_typed(spark, table_path(data_dir, "order_lines"), ORDER_LINES_SCHEMA)


ORDER_LINES_SQL = "SELECT * FROM order_lines"


def order_lines_csv_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The order lines written as headed CSV to a new folder and read back."""
    out = out_dir or run_dir(spark, "order_lines_csv")
    write_csv(_lines(spark, data_dir), out)
    return read_csv(spark, out, ORDER_LINES_SCHEMA)


def query_views(spark: SparkSession, sql: str, **tables: DataFrame) -> DataFrame:
    """Run ``sql`` over DataFrames, each named by its keyword in braces. Views that
    the session already has stay as they are."""
    return spark.sql(sql, **tables)


# Category x region breakdown as SQL text over the table ``{sales}``; the mean is
# rounded half-up exactly from the integer sum and count.
SALES_VIEW_SQL = """
SELECT category, region, count(order_id) AS orders,
       sum(CAST(price AS BIGINT) * CAST(quantity AS BIGINT)) AS total_revenue,
       CASE WHEN count(CAST(price AS BIGINT) * quantity) > 0 THEN
         signum(sum(CAST(price AS BIGINT) * quantity))
         * CAST((abs(CAST(sum(CAST(price AS BIGINT) * quantity) AS DECIMAL(38, 0))) * 200
                 + count(CAST(price AS BIGINT) * quantity))
                div (2 * count(CAST(price AS BIGINT) * quantity)) AS DOUBLE) / 100
       END AS avg_revenue
FROM {sales}
GROUP BY category, region
ORDER BY category ASC NULLS FIRST, total_revenue DESC NULLS LAST, region ASC NULLS FIRST
"""


def category_region_by_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The category x region breakdown written as SQL over a ``sales`` view."""
    return query_views(spark, SALES_VIEW_SQL, sales=_lines(spark, data_dir))


QUERY_VIEWS_SQL = CATEGORY_REGION_SALES_SQL


def project_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order id, product and revenue of every line, with the date as ``sold_on``."""
    return ops.project(ops.with_revenue(_lines(spark, data_dir)), "order_id", "product", "revenue",
                       sold_on="order_date")


PROJECT_SQL = f"SELECT order_id, product, {REVENUE} AS revenue, order_date AS sold_on FROM order_lines"


def with_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line with its 64-bit revenue added."""
    return ops.with_revenue(_lines(spark, data_dir))


WITH_REVENUE_SQL = f"SELECT *, {REVENUE} AS revenue FROM order_lines"


def require_min_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee rows with a salary of at least 0 (null fails)."""
    return ops.require_min(_employees(spark, data_dir), "salary", 0)


REQUIRE_MIN_SQL = "SELECT * FROM employee_records WHERE salary >= 0"


def require_working_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee rows aged 18 to 80 inclusive (null fails)."""
    return ops.require_between(_employees(spark, data_dir), "age", 18, 80)


REQUIRE_BETWEEN_SQL = "SELECT * FROM employee_records WHERE age BETWEEN 18 AND 80"


def require_emp_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee rows that carry an employee id."""
    return ops.require_not_null(_employees(spark, data_dir), "emp_id")


REQUIRE_NOT_NULL_SQL = "SELECT * FROM employee_records WHERE emp_id IS NOT NULL"


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw employee rows with missing salary and age filled by their rounded means."""
    return cleaning.impute_mean(_employees(spark, data_dir), {"salary": 2, "age": 0})


IMPUTE_MEAN_SQL = """
SELECT emp_id, name, coalesce(age, (SELECT CAST(round_even(avg(age), 0) AS BIGINT) FROM employee_records)) AS age,
       gender,
       CASE WHEN salary IS NULL OR isnan(salary)
            THEN (SELECT round_even(avg(salary) FILTER (WHERE NOT isnan(salary)), 2) FROM employee_records)
            ELSE salary END AS salary,
       department, join_date, extract_ts
FROM employee_records
"""


def fill_constants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw employee rows with missing department and gender set to ``Unknown``."""
    return cleaning.fill_constants(_employees(spark, data_dir), {"department": "Unknown", "gender": "Unknown"})


FILL_CONSTANTS_SQL = """
SELECT emp_id, name, age, coalesce(gender, 'Unknown') AS gender, salary,
       coalesce(department, 'Unknown') AS department, join_date, extract_ts
FROM employee_records
"""


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw employee rows typed as in the cleaned table (join date parsed strictly)."""
    spec = cleaning.EMPLOYEE_SPEC
    return cleaning.cast_columns(_employees(spark, data_dir), spec.casts, spec.dates)


CAST_COLUMNS_SQL = f"""
SELECT CAST(emp_id AS INTEGER) AS emp_id, name, CAST(age AS INTEGER) AS age, gender,
       CAST(salary AS FLOAT) AS salary, department, {strict_date_sql('join_date')} AS join_date, extract_ts
FROM employee_records
"""


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of raw order lines."""
    return ops.row_count(_lines(spark, data_dir))


ROW_COUNT_SQL = "SELECT count(*) AS row_count FROM order_lines"


def sort_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All lines sorted by region ascending, then revenue descending, then id."""
    lines = ops.with_revenue(_lines(spark, data_dir)).select("order_id", "line_no", "region", "revenue")
    return ranking.sort_rows(lines, F.asc("region"), F.desc("revenue"), F.asc("order_id"), F.asc("line_no"))


SORT_ROWS_SQL = f"""
SELECT order_id, line_no, region, {REVENUE} AS revenue FROM order_lines
ORDER BY region NULLS FIRST, revenue DESC NULLS LAST, order_id NULLS FIRST, line_no NULLS FIRST
"""


def _employee_text(spark: SparkSession, data_dir: str, expr, name: str) -> DataFrame:
    return _employees(spark, data_dir).select("emp_id", expr.alias(name))


def trim_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee names with leading and trailing spaces removed."""
    return _employee_text(spark, data_dir, F.trim("name"), "name")


TRIM_TEXT_SQL = "SELECT emp_id, trim(name, ' ') AS name FROM employee_records"


def lower_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department labels in lower case."""
    return _employee_text(spark, data_dir, F.lower("department"), "department")


LOWER_TEXT_SQL = "SELECT emp_id, lower(department) AS department FROM employee_records"


def letters_only_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department labels with everything but letters and whitespace deleted."""
    return _employee_text(spark, data_dir, F.regexp_replace("department", r"[^A-Za-z\s]", ""), "department")


STRIP_PATTERN_SQL = ("SELECT emp_id, regexp_replace(department, '[^A-Za-z\\s]', '', 'g') AS department "
                     "FROM employee_records")


def title_case_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee names capitalised word by word (words split on spaces)."""
    return _employee_text(spark, data_dir, F.initcap(F.lower("name")), "name")


TITLE_CASE_SQL = ("SELECT emp_id, array_to_string(list_transform(string_split(lower(name), ' '), "
                  "lambda w: concat(upper(w[1:1]), w[2:])), ' ') AS name FROM employee_records")


def parse_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line's order date text with its strictly parsed date."""
    return _lines(spark, data_dir).select("order_id", "line_no", "order_date",
                                          strict_date("order_date").alias("parsed_date"))


PARSE_DATE_SQL = f"SELECT order_id, line_no, order_date, {ORDER_DATE} AS parsed_date FROM order_lines"


def order_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line's order month number (null without a valid date)."""
    return _lines(spark, data_dir).select("order_id", "line_no", F.month(strict_date("order_date")).alias("month"))


EXTRACT_MONTH_SQL = f"SELECT order_id, line_no, CAST(month({ORDER_DATE}) AS INTEGER) AS month FROM order_lines"


def rounded_region_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean unit price per region rounded half-up to whole rupees and to paise."""
    lines = _lines(spark, data_dir)
    return lines.groupBy("region").agg(
        half_up(F.sum(F.col("price").cast("long")), F.count("price"), 0).alias("mean_price_rupees"),
        half_up(F.sum(F.col("price").cast("long")), F.count("price"), 2).alias("mean_price"),
    )


ROUND_MEASURE_SQL = f"""
SELECT region, {ratio_half_up('sum(price)', 'count(price)', 0)} AS mean_price_rupees,
       {ratio_half_up('sum(price)', 'count(price)', 2)} AS mean_price
FROM order_lines GROUP BY region
"""
