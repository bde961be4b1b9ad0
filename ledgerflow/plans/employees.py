"""Employee extract cleaning jobs.

Each function takes ``(spark, data_dir)`` and reads ``employee_records`` with its
declared schema. The ``*_SQL`` constants state the results in DuckDB SQL.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions.columns import mean_half_up
from ledgerflow.operators import cleaning as ops
from ledgerflow.operators.history import dated_versions
from ledgerflow.operators.quality import latest_per_key
from ledgerflow.plans.sql_parts import ratio_half_up, strict_date
from ledgerflow.sources.csv_io import read_csv, write_csv
from ledgerflow.sources.snapshots import LatestVersionTable
from ledgerflow.sources.tables import EMPLOYEE_SCHEMA, read_table
from ledgerflow.sources.workspace import run_dir

# Types of a cleaned employee row.
CLEAN_SCHEMA = T.StructType([
    T.StructField("emp_id", T.IntegerType(), True),
    T.StructField("name", T.StringType(), True),
    T.StructField("age", T.IntegerType(), True),
    T.StructField("gender", T.StringType(), True),
    T.StructField("salary", T.FloatType(), True),
    T.StructField("department", T.StringType(), True),
    T.StructField("join_date", T.DateType(), True),
    T.StructField("extract_ts", T.TimestampNTZType(), True),
])


def employee_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "employee_records")


def employee_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count of every column of the raw extract, in one row."""
    return ops.null_profile(employee_records(spark, data_dir))


EMPLOYEE_NULL_PROFILE_SQL = """
SELECT count(*) FILTER (WHERE emp_id IS NULL) AS emp_id, count(*) FILTER (WHERE name IS NULL) AS name,
       count(*) FILTER (WHERE age IS NULL) AS age, count(*) FILTER (WHERE gender IS NULL) AS gender,
       count(*) FILTER (WHERE salary IS NULL) AS salary,
       count(*) FILTER (WHERE department IS NULL) AS department,
       count(*) FILTER (WHERE join_date IS NULL) AS join_date,
       count(*) FILTER (WHERE extract_ts IS NULL) AS extract_ts
FROM employee_records
"""


def distinct_employee_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.drop_duplicates(employee_records(spark, data_dir))


DISTINCT_EMPLOYEE_ROWS_SQL = "SELECT DISTINCT * FROM employee_records"

_EMPTY = ("emp_id IS NULL AND name IS NULL AND age IS NULL AND gender IS NULL AND "
          "(salary IS NULL OR isnan(salary)) AND department IS NULL AND join_date IS NULL "
          "AND extract_ts IS NULL")


def drop_empty_employee_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.drop_empty_rows(employee_records(spark, data_dir))


DROP_EMPTY_EMPLOYEE_ROWS_SQL = f"SELECT * FROM employee_records WHERE NOT ({_EMPTY})"


def employee_fill_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean salary (2 places) and mean age (whole) over distinct, non-empty rows."""
    staged = ops.drop_empty_rows(ops.drop_duplicates(employee_records(spark, data_dir)))
    fills = ops.fill_values(staged, {"salary": 2, "age": 0})
    return fills.select(F.col("salary").alias("salary_fill"), F.col("age").alias("age_fill"))


_STAGED = f"(SELECT * FROM (SELECT DISTINCT * FROM employee_records) WHERE NOT ({_EMPTY}))"

EMPLOYEE_FILL_VALUES_SQL = f"""
SELECT round_even(avg(salary) FILTER (WHERE NOT isnan(salary)), 2) AS salary_fill,
       CAST(round_even(avg(age), 0) AS BIGINT) AS age_fill
FROM {_STAGED}
"""


def _normalized_sql(col: str) -> str:
    inner = f"regexp_replace(trim(lower({col}), ' '), '[^a-z\\s]', '', 'g')"
    return (f"array_to_string(list_transform(string_split({inner}, ' '), "
            f"lambda w: concat(upper(w[1:1]), w[2:])), ' ')")


def department_label_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw department label, its normalised form and its row count."""
    return ops.department_label_map(employee_records(spark, data_dir))


DEPARTMENT_LABEL_MAP_SQL = f"""
SELECT department AS raw_department,
       CASE WHEN department IS NULL THEN 'Unknown' ELSE {_normalized_sql('department')} END AS department,
       count(*) AS rows
FROM employee_records GROUP BY department
"""


def _prepared_sql(source: str) -> str:
    """Stages 1-4 of the cleaning over ``source`` with the first failing rule."""
    staged = f"(SELECT * FROM (SELECT DISTINCT * FROM {source}) WHERE NOT ({_EMPTY}))"
    return f"""
(SELECT *, CASE WHEN salary IS NULL OR salary < 0 THEN 'salary'
                WHEN age IS NULL OR age < 18 OR age > 80 THEN 'age'
                WHEN emp_id IS NULL THEN 'emp_id' END AS reason
 FROM (
  SELECT n.emp_id, trim(n.name, ' ') AS name, coalesce(n.age, f.af) AS age,
         coalesce(n.gender, 'Unknown') AS gender,
         CASE WHEN n.salary IS NULL OR isnan(n.salary) THEN f.sf ELSE n.salary END AS salary,
         CASE WHEN n.department IS NULL THEN 'Unknown' ELSE {_normalized_sql('n.department')} END AS department,
         n.join_date, n.extract_ts
  FROM {staged} n,
       (SELECT round_even(avg(salary) FILTER (WHERE NOT isnan(salary)), 2) AS sf,
               CAST(round_even(avg(age), 0) AS BIGINT) AS af FROM {staged}) f))"""


def _clean_sql(source: str) -> str:
    return f"""
SELECT CAST(emp_id AS INTEGER) AS emp_id, name, CAST(age AS INTEGER) AS age, gender,
       CAST(salary AS FLOAT) AS salary, department, {strict_date('join_date')} AS join_date, extract_ts
FROM {_prepared_sql(source)} WHERE reason IS NULL
"""


def rejected_employee_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the validity rules reject, after fills and normalisation, with the rule."""
    return ops.rejected_rows(employee_records(spark, data_dir), ops.EMPLOYEE_SPEC)


REJECTED_EMPLOYEE_ROWS_SQL = f"SELECT * FROM {_prepared_sql('employee_records')} WHERE reason IS NOT NULL"


def employee_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows removed at each cleaning stage, balancing to the cleaned row count."""
    return ops.cleaning_audit(employee_records(spark, data_dir), ops.EMPLOYEE_SPEC)


EMPLOYEE_CLEANING_AUDIT_SQL = f"""
SELECT (SELECT count(*) FROM employee_records) AS original_rows,
       (SELECT count(*) FROM employee_records) - (SELECT count(*) FROM (SELECT DISTINCT * FROM employee_records)) AS duplicates_removed,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM employee_records) WHERE {_EMPTY}) AS empty_removed,
       (SELECT count(*) FROM {_prepared_sql('employee_records')} WHERE reason IS NOT NULL) AS invalid_removed,
       (SELECT count(*) FROM {_prepared_sql('employee_records')} WHERE reason IS NULL) AS final_rows
"""


def clean_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """All six cleaning stages as one lazy plan (no files written)."""
    return ops.clean_table(employee_records(spark, data_dir), ops.EMPLOYEE_SPEC)


def clean_employee_records(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The cleaning job: read the extract with declared types, write the null
    profile, the stage audit, the rejected rows and the cleaned rows as headed
    CSV, and return the cleaned rows as read back from that CSV.

    The distinct rows (with their multiplicity) are written once and every later
    stage reads them, so the raw extract is scanned only twice and no stage
    recomputes another's lineage.
    """
    out = out_dir or run_dir(spark, "clean_employee_records")
    raw = employee_records(spark, data_dir)
    ops.null_profile(raw).write.mode("overwrite").parquet(os.path.join(out, "null_profile"))

    spec = ops.EMPLOYEE_SPEC
    cols = raw.columns
    raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("_m")).write.mode("overwrite").parquet(
        os.path.join(out, "distinct_rows"))
    distinct = spark.read.parquet(os.path.join(out, "distinct_rows"))
    empty = ops.all_missing(raw)
    non_empty = distinct.filter(~empty).drop("_m")
    filled = ops.fill_constants(ops.impute_mean(non_empty, spec.mean_fills), spec.constant_fills)
    prepared = ops.clean_text(filled, spec).withColumn(
        "_reason", ops.failed_rule(spec))
    prepared.write.mode("overwrite").parquet(os.path.join(out, "prepared"))
    prepared = spark.read.parquet(os.path.join(out, "prepared"))

    rejected = prepared.filter(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    rejected.write.mode("overwrite").parquet(os.path.join(out, "rejected"))
    kept = prepared.filter(F.col("_reason").isNull()).drop("_reason")
    write_csv(ops.cast_columns(kept, spec.casts, spec.dates), os.path.join(out, "clean_csv"))

    zero = F.lit(0).cast("long")
    counts = distinct.agg(
        F.coalesce(F.sum("_m"), zero).alias("original_rows"),
        F.coalesce(F.sum(F.col("_m") - 1), zero).alias("duplicates_removed"),
        F.count_if(empty).alias("empty_removed"),
    )
    s5 = prepared.agg(F.struct(F.count_if(F.col("_reason").isNotNull()).alias("i"),
                               F.count_if(F.col("_reason").isNull()).alias("f"))).scalar()
    counts.withColumn("_s5", s5).select("original_rows", "duplicates_removed", "empty_removed",
                                        F.col("_s5.i").alias("invalid_removed"), F.col("_s5.f").alias("final_rows")) \
        .write.mode("overwrite").parquet(os.path.join(out, "audit"))
    return read_csv(spark, os.path.join(out, "clean_csv"), CLEAN_SCHEMA)


CLEAN_EMPLOYEE_RECORDS_SQL = _clean_sql("employee_records")


def employee_csv_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the raw extract as headed CSV to a new folder and read it back with
    the declared types; the result equals the input as a multiset."""
    out = out_dir or run_dir(spark, "employee_csv_roundtrip")
    write_csv(employee_records(spark, data_dir), out, mode="overwrite")
    return read_csv(spark, out, EMPLOYEE_SCHEMA)


EMPLOYEE_CSV_ROUNDTRIP_SQL = "SELECT * FROM employee_records"


def employee_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee ids with more than one distinct record and when they were captured."""
    return ops.distinct_versions(employee_records(spark, data_dir), "emp_id", "extract_ts")


EMPLOYEE_ID_CONFLICTS_SQL = """
SELECT emp_id, count(*) AS versions, min(extract_ts) AS first_extract, max(extract_ts) AS last_extract
FROM (SELECT DISTINCT * FROM employee_records WHERE emp_id IS NOT NULL)
GROUP BY emp_id HAVING count(*) >= 2
"""


def headcount(clean: DataFrame) -> DataFrame:
    return clean.groupBy("department").agg(
        F.count(F.lit(1)).alias("headcount"),
        F.round(F.avg(F.col("salary").cast("double")), 2).alias("avg_salary"),
        mean_half_up("age", 2).alias("avg_age"),
    )


def department_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headcount, mean salary and mean age per department of the cleaned table."""
    return headcount(clean_employees(spark, data_dir))


DEPARTMENT_HEADCOUNT_SQL = f"""
SELECT department, count(*) AS headcount, round(avg(CAST(salary AS DOUBLE)), 2) AS avg_salary,
       {ratio_half_up('sum(age)', 'count(age)', 2)} AS avg_age
FROM ({CLEAN_EMPLOYEE_RECORDS_SQL}) GROUP BY department
"""


def approx_median_salary_by_department(spark: SparkSession, data_dir: str,
                                       accuracy: int = 10000) -> DataFrame:
    """Headcount and approximate median salary per department of the cleaned table;
    the median is a mergeable quantile sketch, within 1/accuracy of the true rank."""
    clean = clean_employees(spark, data_dir)
    return clean.groupBy("department").agg(
        F.count(F.lit(1)).alias("headcount"),
        F.percentile_approx("salary", 0.5, accuracy).alias("median_salary"),
    )


def employee_master(records: DataFrame) -> DataFrame:
    """The latest captured record of each employee (null ids left out)."""
    return latest_per_key(records, ["emp_id"], "extract_ts")


def upsert_employee_master(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge the extract into the employee master by emp_id, later captures
    replacing earlier ones; applying the same extract again changes nothing."""
    table = LatestVersionTable(spark, table_dir or run_dir(spark, "employee_master"), ["emp_id"], "extract_ts")
    records = employee_records(spark, data_dir)
    table.merge(records, "full-extract")
    table.merge(records, "full-extract")
    return table.read()


UPSERT_EMPLOYEE_MASTER_SQL = """
SELECT emp_id, name, age, gender, salary, department, join_date, extract_ts
FROM (SELECT DISTINCT * FROM employee_records WHERE emp_id IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY emp_id ORDER BY extract_ts DESC NULLS LAST, name DESC NULLS LAST,
    age DESC NULLS LAST, gender DESC NULLS LAST, salary DESC NULLS LAST, department DESC NULLS LAST,
    join_date DESC NULLS LAST) = 1
"""


def employee_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the dated history of every employee's record, to see when salary,
    department or other details changed; return the written table."""
    out = out_dir or run_dir(spark, "employee_history")
    dated_versions(employee_records(spark, data_dir), "emp_id", "extract_ts").write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


EMPLOYEE_HISTORY_SQL = """
WITH once AS (
  SELECT * FROM employee_records WHERE emp_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY emp_id, extract_ts ORDER BY name DESC NULLS LAST, age DESC NULLS LAST,
      gender DESC NULLS LAST, salary DESC NULLS LAST, department DESC NULLS LAST, join_date DESC NULLS LAST) = 1
),
marked AS (
  SELECT *, lag({'a': name, 'b': age, 'c': gender, 'd': salary, 'e': department, 'f': join_date}) OVER w
         IS DISTINCT FROM {'a': name, 'b': age, 'c': gender, 'd': salary, 'e': department, 'f': join_date} AS starts
  FROM once WINDOW w AS (PARTITION BY emp_id ORDER BY extract_ts NULLS FIRST)
)
SELECT emp_id, name, age, gender, salary, department, join_date, extract_ts AS valid_from,
       lead(extract_ts) OVER (PARTITION BY emp_id ORDER BY extract_ts NULLS FIRST) AS valid_to
FROM marked WHERE starts
"""


def clean_current_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaning stages applied to each employee's latest record only."""
    master = employee_master(employee_records(spark, data_dir))
    return ops.clean_table(master, ops.EMPLOYEE_SPEC)


CLEAN_CURRENT_EMPLOYEES_SQL = _clean_sql(f"({UPSERT_EMPLOYEE_MASTER_SQL})")
