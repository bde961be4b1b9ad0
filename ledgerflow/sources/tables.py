"""Readers for the raw tables, with declared all-nullable schemas."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Raw sales feed, one row per delivered line record.
ORDER_LINES_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType(), True),
    T.StructField("line_no", T.IntegerType(), True),
    T.StructField("customer_id", T.LongType(), True),
    T.StructField("product_id", T.LongType(), True),
    T.StructField("category", T.StringType(), True),
    T.StructField("product", T.StringType(), True),
    T.StructField("price", T.IntegerType(), True),
    T.StructField("quantity", T.IntegerType(), True),
    T.StructField("region", T.StringType(), True),
    T.StructField("order_date", T.StringType(), True),
    T.StructField("channel", T.StringType(), True),
    T.StructField("ingested_at", T.TimestampNTZType(), True),
])

# Raw HR extract, one row per captured employee record.
EMPLOYEE_SCHEMA = T.StructType([
    T.StructField("emp_id", T.LongType(), True),
    T.StructField("name", T.StringType(), True),
    T.StructField("age", T.LongType(), True),
    T.StructField("gender", T.StringType(), True),
    T.StructField("salary", T.DoubleType(), True),
    T.StructField("department", T.StringType(), True),
    T.StructField("join_date", T.StringType(), True),
    T.StructField("extract_ts", T.TimestampNTZType(), True),
])

# Columns of an uploaded sales CSV file, in file order, with their declared types.
SALES_FEED_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType(), True),
    T.StructField("category", T.StringType(), True),
    T.StructField("product", T.StringType(), True),
    T.StructField("price", T.IntegerType(), True),
    T.StructField("quantity", T.IntegerType(), True),
    T.StructField("region", T.StringType(), True),
    T.StructField("order_date", T.StringType(), True),
    T.StructField("channel", T.StringType(), True),
])

# Raw CSV lines of uploaded sales files.
ORDER_FEED_TEXT_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), True),
    T.StructField("line_no", T.LongType(), True),
    T.StructField("line", T.StringType(), True),
])

# Product master.
PRODUCT_CATALOG_SCHEMA = T.StructType([
    T.StructField("product_id", T.LongType(), True),
    T.StructField("product", T.StringType(), True),
    T.StructField("category", T.StringType(), True),
    T.StructField("list_price", T.IntegerType(), True),
    T.StructField("launch_date", T.DateType(), True),
    T.StructField("active", T.BooleanType(), True),
])

DECLARED_SCHEMAS = {
    "order_lines": ORDER_LINES_SCHEMA,
    "employee_records": EMPLOYEE_SCHEMA,
    "order_feed_text": ORDER_FEED_TEXT_SCHEMA,
    "product_catalog": PRODUCT_CATALOG_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def load_inferred(spark: SparkSession, path: str, fmt: str = "parquet",
                  names: list[str] | None = None) -> DataFrame:
    """Load a table and let Spark infer its column types (CSV gets a header and
    type inference); ``names`` optionally renames the columns in order."""
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True).option("inferSchema", True)
    df = reader.load(path)
    return df.toDF(*names) if names else df


def load_typed(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
               **options) -> DataFrame:
    """Load a table against a declared schema, so no inference pass runs and every
    column has the declared type."""
    return spark.read.schema(schema).format(fmt).options(**options).load(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the raw tables from ``data_dir`` with its declared schema."""
    schema = DECLARED_SCHEMAS.get(name)
    path = table_path(data_dir, name)
    return spark.read.parquet(path) if schema is None else load_typed(spark, path, schema)


def literal_rows(spark: SparkSession, rows: list[tuple], schema: str | T.StructType) -> DataFrame:
    """A small table of literal rows built inside the JVM (no Python workers),
    for label lists and bookkeeping entries."""
    struct = schema if isinstance(schema, T.StructType) else T._parse_datatype_string(schema)
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in struct.fields])
    values = [F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, struct.fields)])
              for row in rows]
    return spark.range(1).select(F.inline(F.array(*values)))


def rows_so_far(spark: SparkSession, path: str, fmt: str, schema: str) -> DataFrame:
    """The rows appended to ``path``: none before the first write, when the path
    doesn't exist. Any other error is raised, not taken for an empty table."""
    try:
        return spark.read.schema(schema).format(fmt).load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return literal_rows(spark, [], schema)
