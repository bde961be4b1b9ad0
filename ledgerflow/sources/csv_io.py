"""Headed CSV output that reads back unchanged.

Spark's CSV defaults lose information on a round trip: the writer trims padding,
empty strings and nulls collapse, and timestamps keep only milliseconds. These
options keep nulls, empty strings, padding, embedded separators, quotes and line
breaks, NaN, doubles and microsecond timestamps.

Nulls are written as ``\\N``. So that no text can be mistaken for it, a text value
starting with a backslash is written with one more leading backslash, which the
reader removes again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Marker written for a null cell; an empty string is written as "".
NULL_MARKER = "\\N"

#: Rows of a file at most. A file whose texts may hold line breaks is read by a single task.
ROWS_PER_FILE = 1_000_000

_COMMON = {
    "header": "true",
    "nullValue": NULL_MARKER,
    "emptyValue": '""',
    "quote": '"',
    "escape": '"',
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}

_WRITE = {
    **_COMMON,
    "quoteAll": "false",
    "escapeQuotes": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_READ = {
    **_COMMON,
    "emptyValue": "",
    "multiLine": "true",
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nanValue": "NaN",
}


def _text_columns(schema: T.StructType) -> set[str]:
    return {f.name for f in schema.fields if isinstance(f.dataType, T.StringType)}


def _col(name: str):
    return F.col(f"`{name}`")


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as headed CSV files into the folder ``path``."""
    text = _text_columns(df.schema)
    escaped = df.select(*[
        F.when(_col(c).startswith("\\"), F.concat(F.lit("\\"), _col(c))).otherwise(_col(c)).alias(c)
        if c in text else _col(c) for c in df.columns])
    escaped.write.mode(mode).options(**_WRITE, maxRecordsPerFile=ROWS_PER_FILE).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV written by :func:`write_csv` against a declared schema."""
    raw = spark.read.schema(schema).options(**_READ).csv(path)
    text = _text_columns(schema)
    return raw.select(*[
        F.when(_col(c).startswith("\\"), F.expr(f"substring(`{c}`, 2)")).otherwise(_col(c)).alias(c)
        if c in text else _col(c) for c in raw.columns])
