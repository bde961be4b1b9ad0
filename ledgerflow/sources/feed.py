"""Parsing of uploaded sales CSV files stored as one row per line.

Input: ``file_name, line_no, line``. Each file's first line decides whether it
has a header and which separator it uses (``,`` or ``;``); the per-file facts
are one row per file, joined back to the lines, so lines of one file never need
to meet in one task.

Line rules, applied to the line with one trailing carriage return removed:

* empty lines and lines starting with ``#`` are skipped;
* a field starting with a double quote runs to the next lone quote (``""`` inside
  stands for one quote) and must be followed by the separator or the line end,
  otherwise the line is a ``bad_quote``; other fields are taken verbatim;
* a good line has exactly 8 fields (else ``field_count``), a non-empty order id
  (else ``missing_order_id``) of 1 to 18 digits, and a price and quantity that are
  empty or optionally signed digit strings within 32-bit range (else
  ``bad_number``).

Fields are split with built-in regular expressions, so parsing stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.sources.tables import SALES_FEED_SCHEMA

FEED_COLUMNS = [f.name for f in SALES_FEED_SCHEMA.fields]

# The two accepted header lines.
COMMA_HEADER = ",".join(FEED_COLUMNS)
SEMICOLON_HEADER = ";".join(FEED_COLUMNS)


def _field_pattern(sep: str) -> str:
    return rf'"(?:[^"]|"")*+"|(?!")[^{sep}]*'


def _well_quoted(prefixed: Column, sep: str) -> Column:
    return prefixed.rlike(rf"^(?:{sep}(?:{_field_pattern(sep)}))++\z")


def _split(prefixed: Column, sep: str) -> Column:
    return F.regexp_extract_all(prefixed, F.lit(rf"\G{sep}({_field_pattern(sep)})"), 1)


def _drop_trailing_cr(line: Column) -> Column:
    return F.regexp_replace(line, r"\r\z", "")


def _unquote(field: Column) -> Column:
    """Strip the enclosing quotes of a quoted field and undo doubled quotes."""
    inner = F.regexp_replace(field.substr(F.lit(2), F.length(field) - 2), '""', '"')
    return F.when(field.startswith('"'), inner).otherwise(field)


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: whether its first line is a header, and its separator."""
    first = F.regexp_replace(_drop_trailing_cr(F.col("line")), r"^\uFEFF", "")
    return (lines.filter(F.col("line_no") == 1)
            .select("file_name",
                    first.isin(COMMA_HEADER, SEMICOLON_HEADER).alias("has_header"),
                    F.when(first == SEMICOLON_HEADER, F.lit(";")).otherwise(F.lit(",")).alias("sep")))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every line with ``kind`` (header, skipped, good or rejected), ``reason`` for
    rejected lines, and the parsed, typed sales fields for good lines."""
    headers = file_headers(lines)
    text = _drop_trailing_cr(F.col("line"))
    joined = (lines.join(headers, "file_name", "left")
              .withColumn("_t", text)
              .withColumn("_sep", F.coalesce(F.col("sep"), F.lit(","))))
    prefixed = F.concat(F.col("_sep"), F.col("_t"))
    comma = F.col("_sep") == ","
    well_quoted = F.when(comma, _well_quoted(prefixed, ",")).otherwise(_well_quoted(prefixed, ";"))
    raw_fields = F.when(comma, _split(prefixed, ",")).otherwise(_split(prefixed, ";"))
    parsed = (joined.withColumn("_ok_quotes", well_quoted)
              .withColumn("_fields", F.transform(raw_fields, _unquote)))
    n = F.size("_fields")
    value = [F.get(F.col("_fields"), i) for i in range(len(FEED_COLUMNS))]
    blank = [F.when(v != "", v) for v in value]
    order_id, price, quantity = blank[0], blank[3], blank[4]

    def int32_ok(v: Column) -> Column:
        return v.isNull() | (v.rlike(r"^-?[0-9]+\z") & v.try_cast("int").isNotNull())

    numbers_ok = order_id.rlike(r"^[0-9]{1,18}\z") & int32_ok(price) & int32_ok(quantity)
    is_header = (F.col("line_no") == 1) & F.coalesce(F.col("has_header"), F.lit(False))
    skipped = (F.col("_t") == "") | F.col("_t").startswith("#")
    reason = (F.when(~F.col("_ok_quotes"), F.lit("bad_quote"))
              .when(n != len(FEED_COLUMNS), F.lit("field_count"))
              .when(order_id.isNull(), F.lit("missing_order_id"))
              .when(~numbers_ok, F.lit("bad_number")))
    kind = (F.when(is_header, F.lit("header"))
            .when(skipped, F.lit("skipped"))
            .when(reason.isNull(), F.lit("good"))
            .otherwise(F.lit("rejected")))
    typed = {
        "order_id": order_id.cast("long"), "category": blank[1], "product": blank[2],
        "price": price.cast("int"), "quantity": quantity.cast("int"), "region": blank[5],
        "order_date": blank[6], "channel": blank[7],
    }
    classified = parsed.withColumn("kind", kind)
    good = F.col("kind") == "good"
    return classified.select(
        "file_name", "line_no", "line", "has_header", "kind",
        F.when(F.col("kind") == "rejected", reason).alias("reason"),
        *[F.when(good, typed[name]).alias(name) for name in FEED_COLUMNS],
    )


def good_rows(classified: DataFrame) -> DataFrame:
    """Parsed sales rows of the good lines, typed by the declared sales schema."""
    return classified.filter(F.col("kind") == "good").select("file_name", "line_no", *FEED_COLUMNS)


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Lines that are neither header, skipped nor good, with the first broken rule."""
    return classified.filter(F.col("kind") == "rejected").select("file_name", "line_no", "line", "reason")


def file_summary(classified: DataFrame) -> DataFrame:
    """Per file: lines, header flag, skipped, parsed and rejected line counts."""
    return classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.coalesce(F.max("has_header"), F.lit(False)).alias("has_header"),
        F.count_if(F.col("kind") == "skipped").alias("skipped_lines"),
        F.count_if(F.col("kind") == "good").alias("parsed_rows"),
        F.count_if(F.col("kind") == "rejected").alias("rejected_rows"),
    )
