"""One clean sales table from the order line feed and the stores' uploaded files.

The sources have different keys. A feed line is known by order and line number, and its
latest version replaces earlier ones. An uploaded line has no such key: files are sent
again under other names, so equal lines count once, wherever they come from. Rows of one
source never replace rows of the other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.columns import revenue
from ledgerflow.operators import quality
from ledgerflow.operators.linking import link_products
from ledgerflow.sources import feed
from ledgerflow.sources.tables import read_table
from ledgerflow.sources.workspace import run_dir

UNIFIED_COLUMNS = ["source", "order_id", "line_no", "customer_id", "product_id", "category", "product", "price", "quantity",
                   "region", "order_date", "channel", "revenue", "month"]


def clean_uploads(uploads: DataFrame, catalog: DataFrame) -> DataFrame:
    """Parsed upload lines under the rules of the clean feed. ``reason`` is null for the
    kept lines, of which equal ones are one row. The others keep their file and line, and
    their values as delivered (the date in ``order_date_text``)."""
    flagged = quality.flag_clean_order_lines(uploads.withColumnRenamed("line_no", "file_line"), catalog)
    dropped = F.col("reason").isNotNull()
    once = flagged.withColumns({c: F.when(dropped, F.col(c)) for c in ("file_name", "file_line")}).distinct()
    return once.withColumns({"revenue": F.when(~dropped, revenue()), "month": F.when(~dropped, F.month("order_date"))})


def unified_sales_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write all sales of both sources to ``status=clean`` and the upload lines that the
    rules drop to ``status=quarantine`` under ``out_dir``; return the clean table."""
    out = out_dir or run_dir(spark, "unified_sales")
    catalog = read_table(spark, data_dir, "product_catalog")
    lines, _ = quality.clean_order_lines(read_table(spark, data_dir, "order_lines"), catalog)
    uploads = clean_uploads(feed.good_rows(feed.classify_lines(read_table(spark, data_dir, "order_feed_text"))), catalog)
    both = (lines.drop("ingested_at").withColumn("source", F.lit("feed"))
            .unionByName(uploads.withColumn("source", F.lit("upload")), allowMissingColumns=True))
    split = both.withColumn("status", F.when(F.col("reason").isNull(), "clean").otherwise("quarantine"))
    split.write.mode("overwrite").partitionBy("status").parquet(out)
    return spark.read.schema(split.schema).parquet(out).where("status = 'clean'").select(*UNIFIED_COLUMNS)


def catalog_linked_sales(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All sales of both sources, each linked to its catalog product despite missing ids
    and misspelt names."""
    return link_products(unified_sales_table(spark, data_dir, out_dir), read_table(spark, data_dir, "product_catalog"))
