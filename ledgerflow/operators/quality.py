"""Current versions, label canonicalisation and validity checks for the order feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.columns import (
    CANONICAL_CHANNELS,
    CANONICAL_REGIONS,
    canonical_of,
    label_key,
    revenue,
    strict_date,
)
from ledgerflow.sources.tables import literal_rows


def latest_per_key(df: DataFrame, keys: list[str], version: str) -> DataFrame:
    """One row per ``keys`` value: the row with the greatest ``version`` (null is older
    than any value). Exact repeats collapse; a tie between different rows on the
    latest version is settled by comparing the remaining columns, so the result is
    the same for any batching or partitioning of the input.

    Rows are dealt out by key first and then compared. Reducing them before that
    would sort all rows of a task, though few keys repeat. Rows with a null key are
    dropped.
    """
    others = [c for c in df.columns if c not in keys and c != version]
    packed = F.struct(F.col(version).alias(version), *[F.col(c) for c in others])
    non_null = df
    for k in keys:
        non_null = non_null.filter(F.col(k).isNotNull())
    latest = non_null.repartition(*keys).groupBy(*keys).agg(F.max(packed).alias("_v"))
    return latest.select(*[F.col(c) for c in keys], F.col("_v.*")).select(*df.columns)


def catalog_categories(catalog: DataFrame) -> DataFrame:
    """Distinct canonical category labels of the product catalog."""
    return catalog.select(F.col("category").alias("label")).distinct()


def canonical_labels(catalog: DataFrame) -> DataFrame:
    """(column_name, match_key, canonical) for every canonical label: the catalog's
    categories and the fixed region and channel lists. Bounded by the catalog size."""
    fixed = [("region", r) for r in CANONICAL_REGIONS] + [("channel", c) for c in CANONICAL_CHANNELS]
    spark = catalog.sparkSession
    fixed_df = literal_rows(spark, fixed, "column_name string, label string")
    cats = catalog_categories(catalog).select(F.lit("category").alias("column_name"), "label")
    return (cats.unionByName(fixed_df)
            .select("column_name", label_key("label").alias("match_key"), F.col("label").alias("canonical"))
            .dropDuplicates(["column_name", "match_key"]))


def sales_label_variants(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every raw spelling of category, region and channel with its row count and the
    canonical label it matches after trimming and ignoring case (null if none)."""
    stacked = sales.select(F.expr(
        "stack(3, 'category', category, 'region', region, 'channel', channel) as (column_name, raw_value)"))
    counts = stacked.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("rows"))
    labels = canonical_labels(catalog)
    joined = counts.join(
        labels,
        (counts["column_name"] == labels["column_name"]) & (label_key(counts["raw_value"]) == labels["match_key"]),
        "left",
    )
    return joined.select(counts["column_name"], "raw_value", "rows", "canonical")


def canonicalize_labels(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Replace category, region and channel by their canonical labels (null if none)."""
    cats = (catalog_categories(catalog)
            .select(label_key("label").alias("_cat_key"), F.col("label").alias("_cat"))
            .dropDuplicates(["_cat_key"]))
    joined = sales.join(cats, label_key(sales["category"]) == cats["_cat_key"], "left")
    return (joined
            .withColumn("category", F.col("_cat"))
            .withColumn("region", canonical_of("region", CANONICAL_REGIONS))
            .withColumn("channel", canonical_of("channel", CANONICAL_CHANNELS))
            .select(*sales.columns))


def first_failure(rules: list[tuple[str, Column]]) -> Column:
    """Name of the first rule whose failure condition holds, else null."""
    expr = None
    for name, failed in rules:
        cond = F.coalesce(failed, F.lit(True))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def order_line_rules() -> list[tuple[str, Column]]:
    """Validity rules of a raw order line, in the order they are reported."""
    return [
        ("order_id", F.col("order_id").isNull()),
        ("order_date", strict_date("order_date").isNull()),
        ("price", F.col("price").isNull() | (F.col("price") < 0)),
        ("quantity", F.col("quantity").isNull() | (F.col("quantity") == 0)),
        ("channel", ~F.coalesce(F.col("channel").isin(*CANONICAL_CHANNELS), F.lit(False))),
        ("region", ~F.coalesce(F.col("region").isin(*CANONICAL_REGIONS), F.lit(False))),
    ]


def flag_invalid_order_lines(sales: DataFrame) -> DataFrame:
    """Add ``reason``: the first validity rule the raw line breaks, or null."""
    return sales.withColumn("reason", first_failure(order_line_rules()))


def invalid_order_lines(sales: DataFrame) -> DataFrame:
    """Raw lines failing a validity rule, each with the first rule it breaks."""
    return flag_invalid_order_lines(sales).filter(F.col("reason").isNotNull())


def catalog_mismatch_lines(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Lines whose product id is unknown, or whose category or product name differs
    from the catalog after trimming and ignoring case."""
    cat = catalog.select(
        F.col("product_id").alias("_pid"),
        label_key("category").alias("_cat_key"),
        label_key("product").alias("_prod_key"),
    )
    joined = sales.join(cat, sales["product_id"] == cat["_pid"], "left")
    reason = first_failure([
        ("unknown_product", F.col("_pid").isNull()),
        ("category", label_key("category") != F.col("_cat_key")),
        ("product", label_key("product") != F.col("_prod_key")),
    ])
    return (joined.withColumn("reason", reason)
            .filter(F.col("reason").isNotNull())
            .select("order_id", "line_no", "product_id", "category", "product", "ingested_at", "reason"))


CLEAN_ORDER = [
    "order_id", "line_no", "customer_id", "product_id", "category", "product", "price", "quantity",
    "region", "order_date", "channel", "ingested_at", "revenue", "month",
]


def flag_clean_order_lines(current: DataFrame, catalog: DataFrame) -> DataFrame:
    """Canonical labels and the parsed date on current lines, with ``reason``: the
    first rule that drops the line from the clean table (null when kept). A dropped
    line has its labels as stored, and its date as stored in ``order_date_text``."""
    labels = ["category", "region", "channel"]
    stored = current.withColumn("_stored", F.struct(*labels, "order_date"))
    canon = canonicalize_labels(stored, catalog).withColumn("order_date", strict_date("order_date"))
    reason = first_failure([
        ("order_date", F.col("order_date").isNull()),
        ("price", F.col("price").isNull() | (F.col("price") < 0)),
        ("quantity", F.col("quantity").isNull() | (F.col("quantity") == 0)),
        ("channel", F.col("channel").isNull()),
        ("region", F.col("region").isNull()),
    ])
    flagged, dropped = canon.withColumn("reason", reason), F.col("reason").isNotNull()
    return flagged.withColumns({
        **{c: F.when(dropped, F.col("_stored")[c]).otherwise(F.col(c)) for c in labels},
        "order_date_text": F.when(dropped, F.col("_stored.order_date")),
    }).drop("_stored")


def kept_clean_lines(flagged: DataFrame) -> DataFrame:
    """The kept lines of :func:`flag_clean_order_lines`, with revenue and month."""
    return (flagged.filter(F.col("reason").isNull())
            .withColumn("revenue", revenue())
            .withColumn("month", F.month("order_date"))
            .select(*CLEAN_ORDER))


def clean_order_lines(sales: DataFrame, catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Current, canonical, validated and enriched order lines.

    Returns ``(clean, dropped)``: the kept current lines with revenue and month, and
    the current lines that were dropped with the first rule they break.
    """
    flagged = flag_clean_order_lines(latest_per_key(sales, ["order_id", "line_no"], "ingested_at"), catalog)
    return kept_clean_lines(flagged), flagged.filter(F.col("reason").isNotNull())
