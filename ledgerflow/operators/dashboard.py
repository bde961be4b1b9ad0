"""Datasets behind the sales dashboard.

Every dataset is derived from a *sales rollup*: one row per (category, region,
channel, product, order month) value combination with additive measures. The
rollup is one two-phase aggregation of the raw feed (map-side combined, so the
hot product is reduced before the shuffle); its size depends on the variety of
labels and months, not on the row count, so the per-chart windows and the
total-share lookups all run on small data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.columns import money_label, month_label, percent_half_up, ratio_half_up, revenue, strict_date
from ledgerflow.operators.ranking import top_products

ROLLUP_KEYS = ["category", "region", "channel", "product", "month_start"]


def sales_rollup(sales: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Additive measures per label combination and order month (null month for
    rows without a valid date): rows, non-null order ids, units, revenue sum,
    number of non-null revenues and largest revenue. ``keys`` narrows the rollup
    to the dimensions one dataset needs."""
    rev = revenue()
    keys = keys or ROLLUP_KEYS
    out = sales
    if "month_start" in keys:
        out = out.withColumn("month_start", F.trunc(strict_date("order_date"), "month"))
    return (out.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count("order_id").alias("orders"),
                 F.sum(F.col("quantity").cast("long")).alias("units"),
                 F.sum(rev).alias("revenue"),
                 F.count(rev).alias("revenue_n"),
                 F.max(rev).alias("revenue_max")))


def _positioned(per: DataFrame, value: str = "value") -> DataFrame:
    w = Window.orderBy(F.desc(value), F.asc_nulls_first("label"))
    return per.withColumn("position", F.row_number().over(w).cast("int"))


def _share(value: Column, total: Column, places: int = 1) -> Column:
    return percent_half_up(value, total, places)


def kpi_cards(rollup: DataFrame) -> DataFrame:
    """One row: total revenue, rows, distinct regions, mean line revenue and the
    category with the highest revenue (ties to the smallest name)."""
    per_cat = (rollup.filter(F.col("category").isNotNull())
               .groupBy("category").agg(F.sum("revenue").alias("r")))
    top = per_cat.agg(F.min_by("category", F.struct(F.col("r").isNull(), -F.col("r"), F.col("category")))).scalar()
    totals = rollup.agg(
        F.sum("revenue").alias("total_revenue"),
        F.coalesce(F.sum("rows"), F.lit(0).cast("long")).alias("total_orders"),
        F.count_distinct("region").alias("region_count"),
        ratio_half_up(F.sum("revenue"), F.sum("revenue_n"), 2).alias("avg_order_value"),
    )
    return totals.withColumn("top_category", top)


def category_distribution(rollup: DataFrame) -> DataFrame:
    """Revenue and share per category (null included), positioned by revenue."""
    per = rollup.groupBy(F.col("category").alias("label")).agg(
        F.coalesce(F.sum("revenue"), F.lit(0).cast("long")).alias("value"))
    total = F.sum("value").over(Window.partitionBy())
    out = _positioned(per.withColumn("share_pct", _share(F.col("value"), total)))
    return out.select("position", "label", "value", "share_pct").orderBy("position")


def region_series(rollup: DataFrame) -> DataFrame:
    """Revenue per region (null included), largest first."""
    per = rollup.groupBy(F.col("region").alias("label")).agg(
        F.coalesce(F.sum("revenue"), F.lit(0).cast("long")).alias("value"))
    return _positioned(per).select("position", "label", "value").orderBy("position")


def channel_split(rollup: DataFrame, relabel: dict[str, str] | None = None) -> DataFrame:
    """Order count (non-null order ids) and share per channel label; ``Store`` is
    shown as ``In-Store`` and merges with a stored ``In-Store``."""
    relabel = relabel if relabel is not None else {"Store": "In-Store"}
    label = F.col("channel")
    for src, dst in relabel.items():
        label = F.when(F.col("channel") == src, F.lit(dst)).otherwise(label)
    per = rollup.groupBy(label.alias("label")).agg(
        F.coalesce(F.sum("orders"), F.lit(0).cast("long")).alias("value"))
    total = F.sum("value").over(Window.partitionBy())
    out = _positioned(per.withColumn("share_pct", _share(F.col("value"), total)))
    return out.select("position", "label", "value", "share_pct").orderBy("position")


def product_totals_from(rollup: DataFrame) -> DataFrame:
    return rollup.groupBy("product", "category").agg(
        F.sum("units").alias("total_units"), F.sum("revenue").alias("total_revenue"))


def product_revenue_share(rollup: DataFrame, k: int = 6) -> DataFrame:
    """The top ``k`` products with their share of all revenue (not of the rows shown)."""
    total = rollup.agg(F.sum("revenue")).scalar()
    top = top_products(product_totals_from(rollup), k).withColumn("_total", total)
    return top.withColumn("share_pct", _share(F.col("total_revenue"), F.col("_total"))).drop("_total")


def money_labels(per_category: DataFrame) -> DataFrame:
    """Per-category revenue with rupee display labels in four styles."""
    v = F.col("total_revenue")
    return per_category.select(
        "category", "total_revenue",
        money_label(v, "lakh").alias("lakh"),
        money_label(v, "thousands").alias("thousands"),
        money_label(v, "indian").alias("indian"),
        money_label(v, "western").alias("western"),
    )


def quarter_growth_from(rollup: DataFrame) -> DataFrame:
    """Quarter revenue against the preceding quarter, from the rollup's months."""
    per = (rollup.filter(F.col("month_start").isNotNull())
           .groupBy(F.trunc("month_start", "quarter").alias("quarter_start"))
           .agg(F.sum("revenue").alias("revenue")))
    w = Window.orderBy("quarter_start")
    prev = F.when(F.lag("quarter_start").over(w) == F.add_months("quarter_start", -3),
                  F.lag("revenue").over(w))
    out = per.withColumn("prev_revenue", prev)
    return out.select("quarter_start", "revenue", "prev_revenue",
                      percent_half_up(F.col("revenue") - F.col("prev_revenue"), "prev_revenue", 1).alias("growth_pct")).orderBy("quarter_start")


def monthly_series_from(rollup: DataFrame, year: Column | int) -> DataFrame:
    """Twelve monthly revenue points of ``year`` from the rollup."""
    year = F.lit(year) if isinstance(year, int) else year
    per = (rollup.filter(F.year("month_start") == year)
           .groupBy(F.month("month_start").alias("position"))
           .agg(F.sum("revenue").alias("_v")))
    months = rollup.sparkSession.range(1, 13).select(F.col("id").cast("int").alias("position"))
    return (months.join(per, "position", "left")
            .select("position", month_label("position").alias("label"),
                    F.coalesce(F.col("_v"), F.lit(0).cast("long")).alias("value"))
            .orderBy("position"))


def datasets(rollup: DataFrame) -> dict[str, DataFrame]:
    """The datasets of the dashboard's charts and table, by name; the monthly series is
    that of the latest year."""
    per_category = rollup.groupBy("category").agg(F.sum("revenue").alias("total_revenue"))
    return {
        "quarter_growth": quarter_growth_from(rollup),
        "monthly_series": monthly_series_from(rollup, rollup.agg(F.max(F.year("month_start"))).scalar()),
        "category_distribution": category_distribution(rollup),
        "region_series": region_series(rollup),
        "channel_split": channel_split(rollup),
        "product_revenue_share": product_revenue_share(rollup),
        "money_labels": money_labels(per_category),
    }
