"""Sales analytics over order lines.

Every operator is a lazy ``DataFrame -> DataFrame`` transform built from Spark
aggregates; grouping runs as a two-phase hash aggregate (map-side partial, then
final), so a hot key is combined before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.columns import mean_half_up, percent_half_up, ratio_half_up, revenue, strict_date

ENRICHED_ORDER = [
    "order_id", "line_no", "customer_id", "product_id", "category", "product", "price",
    "quantity", "region", "channel", "ingested_at", "order_date", "revenue", "month",
]


def with_revenue(df: DataFrame, price: str = "price", quantity: str = "quantity",
                 out: str = "revenue") -> DataFrame:
    """Add ``out = price * quantity`` as a 64-bit integer (null if either is null)."""
    return df.withColumn(out, revenue(price, quantity))


def enrich_order_lines(df: DataFrame, date_col: str = "order_date") -> DataFrame:
    """Add line revenue, replace the order date text by the parsed date (null unless
    strictly ``yyyy-MM-dd`` and a real date) and add its month."""
    out = (df.withColumn(date_col, strict_date(date_col))
             .withColumn("revenue", revenue())
             .withColumn("month", F.month(date_col)))
    cols = [c for c in ENRICHED_ORDER if c in out.columns]
    rest = [c for c in out.columns if c not in cols]
    return out.select(*cols, *rest)


def project(df: DataFrame, *cols: str, **aliased: str) -> DataFrame:
    """Select columns in order; keyword arguments select ``source`` as ``alias``."""
    return df.select(*cols, *[F.col(src).alias(alias) for alias, src in aliased.items()])


def require_min(df: DataFrame, col: str, minimum=0) -> DataFrame:
    """Keep rows with ``col >= minimum``; null fails."""
    return df.filter(F.col(col) >= minimum)


def require_between(df: DataFrame, col: str, lo, hi) -> DataFrame:
    """Keep rows with ``lo <= col <= hi``; null fails."""
    return df.filter(F.col(col).between(lo, hi))


def require_not_null(df: DataFrame, *cols: str) -> DataFrame:
    """Keep rows where every named column is present."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def row_count(df: DataFrame) -> DataFrame:
    """One row holding the number of rows."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def summarize(df: DataFrame, keys: list[str], measures: dict[str, Column],
              order: list[Column] | None = None) -> DataFrame:
    """Group by ``keys`` and compute named aggregate ``measures``; optionally sort."""
    out = df.groupBy(*keys).agg(*[m.alias(n) for n, m in measures.items()])
    return out.orderBy(*order) if order else out


def high_value_orders(sales: DataFrame, threshold: int = 50000) -> DataFrame:
    """Lines with revenue strictly above ``threshold``, largest first."""
    return (with_revenue(sales)
            .filter(F.col("revenue") > threshold)
            .select("order_id", "category", "product", "price", "quantity", "revenue")
            .orderBy(F.desc("revenue"), "order_id", "category", "product", "price", "quantity"))


def sales_by_channel(sales: DataFrame) -> DataFrame:
    rev = revenue()
    return summarize(sales, ["channel"], {
        "total_orders": F.count("order_id"),
        "total_revenue": F.sum(rev),
        "avg_revenue": mean_half_up(rev),
    }, [F.desc("total_revenue"), F.asc("channel")])


def sales_by_category(sales: DataFrame) -> DataFrame:
    rev = revenue()
    return summarize(sales, ["category"], {
        "total_orders": F.count("order_id"),
        "total_units_sold": F.sum(F.col("quantity").cast("long")),
        "total_revenue": F.sum(rev),
        "avg_order_value": mean_half_up(rev),
        "max_single_order": F.max(rev),
    }, [F.desc("total_revenue"), F.asc("category")])


def sales_by_region(sales: DataFrame) -> DataFrame:
    rev = revenue()
    return summarize(sales, ["region"], {
        "orders": F.count("order_id"),
        "total_revenue": F.sum(rev),
        "avg_revenue": mean_half_up(rev),
    }, [F.desc("total_revenue"), F.asc("region")])


def monthly_revenue(sales: DataFrame, by_year: bool = False) -> DataFrame:
    """Orders and revenue per month number; ``by_year`` keeps years apart and leaves
    undated rows out, otherwise all years pool and undated rows form a null month."""
    d = strict_date("order_date")
    rev = revenue()
    if by_year:
        dated = sales.withColumn("_d", d).filter(F.col("_d").isNotNull())
        return summarize(dated.withColumn("year", F.year("_d")).withColumn("month", F.month("_d")),
                         ["year", "month"],
                         {"orders": F.count("order_id"), "monthly_revenue": F.sum(rev)},
                         [F.asc("year"), F.asc("month")])
    return summarize(sales.withColumn("month", F.month(d)), ["month"],
                     {"orders": F.count("order_id"), "monthly_revenue": F.sum(rev)},
                     [F.asc_nulls_first("month")])


def product_totals(sales: DataFrame) -> DataFrame:
    """Units and revenue per (product, category) pair as stored."""
    return summarize(sales, ["product", "category"], {
        "total_units": F.sum(F.col("quantity").cast("long")),
        "total_revenue": F.sum(revenue()),
    })


def category_region_sales(sales: DataFrame) -> DataFrame:
    """Long-form category x region breakdown; absent pairs give no row."""
    rev = revenue()
    return summarize(sales, ["category", "region"], {
        "orders": F.count("order_id"),
        "total_revenue": F.sum(rev),
        "avg_revenue": mean_half_up(rev),
    }, [F.asc("category"), F.desc("total_revenue"), F.asc("region")])


def sales_summary(sales: DataFrame) -> DataFrame:
    """Whole-table totals in one aggregate: rows, revenue, mean and largest line."""
    rev = revenue()
    return sales.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum(rev).alias("total_revenue"),
        mean_half_up(rev).alias("avg_order_value"),
        F.max(rev).alias("max_order_revenue"),
    )


def region_revenue_share(sales: DataFrame) -> DataFrame:
    """Each region's revenue and its percentage of all revenue (2 places)."""
    per = summarize(sales, ["region"], {"revenue": F.coalesce(F.sum(revenue()), F.lit(0).cast("long"))})
    return (per.withColumn("_total", F.sum("revenue").over(Window.partitionBy()))  # one row per region label
            .select("region", "revenue", percent_half_up("revenue", "_total", 2).alias("share_pct")))


def category_channel_mix(sales: DataFrame) -> DataFrame:
    """Revenue per category and month, with the parts and percentages (1 place) taken
    online and in stores. Lines without a valid date form a month of their own."""
    rev, zero = revenue(), F.lit(0).cast("long")

    def taken(*channels: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("channel").isin(*channels), rev)), zero)

    per = summarize(sales.withColumn("month", F.trunc(strict_date("order_date"), "month")), ["category", "month"], {
        "revenue": F.coalesce(F.sum(rev), zero),
        "online_revenue": taken("Online"),
        "store_revenue": taken("Store", "In-Store"),
    })
    return per.withColumns({"online_pct": percent_half_up("online_revenue", "revenue", 1),
                            "store_pct": percent_half_up("store_revenue", "revenue", 1)})


def distinct_orders_by_channel(sales: DataFrame) -> DataFrame:
    """Distinct non-null orders and lines per channel."""
    return summarize(sales, ["channel"], {
        "orders": F.count_distinct("order_id"),
        "lines": F.count(F.lit(1)),
    })


def returns_by_category(sales: DataFrame) -> DataFrame:
    """Return lines (quantity < 0), returned units and refunds per category."""
    is_return = F.col("quantity") < 0
    rev = revenue()
    zero = F.lit(0).cast("long")
    out = summarize(sales, ["category"], {
        "lines": F.count(F.lit(1)),
        "return_lines": F.count_if(is_return),
        "returned_units": F.coalesce(F.sum(F.when(is_return, -F.col("quantity").cast("long"))), zero),
        "return_revenue": F.coalesce(F.sum(F.when(is_return, rev)), zero),
    })
    return out.withColumn("return_rate", ratio_half_up("return_lines", "lines", 4))


LATE_AFTER_MICROS = 7 * 24 * 3600 * 1_000_000


def lateness_micros(order_day: Column, arrived: Column) -> Column:
    """Microseconds from the start of the order day to arrival. Both are read as
    stored, so the session's time zone and its clock changes don't matter."""
    days = F.date_diff(arrived.cast("date"), order_day).cast("long")
    seconds = F.hour(arrived) * 3600 + F.minute(arrived) * 60 + F.extract(F.lit("SECOND"), arrived)
    return days * 86_400_000_000 + (seconds * 1_000_000).cast("long")


def late_arrivals(sales: DataFrame, late_after_micros: int = LATE_AFTER_MICROS) -> DataFrame:
    """Per order month: rows, rows arriving more than seven days after the order day,
    their share and the largest lateness in whole days."""
    dated = sales.withColumn("_d", strict_date("order_date")).filter(F.col("_d").isNotNull())
    late = lateness_micros(F.col("_d"), F.col("ingested_at"))
    dated = dated.withColumn("_late", late)
    out = dated.groupBy(F.year("_d").alias("year"), F.month("_d").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_late") > late_after_micros).alias("late_rows"),
        F.max("_late").alias("_max_late"),
    )
    day = 24 * 3600 * 1_000_000
    return out.select(
        "year", "month", "rows", "late_rows",
        ratio_half_up("late_rows", "rows", 4).alias("late_share"),
        F.floor(F.col("_max_late") / F.lit(day)).cast("int").alias("max_lateness_days"),
    ).orderBy("year", "month")
