"""Calendar series, growth, running totals, trend forecasts and anomaly days.

The large table is reduced once to a per-period aggregate (one row per day,
month or quarter, times a small label set); windows then run over that
aggregate, whose size depends on the calendar span, not on the row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.columns import month_label, percent_half_up, ratio_half_up, revenue, strict_date
from ledgerflow.sources.workspace import materialize


def dated(sales: DataFrame, date_col: str = "order_date", out: str = "_d") -> DataFrame:
    """Rows with a strictly valid order date, the parsed date in ``out``."""
    return sales.withColumn(out, strict_date(date_col)).filter(F.col(out).isNotNull())


def growth_pct(cur: Column, prev: Column, places: int = 1) -> Column:
    """100 * (cur - prev) / prev rounded half-up; null when prev is null or 0."""
    return percent_half_up(cur - prev, prev, places)


def _with_previous(per: DataFrame, period: str, step_months: int, value: str,
                   partition: list[str] | None = None) -> DataFrame:
    """Add ``prev_<value>``: the value of the immediately preceding period (null when
    that period has no row), looked up with ``lag`` over the per-period aggregate."""
    w = Window.partitionBy(*(partition or [])).orderBy(period)
    prev_period = F.lag(period).over(w)
    prev_value = F.lag(value).over(w)
    expected = F.add_months(F.col(period), -step_months)
    return per.withColumn(f"prev_{value}", F.when(prev_period == expected, prev_value))


def quarter_growth(sales: DataFrame) -> DataFrame:
    """Revenue per calendar quarter (keyed by its first day) against the quarter before."""
    per = (dated(sales).groupBy(F.trunc("_d", "quarter").alias("quarter_start"))
           .agg(F.sum(revenue()).alias("revenue")))
    out = _with_previous(per, "quarter_start", 3, "revenue")
    return out.select("quarter_start", "revenue", "prev_revenue",
                      growth_pct(F.col("revenue"), F.col("prev_revenue")).alias("growth_pct")) \
        .orderBy("quarter_start")


def monthly_totals(sales: DataFrame) -> DataFrame:
    """(year, month, revenue) for every calendar month holding a dated row."""
    zero = F.lit(0).cast("long")
    return (dated(sales)
            .groupBy(F.year("_d").alias("year"), F.month("_d").alias("month"))
            .agg(F.coalesce(F.sum(revenue()), zero).alias("revenue")))


def month_over_month_growth(sales: DataFrame) -> DataFrame:
    per = monthly_totals(sales).withColumn("_m", F.make_date("year", "month", F.lit(1)))
    out = _with_previous(per, "_m", 1, "revenue")
    return out.select("year", "month", "revenue", "prev_revenue",
                      growth_pct(F.col("revenue"), F.col("prev_revenue")).alias("growth_pct")) \
        .orderBy("year", "month")


def revenue_running_total(sales: DataFrame) -> DataFrame:
    """Monthly revenue with the year-to-date running total."""
    w = Window.partitionBy("year").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return (monthly_totals(sales)
            .withColumn("ytd_revenue", F.sum("revenue").over(w))
            .orderBy("year", "month"))


def category_yoy_growth(sales: DataFrame) -> DataFrame:
    """Revenue per (category, year) against the same category's previous year."""
    zero = F.lit(0).cast("long")
    per = (dated(sales).filter(F.col("category").isNotNull())
           .groupBy("category", F.year("_d").alias("year"))
           .agg(F.coalesce(F.sum(revenue()), zero).alias("revenue")))
    w = Window.partitionBy("category").orderBy("year")
    prev = F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag("revenue").over(w))
    return (per.withColumn("prev_revenue", prev)
            .select("category", "year", "revenue", "prev_revenue",
                    growth_pct(F.col("revenue"), F.col("prev_revenue")).alias("growth_pct")))


def monthly_series(sales: DataFrame, year: int) -> DataFrame:
    """Exactly twelve points, January to December of ``year``: position, label and
    revenue (0 for months without rows)."""
    per = (dated(sales).filter(F.year("_d") == year)
           .groupBy(F.month("_d").alias("position"))
           .agg(F.sum(revenue()).alias("_v")))
    months = sales.sparkSession.range(1, 13).select(F.col("id").cast("int").alias("position"))
    return (months.join(per, "position", "left")
            .select("position", month_label("position").alias("label"),
                    F.coalesce(F.col("_v"), F.lit(0).cast("long")).alias("value"))
            .orderBy("position"))


def latest_dated_year(sales: DataFrame) -> Column:
    """Scalar: the latest year holding a row with a valid order date."""
    return dated(sales).agg(F.max(F.year("_d"))).scalar()


def monthly_revenue_forecast(sales: DataFrame, horizon: int = 3) -> DataFrame:
    """Per non-null category, a straight line y = a + b*t fitted by least squares to
    its monthly revenue over every month from the table's first to its last dated
    month (months without rows count as 0), projected ``horizon`` months ahead.

    The raw feed is reduced once to revenue per (category, month), which is small
    and checkpointed. The fit uses closed-form sums: only months with revenue
    contribute to sum(y) and sum(t*y), while sum(t) and sum(t^2) over the full
    span follow from its length, so no zero-filled category x month grid is built.
    """
    monthly = materialize(
        sales.withColumn("_m", F.trunc(strict_date("order_date"), "month"))
        .groupBy("category", "_m").agg(F.sum(revenue()).alias("_y")))
    span = (monthly.filter(F.col("_m").isNotNull())
            .agg(F.struct(F.min("_m").alias("lo"), F.max("_m").alias("hi"))).scalar())
    dated = F.col("_m").isNotNull()
    t = F.months_between(F.col("_m"), F.col("_span.lo")).cast("long")
    per = (monthly.filter(F.col("category").isNotNull()).withColumn("_span", span)
           .groupBy("category")
           .agg(F.coalesce(F.sum(F.when(dated, F.col("_y"))), F.lit(0)).cast("double").alias("sy"),
                F.coalesce(F.sum(F.when(dated, F.col("_y") * t)), F.lit(0)).cast("double").alias("sty"))
           .withColumn("_span", span))
    lo, hi = F.col("_span.lo"), F.col("_span.hi")
    n = (F.months_between(hi, lo).cast("long") + 1).cast("double")
    st = n * (n - 1) / 2
    stt = (n - 1) * n * (2 * n - 1) / 6
    denom = n * stt - st * st
    b = F.when(n > 1, (n * F.col("sty") - st * F.col("sy")) / denom).otherwise(F.lit(0.0))
    fitted = per.filter(hi.isNotNull()).withColumn("_b", b).withColumn("_a", (F.col("sy") - F.col("_b") * st) / n)
    steps = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_k")
    out = fitted.select("category", "_a", "_b", "_span", steps)
    return out.select(
        "category",
        F.add_months(hi, F.col("_k")).alias("forecast_month"),
        (F.col("_a") + F.col("_b") * (n - 1 + F.col("_k"))).alias("forecast"),
    )


def revenue_anomaly_days(sales: DataFrame, trailing_days: int = 28, threshold: float = 3.0) -> DataFrame:
    """Days whose revenue is more than ``threshold`` population standard deviations
    from the mean of the previous ``trailing_days`` days (days without rows count
    as 0; the first ``trailing_days`` days of the span are not judged)."""
    per = materialize(dated(sales).groupBy(F.col("_d").alias("order_day"))
                      .agg(F.sum(revenue()).alias("_v")))
    bounds = per.agg(F.min("order_day").alias("lo"), F.max("order_day").alias("hi"))
    calendar = bounds.select(F.explode(F.sequence("lo", "hi")).alias("order_day"))
    daily = (calendar.join(per, "order_day", "left")
             .select("order_day", F.coalesce(F.col("_v"), F.lit(0).cast("long")).alias("revenue")))
    w = Window.orderBy("order_day").rowsBetween(-trailing_days, -1)
    stats = daily.select(
        "order_day", "revenue",
        F.count(F.lit(1)).over(w).alias("_n"),
        F.avg(F.col("revenue").cast("double")).over(w).alias("trailing_mean"),
        F.stddev_pop(F.col("revenue").cast("double")).over(w).alias("trailing_std"),
    )
    z = (F.col("revenue") - F.col("trailing_mean")) / F.col("trailing_std")
    return (stats.filter((F.col("_n") == trailing_days) & (F.col("trailing_std") > 0))
            .withColumn("z_score", z)
            .filter(F.abs("z_score") > threshold)
            .select("order_day", "revenue", "trailing_mean", "trailing_std", "z_score")
            .orderBy("order_day"))
