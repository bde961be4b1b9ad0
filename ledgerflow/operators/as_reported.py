"""Revenue as past reports showed it, before later arrivals changed it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.columns import revenue, strict_date
from ledgerflow.sources.workspace import materialize


def _month(c: str | Column) -> Column:
    return F.trunc(c, "month")


def _changes(sales: DataFrame) -> DataFrame:
    """Per order month and month of arrival, how many lines and how much revenue the
    arrivals add. Order months that have an arrival but no change are kept, with zeros.

    Only the last version of a line in each month of arrival counts. It adds its own
    figures and takes back those of the version before it, which may belong to another
    order month. So each arrival is read once, however many reports it appears in."""
    line = ["order_id", "line_no"]
    version = F.struct("ingested_at", "price", "quantity", "order_date")
    latest = (sales.where("order_id is not null").groupBy(*line, _month("ingested_at").alias("report_month"))
              .agg(F.max(version).alias("now"), F.collect_set(_month(strict_date("order_date"))).alias("months")))
    before = F.lag("now").over(Window.partitionBy(*line).orderBy("report_month"))

    def change(of: str, sign: int) -> Column:
        value = F.coalesce(revenue(f"{of}.price", f"{of}.quantity"), F.lit(0).cast("long"))
        return F.struct(_month(strict_date(f"{of}.order_date")).alias("order_month"), F.lit(sign).alias("lines"), (value * sign).alias("revenue"))

    seen = F.transform("months", lambda m: F.struct(m.alias("order_month"), F.lit(0).alias("lines"), F.lit(0).cast("long").alias("revenue")))
    replaced = F.when(F.col("before").isNotNull(), F.array(change("before", -1))).otherwise(F.array())
    return (latest.withColumn("before", before).select("report_month", F.inline(F.concat(F.array(change("now", 1)), replaced, seen)))
            .groupBy("order_month", "report_month").agg(F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue")))


def revenue_as_reported(sales: DataFrame) -> DataFrame:
    """For each ``order_month``, its lines and revenue as known at the end of each
    ``report_month``, from its first arrival to the last arrival of any line, and the
    ``revision`` since the report before.

    A line counts in the latest version that had arrived by then, exact repeats once.
    Different versions with one arrival time are settled by comparing their values. Lines
    without an order id are left out; those without a valid date belong to no month."""
    changes = materialize(_changes(sales))  # a row for each pair of months
    last = changes.agg(F.max("report_month")).scalar()
    months = (changes.where("order_month is not null").groupBy("order_month").agg(F.min("report_month").alias("first"))
              .select("order_month", F.explode(F.sequence("first", last, F.expr("interval 1 month"))).alias("report_month")))
    so_far = Window.partitionBy("order_month").orderBy("report_month")
    totals = months.join(changes, ["order_month", "report_month"], "left").select(
        "order_month", "report_month", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast("long").alias(c) for c in ("lines", "revenue")])
    return totals.withColumn("revision", F.col("revenue") - F.lag("revenue").over(so_far))
