"""Dated versions of records that are captured again and again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.sources.workspace import materialize


def dated_versions(records: DataFrame, key: str, captured: str) -> DataFrame:
    """One row per version of each ``key``: its values, ``valid_from`` (the capture that
    first showed them) and ``valid_to`` (the start of the next version, null for the last).

    A capture whose values equal those of the capture before it adds nothing; a value that
    returns after a change starts a new version. A null capture time is older than any
    other. Of different records with one key and time, the greatest counts, as in
    :func:`ledgerflow.operators.quality.latest_per_key`; records without a key are left out.

    Neighbours are compared within each key's days, and the days' ends with those of the
    next day. So a key that holds a large share of all records is spread over many tasks.
    """
    values = [c for c in records.columns if c not in (key, captured)]
    once = records.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("key"), F.col(captured).alias("at")).agg(F.max(F.struct(*values)).alias("now"))
    once = materialize(once.withColumn("day", F.coalesce(F.to_date("at"), F.lit("0001-01-01").cast("date"))))
    of_key = Window.partitionBy("key").orderBy("day")
    of_day = Window.partitionBy("key", "day").orderBy(F.asc_nulls_first("at"))

    ends = once.groupBy("key", "day").agg(F.max(F.struct("at", "now")).alias("last"))
    before = F.coalesce(F.lag("now").over(of_day), "day_before")
    compared = once.join(ends.select("key", "day", F.lag("last.now").over(of_key).alias("day_before")), ["key", "day"]).withColumn("before", before)
    starts = materialize(compared.where(~F.col("before").eqNullSafe(F.col("now"))).select("key", "day", "at", "now"))

    firsts = starts.groupBy("key", "day").agg(F.min("at").alias("first"))
    until = F.coalesce(F.lead("at").over(of_day), "day_after")
    dated = starts.join(firsts.select("key", "day", F.lead("first").over(of_key).alias("day_after")), ["key", "day"]).withColumn("until", until)
    return dated.select(F.col("key").alias(key), "now.*", F.col("at").alias("valid_from"), F.col("until").alias("valid_to"))
