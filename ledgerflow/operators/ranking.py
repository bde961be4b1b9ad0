"""Ranking, top-k and cumulative-share operators.

A window partitioned by a low-cardinality key (a category) sends every row of that
key to one task. The operators here avoid that:

* :func:`rank_within` ranks against a pre-aggregated table of distinct
  ``(group, value)`` pairs with their multiplicities, cut into quantile ranges
  per group, then joins the rank back: windows only hold one range of distinct
  values, and the join can be split by adaptive skew handling.
* :func:`top_within` ranks only the first ``n`` distinct values of each group and
  joins them to the rows, so only the rows holding a top value pass and no task has to hold a whole
  group, even when one value is shared by a huge number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.columns import named, ratio_half_up
from ledgerflow.sources.workspace import materialize


def _value_ranks(df: DataFrame, partition: str, order: str, out: str, buckets: int = 256) -> DataFrame:
    """Distinct (partition, order) values with the rank rows holding them get:
    1 + the number of rows of the same partition value with a greater value
    (null values rank after every number).

    Built from value counts. Each group's distinct values are cut into about
    ``buckets`` ranges at approximate quantiles, so no window ever holds more
    than one range of one group: a row's rank is the rows in higher ranges of
    its group plus the rows above it within its own range. Ranks stay exact;
    only the range boundaries are approximate."""
    counts = materialize(df.groupBy(named(partition), named(order)).agg(F.count(F.lit(1)).alias("_n")))
    probs = [i / buckets for i in range(1, buckets)]
    bounds = (counts.filter(named(order).isNotNull())
              .groupBy(named(partition).alias("_bp"))
              .agg(F.percentile_approx(named(order), probs, 10 * buckets).alias("_bounds")))
    keyed = counts.join(bounds, named(partition).eqNullSafe(bounds["_bp"]), "left").drop("_bp")
    value = named(order)
    bucket = F.when(value.isNull(), F.lit(-1)).otherwise(
        F.size(F.filter(F.coalesce("_bounds", F.array()), lambda b: b < value)))
    within = (Window.partitionBy(named(partition), "_b").orderBy(value.desc_nulls_last())
              .rowsBetween(Window.unboundedPreceding, -1))
    keyed = (keyed.withColumn("_b", bucket).drop("_bounds")
             .withColumn("_local", F.coalesce(F.sum("_n").over(within), F.lit(0))))
    offsets = (keyed.groupBy(named(partition).alias("_op"), F.col("_b").alias("_ob"))
               .agg(F.sum("_n").alias("_t"))
               .withColumn("_off", F.coalesce(F.sum("_t").over(
                   Window.partitionBy("_op").orderBy(F.desc("_ob")).rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0))))
    ranked = keyed.join(offsets, named(partition).eqNullSafe(offsets["_op"]) & (keyed["_b"] == offsets["_ob"]))
    return ranked.select(
        named(partition).alias("_p"), named(order).alias("_o"),
        (F.col("_off") + F.col("_local") + 1).alias(out),
    )


def _attach(df: DataFrame, ranks: DataFrame, partition: str, order: str) -> DataFrame:
    cond = named(partition).eqNullSafe(ranks["_p"]) & named(order).eqNullSafe(ranks["_o"])
    return df.join(ranks, cond, "inner").drop("_p", "_o")


def rank_within(df: DataFrame, partition: str, order: str, out: str = "rank", buckets: int = 256) -> DataFrame:
    """Add ``out = 1 + number of rows in the same ``partition`` value with a strictly
    greater ``order`` value``; null ``order`` values rank after every number. Null
    partition values form their own group. Ties share a rank and leave gaps."""
    ranks = _value_ranks(df, partition, order, out, buckets)
    return _attach(df, ranks.withColumn(out, F.col(out).cast("int")), partition, order)


def top_values(counts: DataFrame, partition: str, order: str, n: int, out: str) -> DataFrame:
    """From the number of rows ``_n`` of each distinct value: the values with a rank
    of at most ``n``. They are among the first ``n`` distinct ones of their group, and
    Spark drops all others before it shuffles."""
    best = Window.partitionBy("_p").orderBy(F.col("_o").desc_nulls_last())
    first = (counts.select(named(partition).alias("_p"), named(order).alias("_o"), "_n")
             .withColumn("_row", F.row_number().over(best)).filter(F.col("_row") <= n))
    above = F.coalesce(F.sum("_n").over(best.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranked = first.withColumn(out, above + 1).filter(F.col(out) <= n)
    return ranked.select("_p", "_o", F.col(out).cast("int").alias(out))


def top_within(df: DataFrame, partition: str, order: str, n: int = 1, out: str = "rank") -> DataFrame:
    """Rows whose rank (as in :func:`rank_within`) is at most ``n``, ties included.

    The qualifying values are found on the value counts (at most ``n`` per group)
    and the rows holding them are kept by a join, so a group whose top value is
    shared by a huge number of rows is still spread over many tasks."""
    counts = df.groupBy(named(partition), named(order)).agg(F.count(F.lit(1)).alias("_n"))
    return _attach(df, top_values(counts, partition, order, n, out), partition, order)


def sort_rows(df: DataFrame, *keys) -> DataFrame:
    """Global sort; each key is a column name (ascending) or a Column with direction."""
    return df.orderBy(*keys)


def preview(df: DataFrame, order: list, n: int = 5) -> DataFrame:
    """The first ``n`` rows in a stated order (planned as a top-k, no full sort)."""
    return df.orderBy(*order).limit(n)


def top_products(totals: DataFrame, k: int = 5) -> DataFrame:
    """First ``k`` product totals by revenue, ties broken by product then category."""
    return totals.orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_first("product"),
                          F.asc_nulls_first("category")).limit(k)


def pareto(per_key: DataFrame, key: str, value: str, buckets: int = 256) -> DataFrame:
    """Order keys by ``value`` descending (ties by key), with the cumulative share of
    the total and whether the share before the row is still under 80%.

    The running sums are computed within ranges of ``value`` cut at approximate
    quantiles (a range only ever holds larger values than the ranges after it),
    plus the totals of the earlier ranges, so no window holds every key.
    """
    per_key = materialize(per_key)
    total = per_key.agg(F.sum(value)).scalar()
    probs = [i / buckets for i in range(1, buckets)]
    bounds = per_key.agg(F.percentile_approx(value, probs, 10 * buckets)).scalar()
    v = F.col(value)
    ranged = (per_key.withColumn("_bounds", F.coalesce(bounds, F.array()))
              .withColumn("_b", F.size(F.filter("_bounds", lambda b: b > v))).drop("_bounds"))
    within = Window.partitionBy("_b").orderBy(F.desc(value), F.asc(key))
    local = ranged.select(
        key, value, "_b",
        F.row_number().over(within).alias("_pos"),
        F.sum(value).over(within.rowsBetween(Window.unboundedPreceding, 0)).alias("_cum"),
    )
    earlier = Window.orderBy("_ob").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (local.groupBy(F.col("_b").alias("_ob"))
               .agg(F.count(F.lit(1)).alias("_c"), F.sum(value).alias("_s"))
               .select("_ob",
                       F.coalesce(F.sum("_c").over(earlier), F.lit(0)).alias("_pos0"),
                       F.coalesce(F.sum("_s").over(earlier), F.lit(0)).alias("_cum0")))
    out = local.join(offsets, local["_b"] == offsets["_ob"]).select(
        key, value,
        (F.col("_pos0") + F.col("_pos")).cast("int").alias("position"),
        (F.col("_cum0") + F.col("_cum")).alias("_cum"),
    ).withColumn("_total", total)
    total = F.col("_total")
    before = F.col("_cum") - F.col(value)
    # share before the row < 0.8, compared exactly as 5 * before < 4 * total
    five_before = before.cast("decimal(38,0)") * F.lit(5)
    four_total = total.cast("decimal(38,0)") * F.lit(4)
    return out.select(
        key, value, "position",
        ratio_half_up(F.col("_cum"), total, 4).alias("cum_share"),
        F.when(total > 0, five_before < four_total)
         .when(total < 0, five_before > four_total).alias("in_top80"),
    )
