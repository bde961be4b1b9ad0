"""Approximate aggregates with mergeable sketches.

HyperLogLog distinct counts and quantile summaries are combined map-side and
merged after the shuffle, so their cost per group is a fixed-size sketch however
many rows or how skewed the groups are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.sources.workspace import materialize


def approx_distinct(df: DataFrame, keys: list, col: str, log2_size: int = 14, out: str = "distinct") -> DataFrame:
    """Estimated distinct non-null ``col`` values per group, from sketches of
    2 ** ``log2_size`` cells (about 0.8% standard error at 14, and practically exact
    for small groups); 0 for groups whose values are all null."""
    return df.groupBy(*keys).agg(F.hll_sketch_estimate(F.hll_sketch_agg(col, log2_size)).alias(out))


def approx_quantiles(df: DataFrame, key: str, col: str, quantiles: dict[str, float],
                     accuracy: int = 10000) -> DataFrame:
    """Per group, actual values of ``col`` at the given quantiles, each within
    ``1 / accuracy`` of the requested rank; null for groups without values."""
    probs = list(quantiles.values())
    agg = df.groupBy(key).agg(F.percentile_approx(col, probs, accuracy).alias("_q"))
    return agg.select(key, *[F.col("_q")[i].alias(name) for i, name in enumerate(quantiles)])


def hot_keys(df: DataFrame, key: str, min_share: float = 0.01) -> DataFrame:
    """Keys holding more than ``min_share`` of the non-null key rows, with their row
    count and share. Counts are combined map-side, so the hottest key costs one
    partial count per task; their total comes from the written counts, not from ``df``."""
    counts = materialize(df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("est_lines")))
    total = counts.agg(F.sum("est_lines")).scalar()
    return (counts.withColumn("_total", total).filter(F.col("est_lines") > F.col("_total") * F.lit(min_share))
            .select(key, "est_lines", (F.col("est_lines") / F.col("_total")).alias("est_share")))
