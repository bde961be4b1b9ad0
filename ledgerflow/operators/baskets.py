"""Products that are bought in the same orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.columns import ratio_half_up
from ledgerflow.sources.workspace import materialize

#: Products of an order that one task pairs with as many others.
BLOCK = 500


def paired(held: DataFrame, basket: str, block: int = BLOCK) -> DataFrame:
    """``product_a`` < ``product_b`` for every ``basket`` (an order, or all that a customer
    bought) that holds both. Baskets of more than ``block`` products are cut into blocks,
    and each pair of blocks is joined by itself, so that one very large basket is spread
    over many tasks."""
    keys = [basket]
    first, second = held, held
    sizes = held.groupBy(basket).count().where(F.col("count") > block)
    large = materialize(sizes.select(basket, F.ceil(F.col("count") / block).cast("int").alias("blocks")))
    if not large.isEmpty():
        keys += ["block_a", "block_b"]
        dealt = held.join(large, basket, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        dealt = dealt.withColumn("own", F.pmod(F.xxhash64("product_id"), "blocks").cast("int"))
        every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
        first = dealt.select(basket, "product_id", F.col("own").alias("block_a"), every.alias("block_b"))
        second = dealt.select(basket, "product_id", every.alias("block_a"), F.col("own").alias("block_b"))
    return (first.withColumnRenamed("product_id", "product_a").join(second.withColumnRenamed("product_id", "product_b"), keys)
            .where("product_a < product_b").select("product_a", "product_b"))


def bought_together(sales: DataFrame, block: int = BLOCK) -> DataFrame:
    """Every pair of products that share an order: ``orders_both``, the orders that hold
    each of them, and ``lift``, how many times more often they meet than products that
    are bought independently of each other would."""
    held = materialize(sales.select("order_id", "product_id").where("order_id is not null and product_id is not null").distinct())
    n = held.agg(F.count_distinct("order_id")).first()[0]
    together = paired(held, "order_id", block).groupBy("product_a", "product_b").agg(F.count("*").alias("orders_both"))
    orders = held.groupBy("product_id").agg(F.count("*").alias("orders"))
    for side in ("a", "b"):
        together = together.join(orders.select(F.col("product_id").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}")), f"product_{side}")
    whole = "decimal(19,0)"
    lift = ratio_half_up(F.col("orders_both").cast(whole) * F.lit(n).cast(whole), F.col("orders_a").cast(whole) * F.col("orders_b").cast(whole), 4)
    return together.select("product_a", "product_b", "orders_both", "orders_a", "orders_b", lift.alias("lift"))
