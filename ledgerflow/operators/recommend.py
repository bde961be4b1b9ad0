"""Product recommendations from what customers with similar purchases bought."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.baskets import BLOCK, paired
from ledgerflow.sources.workspace import materialize, run_dir


#: Closeness and scores are whole numbers of this size, so that sums are exact.
UNIT = 1_000_000

#: Pairs of products, of 24 bytes each, up to which their closeness is sent to every task.
MOST_SENT = 1_000_000

#: Cells of 8 bytes, one for every two products, up to which closeness is held as a matrix.
MOST_CELLS = 4_000_000

#: Scores that a task computes at a time.
SCORES_AT_ONCE = 2_000_000


def product_closeness(bought: DataFrame, block: int = BLOCK) -> DataFrame:
    """``closeness`` of every two products that a customer has both bought, in both
    directions: the customers they share over the geometric mean of the customers of each,
    in millionths. ``bought`` holds each customer and product once."""
    buyers = bought.groupBy("product_id").agg(F.count("*").cast("double").alias("buyers"))
    both = paired(bought, "customer_id", block).groupBy("product_a", "product_b").agg(F.count("*").alias("both"))
    for side in ("a", "b"):
        both = both.join(buyers.select(F.col("product_id").alias(f"product_{side}"), F.col("buyers").alias(f"buyers_{side}")), f"product_{side}")
    closeness = F.round(F.round(F.col("both") / F.sqrt(F.col("buyers_a") * F.col("buyers_b")), 6) * UNIT).cast("long")
    ways = F.array(*[F.struct(F.col(f"product_{x}").alias("product_id"), F.col(f"product_{y}").alias("other_id")) for x, y in ("ab", "ba")])
    return both.select(F.inline(ways), closeness.alias("closeness")).where("closeness > 0")


def _best_by_matrix(bought: DataFrame, close: DataFrame, products: list[int], k: int) -> DataFrame:
    """The ``k`` best products of each customer, from one matrix of the closeness of all
    ``products`` (in ascending order) that every task holds."""
    ids = np.array(products, dtype=np.int64)
    pairs = close.where("closeness is not null").toArrow()
    matrix = np.zeros((len(ids), len(ids)), dtype=np.int64)
    matrix[*(np.searchsorted(ids, pairs[c].to_numpy()) for c in ("product_id", "other_id"))] = pairs["closeness"].to_numpy()

    def best(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            step = max(1, SCORES_AT_ONCE // len(ids))
            for part in (batch[i:i + step] for i in range(0, len(batch), step)):
                sizes = part["products"].map(len).to_numpy()
                owned = np.searchsorted(ids, np.concatenate(part["products"].to_numpy()))
                scores = np.stack([matrix[own].sum(axis=0) for own in np.split(owned, np.cumsum(sizes)[:-1])])
                rows = np.arange(len(part))
                scores[np.repeat(rows, sizes), owned] = 0
                for position in range(1, k + 1):
                    top = scores.argmax(axis=1)  # of equal scores the first, so the smallest id
                    score = scores[rows, top]
                    scores[rows, top] = 0
                    found = score > 0
                    yield pd.DataFrame({"customer_id": part["customer_id"].to_numpy()[found], "position": np.int32(position),
                                        "product_id": ids[top[found]], "score": score[found] / UNIT})

    baskets = bought.groupBy("customer_id").agg(F.collect_list("product_id").alias("products"))
    return baskets.mapInPandas(best, "customer_id long, position int, product_id long, score double")


def recommend_products(sales: DataFrame, catalog: DataFrame, k: int = 5, block: int = BLOCK) -> DataFrame:
    """The ``k`` active products that suit each known customer best and that they haven't
    bought yet, best first. A product's ``score`` is the sum of its closeness to all that
    the customer has bought (see :func:`product_closeness`); ties go to the smaller id.

    Any line that holds both ids is a purchase; repeats make no difference. Customers for
    whom fewer products score above 0 have fewer rows, or none.

    Purchases are first brought together by customer. With up to :data:`MOST_CELLS` pairs of
    products, each task then scores its customers by a matrix. With more products, but up to
    :data:`MOST_SENT` close pairs, scores are summed and ranked without another shuffle."""
    bought = materialize(sales.select("customer_id", "product_id").where("customer_id is not null and product_id is not null").distinct())
    active = catalog.where("active").select(F.col("product_id").alias("other_id")).distinct()
    # Each product also leads to itself, without a closeness: that marks what is owned.
    itself = active.select(F.col("other_id").alias("product_id"), "other_id", F.lit(None).cast("long").alias("closeness"))
    folder = run_dir(sales.sparkSession, "product_closeness")
    product_closeness(bought, block).join(active, "other_id", "left_semi").unionByName(itself).write.parquet(folder)
    close = sales.sparkSession.read.parquet(folder)
    products = bought.select("product_id").distinct().orderBy("product_id").limit(int(MOST_CELLS ** 0.5) + 1).collect()
    if 0 < len(products) ** 2 <= MOST_CELLS:
        return _best_by_matrix(bought, close, [r[0] for r in products], k)
    if close.count() <= MOST_SENT:
        close = F.broadcast(close)

    # A purchase becomes as many rows as there are close products. So the number of partitions
    # is set: Spark would choose it by the size of the purchases and leave most cores idle.
    parts = int(sales.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    scores = (bought.repartition(parts, "customer_id").join(close, "product_id").groupBy("customer_id", "other_id")
              .agg(F.sum("closeness").alias("score"), F.count("*").alias("links"), F.count("closeness").alias("scored"))
              .where("links = scored"))
    best = Window.partitionBy("customer_id").orderBy(F.desc("score"), "other_id")
    return (scores.withColumn("position", F.row_number().over(best)).where(F.col("position") <= k)
            .select("customer_id", "position", F.col("other_id").alias("product_id"), (F.col("score") / UNIT).alias("score")))
