"""Linking of sales to catalog products, also by misspelt names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.columns import label_key
from ledgerflow.sources.workspace import materialize

#: Single characters to insert, delete or replace at most between a name and its product's.
MOST_EDITS = 2

#: Names with a nearest product up to which they are sent to every task.
MOST_SENT = 200_000


def _part(size: Column, i: Column) -> tuple[Column, Column]:
    """Start (from 0) and length of part ``i`` of a text of ``size`` characters that is
    cut into one part more than there may be edits."""
    start, end = (F.floor(k * size / (MOST_EDITS + 1)).cast("int") for k in (i, i + 1))
    return start, end - start


def nearest_products(names: DataFrame, catalog: DataFrame) -> DataFrame:
    """For each of the distinct ``name`` keys that has a single nearest product within
    :data:`MOST_EDITS`: its ``distance`` and the product's ``linked_id``.

    Edits leave at least one part of a product's name whole, and move it by as many
    characters at most. So names and products are joined by equal parts, and only pairs
    with such a part are compared in full."""
    parts = F.explode(F.sequence(F.lit(0), F.lit(MOST_EDITS)))
    near = F.sequence(F.lit(-MOST_EDITS), F.lit(MOST_EDITS))
    known = catalog.select(F.col("product_id").alias("linked_id"), label_key("product").alias("known")).where("known is not null")
    start, length = _part(F.col("size"), F.col("part"))
    known = (known.withColumn("size", F.char_length("known")).withColumn("part", parts)
             .withColumn("piece", F.col("known").substr(start + 1, length)))
    asked = (names.where("name is not null").withColumn("size", F.explode(F.transform(near, lambda d: F.char_length("name") + d))).where("size >= 0")
             .withColumn("part", parts).withColumn("start", F.explode(F.transform(near, lambda d: start + d))).where("start >= 0")
             .select("name", "size", "part", F.col("name").substr(F.col("start") + 1, length).alias("piece")))
    distance = F.levenshtein("name", "known", MOST_EDITS)
    pairs = asked.join(known, ["size", "part", "piece"]).select("name", distance.alias("distance"), "linked_id").where("distance >= 0")
    ranked = pairs.groupBy("name").agg(F.array_sort(F.collect_set(F.struct("distance", "linked_id"))).alias("found"))
    alone = (F.size("found") == 1) | (F.get("found", F.lit(0))["distance"] < F.get("found", F.lit(1))["distance"])
    return ranked.where(alone).select("name", F.inline(F.slice("found", 1, 1)))


def link_products(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """``sales`` with product id, name and category as in the catalog, and ``link``: how
    the row found its product. ``id``: by its product id; ``name`` and ``near``: by its
    name, case and padding aside, without or with edits; ``none``: not at all, in which
    case the row stays as it is.

    Only rows that need their name are joined by it. The others would share one key, the
    missing name, and so meet in a single task."""
    rows = sales.withColumn("name", label_key("product"))
    ids = catalog.select("product_id", F.lit(True).alias("has_id"))
    rows = rows.join(ids, "product_id", "left").withColumn("name", F.when(F.col("has_id").isNull(), F.col("name")))
    nearest = materialize(nearest_products(rows.select("name").distinct(), catalog))
    if nearest.count() <= MOST_SENT:
        nearest = F.broadcast(nearest)
    named = F.col("name").isNotNull()
    linked = rows.where(named).join(nearest, "name", "left").unionByName(rows.where(~named), allowMissingColumns=True)
    link = F.when(F.col("has_id"), "id").when(F.col("distance") == 0, "name").when(F.col("distance") > 0, "near").otherwise("none")
    linked = linked.withColumn("link", link).withColumn("linked_id", F.when(F.col("has_id"), F.col("product_id")).otherwise(F.col("linked_id")))
    products = catalog.select(F.col("product_id").alias("linked_id"), F.struct("product_id", "product", "category").alias("known"))
    found = F.col("link") != "none"
    return linked.join(products, "linked_id", "left").withColumns(
        {c: F.when(found, F.col("known")[c]).otherwise(F.col(c)) for c in ("product_id", "product", "category")}).select(*sales.columns, "link")
