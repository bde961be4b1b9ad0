"""The combined sales table: upload lines made up for the test, and its laws on the
small test tables."""

from __future__ import annotations

from collections import Counter
from datetime import date

import pytest

from ledgerflow.plans import current, feed, unified
from ledgerflow.sources.tables import read_table

HEADER = "order_id,category,product,price,quantity,region,order_date,channel"
UPLOADS = [
    ("a.csv", 1, HEADER),
    ("a.csv", 2, "1, toys,Kite,100,3,NORTH,2024-01-05,store"),
    ("a.csv", 3, "1, toys,Kite,100,3,NORTH,2024-01-05,store"),
    ("a.csv", 4, "1,Toys\t,Kite,100,3,North,2024-01-05,Store"),
    ("a.csv", 5, "1,Toys,kite,100,3,North,2024-01-05,Store"),
    ("a.csv", 6, "2,Gadgets,,70000,70000,East ,2024-02-29,ONLINE"),
    ("a.csv", 7, "3,toys,Ball,5,0,East,2024-02-01,Online"),
    ("a.csv", 8, "4,toys,Ball,5,1,East,2024-2-1,Online"),
    ("a.csv", 9, "x,toys,Ball,5,1,East,2024-02-01,Online"),
]
KEPT = [
    (1, "Toys", "Kite", 100, 3, "North", date(2024, 1, 5), "Store", 300, 1),
    (1, "Toys", "kite", 100, 3, "North", date(2024, 1, 5), "Store", 300, 1),
    (2, None, None, 70000, 70000, "East", date(2024, 2, 29), "Online", 4_900_000_000, 2),
]


def test_equal_uploads_count_once_and_dropped_ones_stay_as_delivered(spark, sf_small):
    catalog = read_table(spark, sf_small, "product_catalog")
    again = [("b.csv", n, line) for _, n, line in UPLOADS]
    lines = spark.createDataFrame(UPLOADS + again, "file_name string, line_no long, line string")
    got = unified.clean_uploads(feed.feed.good_rows(feed.feed.classify_lines(lines)), catalog)
    kept = got.where("reason is null").select("order_id", "category", "product", "price", "quantity", "region", "order_date", "channel", "revenue", "month")
    assert Counter(map(tuple, kept.collect())) == Counter(KEPT)
    dropped = got.where("reason is not null").select("file_name", "file_line", "category", "order_date_text", "reason").collect()
    assert sorted(map(tuple, dropped)) == [(f, *r) for f in ("a.csv", "b.csv") for r in
                                           ((7, "toys", "2024-02-01", "quantity"), (8, "toys", "2024-2-1", "order_date"))]


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_both_sources_are_complete(spark, request, tmp_path, which):
    data_dir = request.getfixturevalue(which)
    table = unified.unified_sales_table(spark, data_dir, str(tmp_path / "out"))
    assert table.columns == unified.UNIFIED_COLUMNS
    clean = current.clean_order_lines(spark, data_dir).drop("ingested_at")
    from_feed = table.where("source = 'feed'").drop("source").select(*clean.columns)
    assert Counter(map(tuple, from_feed.collect())) == Counter(map(tuple, clean.collect()))
    uploads = table.where("source = 'upload'")
    assert 0 < uploads.count() == uploads.distinct().count()
    assert uploads.where("line_no is not null or customer_id is not null or product_id is not null").isEmpty()
    dropped = current.written_part(spark, str(tmp_path / "out"), "quarantine")
    assert dropped.where("source <> 'upload' or reason is null or file_name is null").isEmpty()
    good = feed.feed.good_rows(feed.feed.classify_lines(read_table(spark, data_dir, "order_feed_text")))
    keys = ["order_id", "price", "quantity"]
    assert good.select(*keys).distinct().exceptAll(uploads.unionByName(dropped, allowMissingColumns=True).select(*keys).distinct()).isEmpty()
