"""Links between sales and catalog products against a comparison with every product."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from ledgerflow.operators import linking
from ledgerflow.plans import unified
from ledgerflow.sources.tables import read_table

CATALOG = [(i, name, f"c{i % 3}") for i, name in enumerate(["Desk Lamp", "Desk Lamb", "Floor Lamp", "Kite", "Kit", "Tee", "Ab", "Crème 50ml", "Crème 60ml", "Wool Socks"])]


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            above, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, above + (x != y))
    return row[-1]


def by_brute_force(product_id: int | None, product: str | None) -> tuple:
    if product_id in {i for i, *_ in CATALOG}:
        return product_id, "id"
    if product is not None:
        found = sorted((edits(product.strip(" \t\r\n ").lower(), name.lower()), i) for i, name, _ in CATALOG)
        if found[0][0] <= 2 and found[0][0] < found[1][0]:
            return found[0][1], "near" if found[0][0] else "name"
    return product_id, "none"


def test_links_equal_a_comparison_with_every_product(spark):
    # Misspelt names made up for the test.
    pick, rows = random.Random(3), [(None, None), (77, "kite"), (3, "Sofa"), (None, ""), (None, "x" * 300), (None, " WOOL socks "), (None, "De Lamp")]
    for _ in range(400):
        name = list(pick.choice(CATALOG)[1])
        for _ in range(pick.randint(0, 4)):
            at = pick.randrange(len(name) + 1)
            name[at:at + pick.randint(0, 1)] = pick.choice(["", "e", "L", " ", "è"])
        rows.append((pick.choice([None, None, 77, 2]), "".join(name)))
    sales = spark.createDataFrame([(*r, "own", n) for n, r in enumerate(rows)], "product_id long, product string, category string, name_no int")
    catalog = spark.createDataFrame(CATALOG, "product_id long, product string, category string")
    got = {r["name_no"]: r for r in linking.link_products(sales, catalog).collect()}
    assert len(got) == len(rows) and Counter(r["link"] for r in got.values()).keys() == {"id", "name", "near", "none"}
    for n, (product_id, product) in enumerate(rows):
        linked, link = by_brute_force(product_id, product)
        values = (product, "own") if link == "none" else CATALOG[linked][1:]
        assert (got[n]["product_id"], got[n]["link"], got[n]["product"], got[n]["category"]) == (linked, link, *values), product


def test_linked_sales_keep_rows_and_revenue(spark, odd_dir):
    linked, table = unified.catalog_linked_sales(spark, odd_dir), unified.unified_sales_table(spark, odd_dir)
    assert linked.columns == [*unified.UNIFIED_COLUMNS, "link"]
    totals = [F.count("*"), F.sum("revenue")]
    assert linked.agg(*totals).first() == table.agg(*totals).first()
    ids = read_table(spark, odd_dir, "product_catalog").select("product_id")
    assert linked.where("link <> 'none'").join(ids, "product_id", "left_anti").isEmpty() and linked.where("link = 'name'").count() > 0


def test_only_rows_without_a_known_id_are_joined_by_name(spark, monkeypatch, capsys):
    """Rows that need no name all lack that key, and must not be dealt out by it."""
    sales = spark.createDataFrame([(1, "x", "own")] * 50 + [(None, "Kite ", "own"), (None, None, "own")], "product_id long, product string, category string")
    catalog = spark.createDataFrame(CATALOG, "product_id long, product string, category string")
    found = []
    for most in (linking.MOST_SENT, -1):
        monkeypatch.setattr(linking, "MOST_SENT", most)
        linked = linking.link_products(sales, catalog)
        found.append(Counter(map(tuple, linked.collect())))
        linked.explain()
        plan = capsys.readouterr().out
        assert "Union" in plan and (most < 0 or "hashpartitioning(name" not in plan)
    assert found[0] == found[1] == Counter({(1, "Desk Lamb", "c1", "id"): 50, (3, "Kite", "c0", "name"): 1, (None, None, "own", "none"): 1})
