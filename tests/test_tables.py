"""Loading of tables whose column types are taken from the files."""

from __future__ import annotations

from ledgerflow.sources.tables import load_inferred


def test_types_of_a_headed_csv_are_inferred(spark, tmp_path):
    # A file made up for the test.
    (tmp_path / "sales.csv").write_text("id,name,price,sold_on,at,paid,big\n1,Kite,2.5,2024-01-05,2024-01-05 10:00:00,true,3000000000\n2,,3,2024-01-06,,false,1\n")
    table = load_inferred(spark, str(tmp_path / "sales.csv"), "csv")
    assert dict(table.dtypes) == {"id": "int", "name": "string", "price": "double", "sold_on": "date", "at": "timestamp", "paid": "boolean", "big": "bigint"}
    assert [tuple(r)[:3] for r in table.orderBy("id").collect()] == [(1, "Kite", 2.5), (2, None, 3.0)]
    renamed = load_inferred(spark, str(tmp_path / "sales.csv"), "csv", names=["a", "b", "c", "d", "e", "f", "g"])
    assert renamed.columns == ["a", "b", "c", "d", "e", "f", "g"] and renamed.count() == 2
