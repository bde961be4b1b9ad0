"""The command-line entry lists jobs and runs one."""

from __future__ import annotations

import tempfile

from ledgerflow import __main__ as cli


def test_lists_and_runs(spark, sf_small, capsys):
    names = cli.jobs()
    assert {"sales_by_category", "clean_employee_records", "dashboard_refresh", "ingest_order_feed"} <= set(names)
    assert cli.main(["--list"]) == 0
    assert "sales_by_category" in capsys.readouterr().out
    out = tempfile.mkdtemp(prefix="cli-") + "/result"
    assert cli.main(["sales_by_category", sf_small, "--out", out]) == 0
    assert spark.read.parquet(out).count() == names["sales_by_category"](spark, sf_small).count()
