"""Current-version tables and the clean sales table against DuckDB, and merge
behaviour under reruns and batch splits."""

from __future__ import annotations

import tempfile
from collections import Counter
from datetime import datetime

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from ledgerflow.plans import current, sales
from ledgerflow.sources import snapshots
from ledgerflow.sources.tables import ORDER_LINES_SCHEMA, literal_rows, rows_so_far
from tests.compare import assert_same

CASES = [
    (current.upsert_current_order_lines, current.UPSERT_CURRENT_ORDER_LINES_SQL),
    (current.clean_order_lines, current.CLEAN_ORDER_LINES_SQL),
    (current.quarantine_order_lines, sales.INVALID_ORDER_LINES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(query(spark, data_dir), data_dir, sql)


def test_batches_in_arrival_order_give_the_same_table(spark, odd_dir):
    lines = sales.order_lines(spark, odd_dir)
    cut = lines.agg(F.percentile_approx("ingested_at", 0.5)).first()[0]
    table = current.current_lines_table(spark, tempfile.mkdtemp(prefix="current-"))
    current.merge_current(table, lines.filter(F.col("ingested_at") <= cut), "b1")
    current.merge_current(table, lines.filter(F.col("ingested_at") > cut), "b2")
    current.merge_current(table, lines.filter(F.col("ingested_at") > cut), "b2")
    whole = current.upsert_current_order_lines(spark, odd_dir)
    assert Counter(map(tuple, table.read().collect())) == Counter(map(tuple, whole.collect()))
    assert whole.count() == whole.select("order_id", "line_no").distinct().count()


def test_many_small_batches_with_compaction(spark, odd_dir):
    lines = sales.order_lines(spark, odd_dir)
    cuts = lines.agg(F.percentile_approx("ingested_at", [0.2, 0.4, 0.6, 0.8])).first()[0]
    bounds = [None, *cuts, None]
    table = current.LatestVersionTable(spark, tempfile.mkdtemp(prefix="mor-"), current.ORDER_LINE_KEYS,
                                       "ingested_at", compact_every=3)
    for i, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("ingested_at") > F.lit(lo))
        if hi is not None:
            cond = cond & (F.col("ingested_at") <= F.lit(hi))
        assert current.merge_current(table, lines.filter(cond), f"b{i}")
        assert not current.merge_current(table, lines.filter(cond), f"b{i}")
    whole = current.upsert_current_order_lines(spark, odd_dir)
    assert Counter(map(tuple, table.read().collect())) == Counter(map(tuple, whole.collect()))


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_written_splits_cover_their_input(spark, request, which):
    data_dir = request.getfixturevalue(which)
    out = tempfile.mkdtemp(prefix="clean-")
    clean = current.clean_order_lines(spark, data_dir, out).count()
    dropped = current.written_part(spark, out, "quarantine")
    assert dropped.filter("reason IS NULL").count() == 0
    n_current = current.upsert_current_order_lines(spark, data_dir).count()
    assert clean + dropped.count() == n_current
    out = tempfile.mkdtemp(prefix="valid-")
    bad = current.quarantine_order_lines(spark, data_dir, out).count()
    good = current.written_part(spark, out, "valid").count()
    assert bad + good == sales.order_lines(spark, data_dir).count()


def test_merges_read_a_bounded_part_of_the_log(spark):
    table = current.LatestVersionTable(spark, tempfile.mkdtemp(prefix="log-"), ["k"], "v", compact_every=3)
    for i in range(10):
        assert table.merge(literal_rows(spark, [(i % 4, i)], "k int, v int"), f"b{i}")
        assert len(table.log.entries()) <= 3
    assert not table.merge(literal_rows(spark, [(0, 99)], "k int, v int"), "b0")
    assert sorted(map(tuple, table.read().collect())) == [(0, 8), (1, 9), (2, 6), (3, 7)]


def test_only_a_missing_path_reads_as_an_empty_table(spark, tmp_path):
    assert rows_so_far(spark, str(tmp_path / "none"), "parquet", "a int").count() == 0
    with pytest.raises(AnalysisException):
        rows_so_far(spark, str(tmp_path), "parquet", "a int, a int")


def test_batches_with_one_row_per_key_are_stored_as_they_are(spark, tmp_path):
    table = snapshots.LatestVersionTable(spark, str(tmp_path / "t"), ["k"], "v", compact_every=3)
    held = {}
    for i in range(5):
        rows = [(k, (7 * i + k) % 5) for k in range(i, i + 3)]
        assert table.merge(literal_rows(spark, rows, "k int, v int"), f"b{i}", one_per_key=True)
        for k, v in rows:
            held[k] = max(v, held.get(k, v))
        assert dict(map(tuple, table.read().collect())) == held


def test_both_parts_exist_when_no_line_is_invalid(spark, tmp_path):
    lines = literal_rows(spark, [(1, 1, 7, 100, "Toys", "Ball", 10, 2, "North", "2024-03-01", "Online", datetime(2024, 3, 1))], ORDER_LINES_SCHEMA)
    lines.write.parquet(str(tmp_path / "in" / "order_lines.parquet"))
    assert current.quarantine_order_lines(spark, str(tmp_path / "in"), str(tmp_path / "out")).count() == 0
    counts = {s: spark.read.parquet(str(tmp_path / "out" / f"status={s}")).count() for s in ("valid", "quarantine")}
    assert counts == {"valid": 1, "quarantine": 0}


def test_lines_are_dealt_out_by_key_before_they_are_compared(spark, tmp_path, capsys):
    """Comparing them before that as well would sort, and spill, all rows of a task."""
    table = snapshots.LatestVersionTable(spark, str(tmp_path / "t"), ["k"], "v")
    for i in range(2):
        table.merge(literal_rows(spark, [(1, i, "a"), (1, i + 1, "b"), (None, 5, "c")], "k int, v int, name string"), f"b{i}")
    table.read().explain()
    above, exchange, below = capsys.readouterr().out.partition(" Exchange ")
    assert exchange and "Aggregate" in above and "Aggregate" not in below
    assert list(map(tuple, table.read().collect())) == [(1, 2, "b")]
