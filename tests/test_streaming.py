"""Streaming jobs on small made-up arrivals, landed in two parts with a restart
in between, against answers computed directly from the rows."""

from __future__ import annotations

import datetime as dt
import re
import tempfile
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import dashboard
from ledgerflow.operators.quality import latest_per_key
from ledgerflow.sources.tables import ORDER_LINES_SCHEMA
from ledgerflow.streaming import feed_streams as fs
from ledgerflow.streaming.live_dashboard import LiveDashboard


def ts(day, hour, minute=0):
    return dt.datetime(2024, 3, day, hour, minute)


# Made-up arrivals: (order_id, line_no, customer_id, product_id, category, product,
# price, quantity, region, order_date, channel, ingested_at)
FIRST = [
    (1, 1, 7, 100, "Toys", "Ball", 10, 2, "North", "2024-03-01", "Online", ts(1, 9)),
    (1, 2, 7, 101, "Toys", "Kite", 5, 1, "North", "2024-03-01", "Online", ts(1, 9, 30)),
    (2, 1, None, 100, "Toys", "Ball", 10, 1, "South", "2024-03-01", "Store", ts(1, 10)),
    (3, 1, 8, 102, "Food", "Tea", None, 3, "East", "2024-3-1", "Store", ts(1, 11)),
    (4, 1, 9, 103, "Home", "Lamp", 99, 1, "West", "2024-03-01", None, ts(2, 8)),
]
SECOND = [
    (2, 1, None, 100, "Toys", "Ball", 10, 1, "South", "2024-03-01", "Store", ts(1, 10)),   # re-delivery
    (1, 2, 7, 101, "Toys", "Kite", 5, 4, "North", "2024-03-01", "Online", ts(3, 12)),     # restatement
    (5, 1, 7, 100, "Toys", "Ball", 10, -1, "North", "2024-03-02", "Online", ts(3, 13)),
    (6, 1, 9, 104, "Home", "Rug", 50, 2, "West", "2024-02-20", "Store", ts(4, 9)),         # late
    (None, 1, 9, 104, "Home", "Rug", 50, 2, "West", "2024-03-03", "Store", ts(4, 10)),
]
ALL = FIRST + SECOND


def rev(r):
    return None if r[6] is None or r[7] is None else r[6] * r[7]


def valid_day(s):
    try:
        if len(s) == 10 and s[4] == "-" and s[7] == "-":
            return dt.date.fromisoformat(s)
    except (TypeError, ValueError):
        return None
    return None


def expected_daily(rows, on_time=False):
    out = defaultdict(lambda: [0, 0])
    for r in set(rows):
        day = valid_day(r[9])
        if day is None:
            continue
        if on_time and (r[11] - dt.datetime.combine(day, dt.time())).total_seconds() > 7 * 86400:
            continue
        out[(day, r[10])][0] += 1
        out[(day, r[10])][1] += rev(r) or 0
    return Counter({(k[0], k[1], v[0], v[1]): 1 for k, v in out.items()})


def run_in_two_parts(spark, job_class, **kwargs):
    landing = tempfile.mkdtemp(prefix="landing-")
    job = job_class(spark, landing, tempfile.mkdtemp(prefix="state-"), **kwargs)
    for part in (FIRST, SECOND):
        spark.createDataFrame(part, ORDER_LINES_SCHEMA).write.mode("append").parquet(landing)
        job.run()
    job.run()
    return job


@pytest.mark.parametrize("on_time", [False, True])
def test_daily_revenue(spark, on_time):
    kwargs = {"late_after_micros": 7 * 86400 * 10**6} if on_time else {}
    job = run_in_two_parts(spark, fs.DailyRevenueStream, **kwargs)
    assert Counter(tuple(r) for r in job.read().collect()) == expected_daily(ALL, on_time)
    if on_time:
        assert [r.order_id for r in job.late_rows().collect()] == [6]


def test_hourly_ingest(spark):
    job = run_in_two_parts(spark, fs.HourlyIngestStream)
    expected = defaultdict(lambda: [0, 0])
    for r in ALL:
        hour = r[11].replace(minute=0)
        expected[hour][0] += 1
        expected[hour][1] += rev(r) or 0
    got = {r.window_start: (r.records, r.revenue) for r in job.read().collect()}
    assert got == {k: tuple(v) for k, v in expected.items()}


def test_kpi_totals(spark):
    job = run_in_two_parts(spark, fs.KpiTotalsStream)
    distinct = set(ALL)
    row = job.read().first()
    assert row.records == len(distinct)
    assert row.orders == len({r[0] for r in distinct if r[0] is not None})
    assert row.revenue == sum(rev(r) or 0 for r in distinct)
    assert row.last_ingested_at == max(r[11] for r in ALL)


def test_upsert_and_copy(spark):
    job = run_in_two_parts(spark, fs.UpsertStream)
    latest = {}
    for r in ALL:
        if r[0] is None:
            continue
        key = (r[0], r[1])
        if key not in latest or r[11] > latest[key][11]:
            latest[key] = r
    assert Counter(tuple(r) for r in job.read().collect()) == Counter(latest.values())
    copy = run_in_two_parts(spark, fs.IncrementalCopy)
    assert Counter(tuple(r) for r in copy.read().collect()) == Counter(ALL)


def test_kpi_totals_without_order_ids(spark):
    # Made-up arrivals whose order ids are all missing.
    rows = [(None, 1, None, 1, "Toys", "Ball", 2, 3, "North", "2024-03-01", "Online", ts(1, 9))] * 2
    landing = tempfile.mkdtemp(prefix="landing-")
    spark.createDataFrame(rows, ORDER_LINES_SCHEMA).write.mode("append").parquet(landing)
    job = fs.KpiTotalsStream(spark, landing, tempfile.mkdtemp(prefix="state-"))
    job.run()
    row = job.read().first()
    assert (row.records, row.orders, row.revenue) == (1, 0, 6)


def test_late_landing_files_count(spark):
    """An older first delivery that lands second counts; a re-delivery doesn't."""
    root = tempfile.mkdtemp()
    job = fs.daily_revenue_stream(spark, f"{root}/in", f"{root}/state")
    newer, older = FIRST[0], (9, 1, None, 100, "Toys", "Ball", 10, 1, "South", "2024-02-01", "Store", dt.datetime(2024, 2, 1, 5))
    for part in ([newer], [older, newer], [older]):
        spark.createDataFrame(part, ORDER_LINES_SCHEMA).write.mode("append").parquet(f"{root}/in")
        job.run()
    assert sorted((r.lines, r.revenue) for r in job.read().collect()) == [(1, 10), (1, 20)]


def test_dashboard_equals_a_full_rebuild_after_every_batch(spark):
    landing, state = tempfile.mkdtemp(prefix="land-"), tempfile.mkdtemp(prefix="state-")
    restated = [(1, 1, 7, 100, "Books", "Ball", None, 2, "North", "2023-12-01", "Online", ts(5, 9)),
                (2, 1, None, 100, "Toys", "Ball", 99, 9, "South", "2024-03-01", "Store", ts(1, 1))]   # older than the one held
    seen = []
    for rows in (FIRST, SECOND, restated):
        spark.createDataFrame(rows, ORDER_LINES_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        job = LiveDashboard(spark, landing, state)
        job.run()
        seen += rows
        current = latest_per_key(spark.createDataFrame(seen, ORDER_LINES_SCHEMA), ["order_id", "line_no"], "ingested_at")
        rollup = dashboard.sales_rollup(current)
        for name, expected in {"kpi_cards": dashboard.kpi_cards(rollup), **dashboard.datasets(rollup)}.items():
            assert Counter(map(tuple, job.dataset(name).collect())) == Counter(map(tuple, expected.collect())), name
        job._on_batch(spark.createDataFrame(rows, ORDER_LINES_SCHEMA), int(job.rollup.log.entries()[-1].batch_id))
        groups = rollup.groupBy("month_start", "category", "region", "channel").agg({"rows": "sum", "revenue": "sum"})
        expected = Counter((*r[:4], r["sum(rows)"], r["sum(revenue)"] or 0) for r in groups.collect())
        assert Counter(map(tuple, job.read().collect())) == expected


def test_new_rows_are_stored_once_in_few_files(spark, tmp_path):
    """Made-up keys: a batch stores one file per part, and a replayed batch finds the same rows."""
    seen = fs.SeenKeys(spark, str(tmp_path / "seen"), ["k"], F.col("k") % 2)
    batches = [spark.range(0, 100, numPartitions=8).toDF("k"), spark.range(50, 120, numPartitions=8).toDF("k")]
    for batch_id, expected in ((0, range(100)), (1, range(100, 120)), (1, range(100, 120))):
        new = seen.new(batches[batch_id].unionByName(batches[batch_id]), batch_id)
        assert sorted(r.k for r in new.collect()) == list(expected)
        assert len(new.inputFiles()) == 2


def test_new_rows_are_moved_once(spark, tmp_path, capsys):
    """Beside the rows, only the short list of the batch's parts is shuffled."""
    seen = fs.SeenKeys(spark, str(tmp_path / "seen"), ["k"], F.col("k") % 2)
    for batch_id, shuffles in ((0, ["range"]), (1, ["range", "hash"])):
        seen._unseen(spark.range(9).toDF("k"), batch_id, "k").explain()
        assert re.findall(r" Exchange (\w+)partitioning", capsys.readouterr().out) == shuffles
        seen.new(spark.range(9).toDF("k"), batch_id)


@pytest.mark.parametrize("job_class, kwargs", [
    (fs.KpiTotalsStream, {}), (fs.DailyRevenueStream, {}), (fs.DailyRevenueStream, {"late_after_micros": 7 * 86400 * 10**6})])
def test_only_needed_columns_of_new_rows_are_stored(spark, job_class, kwargs):
    job = run_in_two_parts(spark, job_class, **kwargs)
    stored = spark.read.parquet(f"{job.state}/seen_rows")
    assert stored.count() == len(set(ALL)) and not {"product", "category", "region"} & set(stored.columns)
    if kwargs:
        assert [r.late.product for r in stored.where("late is not null").collect()] == ["Rug"]
        assert job.late_rows().columns == ORDER_LINES_SCHEMA.names
