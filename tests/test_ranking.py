"""Exact ranks from bucketed value counts, against a brute-force rank."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from ledgerflow.operators import ranking


def brute_rank(rows):
    out = []
    for g, v in rows:
        same = [w for h, w in rows if h == g]
        if v is None:
            rank = 1 + sum(1 for w in same if w is not None)
        else:
            rank = 1 + sum(1 for w in same if w is not None and w > v)
        out.append((g, v, rank))
    return Counter(out)


@pytest.mark.parametrize("buckets", [1, 2, 3, 7, 256])
def test_rank_matches_brute_force(spark, buckets):
    rnd = random.Random(buckets)
    rows = [(rnd.choice(["a", "b", None, "hot", "hot", "hot"]),
             rnd.choice([None, *range(-5, 40)])) for _ in range(400)]
    df = spark.createDataFrame(rows, "g string, v long")
    got = Counter(tuple(r) for r in ranking.rank_within(df, "g", "v", buckets=buckets).collect())
    assert got == brute_rank(rows)
    top = Counter(tuple(r) for r in ranking.top_within(df, "g", "v", 3).collect())
    assert top == Counter({k: c for k, c in brute_rank(rows).items() if k[2] <= 3})


@pytest.mark.parametrize("buckets", [1, 3, 256])
def test_pareto_matches_brute_force(spark, buckets):
    rnd = random.Random(7 + buckets)
    rows = [(i, rnd.choice([0, 5, 5, 10, 30, 100, 1000])) for i in range(120)]
    df = spark.createDataFrame(rows, "k long, v long")
    got = {r.k: r for r in ranking.pareto(df, "k", "v", buckets).collect()}
    order = sorted(rows, key=lambda r: (-r[1], r[0]))
    total, cum = sum(v for _, v in rows), 0
    for pos, (k, v) in enumerate(order, start=1):
        before, cum = cum, cum + v
        r = got[k]
        assert r.position == pos
        assert r.in_top80 == (5 * before < 4 * total)
        assert abs(r.cum_share - cum / total) <= 0.00005 + 1e-12


def test_rank_with_dotted_names(spark):
    df = spark.createDataFrame([("a", 3), ("a", 3), ("a", 1), (None, 2)], "`cat.name` string, `line revenue` long")
    got = Counter(tuple(r) for r in ranking.rank_within(df, "cat.name", "line revenue").collect())
    assert got == Counter([(None, 2, 1), ("a", 1, 3), ("a", 3, 1), ("a", 3, 1)])
