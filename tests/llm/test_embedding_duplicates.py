"""Near-duplicate vectors against all cosines, on vectors made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from ledgerflow.llm import embedding_duplicates


def vectors() -> list[tuple]:
    make = np.random.default_rng(6)
    rows = [make.normal(size=32) for _ in range(1500)]
    for i in range(0, 300, 3):
        spread = make.uniform(0, 0.7)
        rows += [rows[i] + spread * make.normal(size=32) * np.linalg.norm(rows[i]) / 32 ** 0.5 for _ in range(4)]
    hot = make.normal(size=32)
    rows += [hot + 0.2 * make.normal(size=32) for _ in range(300)] + [hot] * 40 + [3 * hot]
    odd = [None, [], [0.0] * 32, [float("nan")] + [1.0] * 31, [float("inf")] * 32, [None] + [1.0] * 31, [1.0, 2.0], [1.0, 2.0], [2.0, 4.0], [5.0]]
    return [(7 * i, None if v is None else [None if x is None else float(x) for x in v]) for i, v in enumerate([*rows, *odd])]


def by_brute_force(rows: list[tuple]) -> dict:
    found = {i: (0, i) for i, _ in rows}
    for size in (2, 32):
        own = [(i, np.array(v, np.float32).astype(float)) for i, v in rows if v and len(v) == size and None not in v and np.isfinite(v).all() and np.any(v)]
        x = np.stack([v / np.linalg.norm(v) for _, v in own])
        near = x @ x.T >= 0.9
        root = np.arange(len(x))
        while True:
            least = np.where(near, root, len(x)).min(axis=1)
            if (least == root).all():
                break
            root = least
        found |= {i: (int(near[k].sum()) - 1, own[root[k]][0]) for k, (i, _) in enumerate(own)}
    return found


@pytest.mark.parametrize("list_size,block", [(4000, 2048), (4000, 300), (100, 64)])
def test_links_equal_all_cosines(spark, monkeypatch, list_size, block):
    monkeypatch.setattr(embedding_duplicates, "BLOCK", block)
    monkeypatch.setattr(embedding_duplicates, "QUERIES", 2 * block)
    rows = vectors()
    table = spark.createDataFrame([(i, v, 0, 0) for i, v in rows], "vec_id long, embedding array<float>, key int, links int").repartition(3)
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in embedding_duplicates.vector_classes(table, list_size=list_size).collect()}
    expected = by_brute_force(rows)
    assert got.keys() == expected.keys()
    links, found = sum(n for n, _ in expected.values()), sum(n for n, _ in got.values())
    assert all(got[i][0] <= n for i, (n, _) in expected.items())
    if list_size == 4000:
        assert got == expected
    assert found >= 0.99 * links > 0


def test_empty_and_repeated(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.0, 1.0])], "vec_id long, embedding array<double>")
    got = sorted(map(tuple, embedding_duplicates.vector_classes(table).collect()))
    assert got == [(1, 1, 1), (1, 1, 1), (2, 0, 2)]
    assert embedding_duplicates.vector_classes(table.limit(0)).count() == 0
