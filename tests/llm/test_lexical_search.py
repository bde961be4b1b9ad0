"""Ranked search against scores of every document, on texts made up for the test."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from ledgerflow.llm import lexical_search


def terms(text: str | None) -> Counter:
    lower = {c: c + 32 for c in range(65, 91)}
    return Counter(t.translate(lower) for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or ""))


def by_brute_force(docs: list[tuple], queries: dict, best: int) -> dict:
    held = [(i, terms(t)) for i, t in docs]
    held = [(i, t) for i, t in held if t]
    n_docs, n_terms = len(held), sum(sum(t.values()) for _, t in held)
    df = Counter(w for _, t in held for w in t)
    found = {}
    for query, text in queries.items():
        scores = []
        for i, t in held:
            m = 50 + 50 * sum(t.values()) * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1))) * (10 ** 9 * t[w] // (1000 * t[w] + 20 * m)) for w in terms(text) if t[w])
            scores.append((-score, i is None, i))
        found[query] = [(-s, i) for s, _, i in sorted(scores)[:best] if s]
    return found


def corpus() -> list[tuple]:
    pick = random.Random(8)
    vocabulary = [f"w{int(1.4 ** k)}é" if k % 5 == 0 else f"W{k}" for k in range(60)]
    draw = [1 / (k + 1) for k in range(60)]
    docs = [(i, "-".join(pick.choices(vocabulary, draw, k=pick.choice((3, 20, 60, 400))))) for i in range(900)]
    return [*docs, (900, docs[7][1]), (901, docs[7][1]), (902, None), (903, ""), (904, "!?"), (None, docs[7][1])]


@pytest.mark.parametrize("best,passes", [(50, 2000), (3, 2)])
def test_ranking_equals_scores_of_all_documents(spark, best, passes):
    docs, pick = corpus(), random.Random(9)
    queries = {i: " ".join(pick.choices(docs[i * 7][1].split("-"), k=12)) for i in range(12)} | {90: docs[7][1], 91: "unknown", 92: "", None: "w3"}
    asked = [*queries.items(), (90, docs[7][1])]
    table = spark.createDataFrame([(i, t, 0, 0) for i, t in docs], "doc_id long, text string, id int, score int").repartition(5)
    items = spark.createDataFrame([(i, t, 0) for i, t in asked] + [(93, None, 0)], "item_id long, text string, query int")
    got = lexical_search.search(table, items, best=best, queries_a_pass=passes).collect()
    found = {i: [] for i in queries}
    for row in sorted(got, key=lambda r: r["rank"]):
        found[row["item_id"]].append((row["score"], row["doc_id"]))
        assert row["rank"] == len(found[row["item_id"]])
    assert found == by_brute_force(docs, queries, best)


def test_blocks_stay_compressed_where_bounds_rule_them_out():
    import numpy as np
    import pyarrow as pa
    text = pa.array(["common " * 5 + "rare ", *["common " * 5] * 50])
    hashes, _ = lexical_search.terms(text)
    assert len(set(hashes)) == 2
    sizes, zero = np.array([6, *[5] * 50]), lexical_search.packed(np.zeros(1, int))
    row = {"ids": np.arange(51).tobytes(), "sizes": lexical_search.packed(sizes), "blocks": {
        "term": [0, 1], "df": [51, 1], "most": [5, 1], "least": [5, 6], "docs": [lexical_search.packed(np.array([0] + [1] * 50)), zero],
        "times": [lexical_search.packed(np.full(51, 5)), lexical_search.packed(np.ones(1, int))]}}
    segment = lexical_search.Segment(row, np.array([10, 4000]), (51, 256))
    sums = np.cumsum(segment.bounds)
    ids, scores = segment.best(np.array([0, 1]), sums, int(sums[0]) + 1)
    assert ids.tolist() == [0] and set(segment.read) == {0, 1}
    segment.read.clear()
    assert not len(segment.best(np.array([0, 1]), sums, int(sums[1]) + 1)[0]) and not segment.read


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.search(docs.limit(0), items).count() == 0 == lexical_search.search(docs, items.limit(0)).count()
    assert [tuple(r)[:3] for r in lexical_search.search(docs, items).collect()] == [(1, 1, 1)]
