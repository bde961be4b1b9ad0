"""The corpus pipeline over the small test tables, stage by stage."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_shrink(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    left = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, left = left, stage(spark, left, sf_small)
        assert left.columns == docs.columns, name
        assert left.count() <= before.count(), name
    mixed = corpus_pipeline.run(spark, sf_small)
    assert mixed.columns == docs.columns and mixed.count() > 0
    assert mixed.select("doc_id").subtract(left.select("doc_id")).count() == 0


def test_each_stage_drops_what_it_is_for(spark, sf_small):
    # Texts made up for the test, one with an item of the benchmark.
    item = spark.read.parquet(f"{sf_small}/benchmark.parquet").first()["text"]
    words = [f"{a}{b}" for a in ("red", "old", "big", "far", "low", "new", "raw", "shy", "dim", "wet") for b in ("cat", "sun", "map", "tin", "oak", "pen")]
    text, changed = " ".join(words), " ".join([*words[:30], "other", *words[31:]])
    docs = [(1, text), (2, "12 345 !"), (3, f"  {text}"), (4, f"{changed} end"), (5, f"They asked: {item} Nobody knew."), (6, None), (7, "a text of its own")]
    left = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in docs], "doc_id long, text string, lang string, source string, n_chars int")
    expected = {"language": {1, 3, 4, 5, 7}, "exact copies": {3, 4, 5, 7}, "near copies": {3, 5, 7}, "benchmark leaks": {3, 7}}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, sf_small)
        assert {r["doc_id"] for r in left.collect()} == expected[name], name
