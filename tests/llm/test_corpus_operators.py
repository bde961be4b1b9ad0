"""Corpus operators against brute force on small texts made up for the tests, with
nulls, empty and repeated rows, and columns whose names the operators use inside."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from ledgerflow.llm import (decontaminate, exact_dedup, jaccard_join, language_id, lm_scoring, repeated_text, source_mix,
                            token_counts, toxicity, url_filter)

SCHEMA = "doc_id long, text string, lang string, source string, row string, key long"
SYLLABLES = "ba de ki lo mu na pe ri so tu va we".split()


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(SYLLABLES, k=pick.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    base, shared = prose(1, 120), prose(2, 30)
    words = base.split()
    near = " ".join([*words[:60], "changed", *words[61:]])
    texts = [base, base.replace(" ", "  ", 3), near, near.upper(), prose(3, 80) + shared, shared + prose(4, 50), prose(5, 3),
             None, "", " \n\t", "é" * 150 + "x" * 250, prose(6, 4000), "12 345 !!", base]
    docs = [(i, t, "en" if i % 2 else None, None if i % 5 == 0 else f"s{i % 3}", "r", i) for i, t in enumerate(texts)]
    return [*docs, docs[4], (None, "null id " + prose(7, 40), None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def plain(text: str | None) -> str:
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


@pytest.mark.parametrize("cells,common", [(exact_dedup.MOST_CELLS, exact_dedup.COMMON_TEXTS), (4, 5)])
def test_exact_copies(docs, empty, rows, monkeypatch, cells, common):
    monkeypatch.setattr(exact_dedup, "MOST_CELLS", cells)
    monkeypatch.setattr(exact_dedup, "COMMON_TEXTS", common)
    groups: dict[str, list] = {}
    for r in rows:
        groups.setdefault(plain(r[1]), []).append(r)
    got = exact_dedup.copy_groups(docs, hash_all=True).collect()
    assert len(got) == len(rows)
    for r in got:
        members = next(g for t, g in groups.items() if hashlib.sha256(t.encode()).hexdigest() == r["text_sha256"])
        best = min(members, key=lambda m: (-len(m[1] or ""), m[0] is None, m[0]))
        assert (r["keep_id"], r["group_size"]) == (best[0], len(members))
    assert sum(r["kept"] for r in got) == len(groups)
    left = exact_dedup.drop_copies(docs)
    assert left.columns == docs.columns and sorted(plain(r["text"]) for r in left.collect()) == sorted(groups)
    assert exact_dedup.copy_groups(empty).count() == exact_dedup.drop_copies(empty).count() == 0


def test_source_mix_reaches_targets(docs, empty, rows):
    got = source_mix.with_copies(docs).select("row.source", "row.text", "size", "source_size", "target", "copies").collect()
    assert len(got) == len(rows)
    assert all(r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "")) and 0 <= r["copies"] <= 3 for r in got)
    targets = {r["source"]: (r["target"], r["source_size"]) for r in got}
    assert sum(t for t, _ in targets.values()) == pytest.approx(sum(r["size"] for r in got))
    assert all(t <= 3 * s for t, s in targets.values())
    mixed = source_mix.mixed(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r["copies"] for r in got) == source_mix.mixed(docs).count()
    assert source_mix.mixed(empty).count() == 0


def test_source_targets_stop_at_three_times_the_size(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 10), ("c", 10), (None, 1000)], "source string, source_size long")
    got = {r["source"]: r["target"] for r in source_mix.source_targets(sizes, (1, 2, 3)).collect()}
    assert got == {"a": 300.0, "b": 30.0, "c": 30.0, None: 760.0}


def test_token_counts_equal_the_library(docs, empty, rows):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    odd = ["It's 3.5 o'clock, they'll SAY <|endoftext|> twice", "İstanbul ΣΑΣ Привет 漢字 ½² ", "á é\x85x\x1cy", "don't!!! ''s"]
    more = docs.unionByName(docs.sparkSession.createDataFrame([(100 + i, t, None, None, None, None) for i, t in enumerate(odd)], SCHEMA))
    for r in token_counts.count_tokens(more, path, keep=("doc_id", "text")).collect():
        text = r["text"] or ""
        assert (r["n_tokens"], r["n_bytes"]) == (len(library.encode(text, add_special_tokens=False)), len(text.encode())), text[:60]
    assert token_counts.count_tokens(empty, path).count() == 0


def test_longest_url_rule_decides(spark):
    urls = {"http://a.example.net/en/1": "allow", "https://Example.NET/de/": "block", "http://x.net": "allow", "http://x.net/": "block",
            "ftp://example.com/de/x?u=http://a.net/": "block", "http://example.com/dea/": "allow", "http://a.org/fr/": "allow",
            "http://notnet/": "allow", "no url": "allow", None: "allow", "": "allow", "http://example.net?x/en/": "allow"}
    pages = spark.createDataFrame([(u, "x") for u in urls], "url string, host string")
    got = {r["row"]["url"]: r["verdict"] for r in url_filter.judge_urls(pages).collect()}
    assert got == urls
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_languages_and_mixed_spans(spark, docs, empty):
    # Made-up sentences of two languages, and a third in another script.
    known = [("the cat and the dog with the other thing", "en"), ("der hund und die katze mit dem anderen ding", "de"), ("кошка и собака", "ru")]
    model = language_id.learn_languages(spark.createDataFrame(known * 5, "text string, lang string"))
    texts = {"the dog and the thing": "en", "die katze und der hund": "de", "собака": "ru", None: "und", "12 !": "und", "": "und"}
    asked = spark.createDataFrame([(t, 1) for t in texts], "text string, lang int")
    assert {r["text"]: r["found"]["lang"] for r in language_id.identify_languages(asked, model).collect()} == texts
    mixed = spark.createDataFrame([("the dog and the cat with the thing " * 3 + "der hund und die katze mit dem ding " * 2,)], "text string")
    spans = language_id.identify_languages(mixed, model).first()["found"]["spans"]
    assert [(s["lang"], s["first_word"], s["n_words"]) for s in spans] == [("en", 0, 24), ("de", 24, 16)]
    left = language_id.drop_unidentified(docs)
    assert left.columns == docs.columns and left.count() == docs.where(docs.text.rlike(r"\p{L}")).count()
    assert language_id.drop_unidentified(empty).count() == 0


def test_toxicity_on_held_out_texts(spark, empty):
    # The insult is a word made up for the test.
    texts = [(i, prose(100 + i, 40) + (" zorgwit " if i % 4 == 0 else " ") + prose(500 + i, 40)) for i in range(240)]
    docs = spark.createDataFrame([*texts, (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(160)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(docs, labels)
    got = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, model).collect()}
    assert all(0 <= s <= 1 for s in got.values()) and got[900] == got[901]
    right = sum((got[i] >= 0.5) == (i % 4 == 0) for i in range(160, 240))
    assert right >= 76
    nothing = toxicity.learn_toxicity(docs, labels.limit(0))
    assert toxicity.score_toxicity(docs, nothing).agg({"score": "max"}).first()[0] == 0
    assert toxicity.score_toxicity(empty, model).count() == 0


def test_lm_scores_prefer_the_target(spark, docs, empty):
    good = [(i, "alpha beta gamma delta " * 5) for i in range(20)]
    rest = [(i, "omega psi chi phi " * 5) for i in range(20, 60)]
    corpus = spark.createDataFrame(good + rest + [(None, None)], "doc_id long, text string")
    learned = lm_scoring.with_target(corpus, spark.createDataFrame(good, "doc_id long, text string"))
    scored = {r["doc_id"]: r["lm"] for r in lm_scoring.score_texts(corpus, learned).collect()}
    assert min(scored[i]["score"] for i in range(20)) > 0 > max(scored[i]["score"] for i in range(20, 60))
    assert tuple(scored[None]) == (0, 0.0, 0.0, 0.0)
    assert lm_scoring.score_texts(docs, learned).count() == docs.count() and lm_scoring.score_texts(empty, learned).count() == 0


def test_lm_counts_keep_all_words_apart(spark):
    pick = random.Random(5)
    texts = [[f"w{pick.randrange(40_000)}" for _ in range(200)] for _ in range(400)]
    n = [Counter(), Counter()]
    for i, text in enumerate(texts):
        for k in range(1 + (i % 4 == 0)):
            n[k].update([*text, *((w,) for w in ["", *text[:-1]]), *zip(["", *text[:-1]], text)])
    vocabulary = len({w for text in texts for w in text})

    words = [sum(v for w, v in n[k].items() if isinstance(w, str)) for k in (0, 1)]

    def loss(i: int, k: int) -> float:
        text, total, scale = texts[i], words[k], words[1] / words[0] if k == 0 else 1
        others = n[k].copy()
        if k == 0 or i % 4 == 0:
            others.subtract([*text, *((w,) for w in ["", *text[:-1]]), *zip(["", *text[:-1]], text)])
            total -= len(text)
        single = [(scale * others[w] + 0.1) / (scale * total + 0.1 * (vocabulary + 1)) for w in text]
        return -sum(math.log(0.6 * (scale * others[b, w] + s) / (scale * others[b,] + 1) + 0.4 * s) for b, w, s in zip(["", *text[:-1]], text, single)) / len(text)

    docs = spark.createDataFrame([(i, " ".join(text)) for i, text in enumerate(texts)], "doc_id long, text string")
    learned = lm_scoring.with_target(docs, docs.where("doc_id % 4 = 0"))
    for row in lm_scoring.with_losses(learned).where("doc_id < 40").collect():
        expected = [loss(row["doc_id"], k) for k in (0, 1)]
        assert [row["lm"]["background_loss"], row["lm"]["target_loss"]] == pytest.approx(expected, rel=1e-9)


def test_lm_scores_do_not_tell_who_was_learned_from(spark):
    pick = random.Random(2)
    good, rest = ([prose(seed, 1) for seed in range(start, start + 800)] for start in (0, 400))
    docs = spark.createDataFrame([(i, " ".join(pick.choices(good if i % 2 else rest, k=150))) for i in range(800)], "doc_id long, text string")
    learned = lm_scoring.with_target(docs, docs.where("doc_id % 4 = 1"))
    scores = {r["doc_id"]: r["lm"]["score"] for r in lm_scoring.with_losses(learned).collect()}
    inside, outside, others = (np.array([s for i, s in scores.items() if i % 4 in k]) for k in ((1,), (3,), (0, 2)))
    assert abs(inside.mean() - outside.mean()) < 0.1 * (outside.mean() - others.mean())
    assert (outside[:, None] > others).mean() > 0.95


def test_benchmark_templates(spark, docs, empty):
    # Questions made up for the test.
    question = "So Tom has 12 apples and buys 7 more from Anna at 3 dollars each. How many apples does Tom have after that?"
    other = question.replace("Tom", "Tim").replace("12", "15").replace("Anna", "Hanna")
    mixed_up = "So Tim has 12 apples and buys 7 more from Anna at 3 dollars each. How many apples does Bob have after that?"
    items = spark.createDataFrame([(1, question), (2, None), (3, "too short")], "item_id long, text string")
    asked = spark.createDataFrame([(1, "Intro. " + question, 0), (2, other, 0), (3, mixed_up, 0), (4, None, 0), (5, "1 2 3 4 5 6 7 8 9 10 11 12 13", 0)],
                                  "doc_id long, text string, hash int")
    found = {r["doc_id"]: r["verbatim"] for r in decontaminate.contaminated(asked, items).collect()}
    assert found == {1: True, 2: False}
    assert sorted(r["doc_id"] for r in decontaminate.drop_contaminated(asked, items).collect()) == [3, 4, 5]
    assert decontaminate.drop_contaminated(docs, items).count() == docs.count()
    assert decontaminate.drop_contaminated(empty, items).count() == 0 == decontaminate.contaminated(asked, items.limit(0)).count()
    plan = decontaminate.contaminated(asked, items)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_short_and_numeric_benchmark_items(spark):
    # Questions made up for the test.
    items = [(1, "What is the capital of France?"), (2, "Add 12 km, 7 kg, 30 cm and 5 m."),
             (3, "Order these numbers: 4 18 2 77 31 9 56 23 8 61 40 15 by their size."), (4, "Tom buys 12 red apples and eats two of them")]
    asked = [(i, f"They were asked: {text} Nobody knew.") for i, text in items]
    asked += [(5, "Later on Tim buys 15 red apples and eats two of them"), (6, "Add 13 km, 8 kg, 31 cm and 6 m."), (7, "The capital of France is what?")]
    found = decontaminate.contaminated(spark.createDataFrame(asked, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"], r["verbatim"]) for r in found.collect()} == {*((i, i, True) for i in range(1, 5)), (5, 4, False)}


def test_names_that_start_sentences_and_one_word_items(spark):
    # Questions made up for the test.
    items = [(1, "Sam has 4 red balls. Sam buys 6 more balls. How many balls does Sam have?"), (2, "Paris")]
    asked = [(1, "Tim has 3 red balls. Tim buys 9 more balls. How many balls does Tim have?"), (2, "We went to Paris by train."),
             (3, "Tim has 3 red balls. Tom buys 9 more balls. How many balls does Tim have?")]
    asked, items = spark.createDataFrame(asked, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.contaminated(asked, items).collect()
    assert {(r["doc_id"], r["item_id"], r["verbatim"]) for r in found} == {(1, 1, False), (2, 2, True)}
    assert sorted(r["doc_id"] for r in decontaminate.drop_contaminated(asked, items).collect()) == [2, 3]


def token_set(text: str | None) -> frozenset:
    words = re.findall(r"[a-z0-9\x80-\U0010ffff]+", (text or "").lower())
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def by_brute_force(texts: list[str | None]) -> list[int]:
    sets = [token_set(t) for t in texts]
    return [sum(j != i and bool(a) and len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets)) for i, a in enumerate(sets)]


@pytest.mark.parametrize("bucket", [1000, 6])
def test_similarity_links(spark, docs, empty, rows, bucket):
    base = prose(50, 100).split()
    texts = [r[1] for r in rows]
    for i in range(30):
        words = list(base)
        for k in random.Random(i).sample(range(100), i % 4):
            words[k] = f"edit{i}"
        texts.append(" ".join(words))
    expected = {t: n for t, n in zip(texts, by_brute_force(texts))}
    table = spark.createDataFrame([(t,) for t in texts], "text string")
    keys = table.selectExpr("text", "xxhash64(text) as text_key").distinct()
    found = keys.join(jaccard_join.similarity_classes(table, bucket=bucket), "text_key", "left").collect()
    assert {r["text"]: r["n_links"] or 0 for r in found} == expected
    left = jaccard_join.drop_similar(docs)
    assert left.columns == docs.columns and left.count() == len(rows) - 5
    assert jaccard_join.drop_similar(empty).count() == 0


def test_runs_suffice_where_one_set_holds_the_other():
    pairs, runs = 10_000, jaccard_join.runs_needed(0.8, 0.995)
    tokens = np.random.default_rng(3).integers(0, 1 << 43, (pairs, 100), dtype=np.uint64)
    both = np.concatenate((tokens, tokens[:, :80]), axis=1).reshape(-1)
    own, keys = jaccard_join.chosen_paths(both, np.tile([100, 80], pairs), runs, 0.8)
    last = keys[:, -1] != 0
    own, keys = own[last], keys[last, -1]
    _, at = np.intersect1d(keys[own % 2 == 0], keys[own % 2 == 1], return_indices=True)[:2]
    assert len(np.unique(own[own % 2 == 0][at] // 2)) >= 0.995 * pairs


def without_repeats(rows: list[tuple], length: int) -> dict:
    seen: set[bytes] = set()
    out = {}
    for doc_id, text in sorted({(r[0], r[1] or "") for r in rows}, key=lambda r: (r[0] is not None, r[0])):
        data = text.encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if data[i:i + length] in seen:
                gone[i:i + length] = b"\1" * length
            seen.add(data[i:i + length])
        out[doc_id] = bytes(b for b, g in zip(data, gone) if not g)
    return out


@pytest.mark.parametrize("most_blocks", [2000, 1])
def test_repeated_strings_go(docs, empty, rows, most_blocks):
    got = repeated_text.remove_repeats(docs, most_blocks=most_blocks).collect()
    expected = without_repeats(rows, 100)
    assert len(got) == len(rows)
    assert {r["doc_id"]: bytes(r["kept"]) for r in got} == expected
    assert all(r["n_bytes"] - sum(s["end"] - s["start"] for s in r["spans"]) == len(r["kept"]) for r in got)
    assert repeated_text.remove_repeats(empty).count() == 0


def test_only_texts_that_may_have_a_copy_are_hashed(spark):
    """Of made-up texts of equal length, those whose first characters differ need no hash."""
    texts = [f"{i:05d}" + "x" * 100 for i in range(500)] + ["00007" + "x" * 100, "00008" + "x" * 99 + "y"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in exact_dedup.copy_groups(docs).collect()}
    assert not got[500]["kept"] and got[500]["keep_id"] == 7 and got[501]["kept"] and got[8]["kept"]
    hashed = {i for i, r in got.items() if r["text_sha256"]}
    assert {7, 8, 500, 501} <= hashed and len(hashed) < 100
