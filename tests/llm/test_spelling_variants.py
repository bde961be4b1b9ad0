"""Spelling variants against a comparison of all words, on texts made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from ledgerflow.llm import spelling_variants


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(a == b[:i] + b[i + 1:] for i in range(len(b)))


def by_brute_force(texts: list[str | None]) -> dict:
    lower = {c: c + 32 for c in range(65, 91)}
    counts = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: k for w, k in counts.items() if len(w) >= 7 and k >= 2}
    near = {w: sorted((v for v in n if one_edit_apart(w, v)), key=lambda v: (-n[v], v)) for w in n}
    form = {w: near[w][0] if near[w] and n[near[w][0]] >= 10 * n[w] else None for w in n}

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    return {w: (form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def variants() -> list[str | None]:
    pick, texts = random.Random(4), []
    letters = "abcdeghilnorstuéñßÿ"
    for base in ("balloon", "größter", "telephone", "ÉCLAIRS", "a" * 60 + "b" * 40):
        times = 400
        for _ in range(5):
            texts += [f"{base}, x1{base.upper() if pick.random() < 0.5 else base}?"] * (times // 2)
            at = pick.randrange(len(base))
            other = [base[:at] + base[at + 1:], base[:at] + pick.choice(letters) + base[at:], base[:at] + pick.choice(letters) + base[at + 1:]]
            texts += [f"{w}×{w}·{w}" for w in other]
            base, times = other[pick.randrange(1, 3)], times // 12 + 2
    pick.shuffle(texts)
    return [None, "", "short x", "汉字" * 40, *texts]


@pytest.mark.parametrize("words_a_pass", [1 << 24, 7])
def test_forms_equal_a_comparison_of_all_words(spark, words_a_pass):
    texts = variants()
    docs = spark.createDataFrame([(t, "w", 1) for t in texts], "text string, word string, n int")
    got = spelling_variants.spelling_forms(docs, words_a_pass=words_a_pass).collect()
    assert {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in got} == by_brute_force(texts)
    assert len(got) == len({r["word"] for r in got}) >= 30


def test_no_words(spark):
    docs = spark.createDataFrame([(None,), ("once seldom",)], "text string")
    assert spelling_variants.spelling_forms(docs).count() == 0 == spelling_variants.spelling_forms(docs.limit(0)).count()
