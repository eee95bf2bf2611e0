"""Spelling variants against brute force over all pairs of words. All words are made up for the test."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from roadflow.llm import spelling


def _one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[k + (len(a) == len(b)):] == b[k + 1:]


def _edited(rng, word):
    at, letter = rng.randrange(len(word)), rng.choice("abceé")
    return rng.choice([word[:at] + word[at + 1:], word[:at] + letter + word[at + 1:], word[:at] + letter + word[at:]])


def _expected(counted):
    n = {w: k for w, k in counted.items() if k >= 2 and len(w) >= 7}
    near = {w: [x for x in n if _one_edit(w, x)] for w in n}
    form = {w: f for w in n if near[w] and n[f := min(near[w], key=lambda x: (-n[x], x))] >= 10 * n[w]}

    def root(word):
        return root(form[word]) if word in form else word
    return {w: (form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}


@pytest.fixture(scope="module")
def counted():
    rng = random.Random(3)
    bases = ["".join(rng.choice("abcde") for _ in range(rng.randint(6, 16))) for _ in range(150)]
    out = Counter({w: rng.choice([2, 30, 400, 5000]) for w in bases})
    for _ in range(4):  # errors in words that have errors already
        for word in rng.sample(sorted(out), 140):
            out[_edited(rng, word)] += rng.choice([1, 2, 3, 40])
    return out + Counter({"a" * 7: 900, "a" * 8: 80, "a" * 9: 8, "a" * 30_000: 2, "a" * 29_999 + "b": 50, "short": 99, "ünïcödé": 4, "ünïcöde": 40})


@pytest.mark.parametrize("common", [1 << 15, 40])  # nearly all grams, and only those that are common
def test_variants_equal_brute_force(spark, counted, common, monkeypatch):
    monkeypatch.setattr(spelling, "COMMON", common)
    rows = [(w, n - 1, "x") for w, n in counted.items()] + [(w, 1, "x") for w in counted] + [(None, 5, "x")]
    found = spelling.spelling_variants(spark.createDataFrame(rows, "word string, n long, near string").repartition(3))
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = found.collect()
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows} == _expected(counted) and len(rows) == len(_expected(counted))


def test_no_words_give_no_rows(spark):
    assert spelling.spelling_variants(spark.createDataFrame([("short", 9)], "word string, n long")).count() == 0


def test_some_gram_survives_every_edit(counted):
    grams = spelling.gram_dictionary(Counter(w[a:a + k] for w in counted for k in range(2, 7) for a in range(len(w) - k + 1)))
    for word in (w for w in counted if len(w) >= 7):
        longest = min(spelling.MOST_GRAM, (len(word) - 1) // 2)
        parts = spelling.decomposed(word, grams, longest)
        assert spelling.most_affected(word, parts, grams, longest) < len(parts)
