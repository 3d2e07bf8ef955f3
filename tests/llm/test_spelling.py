"""Spelling variants against all pairs of words, on texts made up for the tests."""

import random

import pytest

from panelkit.llm import spelling
from panelkit.llm.spelling import spelling_variants
from tests.llm import plain


def _texts():
    rng = random.Random(3)
    words = ["".join(rng.choices("abé", k=rng.randint(3, 7))) for _ in range(150)]
    words += ["aaaaa", "aaaaaa", "aaaaaaa", "aabbaa", "abbaa", "ÀÀÀÀÀ", "ààààà", "house", "housee", "hous", "horse", "Housé", "y" * 300, "y" * 301]
    weights = [rng.choice([1, 2, 4, 9, 20, 40]) for _ in words]
    texts = [" ".join(rng.choices(words, weights, k=rng.randint(1, 120))) for _ in range(60)]
    return texts + [None, "", "1 2 3", "HOUSE,house;House-hoUse", texts[0], texts[0]]


@pytest.mark.parametrize("per_range", [20, 200_000])
def test_equals_all_pairs(spark, monkeypatch, per_range):
    monkeypatch.setattr(spelling, "WORDS_PER_RANGE", per_range)
    texts = _texts()
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, n int, word string").repartition(4)
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants(docs).collect()}
    assert got == plain.spellings(texts)
    assert any(f and r != f for f, r, *_ in got.values())  # some chain has more than one step


def test_no_words(spark):
    empty = spark.createDataFrame([(1, None), (2, ""), (3, "few")], "doc_id long, text string")
    assert spelling_variants(empty).count() == 0
    assert spelling_variants(empty.where("false")).count() == 0
