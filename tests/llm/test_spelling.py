"""Spelling variants against a comparison of all pairs of words, on texts made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from ledgerlens.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(counts: dict[str, int]) -> dict[str, tuple]:
    near = {w: [v for v in counts if v != w and one_edit(w, v)] for w in counts}
    best = {w: min(v, key=lambda x: (-counts[x], x)) for w, v in near.items() if v}
    form = {w: v for w, v in best.items() if counts[v] >= 2 * counts[w]}

    def root(w: str) -> str:
        while w in form:
            w = form[w]
        return w

    return {w: (form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def found(rows) -> dict[str, tuple]:
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows.collect()}


@pytest.mark.parametrize("part, tile", [(4096, 32), (3, 2)])
def test_variants_equal_all_pairs(spark, monkeypatch, part, tile):
    """Short words over few letters lie close together; long and non-Latin ones stand among them."""
    monkeypatch.setattr(spelling, "PART", part)
    monkeypatch.setattr(spelling, "TILE", tile)
    rng = random.Random(4)
    words = {"".join(rng.choices("abé", k=rng.randint(1, 8))) for _ in range(260)}
    words |= {"x" * 3000, "x" * 2999, "x" * 1500 + "y" + "x" * 1499, "流水流水流水", "流水流火流水", "𝒜bcde", "bcde"}
    counts = {w: rng.choice([3, 3, 4, 7, 9, 20, 45, 100]) for w in sorted(words)}
    rows = [(w, "extra") for w, n in counts.items() for _ in range(n)] + [(None, None), ("", None), ("rareword", "x")] * 2
    spelt = spark.createDataFrame(rows, "word string, near string").repartition(3)
    want = expected({w: n for w, n in counts.items() if len(w) >= 4})
    assert found(spelling.spelling_variants(spelt, min_length=4)) == want
    assert any(f and want[f][0] for f, *_ in want.values())


def test_letter_runs(spark):
    texts = ["Straße, ÉTÉ it's\nA1b", None, "", "123", "Ünder" * 4000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    low = lambda w: re.sub("[A-Z]", lambda m: m[0].lower(), w)
    want = Counter((i, low(w)) for i, t in enumerate(texts) for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    assert Counter((r.doc_id, r.word) for r in spelling.letter_runs(docs).collect()) == want


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).count() == 0
    assert spelling.spelling_variants(spark.createDataFrame([(None,), ("lonely",)], "word string"), 1, 1).count() == 1
