"""Ranked search against scores worked out document by document, on texts made up for the test."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from ledgerlens.llm import lexical_search

TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERMS.findall(text or "")]


def expected(docs: list[tuple], items: list[tuple], k: int) -> set[tuple]:
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    asked = defaultdict(set)
    for i, t in items:
        asked[i] |= set(terms(t))
    out = set()
    for item, words in asked.items():
        scores = []
        for i, c in counts:
            m = 10 + 90 * c.total() * n_docs // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in words if c[t])
            if score > 0 and i is not None:
                scores.append((-score, i))
        out |= {(item, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k])}
    return out


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(9)
    words = ["the", "The", "és", "ÉS", "a1", "流水", "x" * 300, "o'neill", "semi;colon", " nbsp", "under_score",
             *("".join(rng.choices("abcd", k=rng.randint(1, 4))) for _ in range(60))]
    text = lambda n: "".join(rng.choice(words) + rng.choice([" ", " ", "\n", ", ", "--"]) for _ in range(n))
    docs = [text(rng.choice([1, 5, 40, 300])) for _ in range(80)] + [None, "", " ;\n", text(20_000), text(30)]
    docs = list(enumerate(docs + docs[-1:] * 15)) + [(7, text(50)), (None, text(50))]
    items = [(i, text(rng.choice([1, 4, 30]))) for i in range(25)] + [(3, "another row of item 3: the"), (90, None), (91, "unheard")]
    return docs, items


@pytest.mark.parametrize("block_terms, cells", [(50_000, 1 << 20), (40, 64)])
def test_ranks_equal_brute_force(spark, texts, monkeypatch, block_terms, cells):
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", block_terms)
    monkeypatch.setattr(lexical_search, "CELLS", cells)
    docs, items = texts
    rows = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, item_id int, term string").repartition(3)
    asked = spark.createDataFrame([(*i, 5) for i in items], "item_id int, text string, doc_id int")
    found = [tuple(r) for r in lexical_search.rank_documents(rows, asked, 10).collect()]
    assert len(found) == len(set(found)) and set(found) == expected(docs, items, 10)


def test_empty_tables(spark, texts):
    none = spark.createDataFrame([], "doc_id long, text string")
    asked = spark.createDataFrame(texts[1], "item_id int, text string")
    assert lexical_search.rank_documents(none, asked).count() == 0
    some = spark.createDataFrame(texts[0], "doc_id long, text string")
    assert lexical_search.rank_documents(some, asked.limit(0)).count() == 0
