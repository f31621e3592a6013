"""Packing of whole documents, on texts made up for the test."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from ledgerlens.llm import bin_packing

SIZE = 64


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    text = lambda n: " ".join(rng.choice(["the", "Été", "it's", "x1", "流水", "...", "wordlike"]) for _ in range(n))
    docs = [text(rng.choice([1, 5, 12, 20, 33, 50])) for _ in range(300)]
    return list(enumerate(docs + [None, "", " \n", text(5000), "x" * 3000, "<|endoftext|>"] + docs[:1] * 80)) + [(3, "twice"), (None, "unnamed")]


@pytest.mark.parametrize("group, sequences", [(4096, 32), (40, 2)])
def test_every_token_is_packed_once(spark, path, texts, monkeypatch, group, sequences):
    tokenizers = pytest.importorskip("tokenizers")
    monkeypatch.setattr(bin_packing, "GROUP", group)
    monkeypatch.setattr(bin_packing, "GROUP_SEQUENCES", sequences)
    tokenizer = tokenizers.Tokenizer.from_file(path)
    ids = [(i, [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1]) for i, t in texts]
    want = sorted((str(i), at // SIZE, at, len(x[at: at + SIZE]), zlib.crc32(np.array(x[at: at + SIZE], "<u4").tobytes()))
                  for i, x in ids for at in range(0, len(x), SIZE))
    docs = spark.createDataFrame([(*d, 1, "x") for d in texts], "doc_id long, text string, piece int, grp string").repartition(4)
    rows = bin_packing.pack(docs, path, SIZE).collect()
    assert sorted((str(r.doc_id), r.piece, r.start, r.length, r.ids_crc32) for r in rows) == want
    held = defaultdict(list)
    for r in rows:
        held[r.sequence_id].append((r.offset, r.length))
    for parts in held.values():
        ends = np.cumsum([0] + [n for _, n in sorted(parts)])
        assert [at for at, _ in sorted(parts)] == ends[:-1].tolist() and ends[-1] <= SIZE
    fewest = -(-sum(len(x) for _, x in ids) // SIZE)
    assert len(held) <= fewest * (1.01 if group == 4096 else 1.06) + 1


def test_search_beats_best_fit():
    """Sizes that fill sequences exactly in threes, which fitting by falling size doesn't find."""
    rng, sizes = random.Random(7), []
    for _ in range(120):
        a, b = rng.randint(20, 45), rng.randint(20, 45)
        sizes += [a, b, 100 - a - b] if a + b < 95 else [50, 50]
    plain = bin_packing.best_fit(sorted(range(len(sizes)), key=lambda i: -sizes[i]), sizes, bin_packing.Packing(), 100)
    packings = []
    for _ in range(8):
        packings = bin_packing.evolve(sizes, packings, 100, rng)
    assert len(packings[0].held) < len(plain.held)
    assert sorted(i for held in packings[0].held for i in held) == list(range(len(sizes)))
    assert all(sum(sizes[i] for i in held) <= 100 for held in packings[0].held)


def test_ids_equal_the_tokenizer(path):
    vocabulary, rng = bin_packing.WordIds(path), random.Random(1)
    kinds = [lambda: rng.randrange(0x300), lambda: rng.randrange(32, 127), lambda: rng.choice([0x301, 0x3A3, 0x4E2D, 39])]
    for _ in range(2000):
        text = "".join(chr(rng.choice(kinds)()) for _ in range(rng.randint(1, 12)))
        assert vocabulary.encode(text.encode()) == vocabulary.ids(text), ascii(text)


def test_empty_table(spark, path):
    assert bin_packing.pack(spark.createDataFrame([], "doc_id long, text string"), path).count() == 0
