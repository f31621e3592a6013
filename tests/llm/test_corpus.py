"""Corpus operators against brute force, on small texts made up for the tests."""

from __future__ import annotations

import os
import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerlens.llm import (html_crf, jaccard_join, jobs, kd_sharding, knn_join, line_dedup, mixing, packing, quality,
                            repeated_passages, repeated_strings, spans)
from ledgerlens.llm.labelled_pages import labelled_pages
from ledgerlens.llm.staging import saved
from ledgerlens.session import checkpoint_root

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, bucket int, task int, size long"


def made_up_texts() -> list[tuple[int, str | None]]:
    """Copies, near copies, shared lines and passages, empty, blank, null and long texts."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6)))
    text = lambda n: " ".join(word() + ("\n" if rng.random() < 0.1 else "") for _ in range(n))
    line, passage, base = text(12).replace("\n", "") + " A long shared line of text.", text(90), text(150)
    out = [None, "", " \n\t ", "one", "Two words", text(4000), text(4000) + passage, base, base, base + "\n" + base]
    for i in range(12):
        words = base.split(" ")
        words[rng.randrange(len(words))] = word()
        out += [" ".join(words), f"{text(30)}\n  {line.upper() if i % 2 else line} \n{text(9)}", text(40) + " " + passage + text(5)]
    return list(enumerate(out))


TEXTS = made_up_texts()


@pytest.fixture(scope="module")
def docs(spark):
    """Clashing column names stand beside the texts; some metadata is null."""
    rows = [(i, t, None if i % 7 == 0 else "en", "a" if i % 3 else None, None, 1, 2, 3) for i, t in TEXTS]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_shared_lines(docs):
    key = lambda x: re.sub("[A-Z]", lambda m: m[0].lower(), x.strip(" \t\n\v\f\r"))
    holders = defaultdict(set)
    for i, t in TEXTS:
        for x in (t or "").split("\n"):
            holders[key(x)].add(i)
    found = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in line_dedup.drop_common_lines(docs).collect()}
    for i, t in TEXTS:
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 40 or len(holders[key(x)]) < 5 or max(holders[key(x)]) == i]
        assert found[i] == ("\n".join(kept), len(lines), len(lines) - len(kept))
    assert sum(n for *_, n in found.values()) > 0


def test_repeated_passages(docs):
    seen, want = set(), {}
    for i, t in TEXTS:
        words = WORD.findall(t or "")
        gone = set()
        for a in range(len(words) - 19):
            window = tuple(words[a: a + 20])
            gone |= set(range(a, a + 20)) if window in seen else set()
            seen.add(window)
        want[i] = (len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone))
    found = repeated_passages.drop_repeated_passages(docs).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in found} == want


@pytest.mark.parametrize("group_size", [20_000, 1])
def test_repeated_strings(docs, group_size):
    """Groups too large to sort at once are split into single windows, with the same result."""
    size, buckets = 100, 7
    windows = Counter(b[a: a + size] for _, t in TEXTS for b in [(t or "").encode()] for a in range(len(b) - size + 1))
    gone = defaultdict(set)
    for r in repeated_strings.repeated_spans(docs, size, buckets, group_size).toArrow().to_batches():
        for i, start, count in zip(*spans.unpacked(r)):
            gone[i] |= set(range(start, start + count))
    for i, t in TEXTS:
        b = (t or "").encode()
        assert gone[i] == {a for a in range(len(b) - size + 1) if windows[b[a: a + size]] > 1}, i


def test_sampling_suffixes_takes_little_memory():
    """Peak memory follows the bytes read at once, for many short texts and for a long one."""
    words = np.random.default_rng(3).integers(97, 123, 6 << 20, dtype=np.uint8).tobytes().decode()
    for texts in ([words[a: a + 2000] for a in range(0, len(words), 2000)], [words]):
        column = pa.array(texts)
        tracemalloc.start()
        for data, bounds, _, _ in repeated_strings._stretches(column, 400):
            repeated_strings.sampled(data, bounds, 400, 160)
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert peak < 100 << 20


def test_repeated_strings_are_cut(spark):
    shared = "é" * 120
    rows = spark.createDataFrame([(1, "x" + shared), (2, shared + "y"), (3, None)], "doc_id long, text string")
    found = {r.doc_id: r for r in repeated_strings.drop_repeated_strings(rows, 100).collect()}
    assert [bytes(found[i].kept) for i in (1, 2, 3)] == [b"x", b"y", b""]
    assert [found[i].n_spans for i in (1, 2, 3)] == [1, 1, 0]


def test_similar_documents(docs):
    sets = {}
    for i, t in TEXTS:
        words = WORD.findall((t or "").lower())
        sets[i] = {tuple(words[a: a + 4]) for a in range(max(1, len(words) - 3))} if words else set()
    want = {i: i for i in sets}
    for _ in sets:
        for i, x in sets.items():
            for j, y in sets.items():
                if x and 100 * len(x & y) >= 85 * len(x | y):
                    want[i] = want[j] = min(want[i], want[j])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_documents(docs).collect()}
    assert found == {i: (len(x), want[i]) for i, x in sets.items()}


def test_the_fewest_pairs_join_a_group():
    """2,000 shapes around one middle, all able to link: one pair for each further shape; a distant one stays alone."""
    rng = np.random.default_rng(1)
    shape = np.full((2001, jaccard_join.SHAPE), 4, np.uint8)
    shape[np.arange(2000), rng.integers(0, jaccard_join.SHAPE // 2, 2000)] += 2
    shape[2000, jaccard_join.SHAPE // 2:] = 0
    joined = np.arange(2001)
    joined[:50] = 0
    pairs = jaccard_join.spanning_pairs(shape, shape.sum(1, dtype=np.int64), joined, 80)
    assert len(pairs) == 1950
    group = joined.copy()
    for a, b in pairs:
        assert group[a] != group[b]
        group[group == group[a]] = group[b]
    assert len(set(group[:2000])) == 1 and group[2000] == 2000


def test_quality(docs):
    found = {r.doc_id: r for r in quality.judge(docs).collect()}
    for i, t in TEXTS:
        words, lines = WORD.findall(t or ""), [x for x in (t or "").split("\n") if WORD.search(x)]
        eights = Counter(tuple(words[a: a + 8]) for a in range(len(words) - 7))
        again = {j for a in range(len(words) - 7) if eights[tuple(words[a: a + 8])] > 1 for j in range(a, a + 8)}
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(again))
        assert r.base_failed == (len(words) < 20 or 100 * len(again) > 30 * len(words))
        assert not (r.base_failed and r.kept)


@pytest.mark.parametrize("percent", [30, 60])
def test_a_source_full_of_junk_keeps_none_of_it(spark, percent):
    """Junk and prose are made up for the test."""
    rng = random.Random(5)
    text = lambda n, end="": " ".join("".join(rng.choices("abcdef", k=5)) + end for _ in range(n))
    junk = [(i, text(60, "###"), "en", "mixed") for i in range(2 * percent)]
    good = [(1000 + i, text(60), "en", "mixed" if i < 200 - 2 * percent else f"s{i % 3}") for i in range(600)]
    rows = spark.createDataFrame(junk + good, "doc_id long, text string, lang string, source string")
    assert {r.doc_id for r in quality.judge(rows).where("kept").collect()} == {r[0] for r in good}


def test_quality_limits_follow_the_corpus(spark):
    """The same text, made up for the test, is beyond the usual among clean long texts, and not among texts with symbols."""
    rng = random.Random(6)
    text = lambda n, marked: " ".join("".join(rng.choices("abcdef", k=5)) + "#" * (i < marked) for i in range(n))
    odd = text(100, 9)
    for marked, kept in ((0, False), (60, True)):
        rows = [(0, odd, "en", "a")] + [(i, text(500, marked), "en", "a") for i in range(1, 150)]
        judged = quality.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
        assert judged.where("doc_id = 0").first().kept == kept


def test_quality_limits_follow_the_spread_of_a_group(spark):
    """Shares of capitals: the limit lies as far above the median as the lower half of the group is wide."""
    rows = [(s, 1000, 5000, 0, 0, 0, 250 + i * step, 0) for s, step in (("even", 0), ("varied", 2)) for i in range(101)]
    schema = "source string, " + ", ".join(f"{m} long" for m in quality.MEASURES)
    sketched = quality.sketch(spark.createDataFrame(rows, schema), ["source"])
    found = {r.source: r.upper_share for r in quality.limits(sketched, ["source"]).collect()}
    low, mid = 300 / 5000, 350 / 5000
    assert found["even"] == pytest.approx(250 / 5000 + quality.ALLOWED["upper_share"] / 1000, rel=0.03)
    assert found["varied"] == pytest.approx(mid + quality.SPREAD * (mid - low), rel=0.15)


def test_sharding(docs):
    rows = kd_sharding.kd_shards(docs, 3).collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {
        i: (len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t in TEXTS}
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert sorted(slots) == [0, 1, 2] and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_packing(docs):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = tokenizers.Tokenizer.from_file(path)
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in TEXTS}
    used, pieces = defaultdict(list), defaultdict(list)
    for r in packing.pack(docs, path, 256).collect():
        part = np.array(ids[r.doc_id][r.start: r.start + r.length], "<u4")
        assert r.ids_crc32 == zlib.crc32(part.tobytes()) and r.doc_tokens == len(ids[r.doc_id])
        used[r.doc_id] += range(r.start, r.start + r.length)
        pieces[r.sequence_id] += range(r.offset, r.offset + r.length)
    assert {i: sorted(u) for i, u in used.items()} == {i: list(range(len(x))) for i, x in ids.items()}
    assert all(sorted(p) == list(range(len(p))) and len(p) <= 256 for p in pieces.values())


def test_added_tokens_have_their_own_ids():
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, vocabulary = tokenizers.Tokenizer.from_file(path), packing.Vocabulary(path)
    for text in ("<|endoftext|>", "One. <|endoftext|>  Two <|endoftext|><|endoftext|>\n", "<|endoftext| >", "é <|ENDOFTEXT|>"):
        ids = vocabulary.encode(text)
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        assert all(0 < e <= len(ids) for e in vocabulary.sentence_ends(ids))


def test_cuts_are_the_cheapest():
    soft, size, total = {3: 0, 5: 8, 9: 0, 14: 8}, 8, 17
    cost = lambda p: 0 if p == total else soft.get(p, packing.WORD_CUT)
    best = [0] + [None] * total
    for i in range(1, total + 1):
        best[i] = min(best[j] + size - (i - j) + cost(i) for j in range(max(0, i - size), i))
    cuts = packing.choose_cuts(total, soft, size)
    assert sum(size - (b - a) + cost(b) for a, b in zip([0, *cuts], cuts)) == best[total]


def test_nearest_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(300, 6)))] + [(300 + i, [0.5] * 6) for i in range(9)]
    odd = [(400, None), (401, [None] * 6), (402, [float("nan")] * 6), (403, [])]
    rows = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in knn_join.top_k(rows, F.col("vec_id") % 50 == 0).collect()}
    whole = {i: np.floor(np.array(v) * 256) for i, v in vectors}
    for q in range(0, 301, 50):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        assert [found[q, k + 1] for k in range(5)] == [(i, -s) for s, i in best]
    assert len(found) == 35


def test_main_text_of_unseen_pages():
    model = html_crf.train(labelled_pages())
    pages = [html_crf.leaf_blocks(p) for p in labelled_pages(120, seed=77)]
    right = [m == b.main for p in pages for b, m in zip(p, model.decode(p))]
    assert np.mean(right) > 0.97
    broken = html_crf.leaf_blocks("<article><p>Kept &amp; <b>de</b>coded\n text.<script>x('</p>')</script><p>More of it.")
    assert [b.text for b in broken] == ["Kept & decoded text.", "More of it."]
    assert html_crf.leaf_blocks(None) == [] and model.decode([]) == []


def test_raking_meets_the_targets(spark):
    cells = spark.createDataFrame([("a", "x", 0, 900), ("a", "y", 1, 50), ("b", "x", 1, 30), (None, "y", 0, 20)],
                                  "source string, lang string, topic long, tokens long")
    targets = {m: mixing.tempered(cells, m, 0.5) for m in mixing.MARGINALS}
    raked = mixing.rake(cells, targets, rounds=30).withColumn("tokens", F.col("tokens") * F.col("weight"))
    for r in raked.groupBy("topic").agg(F.sum("tokens").alias("n")).join(targets["topic"], "topic").collect():
        assert r.n / 1000 == pytest.approx(r.share, rel=0.01)


def test_mixing_keeps_every_row(docs):
    rows = mixing.mix(docs, {m: 0.8 for m in mixing.MARGINALS}).collect()
    assert sorted(r.doc_id for r in rows) == [i for i, _ in TEXTS]
    assert all(0 <= r.probability <= 1 and (r.tokens or not r.sampled) for r in rows)


def test_near_copies_stage_takes_four_fifths_of_five_words(spark):
    """98 words, two of them changed: 84 of 104 runs of five words are shared, and 87 of 103 of four."""
    words = [f"w{i}" for i in range(98)]
    changed = [f"x{i}" if i in (30, 70) else w for i, w in enumerate(words)]
    rows = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(changed)), (3, "other")], "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.keep_one_of_similar(spark, rows, "").collect()) == [1, 3]


def test_stages_tell_rows_with_equal_or_missing_ids_apart(spark):
    """Repeated and missing doc_ids, and a rejected row that shares its doc_id with a good one; all made up for the test."""
    rng = random.Random(8)
    text = lambda: " ".join("".join(rng.choices("abcdef", k=5)) for _ in range(60))
    copy, good, lone, other = text(), text(), text(), text()
    rows = [(1, copy), (1, copy), (2, good), (2, "too short"), (None, lone), (None, other), (None, other), (3, copy)]
    docs = spark.createDataFrame([(i, t, "en", "a", len(t)) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    left = []
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = saved(stage(spark, docs, ""), "stage")
        left.append(sorted(r.text for r in docs.collect()))
    assert left[0] == left[1] == sorted(t for _, t in rows if t != "too short")
    assert left[2] == sorted([copy, good, lone, other])
    assert set(left[3]) <= set(left[2]) and len(set(left[3])) == len(left[3])


def test_stated_targets_are_met(spark):
    """One source of made-up texts has nine tenths of all tokens and is to get a third."""
    rng = random.Random(12)
    text = lambda: " ".join("".join(rng.choices("abcdef", k=5)) for _ in range(40))
    rows = [(i, text(), "big" if i % 10 else "small", "en") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    share = spark.createDataFrame([("big", 1 / 3), ("small", 2 / 3)], "source string, share double")
    taken = mixing.mix(docs, {"source": share, "lang": 1.0, "topic": 1.0}).where("sampled").groupBy("source").count().collect()
    taken = {r.source: r["count"] for r in taken}
    assert taken["big"] / sum(taken.values()) == pytest.approx(1 / 3, abs=0.06)


def test_columns_named_like_the_results(docs):
    clashing = docs.withColumns({c: F.lit("own") for c in ("n_lines", "n_dropped", "keys", "stays", "document", "row_key", "a.b")})
    found = {r.doc_id: (r.text, r.n_lines, r.keys, r["a.b"]) for r in line_dedup.drop_common_lines(clashing).collect()}
    plain = {r.doc_id: (r.text, r.n_lines, "own", "own") for r in line_dedup.drop_common_lines(docs).collect()}
    assert found == plain


def test_rows_without_a_doc_id_lose_nothing(spark):
    text = " ".join(f"word{i}" for i in range(200))
    rows = spark.createDataFrame([(None, text), (1, text), (2, text), (None, None)], "doc_id long, text string")
    words = sorted((str(r.doc_id), r.n_words, r.n_removed) for r in repeated_passages.drop_repeated_passages(rows).collect())
    assert words == [("1", 200, 0), ("2", 200, 200), ("None", 0, 0), ("None", 200, 0)]
    strings = sorted((str(r.doc_id), r.n_removed) for r in repeated_strings.drop_repeated_strings(rows).collect())
    assert strings == [("1", len(text)), ("2", len(text)), ("None", 0), ("None", 0)]


def test_nearest_among_mostly_missing_vectors(spark):
    rows = spark.range(3000).select(F.col("id").alias("vec_id"), F.when(F.col("id").isin(0, 7, 2999), F.array(F.lit(1.0), F.col("id") / 1e4))
                                    .alias("embedding"))
    assert [(r.query_id, r["rank"], r.vec_id) for r in knn_join.top_k(rows, F.col("vec_id") == 0).orderBy("rank").collect()] == [(0, 1, 7), (0, 2, 2999)]


def test_judging_writes_no_second_copy_of_the_texts(spark, tmp_path):
    """Bytes that the stage leaves in the scratch folder beside its output; texts made up for the test."""
    rng = random.Random(17)
    rows = [(i, " ".join("".join(rng.choices("abcdefghijklmnop", k=9)) for _ in range(400)), "en", "a") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    written = lambda folder: sum(f.stat().st_size for f in Path(folder).rglob("*") if f.is_file())
    scratch = checkpoint_root(spark).removeprefix("file:")
    before = written(scratch)
    corpus_pipeline.keep_good(spark, docs, "").write.parquet(f"{tmp_path}/good")
    assert spark.read.parquet(f"{tmp_path}/good").count() == 400
    assert written(scratch) - before < written(tmp_path) / 4


def test_pipeline_stages_take_a_column_named_like_their_key(spark):
    """Good texts made up for the test; a line that all share goes from rows without a doc_id, too."""
    rng, line = random.Random(3), "A line of more than forty letters that all of them share."
    text = lambda: " ".join("".join(rng.choices("abcdef", k=5)) for _ in range(60))
    rows = [(i if i % 2 else None, f"{text()}\n{line}", "en", "a", 1, None) for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, row_key long")
    good = saved(corpus_pipeline.keep_good(spark, docs, ""), "stage")
    assert good.count() == 30
    kept = saved(corpus_pipeline.drop_shared_lines(spark, good, ""), "stage").collect()
    assert sum(line in r.text for r in kept) == 1 and sorted(str(r.doc_id) for r in kept) == sorted(str(r[0]) for r in rows)
    assert all(r.row_key is None and r.n_chars == len(r.text) for r in kept)


@pytest.mark.parametrize("operator", [
    line_dedup.drop_common_lines, repeated_passages.drop_repeated_passages, repeated_strings.drop_repeated_strings,
    jaccard_join.similar_documents, quality.judge, lambda d: kd_sharding.kd_shards(d, 3),
    lambda d: mixing.mix(d, {m: 0.8 for m in mixing.MARGINALS})])
def test_empty_tables(empty, operator):
    assert operator(empty).count() == 0


def uneven_sources(spark):
    """Made-up texts: one source has four fifths of them, four others share the rest."""
    rng = random.Random(21)
    text = lambda: " ".join("".join(rng.choices("abcdef", k=5)) for _ in range(40))
    rows = [(i, text(), "en", "big" if i % 5 else f"small{i // 5 % 4}") for i in range(4000)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")


def test_stored_documents_are_rebalanced_without_shrinking(spark, tmp_path):
    uneven_sources(spark).write.parquet(f"{tmp_path}/documents.parquet")
    copies = {r.source: r.n for r in jobs.mix_documents(spark, str(tmp_path)).groupBy("source").agg(F.sum("copies").alias("n")).collect()}
    assert sum(copies.values()) == pytest.approx(4000, rel=0.05)
    assert copies["big"] / sum(copies.values()) == pytest.approx(0.8**0.7 / (0.8**0.7 + 4 * 0.05**0.7), abs=0.03)


def test_mixing_stage_rebalances_without_shrinking(spark):
    mixed = corpus_pipeline.mix_sources(spark, uneven_sources(spark), "")
    taken = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert sum(taken.values()) == pytest.approx(4000, rel=0.05)
    assert taken["big"] / sum(taken.values()) == pytest.approx(0.8**0.7 / (0.8**0.7 + 4 * 0.05**0.7), abs=0.03)
