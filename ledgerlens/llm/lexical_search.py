"""Rank all documents for each item of a query set by the terms they share.

There is no index. One automaton holds the terms of many items, each with a
blank on both sides, so that it finds whole terms only. It is broadcast, and
every task runs its texts through it twice: once to count how many documents
hold each term, once to score its documents. A task keeps the best documents
of each item, and only those are shuffled.

Items are taken in blocks of a bounded number of terms, each with an automaton
of its own, so what is broadcast doesn't grow with the query set.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from operator import itemgetter

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from ledgerlens.llm import textarrays as ta
from ledgerlens.llm.staging import saved

# What each byte of a text becomes: terms are runs of ASCII letters, digits and
# characters beyond ASCII, with only A-Z in lower case; all else parts them.
TERM = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
# Terms of all items that share an automaton.
BLOCK_TERMS = 50_000
# Scores (documents times items) held at once.
CELLS = 1 << 20

# How much of a term's saturation depends on the document's length, in percent.
LENGTH_SHARE = 90


class Block:
    """Some items and their terms: the automaton, and for each term the items that hold it."""

    def __init__(self, rows: pa.Table):
        """``rows``: item_id and term, each pair once."""
        items = rows.column("item_id").combine_chunks().dictionary_encode("encode")
        terms = rows.column("term").combine_chunks().dictionary_encode()
        self.ids, self.n_terms = items.dictionary, len(terms.dictionary)
        item, term = (x.indices.to_numpy() for x in (items, terms))
        self.items = item[np.argsort(term, kind="stable")].astype(np.int64)
        self.held = np.bincount(term, minlength=self.n_terms)
        self.begins = np.cumsum(self.held) - self.held
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for i, word in enumerate(terms.dictionary.to_pylist()):
            self.automaton.add_word(f" {word} ", i)
        if not self.n_terms:
            self.automaton.add_word("\n", 0)  # an automaton needs a word; this one stands in no text
        self.automaton.make_automaton()


class Counted:
    """Some documents: how many terms each has, and how often it (``doc``) holds which ``term`` of the automaton."""

    def __init__(self, automaton: ahocorasick.Automaton, texts: list[bytes]):
        lengths, found = [], []
        for text in texts:
            blank = np.frombuffer(text, np.uint8) == 32
            lengths.append(np.count_nonzero(blank[:-1] & ~blank[1:]))
            found.append(Counter(map(itemgetter(1), automaton.iter(text.decode()))))
        sizes = [len(f) for f in found]
        self.lengths = np.array(lengths, np.int64)
        self.doc = np.repeat(np.arange(len(texts)), sizes)
        self.term = np.fromiter((t for f in found for t in f), np.int64, sum(sizes))
        self.tf = np.fromiter((n for f in found for n in f.values()), np.int64, sum(sizes))


def counted(batches: Iterator[pa.RecordBatch], block: Block) -> Iterator[tuple[pa.Array, Counted]]:
    """The doc_ids and counts of a few documents at a time, by their bytes and by the scores they will need."""
    most = max(1, CELLS // max(1, len(block.ids)))
    for batch in batches:
        offsets, data = ta.text_bytes(batch.column("text"))
        for first, stop in ta.slices(offsets):
            for a in range(first, stop, most):
                b = min(a + most, stop)
                plain = data[offsets[a]: offsets[b]].tobytes().translate(TERM)
                at = (offsets[a: b + 1] - offsets[a]).tolist()
                texts = [b" %b " % plain[i:j] for i, j in zip(at, at[1:])]
                yield batch.column("doc_id").slice(a, b - a), Counted(block.automaton, texts)


def corpus_counts(texts: DataFrame, block: Broadcast, n_terms: int) -> tuple[int, int, np.ndarray]:
    """Documents with any term, their terms with repeats, and per term of the block the documents that hold it."""

    def count(batches):
        totals, holding = np.zeros(2, np.int64), np.zeros(n_terms, np.int64)
        for _, found in counted(batches, block.value):
            totals += np.count_nonzero(found.lengths), found.lengths.sum()
            holding += np.bincount(found.term, minlength=n_terms)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(n_terms + 2)), pa.array(np.append(holding, totals))],
                                         names=["place", "n"])

    # as many numbers as the block has terms, and two more
    sums = texts.mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(n_terms + 2, np.int64)
    counts[sums.column("place").to_numpy()] = sums.column("n").to_numpy()
    return int(counts[-2]), int(counts[-1]), counts[:-2]


class Best:
    """The k best documents of each item so far, as rows of item, doc_id and score."""

    def __init__(self, k: int, n_items: int):
        self.k, self.rows, self.floor = k, np.zeros((3, 0), np.int64), np.ones(n_items, np.int64)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        """``scores``: one row per document, one column per item."""
        doc, item = np.nonzero(scores >= self.floor)
        if not len(doc):
            return
        rows = np.concatenate([self.rows, np.stack([item, ids[doc], scores[doc, item]])], axis=1)
        rows = rows[:, np.lexsort((rows[1], -rows[2], rows[0]))]
        place = np.arange(rows.shape[1]) - np.searchsorted(rows[0], rows[0])
        self.rows = rows[:, place < self.k]
        last = rows[:, place == self.k - 1]
        self.floor[last[0]] = last[2]


def scored(texts: DataFrame, block: Broadcast, counts: tuple[int, int, np.ndarray], k: int, schema: str) -> DataFrame:
    """Each task's k best documents with a score above 0 for each item of the block."""
    n_docs, total, holding = counts
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * holding + 1))).astype(np.int64)

    def run(batches):
        terms = block.value
        best, n_items = Best(k, len(terms.ids)), len(terms.ids)
        for ids, found in counted(batches, terms):
            room = 100 - LENGTH_SHARE + LENGTH_SHARE * found.lengths * n_docs // max(total, 1)
            worth = weights[found.term] * (1_000_000_000 * found.tf // (1000 * found.tf + 8 * room[found.doc]))
            # each term counts for every item that holds it
            times = terms.held[found.term]
            at = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times - terms.begins[found.term], times)
            cells = np.repeat(found.doc * n_items, times) + terms.items[at]
            # sums of whole numbers far below 2 ** 53, so doubles hold them exactly
            scores = np.bincount(cells, np.repeat(worth, times), len(ids) * n_items).astype(np.int64)
            named = ids.is_valid().to_numpy(zero_copy_only=False)
            best.add(ids.fill_null(0).to_numpy(), scores.reshape(len(ids), n_items) * named[:, None])
        item, doc, score = best.rows
        yield pa.RecordBatch.from_arrays([terms.ids.take(pa.array(item)), pa.array(doc), pa.array(score)],
                                         names=["item_id", "doc_id", "score"])

    return texts.mapInArrow(run, schema)


@F.pandas_udf(ArrayType(StringType()))
def distinct_terms(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: sorted(set((t or "").encode().translate(TERM).decode().split(" ")) - {""}))


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The k documents that match each item best: item_id, ``rank`` from 1, doc_id and ``score``.

    A term counts more the fewer documents hold it and the more often the
    document does, less so in long documents. Scores are whole numbers; equal
    ones are ranked by doc_id. An item gets fewer than k rows if fewer documents
    share a term with it. Rows with one item_id are one item with the terms of
    all. Null and empty texts have no terms. Documents without a doc_id count as
    part of the corpus but can't be named, so they are not ranked; one that
    repeats a doc_id is ranked by itself. Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    terms = saved(items.select("item_id", F.explode(distinct_terms(F.col("text").cast("string"))).alias("term"))
                  .distinct(), "item-terms")
    blocks = max(1, -(-terms.count() // BLOCK_TERMS))
    schema = f"item_id {items.schema['item_id'].dataType.simpleString()}, doc_id long, score long"
    found = []
    for i in range(blocks):
        # about BLOCK_TERMS rows
        block = Block(terms.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == i).toArrow())
        shared = spark.sparkContext.broadcast(block)
        found.append(scored(texts, shared, corpus_counts(texts, shared, block.n_terms), k, schema))
    place = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(place))
            .where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score"))
