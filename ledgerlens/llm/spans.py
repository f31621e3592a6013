"""Spans of documents on their way between tasks, and cutting them out of the texts.

Operators that look for repeats emit many small spans. They travel packed: one
row holds all spans that a task found in one bucket of documents, as binary
columns. A bucket's texts and spans then meet in one group of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm import textarrays as ta

# Stands for a missing doc_id where spans are looked up; no span has it.
UNNAMED = -(1 << 63)
SPANS = "bucket int, docs binary, starts binary, counts binary"


def bucket_count(docs: DataFrame) -> int:
    """Buckets of documents: several per shuffle partition, so that they spread evenly."""
    return 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "string": pa.string()}
    fields = [f.split() for f in schema.split(", ")]
    columns = list(zip(*rows)) or [[] for _ in fields]
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[k]) for c, (_, k) in zip(columns, fields)],
                                      names=[n for n, _ in fields])


def parts(of: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each distinct number and the positions that hold it, in order."""
    order = np.argsort(of, kind="stable")
    values, first = np.unique(of[order], return_index=True)
    for value, chosen in zip(values.tolist(), np.split(order, first[1:])):
        yield value, chosen


def packed(docs: np.ndarray, starts: np.ndarray, counts: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Spans by bucket of their document. A span is ``counts`` windows that begin one after the other."""
    return batch([(b, ta.planes(docs[at], 8), ta.planes(starts[at], 4), ta.planes(counts[at], 4))
                  for b, at in parts(docs % buckets)], SPANS)


def unpacked(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    columns = [[ta.from_planes(x, w) for x in table.column(c).to_pylist()]
               for c, w in (("docs", 8), ("starts", 4), ("counts", 4))]
    return tuple(np.concatenate(c).astype(np.int64) if c else np.zeros(0, np.int64) for c in columns)


def spans_by_row(ids: np.ndarray, spans: tuple[np.ndarray, np.ndarray, np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each row's document its spans' starts and counts."""
    docs, starts, counts = spans
    order = np.argsort(docs, kind="stable")
    docs, starts, counts = docs[order], starts[order], counts[order]
    for a, b in zip(np.searchsorted(docs, ids, "left"), np.searchsorted(docs, ids, "right")):
        yield starts[a:b], counts[a:b]


def cut_out(docs: DataFrame, found: DataFrame, buckets: int, cut: Callable[[bytes, np.ndarray, np.ndarray], tuple],
            schema: str) -> DataFrame:
    """Bring every text and its spans together; ``cut`` returns the columns after doc_id.

    ``found`` has the columns of SPANS. Documents without spans get empty arrays,
    and so do rows without a doc_id.
    """
    schema = f"doc_id long, {schema}"

    def run(texts: pa.Table, spans: pa.Table) -> pa.Table:
        named = texts.column("doc_id")
        ids = named.fill_null(UNNAMED).to_numpy()
        rows = [(i, *cut((t.as_py() or "").encode(), starts, counts)) for i, t, (starts, counts) in
                zip(named.to_pylist(), texts.column("text"), spans_by_row(ids, unpacked(spans)))]
        return pa.Table.from_batches([batch(rows, schema)])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"),
                        F.pmod(F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")), F.lit(buckets))
                        .cast("int").alias("bucket"))
    return texts.groupBy("bucket").cogroup(found.groupBy("bucket")).applyInArrow(run, schema)
