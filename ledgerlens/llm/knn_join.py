"""Exact top-k search by inner product as a Voronoi join.

Vectors are lifted by one coordinate so that the largest inner product is the
smallest distance. Pivots, a small sample, divide the space into cells. From
the cells' summaries (their few smallest distances to the pivot and the largest)
follows how far a query's k nearest can lie at most, and which cells may hold
them. Every row stays in its own cell; the queries, of which there are far
fewer, are repeated for the cells that they need. Queries and rows travel in
blocks, and each pair of blocks is solved by one matrix product.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PIVOTS = 48
# Rows that one task compares with the queries at most.
PART_ROWS = 1 << 17
BLOCK = 4096
BLOCKS = "part int, ids binary, vectors binary"


def _matrix(column: pa.Array, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Whole-number vectors as rows, and which input rows they are; broken vectors are left out."""
    kept = np.flatnonzero(pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False))
    if not len(kept):
        return np.empty((0, 0)), kept
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(kept), -1)
    whole = np.isfinite(rows).all(1)
    return np.floor(rows[whole] * scale), kept[whole]


def _distances(vectors: np.ndarray, extra: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distances from lifted vectors to lifted pivots."""
    lifted = np.hstack([vectors, extra[:, None]])
    squares = (lifted ** 2).sum(1)[:, None] + (pivots ** 2).sum(1) - 2 * lifted @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


class _Blocks:
    """Gathers the vectors of each part until they fill a block."""

    def __init__(self, kind: type):
        self.kind, self.waiting, self.sizes = kind, defaultdict(list), defaultdict(int)

    def add(self, part: int, ids: np.ndarray, vectors: np.ndarray):
        for i in range(0, len(ids), BLOCK):
            self.waiting[part].append((ids[i: i + BLOCK], vectors[i: i + BLOCK].astype(self.kind)))
            self.sizes[part] += len(ids[i: i + BLOCK])
            if self.sizes[part] >= BLOCK:
                yield self.block(part)

    def block(self, part: int) -> pa.RecordBatch:
        ids, vectors = zip(*self.waiting.pop(part))
        del self.sizes[part]
        return _batch([(part, np.concatenate(ids).tobytes(), np.concatenate(vectors).tobytes())],
                      [pa.int32(), pa.binary(), pa.binary()], ["part", "ids", "vectors"])

    def rest(self):
        for part in list(self.waiting):
            yield self.block(part)


def _batch(rows: list[tuple], types: list[pa.DataType], names: list[str]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[] for _ in types]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)


def top_k(vectors: DataFrame, is_query, k: int = 5, scale: int = 256) -> DataFrame:
    """Each query's k rows with the highest inner product, ties to the smaller vec_id.

    ``vectors``: vec_id and embedding; ``is_query``: a condition on them. The
    components are floor(scale * x) as whole numbers. A query is no candidate
    for itself. Returns query_id, rank (from 1), vec_id and score. Vectors that
    are null or empty, or hold null or non-finite components, take no part;
    all others must have one length. Repeated vectors count one by one.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"),
                          F.coalesce(is_query, F.lit(False)).alias("is_query"))

    def norms(batches):
        for batch in batches:
            matrix, kept = _matrix(batch.column("embedding"), scale)
            if len(kept):
                yield _batch([(float((matrix ** 2).sum(1).max()),)], [pa.float64()], ["norm"])

    largest = rows.mapInArrow(norms, "norm double").agg(F.max("norm")).first()[0]
    result = "query_id long, rank int, vec_id long, score long"
    if largest is None:
        return spark.createDataFrame([], result)
    # a fixed number of pivots, whatever the size of the table
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sample = rows.where(whole & (F.size("embedding") > 0)).orderBy(F.xxhash64("vec_id"), "vec_id").limit(4 * PIVOTS).select("embedding").toArrow()
    pivots = np.unique(_matrix(sample.column(0).combine_chunks(), scale)[0], axis=0)[:PIVOTS]
    pivots = np.hstack([pivots, np.sqrt(np.maximum(largest - (pivots ** 2).sum(1), 0))[:, None]])

    # the smallest types that hold components and scores exactly
    kind = np.int16 if largest < 32767 ** 2 else np.float64
    exact = np.float32 if largest < 1 << 24 else np.float64

    def to_pivots(matrix):
        return _distances(matrix, np.sqrt(np.maximum(largest - (matrix ** 2).sum(1), 0)), pivots)

    def summarise(batches):
        """Per cell the smallest distances of any row, the largest, and the number of rows."""
        near, farthest, count = {}, defaultdict(float), defaultdict(int)
        for batch in batches:
            matrix, kept = _matrix(batch.column("embedding"), scale)
            if not len(kept):
                continue
            far = to_pivots(matrix)
            cell = far.argmin(1)
            for c in np.unique(cell):
                own = far[cell == c, c]
                near[c] = np.sort(np.append(near.get(c, []), own))[: k + 1]
                farthest[c], count[c] = max(farthest[c], own.max()), count[c] + len(own)
        yield _batch([(int(c), float(d), float(farthest[c]), 0 if i else count[c])
                      for c, ds in near.items() for i, d in enumerate(ds)],
                     [pa.int32(), pa.float64(), pa.float64(), pa.int64()], ["cell", "distance", "farthest", "rows"])

    cell = Window.partitionBy("cell")
    # at most k + 1 rows of each pivot
    summary = (rows.mapInArrow(summarise, "cell int, distance double, farthest double, rows long")
               .select("cell", "distance", F.row_number().over(cell.orderBy("distance")).alias("n"),
                       F.max("farthest").over(cell).alias("farthest"), F.sum("rows").over(cell).alias("rows"))
               .where(F.col("n") <= k + 1).collect())
    near_cell = np.array([r["cell"] for r in summary])
    near = np.array([r["distance"] for r in summary])
    cells = {r["cell"]: r for r in summary}
    total = sum(r["rows"] for r in cells.values())
    # a cell with many rows is dealt over several parts: two for each pivot in all, and more in large tables
    parts, first = {}, 0
    for c, r in cells.items():
        n = max(-(-r["rows"] * PIVOTS // total), -(-r["rows"] // PART_ROWS))
        parts[c], first = range(first, first + n), first + n

    def keep(batches):
        """All rows, in blocks of their own cell."""
        blocks, turn = _Blocks(kind), TaskContext.get().partitionId()
        for batch in batches:
            matrix, kept = _matrix(batch.column("embedding"), scale)
            if not len(kept):
                continue
            ids = np.array(batch.column("vec_id"))[kept]
            cell = to_pivots(matrix).argmin(1)
            for c in np.unique(cell):
                at = np.flatnonzero(cell == c)
                for i, part in enumerate(parts[c]):
                    mine = at[(i + turn) % len(parts[c]):: len(parts[c])]
                    yield from blocks.add(part, ids[mine], matrix[mine])
        yield from blocks.rest()

    def ask(batches):
        """The queries, in blocks for each cell that may hold one of their k nearest."""
        blocks = _Blocks(kind)
        for batch in batches:
            matrix, kept = _matrix(batch.column("embedding"), scale)
            if not len(kept):
                continue
            ids = np.array(batch.column("vec_id"))[kept]
            far = _distances(matrix, np.zeros(len(matrix)), pivots)
            upper = far[:, near_cell] + near
            limit = np.partition(upper, k, axis=1)[:, k] if len(near) > k else np.full(len(ids), np.inf)
            for c, r in cells.items():
                need = far[:, c] - r["farthest"] <= limit * (1 + 1e-9) + 1e-3
                for part in parts[c]:
                    yield from blocks.add(part, ids[need], matrix[need])
        yield from blocks.rest()

    def solve(batches):
        for batch in batches:
            for asked, asking, held, holding in zip(*(batch.column(c).to_pylist() for c in (
                    "query_ids", "queries", "ids", "vectors"))):
                asked, held = np.frombuffer(asked, np.int64), np.frombuffer(held, np.int64)
                scores = (np.frombuffer(asking, kind).reshape(len(asked), -1).astype(exact)
                          @ np.frombuffer(holding, kind).reshape(len(held), -1).astype(exact).T)
                found = []
                for query, row in zip(asked, scores):
                    own = np.where(held == query, -np.inf, row)
                    least = np.partition(own, -k)[-k] if len(own) > k else -np.inf
                    able = np.flatnonzero((own >= least) & (own > -np.inf))
                    best = able[np.lexsort((held[able], -own[able]))[:k]]
                    found += [(int(query), int(held[i]), int(own[i])) for i in best]
                yield _batch(found, [pa.int64()] * 3, ["query_id", "vec_id", "score"])

    queries = rows.where("is_query").mapInArrow(ask, BLOCKS).withColumnsRenamed(
        {"ids": "query_ids", "vectors": "queries"})
    pairs = queries.join(rows.mapInArrow(keep, BLOCKS), "part")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (pairs.mapInArrow(solve, "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
