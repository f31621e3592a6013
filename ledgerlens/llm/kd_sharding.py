"""Cut a corpus into shards of near-equal bytes with a K-d tree over its metadata.

Every node of the tree is split at a weighted median along the dimension in
which its documents spread widest, until each leaf holds one shard's bytes, so
a shard holds documents that are alike. Medians of all nodes of a level are
found together: histograms of the bytes, refined around the cut, are the only
thing that leaves the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import scratch_path

VALUE_BITS, TEXT_BITS, ROW_BITS = 22, 24, 16
# A cut may miss its share of the bytes by this part of a shard.
TOLERANCE = 0.002
# Histogram rows that one pass returns for a whole level.
LEVEL_BINS = 1 << 17


@dataclass
class _Cut:
    """The search for one node's median: a bracket of positions, and the bytes left of it."""

    dimension: int
    want: float
    low: int
    high: int
    before: int = 0
    found: int | None = None


def scaled(value: Column, low: float, high: float) -> Column:
    """A number as a whole position from 0 to 2 ** VALUE_BITS - 1; null is 0."""
    top = (1 << VALUE_BITS) - 1
    share = (value - F.lit(float(low))) / F.lit(max(float(high) - float(low), 1e-9))
    return F.coalesce(F.floor(F.greatest(F.least(share, F.lit(1.0)), F.lit(0.0)) * top), F.lit(0)).cast("long")


def numbered(rows: DataFrame, key: str, order: str, out: str, per_task: int = 1_000_000) -> DataFrame:
    """Number the rows of each key from 0 without gaps, no task taking a whole key.

    Rows are dealt to buckets by ``order``; a bucket's numbers start where the
    buckets before it end.
    """
    buckets = max(8, rows.count() // per_task)
    dealt = rows.withColumn("__bucket", F.pmod(F.xxhash64(order), F.lit(buckets)))
    sizes = dealt.groupBy(key, "__bucket").agg(F.count("*").alias("__rows"))
    earlier = Window.partitionBy(key).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    first = sizes.withColumn("__first", F.coalesce(F.sum("__rows").over(earlier), F.lit(0))).drop("__rows")
    within = Window.partitionBy(key, "__bucket").orderBy(order)
    return (dealt.withColumn("__at", F.row_number().over(within) - 1).join(first, [key, "__bucket"])
            .withColumn(out, (F.col("__first") + F.col("__at")).cast("long"))
            .drop("__bucket", "__first", "__at"))


def _medians(rows: DataFrame, cuts: dict[int, _Cut], tolerance: float) -> None:
    """Find all cuts, narrowing every bracket by one histogram per pass."""
    spark = rows.sparkSession
    while open_cuts := {n: c for n, c in cuts.items() if c.found is None}:
        bins = max(16, min(4096, LEVEL_BINS // len(open_cuts)))
        steps = {n: max(1, -(-(c.high - c.low) // bins)) for n, c in open_cuts.items()}
        brackets = spark.createDataFrame(
            [(n, c.dimension + 1, c.low, c.high, steps[n]) for n, c in open_cuts.items()],
            "node long, __dim int, __low long, __high long, __step long")
        # one row per node that is being split: at most the number of shards
        at = F.element_at("positions", F.col("__dim"))
        found = (rows.join(F.broadcast(brackets), "node").where((at >= F.col("__low")) & (at < F.col("__high")))
                 .groupBy("node", F.floor((at - F.col("__low")) / F.col("__step")).cast("long").alias("bin"))
                 .agg(F.sum("size").alias("size")).collect())
        histograms: dict[int, list] = {}
        for r in sorted(found, key=lambda r: (r["node"], r["bin"])):
            histograms.setdefault(r["node"], []).append((r["bin"], r["size"]))
        for node, cut in open_cuts.items():
            total = cut.before
            for b, size in histograms.get(node, []):
                if total + size >= cut.want:
                    low = cut.low + b * steps[node]
                    if size <= tolerance or steps[node] == 1:
                        nearer = total + size - cut.want < cut.want - total
                        cut.found = low + steps[node] if nearer else low
                    cut.low, cut.high, cut.before = low, min(low + steps[node], cut.high), total
                    break
                total += size
            else:
                cut.found = cut.high


def kd_shards(docs: DataFrame, shards: int, dimensions: list[Column] | None = None) -> DataFrame:
    """Give every document a shard from 0 to ``shards`` - 1, sizes near equal.

    ``dimensions``: numeric metadata; by default the language and the length.
    Equal texts are neighbours on every dimension that depends on the text, and
    are parted only where a cut falls among them. Returns doc_id, ``size``
    (UTF-8 bytes plus 16; a null text has 16), ``text_crc32``, ``shard`` and
    ``slot``, a document's place in its shard. Null metadata counts as the
    lowest value. Repeated rows are placed one by one. An empty table has no
    shards.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    if dimensions is None:
        dimensions = [F.crc32(F.coalesce(F.col("lang").cast("string"), F.lit("")).cast("binary")).cast("double"),
                      F.log2(F.octet_length(text) + F.lit(1.0))]
    path = scratch_path(spark, "kd-metadata")
    (docs.select(F.col("doc_id").cast("long"), (F.octet_length(text) + 16).cast("long").alias("size"),
                 F.crc32(text).alias("text_crc32"),
                 *[d.cast("double").alias(f"d{i}") for i, d in enumerate(dimensions)]).write.parquet(path))
    staged = spark.read.parquet(path)
    spread = staged.agg(F.sum("size").alias("total"), *[
        f(f"d{i}").alias(f"{name}{i}") for i in range(len(dimensions))
        for name, f in (("low", F.min), ("high", F.max))]).first()
    # ties on a dimension are ordered by text, then by row, so any share can be cut off
    tie = (F.shiftright(F.col("text_crc32"), 32 - TEXT_BITS) * (1 << ROW_BITS)
           + F.pmod(F.xxhash64("doc_id"), F.lit(1 << ROW_BITS)))
    rows = staged.select("doc_id", "size", "text_crc32", F.array(*[
        scaled(F.col(f"d{i}"), spread[f"low{i}"] or 0, spread[f"high{i}"] or 0) * (1 << (TEXT_BITS + ROW_BITS)) + tie
        for i in range(len(dimensions))]).alias("positions"), F.lit(0).cast("long").alias("node"))

    leaves, first = {0: shards}, {0: 0}
    tolerance = TOLERANCE * (spread["total"] or 0) / shards
    while any(n > 1 for n in leaves.values()):
        split = [n for n, count in leaves.items() if count > 1]
        stats = rows.groupBy("node").agg(F.sum("size").alias("size"), *[
            f(F.element_at("positions", i + 1)).alias(f"{name}{i}") for i in range(len(dimensions))
            for name, f in (("low", F.min), ("high", F.max))]).collect()
        cuts = {}
        for r in stats:
            if r["node"] in split:
                widest = max(range(len(dimensions)), key=lambda i: r[f"high{i}"] - r[f"low{i}"])
                share = (leaves[r["node"]] // 2) / leaves[r["node"]]
                cuts[r["node"]] = _Cut(widest, r["size"] * share, r[f"low{widest}"], r[f"high{widest}"] + 1)
        _medians(rows, cuts, tolerance)
        table = spark.createDataFrame([(n, c.dimension + 1, c.found) for n, c in cuts.items()] or [(-1, 1, 0)],
                                      "node long, __dim int, __cut long")
        right = F.element_at("positions", F.col("__dim")) >= F.col("__cut")
        rows = (rows.join(F.broadcast(table), "node", "left")
                .withColumn("node", F.when(F.col("__cut").isNull(), F.col("node") * 2)
                            .otherwise(F.col("node") * 2 + right.cast("long"))).drop("__dim", "__cut"))
        grown, starts = {}, {}
        for n, count in leaves.items():
            left = count // 2 if count > 1 else count
            grown[2 * n], starts[2 * n] = left, first[n]
            if count > 1:
                grown[2 * n + 1], starts[2 * n + 1] = count - left, first[n] + left
        leaves, first = grown, starts
    names = spark.createDataFrame([(n, s) for n, s in first.items()], "node long, shard int")
    placed = rows.join(F.broadcast(names), "node").select("doc_id", "size", "text_crc32", "shard")
    return numbered(placed, "shard", "doc_id", "slot")


def write_shards(docs: DataFrame, placed: DataFrame, path: str) -> None:
    """Write the documents into one folder per shard; ``placed`` comes from :func:`kd_shards`."""
    (docs.join(placed.select("doc_id", "shard"), "doc_id")
     .hint("rebalance", "shard").write.partitionBy("shard").parquet(path))
