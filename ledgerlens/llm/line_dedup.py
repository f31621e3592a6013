"""Drop boilerplate lines with levelled sorted runs of line hashes.

Documents arrive in batches. Each batch adds one sorted run: per line key, how
many documents hold it and the largest doc_id that does. When a level has
``fanout`` runs they are merged into one run of the next level, so an index of
any age has few runs. Runs are bucketed and sorted by key in the same way, and a
batch's lines are counted before they are moved, so a line that stands in a third
of all documents costs no more than a rare one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.staging import saved, saved_by_key

WHITE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """A line without outer white space and with A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(WHITE)), UPPER, LOWER)


def long_keys(text: Column, min_chars: int) -> Column:
    """Distinct fingerprints (two independent numbers) of a text's long line keys."""
    keys = F.transform(F.split(F.coalesce(text, F.lit("")), "\n", -1), line_key)
    long = F.filter(keys, lambda k: F.char_length(k) >= min_chars)
    return F.array_distinct(F.transform(long, fingerprint))


def fingerprint(key: Column) -> Column:
    return F.struct(F.xxhash64(key).alias("key"), F.crc32(key).alias("check"))


class LineRuns:
    """The levelled runs of one corpus, as bucketed tables in a shared folder."""

    def __init__(self, spark: SparkSession, fanout: int = 4, buckets: int | None = None):
        self.spark, self.fanout = spark, fanout
        self.buckets = buckets or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
        self.levels: list[list[DataFrame]] = []

    def add(self, lines: DataFrame) -> None:
        """Add a batch's (key, check, doc_id) rows as a run, and compact full levels."""
        run = lines.groupBy("key", "check").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_doc"))
        level = 0
        while True:
            if level == len(self.levels):
                self.levels.append([])
            self.levels[level].append(saved_by_key(run, ["key", "check"], self.buckets))
            if len(self.levels[level]) < self.fanout:
                return
            run = self.merged(self.levels[level])
            self.levels[level] = []
            level += 1

    def merged(self, runs: list[DataFrame] | None = None) -> DataFrame:
        """One run out of several (by default all): counts added, the largest doc_id kept."""
        runs = runs if runs is not None else [r for level in self.levels for r in level]
        return (reduce(DataFrame.unionByName, runs).groupBy("key", "check")
                .agg(F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc")))


def drop_common_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, batches: int = 4) -> DataFrame:
    """Remove long lines that many documents share, except in the largest doc_id.

    A line's key ignores outer white space and the case of A-Z. Keys of at
    least ``min_chars`` code points that occur in at least ``min_docs``
    documents lose all their lines, but for those in the largest doc_id
    holding the key. Returns the columns of ``docs`` with the new ``text``,
    and ``n_lines`` (before) and ``n_dropped``, which replace columns of these
    names. A null or empty text is one
    empty line and comes back empty. Rows that repeat a doc_id count as
    documents of their own.
    """
    spark = docs.sparkSession
    keyed = docs.select(F.col("doc_id").cast("long"), F.explode(long_keys(F.col("text"), min_chars)).alias("line"))
    runs = LineRuns(spark)
    lines = saved(keyed.select("line.key", "line.check", "doc_id"), "lines")
    for batch in range(batches):
        runs.add(lines.where(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == batch))

    # read back without buckets, so that a join with a very common line can be split
    common = saved(runs.merged().where(F.col("n_docs") >= min_docs), "common-lines")
    dropped = (lines.join(common, ["key", "check"]).where(F.col("doc_id") != F.col("last_doc"))
               .groupBy("doc_id").agg(F.collect_set("key").alias("keys")))

    # a document's own columns travel in a struct, so no name can clash
    split = F.split("text", "\n", -1)
    stays = F.filter(split, lambda x: ~(
        (F.char_length(line_key(x)) >= min_chars) & F.array_contains("keys", F.xxhash64(line_key(x)))))
    out = (docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
                       F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("document"))
           .join(dropped, "doc_id", "left").withColumn("stays", F.when(F.col("keys").isNotNull(), stays)))
    new = {"text": F.when(F.col("keys").isNull(), F.col("text")).otherwise(F.array_join("stays", "\n")),
           "n_lines": F.size(split).cast("long"),
           "n_dropped": F.when(F.col("keys").isNull(), 0).otherwise(F.size(split) - F.size("stays")).cast("long")}
    names = [c for c in docs.columns if c not in ("n_lines", "n_dropped")] + ["n_lines", "n_dropped"]
    return out.select(*[new[c].alias(c) if c in new else F.col("document").getField(c).alias(c) for c in names])
