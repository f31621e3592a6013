"""Quality rules whose limits follow each language and source.

Every document is measured once. The measures go into mergeable quantile
sketches: counts over bins that grow by a fixed ratio, so sketches of any two
parts of the corpus add up, and the answer does not depend on how rows were
spread. Each (language, source) gets its own limits from its sketch. They stay
near those of its language, and these near those of the whole corpus, so a
source or language full of junk can't make junk its norm. A thin group takes
the limits of its language, then of the corpus. The limits are joined back to
the documents and decide who stays.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm import textarrays as ta
from ledgerlens.session import scratch_path

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_stutter")
SYMBOLS = b"#*$%&|<>"
# ratio of neighbouring bin edges: a quantile is off by less than 2 %
GROWTH = 1.02
MIN_ROWS = 100
# A limit lies this many inter-quantile distances (lower quartile to median)
# above the median: junk lies high, so the lower half tells what is usual.
SPREAD = 24.0
# A ratio that is zero in most texts has no such distance. So a limit also leaves
# room for a few occurrences in a short text of the group (lower quartile of its
# words): eight symbols, five repeated lines, three runs of eight words that stand
# twice, eight words in capitals, eight repeats of the word before, eight words of
# 40 characters. Where texts differ, the distance is larger and sets the limit.
ALLOWED = {"symbol_share": 8, "dup_line_share": 50, "repeat_share": 48,
           "upper_share": 8, "stutter_share": 8, "word_length": 320}
# A source's limits differ from its language's by this factor at most, and a language's from the corpus's.
NEAR = 1.5
# Word length depends on the script, so here a language is its own measure.
BY_LANGUAGE = ("word_length",)

_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_UPPER = np.isin(np.arange(256), list(range(65, 91)))


def _measure(data: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    """The measures of each text of one slice."""
    n = len(bounds) - 1

    def per_text(mask: np.ndarray) -> np.ndarray:
        total = np.zeros(len(data) + 1, np.int64)
        np.cumsum(mask, out=total[1:])
        return total[bounds[1:]] - total[bounds[:-1]]

    starts, ends, owner = ta.words(data, bounds)
    prefix = ta.byte_prefix(data)
    word_keys = ta.spans(prefix, starts, ends)
    at, marks = ta.windows(word_keys, owner, 8)
    _, group, size = np.unique(marks ^ ta.mixed(owner[at].astype(np.uint64) + np.uint64(1)),
                               return_inverse=True, return_counts=True)
    twice = at[size[group] > 1]
    repeated = ta.covered(twice, twice + 8, len(starts))

    # lines with a word: the text's start, or just after a line feed
    feeds = np.flatnonzero(data == 10)
    line_starts = np.unique(np.concatenate([bounds[:-1], feeds + 1]))
    line_starts = line_starts[line_starts < len(data)]
    line_owner = np.searchsorted(bounds, line_starts, "right") - 1
    next_feed = np.append(feeds, len(data))[np.searchsorted(feeds, line_starts)]
    line_ends = np.minimum(next_feed, bounds[line_owner + 1])
    has_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends, line_owner = line_starts[has_word], line_ends[has_word], line_owner[has_word]
    keys = ta.spans(prefix, line_starts, line_ends) ^ ta.mixed(line_owner.astype(np.uint64) + np.uint64(1))
    later = np.ones(len(keys), bool)
    later[np.unique(keys, return_index=True)[1]] = False

    count = lambda who, which=None: np.bincount(who if which is None else who[which], minlength=n)
    return {
        "n_words": count(owner),
        "word_chars": per_text(~ta.SPACES[data] & ((data & 0xC0) != 0x80)),
        "n_symbols": per_text(_SYMBOL[data]),
        "n_dup_lines": count(line_owner, later),
        "n_repeat_words": count(owner, repeated),
        "n_upper": per_text(_UPPER[data]),
        "n_stutter": count(owner[1:], (word_keys[1:] == word_keys[:-1]) & (owner[1:] == owner[:-1])),
    }


def measure(docs: DataFrame, beside: Sequence[str] = ()) -> DataFrame:
    """doc_id, lang, source and MEASURES of every whole text.

    Words are runs without ASCII white space. ``word_chars``: code points in
    words. ``n_symbols``: characters of ``#*$%&|<>``. ``n_dup_lines``: lines
    with a word that equal an earlier line of the text. ``n_repeat_words``:
    words in 8-word windows that occur twice or more in the text. ``n_upper``:
    letters A-Z. ``n_stutter``: words equal to the word before. A null or empty
    text has zeros everywhere. The columns named in ``beside`` are passed along.
    """
    first = {"doc_id": "long", "lang": "string", "source": "string", "text": "string"}
    keyed = docs.select(*[F.col(c).cast(kind) for c, kind in first.items()], *[c for c in beside if c not in first])
    keys = ["doc_id", "lang", "source", *beside]
    schema = T.StructType([T.StructField(c, keyed.schema[c].dataType) for c in keys]
                          + [T.StructField(m, T.LongType()) for m in MEASURES])

    def run(batches):
        for batch in batches:
            offsets, data = ta.text_bytes(batch.column("text"))
            for a, b in ta.slices(offsets):
                found = _measure(data[offsets[a]: offsets[b]], offsets[a: b + 1] - offsets[a])
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(a, b - a) for c in keys), *(pa.array(found[m], pa.int64()) for m in MEASURES)],
                    names=[*keys, *MEASURES])

    return keyed.mapInArrow(run, schema)


def shares(measured: DataFrame) -> DataFrame:
    """Add the ratios that the limits apply to; higher means worse."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    chars = F.greatest(F.col("word_chars"), F.lit(1))
    return (measured.withColumn("symbol_share", F.col("n_symbols") / words)
            .withColumn("dup_line_share", F.col("n_dup_lines") / words * 10)
            .withColumn("repeat_share", F.col("n_repeat_words") / words)
            .withColumn("stutter_share", F.col("n_stutter") / words)
            .withColumn("upper_share", F.col("n_upper") / chars)
            .withColumn("word_length", F.col("word_chars") / words))


def sketch(measured: DataFrame, keys: list[str]) -> DataFrame:
    """Mergeable quantile sketch of every ratio, and of the words, per key: rows per logarithmic bin.

    Sketches merge by adding the counts of equal bins. A group has a few
    hundred bins at most, however many rows it has.
    """
    long = (shares(measured).where("n_words > 0")
            .withColumn("n_words", F.col("n_words").cast("double"))
            .unpivot(list(keys), ["n_words", *ALLOWED], "measure", "value"))
    level = F.when(F.col("value") > 1e-4, F.ceil(F.log(F.col("value") / 1e-4) / float(np.log(GROWTH))))
    return (long.groupBy(*keys, "measure", F.coalesce(level, F.lit(0)).cast("int").alias("bin"))
            .agg(F.count("*").alias("rows")))


def limits(sketched: DataFrame, keys: list[str]) -> DataFrame:
    """Upper limit of each ratio per key, one column each, and the group's rows."""
    groups = [*keys, "measure"]
    upto = Window.partitionBy(*groups).orderBy("bin")
    merged = (sketched.groupBy(*groups, "bin").agg(F.sum("rows").alias("rows"))
              .withColumn("upto", F.sum("rows").over(upto))
              .withColumn("total", F.sum("rows").over(Window.partitionBy(*groups))))
    value = F.when(F.col("bin") > 0, F.lit(1e-4) * F.pow(F.lit(GROWTH), F.col("bin"))).otherwise(F.lit(0.0))
    quantile = lambda q: F.min(F.when(F.col("upto") >= q * F.col("total"), value))
    per = merged.groupBy(*groups).agg(quantile(0.25).alias("low"), quantile(0.5).alias("mid"),
                                      F.max("total").alias("total"))
    of = lambda m, value: F.max(F.when(F.col("measure") == m, value))
    usual = F.col("mid") + SPREAD * (F.col("mid") - F.col("low"))
    return per.groupBy(*keys).agg(
        *[F.greatest(of(m, usual), of(m, F.col("mid")) + few / of("n_words", F.col("low"))).alias(m)
          for m, few in ALLOWED.items()], F.max("total").alias("total"))


def near(limit: Column, wider: Column) -> Column:
    """A group's limit, held near that of the wider group; the wider one's where the group has none."""
    return F.when(limit.isNull(), wider).otherwise(F.least(F.greatest(limit, wider / NEAR), wider * NEAR))


def judge(docs: DataFrame, min_words: int = 20, max_repeat_percent: int = 30, beside: Sequence[str] = ()) -> DataFrame:
    """Measure every document and decide whether it stays.

    Returns doc_id, MEASURES, ``base_failed`` (fewer than ``min_words`` words,
    or more than ``max_repeat_percent`` percent of them repeated) and ``kept``
    (not failed, and no ratio beyond its group's limit). Null language or
    source form groups of their own. Repeated rows are judged one by one.

    The columns named in ``beside`` are passed along. Texts are then measured
    again once the limits are known, so that no row has to be found by a key.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "quality-measures")
    measure(docs).write.parquet(path)
    measured = spark.read.parquet(path)
    fine = sketch(measured, ["lang", "source"])
    sketch_path = scratch_path(spark, "quality-sketch")
    fine.write.parquet(sketch_path)
    fine = spark.read.parquet(sketch_path)

    judged = shares(measure(docs, beside) if beside else measured)
    for i, keys in enumerate((["lang", "source"], ["lang"], [])):
        own = limits(fine, keys).where(F.col("total") >= (MIN_ROWS if keys else 0)).drop("total")
        own = own.select(*[F.col(k).alias(f"{k}_{i}") for k in keys], *[F.col(m).alias(f"{m}_{i}") for m in ALLOWED])
        match = F.lit(True)
        for k in keys:
            match = match & F.col(k).eqNullSafe(F.col(f"{k}_{i}"))
        # a few numbers per language and source; the last has exactly one row. Whole rows stay where they are.
        judged = judged.join(F.broadcast(own) if beside or not keys else own, match, "left")
    beyond = F.lit(False)
    for m in ALLOWED:
        source, language, corpus = (F.col(f"{m}_{i}") for i in range(3))
        language = F.coalesce(language, corpus) if m in BY_LANGUAGE else near(language, corpus)
        # only a corpus without any words has no limits
        beyond = beyond | F.coalesce(F.col(m) > near(source, language), F.lit(False))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return judged.select("doc_id", *MEASURES, failed.alias("base_failed"), (~failed & ~beyond).alias("kept"), *beside)
