"""Group spelling variants: which words differ by a single edit, and which form each of them leads to.

Two words are one inserted, deleted or replaced code point apart exactly when
their common prefix and common suffix together reach the longer length minus
one. So the edit leaves two thirds of the longer word intact: its beginning,
its end, or something of both. Words are dealt into blocks by each of these
parts, and only words of one block are compared, tile by tile, as matrices of
code points. Blocks with very many words are split, and every two parts meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.staging import saved

LETTERS = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Words on each side of a tile, and tiles compared at once.
TILE = 32
TILES = 1024
# Words of one block that one task compares; more are split into parts.
PART = 4096
# Code points in one pair of matrices.
CELLS = 1 << 22

BEGIN, BOTH, END = 0, 1, 2
GROUP = ["block", "low", "high"]
NEAR = "word string, near string, near_n long"


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case, and nothing else changed."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def letter_runs(docs: DataFrame) -> DataFrame:
    """doc_id and ``word``: every maximal run of letters of every text, A-Z in lower case. A null text has none."""
    runs = F.explode(F.regexp_extract_all(F.col("text").cast("string"), F.lit(LETTERS), F.lit(0)))
    return docs.select("doc_id", runs.alias("run")).select("doc_id", lower_ascii(F.col("run")).alias("word"))


def parts_kept(longer: Column | int) -> tuple[Column | int, Column | int]:
    """Prefix lengths (a, b) that tell the three places of an edit apart, for the longer word's length.

    With a common prefix of a or more the beginning is intact, with b or more
    the beginning up to b and the end after a, and else the end after b.
    """
    if isinstance(longer, Column):
        return F.floor(longer * 2 / 3).cast("int"), F.floor((longer + 1) / 3).cast("int")
    return longer * 2 // 3, (longer + 1) // 3


def in_blocks(words: DataFrame) -> DataFrame:
    """Each word once for every block in which a word one edit away may stand."""
    size = F.char_length("word")
    places = F.array(*[F.struct((size + more).alias("longer"), F.lit(place).alias("place"))
                       for more in (0, 1) for place in (BEGIN, BOTH, END)])
    a, b = parts_kept(F.col("at.longer"))
    start = lambda n: F.substring("word", F.lit(1), n)
    end = lambda n: F.when(n > 0, F.substring("word", -n, n)).otherwise("")
    kept = (F.when(F.col("at.place") == BEGIN, start(a))
            .when(F.col("at.place") == BOTH, F.concat(start(b), F.lit(" "), end(F.col("at.longer") - a)))
            .otherwise(end(F.col("at.longer") - b)))
    rows = words.select("word", "n", F.explode(places).alias("at")).select(
        "word", "n", "at.longer", "at.place", F.xxhash64("at.longer", "at.place", kept).alias("block"))
    rows = saved(rows, "word-blocks")
    sizes = rows.groupBy("block").agg(F.count("*").alias("words"))
    large = sizes.where(F.col("words") > PART).select("block", F.ceil(F.col("words") / PART).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")
    split = (rows.join(large, "block").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select(*rows.columns, "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))
    alone = sizes.where((F.col("words") > 1) & (F.col("words") <= PART)).select("block")
    whole = rows.join(alone, "block", "left_semi").select(
        *rows.columns, *[F.lit(0).alias(c) for c in ("own", "low", "high")])
    return whole.unionByName(split)


def code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lengths, and the words as rows of code points, read forwards and backwards, with zeros after them."""
    lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    points = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le", "surrogatepass"), np.uint32)
    points = points.astype(np.min_scalar_type(int(points.max(initial=0)) + 1)) + 1
    forwards = np.zeros((len(lengths), int(lengths.max(initial=0)) + 1), points.dtype)
    row, at = np.repeat(np.arange(len(lengths)), lengths), np.arange(len(points))
    at -= np.repeat(np.cumsum(lengths) - lengths, lengths)
    forwards[row, at] = points
    backwards = np.zeros_like(forwards)
    backwards[row, lengths[row] - 1 - at] = points
    return lengths, forwards, backwards


def tile_pairs(group: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (i, j), i < j, of all pairs within one group of sorted numbers, tile pair by tile pair."""
    tiles = -(-len(group) // TILE)
    padded = np.full(tiles * TILE, -1, np.int64)
    padded[: len(group)] = group
    grid = padded.reshape(tiles, TILE)
    last = group[np.minimum(np.arange(1, tiles + 1) * TILE, len(group)) - 1]
    for apart in range(tiles):
        left = np.flatnonzero(last[: tiles - apart] == grid[apart:, 0]) if apart else np.arange(tiles)
        if not len(left):
            return
        for some in np.split(left, range(TILES, len(left), TILES)):
            same = (grid[some][:, :, None] == grid[some + apart][:, None, :]) & (grid[some] >= 0)[:, :, None]
            tile, i, j = np.nonzero(same if apart else same & np.triu(np.ones((TILE, TILE), bool), 1))
            yield some[tile] * TILE + i, (some[tile] + apart) * TILE + j


def single_edits(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    """Both directions of every pair of words of one block that are a single edit apart, each pair in one block only."""
    words, counts = rows.column("word").combine_chunks(), rows.column("n").to_numpy()
    longer, place, own, low, high = (rows.column(c).to_numpy() for c in ("longer", "place", "own", "low", "high"))
    marks = np.stack([rows.column(c).to_numpy() for c in GROUP])
    group = np.append(0, np.cumsum((marks[:, 1:] != marks[:, :-1]).any(0)))
    lengths, forwards, backwards = code_points(words)
    step = max(1, CELLS // forwards.shape[1])
    for i, j in tile_pairs(group):
        # parts of a split block meet others here, and themselves where both are the same part
        keep = ((own[i] != own[j]) | (low[i] == high[i])) & (np.maximum(lengths[i], lengths[j]) == longer[i])
        i, j = i[keep & (longer[i] == longer[j]) & (place[i] == place[j])], j[keep & (longer[i] == longer[j]) & (place[i] == place[j])]
        for at in range(0, len(i), step):
            one, two = i[at: at + step], j[at: at + step]
            prefix = (forwards[one] == forwards[two]).argmin(1)
            suffix = (backwards[one] == backwards[two]).argmin(1)
            a, b = parts_kept(longer[one])
            found = (prefix + suffix >= longer[one] - 1) & (
                place[one] == np.where(prefix >= a, BEGIN, np.where(prefix >= b, BOTH, END)))
            one, two = one[found], two[found]
            if len(one):
                here, there = np.append(one, two), np.append(two, one)
                yield pa.RecordBatch.from_arrays([words.take(pa.array(here)), words.take(pa.array(there)),
                                                  pa.array(counts[there])], names=["word", "near", "near_n"])


def near_words(words: DataFrame) -> DataFrame:
    """Word, near word and its count for all pairs of distinct words (``word``, ``n``) one edit apart."""

    def run(batches):
        """Rows come sorted by group; the last group of a batch may go on in the next."""
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if rest is None else pa.concat_tables([rest, table])
            marks = np.stack([table.column(c).to_numpy() for c in GROUP])
            heads = np.flatnonzero((marks[:, 1:] != marks[:, :-1]).any(0))
            cut = int(heads[-1]) + 1 if len(heads) else 0
            if cut:
                yield from single_edits(table.slice(0, cut))
            rest = table.slice(cut)
        if rest is not None and len(rest) > 1:
            yield from single_edits(rest)

    return in_blocks(words).repartition(*GROUP).sortWithinPartitions(*GROUP).mapInArrow(run, NEAR)


def last_forms(forms: DataFrame) -> DataFrame:
    """word and ``root``, the end of its chain of forms; every round halves the steps that are left."""
    found = saved(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        ahead = found.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        step = saved(found.join(ahead, "root", "left"), "spelling-roots")
        found = step.select("word", F.coalesce("beyond", "root").alias("root"))
        if step.where("beyond IS NOT NULL").isEmpty():
            return found


def spelling_variants(occurrences: DataFrame, min_length: int = 5, min_count: int = 3, times: int = 2) -> DataFrame:
    """The form that each word is a variant of, from one row per occurrence (column ``word``).

    Takes the distinct words of at least ``min_length`` code points and
    ``min_count`` occurrences. A word's ``form`` is the most frequent word one
    edit away (of equals the first in code-point order), if that occurs at least
    ``times`` as often; ``root`` follows the forms to the last. Returns word,
    form, root, ``n``, ``n_near`` (words one edit away) and ``form_n``. Null
    words are left out; other columns are ignored; an empty table gives none.
    """
    words = (occurrences.select(F.col("word").cast("string")).where(F.char_length("word") >= min_length)
             .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count))
    words = saved(words, "words")
    first = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), first.alias("best"))
    is_form = -F.col("best.order") >= times * F.col("n")
    words = saved(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.near")).alias("form"),
        F.when(is_form, -F.col("best.order")).alias("form_n")), "word-forms")
    roots = last_forms(words.where("form IS NOT NULL"))
    return words.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
