"""Join documents whose shingle sets are alike, filtering by several token orders.

Two sets as alike as asked must share a token among the first few of each,
whatever the order of all tokens. Rare tokens come first in every order, and
the orders differ among equally rare ones. Pairs come from the first order and
must share a first token under all others too. That is decided from short
profiles, so only the texts of pairs that pass every order are moved and compared.

Equal sets are joined at once. Groups of near copies are first linked to one of
their members, then along the fewest pairs of similar shapes that may join the
rest. Only pairs that no chain of links connects by then are all listed, so a
group of thousands doesn't expand into all its pairs, and no link that would
join two components is missed. Those pairs are listed block by block,
and only where the two sets' shapes (how many tokens fall into each of a few
slots) allow them to be alike.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm import spans as sp
from ledgerlens.llm import textarrays as ta
from ledgerlens.llm.staging import saved, saved_by_key

ORDERS = 3
SLOTS = 1 << 18
SLOT_PARTS = 64
SHAPE = 256
# Documents of one token that are compared at once; more are compared block by block.
BLOCK = 2048
FILTER_BITS = 1 << 20
# Documents of one token from which on the fewest joining pairs are tried first.
MANY = 32

PROFILE = "doc_id long, fine binary, " + ", ".join(f"first_{order} binary" for order in range(1, ORDERS))


def shingles(data: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Owner and key of every shingle of lower-cased words; a short text is one shingle."""
    data = ta.LOWER[data]
    starts, ends, owner = ta.words(data, bounds)
    sums = ta.running(ta.spans(ta.byte_prefix(data), starts, ends))
    at = np.flatnonzero(owner[: max(0, len(owner) - size + 1)] == owner[size - 1:])
    counts = np.bincount(owner, minlength=len(bounds) - 1)
    short = np.flatnonzero((counts > 0) & (counts < size))
    first = np.searchsorted(owner, short)
    begins, stops = np.concatenate([at, first]), np.concatenate([at + size, first + counts[short]])
    return owner[begins], ta.spans(sums, begins, stops)


def _sets(owner: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Without repeats, sorted by owner and key."""
    order = np.lexsort((keys, owner))
    owner, keys = owner[order], keys[order]
    new = np.append(True, (owner[1:] != owner[:-1]) | (keys[1:] != keys[:-1]))[: len(keys)]
    return owner[new], keys[new]


def slot_weights(texts: DataFrame, size: int) -> np.ndarray:
    """How common the shingles of each slot are: 0 for the average or less, one more per doubling."""

    def count(batches):
        total = np.zeros(SLOTS, np.int64)
        for batch in batches:
            offsets, data = ta.text_bytes(batch.column("text"))
            for a, b in ta.slices(offsets):
                _, keys = shingles(data[offsets[a]: offsets[b]], offsets[a: b + 1] - offsets[a], size)
                total += np.bincount((keys % np.uint64(SLOTS)).astype(np.int64), minlength=SLOTS)
        yield sp.batch([(i, ta.planes(x, 8)) for i, x in enumerate(np.split(total, SLOT_PARTS))], "part int, counts binary")

    def add(batches):
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts").to_pylist()):
                total[part] = total.get(part, 0) + ta.from_planes(counts, 8).astype(np.int64)
        yield sp.batch([(p, c.tobytes()) for p, c in total.items()], "part int, counts binary")

    counts = np.zeros((SLOT_PARTS, SLOTS // SLOT_PARTS), np.int64)
    # SLOTS numbers, whatever the size of the corpus
    for r in (texts.select("text").mapInArrow(count, "part int, counts binary").repartition("part")
              .mapInArrow(add, "part int, counts binary").collect()):
        counts[r["part"]] = np.frombuffer(r["counts"], np.int64)
    return np.clip(np.log2(np.maximum(counts.reshape(-1) / max(1.0, counts.mean()), 1)), 0, 15).astype(np.uint8)


def first_tokens(owner: np.ndarray, keys: np.ndarray, n: int, weights: np.ndarray, order: int,
                 percent: int) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of each of n sets come first under one global order, and those tokens.

    So many of a set's tokens can be missing from a set that is alike, and one more.
    """
    counts = np.bincount(owner, minlength=n)
    first = np.where(counts > 0, counts - (percent * counts + 99) // 100 + 1, 0)
    common = weights[(keys % np.uint64(SLOTS)).astype(np.int64)].astype(np.uint64) << np.uint64(59)
    tokens = common | (ta.mixed(keys + np.uint64(10 + order)) >> np.uint64(5))
    tokens = tokens[np.lexsort((tokens, owner))]
    begins = np.cumsum(counts) - counts
    return first, tokens[np.arange(len(tokens)) - begins[owner] < first[owner]]


def described(texts: DataFrame, weights: np.ndarray, size: int, percent: int) -> DataFrame:
    """Per document: number of shingles, two keys and the shape of the whole set, its first tokens."""

    def run(batches):
        for batch in batches:
            offsets, data = ta.text_bytes(batch.column("text"))
            for a, b in ta.slices(offsets):
                n = b - a
                owner, keys = _sets(*shingles(data[offsets[a]: offsets[b]], offsets[a: b + 1] - offsets[a], size))
                counts = np.bincount(owner, minlength=n)
                ends, whole = np.append(0, np.cumsum(counts)), []
                for salt in (1, 2):
                    sums = np.append(np.uint64(0), np.cumsum(ta.mixed(keys + np.uint64(salt))))
                    whole.append((sums[ends[1:]] - sums[ends[:-1]]).view(np.int64))
                slots = owner * SHAPE + (keys >> np.uint64(20) & np.uint64(SHAPE - 1)).astype(np.int64)
                shape = np.minimum(np.bincount(slots, minlength=n * SHAPE), 255).astype(np.uint8).reshape(n, SHAPE)
                first, tokens = first_tokens(owner, keys, n, weights, 0, percent)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(a, n), pa.array(counts, pa.int64()), *map(pa.array, whole),
                     pa.array([x.tobytes() for x in shape], pa.binary()),
                     pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(first)), pa.int32()),
                                              pa.array(tokens.view(np.int64)))],
                    names=["doc_id", "n_shingles", "set_key", "set_check", "shape", "first"])

    return texts.mapInArrow(run, "doc_id long, n_shingles long, set_key long, set_check long, shape binary, "
                                 "first array<long>")


def difference(shape: np.ndarray, other: np.ndarray, total: np.ndarray) -> np.ndarray:
    """By how much the shapes of two sets of ``total`` tokens together differ, as a part of that total."""
    return np.abs(shape.astype(np.int16) - other).sum(1) / total


def may_link(unlike: np.ndarray, percent: int) -> np.ndarray:
    """Whether two sets can be alike: their shapes differ by no more than they may."""
    return unlike <= (100 - percent) / (100 + percent) + 1e-9


def spanning_pairs(shape: np.ndarray, n: np.ndarray, component: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Places of the pairs with the most similar shapes that join as many components as may link.

    A tree grows by the set nearest to it; one that can't link to it starts the next tree.
    """
    left, mate, least, pairs = np.arange(len(n)), np.full(len(n), -1), np.full(len(n), np.inf), []
    while len(left):
        at = least[left].argmin()
        i = left[at]
        if 0 <= least[i] < np.inf:
            pairs.append((i, mate[i]))
        left = np.delete(left, at)
        unlike = difference(shape[left], shape[i], n[left] + n[i])
        unlike[component[left] == component[i]] = -1  # joined before
        closer = may_link(unlike, percent) & (unlike < least[left])
        least[left[closer]], mate[left[closer]] = unlike[closer], i
    return pairs


def cross_pairs(members: DataFrame, shapes: DataFrame, percent: int, forest: bool = False) -> DataFrame:
    """Pairs (a, b) of a token's documents in different components whose shapes allow a link.

    ``members``: token, doc_id, component and the token's number of documents, ``n``.
    ``shapes``: doc_id, n_shingles and shape. A token with many documents is split
    into blocks, and every two blocks meet once. With ``forest``, only the pairs that
    may join all of them, fewer than documents.
    """
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    # shapes are far larger than the rest of a row, so they join last and move once
    dealt = (members.withColumn("own", F.pmod(F.xxhash64("doc_id"), blocks).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .select("token", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                     "own", "doc_id", "component").join(shapes, "doc_id"))
    group = ["token", "low", "high"]

    def compare(table: pa.Table) -> pa.RecordBatch | None:
        ids, component, n, own = (table.column(c).to_numpy() for c in ("doc_id", "component", "n_shingles", "own"))
        if (component == component[0]).all():
            return None
        shape = np.frombuffer(b"".join(table.column("shape").to_pylist()), np.uint8).reshape(-1, SHAPE)
        inner = table.column("low")[0].as_py() == table.column("high")[0].as_py()
        if forest:
            found = [(ids[i], ids[j]) for i, j in spanning_pairs(shape, n, component, percent)]
        else:
            found = []
            for i in range(len(ids) - 1):
                later = np.arange(i + 1, len(ids))
                later = later[(component[later] != component[i]) & (inner | (own[later] != own[i]))]
                near = later[may_link(difference(shape[later], shape[i], n[later] + n[i]), percent)]
                found += [(ids[i], ids[j]) for j in near]
        return sp.batch([(int(min(pair)), int(max(pair))) for pair in found], "a long, b long")

    def run(batches):
        """Rows come sorted by group; the last group of a batch may go on in the next."""
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if rest is None else pa.concat_tables([rest, table])
            marks = np.stack([table.column(c).to_numpy() for c in group])
            heads = np.append(0, np.flatnonzero((marks[:, 1:] != marks[:, :-1]).any(0)) + 1)
            for a, b in zip(heads[:-1], heads[1:]):
                if b - a > 1 and (pairs := compare(table.slice(a, b - a))) is not None:
                    yield pairs
            rest = table.slice(heads[-1])
        if rest is not None and len(rest) > 1 and (pairs := compare(rest)) is not None:
            yield pairs

    return dealt.repartition(*group).sortWithinPartitions(*group).mapInArrow(run, "a long, b long")


class IdFilter:
    """Picks out the given doc_ids and few others. One bit for each remainder of a doc_id, so its size is fixed."""

    def __init__(self, ids: DataFrame):
        bits = np.zeros(FILTER_BITS, bool)
        # at most FILTER_BITS numbers
        bits[[r[0] for r in ids.select(F.pmod("doc_id", F.lit(FILTER_BITS))).distinct().collect()]] = True
        self.packed = np.packbits(bits)

    def __call__(self, ids: np.ndarray) -> np.ndarray:
        slot = ids % FILTER_BITS
        return (self.packed[slot >> 3] >> (7 - (slot & 7)) & 1).astype(bool)


def profiles(texts: DataFrame, among: IdFilter, weights: np.ndarray, size: int, percent: int) -> DataFrame:
    """What pairs of these documents are filtered by before any text moves, a fraction of the text's size.

    Per document: its first tokens under each further order (32 bits of each),
    and a shape with about as many slots as it has tokens.
    """

    def run(batches):
        for batch in batches:
            batch = batch.filter(pa.array(among(batch.column("doc_id").fill_null(0).to_numpy())))
            offsets, data = ta.text_bytes(batch.column("text"))
            ids = batch.column("doc_id").to_pylist()
            for a, b in ta.slices(offsets):
                owner, keys = _sets(*shingles(data[offsets[a]: offsets[b]], offsets[a: b + 1] - offsets[a], size))
                tokens = np.split(keys, np.searchsorted(owner, np.arange(1, b - a)))
                firsts = []
                for order in range(1, ORDERS):
                    counts, first = first_tokens(owner, keys, b - a, weights, order, percent)
                    firsts.append(np.split(first.astype(np.uint32), np.cumsum(counts)[:-1]))
                rows = []
                for i, own in enumerate(tokens):
                    slots = max(SHAPE, 1 << len(own).bit_length())
                    shape = np.bincount((own >> np.uint64(20)).astype(np.int64) & (slots - 1), minlength=slots)
                    rows.append((ids[a + i], np.minimum(shape, 255).astype(np.uint8).tobytes(),
                                 *(f[i].tobytes() for f in firsts)))
                yield sp.batch(rows, PROFILE)

    return texts.mapInArrow(run, PROFILE)


def pass_all_orders(pairs: DataFrame, found: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) that share a first token under every further order, and whose fine shapes allow a link.

    ``pairs`` also has the sizes of both sets, ``n_a`` and ``n_b``.
    """
    fields = [f.split()[0] for f in PROFILE.split(", ")][1:]
    side = lambda s: found.select(F.col("doc_id").alias(s), *[F.col(f).alias(f"{f}_{s}") for f in fields])

    def alike(r: dict) -> bool:
        one, two = (np.frombuffer(r[f"fine_{s}"], np.uint8).astype(np.int64) for s in "ab")
        # slots go by a token's last bits, so the finer shape folds onto the coarser one
        slots = min(len(one), len(two))
        apart = np.abs(one.reshape(-1, slots).sum(0) - two.reshape(-1, slots).sum(0))
        # what a slot holds beyond 255 isn't known
        apart[(one.reshape(-1, slots).max(0) == 255) | (two.reshape(-1, slots).max(0) == 255)] = 0
        return (100 + percent) * int(apart.sum()) <= (100 - percent) * (r["n_a"] + r["n_b"]) and all(
            len(np.intersect1d(*(np.frombuffer(r[f"{f}_{s}"], np.uint32) for s in "ab"))) for f in fields[1:])

    def run(batches):
        for batch in batches:
            for part in range(0, len(batch), 64):
                rows = batch.slice(part, 64)
                yield rows.select(["a", "b"]).filter(pa.array([alike(r) for r in rows.to_pylist()], pa.bool_()))

    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(run, "a long, b long")


def verified(pairs: DataFrame, sets: DataFrame, texts: DataFrame, weights: np.ndarray, size: int,
             percent: int) -> DataFrame:
    """Pairs (a, b) that pass the filters of all orders, and whose whole sets are alike enough."""
    side = lambda s: sets.select(F.col("doc_id").alias(s), F.col("n_shingles").alias(f"n_{s}"),
                                 F.col("shape").alias(f"shape_{s}"))
    ends = lambda of: of.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()

    def able(batches):
        for batch in batches:
            shapes = [np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, SHAPE)
                      for c in ("shape_a", "shape_b")]
            total = batch.column("n_a").to_numpy() + batch.column("n_b").to_numpy()
            yield batch.select(["a", "b", "n_a", "n_b"]).filter(pa.array(may_link(difference(*shapes, total), percent)))

    near = saved(pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(able, "a long, b long, n_a long, n_b long"),
                 "candidate-pairs")
    if near.isEmpty():
        return near.select("a", "b")
    asked = ends(near)
    found = (profiles(texts, IdFilter(asked), weights, size, percent).join(asked, "doc_id", "left_semi")
             .dropDuplicates(["doc_id"]))
    near = saved(pass_all_orders(near, saved(found, "profiles"), percent), "filtered-pairs")
    if near.isEmpty():
        return near
    asked = ends(near)
    among = IdFilter(asked)
    may_be_asked = F.pandas_udf(lambda ids: pd.Series(among(ids.to_numpy())), "boolean")
    buckets = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # most other texts stay where they are; the join makes the choice exact
    texts = saved_by_key(texts.where("doc_id IS NOT NULL").where(may_be_asked("doc_id"))
                         .join(asked, "doc_id", "left_semi").dropDuplicates(["doc_id"]), ["doc_id"], buckets)
    both = (near.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b"))

    def compare(batches):
        for whole in batches:
            for begin in range(0, len(whole), 256):
                batch = whole.slice(begin, 256)
                n, pair = len(batch), []
                for column in ("text_a", "text_b"):
                    offsets, data = ta.text_bytes(batch.column(column))
                    pair.append(_sets(*shingles(data[offsets[0]: offsets[-1]], offsets - offsets[0], size)))
                owner, keys = (np.concatenate(x) for x in zip(*pair))
                union = np.bincount(_sets(owner, keys)[0], minlength=n)
                common = np.bincount(owner, minlength=n) - union
                yield batch.select(["a", "b"]).filter(pa.array(100 * common >= percent * union))

    return both.mapInArrow(compare, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """doc_id and the smallest doc_id reachable from it, for every document with a link."""
    both = saved(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(),
                 "links")
    found = saved(both.groupBy(F.col("a").alias("doc_id")).agg(F.least(F.min("b"), F.min("a")).alias("component")),
                  "components")
    while True:
        near = (both.join(found, both["b"] == found["doc_id"]).groupBy("a").agg(F.min("component").alias("near")))
        step = found.join(near, found["doc_id"] == near["a"]).select(
            "doc_id", "component", F.least("component", "near").alias("next"))
        # and on to where the component's own name leads
        jump = found.select(F.col("doc_id").alias("next"), F.col("component").alias("beyond"))
        step = saved(step.join(jump, "next").select("doc_id", F.col("component").alias("was"),
                                                    F.least("next", "beyond").alias("component")), "components")
        found = step.select("doc_id", "component")
        if step.where("was <> component").isEmpty():
            return found


def similar_documents(docs: DataFrame, size: int = 4, percent: int = 85) -> DataFrame:
    """Components of documents linked by a Jaccard similarity of ``percent`` or more.

    A document's set: its distinct ``size``-word shingles, A-Z in lower case,
    words parted by ASCII white space; a shorter text is one shingle. Returns
    doc_id, ``n_shingles`` and ``component_id``, the smallest doc_id reachable
    by links. Null and empty texts have no shingles and no links. Rows that
    repeat a doc_id come out once per row, in one component.
    """
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    weights = slot_weights(texts, size)
    sets = saved(described(texts, weights, size, percent), "shingle-sets")
    same = ["n_shingles", "set_key", "set_check"]
    # one document stands for all with an equal set
    single = saved(sets.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("doc_id")), "distinct-sets")
    tokens = (sets.select("doc_id", "n_shingles", "first").join(single.select("doc_id"), "doc_id", "left_semi")
              .select("doc_id", "n_shingles", F.explode("first").alias("token")))
    # counted where they meet, so that they move once
    tokens = saved(tokens.withColumn("n", F.count("*").over(Window.partitionBy("token"))).where("n > 1").drop("n"),
                   "shared-tokens")
    shapes = saved_by_key(sets.select("doc_id", "n_shingles", "shape").join(single.select("doc_id"), "doc_id", "left_semi")
                          .dropDuplicates(["doc_id"]), ["doc_id"], buckets)

    links, found = None, None
    for step in ("first", "forest", "all"):
        grouped = tokens.withColumn("component", F.col("doc_id")) if found is None else tokens.join(
            found, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
        # tokens that still meet in different components
        open_ = (grouped.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                              F.min(F.struct("doc_id", "n_shingles")).alias("hub"),
                                              F.count("*").alias("n")).where("low < high"))
        if step == "first":
            # sets of too different sizes can't be alike, so their shapes needn't move
            sizes = [F.col("n_shingles"), F.col("hub.n_shingles")]
            able = (F.col("doc_id") != F.col("hub.doc_id")) & (100 * F.least(*sizes) >= percent * F.greatest(*sizes))
            pairs = grouped.join(open_.drop("n"), "token").where(able).select(
                F.least("doc_id", "hub.doc_id").alias("a"), F.greatest("doc_id", "hub.doc_id").alias("b"))
        else:
            if step == "forest":
                # few documents have few pairs, which the last step lists
                open_ = open_.where(F.col("n") > MANY)
            members = grouped.drop("n_shingles").join(open_.select("token", "n"), "token")
            pairs = cross_pairs(members, shapes, percent, forest=step == "forest")
        new = saved(verified(pairs.distinct(), shapes, texts, weights, size, percent), "verified-links")
        if found is not None and new.isEmpty():
            continue
        links = new if links is None else links.unionByName(new)
        found = components(links)

    component = single.join(found, "doc_id", "left").select(*same, F.coalesce("component", "doc_id").alias("component"))
    return (sets.select("doc_id", *same).join(component, same, "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))
