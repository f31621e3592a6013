"""Remove long byte strings that occur more than once, by external induced sorting.

Sorting every suffix of a large corpus is out of reach, so a sample is sorted
and the rest follows from it. In every window of the wanted length one suffix
is chosen: the one whose first bytes have the smallest fingerprint. Equal
windows choose the same place, so each shared string meets in the group of its
sampled suffix. Spark's shuffle, which spills to disk, is the priority queue
that carries the suffix tuples there.

1. Whole neighbourhoods (all windows that chose one suffix) that are equal are
   repeats as they are, and one of them stands for all.
2. Where a group holds different neighbourhoods, its sampled suffixes are
   sorted with their common-prefix lengths. The order of the suffixes that
   begin one, two, ... bytes earlier is induced step by step from that order
   and the bytes before, together with how much they share.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm import spans as sp
from ledgerlens.llm import textarrays as ta
from ledgerlens.session import scratch_path

# Fingerprints take about a hundred times the memory of the bytes they are made from, so few bytes are read at once.
SLICE = 1 << 18
# A long text is read in stretches, so memory doesn't follow its length.
STRETCH = 1 << 19
# Bytes of text whose sampled suffixes are compared before they travel.
COMPARED = 1 << 23
# Different neighbourhoods of one sampled suffix; beyond, each window goes to a group of its own.
GROUP = 20_000
TUPLES = ("task int, keys binary, wholes binary, known binary, docs binary, starts binary, counts binary, "
          "offsets binary, gone_docs binary, gone_starts binary, gone_counts binary")
FOUND = "bucket int, wanted int, keys binary, docs binary, starts binary, counts binary, offsets binary"
PIECES = "task int, keys binary, docs binary, starts binary, counts binary, offsets binary, bytes binary"
WIDTHS = {"keys": 8, "wholes": 8, "known": 1, "docs": 8, "starts": 4, "counts": 4, "offsets": 4,
          "gone_docs": 8, "gone_starts": 4, "gone_counts": 4}


def _stretches(column: pa.Array, size: int):
    """Bytes of whole texts, or of overlapping stretches of long ones: data, bounds, rows, first byte of each."""
    offsets, data = ta.text_bytes(column)
    for a, b in ta.slices(offsets, SLICE):
        if offsets[b] - offsets[a] <= STRETCH:
            yield data[offsets[a]: offsets[b]], offsets[a: b + 1] - offsets[a], np.arange(a, b), np.zeros(b - a, np.int64)
        else:
            for first in range(0, int(offsets[b] - offsets[a]), STRETCH):
                part = data[offsets[a] + first: min(offsets[a] + first + STRETCH + size - 1, offsets[b])]
                yield part, np.array([0, len(part)]), np.array([a]), np.array([first])


def least(keys: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each run of ``width`` keys, by minima from the borders of fixed blocks."""
    n = len(keys)
    padded = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:n] = keys
    blocks = padded.reshape(-1, width)
    after = np.minimum.accumulate(blocks, 1).reshape(-1)
    before = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].reshape(-1)
    return np.minimum(before[: n - width + 1], after[width - 1: n])


def sampled(data: np.ndarray, bounds: np.ndarray, size: int, gram: int):
    """The chosen suffixes: key, owner, position, first window, number of windows, whole neighbourhood's key."""
    nothing = np.zeros(0, np.int64)
    if len(data) < size:
        return nothing.astype(np.uint64), nothing, nothing, nothing, nothing, nothing.astype(np.uint64)
    prefix = ta.byte_prefix(data)
    at = np.arange(len(data) - gram + 1)
    grams = ta.spans(prefix, at, at + gram)
    ranked = (grams >> np.uint64(32) << np.uint64(32)) | at.astype(np.uint64)
    chosen = (least(ranked, size - gram + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    # windows that lie in one text
    lengths = np.diff(bounds)
    ends = np.repeat(bounds[1:], lengths)[: len(chosen)]
    windows = np.flatnonzero(np.arange(len(chosen)) + size <= ends)
    if not len(windows):
        return nothing.astype(np.uint64), nothing, nothing, nothing, nothing, nothing.astype(np.uint64)
    picks = chosen[windows]
    new = np.flatnonzero(np.append(True, (picks[1:] != picks[:-1]) | (np.diff(windows) > 1)))
    first, anchor, count = windows[new], picks[new], np.diff(np.append(new, len(windows)))
    whole = ta.spans(prefix, first, first + count - 1 + size)
    return grams[anchor], np.searchsorted(bounds, first, "right") - 1, anchor, first, count, whole


def _pack(columns: dict[str, np.ndarray], at: np.ndarray | slice) -> list[bytes]:
    return [ta.planes(values[at], WIDTHS[name]) for name, values in columns.items()]


def _gather(batches, names: list[str]) -> dict[str, np.ndarray] | None:
    """All packed rows of a task as one array per column."""
    rows = {n: [] for n in names}
    for batch in batches:
        for n in names:
            rows[n] += [ta.from_planes(x, WIDTHS[n]) for x in batch.column(n).to_pylist()]
    if not rows[names[0]]:
        return None
    return {n: np.concatenate(v).astype(np.uint64 if n in ("keys", "wholes") else np.int64) for n, v in rows.items()}


def _heads(*columns: np.ndarray) -> np.ndarray:
    """Where a new group begins in sorted columns."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], 0)
    return new


def _samples(column: pa.Array, ids: np.ndarray, size: int, gram: int, compared: int = COMPARED):
    """The sampled suffixes of an Arrow batch, those of about ``compared`` bytes of text at a time."""
    found, read = [], 0
    for data, bounds, rows, begins in _stretches(column, size):
        keys, owner, anchor, first, count, whole = sampled(data, bounds, size, gram)
        found.append({"keys": keys, "wholes": whole, "docs": ids[rows[owner]], "starts": first + (begins - bounds[:-1])[owner],
                      "counts": count, "offsets": anchor - first})
        read += len(data)
        if read >= compared:
            yield {n: np.concatenate([f[n] for f in found]) for n in found[0]}
            found, read = [], 0
    if found:
        yield {n: np.concatenate([f[n] for f in found]) for n in found[0]}


def _suffix_tuples(texts: DataFrame, size: int, gram: int, tasks: int) -> DataFrame:
    """Sampled suffixes of all texts, dealt by their first bytes.

    Of equal neighbourhoods that are compared here only one travels, marked as
    known to repeat; so a passage in a third of all texts fills no group.
    """

    def run(batches):
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for every in _samples(batch.column("text"), ids, size, gram):
                if not len(every["keys"]):
                    continue
                order = np.lexsort((every["wholes"], every["keys"]))
                every = {n: v[order] for n, v in every.items()}
                new = _heads(every["keys"], every["wholes"])
                group = np.cumsum(new) - 1
                repeats = np.bincount(group)[group] > 1
                every["known"] = repeats.astype(np.int64)
                sent = {n: every[n][new] for n in ("keys", "wholes", "known", "docs", "starts", "counts", "offsets")}
                gone = {f"gone_{n}": every[n][repeats] for n in ("docs", "starts", "counts")}
                task = (ta.mixed(every["keys"]) % np.uint64(tasks)).astype(np.int64)
                left = dict(sp.parts(task[repeats]))
                yield sp.batch([(t, *_pack(sent, at), *_pack(gone, left.get(t, slice(0, 0))))
                                for t, at in sp.parts(task[new])], TUPLES)

    return texts.mapInArrow(run, TUPLES)


def _whole_repeats(tuples: DataFrame, tasks: int, buckets: int, group_size: int) -> DataFrame:
    """Neighbourhoods that repeat as a whole (wanted = 0), and those whose bytes must be sorted (1, or 2 in a large group)."""
    names = ["keys", "wholes", "known", "docs", "starts", "counts", "offsets"]

    def run(batches):
        batches = list(batches)
        every = _gather(batches, names)
        if every is None:
            return
        order = np.lexsort((every["wholes"], every["keys"]))
        every = {n: v[order] for n, v in every.items()}
        new, new_key = _heads(every["keys"], every["wholes"]), _heads(every["keys"])
        group, key = np.cumsum(new) - 1, np.cumsum(new_key) - 1
        known = np.bincount(group, every["known"]) > 0
        repeats = (np.bincount(group) > 1) | known
        gone = _gather(batches, ["gone_docs", "gone_starts", "gone_counts"])
        fresh = repeats[group] & (every["known"] == 0)
        out = {"keys": np.zeros(fresh.sum() + len(gone["gone_docs"]), np.uint64)}
        out |= {n: np.concatenate([every[n][fresh], gone[f"gone_{n}"]]) for n in ("docs", "starts", "counts")}
        out["offsets"] = np.zeros(len(out["docs"]), np.int64)
        yield sp.batch([(b, 0, *_pack(out, at)) for b, at in sp.parts(out["docs"] % buckets)], FOUND)
        # one of each different neighbourhood, where some of them are still open
        kinds, is_open = np.bincount(key[new]), np.bincount(key[new], ~repeats) > 0
        ask = new & (kinds[key] > 1) & is_open[key]
        for wanted, chosen in ((1, ask & (kinds[key] <= group_size)), (2, ask & (kinds[key] > group_size))):
            out = {n: every[n][chosen] for n in ("keys", "docs", "starts", "counts", "offsets")}
            yield sp.batch([(b, wanted, *_pack(out, at)) for b, at in sp.parts(out["docs"] % buckets)], FOUND)

    return tuples.repartitionById(tasks, F.col("task")).mapInArrow(run, FOUND)


def _neighbourhoods(texts: DataFrame, asked: DataFrame, size: int, tasks: int, buckets: int) -> DataFrame:
    """The bytes of the neighbourhoods that must be sorted, dealt by their sampled suffix."""

    def run(table: pa.Table, wanted: pa.Table) -> pa.Table:
        if not len(wanted) or not len(table):
            return pa.Table.from_batches([sp.batch([], PIECES)])
        names = ["keys", "docs", "starts", "counts", "offsets"]
        small = wanted.filter(pc.equal(wanted.column("wanted"), 1)).to_batches()
        large = _gather(wanted.filter(pc.equal(wanted.column("wanted"), 2)).to_batches(), names)
        ids = table.column("doc_id").to_numpy()
        ids, rows = np.unique(ids, return_index=True)
        offsets, data = ta.text_bytes(table.column("text").combine_chunks())
        found = []
        if (every := _gather(small, names)) is not None:
            found.append(every)
        if large is not None:
            # every window by itself, keyed by all its bytes
            each = np.repeat(np.arange(len(large["keys"])), large["counts"])
            step = np.arange(len(each)) - np.repeat(np.cumsum(large["counts"]) - large["counts"], large["counts"])
            single = {n: v[each] for n, v in large.items()}
            single["starts"], single["offsets"] = single["starts"] + step, single["offsets"] - step
            single["counts"] = np.ones(len(each), np.int64)
            begins = offsets[rows[np.searchsorted(ids, single["docs"])]] + single["starts"]
            single["keys"] = np.array([_window_key(data[x: x + size]) for x in begins], np.uint64)
            found.append(single)
        every = {n: np.concatenate([f[n] for f in found]) for n in names}
        begins = offsets[rows[np.searchsorted(ids, every["docs"])]] + every["starts"]
        ends = begins + every["counts"] - 1 + size
        # a repeated doc_id with another text may be too short for the other's spans
        fits = ends <= offsets[rows[np.searchsorted(ids, every["docs"])] + 1]
        every, begins, ends = {n: v[fits] for n, v in every.items()}, begins[fits], ends[fits]
        task = (ta.mixed(every["keys"]) % np.uint64(tasks)).astype(np.int64)
        return pa.Table.from_batches([sp.batch([
            (t, *_pack(every, at), b"".join(data[x:y].tobytes() for x, y in zip(begins[at], ends[at])))
            for t, at in sp.parts(task)], PIECES)])

    with_bucket = texts.withColumn("bucket", F.pmod("doc_id", F.lit(buckets)).cast("int"))
    return with_bucket.groupBy("bucket").cogroup(asked.groupBy("bucket")).applyInArrow(run, PIECES)


def _window_key(window: np.ndarray) -> int:
    return int(ta.spans(ta.byte_prefix(window), np.array([0]), np.array([len(window)]))[0])


def _order(keys: np.ndarray, context: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort bytes within their groups: the order, and what each shares with the one before (-1: another group)."""
    rows = np.hstack([keys.astype(">u8").view(np.uint8).reshape(-1, 8), context])
    order = np.argsort(np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").reshape(-1))
    rows = rows[order]
    shared = np.full(len(rows), -1)
    differs = rows[1:] != rows[:-1]
    shared[1:] = np.where(differs.any(1), differs.argmax(1), rows.shape[1]) - 8
    return order, shared


def induced(keys: np.ndarray, counts: np.ndarray, offsets: np.ndarray, pieces: list[np.ndarray], size: int) -> np.ndarray:
    """Which windows of which neighbourhoods occur in another one as well.

    Row m, column t: the window that begins t bytes before m's sampled suffix.
    Suffixes are sorted by the bytes from the sampled place on; the order of
    those that begin t bytes earlier follows from it and from the order of the
    t bytes before. Two windows are equal if they share those t bytes and at
    least ``size`` - t after.
    """
    n, width = len(keys), int(offsets.max()) + 1
    after, before = np.zeros((n, size), np.uint8), np.zeros((n, width), np.uint8)
    for m, (piece, offset) in enumerate(zip(pieces, offsets)):
        rest = piece[offset: offset + size]
        after[m, : len(rest)] = rest
        before[m, :offset] = piece[:offset][::-1]
    order, shared = _order(keys, after)
    back_order, back_shared = _order(keys, before)
    least_step, result = offsets - counts + 1, np.zeros((n, width), bool)
    right, left = np.empty(n, np.int64), np.empty(n, np.int64)
    for t in range(width):
        live = np.flatnonzero((least_step <= t) & (t <= offsets))
        if len(live) < 2:
            continue
        right[order] = np.cumsum(shared < size - t)
        left[back_order] = np.cumsum(back_shared < t)
        _, group, members = np.unique(right[live] * (n + 1) + left[live], return_inverse=True, return_counts=True)
        result[live, t] = members[group] > 1
    return result


def _sorted_repeats(pieces: DataFrame, size: int, tasks: int, buckets: int, at_once: int = 16_384) -> DataFrame:
    names = ["keys", "docs", "starts", "counts", "offsets"]

    def run(batches):
        batches = list(batches)
        every = _gather(batches, names)
        if every is None:
            return
        data = np.frombuffer(b"".join(x for b in batches for x in b.column("bytes").to_pylist()), np.uint8)
        ends = np.cumsum(every["counts"] - 1 + size)
        order = np.argsort(every["keys"], kind="stable")
        heads = np.append(np.flatnonzero(_heads(every["keys"][order])), len(order))
        begin = 0
        while begin < len(order):
            # whole groups, as many as are sorted at once
            stop = heads[max(np.searchsorted(heads, begin + at_once, "right") - 1, np.searchsorted(heads, begin, "right"))]
            at = order[begin:stop]
            part = {n: v[at] for n, v in every.items()}
            same = induced(part["keys"], part["counts"], part["offsets"],
                           [data[e - c + 1 - size: e] for e, c in zip(ends[at], part["counts"])], size)
            # neighbouring windows as one span: from the largest step back to the smallest
            edge = np.diff(np.pad(same, ((0, 0), (1, 1))).astype(np.int8), axis=1)
            row, low = np.nonzero(edge == 1)
            _, high = np.nonzero(edge == -1)
            yield sp.packed(part["docs"][row], part["starts"][row] + part["offsets"][row] - high + 1, high - low, buckets)
            begin = stop

    return pieces.repartitionById(tasks, F.col("task")).mapInArrow(run, sp.SPANS)


def repeated_spans(docs: DataFrame, size: int, buckets: int, group_size: int = GROUP) -> DataFrame:
    """Packed spans of all ``size``-byte windows that occur anywhere else as well."""
    spark = docs.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id IS NOT NULL")
    path = scratch_path(spark, "repeated-neighbourhoods")
    _whole_repeats(_suffix_tuples(texts, size, max(1, size * 2 // 5), tasks), tasks, buckets,
                   group_size).write.parquet(path)
    found = spark.read.parquet(path)
    pieces = _neighbourhoods(texts, found.where("wanted > 0"), size, tasks, buckets)
    return (found.where("wanted = 0").select("bucket", "docs", "starts", "counts")
            .unionByName(_sorted_repeats(pieces, size, tasks, buckets)))


def drop_repeated_strings(docs: DataFrame, size: int = 400) -> DataFrame:
    """Remove every byte in a ``size``-byte string that also starts anywhere else.

    Strings never cross documents and are judged on the texts as given; other
    places in the same document count. Returns doc_id, ``n_bytes``,
    ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept``, the
    remaining bytes, which may split a character. A null, empty or short text
    loses nothing. Rows that repeat a doc_id and text repeat each other.
    """
    buckets = sp.bucket_count(docs)

    def cut(text: bytes, starts: np.ndarray, counts: np.ndarray) -> tuple[int, int, int, bytes]:
        if not len(starts):
            return len(text), 0, 0, text
        gone = ta.covered(starts, starts + counts - 1 + size, len(text))
        runs = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
        return len(text), int(gone.sum()), runs, np.frombuffer(text, np.uint8)[~gone].tobytes()

    return sp.cut_out(docs, repeated_spans(docs, size, buckets), buckets, cut,
                      "n_bytes long, n_removed long, n_spans long, kept binary")
