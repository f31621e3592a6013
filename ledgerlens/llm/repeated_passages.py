"""Remove passages of words that stand earlier in the corpus, by fingerprints of all windows.

Every window of words is split off by its first words into groups that fit in
memory: a short prefix where few windows begin with it, a longer one where many
do. Within a group, windows with equal fingerprints are equal; all but the
earliest are repeats, and neighbouring ones form longer repeated passages.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm import spans as sp
from ledgerlens.llm import textarrays as ta

PREFIXES = (2, 5, 10)
PREFIX_SLOTS = 4096
# Suffixes that may share a prefix before it is made longer.
GROUP = 1 << 16
SLICE = 1 << 22
SUFFIXES = "task int, docs binary, words binary, at binary, keys binary, gone_docs binary, gone_starts binary"


def _suffixes(column, size: int):
    """Per slice of texts: rows, owner of each word, and the window's start, key and words' prefix sums."""
    offsets, data = ta.text_bytes(column)
    for a, b in ta.slices(offsets, SLICE):
        part, bounds = data[offsets[a]: offsets[b]], offsets[a: b + 1] - offsets[a]
        starts, ends, owner = ta.words(part, bounds)
        sums = ta.running(ta.spans(ta.byte_prefix(part), starts, ends))
        at = np.flatnonzero(owner[: max(0, len(owner) - size + 1)] == owner[size - 1:])
        yield a, b, owner, at, sums


def prefix_counts(texts: DataFrame, size: int) -> np.ndarray:
    """How many suffixes begin with the prefixes of each slot, for each length of PREFIXES."""

    def run(batches):
        total = np.zeros((len(PREFIXES), PREFIX_SLOTS), np.int64)
        for batch in batches:
            for *_, at, sums in _suffixes(batch.column("text"), size):
                for i, length in enumerate(PREFIXES):
                    slot = ta.spans(sums, at, at + min(length, size)) % np.uint64(PREFIX_SLOTS)
                    total[i] += np.bincount(slot.astype(np.int64), minlength=PREFIX_SLOTS)
        yield sp.batch([(i, s, int(total[i, s])) for i in range(len(PREFIXES)) for s in range(PREFIX_SLOTS)],
                       "level int, slot int, n long")

    counts = np.zeros((len(PREFIXES), PREFIX_SLOTS), np.int64)
    # a fixed number of rows, whatever the size of the corpus
    for r in (texts.select("text").mapInArrow(run, "level int, slot int, n long")
              .groupBy("level", "slot").agg(F.sum("n").alias("n")).collect()):
        counts[r["level"], r["slot"]] = r["n"]
    return counts


def repeated_windows(docs: DataFrame, size: int, buckets: int) -> DataFrame:
    """Packed spans of all windows whose words also start earlier in the corpus."""
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id IS NOT NULL")
    small = prefix_counts(texts, size) <= GROUP

    def split(batches):
        """Deal the suffixes to their groups; of equal windows in one slice only the earliest travels."""
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for a, b, owner, at, sums in _suffixes(batch.column("text"), size):
                keys = ta.spans(sums, at, at + size)
                group = keys.copy()
                for i in reversed(range(len(PREFIXES))):
                    prefix = ta.spans(sums, at, at + min(PREFIXES[i], size))
                    few = small[i][(prefix % np.uint64(PREFIX_SLOTS)).astype(np.int64)]
                    group[few] = prefix[few]
                task = (ta.mixed(group) % np.uint64(tasks)).astype(np.int64)
                first_word = np.searchsorted(owner, np.arange(b - a))
                doc, start = ids[a:b][owner[at]], at - first_word[owner[at]]
                later = later_windows(keys, doc, start)
                travels = np.ones(len(at), bool)
                travels[later] = False
                gone = dict(sp.parts(task[later]))
                for t, chosen in sp.parts(np.where(travels, task, -1)):
                    if t >= 0:
                        left = later[gone.pop(t, np.zeros(0, np.int64))]
                        yield sp.batch([_row(t, ids[a:b], first_word, at[chosen], keys[chosen], doc[left], start[left])], SUFFIXES)
                for t, left in gone.items():
                    none = np.zeros(0, np.int64)
                    yield sp.batch([_row(t, ids[a:b], first_word, none, none, doc[later[left]], start[later[left]])], SUFFIXES)

    def repeats(batches):
        """The repeated windows of all groups of this task."""
        keys, docs_, starts, gone = [], [], [], []
        for batch in batches:
            for row in batch.to_pylist():
                first = ta.from_planes(row["words"], 4).astype(np.int64)
                at = np.cumsum(ta.from_planes(row["at"], 4).astype(np.int64))
                owner = np.searchsorted(first, at, "right") - 1
                keys.append(np.frombuffer(row["keys"], np.uint64))
                docs_.append(ta.from_planes(row["docs"], 8).astype(np.int64)[owner])
                starts.append((at - first[owner]).astype(np.uint32))
                gone.append((ta.from_planes(row["gone_docs"], 8).astype(np.int64), ta.from_planes(row["gone_starts"], 4)))
        if keys:
            keys, doc, start = map(np.concatenate, (keys, docs_, starts))
            later = later_windows(keys, doc, start)
            doc = np.concatenate([doc[later], *(g[0] for g in gone)])
            start = np.concatenate([start[later], *(g[1] for g in gone)])
            yield sp.packed(doc, start, np.ones(len(doc), np.int64), buckets)

    return (texts.mapInArrow(split, SUFFIXES).repartitionById(tasks, F.col("task"))
            .mapInArrow(repeats, sp.SPANS))


def _row(task, ids, first_word, at, keys, gone_docs, gone_starts) -> tuple:
    return (task, ta.planes(ids, 8), ta.planes(first_word, 4), ta.planes(np.diff(at, prepend=0), 4),
            keys.tobytes(), ta.planes(gone_docs, 8), ta.planes(gone_starts, 4))


def later_windows(keys: np.ndarray, docs: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Positions of the windows whose key an earlier one has too."""
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    shared = order[np.append(same, False) | np.append(False, same)]
    shared = shared[np.lexsort((starts[shared], docs[shared], keys[shared]))]
    if not len(shared):
        return shared
    opens = np.append(True, keys[shared][1:] != keys[shared][:-1])
    head = shared[np.flatnonzero(opens)[np.cumsum(opens) - 1]]
    return shared[(docs[shared] != docs[head]) | (starts[shared] != starts[head])]


def drop_repeated_passages(docs: DataFrame, size: int = 20) -> DataFrame:
    """Remove every word in a ``size``-word window that also starts earlier.

    Earlier: in a smaller doc_id, or further up in the same document. Windows
    are judged on the texts as given. Words are runs without ASCII white space;
    what stays is joined by one space. Returns doc_id, ``n_words``,
    ``n_removed`` and ``text``. A null, empty or short text loses nothing.
    Rows that repeat a doc_id and text are one document and fare alike.
    """
    buckets = sp.bucket_count(docs)

    def cut(text: bytes, starts: np.ndarray, counts: np.ndarray) -> tuple[int, int, str]:
        words = text.split()
        if not len(starts):
            return len(words), 0, b" ".join(words).decode()
        gone = ta.covered(starts, starts + size, len(words))
        kept = [w for w, g in zip(words, gone.tolist()) if not g]
        return len(words), len(words) - len(kept), b" ".join(kept).decode()

    return sp.cut_out(docs, repeated_windows(docs, size, buckets), buckets, cut,
                      "n_words long, n_removed long, text string")
