"""Pack token streams into fixed-length training sequences, keeping their order.

Documents stay in the order in which they are read. Where one sequence ends
and the next begins is chosen by dynamic programming over all documents of a
stretch: every cut costs the padding it leaves plus a penalty, nothing between
documents, little after a sentence, more inside one. The best cut before each
position is the minimum over one sequence length, kept in a monotone queue, so
the time is linear. Each task packs its own rows and shuffles nothing.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from collections import deque

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCUMENT_END = 1
SENTENCE_CUT = 8
WORD_CUT = 40
# Tokens planned together; the unfinished last sequence moves on to the next stretch.
STRETCH = 1 << 20

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The printable stand-in of each byte in a byte-level vocabulary file."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Vocabulary:
    """A byte-level vocabulary file: ids of a text, and where sentences end in them.

    Where a text holds one of the file's added tokens, such as ``<|endoftext|>``,
    it gets that token's own id, and the parts around it are encoded by themselves.
    """

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            model = json.load(file)
        added = model.get("added_tokens", [])
        if any(t[flag] for t in added for flag in ("single_word", "lstrip", "rstrip", "normalized")):
            raise ValueError(f"{path}: added tokens that match more or less than their own text are not supported")
        self._added = {t["content"]: t["id"] for t in added}
        # the longest of those that begin at one place
        self._parts = re.compile("|".join(map(re.escape, sorted(self._added, key=len, reverse=True))) or r"(?!)")
        letters = byte_letters()
        ranks = {bytes(letters[c] for c in token): i
                 for token, i in model["model"]["vocab"].items() if token not in self._added}
        self._ids = tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT,
                                      mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self._stops = np.zeros(max([*ranks.values(), *self._added.values()]) + 1, bool)
        self._stops[[i for token, i in ranks.items() if token[-1:] in (b".", b"!", b"?", b"\n")]] = True

    def encode(self, text: str) -> np.ndarray:
        ids, at = [], 0
        for token in self._parts.finditer(text):
            ids += [*self._ids(text[at: token.start()]), self._added[token[0]]]
            at = token.end()
        ids = ids + self._ids(text[at:]) if at else self._ids(text)
        # several times as fast as making the NumPy array from the list
        return np.frombuffer(array("I", ids), np.uint32)

    def sentence_ends(self, ids: np.ndarray) -> np.ndarray:
        """Token counts after which a sentence or a line ends."""
        return np.flatnonzero(self._stops[ids]) + 1


def choose_cuts(total: int, soft: dict[int, int], size: int) -> list[int]:
    """Ends of the windows over ``total`` tokens, with the least padding plus penalties.

    ``soft`` gives the positions at which a cut may be cheap, with their cost.
    Positions a full window beyond any of them can be cut at WORD_CUT, so a
    stretch without sentence ends is still packed.
    """
    places = sorted(p for p in soft if 0 < p < total)
    # hard cuts, one full window after each place and after each other
    hard, last = [], 0
    for p in [*places, total]:
        while p - last > size:
            last += size
            hard.append(last)
        last = p
    # where the text allows no cheap cut at a full window's end, offer it too
    hard += [p + size for p in places if p + size < total]
    cost = dict.fromkeys(hard, WORD_CUT) | soft | {total: 0}
    points = [0, *sorted(p for p in cost if 0 < p <= total)]
    # least cost up to each point, plus the point itself: what the choice of the cut before depends on
    sums, came = [0] * len(points), [0] * len(points)
    queue: deque[int] = deque([0])
    for i in range(1, len(points)):
        here = points[i]
        while points[queue[0]] < here - size:
            queue.popleft()
        came[i] = j = queue[0]
        sums[i] = value = sums[j] + size + cost[here]
        while queue and sums[queue[-1]] >= value:
            queue.pop()
        queue.append(i)
    cuts, i = [], len(points) - 1
    while i:
        cuts.append(points[i])
        i = came[i]
    return cuts[::-1]


class _Stretch:
    """Documents waiting to be packed by one task, and its count of sequences."""

    def __init__(self, size: int, first_sequence: int):
        self.size, self.next = size, first_sequence
        self.docs: list[list] = []  # id, ids, position of the first waiting id, sentence ends
        self.tokens = 0

    def add(self, doc_id: int, ids: bytes, stops: np.ndarray) -> None:
        self.docs.append([doc_id, ids, 0, stops])
        self.tokens += len(ids) // 4

    def pack(self, last: bool) -> list[tuple]:
        """Pieces of all finished sequences; the rest waits unless this is the end."""
        soft, at = {}, 0
        for _, ids, start, stops in self.docs:
            soft.update(dict.fromkeys((at - start + stops[stops > start]).tolist(), SENTENCE_CUT))
            at += len(ids) // 4 - start
            soft[at] = 0
        cuts = choose_cuts(at, soft, self.size) if at else []
        if not last:
            cuts = cuts[:-1]
        pieces, doc, begin = [], 0, 0
        for cut in cuts:
            offset = 0
            while begin < cut:
                doc_id, ids, start, _ = self.docs[doc]
                count = min(cut - begin, len(ids) // 4 - start)
                pieces.append((doc_id, start, count, zlib.crc32(memoryview(ids)[4 * start: 4 * (start + count)]),
                               len(ids) // 4, self.next, offset))
                self.docs[doc][2] += count
                begin, offset = begin + count, offset + count
                if self.docs[doc][2] == len(ids) // 4:
                    doc += 1
            self.next += 1
        self.docs = self.docs[doc:]
        self.tokens = at - begin
        return pieces


def pack(docs: DataFrame, vocabulary_path: str, size: int = 2048) -> DataFrame:
    """Pieces of documents in sequences of at most ``size`` tokens.

    Every document ends with the id DOCUMENT_END; a null or empty text is that
    id alone. Each id lies in exactly one piece. Repeated rows are packed as
    often as they occur. ``sequence_id`` is unique over the table; its upper
    part is the task's number, so ids have gaps between tasks.
    """
    end = np.array([DOCUMENT_END], "<u4").tobytes()
    schema = pa.schema([(c.split()[0], pa.int64()) for c in PIECES.split(", ")])

    def run(batches):
        from pyspark import TaskContext

        vocabulary = Vocabulary(vocabulary_path)
        stretch = _Stretch(size, TaskContext.get().partitionId() << 33)

        def ready(last: bool) -> pa.RecordBatch:
            columns = list(zip(*stretch.pack(last))) or [[]] * len(schema)
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], schema=schema)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = vocabulary.encode(text.as_py() or "")
                stretch.add(doc_id, ids.tobytes() + end, vocabulary.sentence_ends(ids))
                if stretch.tokens >= STRETCH:
                    yield ready(False)
        yield ready(True)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, PIECES)
