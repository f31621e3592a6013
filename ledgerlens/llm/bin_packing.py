"""Pack whole documents into as few training sequences as possible.

Only documents longer than a sequence are cut. What remains is bin packing,
searched by a grouping genetic algorithm, whose genes are whole sequences: a
child takes well-filled sequences over from one parent, drops the other's that
hold the same documents, and fits the displaced documents in where they leave
the least room.

Documents are dealt into groups of bounded size. Several islands search each
group, each in a task of its own, and pass their best packing on to the next
island between epochs, until one meets the fewest sequences that the group's
tokens allow. Each group then gives up its emptiest sequence, and what these
held is packed again in the same way, so loose ends don't add up over groups.
"""

from __future__ import annotations

import random
import re
import zlib
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterable
from functools import cache, reduce
from unicodedata import category

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.packing import byte_letters
from ledgerlens.llm.staging import saved

DOCUMENT_END = 1
# Parts of texts whose ids a Python worker remembers, and the longest of them.
PARTS = 1 << 20
LONGEST = 64
# Texts below U+0300, whose bytes are all below this one, and what they may hold in lower case.
BEYOND_LATIN = 0xCC
LATIN = sorted({*map(chr, range(0x300)), *"".join(map(chr, range(0x300))).lower()})
KIND = {c: "letter" if category(c)[0] == "L" else "digit" if category(c)[0] == "N"
        else "space" if c.isspace() and c not in "\x1c\x1d\x1e\x1f" else "other" for c in LATIN}
LETTER, DIGIT, OTHER = ("".join(re.escape(c) for c in KIND if KIND[c] == kind) for kind in ("letter", "digit", "other"))
PART = re.compile(f"[{LETTER}]+|'(?:s|t|re|ve|m|ll|d)|[{DIGIT}]|[{OTHER}]+")
BYTE_LETTERS = {byte: letter for letter, byte in byte_letters().items()}
WORD = re.compile(r"[^ \t\n\v\f\r]+")

# Documents of one group, unless they are so short that they fill fewer sequences than this.
GROUP = 4096
GROUP_SEQUENCES = 32
ISLANDS = 3
POPULATION = 6
EPOCHS = 4
CHILDREN = 12

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, place long"
PACKED = f"{PIECES}, grp long, sequence long, offset long, loose boolean"
ISLAND = "grp long, island int, sizes binary, packings array<binary>, surplus int, uneven long"


class WordIds(dict):
    """Token ids of texts as little-endian 32-bit numbers, for a vocabulary that drops white space.

    The tokenizer works out each distinct part of a text once. Latin texts fall
    into runs of letters, digits and runs of other characters, as the tokenizer
    parts them itself. All other texts, and those that may hold a token of its
    own such as ``<|endoftext|>``, fall into words.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        sample = "Ab's it-x, 1²!\t(é)\n \v b."
        if self.encode(sample.encode()) != self.ids(sample):
            raise ValueError(f"{path}: not a vocabulary that drops white space and parts letters, digits and the rest")

    def ids(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, part: str) -> bytes:
        if PART.fullmatch(part) and "<|" not in part:
            # nothing left to part: the tokenizer's model takes it at once, each byte as a letter
            letters = "".join(map(BYTE_LETTERS.__getitem__, part.lower().encode()))
            found = array("I", [token.id for token in self.model.tokenize(letters)]).tobytes()
        else:
            found = self.ids(part)
        if len(part) <= LONGEST:
            if len(self) >= PARTS:
                self.clear()
            self[part] = found
        return found

    def encode(self, text: bytes) -> bytes:
        """Ids of a UTF-8 text."""
        latin = np.frombuffer(text, np.uint8).max(initial=0) < BEYOND_LATIN and b"<|" not in text
        parts = PART.findall(text.decode().lower()) if latin else WORD.findall(text.decode())
        return b"".join(map(self.__getitem__, parts))


@cache
def word_ids(path: str) -> WordIds:
    """One per Python worker, which keeps it from task to task."""
    return WordIds(path)


def cut_pieces(docs: DataFrame, vocabulary_path: str, size: int) -> DataFrame:
    """Every document's token ids and DOCUMENT_END, in pieces of ``size``; ``place`` numbers all pieces."""
    end = array("I", [DOCUMENT_END]).tobytes()

    def run(batches):
        from pyspark import TaskContext

        vocabulary, place = word_ids(vocabulary_path), TaskContext.get().partitionId() << 33
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = memoryview(vocabulary.encode(text.as_py() or b"") + end)
                for piece, at in enumerate(range(0, len(ids), 4 * size)):
                    part = ids[at: at + 4 * size]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part), place))
                    place += 1
            yield as_batch(rows, PIECES)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary").alias("text")).mapInArrow(run, PIECES)


def as_batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"int": pa.int32(), "long": pa.int64(), "boolean": pa.bool_(), "binary": pa.binary(),
             "array<binary>": pa.list_(pa.binary())}
    fields = [f.split() for f in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kinds[k]) for i, (_, k) in enumerate(fields)],
                                      names=[n for n, _ in fields])


class Packing:
    """Sequences as lists of items, and how many tokens each of them holds."""

    def __init__(self, held: Iterable[list[int]] = (), fill: Iterable[int] = ()):
        self.held, self.fill = list(held), list(fill)

    def cost(self) -> tuple[int, int]:
        """Fewer sequences are better, then fuller ones beside emptier ones."""
        return len(self.held), -sum(n * n for n in self.fill)

    def encoded(self, n_items: int) -> bytes:
        """The number of each item's sequence."""
        number = np.zeros(n_items, "<u4")
        number[[i for held in self.held for i in held]] = np.repeat(np.arange(len(self.held)), list(map(len, self.held)))
        return number.tobytes()

    @classmethod
    def decoded(cls, code: bytes, sizes: np.ndarray) -> Packing:
        number = np.frombuffer(code, "<u4")
        parts = np.split(np.argsort(number, kind="stable"), np.cumsum(np.bincount(number))[:-1])
        return cls((held.tolist() for held in parts), np.bincount(number, sizes).astype(int).tolist())


def best_fit(items: Iterable[int], sizes: list[int], packing: Packing, size: int) -> Packing:
    """Put each item into the sequence that it leaves the least room in, or into a new one."""
    rooms, open_ = defaultdict(list), 0  # sequences by their room, and the rooms there are as bits
    for at, fill in enumerate(packing.fill):
        if fill < size:
            rooms[size - fill].append(at)
            open_ |= 1 << size - fill
    for i in items:
        if fits := open_ >> sizes[i]:
            room = sizes[i] + (fits & -fits).bit_length() - 1
            at = rooms[room].pop()
            if not rooms[room]:
                open_ ^= 1 << room
        else:
            room, at = size, len(packing.held)
            packing.held.append([])
            packing.fill.append(0)
        packing.held[at].append(i)
        packing.fill[at] += sizes[i]
        if room := room - sizes[i]:
            rooms[room].append(at)
            open_ |= 1 << room
    return packing


def falling(items: Iterable[int], sizes: list[int], rng: random.Random) -> list[int]:
    """Items by falling size, with a little disorder."""
    return sorted(items, key=lambda i: -sizes[i] * (0.8 + 0.2 * rng.random()))


def child(one: Packing, two: Packing, sizes: list[int], size: int, rng: random.Random) -> Packing:
    """``one`` with half of the best-filled sequences of ``two`` in it.

    Sequences of ``one`` that hold any of their documents are dropped, and most
    that aren't full are opened. A document in a sequence with some room gives
    way to a displaced one that fills it up; the rest is fitted in.
    """
    fullest = sorted(range(len(two.fill)), key=two.fill.__getitem__, reverse=True)[: len(two.fill) // 2 + 1]
    taken = [at for at in fullest if rng.random() < 0.5]
    packing = Packing((two.held[at].copy() for at in taken), (two.fill[at] for at in taken))
    inside = {i for held in packing.held for i in held}
    for held, fill in zip(one.held, one.fill):
        if (fill == size or rng.random() < 0.8) and inside.isdisjoint(held):
            packing.held.append(held.copy())
            packing.fill.append(fill)
    inside = {i for held in packing.held for i in held}
    displaced = defaultdict(list)
    for i in range(len(sizes)):
        if i not in inside:
            displaced[sizes[i]].append(i)
    for at, fill in enumerate(packing.fill):
        if fill < size:
            held = packing.held[at]
            for k, i in enumerate(held):
                if displaced.get(sizes[i] + size - fill):
                    held[k] = displaced[sizes[i] + size - fill].pop()
                    displaced[sizes[i]].append(i)
                    packing.fill[at] = size
                    break
    return best_fit(falling((i for same in displaced.values() for i in same), sizes, rng), sizes, packing, size)


def evolve(sizes: list[int], packings: list[Packing], size: int, rng: random.Random) -> list[Packing]:
    """One epoch of one island: its best packings so far, the best first. Ends early at the fewest sequences possible."""
    fewest = -(-sum(sizes) // size)
    fresh = lambda: best_fit(falling(range(len(sizes)), sizes, rng), sizes, Packing(), size)
    ranked = sorted((p.cost(), n, p) for n, p in enumerate(packings or [fresh()]))
    for n in range(len(ranked), len(ranked) + CHILDREN):
        if ranked[0][0][0] <= fewest:
            break
        parents = [min(rng.sample(ranked, 2))[2] for _ in range(2)] if len(ranked) >= POPULATION else []
        new = child(*parents, sizes, size, rng) if parents else fresh()
        ranked = sorted([*ranked, (new.cost(), n, new)])[:POPULATION]
    return [p for *_, p in ranked]


def searched(groups: DataFrame, size: int) -> DataFrame:
    """The best packing of each group: for each of its pieces, in the order of ``place``, the number of a sequence."""

    def settle(group: pa.Table) -> pa.Table:
        sizes = group.sort_by("place").column("length").to_numpy().astype("<u4").tobytes()
        rows = [(group.column("grp")[0].as_py(), island, sizes, [], 1, 0) for island in range(ISLANDS)]
        return pa.Table.from_batches([as_batch(rows, ISLAND)])

    def epoch(turn: int):
        def run(batches):
            for batch in batches:
                for r in batch.to_pylist():
                    sizes = np.frombuffer(r["sizes"], "<u4")
                    packings = [Packing.decoded(code, sizes) for code in r["packings"]]
                    packings = evolve(sizes.tolist(), packings, size, random.Random(f"{r['grp']} {r['island']} {turn}"))
                    n, uneven = packings[0].cost()
                    yield as_batch([(r["grp"], r["island"], r["sizes"], [p.encoded(len(sizes)) for p in packings],
                                     n - -(-int(sizes.sum()) // size), uneven)], ISLAND)
        return run

    islands = groups.select("grp", "place", "length").groupBy("grp").applyInArrow(settle, ISLAND)
    islands = islands.repartition("grp", "island")
    for turn in range(EPOCHS):
        islands = saved(islands.mapInArrow(epoch(turn), ISLAND), "packing-islands")
        if turn == EPOCHS - 1 or islands.groupBy("grp").agg(F.min("surplus").alias("least")).where("least > 0").isEmpty():
            break
        elite = islands.select("grp", F.pmod(F.col("island") + 1, F.lit(ISLANDS)).alias("island"),
                               F.slice("packings", 1, 1).alias("guest"))
        islands = islands.join(elite, ["grp", "island"]).select(
            "grp", "island", "sizes", F.concat("guest", "packings").alias("packings"), "surplus", "uneven")
    return islands.groupBy("grp").agg(
        F.min_by(F.element_at("packings", 1), F.struct("surplus", "uneven", "island")).alias("packing"))


def packed(groups: DataFrame, size: int, last: bool) -> DataFrame:
    """Every piece's sequence and place in it. Unless this is the ``last`` time, each group's emptiest is ``loose``."""

    def run(pieces: pa.Table, best: pa.Table) -> pa.Table:
        pieces = pieces.sort_by("place")
        number = np.frombuffer(best.column("packing")[0].as_py(), "<u4").astype(np.int64)
        lengths = pieces.column("length").to_numpy()
        order = np.argsort(number, kind="stable")
        before = np.cumsum(lengths[order]) - lengths[order]
        offset = np.zeros(len(number), np.int64)
        offset[order] = before - before[np.searchsorted(number[order], number[order])]
        emptiest = np.bincount(number, lengths).argmin()
        for name, values in (("sequence", number), ("offset", offset), ("loose", (number == emptiest) & (not last))):
            pieces = pieces.append_column(name, pa.array(values))
        return pieces.select([field.split()[0] for field in PACKED.split(", ")])

    return groups.groupBy("grp").cogroup(searched(groups, size).groupBy("grp")).applyInArrow(run, PACKED)


def pack(docs: DataFrame, vocabulary_path: str, size: int = 4096) -> DataFrame:
    """Pieces of documents in sequences of at most ``size`` tokens, as few as the search finds.

    Every document ends with the id DOCUMENT_END; a null or empty text is that
    id alone. Only documents longer than ``size`` are cut, every ``size``
    tokens. Repeated rows are packed as often as they occur, and rows without a
    doc_id like any other. Returns doc_id, ``piece`` (from 0), ``start``,
    ``length``, ``ids_crc32``, ``sequence_id`` (with gaps) and ``offset``. Other
    columns are ignored; an empty table gives no pieces.
    """
    pieces = saved(cut_pieces(docs, vocabulary_path, size), "pieces")
    result = ["doc_id", "piece", "start", "length", "ids_crc32"]
    found = [pieces.where(F.col("length") == size).select(
        *result, (-1 - F.col("place")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))]
    loose, level = pieces.where(F.col("length") < size), 0
    while True:
        n, tokens = loose.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
        groups = max(1, min(n // GROUP, tokens // (GROUP_SEQUENCES * size)))
        dealt = loose.withColumn("grp", F.pmod(F.xxhash64("place", F.lit(level)), F.lit(groups)))
        done = saved(packed(dealt, size, groups == 1), "packed-pieces")
        number = F.lit(level << 58) + F.col("grp") * (1 << 20) + F.col("sequence")
        found.append(done.where("NOT loose").select(*result, number.alias("sequence_id"), "offset"))
        if groups == 1:
            return reduce(DataFrame.unionByName, found)
        loose, level = done.where("loose").select(*pieces.columns), level + 1
