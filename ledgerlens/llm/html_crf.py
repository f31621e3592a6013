"""Find the main text of web pages with a linear-chain conditional random field.

A page becomes the sequence of its leaf blocks, each described by the tags,
classes and ids of its ancestors and by its text. The field scores every
block's label and every pair of neighbouring labels, is trained on labelled
pages, and Viterbi decoding picks the best labelling of a whole page. Parsing
and decoding run where the pages are; only the trained weights travel.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# An element with this attribute tells a labelled page's main text ("yes") from the rest ("no").
LABEL = "data-main"

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp "
                   "small span strike strong sub sup time tt u var wbr img".split())
UNSEEN = frozenset("script style noscript template svg iframe object canvas select textarea button".split())
CLOSES = {"p": "p", "li": "li", "td": "td th", "th": "td th", "tr": "tr td th", "dt": "dt dd", "dd": "dt dd",
          "option": "option"}
CLOSE_P = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr "
                    "main nav ol p pre section table ul".split())
NAMES = re.compile(r"[a-z]+").findall


@dataclass
class Block:
    text: str
    features: list[str]
    main: bool = False


@dataclass
class _Open:
    tag: str
    names: list[str]
    main: bool


class _Blocks(HTMLParser):
    """Collect the leaf blocks of one page in order."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[_Open] = []
        self.unseen = 0
        self.blocks: list[Block] = []
        self.parts: list[str] = []
        self.linked = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append(Block(text, self._features(text), bool(self.open) and self.open[-1].main))
        self.parts, self.linked = [], 0

    def _features(self, text: str) -> list[str]:
        path = [o for o in self.open if o.tag not in INLINE]
        found = {f"in {o.tag}" for o in path} | {f"name {n}" for o in path for n in o.names}
        found.add(f"tag {path[-1].tag if path else 'none'}")
        n = len(text)
        found.add(f"length {min(6, n.bit_length() // 2)}")
        found.add("links " + ("all" if self.linked > 0.8 * n else "some" if self.linked else "none"))
        found.add("stop" if text[-1] in ".!?:\"'»”)" else "no stop")
        if "©" in text or "&copy" in text:
            found.add("copyright")
        return sorted(found)

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE:
            self.end_block()
        if tag in VOID:
            return
        if tag in CLOSE_P:
            self._close("p", stop=("td", "th", "table", "div", "article", "section", "body"))
        for other in CLOSES.get(tag, "").split():
            self._close(other, stop=("table", "ul", "ol", "dl", "select"))
        given = dict(attrs)
        names = NAMES(f"{given.get('class') or ''} {given.get('id') or ''} {given.get('role') or ''}".lower())
        label = given.get(LABEL)
        main = label == "yes" if label else bool(self.open) and self.open[-1].main
        self.open.append(_Open(tag, names, main))
        self.unseen += tag in UNSEEN

    def _close(self, tag: str, stop: tuple[str, ...] = ()) -> None:
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i].tag == tag:
                self.unseen -= sum(o.tag in UNSEEN for o in self.open[i:])
                del self.open[i:]
                return
            if self.open[i].tag in stop:
                return

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.end_block()
        if tag not in VOID:
            self._close(tag)

    def handle_data(self, data):
        if not self.unseen:
            self.parts.append(data)
            if any(o.tag == "a" for o in self.open[-3:]):
                self.linked += len(data.strip())


def leaf_blocks(html: str | None) -> list[Block]:
    """The text blocks of a page with their features; broken markup is read as far as it goes."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    return parser.blocks


@dataclass
class Field:
    """Weights of a trained field: per feature and label, and per pair of neighbouring labels."""

    index: dict[str, int] = field(default_factory=dict)
    weights: np.ndarray = field(default_factory=lambda: np.zeros((1, 2)))
    moves: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))

    def scores(self, blocks: list[Block]) -> np.ndarray:
        return np.array([self.weights[[self.index[f] for f in b.features if f in self.index]].sum(0) for b in blocks])

    def decode(self, blocks: list[Block]) -> list[bool]:
        """Viterbi: the labelling of the whole page with the highest score."""
        if not blocks:
            return []
        scores, moves = self.scores(blocks).tolist(), self.moves.tolist()
        best, back = scores[0], []
        for s in scores[1:]:
            came = [int(best[1] + moves[1][y] > best[0] + moves[0][y]) for y in (0, 1)]
            best = [best[came[y]] + moves[came[y]][y] + s[y] for y in (0, 1)]
            back.append(came)
        label = int(best[1] > best[0])
        labels = [label]
        for came in reversed(back):
            label = came[label]
            labels.append(label)
        return [bool(x) for x in reversed(labels)]


def train(pages: list[str], rounds: int = 200, rate: float = 0.2, decay: float = 1e-3) -> Field:
    """Fit a field to pages whose main text is marked with LABEL.

    Maximises the likelihood of the pages' labels, by gradient ascent with
    expected counts from the forward-backward recursion over all pages at once.
    """
    sequences = [b for b in map(leaf_blocks, pages) if b]
    index = {f: i for i, f in enumerate(sorted({f for s in sequences for b in s for f in b.features}))}
    n, length = len(sequences), max(map(len, sequences))
    at = np.array([(i, t, index[f]) for i, s in enumerate(sequences) for t, b in enumerate(s) for f in b.features])
    flat = at[:, 0] * length + at[:, 1]
    real = np.arange(length) < np.array([len(s) for s in sequences])[:, None]
    truth = np.zeros((n, length, 2))
    for i, s in enumerate(sequences):
        for t, b in enumerate(s):
            truth[i, t, int(b.main)] = 1
    true_moves = np.einsum("nta,ntb->ab", truth[:, :-1], truth[:, 1:])
    weights, moves = np.zeros((len(index), 2)), np.zeros((2, 2))
    squares, move_squares = np.full_like(weights, 1e-8), np.full_like(moves, 1e-8)

    def lse(x: np.ndarray, axis: int) -> np.ndarray:
        top = x.max(axis, keepdims=True)
        return (top + np.log(np.exp(x - top).sum(axis, keepdims=True))).squeeze(axis)

    for _ in range(rounds):
        scores = np.stack([np.bincount(flat, weights[at[:, 2], y], n * length) for y in (0, 1)], -1).reshape(n, length, 2)
        forward, backward = np.zeros_like(scores), np.zeros_like(scores)
        forward[:, 0] = scores[:, 0]
        for t in range(1, length):
            step = lse(forward[:, t - 1, :, None] + moves, 1) + scores[:, t]
            forward[:, t] = np.where(real[:, t, None], step, forward[:, t - 1])
        for t in range(length - 2, -1, -1):
            step = lse(moves + (scores[:, t + 1] + backward[:, t + 1])[:, None, :], 2)
            backward[:, t] = np.where(real[:, t + 1, None], step, 0)
        total = lse(forward[:, -1], 1)
        chance = np.exp(forward + backward - total[:, None, None]) * real[..., None]
        pair = np.exp(forward[:, :-1, :, None] + moves + (scores + backward)[:, 1:, None, :]
                      - total[:, None, None, None]) * real[:, 1:, None, None]
        error = (truth - chance).reshape(-1, 2)
        slope = np.stack([np.bincount(at[:, 2], error[flat, y], len(index)) for y in (0, 1)], -1) / n - decay * weights
        move_slope = (true_moves - pair.sum((0, 1))) / n - decay * moves
        squares += slope ** 2
        move_squares += move_slope ** 2
        weights += rate * slope / np.sqrt(squares)
        moves += rate * move_slope / np.sqrt(move_squares)
    return Field(index, weights, moves)


def extract(pages: DataFrame, model: Field) -> DataFrame:
    """page_id, url, main ``text`` and ``n_chars`` of every page.

    White space inside a block becomes one space, and the main blocks are
    joined by one space. A null or empty page, or one without main text, has
    an empty text. Repeated rows come out as often as they occur.
    """

    def run(batches):
        for batch in batches:
            texts = []
            for html in batch.column("html"):
                blocks = leaf_blocks(html.as_py())
                texts.append(" ".join(b.text for b, main in zip(blocks, model.decode(blocks)) if main))
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())], names=["page_id", "url", "text", "n_chars"])

    return (pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
            .mapInArrow(run, "page_id long, url string, text string, n_chars long"))
