"""Takes the main text out of web pages with a tree-structured graphical model.

Every element of a page is content or not. An element's tag, class and id names and text say how likely
each is; a second table ties an element to its parent. Messages go from the leaves to the root and back, and
give the exact marginal of each element; those over one half make up the text. Both tables are fitted to
labelled pages.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: HTML elements that have no end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text stands in a line with its surroundings; all others begin a new block.
INLINE = frozenset(
    "a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strong sub sup time tt u var".split()
)
#: Elements that are never text to read.
HIDDEN = frozenset("script style noscript template head title iframe object svg canvas".split())
#: What an open element of these kinds is ended by, where its end tag is missing.
CLOSES = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
    "th": {"td", "th"}, "option": {"option"}, "p": {"p"},
}
LONG_TEXT = 80
_WORDS = re.compile(r"[a-z]+")
_SPACE = re.compile(r"[\s\x00]+")


@dataclass
class Node:
    """An element: its place in the list of all, its parent's, and what it says about itself."""

    tag: str
    parent: int
    features: list[str]
    #: The label of a training page.
    mark: str | None = None
    text_length: int = 0


@dataclass
class Page:
    nodes: list[Node]
    #: Text pieces in page order with the element that holds each; None starts a new block.
    pieces: list[tuple[int, str] | None] = field(default_factory=list)


class _Reader(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.page = Page([Node("#page", -1, ["tag=#page"])])
        self.open = [0]
        #: How many elements of each tag are open, so that a stray end tag needs no search.
        self.count: Counter[str] = Counter()

    def _close(self, depth: int) -> None:
        self.count.subtract(self.page.nodes[i].tag for i in self.open[depth:])
        del self.open[depth:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.page.pieces.append(None)
            while len(self.open) > 1 and self.page.nodes[self.open[-1]].tag in INLINE and tag in CLOSES:
                self._close(-1)
        if len(self.open) > 1 and self.page.nodes[self.open[-1]].tag in CLOSES.get(tag, ()):
            self._close(-1)
        if tag in ("html", "body"):  # the page itself, whether or not it names them
            self.page.nodes[0].mark = dict(attrs).get("data-content") or self.page.nodes[0].mark
        if tag in VOID or tag in ("html", "body"):
            return
        named = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower()
        features = [f"tag={tag}", *(f"name={x}" for x in sorted(set(_WORDS.findall(named))))]
        self.page.nodes.append(Node(tag, self.open[-1], features, dict(attrs).get("data-content")))
        self.open.append(len(self.page.nodes) - 1)
        self.count[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.page.pieces.append(None)
        if self.count[tag]:
            self._close(next(depth for depth in range(len(self.open) - 1, 0, -1) if self.page.nodes[self.open[depth]].tag == tag))

    def handle_data(self, data: str) -> None:
        self.page.pieces.append((self.open[-1], data))
        self.page.nodes[self.open[-1]].text_length += len(data)


def read_page(html: str | None) -> Page:
    """The elements and text pieces of a page; wrong or missing tags never fail."""
    reader = _Reader()
    reader.feed(html or "")
    reader.close()
    for node in reader.page.nodes:
        if node.text_length >= LONG_TEXT:
            node.features.append("long text")
    return reader.page


@dataclass
class ContentModel:
    """Log odds of content for each feature, and log probabilities of a child's label given its parent's."""

    features: dict[str, float]
    edges: list[list[float]]

    def marginals(self, page: Page) -> list[float]:
        """The probability of each element to be content: messages pass up from the leaves, then down again."""
        nodes, belief = page.nodes, []
        for node in nodes:
            odds = sum(self.features.get(x, 0.0) for x in node.features)
            belief.append([-odds / 2, odds / 2])
        (e00, e01), (e10, e11) = self.edges
        sent = [(0.0, 0.0)] * len(nodes)
        for i in range(len(nodes) - 1, 0, -1):  # children stand after their parents
            a, b = belief[i]
            sent[i] = _log_sum(e00 + a, e01 + b), _log_sum(e10 + a, e11 + b)
            above = belief[nodes[i].parent]
            above[0] += sent[i][0]
            above[1] += sent[i][1]
        for i in range(1, len(nodes)):
            a, b = belief[nodes[i].parent]
            a, b = a - sent[i][0], b - sent[i][1]
            own = belief[i]
            own[0] += _log_sum(a + e00, b + e10)
            own[1] += _log_sum(a + e01, b + e11)
        return [1 / (1 + math.exp(min(a - b, 500.0))) for a, b in belief]

    def text(self, html: str | None) -> str:
        """The content of a page: blocks in page order, joined by single spaces."""
        page = read_page(html)
        content = [x > 0.5 for x in self.marginals(page)]
        blocks, block = [], []
        for piece in [*page.pieces, None]:
            if piece is None:
                blocks.append(_SPACE.sub(" ", "".join(block)).strip())
                block = []
            elif content[piece[0]] and page.nodes[piece[0]].tag not in HIDDEN:
                block.append(piece[1])
        return " ".join(filter(None, blocks))


def _log_sum(a: float, b: float) -> float:
    return max(a, b) + math.log1p(math.exp(-abs(a - b)))


def learn_content(pages: Iterable[str], steps: int = 150, penalty: float = 0.003) -> ContentModel:
    """Potentials from pages whose attribute data-content (yes or no) says which parts are content.

    A mark holds for its element and all in it, up to the next mark; a page starts as other. Labels of
    parents and children are counted. Then gradient steps raise the probability of the labels: the weight of
    each feature moves by the labels less the marginals of the elements that have it.
    """
    examples, pairs = [], [[1.0, 1.0], [1.0, 1.0]]
    for html in pages:
        page, labels = read_page(html), []
        for node in page.nodes:
            above = labels[node.parent] if node.parent >= 0 else 0
            labels.append({"yes": 1, "no": 0}.get(node.mark or "", above))
            pairs[above][labels[-1]] += 1
        examples.append((page, labels))
    edges = [[math.log(x / sum(row)) for x in row] for row in pairs]
    names = sorted({f for page, _ in examples for node in page.nodes for f in node.features})
    model, size = ContentModel(dict.fromkeys(names, 0.0), edges), dict.fromkeys(names, 1e-3)
    for _ in range(steps):
        slope = {name: -penalty * weight for name, weight in model.features.items()}
        for page, labels in examples:
            for node, label, likely in zip(page.nodes, labels, model.marginals(page)):
                for name in node.features:
                    slope[name] += label - likely
        for name, x in slope.items():
            size[name] += x * x
            model.features[name] += 0.5 * x / math.sqrt(size[name])
    return model


def main_text(html: Column, model: ContentModel) -> Column:
    """The main text of a page; null, empty or without content gives an empty text."""

    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([model.text(x.as_py()) for x in pages], pa.string())

    return F.arrow_udf(extract, "string")(html)


def extract_text(pages: DataFrame, model: ContentModel, *, html: str = "html") -> DataFrame:
    """Adds text, the main text of each page, and n_chars, its length; they replace columns of the same name."""
    return pages.withColumn("text", main_text(F.col(html), model)).withColumn("n_chars", F.length("text").cast("bigint"))
