"""Main text of web pages, by marginals of a tree-structured graphical model.

The block elements of a page form a tree. Every element is content or boilerplate;
how likely its tag, class words, links and length are under either label are its node
potentials, and how often a child takes its parent's label the parent-child potentials.
Messages passed up and then down the tree give each element's exact probability of being
content. Both kinds of potential are counted on labelled pages.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import cache
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hatloom.llm.labelled_pages import MARK, labelled_pages
from hatloom.llm.words import map_batches

BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split())
SPACES = frozenset("br td th img option input".split())  # inside a block they only part words
HIDDEN = frozenset("head script style noscript template svg math iframe object select button textarea".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
IN_HEAD = frozenset("base basefont bgsound head html link meta noframes noscript script style template title".split())
# Drawings and formulas have elements of their own. These HTML elements end them, but inside ``HOSTS``.
FOREIGN = frozenset("svg math".split())
HOSTS = frozenset("foreignobject desc title annotation-xml mi mo mn ms mtext".split())
ENDS_FOREIGN = frozenset(
    "b big blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 head hr i img li listing menu meta nobr "
    "ol p pre ruby s small span strong strike sub sup table tt u ul var".split())
# An open element of the key ends where one of these begins.
ENDED_BY = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"},
            **{f"h{i}": {f"h{k}" for k in range(1, 7)} for i in range(1, 7)}}
# Words in class, id and role that tell what an element is for.
HINTS = {
    "advert": "ad ads advert advertisement banner promo promotion sponsor sponsored",
    "menu": "nav navigation menu navbar breadcrumb breadcrumbs pagination toc tabs",
    "side": "sidebar side aside related recommended widget popular",
    "edge": "footer foot copyright header masthead top bottom",
    "comment": "comment comments reply replies disqus discussion respond",
    "notice": "cookie cookies consent notice gdpr popup modal newsletter subscribe alert share social",
    "content": "content article post entry story main body text",
}
_HINT_OF = {word: hint for hint, words in HINTS.items() for word in words.split()}


@dataclass
class Element:
    tag: str
    parent: int
    hint: str = "none"
    marked: bool | None = None
    chars: int = 0
    linked: int = 0
    kinds: tuple = ()


@dataclass
class Page:
    """Block elements in page order (parents first) and the text blocks with their element."""

    elements: list[Element] = field(default_factory=list)
    blocks: list[tuple[int, str]] = field(default_factory=list)


class _Reader(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.page = Page([Element("page", -1)])
        self.open = [0]
        self.hidden: list[str] = []
        self.text: list[str] = []
        self.in_link = False

    def flush(self) -> None:
        if self.text:
            text = " ".join("".join(self.text).split())
            self.text = []
            if text:
                self.page.blocks.append((self.open[-1], text))

    def foreign(self) -> int | None:
        """Place in ``hidden`` of the drawing or formula whose elements are read now."""
        inner = max((i + 1 for i, tag in enumerate(self.hidden) if tag in HOSTS), default=0)
        return next((i for i in range(inner, len(self.hidden)) if self.hidden[i] in FOREIGN), None)

    def end_hidden(self, tag: str) -> None:
        """End hidden elements that ``tag`` cannot stand in."""
        if tag == "body":
            self.hidden = []
        elif tag in ENDS_FOREIGN and (start := self.foreign()) is not None:
            del self.hidden[start:]
        if self.hidden[-1:] == ["head"] and tag not in IN_HEAD:
            self.hidden.pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.end_hidden(tag)
        if self.hidden or tag in HIDDEN:
            if tag not in VOID:
                self.hidden.append(tag)
            return
        if tag == "a":
            self.in_link = True
        if tag in SPACES:
            self.text.append(" ")
        if tag not in BLOCKS:
            return
        self.flush()
        elements = self.page.elements
        while len(self.open) > 1 and tag in ENDED_BY.get(elements[self.open[-1]].tag, ()):
            self.open.pop()
        if tag in VOID:
            return
        named = dict(attrs)
        words = re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", " ".join(
            named.get(k) or "" for k in ("class", "id", "role"))).lower())
        hint = next((_HINT_OF[w] for w in words if w in _HINT_OF), "none")
        elements.append(Element(tag, self.open[-1], hint, MARK in named))
        self.open.append(len(elements) - 1)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.end_hidden(tag)
        if tag not in FOREIGN and self.foreign() is None:
            self.handle_starttag(tag, attrs)  # HTML ignores the slash

    def handle_endtag(self, tag: str) -> None:
        if self.hidden:
            if tag in self.hidden:
                del self.hidden[len(self.hidden) - 1 - self.hidden[::-1].index(tag):]
            return
        if tag == "a":
            self.in_link = False
        if tag in BLOCKS:
            self.flush()
            tags = [self.page.elements[i].tag for i in self.open]
            if tag in tags:
                del self.open[len(tags) - 1 - tags[::-1].index(tag):]

    def handle_data(self, data: str) -> None:
        if self.hidden[-1:] == ["head"] and data.strip():
            self.hidden.pop()
        if not self.hidden:
            self.text.append(data)
            n = len(data) - data.count(" ")
            element = self.page.elements[self.open[-1]]
            element.chars += n
            element.linked += n * self.in_link


def read_page(html: str) -> Page:
    """Parse a page leniently; unclosed elements end where HTML ends them."""
    reader = _Reader()
    reader.feed(html)
    reader.close()
    reader.flush()
    elements = reader.page.elements
    for e in reversed(elements[1:]):  # of the whole subtree
        elements[e.parent].chars += e.chars
        elements[e.parent].linked += e.linked
    for e in elements:
        links = 0 if not e.linked else 1 + int(3 * e.linked / max(1, e.chars))
        e.kinds = (("tag", e.tag), ("hint", e.hint), ("links", links), ("size", min(4, len(str(e.chars)) if e.chars else 0)))
    return reader.page


@dataclass
class TreeModel:
    """Log potentials: of a feature under (boilerplate, content), of a child's label given its parent's."""

    nodes: dict[tuple, np.ndarray]
    edges: np.ndarray
    root: np.ndarray

    def marginals(self, page: Page) -> np.ndarray:
        """P(content) of each element, by messages up to the root and back down."""
        neutral = np.zeros(2)
        own = np.array([sum((self.nodes.get(k, neutral) for k in e.kinds), neutral) for e in page.elements])
        own[0] += self.root
        up = np.zeros_like(own)
        for i in range(len(own) - 1, 0, -1):
            up[i] = np.logaddexp(*(self.edges + own[i]).T)
            own[page.elements[i].parent] += up[i]
        total = own  # of the root it is the belief already
        for i in range(1, len(own)):
            from_parent = total[page.elements[i].parent] - up[i]
            total[i] += np.logaddexp(*(self.edges + from_parent[:, None]))
        return 1 / (1 + np.exp(np.clip(total[:, 0] - total[:, 1], -500, 500)))


def train(pages: Iterable[str], smoothing: float = 0.5) -> TreeModel:
    """Count the potentials on pages whose content elements carry the attribute ``MARK``."""
    seen: dict[tuple, np.ndarray] = {}
    edges, labels = np.full((2, 2), smoothing), np.full(2, smoothing)
    for page in map(read_page, pages):
        label = [int(bool(e.marked)) for e in page.elements]
        for e, y in zip(page.elements, label, strict=True):
            labels[y] += 1
            if e.parent >= 0:
                edges[label[e.parent], y] += 1
            for kind in e.kinds:
                seen.setdefault(kind, np.full(2, smoothing))[y] += 1
    nodes = {kind: np.log(n / labels) for kind, n in seen.items()}
    return TreeModel(nodes, np.log(edges / edges.sum(1, keepdims=True)), np.log([0.9, 0.1]))


@cache
def default_model() -> TreeModel:
    return train(labelled_pages())


def main_text(html: str | None, model: TreeModel) -> str:
    """Text blocks of elements that are likelier content than not, in page order."""
    if not html:
        return ""
    page = read_page(html)
    content = model.marginals(page) >= 0.5
    return "\n".join(text for i, text in page.blocks if content[i])


def extract_text(pages: DataFrame, model: TreeModel | None = None,
                 id_cols: tuple[str, ...] = ("page_id", "url"), html_col: str = "html") -> DataFrame:
    """One row per row of ``pages``: its id columns, text and n_chars (code points).

    A null or empty page has empty text. Other columns are ignored, repeated rows stay.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model or default_model())

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(html, shared.value) for html in batch.pop("html_")]
            yield batch.assign(text=texts, n_chars=[len(t) for t in texts])

    rows = pages.select(*id_cols, F.col(html_col).alias("html_"))
    return map_batches(rows, extract, "text string, n_chars long", id_cols)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of all web pages."""
    return extract_text(spark.read.parquet(f"{tables_dir}/pages.parquet"))
