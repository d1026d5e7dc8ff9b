"""Extract the main text of web pages with a model over the tree of blocks.

A page becomes a tree of block elements. Each is content or not: its tag, names
and text speak for either, and so do its parent and children, through one
potential per link. Messages passed up and down the tree sum over all labelings
and give each block's probability of being content.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quayside.llm.words import text_slices

# Elements that hold no text for readers. A page's head is not among them: its end
# tag may be missing, and all elements in it that hold text are.
HIDDEN = frozenset("script style title noscript template svg math iframe object textarea select canvas audio video".split())
# Elements that stand within a line of text; every other element is a block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q s samp small span strike strong sub sup time tt u var wbr br".split())
EMPTY = frozenset("area base col embed hr img input link meta param source track wbr br".split())
# Elements whose start ends an open one of the same kind.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
# What may stand in a list of choices; anything else ends it.
IN_SELECT = frozenset("option optgroup hr script template".split())
NOWHERE = (math.inf, 0)
SURROUND = frozenset("nav header footer aside form menu dialog button fieldset".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Parts of class, id and role names, by what such blocks hold.
SURROUND_NAME = re.compile(
    r"(?:^|[\W_])(?:nav|menu|header|footer|foot|side|sidebar|rail|ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notice|alert|popup|modal|overlay|comments?|commentlist|repl(?:y|ies)|respond|disqus"
    r"|related|recommend\w*|share|sharing|social|widget|breadcrumbs?|pagination|pager|subscribe|newsletter|signup|login|search|form|copyright|legal|tags?|toolbar|complementary|contentinfo|navigation|outbrain|taboola)(?:[\W_]|\d|$)"
)
CONTENT_NAME = re.compile(r"(?:^|[\W_])(?:article\w*|content|post|entry|story|body|text|main|prose|page)(?:[\W_]|$)")
# Names that tell what a block goes with or is about, not what it is.
BESIDE_NAME = re.compile(r"(?<!\S)(?:with|without|has|no|is)-\S+")
TOPIC_NAME = re.compile(r"(?<!\S)(?:tag|category|type|format)-\S+")
# Elements that hold all of a page, whatever they are called.
WHOLE = frozenset("html body".split())
_HUMP = re.compile(r"(?<=[a-z])(?=[A-Z])")


@dataclass
class Page:
    """Blocks in page order (a parent before its children) and their pieces of text."""

    parents: list[int] = field(default_factory=lambda: [-1])
    marks: list[tuple] = field(default_factory=lambda: [(False,) * 9])
    chars: list[int] = field(default_factory=lambda: [0])
    linked: list[int] = field(default_factory=lambda: [0])
    stops: list[int] = field(default_factory=lambda: [0])
    labels: list[int] = field(default_factory=lambda: [0])
    texts: list[tuple[int, str]] = field(default_factory=list)
    #: Blocks whose name alone sets them apart from the content.
    named: set[int] = field(default_factory=set)
    #: Headings of the first level.
    titles: set[int] = field(default_factory=set)

    def settle(self) -> None:
        """Hand marks on to inner blocks.

        A block that holds a heading of the first level and most of the page's
        text is no surrounding, whatever its name.
        """
        chars, titled = list(self.chars), [i in self.titles for i in range(len(self.chars))]
        for i in range(len(chars) - 1, 0, -1):
            chars[self.parents[i]] += chars[i]
            titled[self.parents[i]] |= titled[i]
        for i in range(1, len(chars)):
            aside, main = self.marks[i][:2]
            if i in self.named and titled[i] and 2 * chars[i] > chars[0]:
                aside = False
            above = self.marks[self.parents[i]]
            self.marks[i] = (aside, main, above[0] or above[2], above[1] or above[3], *self.marks[i][4:])

    def features(self) -> np.ndarray:
        marks = np.array(self.marks, float)
        chars, linked, stops = (np.array(x, float) for x in (self.chars, self.linked, self.stops))
        text = np.column_stack([np.ones(len(chars)), chars == 0, np.minimum(np.log1p(chars), 7) / 7, linked / (chars + 1), np.minimum(stops, 3) / 3])
        return np.hstack([marks, text])


class _Reader(HTMLParser):
    """Builds a Page; tags may be missing or out of place."""

    def __init__(self, shown: dict[str, tuple[int, int]]) -> None:
        """``shown`` gives the place from which on a hidden element is read after all."""
        super().__init__()
        self.shown, self.hidden_at = shown, (0, 0)
        self.page, self.open, self.hidden = Page(), [("", 0)], ""
        self.counts: Counter[str] = Counter()
        self.pieces: list[str] = []
        self.in_link = False

    def flush(self) -> None:
        text, at = " ".join("".join(self.pieces).split()), self.open[-1][1]
        self.pieces = []
        if text:
            self.page.texts.append((at, text))
            self.page.chars[at] += len(text)
            self.page.stops[at] += sum(map(text.count, ".!?,;。、"))

    def leave(self, depth: int) -> None:
        self.flush()
        self.counts.subtract(tag for tag, _ in self.open[depth:])
        del self.open[depth:]
        self.in_link = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.hidden == "select" and tag not in IN_SELECT:
            self.hidden = ""
        if self.hidden or tag == "head":
            return
        if tag in HIDDEN and self.getpos() < self.shown.get(tag, NOWHERE):
            self.hidden, self.hidden_at = tag, self.getpos()
        elif tag in INLINE:
            self.in_link = self.in_link or tag == "a"
            if tag in ("br", "img"):
                self.pieces.append(" ")
        else:
            self.flush()
            ends = ENDS.get(tag, ())
            for depth in range(len(self.open) - 1, 0, -1):
                name = self.open[depth][0]
                if name == "p" or name in ends:
                    self.leave(depth)
                elif not (tag in ("tr", "td", "th") and name in ("td", "th")):
                    break
            if tag not in EMPTY:
                self.enter(tag, dict(attrs))

    def enter(self, tag: str, attrs: dict[str, str | None]) -> None:
        page, parent = self.page, self.open[-1][1]
        names = _HUMP.sub("-", " ".join(attrs.get(a) or "" for a in ("class", "id", "role"))).lower()
        names = BESIDE_NAME.sub("", TOPIC_NAME.sub("", names) if tag == "article" else names)
        names = "" if tag in WHOLE else names
        named = bool(names and SURROUND_NAME.search(names))
        aside = tag in SURROUND or named
        main = tag in ("article", "main") or bool(names and not aside and CONTENT_NAME.search(names))
        if named and tag not in SURROUND:
            page.named.add(len(page.parents))
        if tag == "h1":
            page.titles.add(len(page.parents))
        marks = (aside, main, False, False, tag == "p", tag in HEADINGS, tag == "li", tag in ("td", "th"), tag in ("blockquote", "pre", "figcaption"))
        page.parents.append(parent)
        page.marks.append(marks)
        page.labels.append(int(attrs["data-main"]) if "data-main" in attrs else page.labels[parent])
        for counts in (page.chars, page.linked, page.stops):
            counts.append(0)
        self.open.append((tag, len(page.parents) - 1))
        self.counts[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self.hidden == "select" and self.counts[tag] > 0:
            self.hidden = ""
        if self.hidden:
            self.hidden = "" if tag == self.hidden else self.hidden
        elif tag == "a":
            self.in_link = False
        elif self.counts[tag] > 0:
            for depth in range(len(self.open) - 1, 0, -1):
                if self.open[depth][0] == tag:
                    return self.leave(depth)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # Only these two can close themselves; in other tags the slash means nothing.
        if tag not in ("svg", "math"):
            self.handle_starttag(tag, attrs)

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.pieces.append(data)
            if self.in_link:
                self.page.linked[self.open[-1][1]] += len(data.strip())


def read_page(html: str) -> Page:
    """Parse a page as far as it can be read.

    A hidden element that is never closed would hide all that follows. The page
    is then read again with that kind of element shown from there on; scripts and
    styles stay hidden.
    """
    shown: dict[str, tuple[int, int]] = {}
    while True:
        reader = _Reader(shown)
        reader.feed(html)
        reader.close()
        if reader.hidden in ("", "script", "style"):
            break
        shown[reader.hidden] = reader.hidden_at
    reader.flush()
    reader.page.settle()
    return reader.page


@dataclass(frozen=True)
class BlockModel:
    """Weights of a block's own features, and of links between equal labels."""

    weights: np.ndarray
    both_content: float
    both_other: float

    def marginals(self, parents: list[int], own: list[float]) -> list[float]:
        """Each block's probability of being content, given log-odds from its features.

        Messages are log-odds, too: first from the leaves to the root, then back.
        """
        a, b = math.exp(self.both_content), math.exp(self.both_other)

        def through_link(odds: float) -> float:
            e = math.exp(max(-50.0, min(50.0, odds)))
            return math.log((a * e + 1) / (e + b))

        up, total = [0.0] * len(own), list(own)
        for i in range(len(own) - 1, 0, -1):
            up[i] = through_link(total[i])
            total[parents[i]] += up[i]
        for i in range(1, len(own)):
            total[i] += through_link(total[parents[i]] - up[i])
        return [1 / (1 + math.exp(-max(-50.0, min(50.0, t)))) for t in total]


def train_blocks(pages: list[Page], rounds: int = 400, l2: float = 1e-3) -> BlockModel:
    """Fit the potentials to labelled pages.

    Maximises the odds of each block's label given its features and the labels
    of its parent and children, which needs no sums over labelings.
    """
    rows, labels = [], []
    for page in pages:
        y, parents = np.array(page.labels, float), np.array(page.parents)
        content, other = np.zeros(len(y)), np.zeros(len(y))
        np.add.at(content, parents[1:], y[1:])
        np.add.at(other, parents[1:], 1 - y[1:])
        content[1:] += y[parents[1:]]
        other[1:] += 1 - y[parents[1:]]
        rows.append(np.column_stack([page.features(), content, -other]))
        labels.append(y)
    x, y = np.vstack(rows), np.concatenate(labels)
    w = np.zeros(x.shape[1])
    for _ in range(rounds):  # Newton steps would overshoot on separable pages
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curvature = (x * (0.25)).T @ x / len(y) + l2 * np.eye(len(w))
        w -= np.linalg.solve(curvature, x.T @ (p - y) / len(y) + l2 * w)
        w[-2:] = np.clip(w[-2:], 0, 1.5)
    return BlockModel(w[:-2], float(w[-2]), float(w[-1]))


def main_text(page: Page, model: BlockModel) -> str:
    """Texts of the blocks that are likelier content than not, one a line."""
    content = model.marginals(page.parents, (page.features() @ model.weights).tolist())
    return "\n".join(text for at, text in page.texts if content[at] > 0.5)


def extract_texts(pages: DataFrame, model: BlockModel) -> DataFrame:
    """Main text of every page of ``pages(page_id, url, html, ...)``.

    Returns page_id, url, text (empty if there is none, as for null html) and
    n_chars, its code points. Other columns are ignored.
    """

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, pages_ in text_slices(batch, "html"):
                texts = [main_text(read_page((html or b"").decode()), model) for html in pages_]
                columns = [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
                yield pa.record_batch(columns, names=["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(extracted, f"page_id {kind}, url string, text string, n_chars long")
