"""Main text of web pages by gradient-boosted trees over the page's elements.

Every block-level element gets the probability that it holds main text, from
the text and link density of its subtree, the words in its attributes, its
depth and how it compares with its siblings.  The choice is then made for the
whole tree at once: an element can only be kept inside kept ones, and the most
likely such selection wins.  Each page is handled by itself in one pass.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from padron.llm.page_layouts import NAMES, made_up_page
from padron.llm.storage import bound_batches, stored

TRAINING_PAGES = 1500
TREES, DEPTH = 30, 5

# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements whose text is never shown as prose.
HIDDEN = frozenset("head title script style noscript template iframe object svg canvas button select textarea option datalist".split())
# Elements that may stand in a page's head; any other one ends it, with or without an end tag.
HEAD = frozenset("base link meta title script style noscript template".split())
# Elements that start a block of their own.
BLOCKS = frozenset("""
    html body address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3
    h4 h5 h6 header hgroup legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul
""".split()) | HIDDEN
# An opening tag on the left ends open elements on the right; every block ends a paragraph.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
KINDS = ["article main", "section div", "p blockquote pre", "h1", "h2 h3 h4 h5 h6", "ul ol menu dl li dt dd", "nav", "aside", "header", "footer", "table tr td th", "form"]
KIND = {tag: i for i, tags in enumerate(KINDS) for tag in tags.split()}
GOOD = frozenset(NAMES["article"].split())
BAD = frozenset(w for kind, names in NAMES.items() if kind != "article" for name in names.split() for w in name.split("-")) - {"site", "top", "text", "list"}
_SENTENCE = re.compile(r"[.!?](?=\s|$)")


@dataclass
class Element:
    tag: str
    parent: int
    depth: int
    names: frozenset[str] = frozenset()
    main: bool = False
    children: list[int] = field(default_factory=list)
    chars: int = 0
    linked: int = 0
    words: int = 0
    sentences: int = 0
    tags: int = 1


class Page(HTMLParser):
    """The block-level elements of a page in opening order, and its text blocks with their element."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.elements = [Element("", -1, 0)]
        self.blocks: list[tuple[int, str]] = []
        self.open, self.hidden, self.link = [0], 0, 0  # link: number of elements around the open link
        self.text: list[str] = []
        self.linked = 0
        self.feed(html)
        self.close()
        self.flush()
        for i in range(len(self.elements) - 1, 0, -1):
            own, parent = self.elements[i], self.elements[self.elements[i].parent]
            for name in ("chars", "linked", "words", "sentences", "tags"):
                setattr(parent, name, getattr(parent, name) + getattr(own, name))
            parent.main |= own.main

    def flush(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            own = self.elements[self.open[-1]]
            self.blocks.append((self.open[-1], text))
            own.chars += len(text)
            own.linked += min(self.linked, len(text))
            own.words += text.count(" ") + 1
            own.sentences += len(_SENTENCE.findall(text))
        self.text, self.linked = [], 0

    def leave(self, count: int) -> None:
        self.flush()
        for i in self.open[count:]:
            self.hidden -= self.elements[i].tag in HIDDEN
        del self.open[count:]
        if self.link > count:
            self.link = 0

    def end_head(self) -> None:
        if self.elements[self.open[-1]].tag == "head":
            self.leave(len(self.open) - 1)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HEAD:
            self.end_head()
        if tag not in BLOCKS:
            self.elements[self.open[-1]].tags += 1
            if tag == "a":
                self.link = len(self.open)
            if tag in ("br", "hr"):
                self.text.append("\n")
            return
        self.flush()
        while self.elements[self.open[-1]].tag in ENDS.get(tag, ()) or self.elements[self.open[-1]].tag == "p":
            self.leave(len(self.open) - 1)
        found = dict(attrs)
        names = frozenset(re.findall(r"[a-z]+(?:-[a-z]+)*", " ".join(filter(None, map(found.get, ("class", "id", "role")))).lower()))
        names |= {part for name in names for part in name.split("-")}
        parent = self.open[-1]
        self.elements[parent].children.append(len(self.elements))
        self.open.append(len(self.elements))
        self.elements.append(Element(tag, parent, self.elements[parent].depth + 1, names, "data-main" in found))
        self.hidden += tag in HIDDEN

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag == "svg":  # HTML's own elements stay open in spite of the slash
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag not in BLOCKS:
            if tag == "a":
                self.link = 0
            return
        for at in range(len(self.open) - 1, 0, -1):
            if self.elements[self.open[at]].tag == tag:
                self.leave(at)
                return

    def handle_data(self, data: str) -> None:
        if data.strip():
            self.end_head()
        if not self.hidden:
            self.text.append(data)
            self.linked += len(data) if self.link else 0

    def features(self) -> list[list[float]]:
        """One row for each element; attribute words and element kinds count for what they enclose, too."""
        whole, out = max(1, self.elements[0].chars), []
        around = [(0.0, 0.0, -1.0)] * len(self.elements)
        siblings: dict[tuple[int, str], tuple[int, int]] = {}  # number and characters of a parent's children with one tag
        for e in self.elements[1:]:
            count, chars = siblings.get((e.parent, e.tag), (0, 0))
            siblings[e.parent, e.tag] = count + 1, chars + e.chars
        for i, e in enumerate(self.elements):
            good, bad = float(e.tag in ("article", "main") or not GOOD.isdisjoint(e.names)), float(not BAD.isdisjoint(e.names))
            parent = self.elements[max(0, e.parent)]
            outer = around[max(0, e.parent)]
            kind = KIND.get(e.tag, -1)
            around[i] = (max(good, outer[0]), max(bad, outer[1]), float(kind) if kind in (0, 6, 7, 8, 9) else outer[2])
            alike, alike_chars = siblings.get((e.parent, e.tag), (0, 0))
            row = [0.0] * (len(KINDS) + 1)
            row[kind] = 1.0
            out.append([
                *row, good, bad, *outer, e.depth, math.log1p(e.chars), math.log1p(e.words), e.linked / max(1, e.chars), e.chars / e.tags,
                e.sentences / max(1, e.words), e.chars / whole, e.chars / max(1, parent.chars), parent.linked / max(1, parent.chars), parent.chars / whole,
                len(parent.children), alike, alike_chars / whole, len(e.children),
            ])
        return out


def selection(page: Page, likely: np.ndarray) -> list[bool]:
    """The most likely set of elements in which every kept element lies in kept ones."""
    yes, no = np.log(likely).tolist(), np.log1p(-likely).tolist()
    gain = [0.0] * len(yes)  # of keeping the element and the best of its subtree, over dropping all of it
    for i in range(len(yes) - 1, -1, -1):
        gain[i] += yes[i] - no[i]
        if i and gain[i] > 0:
            gain[page.elements[i].parent] += gain[i]
    keep = [gain[0] > 0]
    for i in range(1, len(yes)):
        keep.append(keep[page.elements[i].parent] and gain[i] > 0)
    return keep


@dataclass(frozen=True)
class PageModel:
    """Trees as arrays: each node's feature, threshold, two successors and, in leaves, the value."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    below: np.ndarray
    above: np.ndarray
    value: np.ndarray

    def probability(self, rows: np.ndarray) -> np.ndarray:
        total, each = np.zeros(len(rows)), np.arange(len(rows))
        for root in self.roots:
            at = np.full(len(rows), root)
            for _ in range(DEPTH):
                at = np.where(rows[each, self.feature[at]] <= self.threshold[at], self.below[at], self.above[at])
            total += self.value[at]
        return np.clip(1 / (1 + np.exp(-2 * total)), 1e-6, 1 - 1e-6)

    def main_text(self, html: str | None) -> str:
        """Main text of one page: its blocks in page order, one per line; empty if there is none."""
        page = Page(html or "")
        if not page.blocks:
            return ""
        keep = selection(page, self.probability(np.array(page.features())))
        return "\n".join(text for element, text in page.blocks if keep[element])

    def column(self, html: Column) -> Column:
        """The main text for a column of whole pages; an empty string for a null or empty page."""
        spark = SparkSession.active()
        bound_batches(spark)
        shared = spark.sparkContext.broadcast(self)

        @F.arrow_udf("string")
        def extracted(pages: pa.Array) -> pa.Array:
            return pa.array([shared.value.main_text(p.as_py()) for p in pages], pa.string())

        return extracted(html)


def read_trees(description: str, weights: list[float]) -> PageModel:
    """Turn Spark's printed form of a tree ensemble into arrays."""
    roots, nodes = [], []

    def take(lines: Iterator[str]) -> int:
        line, at = next(lines), len(nodes)
        if line.startswith("Predict"):
            nodes.append([0, 0.0, at, at, float(line.split()[1]) * weights[len(roots) - 1]])
            return at
        feature, threshold = re.match(r"If \(feature (\d+) <= ([^)]+)\)", line).groups()
        nodes.append([int(feature), float(threshold), 0, 0, 0.0])
        nodes[at][2] = take(lines)
        next(lines)
        nodes[at][3] = take(lines)
        return at

    lines = iter([line.strip() for line in description.splitlines()[1:] if line.strip()])
    for _ in weights:
        next(lines)
        roots.append(len(nodes))
        take(lines)
    feature, threshold, below, above, value = map(np.array, zip(*nodes, strict=True))
    return PageModel(np.array(roots), feature, threshold, below, above, value)


def train_page_model(spark: SparkSession, pages: int = TRAINING_PAGES) -> PageModel:
    """Fit the classifier on the elements of ``pages`` made-up pages."""

    def elements(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for seed in batch["id"]:
                page = Page(made_up_page(int(seed)))
                yield pd.DataFrame({"label": [float(e.main) for e in page.elements], "features": page.features()})

    rows = spark.range(0, pages, 1, 8).mapInPandas(elements, "label double, features array<double>")
    rows = stored(rows.select("label", array_to_vector("features").alias("features")), "page-elements")
    fitted = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=1).fit(rows)
    return read_trees(fitted.toDebugString, fitted.treeWeights)
