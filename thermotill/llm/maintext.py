"""Main text of web pages by inference on the page's element tree.

Every element and text run is a node that is either main text or not.  A node's
own potential comes from its tag, its class and id words, the length of its text
and whether it is linked; an edge potential says how likely a child shares its
parent's state.  Both are estimated from labelled pages.  Messages passed from
the leaves to the root and back give each node's exact marginal, and the text
runs with a marginal above one half form the main text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermotill.llm.labelled_pages import labelled_pages
from thermotill.llm.textarrays import sliced

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(script|style|noscript|template|head|title|svg|textarea|select|iframe)\b[^>]*+(?:>.*?(?:</\1\s*>|(?=<body\b)|\Z)|\Z)
    |<(/?)([a-z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)(?:>|\Z)
    |<[!?/][^>]*+(?:>|\Z)""",
    re.S | re.I | re.X,
)
MARKED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
LABEL = re.compile(r"""\bdata-main\s*=\s*["']?([01])""")
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data dfn em font i img ins kbd label mark q s samp small span strike strong sub sup "
    "time tt u var wbr".split()
)
# Start tags that end an open element of the second set, up to the nearest container.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
CONTAINERS = frozenset("body html div article section main aside nav header footer table ul ol dl form blockquote".split())
TAGS = (
    "article main section div p h1 h2 h3 h4 ul ol li table tr td pre blockquote figure nav header footer aside form "
    "button label a span body"
).split()
# Parts of class and id words that tell page furniture from main text.
FURNITURE = re.compile(
    r"nav|menu|foot|head|side|(?:^|[\W_])ads?(?:$|[\W_])|advert|banner|cookie|notice|consent|comment|share|social|relat|form|"
    r"login|newsletter|subscri|promo|sponsor|widget|crumb|copyright|popup|modal|legal|toolbar|pagination",
    re.I,
)
CONTENT = re.compile(r"content|article|post|entry|story|text|main|body", re.I)
LENGTHS = (0, 20, 60, 150, 400)
KINDS = 3 * (len(TAGS) + 1) + 2 * (len(LENGTHS) + 1)


@dataclass
class PageNodes:
    """Element trees of several pages; a parent always stands before its children, -1 marks a root."""

    parent: list[int] = field(default_factory=list)
    depth: list[int] = field(default_factory=list)
    kind: list[int] = field(default_factory=list)
    label: list[int] = field(default_factory=list)
    texts: list[tuple[int, int, int, str]] = field(default_factory=list)  # (node, page, block, text)

    def _add(self, parent: int, kind: int, label: int) -> int:
        self.parent.append(parent)
        self.depth.append(self.depth[parent] + 1 if parent >= 0 else 0)
        self.kind.append(kind)
        self.label.append(label)
        return len(self.parent) - 1

    def read(self, page: int, html: str) -> None:
        """Add one page.  Unclosed and misplaced tags are tolerated."""
        root = self._add(-1, _element_kind("", ""), 0)
        stack = [("", root, False)]
        opened = Counter()  # tags on the stack by name: most searches end without a walk
        block, at = 0, 0
        for token in [*TOKEN.finditer(html), None]:
            text = html[at : token.start()] if token else html[at:]
            if text and not text.isspace():
                _, above, linked = stack[-1]
                size = sum(len(text) > limit for limit in LENGTHS)
                node = self._add(above, 3 * (len(TAGS) + 1) + 2 * size + linked, self.label[above])
                self.texts.append((node, page, block, text))
            elif text and self.texts and self.texts[-1][1:3] == (page, block):
                self.texts.append((self.texts[-1][0], page, block, " "))
            if token is None:
                break
            at = token.end()
            name = token[3]
            if not name:
                continue
            name = name.lower()
            if name == "br" and self.texts and self.texts[-1][1:3] == (page, block):
                self.texts.append((self.texts[-1][0], page, block, " "))
            if name not in INLINE:
                block += 1
            if token[2]:
                while opened[name]:
                    closed = stack.pop()[0]
                    opened[closed] -= 1
                    if closed == name:
                        break
                continue
            if name in VOID:
                continue
            ends = CLOSES.get(name, ()) if name in CLOSES else () if name in INLINE else ("p",)
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] in CONTAINERS or not any(opened[end] for end in ends):
                    break
                if stack[i][0] in ends:
                    opened.subtract(name for name, *_ in stack[i:])
                    del stack[i:]
            above, linked = stack[-1][1:]
            mark = LABEL.search(token[4]) if "data-main" in token[4] else None
            node = self._add(above, _element_kind(name, token[4]), int(mark[1]) if mark else self.label[above])
            stack.append((name, node, linked or name == "a"))
            opened[name] += 1


@lru_cache(maxsize=100_000)
def _element_kind(name: str, attributes: str) -> int:
    """The potential class of an element: its tag and what its class and id words hint at."""
    words = " ".join(MARKED.findall(attributes)) if attributes else ""
    hint = 1 if FURNITURE.search(words) else 2 if CONTENT.search(words) else 0
    return 3 * (TAGS.index(name) if name in TAGS else len(TAGS)) + hint


@dataclass
class MainTextModel:
    """Log potentials: of each node kind in both states, and of child states given the parent's."""

    nodes: np.ndarray  # (KINDS, 2)
    edges: np.ndarray  # (parent state, child state)

    def marginals(self, tree: PageNodes) -> np.ndarray:
        """Probability that each node is main text, by sum-product messages over all trees at once."""
        parent, depth = np.array(tree.parent), np.array(tree.depth)
        belief = self.nodes[np.array(tree.kind)].copy()
        order = np.argsort(depth, kind="stable")
        levels = np.split(order, np.searchsorted(depth[order], np.arange(1, depth.max(initial=0) + 1)))
        upward = np.zeros_like(belief)
        for level in reversed(levels[1:]):
            joint = belief[level][:, None, :] + self.edges
            upward[level] = np.logaddexp(joint[..., 0], joint[..., 1])
            for state in (0, 1):
                np.add.at(belief[:, state], parent[level], upward[level][:, state])
        for level in levels[1:]:
            rest = belief[parent[level]] - upward[level]
            joint = rest[:, :, None] + self.edges
            belief[level] += np.logaddexp(joint[:, 0], joint[:, 1])
        return 1 / (1 + np.exp(np.clip(belief[:, 0] - belief[:, 1], -500, 500)))

    def extract(self, pages: list[str]) -> list[str]:
        """The main text of each page: one line per block."""
        tree = PageNodes()
        for page, html in enumerate(pages):
            tree.read(page, html)
        chosen = self.marginals(tree) > 0.5 if pages else []
        lines: list[dict[int, list[str]]] = [{} for _ in pages]
        for node, page, block, text in tree.texts:
            if chosen[node]:
                lines[page].setdefault(block, []).append(text)
        texts = []
        for blocks in lines:
            joined = (" ".join(unescape("".join(parts)).split()) for parts in blocks.values())
            texts.append("\n".join(line for line in joined if line))
        return texts


def fit_main_text(pages: list[str]) -> MainTextModel:
    """Estimate the potentials from pages whose main text is marked with ``data-main``."""
    tree = PageNodes()
    for page, html in enumerate(pages):
        tree.read(page, html)
    parent, kind, label = np.array(tree.parent), np.array(tree.kind), np.array(tree.label)
    nodes = np.full((KINDS, 2), 0.5)
    np.add.at(nodes, (kind, label), 1)
    edges = np.full((2, 2), 0.5)
    child = parent >= 0
    np.add.at(edges, (label[parent[child]], label[child]), 1)
    return MainTextModel(np.log(nodes / nodes.sum(axis=0)), np.log(edges / edges.sum(axis=1, keepdims=True)))


def extract_main_text(
    pages: DataFrame, model: MainTextModel | None = None, html: str = "html", key: str = "page_id", url: str = "url"
) -> DataFrame:
    """The main text of every page: key, url, ``text`` and ``n_chars`` (its code points).

    Null and empty pages, and pages without main text, give an empty text.
    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by a line feed.  Without a ``model`` the one
    fitted on the built-in labelled pages is used.
    """
    model = model or fit_main_text(labelled_pages())
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.coalesce(F.col(html), F.lit("")).alias("body"))

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in sliced(batch, "body"):
                texts = model.extract(part.column("body").to_pylist())
                columns = [part.column("key"), part.column("url"), pa.array(texts, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["key", "url", "text"])

    kinds = [rows.schema[name].dataType.simpleString() for name in ("key", "url")]
    texts = rows.mapInArrow(extracted, f"key {kinds[0]}, url {kinds[1]}, text string")
    return texts.select(F.col("key").alias(key), F.col("url").alias(url), "text", F.char_length("text").cast("long").alias("n_chars"))
