"""Extract the main text of web pages with a tree-structured graphical model.

The elements of a page form a tree. Each node is main text or not. Its tag and the words in its class,
id and role, and the length and links of its own text speak for one of the two; and a node tends to be what
its parent is. Two passes of sum-product messages, from the leaves to the root and back, give the exact
probability of each node given the whole page. All potentials are counted on labelled pages.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable
from functools import lru_cache
from html.parser import HTMLParser
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm import labelled_pages

BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hgroup hr iframe label legend li main menu nav ol option p pre section select summary table tbody td"
    " textarea tfoot th thead tr ul".split()
)
# A head may end without a tag, at the first text or element that cannot stand in it, so only its own parts are hidden.
HIDDEN = frozenset("script style template noscript title svg math object canvas audio video datalist".split())
# Elements that end an open paragraph, list item, cell and so on, up to the element that may hold several.
SIBLINGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr"}, {"table"}),
    "option": ({"option"}, {"select"}),
}
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
STRENGTH = 0.5
VARIANTS = 6


class Tree(HTMLParser):
    """Block elements of a page in page order, and their own runs of text.

    parent[i] is the position of i's parent (-1 for the root). Text between two block tags is a node of
    its own with the tag "#text"; texts[i] holds it with single blanks, and is empty for elements. Every page
    has a body, also where its tag is left out or comes late.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parent, self.features, self.texts, self.marks = [-1, 0], [["tag=#root"], ["name=body"]], ["", ""], [None, None]
        self.open: list[tuple[str, int]] = [("#root", 0), ("body", 1)]
        self.run: list[str] = []
        self.linked = self.in_link = self.hidden = 0
        self.feed(html)
        self.close()
        self.end_run()

    def add(self, features: list[str], text: str, mark: str | None) -> int:
        self.parent.append(self.open[-1][1])
        self.features.append(features)
        self.texts.append(text)
        self.marks.append(mark)
        return len(self.parent) - 1

    def end_run(self) -> None:
        text = " ".join("".join(self.run).split())
        if text:
            share = self.linked / max(1, sum(map(len, self.run)))
            size = min(6, len(text).bit_length() // 2)
            self.add(["tag=#text", f"size={size}", f"links={round(2 * min(share, 1))}"], text, None)
        self.run, self.linked, self.in_link = [], 0, 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in HIDDEN:
            self.hidden_tag = tag if not self.hidden else self.hidden_tag
            self.hidden += tag == self.hidden_tag
        elif self.hidden and tag == "body":
            self.hidden = 0
        if self.hidden:
            return
        if tag == "a":
            self.in_link = 1
        elif tag == "br":
            self.run.append(" ")
        if tag not in BLOCKS:
            return
        self.end_run()
        if self.open[-1][0] == "p":
            self.open.pop()
        if tag in SIBLINGS:
            same, holders = SIBLINGS[tag]
            for k in range(len(self.open) - 1, 0, -1):
                if self.open[k][0] in same:
                    del self.open[k:]
                    break
                if self.open[k][0] in holders:
                    break
        named = dict(attrs)
        words = {w.lower() for a in ("class", "id", "role") for w in NAME_PART.findall(named.get(a) or "")} | {tag}
        features, mark = [f"name={w}" for w in sorted(words)], next((a for a in ("main", "rest") if a in named), None)
        if tag == "body":
            self.features[1], self.marks[1] = features, mark
            return
        node = self.add(features, "", mark)
        if tag != "hr":
            self.open.append((tag, node))

    def handle_endtag(self, tag: str) -> None:
        if self.hidden:
            self.hidden -= tag == self.hidden_tag
            return
        if tag == "a":
            self.in_link = 0
        if tag not in BLOCKS:
            return
        self.end_run()
        for k in range(len(self.open) - 1, 1, -1):
            if self.open[k][0] == tag:
                del self.open[k:]
                break

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.run.append(data)
            self.linked += len(data) * self.in_link


class Model:
    """Log potentials: `own[feature]` for a node, `edge[parent][child]` between nodes; 1 is main text."""

    def __init__(self, pages: Iterable[str]):
        seen: dict[str, list[float]] = defaultdict(lambda: [STRENGTH, STRENGTH])
        totals, edges = [2 * STRENGTH, 2 * STRENGTH], [[STRENGTH, STRENGTH], [STRENGTH, STRENGTH]]
        for page in pages:
            tree, labels = Tree(page), []
            for i, mark in enumerate(tree.marks):
                above = labels[tree.parent[i]] if i else 0
                labels.append({"main": 1, "rest": 0}.get(mark, above))
                totals[labels[i]] += 1
                if i:
                    edges[above][labels[i]] += 1
                for feature in tree.features[i]:
                    seen[feature][labels[i]] += 1
        self.own = {f: [math.log(n / t) for n, t in zip(counts, totals)] for f, counts in seen.items()}
        self.edge = [[math.log(n / sum(row)) for n in row] for row in edges]

    def marginals(self, tree: Tree) -> list[float]:
        """Probability of each node to be main text, given the whole page."""
        n, unknown, edge = len(tree.parent), (0.0, 0.0), self.edge
        belief = []
        for features in tree.features:
            found = [self.own.get(f, unknown) for f in features]
            belief.append([sum(f[0] for f in found), sum(f[1] for f in found)])
        belief[0][1] -= 20.0
        up: list[tuple[float, float]] = [unknown] * n
        for i in range(n - 1, 0, -1):
            rest, main = belief[i]
            up[i] = (_log_sum(edge[0][0] + rest, edge[0][1] + main), _log_sum(edge[1][0] + rest, edge[1][1] + main))
            above = belief[tree.parent[i]]
            above[0] += up[i][0]
            above[1] += up[i][1]
        for i in range(1, n):
            above = belief[tree.parent[i]]
            rest, main = above[0] - up[i][0], above[1] - up[i][1]
            top = max(rest, main)
            belief[i][0] += _log_sum(rest + edge[0][0], main + edge[1][0]) - top
            belief[i][1] += _log_sum(rest + edge[0][1], main + edge[1][1]) - top
        return [1 / (1 + math.exp(min(700.0, rest - main))) for rest, main in belief]


def _log_sum(a: float, b: float) -> float:
    return max(a, b) + math.log1p(math.exp(-abs(a - b)))


@lru_cache(maxsize=1)
def default_model() -> Model:
    """The model of the built-in labelled pages, each filled in with texts of several lengths."""
    pages = []
    for k in range(VARIANTS):
        for page in labelled_pages.PAGES:
            turn = count(k)
            pages.append(re.sub("TEXT|LINE|WORD", lambda m: labelled_pages.FILLER[m[0]][next(turn) % len(labelled_pages.FILLER[m[0]])], page))
    return Model(pages)


def main_text(html: str | None, model: Model | None = None) -> str:
    """Main text of a page: one line per block, in page order, with single blanks inside."""
    tree = Tree(html or "")
    chances = (model or default_model()).marginals(tree)
    return "\n".join(text for text, chance in zip(tree.texts, chances) if text and chance > 0.5)


def extracted(pages: DataFrame, model: Model | None = None) -> DataFrame:
    """page_id, url and main text of each row of `pages` (page_id, url, html).

    The whole page is read. NULL, empty and broken pages give what text they have, or an empty string.
    Repeated rows are extracted each. Other columns are ignored, and an empty table stays empty.
    """

    @F.arrow_udf("string")
    def text(html: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py(), model) for page in html], pa.string())

    return pages.select("page_id", "url", text("html").alias("text"))
