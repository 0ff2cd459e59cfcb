"""Main text of web pages by a tree-structured graphical model.

Every block element of a page is a node that is main text or not. Its names and the text in
it speak for one or the other, and a parent-child potential, which depends on its tag, ties
it to the element around it. Sum-product messages, first upward and then downward, give each node's exact
marginal; the text of nodes that are likelier main text than not is kept.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements that stand within a line of text.
_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s "
                    "samp small span strike strong sub sup time tt u var wbr object param embed "
                    # formulas
                    "math semantics annotation annotation-xml maction menclose merror mfenced mfrac mglyph mi mlabeledtr "
                    "mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace msqrt mstyle msub msubsup msup "
                    "mtable mtd mtext mtr munder munderover none".split())
#: Inline elements that part the words before and after their start.
_SPACED = frozenset("br mtd annotation annotation-xml".split())
_VOID = frozenset("area base col embed hr img input link meta param source track wbr br".split())
#: Elements whose content is never shown as text of the page.
_HIDDEN = frozenset("script style template noscript title head select datalist option textarea button svg iframe".split())
#: Elements that can stand in a head; any other start tag, or text, ends it.
_IN_HEAD = frozenset("html head title base basefont bgsound link meta style script noscript noframes template".split())
#: A start tag on the left closes an open element on the right.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
_NAME = re.compile(r"[a-z]+")
#: Features kept in the model, the most frequent first.
MAX_FEATURES = 20_000


class _Page(HTMLParser):
    """A page as block elements in page order, each with its parent, and the text blocks in them."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.names, self.marks = ["html"], [-1], [[]], [None]
        self.sizes, self.linked = [0], [0]  # characters directly in the element, and those in links
        self.blocks: list[tuple[int, str]] = []
        self.open, self.text, self.hidden, self.links = [0], [], [], 0
        self.feed(html)
        self.close()
        self._end_block()

    def _end_block(self) -> None:
        if text := " ".join("".join(self.text).split()):
            self.blocks.append((self.open[-1], text))
        self.text = []

    def _close(self, depth: int) -> None:
        self._end_block()
        del self.open[depth:]
        self.links = 0

    def handle_starttag(self, tag, attrs):
        if tag == "body" or (self.hidden == ["head"] and tag not in _IN_HEAD):
            self.hidden = []
        if tag in _HIDDEN:
            self._hide(tag)
            return
        if self.hidden:
            return
        if tag in _INLINE:
            self.links += tag == "a"
            if tag in _SPACED:
                self.text.append(" ")
            return
        self._end_block()
        if tag in _VOID or tag in ("html", "body"):
            return
        inner = [self.tags[n] for n in self.open]
        if inner[-1] == "p":  # no block stands in a paragraph
            self._close(len(inner) - 1)
        elif inner[-1] in _CLOSES.get(tag, ()):
            self._close(len(inner) - 1 - (tag == "tr" and inner[-1] != "tr" and inner[-2] == "tr"))
        values = dict(attrs)
        self.tags.append(tag)
        self.parents.append(self.open[-1])
        self.names.append(_NAME.findall(" ".join(values.get(k) or "" for k in ("class", "id", "role")).lower()))
        self.marks.append(values.get("data-main"))
        self.sizes.append(0)
        self.linked.append(0)
        self.open.append(len(self.tags) - 1)

    def _hide(self, tag: str) -> None:
        if tag == "head" and self.hidden:  # a second one means nothing
            return
        if tag not in ("script", "style", "title", "textarea"):
            self.text.append(" ")
        self.hidden.append(tag)

    def handle_startendtag(self, tag, attrs):
        if tag not in _HIDDEN:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if self.hidden:
            if tag in self.hidden:
                del self.hidden[self.hidden.index(tag):]
            return
        if tag in _INLINE:
            self.links = max(0, self.links - (tag == "a"))
            return
        for depth in range(len(self.open) - 1, 0, -1):
            if self.tags[self.open[depth]] == tag:
                self._close(depth)
                return
        self._end_block()

    def handle_data(self, data):
        if self.hidden == ["head"] and data.strip():
            self.hidden = []
        if self.hidden:
            return
        self.text.append(data)
        size = len(data.strip())
        self.sizes[self.open[-1]] += size
        if self.links:
            self.linked[self.open[-1]] += size

    def features(self, node: int) -> list[str]:
        size, linked = self.sizes[node], self.linked[node]
        share = "none" if not linked else "half" if 2 * linked < size else "most"
        return [f"links {share}", f"text {min(size.bit_length() // 2, 5)}",
                *{f"name {name}" for name in self.names[node] or ["none"]}]

    def tie(self, node: int, parent_is_main: int) -> str:
        """Name of the potential between a node and its parent; it depends on the node's tag."""
        place = "in page" if self.parents[node] == 0 else "in main" if parent_is_main else "in other"
        return f"{place} {self.tags[node]}"


def train_extractor(labelled: DataFrame) -> dict[str, tuple[float, float]]:
    """Log potentials learnt from `labelled` (html), whose `data-main` attributes mark main text.

    Each feature, and each pair of a parent's label and a node's tag, has one value
    for a node that isn't main text and one for a node that is. Counting is a Spark aggregation; the model has MAX_FEATURES entries at most.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = Counter()
        for batch in batches:
            for html in batch["html"].dropna():
                page, labels = _Page(html), []
                for node, (parent, mark, weight) in enumerate(zip(page.parents, page.marks, evidence_weights(page))):
                    labels.append(mark == "1" if mark is not None else node > 0 and labels[parent])
                    for name in [*page.features(node), "all"]:
                        seen[name, labels[-1]] += weight
                    if node:
                        tie = page.tie(node, labels[parent])
                        seen.update([(tie, labels[-1]), (tie.rpartition(" ")[0], labels[-1])])
        yield pd.DataFrame([(f, label, n) for (f, label), n in seen.items()], columns=["feature", "main", "n"])

    counts = (labelled.select("html").mapInPandas(count, "feature string, main boolean, n double").groupBy("feature")
              .agg(F.sum(F.when(~F.col("main"), F.col("n")).otherwise(0)).alias("no"),
                   F.sum(F.when(F.col("main"), F.col("n")).otherwise(0)).alias("yes"))
              .orderBy(F.desc(F.col("no") + F.col("yes")), "feature").limit(MAX_FEATURES).collect())
    total = next(((r["no"] + 2, r["yes"] + 2) for r in counts if r["feature"] == "all"), (2, 2))
    model = {}
    for r in counts:
        if r["feature"].startswith("in "):
            both = r["no"] + r["yes"] + 1
            model[r["feature"]] = (math.log((r["no"] + 0.5) / both), math.log((r["yes"] + 0.5) / both))
        elif r["feature"] != "all":
            model[r["feature"]] = tuple(math.log((r[k] + 0.5) / t) for k, t in zip(("no", "yes"), total))
    return model


def _log_sum(a: float, b: float) -> float:
    return max(a, b) + math.log1p(math.exp(-abs(a - b)))


def _ties(page: _Page, node: int, model: dict[str, tuple[float, float]]) -> list[tuple[float, float]]:
    """Log potentials of a node's labels beside either label of its parent; unknown tags share one."""
    names = [page.tie(node, label) for label in (0, 1)]
    return [model.get(name) or model.get(name.rpartition(" ")[0], (0.0, 0.0)) for name in names]


def evidence_weights(page: _Page) -> list[float]:
    """How much each node's features count: siblings that are alike speak with one voice.

    Otherwise a list of links, or many tiny paragraphs, would outvote the article around them.
    """
    kinds = [(parent, *sorted(page.features(node))) for node, parent in enumerate(page.parents)]
    alike = Counter(kinds)
    return [1 / alike[kind] for kind in kinds]


def main_text_marginals(page: _Page, model: dict[str, tuple[float, float]]) -> list[float]:
    """Probability of every node of the page's tree to be main text."""
    n = len(page.tags)
    ties = [_ties(page, node, model) for node in range(n)]
    own = []
    for node, weight in enumerate(evidence_weights(page)):
        known = [model[f] for f in page.features(node) if f in model]
        own.append([weight * sum(k[0] for k in known), weight * sum(k[1] for k in known)])
    own[0][1] -= 20.0  # the page as a whole isn't main text
    up = [(0.0, 0.0)] * n
    for node in range(n - 1, 0, -1):  # children come after their parents
        up[node] = tuple(_log_sum(t[0] + own[node][0], t[1] + own[node][1]) for t in ties[node])
        own[page.parents[node]][0] += up[node][0]
        own[page.parents[node]][1] += up[node][1]
    # `own` now holds a node's evidence and all from below; add what comes from above.
    for node in range(1, n):
        above = own[page.parents[node]]
        rest = above[0] - up[node][0], above[1] - up[node][1]
        for label in (0, 1):
            own[node][label] += _log_sum(rest[0] + ties[node][0][label], rest[1] + ties[node][1][label])
    return [1 / (1 + math.exp(max(-700.0, min(700.0, no - yes)))) for no, yes in own]


def extract(html: str | None, model: dict[str, tuple[float, float]]) -> str:
    """Main text of one page: its blocks in page order, one a line."""
    page = _Page(html or "")
    main = main_text_marginals(page, model)
    return "\n".join(text for node, text in page.blocks if main[node] > 0.5)


def extract_text(pages: DataFrame, model: dict[str, tuple[float, float]]) -> DataFrame:
    """`pages` with a column `text`, from the whole of `html`; an own column of that name is replaced.

    White space inside a block becomes one space. Null and empty pages, and those without
    main text, have an empty text. Rows are neither merged nor dropped.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def text(html: pd.Series) -> pd.Series:
        return html.map(lambda page: extract(page, shared.value))

    return pages.withColumn("text", text("html"))
