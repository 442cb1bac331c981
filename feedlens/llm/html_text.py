"""Main text of web pages, by a graphical model over the document tree.

Each block element of a page is a variable: it holds main text or not.  Its own features (tag,
words of its class and id, length, share of link text) speak for one or the other; a potential
between parent and child makes neighbours agree.  The tree has no cycles, so one pass of
messages upward and one downward (sum-product) give the exact probability of every element.  The
weights are trained, through the same messages, on pages whose main text is marked.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from feedlens.llm.frames import byte_slices

#: Elements that begin and end a line of text.
BLOCK = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table
    tbody td tfoot th thead tr ul""".split())
#: Elements whose content is never text of the page.
HIDDEN = frozenset("""script style head title template noscript iframe object svg canvas audio video select
    textarea button datalist""".split())
#: Elements that can stand in a head; any other one ends it.
HEAD = frozenset("base basefont bgsound head link meta noframes noscript script style template title".split())
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Open elements that a new element of each kind closes, and where the search for them stops.
CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
          "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}),
          "th": ({"td", "th"}, {"tr", "table"})}
MARK = "data-main"
_NAME = re.compile(r"[a-z]+")


class PageTree(HTMLParser):
    """Block elements of a page in order, each with its parent and features, and its lines."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parent, self.tags, self.names, self.marks = [-1], ["html"], [()], [None]
        self.length, self.linked = [0], [0]
        self.lines: list[tuple[int, list[str]]] = [(0, [])]
        self.open: list[tuple[str, int]] = [("html", 0)]
        #: How many elements of each tag are open.
        self.opened: Counter[str] = Counter(["html"])
        #: The open hidden element and what is open inside it, also as counts.
        self.hidden: list[str] = []
        self.inside: Counter[str] = Counter()
        self.inline: Counter[str] = Counter()
        self.links = 0
        self.feed(html)
        self.close()

    # The page is fed whole, so what has no end by now never ends: a comment or a tag runs to the end of the page.
    def parse_comment(self, i: int, report: int = True) -> int:
        end = super().parse_comment(i, report)
        return len(self.rawdata) if end < 0 else end

    def parse_starttag(self, i: int) -> int:
        end = super().parse_starttag(i)
        return len(self.rawdata) if end < 0 else end

    def parse_endtag(self, i: int) -> int:
        end = super().parse_endtag(i)
        return len(self.rawdata) if end < 0 else end

    def _hide(self, tag: str) -> None:
        self.hidden.append(tag)
        self.inside[tag] += 1

    def _show(self) -> None:
        self.hidden, self.inside = [], Counter()

    def _line(self) -> None:
        self.lines.append((self.open[-1][1], []))

    def _close(self, tags: set[str], limit: set[str]) -> None:
        """Close the innermost open element with one of ``tags``, unless ``limit`` comes first."""
        if not any(self.opened[tag] for tag in tags):
            return
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k][0] in tags:
                self.opened.subtract(name for name, _ in self.open[k:])
                del self.open[k:]
                self._line()
                return
            if self.open[k][0] in limit:
                return

    def _ends_hidden(self, tag: str) -> bool:
        """Whether a new element ends the hidden one: a head that cannot hold it, or one whose parent it closes."""
        if self.hidden[0] == "head" and (tag == "body" or self.hidden[-1] == "head" and tag not in HEAD):
            return True
        if tag not in CLOSES or self.inside["template"]:
            return False
        tags, limit = CLOSES[tag]
        return not any(self.inside[name] for name in tags | limit) and any(self.opened[name] for name in tags) and next(
            (name for name, _ in reversed(self.open) if name in tags | limit), None) in tags

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.hidden:
            if not self._ends_hidden(tag):
                if tag not in VOID:
                    self._hide(tag)
                return
            self._show()
        if tag in HIDDEN:
            self._hide(tag)
        elif tag == "br":
            self.lines[-1][1].append(" ")
        elif tag == "a":
            self.links = 1
        elif tag in BLOCK:
            self._close({"p"}, BLOCK - {"p"})
            if tag in CLOSES:
                self._close(*CLOSES[tag])
            if tag not in VOID:
                given = dict(attrs)
                self.parent.append(self.open[-1][1])
                self.open.append((tag, len(self.tags)))
                self.opened[tag] += 1
                self.tags.append(tag)
                self.names.append(tuple(_NAME.findall(f"{given.get('class')} {given.get('id')} {given.get('role')}".lower())))
                self.marks.append(given.get(MARK))
                self.length.append(0)
                self.linked.append(0)
            self._line()
        if tag not in BLOCK and tag not in HIDDEN:
            self.inline[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self.hidden:
            if self.inside[tag]:
                while (ended := self.hidden.pop()) != tag:
                    self.inside[ended] -= 1
                self.inside[tag] -= 1
                return
            if tag not in ("body", "html") and not self.inline[tag] and not self.opened[tag]:
                return
            # The parent of an unclosed hidden element ends.
            self._show()
        if self.inline[tag]:
            self.inline[tag] -= 1
        if tag == "a":
            self.links = 0
        elif tag in BLOCK and tag not in ("html", "body"):
            self._close({tag}, set())

    def handle_data(self, data: str) -> None:
        if self.hidden == ["head"] and data.strip():
            self._show()
        if not self.hidden:
            owner, line = self.lines[-1]
            line.append(data)
            self.length[owner] += len(data)
            self.linked[owner] += len(data) * self.links

    def features(self) -> list[list[str]]:
        """Names of the features that each element has."""
        length, linked, written = list(self.length), list(self.linked), list(self.length)
        for k in range(len(length) - 1, 0, -1):
            length[self.parent[k]] += length[k]
            linked[self.parent[k]] += linked[k]
            if self.tags[k] == "p":
                written[self.parent[k]] += length[k]
        found = []
        for tag, names, n, m, w in zip(self.tags, self.names, length, linked, written):
            size, links = f"size {min(4, int(math.log10(n + 1)))}", f"links {min(3, 4 * m // max(n, 1))}"
            named = ["name " + name for name in names if name != "none"]
            # What nothing names is known by its text alone.
            # An element that holds most paragraphs below it itself is likely their container.
            held = f"{tag} holds {min(3, 4 * w // max(n, 1))}"
            found.append(["any", "tag " + tag, size, links, held, *(named or [f"{tag} {size} {links}"])])
        return found


def marginals(parent: list[int], own: list[float], agree: tuple[float, float]) -> tuple[list[float], ...]:
    """Log-odds of every element, given all of the page.

    ``own`` holds each element's log-odds by itself; parents come before children.  ``agree`` is what
    parent and child gain if both are main text, and if neither is.  Also returned are the log-odds
    of each element without its parent, and of each parent without that child.
    """
    both, neither = math.exp(agree[0]), math.exp(agree[1])

    def passed(odds: float) -> float:
        odds = math.exp(max(-500.0, min(500.0, odds)))
        return math.log((odds * both + 1) / (odds + neither))

    up, inner, above = [0.0] * len(own), list(own), [0.0] * len(own)
    for k in range(len(own) - 1, -1, -1):
        if parent[k] >= 0:
            up[k] = passed(inner[k])
            inner[parent[k]] += up[k]
    full = list(inner)
    for k in range(len(own)):
        if parent[k] >= 0:
            above[k] = full[parent[k]] - up[k]
            full[k] = inner[k] + passed(above[k])
    return full, inner, above


class TreeModel:
    """Feature weights and the potential between parent and child."""

    def __init__(self, weights: dict[str, float], agree: tuple[float, float]):
        self.weights, self.agree = weights, agree

    def odds(self, tree: PageTree) -> list[float]:
        """Log-odds that each element of a page holds main text."""
        own = [sum(self.weights.get(name, 0.0) for name in names) for names in tree.features()]
        return marginals(tree.parent, own, self.agree)[0]

    def text(self, html: str | None) -> str:
        """Main text of a page: one line for each block that is likelier main text than not."""
        if not html:
            return ""
        tree = PageTree(html)
        odds = self.odds(tree)
        lines = (" ".join("".join(pieces).split()) for owner, pieces in tree.lines if pieces and odds[owner] > 0)
        return "\n".join(filter(None, lines))


def train(pages: Iterable[str], steps: int = 400, rate: float = 0.4) -> TreeModel:
    """Maximise the likelihood of marked pages.

    In a marked page, ``data-main="yes"`` or ``"no"`` on an element holds for all below it, up to
    the next mark.
    """
    parent, label, row, feature = [], [], [], []
    names: dict[str, int] = {}
    for html in pages:
        tree, first = PageTree(html), len(parent)
        for above, mark, has in zip(tree.parent, tree.marks, tree.features()):
            label.append(mark == "yes" if mark else above >= 0 and label[first + above])
            row += [len(parent)] * len(has)
            feature += [names.setdefault(name, len(names)) for name in has]
            parent.append(first + above if above >= 0 else -1)
    truth, up = np.array(label, dtype=float), np.array(parent)
    child = np.flatnonzero(up >= 0)
    met = np.array([(truth[child] * truth[up[child]]).sum(), ((1 - truth[child]) * (1 - truth[up[child]])).sum()])
    weights, agree = np.zeros(len(names)), np.zeros(2)
    moved, met_moved = np.full(len(names), 1e-6), np.full(2, 1e-6)
    for _ in range(steps):
        own = np.bincount(row, weights[feature], len(parent))
        full, inner, above = (np.clip(x, -200, 200) for x in marginals(parent, own.tolist(), tuple(agree)))
        error = 1 / (1 + np.exp(-full)) - truth
        slope = np.bincount(feature, error[row], len(names)) + 0.02 * weights
        a, b = np.exp(above[child]), np.exp(inner[child])
        joint = np.stack((a * b * np.exp(agree[0]), np.full(len(a), np.exp(agree[1]))))
        met_slope = (joint / (joint.sum(axis=0) + a + b)).sum(axis=1) - met
        moved += slope ** 2
        met_moved += met_slope ** 2
        weights -= rate * slope / np.sqrt(moved)
        agree -= rate * met_slope / np.sqrt(met_moved)
    return TreeModel({name: float(weights[k]) for name, k in names.items()}, (float(agree[0]), float(agree[1])))


#: Parts around the main text of the marked pages, as opening tag and words of text; * is a link.
AROUND = {
    "menu": ("<nav>", "<div class='menu'>", "<ul class='nav navbar'>", "<div id='navigation' role='navigation'>"),
    "head": ("<header>", "<div id='header'>", "<div class='site header banner'>"),
    "side": ("<aside>", "<div class='sidebar'>", "<div id='sidebar' class='widget'>", "<div class='related posts'>"),
    "notice": ("<div class='cookie notice'>", "<div id='cookie-consent' class='banner'>", "<div class='newsletter popup'>"),
    "advert": ("<div class='ad'>", "<div class='ads advert'>", "<section class='sponsored promo'>"),
    "form": ("<form>", "<form class='search'>", "<form id='subscribe'>"),
    "comments": ("<div class='comments'>", "<section id='comments'>", "<ol class='comment list'>"),
    "foot": ("<footer>", "<div id='footer'>", "<div class='copyright footer'>"),
}
MAIN = ("<article>", "<main>", "<div class='content'>", "<div id='content' class='post'>", "<div class='entry article body'>",
        "<section class='story text'>", "<td class='content'>", "<div>", "")


def marked_pages(count: int = 200, seed: int = 2) -> list[str]:
    """Made-up pages of common layouts with their main text marked.

    Each has paragraphs of any length, often with a title, in one of the usual containers, in one without a name or
    straight in the body.  Some have tables, lists of links, an advert, form or notice between the paragraphs,
    and a choice of other parts around it.
    """
    rng = np.random.default_rng(seed)

    def words(low: int, high: int) -> str:
        return "word " * int(rng.integers(low, high))

    def around(kind: str) -> str:
        start = AROUND[kind][rng.integers(len(AROUND[kind]))]
        if kind in ("menu", "foot", "side") and rng.random() < 0.7:
            inner = "<ul>" + "".join(f"<li><a href='/'>{words(1, 4)}</a></li>" for _ in range(rng.integers(2, 8))) + "</ul>"
        elif kind == "comments":
            inner = "".join(f"<div class='comment'><p>{words(2, 60)}</p></div>" for _ in range(rng.integers(1, 5)))
        else:
            inner = words(2, 40) if rng.random() < 0.6 else f"<p>{words(2, 40)}</p>"
        tag = start[1:].split()[0].rstrip(">")
        return start.replace(">", f" {MARK}='no'>", 1) + inner + f"</{tag}>"

    pages = []
    for k in range(count):
        start = MAIN[k % len(MAIN)]
        tag = start[1:].split()[0].rstrip(">") if start else ""
        parts = [f"<h1>{words(1, 12)}</h1>"] if rng.random() < 0.6 else []
        for _ in range(rng.choice((1, 1, 1, 1, 2, 3, 5, 8))):
            kind = ("p", "p", "p", "p", "p", "p", "h2", "blockquote", "li", "pre")[rng.integers(10)]
            text = f"<{kind}>{words(1, 9) if rng.random() < 0.4 else words(9, 200)}</{kind}>"
            parts.append(f"<ul>{text * 3}</ul>" if kind == "li" else text)
            if rng.random() < 0.3:
                parts.append(around(("advert", "form", "notice", "side")[rng.integers(4)]))
            if rng.random() < 0.15:
                head, cells = (f"<tr>{f'<{cell}>{words(1, 5)}</{cell}>' * 3}</tr>" for cell in ("th", "td"))
                parts.append(f"<table>{head}{cells * int(rng.integers(1, 5))}</table>")
            if rng.random() < 0.15:
                links = "".join(f"<li><a href='/'>{words(1, 9)}</a></li>" for _ in range(rng.integers(1, 5)))
                parts.append(f"<p>{words(9, 60)}</p><ul>{links}</ul>")
        before = [around(kind) for kind in ("notice", "head", "menu", "advert") if rng.random() < 0.6]
        after = [around(kind) for kind in ("side", "form", "comments", "foot") if rng.random() < 0.6]
        main = start.replace(">", f" {MARK}='yes'>", 1) + "".join(parts) + (f"</{tag}>" if tag else "")
        main = f"<table><tr>{main}</tr></table>" if tag == "td" else main
        # Without a container, the body itself holds the main text.
        body = "<body>" if start else f"<body {MARK}='yes'>"
        pages.append(f"<html>{body}" + "".join((*before, main, *after)) + "</body></html>")
    return pages


@lru_cache(maxsize=1)
def default_model() -> TreeModel:
    """Model trained on :func:`marked_pages`."""
    return train(marked_pages())


def main_texts(pages: DataFrame, model: TreeModel | None = None) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every row of ``pages``.

    Character references are decoded, white space inside a block becomes one space, and blocks
    are joined by a line feed in page order.  A null or empty page, or one without main
    text, gives an empty text.  Other columns are ignored.
    """
    model = model or default_model()

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_slices(batches, "html"):
            texts = [model.text(html) for html in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array(list(map(len, texts)), pa.int64())], names=["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(
        extract, "page_id long, url string, text string, n_chars long")
