"""Main text of web pages by boosted trees over DOM nodes.

Every element is judged by its place, size, density and attribute words.  The
decisions of a page are then taken together: an element that is left out takes
all its descendants with it, so no choice contradicts another.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from functools import cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from budgetlens.llm.tables import add_columns
from budgetlens.llm.trees import BoostedTrees, fit_trees

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<([/!?]?)([a-zA-Z][^\s/>]*|)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|[^<]+|<", re.S)
_WORDS = re.compile(r"[a-z]+")

#: Elements whose content is not text of the page.
_SKIPPED = {"script", "style", "title", "textarea", "noscript", "template", "iframe", "svg", "select", "button", "object",
            "annotation", "annotation-xml"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that flow inside a block; all others start and end one.
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q",
           "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
           "math", "semantics", "mfrac", "mi", "mn", "mo", "mover", "mroot", "mrow", "ms", "mspace", "msqrt", "mstyle", "msub", "msubsup", "msup", "mtext", "munder", "munderover"}
#: What an opening tag closes, up to the nearest container.
_CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr"}),
           "th": ({"td", "th"}, {"tr"})}
#: Attribute and tag words that speak for or against main text.
_MAIN = {"article", "main", "content", "post", "entry", "story", "body", "text", "blog", "news"}
_ASIDE = {"nav", "navigation", "navbar", "menu", "header", "footer", "aside", "sidebar", "ad", "ads", "advert", "advertisement", "banner", "sponsor", "sponsored", "promo", "cookie",
          "cookies", "consent", "notice", "alert", "comment", "comments", "reply", "replies", "disqus", "form", "login", "subscribe", "newsletter", "share", "social", "related",
          "recommended", "breadcrumb", "breadcrumbs", "pagination", "pager", "popup", "modal", "widget", "toolbar", "copyright", "legal", "tags", "meta"}
_PLACES = ("p", "li", "ul", "div", "section", "article", "nav", "aside", "form", "table", "header", "footer", "h1")


@dataclass
class Page:
    """Elements in page order, with their parents, and the text blocks with the element that holds each."""

    tags: list[str] = field(default_factory=lambda: ["html"])
    parents: list[int] = field(default_factory=lambda: [-1])
    main: list[int] = field(default_factory=lambda: [0])
    aside: list[int] = field(default_factory=lambda: [0])
    links: list[int] = field(default_factory=lambda: [0])
    blocks: list[tuple[int, str]] = field(default_factory=list)


def parse(html: str) -> Page:
    """Read a page leniently: unclosed and stray tags never fail, and take no longer than others."""
    page, stack, parts, in_link = Page(), [0], [], False
    places: defaultdict[str, list[int]] = defaultdict(list)  # where in the stack the open elements of each name are
    never_closed: set[str] = set()
    at, last_tag_end = 0, html.rfind(">")

    def flush() -> None:
        text = " ".join(unescape("".join(parts)).split()) if parts else ""
        if text:
            page.blocks.append((stack[-1], text))
        parts.clear()

    def close(place: int) -> None:
        while len(stack) > place:
            places[page.tags[stack.pop()]].pop()

    def innermost(tags: set[str]) -> int:
        return max((places[t][-1] for t in tags if places[t]), default=0)

    while at < len(html):
        token = _TOKEN.match(html, at) if at <= last_tag_end else None
        text = token[0] if token else html[at:]
        at += len(text)
        tag = token[2] if token else None
        if tag is None:
            if not text.startswith("<!--"):
                parts.append(text)
                if in_link:
                    page.links[stack[-1]] += len(text)
            continue
        tag = tag.lower()
        if not tag or token[1] in ("!", "?"):
            continue
        if tag in _INLINE:
            if tag == "br":
                parts.append(" ")
            elif tag == "a":
                in_link = not token[1]
            continue
        if tag in _SKIPPED:  # leaves the block around it whole
            if not token[1]:
                end = None if tag in never_closed else re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
                if end:
                    at = end.end()
                else:
                    never_closed.add(tag)
                    at = len(html) if tag in ("script", "style") else at
            continue
        flush()
        if token[1]:
            if places[tag]:
                close(places[tag][-1])
            continue
        if tag in _VOID or tag in ("html", "body", "head"):
            continue
        in_link = False
        closes, until = _CLOSES.get(tag, ({"p"}, set()))
        while (place := innermost(closes)) > innermost(until):
            close(place)
            if tag != "tr":
                break
        words = set(_WORDS.findall(" ".join(re.findall(r"(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", token[3], re.I)).lower())) | {tag}
        page.tags.append(tag)
        page.parents.append(stack[-1])
        page.main.append(len(words & _MAIN))
        page.aside.append(len(words & _ASIDE))
        page.links.append(0)
        places[tag].append(len(stack))
        stack.append(len(page.tags) - 1)
    flush()
    return page


def node_features(page: Page) -> np.ndarray:
    """One row per element: size and density of its subtree, place, siblings and attribute words."""
    n = len(page.tags)
    own, chars, stops, blocks, below = [0] * n, [0] * n, [0] * n, [0] * n, [1] * n
    for node, text in page.blocks:
        own[node] += len(text)
        chars[node] += len(text)
        stops[node] += text.count(".") + text.count(",")
        blocks[node] += 1
    links, children, order = page.links.copy(), [0] * n, [0] * n
    depth, main, aside = [0] * n, page.main.copy(), page.aside.copy()
    for node in range(1, n):
        up = page.parents[node]
        order[node] = children[up]
        children[up] += 1
        depth[node] = depth[up] + 1
        main[node] += main[up]
        aside[node] += aside[up]
    for node in range(n - 1, 0, -1):
        up = page.parents[node]
        for sums in (chars, stops, blocks, below, links):
            sums[up] += sums[node]
    up = np.maximum(page.parents, 0)
    x = np.array([own, chars, stops, blocks, below, links, children, order, depth, main, aside, page.main, page.aside], float).T
    total, size = max(chars[0], 1), np.maximum(x[:, 1], 1)
    places = np.array([[t == p for p in _PLACES] for t in page.tags], float)
    before = np.cumsum(np.r_[0, x[:-1, 0]]) / total
    return np.column_stack([
        x, places, x[:, 5] / size, x[:, 2] / size, size / x[:, 4], size / x[:, 3].clip(1), size / total, size / size[up], before,
        x[up, 6], x[up, 5] / size[up], size[up] / x[up, 3].clip(1), places[up],
    ])


def consistent_choice(parents: list[int], margin: np.ndarray) -> np.ndarray:
    """Elements to keep: the likeliest choice in which no element is kept under one that is left out."""
    keep, drop = margin.tolist(), (-margin).tolist()
    for node in range(len(parents) - 1, 0, -1):
        keep[parents[node]] += max(keep[node], drop[node])
        drop[parents[node]] += drop[node]
    kept = np.ones(len(parents), bool)
    for node in range(1, len(parents)):
        kept[node] = kept[parents[node]] and keep[node] > drop[node]
    return kept


#: Marks main text in training pages, which are invented.
_MARK = "\uE000"


def _training_page(rng: np.random.Generator) -> str:
    """An invented page in one of many layouts, with its main text marked."""
    chance = lambda p: rng.random() < p
    pick = lambda *options: options[int(rng.integers(len(options)))]

    def prose(low: int, high: int) -> str:
        words = ["x" * int(k) for k in rng.integers(2, 11, int(rng.integers(low, high)))]
        return " ".join(w + ("." if chance(0.08) else "," if chance(0.05) else "") for w in words) + "."

    def link_list(count: int) -> str:
        return "<ul>" + "".join(f"<li><a href='/{k}'>{prose(1, 4)[:-1]}</a></li>" for k in range(count)) + "</ul>"

    def part(tag: str, words: str, inner: str) -> str:
        if chance(0.25) and tag in ("nav", "aside", "header", "footer", "article", "main"):
            return f"<{tag}>{inner}</{tag}>"
        return pick(f"<div class='{words}'>{inner}</div>", f"<div id='{words}'>{inner}</div>", f"<{tag} class='{words}'>{inner}</{tag}>")

    people = lambda: "".join(f"<{t}>{prose(5, 60)}</{t}>" for t in [pick("p", "div", "li")] * int(rng.integers(1, 6)))
    extras = {
        "ad": lambda: part("div", pick("ad", "ads banner", "sponsored", "promo"), pick(prose(3, 40), f"<p>{prose(3, 40)}</p>", f"<a href='/x'>{prose(2, 9)}</a>")),
        "notice": lambda: part("div", pick("cookie notice", "consent", "alert"), f"<p>{prose(8, 40)}</p>"),
        "aside": lambda: part("aside", pick("sidebar", "related", "widget"), f"<h3>{prose(1, 4)}</h3>" + pick(link_list(5), f"<p>{prose(5, 50)}</p>")),
        "form": lambda: f"<form><label>{prose(1, 4)}</label><input><p>{prose(3, 15)}</p></form>",
        "share": lambda: part("div", pick("share", "social", "tags", "newsletter subscribe"), pick(link_list(3), prose(1, 8))),
    }
    paragraphs = [f"<{'p' if chance(0.9) else 'blockquote'}>{_MARK}{prose(1, 150 if chance(0.8) else 12)}</p>" for _ in range(int(rng.integers(1, 16)))]
    if chance(0.2):
        paragraphs.append("<ul>" + "".join(f"<li>{_MARK}{prose(2, 20)}</li>" for _ in range(4)) + "</ul>")
    if chance(0.2):
        paragraphs.insert(len(paragraphs) // 2, f"<h2>{_MARK}{prose(1, 8)}</h2>")
    if chance(0.25):
        paragraphs.insert(int(rng.integers(len(paragraphs) + 1)), extras[pick(*extras)]())
    title = f"<h1>{_MARK}{prose(1, 14)}</h1>"
    article = part(pick("article", "main", "section"), pick("content", "post entry", "article body", "story", "c1", "wrap"), title + "".join(paragraphs))
    before = [part("nav", pick("nav", "menu", "navbar"), link_list(int(rng.integers(2, 9))))] if chance(0.9) else []
    before += [part("header", pick("header", "top banner"), f"<div>{prose(1, 8)}</div>")] if chance(0.4) else []
    after = [part("section", pick("comments", "comment list", "replies", "disqus"), f"<h3>{prose(1, 3)}</h3>" + people())] if chance(0.4) else []
    for name, make in extras.items():
        if chance(0.3 if name != "ad" else 0.6):
            pick(before, after).append(make())
    after.append(part("footer", pick("footer", "copyright legal"), pick(f"&copy; {prose(2, 25)}", f"<p>{prose(2, 25)}</p>", link_list(3))))
    inner = "".join([*before, article, *after])
    return f"<html><head><title>x</title></head><body>{pick(inner, '<div class=page>' + inner + '</div>')}</body></html>"


@cache
def fit_page_model(pages: int = 500, seed: int = 11) -> BoostedTrees:
    """Fit on the elements of ``pages`` invented pages; an element counts as main if it holds main text."""
    rng, x, y = np.random.default_rng(seed), [], []
    for _ in range(pages):
        page = parse(_training_page(rng))
        main = np.zeros(len(page.tags))
        for node, text in page.blocks:
            main[node] += _MARK in text
        for node in range(len(main) - 1, 0, -1):
            main[page.parents[node]] += main[node]
        x.append(node_features(page))
        y.append(main > 0)
    return fit_trees(np.concatenate(x), np.concatenate(y).astype(float), trees=50, depth=4)


def main_texts(pages: list[str], model: BoostedTrees) -> list[str]:
    """Main text of each page: its blocks in page order, with an empty line between them."""
    parsed = [parse(html) for html in pages]
    if not parsed:
        return []
    margin = model.margin(np.concatenate([node_features(p) for p in parsed]))
    out, first = [], 0
    for page in parsed:
        kept = consistent_choice(page.parents, margin[first:first + len(page.tags)])
        first += len(page.tags)
        out.append("\n\n".join(text for node, text in page.blocks if kept[node]))
    return out


def with_main_text(pages: DataFrame, model: BoostedTrees | None = None) -> DataFrame:
    """Add text, the main text of the whole html of each row; a null page has an empty one.

    Character references are decoded and white space inside a block becomes
    one space.  An existing column text is replaced.  Repeated rows get equal
    texts, pages of any length are read whole, and an empty table stays empty.
    """
    sent = pages.sparkSession.sparkContext.broadcast(model or fit_page_model())

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        texts = main_texts([h or "" for h in batch.column("html").to_pylist()], sent.value)
        return [pa.array([t.encode("utf-8", "replace").decode() for t in texts], pa.string())]

    return add_columns(pages.withColumn("html", F.col("html").cast("string")), "text string", compute)
