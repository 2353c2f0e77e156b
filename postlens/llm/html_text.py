"""The main text of web pages, found by scoring the page's tree.

Paragraphs give points for length and commas to the elements around them, fewer
the further away, and less the more of their text is links. The element with most
points is the article; siblings that also read like text belong to it.
"""

from __future__ import annotations

import html
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(?P<close>/?)(?P<tag>[a-zA-Z][a-zA-Z0-9:-]*)(?P<rest>(?:[^>"']|"[^"]*"|'[^']*')*+)>|(?P<text>[^<]+|<)""",
    re.DOTALL)
# One attribute after another, each with its value, so that no value is taken for a name.
ATTRIBUTE = re.compile(r"""([^\s"'=/>]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")
SPACE = re.compile(r"\s+")

RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe"}
VOID = {"br", "img", "hr", "input", "meta", "link", "area", "base", "col", "embed", "source", "track", "wbr", "param"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
          "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "br"}
DROPPED = {"head", "nav", "aside", "footer", "form", "button", "select", "menu", "dialog", "svg", "canvas", "object"}
ROLES = {"navigation", "banner", "complementary", "contentinfo", "search", "dialog", "alert", "menu"}
# Class names and ids that mark what surrounds an article, and words that may be joined to them, as in "site-footer".
AROUND = {"ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
          "consent", "cookie", "cookies", "disqus", "footer", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice",
          "popup", "promo", "promotion", "related", "replies", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe",
          "toolbar", "widget"}
JOINED = {"area", "bar", "block", "bottom", "box", "button", "buttons", "container", "content", "form", "global", "inner", "left", "links", "list",
          "main", "mobile", "page", "panel", "posts", "primary", "right", "secondary", "section", "signup", "site", "slot", "thread", "top", "unit",
          "wrap", "wrapper"}
# An opening tag that ends a paragraph, and elements that end their own kind.
SAME_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SCOPES = {"ul", "ol", "dl", "table", "article", "section", "div", "main", "body", "blockquote"}


class Node:
    """An element: its place in the tree, its points, and its text blocks' lengths."""

    __slots__ = ("tag", "parent", "dropped", "points", "chars", "links")

    def __init__(self, tag: str, parent: Node | None, dropped: bool) -> None:
        self.tag, self.parent, self.dropped = tag, parent, dropped
        self.points, self.chars, self.links = 0.0, 0, 0

    def inside(self, other: Node) -> bool:
        node = self
        while node is not None and node is not other:
            node = node.parent
        return node is other

    def link_density(self) -> float:
        return self.links / self.chars if self.chars else 0.0


def _names_frame(names: str) -> bool:
    """Whether one of an element's class names or ids consists of words for what surrounds an article."""
    for name in names.lower().split():
        words = {word for word in re.split(r"[-_\d]+", name) if word}
        if words & AROUND and words <= AROUND | JOINED:
            return True
    return False


def _is_around(tag: str, rest: str, parent: Node, by_name: bool) -> bool:
    """Whether an element frames the article rather than belongs to it; ``by_name``: also by its class and id."""
    if tag in DROPPED:
        return True
    if tag == "header":
        node = parent
        while node is not None and node.tag not in ("article", "main"):
            node = node.parent
        return node is None
    if not rest or tag in ("body", "html", "article", "main"):
        return False
    for name, value in ATTRIBUTE.findall(rest):
        name, value = name.lower(), value.strip("\"'")
        if name == "hidden" or name == "aria-hidden" and value.lower() == "true" or name == "role" and value.lower() in ROLES:
            return True
        if by_name and name in ("class", "id") and _names_frame(value):
            return True
    return False


def _end_of(tag: str, page: str, at: int) -> int | None:
    """Where the element ends whose opening tag ends at ``at``; others of the same name may lie inside."""
    depth = 1
    for m in re.compile(rf"<(/?){tag}(?=[\s/>])[^>]*>", re.IGNORECASE).finditer(page, at):
        depth += -1 if m[1] else 1
        if not depth:
            return m.end()
    return None


def _blocks(page: str, by_name: bool = True) -> list[tuple[Node, str]]:
    """The page's text blocks outside its frame, in order, each with the element that holds it."""
    node = root = Node("", None, False)
    blocks, parts, linked, in_link, owner, at = [], [], 0, 0, root, 0

    def flush() -> None:
        nonlocal parts, linked
        text = SPACE.sub(" ", html.unescape("".join(parts))).strip()
        if text:
            blocks.append((owner, text))
            up = owner
            while up is not None:
                up.chars += len(text)
                up.links += min(linked, len(text))
                up = up.parent
        parts, linked = [], 0

    while m := MARKUP.match(page, at):
        at = m.end()
        if (text := m["text"]) is not None:
            if not node.dropped:
                parts.append(text)
                linked += len(text) * (in_link > 0)
            continue
        if not (tag := m["tag"]):
            continue
        tag = tag.lower()
        if tag in INLINE:
            if tag == "br":
                parts.append(" ")
            elif tag == "a":
                in_link = 0 if m["close"] else 1
            if not m["close"] and m["rest"] and not node.dropped and tag not in VOID and _is_around(tag, m["rest"], node, by_name):
                # A hidden or advertising inline element: skip to its end.
                end = _end_of(tag, page, at)
                at, in_link = (end, 0 if tag == "a" else in_link) if end else (at, in_link)
            continue
        flush()
        if m["close"]:
            up = node
            while up is not None and up.tag != tag:
                up = up.parent
            node = up.parent if up is not None else node
        elif tag in RAW:
            end = re.compile(rf"</{tag}\s*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
        elif tag not in VOID:
            ends = SAME_ENDS.get(tag, set()) | {"p"}
            up = node
            while up.parent is not None and up.tag not in ends and up.tag not in SCOPES:
                up = up.parent
            node = up.parent if up.tag in ends else node
            if not m["rest"].endswith("/"):
                node = Node(tag, node, node.dropped or _is_around(tag, m["rest"], node, by_name))
        in_link, owner = 0, node
    flush()
    return blocks


def main_text(page: str | None) -> str:
    """The article of one page: its blocks in order, one line each; empty if there is none."""
    # Where such names leave nothing, they say nothing about this page.
    blocks = _blocks(page or "") or _blocks(page or "", by_name=False)
    for owner, text in blocks:
        holder = owner.parent if owner.tag in ("p", "li", "pre", "td", "h1", "h2", "h3", "h4", "h5", "h6") and owner.parent else owner
        points = (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - owner.link_density())
        up, distance = holder, 1
        while up is not None:
            up.points += points / distance
            up, distance = up.parent, distance + 1
    holders = {id(node): node for owner, _ in blocks for node in _line(owner)}
    if not holders:
        return ""
    best = max(holders.values(), key=lambda x: x.points * (1 - x.link_density()))
    for node in _line(best):
        if node.tag in ("article", "main"):
            best = node
            break
    around = best.parent
    kept = [best]
    if around is not None:
        # Text beside the best element counts if it scores, or reads like a paragraph rather than links.
        kept += [x for x in holders.values() if x.parent is around and x is not best and x.link_density() < 0.5
                 and (x.points >= 0.2 * best.points or x.tag in ("p", "h1", "h2", "h3", "pre", "blockquote", "ul", "ol", "table"))]
    return "\n".join(text for owner, text in blocks
                     if owner is around or any(owner.inside(x) for x in kept))


def _line(node: Node | None) -> list[Node]:
    """An element and all around it, innermost first."""
    out = []
    while node is not None:
        out.append(node)
        node = node.parent
    return out


def extract_pages(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every page.

    Null, empty and text-free pages give an empty text; repeated rows are extracted once each; an empty
    table stays empty.
    """
    text = F.pandas_udf(lambda column: pd.Series([main_text(page) for page in column], dtype=object), "string")
    return pages.select("page_id", "url", text(F.col("html").cast("string")).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))
