"""Extract the main text of web pages by scoring their element tree.

Each paragraph gives points for its length and commas to the elements around it.
An element's points are discounted by the share of its text that is links.  The
best element is the article; neighbours that score well belong to it.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from flowlens.sources.tables import read_table

_TAG = re.compile(r"</?([a-zA-Z][^\s/>]*)")
# An attribute with its value, which may hold quotes and ">" only if it is quoted; quotes never closed are part of the value.
_ATTRIBUTE = re.compile(r"""([^\s/>=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>]*+)))?+""")
_REST_OF_TAG = re.compile(rf"(?:{_ATTRIBUTE.pattern}|[\s/=]++)*+>")
_CAMEL = re.compile(r"(?<=[a-z])(?=[A-Z])")

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
UNREAD = {"script", "style", "title", "textarea", "noscript", "iframe", "template", "svg", "object", "xmp",
          "annotation", "annotation-xml"}
BLOCKS = {"address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div", "dl", "dt",
          "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head", "header", "hr", "html",
          "legend", "li", "main", "menu", "nav", "ol", "option", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot",
          "th", "thead", "tr", "ul"}
# An opening tag ends these elements if one is open within the given bounds.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
        "option": ({"option"}, {"select"}), "body": ({"head"}, set())}
NOT_ARTICLE = {"nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "head", "fieldset", "input", "label"}
PAGE_PARTS = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "menu", "menubar", "toolbar"}
BOILERPLATE = {"ad", "ads", "advert", "adverts", "advertisement", "advertising", "sponsor", "sponsored", "promo", "promotion", "banner",
               "sidebar", "side", "nav", "navbar", "navigation", "menu", "breadcrumb", "breadcrumbs", "pagination", "pager", "footer",
               "masthead", "cookie", "cookies", "consent", "gdpr", "notice", "popup", "modal", "overlay", "newsletter", "subscribe",
               "subscription", "signup", "login", "share", "sharing", "social", "related", "recommended", "widget", "toolbar", "legal",
               "disclaimer", "copyright", "skip", "paywall", "alert", "header", "form", "search", "tags"}
READER_COMMENTS = {"comment", "comments", "disqus", "respond", "replies", "reply", "discussion"}
USUAL_IN_ARTICLE = {"header", "discussion"}  # name parts of an article as often as others
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
FEW_POINTS = 2.0  # less than two short blocks
ARTICLE_PARTS = HEADINGS | {"p", "section", "article", "blockquote", "pre", "figure", "table", "ul", "ol", "dl"}


class _Node:
    __slots__ = ("tag", "names", "parent", "hidden", "dropped", "kept", "score", "holds_article", "in_article", "in_quote",
                 "points", "chars", "linked")

    def __init__(self, tag: str, attributes: dict[str, str], parent: _Node | None):
        self.tag, self.parent = tag, parent
        values = _CAMEL.sub("-", " ".join(attributes.get(a, "") for a in ("class", "id", "role")))
        self.names = frozenset(re.findall("[a-z]+", values.lower())) if attributes else frozenset()
        style = "".join(attributes.get("style", "").lower().split())
        self.hidden = "hidden" in attributes or attributes.get("aria-hidden", "").lower() == "true" or "display:none" in style
        self.dropped, self.kept, self.holds_article, self.score = False, False, False, 0.0
        self.in_article = parent is not None and (parent.in_article or parent.tag in ("article", "main"))
        self.in_quote = parent is not None and (parent.in_quote or parent.tag == "blockquote")
        self.points, self.chars, self.linked = 0.0, 0, 0  # of all the text that it holds

    @property
    def is_links(self) -> bool:
        return self.linked * 2 > self.chars


class _Tree:
    """Elements and text blocks of a page, built in one pass over its tags.

    The depths of open elements are kept by tag, so that no step searches the open
    elements, however deeply they are nested.
    """

    def __init__(self, page: str):
        self.root = _Node("", {}, None)
        self.nodes = [self.root]
        self.blocks: list[tuple[_Node, str, int]] = []  # element, text and characters of links
        self._open = [self.root]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._block_depths = [0]
        self._pieces: list[tuple[str, bool]] = []
        self._read(page)
        self._end_block()

    def _depth(self, tags: Iterable[str]) -> int:
        """Depth of the innermost open element of these tags; 0 if there is none."""
        return max((d[-1] for t in tags if (d := self._depths.get(t))), default=0)

    def _end_block(self) -> None:
        text = " ".join("".join(p for p, _ in self._pieces).split())
        if text:
            linked = sum(len(p.strip()) for p, linked in self._pieces if linked)
            self.blocks.append((self._open[self._block_depths[-1]], text, min(len(text), linked)))
        self._pieces.clear()

    def _close_to(self, depth: int) -> None:
        """Close all elements from this depth on."""
        while len(self._open) > depth:
            tag = self._open.pop().tag
            self._depths[tag].pop()
            if tag in BLOCKS:
                self._block_depths.pop()

    def _start(self, tag: str, attributes: dict[str, str]) -> None:
        if tag == "br":
            self._pieces.append((" ", False))
        if tag in BLOCKS:
            ended, bounds = ENDS.get(tag, ({"p"}, {"td", "th", "button"}))
            self._end_block()
            if (depth := self._depth(ended)) > self._depth(bounds):
                self._close_to(depth)
        if tag not in VOID:
            self._depths[tag].append(len(self._open))
            if tag in BLOCKS:
                self._block_depths.append(len(self._open))
            self._open.append(_Node(tag, attributes, self._open[-1]))
            self.nodes.append(self._open[-1])

    def _end(self, tag: str) -> None:
        depth = self._depth([tag])
        if depth and (tag in BLOCKS or depth > self._block_depths[-1]):
            if tag in BLOCKS:
                self._end_block()
            self._close_to(depth)

    def _read(self, page: str) -> None:
        at = begin = 0  # next place to look at, and where the text before it begins
        while (at := page.find("<", at)) >= 0:
            name = _TAG.match(page, at)
            if name is None and page[at + 1:at + 2] not in ("!", "?"):
                at += 1
                continue
            if name is None:
                mark = "-->" if page.startswith("<!--", at) else ">"
                end = page.find(mark, at + 2)
                end = len(page) if end < 0 else end + len(mark)
            elif (rest := _REST_OF_TAG.match(page, name.end())) is None:
                break  # no tag ends from here on
            else:
                end = rest.end()
            self._pieces.append((html.unescape(page[begin:at]), bool(self._depths.get("a"))))
            if name is not None:
                tag = name[1].lower()
                if page[at + 1] == "/":
                    self._end(tag)
                elif tag in UNREAD:
                    if page[end - 2] != "/":
                        close = re.compile(f"</{re.escape(tag)}[^>]*+>", re.I).search(page, end)
                        end = close.end() if close else len(page)
                else:
                    found = _ATTRIBUTE.findall(page, name.end(), end - 1) if end > name.end() + 1 else []
                    self._start(tag, {a.lower(): html.unescape(x or y or z) for a, x, y, z in reversed(found)})
            at = begin = end
        self._pieces.append((html.unescape(page[begin:]), bool(self._depths.get("a"))))


def _points(text: str) -> float:
    return 1 + text.count(",") + min(len(text) / 100, 3.0)


def _measure(tree: _Tree) -> None:
    """Sum up the text that each element holds, and find those that hold an article."""
    for owner, text, linked in tree.blocks:
        owner.points += _points(text)
        owner.chars += len(text)
        owner.linked += linked
    for node in reversed(tree.nodes[1:]):  # children follow their parents
        node.parent.points += node.points
        node.parent.chars += node.chars
        node.parent.linked += node.linked
        if (node.holds_article or node.tag in ("article", "main")) and not node.names & READER_COMMENTS:
            node.parent.holds_article = True


def _named_boilerplate(node: _Node, page: _Node) -> bool:
    """Whether an element's names tell that it is no part of the article, and its text agrees."""
    names = node.names & (BOILERPLATE | PAGE_PARTS) - (USUAL_IN_ARTICLE if node.in_article else set())
    if not names or node.is_links:
        return bool(names)
    if node.in_article:
        return node.points < FEW_POINTS and node.tag not in HEADINGS
    return node.points * 2 <= page.points  # what holds most of the page's text is the article, whatever its name


def _drop_boilerplate(tree: _Tree) -> None:
    for node in tree.nodes[1:]:
        frame = node.tag in ("html", "body", "main", "article") or node.holds_article
        comments = node.names & READER_COMMENTS - (USUAL_IN_ARTICLE if node.in_article else set())
        page_part = node.tag in NOT_ARTICLE and not (node.tag == "footer" and node.in_quote) or node.tag == "header" and not node.in_article
        node.dropped = (node.hidden or node.parent.dropped or bool(comments) and node.tag not in ("html", "body", "main") and not node.holds_article
                        or not frame and (page_part or _named_boilerplate(node, tree.root)))


def _score(tree: _Tree, blocks: list[tuple[_Node, str, int]]) -> None:
    """Each block gives its points to the element around it, which passes half of its own on to the next."""
    for node in tree.nodes:
        node.chars = node.linked = 0
    for owner, text, linked in blocks:
        is_text = owner.tag not in HEADINGS and owner.tag != "li"
        holder = owner if owner.tag not in HEADINGS | {"p", "pre", "blockquote", "li", "td"} else owner.parent
        holder.score += _points(text) * (1.0 if is_text else 0.3)
        owner.chars += len(text)
        owner.linked += linked
    for node in reversed(tree.nodes[1:]):
        node.parent.score += node.score / 2
        node.parent.chars += node.chars
        node.parent.linked += node.linked
    for node in tree.nodes:
        node.score *= 1 - node.linked / node.chars if node.chars else 0.0


def main_text(page: str | None) -> str:
    """The article's blocks, one per line; empty if the page has none."""
    tree = _Tree(page or "")
    _measure(tree)
    _drop_boilerplate(tree)
    blocks = [b for b in tree.blocks if not b[0].dropped]
    if not blocks:
        return ""
    _score(tree, blocks)
    best = outer = max((n for n in tree.nodes if n.chars and not n.dropped), key=lambda n: n.score)
    while outer is not None:  # all parts of an article belong together
        if outer.tag == "article":
            best = outer
        outer = outer.parent
    enough = max(1.0, best.score * 0.2)
    for node in tree.nodes:
        if node is best or node.parent is not None and node.parent.kept:
            node.kept = True
        elif node.parent is best.parent and node.parent is not None and best.tag not in ("html", "body"):
            # Beside the best element stand other parts of the article: those that look like parts, are built alike or score well.
            alike = node.tag == best.tag and node.names == best.names
            node.kept = not node.is_links and (node.tag in ARTICLE_PARTS or alike or node.score >= enough)
    beside = best.parent if best.parent is not None and best.parent.tag not in ("html", "body", "") else None
    return "\n".join(text for owner, text, _ in blocks if owner.kept or owner is beside)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` of each row, from the whole html.

    The text is empty for a null or empty page and for one without an article.
    Rows with equal or null ids are extracted one by one; other columns are not read.
    """

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"page_id": batch["page_id"].astype("Int64"), "url": batch["url"], "text": [main_text(x) for x in batch["html"]]})

    return pages.select("page_id", "url", "html").mapInPandas(extract, "page_id long, url string, text string")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    return extract_text(read_table(spark, root, "pages")).selectExpr("page_id", "url", "text", "cast(length(text) as long) as n_chars")
