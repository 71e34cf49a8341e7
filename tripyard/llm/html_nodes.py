"""HTML as a list of nodes, with the figures by which main text is told from the rest."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

import numpy as np

# Attributes are cut where letters end, so that `site-menu` and `menuItem` hold "menu".
_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>""", re.S)
_ATTRIBUTE = re.compile(r"""\b(class|id|role|aria-label|itemprop|hidden)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
SPACE = re.compile(r"\s+")

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements whose content is no text of the page.
UNSEEN = {"head", "title", "script", "style", "template", "noscript", "textarea", "select", "iframe", "object", "svg", "button", "canvas"}
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label",
          "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
# A start tag also ends open elements of these kinds.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

TAG_KINDS = {
    "nav": "nav menu", "header": "header", "footer": "footer", "aside": "aside", "form": "form fieldset", "article": "article", "main": "main",
    "part": "section div", "body": "html body", "text": "p pre blockquote", "heading": "h1 h2 h3 h4 h5 h6", "list": "ul ol dl", "item": "li dt dd",
    "table": "table thead tbody tfoot tr td th", "link": "a", "figure": "figure figcaption"}
WORD_KINDS = {
    "menu": "menu nav navbar navigation breadcrumb breadcrumbs pagination pager toc tabs", "header": "header masthead topbar logo branding",
    "footer": "footer copyright colophon legal imprint", "side": "sidebar aside widget rail secondary complementary",
    "notice": "cookie cookies consent gdpr notice alert banner popup modal overlay warning message announcement",
    "advert": "ad ads advert advertisement advertising sponsor sponsored promo promotion promoted adsense",
    "form": "form search login signup subscribe newsletter register contact", "comments": "comment comments reply replies respond discussion disqus responses",
    "share": "share sharing social follow tags tag meta related recommended more popular trending author byline", "hidden": "hidden",
    "content": "content article post entry story text body main page"}
_TAG_KIND = {tag: i for i, tags in enumerate(TAG_KINDS.values()) for tag in tags.split()}
_WORD_KIND = {word: i for i, words in enumerate(WORD_KINDS.values()) for word in words.split()}
KINDS = len(TAG_KINDS) + len(WORD_KINDS)


class Node:
    """An element: its place in the tree, the kinds of its tag and attribute words, and sums over its subtree."""

    __slots__ = ("tag", "parent", "depth", "kinds", "order", "children", "own", "text", "linked", "stops", "nodes", "start", "label", "around")

    def __init__(self, tag: str, parent: int, depth: int, kinds: int, order: int, start: int, label: int) -> None:
        self.tag, self.parent, self.depth, self.kinds, self.order, self.start, self.label = tag, parent, depth, kinds, order, start, label
        self.children = self.own = self.text = self.linked = self.stops = 0
        self.nodes = 1


def _kinds(tag: str, attributes: str) -> int:
    kinds = 1 << _TAG_KIND[tag] if tag in _TAG_KIND else 0
    if attributes:
        for name, value in _ATTRIBUTE.findall(attributes):
            for word in _WORD.findall(value or name):
                if (kind := _WORD_KIND.get(word.lower())) is not None:
                    kinds |= 1 << (len(TAG_KINDS) + kind)
    return kinds


def parse(html: str) -> tuple[list[Node], list[tuple[int, str]]]:
    """The nodes in page order, and the page's pieces of text with the node that each stands in.

    Tags that are never closed, or closed in the wrong order, are put right much as
    browsers do. A piece of text that is a line break between blocks is ``"\\n"``;
    white space within pieces is single spaces. ``data-keep`` on an element, which
    only training pages have, becomes its label.
    """
    nodes, pieces = [Node("", -1, 0, 0, 0, 0, 1)], []
    open_nodes, at, length, unseen = [0], 0, 0, 0
    # An end tag of an inline element only reaches back to the innermost block, so open ones are counted by block.
    blocks, counts = [0], Counter()

    def open_key(tag: str) -> tuple[int, str]:
        return (blocks[-1] if tag in INLINE else 0, tag)

    def add_text(text: str) -> None:
        nonlocal length
        if unseen or not text:
            return
        text = SPACE.sub(" ", unescape(text))
        own = len(text) - (text[0] == " ")
        node = nodes[open_nodes[-1]]
        node.own += own
        node.stops += text.count(".") + text.count(",")
        length += own
        pieces.append((open_nodes[-1], text))

    def close(count: int) -> None:
        nonlocal unseen
        for _ in range(count):
            tag = nodes[open_nodes.pop()].tag
            unseen -= tag in UNSEEN
            counts[open_key(tag)] -= 1
            if tag not in INLINE:
                blocks.pop()
                pieces.append((-1, "\n"))

    while match := _TAG.search(html, at):
        add_text(html[at : match.start()])
        at = match.end()
        tag = (match[2] or "").lower()
        if not tag:
            continue
        if match[1]:
            if counts[open_key(tag)]:
                close(next(back for back, i in enumerate(reversed(open_nodes), 1) if nodes[i].tag == tag))
            continue
        if tag == "br":
            add_text(" ")
        if tag in VOID:
            continue
        if tag not in INLINE:
            ends = ENDS.get(tag, {"p"})
            if nodes[blocks[-1]].tag in ends or nodes[blocks[-1]].tag == "p":
                close(next(back for back, i in enumerate(reversed(open_nodes), 1) if i == blocks[-1]))
            pieces.append((-1, "\n"))
        parent = open_nodes[-1]
        label = 1 if 'data-keep="1"' in match[3] else 0 if 'data-keep="0"' in match[3] else nodes[parent].label
        nodes.append(Node(tag, parent, nodes[parent].depth + 1, _kinds(tag, match[3]), nodes[parent].children, length, label))
        nodes[parent].children += 1
        open_nodes.append(len(nodes) - 1)
        counts[open_key(tag)] += 1
        if tag not in INLINE:
            blocks.append(len(nodes) - 1)
        unseen += tag in UNSEEN
        if tag in RAW:
            end = re.compile(f"</{re.escape(tag)}", re.I).search(html, at)
            at = end.start() if end else len(html)
    add_text(html[at:])
    return nodes, pieces


def figures(pages: list[list[Node]]) -> np.ndarray:
    """One row for each node of all pages: kinds of its own and of what it stands in, size, density, depth and siblings."""
    rows, first, page = [], 0, []
    for nodes in pages:
        for node in nodes:
            node.text, node.linked = node.own, node.own if node.tag == "a" else 0
        for node in reversed(nodes[1:]):
            above = nodes[node.parent]
            above.text += node.text
            above.linked += node.text if node.tag == "a" else node.linked
            above.stops += node.stops
            above.nodes += node.nodes
        around = 0
        for i, n in enumerate(nodes):
            n.around = around = n.kinds | nodes[n.parent].around if i else 0
            rows.append((first + max(n.parent, 0), n.depth, n.order, n.children, n.own, n.text, n.linked, n.stops, n.nodes, n.start, n.kinds, around))
        page.append(np.full(len(nodes), first))
        first += len(nodes)
    table = np.array(rows, np.int64).T
    parent, kinds, around, page = table[0], table[10], table[11], np.concatenate(page)
    depth, order, children, own, text, linked, stops, count, start = table[1:10].astype(np.float32)
    siblings = np.maximum(children[parent], 1)
    total = np.maximum(text[page], 1)
    share = np.log1p(text[parent] / siblings)
    numbers = np.array([
        depth, order, siblings, order / siblings, children, np.log1p(own), np.log1p(text), text / total, start / total,
        linked / np.maximum(text, 1), count / (text + 10), stops / np.maximum(text, 1), share, np.log1p(text) - share]).T
    bits = np.arange(KINDS)
    return np.hstack([numbers, (kinds[:, None] >> bits) & 1, (around[:, None] >> bits) & 1], dtype=np.float32)
