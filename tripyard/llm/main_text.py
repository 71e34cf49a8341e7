"""The main text of web pages, by boosted trees over the nodes of the page.

The trees give each node the chance that it holds main text. A decision for the
whole page then takes the most likely set of nodes in which no node stays inside one
that goes. The trees are trained on generated pages of many layouts, whose menus,
notices, adverts, forms and comments are known.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm import boosted_trees
from tripyard.llm.frames import read_table, text_pieces
from tripyard.llm.html_nodes import UNSEEN, Node, figures, parse

TRAINING_PAGES = 500

# What stands around the main text of generated pages: elements and names for each purpose.
AROUND = {
    "menu": ("nav div ul", "menu nav navbar breadcrumb site-navigation"), "header": ("header div", "header site-header masthead topbar"),
    "footer": ("footer div", "footer site-footer colophon legal"), "side": ("aside div section", "sidebar widget-area rail secondary"),
    "notice": ("div section p", "notice cookie-notice alert consent-banner announcement"), "advert": ("div aside section p", "ad ads advert sponsored promo"),
    "form": ("form div", "search-form newsletter signup login"), "comments": ("section div ul", "comments comment-list discussion replies respond"),
    "related": ("div section aside", "related share-buttons popular-posts tags")}
PLAIN = ("nav", "header", "footer", "aside", "form")  # elements that need no name to be told


def made_up_page(rng: np.random.Generator) -> str:
    """A page whose elements carry ``data-keep``: 1 on main text and what it stands in, 0 on the rest."""

    def text(low: int, high: int) -> str:
        words = ["w" * n for n in rng.integers(2, 9, rng.integers(low, high))]
        return " ".join(words).replace("wwwwwwww", "www, ww") + "."

    def links(n: int) -> str:
        return "".join(f"<li><a href='#'>{text(1, 4)}</a></li>" for _ in range(n))

    def around(kind: str) -> str:
        tags, names = (x.split() for x in AROUND[kind])
        tag = rng.choice(tags)
        name = f' {rng.choice(["class", "id"])}="{rng.choice(names)}"' if tag not in PLAIN or rng.random() < 0.4 else ""
        if kind in ("menu", "related"):
            inside = f"<ul>{links(rng.integers(2, 12))}</ul>" if rng.random() < 0.7 else links(rng.integers(2, 8))
        elif kind == "comments":
            inside = "".join(f"<div><b>{text(1, 3)}</b><p>{text(3, 60)}</p></div>" for _ in range(rng.integers(1, 8)))
        elif kind == "form":
            inside = f"<label>{text(1, 5)}</label><input name=q><p>{text(2, 20)}</p>"
        elif kind == "side":
            inside = f"<h3>{text(1, 4)}</h3><p>{text(4, 50)}</p><ul>{links(rng.integers(0, 6))}</ul>"
        elif kind == "header" and rng.random() < 0.4:
            inside = f"<h{(size := rng.integers(1, 4))}>{text(1, 4)}</h{size}>"
        else:
            inside = rng.choice([text(2, 40), f"<p>{text(2, 40)}</p>", f"<div>{text(1, 9)}</div><p>{text(2, 25)}</p>", f"<a href='#'>{text(2, 15)}</a>"])
        return f'<{tag}{name} data-keep="0">{inside}</{tag}>'

    def block() -> str:
        kind = rng.random()
        if kind < 0.7:
            return f"<p>{text(1, 90)} <a href='#'>{text(1, 3)}</a> <i>{text(1, 5)}</i></p>" if kind < 0.2 else f"<p>{text(1, 120)}</p>"
        if kind < 0.85:
            return f"<h2>{text(1, 8)}</h2><p>{text(5, 60)}</p>"
        return rng.choice([
            f"<ul>{''.join(f'<li>{text(2, 20)}</li>' for _ in range(rng.integers(2, 6)))}</ul>", f"<blockquote><p>{text(4, 50)}</p></blockquote>",
            f"<table><tr><td>{text(1, 9)}</td><td>{text(1, 9)}</td></tr></table>", f"<div>{text(3, 60)}</div>", f"<pre>{text(2, 40)}</pre>",
            f"{rng.choice(['', '<h2>' + text(1, 4) + '</h2>'])}<{(tag := rng.choice(['ul', 'ol']))}>{links(rng.integers(2, 9))}</{tag}>"])

    def plain_block() -> str:
        """A block of a page that is laid out without elements for text."""
        inside = text(1, 100) if rng.random() < 0.8 else f"{text(3, 30)} <a href='#'>{text(1, 4)}</a> {text(1, 30)}<br><br>{text(3, 50)}"
        return f"<div>{inside}</div>" if rng.random() < 0.8 else f"<div><div>{inside}</div></div>"

    def some(kinds: list[str]) -> str:
        return "".join(around(k) for k in kinds if rng.random() < 0.5)

    short = rng.random() < 0.15
    title = f"<h1>{text(1, 3) if short else text(2, 14)}</h1>"
    if rng.random() < 0.2:
        title = f"<header>{title}</header>"
    elif not short and rng.random() < 0.25:
        title = ""
    kind = plain_block if rng.random() < 0.25 else block
    blocks = [f"<p><b>{text(1, 3)}</b></p>"] if short else [kind() for _ in range(rng.integers(1, 14))]
    if rng.random() < 0.3:
        blocks.insert(rng.integers(len(blocks)), around(rng.choice(["advert", "notice", "related", "form"])))
    inner = title + "".join(blocks) + (around("comments") if rng.random() < 0.15 else "")
    open_tag, close_tag = [
        ("<article>", "</article>"), ("<main>", "</main>"), ('<div class="post-content">', "</div>"), ('<div id="main">', "</div>"),
        ('<section class="story">', "</section>"), ("<main><article>", "</article></main>"), ("<div>", "</div>"), ("", ""),
        ("<table><tr><td>", "</td></tr></table>")][rng.integers(9)]
    before, after = some(["notice", "header", "menu", "advert", "form"]), some(["related", "comments", "side", "advert", "form", "footer", "notice"])
    if open_tag.startswith("<table") and rng.random() < 0.7:
        page = f"<table><tr><td>{before}</td><td>{inner}</td><td>{after}</td></tr></table>"
    else:
        page = before + open_tag + inner + close_tag + after
    if rng.random() < 0.3:
        page = f'<div class="{rng.choice(["wrapper", "page", "container"])}">{page}</div>'
    return f'<html data-keep="1"><body>{page}</body></html>'


def train(pages: int = TRAINING_PAGES) -> boosted_trees.Model:
    """Fit the trees to ``pages`` generated pages."""
    rng = np.random.default_rng(1)
    parsed = [parse(made_up_page(rng))[0] for _ in range(pages)]
    return boosted_trees.fit(figures(parsed), np.array([n.label for nodes in parsed for n in nodes]))


def decide(nodes: list[Node], logits: np.ndarray) -> list[bool]:
    """The most likely choice of nodes to keep in which whatever a dropped node holds is dropped too."""
    keep, drop = -np.logaddexp(0, -logits), -np.logaddexp(0, logits)
    keep, drop, kept = keep.tolist(), drop.tolist(), [True] * len(nodes)
    for i in range(len(nodes) - 1, 0, -1):
        above = nodes[i].parent
        keep[above] += max(keep[i], drop[i])
        drop[above] += drop[i]
    for i in range(1, len(nodes)):
        kept[i] = kept[nodes[i].parent] and keep[i] >= drop[i] and nodes[i].tag not in UNSEEN
    return kept


def _text(pieces: list[tuple[int, str]], kept: list[bool]) -> str:
    blocks = "".join(text for node, text in pieces if node < 0 or kept[node]).split("\n")
    return "\n".join(filter(None, (" ".join(block.split()) for block in blocks)))


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add ``text``, the main text of each whole page, and ``n_chars``, its length in characters.

    Blocks are joined by line breaks, and white space within one is a single space.
    A null or empty page, or one without main text, has an empty text. Columns of
    those names are replaced; all others stay.
    """
    pages = pages.drop(*({"text", "n_chars"} - {html}))
    shared = pages.sparkSession.sparkContext.broadcast(train())

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_pieces(rows, "_page"):
            parsed = [parse(page) for page in piece.column("_page").to_pylist()]
            logits = shared.value.logits(figures([nodes for nodes, _ in parsed]))
            ends = np.cumsum([len(nodes) for nodes, _ in parsed])[:-1]
            texts = [_text(pieces, decide(nodes, own)) for (nodes, pieces), own in zip(parsed, np.split(logits, ends))]
            columns = [*piece.columns[:-1], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, [*piece.schema.names[:-1], "text", "n_chars"])

    rest = pages.drop(html)
    schema = rest.select("*", F.lit("").alias("text"), F.lit(0).cast("long").alias("n_chars")).schema
    return pages.select(*rest.columns, F.col(html).alias("_page")).mapInArrow(batches, schema)


def main_text_of_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of every crawled page."""
    return extract_main_text(read_table(spark, sf_dir, "pages").select("page_id", "url", "html"))
