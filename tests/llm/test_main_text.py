"""Main text of hand-written pages, held-out accuracy on generated ones, and odd rows."""

import time

import numpy as np
import pytest

from tripyard.llm import main_text
from tripyard.llm.html_nodes import figures, parse

LONG = "The river rose overnight, and by morning the lower road was closed. Nobody had expected it so soon."

# Each page is made up; beside it stands its main text.
PAGES = {
    f"<header><a href=/>Site</a></header><nav><ul><li><a href=/a>Home</a></li></ul></nav><article><h1>Flood &amp; road</h1><p>{LONG}</p>"
    f"<p>Second\n\n  block.</p></article><section class=comments><h3>Comments</h3><p>{LONG}</p><p>{LONG}</p></section>"
    "<footer>&copy; us</footer>": f"Flood & road\n{LONG}\nSecond block.",
    f"<html><head><title>x</title><style>p{{}}</style></head><body><div id=wrapper><div class='top-menu'><a href=1>One</a> <a href=2>Two</a></div>"
    f"<div class=post-content><p>{LONG}<p>{LONG}<script>var a='</p><p>no';</script><ul><li>first<li>second</ul></div>"
    f"<div class='sidebar'><h3>More</h3><a href=3>Three</a></div><div id=cookie-notice>We use cookies.</div></div>": f"{LONG}\n{LONG}\nfirst\nsecond",
    f"<main><h1>T</h1><p>{LONG} <b>bold<i>both</b>rest</i></p><form><label>Mail</label><input><p>Subscribe now</p></form><p>{LONG}</p></main>"
    f"<div class=ad>Buy!</div><!-- <p>hidden</p> --><aside><p>{LONG}</p></aside>": f"T\n{LONG} boldbothrest\n{LONG}",
}

# Made-up pages of other layouts: plain divs, layout tables, lists of links within the text.
A = "The river rose overnight, and by morning the lower road was closed."
B = "Nobody had expected it so soon, said the mayor, who had slept badly."
C = "Crews worked until noon. Then the rain came back, harder than before, and they went home."
NAV = "<div class='menu'><ul><li><a href=/a>Home</a></li><li><a href=/b>News</a></li></ul></div>"
FOOT = "<div id=footer>Copyright us. <a href=/l>Legal</a></div>"
LT = "Flood report 2018\nMap of the lower road\nMinutes of the council"
L = "".join(f"<li><a href=/x>{t}</a></li>" for t in LT.split("\n"))
LAYOUTS = {
    f"{NAV}<div><h1>Flood</h1><div>{A}</div><div>{B}</div><div>{C}</div></div>{FOOT}": f"Flood\n{A}\n{B}\n{C}",
    f"<table><tr><td>{NAV}</td><td><h1>Flood</h1><p>{A}</p><p>{B}</p><p>{C}</p></td></tr></table>{FOOT}": f"Flood\n{A}\n{B}\n{C}",
    f"{NAV}<main><h1>Flood</h1><p>{A}</p><ul>{L}</ul><p>{B}</p></main>{FOOT}": f"Flood\n{A}\n{LT}\n{B}",
    f"{NAV}<article><h1>Flood</h1><p>{A}</p><p>{C}</p><h2>Sources</h2><ol>{L}</ol></article>{FOOT}": f"Flood\n{A}\n{C}\nSources\n{LT}",
    f"{NAV}<div>{A}</div><div>{B}</div>{FOOT}": f"{A}\n{B}",
    f"<header><h2>Daily</h2></header>{NAV}<div id=content><p>{A}</p><table><tr><th>Day</th><th>Level</th></tr><tr><td>1</td><td>5 m</td></tr></table></div>{FOOT}": f"{A}\nDay\nLevel\n1\n5 m",
    f"<body><nav>{L}</nav><div class=row><div class=col><h1>T</h1><p>{A}</p><blockquote>{B}</blockquote></div></div><aside>{C}</aside></body>": f"T\n{A}\n{B}",
    f"<center><table width=600><tr><td>{A}<br><br>{B}</td></tr></table></center>": f"{A} {B}",
    f"{NAV}<section><h1>T</h1><p>{A}</p><figure><img src=x><figcaption>{B}</figcaption></figure><p>{C}</p></section>{FOOT}": f"T\n{A}\n{B}\n{C}",
    f"{NAV}<article><p>{A}</p><div class='ad'>Buy now!</div><p>{B}</p><div class=share><a href=1>Tweet</a></div></article>{FOOT}": f"{A}\n{B}",
    f"{NAV}<article><header><h1>T</h1></header><p>{A}</p><p>{B}</p></article><section id=comments><p>{C}</p><p>{A}</p></section>": f"T\n{A}\n{B}",
    f"<div class=wrapper>{NAV}<div class=entry><h1>T</h1>{A}<p>{B}</p></div><div class=sidebar><p>{C}</p><ul>{L}</ul></div></div>{FOOT}": f"T\n{A}\n{B}",
    f"<p>{A}</p><p>{B}</p>": f"{A}\n{B}",
    f"{NAV}<div><div><div><p>{A}</p></div><div><p>{B}</p></div></div></div>{FOOT}": f"{A}\n{B}",
    f"{NAV}<main><dl><dt>Flood</dt><dd>{A}</dd><dt>Rain</dt><dd>{B}</dd></dl></main>{FOOT}": f"Flood\n{A}\nRain\n{B}",
    f"<div id=cookie-banner><p>{C}</p></div>{NAV}<main><p>{A}</p><pre>code  here</pre></main>{FOOT}": f"{A}\ncode here",
    f"{NAV}<div class=article-body><p>{A}</p><p><a href=/more>{B}</a></p></div><form action=/s><p>{C}</p></form>": f"{A}\n{B}",
    f"<table><tr><td class=navbar>{L}</td><td><div>{A}</div><div>{B}</div><div>{C}</div></td></tr></table>": f"{A}\n{B}\n{C}",
    f"{NAV}<article><h1>T</h1><ul>{L}</ul></article>{FOOT}": f"T\n{LT}",
    f"{NAV}<div><h1>Flood</h1><div>{A} <a href=/m>map</a></div><div>{B}</div><ul>{L}</ul></div>{FOOT}": f"Flood\n{A} map\n{B}\n{LT}",
    f"{NAV}<main><section><h2>One</h2><p>{A}</p></section><section><h2>Two</h2><p>{B}</p></section></main>{FOOT}": f"One\n{A}\nTwo\n{B}",
    f"<header>{NAV}</header><div role=main><h1>T</h1><p>Short.</p><p>{A}</p></div><footer>{C}</footer>": f"T\nShort.\n{A}",
    f"{NAV}<div class=post><p>{A}</p></div><div class=related-posts><h3>More</h3><ul>{L}</ul></div>{FOOT}": A,
    f"{NAV}<article><p>{A}</p><form class=newsletter><label>Mail</label><input></form><p>{B}</p><p>{C}</p></article>": f"{A}\n{B}\n{C}",
}


@pytest.fixture(scope="module")
def model():
    return main_text.train()


def test_generated_pages_not_trained_on(model):
    rng, wrong, total = np.random.default_rng(77), 0, 0
    for _ in range(150):
        nodes, _ = parse(main_text.made_up_page(rng))
        wrong += sum(bool(k) != bool(n.label) for k, n in zip(main_text.decide(nodes, model.logits(figures([nodes]))), nodes))
        total += len(nodes)
    assert wrong < 0.01 * total


def test_layouts(model):
    for page, expected in LAYOUTS.items():
        nodes, pieces = parse(page)
        assert main_text._text(pieces, main_text.decide(nodes, model.logits(figures([nodes])))) == expected, page


def test_deep_nesting_takes_time_in_proportion():
    for page in ("<div>" * 100_000 + "</b>" * 100_000, "<i><div>" + "<b>" * 100_000 + "</i>" * 100_000):
        start = time.process_time()
        assert len(parse(page)[0]) > 100_000
        assert time.process_time() - start < 10


def test_no_kept_node_in_a_dropped_one():
    nodes, _ = parse("<div><p>a</p><div><p>b</p></div></div><p>c</p>")
    kept = main_text.decide(nodes, np.array([0, -9.0, 3, -1, 2, 5]))
    assert kept == [True, False, False, False, False, True]
    assert main_text.decide(nodes, np.array([0, -2.0, 3, -1, 2, -5])) == [True, True, True, True, True, False]


def test_pages(spark):
    odd = [None, "", "  ", "just words", "<p", "<p>a < b</p", "<" * 20_000, "</div></p>", "<a href='x", "&#x110000;&bogus;&#0;"]
    every = [*PAGES, *odd]
    pages = spark.createDataFrame([(i, h, 5) for i, h in enumerate(every)], "page_id long, html string, text int")
    rows = {r.page_id: r for r in main_text.extract_main_text(pages).collect()}
    assert len(rows) == len(every) and all(r.n_chars == len(r.text) for r in rows.values())
    assert [rows[i].text for i in range(len(PAGES))] == list(PAGES.values())
    assert [rows[i].text for i in range(len(PAGES), len(PAGES) + 3)] == ["", "", ""]
    assert main_text.extract_main_text(pages.limit(0)).count() == 0
