"""Main text of pages: layouts that training didn't see, odd markup, and exact marginals."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest

from loglens.llm.html_text import extract_text, learn_content, read_page
from loglens.llm.page_examples import LONG, labelled_pages

MODEL = learn_content(labelled_pages())

#: Made-up pages and the text they should give.
PAGES = [
    (f"<nav><ul><li><a>x</a></ul></nav><div class=ad>buy</div><article><h1>T &amp; U</h1><p><b>a\n b.<br><p>c</p></article><footer>f</footer>", "T & U a b. c"),
    ("<article><p>one</p><p>t<i>w</i>o &eacute;&#233;&amp;amp;</p></article>", "one two éé&amp;"),
    (f"<html><body><main><h1>Head</h1><p>{LONG}</p></main><aside class='sidebar'><p>{LONG}</p></aside></body>", f"Head {LONG}"),
    (f"<article><p>{LONG}</p><section class='comments'>" + f"<div class='comment'><p>{LONG}</p></div>" * 30 + "</section></article>", LONG),
    (f"<div id='content'><p>{LONG}</p><form><p>send</p><input></form><script>var a='<p>';</script><style>p</style></div>", LONG),
    (f"<div class='cookie-notice'><p>{LONG}</p></div><article><p>short</p><ul><li>a<li>b</ul></article>", "short a b"),
    (f"<body><h1>Head</h1><p>{LONG}</p><p>Short.</p></body>", f"Head {LONG} Short."),
    (f"<div><h1>Head</h1><p>{LONG}</p></div><nav><a>x</a></nav>", f"Head {LONG}"),
    (f"<div class='row'><div class='col-8'><h1>Head</h1><p>{LONG}</p></div></div><div class='footer'>f</div>", f"Head {LONG}"),
    ("<article>" + "<div>" * 5000 + "</p>" * 100_000 + "deep", "deep"),
    ("<article><p>not closed", "not closed"),
    ("<article>" + "<div>" * 20 + "deep", "deep"),
    ("<div>" * 3000 + "<nav>menu", ""),
    (None, ""), ("", ""), ("<!-- only --><nav>menu</nav>", ""), ("<<<>&#xZ;</", ""),
]


@pytest.mark.parametrize("html, text", PAGES)
def test_main_text(html, text):
    assert MODEL.text(html) == text


def test_marginals_equal_enumeration():
    page = read_page("<article><p>a</p><div class=comment><p>b</p></div></article><nav><a>c</a></nav>")
    nodes, weights = page.nodes, {}
    for labels in itertools.product((0, 1), repeat=len(nodes)):
        score = sum(MODEL.features.get(f, 0) * (labels[i] - 0.5) for i, n in enumerate(nodes) for f in n.features)
        score += sum(MODEL.edges[labels[n.parent]][labels[i]] for i, n in enumerate(nodes) if n.parent >= 0)
        weights[labels] = math.exp(score)
    total = sum(weights.values())
    expected = [sum(w for k, w in weights.items() if k[i]) / total for i in range(len(nodes))]
    np.testing.assert_allclose(MODEL.marginals(page), expected, rtol=1e-6)


def test_columns(spark, small_tables):
    pages = spark.createDataFrame([(i, h, "x") for i, (h, _) in enumerate(PAGES)], "page_id int, html string, text string")
    got = extract_text(pages, MODEL).orderBy("page_id").collect()
    assert [(r.text, r.n_chars) for r in got] == [(t, len(t)) for _, t in PAGES]
    assert extract_text(pages.limit(0), MODEL).count() == 0
    stored = extract_text(spark.read.parquet(f"{small_tables}/pages.parquet"), MODEL)
    assert stored.where("n_chars = 0 and html is not null").count() == 0
