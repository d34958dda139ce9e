"""Main-text extraction on made-up pages, and its minimum cut against all labellings."""

import random
from itertools import product

import pytest

from dealscope.llm import main_text

LONG = "This paragraph has enough plain words to look like the running text of an article, and more."
SHAPES = {trait: value for trait, value in zip(main_text.PRIOR, (
    0.7, 0.1, -2.1, -3.7, -2.7, -0.9, 1.2, 2.7, 0.9, -0.5, 0.6, 1.3, -1.2))}


def cut_cost(prices, edges, kept):
    return (sum(max(p, 0) for p, k in zip(prices, kept) if not k)
            + sum(max(-p, 0) for p, k in zip(prices, kept) if k)
            + sum(w for a, b, w in edges if kept[a] != kept[b]))


def test_minimum_cut_is_the_cheapest_labelling():
    draw = random.Random(3)
    for _ in range(150):
        n = draw.randint(1, 8)
        prices = [draw.randint(-6, 6) / 2 for _ in range(n)]
        edges = [(a, b, draw.randint(1, 5) / 2) for b in range(n) for a in range(b) if draw.random() < 0.5]
        best = min(cut_cost(prices, edges, k) for k in product([False, True], repeat=n))
        assert cut_cost(prices, edges, main_text.minimum_cut(prices, edges)) == pytest.approx(best)


@pytest.mark.parametrize("page,text", [
    (f"<nav><a href=/>Home</a></nav><article><h1>Tit<i>le</i></h1><p>{LONG}<div class='ad'>{LONG}</div>"
     f"<ul><li>one<li>two</ul></article><aside>{LONG}</aside><footer>&copy; us</footer>",
     f"Title\n{LONG}\none\ntwo"),
    (f"<div class='page has-sidebar'><ul id=menu><li><a>A</a></ul><div class='post-content'><h2>Head</h2>"
     f"<p>{LONG}</p><p>Short.</p><p>{LONG}</p></div><div id='comments'><article><p>{LONG}</p></article>"
     f"</div><div class='cookie-notice'>{LONG}</div></div>", f"Head\n{LONG}\nShort.\n{LONG}"),
    (f"<form action=x><main><p>a &lt;b&gt;&nbsp; \n c<br>d</p></main></form><form>{LONG}</form>",
     "a <b> c d"),
    ("<article><p title='a>b'>q<script>'</p>'</script><!-- <p>no --><style>p{}</style>r</p><p cl", "qr"),
    (f"<p>{LONG}</p>", LONG), ("", ""), (None, ""), ("<", ""), ("<nav>only a menu</nav>", "")])
def test_pages(page, text):
    assert main_text.main_text(page, SHAPES) == text


def test_very_long_page():
    page = "<article>" + f"<p>{LONG}</p><div class=ad>Buy.</div>" * 5000 + "</article>"
    assert main_text.main_text(page, SHAPES) == "\n".join([LONG] * 5000)


def test_shapes_are_learned_and_columns_kept(spark):
    rows = [(i, f"<article><p>{LONG}</p></article><nav><li><a>x</a></li></nav>", "t") for i in range(30)]
    pages = spark.createDataFrame([*rows, (None, None, None)], "n_chars int, html string, text string")
    shapes = main_text.learn_shapes(pages)
    assert shapes["links", 0] > 0 > shapes["links", 3] and shapes["kind", "listed"] < 0
    got = main_text.extract_main_text(pages, shapes, ["n_chars", "text"]).collect()
    assert len(got) == 31 and all(
        (r.text, r.n_chars) == (("", 0) if r.row.text is None else (LONG, len(LONG))) for r in got)
    assert main_text.extract_main_text(pages.limit(0), main_text.learn_shapes(pages.limit(0)),
                                       ["text"]).collect() == []
