"""Main text of pages: made-up layouts, odd markup, and marginals against all labellings."""

import itertools
import math

import pytest

from reelrank.llm.html_text import _Page, evidence_weights, extract, extract_text, main_text_marginals, train_extractor
from reelrank.llm.page_examples import labelled_pages


@pytest.fixture(scope="module")
def model(spark):
    return train_extractor(spark.createDataFrame([(p,) for p in labelled_pages()] + [(None,)], "html string"))


STORY = "It was a long day, and the people of the town had much to say about it when the evening came. " * 2


def test_takes_the_article_and_leaves_the_rest(model):
    html = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{a:b}}</style><script>var x = "</p><p>no";</script></head>
      <body class=home><header><h2>Site</h2><nav><ul><li><a href=/>Home</a><li><a href=/b>Blog</a></ul></nav></header>
      <div class="cookie-notice">We use cookies. {STORY}</div>
      <article><h1>A &amp; B&nbsp;&eacute;</h1><p>{STORY}<b>bold</b>  end<br>next<p>Short.</p><!-- note --><ul><li>one<li>two</ul>
      <form action=x><input name=q><button>Go</button></form></article>
      <section class="comments"><h3>Comments</h3><div class="comment"><p>{STORY}</p></div></section>
      <aside class="sidebar"><p>{STORY}</p></aside><footer>&copy; Site</footer></body></html>"""
    assert extract(html, model).split("\n") == ["A & B é", STORY + "bold end next", "Short.", "one", "two"]


@pytest.mark.parametrize("html", [None, "", "   ", "<", "<div", "</p></p>", "<script>x", "<nav><a href=x>a</a></nav>"])
def test_pages_without_text(model, html):
    assert extract(html, model) == ""


@pytest.mark.parametrize("head", ["<head>", "<head><title>T</title><meta charset=utf-8>", "<head><head><script>x</script>",
                                  "<head><noscript><p>no</p></noscript><style>p{}</style>", "<head><title>T</title></head>"])
def test_a_head_ends_where_the_page_begins(model, head):
    assert extract(f"<html>{head}<article><p>{STORY}</p></article></html>", model) == STORY.strip()
    assert extract(f"{head}<button>Menu</button><article><p>{STORY}</p></article>", model) == STORY.strip()


def test_text_straight_after_the_head_is_in_the_page():
    assert _Page("<head><title>T</title>\n Plain <b>words</b>").blocks == [(0, "Plain words")]


def test_formulas_and_fallback_text_stay_in_their_line(model):
    formula = "<math><mrow><mi>E</mi><mo>=</mo><mi>m</mi><msup><mi>c</mi><mn>2</mn></msup></mrow></math>"
    html = f"""<body><article><p>{STORY}So {formula} holds.</p>
      <p>{STORY}See <object data=map.svg><param name=a value=b>a map of the town</object> here.</p></article></body>"""
    assert extract(html, model).split("\n") == [STORY + "So E=mc2 holds.", STORY + "See a map of the town here."]


LINK = "<a href=x>A link</a>"
PARTS = {
    "link-only paragraph": (f"<p>{LINK}</p>", ["A link"]),
    "list of links": (f"<ul>{f'<li>{LINK}</li>' * 8}</ul>", ["A link"] * 8),
    "table of links": (f"<table>{f'<tr><td>{LINK}</td><td>7</td></tr>' * 6}</table>", ["A link", "7"] * 6),
    "tiny paragraphs": ("<p>Tiny.</p>" * 200, ["Tiny."] * 200),
    "options without end": ("<input list=x><datalist id=x><option>One<option>Two</datalist>", []),
}


@pytest.mark.parametrize("part", PARTS)
@pytest.mark.parametrize("wrapper", ["article", "main", "div class=content"])
def test_articles_keep_all_their_parts(model, part, wrapper):
    html, lines = PARTS[part]
    for n in (1, 2, 20):
        page = (f"<body><nav><ul><li>{LINK}</li><li>{LINK}</li></ul></nav><{wrapper}><h1>Head</h1>{f'<p>{STORY}</p>' * n}{html}"
                f"{f'<p>{STORY}</p>' * n}</{wrapper.split()[0]}><footer><p>Legal words</p></footer></body>")
        assert extract(page, model).split("\n") == ["Head", *[STORY.strip()] * n, *lines, *[STORY.strip()] * n]


def test_marginals_equal_a_sum_over_all_labellings(model):
    page = _Page(f"<body><div class=ad>x</div><main><p>{STORY}</p><p>b</p></main><footer>c</footer></body>")
    n = len(page.tags)
    total, main = 0.0, [0.0] * n
    for labels in itertools.product((0, 1), repeat=n):
        score = -20.0 * labels[0]
        for node, weight in enumerate(evidence_weights(page)):
            score += weight * sum(model[f][labels[node]] for f in page.features(node) if f in model)
            if node:
                score += model[page.tie(node, labels[page.parents[node]])][labels[node]]
        total += math.exp(score)
        for node in range(n):
            main[node] += math.exp(score) * labels[node]
    assert main_text_marginals(page, model) == pytest.approx([m / total for m in main])


def test_table_of_pages(spark, model):
    rows = [(1, f"<article><p>{STORY}</p></article>", "own"), (1, None, None), (None, "<div>" * 3000 + "x", "")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    got = extract_text(pages, model)
    assert got.columns == ["page_id", "html", "text"]
    assert [r.text for r in got.collect()][:2] == [STORY.strip(), ""]
    assert extract_text(pages.limit(0), model).count() == 0
