"""Test main-text extraction on synthetic pages with known article text."""

import html
import re

import numpy as np
import pytest

from starmill.llm.extraction import (
    PRIOR_WEIGHTS,
    extract_main_text,
    fit_block_classifier,
    extract_page_text,
)
from starmill.llm.jobs import html_extraction
from tests.helpers import make_df, collect_rows
from tests.llm.corpus import generate_text

PRIOR = np.array(list(PRIOR_WEIGHTS.values()))
ONE, TWO, NOISE = (generate_text(seed, 45) + "." for seed in range(3))
BODY = f"<h1>The title</h1><p>{ONE}</p><h2>Next</h2><p>Short</p><ul><li>a<li>b</ul><p>{TWO}</p>"
ARTICLE = f"The title {ONE} Next Short a b {TWO}"
LINKS = "<ul>" + '<li><a href="/x">Some other page</a></li>' * 4 + "</ul>"
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav>{LINKS}</nav></header><main><p>{NOISE}</p>
        <article>{BODY}<footer>Filed under things.</footer></article>
        <section id="comments"><article><p>{NOISE * 5}</p></article></section></main>
        <aside><article><p>{NOISE}</p></article></aside><footer><p>{NOISE}</p></footer>""",
    "named": f"""<body class="sidebar"><div class="page has-sidebar"><div id=topNav>{LINKS}</div>
        <div class="cookie-notice"><p>{NOISE}</p></div><div class="post">{BODY}</div>
        <div class="comment"><div class="content"><p>{NOISE}</p></div></div></div>""",
    "interrupted": f"""<article>{BODY.replace("<h2>", f'<div class="ad">{NOISE}</div><h2>')}{LINKS}
        <form><p>{NOISE}</p><button>Send</button></form><p hidden>{NOISE}</p></article>""",
    "own header": f"<article>{re.sub('(<h1>.*</h1>)', r'<header>\1</header>', BODY)}</article>",
    "wrapped": f'<form><div class="sidebar-left"><div>{LINKS}</div><div>{BODY}</div></div></form>',
    "unmarked": f"""<div>{LINKS}</div><div><p>We bake biscuits, please accept them all.</p></div>
        <div>{BODY}</div><div><div><b>Kim</b><p>{generate_text(9, 20)}.</p></div></div>
        <div>&copy; Site | <a href="/">Imprint</a></div>""",
    "table": f"<table><tr><td>{LINKS}<td>{BODY}<tr><td>&copy; Site</table>",
}


@pytest.fixture(scope="module")
def learned(spark, data_root):
    return fit_block_classifier(spark.read.parquet(f"{data_root}/sf0.01/pages.parquet"))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layouts(learned, layout):
    assert learned != pytest.approx(PRIOR)
    assert extract_page_text(LAYOUTS[layout], PRIOR) == ARTICLE
    assert extract_page_text(LAYOUTS[layout], learned) == ARTICLE


def test_classifies_ambiguous_block_using_adjacent_blocks():
    link = '<p><a href="/source">read the whole report of the council here</a></p>'
    article_with_link = f"<div><p>{ONE}</p>{link}<p>{TWO}</p></div>"
    assert "report" in extract_page_text(article_with_link, PRIOR)
    assert "report" not in extract_page_text(
        f"<div><p>{ONE}</p><p>{TWO}</p>{LINKS}{link * 9}</div>", PRIOR
    )


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "<p>un<b>cut</b><br>line&nbsp;\n &amp;amp; &#x41;&lt;p&gt;",
            "uncut line &amp; A<p>",
        ),
        (
            '<p title="a > b">1 < 2<!-- <p>no</p> --><SCRIPT>x="</p>"</script >!',
            "1 < 2!",
        ),
        (
            "<p>a</div></span><p>b<svg/><style>p{}</style>c<svg><text>no</text></svg>",
            "a bc",
        ),
        ("<p>cut off <a href='x", "cut off"),
        ("<p>open<script>never closed", "open"),
    ],
)
def test_handles_malformed_and_edge_case_html(markup, text):
    assert extract_page_text(f"<title>no</title><article>{markup}", PRIOR) == text


def test_handles_edge_cases_and_column_name_collisions(spark):
    nested_html = "<article>" + "<div><p>Deep down.</p>" * 20_000
    rows = [
        (None, None),
        (1, ""),
        (2, f"<nav>{LINKS}</nav>"),
        (3, ONE),
        (3, ONE),
        (4, nested_html),
    ]
    pages = make_df(spark, "page_id long, html string, text int, features int", rows)
    assert collect_rows(extract_main_text(pages), "page_id", "text") == [
        *[(None, ""), (1, ""), (2, ""), (3, ONE), (3, ONE)],
        (4, " ".join(["Deep down."] * 20_000)),
    ]
    assert collect_rows(extract_main_text(pages.limit(0))) == []


def test_extracts_article_element_from_all_sample_pages(spark, data_root):
    def get_article_text(markup):
        inner_html = re.sub(
            "</?b>", "", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = collect_rows(spark.read.parquet(f"{data_root}/sf0.1/pages.parquet"))
    assert collect_rows(html_extraction(spark, f"{data_root}/sf0.1")) == [
        (page_id, url, get_article_text(markup), len(get_article_text(markup)))
        for page_id, url, markup in pages
    ]
