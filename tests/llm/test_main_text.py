"""Test HTML block parsing and min-cut main text extraction. All pages are synthetic."""

import html
import random
import re
from itertools import product

import numpy as np
import pytest

from tablewash.llm import main_text, queries
from tablewash.llm.html_blocks import parse_blocks
from tablewash.llm.min_cut import find_min_cut_source_side
from tests.llm.support import (
    preserves_conflicting_columns,
    read_corpus_columns,
    add_conflicting_columns,
)
from tests.support import collect_as_dict, dataset, make_df

FIRST_PARAGRAPH = (
    "The river rose through the night, and by morning the lower meadows had gone."
)
SECOND_PARAGRAPH = (
    "Nobody in the valley could remember a spring as wet as this one had been."
)
ARTICLE_HTML = (
    f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><p>Oh</p><p>{SECOND_PARAGRAPH}</p>"
)
BOILERPLATE_HTML = (
    "<p>This sentence is long and fluent, but it is no part of the story at all.</p>"
)
NAV_LINKS_HTML = '<ul><li><a href="/">Home</a><li><a href="/a">About us</a><li><a href="/s">Shop</a></ul>'
LAYOUTS = (
    f"<header>{BOILERPLATE_HTML}</header><nav>{NAV_LINKS_HTML}</nav><article>{ARTICLE_HTML}</article>{BOILERPLATE_HTML}<footer>x",
    f'<main><article>{ARTICLE_HTML}<div class="ad-slot">{BOILERPLATE_HTML}</div></article>{BOILERPLATE_HTML}</main>',
    f'<article>{ARTICLE_HTML}<section id="comments"><article>{BOILERPLATE_HTML}</article></section></article>',
    f'<body class="has-sidebar"><div id="content">{ARTICLE_HTML}</div><div id="sideBar">{BOILERPLATE_HTML}</div>',
    f'<form><div class="cookie_bar">{BOILERPLATE_HTML}</div><main>{ARTICLE_HTML}<form>{BOILERPLATE_HTML}</form></main></form>',
    f"<div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div><div>© 2024 The Valley Post</div></div>",
    f'<div class="page has-sidebar comments-open"><div>{ARTICLE_HTML}</div></div><div>Buy it now.</div>',
    f"<div>We use cookies to count our visitors.</div><div>{ARTICLE_HTML}</div><div>Rights kept.</div>",
    f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}</table>",
    f"<article><header><h1>Flood</h1></header>{FIRST_PARAGRAPH}<br>Oh<aside>{BOILERPLATE_HTML}</aside><div>{SECOND_PARAGRAPH}",
    f'<div class="cookie-notice"><div class="content">{BOILERPLATE_HTML}</div></div><main>{ARTICLE_HTML}</main>',
    f'<article>{ARTICLE_HTML}</article><div id="sidebar"><article>{BOILERPLATE_HTML}</article></div>',
    f'<form><main>{ARTICLE_HTML}</main><div class="promo"><div class="story">{BOILERPLATE_HTML}</div></div></form>',
    f'<div>{ARTICLE_HTML}</div><div class="modal"><div class="content">{BOILERPLATE_HTML}</div></div>',
    f'<div class="post category-advertising">{ARTICLE_HTML}</div>{BOILERPLATE_HTML}',
    f'<main><header><h1 class="post-title">Flood</h1></header><p>{FIRST_PARAGRAPH}<p>Oh<p>{SECOND_PARAGRAPH}</main>',
)


@pytest.fixture(scope="module", params=["prior", "fitted"])
def weights(request, spark):
    pages_df = spark.read.parquet(f"{dataset('sf0.001')}/pages.parquet")
    fitted_weights = main_text.fit_block_weights(
        pages_df if request.param == "fitted" else pages_df.limit(0)
    )
    assert (fitted_weights == main_text.PRIOR_FEATURE_WEIGHTS) == (
        request.param == "prior"
    )
    return np.array(list(fitted_weights.values()))


def test_min_cut_matches_brute_force():
    rng = random.Random(1)
    for _ in range(300):
        gains = [rng.randint(-6, 6) for _ in range(7)]
        edges = [
            (*rng.sample(range(7), 2), rng.randint(0, 5))
            for _ in range(rng.randint(0, 12))
        ]
        scores = {
            labels: np.dot(gains, labels)
            - sum(capacity for u, v, capacity in edges if labels[u] != labels[v])
            for labels in product([False, True], repeat=7)
        }
        best_labels = max(scores, key=lambda labels: (scores[labels], -sum(labels)))
        assert tuple(find_min_cut_source_side(gains, edges)) == best_labels


@pytest.mark.parametrize(
    "page, texts",
    [
        ("<p>a<b>b</b> \n c&amp;d&nbsp;&#x1F600;<br>e<P>f", ["ab c&d 😀", "e", "f"]),
        (
            '<script>x="</p>"</script><style>p{}</style><!-- <p>no -->a<title>t</title>',
            ["a"],
        ),
        (
            "1 < 2 <a title='>'>&lt;b&gt;</a></div> &amp;amp;<p class=",
            ["1 < 2 <b>", "&amp;"],
        ),
        (
            '<p hidden>x<p style="display: none">y</p><svg/><button>z</button>a<!-- b',
            ["a"],
        ),
    ],
)
def test_parse_blocks_extracts_visible_text(page, texts):
    assert [block.text for block in parse_blocks(page)] == texts


@pytest.mark.parametrize("no", range(len(LAYOUTS)))
def test_extracts_article_from_every_layout(weights, no):
    assert (
        main_text.extract_page_text(LAYOUTS[no], weights)
        == f"Flood {FIRST_PARAGRAPH} Oh {SECOND_PARAGRAPH}"
    )


def test_ambiguous_block_takes_label_of_adjacent_blocks(weights, monkeypatch):
    page = f"<div><p>{FIRST_PARAGRAPH}</p><div><a>Photo</a>: Jo</div><p>{SECOND_PARAGRAPH}</p></div>"
    assert "Photo" in main_text.extract_page_text(page, weights)
    monkeypatch.setattr(main_text, "ADJACENT_BOND", 0)
    assert "Photo" not in main_text.extract_page_text(page, weights)


def test_preserves_all_edge_case_pages():
    nested_page = "<div>" * 20_000 + f"<p>{FIRST_PARAGRAPH}"
    long_page = f"<article>{f'<p>{FIRST_PARAGRAPH}' * 20_000}"
    pages = [
        None,
        "",
        "<",
        f"<nav>{NAV_LINKS_HTML}</nav>",
        nested_page,
        nested_page,
        long_page,
    ]
    pages_df = add_conflicting_columns(
        make_df([(page, 0) for page in pages], "html string, text int")
    )
    rows = main_text.extract_main_text(
        pages_df, main_text.fit_block_weights(pages_df)
    ).collect()
    assert [row.text for row in rows] == [""] * 4 + [
        FIRST_PARAGRAPH,
        FIRST_PARAGRAPH,
        " ".join([FIRST_PARAGRAPH] * 20_000),
    ]
    assert (
        preserves_conflicting_columns(rows)
        and main_text.extract_main_text(pages_df.limit(0)).isEmpty()
    )


def test_page_texts_returns_each_article(spark):
    def extract_article_text(page: str) -> str:
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = read_corpus_columns("pages", "page_id", "html", scale="sf0.1")
    actual = collect_as_dict(
        queries.page_texts(spark, dataset("sf0.1")), "page_id", "text"
    )
    assert actual == {page_id: extract_article_text(page) for page_id, page in pages}
