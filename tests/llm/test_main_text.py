import html
import re
from itertools import product

import numpy as np
import pytest

from stockwright.llm import queries
from stockwright.llm.boosting import fit_trees
from stockwright.llm.dom import DomForest
from stockwright.llm.dom_features import NodeArrays, decode
from stockwright.llm.main_text import extract_main_text, fit_extractor
from tests.llm.support import (
    to_multiset,
    read_sample_rows,
    table,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id BIGINT, html STRING"

# Synthetic pages with layouts that do not appear in the sample data.
FIRST_PARAGRAPH = "The harbour was dredged last spring, and ships of twice the draught can now reach the old quay."
SECOND_PARAGRAPH = (
    "Pilots say that the new channel silts up faster than the engineers had promised, "
)
SECOND_PARAGRAPH += "and ask for buoys."
COMMENT_TEXT = 4 * (
    "I have lived here for forty years and never saw such nonsense in print, nor did my neighbours. "
)
STORY = f"<h1>Harbour news</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
TEXT = f"Harbour news {FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"
MENU = '<ul><li><a href="/">Home</a><li><a href="/s">Sport</a><li><a href="/w">Weather</a></ul>'
LAYOUTS = {
    "semantic": f"""<header><h1>The Gazette</h1><nav>{MENU}</nav></header>
        <main><article>{STORY}</article>
        <section id="comments"><h2>Comments</h2><article><p>{COMMENT_TEXT}</p></article></section></main>
        <aside><p>{COMMENT_TEXT}</p></aside><footer>Imprint</footer>""",
    "classes": f"""<div id="top-menu">{MENU}</div><div class="cookieNotice">We use cookies.</div>
        <div class="row"><div class="entry-content">{STORY}</div>
        <div class="sidebar"><p>{COMMENT_TEXT}</p></div></div>
        <div class="comment-list"><div class="comment-body"><p>{COMMENT_TEXT}</p><p>{COMMENT_TEXT}</p></div></div>""",
    "no hints": f"""<div class="a1">{MENU}</div><div class="b2">{STORY}</div>
        <div>All rights reserved</div>""",
    "table": f"<table><tr><td>{MENU}<td>{STORY}<tr><td>Page 3 of 9</table>",
    "inserts": f"""<article><h1>Harbour news</h1><div class="share">Share this</div><p>{FIRST_PARAGRAPH}</p>
        <div class="ad-slot"><p>{COMMENT_TEXT}</p></div><p>{SECOND_PARAGRAPH}<span class="sponsored">Buy now</span></p>
        <p hidden>Draft</p><form><label>Mail</label><button>Send</button></form></article>""",
    "one big form": f"""<form id="all"><nav>{MENU}</nav><article>{STORY}</article>
        <footer>Us</footer></form>""",
    "misleading wrapper": f'<div class="has-sidebar"><main>{STORY}</main><aside>{MENU}</aside></div>',
    "long unmarked neighbour": f"<article>{STORY}</article><div><p>{COMMENT_TEXT}</p><p>{COMMENT_TEXT}</p></div>",
    "bare": f"<nav>{MENU}</nav>{STORY}<footer>Imprint</footer>",
}


@pytest.fixture(scope="module")
def extractor(spark, samples):
    return fit_extractor(spark.read.parquet(str(samples / "sf0.001" / "pages.parquet")))


def extract_texts(spark, extractor, pages) -> list[str]:
    extracted = extract_main_text(
        table(spark, enumerate(pages), PAGES_SCHEMA), extractor
    )
    return [row.text for row in sorted(extracted.select("page_id", "text").collect())]


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(1).random((4000, 3), np.float32)
    labels = (features[:, 0] > 0.3) != (features[:, 1] > 0.6)
    trees = fit_trees(features[:3000], labels[:3000], rows_per_tree=500)
    assert np.mean((trees.log_odds(features[3000:]) > 0) == labels[3000:]) > 0.96


def test_decode_finds_optimal_consistent_roles():
    nodes = NodeArrays(DomForest(["<div><ul><li>a<li>b</ul></div><p>c", None]))
    n_nodes = len(nodes.end)
    rng = np.random.default_rng(1)
    assignments = np.array(list(product(range(3), repeat=n_nodes)))
    consistent = assignments[(assignments >= assignments[:, nodes.parent]).all(axis=1)]
    for scores in rng.normal(size=(50, n_nodes, 3)):
        expected = consistent[
            scores[np.arange(n_nodes), consistent].sum(axis=1).argmax()
        ]
        assert decode(nodes, scores).tolist() == expected.tolist()


def test_generalizes_to_unseen_layouts(spark, extractor):
    pages = [
        f"<html><head><title>Gazette</title></head><body>{body}</body>"
        for body in LAYOUTS.values()
    ]
    assert dict(zip(LAYOUTS, extract_texts(spark, extractor, pages))) == dict.fromkeys(
        LAYOUTS, TEXT
    )


def test_preserves_article_text_and_strips_markup(spark, extractor):
    page = f"""<nav>{MENU}</nav><ARTICLE><h1>Fish &amp; chips</h1><P title="a>b">un<b>bro</b>ken<br>line
        &lt;b&gt;&nbsp;&#233;&#x41; 1 < 2<!-- <p>gone --><script>x = "</p>"</script><style>p {{}}</style>
        <p><a href="/more">See the map</a><ul><li>one<li>two</ul><table><tr><td>3<td>4</table>
        <blockquote>Quoted.</blockquote></span></article>"""
    expected = "Fish & chips unbroken line <b> éA 1 < 2 See the map one two 3 4 Quoted."
    assert extract_texts(spark, extractor, [page]) == [expected]


def test_edge_case_pages(spark, extractor):
    expected = {
        None: "",
        "": "",
        f"<body><nav>{MENU}</nav><footer>Imprint</footer></body>": "",
        FIRST_PARAGRAPH: FIRST_PARAGRAPH,
        f"<article><p>{FIRST_PARAGRAPH} &#{'9' * 5000};<!-- never closed": f"{FIRST_PARAGRAPH} �",
        f"<article>{'<div>' * 3000}{FIRST_PARAGRAPH}": FIRST_PARAGRAPH,
        f"<nav>{MENU}</nav><article>{f'<p>{FIRST_PARAGRAPH}' * 20_000}</article>": " ".join(
            [FIRST_PARAGRAPH] * 20_000
        ),
    }
    assert extract_texts(spark, extractor, expected) == list(expected.values())


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark):
    extractor = fit_extractor(table(spark, [], PAGES_SCHEMA), layouts=500)
    pages = with_conflicting_columns(
        table(spark, [(None, LAYOUTS["bare"])] * 2, PAGES_SCHEMA)
    )
    result = extract_main_text(pages.selectExpr("*", "1 AS text"), extractor)
    assert to_multiset(result.select("page_id", "text", "node")) == {
        (None, TEXT, "mine"): 2
    }
    assert extract_main_text(table(spark, [], PAGES_SCHEMA), extractor).count() == 0


def test_job_extracts_all_sample_articles(spark, samples):
    expected = []
    for page_id, url, page in read_sample_rows(
        samples / "sf0.1", "pages", "page_id", "url", "html"
    ):
        article = re.sub(
            "</?b>", "", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert to_multiset(
        queries.page_main_text(spark, str(samples / "sf0.1"))
    ) == to_multiset(expected)
