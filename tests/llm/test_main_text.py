"""Tests for main text extraction on synthetic page layouts and the sample pages."""

import html
import re

import numpy as np
import pytest

from platewatch.llm import queries
from platewatch.llm.decision_tree import Split, fit_tree
from platewatch.llm.example_pages import generate_example_pages
from platewatch.llm.html_blocks import flatten
from platewatch.llm.main_text import extract_main_text, train_block_tree
from tests.helpers import make_df, get_physical_plan, collect_rows, read_table_rows
from tests.llm.corpora import with_conflicting_columns

LONG_PARAGRAPH = (
    "A sentence that goes on for long enough to be a paragraph. " * 4 + "End."
)
READER_COMMENT = "A reader has a great deal to say about all of this, at length. " * 15
MENU_HTML = "<ul>" + "<li><a href=/>Section</a>" * 5 + "</ul>"
BODY_HTML = f"<h1>Title</h1><p>{LONG_PARAGRAPH}<p>Short.</p><h2>Part two</h2><p>See <a href=x>this</a>. {LONG_PARAGRAPH}</p>"
ARTICLE_TEXT = "\n\n".join(
    ["Title", LONG_PARAGRAPH, "Short.", "Part two", f"See this. {LONG_PARAGRAPH}"]
)

PAGE_LAYOUTS = [
    f"""<html><head><title>Site</title><style>p{{}}</style><script>var p="<p>no</p>"</script></head>
    <body><header><h1>Site</h1><nav>{MENU_HTML}</nav></header><div>We use cookies. {READER_COMMENT}</div>
    <main><article>{BODY_HTML}<div class="ad-slot">{READER_COMMENT}</div><footer>Filed under</footer></article>
    <section id="comments"><article><p>{READER_COMMENT}</p></article></section></main>
    <aside><p>{READER_COMMENT}</p></aside><form><label>Mail</label><input><button>Go</button></form>
    <footer>{READER_COMMENT}</footer></body></html>""",
    f"""<body class="sidebar-left"><div class="siteHeader">Name{MENU_HTML}</div><div class="has-sidebar">
    <div id="content">{BODY_HTML}</div><div class="sidebar">{READER_COMMENT}</div></div>
    <div class="comment-list"><div class="comment-content">{READER_COMMENT}</div></div>""",
    f"<div>{MENU_HTML}</div><div>{BODY_HTML}</div><div>{MENU_HTML}</div><div>All rights reserved</div>",
    f"<div>{READER_COMMENT}</div>{MENU_HTML}<div>{BODY_HTML}</div><div><div><a href=u>Ann</a><p>{READER_COMMENT}",
    f"<div><h1>Site</h1>{MENU_HTML}</div>{BODY_HTML}{MENU_HTML}<div class=post-tags>Tagged</div>",
    f"<aside>{READER_COMMENT}</aside>{BODY_HTML}<form>{READER_COMMENT}</form><footer>Small print</footer>",
    f"<form><nav>{MENU_HTML}</nav><article>{BODY_HTML}<p hidden>{READER_COMMENT}</article></form>",
    f"<table><tr><td>{MENU_HTML}<td>{BODY_HTML}<tr><td>{MENU_HTML}</table>",
]


@pytest.fixture(scope="module")
def tree(spark):
    return train_block_tree(generate_example_pages(spark))


def run_extraction(spark, tree, pages: list[str | None]) -> list[str]:
    result_df = extract_main_text(
        make_df(spark, "html string", [(page,) for page in pages]), tree
    )
    return [text for (text,) in collect_rows(result_df, "text")]


@pytest.mark.parametrize(
    "page, blocks",
    [
        ("<p>a <b>b</b>c\n\t d</p><p>&lt;&amp &#233;&nbsp;x", ["a bc d", "<& é x"]),
        ("a<br>b<br> <br/>c<hr>d", ["a b", "c", "d"]),
        ("<p><b>open<br><p>next</i></div>tail", ["open", "next", "tail"]),
        ("a<!-- <p>no --><script>'</p>'</script>b<svg><text>no</text></svg>", ["ab"]),
        (
            "<![if x]>a<![endif]><![CDATA[b]]><?pi?><p style='display: none'>no<p>c<a hr",
            ["a", "c"],
        ),
        ("<div>" * 20_000 + "deep" + "</span>" * 20_000, ["deep"]),
    ],
    ids=["spaces", "breaks", "unclosed", "unseen", "broken", "deep"],
)
def test_flattens_html_into_text_blocks(page, blocks):
    assert [block[0] for block in flatten(page)] == blocks


def test_word_counts_and_link_density():
    assert flatten("<p>abc <a href=x>d</a></p>")[0][1:3] == (2, 0.25)


def test_tree_learns_two_feature_rule():
    feature_a, feature_b = np.random.default_rng(0).integers(10, size=(2, 500))
    tree = fit_tree(
        {"a": feature_a, "b": feature_b},
        (feature_a > 6) & (feature_b <= 4),
        5,
        min_leaf=1,
    )
    assert tree == Split("a", 6.5, False, Split("b", 4.5, True, False))


def test_generalizes_to_unseen_layouts(spark, tree):
    assert run_extraction(spark, tree, PAGE_LAYOUTS) == [ARTICLE_TEXT] * len(
        PAGE_LAYOUTS
    )


def test_tree_is_accurate_on_held_out_pages_and_uses_neighbour_features(spark, tree):
    result_df = extract_main_text(generate_example_pages(spark, seed=1), tree)
    actual, expected = (
        " ".join(texts) for texts in zip(*collect_rows(result_df, "text", "main_text"))
    )
    assert actual.count("story") > 0.995 * max(
        len(expected.split()), len(actual.split())
    )
    assert "previous_" in repr(tree) and "next_" in repr(tree)


def test_trains_on_custom_labels(spark):
    schema = "html string, main_text string"
    page = f"<p>{LONG_PARAGRAPH}</p><p>Wanted</p>"
    labelled_df = make_df(
        spark, schema, [(page, "Wanted")] * 5 + [(page, None), (None, "")]
    )
    assert run_extraction(spark, train_block_tree(labelled_df), [page]) == ["Wanted"]
    assert train_block_tree(make_df(spark, schema, [])) is True


def test_handles_edge_cases_and_conflicting_columns(spark, tree):
    long_page = "<article>" + f"<p>{LONG_PARAGRAPH}" * 5000
    pages = [
        None,
        "",
        " ",
        "<",
        f"<nav>{MENU_HTML}</nav>",
        PAGE_LAYOUTS[0],
        PAGE_LAYOUTS[0],
        long_page,
    ]
    pages_df = make_df(
        spark, "html string, text string", [(page, "old") for page in pages]
    )
    result_df = extract_main_text(with_conflicting_columns(pages_df), tree)
    expected_texts = (
        [""] * 5 + [ARTICLE_TEXT] * 2 + ["\n\n".join([LONG_PARAGRAPH] * 5000)]
    )
    assert collect_rows(result_df, "text", "id") == [
        (text, "mine") for text in expected_texts
    ]
    plan = get_physical_plan(result_df)
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    def extract_article_text(page: str) -> str:
        parts = re.split(
            r"<(?:p|h1)>", re.search(r"<article>(.*)</article>", page, re.DOTALL)[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub(r"<.*?>", "", part)).split())
            for part in parts
        )
        return "\n\n".join(filter(None, blocks))

    pages = read_table_rows(sample_dir, "pages")
    expected = [
        (page["page_id"], page["url"], extract_article_text(page["html"]))
        for page in pages
    ]
    actual = sorted(collect_rows(queries.html_main_text(spark, sample_dir)))
    assert actual == [(*row, len(row[-1])) for row in expected]
