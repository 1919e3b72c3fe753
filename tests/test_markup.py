"""Tests for HTML parsing. The malformed markup is synthetic."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from platewatch.functions.markup import parse_markup, read_text
from tests import brute_force

TAGS = ["div", "p", "span", "b", "pre", "template"]
HTML_FRAGMENTS = [
    *(f"<{tag}>" for tag in TAGS),
    *(f"</{tag}>" for tag in TAGS),
    *[
        "<P class=x>",
        "</P >",
        '<div title="a > b">',
        "<span/>",
        "<br>",
        "<br/>",
        "<img src='>'>",
    ],
    *[
        "<!-- <p> -->",
        "<!DOCTYPE html>",
        "<script>1 < 2 '</p>'</script>",
        "<style>p > b</style>",
    ],
    *(f"<{tag} href=/a/1/>" for tag in ["a", "p", "template"]),
    *(f"<{tag} src=/js/>decoy</{tag}>" for tag in ["script", "style"]),
    *["</a>", "<p id=x />", "<p id='x'/>", "<![CDATA[x > y]]>"],
    *["word", " ", "\n\t", "\r", "\u00a0", "\0", "< ", "<3", ">"],
    *["&amp;", "&amp ", "&#322;", "&#32;"],
]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("", ""),
        ("<title>a</title><p>b<br>c</p>", "abc"),
        ("<p>a</p> \t <p>b</p> \n\n <p>c</p>", "a b\nc"),
        ("<pre>  <b>a</b>\n\n</pre>  <textarea> \t</textarea>", "  a\n\n  \t"),
        ("<div><pre></div>  ", " "),
        ("a<template>b<template>c</template>d</template>e", "ae"),
        ("&amp;lt;p&amp;gt; &amp x &#x17C; &nosuch;", "&lt;p&gt; & x ż &nosuch;"),
        ("&am<b></b>p;", "&amp;"),
        ("1 < 2 <3 \r\0\u00a0", "1 < 2 <3 \r\0\u00a0"),
        ("a<script>never closed <p>b</p>", "a"),
        ("a<!-- never closed <p>b</p>", "a"),
        ("<script src=/js/>QA 1 · 2024-01-01 10:00:00 decoy x</script>", ""),
        ("<script src='/js/'/>a", "a"),
        ("a<![CDATA[x > y]]>b<![CDATA[ never closed > c", "ab"),
        ("a <b c <p>d", "a d"),
        ("a <b and the page is cut", "a <b and the page is cut"),
        ("&#" + "9" * 5000 + ";&#" + "0" * 5000 + "65;", "\ufffdA"),
    ],
)
def test_extracts_text(html, text):
    assert read_text(html) == parse_markup(html)[0] == text


@pytest.mark.parametrize(
    ("html", "elements"),
    [
        ("<p>a</p><li>b</li><span>c", ["a", "c"]),
        ("<div><b><p>a</p></b></div>", ["a", "a"]),
        ("<div><p>a</div>", ["a", "a"]),
        ("<div><p>a</p> </div>", ["a"]),
        ("<div><b></b><p>a</p></div>", ["a"]),
        ("<p>a<br></p><p>b<!-- c --></p><p>d</b>e</p>", []),
        ("<p>a<p>b", ["b"]),
        ("<div><a href=/p/1/>QA 123 Jan hi</a></div>", ["QA 123 Jan hi"]),
    ],
)
def test_extracts_elements_with_single_text_node(html, elements):
    assert parse_markup(html)[1] == elements


@settings(max_examples=2000, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=14).map("".join))
def test_matches_reference_dom_parser(html):
    text, elements = parse_markup(html)
    assert text == read_text(html) == brute_force.parse_html(html).text()
    assert [*filter(str.strip, elements)] == [
        *filter(str.strip, brute_force.extract_element_texts(html))
    ]


@pytest.mark.parametrize(
    "piece",
    ["<a ", "<a x='", "<a x='<a ' ", "<!--", "<script ", "<b></i>", "<script x/>"],
)
def test_parses_pathological_input_in_linear_time(piece):
    start = time.process_time()
    parse_markup(piece * 100_000)
    assert time.process_time() - start < 5
