"""Tests for HTML text extraction. All pages are synthetic, and many are deliberately malformed."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from staycast.llm.html_text import render, with_visible_text
from tests.llm.support import table

LAYOUT_CASES = {
    "inline spaces": ("  a<b>b</b> <i> c\n</i>\td&nbsp;&nbsp;e ", "ab c d  e"),
    "blocks": (
        "<h1>T</h1><div>a</div><div>b</div><p>c</p><p></p><p>d</p>e",
        "T\n\na\nb\n\nc\n\nd\n\ne",
    ),
    "line breaks": ("a<br>b<br><br>c<br><p>d</p>", "a\nb\n\nc\n\nd"),
    "references": (
        "&lt;p&gt; &amp;amp; &copy &#x41; &#00000000066; a < b &bogus;",
        "<p> &amp; © A B a < b &bogus;",
    ),
    "preformatted": ("a<pre>\n  x  y\n\n<b>z</b>\n</pre>b", "a\n\n  x  y\n\nz\n\nb"),
    "quotation": ("a<blockquote>b<p>c</blockquote>", "a\n\n  b\n\n  c"),
    "nested lists": (
        "<ul><li>a<ol start=9><li>b<li>c<br>d</ol><li>e</ul>f",
        "* a\n  9. b\n  10. c\n      d\n* e\n\nf",
    ),
    "list numbers": ("<ol reversed><li>a<li>b<li value=7>c</ol>", "3. a\n2. b\n7. c"),
    "definitions": ("<dl><dt>a<dd>b<dt>c<dd>d</dl>", "a\n  b\nc\n  d"),
    "implied paragraph ends": ("<p>a<p>b<div>c</div>d</p>e", "a\n\nb\n\nc\nd\n\ne"),
    "implied head": (
        "<html><head><title>t</title><meta charset=x>a</body></html> b",
        "a b",
    ),
    "misnested inline": ("<b>a<p>b</b>c</p>d</i>", "a\n\nbc\n\nd"),
    "columns": (
        "<table><tr><th>name<th>n<tr><td>a<td>100<tr><td><td>7</table>",
        "name  n\na     100\n      7",
    ),
    "implied row": ("<table><td>a<br>bb<td>c</table>", "a   c\nbb"),
    "spans": (
        "<table><tr><td rowspan=2>r<td colspan=2>a wide cell<td>z<tr><td>b<td>c<td>d</table>",
        "r  a wide cell  z\n   b  c         d",
    ),
    "wide characters": (
        "<table><tr><td>語語<td>a<tr><td>é<td>b</table>",
        "語語  a\né     b",
    ),
    "nested table": (
        "<table><td>a<td><table><td>b<td>c<tr><td>dd<td>e</table><td>f</table>",
        "a  b   c  f\n   dd  e",
    ),
    "caption and strays": (
        "<table><caption>c</caption> <tr><td>a</td>stray</tr></table>",
        "c\nstray\na",
    ),
    "cells without a table": ("a<td>b</td>", "a b"),
    "scripts": (
        "a<script>if (1<2) w('</p><p>')</SCRIPT >b<style>p{}</style><noscript><p>c</noscript>",
        "ab",
    ),
    "comments": ("<!DOCTYPE html><?xml?>a<!-- <p>b --><!-->c<![if x]>d<!-- e", "acd"),
    "attributes": (
        "<a title='>' href=\"a>b\" data-hidden class=hidden>a</a><img alt=b><a href='c",
        "a",
    ),
    "hidden": (
        "a<p hidden>b<p style='color:red; DISPLAY : none'>c</p><template><p>d</template><dialog>e",
        "a",
    ),
    "visibility": (
        "<div style='visibility:hidden'>a<b style='visibility:visible'>b</b>c</div>",
        "b",
    ),
    "hidden cell": (
        "<table><tr hidden><td>long<tr><td>a<td hidden>b<td>c</table>",
        "a  c",
    ),
    "style sheet": (
        "<style>.x,i{display:none}#y{display:block}@media print{b{display:none}}p b{display:none}</style>"
        "<b>a</b><i>b</i><u class='w x'>c</u><u class=x id=y>d</u><u class=x style='display:inline'>e</u>",
        "a\nd\ne",
    ),
    "descendants": (
        "<style>nav .m b{display:none}</style><b>a</b><nav><b>b</b><i class=m><u><b>c</b></u>d",
        "a\nbd",
    ),
    "children": (
        "<style>i>u > b{display:none}</style><i><u><b>a</b><s><b>b</b></s></u><b>c</b></i>",
        "bc",
    ),
    "child of a farther ancestor": (
        "<style>.x>i b{display:none}</style>a<u class=x><i><i><b>b",
        "a",
    ),
    "several traits": (
        "<style>B.x.y{display:none}</style><b class=x>a</b><b class='y x'>b</b><i class='x y'>c",
        "ac",
    ),
    "attribute tests": (
        "<style>[a], [b='c, d']{display:none}</style><i a>a</i><i b='c, d'>b</i><i b=c>c</i>",
        "c",
    ),
    "specificity": (
        "<style>u b{display:inline}b{display:none}</style><b>a</b><u><b>b</b></u>",
        "b",
    ),
    "body as an ancestor": (
        "<style>body,html>body.x i{display:none}</style><body class=x>a<i>b</i>",
        "a",
    ),
    "unknown selectors": (
        "<style>i:not(u, b, s),b:hover,i+b,>b,b>,{display:none}</style><i>a</i><b>b</b>",
        "ab",
    ),
    "details": (
        "<details>a<summary>b</summary>c</details><details open><summary>d</summary>e",
        "b\nd\ne",
    ),
    "hidden inline that ends in a block": (
        "a<b hidden>b<div>c<p>d</b>e</p>f</div>g",
        "a\n\ne\n\nf\ng",
    ),
    "important": (
        "<style>b{display:none !important}</style>a<b style='display:inline'>b</b>",
        "a",
    ),
    "drawing": ("a <svg><title/><defs/><desc>b</desc><text>c</text></svg>", "a c"),
}

HTML_FRAGMENTS = [
    *(
        f"<{slash}{tag}>"
        for slash in ("", "/")
        for tag in "p div b a li ul ol table tr td caption pre br h1 dd".split()
    ),
    *["<td colspan=999999999 rowspan=0>", "<ol start=x>", "&", " ", "\n", "語"],
]


@pytest.mark.parametrize("case", LAYOUT_CASES)
def test_renders_expected_layout(case):
    markup, expected_text = LAYOUT_CASES[case]
    assert render(markup)[1] == expected_text


@settings(deadline=None, max_examples=400)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS + ["word"] * 10), max_size=60))
def test_preserves_visible_text_for_arbitrary_tag_sequences(fragments):
    assert render("".join(fragments))[1].count("word") == fragments.count("word")


@pytest.mark.parametrize(
    "opening",
    ["<b>", "<div>", "<ul><li>", "<table><td>", "<blockquote>", "&#" + "9" * 5_000],
)
def test_preserves_text_with_deep_nesting_or_oversized_character_references(opening):
    assert render(f"{opening} word " * 1_000)[1].count("word") == 1_000


def test_preserves_text_with_deep_misnesting_and_long_selectors():
    stylesheet = f"<style>{'div ' * 60}i{{display:none}}</style>"
    assert (
        render(stylesheet + "<b><div> word </b>" * 1_000 + "<i>word")[1].count("word")
        == 1_000
    )


def test_oversized_cell_does_not_pad_every_row():
    text = render(f"<table><tr><td>{'x' * 100_000}<td>y" + "<tr><td>a<td>b" * 1_000)[1]
    assert text.count("x") == 100_000 and len(text) < 250_000


def test_extracts_title_and_text_for_every_row(spark):
    pages = [
        (1, "<title> A &amp;\nB </title><p>a"),
        (2, None),
        (None, ""),
        (4, "<p>a" * 50_000),
        *[(5, "b")] * 2,
    ]
    input_df = table(spark, pages, "page_id long, html string")
    rendered_df = with_visible_text(input_df)
    assert rendered_df.columns == [*input_df.columns, "text"]
    paragraphs = "\n\n".join("a" * 50_000)
    expected = [
        (1, "A & B", "a"),
        (2, None, ""),
        (None, None, ""),
        (4, None, paragraphs),
        *[(5, None, "b")] * 2,
    ]
    assert rendered_df.select("page_id", "title", "text").collect() == expected
    assert with_visible_text(input_df.filter("page_id = 0")).collect() == []
