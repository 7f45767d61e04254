"""Tests for HTML-to-text extraction. The pages are synthetic, and many are intentionally malformed."""

from __future__ import annotations

import html
import re
from random import Random

import pytest

from flawlake.llm import queries
from flawlake.llm.html_extraction import extract_text, page_text
from tests.llm.corpora import PAGES_SCHEMA, with_conflicting_columns
from tests.rows import assert_rows_equal, create_df, read_rows

BLOCK_CASES = {
    "<h1>Title</h1><p>one\n  two<p>three<div>four</div>five": "Title\n\none two\n\nthree\n\nfour\nfive",
    "a<b>b</b> <i> c </i>d<br>e<br><br>f</br>g": "ab c d\ne\n\nf\ng",
    "<p>a</p><pre>\n  x\n\n\ty</pre>b": "a\n\n  x\n\n\ty\n\nb",
    "<blockquote>a<p>b</blockquote>c": "  a\n\n  b\n\nc",
    "a</p>b<hr>c": "a\n\nb\n\nc",
    "<h1>a<h2>b</h1>c": "a\n\nb\n\nc",
    "<button>a</button><button>b</button>c<img src=x>d": "a b c d",
    "<b><p>a</b>b</p>c": "ab\n\nc",
    "<span style='display:block'>a</span>b<div style='display: inline'>c</div>": "a\nbc",
}
VISIBILITY_CASES = {
    "<!DOCTYPE html><head><title>t</title><style>p{}</style><meta x=y><p>shown": "shown",
    "a<script>var t='</p><!--'</script>b<!-- <p>c --><noscript>d</noscript><template><p>e</template>": "ab",
    "<p hidden>a<p>b<div style='color:red; DISPLAY : none !important'><p>c</div>d": "b\n\nd",
    "<div style='visibility:hidden'>a<b style='visibility:visible'>b</b></div>": "b",
    "<details><summary>a</summary>b</details><details open><summary>c</summary>d</details>": "a\nc\nd",
    "<dialog>a</dialog><img hidden>b<svg><title/><text>c</text></svg><i aria-hidden=true>d</i>": "bcd",
    "<b hidden><p>a</b></p>b": "b",
    "<ul><li hidden>a<li>b</ul>": "- b",
}
STYLESHEET_CASES = {
    "<p class='x ad'>a<p class=Ad>b<p id=top>c<style>.ad, P#top { DISPLAY: none }</style>": "b",
    "<style>.tab.on{display:block} .tab{display:none}</style><i class=tab>a</i><i class='on tab'>b</i>c": "b\nc",
    "<style>i{display:none}</style><style>i{display:inline}b{display:none</style><i>a</i><b>b</b>": "a",
    "<style>i{display:none}b{display:none!important}</style><i style=display:inline>a<b style=display:inline>b": "a",
    "<style>@import 'x';/* b{display:none} */i{content:'}';visibility:hidden}</style><i>a</i><b>b</b>": "b",
    "<style>.code{white-space:pre}</style><div class=code>a  b</div>": "a  b",
    "<style>@media print{p{display:none}} nav p,p:hover{display:none} :is(a,p,b) i{display:none}</style><p>a": "a",
    "<style media=print>p{display:none}</style><template><style>p{display:none}</style></template><p>a": "a",
    r"<style>.no{display:none}@media(width>9em){.w\:on{display:flex}}</style><p class='no w:on'>a<p class=no>b": "a",
    "<style>body{display:none} nav div{display:inline}</style><body><div>a</div><div>b</div>": "a\nb",
}
LIST_CASES = {
    "<ul><li>a<li>b<ol start=9><li>c<li>d<br>e</ol><li>f</ul>g": "- a\n- b\n  9. c\n  10. d\n      e\n- f\n\ng",
    "<ol reversed><li>a<li>b</ol><ol><li value=5>c<li><p>d</ol>": "2. a\n1. b\n\n5. c\n6. d",
    "<dl><dt>a<dd>b<dt>c<dd>d</dl>": "a\n  b\nc\n  d",
    "<ul><li></li></ul>a": "a",
}
TABLE_CASES = {
    "<table><tr><th>name<th>n<tr><td>a<td>1000<tr><td><td>2</table>": "name  n\na     1000\n      2",
    "<table><td colspan=2>wide cell<td>z<tr><td>a<td>b<td>c</table>": "wide cell  z\na  b       c",
    "<table><tr><td rowspan=2>tall<td>a<tr><td>b</table>": "tall  a\n      b",
    "<table><tr><td rowspan=0>tall<td>a<tr><td>b<tr><td>c</table>": "tall  a\n      b\n      c",
    "<table><tr><td>日本<td>a<tr><td>x<td>b</table>": "日本  a\nx     b",
    "<table><caption>top<tbody><tr hidden><td>x<tr><td>a<br>b<td><p>c</td>stray</table>": "top\nstray\na b  c",
    "<table><tr><td><p>a<p>b<td><table><tr><td>c<td>d</table></table>e": "a\n\nb\n\nc  d\n\ne",
    "<table><tfoot><td>c<tbody><td>b<thead><td>a</table>": "a\nb\nc",
    "<div><table><td>a</div><td>b</table>": "a  b",
    "<td>a</td><tr>b": "ab",
}
MALFORMED_HTML_CASES = {
    "1 < 2 &amp; 3 > 2 &copy &#x41;&#66;&nbsp;&bogus;": "1 < 2 & 3 > 2 © AB\u00a0&bogus;",
    "<a title='a>b' href=x>c</a><A TITLE=it's>d": "cd",
    "a<p class='never closed>b": "a",
    "a<!-- never closed": "a",
    "a<script>never closed": "a",
    "\ufeffa<!-->b<?xml?></>c\0": "abc",
    "<textarea><b>&lt;</textarea>": "<b><",
}


@pytest.mark.parametrize(
    ("page", "text"),
    (
        BLOCK_CASES
        | VISIBILITY_CASES
        | STYLESHEET_CASES
        | LIST_CASES
        | TABLE_CASES
        | MALFORMED_HTML_CASES
    ).items(),
)
def test_renders_html_as_text(page, text):
    assert page_text(page) == text


@pytest.mark.parametrize(
    "opening",
    ["<div>", "<ul><li>", "<table><tr><td>", "<b></i>", "<p><a>", "<td colspan=999>"],
)
def test_deep_nesting_preserves_text_with_bounded_padding(opening):
    text = page_text("<table>" + f"{opening}word " * 5000)
    assert text.count("word") == 5000
    assert len(text) < 5000 * 60


def test_supports_large_rowspan():
    assert (
        page_text("<table><td rowspan=500>a<td>b" + "<tr><td>b" * 499)
        == "a  b" + "\n   b" * 499
    )


def test_fuzzed_css_preserves_text_not_matched_by_any_selector():
    rng = Random(6)
    css_tokens = [
        *"{}{},;.#:()[]>\\'\" ",
        "/*",
        "*/",
        "@media",
        "i",
        "i",
        "display:none",
        "display:block",
        "!important",
    ]
    for _ in range(2000):
        page = f"<style>{''.join(rng.choices(css_tokens, k=25)).replace('*{', '{')}</style>word<i>"
        assert page_text(page) == "word", page


def test_decodes_very_long_character_references():
    assert page_text(f"&#{'9' * 5000};&#{'0' * 5000}65;") == "\ufffdA"


def test_fuzzed_visible_tags_preserve_each_word_exactly_once():
    rng = Random(5)
    tag_names = "p div b a li ul ol table tr td th tbody caption colgroup h1 br pre dd dl option select button body".split()
    for _ in range(500):
        page = "".join(
            f"<{rng.choice(['', '', '/'])}{rng.choice(tag_names)}>w{i} "
            for i in range(40)
        )
        assert sorted(map(int, re.findall(r"w(\d+)", page_text(page)))) == list(
            range(40)
        ), page


def test_preserves_all_visible_letters_in_sample_pages(spark, sample_dir):
    def extract_letters(text: str) -> str:
        return "".join(filter(str.isalpha, text))

    markup_pattern = re.compile(
        r"<(script|style|title)>.*?</\1>|<!--.*?-->|<[a-zA-Z/!][^>]*>?", re.DOTALL
    )
    pages = read_rows(sample_dir, "pages")
    expected = [
        (
            page["page_id"],
            extract_letters(html.unescape(markup_pattern.sub("", page["html"]))),
        )
        for page in pages
    ]
    actual = queries.page_texts(spark, sample_dir).collect()
    assert_rows_equal(
        [(page_id, extract_letters(text)) for page_id, text in actual], expected
    )


def test_returns_one_text_row_per_page(spark, corpus_dir):
    expected = [
        (page["page_id"], page_text(page["html"] or ""))
        for page in read_rows(corpus_dir, "pages")
    ]
    assert_rows_equal(queries.page_texts(spark, corpus_dir), expected)


def test_preserves_null_and_duplicate_rows(spark):
    pages_df = create_df(
        spark, PAGES_SCHEMA, [(None, None, None), (1, None, "<p>a"), (1, None, "<p>a")]
    )
    assert_rows_equal(
        extract_text(with_conflicting_columns(pages_df)),
        [(None, ""), (1, "a"), (1, "a")],
    )


def test_output_size_is_linear_with_cascading_rowspans():
    short_text, long_text = (
        page_text("<table>" + "<tr><td rowspan=0>x" * n_rows) for n_rows in (2000, 4000)
    )
    assert long_text.split() == ["x"] * 4000 and long_text.startswith(
        "x\n   x\n      x\n"
    )
    assert len(long_text) < 2.1 * len(short_text)
