"""Tests for article extraction from synthetic HTML pages in several layouts."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.texts import to_multiset, generate_text, table, with_conflicting_columns
from varve.llm.main_text import extract_main_text, main_text
from varve.llm.queries import page_texts
from varve.llm.tables import PAGES

ONE, TWO, THREE, NOISE = (
    f"{generate_text(n, 12)}, {generate_text(n + 9, 12)}." for n in range(4)
)
BODY = f"<h1>Title</h1><p>{ONE}</p><p>{TWO}</p><p>{THREE}</p>"
LINKS = "<ul>" + f'<li><a href="/">{generate_text(5, 8)}</a></li>' * 9 + "</ul>"
NOISE_HTML = f"<p>{NOISE}</p>" * 12

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>{BODY}</article>
        <section id="comments"><article>{NOISE_HTML}</article></section></main>
        <aside>{NOISE_HTML}</aside><footer>{NOISE}</footer>""",
    "named": f"""<div class="page has-sidebar"><div class="cookieNotice">{NOISE}</div>
        <div class="post tag-cookies">{BODY}</div><div id="side-menu">{NOISE_HTML}</div></div>""",
    "nameless": f"<div>{LINKS}</div><div>{BODY}</div><div>{LINKS}</div><div>{NOISE}</div>",
    "nameless comments": f"<div>{BODY}</div><div>{f'<div><p>{NOISE}</p></div>' * 4}</div>",
    "own header": f"""<div class="entry"><div class="entry-header"><h1>Title</h1></div>
        <div class="entry-content"><p>{ONE}<p>{TWO}<p>{THREE}</div></div>""",
    "table": f"<table><tr><td>{LINKS}<td>{BODY}<tr><td>Contact us</table>",
    "split": f"""<div><h2 id="related-work">Title</h2><div class="a"><p>{ONE}<p>{TWO}</div>
        <div class="ad">{NOISE}</div><div class="a"><p>{THREE}</div></div>""",
    "nested": f"""<article><header><h1>Title</h1></header><section><div><p>{ONE}</p></div></section>
        <section><ul><li>{TWO}<li>{THREE}</ul></section>{LINKS}<form>{NOISE}</form></article>""",
    "in a form": f"<form><nav>{LINKS}</nav><div>{BODY}</div></form>",
    "line breaks": f"<div>{LINKS}</div><div>Title<br><br>{ONE}<br> <br>{TWO}<hr>{THREE}</div>",
    "unclosed": f"<nav>{LINKS}<article><h1>Title</h1><p><b>{ONE}<br><p>{TWO}</i><p>{THREE}",
    "hidden": f"""<div>{BODY}<script>x = "</div><p>{NOISE}"</script><!-- <p>{NOISE} -->
        <p hidden>{NOISE}<p style="display: none">{NOISE}</p><button>Like</button></div>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    page = (
        f"<!DOCTYPE html><html><head><title>Site</title></head><body>{LAYOUTS[layout]}"
    )
    assert main_text(page).split("\n") == ["Title", ONE, TWO, THREE]


def test_decodes_entities_and_normalizes_whitespace_within_blocks():
    page = '<p> a &amp;\n<a href="/">b</a>c&nbsp;&#x1F600;<br>&lt;p&gt; </p><p> </p><p>Ok.</p>'
    assert main_text(page) == "a & bc 😀 <p>\nOk."
    assert main_text(f"a&#{'9' * 5_000};&#xD800;") == "a\ufffd\ufffd"


def test_deep_nesting_does_not_hit_recursion_limit():
    assert main_text("<div>" * 20_000 + "deep" + "</span>" * 20_000) == "deep"


@given(
    st.lists(
        st.sampled_from('< > </ <![ <!-- &# p li div article nav main br x "'.split())
    )
)
def test_malformed_html_does_not_raise(fragments):
    assert "\n\n" not in main_text("".join(fragments))


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "bare"),
        (4, f"<nav>{LINKS}</nav>"),
        *[(5, "<p>twice")] * 2,
    ]
    pages = with_conflicting_columns(table(spark, rows, "page_id long, html string"))
    expected = [(1, ""), (2, ""), (None, "bare"), (4, ""), (5, "twice"), (5, "twice")]
    assert to_multiset(extract_main_text(pages, ["page_id"])) == to_multiset(expected)
    assert extract_main_text(pages.limit(0), ["page_id"]).isEmpty()


def test_page_texts_query_returns_article_element_text(spark, medium_dir):
    def make_expected_row(page):
        article_html = page.html.partition("<article>")[2].partition("</article>")[0]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article_html)
        )
        text = "\n".join(filter(None, blocks))
        return page.page_id, page.url, text, len(text)

    expected = map(make_expected_row, PAGES.read(spark, medium_dir).collect())
    assert to_multiset(page_texts(spark, medium_dir)) == to_multiset(expected)
