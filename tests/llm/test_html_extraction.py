"""Tests for HTML main text extraction. All pages are synthetic."""

from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from quotemart.llm.html_extraction import extract_main_text, extract_page_text
from quotemart.llm.tables import PAGES
from tests.llm.corpus import get_executed_plan, generate_text, with_conflicting_columns

FIRST, SECOND, CHATTER = (generate_text(Random(seed), 70) for seed in range(3))
ARTICLE = f"<h1>Title</h1><p>{FIRST}</p><h2>Part</h2><ul><li>one<li>two</ul><p>Ok.<p>{SECOND}</p>"
EXPECTED = f"Title\n{FIRST}\nPart\none\ntwo\nOk.\n{SECOND}"
LINKS = "<ul>" + "<li><a href='/x'>Another page, with news.</a></li>" * 40 + "</ul>"

LAYOUTS = {
    "semantic tags": f"""
        <html><head><title>Site</title><style>p {{}}</style><script>var p = "</p><p>no";</script></head><body>
        <header><h1>Site</h1><p>Motto.</p></header><nav>{LINKS}</nav><!-- <p>{CHATTER}</p> -->
        <main><article>{ARTICLE}<footer>Filed today.</footer></article></main>
        <aside><p>{CHATTER}</p></aside><form><p>{CHATTER}</p><button>Send</button></form><footer>Imprint.</footer>""",
    "class names": f"""
        <div class="page has-sidebar"><div id="topMenu">{LINKS}</div><div class="cookie-notice">{CHATTER}</div>
        <div class="post">{ARTICLE}<div class="ad">Buy now, it is cheap!</div></div>
        <div id="comments">{f"<article><p>{CHATTER}</p></article>" * 20}</div></div>""",
    "meaningless names": f"""
        <div class="a">{LINKS}</div><div class="b">We use cookies.</div><div class="c">{ARTICLE}{LINKS}</div>
        <div class="d"><h3>More</h3><p>Short teaser</p><p>Short teaser</p></div><div class="e">© Site</div>""",
    "one wrapper": f"""
        <div class="w"><div class="a">Home News About</div><div class="c">{ARTICLE}</div>
        <div class="d"><p>Sign up today</p></div></div>""",
    "unnamed comments and sidebar": f"""
        <div class="w"><div class="c">{ARTICLE}</div><div class="s"><p>{CHATTER}</p></div>
        <div class="r">{f"<div><b>Name</b><p>{CHATTER[:200]}</p></div>" * 6}</div></div>""",
    "article in divisions": "<article><div class='x'><div>"
    + ARTICLE.replace("<h2>", "</div></div><div><div><h2>"),
    "wrapped in a form": f"<form><nav>{LINKS}</nav><div>{ARTICLE}<p hidden>{CHATTER}</p></div></form>",
    "headline apart": "<article><header>"
    + ARTICLE.replace("</h1>", "</h1></header><div class='body'>"),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert extract_page_text(LAYOUTS[layout]) == EXPECTED


def test_handles_character_references_whitespace_and_inline_markup():
    html = "<article><p> A &amp;lt; <b>b</b>old,\n\t<a href=x>caf&eacute;</a><script>x</script> &#x1F600; <br>on."
    assert (
        extract_page_text(html + "<table><tr><td>1<td>2<tr><td>3</table>")
        == "A &lt; bold, café 😀\non.\n1\n2\n3"
    )


def test_prefers_short_or_empty_article_over_longer_boilerplate():
    page = f"<nav>{LINKS}</nav><div class=ad>{CHATTER}</div><article>%s</article><footer>{CHATTER}</footer>"
    assert (extract_page_text(page % "<p>Er"), extract_page_text(page % "")) == (
        "Er",
        "",
    )


@given(
    st.lists(
        st.sampled_from(
            [*"<>&#;![]-/='\" x9", *"<p> </p> <li> </div> <![ <!-- <svg> <a".split()]
        )
    )
)
def test_parser_tolerates_malformed_markup(fragments):
    assert all(
        line == line.strip() != ""
        for line in extract_page_text("".join(fragments)).splitlines()
    )


def test_replaces_oversized_character_reference():
    assert extract_page_text(f"<p>a &#{'9' * 5000}; b") == "a � b"


def test_preserves_edge_case_rows_without_shuffle(spark):
    nested_html = "<div>" * 5_000 + f"<p>{FIRST}</p>" * 3_000
    rows = [
        (None, None, None),
        (1, "u", ""),
        (2, "u", "plain 😀"),
        (2, "u", "plain 😀"),
        (3, "u", nested_html),
    ]
    extracted_df = extract_main_text(
        with_conflicting_columns(
            spark.createDataFrame(rows, PAGES.ddl), "text", "n_chars"
        )
    )
    texts = ["", "", "plain 😀", "plain 😀", "\n".join([FIRST] * 3_000)]
    assert [(row.text, row.n_chars) for row in extracted_df.collect()] == [
        (text, len(text)) for text in texts
    ]
    assert "Exchange" not in get_executed_plan(extracted_df)
    assert extract_main_text(spark.createDataFrame([], PAGES.ddl)).collect() == []
