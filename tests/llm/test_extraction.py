import html
import re
import time

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bestiary.llm import extraction
from bestiary.llm.extraction import extract_main_text, extract_page_text, surges
from bestiary.llm.queries import page_texts
from bestiary.session import create_small_df
from tests.builders import rows
from tests.llm.corpus import generate_text

A, B, C, NOISE = (generate_text(seed, 40) for seed in range(4))
BODY_HTML = f"<h1>Title</h1><p>{A}</p><p>Short.</p><p>{B}</p>"
ARTICLE_TEXT = f"Title\n{A}\nShort.\n{B}"
MENU_HTML = "<ul>" + "<li><a href='/x?a>b'>Some section</a>" * 6 + "</ul>"
HTML_FRAGMENTS = "<p> </p> <div> </div> <article> <h1> <nav> <a> </a> <br> <td> <li> text & < '".split()

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{MENU_HTML}</nav><main><article>{BODY_HTML}</article>"
    f"<aside><p>{NOISE}</p></aside></main><footer>{NOISE}</footer>",
    "classes": f"<div class=cookie-notice>{NOISE}</div><div class='page has-sidebar'><div class=post>{BODY_HTML}</div>"
    f"<div id=sideBar class=widget><p>{NOISE}</p></div></div><div class=site-footer>{NOISE}</div>",
    "bare": f"<div>{MENU_HTML}</div><div>{NOISE[:90]}</div><div>{BODY_HTML}</div><div>{MENU_HTML}</div><div>{NOISE[:99]}</div>",
    "table": f"<table><tr><td>{MENU_HTML}</td><td>{BODY_HTML}</td><td>{MENU_HTML}</td></tr><tr><td>{NOISE[:60]}</table>",
    "long comments": f"<div>{BODY_HTML}</div><section id=comments>{f'<article><p>{NOISE}</p></article>' * 9}</section>",
    "unmarked comments": f"<div><div>{BODY_HTML}</div><div>{f'<div><b>ann</b><p>{NOISE}</p></div>' * 3}</div></div>",
    "advert inside": f"<article><header><h1>Title</h1></header><p>{A}</p><div class=ad>{NOISE}</div><p>Short.</p>"
    f"<form><label>Mail</label><p>{NOISE}</p></form><p hidden>{NOISE}</p><p>{B}</p></article>",
    "wrapped in a form": f"<form id=all><div>{MENU_HTML}</div><div>{BODY_HTML}</div></form>",
    "teasers": f"<div>{BODY_HTML}</div><div><article><h2><a href=x>More</a></h2><p>{NOISE[:70]}</p></article></div>",
    "scripts": f"<SCRIPT>if (a<b) s='</p>{NOISE}'</SCRIPT ><!-- <p>{NOISE}</p> --><style>p{{}}</style>{BODY_HTML}",
    "two parts": f"<div><div class=text><h1>Title</h1><p>{A}</p></div><div><p>{NOISE[:70]}</p></div>"
    f"<div class=text><p>Short.</p><p>{B}</p></div></div>",
    "headline outside": f"<main><h1>Title</h1><article><p>{A}<p>Short.<p>{B}</article><p>{NOISE}</main>",
    "sections": f"<div><h1>Title</h1><section><p>{A}</p></section><section><p>Short.<p>{B}</section></div>{MENU_HTML}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    page = f"<!DOCTYPE html><html><head><title>T</title></head><body>{LAYOUTS[layout]}</body></html>"
    assert extract_page_text(page) == ARTICLE_TEXT


BODY_WITH_H2 = BODY_HTML.replace("h1", "h2")
MISLEADING_LAYOUTS = {
    "a category": f"<article class='post category-advertising'>{BODY_WITH_H2}</article>",
    "a wrapper": f"<div class=has-sidebar>{BODY_WITH_H2}</div><div class=sidebar><p>{NOISE}</p></div>",
    "a wrapper named like furniture": f"<div class=widget>{BODY_WITH_H2}</div>",
    "a form": f"<form>{MENU_HTML}<div>{BODY_WITH_H2}</div></form><div>{NOISE[:99]}</div>",
    "a tag": f"<h1>Title</h1><article class='post tag-social'><p>{A}<p>Short.<p>{B}</article>",
    "a section": f"<article><h1>Title</h1><p>{A}</p><section id=social-impact><p>Short.<p>{B}</section></article>",
    "a heading": f"<article><h1>Title</h1><p>{A}</p><h2 id=related-work>Short.</h2><p>{B}</p></article>",
    "a site name": f"<div><h1>Site</h1><p>{NOISE}</p></div><div>{BODY_WITH_H2}</div>",
    "a site name in a header": f"<header><h1>Site</h1><p>{NOISE}</p></header><div>{BODY_WITH_H2}</div>",
    "a title in a header": f"<div><div class=post-header><h1>Title</h1></div><p>{A}<p>Short.<p>{B}</div>",
    "a nested comment": f"<article>{BODY_HTML}<article><p>{NOISE}</p></article></article>",
    "headed comments": f"<div>{BODY_WITH_H2}</div><div id=comments><h2>Replies</h2>{f'<p>{NOISE}</p>' * 9}</div>",
}
# These layouts have no class, role or semantic tag, so only the text distribution identifies the article.
FLAT_HTML = f"<p>{A}<p>Short.<p>{B}</p>"
NON_SEMANTIC_LAYOUTS = {
    "flat": f"<p>Welcome</p>{MENU_HTML}{FLAT_HTML}{MENU_HTML}<p>All rights reserved</p>",
    "one container": f"<div><p>Log in</p>{MENU_HTML}{FLAT_HTML}{MENU_HTML}<p>Imprint<p>Contact</div>",
    "line breaks": f"<center>Hello<br>{'<a href=x>Link</a><br>' * 4}{A}<br>Short.<br>{B}<br>{MENU_HTML}Bye</center>",
}


@pytest.mark.parametrize("layout", MISLEADING_LAYOUTS)
def test_misleading_markup_does_not_override_text_density(layout):
    assert (
        extract_page_text(f"<html><body>{MISLEADING_LAYOUTS[layout]}</body></html>")
        == ARTICLE_TEXT
    )


@pytest.mark.parametrize("layout", NON_SEMANTIC_LAYOUTS)
def test_text_density_determines_article_boundaries(layout, monkeypatch):
    assert extract_page_text(NON_SEMANTIC_LAYOUTS[layout]) == f"{A}\nShort.\n{B}"
    monkeypatch.setattr(extraction, "surges", lambda lengths, *_: [(0, len(lengths))])
    assert extract_page_text(NON_SEMANTIC_LAYOUTS[layout]) != f"{A}\nShort.\n{B}"


@pytest.mark.parametrize("container", ["article", "div"])
@pytest.mark.parametrize(
    "markup, text",
    [
        ("<p>see <a class=related-link>the report</a> now</p>", "see the report now"),
        (
            "<pre><code>x = 1 <span class=comment># one</span></code></pre>",
            "x = 1 # one",
        ),
        ("<ul><li>plain<li><a href=x>linked</a></ul>", "plain\nlinked"),
        (MENU_HTML, "\n".join(["Some section"] * 6)),
        ("<div><div><p>deep<p>inside</div></div>", "deep\ninside"),
    ],
)
def test_preserves_content_nested_in_article(container, markup, text):
    page = f"{MENU_HTML}<{container}><h1>Title</h1><p>{A}</p>{markup}<p>{B}</p></{container}>{MENU_HTML}"
    assert extract_page_text(page) == f"Title\n{A}\n{text}\n{B}"


def test_decodes_character_references_of_any_length():
    assert (
        extract_page_text(f"<p>a&#{'9' * 5_000};b&#{'0' * 5_000}65c&#x{'f' * 5_000};")
        == "a\ufffdbAc\ufffd"
    )


def test_tie_resolves_to_first_candidate():
    assert (
        extract_page_text(f"<div><p>{A}<p>one</div><div><p>{A}<p>two</div>")
        == f"{A}\none"
    )


def test_splits_blocks_decodes_entities_and_normalizes_whitespace():
    page = "<article><p> a &lt;b&gt;\n\t<i>c</i>d &amp;amp; &#233; 1 < 2 <a href=x>link</a></p>"
    assert (
        extract_page_text(f"{page}<ul><li>x<li>y</ul>z<br>w")
        == "a <b> cd &amp; é 1 < 2 link\nx\ny\nz\nw"
    )


def test_dense_region_is_bounded_by_gaps_and_requires_a_peak():
    assert list(surges([5, 0, 0, 0, 9, 90, 0, 4, 0, 0, 0, 20], window=3, surge=80)) == [
        (2, 8)
    ]
    assert list(surges([5, 0, 0, 0, 7], window=3, surge=80)) == [(2, 5)]
    assert list(surges([0, 0], window=3, surge=80)) == []


@pytest.mark.parametrize(
    "unit", ["<div>", "<b>x", "<a ", "<p x='", "<!--", "</i>", "<div>x"]
)
def test_pathological_markup_parses_in_linear_time(unit):
    start_time = time.process_time()
    extract_page_text(unit * 30_000)
    assert time.process_time() - start_time < 10


@settings(deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_yields_trimmed_non_empty_lines(fragments):
    assert all(
        line == line.strip() != ""
        for line in extract_page_text(" ".join(fragments)).splitlines()
    )


def test_handles_edge_case_pages(spark):
    long_text = "\n".join([A] * 5_000)
    pages = [
        (1, None),
        (2, ""),
        (3, f"<nav>{A}</nav>"),
        *[(None, BODY_HTML)] * 2,
        (4, long_text.replace("\n", "<p>")),
    ]
    df = create_small_df(
        spark,
        [(*page, "own") for page in pages],
        "page_id long, html string, text string",
    )
    assert rows(extract_main_text(df), "page_id", "text") == [
        (None, ARTICLE_TEXT),
        (None, ARTICLE_TEXT),
        (1, ""),
        (2, ""),
        (3, ""),
        (4, long_text),
    ]
    assert extract_main_text(df.limit(0)).count() == 0


def test_sample_page_text_matches_article_element(spark, sample_dir):
    def extract_article_text(page: str) -> str:
        blocks = re.split(
            r"</?(?:p|h1|br)>",
            re.search("<article>(.*?)(?:</article>|$)", page, re.DOTALL)[1],
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", b)).split())
                    for b in blocks
                ),
            )
        )

    pages = pq.read_table(f"{sample_dir}/pages.parquet").to_pylist()
    expected = {page["page_id"]: extract_article_text(page["html"]) for page in pages}
    assert rows(page_texts(spark, sample_dir), "page_id", "text", "n_chars") == [
        (page_id, text, len(text)) for page_id, text in sorted(expected.items())
    ]
