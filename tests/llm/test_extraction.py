"""Tests for main text extraction on synthetic HTML pages in several layouts."""

import html
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from restockery.llm.extraction import (
    extract_main_text,
    gaussian_smooth,
    extract_article_text,
    page_texts,
    above_otsu_threshold,
)
from tests.llm.corpus import collect_by_id, generate_text, sample, table

BLOCKS = [
    "The headline",
    generate_text(1, 60),
    "Short.",
    generate_text(2, 40),
    generate_text(3, 25),
    "The end.",
]
TITLE = f"<h1>{BLOCKS[0]}</h1>"
BODY = "".join(f"<p>{block}</p>" for block in BLOCKS[1:])
LINKS = (
    "<ul>"
    + "".join(
        f'<li><a href="/{page}">{generate_text(page, 2)}</a>' for page in range(8)
    )
    + "</ul>"
)
NOTE = generate_text("note", 9)
RANT = generate_text("rant", 150)
COMMENTS_HTML = f'<div class="k"><b>Ann</b><p>{RANT}</p></div>' * 2
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1><nav>{LINKS}</nav></header><main><article>{TITLE}{BODY}</article>"
    f'<section id="comments"><article><p>{RANT}</p></article></section></main><aside>{RANT}</aside><footer>{NOTE}',
    "header in article": f"<article><header>{TITLE}</header>{BODY}<footer>{NOTE}</footer></article>",
    "named divs": f'<div class="cookieNotice">{RANT}</div><div class="with-sidebar"><div class="post">{TITLE}{BODY}'
    f'<div class="ad-slot">{NOTE}</div></div><div id="sidebar">{NOTE}</div></div>',
    "nameless divs": f"<div>{NOTE}</div><div>{LINKS}</div><div>{TITLE}{BODY}</div><div>{LINKS}</div><div>{NOTE}</div>",
    "nameless comments": f"<div>{LINKS}</div><div>{TITLE}{BODY}</div><div>{COMMENTS_HTML}</div>",
    "one wrapper": f"<div>{LINKS}<div>{NOTE}</div>{TITLE}{BODY}<div>{NOTE}</div></div>",
    "named header": f'<div class="post"><div class="post-header">{TITLE}</div>{BODY}</div>',
    "headline outside": f"<div>{LINKS}</div><div>{TITLE}<div>{BODY}</div></div><div>{NOTE}</div>",
    "sections": f"<div>{TITLE}<section>{BODY.replace('Short.</p>', 'Short.</p></section><section>')}</section>",
    "lead and close": f"<div>{TITLE}<p>{BLOCKS[1]}<div class='x7ad3'><p>{'<p>'.join(BLOCKS[2:5])}</div><p>{BLOCKS[5]}",
    "long part": f"<div>{TITLE}<div><p>{'<p>'.join(BLOCKS[1:5])}</div><p>{BLOCKS[5]}</p><div>{NOTE}</div></div>",
    "table": f"<table><tr><td>{LINKS}<td>{TITLE}{'<br><br>'.join(BLOCKS[1:])}<tr><td>{NOTE}</table>",
    "flat": f"<body>{LINKS}{TITLE}{BODY.replace('</p>', '')}{LINKS}<div>{NOTE}</div>",
    "form around all": f"<form><div>{LINKS}</div><div>{TITLE}{BODY}<form>{NOTE}<input></form></div></form>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert (
        extract_article_text(
            f"<html><head><title>Site</title></head>{LAYOUTS[layout]}"
        ).split("\n")
        == BLOCKS
    )


def test_decodes_entities_and_collapses_whitespace():
    page = '<article><p> a\n &amp;amp; <b>b</b>c&#233; <script>"</p>"</script><a href="/">d</a><i hidden>x</i><!--y-->'
    assert extract_article_text(page) == "a &amp; bcé d"


@pytest.mark.parametrize(
    "opening",
    ['<article class="tag-social category-ads">', '<div class="post has-comments">'],
)
def test_taxonomy_and_modifier_classes_do_not_mark_article_as_boilerplate(opening):
    assert (
        extract_article_text(f"<nav>{LINKS}</nav>{opening}{BODY}").split("\n")
        == BLOCKS[1:]
    )


def test_slug_id_does_not_mark_heading_as_boilerplate():
    page = f'<article>{TITLE}<h2 id="side-effects">Side effects</h2>{BODY}<h2 id="comments">Comments</h2></article>'
    assert extract_article_text(page).split("\n") == [
        BLOCKS[0],
        "Side effects",
        *BLOCKS[1:],
    ]


def test_code_block_keeps_comments_and_drops_copy_button():
    code_block = '<pre><button>Copy</button><code>x = 1 <span class="token comment"># one</span></code></pre>'
    assert extract_article_text(f"<article>{TITLE}{BODY}{code_block}</article>").split(
        "\n"
    ) == [*BLOCKS, "x = 1 # one"]


def test_smoothing_and_thresholding_keep_short_line_within_content():
    ratios = np.array([0, 0, 0, 0, 5, 5, 1, 5, 5, 0, 0, 0, 3, 0, 0.0])
    assert np.flatnonzero(
        above_otsu_threshold(gaussian_smooth(ratios, 1))
    ).tolist() == [4, 5, 6, 7, 8]


FRAGMENTS = "<p> </p> <div> </div> <h1> <article> </html> <body> <nav> <td> <li> <svg> <br/> <![x <!-- < &# a".split()


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(st.sampled_from([*FRAGMENTS, NOTE, "<a href>", "9" * 5000]), max_size=25)
)
def test_malformed_html_yields_trimmed_lines(fragments):
    text = extract_article_text("".join(fragments))
    assert not text or all(line and line == line.strip() for line in text.split("\n"))


def test_edge_case_rows(spark):
    nested_html = "<div>" * 20_000 + f"<article>{BODY * 2000}"
    rows = [
        (1, None, None),
        (1, "u", ""),
        (None, "u", f"<nav>{LINKS}</nav>"),
        (2, "u", "😀 only"),
        (3, "u", nested_html),
    ]
    actual = Counter(
        map(
            tuple, extract_main_text(table(spark, "pages", rows)).drop("text").collect()
        )
    )
    article_length = len("\n".join(BLOCKS[1:] * 2000))
    assert actual == Counter(
        [
            (1, None, 0),
            (1, "u", 0),
            (None, "u", 0),
            (2, "u", 6),
            (3, "u", article_length),
        ]
    )
    assert extract_main_text(table(spark, "pages", [])).isEmpty()


def test_extracts_exact_article_text_from_sample_pages(spark, small_dir):
    actual = collect_by_id(page_texts(spark, small_dir), "page_id")
    for page in sample(small_dir, "pages"):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        expected = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        assert actual[page["page_id"]].text == expected
