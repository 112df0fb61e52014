"""Tests for article extraction, using synthetic HTML pages in several common layouts."""

import html
import re
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import to_sorted_tuples
from tests.comparison import assert_same_rows
from tests.llm.builders import (
    assert_conflicting_columns_preserved,
    pages,
    generate_prose,
    read_sample_rows,
    with_conflicting_columns,
)
from tillroll.llm.html_text import extract_main_text, extract_page_text
from tillroll.llm.queries import page_texts

HTML_FRAGMENTS = "<p> </p> <div> </div> <td> <a> <h1> < > & ' <!-- <![ x. \n".split(" ")
NAV_LINKS_HTML = (
    "<ul><li><a href='/'>Home</a><li><a href='/news'>Latest news, and more</a></ul>"
)
# Page templates: {headline} and {body} form the article, and {other} is non-article prose.
LAYOUTS = {
    "semantic": (
        "<header><h1>Site</h1><p>{other}</p></header><nav>{links}</nav><main><article><header>"
        "{headline}</header>{body}<aside><p>{other}</p></aside><footer>{other}</footer></article>"
        "<section id='comments'><article><p>{other} {other} {other}</p></article></section></main>"
        "<form><label>{other}</label><input><button>Send</button></form>"
    ),
    "named divisions": (
        "<body class='has-sidebar'><div id='header'>{other}</div>"
        "<div class='cookieBar'>{other}</div><div class='post'>{headline}"
        "<div class='text'>{body}<div class='ad-slot'>{other}</div></div>"
        "</div><div class='sidebar'><p>{other}</p></div><div class='comment-7'><p>{other}</p></div>"
    ),
    "meaningless names": (
        "<div class='a1'>{links}</div><div class='q'><p>{other}</p></div><div class='w'>"
        "<div class='z'>{headline}{body}</div><div class='k'><h3>Replies</h3>"
        + "<div class='c'><b>Ana</b><p>{other}</p></div>" * 8
        + "</div></div><div class='y'>{other}</div>"
    ),
    "no names": (
        "<div><div>{links}</div></div><div><div>{headline}{body}</div><div><p>{other}</p></div>"
        "</div><div>" + "<div><p>{other}</p></div>" * 6 + "</div><div>{other}</div>"
    ),
    "table": (
        "<table><tr><td colspan=3>Our site<tr><td>{links}<td>{headline}{body}<td><p>{other}</p>"
        "<tr><td>{other}</table>"
    ),
    "nested replies": (
        "<article>{headline}{body}<section><h2>3 thoughts</h2>"
        + "<article><p>{other}</p></article>" * 3
        + "</section></article>"
    ),
    "all in a form": "<form><div>{links}</div><div>{headline}{body}</div></form>",
    "bare": "<title>Tab</title>{links}{headline}{body}<script>var a = '<p>{other}</p>';</script>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("seed", range(5))
def test_extracts_article_without_boilerplate(layout, seed):
    rng = Random(seed)
    first, second, third = (generate_prose(rng, rng.randint(30, 90)) for _ in range(3))
    body = (
        f"<p>{first}<p>Yes.</p><h2>Part two</h2><p class='wide'>{second} <a href='/x'>See</a></p>"
        f"<ol><li>one<li><em>two</em></ol><blockquote><p>Said so</p></blockquote><p>{third}</p>"
    )
    page = LAYOUTS[layout].format(
        headline="<h1>Big news</h1>",
        body=body,
        links=NAV_LINKS_HTML,
        other=generate_prose(rng, 35),
    )
    blocks = [
        "Big news",
        first,
        "Yes.",
        "Part two",
        f"{second} See",
        "one",
        "two",
        "Said so",
    ]
    assert extract_page_text(page).split("\n") == [*blocks, third]


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p> a &amp;\n\t b&nbsp;&#233;&#x1F600; &lt;p&gt; &amp;lt;</p>",
            "a & b é😀 <p> &lt;",
        ),
        ("<p>un<b>believ</b>able<!-- <p>no</p> --><br>next", "unbelievable\nnext"),
        (
            "<p>shown<span hidden>no</span><i style='display: none'>no</i></p></div></b>",
            "shown",
        ),
        (
            "<nav>Home</nav><footer>Only furniture.</footer><div class='ad'>Buy.</div>",
            "",
        ),
        (
            "<div class='x'>We use, like all, cookies.</div><div id='post'><p>Short one",
            "Short one",
        ),
        ("<head><title>Tab</title><body>Plain text.", "Plain text."),
        ("<![what[ever]]><p>Cut off.<a href='", "Cut off."),
        ("<div>" * 20_000 + "Deep.", "Deep."),
        ("Unclosed." + "<a " * 200_000, "Unclosed."),
        (
            "<P title='a > b'>1 < 2<svg/><SCRIPT>'</p>'</Script > &#" + "9" * 5000,
            "1 < 2 \ufffd",
        ),
    ],
    ids=lambda value: value[:20],
)
def test_handles_markup_edge_cases(page, text):
    assert extract_page_text(page) == text


@settings(deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_yields_whitespace_normalized_lines(fragments):
    text = extract_page_text("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_handles_edge_case_rows(spark):
    lines = [generate_prose(Random(seed), 50) for seed in range(8000)]
    rows = [(1, None, None), (None, "u", ""), *[(2, "u", "<p>😀</p>")] * 2]
    rows.append((3, "u", "<p>".join(lines)))
    actual = extract_main_text(with_conflicting_columns(pages(spark, rows))).collect()
    expected = [(1, ""), (None, ""), (2, "😀"), (2, "😀"), (3, "\n".join(lines))]
    assert_same_rows(
        [(row.page_id, row.text, row.n_chars) for row in actual],
        [(page_id, text, len(text)) for page_id, text in expected],
    )
    assert_conflicting_columns_preserved(actual)
    assert extract_main_text(pages(spark, [])).collect() == []


def test_matches_regex_extraction_on_sample_data(spark, sample_dir):
    def extract_article(page: str) -> str:
        inner_html = re.sub(
            "</?b>", "", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        blocks = (
            html.unescape(block).split()
            for block in re.split("</?(?:p|h1|br)>", inner_html)
        )
        return "\n".join(" ".join(words) for words in blocks if words)

    rows = read_sample_rows(sample_dir("sf0.01"), "pages", "page_id", "html")
    actual_df = page_texts(spark, sample_dir("sf0.01"))
    assert to_sorted_tuples(actual_df, "page_id", "text") == sorted(
        (page_id, extract_article(page)) for page_id, page in rows
    )
