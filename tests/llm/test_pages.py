"""Tests for article extraction on hand-written, held-out and sample pages, all synthetic."""

import html
import itertools
import re
import time

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from obralens.llm import queries
from obralens.llm.pages import extraction
from obralens.llm.pages.dom import LABEL_ATTRIBUTE, parse_page
from obralens.llm.pages.features import Forest
from obralens.llm.pages.layouts import labelled_page
from tests.llm.corpus import with_conflicting_columns
from tests.support import get_physical_plan, table, collect_sorted_tuples

TITLE = "The river rose in the night"
FIRST_PARAGRAPH = (
    "By morning the town stood in water, and the ferry had stopped. " * 3
    + "Nobody was hurt."
)
SECOND_PARAGRAPH = (
    "The council meets on Friday to decide about the dyke, which is ninety years old."
)
UNRELATED_PARAGRAPH = (
    "I have lived here for forty years and nobody has ever listened to what we say. "
    * 4
)
MENU = "<a href=/>Home</a> <a href=/news>News</a> <a href=/about>About us</a>"
HEAD = f"<h1>{TITLE}</h1>"
BODY = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"

LAYOUTS = {
    "semantic": (
        f"<header><h1>Gazette</h1><nav>{MENU}</nav></header><main><article>{HEAD}{BODY}</article>"
        f"</main><aside><h3>About</h3><p>{UNRELATED_PARAGRAPH}</p></aside><footer><p>{UNRELATED_PARAGRAPH}</p></footer>"
    ),
    "named": (
        f"<div id=cookieBanner><p>{UNRELATED_PARAGRAPH}</p><button>OK</button></div><div class=menu>{MENU}</div>"
        f"<div id=content><div class=post>{HEAD}{BODY}</div></div><div id=footer>© Gazette</div>"
    ),
    "long comments": (
        f"<article>{HEAD}{BODY}</article><section id=comments><h2>9 comments</h2>"
        + f"<div class=comment><b>ann</b><p>{UNRELATED_PARAGRAPH}</p></div>" * 9
    ),
    "comments inside": (
        f"<article>{HEAD}{BODY}<div class=comments><p>{UNRELATED_PARAGRAPH}</p><p>{UNRELATED_PARAGRAPH}</p></div></article>"
    ),
    "interrupted": (
        f"<article><header>{HEAD}</header><p>{FIRST_PARAGRAPH}</p><div class=ad-slot>Buy a boat today.</div>"
        f"<aside><p>{UNRELATED_PARAGRAPH}</p></aside><p>{SECOND_PARAGRAPH}</p><div class=share>{MENU}</div>"
        "<form><p>Get our letter every week.</p><input></form></article>"
    ),
    "nameless": (
        f"<div><div>{MENU}</div><div>{HEAD}{BODY}</div><div><ul><li>{MENU}<li>{MENU}</ul></div>"
        "<div>© Gazette. All rights reserved.</div></div>"
    ),
    "table": (
        f"<table><tr><td colspan=2>{MENU}<tr><td>{MENU}<td>{HEAD}{BODY}"
        "<tr><td colspan=2>© Gazette</table>"
    ),
    "breaks": f"<div class=nav>{MENU}</div><div class=story>{HEAD}{FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}</div>",
    "split": (
        f"<nav>{MENU}</nav><main>{HEAD}<div class=text><p>{FIRST_PARAGRAPH}</p></div>"
        f"<div class=sponsored><p>{UNRELATED_PARAGRAPH}</p></div><div class=text><p>{SECOND_PARAGRAPH}</p></div></main>"
    ),
    "misleading wrapper": (
        f"<div class='page has-sidebar'><div class=entry-content>{HEAD}{BODY}</div>"
        f"<div class=sidebar><p>{UNRELATED_PARAGRAPH}</p></div></div>"
    ),
    "bare": HEAD + BODY,
}
HTML_FRAGMENTS = [*"<>/!-[&#;= a\0", *re.findall("<.*?>", "".join(LAYOUTS.values()))]


@pytest.fixture(scope="module")
def model():
    return extraction.fit_general_extractor()


def extract_text_blocks(page: str) -> list[str]:
    return [node.text for node in parse_page(page) if node.text]


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<p> a\n<b>b</b>c&amp;&nbsp;&#x41;&lt;p&gt;<br>d<P>e", ["a bc& A<p> d", "e"]),
        (
            "<title>t<p></title><script>'</p>'</script><!-- <p>c --><style>p{}</style>a",
            ["a"],
        ),
        (
            "<div hidden><p>x</div><p style='display: none'>y<p>a<svg><text>z</svg>b",
            ["ab"],
        ),
        ("<ul><li>a<ul><li>b</ul>c<li>d</ul></div></p>e", ["a", "b", "c", "d", "e"]),
        (
            "<b><p>a</b>b</p><![if x]>c&#" + "9" * 5_000 + ";<a href='cut",
            ["ab", "c\ufffd"],
        ),
    ],
)
def test_text_blocks_match_browser_rendering(page, expected):
    assert extract_text_blocks(page) == expected


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_parses_to_valid_tree(fragments):
    nodes = parse_page("".join(fragments))
    assert all(node.parent < index for index, node in enumerate(nodes) if index)


@pytest.mark.parametrize(
    ("opening", "closing"), [("<b>", "</b>"), ("<li><ul>", "<li></li>")]
)
def test_distant_open_tags_do_not_degrade_parse_time(opening, closing):
    def measure_parse_time(*fragments: str) -> float:
        start_time = time.process_time()
        assert extract_text_blocks(
            "".join(fragment * 20_000 for fragment in fragments) + "end"
        ) == ["end"]
        return time.process_time() - start_time

    assert measure_parse_time(opening, "<div>", closing) < 10 * measure_parse_time(
        "<div>", opening + closing
    )


@pytest.mark.parametrize("name", LAYOUTS)
def test_extracts_article_from_hand_written_layouts(model, name):
    assert extraction.predict_main_texts([LAYOUTS[name]], model) == [
        f"{TITLE}\n\n{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}"
    ]


def test_accuracy_on_held_out_layouts(model):
    pages = [labelled_page(seed) for seed in range(10**6, 10**6 + 300)]
    expected = [
        "\n\n".join(node.text for node in parse_page(page) if node.is_marked)
        for page in pages
    ]
    assert (
        np.mean(np.array(extraction.predict_main_texts(pages, model)) == expected)
        >= 0.85
    )


def test_decode_finds_highest_scoring_consistent_labelling():
    forest = Forest([parse_page("<div><p>a<p>b</div><ul><li>c</ul>d")])
    labellings = map(
        np.array, itertools.product([False, True], repeat=len(forest.nodes))
    )
    consistent = [
        labels for labels in labellings if (labels <= labels[forest.parents]).all()
    ]
    for log_odds in np.random.default_rng(0).normal(size=(50, len(forest.nodes))):
        assert (
            extraction.decode(forest, log_odds) == max(consistent, key=log_odds.dot)
        ).all()


def test_handles_edge_case_long_and_deeply_nested_pages(spark, model):
    long_page = f"<article>{HEAD}{BODY * 5_000}"
    nested_page = "<div>" * 3_000 + f"<article>{HEAD}{BODY}"
    pages = [
        None,
        "",
        "<script>a</script>",
        f"<nav>{MENU}</nav>",
        long_page,
        nested_page,
        nested_page,
    ]
    pages_df = with_conflicting_columns(
        table(spark, "html string, text string", zip(pages))
    )
    result = extraction.extract_main_text(pages_df, model)
    assert "Exchange" not in get_physical_plan(result)
    assert [row.text for row in result.collect()] == [""] * 4 + [
        "\n\n".join(extract_text_blocks(page)) for page in pages[4:]
    ]
    assert extraction.extract_main_text(pages_df.limit(0), model).isEmpty()


def test_extractor_learns_main_text_from_custom_labels(spark):
    page_template = (
        f"<article>{BODY}</article><footer {LABEL_ATTRIBUTE}=1>Issue {{}}</footer>"
    )
    labelled_df = table(
        spark, "html string", [(None,), *zip(map(page_template.format, range(200)))]
    )
    model = extraction.fit_extractor(labelled_df, max_pages=50)
    assert extraction.predict_main_texts([page_template.format("new")], model) == [
        "Issue new"
    ]


def test_sample_articles_match_reference(spark, sample_dir):
    expected = []
    for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        parts = (
            re.sub("<.*?>", " ", part) for part in re.split("</?(?:p|h1)>", article)
        )
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted_tuples(queries.page_articles(spark, sample_dir)) == sorted(
        expected
    )
