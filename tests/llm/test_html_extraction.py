"""Test main-text extraction on sample, held-out and hand-written pages. All pages are synthetic."""

import html
import re

import pytest
from pyspark.sql.functions import avg, col

from ebbmark.llm import queries
from ebbmark.llm.html_extraction import (
    extract_main_text,
    fit_block_tree,
    labelled_blocks,
)
from ebbmark.llm.labelled_pages import example_pages
from tests.llm.corpora import (
    collect_by_id,
    documents,
    generate_prose,
    with_extra_columns,
)

FIRST, SECOND, REMARK = (
    " ".join(generate_prose(seed, n_words).split())
    for seed, n_words in [(1, 70), (2, 55), (3, 35)]
)
MENU = '<ul><li><a href="/">Home</a><li><a href="/news">World news</a><li><a href="/about">About us</a></ul>'
STORY = f"<h1>A title</h1><p>{FIRST}</p><p>Yes.</p><h2>Then</h2><p>{SECOND}</p>"
STORY_TEXT = f"A title\n{FIRST}\nYes.\nThen\n{SECOND}"

PAGES = {
    "tags": f"""<header><h1>The site</h1><nav>{MENU}</nav></header><main><article>{STORY}
        <aside>{REMARK}</aside><footer>Filed under things</footer></article>
        <section id="comments"><article><p>{REMARK}</p></article></section></main><footer>{REMARK}</footer>""",
    "classes": f"""<body class="sidebar-left"><div class="page has-sidebar"><div id="topMenu">{MENU}</div>
        <div class="cookie-banner"><p>{REMARK}</p></div><div class="entry-content">{STORY}
        <div class="ad-slot">Buy now and save</div></div><div class="comment"><p>{REMARK}</p></div></div>""",
    "unmarked": f"<div>{MENU}</div><div>{STORY}</div><div>{MENU}</div><div>Copyright by the site</div>",
    "unmarked with comments": f"""<div><p>{REMARK}</p></div><div><div>{STORY.replace("p>", "div>")}</div>
        <div><h3>Replies</h3>{f"<div><p>{REMARK}</p></div>" * 5}</div></div><div>{REMARK}</div>""",
    "unnamed parts beside the article": f"<main><article>{STORY}</article><section><p>{FIRST}</p></section></main>",
    "table": f"<table><tr><td>{MENU}<td>{STORY}<tr><td>All rights reserved</table>",
    "wrapped in a form": f"<form><nav>{MENU}</nav><article>{STORY}</article><button>Send</button></form>",
    "code and hidden parts": f"""<title>Tab</title><style>p {{}}</style><SCRIPT>say("</p><p>{REMARK}")</SCRIPT >
        <article data-x="a>b">{STORY}<!-- <p>{REMARK}</p> --><p hidden>{REMARK}<p style="display: none">{REMARK}</p>
        <form><label>Your mail address</label><select><option>One</select></form><svg><text>Logo</text></svg>""",
}


@pytest.fixture(scope="module")
def tree(spark):
    return fit_block_tree(example_pages(spark))


def make_pages_df(html_pages: list):
    return documents(html_pages).selectExpr("doc_id AS page_id", "text AS html")


def extract_texts(html_pages: list, tree) -> list[str]:
    return [
        row.text for row in extract_main_text(make_pages_df(html_pages), tree).collect()
    ]


def test_extracts_exact_article_text_from_sample_pages(spark, corpus):
    actual = collect_by_id(queries.html_extraction(spark, corpus), "page_id")
    for page in queries.read_table(spark, corpus, "pages").collect():
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        )
        expected_text = "\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )
        assert tuple(actual[page.page_id]) == (
            page.page_id,
            page.url,
            expected_text,
            len(expected_text),
        )


def test_block_classifier_is_accurate_on_held_out_pages(spark, tree):
    is_correct = (tree.probability(col("features")) >= 0.5) == col("label")
    assert (
        labelled_blocks(example_pages(spark, range(1000, 1200)))
        .agg(avg(is_correct.cast("int")))
        .first()[0]
        > 0.97
    )


def test_removes_boilerplate_regardless_of_markup(tree):
    assert dict(zip(PAGES, extract_texts(list(PAGES.values()), tree))) == dict.fromkeys(
        PAGES, STORY_TEXT
    )


def test_handles_html_entities_whitespace_and_inline_markup(tree):
    page = "<article><p> Fish\n\t&amp;&nbsp;ch<b>ip</b>s &lt;b&gt; 1 < 2 &#x1F600;&#000000233; &amp;lt;<br>next"
    assert extract_texts([page], tree) == ["Fish & chips <b> 1 < 2 😀é &lt;\nnext"]


def test_handles_malformed_deeply_nested_and_long_pages(tree):
    cases = {
        None: "",
        "": "",
        f"<nav>{MENU}</nav><article></article><footer>{REMARK}</footer>": "",
        FIRST: FIRST,
        f"</div></p><article><p>{FIRST}<a href=": FIRST,
        f"<![odd[ ]><article><p>{FIRST}<script>never closed": FIRST,
        f"<article><p>{FIRST} &#{'9' * 5000};": f"{FIRST} �",
        "<div>" * 20_000 + STORY + "<x " * 20_000: STORY_TEXT,
        f"<article>{STORY * 2000}</article>": "\n".join([STORY_TEXT] * 2000),
    }
    assert extract_texts(list(cases), tree) == list(cases.values())


def test_handles_duplicate_rows_column_name_collisions_and_empty_input(tree):
    pages = with_extra_columns(make_pages_df([STORY]), "text", "blocks", "row")
    result_df = extract_main_text(pages.union(pages), tree)
    assert [(row.text, row.blocks, row.row) for row in result_df.collect()] == [
        (STORY_TEXT, "extra", "extra")
    ] * 2
    assert extract_texts([], tree) == []
