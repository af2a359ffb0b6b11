"""Main text extraction tests. All pages are synthetic, and some are deliberately malformed."""

import html
import random
import re
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, inline

from tests.llm.texts import get_physical_plan, random_text
from wickline.llm.corpus import read_table
from wickline.llm.decision_tree import Split, fit_tree
from wickline.llm.html_blocks import FEATURES, extract_text_blocks
from wickline.llm.main_text import (
    built_in_labelled_blocks,
    extract_main_text,
    extract_page_blocks,
    train_block_classifier,
)
from wickline.llm.queries import page_texts

TITLE, FIRST, SECOND, CHATTER = (
    random_text(random.Random(count), count) for count in (6, 60, 45, 70)
)
ARTICLE = f"<h1>{TITLE}</h1><p>{FIRST}<p>Short one.<p>{SECOND}</p>"
MENU = "<ul>" + "<li><a href='/a?x=1>2'>Menu item</a>" * 6 + "</ul>"
HTML_FRAGMENTS = [
    " ",
    *"< > </ /> <!-- --> <![ \" ' = & &# ; p a li td script svg 99999999999 é".split(),
]
LAYOUTS = [
    f"<header><h1>Site</h1>{MENU}</header><main><article>{ARTICLE}</article><section id=comments><article><div "
    f"class=content>{CHATTER}</div></article></section></main><aside><p>{CHATTER}</aside><footer>{CHATTER}</footer>",
    f"<body class='sidebar'><div class='cookie-notice'>{CHATTER}</div><div class='wrap has-sidebar'><div class='post "
    f"tag-social'>{ARTICLE}<div class=ad_slot>{CHATTER}</div></div><div role=complementary>{CHATTER}</div></div>",
    f"<FORM><NAV>{MENU}</NAV><DIV ID=Content>{ARTICLE}</DIV><select><option>one</select></FORM>",
    f"<div>{MENU}</div><div>{ARTICLE}</div><div>{MENU}</div><div>© 2031 Nobody Ltd</div>",
    f"<article>{ARTICLE}<p hidden>x</p><div style='display: none'>x</div><!-- <p>x</p> --><script>'</p><p>x'</script>"
    "<svg><text>x</text></svg><form>Sign up for more<input><button>Go</button></form>",
]


@pytest.fixture(scope="module")
def classifier(spark):
    return train_block_classifier(built_in_labelled_blocks(spark))


def collect_main_texts(spark, classifier, pages):
    pages_df = spark.createDataFrame(
        [(page, "own") for page in pages], "html string, text string"
    )
    return [row.text for row in extract_main_text(pages_df, classifier).collect()]


def test_extracts_block_and_neighbour_features():
    blocks = extract_text_blocks(
        "<title>t</title><p>A&amp;B <i>c</i>d<br>e\n &#x66; &lt;p&gt; 1 < 2<div><a href=x>gh</a> ij"
    )
    assert [block[:7] for block in blocks] == [
        ("A&B cd e f <p> 1 < 2", 8, 0, 0, 0, 2, 0.5),
        ("gh ij", 2, 0.5, 8, 0, 0, 0),
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_arbitrary_markup_yields_trimmed_non_empty_blocks(fragments):
    for text, *features in extract_text_blocks("".join(fragments)):
        assert text == " ".join(text.split()) != ""
        assert len(features) == len(FEATURES)


@pytest.mark.parametrize(
    "scrap",
    ["<div>", "</b>", "<a x='", '<a x="y" ', "<!--", "<", "<script", "<p>x<b>", "9"],
)
def test_parses_malformed_markup_in_linear_time(scrap):
    start_time = time.process_time()
    extract_text_blocks("&#" + scrap * 100_000)
    assert time.process_time() - start_time < 10


def test_decision_tree_learns_labelling_rule():
    features = np.array(
        [
            (word_count, link_density)
            for word_count in range(10)
            for link_density in (0, 1)
        ],
        float,
    )
    tree = fit_tree(
        features, (features[:, 0] > 2) & (features[:, 1] == 0), ["words", "links"], 5, 1
    )
    assert tree == Split("links", 0.5, Split("words", 2.5, False, True), False)


def test_extracts_articles_from_unseen_layouts(spark, classifier):
    assert collect_main_texts(spark, classifier, LAYOUTS) == [
        f"{TITLE}\n\n{FIRST}\n\nShort one.\n\n{SECOND}"
    ] * len(LAYOUTS)


def test_handles_null_empty_duplicate_and_very_long_pages(spark, classifier):
    long_page = "<article>" + f"<p>{FIRST}" * 5000
    actual = collect_main_texts(
        spark, classifier, [None, "", f"<nav>{MENU}</nav>", long_page, long_page]
    )
    assert actual == ["", "", "", *["\n\n".join([FIRST] * 5000)] * 2]
    assert collect_main_texts(spark, classifier, []) == []


def test_extraction_uses_classifier_trained_on_custom_labels(spark):
    pages_df = spark.createDataFrame([(page,) for page in LAYOUTS], "html string")
    blocks_df = pages_df.select(extract_page_blocks("html").alias("all"))
    labelled_df = blocks_df.select(inline("all")).withColumn(
        "is_main", col("text") == FIRST
    )
    assert collect_main_texts(
        spark, train_block_classifier(labelled_df, min_leaf=1), LAYOUTS[:1]
    ) == [FIRST]
    assert train_block_classifier(labelled_df.limit(0)) is False


def test_extracts_article_text_from_sample_pages_without_shuffle(spark, sample_dir):
    expected = {}
    for page in read_table(spark, sample_dir, "pages").collect():
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        )
        expected[page.page_id] = "\n\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
    texts_df = page_texts(spark, sample_dir)
    assert "Exchange" not in get_physical_plan(texts_df)
    assert {row.page_id: (row.text, row.n_chars) for row in texts_df.collect()} == {
        page_id: (text, len(text)) for page_id, text in expected.items()
    }
