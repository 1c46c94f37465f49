import html
import re

import numpy as np
import pytest
from pyspark.sql.functions import col, inline, when

from rentledger.llm.decision_tree import Split, fit_tree
from rentledger.llm.extraction import (
    extract_main_text,
    fit_block_classifier,
    build_training_sample,
    extract_page_blocks,
)
from rentledger.llm.html_blocks import (
    FEATURES,
    compute_block_features,
    parse_text_blocks,
)
from rentledger.llm.queries import page_texts
from tests.llm.support import generate_text
from tests.support import read_source_rows

# These pages are synthetic and use layouts that are not in the classifier's training data.
FIRST, SECOND, OTHER = (" ".join(generate_text(seed, 45).split()) for seed in range(3))
ARTICLE_HTML = (
    f"<h1>A headline</h1><p>{FIRST}</p><p>Yes.</p><h2>More</h2><p>{SECOND}</p>"
)
EXPECTED_TEXT = f"A headline\n\n{FIRST}\n\nYes.\n\nMore\n\n{SECOND}"
MENU_HTML = "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(7))
LAYOUTS = [
    f"<html><head><title>Site</title><script>x='<p>{OTHER}'</script></head><body><article>{ARTICLE_HTML}",
    f'<body class="has-sidebar"><div role="navigation"><ul>{MENU_HTML}</ul></div>'
    f'<div role="main">{ARTICLE_HTML}</div>'
    f'<div class="sideBar"><h2>About</h2><p>{OTHER}</p></div><div id="footer">{OTHER}</div>',
    f'<main><article>{ARTICLE_HTML}<footer><p>{OTHER}</p></footer></article><div class="comment-list">'
    f"<article><p>{OTHER}</p></article></div>"
    f"<form><p>{OTHER}</p><textarea>Reply</textarea></form></main>",
    f'<div class="x1"><p>{OTHER}</p></div>'
    f"<article>{ARTICLE_HTML}<p hidden>{OTHER}</p></article><p>{OTHER}</p>",
    f"<table><tr><td><ul>{MENU_HTML}</ul><td>{ARTICLE_HTML}<td><ul>{MENU_HTML}</ul></table><div>© Someone</div>",
    f'<form id="page"><ul>{MENU_HTML}</ul><div class="content">{ARTICLE_HTML}</div><ul>{MENU_HTML}</ul></form>',
    f'<div class="layout sidebar-right"><main>{ARTICLE_HTML}</main><aside><p>{OTHER}</p></aside></div>',
]


@pytest.fixture(scope="module")
def extract(spark):
    tree = fit_block_classifier(build_training_sample(spark))

    def extract_texts(pages):
        pages_df = spark.createDataFrame(
            [(page, "clash") for page in pages], "html string, text string"
        )
        return [row.text for row in extract_main_text(pages_df, tree).collect()]

    return extract_texts


def test_parser_decodes_entities_and_splits_only_on_block_tags():
    page = "<p> a<b>b</b>\n&amp;lt;&#233;<br>c<svg><text>no</text></svg>d"
    page += "<p>e</i><hr><!-- f -->g<![x]>"
    assert [block.text for block in parse_text_blocks(page)] == [
        "ab &lt;é cd",
        "e",
        "g",
    ]


def test_block_features_include_neighbour_word_counts_and_link_density():
    features = compute_block_features(
        parse_text_blocks("<li><a href=x>ab</a><p>one two <a href=y>xy</a><p>end")
    )
    middle_block = dict(zip(FEATURES, features[1]))
    assert [
        middle_block[f"{prefix}words"] for prefix in ("previous_", "", "next_")
    ] == [1, 3, 1]
    assert [
        middle_block[f"{prefix}link_density"] for prefix in ("previous_", "", "next_")
    ] == [1, 0.25, 0]


def test_tree_splits_on_discriminative_feature():
    features = np.array([[5, 1], [5, 2], [5, 4], [5, 8]], float)
    assert fit_tree(features, features[:, 1] > 2, depth=3, min_leaf=1) == Split(
        1, 3, False, True
    )
    assert fit_tree(features[:, :1], features[:, 1] > 2, depth=3, min_leaf=1) is True


def test_extracts_articles_from_unseen_layouts(extract):
    assert extract(LAYOUTS) == [EXPECTED_TEXT] * len(LAYOUTS)


def test_handles_edge_case_pages(extract):
    blank_pages = [
        None,
        "",
        " ",
        "<",
        "<script>never closed",
        f"<nav>{MENU_HTML}</nav>",
        "</p>" * 10**4,
    ]
    assert [text.strip("<") for text in extract(blank_pages)] == [""] * len(blank_pages)
    nested_page = "<div>" * 10**4 + f"<article>{ARTICLE_HTML}"
    long_page = f"<article>{ARTICLE_HTML * 2000}"
    assert extract([nested_page, nested_page, long_page]) == [
        EXPECTED_TEXT,
        EXPECTED_TEXT,
        "\n\n".join([EXPECTED_TEXT] * 2000),
    ]
    assert extract([]) == []


def test_classifier_fits_custom_training_data(spark):
    pages_df = spark.createDataFrame([(ARTICLE_HTML,)] * 4, "html string")
    blocks_df = extract_page_blocks(pages_df).select(inline("blocks"))
    labeled_df = blocks_df.withColumn(
        "is_content", when(col("text") != "More", col("words") > 9)
    )
    tree = fit_block_classifier(labeled_df)
    assert extract_main_text(pages_df, tree).first().text == f"{FIRST}\n\n{SECOND}"
    assert fit_block_classifier(labeled_df.limit(0)) is True


def test_page_texts_returns_article_text_for_every_page(spark, large):
    def reference_article_text(page):
        blocks = re.split(
            "<p>|<h1>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        block_texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, block_texts))

    actual = {
        row.page_id: (row.text, row.n_chars)
        for row in page_texts(spark, large).collect()
    }
    expected_texts = {
        row["page_id"]: reference_article_text(row["html"])
        for row in read_source_rows(large, "pages")
    }
    assert actual == {
        page_id: (text, len(text)) for page_id, text in expected_texts.items()
    }
