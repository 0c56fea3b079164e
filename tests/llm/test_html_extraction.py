import html
import random
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from quayside.llm.dom import parse_page
from quayside.llm.html_extraction import (
    decode_hierarchy,
    extract_main_text,
    fit_extractor,
)
from quayside.llm.starter_pages import generate_starter_pages
from quayside.llm.trees import TreeEnsemble
from tests.llm.corpus import prose
from tests.support import make_df, collect_sorted_rows, get_sample_dir

FIRST = prose(1, 70)
SECOND = prose(2, 45)
ASIDE = prose(3, 30)

# Synthetic test pages.
SEMANTIC_HTML = f"""<!DOCTYPE html><html><head><title>Site</title><script>var p = "<p>no</p>";</script></head>
<body class="has-sidebar"><header><h1>Site name</h1><nav><a href="/">Home</a> <a href="/x">News</a></nav></header>
<div class="cookie-notice"><p>{ASIDE}</p><button>OK</button></div>
<main><article><h1>Fish &amp; chips</h1><p>{FIRST}
   <b>bold</b><i>joined</i>&nbsp;&#233;<br>end<div class="ad">{ASIDE}</div><!-- note -->
<ul><li>one<li>two</ul><p hidden>unseen<p>{SECOND}</p>
<section id="comments"><article><p>{ASIDE} {ASIDE}</p></article></section></article>
<aside><p>{ASIDE}</p></aside></main><form><label>Mail</label><input></form><footer>&copy; Site</footer>"""
CLASS_BASED_HTML = f"""<div id="menu"><a href="/">Home</a></div>
<div class="postContent"><h2>Title</h2><p>{FIRST}</p><p>Yes.</p></div>
<div class="sidebar"><p>{ASIDE}</p></div><div class="comments"><div class="text"><p>{SECOND}</p></div></div>"""


@pytest.fixture(scope="module")
def extractor(spark):
    return fit_extractor(generate_starter_pages(spark))


def extract_texts(spark, extractor, pages: list[str | None]) -> list[str]:
    pages_df = make_df(
        spark,
        "page_id bigint, url string, html string",
        [(n, None, page) for n, page in enumerate(pages)],
    )
    return [
        text
        for _, _, text in collect_sorted_rows(
            extract_main_text(pages_df.selectExpr("*", "'own' AS text"), extractor)
        )
    ]


def test_extracts_article_and_removes_boilerplate(spark, extractor):
    assert extract_texts(
        spark, extractor, [SEMANTIC_HTML, CLASS_BASED_HTML, CLASS_BASED_HTML]
    ) == [
        f"Fish & chips\n{FIRST} boldjoined é end\none\ntwo\n{SECOND}",
        *[f"Title\n{FIRST}\nYes."] * 2,
    ]


def test_unmatched_end_tags_do_not_scan_open_elements():
    page = parse_page(f"<b><div>{'<span>' * 100_000}{'</b>' * 100_000}deep</div>after")
    assert page.text([True] * len(page.parent)) == "deep\nafter"


def test_handles_null_minimal_large_and_deeply_nested_pages(spark, extractor):
    paragraphs = [prose(n, 40) for n in range(3000)]
    large_html = f"<article><p>{'<p>'.join(paragraphs)}"
    nested_html = f"<article><h1>Deep</h1><p>{'<span>' * 20_000}{FIRST}"
    nav_html = '<nav><a href="/">Home</a></nav>'
    expected = {
        None: "",
        "": "",
        nav_html: "",
        large_html: "\n".join(paragraphs),
        nested_html: f"Deep\n{FIRST}",
    }
    expected |= {
        "no &lt;markup&gt;": "no <markup>",
        "<p>Hi</p>": "Hi",
        f"{nav_html}<article>Bare</article>": "Bare",
    }
    assert extract_texts(spark, extractor, list(expected)) == list(expected.values())
    assert (
        extract_texts(spark, extractor, [None]) == [""]
        and extract_texts(spark, extractor, []) == []
    )


def test_generalizes_to_held_out_layouts(spark, extractor):
    pages = generate_starter_pages(spark, count=150, seed=1).collect()
    extracted = extract_texts(spark, extractor, [page.html for page in pages])
    line_sets = [
        (set(text.split("\n")), set(page.main_text.split("\n")))
        for text, page in zip(extracted, pages, strict=True)
    ]
    assert sum(len(actual & expected) for actual, expected in line_sets) > 0.95 * sum(
        len(actual | expected) for actual, expected in line_sets
    )


def test_extracted_text_matches_article_element_for_sample_pages(spark, extractor):
    def extract_article_text(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        texts = (html.unescape(re.sub("<.*?>", "", block)) for block in blocks)
        return "\n".join(" ".join(text.split()) for text in texts if text.strip())

    pages_df = spark.read.parquet(f"{get_sample_dir('sf0.1')}/pages.parquet")
    expected = {
        page_id: extract_article_text(page)
        for page_id, page in collect_sorted_rows(pages_df, "page_id", "html")
    }
    actual = dict(
        collect_sorted_rows(extract_main_text(pages_df, extractor), "page_id", "text")
    )
    assert [
        page_id for page_id in expected if actual[page_id] != expected[page_id]
    ] == []


def test_decoder_finds_highest_scoring_rooted_subtree():
    rng = random.Random(4)
    for _ in range(50):
        parent = [0, *(rng.randrange(node) for node in range(1, 9))]
        scores = np.array([rng.uniform(-1, 1) for _ in parent])
        masks = ([True, *rest] for rest in product([False, True], repeat=8))
        valid_masks = (
            mask
            for mask in masks
            if all(mask[parent[node]] for node in range(9) if mask[node])
        )
        assert decode_hierarchy(parent, scores) == max(
            valid_masks, key=scores.__matmul__
        )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "<p>|</p>|<b>|</b>|<li>|<td>|<div>|</div>|<|>|<![|<!--|&#|<script>|x| ".split(
                "|"
            )
        )
    )
)
def test_malformed_html_parses_to_properly_nested_tree(fragments):
    page = parse_page("".join(fragments))
    for node, parent in enumerate(page.parent[1:], 1):
        assert parent < node < page.stop[node] <= page.stop[parent]
    assert all(
        line == " ".join(line.split()) != ""
        for line in page.text([True] * len(page.stop)).splitlines()
    )


def test_flattened_tree_scores_match_source_model(spark):
    df = (
        spark.range(300).selectExpr("array(rand(1), rand(2) * 1e-5) AS row").coalesce(1)
    )
    df = df.selectExpr("*", "double(row[0] > row[1] * 1e5) AS label")
    df = df.withColumn("features", array_to_vector(F.col("row")))
    model = GBTClassifier(maxIter=2, maxDepth=3).fit(df)
    trees = TreeEnsemble.of(model)
    scored = (
        model.transform(df)
        .withColumn("total", trees.total_column(F.col("row")))
        .collect()
    )
    margins = pytest.approx([row.rawPrediction[1] for row in scored])
    assert [row.total for row in scored] == margins
    assert trees.total(np.array([row.row for row in scored])).tolist() == margins
