import random
from itertools import combinations

import pytest

from quayside.llm import decontamination
from quayside.llm.decontamination import (
    RULE,
    drop_contaminated,
    find_overlaps,
    mark_contaminated,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, replace_words, prose
from tests.support import make_df, collect_sorted_rows


def make_benchmark_df(spark, items):
    return make_df(spark, "item_id bigint, text string", items).selectExpr(
        "*", "1 AS doc_id", "1 AS seed"
    )


def has_overlap(text: str, item: str) -> bool:
    """Check for an overlap by brute force over every alignment and window of the two texts."""
    doc_words, item_words = text.split(), item.split()
    for shift in range(-len(item_words), len(doc_words)):
        matches = [
            0 <= shift + i < len(doc_words) and doc_words[shift + i] == word
            for i, word in enumerate(item_words)
        ]
        if len(item_words) >= 7 and any(
            sum(matches[i : i + 13]) >= min(11, len(item_words))
            for i in range(len(item_words))
        ):
            return True
    return False


def test_masks_tolerate_any_two_substitutions_in_window():
    for substituted in combinations(range(RULE.window), RULE.substitutions):
        placements = (
            (mask, start)
            for mask in RULE.masks
            for start in range(RULE.window - len(mask) + 1)
        )
        compared_positions = (
            {start + i for i, char in enumerate(mask) if char == "#"}
            for mask, start in placements
        )
        assert any(
            positions.isdisjoint(substituted) for positions in compared_positions
        )


def test_overlaps_match_brute_force_even_with_saturated_bitmap(spark, monkeypatch):
    rng = random.Random(6)
    items = [
        prose(f"item {n}", size) for n, size in enumerate([6, 7, 10, 12, 13, 20, 40])
    ]
    texts = []
    for doc_id in range(150):
        item = rng.choice(items)
        size = len(item.split())
        excerpt = replace_words(
            item, rng.sample(range(size), rng.randrange(size // 3))
        ).split()[rng.choice([0, 0, 3]) :]
        texts.append(
            " ".join(
                [
                    prose(doc_id, rng.choice([0, 9])),
                    *excerpt,
                    prose(-doc_id, rng.choice([0, 9])),
                ]
            )
        )
    expected = [
        (n, i)
        for n, text in enumerate(texts)
        for i, item in enumerate(items)
        if has_overlap(text, item)
    ]
    assert 30 < len(expected) < 120

    for bits in (27, 8):
        monkeypatch.setattr(decontamination, "MAX_BITMAP_BITS", bits)
        overlaps_df = find_overlaps(
            documents(spark, enumerate(texts)),
            make_benchmark_df(spark, enumerate(items)),
        )
        assert collect_sorted_rows(overlaps_df, "doc_id", "item_id") == expected


def test_detects_contamination_regardless_of_case_punctuation_or_length_and_keeps_clean_rows(
    spark,
):
    item = prose("item", 14, "south") + " straße"
    cjk_item = "天地玄黄宇宙洪荒日月盈昃辰宿列张"
    contaminated = [
        (100, item.upper().replace(" ", "!!\n")),
        (101, f"{prose(1, 40_000)} {item}"),
        (None, f"序{cjk_item}。"),
    ]
    clean = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, prose(2, 300, "south")),
        (50, prose(2, 300, "south")),
    ]
    docs_df = documents(spark, [*clean, *contaminated, contaminated[0]])
    benchmark_df = make_benchmark_df(
        spark, [(1, item), (2, item), (2, item), (3, None), (4, ""), (None, cjk_item)]
    )

    marked_df = mark_contaminated(docs_df, benchmark_df)
    assert marked_df.count() == docs_df.count()
    assert collect_sorted_rows(
        marked_df.filter("contaminated"), "doc_id", "n_items", "first_item_id"
    ) == [
        (None, 1, None),
        (100, 2, 1),
        (100, 2, 1),
        (101, 2, 1),
    ]
    long_doc_overlaps_df = find_overlaps(docs_df, benchmark_df).filter(
        "doc_id = 101 AND item_id = 1"
    )
    assert collect_sorted_rows(long_doc_overlaps_df) == [(101, 1, 40_000, 40_014, 13)]
    assert collect_sorted_rows(
        drop_contaminated(docs_df, benchmark_df)
    ) == collect_sorted_rows(documents(spark, clean))


@pytest.mark.usefixtures("as_if_large")
def test_salts_skewed_join_when_benchmark_is_too_large_to_broadcast(spark):
    item = prose("item", 15)
    texts = [
        f"{prose(n, 5)} {replace_words(item, [n % 15], n)}" if n % 3 else prose(n, 20)
        for n in range(45)
    ]
    overlaps_df = find_overlaps(
        documents(spark, enumerate(texts)),
        make_benchmark_df(spark, [(1, item), (2, prose("other", 15))]),
    )
    assert collect_sorted_rows(overlaps_df, "doc_id", "item_id") == [
        (n, 1) for n in range(45) if n % 3
    ]
    assert "_salt" in overlaps_df._jdf.queryExecution().executedPlan().toString()


def test_empty_corpus_or_benchmark_gives_no_overlaps(spark):
    assert find_overlaps(
        documents(spark, []), make_benchmark_df(spark, [(1, prose(1, 20))])
    ).isEmpty()
    assert collect_sorted_rows(
        mark_contaminated(
            documents(spark, [(1, prose(1, 20))]), make_benchmark_df(spark, [])
        )
    ) == [(1, False, 0, None)]
