import random
from itertools import combinations

import numpy as np
import pytest

from quayside.llm import prefilter
from quayside.llm.components import compose_mappings, connected_components
from quayside.llm.crowded_buckets import find_remaining_merges
from quayside.llm.minhash import CirculantMinHash
from quayside.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from quayside.llm.shingles import Similarity
from quayside.operators import lookup
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, replace_words, prose
from tests.support import make_df, collect_sorted_rows


def shingles(text: str | None) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def find_connected_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def cluster_by_brute_force(texts: dict[int, str | None]) -> dict[int, int]:
    sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    pairs = combinations([doc_id for doc_id in sets if sets[doc_id]], 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    ]
    return find_connected_components(sets, edges)


def make_overlapping_texts() -> list[str]:
    """Build texts that share a long passage, plus edited copies where only some pairs meet the similarity threshold."""
    rng = random.Random(3)
    passage = prose("passage", 70)
    base = prose("base", 120)
    overlapping = [f"{passage} {prose(n, rng.randint(3, 40))}" for n in range(40)]
    return overlapping + [
        replace_words(base, rng.sample(range(120), rng.randint(2, 3)), n)
        for n in range(60)
    ]


@pytest.mark.parametrize(
    "rows_per_task", [lookup.ROWS_PER_TASK, 8], ids=["plain", "salted"]
)
def test_near_duplicate_groups_match_brute_force(spark, monkeypatch, rows_per_task):
    monkeypatch.setattr(lookup, "ROWS_PER_TASK", rows_per_task)
    chain_words = prose("walk", 200).split()
    threshold_words = prose("exact", 104).split()
    chain = [" ".join(chain_words[start : start + 100]) for start in range(0, 100, 10)]
    threshold_texts = [
        " ".join(words)
        for words in (threshold_words, threshold_words[:79], threshold_words[26:])
    ]
    long_text = prose("long", 30_000)
    edge_cases = [
        long_text,
        replace_words(long_text, [29_000]),
        "One Two",
        "one\ttwo ",
        "one two three",
        "É",
        "é",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    texts = [
        *chain,
        *threshold_texts,
        *make_overlapping_texts(),
        *edge_cases,
        *[prose("copy", 30)] * 50,
    ]
    texts = dict(
        zip(random.Random(1).sample(range(-500, 500), len(texts)), texts, strict=True)
    )

    expected = cluster_by_brute_force(texts)
    assert collect_sorted_rows(
        group_near_duplicates(documents(spark, texts.items()))
    ) == [
        (
            doc_id,
            len(shingles(texts[doc_id])),
            expected[doc_id],
            expected[doc_id] == doc_id,
        )
        for doc_id in sorted(texts)
    ]


def test_exact_search_alone_merges_all_near_duplicate_components(spark):
    texts = dict(enumerate(make_overlapping_texts()))
    docs = make_df(
        spark,
        "doc_id bigint, text string",
        [(500 - component, text) for component, text in texts.items()],
    )
    mappings = list(
        find_remaining_merges(
            docs.selectExpr("doc_id", "500 - doc_id AS component"), docs, Similarity()
        )
    )
    expected = {
        doc_id: min_id
        for doc_id, min_id in cluster_by_brute_force(texts).items()
        if doc_id != min_id
    }
    assert collect_sorted_rows(compose_mappings(mappings)) == sorted(expected.items())


def test_deduplication_keeps_one_unmodified_row_per_group(spark):
    text = prose(1, 100)
    rows = [
        (2, text),
        (2, text),
        (3, replace_words(text, [50])),
        (4, None),
        (5, None),
        (6, "a"),
        (6, "b"),
        (None, "no id"),
    ]
    docs = documents(spark, rows)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted_rows(deduplicated) == collect_sorted_rows(
        documents(spark, [(2, text), (4, None), (5, None), (6, "b")])
    )


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(documents(spark, [])).isEmpty()


def test_minhash_signature_uses_successive_circular_shifts():
    minhash = CirculantMinHash(bands=4, band_rows=3, universe_bits=10)
    hashes = np.random.default_rng(0).integers(2**64, size=300, dtype=np.uint64)
    initial_perm, circulant_perm = minhash.permutations()
    positions = initial_perm[hashes >> np.uint64(54)]
    assert minhash.signature(hashes).tolist() == [
        np.roll(circulant_perm, shift)[positions].min() for shift in range(1, 13)
    ]


def test_minhash_estimates_jaccard_similarity():
    minhash, estimates = CirculantMinHash(), []
    for seed in range(30):
        hashes = np.random.default_rng(seed).integers(2**64, size=400, dtype=np.uint64)
        estimates.append(
            np.mean(minhash.signature(hashes[:350]) == minhash.signature(hashes[50:]))
        )
    assert np.mean(estimates) == pytest.approx(0.75, abs=0.02)


def test_connected_components_on_shuffled_path_and_star_with_max_id_hub(spark):
    path = random.Random(2).sample(range(60), 60)
    edges = [tuple(sorted(pair)) for pair in zip(path, path[1:], strict=False)] + [
        (n, 999) for n in range(100, 130)
    ]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    mapping = connected_components(make_df(spark, "low bigint, high bigint", edges))
    assert dict(collect_sorted_rows(mapping)) == {
        node: min_id for node, min_id in expected.items() if node != min_id
    }


def test_id_filters_stay_exact_when_bitmap_is_saturated(spark, monkeypatch):
    monkeypatch.setattr(prefilter, "ID_BITMAP_BITS", 7)
    docs = documents(spark, [(n, "text") for n in [None, *range(300)]])
    selected = docs.filter("doc_id IS NULL OR doc_id % 3 = 0")
    assert collect_sorted_rows(
        prefilter.filter_by_ids(docs, selected)
    ) == collect_sorted_rows(selected)
    assert collect_sorted_rows(
        prefilter.exclude_by_ids(docs, selected)
    ) == collect_sorted_rows(docs.filter("doc_id % 3 != 0"))
