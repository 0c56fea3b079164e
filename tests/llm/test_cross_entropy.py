import math
import random
from collections import Counter
from itertools import compress, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm import varints
from quayside.llm.cross_entropy import _NgramOccurrences, score_documents
from quayside.llm.tasks import RaggedArray, lengths_to_offsets
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose
from tests.support import collect_sorted_rows


def compute_reference_loss(
    doc_tokens: list[str],
    train_docs: list[list[str]],
    vocab_size: int,
    prior_weight: float,
    scale: float,
) -> float:
    unigram_counts = Counter(word for tokens in train_docs for word in tokens)
    bigram_counts = Counter(
        bigram for tokens in train_docs for bigram in pairwise(["<end>", *tokens])
    )
    bits, total_tokens = 0.0, unigram_counts.total()
    for prev_word, word in pairwise(["<end>", *doc_tokens]):
        prior = (scale * unigram_counts[word] + 1) / (scale * total_tokens + vocab_size)
        bits -= math.log2(
            (scale * bigram_counts[prev_word, word] + prior_weight * prior)
            / (scale * unigram_counts[prev_word] + prior_weight)
        )
    return bits / len(doc_tokens)


def test_losses_match_reference_implementation(spark):
    rng, vocabulary = random.Random(1), list("abcde")
    texts = [
        " ".join(
            rng.choices("abcdefg", [30, 25, 20, 15, 10, 2, 1], k=rng.randrange(60))
        )
        for _ in range(30)
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, "a b"), (40, None), (41, "once")]
    words = [(text or "").split() for _, text in rows]
    tokens = [
        [word if word in vocabulary else "<unk>" for word in doc_words] + ["<end>"]
        for doc_words in words
    ]
    is_target = [doc_id is not None and doc_id % 3 == 0 for doc_id, _ in rows]

    target_fraction = sum(map(len, compress(tokens, is_target))) / sum(map(len, tokens))
    expected = []
    for i, doc_tokens in enumerate(tokens):
        train_indices = [j for j in range(len(rows)) if j != i]
        target_loss = compute_reference_loss(
            doc_tokens, [tokens[j] for j in train_indices if is_target[j]], 7, 5.0, 1
        )
        background_loss = compute_reference_loss(
            doc_tokens, [tokens[j] for j in train_indices], 7, 5.0, target_fraction
        )
        expected.append(
            (
                rows[i][0],
                len(doc_tokens),
                target_loss,
                background_loss,
                background_loss - target_loss,
            )
        )

    docs_df = documents(spark, rows)
    examples_df = docs_df.filter("doc_id % 3 = 0")
    scored_df = score_documents(
        docs_df, examples_df, vocabulary_size=5, prior_weight=5.0, block_text_bytes=200
    )
    expected_sorted = sorted(expected, key=lambda row: -1 if row[0] is None else row[0])
    assert collect_sorted_rows(scored_df) == [
        pytest.approx(row) for row in expected_sorted
    ]


def test_large_vocabulary_counts_each_repeated_word_separately(spark):
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(70_000)]
    shuffled = rng.sample(vocabulary, len(vocabulary))
    words = [
        vocabulary[:40_000],
        vocabulary[40_000:],
        shuffled,
        vocabulary[:500],
        ["once"],
        [],
    ]
    tokens = [
        ["<unk>" if word == "once" else word for word in doc_words] + ["<end>"]
        for doc_words in words
    ]

    target_fraction = len(tokens[0]) / sum(map(len, tokens))
    expected = []
    for i, doc_tokens in enumerate(tokens):
        target_loss = compute_reference_loss(
            doc_tokens, tokens[:1] if i else [], 70_002, 1000.0, 1
        )
        background_loss = compute_reference_loss(
            doc_tokens, tokens[:i] + tokens[i + 1 :], 70_002, 1000.0, target_fraction
        )
        expected.append(
            (
                i,
                len(doc_tokens),
                target_loss,
                background_loss,
                background_loss - target_loss,
            )
        )

    docs_df = documents(spark, list(enumerate(map(" ".join, words))))
    scored_df = score_documents(
        docs_df, docs_df.filter("doc_id = 0"), block_text_bytes=100_000
    )
    assert collect_sorted_rows(scored_df) == [pytest.approx(row) for row in expected]


def test_counts_large_bigram_ids_without_overflow():
    occurrences = _NgramOccurrences.of(
        np.array([2**62, 2**62, 5, 2**62, 5]), np.array([2, 1, 1, 1])
    )
    assert occurrences.distinct.tolist() == [5, 2**62]
    assert (occurrences.gram.tolist(), occurrences.own.tolist()) == (
        [1, 1, 0, 1, 0],
        [2, 2, 1, 1, 1],
    )


def test_blank_documents_are_scored_on_end_token_only(spark):
    docs_df = documents(spark, [(1, None), (2, " ")])
    assert collect_sorted_rows(score_documents(docs_df, docs_df.limit(0))) == [
        (1, 1, 1.0, 1.0, 0.0),
        (2, 1, 1.0, 1.0, 0.0),
    ]


def test_unlabelled_in_domain_documents_score_above_out_of_domain_documents(spark):
    rows = [(n, prose(n, 200, "south" if n < 40 else "north")) for n in range(80)]
    docs_df = documents(
        spark, [*rows, *enumerate([*EDGE_CASE_TEXTS, prose(1, 30_000, "east")], 100)]
    )
    scores = dict(
        collect_sorted_rows(
            score_documents(docs_df, docs_df.filter("doc_id < 20")), "doc_id", "score"
        )
    )
    assert min(scores[n] for n in range(20, 40)) > max(scores[n] for n in range(40, 80))
    assert len(scores) == 90 and all(map(math.isfinite, scores.values()))


def test_no_examples_give_uniform_models_and_empty_corpus_gives_no_rows(spark):
    empty_df = documents(spark, [])
    assert collect_sorted_rows(
        score_documents(documents(spark, [(1, "a b, a b")]), empty_df)
    ) == [(1, 6, 2.0, 2.0, 0.0)]
    assert score_documents(empty_df, empty_df).isEmpty()


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.integers(0, 2**55), min_size=1, max_size=9).map(sorted),
        min_size=2,
        max_size=9,
    )
)
def test_varint_encoding_round_trips(rows):
    ragged = RaggedArray(
        np.array(sum(rows, [])), lengths_to_offsets([len(row) for row in rows])
    )
    assert (
        varints.decode_varints(varints.encode_varints(ragged)[1:])
        .as_lists()
        .to_pylist()
        == rows[1:]
    )
    assert (
        varints.decode_delta_varints(varints.encode_delta_varints(ragged)[1:])
        .as_lists()
        .to_pylist()
        == rows[1:]
    )
