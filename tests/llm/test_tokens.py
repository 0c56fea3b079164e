"""Tests for the tokenizer fast path, sequence packing and compressed token files."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm import token_files, tokens
from quayside.llm.grammar import Grammar, compress
from quayside.llm.packing import assemble_sequences, pack_documents
from quayside.llm.tasks import slice_batches
from tests.builders import generate_all_strings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    unpack_token_ids,
    documents,
    prose,
    encode_text,
    tokenizer,
)

ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *((20 + n, prose(n, 5 + 9 * n)) for n in range(12)),
    (-5, prose("long", 20_000)),
    (None, "no id"),
    (50, "twice"),
    (50, "twice"),
    (50, "same id"),
]


def encode_texts(encoder: tokens.Encoder, texts: list[str]) -> list[list[int]]:
    return encoder.encode(pa.array(["skipped", *texts])[1:]).as_lists().to_pylist()


def test_word_level_encoding_matches_full_text_encoding(monkeypatch):
    monkeypatch.setattr(tokens, "MEMO_BYTES", 2000)
    encoder = tokens.Encoder(tokenizer().to_str())
    texts = generate_all_strings(
        ["a", "s", " ", "\n", ".", "'", "é", "\xa0", "1", "<|endoftext|>"], 4
    )
    texts += [prose(1, 3000, "east"), " ".join(map(chr, range(0x800)))]
    for batch in (texts[::2], [""], texts[1::2]):
        assert encode_texts(encoder, batch) == [encode_text(text) for text in batch]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    word_tokenizer = tokenizer("word_bpe_49k.json")
    texts = ["Two  Words, twice", ""]
    expected = [
        [*word_tokenizer.encode(text, add_special_tokens=False).ids, 7]
        for text in texts
    ]
    assert (
        encode_texts(tokens.Encoder(word_tokenizer.to_str(), end_id=7), texts)
        == expected
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 30), min_size=1), st.integers(1, 40))
def test_slice_batches_yields_each_row_exactly_once(lengths, size):
    texts = ["x" * length for length in lengths]
    slices = [
        batch["text"].to_pylist()
        for batch in slice_batches([pa.record_batch({"text": texts})], size=size)
    ]
    assert all(slices) and sum(slices, []) == texts


@pytest.mark.parametrize("length", [1, 64, 1000])
def test_packing_covers_each_token_exactly_once_without_gaps(spark, length):
    rows = ROWS if length > 1 else ROWS[:12]
    packed = pack_documents(documents(spark, rows), length)
    chunks = sorted(
        packed.collect(), key=lambda chunk: (chunk.sequence_id, chunk.offset)
    )

    position, rebuilt = 0, []
    for chunk in chunks:
        assert (chunk.sequence_id, chunk.offset) == divmod(
            position, length
        ) and chunk.offset + chunk.length <= length
        if chunk.start == 0:
            rebuilt.append((chunk.doc_id, chunk.doc_tokens, []))
        assert chunk.start == len(rebuilt[-1][2])
        rebuilt[-1][2].extend(unpack_token_ids(chunk.ids))
        position += chunk.length
    expected = ((doc_id, len(ids := encode_text(text)), *ids) for doc_id, text in rows)
    assert Counter((doc_id, size, *ids) for doc_id, size, ids in rebuilt) == Counter(
        expected
    )


@pytest.mark.parametrize(("words", "last_size"), [(10, 8), (11, 4)])
def test_last_sequence_is_padded_unless_length_is_power_of_two(spark, words, last_size):
    text = " a" * words
    first, last = sorted(
        assemble_sequences(
            pack_documents(documents(spark, [(1, text)]), 8), 8, pad_id=9
        ).collect()
    )
    assert (
        unpack_token_ids(first.ids + last.ids)
        == (encode_text(text) + [9] * 8)[: 8 + last_size]
    )
    assert [tuple(record) for record in last.boundaries] == [(0, words - 7, 1, 8)]


def assert_round_trip(ids: list[int] | np.ndarray, **options) -> Grammar:
    grammar = Grammar.from_bytes(
        compress(np.array(ids, np.uint32), **options).to_bytes()
    )
    assert grammar.decode(0, len(ids)).tolist() == list(ids)
    return grammar


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 2, 70_000]), min_size=1, max_size=60),
    st.integers(1, 90),
    st.data(),
)
def test_grammar_decodes_any_range_to_original_ids(pattern, repeats, data):
    ids = pattern * repeats
    start = data.draw(st.integers(0, len(ids)))
    stop = data.draw(st.integers(start, len(ids)))
    assert assert_round_trip(ids).decode(start, stop).tolist() == ids[start:stop]


def test_grammar_replaces_most_frequent_pair_first_and_compresses_repeats():
    grammar = assert_round_trip([5, 6, 1] * 9 + [5, 6, 2] * 6, max_rules=1)
    assert (
        grammar.terminals[grammar.rules].tolist() == [5, 6]
        and len(grammar.symbols) == 30
    )
    assert len(assert_round_trip([3] * 10_000).symbols) < 20
    assert (
        len(assert_round_trip(random.Random(1).choices(range(500), k=300) * 50).symbols)
        < 300
    )


def test_grammar_decodes_across_seek_points_with_alphabet_over_16_bits():
    ids = np.concatenate([np.arange(70_000), np.tile([69_998, 69_999, 4], 50)])
    grammar = assert_round_trip(ids)
    assert (
        len(grammar.lengths)
        and grammar.decode(1000, 70_100).tolist() == ids[1000:70_100].tolist()
    )


def test_token_files_round_trip_in_order_and_support_range_reads(spark, tmp_path):
    path = str(tmp_path / "tokens")
    token_files.write_token_files(documents(spark, ROWS), path, shard_text_bytes=400)
    stored = sorted(
        token_files.read_documents(spark, path).collect(), key=lambda row: row.start
    )
    all_tokens = [token for row in stored for token in unpack_token_ids(row.ids)]

    assert [row.doc_id for row in stored] == [
        None,
        *sorted(doc_id for doc_id, _ in ROWS if doc_id is not None),
    ]
    assert [row.start for row in stored] == [
        0,
        *np.cumsum([row.n_tokens for row in stored[:-1]]),
    ]
    assert Counter(
        (row.doc_id, *unpack_token_ids(row.ids)) for row in stored
    ) == Counter((n, *encode_text(t)) for n, t in ROWS)

    docs_in_range = sorted(
        token_files.read_documents(spark, path, (-5, 22)).collect(),
        key=lambda row: row.start,
    )
    assert docs_in_range == [row for row in stored[1:] if row.doc_id <= 22]
    start = len(all_tokens) - 1500
    stop = len(all_tokens) - 3
    chunks = sorted(token_files.read_token_range(spark, path, start, stop).collect())
    assert (
        len(chunks) > 1
        and [token for chunk in chunks for token in unpack_token_ids(chunk.ids)]
        == all_tokens[start:stop]
    )


def test_empty_input_produces_readable_token_files_and_no_packed_rows(spark, tmp_path):
    token_files.write_token_files(documents(spark, []), str(tmp_path / "tokens"))
    assert token_files.read_documents(spark, str(tmp_path / "tokens")).isEmpty()
    assert pack_documents(documents(spark, [])).isEmpty()
