"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import string
from collections.abc import Iterator
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import CharDelimiterSplit

from quayside.llm.tasks import RaggedArray, to_ragged_bytes, lengths_to_offsets

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
END_ID = 0

# Memory budget per Python worker for caching the token ids of words.
MEMO_BYTES = 48 * 2**20

_WORDS_PER_CALL = 64


def _build_byte_mask(members: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(members))


_IS_LETTER = _build_byte_mask(string.ascii_letters.encode())
_IS_PUNCTUATION = _build_byte_mask(b"!\"#$%&'()*+,-./:;?")
# UTF-8 leading bytes that cannot start a whitespace character.
_STARTS_VISIBLE = ~_build_byte_mask(bytes([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]))

# A byte-level vocabulary maps printable bytes to themselves and all others to code points starting at U+0100.
_IS_PRINTABLE = _build_byte_mask(
    bytes([*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)])
)
_SPELLING = np.where(
    _IS_PRINTABLE, np.arange(256), 255 + np.cumsum(~_IS_PRINTABLE)
).astype("<u2")


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str | None, end_id: int
) -> Broadcast[Encoder]:
    """Broadcast an encoder. Only the driver reads the tokenizer file, by default from ``$TOKENIZER_DIR``."""
    path = (
        Path(tokenizer_file)
        if tokenizer_file
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    return spark.sparkContext.broadcast(
        Encoder(path.read_text(encoding="utf-8"), end_id)
    )


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, followed by ``end_id``.

    A byte-level tokenizer pre-tokenizes text into words and never merges across them. Texts are therefore split
    at guaranteed word boundaries, and each distinct word is tokenized once and cached. Other tokenizer types
    fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str, end_id: int = END_ID) -> None:
        config = json.loads(tokenizer_json)
        self._definition = tokenizer_json
        self._end_id = end_id
        self._works_by_words = _is_plain_byte_level(config)
        self._special = [token["content"] for token in config["added_tokens"]]
        # The empty word is a sentinel that is appended to every text and maps to end_id.
        self._words = pa.array([""])
        self._ids = pa.array([[end_id]], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the uint32 token ids of each text. Texts must be non-null."""
        if not self._works_by_words:
            rows = [
                np.array([*self._tokenize(text.as_py()), self._end_id], "<u4")
                for text in texts
            ]
            return RaggedArray(
                np.concatenate(rows), lengths_to_offsets([len(row) for row in rows])
            )

        dict_encoded = pc.dictionary_encode(self._cut(texts))
        ids = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        is_end = dict_encoded.indices.to_numpy() == dict_encoded.indices[-1].as_py()
        ends = ids.offsets.to_numpy()[np.flatnonzero(is_end) + 1]
        return RaggedArray(
            ids.values.to_numpy().astype("<u4", copy=False), np.concatenate([[0], ends])
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up the token ids of distinct words, tokenizing and caching any cache misses."""
        input_indices = pc.index_in(self._words, value_set=words)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices.drop_null()] = pc.indices_nonzero(
            input_indices.is_valid()
        )
        miss_indices = np.flatnonzero(cache_indices < 0)
        cache_indices[miss_indices] = len(self._words) + np.arange(len(miss_indices))
        self._words = pa.concat_arrays([self._words, words.take(miss_indices)])
        self._ids = pa.concat_arrays(
            [self._ids, self._ids_of_words(words.take(miss_indices))]
        )

        ids = self._ids.take(cache_indices)
        # Evict the newest entries first, since words seen early tend to be the most frequent.
        while (
            len(self._words) > 1 and self._words.nbytes + self._ids.nbytes > MEMO_BYTES
        ):
            num_retained = len(self._words) * 7 // 8
            self._words, self._ids = (
                self._words[:num_retained],
                self._ids[:num_retained],
            )
        return ids

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _merger(self) -> Tokenizer:
        word_tokenizer = Tokenizer(self._tokenizer.model)
        word_tokenizer.pre_tokenizer = CharDelimiterSplit(" ")
        return word_tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """The byte length of each token's text, indexed by token id."""
        vocabulary = self._tokenizer.get_vocab()
        byte_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        byte_lengths[list(vocabulary.values())] = [
            len(token.encode() if token in self._special else token)
            for token in vocabulary
        ]
        return byte_lengths

    def _tokenize(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _cut(self, texts: pa.Array) -> pa.Array:
        """Split texts into words, with an empty sentinel after each text. The result shares the input buffer."""
        data, offsets = to_ragged_bytes(texts)
        starts, ends = offsets[:-1], offsets[1:]
        is_start = _find_word_starts(data, starts[ends > starts], ends[ends > starts])
        for token in self._special:
            for row_index in np.flatnonzero(pc.match_substring(texts, token)):
                is_start[starts[row_index] + 1 : ends[row_index]] = False
        split_points = np.append(np.flatnonzero(is_start), len(data)).astype(np.int32)
        word_offsets = np.insert(
            split_points, np.searchsorted(split_points, ends), ends
        )
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        return pa.Array.from_buffers(pa.string(), len(word_offsets) - 1, buffers)

    def _ids_of_words(self, words: pa.Array) -> pa.Array:
        is_alpha = pc.match_substring_regex(words, r"^ ?\pL+$")
        non_alpha_ids = map(
            self._tokenize, words.filter(pc.invert(is_alpha)).to_pylist()
        )
        ids = np.fromiter(
            chain(*self._merge_plain(words.filter(is_alpha)), *non_alpha_ids), np.uint32
        )
        order = pc.sort_indices(pc.invert(is_alpha))
        offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]),
            lengths_to_offsets(pc.binary_length(words).take(order)),
        )
        return RaggedArray(ids, offsets).as_lists().take(pc.sort_indices(order))

    def _merge_plain(self, words: pa.Array) -> Iterator[list[int]]:
        """Encode alphabetic words (optional leading space) directly with the model, as they need no splitting."""
        data, offsets = to_ragged_bytes(words)
        mapped_text = (
            np.insert(_SPELLING.take(data), offsets[1:], ord(" "))
            .tobytes()
            .decode("utf-16-le")
        )
        batch_starts = (offsets + np.arange(len(offsets)))[:-1:_WORDS_PER_CALL]
        for start, stop in pairwise([*batch_starts, len(mapped_text)]):
            yield self._merger.encode_batch_fast([mapped_text[start:stop]])[0].ids


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    alters_text = config["normalizer"] or pre_tokenizer.get("add_prefix_space")
    uses_markers = (
        model.get("continuing_subword_prefix")
        or model.get("end_of_word_suffix")
        or model.get("unk_token")
    )
    strips_spaces = any(
        token["lstrip"] or token["rstrip"] for token in config["added_tokens"]
    )
    splits_words = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    return splits_words and not (alters_text or uses_markers or strips_spaces)


def _find_word_starts(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a per-byte mask of guaranteed word starts in concatenated non-empty texts.

    The tokenizer always splits before a space followed by non-whitespace, between a letter and punctuation,
    and after a single newline between punctuation and a letter.
    """
    is_start = np.zeros(len(data), bool)
    candidates = np.flatnonzero(data[1:-1] < ord("A")) + 1
    prev_byte = data.take(candidates - 1)
    byte = data.take(candidates)
    next_byte = data.take(candidates + 1)
    is_start[candidates] = np.where(
        byte == ord(" "),
        _STARTS_VISIBLE.take(next_byte),
        _IS_PUNCTUATION.take(byte) & _IS_LETTER.take(prev_byte),
    )
    newlines = np.flatnonzero(byte == ord("\n"))
    is_start[candidates[newlines] + 1] |= (
        _IS_PUNCTUATION[prev_byte[newlines]] & _IS_LETTER[next_byte[newlines]]
    )
    # Reset the last byte of each text, since its lookahead crossed into the next text.
    is_start[ends - 1] = False
    is_start[starts] = True
    return is_start
