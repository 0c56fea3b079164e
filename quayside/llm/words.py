"""Text normalization and 64-bit hashing of words, n-grams and skip-grams."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from quayside.llm.tasks import RaggedArray, lengths_to_offsets

# Chinese and Japanese are written without spaces, so each character is treated as a word.
_CJK_CHAR_PATTERN = r"[\p{Han}\p{Hiragana}\p{Katakana}]"


def words_and_punctuation(texts: pa.Array) -> pa.Array:
    """Pad each run of punctuation and symbols with spaces so it becomes a separate word. Case is preserved."""
    return pc.replace_substring_regex(
        texts, rf"[^\pL\pM\pN]+|{_CJK_CHAR_PATTERN}", r" \0 "
    )


def plain_words(texts: pa.Array) -> pa.Array:
    """Apply NFKC normalization and case folding, and replace all but letters, marks and digits with spaces."""
    casefolded = pc.utf8_lower(pc.utf8_normalize(texts, "NFKC"))
    casefolded = pc.replace_substring(
        pc.replace_substring(casefolded, "ß", "ss"), "ς", "σ"
    )
    alphanumeric = pc.replace_substring_regex(casefolded, r"[^\pL\pM\pN]+", " ")
    return pc.replace_substring_regex(alphanumeric, _CJK_CHAR_PATTERN, r" \0 ")


def hash_words(
    texts: pa.Array, normalize: Callable[[pa.Array], pa.Array]
) -> RaggedArray:
    """Return the word hashes of each non-null text, splitting on ASCII whitespace after ``normalize``.

    Each distinct whitespace-delimited token is normalized and hashed only once.
    """
    tokens = pc.ascii_split_whitespace(texts)
    dict_encoded = pc.dictionary_encode(tokens.values)
    parts = pc.ascii_split_whitespace(normalize(dict_encoded.dictionary))
    is_word = pc.binary_length(parts.values).to_numpy() > 0
    words = (
        parts.values.filter(is_word).cast(pa.binary()).to_numpy(zero_copy_only=False)
    )
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    token_hashes = (
        RaggedArray(hashes, lengths_to_offsets(is_word)[parts.offsets])
        .as_lists()
        .take(dict_encoded.indices)
    )
    return RaggedArray(
        token_hashes.values.to_numpy(),
        token_hashes.offsets.to_numpy()[tokens.offsets].astype(np.int64),
    )


def masked_hashes(word_hashes: np.ndarray, mask: str) -> np.ndarray:
    """Hash the words at the mask's ``#`` positions in each sliding window. The high bits are best distributed."""
    hashes = np.zeros(max(len(word_hashes) - len(mask) + 1, 0), np.uint64)
    for offset, char in enumerate(mask):
        if char == "#":
            hashes += word_hashes[offset : offset + len(hashes)] * np.uint64(
                xxh3_64_intdigest(mask.encode(), offset) | 1
            )
    return hashes
