"""Word shingling and exact Jaccard similarity verification."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from quayside.llm.tasks import Batches, map_batches
from quayside.llm.words import hash_words, masked_hashes
from quayside.operators.lookup import HotKeys
from quayside.schemas.columns import get_column_types, to_ddl


@dataclass(frozen=True)
class Similarity:
    """Match texts whose shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    Text is split on ASCII whitespace and only A-Z are lowercased. Shingles are the distinct n-grams of
    ``shingle_words`` words. A shorter text forms a single shingle, and a text with no words has none.
    """

    shingle_words: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError("shingle_words must be positive and percent from 1 to 100")

    def hashed_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the shingle set of each non-null text as sorted 64-bit hashes."""
        word_hashes = hash_words(texts, pc.ascii_lower)
        shingle_hashes = masked_hashes(word_hashes.values, "#" * self.shingle_words)
        for start, stop in pairwise(word_hashes.offsets.tolist()):
            if stop - start >= self.shingle_words:
                sorted_hashes = np.sort(
                    shingle_hashes[start : stop - self.shingle_words + 1]
                )
                yield sorted_hashes[
                    np.concatenate([[True], sorted_hashes[1:] != sorted_hashes[:-1]])
                ]
            elif stop > start:
                yield masked_hashes(
                    word_hashes.values[start:stop], "#" * (stop - start)
                )
            else:
                yield np.empty(0, np.uint64)

    def confirm(
        self, pairs: DataFrame, texts: DataFrame, hot_ids: HotKeys
    ) -> DataFrame:
        """Filter ``pairs(low, high, ...)`` by the exact Jaccard similarity of their ``texts(doc_id, text)``.

        Pairs involving ``hot_ids`` are spread across tasks to mitigate skew. Pairs usually share the low ID, so
        it is joined last to avoid shuffling its text once per pair.
        """
        with_high = hot_ids.join(
            pairs, texts.toDF("high", "high_text"), ["high"], "inner", spread_by=["low"]
        )
        with_both = hot_ids.join(
            with_high,
            texts.toDF("low", "low_text"),
            ["low"],
            "inner",
            spread_by=["high"],
        )
        text_pairs = with_both.select(*pairs.columns, "low_text", "high_text")
        return map_batches(text_pairs, self._alike, to_ddl(get_column_types(pairs)))

    def _alike(self, batches: Batches) -> Batches:
        get_shingles = lru_cache(maxsize=4)(self._exact_set)
        for batch in batches:
            mask = []
            for low_text, high_text in zip(
                batch["low_text"], batch["high_text"], strict=True
            ):
                low_set = get_shingles(low_text.as_py())
                high_set = get_shingles(high_text.as_py())
                overlap = len(low_set & high_set)
                mask.append(
                    overlap > 0
                    and 100 * overlap
                    >= self.percent * (len(low_set) + len(high_set) - overlap)
                )
            yield batch.drop_columns(["low_text", "high_text"]).filter(
                pa.array(mask, pa.bool_())
            )

    def _exact_set(self, text: str) -> set[tuple[bytes, ...]]:
        words = text.encode().lower().split()
        return set(
            zip(
                *(
                    words[shift:]
                    for shift in range(min(self.shingle_words, len(words)))
                ),
                strict=False,
            )
        )
