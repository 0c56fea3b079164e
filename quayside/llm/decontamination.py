"""Benchmark contamination detection in training documents using spaced seeds (Ma, Tromp and Li, 2002).

A seed is the hash of the words at a mask's ``#`` positions; its dots are wildcards. Document seeds are joined
to benchmark seeds, and the words around each hit are compared position by position.

A bounded-size Bloom filter of the benchmark seeds removes nearly all document seeds before the join.
It is only an optimization: the join determines the result for a benchmark of any size. The benchmark is broadcast
if its measured size is small; otherwise, seeds of passages shared by very many documents are salted to avoid skew.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.sql_text import bind
from quayside.llm.prefilter import build_bitmap_words, exclude_by_ids
from quayside.llm.tables import select_id_and_text
from quayside.llm.tasks import Batches, RaggedArray, map_batches, slice_batches
from quayside.llm.words import hash_words, masked_hashes, plain_words
from quayside.operators.lookup import Lookup
from quayside.sources.scratch import materialize

# The Bloom filter uses 256 to 512 bits per benchmark seed, capped at 16 MB.
MAX_BITMAP_BITS = 27

_SLICE_BYTES = 3 * 2**20
_HITS_PER_BATCH = 2**15


@dataclass(frozen=True)
class OverlapRule:
    """A document overlaps an item if some run of ``window`` aligned words has at most ``substitutions`` mismatches.

    Case, punctuation and whitespace are ignored. Positions outside either text count as mismatches, but an item
    too short to reach the threshold matches if it appears in full. Items shorter than every mask never match.
    The default masks cover every placement of two mismatches in thirteen words, so they give no false negatives.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("#######", "###.#.###", "###.#....###")

    def __post_init__(self) -> None:
        if not 0 <= self.substitutions < self.window <= 31 or any(
            len(mask) > self.window for mask in self.masks
        ):
            raise ValueError(
                "the window must be at most 31 words and longer than the substitutions; masks must fit it"
            )


RULE = OverlapRule()


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = RULE
) -> DataFrame:
    """Return one row per overlapping pair of document and ``benchmark(item_id, text)`` item.

    ``first_word`` and ``last_word`` (0-based) span the verified seeds in the document, and ``equal_words`` is
    the best window's match count. Null and empty texts never match, and long texts are not truncated. On either
    side, rows with the same ID, including null, are grouped together. Returns no rows if either input is empty.
    """
    min_matches = F.least("n_words", F.lit(rule.window - rule.substitutions)).alias(
        "needed"
    )
    item_seeds = _extract_seeds(benchmark, "item_id", rule, None).withColumnRenamed(
        "context", "item_context"
    )
    item_lookup = Lookup(
        item_seeds.select("item_id", "seed", "item_context", min_matches).distinct(),
        ["seed"],
    )
    doc_seeds = _extract_seeds(
        docs,
        "doc_id",
        rule,
        docs.sparkSession.sparkContext.broadcast(_build_bloom_filter(item_lookup.rows)),
    )
    # A salted join reads its large side twice, so materialize the seeds to scan the texts only once.
    doc_seeds = doc_seeds if item_lookup.is_small else materialize(doc_seeds)

    match_flags = (
        "zip_with(context, item_context, (own, other) -> IF(own = other, 1L, 0L))"
    )
    max_window_matches = bind(
        f"aggregate({match_flags}, 0L, (bits, bit) -> bits * 2 + bit)",
        "equal",
        f"""array_max(transform(sequence(0, size(context) - {rule.window}),
            shift -> bit_count(shiftright(equal, shift) & {2**rule.window - 1})))""",
    )
    hits = item_lookup.join(
        doc_seeds, "inner", spread_by=["doc_id", "first_word"]
    ).selectExpr(
        "doc_id",
        "item_id",
        "first_word",
        "last_word",
        "needed",
        f"{max_window_matches} AS equal_words",
    )
    return (
        hits.filter("equal_words >= needed")
        .groupBy("doc_id", "item_id")
        .agg(
            F.min("first_word").alias("first_word"),
            F.max("last_word").alias("last_word"),
            F.max("equal_words").alias("equal_words"),
        )
    )


def mark_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = RULE
) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag, and the count and minimum ID of its overlapping items."""
    overlap_stats = (
        find_overlaps(docs, benchmark, rule)
        .groupBy(F.col("doc_id").alias("found_id"))
        .agg(F.count("*").alias("n_items"), F.min("item_id").alias("first_item_id"))
    )
    ids = select_id_and_text(docs).select("doc_id")
    return ids.join(
        materialize(overlap_stats), F.expr("doc_id <=> found_id"), "left"
    ).selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0L) AS n_items",
        "first_item_id",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = RULE
) -> DataFrame:
    """Drop documents that overlap any benchmark item, leaving the other rows unchanged."""
    # Item identity is irrelevant here, so use a constant ID to join a passage shared by many items only once.
    return exclude_by_ids(
        docs, find_overlaps(docs, benchmark.withColumn("item_id", F.lit(0)), rule)
    )


def _extract_seeds(
    df: DataFrame,
    id_column: str,
    rule: OverlapRule,
    bitmap: Broadcast[np.ndarray] | None,
) -> DataFrame:
    """Return the seeds that pass the optional Bloom filter, with the null-padded words of all enclosing windows."""
    schema = f"{id_column} long, seed long, first_word long, last_word long, n_words long, context array<int>"
    return map_batches(
        select_id_and_text(df, id_column),
        partial(_extract_seed_batches, rule, bitmap),
        schema,
    )


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    """Build a Bloom filter in which each seed sets two bits, indexed by its two highest bit fields."""
    index_bits = min(seeds.count().bit_length() + 8, MAX_BITMAP_BITS)
    probes = (
        F.shiftrightunsigned(F.shiftleft("seed", shift), 64 - index_bits)
        for shift in (0, index_bits)
    )
    words = build_bitmap_words(seeds, F.explode(F.array(*probes))).toArrow()
    bitmap = np.zeros(2**index_bits // 64, "<i8")
    bitmap[words["word_no"].to_numpy()] = words["word"].to_numpy()
    return bitmap.view(np.uint8)


def _probe_bloom_filter(seeds: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    index_bits = (8 * len(bitmap)).bit_length() - 1

    def is_set(hashes: np.ndarray) -> np.ndarray:
        bit_positions = (hashes >> np.uint64(64 - index_bits)).view(np.int64)
        return (
            bitmap.take(bit_positions >> 3) >> (bit_positions.astype(np.uint8) & 7) & 1
        ).view(bool)

    positions = np.flatnonzero(is_set(seeds))
    return positions[is_set(seeds[positions] << np.uint64(index_bits))]


def _extract_seed_batches(
    rule: OverlapRule, bitmap: Broadcast[np.ndarray] | None, batches: Batches
) -> Batches:
    for batch in slice_batches(batches, size=_SLICE_BYTES):
        words = hash_words(batch["text"], plain_words)
        for mask in rule.masks:
            seeds = masked_hashes(words.values, mask)
            positions = (
                np.arange(len(seeds))
                if bitmap is None
                else _probe_bloom_filter(seeds, bitmap.value)
            )
            for start in range(0, len(positions), _HITS_PER_BATCH):
                yield _build_seed_batch(
                    batch,
                    words,
                    seeds,
                    positions[start : start + _HITS_PER_BATCH],
                    len(mask),
                    rule.window,
                )


def _build_seed_batch(
    batch: pa.RecordBatch,
    words: RaggedArray,
    seeds: np.ndarray,
    places: np.ndarray,
    span: int,
    window: int,
) -> pa.RecordBatch:
    row_indices = np.searchsorted(words.offsets, places, side="right") - 1
    within_text = places + span <= words.offsets[row_indices + 1]
    row_indices = row_indices[within_text]
    places = places[within_text]
    text_starts = words.offsets[row_indices]
    text_ends = words.offsets[row_indices + 1]

    context_indices = places[:, None] + np.arange(span - window, window)
    out_of_bounds = (context_indices < text_starts[:, None]) | (
        context_indices >= text_ends[:, None]
    )
    context = pa.array(
        words.values.take(context_indices.ravel(), mode="clip").astype(np.int32),
        mask=out_of_bounds.ravel(),
    )
    return pa.record_batch(
        {
            batch.schema.names[0]: batch[0].take(row_indices),
            "seed": seeds[places].view(np.int64),
            "first_word": places - text_starts,
            "last_word": places - text_starts + span - 1,
            "n_words": text_ends - text_starts,
            "context": pa.ListArray.from_arrays(
                np.arange(len(places) + 1, dtype=np.int32) * context_indices.shape[1],
                context,
            ),
        }
    )
