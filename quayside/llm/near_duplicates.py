"""Group exact and near duplicates using circulant MinHash, LSH banding, exact verification and connected components.

1. Compute each document's shingle set digest and LSH buckets in one pass over the texts.
2. Link documents with identical sets to the one with the lowest ID, which represents them in later steps.
3. Compare each bucket member with the bucket's lowest-ID member using full shingle sets. This is linear in the
   bucket size and resolves a near-duplicate group of any size.
4. Resolve buckets that still contain multiple groups exactly in ``crowded_buckets``.

Text is shuffled only for documents that share a bucket. Joins on a set, bucket or group are salted for keys
with too many rows for one task.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from quayside.llm.components import compose_mappings, connected_components, remap_nodes
from quayside.llm.crowded_buckets import find_remaining_merges
from quayside.llm.minhash import CirculantMinHash
from quayside.llm.prefilter import filter_by_ids, exclude_by_ids
from quayside.llm.shingles import Similarity
from quayside.llm.tables import (
    select_id_and_text,
    materialize_and_clean_up,
    unique_column_name,
)
from quayside.llm.tasks import (
    Batches,
    RaggedArray,
    map_batches,
    lengths_to_offsets,
    slice_batches,
)
from quayside.operators.lookup import HotKeys
from quayside.sources.scratch import materialize

SIMILARITY = Similarity()
MINHASH = CirculantMinHash()

_SLICE_BYTES = 3 * 2**20
_SKETCH_SCHEMA = "doc_id long, n_shingles long, digest binary, buckets array<long>"


def group_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = SIMILARITY,
    minhash: CirculantMinHash = MINHASH,
) -> DataFrame:
    """Assign each row to a duplicate group, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the lowest ID in a connected component of similar documents, and ``kept`` marks that document.
    Texts that are null or have no words match nothing. Texts are never truncated. Rows that share an ID count as one
    document and can match through any of their texts. Rows with a null ID are dropped. Empty input returns an
    empty DataFrame.
    """
    texts = select_id_and_text(docs).filter("doc_id IS NOT NULL")

    def compute_groups() -> DataFrame:
        sketches = materialize(
            map_batches(
                texts, partial(_compute_sketches, similarity, minhash), _SKETCH_SCHEMA
            )
        )
        mapping = _find_duplicate_groups(
            sketches.filter("n_shingles > 0"), texts, similarity
        )
        grouped = remap_nodes(
            sketches.selectExpr("doc_id", "n_shingles", "doc_id AS component_id"),
            "component_id",
            mapping,
        )
        return grouped.selectExpr(
            "doc_id", "n_shingles", "component_id", "doc_id = component_id AS kept"
        )

    return materialize_and_clean_up(docs.sparkSession, compute_groups)


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = SIMILARITY,
    minhash: CirculantMinHash = MINHASH,
) -> DataFrame:
    """Return the lowest-ID row of each duplicate group unchanged, breaking ties by descending text."""
    groups = group_near_duplicates(docs, similarity, minhash)
    canonical_docs = exclude_by_ids(
        docs.filter(F.col("doc_id").isNotNull()), groups.filter("NOT kept")
    )
    if groups.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return canonical_docs
    rank_col = unique_column_name(docs, "rank")
    id_window = Window.partitionBy("doc_id").orderBy(
        F.desc_nulls_last("text"), F.to_json(F.struct("*"))
    )
    return (
        canonical_docs.withColumn(rank_col, F.row_number().over(id_window))
        .filter(F.col(rank_col) == 1)
        .drop(rank_col)
    )


def _find_duplicate_groups(
    sketches: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return a mapping from document IDs to the lowest ID in their duplicate group."""
    distinct_sets = materialize(
        sketches.groupBy("digest").agg(
            F.min("doc_id").alias("low"),
            F.count("*").alias("copies"),
            F.first("buckets").alias("buckets"),
        )
    )
    digests = sketches.selectExpr("digest", "doc_id AS high")
    duplicate_sets = distinct_sets.filter("copies > 1").select("digest", "low")
    exact_pairs = HotKeys(distinct_sets, ["digest"], size="copies").join(
        digests, duplicate_sets, ["digest"], "inner", spread_by=["high"]
    )

    bucket_entries = distinct_sets.selectExpr(
        "explode(buckets) AS bucket", "low AS doc_id"
    )
    buckets = bucket_entries.groupBy("bucket").agg(
        F.min("doc_id").alias("low"), F.count("*").alias("bucket_size")
    )
    shared_buckets = materialize(buckets.filter("bucket_size > 1"))
    hot_buckets, hot_representatives = (
        HotKeys(shared_buckets, [key], size="bucket_size") for key in ("bucket", "low")
    )
    members = materialize(
        hot_buckets.join(
            bucket_entries, shared_buckets, ["bucket"], "inner", spread_by=["doc_id"]
        )
    )
    member_texts = materialize(filter_by_ids(texts, members).distinct())

    # A document has at most one row per band, so one shuffle on its ID serves both the distinct and the join.
    candidate_pairs = (
        members.filter("low < doc_id")
        .selectExpr("low", "doc_id AS high")
        .repartition("high")
        .distinct()
    )
    verified_pairs = similarity.confirm(
        candidate_pairs, member_texts, hot_representatives
    )
    mapping = connected_components(
        exact_pairs.filter("low < high").select("low", "high").union(verified_pairs)
    )
    unresolved = _find_unresolved_members(members, mapping, hot_buckets)
    return compose_mappings(
        [mapping, *find_remaining_merges(unresolved, member_texts, similarity)]
    )


def _find_unresolved_members(
    members: DataFrame, mapping: DataFrame, hot_buckets: HotKeys
) -> DataFrame:
    """Return ``(doc_id, component)`` for members of buckets containing a pair not yet compared or connected."""
    candidates = members.filter("bucket_size > 2").selectExpr(
        "bucket", "doc_id", "doc_id AS component"
    )
    labelled = materialize(remap_nodes(candidates, "component", mapping))
    mixed_buckets = (
        labelled.groupBy("bucket")
        .agg(F.expr("min(component) < max(component) AS is_mixed"))
        .filter("is_mixed")
    )
    unresolved = hot_buckets.join(
        labelled,
        materialize(mixed_buckets),
        ["bucket"],
        "left_semi",
        spread_by=["doc_id"],
    )
    return unresolved.groupBy("doc_id").agg(F.min("component").alias("component"))


def _compute_sketches(
    similarity: Similarity, minhash: CirculantMinHash, batches: Batches
) -> Batches:
    for batch in slice_batches(batches, size=_SLICE_BYTES):
        shingle_sets = list(similarity.hashed_sets(batch["text"]))
        buckets = [minhash.buckets(hashes) for hashes in shingle_sets]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": [len(hashes) for hashes in shingle_sets],
                "digest": [
                    xxh3_128_digest(hashes.tobytes()) for hashes in shingle_sets
                ],
                "buckets": RaggedArray(
                    np.concatenate(buckets),
                    lengths_to_offsets([len(keys) for keys in buckets]),
                ).as_lists(),
            }
        )
