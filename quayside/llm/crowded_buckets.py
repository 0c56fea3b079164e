"""Exact set-similarity join for MinHash buckets whose members are not all similar.

Documents that share a long passage hash to the same buckets, where an all-pairs comparison would take quadratic
time. Prefix and positional filtering (Xiao, Wang, Lin and Yu, 2008) prune most pairs with no false negatives.
With each set sorted rarest shingle first, two similar sets must share a shingle in their prefixes, and the number
of shingles remaining in each set from that position bounds their overlap.

The remaining pairs are compared in passes, with more candidates per shingle in each pass. Documents in the same
component are never compared, so a document that has merged into its cluster is skipped in all later passes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.components import (
    connected_components,
    remap_skewed_nodes,
    find_hot_nodes,
)
from quayside.llm.shingles import Similarity
from quayside.llm.tasks import (
    Batches,
    RaggedArray,
    map_batches,
    lengths_to_offsets,
    slice_batches,
)
from quayside.operators.lookup import HotKeys
from quayside.sources.scratch import materialize

_PARTNER_GROWTH = 16
_SHINGLE_SET_SCHEMA = "doc_id long, component long, variant long, shingles array<long>"


def find_remaining_merges(
    members: DataFrame, texts: DataFrame, similarity: Similarity
) -> Iterator[DataFrame]:
    """Yield the per-pass remappings that merge the components of all similar ``members(doc_id, component)``."""
    member_texts = members.join(texts, "doc_id").select(
        "doc_id", "component", F.xxhash64("text").alias("variant"), "text"
    )
    shingle_sets = materialize(
        map_batches(
            member_texts, partial(_with_shingle_sets, similarity), _SHINGLE_SET_SCHEMA
        )
    )
    doc_shingles = shingle_sets.selectExpr(
        "doc_id",
        "component",
        "variant",
        "size(shingles) AS size",
        "explode(shingles) AS shingle",
    )
    shared_shingles = materialize(
        doc_shingles.groupBy("shingle").count().filter("count > 1")
    )
    hot_keys = HotKeys(shared_shingles, ["shingle"], size="count")

    range_start = 0
    postings = _build_postings(
        _build_prefixes(doc_shingles, shared_shingles, hot_keys, similarity.percent),
        hot_keys,
    )
    while not (
        probes := postings.filter(
            f"component != anchor AND list_length > {range_start}"
        )
    ).isEmpty():
        range_end = max(range_start, 1) * _PARTNER_GROWTH
        pairs = _find_candidate_pairs(
            probes,
            postings.filter(f"turn >= {range_start} AND turn < {range_end}"),
            hot_keys,
        )
        similar_pairs = similarity.confirm(
            pairs, texts, find_hot_nodes(pairs, ["low", "high"])
        )
        merges = connected_components(
            similar_pairs.selectExpr("one AS low", "other AS high").distinct()
        )
        range_start = range_end
        postings = postings.filter(f"list_length > {range_end}")
        if not merges.isEmpty():
            yield merges
            postings = materialize(
                remap_skewed_nodes(postings, ["component", "anchor"], merges)
            )


def _find_candidate_pairs(
    probes: DataFrame, partners: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Return pairs ``(low, high)`` from different components ``(one, other)`` that pass both filters on a shingle."""
    partner_structs = partners.selectExpr(
        "shingle", "struct(doc_id, component, size, largest_partner) AS partner"
    )
    joined = hot_keys.join(
        probes, partner_structs, ["shingle"], "inner", spread_by=["doc_id"]
    )
    size_filter = "size <= partner.largest_partner AND partner.size <= largest_partner"
    pairs = joined.filter(
        f"component != partner.component AND {size_filter}"
    ).selectExpr(
        "least(doc_id, partner.doc_id) AS low",
        "greatest(doc_id, partner.doc_id) AS high",
        "least(component, partner.component) AS one",
        "greatest(component, partner.component) AS other",
    )
    return materialize(pairs.distinct())


def _build_prefixes(
    doc_shingles: DataFrame, shared_shingles: DataFrame, hot_keys: HotKeys, percent: int
) -> DataFrame:
    """Return the shingles that could be the rarest one shared with a similar set, and that set's maximum size."""
    with_counts = hot_keys.join(
        doc_shingles, shared_shingles, ["shingle"], "inner", spread_by=["doc_id"]
    )
    frequency_window = Window.partitionBy("doc_id", "variant").orderBy(
        F.desc("count"), "shingle"
    )
    ranked = with_counts.withColumn(
        "left_over", F.row_number().over(frequency_window).cast("long")
    )
    max_partner_size = (
        f"{100 + percent} * left_over DIV {percent} - size AS largest_partner"
    )
    prefixes = ranked.filter(f"100 * left_over >= {percent}L * size")
    return materialize(
        prefixes.selectExpr("shingle", "doc_id", "component", "size", max_partner_size)
    )


def _build_postings(prefixes: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Build posting lists from the prefix rows that may match a document in another component.

    ``turn`` determines the pass in which a row is a candidate. ``anchor`` is the largest component in a shingle's
    posting list. Every unresolved pair has a member outside the anchor, so only those rows probe for matches.
    """
    size_slack = F.col("largest_partner") - F.col("size")
    component_stats = prefixes.groupBy("shingle", "component").agg(
        F.count("*").alias("members"),
        F.min("size").alias("least_size"),
        F.max("largest_partner").alias("most_allowed"),
        F.max(size_slack).alias("most_spare"),
    )
    shingle_stats = component_stats.groupBy("shingle").agg(
        F.count("*").alias("components"),
        F.sum("members").alias("list_length"),
        F.max(F.struct("members", "most_spare", "component"))["component"].alias(
            "anchor"
        ),
        F.min("least_size").alias("least_size"),
        F.max("most_allowed").alias("most_allowed"),
    )
    cross_component_shingles = materialize(shingle_stats.filter("components > 1"))
    postings = hot_keys.join(
        prefixes, cross_component_shingles, ["shingle"], "inner", spread_by=["doc_id"]
    )
    candidates = postings.filter(
        "size <= most_allowed AND least_size <= largest_partner"
    )
    # A document's hash is the same in every posting list, so one cluster's lists generate the same few pairs.
    position = F.floor(
        F.shiftrightunsigned(F.xxhash64("doc_id"), 24) / 2.0**40 * F.col("list_length")
    )
    return materialize(
        candidates.select(
            *prefixes.columns, "anchor", "list_length", position.alias("turn")
        )
    )


def _with_shingle_sets(similarity: Similarity, batches: Batches) -> Batches:
    for batch in slice_batches(batches):
        shingle_sets = list(similarity.hashed_sets(batch["text"]))
        shingles = RaggedArray(
            np.concatenate(shingle_sets).view(np.int64),
            lengths_to_offsets([len(hashes) for hashes in shingle_sets]),
        )
        yield pa.record_batch(
            [*batch.columns[:-1], shingles.as_lists()],
            [*batch.schema.names[:-1], "shingles"],
        )
