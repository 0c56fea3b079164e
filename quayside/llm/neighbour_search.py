"""Approximate maximum inner product search over a ``GraphIndex`` using greedy beam search.

Queries are routed in blocks to the segments of their nearest cells. Within a segment, each search starts from evenly
spaced entry nodes and expands the best nodes found so far until every node in the beam has been expanded.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.constants import constant_array
from quayside.llm.neighbour_cells import as_matrix, with_nearest_cells
from quayside.llm.neighbour_graph import (
    GraphIndex,
    Segment,
    cell_segment_range,
    single_precision,
    select_valid_vectors,
)
from quayside.sources.scratch import materialize

NEIGHBOURS = 20
BEAM = 200
QUERIES_PER_TASK = 1024
TRIAL_QUERIES = 256
CELL_RECALL = 0.98

_ENTRY_NODES = 256
_FOLLOWED_AT_ONCE = 24

_FOUND_COLUMNS = "query_id long, vec_id long, score double, probe int"
_FOUND = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
        "probe": pa.int32(),
    }
)

CandidateGenerator = Callable[[pa.Table, np.ndarray], Iterator[np.ndarray]]


def search(
    index: GraphIndex,
    queries: DataFrame,
    k: int = NEIGHBOURS,
    beam: int = BEAM,
    probes: int | None = None,
) -> DataFrame:
    """Find the approximate top ``k`` neighbours for each row of ``queries(vec_id, embedding)``.

    Returns ``(query_id, rank, vec_id, score)``, excluding each query's own ID. Scores are double-precision inner
    products of the original vectors, with ties broken by lowest ID. Queries that are not valid for the index
    produce no rows.

    Increase ``beam`` or ``probes`` (the number of cells searched per query) to improve recall. By default, ``probes``
    is tuned by searching all cells for ``TRIAL_QUERIES`` sample queries and choosing the count that covers
    ``CELL_RECALL`` of their neighbours: a few cells for clustered data and all cells otherwise. Enough cells are
    always probed to supply ``k`` results.
    """
    valid_queries = _materialize_queries(index, queries)
    generate_candidates = partial(_beam_search_candidates, max(beam, k + 1))
    if probes is None and len(index.centroids) > 1:
        sample = valid_queries.orderBy(F.xxhash64("vec_id")).limit(TRIAL_QUERIES)
        probe_percentile = _find_top_k(
            index, sample, k, generate_candidates, len(index.centroids)
        ).agg(F.percentile("probe", CELL_RECALL))
        probes = ceil(probe_percentile.first()[0] or 0) + 1
    return _find_top_k(
        index,
        valid_queries,
        k,
        generate_candidates,
        max(probes or 1, index.cells_holding(k + 1)),
    ).drop("probe")


def exact_neighbours(
    index: GraphIndex, queries: DataFrame, k: int = NEIGHBOURS
) -> DataFrame:
    """Compute the ground truth for ``search`` by brute force over all indexed vectors."""
    return _find_top_k(
        index,
        _materialize_queries(index, queries),
        k,
        _brute_force_candidates,
        len(index.centroids),
    ).drop("probe")


def measure_recall(
    index: GraphIndex, queries: DataFrame, k: int = NEIGHBOURS, **search_options: int
) -> float:
    """Return the fraction of exact neighbours found by ``search``, or 1 if there are no exact neighbours."""
    results = search(index, queries, k, **search_options).selectExpr(
        "query_id", "vec_id", "true AS is_found"
    )
    comparison = exact_neighbours(index, queries, k).join(
        results, ["query_id", "vec_id"], "left"
    )
    return comparison.selectExpr(
        "coalesce(try_divide(count(is_found), count(*)), 1D)"
    ).first()[0]


def _materialize_queries(index: GraphIndex, queries: DataFrame) -> DataFrame:
    return materialize(
        select_valid_vectors(queries).filter(
            F.size("embedding") == index.centroids.shape[1]
        )
    )


def _find_top_k(
    index: GraphIndex,
    valid_queries: DataFrame,
    k: int,
    generate_candidates: CandidateGenerator,
    probes: int,
) -> DataFrame:
    """Return the top ``k`` vectors per query, with ``probe`` as the zero-based proximity rank of each vector's cell."""
    routed = materialize(with_nearest_cells(valid_queries, index.centroids, probes))
    cell_queries = routed.selectExpr(
        "vec_id", "embedding", "posexplode(cells) AS (probe, cell)"
    )
    query_counts = dict(cell_queries.groupBy("cell").count().collect())
    blocks_per_cell = [
        ceil(query_counts.get(cell, 0) / QUERIES_PER_TASK)
        for cell in range(len(index.centroids))
    ]
    num_blocks = constant_array(blocks_per_cell, "long")[F.col("cell")]
    first_segment, last_segment = cell_segment_range(index.cell_sizes, index.capacity)

    segments = index.segments.filter(num_blocks > 0).withColumn(
        "block", F.explode(F.sequence(F.lit(0), num_blocks - 1))
    )
    block_queries = cell_queries.filter(first_segment <= last_segment).withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), num_blocks)
    )
    segment_queries = block_queries.withColumn(
        "segment", F.explode(F.sequence(first_segment, last_segment))
    )
    cogrouped = segments.groupBy("segment", "block").cogroup(
        segment_queries.groupBy("segment", "block")
    )
    results = cogrouped.applyInArrow(
        lambda row, block: _find_top_k_in_segment(row, block, k, generate_candidates),
        _FOUND_COLUMNS,
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return results.select(
        "query_id", rank.alias("rank"), "vec_id", "score", "probe"
    ).filter(F.col("rank") <= k)


def _find_top_k_in_segment(
    row: pa.Table, block: pa.Table, k: int, generate_candidates: CandidateGenerator
) -> pa.Table:
    if not (len(row) and len(block)):
        return _FOUND.empty_table()
    segment = Segment.of(row)
    queries = as_matrix(block["embedding"])
    results = []
    query_ids = block["vec_id"].to_numpy()
    probes = block["probe"].to_numpy()
    for query_index, nodes in enumerate(generate_candidates(row, queries)):
        nodes = nodes[segment.ids[nodes] != query_ids[query_index]]
        # Row-wise summation gives identical vectors identical scores, which matrix multiplication does not guarantee.
        scores = (segment.vectors[nodes] * queries[query_index]).sum(axis=1)
        top_indices = np.lexsort((nodes, -scores))[:k]
        results.append(
            (
                np.full(len(top_indices), query_index),
                segment.ids[nodes[top_indices]],
                scores[top_indices],
            )
        )
    query_indices, ids, scores = (
        np.concatenate(column) for column in zip(*results, strict=True)
    )
    return pa.table(
        [query_ids[query_indices], ids, scores, probes[query_indices]], schema=_FOUND
    )


def _brute_force_candidates(row: pa.Table, queries: np.ndarray) -> Iterator[np.ndarray]:
    return (np.arange(row["size"][0].as_py()) for _ in queries)


def _beam_search_candidates(
    beam: int, row: pa.Table, queries: np.ndarray
) -> Iterator[np.ndarray]:
    vectors = single_precision(Segment.of(row).vectors)
    adjacency = (
        np.frombuffer(row["links"][0].as_buffer(), "<i2")
        .reshape(len(vectors), -1)
        .astype(np.int64)
    )
    entry_nodes = np.arange(
        0, len(vectors), max(len(vectors) // max(_ENTRY_NODES, beam), 1)
    )

    for query in map(single_precision, queries):
        is_visited, is_expanded = np.zeros((2, len(vectors)), bool)
        nodes = entry_nodes[:0]
        scores = np.empty(0, np.float32)
        frontier = entry_nodes
        while len(frontier):
            was_visited = is_visited.copy()
            is_visited[frontier] = True
            new_nodes = np.flatnonzero(is_visited != was_visited)
            nodes = np.concatenate([nodes, new_nodes])
            scores = np.concatenate(
                [scores, np.einsum("ij,j->i", vectors.take(new_nodes, axis=0), query)]
            )
            top_indices = np.lexsort((nodes, -scores))[:beam]
            nodes = nodes[top_indices]
            scores = scores[top_indices]
            nodes_to_expand = nodes[~is_expanded[nodes]][:_FOLLOWED_AT_ONCE]
            is_expanded[nodes_to_expand] = True
            frontier = adjacency[nodes_to_expand].ravel()
        yield nodes
