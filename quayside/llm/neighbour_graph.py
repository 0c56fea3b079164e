"""Build a nearest-neighbour graph index with NN-descent (Dong, Charikar and Li, 2011).

Each vector starts with random neighbours. Each pass self-joins the graph to generate neighbours of neighbours
as candidates, then keeps those with the largest inner product.

Vectors are clustered by direction into cells, and each cell is hash-partitioned into segments of bounded size.
Each segment has its own graph. As a result, joins carry 16-bit node indices instead of vectors, each graph can
be searched within a single task, and large cells are distributed across many tasks.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.constants import constant_array
from quayside.llm.neighbour_cells import as_matrix, fit_centroids, with_nearest_cells
from quayside.llm.tables import LARGE_ROW_WRITE_OPTIONS, materialize_and_clean_up
from quayside.llm.tasks import RaggedArray, lengths_to_offsets
from quayside.sources.scratch import materialize

SEGMENT_SIZE = 16_000
DEGREE = 20
MAX_PASSES = 4

# Node indices are 16-bit integers. Leave headroom for random variation in segment size.
_MAX_SEGMENT_SIZE = 30_000
_SEGMENT_BYTES = 64 * 2**20
_NODES_PER_TASK = 4096
_CONVERGENCE_THRESHOLD = 0.01
_LONG_RANGE_EDGES = 8

_PACKED_SEGMENT_SCHEMA = "segment long, cell int, size int, ids binary, vectors binary"
_GRAPH_SCHEMA = "segment long, node short, neighbours array<short>, changes int"


@dataclass(frozen=True)
class GraphIndex:
    """A segmented graph index for approximate nearest-neighbour search.

    Attributes:
        segments: one row per segment, with its ``cell`` and its serialized IDs, vectors and adjacency matrix.
        centroids: centroid matrix with one row per cell.
        cell_sizes: number of vectors in each cell.
        capacity: upper bound on the average number of vectors per segment.
    """

    segments: DataFrame
    centroids: np.ndarray
    cell_sizes: list[int]
    capacity: int

    def cells_holding(self, vectors: int) -> int:
        """Return the smallest n such that any n cells together contain at least the given number of vectors."""
        return int(np.searchsorted(np.cumsum(sorted(self.cell_sizes)), vectors)) + 1


@dataclass(frozen=True)
class Segment:
    """The deserialized IDs and vectors of one index row. Nodes are numbered in ascending ID order."""

    ids: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, row: pa.Table) -> Segment:
        ids = np.frombuffer(row["ids"][0].as_buffer(), "<i8")
        return cls(
            ids,
            np.frombuffer(row["vectors"][0].as_buffer(), "<f8").reshape(len(ids), -1),
        )


def select_valid_vectors(rows: DataFrame) -> DataFrame:
    """Return ``(vec_id, embedding)`` for rows with a non-null ID and a non-null, nonzero vector of finite values.

    Deduplicates by ID, keeping the lexicographically largest vector.
    """
    typed = rows.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"
    valid_vectors = typed.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )
    return valid_vectors.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def cell_segment_range(cell_sizes: list[int], capacity: int) -> tuple[Column, Column]:
    """Return column expressions for the first and last segment IDs of each row's ``cell``."""
    offsets = constant_array(
        lengths_to_offsets([ceil(size / capacity) for size in cell_sizes]).tolist(),
        "long",
    )
    return offsets[F.col("cell")], offsets[F.col("cell") + 1] - 1


def single_precision(vectors: np.ndarray) -> np.ndarray:
    """Convert vectors to float32, scaling them into range by a common factor to preserve inner product order."""
    return (vectors / np.abs(vectors).max()).astype(np.float32)


def build_index(
    rows: DataFrame,
    degree: int = DEGREE,
    max_passes: int = MAX_PASSES,
    segment_size: int = SEGMENT_SIZE,
) -> GraphIndex:
    """Index the vectors from ``select_valid_vectors`` that have the most common dimension.

    Stops early once fewer than 1% of edges change in a pass. If no vectors are valid, the index has no segments.
    """
    if degree < 1 or max_passes < 1 or not 0 < segment_size <= _MAX_SEGMENT_SIZE:
        raise ValueError(
            f"degree and max_passes must be positive, and segment_size from 1 to {_MAX_SEGMENT_SIZE}"
        )
    spark = rows.sparkSession
    vectors = materialize(select_valid_vectors(rows))
    dimension_counts = vectors.groupBy(F.size("embedding").alias("length")).count()
    dimension, count = dimension_counts.orderBy(F.desc("count"), "length").first() or (
        1,
        0,
    )
    capacity = min(segment_size, _SEGMENT_BYTES // (8 * dimension) + 1)

    vectors = vectors.filter(F.size("embedding") == dimension)
    centroids = fit_centroids(vectors, count, dimension, cells=ceil(count / capacity))
    clustered = materialize(
        with_nearest_cells(vectors, centroids, 1).selectExpr(
            "* EXCEPT (cells)", "cells[0] AS cell"
        )
    )
    counts_by_cell = dict(clustered.groupBy("cell").count().collect())
    cell_sizes = [counts_by_cell.get(cell, 0) for cell in range(len(centroids))]

    def build_segments() -> DataFrame:
        first_segment, last_segment = cell_segment_range(cell_sizes, capacity)
        segmented = clustered.withColumn(
            "segment",
            first_segment
            + F.pmod(F.xxhash64("vec_id"), last_segment - first_segment + 1),
        )
        packed = materialize(
            segmented.groupBy("segment").applyInArrow(
                _pack_segment, _PACKED_SEGMENT_SCHEMA
            ),
            options=LARGE_ROW_WRITE_OPTIONS,
        )
        adjacency = _run_nn_descent(packed, degree, max_passes)
        cogrouped = packed.groupBy("segment").cogroup(adjacency.groupBy("segment"))
        return cogrouped.applyInArrow(
            _attach_adjacency_matrix, f"{_PACKED_SEGMENT_SCHEMA}, links binary"
        )

    return GraphIndex(
        materialize_and_clean_up(spark, build_segments, LARGE_ROW_WRITE_OPTIONS),
        centroids,
        cell_sizes,
        capacity,
    )


def _run_nn_descent(packed: DataFrame, degree: int, max_passes: int) -> DataFrame:
    """Return the search graph's adjacency lists as ``(segment, node, around)``, with two rows per node."""
    nodes = packed.selectExpr(
        "segment", "size", "explode(sequence(0S, smallint(size - 1))) AS node"
    )
    random_neighbours_sql = f"transform(sequence(1, {2 * degree}), draw -> smallint(pmod(xxhash64(node, draw), size)))"
    adjacency = nodes.selectExpr(
        "segment", "node", f"{random_neighbours_sql} AS around"
    )
    segment_replicas = packed.selectExpr(
        "*", f"explode(sequence(0L, (size - 1) DIV {_NODES_PER_TASK})) AS lane"
    )

    pass_graphs = []
    while len(pass_graphs) < max_passes:
        edges = adjacency.selectExpr("segment", "node", "explode(around) AS via")
        candidates = edges.join(
            adjacency.toDF("segment", "via", "candidates"), ["segment", "via"]
        ).selectExpr(
            "segment AS home",
            f"node DIV {_NODES_PER_TASK} AS lane",
            "node",
            "via",
            "candidates",
        )
        cogrouped = segment_replicas.groupBy("segment", "lane").cogroup(
            candidates.groupBy("home", "lane")
        )
        graph = materialize(
            cogrouped.applyInArrow(
                lambda segment, rows: _update_neighbours(segment, rows, degree),
                _GRAPH_SCHEMA,
            )
        )
        pass_graphs.append(graph)
        adjacency = materialize(_add_reverse_edges(graph, 2 * degree))
        if (
            graph.agg(F.avg("changes")).first()[0] or 0
        ) < _CONVERGENCE_THRESHOLD * degree:
            break

    # First-pass edges are the best of a small random sample, so they provide long-range paths between tight clusters.
    long_range_edges = pass_graphs[0].selectExpr(
        "segment",
        "node",
        f"slice(reverse(neighbours), 1, {_LONG_RANGE_EDGES}) AS around",
    )
    return adjacency.union(long_range_edges)


def _add_reverse_edges(graph: DataFrame, max_degree: int) -> DataFrame:
    """Add reverse edges up to ``max_degree``, preferring forward edges, then the nodes that rank this node highest."""
    edges = graph.selectExpr(
        "segment", "node", "posexplode(neighbours) AS (place, other)"
    ).selectExpr(
        "segment",
        f"stack(2, node, other, place, other, node, place + {max_degree}) AS (node, other, place)",
    )
    rank = F.row_number().over(
        Window.partitionBy("segment", "node").orderBy("place", "other")
    )
    top_edges = edges.withColumn("rank", rank).filter(F.col("rank") <= max_degree)
    return top_edges.groupBy("segment", "node").agg(
        F.sort_array(F.collect_set("other")).alias("around")
    )


def _pack_segment(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("vec_id")
    return pa.table(
        {
            "segment": rows["segment"][:1],
            "cell": rows["cell"][:1],
            "size": pa.array([len(rows)], pa.int32()),
            "ids": [rows["vec_id"].to_numpy().astype("<i8").tobytes()],
            "vectors": [as_matrix(rows["embedding"]).astype("<f8").tobytes()],
        }
    )


def _update_neighbours(
    segment: pa.Table, candidate_rows: pa.Table, degree: int
) -> pa.Table:
    """Select each node's top ``degree`` neighbours from its current and two-hop neighbours, and count the new ones."""
    vectors = single_precision(Segment.of(segment).vectors)
    candidate_rows = candidate_rows.sort_by("node")
    nodes, counts = np.unique(candidate_rows["node"], return_counts=True)
    current_neighbours = candidate_rows["via"].to_numpy()
    candidate_lists = candidate_rows["candidates"].combine_chunks()
    two_hop_neighbours = candidate_lists.values.to_numpy()
    offsets = candidate_lists.offsets.to_numpy()

    selected, change_counts = [], []
    for node, (start, stop) in zip(
        nodes, pairwise(lengths_to_offsets(counts)), strict=True
    ):
        is_current, is_two_hop = np.zeros((2, len(vectors)), bool)
        is_current[current_neighbours[start:stop]] = is_two_hop[
            two_hop_neighbours[offsets[start] : offsets[stop]]
        ] = True
        is_current[node] = is_two_hop[node] = False
        candidates = np.flatnonzero(is_current | is_two_hop)
        scores = vectors.take(candidates, axis=0) @ vectors[node]
        if len(scores) > degree:
            meets_cutoff = scores >= np.partition(scores, -degree)[-degree]
            candidates = candidates[meets_cutoff]
            scores = scores[meets_cutoff]
        selected.append(candidates[np.argsort(-scores, kind="stable")[:degree]])
        change_counts.append(np.count_nonzero(~is_current[selected[-1]]))
    neighbours = RaggedArray(
        np.concatenate(selected).astype(np.int16),
        lengths_to_offsets([len(indices) for indices in selected]),
    )
    return pa.table(
        {
            "segment": np.full(len(nodes), segment["segment"][0].as_py()),
            "node": nodes,
            "neighbours": neighbours.as_lists(),
            "changes": pa.array(change_counts, pa.int32()),
        }
    )


def _attach_adjacency_matrix(segment: pa.Table, rows: pa.Table) -> pa.Table:
    """Append ``links``, a serialized matrix with one row of neighbour indices per node, padded with self-loops."""
    rows = rows.sort_by("node")
    adjacency_lists = rows["around"].combine_chunks()
    source_nodes = np.repeat(rows["node"].to_numpy(), adjacency_lists.value_lengths())
    degrees = np.bincount(source_nodes, minlength=segment["size"][0].as_py())
    adjacency = np.repeat(
        np.arange(len(degrees), dtype="<i2")[:, None], max(degrees.max(), 1), axis=1
    )
    adjacency[
        source_nodes,
        np.arange(len(source_nodes)) - lengths_to_offsets(degrees)[source_nodes],
    ] = adjacency_lists.flatten()
    return segment.append_column("links", pa.array([adjacency.tobytes()]))
