"""Cluster vectors by direction into cells that determine where vectors are indexed and where queries probe first."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.tasks import Batches, RaggedArray, map_batches

# Limits on the number of centroids and the size of their training sample.
MAX_CELLS = 4096
SAMPLE_BYTES = 64 * 2**20

_SAMPLE_PER_CELL = 1024
_KMEANS_ITERATIONS = 8
_ROWS_PER_BATCH = 1024


def as_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length embeddings to a matrix with one row per vector."""
    list_array = (
        embeddings.combine_chunks()
        if isinstance(embeddings, pa.ChunkedArray)
        else embeddings
    )
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def fit_centroids(
    vectors: DataFrame, count: int, dimension: int, cells: int
) -> np.ndarray:
    """Fit up to ``cells`` unit centroids with spherical k-means on a hash-based sample of the ``count`` vectors."""
    sample_size = min(_SAMPLE_PER_CELL * cells, SAMPLE_BYTES // (8 * dimension) + 1)
    sample_key = F.xxhash64("vec_id", F.lit("sample")) / 2.0**64 + 0.5
    sample = (
        vectors.filter(sample_key * count <= 2 * sample_size)
        .orderBy(sample_key)
        .limit(sample_size)
        .toArrow()
    )
    if not len(sample):
        return np.ones((1, dimension), np.float32)

    points = _normalize_vectors(as_matrix(sample["embedding"]))
    centroids = points[: min(cells, MAX_CELLS)]
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        for start in range(0, len(points), _ROWS_PER_BATCH):
            batch = points[start : start + _ROWS_PER_BATCH]
            np.add.at(sums, (batch @ centroids.T).argmax(axis=1), batch)
        centroids = _normalize_vectors(
            np.where(sums.any(axis=1, keepdims=True), sums, centroids)
        )
    return centroids


def with_nearest_cells(
    vectors: DataFrame, centroids: np.ndarray, count: int
) -> DataFrame:
    """Add a ``cells`` array to ``vectors(vec_id, embedding)`` with the ``count`` nearest cells, nearest first."""
    rank_cells = partial(
        _rank_cells,
        vectors.sparkSession.sparkContext.broadcast(centroids),
        min(count, len(centroids)),
    )
    return map_batches(
        vectors, rank_cells, "vec_id long, embedding array<double>, cells array<int>"
    )


def _rank_cells(
    centroids: Broadcast[np.ndarray], count: int, batches: Batches
) -> Batches:
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS_PER_BATCH):
            rows = batch.slice(start, _ROWS_PER_BATCH)
            similarities = (
                _normalize_vectors(as_matrix(rows["embedding"])) @ centroids.value.T
            )
            cells = (
                similarities.argmax(axis=1)
                if count == 1
                else np.argsort(-similarities, kind="stable")[:, :count]
            )
            cell_lists = RaggedArray(
                cells.ravel().astype(np.int32), np.arange(rows.num_rows + 1) * count
            ).as_lists()
            yield rows.append_column("cells", cell_lists)


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    scaled = (vectors / np.abs(vectors).max(axis=1, keepdims=True)).astype(np.float32)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
