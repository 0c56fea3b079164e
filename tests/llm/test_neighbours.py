import math

import numpy as np
import pytest

from quayside.llm import neighbour_search
from quayside.llm.neighbour_graph import build_index
from quayside.llm.neighbour_search import exact_neighbours, measure_recall, search
from tests.support import collect_sorted_rows


def make_embeddings_df(spark, rows):
    return spark.createDataFrame(
        list(rows), "vec_id long, embedding array<double>"
    ).selectExpr("*", "1 AS segment", "1 AS score", "1 AS block")


def test_graph_search_recall_exceeds_90_percent(spark, monkeypatch):
    monkeypatch.setattr(neighbour_search, "QUERIES_PER_TASK", 100)
    rng = np.random.default_rng(0)
    scattered = rng.normal(size=(3000, 24)) * rng.uniform(0.7, 1.3, size=(3000, 1))
    clustered = np.repeat(rng.normal(size=(50, 24)), 40, axis=0) + 0.05 * rng.normal(
        size=(2000, 24)
    )
    matrix = np.concatenate([scattered, clustered])
    vectors = make_embeddings_df(spark, enumerate(matrix.tolist()))
    index = build_index(vectors, segment_size=2500)
    queries = vectors.filter("vec_id % 20 = 0")

    dot_products = matrix @ matrix.T
    np.fill_diagonal(dot_products, -np.inf)
    nearest = {
        query: np.argsort(-dot_products[query])[:20] for query in range(0, 5000, 20)
    }
    exact = [
        (query, rank, n)
        for query in nearest
        for rank, n in enumerate(nearest[query], 1)
    ]
    assert collect_sorted_rows(exact_neighbours(index, queries).drop("score")) == exact

    approximate = collect_sorted_rows(search(index, queries, beam=40))
    hits = len(
        {(query, n) for query, _, n, _ in approximate}
        & {(query, n) for query, _, n in exact}
    )
    assert [row[3] for row in approximate] == pytest.approx(
        [dot_products[query, n] for query, _, n, _ in approximate], rel=1e-12
    )
    assert (
        len(approximate) == len(exact)
        and measure_recall(index, queries, beam=40) == hits / len(exact) > 0.9
    )


def test_search_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        *((n, [2.0, 1.0]) for n in (9, 4, 4)),
        (-3, [-1e150, 0.0]),
        (5, [1e-150, 1.0]),
    ]
    invalid_embeddings = [
        None,
        [],
        [0.0, 0.0],
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    vectors = make_embeddings_df(
        spark, [*valid_rows, (None, [5.0, 5.0]), *enumerate(invalid_embeddings, 20)]
    )
    assert collect_sorted_rows(
        search(build_index(vectors), vectors.filter("vec_id = 0 OR vec_id >= 20"))
    ) == [
        (0, 1, 4, 2.0),
        (0, 2, 9, 2.0),
        (0, 3, 5, 1e-150),
        (0, 4, -3, -1e150),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_returns_no_neighbours_for_fewer_than_two_vectors(spark, rows):
    vectors = make_embeddings_df(spark, rows)
    assert search(build_index(vectors), vectors).isEmpty()


def test_clustered_queries_probe_few_cells_and_oversized_cell_is_split(
    spark, monkeypatch
):
    rng = np.random.default_rng(1)
    centroids = np.repeat(np.eye(16)[:9], [400, *[100] * 8], axis=0)
    vectors = make_embeddings_df(
        spark, enumerate((centroids + 0.02 * rng.normal(size=centroids.shape)).tolist())
    )
    index = build_index(vectors, max_passes=2, segment_size=60)
    assert (
        max(index.cell_sizes) > 60
        and index.segments.selectExpr("sum(size) = 1200 AND max(size) < 90").first()[0]
    )

    probe_counts = []
    original_fn = neighbour_search.with_nearest_cells
    monkeypatch.setattr(
        neighbour_search,
        "with_nearest_cells",
        lambda *args: probe_counts.append(args[2]) or original_fn(*args),
    )
    assert measure_recall(index, vectors.filter("vec_id % 20 = 0")) > 0.95
    assert probe_counts[0] == 20 and probe_counts[1] < 10
