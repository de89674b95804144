import numpy as np
import pytest

from supplywarden.llm.centroid_graph import (
    CentroidGraph,
    fit_balanced_centroids,
    build_centroid_edges,
)
from supplywarden.llm.posting_lists import build_index
from supplywarden.llm.vector_search import (
    VALUES_PER_SHARD,
    find_nearest_neighbours,
    tune_pruning,
)
from tests.builders import NAN, make_df, session_settings
from tests.llm.corpora import with_conflicting_columns

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def _make_clustered_vectors(n_rows: int, n_dims: int = 24) -> np.ndarray:
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(30, n_dims))
    points = centres[rng.integers(30, size=n_rows)] + 0.4 * rng.normal(
        size=(n_rows, n_dims)
    )
    return (points * rng.uniform(0.8, 1.2, (n_rows, 1))).astype(np.float32)


def _search(spark, points: np.ndarray) -> dict[int, list]:
    vectors_df = make_df(spark, VECTORS_SCHEMA, enumerate(points.tolist()))
    neighbours_df = find_nearest_neighbours(
        build_index(vectors_df), vectors_df.filter("vec_id % 20 = 0"), k=20
    )
    neighbours_by_query = {}
    for row in neighbours_df.orderBy("rank").collect():
        neighbours_by_query.setdefault(row.query_id, []).append(row)
    return neighbours_by_query


def _recall(points: np.ndarray, neighbours_by_query: dict[int, list]) -> float:
    assert sorted(neighbours_by_query) == list(range(0, len(points), 20))
    hits = 0
    for query_id, rows in neighbours_by_query.items():
        scores = (points.astype(float) * points[query_id]).sum(axis=1)
        scores[query_id] = -np.inf
        ids = [row.vec_id for row in rows]
        assert [row.rank for row in rows] == list(range(1, 21))
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        np.testing.assert_allclose([row.score for row in rows], scores[ids], rtol=1e-12)
        hits += len(set(ids) & set(np.argsort(-scores, kind="stable")[:20]))
    return hits / (20 * len(neighbours_by_query))


@pytest.mark.parametrize("shape", ["clustered", "formless"])
def test_recall_against_brute_force(spark, shape):
    unclustered_points = (
        np.random.default_rng(1).normal(size=(3000, 48)).astype(np.float32)
    )
    points = (
        _make_clustered_vectors(8000) if shape == "clustered" else unclustered_points
    )
    assert _recall(points, _search(spark, points)) >= 0.9


def test_sharding_heavily_duplicated_vector_preserves_recall(spark):
    points = _make_clustered_vectors(1500)
    points[::3] = points[0]
    with session_settings(spark, {VALUES_PER_SHARD.key: 100 * points.shape[1]}):
        assert _recall(points, _search(spark, points)) >= 0.9


def test_posting_lists_are_balanced_and_boundary_vectors_are_replicated(spark):
    vectors_df = make_df(
        spark, VECTORS_SCHEMA, enumerate(_make_clustered_vectors(4000).tolist())
    )
    index = build_index(vectors_df, list_rows=50)
    assert index.home_sizes.sum() == index.vectors.count() == 4000
    assert index.home_sizes.max() <= 200
    assert 4000 < index.list_sizes.sum() <= 4 * 4000
    pruning = tune_pruning(index, vectors_df, k=10, recall=0.95)
    assert pruning.recall >= 0.95 and pruning.ratio < 3


def test_graph_finds_nearest_centroid_and_prunes_most_posting_lists():
    points = _make_clustered_vectors(6000)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    centroids = fit_balanced_centroids(points, 600)
    graph = CentroidGraph(centroids, build_centroid_edges(centroids))
    queries = points[:300]
    nodes, _ = graph.nearest(queries)
    assert np.mean(nodes[:, 0] == (queries @ centroids.T).argmax(axis=1)) > 0.95
    probe_mask = graph.select(queries, 2.0, np.full(600, 10), at_least=30)
    assert probe_mask.sum(axis=1).min() >= 3 and probe_mask.mean() < 0.1


def test_handles_invalid_vectors_ties_duplicates_and_conflicting_columns(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (3, [2.0, 0.0]),
        (2, [2.0, 0.0]),
        (2, [2.0, 0.0]),
        (4, [-1.0]),
    ]
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [NAN, 1.0], [np.inf, 1.0]]
    rows = [*valid_rows, *enumerate(invalid_vectors, 10), (None, [9.0, 9.0])]
    vectors_df = with_conflicting_columns(
        make_df(spark, VECTORS_SCHEMA, rows), "lists", "norm", "score", "rank", "pack"
    )
    actual = (
        find_nearest_neighbours(build_index(vectors_df), vectors_df)
        .orderBy("query_id", "rank")
        .collect()
    )
    assert [row.query_id for row in actual] == [1, 1, 1, 2, 2, 2, 3, 3, 3, 4, 4, 4]
    assert list(map(tuple, actual[:3])) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, 4, -1.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_fewer_than_two_vectors_returns_no_neighbours(spark, rows):
    vectors_df = make_df(spark, VECTORS_SCHEMA, rows)
    neighbours_df = find_nearest_neighbours(build_index(vectors_df), vectors_df)
    assert (neighbours_df.columns, neighbours_df.collect()) == (
        ["query_id", "rank", "vec_id", "score"],
        [],
    )
