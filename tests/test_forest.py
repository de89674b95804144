"""Tests for feature scaling and the isolation forest."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.errors import PythonException

from supplywarden.detectors.forest import IsolationForest
from supplywarden.settings import MODEL_BROADCAST_BYTES
from supplywarden.sources.schemas import PROBES
from tests import brute_force
from tests.builders import (
    NAN,
    make_df,
    make_probe_df,
    session_settings,
    make_training_df,
    values,
)

RNG = np.random.default_rng(3)
TRAIN_MATRICES = {
    "cloud": RNG.normal([0, 500, 0.1], [1, 40, 0], (14_000, 3)),
    "grid": RNG.integers(0, 3, (100, 2)).astype(float),
    "equal": np.ones((5, 2)),
    "single": np.ones((1, 2)),
}
PROBE_MATRICES = {
    "cloud": np.vstack(
        [[9, 900, 0.1], [0, 500, 0.1], [2, 450, 7], TRAIN_MATRICES["cloud"][:1100]]
    ),
    **{
        name: np.array([[1.0, 1.0], [5.0, -2.0]])
        for name in ("grid", "equal", "single")
    },
}


@pytest.fixture(scope="module")
def forest(spark):
    return IsolationForest.fit(make_training_df(spark, TRAIN_MATRICES))


@pytest.fixture(scope="module")
def trees(forest):
    trees_by_dataset = defaultdict(lambda: defaultdict(dict))
    for node in forest.nodes().collect():
        trees_by_dataset[node.dataset][node.tree_id][node.node_id] = node
    return trees_by_dataset


def collect_scores(spark, forest):
    rows = forest.score(make_probe_df(spark, PROBE_MATRICES), ["probe_id"]).collect()
    return {(row.dataset, row.probe_id): row for row in rows}


@pytest.fixture(scope="module")
def scores(spark, forest):
    return collect_scores(spark, forest)


def test_scaler_drops_incomplete_probes_and_unknown_datasets(spark, forest):
    vectors = [[3.0, 1.0], [1.0], [1.0, None], [NAN, 1.0], [], None]
    rows = [(n, "equal", vector) for n, vector in enumerate(vectors)] + [
        (9, "Equal", [1.0, 1.0])
    ]
    scaled_df = forest.scaler.transform(make_df(spark, PROBES, rows), ["probe_id"])
    assert values(scaled_df, "probe_id", "features") == [(0, [2.0, 0.0])]


@pytest.mark.parametrize("dataset", TRAIN_MATRICES)
def test_trees_are_well_formed(trees, dataset):
    sample_size = min(256, len(TRAIN_MATRICES[dataset]))
    assert sorted(trees[dataset]) == list(range(1, 301))
    for nodes in trees[dataset].values():
        assert nodes[1].n_rows == sample_size
        for node_id, node in nodes.items():
            child_sizes = [
                nodes[n].n_rows for n in (2 * node_id, 2 * node_id + 1) if n in nodes
            ]
            assert node.n_rows > 0
            assert (
                node.depth
                == node_id.bit_length() - 1
                <= math.ceil(math.log2(sample_size))
            )
            assert (node.cut is None) == (node.feature_no is None) == (not child_sizes)
            assert not child_sizes or (
                len(child_sizes) == 2 and sum(child_sizes) == node.n_rows
            )


def test_splits_sample_non_constant_features_uniformly_until_isolation_or_max_depth(
    trees,
):
    root_feature_counts = Counter(
        nodes[1].feature_no for nodes in trees["cloud"].values()
    )
    assert set(root_feature_counts) == {1, 2} and root_feature_counts[
        1
    ] == pytest.approx(150, abs=35)
    all_nodes = [node for nodes in trees["cloud"].values() for node in nodes.values()]
    assert all(
        node.n_rows == 1 or node.depth == 8 for node in all_nodes if node.cut is None
    )


@pytest.mark.parametrize("dataset", TRAIN_MATRICES)
def test_mean_path_length_matches_traversal_of_stored_trees(trees, scores, dataset):
    _, points = brute_force.standardise(
        TRAIN_MATRICES[dataset], PROBE_MATRICES[dataset]
    )
    for probe_id in {*range(0, len(points), 21), len(points) - 1}:
        path_lengths = [
            brute_force.tree_path_length(nodes, points[probe_id])
            for nodes in trees[dataset].values()
        ]
        assert scores[dataset, probe_id].mean_path == pytest.approx(
            np.mean(path_lengths), abs=1e-9
        )


def test_scores_are_close_to_reference_implementation(scores):
    for dataset, probe_id in [
        ("cloud", 0),
        ("cloud", 1),
        ("cloud", 2),
        ("grid", 0),
        ("grid", 1),
    ]:
        expected = brute_force.isolation_score(
            TRAIN_MATRICES[dataset], PROBE_MATRICES[dataset][probe_id]
        )
        assert scores[dataset, probe_id].anomaly_score == pytest.approx(
            expected, abs=0.03
        )


def test_outlier_scores_highest_and_degenerate_training_data_gives_neutral_score(
    scores,
):
    assert max(scores, key=lambda key: scores[key].anomaly_score) == ("cloud", 0)
    assert scores["single", 1].anomaly_score == 0.5
    assert scores["equal", 1].anomaly_score == pytest.approx(0.5)


def test_scoring_unknown_dataset_raises(spark, forest):
    unknown_df = make_probe_df(spark, {"unknown": np.ones((1, 2))})
    with pytest.raises(PythonException, match="no training rows"):
        forest.score(unknown_df, ["probe_id"]).collect()


def test_scores_are_unchanged_by_repartitioning_reloading_and_disabling_broadcast(
    spark, scores, tmp_path
):
    IsolationForest.fit(make_training_df(spark, TRAIN_MATRICES).repartition(5)).save(
        str(tmp_path)
    )
    with session_settings(spark, {MODEL_BROADCAST_BYTES.key: 0}):
        assert (
            collect_scores(spark, IsolationForest.load(spark, str(tmp_path))) == scores
        )
