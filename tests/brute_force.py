"""Brute-force reference implementations for validating the Spark detectors and metrics."""

import math

import numpy as np


def standardise(train: np.ndarray, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Standardise both matrices using the mean and standard deviation of ``train``."""
    scale = np.where(np.ptp(train, axis=0) > 0, train.std(axis=0), 1)
    return (train - train.mean(axis=0)) / scale, (probes - train.mean(axis=0)) / scale


def pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance matrix between the rows of ``left`` and ``right``."""
    return np.array([np.sqrt(np.square(right - row).sum(axis=1)) for row in left])


def nearest_neighbours(
    distance_matrix: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's ``k`` nearest indices and their distances, breaking ties by lowest index."""
    indices = np.argsort(distance_matrix, axis=1, kind="stable")[:, :k]
    return indices, np.take_along_axis(distance_matrix, indices, axis=1)


def local_outlier_factors(
    train: np.ndarray, probes: np.ndarray, k: int = 35
) -> np.ndarray:
    """Return the local outlier factor of each probe."""
    k = min(k, len(train) - 1)
    train_distances = pairwise_distances(train, train)
    np.fill_diagonal(train_distances, np.inf)
    train_knn = nearest_neighbours(train_distances, k)
    k_distance = train_knn[1][:, -1]

    def reachability_density(indices, distances):
        return 1 / (np.maximum(distances, k_distance[indices]).mean(axis=1) + 1e-10)

    probe_knn = nearest_neighbours(pairwise_distances(probes, train), k)
    return reachability_density(*train_knn)[probe_knn[0]].mean(
        axis=1
    ) / reachability_density(*probe_knn)


def average_path_length(n_rows: int) -> float:
    """Return the path length adjustment for an isolation tree leaf with ``n_rows`` rows."""
    if n_rows <= 2:
        return n_rows - 1
    return 2 * (math.log(n_rows - 1) + 0.5772156649) - 2 * (n_rows - 1) / n_rows


def tree_path_length(nodes_by_id: dict, point: np.ndarray) -> float:
    """Return the path length of ``point`` in an isolation tree."""
    node = nodes_by_id[1]
    while node.cut is not None:
        node = nodes_by_id[
            2 * node.node_id + int(point[node.feature_no - 1] > node.cut)
        ]
    return node.depth + average_path_length(node.n_rows)


def isolation_score(train: np.ndarray, point: np.ndarray, n_trees: int = 500) -> float:
    """Estimate the isolation score, growing only the branch of each random tree with ``point``."""
    rng = np.random.default_rng(1)
    sample_size = min(256, len(train))
    total_path_length = 0.0
    for _ in range(n_trees):
        rows = rng.choice(train, sample_size, replace=False)
        depth = 0
        while depth < math.ceil(math.log2(sample_size)) and np.ptp(rows, axis=0).any():
            feature = rng.choice(np.flatnonzero(np.ptp(rows, axis=0)))
            threshold = rng.uniform(rows[:, feature].min(), rows[:, feature].max())
            rows = rows[(rows[:, feature] > threshold) == (point[feature] > threshold)]
            depth = depth + 1
        total_path_length += depth + average_path_length(len(rows))
    return 2 ** (-total_path_length / n_trees / average_path_length(sample_size))


def svm_scores(
    train: np.ndarray, probes: np.ndarray, nu: float, n_steps: int = 2000
) -> np.ndarray:
    """Compute one-class SVM scores by accelerated projected gradient descent on the full dual."""
    gamma = 1 / (train.shape[1] * train.var())
    kernel = np.exp(-gamma * pairwise_distances(train, train) ** 2)
    step_size = 1 / kernel.sum(axis=1).max()

    def project_to_feasible_set(weights):
        low, high = weights.min() - 1, weights.max()
        for _ in range(40):
            shift = (low + high) / 2
            exceeds_target = np.clip(weights - shift, 0, 1).sum() > nu * len(train)
            low, high = (shift, high) if exceeds_target else (low, shift)
        return np.clip(weights - shift, 0, 1)

    weights = previous_weights = np.full(len(train), nu)
    for step in range(n_steps):
        lookahead = weights + step / (step + 3) * (weights - previous_weights)
        previous_weights, weights = weights, project_to_feasible_set(
            lookahead - step_size * (kernel @ lookahead)
        )
    return -np.exp(-gamma * pairwise_distances(probes, train) ** 2) @ weights


def roc_auc(labels: np.ndarray, scores: np.ndarray) -> float:
    """Return the fraction of correctly ranked anomaly-normal pairs, counting ties as half."""
    return (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2


def average_precision(labels: np.ndarray, scores: np.ndarray) -> float:
    """Return the mean precision, using each anomaly's score as an inclusive threshold."""
    return np.mean([labels[scores >= score].mean() for score in scores[labels == 1]])
