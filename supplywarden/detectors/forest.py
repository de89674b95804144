"""Isolation forests (Liu, Ting and Zhou, 2008).

Anomalies take fewer random splits to isolate than normal rows. Each tree uses at most 256 rows, so
fitting samples a bounded pool for each batch of trees and builds the batches in parallel. Scoring
applies the stored trees to the input rows.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, explode, inline, lit, sequence
from pyspark.sql.types import ArrayType, StructType

from supplywarden.detectors.paths import PathLengthCalculator
from supplywarden.detectors.scaler import Scaler
from supplywarden.distributed.batches import to_list_array, to_matrix
from supplywarden.distributed.joins import join_lookup
from supplywarden.distributed.models import repartition_and_group, map_with_models
from supplywarden.functions.draws import DEFAULT_SEED, uniform
from supplywarden.sources import files
from supplywarden.sources.schemas import DOUBLE, INT, TEXT, columns
from supplywarden.sources.scratch import materialize, store

DEFAULT_TREES = 300
TREE_SAMPLE_ROWS = 256
_TREES_PER_BATCH = 50

_NODE_SCHEMA = columns(node_id=INT, depth=INT, feature_no=INT, cut=DOUBLE, n_rows=INT)
_TREE_SCHEMA = columns(dataset=TEXT, tree_id=INT, nodes=ArrayType(_NODE_SCHEMA))
_SCORE_SCHEMA = columns(mean_path=DOUBLE, anomaly_score=DOUBLE)


@dataclass(frozen=True)
class IsolationForest:
    """One forest per dataset, with the scaler used in training. ``trees`` has one row per tree."""

    scaler: Scaler
    trees: DataFrame

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        id_cols: Sequence[str] = ("sample_id",),
        *,
        n_trees: int = DEFAULT_TREES,
        seed: int = DEFAULT_SEED,
        scaler: Scaler | None = None,
    ) -> "IsolationForest":
        """Fit ``n_trees`` trees per dataset on the standardised training rows."""
        scaler = scaler or Scaler.fit(train_df)
        batch_starts = explode(sequence(lit(1), lit(n_trees), lit(_TREES_PER_BATCH)))
        pool_size = _TREES_PER_BATCH * TREE_SAMPLE_ROWS
        sample_pools = (
            join_lookup(
                train_df, scaler.stats.select("dataset", "n_rows"), ["dataset"], id_cols
            )
            .withColumn("first_tree", batch_starts)
            .withColumn("draw", uniform("forest", seed, "first_tree", *id_cols))
            .filter(col("draw") * col("n_rows") < pool_size)
            .select("dataset", "first_tree", "draw", "features")
        )
        batch_stats = scaler.stats.select(
            "dataset", batch_starts.alias("first_tree"), "means", "scales"
        )
        batch_keys = ("dataset", "first_tree")
        cogrouped = repartition_and_group(sample_pools, *batch_keys).cogroup(
            repartition_and_group(batch_stats, *batch_keys)
        )

        def build_batch(sample_pool: pa.Table, scaler_stats: pa.Table) -> pa.Table:
            return _build_tree_batch(sample_pool, scaler_stats, n_trees, seed)

        return cls(
            scaler,
            materialize(cogrouped.applyInArrow(build_batch, _TREE_SCHEMA), "forest"),
        )

    def nodes(self) -> DataFrame:
        """Return one row per node. The root is node 1, and node i has children 2i and 2i + 1.

        Rows whose standardised feature ``feature_no`` is at or below ``cut`` go to the left child.
        Both columns are null for leaf nodes.
        """
        return self.trees.select("dataset", "tree_id", inline("nodes"))

    def score(self, df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
        """Score valid rows, replacing raw ``features`` with ``mean_path`` and ``anomaly_score``.

        Scores are in the range (0, 1].
        """
        schema = StructType([*df.drop("features").schema, *_SCORE_SCHEMA])
        return map_with_models(
            df, self._model(), "dataset", id_cols, _load_forest, schema
        )

    def score_column(self, dataset: str, features: Column) -> Column:
        """Return an ``anomaly_score`` column for raw vectors, broadcasting the dataset's forest.

        Only the feature vectors are sent to the Python workers, which suits wide DataFrames.
        """
        model = self._model().filter(col("dataset") == dataset).toArrow()
        broadcast_model = self.trees.sparkSession.sparkContext.broadcast(model)

        @arrow_udf(DOUBLE)
        def anomaly_score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            score_fn = None
            for vectors in batches:
                score_fn = score_fn or _load_forest(broadcast_model.value)
                yield score_fn(pa.table({"features": vectors}))[
                    "anomaly_score"
                ].combine_chunks()

        return anomaly_score(features)

    def _model(self) -> DataFrame:
        return self.trees.join(
            self.scaler.stats.select("dataset", "means", "scales"), "dataset"
        )

    def save(self, path: str) -> None:
        """Save the trees and scaler under ``path``, overwriting any existing model."""
        store(self.scaler.stats, files.join_path(path, "scaler"))
        store(self.trees, files.join_path(path, "trees"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "IsolationForest":
        """Load the forests written by :meth:`save`."""
        stats, trees = (
            spark.read.parquet(files.join_path(path, subdir))
            for subdir in ("scaler", "trees")
        )
        return cls(Scaler(stats), trees)


def _standardise_features(table: pa.Table, scaler_stats: pa.Table) -> np.ndarray:
    means, scales = (
        np.array(scaler_stats[name][0].as_py()) for name in ("means", "scales")
    )
    return (to_matrix(table["features"]) - means) / scales


def _build_tree_batch(
    sample_pool: pa.Table, scaler_stats: pa.Table, n_trees: int, seed: int
) -> pa.Table:
    first_tree = scaler_stats["first_tree"][0].as_py()
    tree_ids = np.arange(first_tree, n_trees + 1, dtype=np.int32)[:_TREES_PER_BATCH]
    rng = np.random.default_rng([seed % 2**64, first_tree])
    # Sort so the trees are deterministic regardless of row order after the shuffle.
    points = _standardise_features(sample_pool.sort_by("draw"), scaler_stats)
    sample_size = min(TREE_SAMPLE_ROWS, len(points))
    samples = np.stack(
        [points[rng.choice(len(points), sample_size, replace=False)] for _ in tree_ids]
    )
    nodes = _build_trees(samples, rng).sort_by("tree")
    nodes_per_tree = np.bincount(nodes["tree"].to_numpy())
    node_structs = nodes.select(_NODE_SCHEMA.names).to_struct_array().combine_chunks()
    dataset = pa.repeat(scaler_stats["dataset"][0], len(tree_ids))
    return pa.table(
        [dataset, tree_ids, to_list_array(node_structs, nodes_per_tree)],
        _TREE_SCHEMA.names,
    )


def _build_trees(samples: np.ndarray, rng: np.random.Generator) -> pa.Table:
    """Build one tree per subsample, all breadth-first together. ``points`` stays sorted by node."""
    n_trees, sample_size, n_features = samples.shape
    points = samples.reshape(-1, n_features)
    tree_ids, node_ids, row_counts = (
        np.arange(n_trees),
        np.ones(n_trees, int),
        np.full(n_trees, sample_size),
    )
    max_depth = math.ceil(math.log2(sample_size))
    levels = []
    while len(node_ids):
        offsets = np.cumsum(row_counts) - row_counts
        low, high = np.minimum.reduceat(points, offsets), np.maximum.reduceat(
            points, offsets
        )
        split_features = np.where(low < high, rng.random(low.shape), -1).argmax(axis=1)
        low, high = (
            bounds[np.arange(len(node_ids)), split_features] for bounds in (low, high)
        )
        is_leaf = (low == high) | (len(levels) == max_depth)
        split_values = np.minimum(rng.uniform(low, high), np.nextafter(high, -np.inf))
        level = {
            "tree": tree_ids,
            "node_id": node_ids.astype(np.int32),
            "depth": np.full(len(node_ids), len(levels), np.int32),
            "feature_no": pa.array(split_features + 1, pa.int32(), mask=is_leaf),
            "cut": pa.array(split_values, mask=is_leaf),
            "n_rows": row_counts.astype(np.int32),
        }
        levels.append(pa.table(level))

        internal_idx = np.flatnonzero(~is_leaf)
        points = points[np.repeat(~is_leaf, row_counts)]
        parent_idx = np.repeat(internal_idx, row_counts[internal_idx])
        child_idx = 2 * parent_idx + (
            points[np.arange(len(points)), split_features[parent_idx]]
            > split_values[parent_idx]
        )
        points = points[np.argsort(child_idx, kind="stable")]
        children, row_counts = np.unique(child_idx, return_counts=True)
        tree_ids, node_ids = (
            tree_ids[children // 2],
            2 * node_ids[children // 2] + children % 2,
        )
    return pa.concat_tables(levels)


def _load_forest(model: pa.Table) -> Callable[[pa.Table], pa.Table]:
    if model.num_rows == 0:
        raise ValueError("Cannot score rows of a dataset that had no training rows")
    path_calculator = PathLengthCalculator(model["nodes"].combine_chunks())

    def score_batch(batch: pa.Table) -> pa.Table:
        mean_path = path_calculator.mean(_standardise_features(batch, model))
        # With a single training row the expected path length is 0, so use the neutral score of 0.5.
        normalised_path = (
            mean_path / path_calculator.typical
            if path_calculator.typical
            else np.ones_like(mean_path)
        )
        scored = batch.append_column("mean_path", pa.array(mean_path))
        return scored.append_column(
            "anomaly_score", pa.array(np.exp2(-normalised_path))
        )

    return score_batch
