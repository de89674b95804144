"""Shared training utilities for the document classifiers: bounded sampling and an optimiser."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from supplywarden.distributed.windows import top_n_per_group
from supplywarden.functions.columns import flag
from supplywarden.llm.staging import bounded_sample, checkpoint_and_cleanup


def sample_labelled_docs(
    docs_df: DataFrame, labels_df: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return ``draw``, ``text`` and ``label`` for up to ``max_rows`` documents, sampled by id hash.

    Null ids and null labels are dropped. An id with several labels takes the maximum, and documents
    that share an id are deduplicated to one. The row limit makes it safe to broadcast the sampled
    labels.
    """
    valid_labels_df = (
        labels_df.filter(col(label_col).isNotNull())
        .groupBy("doc_id")
        .agg(F.max(flag(col(label_col).cast("int") > 0)).alias("label"))
        .join(docs_df.select("doc_id").distinct(), "doc_id", "semi")
    )
    valid_labels_df = checkpoint_and_cleanup(valid_labels_df, "labels")
    sampled_labels_df = bounded_sample(
        valid_labels_df, ["doc_id"], max_rows, valid_labels_df.count()
    )
    labelled_df = docs_df.select("doc_id", "text").join(
        broadcast(sampled_labels_df), "doc_id"
    )
    return top_n_per_group(labelled_df, ["doc_id"], [xxhash64("text")]).drop("doc_id")


def with_prediction(docs_df: DataFrame, score: Column, threshold: float) -> DataFrame:
    """Add ``score`` and ``predicted``, which is 1 if ``score >= threshold`` and 0 otherwise."""
    scored_df = docs_df.withColumn("score", score)
    return scored_df.withColumn("predicted", flag(col("score") >= threshold))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))


def minimise_with_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    lower_bounds: np.ndarray,
    steps: int,
    rate: float,
) -> np.ndarray:
    """Run Adam from zero weights with linear learning rate decay, clipping to ``lower_bounds``."""
    weights, first_moment, second_moment = np.zeros((3, len(lower_bounds)))
    for step in range(1, steps + 1):
        gradient = gradient_fn(weights)
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.05 * (gradient**2 - second_moment)
        update = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-8)
        )
        weights = np.maximum(
            weights - rate * (1 - (step - 1) / steps) * update, lower_bounds
        )
    return weights
