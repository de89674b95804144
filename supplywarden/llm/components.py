"""Connected components of a graph with ``bigint`` node IDs.

An edge is a row with a ``node`` and a smaller ``root``. Each iteration contracts the edges within
each task, then hooks every node to its smallest root and applies pointer jumping. Each iteration
halves the depth of the remaining trees, and no step collects all edges of a single node.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from supplywarden.llm.staging import shuffle_hash_lookup, checkpoint_and_cleanup
from supplywarden.settings import Setting

EDGE_SCHEMA = "node long, root long"

# The number of edges that a task contracts per batch.
EDGES_PER_TASK = Setting("spark.supplywarden.llm.linksPerTask", 500_000)


def union_pairs(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each pair in place (union-find). A set's label is its smallest member."""
    while True:
        left, right = labels[left], labels[right]
        disjoint = left != right
        if not disjoint.any():
            return
        left, right = left[disjoint], right[disjoint]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels[:] = grandparents


def contract_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Contract the edges so that each non-root node points to the smallest node in its component."""
    nodes, node_indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    labels = np.arange(len(nodes))
    union_pairs(labels, node_indices[: len(left)], node_indices[len(left) :])
    roots = nodes[labels]
    return pa.record_batch(
        {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the ``root`` of its component. Roots have no row of their own."""
    edges_per_task = EDGES_PER_TASK.get(edges.sparkSession)

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _coalesce_batches(batches, edges_per_task):
            yield contract_edges(batch["node"].to_numpy(), batch["root"].to_numpy())

    while True:
        edges = checkpoint_and_cleanup(edges, "links")
        n_partitions = max(1, math.ceil(edges.count() / edges_per_task))
        edges = checkpoint_and_cleanup(
            edges.coalesce(n_partitions).mapInArrow(contract_partition, EDGE_SCHEMA),
            "links",
        )
        if _is_star_forest(edges):
            return edges
        edges = _hook_and_jump(edges)


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], n_rows: int
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= n_rows:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        count("*").alias("links"), F.min("side").alias("side")
    )
    return degrees.filter("links > 1 AND side = 0").count() == 0


def _hook_and_jump(edges: DataFrame) -> DataFrame:
    min_roots = checkpoint_and_cleanup(
        edges.groupBy("node").agg(F.min("root").alias("hook")), "hooks"
    )
    hooked = shuffle_hash_lookup(edges, min_roots, "node", ["root"])
    jumped = shuffle_hash_lookup(
        hooked, min_roots.toDF("root", "above"), "root", ["node"], "left"
    )
    # Each node keeps one edge. Its other edges are reassigned to the root it is hooked to.
    src = when(col("root") == col("hook"), col("node")).otherwise(col("hook"))
    dst = coalesce("above", "root")
    rewired = jumped.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    return rewired.filter("node != root").distinct()
