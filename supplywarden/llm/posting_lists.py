"""Vector index based on balanced posting lists (Chen et al., SPANN, 2021).

The centroids of equally sized clusters are broadcast along with a search graph. Each vector is
assigned to its nearest centroid, and vectors near a cluster boundary are replicated to several.
An extra coordinate gives all vectors the same norm, which reduces maximum inner product search to
nearest neighbour search.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    count_if,
    lit,
    posexplode,
    size,
    sqrt,
)
from pyspark.sql.types import ArrayType, IntegerType, StructType

from supplywarden.distributed.batches import iter_row_slices, to_list_array
from supplywarden.llm.centroid_graph import (
    CentroidGraph,
    fit_balanced_centroids,
    build_centroid_edges,
)
from supplywarden.llm.staging import bounded_sample, checkpoint_and_cleanup

# Minimum number of sampled vectors per posting list.
_SAMPLES_PER_LIST = 4


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return ``vec_id``, ``embedding`` and ``norm`` for finite, non-zero vectors with an id."""
    squared_norm = aggregate("embedding", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    df = vectors.select("vec_id", "embedding", sqrt(squared_norm).alias("norm"))
    return df.filter(col("vec_id").isNotNull() & (df.norm > 0) & (df.norm < math.inf))


def embeddings_to_matrix(embeddings: pa.Array, dim: int) -> np.ndarray:
    """Convert embeddings to a float64 matrix, zero-padded or truncated to ``dim`` columns."""
    lengths = embeddings.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=dim)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        embeddings.flatten().to_numpy()
    )
    return matrix[:, :dim]


def project_to_unit_sphere(
    vectors: np.ndarray, scale: float | np.ndarray
) -> np.ndarray:
    """Divide ``vectors`` by ``scale`` and append a coordinate that gives each one unit norm."""
    scaled = vectors / scale
    extra_coordinate = np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))
    return np.column_stack([scaled, extra_coordinate]).astype(np.float32)


@dataclass(frozen=True)
class PostingIndex:
    """Materialized vectors with their posting ``lists`` (nearest first), plus list metadata."""

    vectors: DataFrame
    width: int
    graph_arrays: Broadcast
    list_sizes: np.ndarray
    home_sizes: np.ndarray


def build_index(
    vectors: DataFrame,
    list_rows: int = 64,
    max_replicas: int = 4,
    boundary_ratio: float = 1.05,
    max_sample_values: int = 8_000_000,
) -> PostingIndex:
    """Build a posting list index over all rows with a valid ``vec_id`` and ``embedding``.

    Centroids are fitted on a sample of at most ``max_sample_values`` scalar values. This also caps
    the size of the broadcast graph; once the cap is reached, lists hold more than ``list_rows``
    vectors. Distances concentrate in high dimensions, so a large ``boundary_ratio`` would
    replicate every vector.

    Rows are skipped if the id or vector is null, or if the vector is zero or has a null or
    non-finite component. Shorter vectors are treated as zero-padded. Other columns are ignored.
    """
    valid_df = filter_valid_vectors(vectors)
    n_vectors, dim, max_norm = valid_df.agg(
        count("*"), F.max(size("embedding")), F.max("norm")
    ).first()
    valid_df, dim = valid_df.drop("norm"), dim or 1
    centroids = project_to_unit_sphere(np.zeros((1, dim)), 1.0)
    if n_vectors:
        max_sample_rows = max(1, max_sample_values // dim)
        sample = bounded_sample(
            valid_df, valid_df.columns, max_sample_rows, n_vectors
        ).toArrow()
        points = project_to_unit_sphere(
            embeddings_to_matrix(sample["embedding"].combine_chunks(), dim), max_norm
        )
        n_lists = min(
            math.ceil(n_vectors / list_rows), math.ceil(len(points) / _SAMPLES_PER_LIST)
        )
        centroids = fit_balanced_centroids(points, n_lists)
    graph_broadcast = vectors.sparkSession.sparkContext.broadcast(
        (centroids, build_centroid_edges(centroids))
    )

    def assign_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        graph = CentroidGraph(*graph_broadcast.value)
        for batch in batches:
            for block in (
                batch[row_slice]
                for row_slice in iter_row_slices(len(batch), graph.block_rows)
            ):
                points = project_to_unit_sphere(
                    embeddings_to_matrix(block["embedding"], dim), max_norm
                )
                lists = to_list_array(
                    *graph.assign(points, max_replicas, boundary_ratio)
                )
                yield block.append_column("lists", lists)

    schema = StructType(list(valid_df.schema)).add("lists", ArrayType(IntegerType()))
    assigned_df = checkpoint_and_cleanup(
        valid_df.mapInArrow(assign_lists, schema), "postings"
    )
    postings = assigned_df.select(posexplode("lists").alias("rank", "list"))
    list_counts = (
        postings.groupBy("list").agg(count("*"), count_if(col("rank") == 0)).toArrow()
    )
    sizes = np.zeros((2, len(centroids)), np.int64)
    sizes[:, list_counts["list"].to_numpy()] = [
        column.to_numpy() for column in list_counts.columns[1:]
    ]
    return PostingIndex(assigned_df, dim, graph_broadcast, *sizes)
