"""Approximate maximum inner product search over posting lists.

A query probes the lists whose centroid distance is within a ratio of its nearest centroid's. The
ratio is the smallest that reaches the target recall against brute force on a sample of the queries.

Neighbouring lists are grouped into shards (the ``pack`` column), and an oversized list is split
across several shards. A task holds one shard in memory and streams the queries that probe it.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, dense_rank, desc, lit, xxhash64
from pyspark.sql.types import StructType

from supplywarden.distributed.batches import iter_row_slices, to_list_array
from supplywarden.llm.arrays import lengths_to_parent_indices, ranges, find_runs
from supplywarden.llm.centroid_graph import CentroidGraph
from supplywarden.llm.posting_lists import (
    PostingIndex,
    embeddings_to_matrix,
    project_to_unit_sphere,
    filter_valid_vectors,
)
from supplywarden.llm.staging import bounded_sample, compute_group_size_limit
from supplywarden.settings import SHUFFLE_PARTITIONS, Setting

# Approximate maximum number of vector components per shard.
VALUES_PER_SHARD = Setting("spark.supplywarden.llm.packValues", 4_000_000)

_MAX_SCORES_PER_BATCH = 1 << 22
_PRUNING_RATIOS = [*(1 + np.geomspace(1e-4, 1e2, 255)), math.inf]


@dataclass(frozen=True)
class PruningConfig:
    """A centroid distance ratio and its measured recall."""

    ratio: float
    recall: float


def tune_pruning(
    index: PostingIndex,
    queries_df: DataFrame,
    k: int,
    recall: float = 0.97,
    max_queries: int = 256,
) -> PruningConfig:
    """Find the smallest ratio that reaches ``recall`` on a sample of up to ``max_queries`` queries."""
    valid_df = filter_valid_vectors(queries_df).drop("norm")
    sample = bounded_sample(
        valid_df, valid_df.columns, max_queries, valid_df.count()
    ).toArrow()
    query_matrix = embeddings_to_matrix(
        sample["embedding"].combine_chunks(), index.width
    )
    ground_truth = _brute_force_search(
        index, query_matrix, sample["vec_id"].to_numpy(), k
    )
    if not len(ground_truth):
        return PruningConfig(math.inf, 1.0)
    lists = ground_truth["lists"].combine_chunks()
    neighbour_idx = lists.value_parent_indices().to_numpy()
    query_list_pairs = (
        ground_truth["query_id"].to_numpy()[neighbour_idx],
        lists.flatten().to_numpy(),
    )
    graph = CentroidGraph(*index.graph_arrays.value)

    def evaluate_ratio(ratio: float) -> PruningConfig:
        probe_mask = graph.select(
            _normalise_queries(query_matrix), ratio, index.home_sizes, k + 1
        )
        return PruningConfig(
            float(ratio),
            len(np.unique(neighbour_idx[probe_mask[query_list_pairs]]))
            / len(ground_truth),
        )

    return evaluate_ratio(
        _PRUNING_RATIOS[
            bisect_left(
                _PRUNING_RATIOS[:-1], recall, key=lambda r: evaluate_ratio(r).recall
            )
        ]
    )


def find_nearest_neighbours(
    index: PostingIndex,
    queries_df: DataFrame,
    k: int = 20,
    pruning: PruningConfig | None = None,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's approximate top ``k``.

    ``queries_df`` has ``vec_id`` and ``embedding`` columns; invalid vectors produce no rows. The
    score is the double-precision inner product of the original vectors, and ties go to the smaller
    id. A query never matches its own id. Duplicate rows count once, and queries with the same id
    share one ranking. Other columns are ignored, and an empty index or query table gives an empty
    result.
    """
    ratio = (pruning or tune_pruning(index, queries_df, k)).ratio
    spark = queries_df.sparkSession
    dim = index.width
    broadcast_graph = index.graph_arrays
    max_shard_rows = VALUES_PER_SHARD.get(spark) // dim
    rows_per_shard = compute_group_size_limit(
        spark, int(index.list_sizes.sum()), max_shard_rows, latitude=32
    )
    layout = _ShardLayout(index.list_sizes, rows_per_shard)
    home_sizes = index.home_sizes

    def route_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_idx, list_ids = _entries(batch)
            shard_offsets = batch["draw"].to_numpy()[row_idx] % layout.shards[list_ids]
            yield _assign_to_shards(
                batch, row_idx, list_ids, layout.first[list_ids] + shard_offsets
            )

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        graph = CentroidGraph(*broadcast_graph.value)
        block_rows = min(graph.block_rows, _MAX_SCORES_PER_BATCH // layout.shards.sum())
        for batch in batches:
            for block in (
                batch[row_slice]
                for row_slice in iter_row_slices(len(batch), block_rows)
            ):
                unit_queries = _normalise_queries(
                    embeddings_to_matrix(block["embedding"], dim)
                )
                row_idx, list_ids = np.nonzero(
                    graph.select(unit_queries, ratio, home_sizes, k + 1)
                )
                shard_counts = layout.shards[list_ids]
                probes = np.repeat(row_idx, shard_counts), np.repeat(
                    list_ids, shard_counts
                )
                yield _assign_to_shards(
                    block, *probes, ranges(layout.first[list_ids], shard_counts)
                )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (_, is_query), sections in groupby(
            _iter_shard_sections(batches), lambda section: section[0]
        ):
            if is_query:
                yield from (
                    matches
                    for _, batch in sections
                    for matches in shard.search(batch, k)
                )
            else:
                shard = _IndexShard(
                    pa.concat_batches([batch for _, batch in sections]), dim
                )

    id_type = index.vectors.schema["vec_id"].dataType.simpleString()
    valid_queries_df = filter_valid_vectors(queries_df).select(
        col("vec_id").cast(id_type), "embedding"
    )
    vectors_df = index.vectors.withColumn("draw", xxhash64("vec_id", "embedding"))
    routed_dfs = [
        df.mapInArrow(route_fn, _build_sharded_schema(df)).withColumn(
            "is_query", lit(is_query)
        )
        for df, route_fn, is_query in (
            (vectors_df, route_vectors, False),
            (valid_queries_df, route_queries, True),
        )
    ]
    # Shards are similar in size and expensive to search, so assign them round-robin, not by hash.
    n_partitions = SHUFFLE_PARTITIONS.get(spark)
    partition_id = (col("pack") % n_partitions).cast("int")
    partitioned_df = (
        routed_dfs[0].union(routed_dfs[1]).repartitionById(n_partitions, partition_id)
    )
    schema = f"query_id {id_type}, vec_id {id_type}, score double"
    candidates_df = partitioned_df.sortWithinPartitions("pack", "is_query").mapInArrow(
        search_partition, schema
    )
    return _merge_top_k(candidates_df, k).select("query_id", "rank", "vec_id", "score")


def _normalise_queries(queries: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(queries, axis=1, keepdims=True)
    return project_to_unit_sphere(queries, np.where(norms > 0, norms, 1))


def _merge_top_k(candidates_df: DataFrame, k: int) -> DataFrame:
    window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked_df = candidates_df.withColumn("rank", dense_rank().over(window)).filter(
        col("rank") <= k
    )
    return ranked_df.dropDuplicates(["query_id", "rank"])


def _brute_force_search(
    index: PostingIndex, queries: np.ndarray, query_ids: np.ndarray, k: int
) -> pa.Table:
    """Return exact neighbours and their lists for a few queries; ``query_id`` is the query's row index."""
    dim = index.width

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard = _IndexShard(batch, dim)
            query_idx, vector_idx, scores = shard.best(
                queries, query_ids, queries @ shard.matrix.T, k
            )
            neighbours = shard.rows.select(["vec_id", "lists"]).take(vector_idx)
            yield pa.record_batch(
                [*neighbours.columns, query_idx, scores], schema.names
            )

    schema = StructType(list(index.vectors.select("vec_id", "lists").schema))
    schema = schema.add("query_id", "long").add("score", "double")
    return _merge_top_k(index.vectors.mapInArrow(scan_partition, schema), k).toArrow()


class _ShardLayout:
    """The first shard id and shard count of each posting list (usually one, zero if empty)."""

    def __init__(self, list_sizes: np.ndarray, rows_per_shard: int):
        self.shards = -(-list_sizes // rows_per_shard)
        self.first = (np.cumsum(list_sizes) - list_sizes) // rows_per_shard


def _build_sharded_schema(df: DataFrame) -> str:
    vector_dtypes = df.select("vec_id", "embedding").dtypes
    return ", ".join([*map(" ".join, vector_dtypes), "lists array<int>", "pack long"])


def _entries(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Explode the ``lists`` column into parallel arrays of row indices and list ids."""
    lists = batch["lists"]
    return (
        lengths_to_parent_indices(lists.value_lengths().to_numpy()),
        lists.flatten().to_numpy(),
    )


def _assign_to_shards(
    batch: pa.RecordBatch,
    row_idx: np.ndarray,
    list_ids: np.ndarray,
    shard_ids: np.ndarray,
) -> pa.RecordBatch:
    """Return one row per (vector, shard) pair, with the vector's list ids in that shard."""
    order = np.lexsort((shard_ids, row_idx))
    run_starts, counts = find_runs(row_idx[order], shard_ids[order])
    vectors = batch.select(["vec_id", "embedding"]).take(row_idx[order[run_starts]])
    columns = [
        *vectors.columns,
        to_list_array(list_ids[order].astype(np.int32), counts),
        shard_ids[order[run_starts]],
    ]
    return pa.record_batch(columns, ["vec_id", "embedding", "lists", "pack"])


def _iter_shard_sections(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    for batch in batches:
        shard_ids = batch["pack"].to_numpy()
        is_query = batch["is_query"].to_numpy(zero_copy_only=False)
        for start, length in zip(*find_runs(shard_ids, is_query), strict=True):
            yield (shard_ids[start], is_query[start]), batch.slice(start, length)


def _group_rows_by_list(batch: pa.RecordBatch) -> dict[int, np.ndarray]:
    row_idx, list_ids = _entries(batch)
    order = np.argsort(list_ids, kind="stable")
    run_starts, _ = find_runs(list_ids[order])
    return dict(
        zip(
            list_ids[order[run_starts]].tolist(),
            np.split(row_idx[order], run_starts[1:]),
            strict=True,
        )
    )


class _IndexShard:
    """An in-memory shard of posting lists, with duplicate rows removed."""

    def __init__(self, batch: pa.RecordBatch, dim: int):
        batch = batch.sort_by("vec_id")
        ids = batch["vec_id"].to_numpy(zero_copy_only=False)
        matrix = embeddings_to_matrix(batch["embedding"], dim)
        distinct_idx, _ = find_runs(ids, *matrix.T)
        self.rows = batch.take(distinct_idx)
        self._ids = ids[distinct_idx]
        self.matrix = matrix[distinct_idx]
        self._largest_norm = np.linalg.norm(self.matrix, axis=1).max()
        self._members = _group_rows_by_list(self.rows)

    def search(self, query_batch: pa.RecordBatch, k: int) -> Iterator[pa.RecordBatch]:
        """Yield each query's top ``k`` matches from the lists it probes in this shard."""
        for row_slice in iter_row_slices(
            len(query_batch), _MAX_SCORES_PER_BATCH // len(self._ids)
        ):
            block = query_batch[row_slice]
            queries = embeddings_to_matrix(block["embedding"], self.matrix.shape[1])
            scores = np.full((len(queries), len(self._ids)), -np.inf)
            for list_id, query_rows in _group_rows_by_list(block).items():
                if (vector_rows := self._members.get(list_id)) is not None:
                    scores[query_rows[:, None], vector_rows] = (
                        queries[query_rows] @ self.matrix[vector_rows].T
                    )
            query_ids = block["vec_id"]
            query_idx, vector_idx, top_scores = self.best(
                queries, query_ids.to_numpy(zero_copy_only=False), scores, k
            )
            columns = [
                query_ids.take(query_idx),
                self.rows["vec_id"].take(vector_idx),
                top_scores,
            ]
            yield pa.record_batch(columns, ["query_id", "vec_id", "score"])

    def best(
        self, queries: np.ndarray, query_ids: np.ndarray, scores: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, vector index and exact score of each query's top ``k`` ``scores``.

        Rounding in a matrix product varies by position. Candidates in or within rounding error of the
        top ``k`` are therefore rescored in a fixed summation order, so identical vectors tie exactly.
        """
        scores[query_ids[:, None] == self._ids] = -np.inf
        kth = max(0, len(self._ids) - k)
        tolerance = 1e-12 * self._largest_norm * np.linalg.norm(queries, axis=1)
        cutoff = np.partition(scores, kth)[:, kth] - tolerance
        query_idx, vector_idx = np.nonzero(
            scores >= np.maximum(cutoff, np.finfo(float).min)[:, None]
        )
        exact_scores = np.zeros(len(query_idx))
        for query_component, vector_component in zip(
            queries.T, self.matrix.T, strict=True
        ):
            exact_scores += query_component[query_idx] * vector_component[vector_idx]
        order = np.lexsort((-exact_scores, query_idx))
        run_starts, counts = find_runs(query_idx)
        top_k_idx = order[ranges(run_starts, np.minimum(counts, k))]
        return query_idx[top_k_idx], vector_idx[top_k_idx], exact_scores[top_k_idx]
