"""Split large ordered groups into contiguous chunks.

A window processes each group in a single task. To parallelize a large group, boundaries are taken
at regular intervals from a sorted sample, and each row is assigned to a chunk by binary search.
The boundaries are literals in the query plan, so the assignment is deterministic across task
retries. Small groups are not split.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    flatten,
    from_json,
    get,
    lag,
    lit,
    row_number,
    sort_array,
    struct,
    to_json,
    transform,
)
from pyspark.sql.types import ArrayType, StructType

from supplywarden.functions.columns import flag
from supplywarden.settings import CHUNK_ROWS, SHUFFLE_PARTITIONS
from supplywarden.sources.scratch import is_small, materialize

# Limits the number of boundaries collected to the driver. Beyond it, the chunk size grows instead.
MAX_CHUNKS = 32_768
_CHUNKS_PER_PARTITION = 16
_SAMPLED_ROWS_PER_CHUNK = 512
_CHUNKS_PER_SORT = 4

# A group with fewer chunks than this fits comfortably in one task and is not split.
_MIN_CHUNKS_TO_SPLIT = 2


def with_binary_search_index(
    df: DataFrame,
    output_col: str,
    key_col: str,
    n_boundaries: int,
    get_boundary: Callable[[int, Column], Column],
) -> DataFrame:
    """Add ``output_col`` with the number of sorted boundaries less than or equal to ``key_col``.

    ``get_boundary(stride, i)`` returns the boundary at index ``(2 * i + 1) * stride - 1``, or null
    if out of range. Each search step is a separate projection, so it stays within codegen.
    """
    index = col(output_col)
    df = df.withColumn(output_col, lit(0))
    for level in reversed(range(n_boundaries.bit_length())):
        df = df.withColumn(
            output_col,
            index * 2 + flag(get_boundary(1 << level, index) <= col(key_col)),
        )
    return df


@dataclass(frozen=True)
class RangeBoundaries:
    """Sorted range boundaries, each stored as a JSON string of its key columns."""

    key: StructType
    values: Sequence[str]

    def __bool__(self) -> bool:
        return bool(self.values)

    def count_passed(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add ``output_col`` with the number of boundaries at or before each row."""

        def get_boundary(stride: int, index: Column) -> Column:
            candidates = ",".join(self.values[stride - 1 :: 2 * stride])
            return get(from_json(lit(f"[{candidates}]"), ArrayType(self.key)), index)

        keyed_df = df.withColumn("_position", struct(*self.key.names))
        indexed_df = with_binary_search_index(
            keyed_df, output_col, "_position", len(self.values), get_boundary
        )
        return indexed_df.drop("_position")


class BoundarySampler:
    """Compute boundaries for one or more sort orders from a small, lazily drawn sample of ``df``.

    If ``df`` is expensive to compute, ``draw(fraction)`` can provide a cheaper sample. Each sampled
    row must represent distinct rows of ``df``; trailing sort columns may be null or missing.
    """

    def __init__(self, df: DataFrame, draw: Callable[[float], DataFrame] | None = None):
        self._table = df
        self._draw = draw or partial(df.sample, seed=0)
        self._chunk_rows = CHUNK_ROWS.get(df.sparkSession)
        self._step = min(_SAMPLED_ROWS_PER_CHUNK, self._chunk_rows)

    @cached_property
    def _rows(self) -> DataFrame | None:
        if is_small(self._table):
            return None
        sample_df = materialize(self._draw(self._step / self._chunk_rows), "sample")
        max_chunks = min(
            MAX_CHUNKS,
            _CHUNKS_PER_PARTITION * SHUFFLE_PARTITIONS.get(sample_df.sparkSession),
        )
        return sample_df.sample(
            min(1.0, max_chunks * self._step / max(1, sample_df.count())), seed=1
        )

    def marks(
        self, keys: Sequence[str], order_by: Sequence[str], overlap: int = 0
    ) -> RangeBoundaries:
        """Return the start boundary of every chunk except the first in each group.

        With ``overlap``, each start is preceded by a second boundary at least that many rows earlier
        in the same group. Sampled rows are real rows, so an offset in the sample is a lower bound.
        """
        if self._rows is None:
            return RangeBoundaries(StructType(), [])
        order_by = [name for name in order_by if name in self._rows.columns]
        sort_keys_df = self._rows.select(*keys, *order_by)
        step = max(self._step, 2 * overlap)
        group_window = Window.partitionBy(*keys)
        ordered_window = group_window.orderBy(*order_by)
        sort_key = struct(*keys, *order_by)
        boundary_cols = (
            [lag(sort_key, overlap).over(ordered_window), sort_key]
            if overlap
            else [sort_key]
        )
        numbered_df = sort_keys_df.select(
            row_number().over(ordered_window).alias("n"),
            count("*").over(group_window).alias("total"),
            array(*boundary_cols).alias("marks"),
        )
        boundaries_df = (
            numbered_df.filter(
                f"total >= {_MIN_CHUNKS_TO_SPLIT * step} AND n > 1 AND n % {step} = 1"
            )
            .agg(sort_array(flatten(collect_list("marks"))).alias("marks"))
            .select(transform("marks", lambda boundary: to_json(boundary)))
        )
        return RangeBoundaries(sort_keys_df.schema, boundaries_df.first()[0])

    def ranges(self, order_by: Sequence[str], overlap: int = 0) -> RangeBoundaries:
        """Return the subset of table-wide :meth:`marks` that gives one range partition per task."""
        boundaries = self.marks([], order_by, overlap)
        boundaries_per_chunk = 2 if overlap else 1
        chunks_per_task = (
            len(boundaries.values)
            // boundaries_per_chunk
            // SHUFFLE_PARTITIONS.get(self._table.sparkSession)
        )
        step = max(1, min(chunks_per_task, _CHUNKS_PER_SORT))
        selected = [
            value
            for i, value in enumerate(boundaries.values)
            if i // boundaries_per_chunk % step == step - 1
        ]
        return RangeBoundaries(boundaries.key, selected)


def make_range_sorter(
    reference_df: DataFrame, order_by: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a sort function for wide tables whose sort keys are distributed as in ``reference_df``.

    Spark's ``orderBy`` computes every column twice, once only to sample the range boundaries. This
    samples just the ``order_by`` columns, once, and gives a large table more partitions rather than
    larger ones.
    """
    boundaries = BoundarySampler(reference_df.select(*order_by)).ranges(order_by)
    if not boundaries:
        return lambda df: df.orderBy(*order_by)

    def sort(df: DataFrame) -> DataFrame:
        partitioned_df = boundaries.count_passed(df, "_range")
        partitioned_df = partitioned_df.repartitionById(
            len(boundaries.values) + 1, "_range"
        )
        return partitioned_df.drop("_range").sortWithinPartitions(*order_by)

    return sort
