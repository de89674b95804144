"""Window computations for groups that may be too large for a single task.

Results match those of a standard window. Sort orders are ascending with nulls first, and must
uniquely identify each row within its group.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    sequence,
    shiftright,
    struct,
    zeroifnull,
)

from supplywarden.distributed.chunks import BoundarySampler
from supplywarden.distributed.joins import join_lookup
from supplywarden.functions.columns import alias_columns
from supplywarden.sources.scratch import is_small, materialize


def with_trailing_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    preceding: int,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    sampler: BoundarySampler | None = None,
    *,
    sort: bool = False,
) -> DataFrame:
    """Add ``build_columns(window)``, which may look back ``preceding`` rows, in one shuffle.

    The last rows of each chunk are replicated into the next to complete its first window frames,
    then dropped. With ``sort``, the same shuffle also sorts the output by ``keys`` and ``order_by``.
    """
    sampler = sampler or BoundarySampler(df.select(*keys, *order_by))
    sort_cols = [*keys, *order_by]
    boundaries = (
        sampler.ranges(sort_cols, preceding)
        if sort
        else sampler.marks(keys, order_by, preceding)
    )
    if not boundaries:
        windowed_df = df.withColumns(
            dict(build_columns(Window.partitionBy(*keys).orderBy(*order_by)))
        )
        return windowed_df.orderBy(*sort_cols) if sort else windowed_df
    # Overlap and start boundaries alternate, so a row past an odd number of them is in two chunks.
    primary_chunk = shiftright("_passed", 1)
    last_chunk = shiftright(col("_passed") + 1, 1)
    chunked_df = boundaries.count_passed(df, "_passed").withColumn(
        "_chunk", explode(sequence(primary_chunk, last_chunk))
    )
    window = Window.partitionBy(*keys, "_chunk").orderBy(*order_by)
    if sort:
        chunked_df = chunked_df.repartitionById(
            len(boundaries.values) // 2 + 1, "_chunk"
        )
    windowed_df = chunked_df.withColumns(dict(build_columns(window))).filter(
        col("_chunk") == primary_chunk
    )
    if sort:
        windowed_df = windowed_df.sortWithinPartitions(*keys, "_chunk", *order_by)
    return windowed_df.drop("_passed", "_chunk")


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add the cumulative sum of each non-null amount within its group, including the current row.

    A large group is summed per chunk, then offset by the totals of the preceding chunks. A large
    ``df`` is scanned three times, so materialize it first if it is expensive to compute.
    """

    def build_running_sums(
        window: WindowSpec, frame_end: int, values: Mapping[str, Column]
    ) -> dict[str, Column]:
        frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
        return {name: F.sum(value).over(frame) for name, value in values.items()}

    boundaries = BoundarySampler(df.select(*keys, *order_by)).marks(keys, order_by)
    if not boundaries:
        return df.withColumns(
            build_running_sums(Window.partitionBy(*keys).orderBy(*order_by), 0, amounts)
        )

    chunked_df = boundaries.count_passed(df, "_chunk")
    chunk_key = struct("_chunk", *keys).alias("_piece")
    chunk_sums = {name: col(name) for name in amounts}
    preceding_sums = build_running_sums(
        Window.partitionBy(*keys).orderBy("_chunk"), -1, chunk_sums
    )
    # Only chunks that continue a group need an offset, so there is at most one row per boundary.
    offsets_df = (
        chunked_df.groupBy("_chunk", *keys)
        .agg(*alias_columns({name: F.sum(amount) for name, amount in amounts.items()}))
        .select(chunk_key, struct(*alias_columns(preceding_sums)).alias("_carried"))
        .filter(col("_carried")[next(iter(amounts))].isNotNull())
    )
    local_sums = build_running_sums(
        Window.partitionBy(*keys, "_chunk").orderBy(*order_by), 0, amounts
    )
    return (
        chunked_df.withColumns(local_sums)
        .select("*", chunk_key)
        .join(broadcast(materialize(offsets_df, "carried")), "_piece", "left")
        .withColumns(
            {name: col(name) + zeroifnull(f"_carried.{name}") for name in amounts}
        )
        .drop("_piece", "_chunk", "_carried")
    )


def with_rank(
    df: DataFrame,
    output_col: str,
    score: Column,
    tiebreaker: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based rank per group, ordered by ``score`` descending (nulls last), then ``tiebreaker``."""
    keyed_df = df.withColumns({"_unscored": score.isNull(), "_descending": -score})
    order_by = ["_unscored", "_descending", tiebreaker]
    ranked_df = with_running_totals(keyed_df, keys, order_by, {output_col: lit(1)})
    return ranked_df.drop("_unscored", "_descending")


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    id_cols: Sequence[str],
) -> DataFrame:
    """Add group-level aggregates to each row. The grouping keys must not be null.

    A small table uses a window. A large one is aggregated and the result joined back, so that no
    task has to hold an entire group.
    """
    if is_small(df):
        window = Window.partitionBy(*keys)
        return df.withColumns(
            {name: agg.over(window) for name, agg in aggregates.items()}
        )
    aggregated_df = materialize(
        df.groupBy(*keys).agg(*alias_columns(aggregates)), "group-totals"
    )
    if keys:
        return join_lookup(df, aggregated_df, keys, id_cols)
    return df.withColumns(
        {name: aggregated_df.select(name).scalar() for name in aggregates}
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str | Column],
    order_by: Sequence[str | Column],
    n: int = 1,
) -> DataFrame:
    """Return the first ``n`` rows of each group.

    For ``n`` up to 1,000, Spark also applies the limit before the shuffle, so a skewed group
    shuffles only ``n`` rows from each task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter(col("_place") <= n).drop("_place")


def top_n_with_position(
    df: DataFrame, order_by: Sequence[str | Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows, numbered in ``list_position``, without a full sort."""
    position = F.row_number().over(Window.orderBy(*order_by)).alias("list_position")
    return df.orderBy(*order_by).limit(n).select(position, "*")
