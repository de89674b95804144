"""Stratified random train/test split with exact sizes."""

from collections.abc import Callable, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    expr,
    row_number,
    shiftright,
    struct,
    when,
)

from supplywarden.distributed.joins import join_lookup
from supplywarden.functions.draws import DEFAULT_SEED, random_bits
from supplywarden.sources.scratch import (
    estimate_input_bytes,
    materialize,
    materialize_unless_small,
)

TEST_FRACTION = 0.3
_MAX_BUCKET_BITS = 20


def is_train() -> Column:
    """Return a predicate for the training rows of :func:`with_split`."""
    return col("split") == "train"


def is_test() -> Column:
    """Return a predicate for the test rows of :func:`with_split`."""
    return col("split") == "test"


def with_split(
    df: DataFrame,
    id_cols: Sequence[str],
    *,
    by: Sequence[str] = (),
    test_share: float = TEST_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``split`` ('train' or 'test'), stratified on the binary ``label`` column.

    Each ``by`` group of ``n`` rows gets exactly ``ceil(test_share * n)`` test rows, allocated to
    the classes proportionally; ``class_rows`` and ``class_test_rows`` report the sizes. Use a
    constant label for an unstratified split.

    The test rows of a class are those with the smallest random keys. A histogram of the keys
    locates the bucket containing the cutoff, and only that bucket is sorted, which avoids a full
    shuffle. The input is scanned three times, so materialize it if it is expensive to compute.
    """
    return make_splitter(df, id_cols, by=by, test_share=test_share, seed=seed)(df)


def make_splitter(
    df: DataFrame,
    id_cols: Sequence[str],
    *,
    by: Sequence[str] = (),
    test_share: float = TEST_FRACTION,
    seed: int = DEFAULT_SEED,
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that applies :func:`with_split` to any DataFrame with the rows of ``df``.

    Row order is preserved when ``by`` is empty.
    """
    if not 0 < test_share < 1:
        raise ValueError(f"The test share must lie between 0 and 1, not {test_share}")
    strata_cols = [*by, "label"]
    random_key = random_bits("split", seed, *id_cols)
    sort_key = struct(random_key.alias("draw"), *id_cols)
    # Using about sqrt(row count) buckets keeps both the histogram and each bucket small.
    bucket_bits = min(
        _MAX_BUCKET_BITS, max(1, estimate_input_bytes(df).bit_length() // 2 - 3)
    )
    bucketed_df = df.select(
        *strata_cols,
        shiftright(random_key, 64 - bucket_bits).alias("bucket"),
        sort_key.alias("ticket"),
    )
    boundary_buckets = materialize_unless_small(
        _find_boundary_buckets(bucketed_df, by, test_share), "split-buckets"
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy(*strata_cols).orderBy("ticket")
    )
    cutoff_rows = (
        bucketed_df.join(boundary_buckets, [*strata_cols, "bucket"])
        .withColumn("place", rank_in_bucket + col("before"))
        .filter("place = greatest(class_test_rows, 1)")
        .select(
            *strata_cols,
            col("ticket").alias("_last_ticket"),
            "class_rows",
            "class_test_rows",
        )
    )
    is_test_row = (col("class_test_rows") > 0) & (sort_key <= col("_last_ticket"))
    cutoffs = materialize(cutoff_rows, "split")

    def assign_split(target_df: DataFrame) -> DataFrame:
        if by:
            joined_df = join_lookup(target_df, cutoffs, strata_cols, id_cols)
        else:
            joined_df = target_df.join(broadcast(cutoffs), strata_cols)
        return joined_df.select(
            *target_df.columns,
            when(is_test_row, "test").otherwise("train").alias("split"),
            "class_rows",
            "class_test_rows",
        )

    return assign_split


def _find_boundary_buckets(
    bucketed_df: DataFrame, by: Sequence[str], test_share: float
) -> DataFrame:
    """Find the bucket containing the last test row of each class.

    Also returns the class sizes and ``before``, the number of rows in earlier buckets.
    """
    group_window = Window.partitionBy(*by)
    class_window = Window.partitionBy(*by, "label")
    # Decimal arithmetic keeps the ceiling and the half-up rounding exact at any row count.
    n_test = ceil(col("all_rows").cast("decimal(18, 0)") * Decimal(str(test_share)))
    n_positive_test = expr("(2 * test_rows * positives + all_rows) div (2 * all_rows)")
    n_class_test = when(col("label") == 1, n_positive_test).otherwise(
        col("test_rows") - n_positive_test
    )
    return (
        bucketed_df.groupBy(*by, "label", "bucket")
        .agg(count("*").alias("n"))
        .withColumns(
            {
                "all_rows": F.sum("n").over(group_window),
                "positives": F.sum(col("n") * col("label")).over(group_window),
                "class_rows": F.sum("n").over(class_window),
                "before": F.sum("n").over(class_window.orderBy("bucket")) - col("n"),
            }
        )
        .withColumn("test_rows", n_test)
        .withColumn("class_test_rows", n_class_test.cast("long"))
        .filter("greatest(class_test_rows, 1) BETWEEN before + 1 AND before + n")
        .select(*by, "label", "bucket", "before", "class_rows", "class_test_rows")
    )
