"""Helpers for corpus-scale DataFrames: checkpointing, joins, sampling and group size limits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from supplywarden.distributed.joins import HotKeys, JoinSide, find_hot_keys, salted_join
from supplywarden.functions.draws import DEFAULT_SEED, uniform
from supplywarden.settings import SHUFFLE_PARTITIONS
from supplywarden.sources.scratch import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_OVERSAMPLE_ROWS = 100


def limit_arrow_batch_size(spark: SparkSession, max_bytes: int = 4_000_000) -> None:
    """Cap the Arrow batch size for the rest of the session, unless it is already configured.

    Spark's default allows a batch of texts to reach 64 MiB. Several copies of each batch are held
    off-heap, where Spark cannot spill them.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, str(max_bytes))


def checkpoint_and_cleanup(df: DataFrame, name: str) -> DataFrame:
    """Materialize ``df`` in the checkpoint directory and delete its upstream shuffle files."""
    limit_arrow_batch_size(df.sparkSession)
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, name)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def shuffle_hash_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str,
    row_id_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a materialized ``df`` to a narrow lookup table with one row per join key.

    The lookup table grows with the corpus, so this uses a shuffle hash join and never broadcasts it.
    Hot keys in ``df`` are salted.
    """
    left_side = JoinSide(df, row_id_cols, find_hot_keys(df, col(on)))
    return salted_join(
        left_side, JoinSide(lookup_df.hint("shuffle_hash"), [on], HotKeys()), on, how
    )


def bounded_sample(
    df: DataFrame, key_cols: Sequence[str], sample_size: int, total_rows: int
) -> DataFrame:
    """Sample up to ``sample_size`` rows, ordered by a ``draw`` column derived only from ``key_cols``.

    Rows with a negligible chance of selection are filtered out first. Otherwise every task would
    send ``sample_size`` rows to the single task that applies the limit.
    """
    with_draw_df = df.withColumn("draw", uniform("sample", DEFAULT_SEED, *key_cols))
    candidates_df = with_draw_df.filter(
        col("draw") * total_rows < 2 * sample_size + _OVERSAMPLE_ROWS
    )
    return candidates_df.orderBy("draw", *key_cols).limit(sample_size)


def cluster_by_key(df: DataFrame, key: str, *sort_cols: str) -> DataFrame:
    """Repartition by ``key`` and sort within partitions so that equal keys are contiguous."""
    return df.repartition(key).sortWithinPartitions(key, *sort_cols)


def compute_group_size_limit(
    spark: SparkSession, total_size: int | None, max_size: int, latitude: int
) -> int:
    """Return the size above which a group is split: ``total_size`` per shuffle partition.

    The result is clamped between ``max_size / latitude`` and ``max_size``, the memory limit.
    """
    size_per_partition = (total_size or 0) // SHUFFLE_PARTITIONS.get(spark)
    return max(1, max_size // latitude, min(size_per_partition, max_size))
