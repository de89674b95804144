"""Equi-joins that handle data skew by salting hot keys.

Adaptive query execution (AQE) only splits very large skewed partitions, and never on the nullable
side of an outer join. These joins detect hot keys from a sample first. Rows with a hot key are
spread across several salts, and the matching rows on the other side are replicated for each salt.
Other keys are joined as usual.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from supplywarden.settings import CHUNK_ROWS, SHUFFLE_PARTITIONS
from supplywarden.sources.scratch import is_small

# Any key outside the top 1,000 accounts for under 0.1% of the rows and is not salted.
MAX_HOT_KEYS = 1000
_SAMPLED_ROWS_PER_HOT_KEY = 50
_SALTS_PER_PARTITION = 4

# A key that is frequent on both sides is hot once its join output exceeds this many chunks.
_HOT_PAIR_THRESHOLD_CHUNKS = 20


@dataclass(frozen=True)
class HotKeys:
    """The skewed key values on one side of a join, and the number of salts to spread them across."""

    values: Sequence = ()
    salts: int = 1

    def __bool__(self) -> bool:
        return bool(self.values)

    def one_salt(self, key: Column, id_cols: Sequence[str]) -> Column:
        """Return the salt for a row on the skewed side. It is a hash, so task retries are deterministic."""
        salt = pmod(F.hash(*id_cols), lit(self.salts))
        return when(key.isin(*self.values), salt).otherwise(0)

    def every_salt(self, key: Column) -> Column:
        """Return a generator expression that replicates a row on the other side per salt of its key."""
        max_salt = when(key.isin(*self.values), self.salts - 1).otherwise(0)
        return explode(sequence(lit(0), max_salt))


def find_hot_keys(df: DataFrame, key: Column) -> HotKeys:
    """Estimate from a sample which non-null values of ``key`` have more than one chunk of rows."""
    if is_small(df):
        return HotKeys()
    spark = df.sparkSession
    chunk_rows = CHUNK_ROWS.get(spark)
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / chunk_rows)
    top_keys = (
        df.select(key.alias("key"))
        .sample(fraction, seed=0)
        .groupBy("key")
        .agg((count("key") / (fraction * chunk_rows)).alias("chunks"))
        .filter("chunks > 1")
        .orderBy(desc("chunks"))
        .take(MAX_HOT_KEYS)
    )
    if not top_keys:
        return HotKeys()
    max_salts = _SALTS_PER_PARTITION * SHUFFLE_PARTITIONS.get(spark)
    return HotKeys(
        [row.key for row in top_keys], min(math.ceil(top_keys[0].chunks), max_salts)
    )


def find_many_to_many_hot_keys(
    left: DataFrame, right: DataFrame, key: Column
) -> tuple[HotKeys, HotKeys]:
    """Return the keys to salt on each side of a many-to-many join, even if the inputs are small.

    A key is salted on any side where it has more than one chunk of rows. A key that is moderately
    frequent on both sides but produces many chunks of output is salted on its larger side.
    """
    spark = left.sparkSession
    chunk_rows = CHUNK_ROWS.get(spark)
    fraction = min(
        1.0, _HOT_PAIR_THRESHOLD_CHUNKS * _SAMPLED_ROWS_PER_HOT_KEY / chunk_rows
    )
    left_sample, right_sample = (
        df.sample(fraction, seed=side).select(key.alias("key"), lit(side).alias("side"))
        for side, df in enumerate((left, right))
    )
    estimated_counts = array(
        *(count_if(col("side") == side) / fraction for side in (0, 1))
    )
    top_keys = (
        left_sample.union(right_sample)
        .dropna()
        .groupBy("key")
        .agg(estimated_counts.alias("sizes"))
        .withColumn(
            "chunks", expr("greatest(sizes[0], 1) * greatest(sizes[1], 1)") / chunk_rows
        )
        .filter(
            (array_max("sizes") > chunk_rows)
            | (col("chunks") > _HOT_PAIR_THRESHOLD_CHUNKS)
        )
        .orderBy(desc("chunks"))
        .take(MAX_HOT_KEYS)
    )

    def get_hot_keys(side: int) -> HotKeys:
        side_keys = [
            row
            for row in top_keys
            if row.sizes[side] >= min(max(row.sizes), chunk_rows)
        ]
        n_chunks = math.ceil(side_keys[0].chunks) if side_keys else 1
        max_salts = _SALTS_PER_PARTITION * SHUFFLE_PARTITIONS.get(spark)
        return HotKeys([row.key for row in side_keys], min(n_chunks, max_salts))

    return get_hot_keys(0), get_hot_keys(1)


@dataclass(frozen=True)
class JoinSide:
    """One input to :func:`salted_join`: a DataFrame, its unique row ID columns and its hot keys."""

    rows: DataFrame
    row_id: Sequence[str]
    hot: HotKeys


def salted_join(
    left: JoinSide, right: JoinSide, on: str, how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join on one column, salting hot keys on either or both sides."""
    join_key = col(on)
    left_df = left.rows
    right_df = right.rows
    salt_cols = []
    if left.hot:
        salt_cols.append("_left_salt")
        left_df = left_df.withColumn(
            "_left_salt", left.hot.one_salt(join_key, left.row_id)
        )
        right_df = right_df.withColumn("_left_salt", left.hot.every_salt(join_key))
    if right.hot:
        salt_cols.append("_right_salt")
        left_df = left_df.withColumn("_right_salt", right.hot.every_salt(join_key))
        right_df = right_df.withColumn(
            "_right_salt", right.hot.one_salt(join_key, right.row_id)
        )
    joined_df = left_df.join(right_df, [on, *salt_cols], how).drop(*salt_cols)
    if how == "left" and right.hot:
        # A hot key always has matches, so drop left-side replicas whose salt matched nothing.
        is_hot = join_key.isin(*right.hot.values).eqNullSafe(True)
        joined_df = joined_df.filter(col(right.row_id[0]).isNotNull() | ~is_hot)
    return joined_df


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    id_cols: Sequence[str],
    how: str = "inner",
    *,
    many_rows_per_key: bool = False,
) -> DataFrame:
    """Join ``df`` to a lookup table with unique keys: broadcast it if small, else salt hot keys.

    ``how`` is ``inner``, ``left``, ``semi`` or ``anti``. With ``many_rows_per_key`` the lookup is
    a small share of each partition, so a shuffle hash join is used to avoid sorting ``df``.
    """
    if is_small(lookup_df):
        return df.join(broadcast(lookup_df), list(on), how)
    if many_rows_per_key:
        lookup_df = lookup_df.hint("shuffle_hash")
    key_hash = xxhash64(*on)
    hot_keys = find_hot_keys(df, key_hash)
    if not hot_keys:
        return df.join(lookup_df, list(on), how)
    salted_df = df.withColumn("_salt", hot_keys.one_salt(key_hash, id_cols))
    replicated_df = lookup_df.withColumn("_salt", hot_keys.every_salt(key_hash))
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")
