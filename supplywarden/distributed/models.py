"""Apply per-key models, stored in a table, to the rows with the matching key."""

from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from supplywarden.distributed.batches import iter_groups, iter_row_slices
from supplywarden.distributed.joins import join_lookup
from supplywarden.settings import CHUNK_ROWS, MODEL_BROADCAST_BYTES, SHUFFLE_PARTITIONS
from supplywarden.sources.scratch import estimate_input_bytes, materialize

# Builds a batch transform function from one key's model rows (empty if the key has no model).
ModelLoader = Callable[[pa.Table], Callable[[pa.Table], pa.Table]]

_MODEL_CACHE_SIZE = 16


def map_with_models(
    df: DataFrame,
    models_df: DataFrame,
    key: str,
    id_cols: Sequence[str],
    load_model: ModelLoader,
    schema: StructType,
    batch_size: int | None = None,
) -> DataFrame:
    """Transform ``df`` with the model for each ``key``, in batches of up to about ``batch_size`` rows.

    If ``models_df`` fits the broadcast limit, ``df`` is not shuffled. Otherwise
    :func:`map_in_shards` sends each model only to the rows with its key.
    """
    spark = df.sparkSession
    batch_size = batch_size or CHUNK_ROWS.get(spark)
    if estimate_input_bytes(models_df) > MODEL_BROADCAST_BYTES.get(spark):
        shard_counts_df = df.groupBy(key).agg(
            ceil(count("*") / batch_size).alias("shards")
        )
        return map_in_shards(
            df, models_df, key, id_cols, load_model, schema, shard_counts_df
        )

    models_table = models_df.toArrow().combine_chunks()
    models_by_key = dict(iter_groups(models_table, key))
    if len(models_by_key) > _MODEL_CACHE_SIZE:
        # Sort by key so that each task loads a model once rather than once per batch.
        df = df.sortWithinPartitions(key)
    broadcast_models = spark.sparkContext.broadcast(models_by_key)
    empty_model = models_table.schema.empty_table()
    output_schema = to_arrow_schema(schema)

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_model = lru_cache(_MODEL_CACHE_SIZE)(
            lambda k: load_model(broadcast_models.value.get(k, empty_model))
        )
        for batch in batches:
            for key_value, group in iter_groups(pa.Table.from_batches([batch]), key):
                for row_slice in iter_row_slices(group.num_rows, batch_size):
                    yield from _cast_to_schema(
                        get_model(key_value)(group[row_slice]), output_schema
                    ).to_batches()

    return df.mapInArrow(transform, schema)


def map_in_shards(
    df: DataFrame,
    models_df: DataFrame,
    key: str,
    id_cols: Sequence[str],
    load_model: ModelLoader,
    schema: StructType,
    shard_counts_df: DataFrame,
) -> DataFrame:
    """Hash each key's rows into shards, cogroup each shard with the key's model, and apply it.

    ``shard_counts_df`` gives the number of ``shards`` per key; missing keys get a single shard.
    Each model must fit in one task's memory.
    """
    multi_shard_keys_df = materialize(shard_counts_df.where("shards > 1"), "shards")
    n_shards = coalesce("shards", lit(1))
    sharded_df = join_lookup(df, multi_shard_keys_df, [key], id_cols, "left").select(
        *df.columns, pmod(xxhash64(*id_cols), n_shards).alias("_shard")
    )
    replicated_models_df = models_df.join(multi_shard_keys_df, key, "left").select(
        *models_df.columns, explode(sequence(lit(0), n_shards - 1)).alias("_shard")
    )
    output_schema = to_arrow_schema(schema)

    def transform(shard: pa.Table, model: pa.Table) -> pa.Table:
        if shard.num_rows == 0:
            return output_schema.empty_table()
        return _cast_to_schema(load_model(model)(shard), output_schema)

    # toDF assigns new expression IDs, avoiding ambiguous columns if both sides share a source.
    sides = (side.toDF(*side.columns) for side in (sharded_df, replicated_models_df))
    left, right = (repartition_and_group(side, key, "_shard") for side in sides)
    return left.cogroup(right).applyInArrow(transform, schema)


def repartition_and_group(df: DataFrame, *keys: str):
    """Repartition and group by ``keys``, for work that is compute-heavy relative to its data size.

    The explicit partition count stops AQE from coalescing the groups into a few tasks.
    """
    return df.repartition(SHUFFLE_PARTITIONS.get(df.sparkSession), *keys).groupBy(*keys)


def _cast_to_schema(table: pa.Table, schema: pa.Schema) -> pa.Table:
    return table.select(schema.names).cast(schema)
