"""Sources, sinks and triggers shared by the streaming jobs."""

import threading
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from supplywarden.settings import MIB, SHUFFLE_PARTITIONS
from supplywarden.sources.schemas import TableSpec
from supplywarden.sources.scratch import new_scratch_path, scratch_scope

# Applied unless already set on the session. Tracking the row count costs a read per write.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_BATCH_BYTES_PER_PARTITION = 64 * MIB
_POLL_SECONDS = 5

_query_start_lock = threading.Lock()

BatchHandler = Callable[[DataFrame, int], None]


def read_file_stream(
    spark: SparkSession,
    path: str,
    table: TableSpec,
    files_per_batch: int | None = None,
    whole_backlog: bool = False,
) -> DataFrame:
    """Read the Parquet directory or single file at ``path`` as a stream.

    By default a backlog is split into batches sized to the cluster, so a failure only reprocesses
    one batch. With ``whole_backlog``, each batch reads all available files on any cluster size.
    """
    reader = spark.readStream.schema(table.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    elif not whole_backlog:
        batch_bytes = _BATCH_BYTES_PER_PARTITION * SHUFFLE_PARTITIONS.get(spark)
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    # The file source rejects a single file path, but accepts a glob that matches only that file.
    parent_dir, separator, basename = str(path).rstrip("/").rpartition("/")
    return reader.parquet(f"{parent_dir}{separator}{{{basename}}}")


def deduplicate_within_batches(stream_df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch.

    Streaming deduplication has no map-side step. This adds one, so that the copies of a heavily
    duplicated record are not all shuffled to the task that holds its state.
    """

    def drop_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            deduplicated = table.group_by(
                table.column_names, use_threads=False
            ).aggregate([])
            yield from deduplicated.to_batches()

    return stream_df.mapInArrow(drop_duplicates, stream_df.schema)


def append_to_files(
    stream_df: DataFrame,
    path: str,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append ``stream_df`` to a Parquet table through Spark's exactly-once file sink."""
    writer = stream_df.writeStream.format("parquet").option("path", path)
    return _start_query(
        stream_df.sparkSession, writer, checkpoint_dir, trigger_interval
    )


def for_each_batch(
    stream_df: DataFrame,
    handler: BatchHandler,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``handler`` with a materialized copy of each micro-batch, which it may read repeatedly.

    After a restart the last batch may be replayed with the same batch ID, so ``handler`` must
    commit its writes under that ID. Any scratch data it stages is deleted when it returns.
    """
    spark = stream_df.sparkSession

    def stage_and_handle(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            staging_path = new_scratch_path(spark, "batch")
            batch_df.write.parquet(staging_path)
            handler(spark.read.schema(batch_df.schema).parquet(staging_path), batch_id)

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(
        stage_and_handle
    )
    return _start_query(spark, writer, checkpoint_dir, trigger_interval)


def await_queries(*queries: StreamingQuery) -> None:
    """Block until all ``queries`` terminate. If one fails, stop the others and raise its error."""
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in queries:
            query.stop()


def _start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint_dir)
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    # A query copies the session config on start, so the defaults can be unset again afterwards.
    with _query_start_lock:
        unset_keys = [
            key for key in _STATE_STORE_DEFAULTS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, _STATE_STORE_DEFAULTS[key])
        try:
            return writer.start()
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
