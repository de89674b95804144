"""Materialization of intermediate tables in the cluster's shared checkpoint directory.

A result that is used more than once is written as Parquet and read back. This truncates its
lineage, survives executor loss, enables column pruning in later passes, and gives the optimizer
accurate size statistics.
"""

import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from supplywarden.settings import RELEASE_BYTES, SMALL_TABLE_BYTES
from supplywarden.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_FAN_OUT_ALIAS = "supplywarden_fanned_out"

_current_scope: ContextVar[files.ManagedFolder | None] = ContextVar(
    "scratch_scope", default=None
)
_application_folders: dict[str, files.ManagedFolder] = {}
_application_folders_lock = threading.Lock()


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="supplywarden-"))
    return sc.getCheckpointDir()


def _create_scratch_folder(spark: SparkSession) -> files.ManagedFolder:
    name = f"supplywarden-{uuid.uuid4().hex}"
    return files.ManagedFolder(spark, files.join_path(get_checkpoint_root(spark), name))


def _get_application_folder(spark: SparkSession) -> files.ManagedFolder:
    app_id = spark.sparkContext.applicationId
    with _application_folders_lock:
        if app_id not in _application_folders:
            _application_folders[app_id] = _create_scratch_folder(spark)
        return _application_folders[app_id]


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path, deleted when the enclosing :func:`scratch_scope` or application ends."""
    folder = _current_scope.get() or _get_application_folder(spark)
    return files.join_path(folder.path, f"{name}-{uuid.uuid4().hex[:12]}")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialized inside the block on exit. They must not be used afterwards."""
    folder = _create_scratch_folder(spark)
    token = _current_scope.set(folder)
    try:
        yield
    finally:
        _current_scope.reset(token)
        folder.remove()


def release_shuffle_files(spark: SparkSession, output_path: str) -> None:
    """Trigger cleanup of unreferenced shuffle files if the data at ``output_path`` is large.

    Spark only detects them on garbage collection, which an idle JVM may defer for an entire job.
    """
    if files.total_bytes(spark, output_path) > RELEASE_BYTES.get(spark):
        spark._jvm.System.gc()


def store(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path``, overwriting existing output, and read it back."""
    df.write.mode("overwrite").parquet(path, compression="zstd")
    release_shuffle_files(df.sparkSession, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Compute ``df`` once, write it to the checkpoint directory and return the stored copy."""
    return store(df, new_scratch_path(df.sparkSession, name))


def read_in_written_order(stored_df: DataFrame) -> DataFrame:
    """Read a :func:`store` result in part-file order. A plain scan reads the largest files first."""
    reader = stored_df.sparkSession.read.schema(stored_df.schema)

    def union_parts(part_paths: list[str]) -> DataFrame:
        mid = len(part_paths) // 2
        return (
            union_parts(part_paths[:mid]).union(union_parts(part_paths[mid:]))
            if mid
            else reader.parquet(*part_paths)
        )

    part_paths = [unquote(uri) for uri in stored_df.inputFiles()]
    part_paths.sort(
        key=lambda path: [int(number) for number in re.findall(r"[0-9]+", path)]
    )
    # A 100% sample stops later operators being pushed into the union, so they compile only once.
    return union_parts(part_paths).sample(1.0, seed=0) if part_paths else stored_df


def materialize_result(
    spark: SparkSession, build: Callable[[], DataFrame], name: str
) -> DataFrame:
    """:func:`materialize` the result of ``build`` and delete the intermediate tables it created."""
    path = new_scratch_path(spark, name)
    with scratch_scope(spark):
        return store(build(), path)


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total stored size of the sources of ``df``. An unknown size counts as huge."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    )


def mark_fanned_out(df: DataFrame) -> DataFrame:
    """Tag ``df`` as much larger than its input, so that nothing derived from it counts as small."""
    return df.alias(_FAN_OUT_ALIAS)


def is_small(df: DataFrame) -> bool:
    """Return whether the input of ``df`` fits in one typical task and is not tagged as fanned out."""
    if estimate_input_bytes(df) > SMALL_TABLE_BYTES.get(df.sparkSession):
        return False
    return _FAN_OUT_ALIAS not in df._jdf.queryExecution().analyzed().treeString()


def materialize_unless_small(df: DataFrame, name: str) -> DataFrame:
    """:func:`materialize` ``df`` unless it is small. For tables reread only when input is large."""
    return df if is_small(df) else materialize(df, name)
