"""File utilities built on the Hadoop FileSystem API, so they work on any path Spark can read."""

from pyspark.sql import SparkSession


def join_path(base_dir: str, *parts: str) -> str:
    """Join ``parts`` onto ``base_dir``."""
    return "/".join([str(base_dir).rstrip("/"), *parts])


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path, without scheme or host."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in ``directory``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_file_sizes(spark: SparkSession, directory: str) -> dict[str, int]:
    """Map the name of each file directly inside ``directory`` to its size in bytes."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    file_statuses = (status for status in fs.listStatus(hadoop_path) if status.isFile())
    return {status.getPath().getName(): status.getLen() for status in file_statuses}


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of the file at ``path``, or of all files under it."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename the file ``source`` within its file system. ``target`` must not already exist."""
    fs, source_path = _get_filesystem_and_path(spark, source)
    if exists(spark, target) or not fs.rename(
        source_path, _get_filesystem_and_path(spark, target)[1]
    ):
        raise OSError(f"Cannot rename {source} to {target}")


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a string that changes when the data at ``path`` is replaced or appended to."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    modified_at = fs.getFileStatus(hadoop_path).getModificationTime()
    return f"{path}:{summary.getFileCount()}:{summary.getLength()}:{modified_at}"


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small UTF-8 file, creating its parent directory if needed."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy the file ``source`` to ``target``."""
    source_fs, source_path = _get_filesystem_and_path(spark, source)
    target_fs, target_path = _get_filesystem_and_path(spark, target)
    spark._jvm.org.apache.hadoop.io.IOUtils.copyBytes(
        source_fs.open(source_path),
        target_fs.create(target_path, True),
        spark._jsc.hadoopConfiguration(),
    )


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Recursively copy the file or directory ``source`` to ``target``."""
    fs, source_path = _get_filesystem_and_path(spark, source)
    if fs.getFileStatus(source_path).isFile():
        copy_file(spark, source, target)
        return
    for name in list_names(spark, source):
        copy(spark, join_path(source, name), join_path(target, name))


class ManagedFolder:
    """A new directory that is deleted on request or, unless ``lasting``, on application exit.

    An existing path is rejected, so only data written by the current run can ever be deleted.
    """

    def __init__(self, spark: SparkSession, path: str, lasting: bool = False):
        self.path = path
        self._system, self._location = _get_filesystem_and_path(spark, path)
        if self._system.exists(self._location):
            raise FileExistsError(path)
        if not lasting:
            self._system.mkdirs(self._location)
            self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._system.cancelDeleteOnExit(self._location)
        self._system.delete(self._location, True)
