"""Parquet tables with atomic, labelled commits.

A commit writes a new numbered directory and then a marker file. Readers rely on the markers, so
they never see a partial commit. Labels that are already committed are skipped, which makes
retrying a load or micro-batch idempotent. Markers are looked up by name and never listed, so commit
cost does not grow with the table's history. Each table supports only one writer at a time.
"""

import hashlib
import json
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from supplywarden.sources import files

# Number of snapshots to retain before the latest, since readers may still be using them.
_RETAINED_SNAPSHOTS = 8


@dataclass(frozen=True)
class Commit:
    """A single commit. ``notes`` holds any metadata returned by its write function."""

    number: int
    label: str
    path: str
    notes: Mapping = field(default_factory=dict)


class CommitLog:
    """A log of numbered, labelled commit directories under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._n_seen = 0
        self._own_folders: dict[int, files.ManagedFolder] = {}

    def count(self, before: str | None = None) -> int:
        """Count completed commits, optionally only those preceding the label ``before``."""
        count, step = self._n_seen, 1
        while step:
            if files.exists(self.spark, self._marker(count + step - 1)):
                count, step = count + step, step * 2
            else:
                step //= 2
        self._n_seen = count
        cutoff_commit = None if before is None else self.find(before)
        return cutoff_commit.number if cutoff_commit else count

    def at(self, number: int) -> Commit:
        """Return the completed commit with the given number."""
        metadata = json.loads(files.read_text(self.spark, self._marker(number)))
        return Commit(
            number, metadata["label"], self._folder(number), metadata["notes"]
        )

    def latest(self, before: str | None = None) -> Commit:
        """Return the latest completed commit, or the latest preceding the label ``before``."""
        if not (count := self.count(before)):
            raise FileNotFoundError(f"Nothing has been committed to {self.path}")
        return self.at(count - 1)

    def find(self, label: str) -> Commit | None:
        """Return the completed commit with the given label, or ``None`` if there is none."""
        for number in map(int, files.list_names(self.spark, self._attempts(label))):
            if (
                files.exists(self.spark, self._marker(number))
                and self.at(number).label == label
            ):
                return self.at(number)
        return None

    def commit(self, label: str, write_fn: Callable[[Commit], Mapping | None]) -> None:
        """Write the next commit with ``write_fn`` and publish it. No-op if ``label`` is committed."""
        if self.find(label):
            return
        spark, number = self.spark, self.count()
        commit_dir = self._folder(number)
        marker_path = self._marker(number)
        if not files.exists(spark, commit_dir):
            self._own_folders[number] = files.ManagedFolder(
                spark, commit_dir, lasting=True
            )
        notes = write_fn(Commit(number, label, commit_dir)) or {}
        files.write_text(spark, files.join_path(self._attempts(label), str(number)))
        files.write_text(
            spark, f"{marker_path}.draft", json.dumps({"label": label, "notes": notes})
        )
        files.rename(spark, f"{marker_path}.draft", marker_path)

    def _retire_all_but(self, retained_numbers: Collection[int]) -> None:
        """Delete unretained commit directories created by this instance, not by earlier runs."""
        for number in self._own_folders.keys() - retained_numbers:
            self._own_folders.pop(number).remove()

    def _folder(self, number: int) -> str:
        return files.join_path(self.path, f"{number:010d}")

    def _marker(self, number: int) -> str:
        return files.join_path(self.path, "_commits", f"{number:010d}")

    def _attempts(self, label: str) -> str:
        """Return the directory that records the commit numbers attempted for ``label``."""
        return files.join_path(
            self.path, "_labels", hashlib.sha256(label.encode()).hexdigest()[:32]
        )


class AppendTable(CommitLog):
    """An append-only table."""

    def append(self, label: str, df: DataFrame) -> None:
        """Append ``df``, unless ``label`` is already committed."""
        self.commit(
            label, lambda commit: df.write.mode("overwrite").parquet(commit.path)
        )

    def read(self, before: str | None = None) -> DataFrame:
        """Read all committed rows, or only those committed before the label ``before``."""
        return self.spark.read.parquet(
            *map(self._folder, range(self.latest(before).number + 1))
        )


class SnapshotTable(CommitLog):
    """A small table that is fully replaced by each commit."""

    def publish(self, label: str, df: DataFrame) -> None:
        """Publish ``df`` as the new snapshot, unless ``label`` is already committed."""
        self.commit(
            label, lambda commit: df.write.mode("overwrite").parquet(commit.path)
        )
        self._retire_all_but(
            range(self.count() - _RETAINED_SNAPSHOTS - 1, self.count())
        )

    def read(self, before: str | None = None) -> DataFrame:
        """Read the latest snapshot, or the latest preceding the label ``before``."""
        return self.spark.read.parquet(self.latest(before).path)
