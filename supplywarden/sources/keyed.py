"""A commit-log table with upserts and lookups by key, whose cost scales with the keys touched."""

import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, rank
from pyspark.sql.types import StructType

from supplywarden.distributed.chunks import RangeBoundaries, BoundarySampler
from supplywarden.distributed.joins import join_lookup
from supplywarden.settings import SMALL_TABLE_BYTES
from supplywarden.sources import files
from supplywarden.sources.commits import Commit, CommitLog
from supplywarden.sources.scratch import (
    estimate_input_bytes,
    scratch_scope,
    materialize_unless_small,
)

_COMMIT_NO_COLUMN = "_commit_no"
_BUCKET_COLUMN = "bucket_no"
_MARKS_FILE = "_marks.json"


def every_version(versions: DataFrame) -> DataFrame:
    """Keep all versions of each key. Use as ``resolve`` for an append-only table."""
    return versions


class KeyedTable(CommitLog):
    """A merge-on-read table in which an upsert writes only the rows of the keys it changes.

    Reads merge the versions of each key with ``resolve``; by default the latest commit wins.

    A large commit is range-partitioned into buckets on ``bucket_by``, a subset of the key columns.
    A lookup scans only the buckets that contain its keys. Unlike hash partitioning, this keeps ids
    issued together in one bucket, so even a large batch of recent ids skips the older buckets.

    Compaction is size-tiered: once ``compact_every`` commits are live, the next commit also merges
    in recent commits of comparable or smaller size. A large old commit is therefore rewritten only
    when the accumulated changes approach its size. Directories superseded by one compaction are
    deleted during the next, provided the same run wrote them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        resolve: Callable[[DataFrame], DataFrame] | None = None,
        *,
        bucket_by: Sequence[str] | None = None,
        compact_every: int = 16,
    ):
        super().__init__(spark, path)
        self.keys = list(keys)
        self._bucket_by = list(bucket_by or keys)
        self._resolve = resolve or self._latest_version
        self._compact_every = compact_every

    def upsert(self, label: str, df: DataFrame, **metadata) -> None:
        """Upsert ``df`` by key and store ``metadata`` with the commit. Idempotent per ``label``."""
        self.commit(label, lambda commit: {**metadata, **self._write(commit, df)})

    def read(
        self, before: str | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Return the current snapshot, or the snapshot preceding the commit labeled ``before``.

        If ``matching`` is given, the result is semi-joined to it on the ``bucket_by`` columns.
        """
        live_commits = self._live(self.latest(before).number + 1)
        if matching is None:
            versions = self._scan(
                live_commits[-1], [commit.path for commit in live_commits]
            )
        else:
            keys_df = materialize_unless_small(
                matching.select(self._bucket_by).distinct(), "wanted-keys"
            )
            paths = [
                path
                for commit in live_commits
                for path in self._folders_holding(keys_df, commit)
            ]
            candidates_df = self._scan(live_commits[-1], paths)
            versions = join_lookup(
                candidates_df, keys_df, self._bucket_by, self.keys, "semi"
            )
            versions = versions.select(candidates_df.columns)
        return (self._resolve(versions) if len(live_commits) > 1 else versions).drop(
            _COMMIT_NO_COLUMN
        )

    def live_commits(self) -> list[Commit]:
        """Return the commits not yet superseded by a compaction, oldest first."""
        return self._live(self.count())

    def _live(self, commit_count: int) -> list[Commit]:
        live_commits = []
        while commit_count:
            live_commits.insert(0, self.at(commit_count - 1))
            commit_count = live_commits[0].notes["covers_from"]
        return live_commits

    def _write(self, commit: Commit, df: DataFrame) -> Mapping:
        live_commits = self._live(commit.number)
        commit_no = lit(commit.number)
        with scratch_scope(self.spark):
            output_df = versions = materialize_unless_small(df, "changes").withColumn(
                _COMMIT_NO_COLUMN, commit_no
            )
            if to_compact := self._due_for_compaction(
                live_commits, estimate_input_bytes(output_df)
            ):
                self._retire_all_but(
                    [retained.number for retained in (*live_commits, commit)]
                )
                existing_df = self._scan(
                    live_commits[-1], [older.path for older in to_compact]
                )
                versions = existing_df.unionByName(output_df)
                output_df = self._resolve(versions).withColumn(
                    _COMMIT_NO_COLUMN, commit_no
                )
            boundaries = BoundarySampler(versions.select(self._bucket_by)).marks(
                [], self._bucket_by
            )
            self._store(output_df, boundaries, commit.path)
        return {
            "covers_from": (
                to_compact[-1].notes["covers_from"] if to_compact else commit.number
            ),
            "bytes": files.total_bytes(self.spark, commit.path),
            "schema": output_df.schema.jsonValue(),
        }

    def _due_for_compaction(
        self, live_commits: Sequence[Commit], n_bytes: int
    ) -> list[Commit]:
        """Return the recent commits to compact into a new commit of ``n_bytes``, newest first."""
        to_compact = []
        small_table_bytes = SMALL_TABLE_BYTES.get(self.spark)
        for commit in reversed(
            live_commits if len(live_commits) >= self._compact_every else []
        ):
            if to_compact and commit.notes["bytes"] > max(
                2 * n_bytes, small_table_bytes
            ):
                break
            to_compact.append(commit)
            n_bytes += commit.notes["bytes"]
        return to_compact

    def _store(self, df: DataFrame, boundaries: RangeBoundaries, path: str) -> None:
        writer = df.write
        if boundaries:
            # Rebalancing writes one file for most buckets and splits a skewed bucket across tasks.
            bucketed_df = boundaries.count_passed(df, _BUCKET_COLUMN).hint(
                "rebalance", _BUCKET_COLUMN
            )
            writer = bucketed_df.write.partitionBy(_BUCKET_COLUMN)
        writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
            path
        )
        files.write_text(
            self.spark,
            files.join_path(path, _MARKS_FILE),
            json.dumps(boundaries.values),
        )

    def _folders_holding(self, keys_df: DataFrame, commit: Commit) -> list[str]:
        """Return the paths in ``commit`` to scan for ``keys_df``. The bucket count is bounded."""
        boundaries_json = files.read_text(
            self.spark, files.join_path(commit.path, _MARKS_FILE)
        )
        if not (
            boundaries := RangeBoundaries(keys_df.schema, json.loads(boundaries_json))
        ):
            return [commit.path]
        buckets = (
            boundaries.count_passed(keys_df, _BUCKET_COLUMN)
            .select(_BUCKET_COLUMN)
            .distinct()
            .collect()
        )
        if 2 * len(buckets) > len(boundaries.values):
            return [commit.path]
        paths = (
            files.join_path(commit.path, f"{_BUCKET_COLUMN}={bucket}")
            for (bucket,) in sorted(buckets)
        )
        return [path for path in paths if files.exists(self.spark, path)]

    def _scan(self, latest_commit: Commit, paths: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(
            StructType.fromJson(latest_commit.notes["schema"])
        )
        return reader.parquet(*paths, recursiveFileLookup=True)

    def _latest_version(self, versions: DataFrame) -> DataFrame:
        newest_first = Window.partitionBy(*self.keys).orderBy(desc(_COMMIT_NO_COLUMN))
        ranked_df = versions.withColumn("_age", rank().over(newest_first))
        return ranked_df.filter("_age = 1").drop("_age")
