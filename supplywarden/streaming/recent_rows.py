"""Per-series rolling window state, persisted across micro-batches."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, collect_list, desc, inline, lit, struct

from supplywarden.distributed.windows import top_n_per_group
from supplywarden.functions.columns import alias_columns
from supplywarden.operators.rolling import WINDOW_ROWS
from supplywarden.sources.keyed import KeyedTable
from supplywarden.sources.scratch import materialize_unless_small


class RollingWindowState:
    """State table of ``keys``, a running ``n_rows`` count and the ``recent`` window by ``order``.

    Late rows are placed by sort order and evicted rows can never re-enter the window, so the state
    per series is bounded. High-volume series are truncated to one window before the shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        order: Sequence[str],
        value_col: str,
    ):
        self.table = KeyedTable(spark, path, keys)
        self._keys = list(keys)
        self._order = list(order)
        self._content = [*order, value_col]

    def _stored(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the pre-batch state of the series in ``batch_df``, even when it is replayed."""
        batch_label = str(batch_id)
        if self.table.count(before=batch_label):
            return self.table.read(before=batch_label, matching=batch_df)
        state_columns = {"n_rows": lit(0), "recent": array(struct(*self._content))}
        return batch_df.limit(0).select(*self._keys, *alias_columns(state_columns))

    def before(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the window rows retained from earlier batches for the series in ``batch_df``."""
        return self._stored(batch_df, batch_id).select(*self._keys, inline("recent"))

    def add(
        self,
        batch_df: DataFrame,
        batch_id: int,
        window_aggs: Mapping[str, Column] | None = None,
    ) -> None:
        """Upsert each series in ``batch_df``, computing ``window_aggs`` over its updated window."""
        state_df = materialize_unless_small(
            self._stored(batch_df, batch_id), "recent-rows"
        )
        retained_df = state_df.select(*self._keys, inline("recent"))
        combined_df = batch_df.select(*self._keys, *self._content).unionByName(
            retained_df
        )
        windows_df = (
            top_n_per_group(
                combined_df, self._keys, list(map(desc, self._order)), WINDOW_ROWS
            )
            .groupBy(*self._keys)
            .agg(
                collect_list(struct(*self._content)).alias("recent"),
                *alias_columns(window_aggs or {})
            )
        )
        counts_df = (
            batch_df.select(*self._keys, lit(1).alias("n_rows"))
            .unionByName(state_df.select(*self._keys, "n_rows"))
            .groupBy(*self._keys)
            .agg(F.sum("n_rows").alias("n_rows"))
        )
        self.table.upsert(str(batch_id), counts_df.join(windows_df, self._keys))
