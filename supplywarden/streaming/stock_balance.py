"""Current stock balances from a movement stream with duplicate and back-dated rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from supplywarden.operators.inventory import (
    compute_current_balances,
    aggregate_daily_movements,
    filter_valid_movements,
)
from supplywarden.operators.keys import SERIES_KEY
from supplywarden.sources import files
from supplywarden.sources.keyed import KeyedTable
from supplywarden.streaming.runner import for_each_batch, deduplicate_within_batches


class StockBalance:
    """Upserts the balance of every series affected by a batch.

    The stream maintains daily totals. Because stock is floored at zero each day, a back-dated
    movement can change every later day, so affected series are recomputed from those totals.
    On the first start, ``opening_stock`` is copied to a keyed table for lookup by series as well.
    """

    def __init__(self, spark: SparkSession, base_dir: str, opening_stock: DataFrame):
        def open_series_table(name: str, *extra_keys: str) -> KeyedTable:
            return KeyedTable(
                spark,
                files.join_path(base_dir, name),
                [*SERIES_KEY, *extra_keys],
                bucket_by=SERIES_KEY,
            )

        self._opening = opening_stock
        self._checkpoint = files.join_path(base_dir, "checkpoint")
        self._counts = open_series_table("opening")
        self._days = open_series_table("days", "stock_date")
        self._balances = open_series_table("balances")

    def start(
        self, movements: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query over raw movements."""
        self._counts.upsert("opening", self._opening)
        daily_df = aggregate_daily_movements(
            deduplicate_within_batches(filter_valid_movements(movements))
        )
        return for_each_batch(
            daily_df, self._revise, self._checkpoint, trigger_interval, "update"
        )

    def read(self) -> DataFrame:
        """Return the current balances."""
        return self._balances.read()

    def _revise(self, updates_df: DataFrame, batch_id: int) -> None:
        self._days.upsert(str(batch_id), updates_df)
        daily_df, opening_df = (
            table.read(matching=updates_df) for table in (self._days, self._counts)
        )
        self._balances.upsert(
            str(batch_id), compute_current_balances(daily_df, opening_df)
        )
