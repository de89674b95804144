"""Weekly cold-chain breach and damage counts per route, from a carrier feed with duplicates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from supplywarden.functions.dates import parse_iso_date
from supplywarden.operators.shipments import aggregate_weekly_route_exceptions
from supplywarden.sources import files
from supplywarden.sources.keyed import KeyedTable
from supplywarden.streaming.runner import for_each_batch, deduplicate_within_batches


class RouteExceptions:
    """Deduplicates shipment records and upserts the weekly route counts changed by each batch."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self._checkpoint = files.join_path(base_dir, "checkpoint")
        self._weeks = KeyedTable(
            spark, files.join_path(base_dir, "weeks"), ["route_id", "week_start"]
        )

    def start(
        self, shipments: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query over raw shipments."""
        delivered_df = shipments.filter(parse_iso_date("delivery_date").isNotNull())
        deduplicated_df = deduplicate_within_batches(
            delivered_df.drop("shipment_row", "received_at")
        ).dropDuplicates()
        weekly_df = aggregate_weekly_route_exceptions(deduplicated_df)
        return for_each_batch(
            weekly_df, self._upsert, self._checkpoint, trigger_interval, "update"
        )

    def read(self) -> DataFrame:
        """Return the current counts per route and week."""
        return self._weeks.read()

    def _upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        self._weeks.upsert(str(batch_id), updates_df)
