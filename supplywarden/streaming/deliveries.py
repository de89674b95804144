"""Joining the order and shipment streams, and alerting on delivery problems."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from supplywarden.distributed.threads import run_together
from supplywarden.functions.columns import concat_codes, has_text
from supplywarden.operators.deliveries import build_arrived_deliveries
from supplywarden.operators.keys import DELIVERY_KEY
from supplywarden.operators.validation import is_valid_order
from supplywarden.sources import files
from supplywarden.sources.commits import AppendTable
from supplywarden.sources.keyed import KeyedTable, every_version
from supplywarden.sources.scratch import materialize_unless_small
from supplywarden.streaming.runner import BatchHandler, for_each_batch

# Alert codes mapped to the flag columns that trigger them, in reporting order.
ALERT_FLAG_COLUMNS = {
    "COLD_CHAIN": "cold_chain_breach",
    "DAMAGE": "damage_flag",
    "BACKORDER": "backorder_flag",
    "OVERDUE": "late_flag",
}

_FREE_TEXT_COLUMNS = ("order_channel", "anomaly_type_gen", "shipment_id")


def open_order_id_table(
    spark: SparkSession, path: str, row_number_column: str
) -> KeyedTable:
    """Open an append-only table for the rows of a feed, bucketed for lookups by ``order_id``."""
    return KeyedTable(
        spark,
        path,
        ["order_id", row_number_column],
        every_version,
        bucket_by=["order_id"],
    )


class DeliveryJoiner:
    """Joins raw order and shipment streams into deliveries, regardless of arrival order or delay.

    Rows are buffered in tables bucketed by order id, and each micro-batch is joined to only the
    buckets it touches. A stream-stream join would permanently pin an id to one state partition.
    These joins are replanned for every batch, so an id is salted as soon as it becomes a hot key.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self._checkpoint = files.join_path(base_dir, "checkpoint")
        self._orders = open_order_id_table(
            spark, files.join_path(base_dir, "orders"), "order_row"
        )
        self._shipments = open_order_id_table(
            spark, files.join_path(base_dir, "shipments"), "shipment_row"
        )

    def start(
        self,
        orders: DataFrame,
        shipments: DataFrame,
        handler: BatchHandler,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start the join, calling ``handler`` with the deliveries matched in each micro-batch."""
        streams = {
            "order": orders.filter(is_valid_order()),
            "shipment": shipments.filter(has_text("order_id")),
        }
        order_structs, shipment_structs = (
            df.drop(*_FREE_TEXT_COLUMNS).select(struct("*").alias(name))
            for name, df in streams.items()
        )
        combined_df = order_structs.unionByName(
            shipment_structs, allowMissingColumns=True
        )
        return for_each_batch(
            combined_df,
            partial(self._match, handler),
            self._checkpoint,
            trigger_interval,
        )

    def _match(self, handler: BatchHandler, batch_df: DataFrame, batch_id: int) -> None:
        label = str(batch_id)
        orders, shipments = (
            batch_df.filter(col(name).isNotNull()).select(f"{name}.*")
            for name in batch_df.columns
        )

        def read_buffered(table: KeyedTable, matching: DataFrame) -> DataFrame:
            return materialize_unless_small(
                table.read(before=label, matching=matching), "waiting"
            )

        delivery_dfs = [build_arrived_deliveries(orders, shipments)]
        if self._orders.count(before=label):
            delivery_dfs.append(
                build_arrived_deliveries(orders, read_buffered(self._shipments, orders))
            )
            delivery_dfs.append(
                build_arrived_deliveries(
                    read_buffered(self._orders, shipments), shipments
                )
            )
        run_together(
            batch_df.sparkSession,
            lambda: handler(reduce(DataFrame.unionByName, delivery_dfs), batch_id),
            lambda: self._orders.upsert(label, orders),
            lambda: self._shipments.upsert(label, shipments),
        )


class DeliveryAlerts:
    """Appends one alert per delivery with a cold chain breach, damage, a backorder or a delay."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self._matcher = DeliveryJoiner(spark, base_dir)
        self._alerts = AppendTable(spark, files.join_path(base_dir, "alerts"))

    def start(
        self,
        orders: DataFrame,
        shipments: DataFrame,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start joining the raw order and shipment streams and writing alerts."""
        return self._matcher.start(
            orders, shipments, self._raise_alerts, trigger_interval
        )

    def read(self) -> DataFrame:
        """Return all alerts written so far."""
        return self._alerts.read()

    def _raise_alerts(self, deliveries: DataFrame, batch_id: int) -> None:
        alert_codes = concat_codes(
            {code: col(name) == 1 for code, name in ALERT_FLAG_COLUMNS.items()}
        )
        id_columns = (*DELIVERY_KEY, "order_id", "supplier_id")
        alert_codes_df = deliveries.select(
            *id_columns, alert_codes.alias("alert_codes")
        )
        self._alerts.append(
            str(batch_id), alert_codes_df.filter(has_text("alert_codes"))
        )
