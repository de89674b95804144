"""A streaming view that compares the latest order of each series with its rolling window."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from supplywarden.operators.keys import SERIES_KEY
from supplywarden.operators.rolling import (
    MIN_PERIODS_QTY_MOMENTS,
    MIN_PERIODS_QTY_QUANTILE,
    z_score_sql,
)
from supplywarden.operators.validation import valid_orders
from supplywarden.sources import files
from supplywarden.streaming.recent_rows import RollingWindowState
from supplywarden.streaming.runner import for_each_batch

_SORT_KEY = ("order_date", "order_row")


def _window_summary_columns() -> dict[str, Column]:
    sort_key = f"struct({', '.join(_SORT_KEY)})"
    last_qty = f"max_by(order_qty, {sort_key})"
    mean = f"if(count(*) >= {MIN_PERIODS_QTY_MOMENTS}, avg(order_qty), NULL)"
    stddev = f"if(count(*) >= {MIN_PERIODS_QTY_MOMENTS}, stddev_samp(order_qty), NULL)"
    is_spike = (
        f"count(*) >= {MIN_PERIODS_QTY_QUANTILE} AND {last_qty} >= max(order_qty)"
    )
    agg_exprs = {
        "last_order_row": f"max_by(order_row, {sort_key})",
        "last_qty": last_qty,
        "qty_mean_30d": mean,
        "qty_std_30d": stddev,
        "qty_z_30d": z_score_sql(last_qty, mean, stddev),
        "qty_spike_flag": f"int({is_spike})",
    }
    return {name: expr(sql) for name, sql in agg_exprs.items()}


class DemandMonitor:
    """Maintains one row per pharmacy and product, upserting the series in each micro-batch."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self._checkpoint = files.join_path(base_dir, "checkpoint")
        path = files.join_path(base_dir, "monitor")
        self._series = RollingWindowState(
            spark, path, SERIES_KEY, _SORT_KEY, "order_qty"
        )

    def start(
        self, orders: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start monitoring a stream of raw orders."""
        demand_df = valid_orders(orders).select(*SERIES_KEY, *_SORT_KEY, "order_qty")
        return for_each_batch(demand_df, self.apply, self._checkpoint, trigger_interval)

    def apply(self, orders: DataFrame, batch_id: int) -> None:
        """Update the state with a micro-batch of valid orders. Idempotent per ``batch_id``."""
        self._series.add(orders, batch_id, _window_summary_columns())

    def read(self) -> DataFrame:
        """Return the current demand statistics for each series."""
        return (
            self._series.table.read()
            .withColumnRenamed("n_rows", "n_orders")
            .drop("recent")
        )
