"""Incrementally update stored rolling demand features with new and late-arriving orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit

from supplywarden.distributed.joins import join_lookup
from supplywarden.distributed.windows import top_n_per_group
from supplywarden.operators.keys import SERIES_KEY
from supplywarden.operators.rolling import WINDOW_ROWS, with_demand_features
from supplywarden.operators.validation import valid_orders
from supplywarden.sources.keyed import KeyedTable
from supplywarden.sources.schemas import ORDERS
from supplywarden.sources.scratch import (
    scratch_scope,
    materialize,
    materialize_unless_small,
)
from supplywarden.sources.tables import read_path

_ORDER_BY_COLUMNS = ("order_date", "order_row")
_KEY_COLUMNS = [*SERIES_KEY, "order_row"]
_INPUT_COLUMNS = (*SERIES_KEY, *_ORDER_BY_COLUMNS, "order_qty")


class DemandFeatureTable:
    """Demand features for every valid order, with the ``load_name`` that last wrote each row."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, _KEY_COLUMNS, bucket_by=SERIES_KEY)

    def read(self) -> DataFrame:
        """Return the current features, which match a full recompute over all loads."""
        return self._table.read()

    def load(self, load_name: str, path: str) -> None:
        """Read raw orders from ``path`` and pass the valid ones to :meth:`update`.

        Orders without an ``order_row`` are numbered after all stored orders.
        """
        spark = self._table.spark
        with scratch_scope(spark):
            self.update(
                load_name,
                valid_orders(read_path(spark, path, ORDERS, self._last_row())),
            )

    def update(self, load_name: str, orders: DataFrame) -> None:
        """Upsert features for valid orders of any date. No-op if ``load_name`` is already committed.

        Each series is recomputed only from its earliest new order onward, and only rows whose
        window frame contains a new order are written.
        """
        if self._table.find(load_name):
            return
        with scratch_scope(orders.sparkSession):
            input_df = materialize_unless_small(
                orders.selectExpr(*_INPUT_COLUMNS, "true AS is_new"), "new-orders"
            )
            last_row = max(
                self._last_row(), input_df.agg(F.max("order_row")).first()[0] or 0
            )
            if self._table.count():
                existing_df = self._stored_around(input_df).withColumn(
                    "is_new", lit(False)
                )
                input_df = existing_df.unionByName(
                    input_df.join(existing_df, _KEY_COLUMNS, "anti")
                )
            features_df = with_demand_features(
                input_df, order=_ORDER_BY_COLUMNS, also={"affected": F.max("is_new")}
            )
            changed_df = features_df.filter("affected").drop("is_new", "affected")
            changed_df = changed_df.withColumn("load_name", lit(load_name))
            self._table.upsert(load_name, changed_df, last_row=last_row)

    def _last_row(self) -> int:
        """Return the ``order_row`` high-water mark, which is committed with each load."""
        return self._table.latest().notes["last_row"] if self._table.count() else 0

    def _stored_around(self, orders: DataFrame) -> DataFrame:
        """Return the stored rows needed to recompute each series in ``orders``.

        These are the rows on or after its earliest new order date, plus one window of lookback.
        """
        min_dates_df = orders.groupBy(*SERIES_KEY).agg(
            F.min("order_date").alias("earliest")
        )
        candidates_df = self._table.read(matching=orders).select(*_INPUT_COLUMNS)
        stored_df = join_lookup(candidates_df, min_dates_df, SERIES_KEY, ["order_row"])
        history_df = stored_df.filter("order_date < earliest")
        lookback_df = top_n_per_group(
            history_df, SERIES_KEY, list(map(desc, _ORDER_BY_COLUMNS)), WINDOW_ROWS - 1
        )
        required_df = lookback_df.unionByName(
            stored_df.filter("order_date >= earliest")
        )
        return materialize(required_df.select(*_INPUT_COLUMNS), "stored-orders")
