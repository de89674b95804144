"""Streaming anomaly scoring of each order as its shipment arrives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from supplywarden.detectors.order_model import MODEL_FEATURES, OrderModelStore
from supplywarden.distributed.chunks import BoundarySampler
from supplywarden.distributed.threads import run_together
from supplywarden.functions.columns import select_existing_columns
from supplywarden.operators.keys import (
    ARRIVAL_SORT_KEY,
    DELIVERY_KEY,
    ORDER_ID_COLUMNS,
    SERIES_KEY,
)
from supplywarden.operators.rolling import with_demand_features, with_lead_time_features
from supplywarden.operators.rules import with_rule_flags
from supplywarden.sources import files
from supplywarden.sources.commits import AppendTable
from supplywarden.sources.scratch import materialize
from supplywarden.streaming.deliveries import DeliveryJoiner
from supplywarden.streaming.recent_rows import RollingWindowState

_CONTEXT_COLUMNS = (*DELIVERY_KEY, "arrived_at", "order_date", *ORDER_ID_COLUMNS)
_PREDICTION_COLUMNS = (
    "anomaly_score",
    "threshold_train",
    "anomaly_flag",
    "anomaly_flag_rule",
    "reason_codes",
)


class LiveOrderScorer:
    """Appends a score, flags and reason codes per delivery once its order and shipment arrive.

    A delivery is compared only with earlier arrivals, using one stored rolling window per series
    and per supplier. Feeds ordered by ``received_at`` therefore get the same scores regardless of
    batch boundaries. An out-of-order record is sorted in among the rows still held in state.

    Each batch uses the latest model in ``model_store``, so a newly published model takes effect
    without a restart. Train it on ``add_point_in_time_features``, which computes the same features.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, model_store: OrderModelStore
    ):
        def open_window_state(
            name: str, keys: tuple[str, ...], value_column: str
        ) -> RollingWindowState:
            return RollingWindowState(
                spark,
                files.join_path(base_dir, name),
                keys,
                ARRIVAL_SORT_KEY,
                value_column,
            )

        self._matcher = DeliveryJoiner(spark, base_dir)
        self._models = model_store
        self._scores = AppendTable(spark, files.join_path(base_dir, "scores"))
        self._demand = open_window_state("demand_history", SERIES_KEY, "order_qty")
        self._lead_times = open_window_state(
            "lead_time_history", ("supplier_id",), "lead_time"
        )

    def start(
        self,
        orders: DataFrame,
        shipments: DataFrame,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start joining and scoring the two raw streams. Fails fast if there is no model.

        Both streams must read their whole backlog in one trigger, or one would get ahead of the other.
        """
        self._models.latest_version()
        return self._matcher.start(orders, shipments, self.apply, trigger_interval)

    def apply(self, deliveries: DataFrame, batch_id: int) -> None:
        """Score a micro-batch of deliveries and update the state. Idempotent per ``batch_id``."""
        batch_df = materialize(
            select_existing_columns(deliveries, [*_CONTEXT_COLUMNS, *MODEL_FEATURES]),
            "deliveries",
        )
        run_together(
            batch_df.sparkSession,
            lambda: self._scores.append(str(batch_id), self._score(batch_df, batch_id)),
            lambda: self._demand.add(batch_df, batch_id),
            lambda: self._lead_times.add(batch_df, batch_id),
        )

    def read(self) -> DataFrame:
        """Return all deliveries scored so far, each with the ``model_version`` that scored it."""
        return self._scores.read()

    def alerts(self) -> DataFrame:
        """Return the deliveries that the model flagged as anomalous."""
        return self.read().filter("anomaly_flag = 1")

    def _score(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        features_df = batch_df.withColumn("is_new", lit(True))
        sampler = BoundarySampler(batch_df)
        for state, with_features in (
            (self._demand, with_demand_features),
            (self._lead_times, with_lead_time_features),
        ):
            combined_df = features_df.unionByName(
                state.before(batch_df, batch_id), allowMissingColumns=True
            )
            features_df = with_features(
                combined_df, order=ARRIVAL_SORT_KEY, sample=sampler
            ).filter("is_new")
        version = self._models.latest_version()
        scored_df = self._models.load(version).score(
            features_df.select(*_CONTEXT_COLUMNS, *MODEL_FEATURES)
        )
        return with_rule_flags(scored_df).select(
            *_CONTEXT_COLUMNS, *_PREDICTION_COLUMNS, lit(version).alias("model_version")
        )
