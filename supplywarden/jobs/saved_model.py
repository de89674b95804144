"""Train the order model once and score later orders with the persisted model."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from supplywarden.detectors.options import TrainingOptions
from supplywarden.detectors.order_model import MODEL_INPUTS, OrderModel, OrderModelStore
from supplywarden.functions.columns import select_existing_columns
from supplywarden.operators.deliveries import build_arrived_deliveries
from supplywarden.operators.features import (
    add_point_in_time_features,
    compute_imputation_medians,
    rolling_features,
)
from supplywarden.operators.keys import SERIES_KEY
from supplywarden.sources import files
from supplywarden.sources.keyed import KeyedTable
from supplywarden.sources.schemas import (
    DATE,
    DOUBLE,
    INT,
    LONG,
    ORDERS,
    SHIPMENTS,
    TEXT,
    columns,
)
from supplywarden.sources.scratch import (
    scratch_scope,
    materialize,
    materialize_unless_small,
)
from supplywarden.sources.tables import get_input_version, read_table, require_columns

MIN_HISTORY_ROWS = 2

INCREMENTAL_SCORES_SCHEMA = columns(
    order_row=LONG,
    shipment_row=LONG,
    order_date=DATE,
    anomaly_score=DOUBLE,
    anomaly_flag=INT,
    reason_codes=TEXT,
    contamination_used=DOUBLE,
    threshold_train=DOUBLE,
)


def model_version(cutoff: date, options: TrainingOptions = TrainingOptions()) -> str:
    """Return the version name for a model trained on the history before ``cutoff``."""
    return f"before_{cutoff}_seed_{options.seed}_contamination_{options.contamination or 'auto'}"


def stage_live_features(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Materialize the point-in-time features used in live scoring, unimputed, with ``arrived_at``."""
    output_cols = [*MODEL_INPUTS, "arrived_at"]
    deliveries = build_arrived_deliveries(orders, shipments)
    deliveries = select_existing_columns(
        deliveries, [*output_cols, *SERIES_KEY, "supplier_id"]
    )
    features = add_point_in_time_features(
        materialize_unless_small(deliveries, "deliveries")
    )
    return materialize(select_existing_columns(features, output_cols), "features")


def train_live_model(
    features: DataFrame, cutoff: date, options: TrainingOptions = TrainingOptions()
) -> OrderModel | None:
    """Train a model on the :func:`stage_live_features` rows that arrived before ``cutoff``.

    Later rows are also excluded from the imputation medians, to avoid data leakage. Returns None
    if there is too little history.
    """
    history = features.filter(col("arrived_at") < cutoff)
    return (
        OrderModel.train(history, options, compute_imputation_medians(history))
        if _has_enough_history(history)
        else None
    )


def publish_live_model(
    orders: DataFrame,
    shipments: DataFrame,
    store: OrderModelStore,
    cutoff: date,
    options: TrainingOptions = TrainingOptions(),
) -> str:
    """Run :func:`train_live_model` on the raw feeds, publish the model and return its version.

    Falls back to all available data if there is too little history before ``cutoff``.
    """
    with scratch_scope(orders.sparkSession):
        for end_date in (cutoff, date.max):
            features = stage_live_features(
                *(
                    _filter_arrived_before(end_date, feed)
                    for feed in (orders, shipments)
                )
            )
            if model := train_live_model(features, end_date, options):
                store.publish(model_version(end_date, options), model)
                return model_version(end_date, options)
    raise ValueError(
        f"A model needs at least {MIN_HISTORY_ROWS} deliveries to learn from"
    )


def _filter_arrived_before(end_date: date, feed: DataFrame) -> DataFrame:
    """Drop records received on or after ``end_date``; no earlier delivery's window includes them."""
    require_columns(feed, ["received_at"], "Ordering deliveries by arrival")
    return feed.filter(isnull("received_at") | (col("received_at") < end_date))


def _has_enough_history(history: DataFrame) -> bool:
    return history.limit(MIN_HISTORY_ROWS).count() == MIN_HISTORY_ROWS


def run_incremental_scoring(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    cutoff: date,
    options: TrainingOptions = TrainingOptions(),
) -> DataFrame:
    """Score orders from ``cutoff`` on with a model trained on earlier ones, and upsert the scores.

    The first run trains the model and saves it under ``models``; later runs only score. All of an
    order's rows in ``later_scores`` are replaced together, so its unshipped row is removed once
    it ships.
    """
    store = OrderModelStore(spark, files.join_path(output_dir, "models"))
    scores_table = KeyedTable(
        spark, files.join_path(output_dir, "later_scores"), ["order_row"]
    )
    version = model_version(cutoff, options)
    with scratch_scope(spark):
        feeds = (read_table(spark, input_dir, table) for table in (ORDERS, SHIPMENTS))
        features = select_existing_columns(
            rolling_features(*feeds), [*MODEL_INPUTS, "order_date"]
        )
        features = materialize(features, "features")
        if not store.find(version):
            history = features.filter(col("order_date") < cutoff)
            if not _has_enough_history(history):
                return spark.createDataFrame([], INCREMENTAL_SCORES_SCHEMA)
            store.publish(
                version,
                OrderModel.train(
                    history, options, compute_imputation_medians(features)
                ),
            )
        scored = store.load(version).score(features.filter(col("order_date") >= cutoff))
        batch_label = (
            f"{version}_input_{get_input_version(spark, input_dir, ORDERS, SHIPMENTS)}"
        )
        scores_table.upsert(
            batch_label, scored.select(*INCREMENTAL_SCORES_SCHEMA.names)
        )
    return scores_table.read()
