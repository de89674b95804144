"""Training and scoring queries for the order anomaly model."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from supplywarden.jobs.backtest import run_backtest
from supplywarden.jobs.saved_model import run_incremental_scoring
from supplywarden.operators.keys import DELIVERY_KEY, ORDER_ID_COLUMNS
from supplywarden.operators.labels import STORED_LABEL_COLUMN, stored_label
from supplywarden.operators.splits import is_train, with_split
from supplywarden.operators.thresholds import Threshold, sweep_contamination
from supplywarden.plans.inputs import InputTables
from supplywarden.sources.schemas import (
    ORDERS,
    SCORED_ORDERS,
    SHIPMENTS,
    STORED_POSITION_COLUMN,
)
from supplywarden.sources.scratch import new_scratch_path, materialize

_PREDICTION_COLUMNS = (
    "split",
    "anomaly_score",
    "anomaly_flag",
    "reason_codes",
    "contamination_used",
    "threshold_train",
)


def score_later_orders(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 3, 1)
) -> DataFrame:
    """Score orders on or after ``cutoff`` with a saved model trained on the earlier orders."""
    return run_incremental_scoring(
        spark, data_dir, new_scratch_path(spark, "later-scoring"), cutoff
    )


def order_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign delivery rows to a random 70/30 train/test split, stratified with exact sizes."""
    labelled_df = (
        InputTables(spark, data_dir)
        .deliveries()
        .select(*DELIVERY_KEY, stored_label().alias("label"))
    )
    return with_split(materialize(labelled_df, "labels"), DELIVERY_KEY)


def quantile_threshold_flags(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 2, 1)
) -> DataFrame:
    """Flag high-value orders using a threshold fitted on the orders before ``cutoff``."""
    split_col = (
        when(col("order_date") < cutoff, "train").otherwise("test").alias("split")
    )
    order_value = (col("order_qty") * col("unit_price")).alias("score")
    orders_df = InputTables(spark, data_dir).valid_orders()
    scored_df = materialize(
        orders_df.select("order_row", STORED_LABEL_COLUMN, split_col, order_value),
        "order-values",
    )
    threshold = Threshold.learn(scored_df.filter(is_train()), "score", stored_label())
    return threshold.apply(scored_df, "score").drop(STORED_LABEL_COLUMN)
