"""Backtest the order model with monthly retraining to estimate live scoring performance."""

from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, trunc

from supplywarden.detectors.options import TrainingOptions
from supplywarden.detectors.order_model import OrderModel
from supplywarden.distributed.threads import run_together
from supplywarden.functions.columns import alias_columns, safe_ratio
from supplywarden.jobs.saved_model import (
    MIN_HISTORY_ROWS,
    stage_live_features,
    train_live_model,
)
from supplywarden.operators.keys import DELIVERY_KEY
from supplywarden.operators.labels import STORED_LABEL_COLUMN, stored_label
from supplywarden.operators.rules import with_rule_flags
from supplywarden.sources.outputs import OutputFolder
from supplywarden.sources.tables import require_columns

_DETECTOR_FLAG_COLUMNS = {"model": "anomaly_flag", "rule": "anomaly_flag_rule"}
_MODEL_SETTINGS = ("contamination_used", "threshold_train")


@dataclass(frozen=True)
class BacktestResult:
    """The saved predictions for each tested delivery and the saved monthly report."""

    scores: DataFrame
    report: DataFrame


def run_backtest(
    orders: DataFrame,
    shipments: DataFrame,
    outputs: OutputFolder,
    options: TrainingOptions = TrainingOptions(),
) -> BacktestResult:
    """Write ``backtest_scores`` and ``backtest_report`` from raw orders and shipments.

    Each calendar month's deliveries are scored as in the live stream, by a model trained on all
    earlier arrivals. Months with fewer than two earlier deliveries are skipped.
    """
    require_columns(orders, [STORED_LABEL_COLUMN], "A backtest")
    scores = outputs.save(
        "backtest_scores", partial(_compute_monthly_scores, orders, shipments, options)
    )
    return BacktestResult(
        scores, outputs.save("backtest_report", partial(_build_monthly_report, scores))
    )


def _compute_monthly_scores(
    orders: DataFrame, shipments: DataFrame, options: TrainingOptions
) -> DataFrame:
    """Score each month's deliveries with a model trained on the preceding months.

    No window frame looks ahead, so all train and test splits share one feature table without leakage.
    """
    features_df = stage_live_features(orders, shipments)
    arrival_month = trunc(col("arrived_at").cast("date"), "month")

    def predict(model: OrderModel, test_df: DataFrame, n_train: int) -> DataFrame:
        return with_rule_flags(model.score(test_df)).select(
            *DELIVERY_KEY,
            arrival_month.alias("month_start"),
            lit(n_train).cast("long").alias("n_train"),
            stored_label().alias("label"),
            "anomaly_score",
            *_MODEL_SETTINGS,
            *_DETECTOR_FLAG_COLUMNS.values(),
        )

    def backtest_month(month_start: date, n_train: int) -> DataFrame:
        model = train_live_model(features_df, month_start, options)
        return predict(model, features_df.filter(arrival_month == month_start), n_train)

    tasks, n_history_rows = [], 0
    for month_start, n_rows in sorted(
        features_df.groupBy(arrival_month).count().collect()
    ):
        if n_history_rows >= MIN_HISTORY_ROWS:
            tasks.append(partial(backtest_month, month_start, n_history_rows))
        n_history_rows += n_rows
    if not tasks:
        return predict(OrderModel.untrained(), features_df.limit(0), 0)
    return reduce(DataFrame.union, run_together(features_df.sparkSession, *tasks))


def _build_monthly_report(scores: DataFrame) -> DataFrame:
    def build_metrics(detector: str) -> dict[str, Column]:
        flag = col(_DETECTOR_FLAG_COLUMNS[detector])
        n_flagged = F.sum(flag)
        true_positives = F.sum(flag * col("label"))
        return {
            f"{detector}_flagged": n_flagged,
            f"{detector}_true_positives": true_positives,
            f"{detector}_precision": safe_ratio(true_positives, n_flagged),
            f"{detector}_recall": safe_ratio(true_positives, F.sum("label")),
        }

    metrics = {
        "n_test": count("*"),
        "n_labelled": F.sum("label"),
        **{name: F.max(name) for name in _MODEL_SETTINGS},
        **build_metrics("model"),
        **build_metrics("rule"),
    }
    return (
        scores.groupBy("month_start", "n_train")
        .agg(*alias_columns(metrics))
        .orderBy("month_start")
    )
