"""Queries that run the streaming jobs against the tables in a data directory.

Each processes the available files and returns its output table. Pass a dedicated ``work_dir`` to
resume from it on the next run, and a ``trigger_interval`` to keep the stream running.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from supplywarden.jobs.saved_model import publish_live_model
from supplywarden.plans.inputs import InputTables, with_label_as_anomaly_flag
from supplywarden.sources import files
from supplywarden.sources.schemas import (
    ORDERS,
    PROBES,
    SHIPMENTS,
    STOCK_MOVEMENTS,
    STOCK_OPENING,
)
from supplywarden.sources.scratch import new_scratch_path, scratch_scope
from supplywarden.streaming.deliveries import DeliveryAlerts
from supplywarden.streaming.demand_monitor import DemandMonitor
from supplywarden.streaming.live_scoring import LiveOrderScorer
from supplywarden.streaming.order_intake import OrderIntake
from supplywarden.streaming.probe_scoring import ProbeScorer
from supplywarden.streaming.route_exceptions import RouteExceptions
from supplywarden.streaming.runner import await_queries
from supplywarden.streaming.stock_balance import StockBalance
from supplywarden.streaming.supplier_risk import LiveSupplierRisk


def stream_order_validation(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Validate incoming orders and return daily accepted and quarantined counts."""
    intake = OrderIntake(spark, work_dir or new_scratch_path(spark, "order-intake"))
    await_queries(
        *intake.start(InputTables(spark, data_dir).stream(ORDERS), trigger_interval)
    )
    return intake.daily_counts()


def stream_delivery_alerts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Emit alerts for cold chain breaches and damaged, short or overdue deliveries."""
    inputs = InputTables(spark, data_dir)
    alerts = DeliveryAlerts(
        spark, work_dir or new_scratch_path(spark, "delivery-alerts")
    )
    await_queries(
        alerts.start(inputs.stream(ORDERS), inputs.stream(SHIPMENTS), trigger_interval)
    )
    return alerts.read()


def stream_demand_monitor(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Compare each series' latest order with a rolling window of its last 30 orders."""
    monitor = DemandMonitor(
        spark, work_dir or new_scratch_path(spark, "demand-monitor")
    )
    await_queries(
        monitor.start(InputTables(spark, data_dir).stream(ORDERS), trigger_interval)
    )
    return monitor.read()


def stream_supplier_risk(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Update the supplier risk ranking incrementally from the shipment stream."""
    inputs = InputTables(spark, data_dir)
    orders_df = with_label_as_anomaly_flag(inputs.read(ORDERS))
    ranking = LiveSupplierRisk(
        spark, work_dir or new_scratch_path(spark, "live-risk"), orders_df
    )
    await_queries(ranking.start(inputs.stream(SHIPMENTS), trigger_interval))
    return ranking.read()


def stream_route_exceptions(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Count cold chain breaches and damage per route and delivery week, after deduplication."""
    route_exceptions = RouteExceptions(
        spark, work_dir or new_scratch_path(spark, "route-exceptions")
    )
    await_queries(
        route_exceptions.start(
            InputTables(spark, data_dir).stream(SHIPMENTS), trigger_interval
        )
    )
    return route_exceptions.read()


def stream_stock_balance(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Track each series' current stock and stockout days from the stock movement stream."""
    inputs = InputTables(spark, data_dir)
    opening_stock_df = inputs.read(STOCK_OPENING)
    balance = StockBalance(
        spark, work_dir or new_scratch_path(spark, "stock-balance"), opening_stock_df
    )
    await_queries(balance.start(inputs.stream(STOCK_MOVEMENTS), trigger_interval))
    return balance.read()


def stream_saved_model_scoring(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Score and flag incoming probes with saved isolation forests."""
    inputs = InputTables(spark, data_dir)
    scorer = ProbeScorer(spark, work_dir or new_scratch_path(spark, "probe-scoring"))
    with scratch_scope(spark):
        scorer.train(inputs.training_rows())
    await_queries(scorer.start(inputs.stream(PROBES), trigger_interval))
    return scorer.read()
