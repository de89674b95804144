"""Tests that streaming jobs match batch results despite out-of-order data, restarts and replays."""

from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import spark_partition_id

from supplywarden.detectors.forest import IsolationForest
from supplywarden.plans.inputs import InputTables
from supplywarden.plans.statements import build_statement
from supplywarden.settings import CHUNK_ROWS, SMALL_TABLE_BYTES
from supplywarden.sources.schemas import (
    ORDERS,
    PROBES,
    SHIPMENTS,
    STOCK_MOVEMENTS,
    STOCK_OPENING,
)
from supplywarden.streaming.deliveries import DeliveryAlerts, DeliveryJoiner
from supplywarden.streaming.demand_monitor import DemandMonitor
from supplywarden.streaming.order_intake import OrderIntake
from supplywarden.streaming.probe_scoring import ProbeScorer
from supplywarden.streaming.route_exceptions import RouteExceptions
from supplywarden.streaming.runner import (
    for_each_batch,
    read_file_stream,
    await_queries,
)
from supplywarden.streaming.stock_balance import StockBalance
from tests.builders import (
    make_arrow_table,
    day,
    order,
    session_settings,
    shipment,
    values,
)
from tests.comparison import assert_same_rows, run_sql

N_FILES = 3


class ArrivalSimulator:
    """Writes rows from source tables to streaming input directories in random order."""

    def __init__(self, spark, source: str, base_dir: Path):
        self.spark = spark
        self.source = source
        self.folder = base_dir
        self.job_dir = str(base_dir / "job")

    def inbox(self, table) -> Path:
        path = self.folder / table.name
        path.mkdir(exist_ok=True)
        return path

    def stream(self, table):
        return read_file_stream(
            self.spark, str(self.inbox(table)), table, files_per_batch=1
        )

    def deliver(self, table, file_index: int) -> None:
        rows = pq.read_table(Path(self.source) / f"{table.name}.parquet")
        row_indices = np.random.default_rng(0).permutation(len(rows))[
            file_index::N_FILES
        ]
        # Write, then rename atomically so a running stream never reads a partial file.
        pq.write_table(rows.take(row_indices), self.folder / "upload")
        (self.folder / "upload").rename(self.inbox(table) / f"{file_index}.parquet")

    def deliver_rows(self, table, name: str, rows: list[dict]) -> None:
        pq.write_table(
            make_arrow_table(table, rows), self.inbox(table) / f"{name}.parquet"
        )

    def forget_last_batch(self) -> None:
        """Delete the latest checkpoint commit to simulate a crash between write and commit."""
        for commits_dir in Path(self.job_dir, "checkpoint").rglob("commits"):
            last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
            for path in (
                commits_dir / str(last_batch_id),
                commits_dir / f".{last_batch_id}.crc",
            ):
                path.unlink(missing_ok=True)

    def run(self, start_job, *tables) -> None:
        queries = start_job(*map(self.stream, tables))
        for query in queries if isinstance(queries, list) else [queries]:
            query.awaitTermination()

    def run_with_a_crash(self, start_job, *tables) -> None:
        for table in tables:
            for file_index in range(N_FILES - 1):
                self.deliver(table, file_index)
        self.run(start_job, *tables)
        self.forget_last_batch()
        for table in tables:
            self.deliver(table, N_FILES - 1)
        self.run(start_job, *tables)

    def assert_equals_sql(self, result_df, query_name: str) -> None:
        assert_same_rows(
            result_df.toArrow(), run_sql(self.source, build_statement(query_name))
        )


@pytest.fixture
def arrivals(spark, odd_dir, tmp_path):
    # Use few partitions, since each opens and commits its own state stores every micro-batch.
    with session_settings(spark, {"spark.sql.shuffle.partitions": 2}):
        yield ArrivalSimulator(spark, odd_dir, tmp_path)


@pytest.fixture
def inputs(spark, odd_dir):
    return InputTables(spark, odd_dir)


def test_order_intake(spark, arrivals):
    intake = OrderIntake(spark, arrivals.job_dir)
    arrivals.run_with_a_crash(intake.start, ORDERS)
    arrivals.assert_equals_sql(intake.daily_counts(), "stream_order_validation")


def test_job_with_trigger_interval_keeps_processing_new_files(spark, arrivals):
    routes = RouteExceptions(spark, arrivals.job_dir)
    query = routes.start(
        read_file_stream(spark, arrivals.inbox(SHIPMENTS), SHIPMENTS), "1 second"
    )
    try:
        query.processAllAvailable()
        for file_index in range(N_FILES):
            arrivals.deliver(SHIPMENTS, file_index)
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    arrivals.assert_equals_sql(routes.read(), "stream_route_exceptions")


def test_await_queries_stops_remaining_queries_on_failure(arrivals, tmp_path):
    def fail_batch(batch_df, batch_id):
        raise ValueError("unusable batch")

    arrivals.deliver(ORDERS, 0)
    idle_query = for_each_batch(
        arrivals.stream(SHIPMENTS), fail_batch, str(tmp_path / "idle"), "1 second"
    )
    failing_query = for_each_batch(
        arrivals.stream(ORDERS), fail_batch, str(tmp_path / "failing")
    )
    with pytest.raises(StreamingQueryException, match="unusable batch"):
        await_queries(idle_query, failing_query)
    assert not idle_query.isActive


def test_delivery_alerts_partition_pending_rows_by_bucket(spark, arrivals):
    alerts = DeliveryAlerts(spark, arrivals.job_dir)
    with session_settings(spark, {SMALL_TABLE_BYTES.key: 0, CHUNK_ROWS.key: 100}):
        arrivals.run_with_a_crash(alerts.start, ORDERS, SHIPMENTS)
    assert list(Path(arrivals.job_dir).glob("orders/*/bucket_no=*"))
    arrivals.assert_equals_sql(alerts.read(), "stream_delivery_alerts")


def test_join_key_skewed_after_first_run_is_split_across_partitions(spark, arrivals):
    def record_partition_counts(deliveries_df, batch_id):
        partition_counts.append(
            values(deliveries_df.groupBy(spark_partition_id()).count(), "count")
        )

    partition_counts = []
    joiner = DeliveryJoiner(spark, arrivals.job_dir)
    multi_partition_conf = {
        "spark.sql.shuffle.partitions": 8,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        CHUNK_ROWS.key: 32,
    }
    arrivals.deliver_rows(ORDERS, "only", [order(1)])
    for name, row_ids in (("quiet", range(1)), ("flood", range(1, 2001))):
        arrivals.deliver_rows(
            SHIPMENTS, name, [shipment(row_id, order_id="O1") for row_id in row_ids]
        )
        with session_settings(spark, multi_partition_conf):
            arrivals.run(
                lambda *streams: joiner.start(*streams, record_partition_counts),
                ORDERS,
                SHIPMENTS,
            )
    assert list(map(sum, partition_counts)) == [1, 2000]
    assert max(partition_counts[1]) < 700


def test_demand_monitor(spark, arrivals):
    monitor = DemandMonitor(spark, arrivals.job_dir)
    arrivals.run_with_a_crash(monitor.start, ORDERS)
    arrivals.assert_equals_sql(monitor.read(), "stream_demand_monitor")


def test_route_exceptions(spark, arrivals):
    routes = RouteExceptions(spark, arrivals.job_dir)
    arrivals.run_with_a_crash(routes.start, SHIPMENTS)
    arrivals.assert_equals_sql(routes.read(), "stream_route_exceptions")


def test_stock_balance(spark, arrivals, inputs):
    balance = StockBalance(spark, arrivals.job_dir, inputs.read(STOCK_OPENING))
    arrivals.run_with_a_crash(balance.start, STOCK_MOVEMENTS)
    arrivals.assert_equals_sql(balance.read(), "stream_stock_balance")


def test_probes_are_scored_exactly_once_with_first_saved_models(
    spark, arrivals, inputs
):
    train_df = inputs.training_rows()
    probes_df = inputs.read(PROBES)
    scorer = ProbeScorer(spark, arrivals.job_dir)
    scorer.train(train_df)
    scorer.train(train_df, seed=1)
    arrivals.run_with_a_crash(scorer.start, PROBES)

    forest = IsolationForest.fit(train_df)
    batch_pdf = forest.score(
        forest.scaler.usable(probes_df, ["probe_id"]), ["probe_id"]
    ).toPandas()
    stream_pdf = scorer.read().toPandas()
    scored_pdf = stream_pdf[stream_pdf.is_scored]
    assert sorted(stream_pdf.probe_id) == values(probes_df, "probe_id")
    matched_pdf = scored_pdf.merge(batch_pdf, on=["probe_id", "anomaly_score"])
    assert len(matched_pdf) == len(batch_pdf) == len(scored_pdf)
    assert scored_pdf.anomaly_flag.eq(
        scored_pdf.anomaly_score >= scored_pdf.threshold_train
    ).all()
    assert stream_pdf[~stream_pdf.is_scored].iloc[:, 3:].isna().all(axis=None)
    for dataset, group_pdf in (
        forest.score(train_df, ["sample_id"]).toPandas().groupby("dataset")
    ):
        threshold = np.quantile(group_pdf.anomaly_score, 1 - group_pdf.label.mean())
        assert np.allclose(
            scored_pdf[scored_pdf.dataset == dataset].threshold_train,
            threshold,
            rtol=1e-12,
        )


def _make_feeds_in_arrival_order() -> tuple[list[dict], list[dict]]:
    """Build hourly orders (some backdated, some never shipped) and out-of-order shipments."""

    def timestamp_at(hour: int) -> datetime:
        return datetime(2024, 1, 1) + timedelta(hours=hour)

    orders = [
        order(n, pharmacy_id=f"P{n % 2}", order_qty=5.0 + n * n % 6) for n in range(150)
    ]
    for row_id, record in enumerate(orders):
        record |= {
            "received_at": timestamp_at(row_id),
            "order_date": str(day(1 + row_id // 40 * (row_id % 5 > 0))),
        }
    # Put one spike inside the model's training window and the other after it.
    orders[50]["order_qty"] = orders[140]["order_qty"] = 400.0
    shipped_ids = (row_id for row_id in range(150) if row_id % 9)
    return orders, [
        shipment(n, 1 + n * n % 3, received_at=timestamp_at(n - 3 + n * 7 % 30))
        for n in shipped_ids
    ]
