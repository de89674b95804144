"""End-to-end tests for the order scoring, supplier risk and ingestion jobs."""

from datetime import datetime
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from supplywarden.jobs.demand_features import DemandFeatureTable
from supplywarden.jobs.ingest import OrderIngest, ShipmentIngest
from supplywarden.jobs.supplier_risk import run_orders_to_risk
from supplywarden.operators.keys import STORAGE_SORT_KEY
from supplywarden.operators.validation import valid_orders
from supplywarden.sources.order_exports import read_export_lines
from supplywarden.sources.schemas import ORDER_CSV_LINES, ORDERS, SHIPMENTS
from tests.builders import day, make_df, order, shipment, values, write_table
from tests.comparison import assert_same_rows
from tests.odd_tables import CSV_LINES

KEY_COLUMNS = ["order_row", "shipment_row"]


@pytest.fixture(scope="module")
def batch_dir(spark, odd_dir, tmp_path_factory) -> Path:
    output_dir = tmp_path_factory.mktemp("orders-to-risk")
    run_orders_to_risk(spark, odd_dir, str(output_dir))
    return output_dir


@pytest.fixture(scope="module")
def scored(batch_dir):
    return pd.read_parquet(batch_dir / "orders_scored.parquet")


@pytest.mark.parametrize("output", ["orders_features", "orders_scored"])
def test_features_and_scores_are_sorted_by_pharmacy_product_and_date(batch_dir, output):
    part_files = sorted((batch_dir / f"{output}.parquet").glob("part-*"))
    output_pdf = pd.concat(map(pd.read_parquet, part_files), ignore_index=True)
    assert output_pdf.sort_values(list(STORAGE_SORT_KEY)).index.is_monotonic_increasing


def test_threshold_is_fitted_on_training_split(scored):
    train_pdf = scored[scored.split == "train"]
    contamination = (train_pdf.anomaly_flag_gen == 1).mean()
    threshold = np.quantile(train_pdf.anomaly_score, 1 - contamination)
    assert len(scored) - len(train_pdf) == np.ceil(0.3 * len(scored))
    assert set(scored.contamination_used) == {contamination}
    assert list(set(scored.threshold_train)) == pytest.approx([threshold], rel=1e-12)
    assert scored.anomaly_flag.eq(scored.anomaly_score >= threshold).all()


def test_restart_reruns_incomplete_and_downstream_stages(spark, odd_dir, batch_dir):
    def list_data_files():
        return {table.stem: set(table.glob("part-*")) for table in batch_dir.iterdir()}

    files_before = list_data_files()
    expected_ranking = pd.read_parquet(batch_dir / "supplier_risk_rank.parquet")
    for marker in (batch_dir / "orders_scored.parquet").glob("*_FINISHED*"):
        marker.unlink()
    result = run_orders_to_risk(spark, odd_dir, str(batch_dir))
    reused_tables = {
        name
        for name, part_files in list_data_files().items()
        if part_files == files_before[name]
    }
    assert reused_tables == {"orders_validated", "orders_features"}
    pd.testing.assert_frame_equal(
        result.ranking.orderBy("risk_rank").toPandas(), expected_ranking
    )


def test_reloading_a_file_is_idempotent(spark, tmp_path):
    def make_lines_df(*file_names):
        lines = list(enumerate(["header", CSV_LINES[0], CSV_LINES[0], "broken"], 1))
        return make_df(
            spark,
            ORDER_CSV_LINES,
            [(0, name, *line) for name in file_names for line in lines],
        )

    ingest = OrderIngest(spark, str(tmp_path))
    ingest.load(make_lines_df("a"))
    ingest.load(make_lines_df("a", "b"))
    assert values(ingest.orders.read(), "file_name") == ["a", "a", "b", "b"]
    quarantined_rows = values(
        ingest.quarantine.read(), "file_name", "line_no", "line_text"
    )
    assert quarantined_rows == [("a", 4, "broken"), ("b", 4, "broken")]


def test_exports_are_identified_by_full_path_and_rejected_if_modified(spark, tmp_path):
    def load_and_count(subdir: str, n_orders: int) -> int:
        (tmp_path / subdir).mkdir(exist_ok=True)
        (tmp_path / subdir / "orders.csv").write_text(
            "header\n" + f"{CSV_LINES[0]}\n" * n_orders
        )
        ingest.load(read_export_lines(spark, str(tmp_path / subdir)))
        return ingest.orders.read().count()

    ingest = OrderIngest(spark, str(tmp_path / "table"))
    assert [load_and_count(subdir, 5) for subdir in ("d1", "d2", "d1")] == [5, 10, 10]
    with pytest.raises(ValueError, match="d2/orders.csv has changed"):
        load_and_count("d2", 6)


def test_incremental_csv_loads_without_row_numbers_match_full_load(spark, tmp_path):
    orders = [
        order(n, pharmacy_id=f"P{n % 3 // 2}", order_qty=1.0 + n % 7)
        for n in range(1, 31)
    ]
    incremental_table, full_table = (
        DemandFeatureTable(spark, str(tmp_path / name)) for name in "ab"
    )
    for name, rows in (("first", orders[:14]), ("second", orders[14:])):
        pd.DataFrame(rows).drop(columns="order_row").to_csv(
            tmp_path / f"{name}.csv", index=False
        )
        incremental_table.load(name, str(tmp_path / f"{name}.csv"))
    full_table.update("both", valid_orders(make_df(spark, ORDERS, orders)))
    assert_same_rows(
        *(
            table.read().drop("load_name").toArrow()
            for table in (incremental_table, full_table)
        )
    )


def test_shipment_merge_requires_received_at_column(spark, tmp_path):
    no_timestamp_df = make_df(spark, SHIPMENTS, [shipment(1)]).drop("received_at")
    with pytest.raises(ValueError, match="missing: received_at"):
        ShipmentIngest(spark, str(tmp_path)).merge("load", no_timestamp_df)


def test_shipment_merge_is_order_independent_and_idempotent(spark, tmp_path):
    correction = shipment(
        2, shipment_id="H1", route_id=None, received_at=datetime(2024, 2, 1)
    )
    loads = {"old": [shipment(1), shipment(3, shipment_id="")], "new": [correction]}
    ingest = ShipmentIngest(spark, str(tmp_path))
    for name in ("new", "old", "new", "old"):
        ingest.merge(name, make_df(spark, SHIPMENTS, loads[name]))
    assert values(ingest.current.read(), "shipment_row", "route_id", "n_versions") == [
        (2, None, 2)
    ]
    assert values(ingest.quarantine.read(), "shipment_row") == [3]


def test_late_arriving_order_rewrites_only_rows_with_affected_windows(spark, tmp_path):
    earlier_orders = [order(row) for row in range(10)]
    later_orders = [order(row, order_date=str(day(3))) for row in range(10, 50)]
    late_arrival = order(99, order_date=str(day(2)))
    table = DemandFeatureTable(spark, str(tmp_path))
    for name, orders in [
        ("a", earlier_orders + later_orders),
        ("b", [late_arrival]),
        ("c", [late_arrival]),
    ]:
        table.update(name, valid_orders(make_df(spark, ORDERS, orders)))
    assert values(table.read().where("load_name != 'a'"), "order_row", "load_name") == [
        (row, "b") for row in [*range(10, 39), 99]
    ]
