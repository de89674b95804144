"""Tests for supplier KPIs, ranking, shocks and reports against hand-computed values."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from supplywarden.operators.shocks import (
    Shock,
    compute_expected_shock_impact,
    apply_supplier_shock,
)
from supplywarden.plans.inputs import with_label_as_anomaly_flag
from supplywarden.plans.suppliers.queries import supplier_shock
from tests.builders import day, deliveries, order, shipment, values


def make_flagged_deliveries(spark, orders, shipments):
    return with_label_as_anomaly_flag(deliveries(spark, orders, shipments))


def test_shock_delays_only_target_supplier_and_tags_all_rows(spark):
    orders = [*map(order, range(4)), order(4, supplier_id="S2")]
    shipments = [
        shipment(0, 3),
        shipment(1, 50),
        shipment(2, delivery_date=None),
        shipment(4, 3),
    ]
    shocked_df = apply_supplier_shock(
        deliveries(spark, orders, shipments), "S1", Shock(1.1, 1.0)
    )
    columns = (
        "delivery_date",
        "backorder_flag",
        "scenario",
        "shock_supplier_id",
        "shock_days",
    )
    expected = [(day(5), 1), (day(57), 1), (day(1), 1), (None, 1), (day(4), 0)]
    assert values(shocked_df, *columns, by="order_row") == [
        (*row, "shock", "S1", 10) for row in expected
    ]


def test_shock_with_start_date_applies_only_within_window(spark):
    orders = [order(row_id, order_date=str(day(row_id))) for row_id in range(1, 5)]
    shocked_df = apply_supplier_shock(
        deliveries(spark, orders, []), "S1", Shock(2, 1, days=2), start=day(2)
    )
    assert values(shocked_df, "backorder_flag", by="order_row") == [0, 1, 1, 0]


def test_shock_samples_backorders_at_expected_rate_and_preserves_existing_flags(spark):
    df = spark.range(20_000).selectExpr(
        "id AS order_row", "'S1' AS supplier_id", "int(id % 2) AS backorder_flag"
    )
    by_original_flag = apply_supplier_shock(df, "S1").groupBy(
        expr("order_row % 2 AS before")
    )
    new_count, existing_count = values(
        by_original_flag.agg(F.sum("backorder_flag").alias("n")), "n", by="before"
    )
    assert (new_count, existing_count) == (pytest.approx(1000, abs=120), 10_000)


def test_shock_targets_most_frequent_supplier_by_default(spark, odd_dir):
    result_pdf = supplier_shock(spark, odd_dir).toPandas()
    assert set(result_pdf.shock_supplier_id) == {result_pdf.supplier_id.mode()[0]}


def test_neutral_shock_has_no_impact_and_invalid_probability_raises(spark):
    orders = [order(row_id, supplier_id=f"S{row_id % 3}") for row_id in range(9)]
    df = make_flagged_deliveries(
        spark, orders, [shipment(row_id, row_id * row_id % 7) for row_id in range(9)]
    )
    deltas = values(
        compute_expected_shock_impact(df, "S1", Shock(1, 0)),
        "risk_score_delta",
        "risk_rank_delta",
    )
    assert deltas == [(0, 0)] * 3
    with pytest.raises(ValueError):
        Shock(backorder_probability=1.5)
