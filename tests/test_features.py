"""Tests for rolling features, null imputation and rule flags, using hand-computed values."""

import pytest

from supplywarden.operators.features import impute_nulls, compute_imputation_medians
from supplywarden.operators.keys import DATE_SORT_KEY
from supplywarden.operators.rolling import (
    DEMAND_FEATURES,
    LEAD_TIME_FEATURES,
    with_demand_features,
    with_lead_time_features,
)
from supplywarden.operators.rules import with_reason_codes, with_rule_flags
from supplywarden.plans.inputs import InputTables
from tests.builders import (
    day,
    deliveries,
    make_df,
    order,
    get_physical_plan,
    shipment,
    values,
)


def demand_features(spark, quantities):
    orders = [order(row, order_qty=float(qty)) for row, qty in enumerate(quantities)]
    features_df = with_demand_features(deliveries(spark, orders, []))
    return values(features_df, *DEMAND_FEATURES, by="order_row")


def test_demand_features_respect_min_periods_and_flag_spikes(spark):
    rows = demand_features(spark, [10] * 10 + [100, 99])
    assert rows[1] == (None, None, None, None, None, 0)
    assert rows[2] == rows[5] == (10, None, None, None, None, 0)
    assert rows[6] == rows[8] == (10, 10, 0, 0, None, 0)
    assert rows[9] == (10, 10, 0, 0, 10, 1)
    assert rows[10] == pytest.approx((160 / 7, 18.181818, 27.136021, 3.015113, 95.5, 1))
    assert rows[11][-1] == 0


def test_window_spans_thirty_rows_and_constant_window_has_zero_z_score(spark):
    rows = demand_features(spark, [5000] + [1233.1] * 30)
    assert rows[29][-1] == 0
    assert rows[30][2:] == (0, 0, 1233.1, 1)


def test_null_lead_time_counts_toward_window_size_but_not_statistics(spark):
    shipped_rows = [*range(10), 30]
    df = deliveries(
        spark,
        map(order, range(31)),
        [shipment(row, row % 2 + 1) for row in shipped_rows],
    )
    actual = values(
        with_lead_time_features(df, count_as="n"),
        "n",
        *LEAD_TIME_FEATURES,
        by="order_row"
    )
    assert actual[8] == (9, None, None, None, None, 0)
    assert actual[9] == pytest.approx((10, 1.5, 0.527046, 0.948681, None, 0), abs=1e-6)
    assert actual[29] == pytest.approx((10, 1.5, 0.527046, None, None, 0), abs=1e-6)
    assert actual[30][:2] == (10, 1.5)


def test_lead_time_window_uses_series_order_unless_ordered_by_date(spark):
    late_order = order(0, pharmacy_id="P0", order_date=str(day(3)))
    df = deliveries(
        spark, [late_order, *map(order, range(1, 15))], map(shipment, range(15))
    )

    def get_flagged_rows(features_df):
        return values(features_df.filter("late_flag_rule = 1"), "order_row")

    assert get_flagged_rows(with_lead_time_features(df)) == [14]
    assert get_flagged_rows(with_lead_time_features(df, order=DATE_SORT_KEY)) == [0]


def test_rule_flag_plan_prunes_unused_statistics(spark, data_dir):
    plan = get_physical_plan(
        InputTables(spark, data_dir).rule_flagged().select("anomaly_flag_rule")
    )
    assert "collect_list" not in plan and "var_samp" not in plan
    assert plan.count("Window [") == 2


def test_imputes_nulls_with_median_and_leaves_all_null_column_unchanged(spark):
    df = make_df(
        spark, "lead_time int, qty_z_30d double", [(1, None), (2, None), (None, None)]
    )
    imputed_df = impute_nulls(df, compute_imputation_medians(df))
    assert values(imputed_df, "lead_time", "qty_z_30d") == [
        (1, None),
        (1.5, None),
        (2, None),
    ]


def test_damage_sets_reason_code_without_flag_and_missing_columns_default_to_zero(
    spark,
):
    schema = "n int, damage_flag int, late_flag_rule int, cold_chain_breach int"
    flagged_df = with_rule_flags(
        make_df(spark, schema, [(1, 0, 0, 0), (2, 1, 0, 0), (3, 1, 1, 1)])
    )
    assert values(flagged_df, "anomaly_flag_rule", "reason_codes_rule", by="n") == [
        (0, ""),
        (0, "DAMAGE"),
        (1, "COLD_CHAIN|DAMAGE|LATE_DELIVERY"),
    ]


def test_z_score_check_is_two_sided_for_quantity_and_one_sided_for_lead_time(spark):
    z_scores = [(None, None), (-3.0, -3.0), (2.9, 2.9), (3.0, 3.0)]
    df = with_reason_codes(
        make_df(spark, "qty_z_30d double, lt_z_30d_supplier double", z_scores)
    )
    expected = ["", "QTY_SPIKE", "", "QTY_SPIKE|LATE_DELIVERY"]
    assert values(df, "reason_codes", by="qty_z_30d") == expected
