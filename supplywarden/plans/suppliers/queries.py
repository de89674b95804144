"""Supplier risk and what-if disruption scenario queries.

Queries use the stored label as the anomaly flag unless documented otherwise.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplywarden.functions.columns import select_existing_columns
from supplywarden.jobs.supplier_risk import run_orders_to_risk, run_supplier_risk
from supplywarden.operators import rules, shocks, sketches
from supplywarden.operators.features import FEATURE_TABLE_COLUMNS
from supplywarden.operators.keys import DELIVERY_KEY
from supplywarden.operators.labels import STORED_LABEL_COLUMN
from supplywarden.operators.shipments import SHIPMENT_DATE_COLUMNS
from supplywarden.operators.stress import run_stress_test
from supplywarden.plans.inputs import InputTables, with_label_as_anomaly_flag
from supplywarden.sources import files
from supplywarden.sources.csv_files import with_file_row_number
from supplywarden.sources.schemas import SUPPLIERS, scored_orders_spec
from supplywarden.sources.scratch import new_scratch_path, materialize
from supplywarden.sources.tables import read_with_fallback

# Buyer-oriented weights: long lead times and rule anomalies raise risk; high fill rates lower it.
SERVICE_WEIGHTS = {
    "mean_lead_time": 0.6,
    "anomaly_rate_rule": 0.5,
    "mean_fill_rate": -0.3,
}


def _load_flagged_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load flagged deliveries without rolling windows, as the default weights omit the rule flag."""
    return with_label_as_anomaly_flag(InputTables(spark, data_dir).deliveries())


def shock_impact_by_pharmacy(
    spark: SparkSession,
    data_dir: str,
    supplier_id: str | None = None,
    start: date | None = None,
) -> DataFrame:
    """Compute a shock's impact per pharmacy. Defaults to the supplier with most valid orders."""
    inputs = InputTables(spark, data_dir)
    target_supplier_id = supplier_id or shocks.find_busiest_supplier(
        inputs.valid_orders()
    )
    return shocks.compute_pharmacy_impact(
        inputs.deliveries(), target_supplier_id, start=start
    )


def supplier_shock(
    spark: SparkSession, data_dir: str, supplier_id: str | None = None
) -> DataFrame:
    """Return all delivery rows with a shock applied to one supplier, by default the busiest."""
    selected_cols = [
        *DELIVERY_KEY,
        "supplier_id",
        *SHIPMENT_DATE_COLUMNS,
        "backorder_flag",
    ]
    deliveries_df = materialize(
        InputTables(spark, data_dir).deliveries().select(*selected_cols), "deliveries"
    )
    return shocks.apply_supplier_shock(
        deliveries_df, supplier_id or shocks.find_busiest_supplier(deliveries_df)
    )


def scenario_top_changes(
    spark: SparkSession,
    data_dir: str,
    supplier_id: str | None = None,
    shock: shocks.Shock = shocks.Shock(),
) -> DataFrame:
    """Return the top ten risk score increases after a shock. Defaults to the lowest supplier ID."""
    if supplier_id is None:
        supplier_id = (
            InputTables(spark, data_dir)
            .valid_orders()
            .agg(F.min("supplier_id"))
            .first()[0]
        )
    comparison_df = shocks.compute_expected_shock_impact(
        _load_flagged_deliveries(spark, data_dir), supplier_id, shock
    )
    return shocks.get_top_score_increases(comparison_df).select(
        "supplier_id", "list_position", *comparison_df.drop("supplier_id").columns
    )


def shock_sensitivity_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all suppliers under 30 shocks of increasing severity to the busiest supplier."""
    required_cols = scored_orders_spec().schema.names
    flagged_df = select_existing_columns(
        _load_flagged_deliveries(spark, data_dir), required_cols
    )
    deliveries_df = materialize(flagged_df.drop(*DELIVERY_KEY), "deliveries")
    return shocks.compute_sensitivity_grid(
        deliveries_df, shocks.find_busiest_supplier(deliveries_df)
    ).select(
        "multiplier_pct",
        "boost_pct",
        "supplier_id",
        "is_shocked",
        "late_rate",
        "var_lead_time",
        "backorder_rate",
        "risk_score",
        "risk_rank",
    )


def shock_every_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a stress test that measures the impact of shocking each supplier independently."""
    return run_stress_test(_load_flagged_deliveries(spark, data_dir))


def orders_to_risk_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank suppliers using the order model's anomaly flags, in one restartable batch job."""
    result = run_orders_to_risk(
        spark, data_dir, new_scratch_path(spark, "orders-to-risk")
    )
    return result.ranking.selectExpr(
        "supplier_id",
        "n_orders",
        "bigint(round(anomaly_rate_model * n_orders)) AS n_flagged",
        "anomaly_rate_model",
        "anomaly_rate_rule",
        "late_rate",
        "var_lead_time",
        "backorder_rate",
        "cold_chain_rate",
        "damage_rate",
        "risk_score",
        "risk_rank",
    )


def approx_supplier_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate lead time and quantity quantiles per supplier, for use as cheap alert thresholds."""
    return sketches.approx_supplier_quantiles(InputTables(spark, data_dir).deliveries())


def approx_supplier_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of orders, pharmacies and pharmacy-product pairs per supplier."""
    return sketches.approx_supplier_distinct_counts(
        InputTables(spark, data_dir).valid_orders()
    )
