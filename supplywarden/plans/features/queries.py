"""Rolling feature and rule-based baseline queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from supplywarden.jobs.demand_features import DemandFeatureTable
from supplywarden.operators import rolling, rules, sketches
from supplywarden.operators.features import (
    FEATURE_TABLE_COLUMNS,
    build_deliveries_with_sample,
)
from supplywarden.operators.keys import DATE_SORT_KEY, DELIVERY_KEY
from supplywarden.operators.labels import STORED_LABEL_COLUMN, stored_label
from supplywarden.plans.inputs import InputTables
from supplywarden.sources.schemas import (
    ORDERS,
    PHARMACIES,
    PRODUCTS,
    SHIPMENTS,
    SUPPLIERS,
)
from supplywarden.sources.scratch import new_scratch_path


def rolling_demand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling order quantity features per pharmacy and product."""
    inputs = InputTables(spark, data_dir)
    deliveries_df, sample = build_deliveries_with_sample(
        inputs.read(ORDERS), inputs.read(SHIPMENTS)
    )
    features_df = rolling.with_demand_features(deliveries_df, sample=sample)
    return features_df.select(*DELIVERY_KEY, *rolling.DEMAND_FEATURES)


def rolling_lead_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling lead time features per supplier, with deliveries in stored order."""
    inputs = InputTables(spark, data_dir)
    deliveries_df, sample = build_deliveries_with_sample(
        inputs.read(ORDERS), inputs.read(SHIPMENTS)
    )
    features_df = rolling.with_lead_time_features(deliveries_df, sample=sample)
    return features_df.select(*DELIVERY_KEY, *rolling.LEAD_TIME_FEATURES)


def lead_time_features_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lead time features over each supplier's last 30 orders by date, to avoid leakage."""
    inputs = InputTables(spark, data_dir)
    deliveries_df, sample = build_deliveries_with_sample(
        inputs.read(ORDERS), inputs.read(SHIPMENTS)
    )
    features_df = rolling.with_lead_time_features(
        deliveries_df, order=DATE_SORT_KEY, sample=sample, count_as="n_values"
    )
    stat_cols = (
        col(name).alias(name.removesuffix("_30d_supplier"))
        for name in rolling.LEAD_TIME_STATISTICS
    )
    return features_df.select(*DELIVERY_KEY, "n_values", *stat_cols, "late_flag_rule")


def incremental_demand_features(
    spark: SparkSession, data_dir: str, second_load_start: str = "2024-03-01"
) -> DataFrame:
    """Build demand features in two incremental loads and flag the rows written by the second."""
    orders_df = InputTables(spark, data_dir).valid_orders()
    in_first_load = col("received_at") < lit(second_load_start).cast("timestamp_ntz")
    feature_table = DemandFeatureTable(
        spark, new_scratch_path(spark, "demand-features")
    )
    feature_table.update("first", orders_df.filter(in_first_load))
    feature_table.update("second", orders_df.filter(~in_first_load))
    return feature_table.read().selectExpr(
        "order_row", *rolling.DEMAND_FEATURES, "load_name = 'second' AS is_refreshed"
    )


def approx_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each feature's missing values and estimate its imputation median in one pass."""
    return sketches.approx_imputation_medians(
        InputTables(spark, data_dir).rolling_features()
    )


def rule_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery row with its rule-based anomaly flag and both reason code lists."""
    features_df = InputTables(spark, data_dir).features(
        [*DELIVERY_KEY, *rules.REASON_INPUT_COLUMNS]
    )
    return rules.with_reason_codes(rules.with_rule_flags(features_df)).drop(
        *rules.REASON_INPUT_COLUMNS
    )


def reason_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each reason code per supplier: overall, as the only code, and with a positive label."""
    features_df = InputTables(spark, data_dir).features(
        ["supplier_id", STORED_LABEL_COLUMN, *rules.REASON_INPUT_COLUMNS]
    )
    return rules.count_reason_codes(
        rules.with_reason_codes(features_df), stored_label()
    )
