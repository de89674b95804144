"""Order validation, ingestion, delivery and labelling queries."""

from pyspark.sql import DataFrame, SparkSession

from supplywarden.jobs.ingest import OrderIngest, ShipmentIngest
from supplywarden.jobs.labelling import run_order_labelling
from supplywarden.operators import deliveries, labels, shipments, validation
from supplywarden.operators.keys import DELIVERY_KEY, ORDER_ID_COLUMNS
from supplywarden.plans.inputs import InputTables
from supplywarden.sources.schemas import (
    LABEL_COLUMNS,
    ORDER_CSV_LINES,
    ORDER_FIELDS,
    ORDERS,
    PRODUCTS,
    SHIPMENTS,
)
from supplywarden.sources.scratch import new_scratch_path


def validate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw order with its validation error codes."""
    validated_df = validation.validate_orders(InputTables(spark, data_dir).read(ORDERS))
    return validated_df.select("order_row", "order_id", "validation_errors", "is_valid")


def validation_error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count validation errors by supplier and check, to trace the source of invalid orders."""
    validated_df = validation.validate_orders(InputTables(spark, data_dir).read(ORDERS))
    return validation.count_validation_errors(validated_df)


def order_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV export lines and return both the loaded and the quarantined records."""
    ingest = OrderIngest(spark, new_scratch_path(spark, "order-ingest"))
    ingest.load(InputTables(spark, data_dir).read(ORDER_CSV_LINES))
    loaded_df = ingest.orders.read().selectExpr(
        "line_id", *ORDER_FIELDS, "false AS is_malformed"
    )
    quarantined_df = ingest.quarantine.read().selectExpr(
        "line_id", "true AS is_malformed"
    )
    return loaded_df.unionByName(quarantined_df, allowMissingColumns=True)


def shipment_audit(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Find shipments with invalid dates, negative lead times, unknown orders or duplicate IDs."""
    inputs = InputTables(spark, data_dir)
    return shipments.audit_shipments(
        inputs.read(SHIPMENTS), inputs.read(ORDERS), strict=strict
    )


def shipment_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the shipment feed in monthly batches and return each shipment's latest version."""
    ingest = ShipmentIngest(spark, new_scratch_path(spark, "shipment-ingest"))
    ingest.backfill(InputTables(spark, data_dir).read(SHIPMENTS))
    return ingest.current.read().drop("received_at")


def order_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join valid orders to shipments, with lead time, timeliness, fill rate and exception flags."""
    return (
        InputTables(spark, data_dir)
        .deliveries()
        .select(
            *DELIVERY_KEY,
            *ORDER_ID_COLUMNS,
            *validation.ORDER_DATE_COLUMNS,
            "order_qty",
            "unit_price",
            *shipments.SHIPMENT_DATE_COLUMNS,
            "delivered_qty",
            "route_id",
            "lead_time",
            "on_time",
            "late_flag",
            "fill_rate",
            "backorder_flag",
            "cold_chain_breach",
            "damage_flag",
        )
    )


def order_fulfilment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fulfilment per order after resolving duplicates, corrections and split deliveries."""
    inputs = InputTables(spark, data_dir)
    latest_shipments_df = shipments.get_latest_shipments(inputs.read(SHIPMENTS))
    return deliveries.compute_order_fulfilment(
        inputs.valid_orders(), latest_shipments_df
    )


def weak_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a weak anomaly label and type for each order from shipment data only."""
    inputs = InputTables(spark, data_dir)
    orders_df = inputs.read(ORDERS).select("order_row", "order_id", "order_qty")
    return labels.with_weak_labels(orders_df, inputs.read(SHIPMENTS)).drop(
        "order_id", "order_qty"
    )
