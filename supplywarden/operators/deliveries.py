"""Join orders to their shipments and compute delivery performance measures."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    desc,
    greatest,
    lit,
    nullif,
    try_divide,
)

from supplywarden.distributed.joins import (
    HotKeys,
    JoinSide,
    find_many_to_many_hot_keys,
    salted_join,
)
from supplywarden.distributed.windows import top_n_per_group
from supplywarden.functions.columns import clamp, flag, has_text
from supplywarden.operators.shipments import lead_time, with_parsed_dates
from supplywarden.operators.validation import valid_orders
from supplywarden.sources.scratch import mark_fanned_out, is_small
from supplywarden.sources.tables import require_columns

SHIPMENT_COLUMNS = (
    "shipment_row",
    "ship_date",
    "delivery_date",
    "delivered_qty",
    "route_id",
    "cold_chain_ok",
    "damage_flag",
)

HotOrderIds = tuple[HotKeys, HotKeys]


def find_hot_order_ids(orders: DataFrame, shipments: DataFrame) -> HotOrderIds:
    """Find the hot order ids (too frequent for one task) in the orders and in the shipments."""
    return find_many_to_many_hot_keys(orders, shipments, nullif("order_id", lit("")))


def build_order_deliveries(
    orders: DataFrame,
    shipments: DataFrame,
    *,
    how: str = "left",
    hot: HotOrderIds | None = None,
    shipment_columns: Sequence[str] = SHIPMENT_COLUMNS,
) -> DataFrame:
    """Join the valid raw orders to the raw shipments on ``order_id`` and add delivery measures.

    Duplicate keys on either side fan out. With the default left join, an unshipped order produces
    one row with a fill rate of 0 that is not flagged as on time, late or backordered.
    """
    parsed_shipments = with_parsed_dates(shipments.filter(has_text("order_id")))
    parsed_shipments = parsed_shipments.select("order_id", *shipment_columns)
    order_hot_keys, shipment_hot_keys = hot or find_hot_order_ids(orders, shipments)
    is_skewed = order_hot_keys or shipment_hot_keys
    if is_small(shipments) and not is_small(orders) and not is_skewed:
        parsed_shipments = broadcast(parsed_shipments)
    else:
        # Sort-merge join fact tables of similar size, regardless of how well their files compress.
        parsed_shipments = parsed_shipments.hint("merge")
    joined = salted_join(
        JoinSide(valid_orders(orders), ["order_row"], order_hot_keys),
        JoinSide(parsed_shipments, ["shipment_row"], shipment_hot_keys),
        "order_id",
        how,
    )
    return (mark_fanned_out(joined) if is_skewed else joined).withColumns(
        {**delivery_measures(), "damage_flag": coalesce("damage_flag", lit(0))}
    )


def build_arrived_deliveries(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Return the shipped rows of :func:`build_order_deliveries` with an ``arrived_at`` column.

    ``arrived_at`` is the later of the order's and the shipment's ``received_at``.
    """
    for df in (orders, shipments):
        require_columns(df, ["received_at"], "Ordering deliveries by arrival")
    deliveries = build_order_deliveries(
        orders,
        shipments.withColumnRenamed("received_at", "arrived_at"),
        how="inner",
        shipment_columns=[*SHIPMENT_COLUMNS, "arrived_at"],
    )
    return deliveries.withColumn("arrived_at", greatest("received_at", "arrived_at"))


def delivery_measures() -> dict[str, Column]:
    """Return all measures derived from a delivery row's order and shipment columns."""
    breach_flag = flag("cold_chain_ok = 0")
    return {
        **timing_measures(),
        **quantity_measures(),
        "cold_chain_breach": breach_flag,
    }


def timing_measures() -> dict[str, Column]:
    """Return the lead time and timeliness flags from the ship, delivery and requested dates."""
    return {
        "lead_time": lead_time(),
        "on_time": flag("delivery_date <= requested_delivery_date"),
        "late_flag": flag("delivery_date > requested_delivery_date"),
    }


def quantity_measures() -> dict[str, Column]:
    """Return the fill rate and backorder flag from the ordered and delivered quantities."""
    return {
        "fill_rate": clamp(try_divide("delivered_qty", "order_qty"), 0.0, 1.0),
        "backorder_flag": flag("delivered_qty < order_qty"),
    }


def compute_order_fulfilment(
    orders: DataFrame, current_shipments: DataFrame
) -> DataFrame:
    """Compute fulfilment per order id from its latest valid row and its aggregated shipments.

    Unlike :func:`build_order_deliveries`, this does not flag each part of a split delivery as a
    backorder. ``current_shipments`` must have one row per shipment, with parsed dates.
    """
    latest_orders = top_n_per_group(
        orders, ["order_id"], [desc("received_at"), desc("order_row")]
    )
    shipment_totals = current_shipments.groupBy("order_id").agg(
        count("*").alias("n_shipments"),
        F.sum("delivered_qty").alias("delivered_qty"),
        F.max("delivery_date").alias("delivery_date"),
    )
    measures = {**quantity_measures(), "late_flag": timing_measures()["late_flag"]}
    return (
        latest_orders.join(shipment_totals, "order_id", "left")
        .withColumns(measures)
        .selectExpr(
            "order_id",
            "supplier_id",
            "order_qty",
            "coalesce(n_shipments, 0) AS n_shipments",
            "delivered_qty",
            "delivery_date AS last_delivery_date",
            *measures,
        )
    )
