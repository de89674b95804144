"""Cleaning, data quality checks and aggregations for the raw carrier feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    btrim,
    col,
    concat_ws,
    count,
    count_if,
    date_sub,
    datediff,
    isnull,
    lit,
    max_by,
    struct,
    weekday,
)

from supplywarden.distributed.joins import join_lookup
from supplywarden.functions.columns import CODE_SEPARATOR, concat_codes, has_text
from supplywarden.functions.dates import parse_iso_date
from supplywarden.sources.scratch import materialize_unless_small
from supplywarden.sources.tables import require_columns

SHIPMENT_DATE_COLUMNS = ("ship_date", "delivery_date")


def with_parsed_dates(shipments: DataFrame) -> DataFrame:
    """Parse the shipment date columns. Unparseable values become null."""
    return shipments.withColumns(
        {name: parse_iso_date(name) for name in SHIPMENT_DATE_COLUMNS}
    )


def lead_time() -> Column:
    """Return the days from the parsed ship date to the delivery date. May be negative or null."""
    return datediff("delivery_date", "ship_date")


def _invalid_date_conditions() -> dict[str, Column]:
    return {
        f"BAD_{name.upper()}": has_text(name) & parse_iso_date(name).isNull()
        for name in SHIPMENT_DATE_COLUMNS
    }


def require_valid_dates(shipments: DataFrame) -> None:
    """Raise ``ValueError`` if any shipment has a non-empty date that cannot be parsed."""
    if invalid_row := shipments.filter(
        concat_codes(_invalid_date_conditions()) != ""
    ).first():
        raise ValueError(
            f"Shipment row {invalid_row.shipment_row} has an unreadable date: "
            f"shipped {invalid_row.ship_date!r}, delivered {invalid_row.delivery_date!r}"
        )


def audit_shipments(
    shipments: DataFrame, orders: DataFrame, *, strict: bool = False
) -> DataFrame:
    """Return the shipment rows that would distort features, with error codes in ``problems``.

    If ``strict`` is true, an unparseable date raises ``ValueError`` instead of being reported.
    """
    if strict:
        require_valid_dates(shipments)
    has_negative_lead_time = parse_iso_date("delivery_date") < parse_iso_date(
        "ship_date"
    )
    date_errors = concat_codes(
        {**_invalid_date_conditions(), "NEGATIVE_LEAD_TIME": has_negative_lead_time}
    )
    id_cols = ["shipment_row", "shipment_id", "order_id"]
    audit_df = shipments.select(*id_cols, date_errors.alias("date_problems"))

    duplicate_ids = (
        shipments.filter(has_text("shipment_id"))
        .groupBy("shipment_id")
        .agg((count("*") > 1).alias("is_repeated"))
        .filter("is_repeated")
    )
    order_ids = orders.filter(has_text("order_id")).select("order_id").distinct()
    order_lookup = order_ids.withColumn("has_order", lit(True))
    duplicate_ids = materialize_unless_small(duplicate_ids, "repeated-ids")
    audit_df = join_lookup(
        audit_df, duplicate_ids, ["shipment_id"], ["shipment_row"], "left"
    )
    audit_df = join_lookup(
        audit_df, order_lookup, ["order_id"], ["shipment_row"], "left"
    )

    id_errors = concat_codes(
        {"NO_ORDER": isnull("has_order"), "REPEATED_ID": col("is_repeated")}
    )
    errors = btrim(
        concat_ws(CODE_SEPARATOR, "date_problems", id_errors), lit(CODE_SEPARATOR)
    )
    return audit_df.select(*id_cols, errors.alias("problems")).filter(
        has_text("problems")
    )


def get_latest_shipments(shipments: DataFrame) -> DataFrame:
    """Return the latest record per non-empty shipment ID, with parsed dates and ``n_versions``."""
    require_columns(
        shipments, ["received_at"], "Telling the latest version of a shipment"
    )
    versions = shipments.filter(has_text("shipment_id")).withColumn(
        "n_versions", lit(1)
    )
    return with_parsed_dates(fold_versions(versions))


def fold_versions(versions: DataFrame) -> DataFrame:
    """Deduplicate by shipment ID, keeping the most recently received row and summing ``n_versions``.

    The aggregation is associative and commutative, so batches can be merged in any order.
    """
    payload_cols = [
        name for name in versions.columns if name not in ("shipment_id", "n_versions")
    ]
    latest = max_by(struct(*payload_cols), struct("received_at", "shipment_row"))
    return (
        versions.groupBy("shipment_id")
        .agg(latest.alias("latest"), F.sum("n_versions").alias("n_versions"))
        .select("shipment_id", "latest.*", "n_versions")
    )


def aggregate_weekly_route_exceptions(shipments: DataFrame) -> DataFrame:
    """Aggregate deliveries, cold chain breaches, damage and mean lead time by route and week.

    Weeks are based on the delivery date and start on Monday.
    """
    week_start = date_sub("delivery_date", weekday("delivery_date")).alias("week_start")
    return (
        with_parsed_dates(shipments)
        .filter("delivery_date IS NOT NULL")
        .groupBy("route_id", week_start)
        .agg(
            count("*").alias("n_deliveries"),
            count_if(col("cold_chain_ok") == 0).alias("n_breaches"),
            count_if(col("damage_flag") == 1).alias("n_damaged"),
            avg(lead_time()).alias("mean_lead_time"),
        )
    )
