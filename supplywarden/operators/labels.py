"""Training labels for orders: stored labels, and weak labels derived from shipment data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, coalesce, col, count, lit, when

from supplywarden.distributed.joins import join_lookup
from supplywarden.distributed.quantiles import quantile_from_counts
from supplywarden.functions.columns import flag, has_text, nan_to_null
from supplywarden.functions.draws import DEFAULT_SEED, uniform
from supplywarden.operators.shipments import lead_time, with_parsed_dates
from supplywarden.sources.scratch import materialize

STORED_LABEL_COLUMN = "anomaly_flag_gen"
CUTOFF_QUANTILE = 0.995
TARGET_LABEL_RATE = 0.01
_RATE_EPSILON = 1e-9


def stored_label() -> Column:
    """Return 1 for orders stored as confirmed incidents and 0 otherwise, even if unlabelled."""
    return flag(col(STORED_LABEL_COLUMN) == 1)


def with_weak_labels(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Add ``weak_flag``, ``weak_type``, ``qty_cutoff`` and ``lead_cutoff`` to every raw order.

    The type is the first rule that matches the order or any of its shipments: a cold chain breach,
    a lead time above the cutoff, a quantity above the cutoff, or a short delivery. The cutoffs are
    high quantiles over all order-shipment pairs. Each side is weighted by its number of matches
    instead of building the pairs, so an id that is frequent on both sides causes no join fan-out.
    """
    parsed_shipments = with_parsed_dates(shipments.filter(has_text("order_id")))
    shipment_stats = parsed_shipments.groupBy("order_id").agg(
        count("*").alias("_shipments"),
        bool_or(col("cold_chain_ok") == 0).alias("_breached"),
        F.max(lead_time()).alias("_longest_lead"),
        F.min("delivered_qty").alias("_least_delivered"),
    )
    enriched_orders = materialize(
        join_lookup(orders, shipment_stats, ["order_id"], ["order_row"], "left"),
        "evidence",
    )
    cutoffs = _compute_cutoffs(enriched_orders, parsed_shipments)

    quantity = nan_to_null("order_qty")
    weak_type = (
        when(col("_breached"), "COLD_CHAIN")
        .when(col("_longest_lead") > cutoffs["lead_cutoff"], "LATE_DELIVERY")
        .when(quantity > cutoffs["qty_cutoff"], "QTY_SPIKE")
        .when(col("_least_delivered") < quantity, "BACKORDER")
        .otherwise("")
    )
    label_columns = {
        "weak_flag": flag(weak_type != ""),
        "weak_type": weak_type,
        **cutoffs,
    }
    return enriched_orders.withColumns(label_columns).select(
        *orders.columns, *label_columns
    )


def _compute_cutoffs(
    enriched_orders: DataFrame, parsed_shipments: DataFrame
) -> dict[str, Column]:
    quantities = enriched_orders.select(
        lit("qty_cutoff").alias("name"),
        nan_to_null("order_qty").alias("value"),
        coalesce("_shipments", lit(1)).alias("pairs"),
    )
    order_counts = enriched_orders.groupBy("order_id").agg(count("*").alias("pairs"))
    lead_times = join_lookup(
        parsed_shipments, order_counts, ["order_id"], ["shipment_row"]
    ).select(
        lit("lead_cutoff").alias("name"),
        lead_time().cast("double").alias("value"),
        "pairs",
    )
    value_counts = (
        quantities.unionByName(lead_times)
        .filter("value IS NOT NULL")
        .groupBy("name", "value")
        .agg(F.sum("pairs").alias("n"), lit(CUTOFF_QUANTILE).alias("probability"))
    )
    quantiles = dict(quantile_from_counts(value_counts, ["name"]).collect())
    return {
        name: lit(quantiles.get(name)).cast("double")
        for name in ("qty_cutoff", "lead_cutoff")
    }


def with_downsampled_labels(
    labelled_orders: DataFrame,
    target_rate: float = TARGET_LABEL_RATE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``label_flag`` and ``label_type`` by downsampling weak positives to ``target_rate``.

    Each positive is kept at random with the same ``keep_probability``, regardless of its type. The
    rest are relabelled as negatives; no rows are dropped.
    """
    if not 0 < target_rate <= 1:
        raise ValueError(f"The target rate must lie in (0, 1], not {target_rate}")
    positive_rate = labelled_orders.agg(avg("weak_flag")).first()[0] or 0.0
    keep_probability = (
        target_rate / (positive_rate + _RATE_EPSILON)
        if positive_rate > target_rate
        else 1.0
    )
    is_sampled_positive = (col("weak_flag") == 1) & (
        uniform("thin", seed, "order_row") < keep_probability
    )
    return labelled_orders.withColumns(
        {
            "keep_probability": lit(keep_probability),
            "label_flag": flag(is_sampled_positive),
            "label_type": when(is_sampled_positive, col("weak_type")).otherwise(""),
        }
    )
