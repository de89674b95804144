"""Build the model-ready feature table from raw orders and shipments."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from supplywarden.distributed.chunks import BoundarySampler
from supplywarden.distributed.quantiles import exact_quantiles
from supplywarden.functions.columns import select_existing_columns
from supplywarden.operators.deliveries import (
    delivery_measures,
    find_hot_order_ids,
    build_order_deliveries,
)
from supplywarden.operators.keys import (
    ARRIVAL_SORT_KEY,
    DELIVERY_KEY,
    ORDER_ID_COLUMNS,
    STORAGE_SORT_KEY,
)
from supplywarden.operators.rolling import (
    DEMAND_FEATURES,
    DEMAND_STATISTICS,
    LEAD_TIME_FEATURES,
    LEAD_TIME_STATISTICS,
    derived_feature_columns,
    with_demand_features,
    with_lead_time_features,
)
from supplywarden.operators.validation import valid_orders
from supplywarden.sources.scratch import read_in_written_order, materialize

# Features that are null when an order has no shipment or too little history.
IMPUTED_COLUMNS = ("lead_time", *DEMAND_STATISTICS, *LEAD_TIME_STATISTICS)

# Columns of the published feature table: ids and features, without the raw source attributes.
FEATURE_TABLE_COLUMNS = (
    *DELIVERY_KEY,
    *ORDER_ID_COLUMNS,
    "order_date",
    "order_qty",
    "unit_price",
    "lead_time",
    "on_time",
    "fill_rate",
    "backorder_flag",
    "cold_chain_breach",
    "damage_flag",
    *DEMAND_FEATURES,
    *LEAD_TIME_FEATURES,
)


def build_deliveries_with_sample(
    orders: DataFrame, shipments: DataFrame
) -> tuple[DataFrame, BoundarySampler]:
    """Return the valid orders' delivery rows and a sampler for splitting long series into chunks.

    Every valid order produces at least one row, so sampling the raw orders avoids repeating the
    full validation and join. Only hot order ids, which fan out, are sampled from the joined rows.
    """
    order_hot_keys, shipment_hot_keys = find_hot_order_ids(orders, shipments)
    deliveries = build_order_deliveries(
        orders, shipments, hot=(order_hot_keys, shipment_hot_keys)
    )
    boundary_columns = ["supplier_id", *STORAGE_SORT_KEY]

    def sample_rows(fraction: float) -> DataFrame:
        sampled = valid_orders(orders.sample(fraction, seed=0))
        if order_hot_keys or shipment_hot_keys:
            is_hot_key = col("order_id").isin(
                *order_hot_keys.values, *shipment_hot_keys.values
            )
            hot_key_sample = (
                deliveries.filter(is_hot_key)
                .sample(fraction, seed=0)
                .select(*boundary_columns)
            )
            sampled = sampled.filter(~is_hot_key).unionByName(
                hot_key_sample, allowMissingColumns=True
            )
        return select_existing_columns(sampled, boundary_columns)

    return deliveries, BoundarySampler(deliveries, sample_rows)


def rolling_features(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Return delivery rows with rolling demand and lead time features, before null imputation."""
    deliveries, sampler = build_deliveries_with_sample(orders, shipments)
    return with_lead_time_features(
        with_demand_features(deliveries, sample=sampler), sample=sampler
    )


def add_point_in_time_features(deliveries: DataFrame) -> DataFrame:
    """Add rolling features, in arrival order, to stored ``build_arrived_deliveries`` output.

    These match the features seen by online scoring: later records cannot change them.
    """
    window_options = {"order": ARRIVAL_SORT_KEY, "sample": BoundarySampler(deliveries)}
    return with_lead_time_features(
        with_demand_features(deliveries, **window_options), **window_options
    )


def compute_imputation_medians(features: DataFrame) -> dict[str, float | None]:
    """Compute the exact global median of each of the ``IMPUTED_COLUMNS`` in ``features``."""
    columns = [name for name in IMPUTED_COLUMNS if name in features.columns]
    medians = exact_quantiles(features, [(name, 0.5) for name in columns])
    return dict(zip(columns, medians, strict=True))


def impute_nulls(features: DataFrame, medians: Mapping[str, float | None]) -> DataFrame:
    """Replace nulls with the given medians. Derived columns are not recomputed."""
    return features.withColumns(
        {
            name: coalesce(col(name).cast("double"), lit(median))
            for name, median in medians.items()
        }
    )


def build_order_features(
    orders: DataFrame, shipments: DataFrame, columns: Sequence[str] = ("*",)
) -> DataFrame:
    """Build the complete feature table, imputing nulls with global medians.

    The table is materialized to compute the medians; pass only the ``columns`` you need to keep
    that copy small.
    """
    raw_features = materialize(
        rolling_features(orders, shipments).select(*columns), "features"
    )
    return impute_nulls(raw_features, compute_imputation_medians(raw_features))


def build_sorted_features(
    orders: DataFrame, shipments: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return unsorted and sorted views of one materialized :func:`build_order_features` table.

    The sorted view is ordered by ``STORAGE_SORT_KEY``. The demand windows use the same order, so
    they are computed last and their shuffle doubles as the sort.
    """
    deliveries, sampler = build_deliveries_with_sample(orders, shipments)
    windowed = with_lead_time_features(deliveries, sample=sampler, keep_totals=True)
    windowed = with_demand_features(windowed, sample=sampler, sort=True)
    derived_columns = {**delivery_measures(), **derived_feature_columns()}
    materialized = materialize(windowed.drop(*derived_columns), "features")
    output_columns = [*deliveries.columns, *DEMAND_FEATURES, *LEAD_TIME_FEATURES]
    unsorted_df, sorted_df = (
        df.withColumns(derived_columns).select(*output_columns)
        for df in (materialized, read_in_written_order(materialized))
    )
    medians = compute_imputation_medians(unsorted_df)
    return impute_nulls(unsorted_df, medians), impute_nulls(sorted_df, medians)
