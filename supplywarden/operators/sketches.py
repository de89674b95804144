"""One-pass estimates from mergeable sketches, for tables too large for the exact operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_if,
    get,
    grouping,
    inline,
    isnull,
    lit,
    percentile_approx,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
    zeroifnull,
)

from supplywarden.operators.features import IMPUTED_COLUMNS

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000

# Distinct counts are exact up to 2 ** 14 values and have a standard error of 0.8% beyond.
DISTINCT_SKETCH_BITS = 14

SUPPLIER_QUANTILES = {"q500": 0.5, "q950": 0.95, "q995": 0.995}


def approx_imputation_medians(features: DataFrame) -> DataFrame:
    """Return each imputed feature's approximate median and exact non-null and null counts."""
    summaries = [
        struct(
            lit(name).alias("feature_name"),
            count(name).alias("n_values"),
            count_if(isnull(name)).alias("n_missing"),
            percentile_approx(name, 0.5, QUANTILE_ACCURACY)
            .cast("double")
            .alias("median_value"),
        )
        for name in IMPUTED_COLUMNS
    ]
    return features.agg(array(*summaries).alias("summaries")).select(
        inline("summaries")
    )


def _rollup_by_supplier(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Roll up by supplier, adding an all-null row so that empty input still has a grand total."""
    null_row_df = df.sparkSession.range(1, numPartitions=1).select(
        lit(None).alias("supplier_id")
    )
    totals = df.unionByName(null_row_df, allowMissingColumns=True).rollup("supplier_id")
    totals = totals.agg(grouping("supplier_id").alias("is_overall"), *aggregates)
    return totals.filter("is_overall = 1 OR supplier_id IS NOT NULL").drop("is_overall")


def approx_supplier_quantiles(deliveries: DataFrame) -> DataFrame:
    """Estimate lead time and quantity quantiles per supplier and overall (null ``supplier_id``)."""
    probabilities = list(SUPPLIER_QUANTILES.values())
    summaries = [
        struct(
            lit(name).alias("measure_name"),
            count(name).alias("n_values"),
            percentile_approx(
                F.col(name).cast("double"), probabilities, QUANTILE_ACCURACY
            ).alias("quantiles"),
        )
        for name in ("lead_time", "order_qty")
    ]
    return (
        _rollup_by_supplier(deliveries, array(*summaries).alias("summaries"))
        .select("supplier_id", inline("summaries"))
        .select(
            "measure_name",
            "supplier_id",
            "n_values",
            *(
                get("quantiles", i).alias(name)
                for i, name in enumerate(SUPPLIER_QUANTILES)
            ),
        )
    )


def approx_supplier_distinct_counts(orders: DataFrame) -> DataFrame:
    """Estimate distinct orders, pharmacies and series per supplier and overall.

    A theta sketch depends only on the set of input values, so duplicates and partitioning do not
    affect the estimates. The grand total row (null ``supplier_id``) merges the per-supplier
    sketches to avoid a second scan.
    """
    sketch_inputs = {
        "n_orders": F.col("order_id"),
        "n_pharmacies": F.col("pharmacy_id"),
        "n_series": xxhash64("pharmacy_id", "product_id"),
    }
    sketches = orders.groupBy("supplier_id").agg(
        count("*").alias("n_rows"),
        *(
            theta_sketch_agg(col, DISTINCT_SKETCH_BITS).alias(name)
            for name, col in sketch_inputs.items()
        ),
    )
    return _rollup_by_supplier(
        sketches,
        zeroifnull(F.sum("n_rows")).alias("n_rows"),
        *(
            theta_sketch_estimate(theta_union_agg(name, DISTINCT_SKETCH_BITS)).alias(
                name
            )
            for name in sketch_inputs
        ),
    )
