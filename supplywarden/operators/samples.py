"""Validation and label normalization for labelled feature vectors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrays_zip,
    avg,
    bool_or,
    col,
    count,
    count_if,
    desc,
    expr,
    get,
    inline,
    isnan,
    posexplode,
    size,
    sort_array,
    when,
)

from supplywarden.distributed.joins import join_lookup
from supplywarden.distributed.windows import top_n_per_group
from supplywarden.functions.columns import flag, nan_to_null
from supplywarden.sources.scratch import materialize

# Accepted feature and label column names in raw datasets, in order of preference.
FEATURE_COLUMN_NAMES = ("X", "x", "data", "Data", "features")
LABEL_COLUMN_NAMES = ("y", "Y", "label", "Label", "labels", "gt", "target", "raw_label")


def is_complete_vector(vector_col: str) -> Column:
    """Return a predicate that is true only for non-empty arrays with no null or NaN elements."""
    # Sorting puts nulls first and NaN last and, unlike a higher-order function, supports codegen.
    return get(sort_array(vector_col), 0).isNotNull() & ~isnan(array_max(vector_col))


def normalize_sample_columns(raw_df: DataFrame) -> DataFrame:
    """Rename the feature and label columns to ``features`` and ``raw_label``."""

    def resolve_column(candidates: tuple[str, ...], role: str) -> str:
        for name in candidates:
            if name in raw_df.columns:
                return name
        raise ValueError(
            f"No {role} column: expected one of {candidates}, found {raw_df.columns}"
        )

    features_col = resolve_column(FEATURE_COLUMN_NAMES, "feature")
    label_col = resolve_column(LABEL_COLUMN_NAMES, "label")
    resolve_column(("dataset",), "dataset")
    # Spark resolves names case-insensitively, so X and x can only be distinguished by position.
    positional_df = raw_df.toDF(
        *(f"_{position}" for position in range(len(raw_df.columns)))
    )
    cols_by_name = {
        name: col(f"_{position}") for position, name in enumerate(raw_df.columns)
    }
    return positional_df.select(
        *(
            cols_by_name[name].alias(name)
            for name in ("sample_id", "dataset")
            if name in cols_by_name
        ),
        cols_by_name[features_col].cast("array<double>").alias("features"),
        cols_by_name[label_col].cast("double").alias("raw_label"),
    )


def label_samples(samples: DataFrame) -> DataFrame:
    """Add a validation ``status`` and, for 'OK' rows, a binary ``label`` (1 for an anomaly).

    A row is a 'BAD_ROW' if its label or any feature value is missing, or if its vector length is
    not the most common one in its dataset. The remaining rows of a dataset are 'NOT_BINARY' unless
    they have exactly two distinct raw labels. For labels -1 and 1, the anomaly class is -1; for
    any other pair, it is the larger value.
    """
    valid_label = when(is_complete_vector("features"), nan_to_null("raw_label"))
    stats_by_width = (
        samples.filter(size("features") > 0)
        .groupBy(
            "dataset", size("features").alias("_width"), valid_label.alias("coding")
        )
        .agg(count("*").alias("n"))
        .groupBy("dataset", "_width")
        .agg(
            F.sum("n").alias("n"),
            (count("coding") == 2).alias("_is_binary"),
            expr("if(min(coding) = -1 AND max(coding) = 1, -1, max(coding))").alias(
                "_anomaly"
            ),
        )
    )
    profiles = top_n_per_group(stats_by_width, ["dataset"], [desc("n"), "_width"]).drop(
        "n"
    )
    id_cols = ["sample_id"] if "sample_id" in samples.columns else ["features"]
    joined_df = join_lookup(
        samples, materialize(profiles, "codings"), ["dataset"], id_cols, "left"
    )

    is_well_formed = (size("features") == col("_width")) & valid_label.isNotNull()
    is_valid = is_well_formed & col("_is_binary")
    return joined_df.select(
        *samples.columns,
        when(is_valid, "OK")
        .when(is_well_formed, "NOT_BINARY")
        .otherwise("BAD_ROW")
        .alias("status"),
        when(is_valid, flag(col("raw_label") == col("_anomaly"))).alias("label"),
    )


def filter_valid_samples(labelled_df: DataFrame) -> DataFrame:
    """Return the 'OK' rows from :func:`label_samples` in the detector input schema."""
    return labelled_df.filter("status = 'OK'").select(
        "dataset", "sample_id", "features", "label"
    )


def training_rows(samples: DataFrame) -> DataFrame:
    """Label raw samples and apply :func:`filter_valid_samples`."""
    return filter_valid_samples(label_samples(samples))


def profile_datasets(labelled_df: DataFrame) -> DataFrame:
    """Summarize :func:`label_samples` output per dataset.

    Reports the valid and rejected row counts, the number of features and the anomaly rate.
    """
    is_valid = col("status") == "OK"
    return labelled_df.groupBy("dataset").agg(
        bool_or(is_valid).alias("converted"),
        count_if(is_valid).alias("n_rows"),
        count_if(~is_valid).alias("n_rejected"),
        F.max(when(is_valid, size("features"))).alias("n_features"),
        avg("label").alias("anomaly_rate"),
        bool_or(col("status") == "NOT_BINARY").alias("not_binary"),
    )


def profile_features(samples: DataFrame) -> DataFrame:
    """Compute each feature's min, max and mean from ``feature_names`` and ``features``."""
    exploded_df = samples.select(
        "dataset", "label", inline(arrays_zip("feature_names", "features"))
    )
    return exploded_df.groupBy(
        "dataset", col("feature_names").alias("feature_name")
    ).agg(
        count("*").alias("n_rows"),
        count_if(col("label") == 1).alias("n_anomalies"),
        F.min("features").alias("min_value"),
        F.max("features").alias("max_value"),
        avg("features").alias("mean_value"),
    )


def compute_single_feature_scores(train_df: DataFrame) -> DataFrame:
    """Use each raw feature value as the score of a baseline detector named 'x1', 'x2', etc."""
    exploded_df = train_df.select(
        "*", posexplode("features").alias("position", "score")
    )
    return exploded_df.selectExpr(
        "dataset", "concat('x', position + 1) AS model", "sample_id", "label", "score"
    )
