"""Feature standardisation using the training mean and standard deviation."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    collect_list,
    count,
    count_if,
    expr,
    posexplode,
    size,
    sort_array,
    stddev_pop,
    struct,
    when,
)

from supplywarden.distributed.joins import join_lookup
from supplywarden.operators.samples import is_complete_vector
from supplywarden.sources.scratch import materialize


@dataclass(frozen=True)
class Scaler:
    """``stats`` has one row per dataset: ``n_rows``, ``label_share``, ``means`` and ``scales``.

    Each scale is the population standard deviation, or 1 for a constant feature. ``n_varying``
    counts the non-constant features.
    """

    stats: DataFrame

    @classmethod
    def fit(cls, train_df: DataFrame) -> "Scaler":
        """Compute scaling statistics in one pass. ``train_df`` must also have a 0/1 ``label``."""
        exploded = train_df.select(
            "dataset", "label", posexplode("features").alias("position", "x")
        )
        has_variance = (F.min("x") < F.max("x")) & (stddev_pop("x") > 0)
        feature_stats = exploded.groupBy("dataset", "position").agg(
            count("*").alias("n_rows"),
            F.sum("label").alias("n_anomalies"),
            has_variance.alias("varies"),
            when(has_variance, avg("x")).otherwise(F.min("x")).alias("mean"),
            when(has_variance, stddev_pop("x")).otherwise(1.0).alias("scale"),
        )
        sorted_stats = sort_array(collect_list(struct("position", "mean", "scale")))
        stats = feature_stats.groupBy("dataset").agg(
            F.max("n_rows").alias("n_rows"),
            (F.max("n_anomalies") / F.max("n_rows")).alias("label_share"),
            count_if("varies").alias("n_varying"),
            sorted_stats["mean"].alias("means"),
            sorted_stats["scale"].alias("scales"),
        )
        return cls(materialize(stats, "scaler"))

    def with_stats(self, df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
        """Add ``means``, ``scales`` and ``is_usable`` (known dataset, same length, no missing values)."""
        stats = self.stats.select("dataset", "means", "scales")
        is_usable = (size("features") == size("means")) & is_complete_vector("features")
        joined = join_lookup(df, stats, ["dataset"], id_cols, "left")
        return joined.withColumn("is_usable", is_usable.eqNullSafe(True))

    def usable(self, df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
        """Filter to the rows that can be scaled, leaving their values unchanged."""
        return self.with_stats(df, id_cols).filter("is_usable").select(*df.columns)

    def transform(self, df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
        """Return the usable rows with their ``features`` standardised."""
        scaled_features = expr(
            "transform(features, (x, i) -> (x - means[i]) / scales[i])"
        )
        usable_df = self.with_stats(df, id_cols).filter("is_usable")
        return usable_df.withColumn("features", scaled_features).select(*df.columns)

    def itemise(self, df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
        """Explode usable rows into one row per feature, with its mean, scale and scaled value."""
        exploded_features = posexplode(arrays_zip("features", "means", "scales")).alias(
            "position", "cell"
        )
        usable_df = self.with_stats(df, id_cols).filter("is_usable")
        return usable_df.select(*id_cols, "dataset", exploded_features).selectExpr(
            *id_cols,
            "position + 1 AS feature_no",
            "dataset",
            "cell.means AS train_mean",
            "cell.scales AS train_scale",
            "(cell.features - cell.means) / cell.scales AS scaled_value",
        )
