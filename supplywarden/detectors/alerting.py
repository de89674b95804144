"""Isolation forests with an alert threshold per dataset, for flagging new samples."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from supplywarden.detectors.forest import IsolationForest
from supplywarden.distributed.joins import join_lookup
from supplywarden.distributed.quantiles import quantile_from_counts
from supplywarden.functions.columns import flag
from supplywarden.functions.draws import DEFAULT_SEED
from supplywarden.operators.thresholds import resolve_contamination
from supplywarden.sources import files
from supplywarden.sources.scratch import materialize, store


@dataclass(frozen=True)
class AlertingForest:
    """Forests plus per-dataset ``thresholds`` (``contamination_used``, ``threshold_train``)."""

    forest: IsolationForest
    thresholds: DataFrame

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        contamination: float | None = None,
        seed: int = DEFAULT_SEED,
    ) -> "AlertingForest":
        """Fit the forests and threshold at the ``1 - contamination`` quantile of training scores."""
        forest = IsolationForest.fit(train_df, seed=seed)
        contamination_col = resolve_contamination(col("label_share"), contamination)
        contamination_df = forest.scaler.stats.select(
            "dataset", contamination_col.alias("contamination_used")
        )
        score_counts = (
            forest.score(train_df, ["sample_id"])
            .groupBy("dataset", col("anomaly_score").alias("value"))
            .agg(count("*").alias("n"))
        )
        probabilities = contamination_df.selectExpr(
            "dataset", "1 - contamination_used AS probability"
        )
        quantiles = quantile_from_counts(
            join_lookup(score_counts, probabilities, ["dataset"], ["value"]),
            ["dataset"],
        )
        thresholds = quantiles.withColumnRenamed("quantile", "threshold_train")
        return cls(
            forest,
            materialize(contamination_df.join(thresholds, "dataset"), "thresholds"),
        )

    def flag(self, probes: DataFrame) -> DataFrame:
        """Score and flag each probe. Unscorable rows get ``is_scored`` false and null results."""
        validated = self.forest.scaler.with_stats(probes, ["probe_id"])
        base_cols = ["probe_id", "dataset", col("is_usable").alias("is_scored")]
        scores = self.forest.score(
            validated.filter("is_usable").select(*base_cols, "features"), ["probe_id"]
        )
        flagged = join_lookup(
            scores, self.thresholds, ["dataset"], ["probe_id"]
        ).select(
            "probe_id",
            "dataset",
            "is_scored",
            "anomaly_score",
            flag("anomaly_score >= threshold_train").alias("anomaly_flag"),
            "contamination_used",
            "threshold_train",
        )
        unscored = validated.filter("NOT is_usable").select(*base_cols)
        return flagged.unionByName(unscored, allowMissingColumns=True)

    def save(self, path: str) -> None:
        """Save the forests, scaler and thresholds under ``path``, overwriting any existing model."""
        self.forest.save(path)
        store(self.thresholds, files.join_path(path, "thresholds"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "AlertingForest":
        """Load the models written by :meth:`save`."""
        thresholds = spark.read.parquet(files.join_path(path, "thresholds"))
        return cls(IsolationForest.load(spark, path), thresholds)
