"""Convert anomaly scores to flags using a threshold fitted on the training set."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, lit, map_from_arrays

from supplywarden.distributed.quantiles import exact_quantiles
from supplywarden.functions.columns import clamp, flag
from supplywarden.operators.flag_metrics import flag_metrics
from supplywarden.operators.splits import is_test, is_train

# Contamination is the expected fraction of anomalous rows.
MIN_CONTAMINATION = 0.001
MAX_CONTAMINATION = 0.5
DEFAULT_CONTAMINATION = 0.01


def resolve_contamination(
    positive_rate: Column, requested: float | None = None
) -> Column:
    """Return ``requested``, or the training positive rate if None, clamped to the allowed range."""
    contamination = positive_rate if requested is None else lit(float(requested))
    return clamp(contamination, MIN_CONTAMINATION, MAX_CONTAMINATION)


@dataclass(frozen=True)
class Threshold:
    """A contamination rate and its score threshold. Both are None if the training set is empty."""

    contamination: float | None
    value: float | None

    @classmethod
    def learn(
        cls,
        train_df: DataFrame,
        score_col: str,
        label: Column | None,
        contamination: float | None = None,
    ) -> "Threshold":
        """Fit the threshold as the exact ``1 - contamination`` quantile of the training scores."""
        positive_rate = lit(DEFAULT_CONTAMINATION) if label is None else avg(label)
        resolved_contamination = train_df.agg(
            resolve_contamination(positive_rate, contamination)
        ).first()[0]
        return cls.at(train_df, score_col, resolved_contamination)

    @classmethod
    def at(
        cls, train_df: DataFrame, score_col: str, contamination: float
    ) -> "Threshold":
        """Fit the threshold as in :meth:`learn`, using an already resolved contamination."""
        (value,) = exact_quantiles(train_df, [(score_col, 1 - contamination)])
        return cls(None if value is None else contamination, value)

    def apply(self, df: DataFrame, score_col: str) -> DataFrame:
        """Add the contamination, the threshold and ``anomaly_flag`` (score >= threshold)."""
        threshold = lit(self.value).cast("double")
        return df.withColumns(
            {
                "contamination_used": lit(self.contamination).cast("double"),
                "threshold_train": threshold,
                "anomaly_flag": flag(col(score_col) >= threshold),
            }
        )


def sweep_contamination(
    scored_df: DataFrame, score_col: str, label: Column, permilles: Sequence[int]
) -> DataFrame:
    """Fit a threshold for each contamination level and compute its metrics on the test split."""
    quantile_specs = [(score_col, 1 - permille / 1000) for permille in permilles]
    quantiles = exact_quantiles(scored_df.filter(is_train()), quantile_specs)
    thresholds = {
        str(p): lit(t).cast("double") for p, t in zip(permilles, quantiles, strict=True)
    }
    flags = {name: flag(col(score_col) >= value) for name, value in thresholds.items()}
    threshold_map = map_from_arrays(lit(list(thresholds)), array(*thresholds.values()))
    return (
        flag_metrics(scored_df.filter(is_test()), flags, label)
        .select(
            col("flag_name").cast("int").alias("contamination_permille"),
            threshold_map[col("flag_name")].alias("threshold_train"),
            "*",
        )
        .drop("flag_name")
    )
