"""Streaming anomaly detection on probe readings with saved isolation forests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from supplywarden.detectors.alerting import AlertingForest
from supplywarden.functions.draws import DEFAULT_SEED
from supplywarden.sources import files
from supplywarden.sources.commits import AppendTable, CommitLog
from supplywarden.streaming.runner import for_each_batch


class ProbeScorer:
    """Appends one result per probe reading, using the models saved under ``base_dir``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self._spark = spark
        self._checkpoint = files.join_path(base_dir, "checkpoint")
        self._models = CommitLog(spark, files.join_path(base_dir, "models"))
        self._results = AppendTable(spark, files.join_path(base_dir, "results"))

    def train(
        self,
        train_df: DataFrame,
        contamination: float | None = None,
        seed: int = DEFAULT_SEED,
    ) -> None:
        """Fit and save the models unless they already exist, so a restart reuses the same ones."""
        self._models.commit(
            "trained",
            lambda commit: AlertingForest.fit(train_df, contamination, seed).save(
                commit.path
            ),
        )

    def start(
        self, probes: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start scoring a stream of probe readings with the saved models."""
        if not self._models.count():
            raise FileNotFoundError(
                f"Train the models first: {self._models.path} has none"
            )
        model = AlertingForest.load(self._spark, self._models.latest().path)

        def score_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._results.append(str(batch_id), model.flag(batch_df))

        return for_each_batch(probes, score_batch, self._checkpoint, trigger_interval)

    def read(self) -> DataFrame:
        """Return all results written so far."""
        return self._results.read()
