"""Conversion, anomaly detection and detector comparison queries for labelled datasets."""

from pyspark.sql import DataFrame, SparkSession
from supplywarden.detectors.forest import IsolationForest
from supplywarden.detectors.scaler import Scaler
from supplywarden.operators import samples
from supplywarden.plans.inputs import InputTables
from supplywarden.sources import files
from supplywarden.sources.csv_files import write_csv
from supplywarden.sources.schemas import BENCHMARK_RESULTS, PROBES, SAMPLES
from supplywarden.sources.scratch import new_scratch_path, materialize

_PROBE_KEY = ["probe_id"]
_NEIGHBOUR_COLUMNS = ("probe_id", "neighbour_rank", "dataset", "sample_id", "distance")


def labelled_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's status and binary label (0 for normal, 1 for anomalous)."""
    labelled_df = samples.label_samples(InputTables(spark, data_dir).read(SAMPLES))
    return labelled_df.select("sample_id", "dataset", "status", "label")


def standardize_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise each probe using its dataset's training mean and standard deviation."""
    inputs = InputTables(spark, data_dir)
    return Scaler.fit(inputs.training_rows()).itemise(inputs.read(PROBES), _PROBE_KEY)


def isolation_forest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save an isolation forest per dataset, and return the tree nodes."""
    model_path = new_scratch_path(spark, "forests")
    IsolationForest.fit(InputTables(spark, data_dir).training_rows()).save(model_path)
    return IsolationForest.load(spark, model_path).nodes()


def isolation_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid probe with its dataset's isolation forest."""
    inputs = InputTables(spark, data_dir)
    forest = IsolationForest.fit(inputs.training_rows())
    return forest.score(
        forest.scaler.usable(inputs.read(PROBES), _PROBE_KEY), _PROBE_KEY
    )


def _load_standardised_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the training rows and valid probes, both standardised with training statistics."""
    inputs = InputTables(spark, data_dir)
    train_df = inputs.training_rows()
    scaler = Scaler.fit(train_df)
    return scaler.transform(train_df, ["sample_id"]), scaler.transform(
        inputs.read(PROBES), _PROBE_KEY
    )


def _load_feature_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    # Rebalance partitions first, because each row is then exploded into one row per feature.
    train_df = InputTables(spark, data_dir).training_rows().hint("rebalance")
    return samples.compute_single_feature_scores(materialize(train_df, "samples"))
