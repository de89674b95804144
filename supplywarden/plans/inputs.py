"""Input table readers and preprocessing steps shared across queries."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from supplywarden.operators.deliveries import build_order_deliveries
from supplywarden.operators.features import build_order_features, rolling_features
from supplywarden.operators.labels import stored_label
from supplywarden.operators.rules import with_rule_flags
from supplywarden.operators.samples import training_rows
from supplywarden.operators.validation import valid_orders
from supplywarden.sources.schemas import ORDERS, SAMPLES, SHIPMENTS, TableSpec
from supplywarden.sources.tables import read_table, resolve_table_path
from supplywarden.streaming.runner import read_file_stream


def with_label_as_anomaly_flag(df: DataFrame) -> DataFrame:
    """Use the stored label as ``anomaly_flag``, so that no model is needed."""
    return df.withColumn("anomaly_flag", stored_label())


@dataclass(frozen=True)
class InputTables:
    """Readers for the tables in ``folder``."""

    spark: SparkSession
    folder: str

    def path(self, table: TableSpec) -> str:
        """Return the storage path of ``table``."""
        return resolve_table_path(self.spark, self.folder, table)

    def read(self, table: TableSpec) -> DataFrame:
        """Read the raw table as a batch DataFrame."""
        return read_table(self.spark, self.folder, table)

    def stream(self, table: TableSpec, whole_backlog: bool = False) -> DataFrame:
        """Read the raw table's files as a streaming DataFrame."""
        return read_file_stream(
            self.spark, self.path(table), table, whole_backlog=whole_backlog
        )

    def valid_orders(self) -> DataFrame:
        """Return the orders that pass validation."""
        return valid_orders(self.read(ORDERS))

    def deliveries(self) -> DataFrame:
        """Return valid orders joined to their shipments."""
        return build_order_deliveries(self.read(ORDERS), self.read(SHIPMENTS))

    def rolling_features(self) -> DataFrame:
        """Return deliveries with rolling features, before missing values are imputed."""
        return rolling_features(self.read(ORDERS), self.read(SHIPMENTS))

    def rule_flagged(self) -> DataFrame:
        """Return deliveries with rule-based flags, which do not require median imputation."""
        return with_rule_flags(self.rolling_features())

    def features(self, columns: Sequence[str] = ("*",)) -> DataFrame:
        """Return the given columns of the imputed feature table."""
        return build_order_features(self.read(ORDERS), self.read(SHIPMENTS), columns)

    def training_rows(self) -> DataFrame:
        """Return the valid samples from datasets that have two classes."""
        return training_rows(self.read(SAMPLES))
