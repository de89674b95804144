"""Streaming validation of incoming orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, size, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from supplywarden.functions.columns import split_codes
from supplywarden.operators.validation import valid_orders, validate_orders
from supplywarden.sources import files
from supplywarden.streaming.runner import append_to_files


class OrderIntake:
    """Routes every order exactly once to either the accepted or the quarantined table."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self._spark = spark
        self._folder = base_dir

    def start(
        self, orders: DataFrame, trigger_interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start one stateless query per output table on a stream of raw orders."""
        outputs = {
            "accepted": valid_orders(orders),
            "quarantined": validate_orders(orders)
            .filter("NOT is_valid")
            .drop("is_valid"),
        }
        return [
            append_to_files(
                df,
                files.join_path(self._folder, name),
                files.join_path(self._folder, "checkpoint", name),
                trigger_interval,
            )
            for name, df in outputs.items()
        ]

    def accepted(self) -> DataFrame:
        """Return the valid orders received so far, with parsed dates."""
        return self._spark.read.parquet(files.join_path(self._folder, "accepted"))

    def quarantined(self) -> DataFrame:
        """Return the invalid orders received so far, unmodified, with ``validation_errors``."""
        return self._spark.read.parquet(files.join_path(self._folder, "quarantined"))

    def daily_counts(self) -> DataFrame:
        """Count accepted, quarantined and late accepted orders, and errors, per received date."""
        received_date = col("received_at").cast("date")
        date_col = received_date.alias("received_date")
        accepted_df = self.accepted().select(
            date_col, (col("order_date") < received_date).alias("is_late")
        )
        quarantined_df = self.quarantined().select(
            date_col, size(split_codes("validation_errors")).alias("errors")
        )
        return (
            accepted_df.unionByName(quarantined_df, allowMissingColumns=True)
            .groupBy("received_date")
            .agg(
                count("is_late").alias("n_accepted"),
                count("errors").alias("n_quarantined"),
                zeroifnull(F.sum("errors")).alias("n_errors"),
                count_if("is_late").alias("n_late"),
            )
        )
