"""Idempotent ingestion of raw order exports and carrier records into tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, date_format, when, xxhash64

from supplywarden.distributed.joins import join_lookup
from supplywarden.distributed.threads import run_together
from supplywarden.functions.columns import has_text
from supplywarden.operators.shipments import fold_versions, get_latest_shipments
from supplywarden.sources import files
from supplywarden.sources.commits import AppendTable
from supplywarden.sources.keyed import KeyedTable
from supplywarden.sources.order_exports import parse_order_lines
from supplywarden.sources.scratch import scratch_scope, materialize
from supplywarden.sources.tables import require_columns


class OrderIngest:
    """Ingest CSV lines into a typed ``orders`` table, routing malformed lines to ``quarantine``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.orders = AppendTable(spark, files.join_path(base_dir, "orders"))
        self.quarantine = AppendTable(spark, files.join_path(base_dir, "quarantine"))
        self._versions = KeyedTable(
            spark, files.join_path(base_dir, "files"), ["file_name"]
        )

    def load(self, lines_df: DataFrame) -> None:
        """Load rows with ``file_name``, ``line_no`` and ``line_text`` columns.

        Each table skips files it already contains, so rerunning a completed or interrupted load
        adds no duplicates. If a previously loaded ``file_name`` has different content, a
        ``ValueError`` is raised and nothing is loaded.
        """
        spark = lines_df.sparkSession
        is_malformed = col("is_malformed")
        digest = xxhash64("line_no", "line_text")
        with scratch_scope(spark):
            parsed_df = parse_order_lines(lines_df).withColumn("digest", digest)
            malformed_text = when(is_malformed, col("line_text"))
            parsed_df = materialize(
                parsed_df.withColumn("line_text", malformed_text), "lines"
            )
            self._register(
                parsed_df.groupBy("file_name").agg(bit_xor("digest").alias("digest"))
            )
            valid_df = parsed_df.filter(~is_malformed).drop(
                "line_text", "is_malformed", "digest"
            )
            malformed_df = parsed_df.filter(is_malformed).select(*lines_df.columns)
            run_together(
                spark,
                lambda: _append_new_files(self.orders, valid_df),
                lambda: _append_new_files(self.quarantine, malformed_df),
            )

    def _register(self, digests_df: DataFrame) -> None:
        n_loads = self._versions.count()
        if n_loads:
            existing_df = self._versions.read(matching=digests_df).withColumnRenamed(
                "digest", "loaded"
            )
            if (
                changed_file := digests_df.join(existing_df, "file_name")
                .filter("digest != loaded")
                .first()
            ):
                raise ValueError(
                    f"{changed_file.file_name} has changed since it was loaded"
                )
        self._versions.upsert(f"load-{n_loads}", digests_df)


def _append_new_files(table: AppendTable, df: DataFrame) -> None:
    n_loads, new_df = table.count(), df
    if n_loads:
        loaded_files_df = materialize(
            table.read().select("file_name").distinct(), "loaded-files"
        )
        new_df = join_lookup(df, loaded_files_df, ["file_name"], ["line_no"], "anti")
    table.append(f"load-{n_loads}", new_df.select(*df.columns))


class ShipmentIngest:
    """Maintain the ``current`` version of each shipment, routing rows without an ID to ``quarantine``.

    The table is merge-on-read: a load writes only its own latest versions and never reads the table,
    so its cost does not grow with history. Reads give the same result regardless of load order.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        path = files.join_path(base_dir, "shipments")
        self.current = KeyedTable(spark, path, ["shipment_id"], resolve=fold_versions)
        self.quarantine = AppendTable(spark, files.join_path(base_dir, "quarantine"))

    def merge(self, load_name: str, shipments: DataFrame) -> None:
        """Upsert raw shipment rows. No-op if ``load_name`` is already committed."""
        latest_df = get_latest_shipments(shipments)
        missing_id_df = shipments.filter(~has_text("shipment_id").eqNullSafe(True))
        run_together(
            shipments.sparkSession,
            lambda: self.quarantine.append(load_name, missing_id_df),
            lambda: self.current.upsert(load_name, latest_df),
        )

    def backfill(self, shipments: DataFrame) -> None:
        """Backfill a complete shipment history, with one load per calendar month of ``received_at``."""
        require_columns(shipments, ["received_at"], "A backfill by month")
        month = date_format("received_at", "yyyy-MM").alias("month")
        time_bounds = (
            agg_fn("received_at").cast("string") for agg_fn in (F.min, F.max)
        )
        for load_name, min_ts, max_ts in sorted(
            shipments.groupBy(month).agg(*time_bounds).collect()
        ):
            self.merge(
                load_name, shipments.filter(col("received_at").between(min_ts, max_ts))
            )
        if not self.current.count():
            self.merge("empty", shipments)
