"""Test data builders and shared test helpers."""

from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path
from uuid import uuid4

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from supplywarden import settings
from supplywarden.operators.deliveries import build_order_deliveries
from supplywarden.plans.catalog import discover_queries
from supplywarden.sources.schemas import ORDERS, PROBES, SHIPMENTS, TableSpec

CLUSTER_LIMITS = {
    settings.SMALL_TABLE_BYTES.key: 0,
    settings.CHUNK_ROWS.key: 32,
    settings.CELL_ROWS.key: 200,
}

NAN = float("nan")


@contextmanager
def session_settings(spark: SparkSession, changes: Mapping[str, object]):
    """Temporarily override session settings, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def shuffled_rows(spark: SparkSession):
    """Yield a list that is filled on exit with the shuffle write row count of each stage run."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    row_counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield row_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    row_counts.extend(
        status_store.lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    )


def day(day_number: int) -> date:
    """Return the date for ``day_number``, where day 1 is 2024-01-01."""
    return date(2024, 1, 1) + timedelta(days=int(day_number) - 1)


def order(row: int, **changes) -> dict:
    """Build a valid order of 10 units, placed on day 1 with delivery requested by day 5."""
    return {
        "order_row": row,
        "order_date": str(day(1)),
        "order_id": f"O{row}",
        "pharmacy_id": "P1",
        "supplier_id": "S1",
        "product_id": "M1",
        "order_qty": 10.0,
        "unit_price": 2.0,
        "requested_delivery_date": str(day(5)),
        "order_channel": "web",
        "is_priority": 0,
        "anomaly_flag_gen": 0,
        "anomaly_type_gen": "",
        "received_at": datetime(2024, 1, 1, 12),
        **changes,
    }


def shipment(row: int, lead_time: int = 2, **changes) -> dict:
    """Build a complete, undamaged shipment for the order with the same ``row``, sent on day 1."""
    return {
        "shipment_row": row,
        "shipment_id": f"H{row}",
        "order_id": f"O{row}",
        "ship_date": str(day(1)),
        "delivery_date": str(day(1 + lead_time)),
        "delivered_qty": 10,
        "route_id": "R1",
        "cold_chain_ok": 1,
        "damage_flag": 0,
        "received_at": datetime(2024, 1, 3, 12),
        **changes,
    }


def make_arrow_table(schema: TableSpec | StructType, rows: Iterable) -> pa.Table:
    """Build an Arrow table from rows given as dicts or tuples."""
    schema = schema.schema if isinstance(schema, TableSpec) else schema
    records = [
        r if isinstance(r, dict) else dict(zip(schema.names, r, strict=True))
        for r in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: TableSpec | str, rows: Iterable) -> DataFrame:
    """Build a DataFrame of known size; ``schema`` is a ``TableSpec`` or a DDL string."""
    struct_type = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.schema
    )
    return spark.createDataFrame(make_arrow_table(struct_type, rows), struct_type)


def write_table(data_dir: Path, table: TableSpec, rows: Iterable) -> str:
    """Write rows as Parquet to the path the library expects for ``table``, and return that path."""
    data_dir.mkdir(exist_ok=True)
    path = data_dir / f"{table.name}.parquet"
    pq.write_table(make_arrow_table(table, rows), path)
    return str(path)


def deliveries(spark: SparkSession, orders: Iterable, shipments: Iterable) -> DataFrame:
    """Build the deliveries DataFrame from raw order and shipment rows."""
    return build_order_deliveries(
        make_df(spark, ORDERS, orders), make_df(spark, SHIPMENTS, shipments)
    )


def make_training_df(
    spark: SparkSession, datasets: Mapping[str, np.ndarray]
) -> DataFrame:
    """Build training rows from matrices, using the row index as ID and labelling every 20th 1."""
    rows = [
        (name, sample_id, vector, int(sample_id % 20 == 0))
        for name, points in datasets.items()
        for sample_id, vector in enumerate(points.tolist())
    ]
    return make_df(
        spark, "dataset string, sample_id long, features array<double>, label int", rows
    )


def make_probe_df(spark: SparkSession, datasets: Mapping[str, np.ndarray]) -> DataFrame:
    """Build probe rows from matrices, using the row index as ID."""
    rows = [
        (probe_id, name, vector)
        for name, points in datasets.items()
        for probe_id, vector in enumerate(points.tolist())
    ]
    return make_df(spark, PROBES, rows)


def values(df: DataFrame, *columns: str, by: str | None = None) -> list:
    """Collect ``columns`` sorted by the column ``by``, as tuples or as scalars for one column."""
    rows = df.select(by or columns[0], *columns).collect()
    sorted_rows = sorted(rows, key=lambda row: (row[0] is not None, row[0]))
    return [row[1] if len(columns) == 1 else tuple(row[1:]) for row in sorted_rows]


def run_queries(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, pd.DataFrame]:
    """Run the named queries concurrently to save time, and return their results by name."""
    queries = discover_queries()
    with ThreadPoolExecutor(4) as pool:
        results = pool.map(
            lambda name: queries[name](spark, data_dir).toArrow().to_pandas(), names
        )
        return dict(zip(names, results, strict=True))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
