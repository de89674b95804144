"""Inventory and calendar-day demand queries."""

from pyspark.sql import DataFrame, SparkSession

from supplywarden.jobs.inventory import run_inventory
from supplywarden.operators import demand, inventory
from supplywarden.plans.inputs import InputTables
from supplywarden.sources.schemas import PHARMACIES, STOCK_MOVEMENTS, STOCK_OPENING
from supplywarden.sources.scratch import new_scratch_path


def _load_daily_inventory(inputs: InputTables) -> DataFrame:
    return inventory.compute_daily_inventory(
        inputs.read(STOCK_MOVEMENTS), inputs.read(STOCK_OPENING)
    )


def stockout_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run of consecutive stockout days with its duration and lost sales."""
    return inventory.find_stockout_episodes(
        _load_daily_inventory(InputTables(spark, data_dir))
    )


def backorder_stockout_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stockout rates in the week after backordered and full deliveries, per supplier."""
    inputs = InputTables(spark, data_dir)
    return inventory.compute_backorder_stockout_impact(
        inputs.deliveries(), _load_daily_inventory(inputs)
    )


def demand_calendar_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each series' daily demand with its trailing 7 and 30 calendar-day windows."""
    return demand.compute_calendar_windows(InputTables(spark, data_dir).valid_orders())


def seasonal_demand_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pharmacy's seasonal baseline and actual order count per day."""
    inputs = InputTables(spark, data_dir)
    return demand.compute_seasonal_baseline(
        inputs.read(PHARMACIES), inputs.valid_orders()
    )
