"""Compute and write daily inventory per pharmacy and product."""

from pyspark.sql import DataFrame

from supplywarden.operators.inventory import compute_daily_inventory
from supplywarden.sources.outputs import OutputFolder
from supplywarden.sources.schemas import STOCK_MOVEMENTS, STOCK_OPENING
from supplywarden.sources.tables import read_table


def run_inventory(input_dir: str, outputs: OutputFolder) -> DataFrame:
    """Write ``inventory_daily`` from the stock movements and opening counts in ``input_dir``."""
    inputs = [
        read_table(outputs.spark, input_dir, t)
        for t in (STOCK_MOVEMENTS, STOCK_OPENING)
    ]
    return outputs.save("inventory_daily", lambda: compute_daily_inventory(*inputs))
