"""Derive training labels for orders from shipment data."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg

from supplywarden.functions.draws import DEFAULT_SEED
from supplywarden.operators.labels import (
    TARGET_LABEL_RATE,
    with_downsampled_labels,
    with_weak_labels,
)
from supplywarden.sources.outputs import OutputFolder
from supplywarden.sources.schemas import ORDERS, SHIPMENTS
from supplywarden.sources.tables import read_table

log = logging.getLogger(__name__)


def run_order_labelling(
    input_dir: str,
    outputs: OutputFolder,
    target_rate: float = TARGET_LABEL_RATE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write ``orders_labelled``: every order with its weak label and downsampled final label."""
    orders, shipments = (
        read_table(outputs.spark, input_dir, t) for t in (ORDERS, SHIPMENTS)
    )

    def label_orders() -> DataFrame:
        weak_labels_df = with_weak_labels(orders, shipments).drop(
            "qty_cutoff", "lead_cutoff"
        )
        return with_downsampled_labels(weak_labels_df, target_rate, seed)

    labelled_df = outputs.save("orders_labelled", label_orders)
    log.info("Final label rate: %s", labelled_df.agg(avg("label_flag")).first()[0])
    return labelled_df
