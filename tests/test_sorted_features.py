"""Tests that order outputs are sorted without an extra shuffle."""

import pandas as pd
from supplywarden.sources.schemas import ORDERS, SHIPMENTS
from supplywarden.sources.scratch import read_in_written_order, store
from tests.builders import (
    order,
    write_table,
)

N_ORDERS = 900


def test_part_files_of_increasing_size_are_read_in_write_order(spark, tmp_path):
    df = spark.range(0, 1200, 1, 12).where("id % 100 <= id / 12")
    stored_df = store(df, str(tmp_path / "one table é"))
    assert read_in_written_order(stored_df).collect() == df.collect()
