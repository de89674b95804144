"""Tests that listing the most anomalous orders avoids unnecessary computation."""

import statistics

import pytest
from pyspark.sql.functions import lit
from supplywarden.operators.rolling import with_lead_time_features
from tests.builders import make_df, get_physical_plan, values


def test_lead_time_moments_use_running_totals_without_precision_loss(spark):
    lead_times = [3_600_001] * 2000 + [
        None if n % 7 == 0 else n * 5 % 9 - 1 for n in range(60)
    ]
    df = make_df(spark, "n long, lead_time int", list(enumerate(lead_times)))
    features_df = with_lead_time_features(
        df.withColumn("supplier_id", lit("S1")), order=["n"]
    )
    stddev_df = features_df.select("n", "lt_std_30d_supplier")
    assert "unboundedpreceding" in get_physical_plan(stddev_df)
    expected = statistics.stdev(
        value for value in lead_times[-30:] if value is not None
    )
    assert values(stddev_df, "lt_std_30d_supplier", by="n")[-1] == pytest.approx(
        expected, rel=1e-12
    )
