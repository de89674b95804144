"""Rule-based anomaly baseline and reason codes for flagged orders."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from supplywarden.functions.columns import concat_codes, flag
from supplywarden.operators.codes import count_codes

# Maps each reason code to the flag column that triggers it, in reporting order.
REASON_FLAG_COLUMNS = {
    "COLD_CHAIN": "cold_chain_breach",
    "DAMAGE": "damage_flag",
    "BACKORDER": "backorder_flag",
    "QTY_SPIKE": "qty_spike_flag",
    "LATE_DELIVERY": "late_flag_rule",
}

# Damage is reported as a reason, but does not make an order anomalous on its own.
ANOMALY_REASON_CODES = ("COLD_CHAIN", "BACKORDER", "QTY_SPIKE", "LATE_DELIVERY")

EXTREME_Z_THRESHOLD = 3.0

REASON_INPUT_COLUMNS = (*REASON_FLAG_COLUMNS.values(), "qty_z_30d", "lt_z_30d_supplier")


def _column_or_zero(df: DataFrame, name: str) -> Column:
    return col(name) if name in df.columns else lit(0)


def _reason_conditions(df: DataFrame) -> dict[str, Column]:
    return {
        code: _column_or_zero(df, name) == 1
        for code, name in REASON_FLAG_COLUMNS.items()
    }


def with_rule_flags(features: DataFrame) -> DataFrame:
    """Add ``anomaly_flag_rule`` and ``reason_codes_rule``. Missing flag columns default to 0."""
    conditions = _reason_conditions(features)
    is_anomaly = reduce(or_, (conditions[code] for code in ANOMALY_REASON_CODES))
    return features.withColumns(
        {
            "anomaly_flag_rule": flag(is_anomaly),
            "reason_codes_rule": concat_codes(conditions),
        }
    )


def with_reason_codes(features: DataFrame) -> DataFrame:
    """Add the ``reason_codes`` reported with model scores, from rule flags and extreme z-scores.

    The z-score check is two-sided for quantity and upper-tail only for lead time.
    """
    conditions = _reason_conditions(features)
    conditions["QTY_SPIKE"] |= (
        F.abs(_column_or_zero(features, "qty_z_30d")) >= EXTREME_Z_THRESHOLD
    )
    conditions["LATE_DELIVERY"] |= (
        _column_or_zero(features, "lt_z_30d_supplier") >= EXTREME_Z_THRESHOLD
    )
    return features.withColumn("reason_codes", concat_codes(conditions))


def count_reason_codes(df: DataFrame, label: Column) -> DataFrame:
    """Count rows per supplier and reason code: in total, with only that code, and labelled 1."""
    counts = count_codes(df, "supplier_id", "reason_codes", n_labelled=label == 1)
    return counts.selectExpr(
        "supplier_id",
        "code AS reason_code",
        "n_with_code AS n_rows",
        "n_alone",
        "n_labelled",
        "n_with_code / n_in_group AS row_share",
    )
