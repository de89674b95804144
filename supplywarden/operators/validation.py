"""Data quality checks for raw orders."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, nullif

from supplywarden.functions.columns import concat_codes, has_text
from supplywarden.functions.dates import parse_iso_date
from supplywarden.operators.codes import count_codes
from supplywarden.operators.keys import ORDER_ID_COLUMNS

ORDER_DATE_COLUMNS = ("order_date", "requested_delivery_date")


def _validation_rules() -> dict[str, Column]:
    """Map each error code to the condition a valid order must satisfy, in reporting order."""
    return {
        "NEG_OR_ZERO_QTY": expr("order_qty >= 1 AND NOT isnan(order_qty)"),
        "NON_POSITIVE_PRICE": expr("unit_price > 0 AND NOT isnan(unit_price)"),
        "INVALID_REQUESTED_DATE": parse_iso_date("requested_delivery_date")
        >= parse_iso_date("order_date"),
        **{f"MISSING_{name.upper()}": has_text(name) for name in ORDER_ID_COLUMNS},
    }


def validate_orders(orders: DataFrame) -> DataFrame:
    """Add ``validation_errors`` (the codes of all failed checks) and ``is_valid``.

    A null value fails its check. The checks are stateless, so they also work on streaming input.
    """
    failures = {
        code: ~condition.eqNullSafe(True)
        for code, condition in _validation_rules().items()
    }
    validated_df = orders.withColumn("validation_errors", concat_codes(failures))
    return validated_df.withColumn("is_valid", col("validation_errors") == "")


def is_valid_order() -> Column:
    """Return a predicate for raw orders that pass every check.

    When used as a filter, its simple conditions are pushed down to the scan.
    """
    return reduce(and_, _validation_rules().values())


def valid_orders(orders: DataFrame) -> DataFrame:
    """Return the orders that pass every check, with their dates parsed."""
    valid_df = orders.filter(is_valid_order())
    return valid_df.withColumns(
        {name: col(name).try_cast("date") for name in ORDER_DATE_COLUMNS}
    )


def count_validation_errors(validated_df: DataFrame) -> DataFrame:
    """Count failures per supplier and error code. Missing supplier IDs are grouped under null."""
    normalized_df = validated_df.withColumn(
        "supplier_id", nullif("supplier_id", lit(""))
    )
    return count_codes(normalized_df, "supplier_id", "validation_errors").selectExpr(
        "supplier_id",
        "code AS error_code",
        "n_with_code AS n_failed",
        "n_alone AS n_only_error",
        "n_in_group AS n_rows",
        "n_with_code / n_in_group AS failure_rate",
    )
