"""Helpers for flags, ratios, pipe-delimited code lists and column selection."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    concat_ws,
    expr,
    greatest,
    least,
    lit,
    nanvl,
    split,
    try_divide,
    when,
)

CODE_SEPARATOR = "|"


def flag(condition: Column | str) -> Column:
    """Return 1 if ``condition`` (a column or SQL expression) is true, and 0 if false or null."""
    if isinstance(condition, str):
        return expr(f"if({condition}, 1, 0)")
    return when(condition, 1).otherwise(0)


def has_text(col_name: str) -> Column:
    """Return true for non-empty strings, including whitespace-only ones."""
    return expr(f"`{col_name}` != ''")


def nan_to_null(col_name: str) -> Column:
    """Replace NaN with null, since Spark treats NaN as larger than any other number."""
    return nanvl(col_name, lit(None))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to ``[low, high]``. Null becomes ``low``."""
    return least(greatest(value, lit(low)), lit(high))


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two counts, flooring ``denominator`` at 1 so that 0 / 0 returns 0."""
    return try_divide(numerator, greatest(denominator, lit(1)))


def concat_codes(conditions: Mapping[str, Column]) -> Column:
    """Concatenate, in order, the codes whose condition is true. Return an empty string if none is."""
    return concat_ws(
        CODE_SEPARATOR,
        *(when(condition, code) for code, condition in conditions.items()),
    )


def split_codes(col_name: str) -> Column:
    """Split a :func:`concat_codes` column into an array of codes."""
    return array_remove(split(col_name, f"[{CODE_SEPARATOR}]"), "")


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def select_existing_columns(df: DataFrame, col_names: Sequence[str]) -> DataFrame:
    """Select the given columns, skipping any that are missing from ``df``."""
    return df.select(*(name for name in col_names if name in df.columns))
