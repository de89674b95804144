"""Strict date parsing and date range generation."""

from pyspark.sql import Column
from pyspark.sql.functions import explode, expr, sequence

_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_iso_date(col_name: str) -> Column:
    """Parse the column as a date, returning null unless the whole value is a valid yyyy-mm-dd date.

    A plain cast is too lenient for raw feeds: it parses ``2024`` as ``2024-01-01``.
    """
    return expr(
        f"if(string(`{col_name}`) RLIKE r'{_ISO_DATE_PATTERN}', try_cast(`{col_name}` AS date), NULL)"
    )


def explode_date_range(start_date: Column, end_date: Column) -> Column:
    """Generate one row per calendar day from ``start_date`` to ``end_date``, inclusive."""
    return explode(sequence(start_date, end_date))
