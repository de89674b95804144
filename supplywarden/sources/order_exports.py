"""Line-by-line parsing of raw CSV order exports.

Spark's CSV parser repairs stray quotes and accepts numbers such as ``1e3``, so it cannot identify
malformed lines. These column expressions enforce a strict grammar while still running in the JVM.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, get, when

from supplywarden.sources.csv_files import (
    is_valid_record,
    with_file_row_number,
    parse_record_fields,
)
from supplywarden.sources.schemas import DOUBLE, INT, ORDER_FIELDS
from supplywarden.sources.tables import NULL_TOKENS

_NUMBER_PATTERNS = {DOUBLE: r"\A-?[0-9]+(\.[0-9]+)?\z", INT: r"\A-?[0-9]+\z"}


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as rows of ``line_no``, ``line_text`` and ``file_name`` (the full path)."""
    lines_df = spark.read.text(path).withColumn("file_name", col("_metadata.file_path"))
    numbered_df = with_file_row_number(lines_df, "line_no", within=["file_name"])
    return numbered_df.withColumnRenamed("value", "line_text")


def parse_order_lines(lines_df: DataFrame) -> DataFrame:
    """Parse lines into typed order fields and ``is_malformed``, dropping headers and empty lines.

    A line is malformed if it has invalid quoting, the wrong number of fields, or a numeric field
    that is not a plain number. All order fields of a malformed line are null.
    """
    raw_cols = {
        name: _nullify_missing(get("_fields", index))
        for index, name in enumerate(ORDER_FIELDS)
    }
    typed_cols = {
        name: raw_col.try_cast(ORDER_FIELDS[name]) for name, raw_col in raw_cols.items()
    }
    numeric_checks = [
        raw_cols[name].isNull()
        | (raw_cols[name].rlike(_NUMBER_PATTERNS[dtype]) & typed_cols[name].isNotNull())
        for name, dtype in ORDER_FIELDS.items()
        if dtype in _NUMBER_PATTERNS
    ]
    return (
        lines_df.filter("line_no != 1 AND line_text != ''")
        .withColumn("_fields", parse_record_fields("line_text"))
        .withColumn(
            "is_malformed",
            ~reduce(and_, numeric_checks, is_valid_record("line_text", len(raw_cols))),
        )
        .withColumn("_fields", expr("if(is_malformed, NULL, _fields)"))
        .withColumns(typed_cols)
        .drop("_fields")
    )


def _nullify_missing(field: Column) -> Column:
    return when(~field.isin("", *NULL_TOKENS), field)
