"""Readers for Parquet and CSV tables described by a ``TableSpec``."""

import hashlib
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, regexp_replace, when
from pyspark.sql.types import IntegralType, StructField

from supplywarden.functions.columns import alias_columns, select_existing_columns
from supplywarden.sources import files
from supplywarden.sources.csv_files import (
    read_csv_header,
    with_file_row_number,
    read_csv,
)
from supplywarden.sources.schemas import TEXT, TableSpec, columns

# Strings that represent null in CSV exports.
NULL_TOKENS = ("NA", "N/A", "NaN", "NULL")

# Alternative CSV headers, mapped to their canonical column names.
HEADER_ALIASES = {
    "date": "order_date",
    "anomaly_rate(test)": "anomaly_rate",
    "anomaly_rate_test": "anomaly_rate",
    "ROC_AUC": "roc_auc",
    "PR_AUC": "pr_auc",
    "Precision@k": "precision_at_k",
}


def resolve_table_path(spark: SparkSession, base_dir: str, spec: TableSpec) -> str:
    """Return the table's path in ``base_dir``: ``<name>.parquet`` if present, else ``<name>.csv``."""
    for extension in ("parquet", "csv"):
        path = files.join_path(base_dir, f"{spec.name}.{extension}")
        if files.exists(spark, path):
            return path
    raise FileNotFoundError(
        f"{base_dir} holds neither {spec.name}.parquet nor {spec.name}.csv"
    )


def get_input_version(spark: SparkSession, base_dir: str, *specs: TableSpec) -> str:
    """Return a short hash that identifies the current state of the given tables' files."""
    fingerprints = (
        files.fingerprint(spark, resolve_table_path(spark, base_dir, spec))
        for spec in specs
    )
    return hashlib.sha256(" ".join(fingerprints).encode()).hexdigest()[:16]


def read_table(spark: SparkSession, base_dir: str, spec: TableSpec) -> DataFrame:
    """Read the table described by ``spec`` from ``base_dir``."""
    return read_path(spark, resolve_table_path(spark, base_dir, spec), spec)


def read_path(
    spark: SparkSession, path: str, spec: TableSpec, row_offset: int = 0
) -> DataFrame:
    """Read the columns of ``spec`` from ``path``, as CSV if it ends in ``.csv``, else as Parquet.

    Optional columns missing from the files are omitted, so that callers can distinguish unlabeled
    orders from orders whose labels are null. A missing required column is an error. If the row
    number column is missing, it is generated in file order and shifted by ``row_offset``. In CSV an
    unparseable value becomes null, for validation to report.
    """
    is_csv = path.rstrip("/").endswith(".csv")
    df = _read_csv_as_strings(spark, path) if is_csv else spark.read.parquet(path)
    if spec.row_number and spec.row_number not in df.columns:
        projected_df = (
            df if spec.keeps_others else select_existing_columns(df, spec.schema.names)
        )
        df = with_file_row_number(projected_df, spec.row_number)
        df = df.withColumn(spec.row_number, col(spec.row_number) + row_offset)
    required = [name for name in spec.schema.names if name not in spec.optional]
    require_columns(df, required, f"Reading {path} as {spec.name}")
    fields = [field for field in spec.schema if field.name in df.columns]
    if not is_csv and df.dtypes == [
        (f.name, f.dataType.simpleString()) for f in fields
    ]:
        return df

    def cast_field(field: StructField) -> Column:
        if is_csv:
            return _parse_field(field, field.name in spec.verbatim)
        return col(field.name).cast(field.dataType)

    typed_cols = {field.name: cast_field(field) for field in fields}
    return (
        df.withColumns(typed_cols)
        if spec.keeps_others
        else df.select(alias_columns(typed_cols))
    )


def require_columns(df: DataFrame, names: Iterable[str], purpose: str) -> None:
    """Raise ``ValueError`` if ``df`` lacks any of the named columns."""
    if missing := [name for name in names if name not in df.columns]:
        raise ValueError(
            f"{purpose} needs these columns, which are missing: {', '.join(missing)}"
        )


def read_with_fallback(
    spark: SparkSession, path: str, fallback_path: str, spec: TableSpec
) -> DataFrame:
    """Read ``path``, or ``fallback_path`` if it does not exist. Any other error is raised."""
    try:
        return read_path(spark, path, spec)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    return read_path(spark, fallback_path, spec)


def _read_csv_as_strings(spark: SparkSession, path: str) -> DataFrame:
    """Read every CSV column as a string, renaming header aliases to their canonical names."""
    header = read_csv_header(spark, path)
    raw_df = read_csv(spark, path, columns(**dict.fromkeys(header, TEXT)))
    aliases = {
        alias: name for alias, name in HEADER_ALIASES.items() if name not in header
    }
    return raw_df.withColumnsRenamed(aliases)


def _parse_field(field: StructField, verbatim: bool) -> Column:
    raw_col = col(field.name).cast("string")
    if verbatim:
        return coalesce(raw_col, lit(""))
    cleaned_col = when(~raw_col.isin(*NULL_TOKENS), raw_col)
    if isinstance(field.dataType, IntegralType):
        # Spreadsheets and DataFrame libraries export integer columns with nulls as 1.0, 2.0, ...
        cleaned_col = regexp_replace(cleaned_col, r"\.0*$", "")
    return cleaned_col.try_cast(field.dataType)
