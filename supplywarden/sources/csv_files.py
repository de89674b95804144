"""Round-trip-safe CSV I/O: RFC 4180 quoting, UTF-8, and no whitespace trimming."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)
from pyspark.sql.types import StructType

from supplywarden.functions.columns import nan_to_null
from supplywarden.settings import CSV_PART_ROWS, PLAIN_CSV_BYTES, SHUFFLE_PARTITIONS
from supplywarden.sources import files
from supplywarden.sources.scratch import (
    estimate_input_bytes,
    is_small,
    release_shuffle_files,
    new_scratch_path,
    scratch_scope,
    materialize,
)

_DIALECT_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # This defaults to the NUL character, which would strip NULs from quoted text.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {
    **_DIALECT_OPTIONS,
    "emptyValue": "",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_READ_OPTIONS = {
    **_DIALECT_OPTIONS,
    "multiLine": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
}
_COMPRESSION_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

# Spark's default size estimate for a source of unknown size.
_UNKNOWN_SIZE_BYTES = (1 << 63) - 1

# A field is either quoted, with embedded quotes doubled, or contains no quotes or commas.
_QUOTED_TEXT_PATTERN = '[^"]*+(?:""[^"]*+)*+'
_UNQUOTED_TEXT_PATTERN = '[^",]*+'
_FIELD_PATTERN = rf'\G"?+((?<="){_QUOTED_TEXT_PATTERN}|{_UNQUOTED_TEXT_PATTERN})"?,'

# CSV cannot distinguish an empty string from null. In these columns a blank field means "no codes".
CODE_LIST_COLUMNS = ("validation_errors", "reason_codes", "reason_codes_rule")


def write_csv(
    df: DataFrame,
    path: str,
    *,
    partition_by: Sequence[str] = (),
    dynamic_overwrite: bool = False,
    allow_compression: bool = False,
) -> None:
    """Write ``df`` in parallel as a directory of CSV files with headers. NaN is written as blank.

    Overwrites all existing output, or with ``dynamic_overwrite`` only the partitions written.
    With ``allow_compression``, writes ``.csv.gz`` files if the input exceeds ``PLAIN_CSV_BYTES``.
    """
    spark = df.sparkSession
    overwrite_mode = "dynamic" if dynamic_overwrite else "static"
    writer = (
        _build_csv_writer(df)
        .partitionBy(*partition_by)
        .option("partitionOverwriteMode", overwrite_mode)
    )
    writer = writer.option("maxRecordsPerFile", CSV_PART_ROWS.get(spark))
    if (
        allow_compression
        and PLAIN_CSV_BYTES.get(spark) < estimate_input_bytes(df) < _UNKNOWN_SIZE_BYTES
    ):
        writer = writer.options(**_COMPRESSION_OPTIONS)
    writer.csv(path)
    release_shuffle_files(spark, path)


def _build_csv_writer(df: DataFrame) -> DataFrameWriter:
    double_cols = {
        name: nan_to_null(name) for name, dtype in df.dtypes if dtype == "double"
    }
    return df.withColumns(double_cols).write.mode("overwrite").options(**_WRITE_OPTIONS)


def write_csv_report(
    report_df: DataFrame, path: str, order_by: Sequence[str | Column]
) -> None:
    """Write a human-readable summary as a single sorted CSV file at exactly ``path``.

    The write runs in one task, so use :func:`write_csv` for output that scales with fact tables.
    """
    spark = report_df.sparkSession
    with scratch_scope(spark):
        staging_dir = new_scratch_path(spark, "report")
        _build_csv_writer(report_df.repartition(1).sortWithinPartitions(*order_by)).csv(
            staging_dir
        )
        (part_file,) = (
            name
            for name in files.list_names(spark, staging_dir)
            if name.startswith("part-")
        )
        files.copy_file(spark, files.join_path(staging_dir, part_file), path)


def read_csv_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names of the CSV file or directory at ``path``."""
    return spark.read.options(**_READ_OPTIONS).csv(path).columns


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV whose header matches ``schema``. A value of the wrong type fails the read.

    A large file is split across tasks, unless it has line breaks inside quoted fields.
    """
    options = {**_READ_OPTIONS, "multiLine": not _should_split_file(spark, path)}
    df = spark.read.schema(schema).options(**options).csv(path)
    code_list_cols = [name for name in CODE_LIST_COLUMNS if name in schema.names]
    return df.withColumns({name: coalesce(name, lit("")) for name in code_list_cols})


def _should_split_file(spark: SparkSession, path: str) -> bool:
    """Return whether a file is too large for one task and every line is a complete record."""
    lines_df = spark.read.text(path)
    if is_small(lines_df):
        return False
    files_df = spark.read.format("binaryFile").load(path)
    splittable_bytes = when(col("path").endswith(".gz"), 0).otherwise(col("length"))
    max_splittable_bytes, total_bytes = files_df.agg(
        F.max(splittable_bytes), F.sum("length")
    ).first()
    if max_splittable_bytes * SHUFFLE_PARTITIONS.get(spark) <= 2 * total_bytes:
        return False
    return (
        lines_df.filter(col("value").contains('"') & ~is_valid_record("value")).count()
        == 0
    )


def is_valid_record(line_col: str, n_fields: int | None = None) -> Column:
    """Check that ``line_col`` is a correctly quoted record, with ``n_fields`` fields if given."""
    quantifier = "++" if n_fields is None else f"{{{n_fields}}}"
    field_pattern = f'(?:"{_QUOTED_TEXT_PATTERN}"|{_UNQUOTED_TEXT_PATTERN}),'
    return concat(line_col, lit(",")).rlike(rf"\A(?:{field_pattern}){quantifier}\z")


def parse_record_fields(line_col: str) -> Column:
    """Parse a line that passes :func:`is_valid_record` into an array of unquoted fields."""
    fields = regexp_extract_all(concat(line_col, lit(",")), lit(_FIELD_PATTERN))
    unescaped_fields = transform(
        fields, lambda text: replace(text, lit('""'), lit('"'))
    )
    return when(col(line_col).contains('"'), unescaped_fields).otherwise(
        split(line_col, ",")
    )


def with_file_row_number(
    scan_df: DataFrame, output_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number to a file scan, ordered by file path and position in the file.

    Only the row count of each file split is shuffled, so one huge file is still read in parallel.
    """
    split_keys = [*within, "_file", "_offset"]
    position_cols = {
        "_file": col("_metadata.file_path"),
        "_offset": col("_metadata.file_block_start"),
        "_place": monotonically_increasing_id(),
    }
    indexed_df = materialize(scan_df.withColumns(position_cols), "file-rows")
    cumulative_window = Window.partitionBy(*within).orderBy("_file", "_offset")
    row_offsets_df = (
        indexed_df.groupBy(*split_keys)
        .agg(count("*").alias("_rows"), F.max("_place").alias("_last"))
        .select(
            *split_keys,
            (F.sum("_rows").over(cumulative_window) - col("_last")).alias("_shift"),
        )
    )
    row_number = col("_place") + col("_shift")
    row_offsets_df = broadcast(
        row_offsets_df
        if is_small(indexed_df)
        else materialize(row_offsets_df, "file-shifts")
    )
    numbered_df = indexed_df.join(row_offsets_df, split_keys).select(
        row_number.alias(output_col), "*"
    )
    return numbered_df.drop(*position_cols, "_shift")
