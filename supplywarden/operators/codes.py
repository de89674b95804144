"""Count the codes in pipe-delimited code lists."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, when

from supplywarden.functions.columns import split_codes


def count_codes(
    df: DataFrame, group_col: str, codes_col: str, **conditions: Column
) -> DataFrame:
    """Count rows per ``group_col`` value and individual ``code`` in ``codes_col``.

    ``n_with_code`` counts the rows that contain the code, ``n_alone`` those with no other code, and
    ``n_in_group`` all rows in the group. Each keyword argument adds a count of the rows that
    contain the code and meet its condition. Rows are pre-aggregated by code list; there are few
    distinct lists, which keeps the explode small.
    """
    list_counts = df.groupBy(group_col, codes_col).agg(
        count("*").alias("n"),
        *(count_if(condition).alias(name) for name, condition in conditions.items()),
    )
    return (
        list_counts.withColumn(
            "n_in_group", F.sum("n").over(Window.partitionBy(group_col))
        )
        .withColumn("code", explode(split_codes(codes_col)))
        .groupBy(group_col, "code", "n_in_group")
        .agg(
            F.sum("n").alias("n_with_code"),
            F.sum(when(col(codes_col) == col("code"), col("n")).otherwise(0)).alias(
                "n_alone"
            ),
            *(F.sum(name).alias(name) for name in conditions),
        )
    )
