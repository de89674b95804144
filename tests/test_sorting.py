"""Tests for range-sorting wide tables using a sample of their sort keys."""

from pyspark.sql.functions import udf

from supplywarden.distributed.chunks import make_range_sorter
from tests.builders import make_df


def test_range_sort_of_large_table_evaluates_non_key_columns_once(spark, cluster_plans):
    rows = [(None if n % 9 == 0 else "aZé"[n % 3], n * 37 % 401) for n in range(400)]
    df = make_df(spark, "name string, n long", rows)
    call_count = spark.sparkContext.accumulator(0)

    @udf("long")
    def counting_udf(n):
        call_count.add(1)
        return n

    actual = make_range_sorter(df, ["name", "n"])(
        df.withColumn("copy", counting_udf("n"))
    ).collect()
    expected = sorted(rows, key=lambda row: (row[0] or "", row[1]))
    assert [(row.name, row.copy) for row in actual] == expected
    assert call_count.value == len(rows)
