"""Tests that large outputs are stored compactly and each part file fits in a single task."""

import gzip

import pyarrow.parquet as pq
from supplywarden.sources.csv_files import with_file_row_number
from tests.builders import get_physical_plan, session_settings, values

NOTE_ROWS = [(n, f' "é", line\n{n}') for n in range(50)]


def test_file_row_numbering_avoids_shuffle(spark, tmp_path, cluster_plans):
    (tmp_path / "lines.txt").write_text("a\nb\nc\n")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        numbered_df = with_file_row_number(spark.read.text(str(tmp_path)), "n")
        assert "Exchange hashpartitioning" not in get_physical_plan(numbered_df)
        assert values(numbered_df, "n", "value") == [(1, "a"), (2, "b"), (3, "c")]
