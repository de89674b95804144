"""Tests for reading, writing and committing tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from supplywarden.settings import CHUNK_ROWS, SMALL_TABLE_BYTES
from supplywarden.sources import files
from supplywarden.sources.commits import AppendTable, SnapshotTable
from supplywarden.sources.csv_files import read_csv, write_csv_report
from supplywarden.sources.keyed import KeyedTable
from supplywarden.sources.order_exports import parse_order_lines, read_export_lines
from supplywarden.sources.schemas import ORDER_FIELDS, ORDERS, SHIPMENTS, STOCK_OPENING
from supplywarden.sources.scratch import (
    get_checkpoint_root,
    new_scratch_path,
    scratch_scope,
    store,
)
from supplywarden.sources.tables import read_table, read_with_fallback
from tests.builders import make_df, session_settings, values, write_table
from tests.odd_tables import CSV_LINES


def test_csv_columns_are_matched_by_header_and_rows_numbered_in_file_order(
    spark, tmp_path
):
    (tmp_path / "fact_orders_daily.csv").write_text(
        "order_id,date,pharmacy_id,supplier_id,product_id,order_qty,unit_price,"
        "requested_delivery_date,is_priority,remark\r\n"
        'O1,2024-01-01,NA,S1,M1,ten,2.5,2024-01-05,1.0,"two\nlines"\r\n'
        "O2,junk,P1, S1,M1,3,,2024-01-05,0,\r\n"
    )
    orders_df = read_table(spark, str(tmp_path), ORDERS)
    assert "anomaly_flag_gen" not in orders_df.columns
    assert values(orders_df, *orders_df.columns) == [
        (1, "2024-01-01", "O1", None, "S1", "M1", None, 2.5, "2024-01-05", 1),
        (2, "junk", "O2", "P1", " S1", "M1", 3.0, None, "2024-01-05", 0),
    ]


def test_error_names_missing_table_or_column(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="fact_shipments"):
        read_table(spark, str(tmp_path), SHIPMENTS)
    (tmp_path / "fact_shipments.csv").write_text("shipment_id,order_id\nH1,O1\n")
    with pytest.raises(ValueError, match="ship_date"):
        read_table(spark, str(tmp_path), SHIPMENTS)


def test_fallback_is_used_for_missing_table_but_not_corrupt_table(spark, tmp_path):
    fallback_path = write_table(tmp_path, STOCK_OPENING, [("P1", "M1", 3)])
    primary_path = tmp_path / "primary.parquet"
    assert (
        read_with_fallback(
            spark, str(primary_path), fallback_path, STOCK_OPENING
        ).count()
        == 1
    )
    # Simulate a corrupt table with a file that is not valid Parquet.
    primary_path.write_text("this is no table at all")
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_with_fallback(spark, str(primary_path), fallback_path, STOCK_OPENING)


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    for name in "ab":
        (tmp_path / f"{name}.csv").write_text("".join(f"{n}\n" for n in range(1, 1001)))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 700}):
        lines = read_export_lines(spark, str(tmp_path)).collect()
    assert len(lines) == 2000
    assert all(row.line_no == int(row.line_text) for row in lines)


def test_order_lines_are_parsed_with_strict_csv_grammar(spark):
    long_line = '2024-01-01,O1,P1,S1,M1,1,1,2024-01-05,"' + 'a,""b' * 20_000 + '",0,0,'
    lines = ["header", long_line, *CSV_LINES]
    parsed_df = parse_order_lines(
        make_df(spark, "line_no long, line_text string", enumerate(lines, 1))
    )
    long_row, _, quoted_row, dirty_row, *other_rows = values(
        parsed_df, *ORDER_FIELDS, "is_malformed", by="line_no"
    )
    assert long_row[8] == 'a,"b' * 20_000
    assert quoted_row[5:] == (10.0, 2.5, "2024-01-05", 'a,"b"', 1, 0, None, False)
    assert dirty_row[:7] == ("junk", " O3 ", None, None, None, -3.0, None)
    assert dirty_row[7:] == (None, "back\\slash", 0, 7, "null", False)
    assert [row[-1] for row in other_rows[:2]] == [False, False]
    assert other_rows[2:] == [(*[None] * 12, True)] * 11


@pytest.mark.parametrize(
    ("note", "is_split"), [('a, ""b""', True), ("two\nlines", False)]
)
def test_large_csv_is_split_into_partitions_unless_records_are_multiline(
    spark, tmp_path, note, is_split
):
    path = tmp_path / "stock.csv"
    csv_body = "".join(f'P{n},"{note}",{n}\n' for n in range(1000))
    path.write_text(f"{','.join(STOCK_OPENING.schema.names)}\n{csv_body}")
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": 2000,
        SMALL_TABLE_BYTES.key: 0,
    }
    with session_settings(spark, small_split_conf):
        df = read_csv(spark, str(path), STOCK_OPENING.schema)
        assert (df.rdd.getNumPartitions() > 5) == is_split
        actual = values(df, "product_id", "opening_inventory", by="opening_inventory")
    assert actual == [(note.replace('""', '"'), n) for n in range(1000)]


def test_csv_report_overwrites_with_single_sorted_file(spark, tmp_path):
    path = tmp_path / "report.csv"
    write_csv_report(spark.range(9), str(path), ["id"])
    write_csv_report(spark.range(3, 0, -1), str(path), ["id"])
    assert path.read_text() == "id\n1\n2\n3\n"


def test_commits_are_idempotent_and_atomic(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path))
    table.append("load 1/2", spark.range(2))

    def write_and_crash(commit):
        spark.range(50, 60).write.parquet(commit.path)
        raise OSError("stopped before publishing")

    with pytest.raises(OSError):
        table.commit("load 2/2", write_and_crash)
    assert values(table.read(), "id") == [0, 1]
    for label in ("load 2/2", "load 2/2", "load 1/2"):
        table.append(label, spark.range(2, 3))
    assert values(table.read(), "id") == [0, 1, 2]


def test_upsert_replaces_all_rows_for_a_key_across_compactions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], compact_every=2)
    loads = [
        [("a", 1), ("a", 2), (None, 3)],
        [("b", 4)],
        [("a", 5)],
        [(None, 6), (None, 7)],
    ]
    for i, rows in enumerate(loads):
        table.upsert(str(i), make_df(spark, "key string, n long", rows))
    assert [commit.number for commit in table.live_commits()] == [2, 3]
    assert values(table.read(), "n") == [4, 5, 6, 7]
    assert values(table.read(before="2"), "n") == [1, 2, 3, 4]
    assert values(table.read(matching=make_df(spark, "key string", [("a",)])), "n") == [
        5
    ]


def test_point_and_recent_key_lookups_prune_files_of_large_table(spark, tmp_path):
    def make_keyed_df(keys: range, n: int):
        return make_df(spark, "key long, n long", [(key, n) for key in keys])

    table = KeyedTable(spark, str(tmp_path), ["key"], compact_every=3)
    with session_settings(spark, {SMALL_TABLE_BYTES.key: 20_000, CHUNK_ROWS.key: 1000}):
        table.upsert("all", make_keyed_df(range(20_000), 0))
        base_files = set(table.read().inputFiles())
        for i in range(1, 8):
            table.upsert(str(i), make_keyed_df(range(i, i + 1), i))
    single_key_df = table.read(matching=make_keyed_df(range(5, 6), 0))
    assert values(single_key_df, "key", "n") == [(5, 5)]
    assert (
        len(base_files) >= 16
        and len(base_files.intersection(single_key_df.inputFiles())) == 1
    )
    recent_df = table.read(matching=make_keyed_df(range(19_990, 21_000), 0))
    assert (
        recent_df.count() == 10
        and len(base_files.intersection(recent_df.inputFiles())) <= 2
    )
    assert table.read(before="1", matching=make_keyed_df(range(0), 0)).collect() == []
    assert base_files <= set(table.read().inputFiles())
    assert table.read().count() == 20_000


def test_superseded_commit_dirs_are_deleted_only_by_the_run_that_wrote_them(
    spark, tmp_path
):
    KeyedTable(spark, str(tmp_path / "keyed"), ["id"]).upsert(
        "earlier run", spark.range(1)
    )
    keyed_table = KeyedTable(spark, str(tmp_path / "keyed"), ["id"], compact_every=2)
    snapshot_table = SnapshotTable(spark, str(tmp_path / "snapshots"))
    for i in range(1, 12):
        keyed_table.upsert(str(i), spark.range(i, i + 1))
        snapshot_table.publish(str(i), spark.range(i))
    retained_commits = sorted(
        int(path.name) for path in (tmp_path / "keyed").glob("0*")
    )
    assert retained_commits[0] == 0 and len(retained_commits) <= 5
    assert values(keyed_table.read(), "id") == list(range(12))
    assert values(keyed_table.read(before="11"), "id") == list(range(11))
    assert (
        len(list((tmp_path / "snapshots").glob("0*")))
        < snapshot_table.read().count()
        == 11
    )


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    unscoped_path = Path(new_scratch_path(spark, "lasting"))
    store(spark.range(1), str(unscoped_path))
    with scratch_scope(spark):
        scoped_path = Path(new_scratch_path(spark, "passing"))
        store(spark.range(1), str(scoped_path))
        assert scoped_path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert unscoped_path.exists() and not scoped_path.exists()


def test_cluster_without_checkpoint_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_managed_folder_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        files.ManagedFolder(spark, str(tmp_path))
