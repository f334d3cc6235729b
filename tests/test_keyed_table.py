"""Tests that KeyedTable upserts are atomic, efficient and idempotent."""

import pytest
from pyspark.sql import functions as F

from airledger.folders import Folder
from airledger.sinks import keyed_table
from airledger.sinks.keyed_table import KeyedTable
from tests.builders import day, make_df, collect_sorted_rows

SCHEMA = "id bigint, text string"


@pytest.fixture
def rows(spark):
    return lambda *records: make_df(spark, SCHEMA, list(records))


@pytest.fixture
def table(spark, tmp_path, rows):
    return KeyedTable(
        spark, str(tmp_path), SCHEMA, ["id"], origin=rows((1, "a"), (2, "b"))
    )


def test_upsert_applies_latest_changes_and_preserves_other_rows(
    spark, table, rows, tmp_path
):
    table.upsert(rows((2, "c"), (3, "d")))
    previous_df = table.read()
    table.upsert(rows((3, None)), removed=rows((1, None)))
    assert collect_sorted_rows(
        KeyedTable(spark, str(tmp_path), SCHEMA, ["id"]).read()
    ) == [(2, "c"), (3, None)]
    assert collect_sorted_rows(table.read(only=rows((1,), (3,)).select("id"))) == [
        (3, None)
    ]
    assert collect_sorted_rows(previous_df) == [(1, "a"), (2, "c"), (3, "d")]


def test_read_does_not_write_initial_rows(spark, table, tmp_path):
    assert collect_sorted_rows(table.read()) == [(1, "a"), (2, "b")]
    assert (
        collect_sorted_rows(KeyedTable(spark, str(tmp_path), SCHEMA, ["id"]).read())
        == []
    )


def test_failed_upsert_leaves_table_unchanged(spark, table, rows):
    failing_df = spark.range(4).withColumn(
        "text", F.when(F.col("id") == 3, F.raise_error("stop"))
    )
    with pytest.raises(Exception, match="stop"):
        table.upsert(
            failing_df.withColumn("text", F.col("text").cast("string")), "update"
        )
    assert collect_sorted_rows(table.read()) == [(1, "a"), (2, "b")]
    table.upsert(rows((1, "retried")), "update")
    assert collect_sorted_rows(table.read()) == [(1, "retried"), (2, "b")]


@pytest.mark.parametrize(
    ("share", "snapshots"), [(0, 3), (100, 1)], ids=["large", "small"]
)
def test_compaction_preserves_rows_deletes_and_labels(
    table, rows, tmp_path, monkeypatch, share, snapshots
):
    monkeypatch.setattr(keyed_table, "MAX_CHANGE_SETS", 2)
    monkeypatch.setattr(keyed_table, "MAX_CHANGED_SHARE", share)
    table.upsert(rows((3, "first")), "first", removed=rows((2, None)))
    for index in range(4):
        table.upsert(rows((3, str(index))))
    assert collect_sorted_rows(table.upsert(rows((3, "replayed")), "first")) == [
        (3, "first")
    ]
    assert collect_sorted_rows(table.read()) == [(1, "a"), (3, "3")]
    assert len(list(tmp_path.rglob("*-snapshot-*"))) == snapshots


def test_stale_upsert_is_rejected_after_concurrent_write(spark, table, rows, tmp_path):
    stale_df = table.read()
    KeyedTable(spark, str(tmp_path), SCHEMA, ["id"]).upsert(rows((1, "theirs")))
    with pytest.raises(RuntimeError, match="another job"):
        table.upsert(stale_df)
    assert collect_sorted_rows(table.read()) == [(1, "theirs")]


def test_upsert_rejects_path_traversal_in_label(table, rows):
    with pytest.raises(ValueError, match="label"):
        table.upsert(rows((1, "x")), "../elsewhere")


def test_upsert_does_not_list_full_version_history(table, rows, tmp_path, monkeypatch):
    for version in range(1, 5001):
        (tmp_path / keyed_table._Version(version, "changes", "old").path).mkdir(
            parents=True
        )
    table.replace(rows((1, "a")))
    listed_entries, original_names = [], Folder.names
    monkeypatch.setattr(
        Folder,
        "names",
        lambda folder: listed_entries.extend(original_names(folder))
        or original_names(folder),
    )
    table.upsert(rows((1, "b")), "new")
    assert len(listed_entries) < 300
    assert collect_sorted_rows(table.read()) == [(1, "b")]


def test_read_by_key_prunes_month_partitions(spark, tmp_path):
    days_df = make_df(
        spark, "day date", [(day(f"2023-{month}-15"),) for month in (10, 11, 12)]
    )
    table = KeyedTable(spark, str(tmp_path), days_df.schema, ["day"], time_key="day")
    table.replace(days_df)
    [november_file] = tmp_path.rglob("*=2023-11-01/*.parquet")
    november_file.write_bytes(b"not Parquet, so reading it would fail")
    keys_df = days_df.where("month(day) <> 11")
    assert collect_sorted_rows(table.read(only=keys_df)) == collect_sorted_rows(keys_df)
