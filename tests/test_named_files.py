"""Tests for writing one named file per group under data skew and failures."""

import itertools
import os

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from airledger.formats import FORMATS
from airledger.session import ROWS_PER_TASK_SETTING, cores
from airledger.settings import Archive
from airledger.sinks.named_files import write_named_files
from airledger.sources.archive import read_files
from airledger.store import Store
from tests.builders import read_gzip_lines, collect_sorted_rows, list_stored_files


@pytest.fixture
def skewed(spark):
    """3000 rows in ten groups. Group 0 holds most of them, and 1000 of its rows are identical."""
    group_col = F.when(F.col("id") < 2000, 0).otherwise(F.col("id") % 10).alias("g")
    return spark.range(3000, numPartitions=6).select(
        group_col, F.greatest("id", F.lit(999)).alias("n")
    )


def write(df, output_dir, extension="csv.gz", key_of=None):
    """Write one file per ``g``. Group sizes are only hints, so they may omit a group."""
    archive = Archive(Store(str(output_dir / "store")), file_format=extension)
    key_of = key_of or (lambda suffix, group: f"groups/{group}.{suffix}")
    group_sizes_df = df.where("g <> 9").groupBy("g").count()
    return archive, write_named_files(
        df, group_sizes_df, archive, key_of, [F.col("n")], ["n"]
    )


@pytest.mark.parametrize("extension", FORMATS)
def test_skewed_group_parts_are_merged_into_one_file(
    spark, skewed, tmp_path, configure, extension
):
    configure(
        {ROWS_PER_TASK_SETTING: 1000, "spark.sql.execution.arrow.maxRecordsPerBatch": 7}
    )
    archive, receipts_df = write(skewed, tmp_path, extension)
    assert list(list_stored_files(tmp_path)) == [
        f"{group}.{extension}" for group in range(10)
    ]
    assert collect_sorted_rows(receipts_df, "g", "records") == collect_sorted_rows(
        skewed.groupBy("g").count()
    )
    key_col = F.format_string(f"groups/%d.{extension}", "g")
    stored_df = read_files(spark, archive, "groups/", "n bigint").select(
        "file_key", "n"
    )
    assert collect_sorted_rows(stored_df) == collect_sorted_rows(
        skewed.select(key_col.alias("key"), "n")
    )


def test_file_content_is_independent_of_rows_per_task(skewed, tmp_path, configure):
    contents = []
    for rows_per_task in (300, 1_000_000):
        configure({ROWS_PER_TASK_SETTING: rows_per_task})
        write(skewed, tmp_path)
        contents.append(
            [read_gzip_lines(path) for path in list_stored_files(tmp_path).values()]
        )
    assert contents[0] == contents[1]


def test_only_large_files_have_multiple_gzip_members(skewed, tmp_path, configure):
    configure({ROWS_PER_TASK_SETTING: 1000})
    write(skewed, tmp_path)
    gzip_header = b"\x1f\x8b\x08\x00\x00\x00\x00\x00"
    member_counts = [
        path.read_bytes().count(gzip_header)
        for path in list_stored_files(tmp_path).values()
    ]
    assert member_counts[0] == 1 + cores(skewed.sparkSession)
    assert member_counts[1:] == [1] * 9


@pytest.mark.parametrize("blocked", [0, 3], ids=["in parts", "whole"])
def test_unwritable_file_does_not_block_other_writes(
    skewed, tmp_path, configure, blocked
):
    configure({ROWS_PER_TASK_SETTING: 1000})
    (tmp_path / f"store/air-archive/groups/{blocked}.csv.gz").mkdir(parents=True)
    _, receipts_df = write(skewed, tmp_path)
    assert collect_sorted_rows(
        receipts_df.where("error IS NOT NULL"), "g", "records"
    ) == [(blocked, None)]
    assert len(list_stored_files(tmp_path)) == 9


def test_worker_crash_does_not_lose_or_duplicate_rows(skewed, tmp_path):
    def build_key_or_crash(suffix, group):
        if group == 9 and TaskContext.get().attemptNumber() == 0:
            os._exit(1)
        return f"groups/{group}.{suffix}"

    _, receipts_df = write(skewed, tmp_path, key_of=build_key_or_crash)
    expected = collect_sorted_rows(skewed.groupBy("g").count())
    assert collect_sorted_rows(receipts_df, "g", "records") == expected
    assert [
        len(read_gzip_lines(path)) - 1 for path in list_stored_files(tmp_path).values()
    ] == [count for _, count in expected]


def test_truncated_input_does_not_publish_partial_files(
    skewed, tmp_path, configure, monkeypatch
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 20})
    original_map_in_arrow = type(skewed).mapInArrow

    def map_truncated_batches(df, func, schema):
        return original_map_in_arrow(
            df, lambda batches: func(itertools.islice(batches, 4)), schema
        )

    monkeypatch.setattr(type(skewed), "mapInArrow", map_truncated_batches)
    with pytest.raises(Exception, match="cut short"):
        write(skewed, tmp_path)
    assert not list(tmp_path.rglob("*.csv.gz"))


def test_collecting_receipts_does_not_rewrite_files(skewed, tmp_path):
    _, receipts_df = write(skewed, tmp_path)
    mtimes = {
        path: path.stat().st_mtime_ns for path in list_stored_files(tmp_path).values()
    }
    receipts_df.collect()
    assert {path: path.stat().st_mtime_ns for path in mtimes} == mtimes
