"""Tests for archive round trips, partition pruning and column pruning."""

import itertools
import random
import re

import pytest

from airledger.formats import FORMATS
from airledger.jobs import publish
from airledger.sources import archive
from tests.builders import (
    day,
    make_df,
    make_reading,
    collect_sorted_rows,
    list_stored_files,
    make_workspace,
)

SPECIAL_CHARS = ['"', "\\", ",", "\r\n", "\r", "\n", " ", "é", "#"]
EDGE_CASE_NAMES = [
    "".join(chars) for chars in itertools.product(SPECIAL_CHARS, repeat=3)
]


def publish_archive(spark, base_dir, file_format: str, names: list[str]):
    """Publish and return an archive with one sensor per name.

    Each name is used as the sensor's parameter and unit. One site name contains line breaks.
    """
    indexed_names = list(enumerate(names))
    workspace = make_workspace(
        spark,
        base_dir,
        file_format,
        sensor_nodes=[(1, '\r\n"\r\n\r\n', False, 1), (2, "Hill", False, 1)],
        measurands=[(index, name, name) for index, name in indexed_names],
        sensors=[(index, 10 + index % 2 * 10, index) for index, _ in indexed_names],
        measurements=[
            make_reading(index, "2023-11-01 12:00", float("inf"))
            for index, _ in indexed_names
        ],
    )
    publish.publish_days(workspace.readings, workspace.sensors, workspace.archive)
    return workspace.archive


@pytest.mark.parametrize("file_format", FORMATS)
def test_special_characters_and_long_strings_round_trip(spark, tmp_path, file_format):
    names = [*EDGE_CASE_NAMES, "n" * 10_000_000]
    records_df = archive.read_archive(
        spark, publish_archive(spark, tmp_path, file_format, names)
    )
    actual = collect_sorted_rows(
        records_df, "sensors_id", "parameter", "units", "value"
    )
    assert len(actual) == len(names)
    assert [
        row for row in actual if row[1:] != (*[names[row[0]]] * 2, float("inf"))
    ] == []


def test_record_texts_match_file_contents_across_input_splits(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": 5000})
    texts_df = archive.read_record_texts(
        spark, publish_archive(spark, tmp_path, "csv", EDGE_CASE_NAMES)
    )
    records = [text for _, text in collect_sorted_rows(texts_df)]
    records.sort(key=lambda record: [int(field) for field in record.split(",")[:2]])
    contents = [
        path.read_bytes().decode() for path in list_stored_files(tmp_path).values()
    ]
    assert len(records) == len(EDGE_CASE_NAMES)
    assert "\r\n".join([*records, ""]) == "".join(
        text.partition("\r\n")[2] for text in contents
    )


def test_location_query_prunes_partitions_and_columns(spark, tmp_path, capsys):
    published_archive = publish_archive(spark, tmp_path, "parquet", ["a", "b"])
    list_stored_files(tmp_path)["location-1-20231101.parquet"].write_bytes(
        b"reading this would fail"
    )
    units_df = (
        archive.read_archive(spark, published_archive)
        .where("location_id = 2")
        .select("units")
    )
    assert collect_sorted_rows(units_df) == [("b",)]
    units_df.explain()
    assert re.search(
        "ReadSchema: struct<units:string(>|,_tmp_metadata)", capsys.readouterr().out
    )


def test_small_file_fetch_preserves_record_texts_without_file_scan(
    spark, tmp_path, configure
):
    published_archive = publish_archive(spark, tmp_path, "csv", EDGE_CASE_NAMES)
    expected = collect_sorted_rows(archive.read_record_texts(spark, published_archive))
    configure({"spark.airledger.maxScannedFiles": 1})
    texts_df = archive.read_record_texts(spark, published_archive)
    assert not texts_df.inputFiles() and collect_sorted_rows(texts_df) == expected


@pytest.mark.parametrize("file_format", FORMATS)
def test_fetch_and_scan_return_same_schema_and_rows(
    spark, tmp_path, configure, file_format
):
    published_archive = publish_archive(
        spark, tmp_path, file_format, [*EDGE_CASE_NAMES, "", None, "n" * 100_000]
    )
    path = list_stored_files(tmp_path)[f"location-1-20231101.{file_format}"]
    for ignored_name in (f"_{path.name}", f".{path.name}", f"{path.name}.tmp"):
        path.with_name(ignored_name).write_bytes(path.read_bytes())
    path.with_name(f"empty.{file_format}").touch()
    scanned_df = archive.read_files(spark, published_archive)
    configure({"spark.airledger.maxScannedFiles": 1})
    fetched_df = archive.read_files(spark, published_archive)
    assert not fetched_df.inputFiles()
    assert fetched_df.dtypes == scanned_df.dtypes and collect_sorted_rows(
        fetched_df
    ) == collect_sorted_rows(scanned_df)


@pytest.mark.parametrize("file_format", FORMATS)
def test_only_large_files_are_scanned(spark, tmp_path, configure, file_format):
    random_text = random.Random(0).randbytes(3_000_000).hex()
    published_archive = publish_archive(
        spark, tmp_path, file_format, ["a", random_text, "c"]
    )
    configure({"spark.airledger.maxScannedFiles": 0})
    records_df = archive.read_archive(spark, published_archive)
    [scanned_file] = records_df.inputFiles()
    assert "location-2-" in scanned_file
    assert collect_sorted_rows(records_df, "location_id", "units") == [
        (1, "a"),
        (1, "c"),
        (2, random_text),
    ]


def test_many_small_files_are_counted_without_file_scan(spark, tmp_path, configure):
    configure({"spark.airledger.maxScannedFiles": 1})
    counts_df = archive.count_published(
        spark, publish_archive(spark, tmp_path, "csv.gz", EDGE_CASE_NAMES[:5])
    )
    assert not counts_df.inputFiles()
    assert collect_sorted_rows(
        counts_df, "sensor_nodes_id", "file_records", "files"
    ) == [(1, 3, 1), (2, 2, 1)]


def test_fetch_matches_scan_for_malformed_records(spark, tmp_path, configure):
    published_archive = publish_archive(spark, tmp_path, "csv", ["a", "b"])
    first_file, second_file = list_stored_files(tmp_path).values()
    first_file.write_bytes(first_file.read_bytes().partition(b"\r\n")[0])
    # Synthetic corruption: a blank line, a non-numeric ID and a truncated last record.
    second_file.write_bytes(
        second_file.read_bytes() + b'\r\n2,x,"a","b",1,2,"c","d",3\r\n2,5,"torn'
    )
    expected = collect_sorted_rows(archive.read_files(spark, published_archive))
    configure({"spark.airledger.maxScannedFiles": 1})
    fetched_df = archive.read_files(spark, published_archive)
    assert not fetched_df.inputFiles() and collect_sorted_rows(fetched_df) == expected


def test_location_filter_prunes_fetched_files(spark, tmp_path, configure):
    configure({"spark.airledger.maxScannedFiles": 1})
    published_archive = publish_archive(spark, tmp_path, "parquet", ["a", "b"])
    list_stored_files(tmp_path)["location-1-20231101.parquet"].write_bytes(
        b"reading this would fail"
    )
    units_df = (
        archive.read_archive(spark, published_archive)
        .where("location_id = 2")
        .select("units")
    )
    assert not units_df.inputFiles() and collect_sorted_rows(units_df) == [("b",)]


def test_counts_reflect_overwritten_small_files(spark, tmp_path, configure):
    configure({"spark.airledger.maxScannedFiles": 1})
    for names, expected in (
        (EDGE_CASE_NAMES[:2], [(1, 1), (2, 1)]),
        (EDGE_CASE_NAMES[:3], [(1, 2), (2, 1)]),
    ):
        counts_df = archive.count_published(
            spark, publish_archive(spark, tmp_path, "csv.gz", names)
        )
        assert not counts_df.inputFiles()
        assert (
            collect_sorted_rows(counts_df, "sensor_nodes_id", "file_records")
            == expected
        )


def test_counts_of_many_files_are_not_broadcast_in_initial_plan(
    spark, tmp_path, configure, capsys
):
    configure({"spark.airledger.maxScannedFiles": 1})
    counts_df = archive.count_published(
        spark, publish_archive(spark, tmp_path, "csv.gz", EDGE_CASE_NAMES[:2])
    )
    counts_df.select("sensor_nodes_id").join(
        counts_df, "sensor_nodes_id", "left"
    ).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_fetches_column_subset_from_monthly_files(spark, tmp_path, configure):
    configure({"spark.airledger.maxScannedFiles": 1})
    readings = [
        make_reading(11, "2023-10-31 12:00"),
        make_reading(21, "2023-11-01 12:00"),
    ]
    workspace = make_workspace(spark, tmp_path, "parquet", measurements=readings)
    publish.publish_months(workspace.readings, workspace.sensors, workspace.archive)
    monthly_df = archive.read_files(
        spark, workspace.archive, "monthly/", "day date, location_id bigint"
    )
    assert not monthly_df.inputFiles()
    actual = collect_sorted_rows(monthly_df, "location_id", "day", "month")
    assert actual == [(1, day("2023-10-31"), 10), (2, day("2023-11-01"), 11)]


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_small_files_are_counted_without_exploding_records(
    spark, tmp_path, configure, capsys, file_format
):
    published_archive = publish_archive(
        spark, tmp_path, file_format, EDGE_CASE_NAMES[:41]
    )
    if file_format == "csv":
        first_file, second_file = list_stored_files(tmp_path).values()
        first_file.write_bytes(first_file.read_bytes().partition(b"\r\n")[0])
        # Synthetic corruption: a blank line and a truncated last record.
        second_file.write_bytes(second_file.read_bytes() + b'\r\n2,5,"torn')
    configure({"spark.airledger.maxScannedFiles": 1})
    counts_df = archive.count_published(spark, published_archive)
    expected = [(2, 21)] if file_format == "csv" else [(1, 21), (2, 20)]
    assert collect_sorted_rows(counts_df, "sensor_nodes_id", "file_records") == expected
    counts_df.explain()
    plan = capsys.readouterr().out
    assert "Generate" not in plan and plan.count("ArrowEvalPython") == 1


@pytest.mark.parametrize("scanned_files", [0, 10])
def test_counts_only_files_for_requested_days(
    spark, tmp_path, configure, scanned_files
):
    configure({archive.SCANNED_FILES_SETTING: scanned_files})
    published_archive = publish_archive(spark, tmp_path, "csv.gz", ["a", "b", "c"])
    if not scanned_files:
        # Deliberately corrupt the file so the test fails if it is fetched.
        list_stored_files(tmp_path)["location-2-20231101.csv.gz"].write_bytes(
            b"not gzip"
        )
    requested_days = [(1, day("2023-11-01"))] * 2 + [(2, day("2023-11-02"))]
    days_df = make_df(spark, "sensor_nodes_id bigint, day date", requested_days)
    assert collect_sorted_rows(
        archive.count_published(spark, published_archive, days_df)
    ) == [(1, day("2023-11-01"), 2, 1)]
