"""Tests for the files that queries write as side outputs."""

import csv
from pathlib import Path
from urllib.parse import urlparse

import pytest

from airledger.plans import access, older_feeds, storage
from airledger.session import get_shared_folder
from tests.sql_check import connect


def run_and_find_output_folder(spark, data_dir, query, prefix: str):
    """Run a query and return its result and the single folder it created with ``prefix``."""
    shared_dir = Path(urlparse(get_shared_folder(spark)).path)
    existing_dirs = set(shared_dir.glob(f"{prefix}-*"))
    result_df = query(spark, data_dir)
    [output_dir] = set(shared_dir.glob(f"{prefix}-*")) - existing_dirs
    return result_df, output_dir


def assert_report_matches_result(
    report_dir: Path, result_df, quoted: bool = False
) -> None:
    """Assert that each CSV part has the header and their rows match the result, ignoring timestamps."""
    actual_rows = []
    for path in report_dir.glob("part-*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            header, *rows = csv.reader(file, quoting=csv.QUOTE_NOTNULL)
        assert header == result_df.columns
        assert path.read_text(encoding="utf-8").startswith('"') == quoted
        actual_rows += rows
    column_indices = [
        i for i, (_, dtype) in enumerate(result_df.dtypes) if dtype != "timestamp"
    ]
    expected_rows = result_df.select(
        *(result_df[i].cast("string") for i in column_indices)
    ).collect()
    assert expected_rows
    assert sorted(
        [row[i] or "" for i in column_indices] for row in actual_rows
    ) == sorted([value or "" for value in row] for row in expected_rows)


@pytest.mark.parametrize(
    ("query", "purpose", "subfolder", "quoted"),
    [
        (access.parse_access_logs, "requests", "", True),
        (access.access_log_sample_report, "access-sample", "requests", True),
        (storage.dump_manifest, "manifest", "", False),
        (older_feeds.legacy_location_stats, "report", "", False),
        (older_feeds.legacy_preview, "report", "", False),
    ],
)
def test_csv_report_matches_query_result(
    spark, data_dir, query, purpose, subfolder, quoted
):
    result_df, output_dir = run_and_find_output_folder(spark, data_dir, query, purpose)
    assert_report_matches_result(output_dir / subfolder, result_df, quoted)


def test_every_low_cost_sensor_line_is_counted_or_quarantined(spark, data_dir):
    stats_df, output_dir = run_and_find_output_folder(
        spark, data_dir, older_feeds.lcs_hourly_stats, "quarantine"
    )
    quarantined_df = spark.read.parquet(str(output_dir)).na.drop()
    assert (
        quarantined_df.columns == ["path", "line", "reason"]
        and quarantined_df.count() > 0
    )
    input_lines = connect(data_dir).sql(
        r"FROM feed_lines WHERE path ^@ 'lcs/' AND line ~ '(?s).*\S.*'"
    )
    valid_count = stats_df.groupBy().sum("value_count").first()[0]
    assert valid_count + quarantined_df.count() == len(input_lines.fetchall())
