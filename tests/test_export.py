"""Integration tests for the export jobs, using real files."""

import datetime as dt
import json
from dataclasses import replace

import pytest

from airledger import schemas
from airledger.jobs import publish
from tests.builders import (
    day,
    make_df,
    read_gzip_lines,
    make_log_row,
    make_reading,
    list_stored_files,
    make_workspace,
)

READINGS = [
    make_reading(11, "2023-11-01 12:00", 2.0),
    make_reading(11, "2023-11-02 00:00", None),
    make_reading(11, "2023-11-02 12:00"),
    make_reading(21, "2023-11-01 07:00"),
    make_reading(21, "2023-11-13 05:00"),
]
FIRST = "location-1-20231101.csv.gz"
SECOND = "location-1-20231102.csv.gz"
MONTH_PREFIX = "records/csv.gz/locationid=1/year=2023/month=11"


@pytest.fixture
def workspace(spark, tmp_path):
    """Return a workspace with four pending days in the export log.

    Two have readings, one has none, and one has not yet ended in its local time zone.
    """
    log_rows = [
        make_log_row(1, "2023-11-01", has_error=True, metadata='{"error": true}'),
        make_log_row(1, "2023-11-02"),
        make_log_row(1, "2023-11-03", key="s3://air-archive/earlier", records=9),
        make_log_row(2, "2023-11-12"),
    ]
    return make_workspace(spark, tmp_path, measurements=READINGS, export_logs=log_rows)


def with_readings(workspace, readings: list, **overrides):
    readings_df = make_df(workspace.spark, schemas.MEASUREMENTS, readings)
    return replace(
        workspace, tables=workspace.tables | {"measurements": readings_df}, **overrides
    )


def test_republishing_month_leaves_other_months_unchanged(spark, tmp_path):
    workspace = make_workspace(spark, tmp_path, "parquet", measurements=READINGS)
    publish_args = (
        workspace.tables["measurements"],
        workspace.sensors,
        workspace.archive,
    )
    publish.publish_months(*publish_args)
    mtimes_before = {
        name: path.stat().st_mtime_ns
        for name, path in list_stored_files(tmp_path).items()
    }
    october_df = make_df(
        spark, "sensor_nodes_id bigint, year int, month int", [(2, 2023, 10)]
    )
    publish.publish_months(*publish_args, october_df)
    mtimes_after = {
        name: path.stat().st_mtime_ns
        for name, path in list_stored_files(tmp_path).items()
    }
    assert len(mtimes_after) == 3
    assert [
        name for name in mtimes_after if mtimes_after[name] != mtimes_before[name]
    ] == ["location-2-202310.parquet"]
