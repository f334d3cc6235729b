"""Integration tests for low-cost feed ingestion and location publishing, using real files."""

import datetime as dt
from dataclasses import replace

import pytest

from airledger import schemas
from airledger.jobs import ingest, locations
from tests.builders import (
    NOW,
    day,
    make_df,
    read_gzip_lines,
    make_log_row,
    make_reading,
    collect_sorted_rows,
    list_stored_files,
    utc,
    make_workspace,
)

NOON_EPOCH_SECONDS = int(utc("2023-11-01 12:00").timestamp())
# The malformed lines are synthetic.
LINES = [
    f"a,1,{NOON_EPOCH_SECONDS}",
    f"a,2,{NOON_EPOCH_SECONDS + 60}",
    f"a,3,{NOON_EPOCH_SECONDS + 60}",
    f"b,4,{NOON_EPOCH_SECONDS}",
    f"c,5,{NOON_EPOCH_SECONDS}",
    "a,x",
]


@pytest.fixture
def workspace(spark, tmp_path):
    return make_workspace(
        spark,
        tmp_path,
        sensors=[(11, 10, 1, "a"), (21, 20, 1, "b"), (22, 20, None, "b")],
        measurements=[make_reading(11, "2023-11-01 12:00", 9.0)],
        export_logs=[
            make_log_row(
                1, "2023-11-01", exported_on=utc("2023-11-13 05:59"), records=1
            )
        ],
    )


@pytest.fixture
def lines(spark):
    return make_df(
        spark, schemas.FEED_LINES, [("lcs/f", *row) for row in enumerate([*LINES, " "])]
    )


@pytest.mark.parametrize("table", ["log", "ingested"])
def test_ingest_retry_avoids_duplicates_and_marks_days_modified(
    workspace, lines, monkeypatch, table
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(getattr(workspace, table), "upsert", raise_interrupt)
    with pytest.raises(KeyboardInterrupt):
        ingest.ingest_low_cost(workspace, lines)
    retry_workspace = replace(workspace)
    ingest.ingest_low_cost(retry_workspace, lines)
    assert collect_sorted_rows(retry_workspace.readings, "value") == [(3.0,), (9.0,)]
    assert collect_sorted_rows(retry_workspace.log.read(), "day", "modified_on") == [
        (day("2023-11-01"), NOW)
    ]


def test_locations_are_world_readable_and_overwritten_on_republish(
    spark, workspace, tmp_path
):
    locations.publish_locations(workspace)
    table_overrides = {
        "sensor_nodes": workspace.tables["sensor_nodes"].where("sensor_nodes_id = 1")
    }
    locations.publish_locations(
        replace(workspace, tables=workspace.tables | table_overrides)
    )
    published_df = locations.read_locations(spark, workspace.archive)
    expected_sensor = {"sensors_id": 11, "parameter": "pm25", "units": "µg/m³"}
    assert collect_sorted_rows(
        published_df, "site_name", "sensors", "published_days"
    ) == [("Quay", [expected_sensor], 1)]
    assert [
        path.stat().st_mode & 0o777 for path in list_stored_files(tmp_path).values()
    ] == [0o644]
