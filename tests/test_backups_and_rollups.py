"""Tests for reprocessing daily dumps, hourly rollups and feed loads."""

import pytest

from airledger import schemas
from airledger.jobs import dumps, feed_loads, hourly
from airledger.operators import inventory
from airledger.session import ROWS_PER_TASK_SETTING
from airledger.sinks import file_sets
from airledger.sources.listing import list_objects
from airledger.store import Store
from tests.builders import (
    day,
    make_df,
    read_gzip_lines,
    make_reading,
    collect_sorted_rows,
    utc,
)

READINGS = [
    make_reading(1, "2023-11-01 10:30", 1.0),
    make_reading(2, "2023-11-01 11:00", 2.0),
    make_reading(1, "2023-11-02 00:00:00.000001", 3.0),
]


@pytest.fixture
def readings(spark):
    return lambda rows: make_df(spark, schemas.MEASUREMENTS, rows)


def test_daily_dump_overwrites_only_target_day(spark, readings, tmp_path, configure):
    configure({ROWS_PER_TASK_SETTING: 8})
    store = Store(str(tmp_path))
    dumps.dump_readings(readings(READINGS), store, "backups")
    corrected_rows = [
        make_reading(1, "2023-11-01 10:30", 9.0),
        make_reading(1, "2023-11-02 01:00", -1.0),
    ]
    dumps.dump_readings(readings(corrected_rows), store, "backups", day("2023-11-01"))
    assert collect_sorted_rows(
        dumps.read_dumps(spark, store, "backups"), "dump_name", "value"
    ) == [
        ("measurements_v0_20231101000000_20231102000000", 9.0),
        ("measurements_v0_20231102000000_20231103000000", 3.0),
    ]

    lines_per_file = [
        read_gzip_lines(path) for path in tmp_path.rglob("*_v0_20231101*/*")
    ]
    assert sorted(map(len, lines_per_file)) == [1, 2]
    header = '"sensors_id","datetime","value","lat","lon","added_on"'
    assert {lines[0] for lines in lines_per_file} == {header}
    manifest_df = inventory.build_dump_manifest(
        list_objects(spark, store, "backups"), "backups"
    )
    assert collect_sorted_rows(manifest_df, "day") == [
        (day("2023-11-01"),),
        (day("2023-11-02"),),
    ]

    dumps.dump_readings(readings([]), store, "backups", day("2023-11-02"))
    assert collect_sorted_rows(dumps.read_dumps(spark, store, "backups"), "value") == [
        (9.0,)
    ]


def test_interrupted_dump_with_new_rows_preserves_existing_rows(
    spark, readings, tmp_path, monkeypatch, configure
):
    configure({ROWS_PER_TASK_SETTING: 80})
    store = Store(str(tmp_path))
    original_write = file_sets.write_named_files
    rows = [make_reading(sensor_id, "2023-11-01 10:30") for sensor_id in range(40)]
    dumps.dump_readings(readings(rows[:10]), store)

    def write_then_interrupt(*args):
        original_write(*args)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(file_sets, "write_named_files", write_then_interrupt)
        dumps.dump_readings(readings(rows), store)
    all_sensor_ids = [(sensor_id,) for sensor_id in range(40)]
    assert set(
        collect_sorted_rows(dumps.read_dumps(spark, store), "sensors_id")
    ) >= set(all_sensor_ids[:10])
    dumps.dump_readings(readings(rows), store)
    assert (
        collect_sorted_rows(dumps.read_dumps(spark, store), "sensors_id")
        == all_sensor_ids
    )


def test_rebuild_hour_overwrites_only_target_hour(spark, readings, tmp_path):
    table = hourly.get_hourly_table(spark, str(tmp_path))
    hourly.rebuild(table, readings(READINGS))
    corrected_rows = [
        make_reading(1, "2023-11-01 10:00", 5.0),
        make_reading(1, "2023-11-01 10:45", 7.0),
    ]
    hourly.rebuild_hour(table, readings(corrected_rows), utc("2023-11-01 11:00"))
    assert collect_sorted_rows(table.read(), "sensors_id", "hour_end", "value_avg") == [
        (1, utc("2023-11-01 11:00"), 7.0),
        (1, utc("2023-11-02 01:00"), 3.0),
    ]


def test_feed_load_is_idempotent_and_quarantines_rejected_lines(spark, tmp_path):
    # The malformed lines are synthetic.
    raw_lines = ["L,,,2023-10-01T20:00:00Z,,p,1,u", "L,,,soon,,p,1,u", '"torn', ""]
    lines_df = make_df(
        spark, schemas.FEED_LINES, [("legacy/a", *row) for row in enumerate(raw_lines)]
    )
    for run in ("first", "second"):
        loaded_df = feed_loads.load_common_table(
            lines_df, f"{tmp_path}/table", f"{tmp_path}/{run}"
        )
        assert collect_sorted_rows(loaded_df, "location", "copies") == [("L", 1)]
        assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/{run}")) == [
            ("legacy/a", '"torn', "broken_quoting"),
            ("legacy/a", "L,,,soon,,p,1,u", "bad_datetime"),
        ]
