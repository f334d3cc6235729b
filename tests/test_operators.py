"""Tests for operator edge cases that the generated tables do not cover."""

import datetime as dt

import pytest

from airledger import schemas
from airledger.operators import inventory, ledger, records, sensors, traffic
from tests.builders import (
    NOW,
    day,
    make_df,
    make_log_row,
    make_reading,
    collect_sorted_rows,
    make_network_tables,
)


def test_select_days_returns_only_requested_readings_for_sparse_dates(spark):
    dates = [day("1969-10-01") + dt.timedelta(days=n) for n in range(200)]
    tables = make_network_tables(
        spark, measurements=[make_reading(11, f"{date} 12:00") for date in dates]
    )
    expected = [(1, date) for date in dates[::7]]
    days_without_readings = [(2, dates[1]), (1, dt.date.min), (1, dt.date.max)]
    days_df = make_df(
        spark, "sensor_nodes_id bigint, day date", expected * 2 + days_without_readings
    )
    sensors_df = sensors.get_exportable_sensors(tables)
    selection = records.select_days(tables["measurements"], sensors_df, days_df)
    assert collect_sorted_rows(selection.placed, "sensor_nodes_id", "day") == expected


def test_export_view_filters_by_node(spark):
    readings = [make_reading(sensor_id, "2023-11-01 12:00") for sensor_id in (11, 21)]
    tables = make_network_tables(spark, measurements=readings)
    args = (
        tables["measurements"],
        sensors.get_exportable_sensors(tables),
        day("2023-11-01"),
    )
    view_df = records.build_export_view(*args, node=2)
    assert collect_sorted_rows(view_df, "location", "datetime") == [
        ("Hill-20", "2023-11-01T05:00:00-07:00")
    ]


def test_exported_count_is_null_for_empty_log(spark):
    assert collect_sorted_rows(
        ledger.summarize_progress(make_df(spark, schemas.EXPORT_LOG, []))
    ) == [(0, None)]


def test_backlog_plan_excludes_days_below_min_files(spark):
    rows = [
        make_log_row(1, "2023-11-01"),
        make_log_row(1, "2023-11-02"),
        make_log_row(2, "2023-11-02"),
    ]
    plan_df = ledger.plan_backlog_batches(
        make_df(spark, schemas.EXPORT_LOG, rows), min_files=2
    )
    assert collect_sorted_rows(plan_df) == [(day("2023-11-02"), 1, 2, 2, 1002)]


@pytest.mark.parametrize(
    ("points", "expected"),
    [([(1, 1), (3, 1)], (2, 0.0, 1.0, 1.0)), ([(2, 1), (2, 5)], (2, None, None, None))],
    ids=["equal sizes", "equal counts"],
)
def test_size_regression_handles_degenerate_points(spark, points, expected):
    log_rows = [
        make_log_row(node, "2023-11-01", exported_on=NOW, records=count, key=str(node))
        for node, (count, _) in enumerate(points)
    ]
    listing_rows = [
        ("b", f"{node}.csv.gz", size_kib * 1024)
        for node, (_, size_kib) in enumerate(points)
    ]
    tables = make_df(spark, schemas.EXPORT_LOG, log_rows), make_df(
        spark, schemas.OBJECT_LISTING, listing_rows
    )
    assert collect_sorted_rows(
        inventory.fit_size_regression(*tables, "b", "csv.gz")
    ) == [expected]


@pytest.fixture
def reports(spark):
    """Build hourly export attempts: three successes (100 ms plus 2 ms per record), then a failure."""

    def make_attempt(attempt_id: int, record_count: int) -> tuple:
        finished_on = NOW + dt.timedelta(hours=attempt_id)
        return (
            attempt_id,
            1,
            1,
            day("2023-11-01"),
            NOW,
            finished_on,
            record_count,
            2 * record_count,
            60,
            40,
        )

    return make_df(
        spark,
        schemas.EXPORT_ATTEMPTS,
        list(map(make_attempt, range(4), [10, 30, 100, -1])),
    )


def test_sample_hours_depends_on_seed_and_not_partitioning(spark):
    log_keys = [
        f"fetches2023-11-01-{hour:02d}-00-00-{suffix}"
        for hour in range(24)
        for suffix in "ab"
    ]
    lines_df = make_df(
        spark, schemas.ACCESS_LOG_LINES, [(log_key, 1, "") for log_key in log_keys]
    )

    def sample_log_keys(df, seed: str) -> list:
        return collect_sorted_rows(
            traffic.sample_hours(df, hours=3, logs_per_hour=1, seed=seed), "log_key"
        )

    sample = sample_log_keys(lines_df, "monday")
    assert [log_key[-1] for (log_key,) in sample] == ["a", "a", "a"]
    assert (
        sample_log_keys(lines_df.repartition(5), "monday")
        == sample
        != sample_log_keys(lines_df, "tuesday")
    )
