"""Test local dates, day boundaries and timestamp formatting against Python's zoneinfo."""

import datetime as dt
import zoneinfo

import pytest
from pyspark.sql import functions as F

from airledger import schemas
from airledger.functions import times
from airledger.operators import records
from tests.builders import day, make_df, collect_sorted_rows, utc

TIME_ZONES = [
    "America/Havana",
    "America/Asuncion",
    "America/St_Johns",
    "Australia/Lord_Howe",
    "Africa/Casablanca",
    "Asia/Kathmandu",
    "Pacific/Kiritimati",
    "Pacific/Pago_Pago",
    "UTC",
]


def test_local_time_matches_zoneinfo_for_every_half_hour_of_year(spark):
    timestamps = [
        utc("2023-01-01") + dt.timedelta(minutes=30 * n) for n in range(365 * 48)
    ]
    timestamps += [utc("1995-06-01 00:00:00.5"), utc("2023-11-05 04:00:00.000001")]
    readings = [
        (sensor_id, ts) for sensor_id in range(len(TIME_ZONES)) for ts in timestamps
    ]
    sensors = [
        (sensor_id, sensor_id, zone) for sensor_id, zone in enumerate(TIME_ZONES)
    ]
    localized_df = records.place(
        make_df(spark, schemas.MEASUREMENTS, readings),
        make_df(spark, "sensors_id bigint, sensor_nodes_id bigint, tz string", sensors),
    )
    offset = times.utc_offset(F.col("datetime"), F.col("tz"), F.col("steady_offset"))
    result_df = localized_df.select(
        "tz", "datetime", "day", times.local_text(F.col("datetime"), offset)
    )
    actual_rows = collect_sorted_rows(result_df.toDF("tz", "datetime", "day", "text"))
    assert len(actual_rows) == len(readings)
    for zone_name, ts, local_day, formatted_ts in actual_rows:
        zone = zoneinfo.ZoneInfo(zone_name)
        assert local_day == (ts - dt.timedelta(microseconds=1)).astimezone(zone).date()
        assert formatted_ts == ts.astimezone(zone).isoformat(timespec="seconds")

    start, end = records.day_bounds()
    expected_bounds = times.day_start(F.col("day"), F.col("tz")), times.day_end(
        F.col("day"), F.col("tz")
    )
    assert localized_df.where(
        (start != expected_bounds[0]) | (end != expected_bounds[1])
    ).isEmpty()


@pytest.mark.parametrize(
    ("zone", "date", "start", "hours"),
    [
        ("America/Los_Angeles", "2023-03-12", "2023-03-12 08:00", 23),
        ("America/Los_Angeles", "2023-11-05", "2023-11-05 07:00", 25),
        ("America/Havana", "2023-11-05", "2023-11-05 04:00", 25),
        ("America/Asuncion", "2023-10-01", "2023-10-01 04:00", 23),
        ("Australia/Lord_Howe", "2023-10-01", "2023-09-30 13:30", 23.5),
        ("Pacific/Apia", "2011-12-30", "2011-12-30 10:00", 0),
    ],
)
def test_day_bounds_across_utc_offset_transitions(spark, zone, date, start, hours):
    args = F.lit(day(date)), F.lit(zone)
    bounds_df = spark.range(1).select(times.day_start(*args), times.day_end(*args))
    expected = (utc(start), utc(start) + dt.timedelta(hours=hours))
    assert collect_sorted_rows(bounds_df.toDF("start", "end")) == [expected]


@pytest.mark.parametrize(
    ("taken", "period_day", "hour_end"),
    [
        ("2024-01-02 00:00:00", "2024-01-01", "2024-01-02 00:00"),
        ("2024-01-02 00:00:00.000001", "2024-01-02", "2024-01-02 01:00"),
        ("1969-12-31 00:00:00", "1969-12-30", "1969-12-31 00:00"),
        ("1969-12-31 22:30:00", "1969-12-31", "1969-12-31 23:00"),
    ],
)
def test_period_end_is_inclusive(spark, taken, period_day, hour_end):
    timestamp_col = times.timestamp_literal(utc(taken).replace(tzinfo=None))
    result_df = spark.range(1).select(
        times.period_day(timestamp_col), times.hour_end(timestamp_col)
    )
    assert collect_sorted_rows(result_df.toDF("day", "hour")) == [
        (day(period_day), utc(hour_end))
    ]


def test_is_iana_zone_accepts_only_exact_names(spark):
    zone_names = [
        "UTC",
        "Asia/Tehran",
        "utc",
        "PST",
        "+01:00",
        "posix/UTC",
        "UTC,Zulu",
        "",
        None,
    ]
    zones_df = make_df(
        spark, "tzid string", [(name,) for name in [*zone_names, "localtime"]]
    )
    assert collect_sorted_rows(zones_df.where(times.is_iana_zone("tzid"))) == [
        ("Asia/Tehran",),
        ("UTC",),
    ]


def test_format_utc_timestamp_keeps_microseconds_without_trailing_zeros(spark):
    timestamp_strings = [
        "0001-01-01T00:00:00+00:00",
        "1969-12-31T23:59:59.999999+00:00",
        "2023-10-01T03:30:00.00001+00:00",
        "2023-10-01T03:30:10.25+00:00",
        "9999-12-31T23:59:50+00:00",
    ]
    input_df = make_df(
        spark, "text string", [(text,) for text in [None, *timestamp_strings]]
    )
    formatted_df = input_df.withColumn(
        "text", times.format_utc_timestamp(F.col("text").cast("timestamp"))
    )
    assert collect_sorted_rows(formatted_df) == collect_sorted_rows(input_df)
