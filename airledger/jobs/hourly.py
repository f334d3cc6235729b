"""Maintain the table of hourly statistics per sensor."""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions import times
from airledger.operators import pruning, rollups
from airledger.operators.joins import broadcast_if_small
from airledger.operators.rollups import SENSOR_HOUR
from airledger.sinks.keyed_table import KeyedTable


def get_hourly_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the hourly table stored in ``folder``."""
    return KeyedTable(
        spark, folder, rollups.HOURLY_SCHEMA, SENSOR_HOUR, time_key="hour_end"
    )


def rebuild(table: KeyedTable, readings: DataFrame) -> DataFrame:
    """Recompute all hours and return the stored table."""
    return table.replace(rollups.hourly(readings))


def rebuild_hour(
    table: KeyedTable, readings: DataFrame, hour_end: dt.datetime
) -> DataFrame:
    """Recompute the hour that ends at or contains ``hour_end``, and return its rows."""
    end = times.hour_end(times.timestamp_literal(hour_end))
    start = _subtract_hour(end)
    hourly_df = rollups.hourly(
        readings.where((F.col("datetime") > start) & (F.col("datetime") <= end))
    )
    stale_df = (
        table.read()
        .where(F.col("hour_end") == end)
        .join(hourly_df, SENSOR_HOUR, "left_anti")
    )
    return table.upsert(hourly_df, removed=stale_df)


def refresh(
    table: KeyedTable, readings: DataFrame, added_after: dt.datetime
) -> DataFrame:
    """Upsert the sensor-hours, however old, that received a reading after ``added_after``.

    Each is recomputed from all of its readings rather than incremented, so refreshes may
    overlap or be repeated. Returns the upserted rows.
    """
    new_readings_df = readings.where(
        F.col("added_on") > times.timestamp_literal(added_after)
    )
    affected_df = broadcast_if_small(
        rollups.hourly(new_readings_df).select(SENSOR_HOUR)
    )
    day_ranges = pruning.collect_day_ranges(
        affected_df, times.period_day(F.col("hour_end"))
    )
    pruning_filter = pruning.during(
        F.col("datetime"), day_ranges
    ) & pruning.build_id_filter("sensors_id", affected_df)
    return table.upsert(
        rollups.hourly(readings.where(pruning_filter)).join(
            affected_df, SENSOR_HOUR, "semi"
        )
    )


def _subtract_hour(timestamp: Column) -> Column:
    return F.timestamp_micros(F.unix_micros(timestamp) - times.MICROS_PER_HOUR)
