"""Queries on the readings and their sensors."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions import times
from airledger.jobs import dumps, hourly
from airledger.operators import quality, records, rollups, sensors, timeliness
from airledger.plans.sandbox import AS_OF, FOCUS_DAY
from airledger.session import new_temp_path
from airledger.sinks.reports import write_table
from airledger.sources.tables import Tables
from airledger.store import Store

LAST_REFRESH = dt.datetime(2023, 11, 6, tzinfo=dt.UTC)


def published_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every exportable reading in the published schema, with its local day."""
    tables = Tables(spark, data_dir)
    return records.build_published_records(
        tables["measurements"], sensors.get_exportable_sensors(tables)
    )


def export_view_day(
    spark: SparkSession,
    data_dir: str,
    day: dt.date = FOCUS_DAY,
    node: int | None = None,
) -> DataFrame:
    """Return one local day's records with country, provider and sensor name."""
    tables = Tables(spark, data_dir)
    exportable_sensors = sensors.get_exportable_sensors(tables)
    return records.build_export_view(
        tables["measurements"], exportable_sensors, day, node
    )


def sensor_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per sensor with its measurand, node and time zone, including invalid zones."""
    tables = Tables(spark, data_dir)
    return sensors.flatten_sensors(tables, tables["timezones"]).drop(
        "country", "provider"
    )


def timezones_by_offset(
    spark: SparkSession, data_dir: str, now: dt.datetime = AS_OF
) -> DataFrame:
    """Group time zones by current UTC offset, which determines when their days can be exported."""
    return sensors.group_timezones_by_offset(Tables(spark, data_dir)["timezones"], now)


def location_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values per node and UTC day, excluding sensors that have a stale version."""
    return rollups.utc_day_counts(Tables(spark, data_dir))


def unexportable_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the readings that the export drops, and summarize them per sensor."""
    dropped = quality.unexportable(Tables(spark, data_dir))
    return quality.summarise_unexportable(
        write_table(dropped, new_temp_path(spark, "quarantine"))
    )


def repeated_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate readings by sensor and timestamp. The export does not deduplicate them."""
    return quality.repeated_instants(Tables(spark, data_dir)["measurements"])


def hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of hourly statistics per sensor."""
    table = hourly.get_hourly_table(spark, new_temp_path(spark, "hourly"))
    return hourly.rebuild(table, Tables(spark, data_dir)["measurements"])


def hourly_rollup_refresh(
    spark: SparkSession, data_dir: str, built_on: dt.datetime = LAST_REFRESH
) -> DataFrame:
    """Build the hourly table as of ``built_on``, refresh it, and return the hours that changed."""
    readings = Tables(spark, data_dir)["measurements"]
    table = hourly.get_hourly_table(spark, new_temp_path(spark, "hourly"))
    before = hourly.rebuild(
        table, readings.where(F.col("added_on") <= times.timestamp_literal(built_on))
    )
    changed = hourly.refresh(table, readings, built_on)
    counts_before = before.select(
        *rollups.SENSOR_HOUR, F.col("readings").alias("readings_before")
    )
    return counts_before.join(changed, rollups.SENSOR_HOUR, "right").fillna(
        {"readings_before": 0}
    )


def local_day_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily statistics and hourly coverage per sensor, using the archive's local days."""
    tables = Tables(spark, data_dir)
    return rollups.local_daily(
        tables["measurements"], sensors.get_exportable_sensors(tables)
    )


def late_data_rewrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scheduled writes per file, with and without waiting for the local day to end."""
    tables = Tables(spark, data_dir)
    return timeliness.rewrite_counts(
        tables["measurements"], sensors.get_exportable_sensors(tables)
    )


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of each measurand's values."""
    return rollups.value_quantiles(Tables(spark, data_dir))


def approx_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival delay per provider, which shows how long published days keep changing."""
    return timeliness.arrival_delay_quantiles(Tables(spark, data_dir))


def dump_utc_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up every UTC day of raw readings and read the dumps back."""
    store = Store(new_temp_path(spark, "dumps"))
    dumps.dump_readings(Tables(spark, data_dir)["measurements"], store)
    return dumps.read_dumps(spark, store)
