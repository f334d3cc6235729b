"""Incrementally update aggregate tables from streams."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger import schemas
from airledger.jobs.hourly import get_hourly_table
from airledger.operators import attempts, feed_readings, records, rollups, traffic
from airledger.operators.joins import broadcast_if_small
from airledger.schemas import LOCATION_DAY_KEY
from airledger.session import checkpoint
from airledger.sinks.keyed_table import KeyedTable
from airledger.sources import access_logs
from airledger.streaming import batches
from airledger.streaming.batches import LiveTable

_LATEST_READING_SCHEMA = (
    "location string, parameter string, unit string, datetime timestamp, value double, "
    "readings bigint"
)
_DAY_STATUS_SCHEMA = (
    "sensor_nodes_id bigint, day date, attempts bigint, exported_on timestamp, records bigint, "
    "failures_since bigint, message string"
)


def start_hourly_rollup(
    readings: DataFrame, folder: str, interval: str | None = None
) -> LiveTable:
    """Maintain hourly statistics per sensor. Late readings update their hour regardless of age."""
    table = get_hourly_table(readings.sparkSession, folder)
    return _start_incremental_aggregation(
        readings, table, rollups.hourly, rollups.combine_hourly, interval
    )


def start_changed_days(
    readings: DataFrame, sensors: DataFrame, folder: str, interval: str | None = None
) -> LiveTable:
    """Maintain the last-modified time and reading count for each location-day."""

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        return records.aggregate_day_activity(batch_df, sensors)

    def merge_partials(partials_df: DataFrame) -> DataFrame:
        return partials_df.groupBy(LOCATION_DAY_KEY).agg(
            F.max("modified_on").alias("modified_on"),
            F.sum("readings").alias("readings"),
        )

    schema = "sensor_nodes_id bigint, day date, modified_on timestamp, readings bigint"
    table = KeyedTable(
        readings.sparkSession, folder, schema, LOCATION_DAY_KEY, time_key="day"
    )
    return _start_incremental_aggregation(
        readings, table, aggregate_batch, merge_partials, interval
    )


def start_access_traffic(
    lines: DataFrame, folder: str, interval: str | None = None
) -> LiveTable:
    """Maintain request, error and byte counts per hour and method.

    There are only a few rows per hour regardless of traffic, so Spark's state store holds the
    totals and each micro-batch upserts those that changed. Replayed batches are not skipped: Spark
    must recompute them to rebuild its state, and they produce the same totals.
    """
    totals_df = traffic.hourly_traffic(access_logs.parse_requests(lines))
    keys = ["hour_start", "method"]
    table = KeyedTable(
        lines.sparkSession, folder, totals_df.schema, keys, time_key="hour_start"
    )
    return batches.start(
        totals_df, table, lambda batch_df, _: table.upsert(batch_df), interval
    )


def start_latest_realtime(
    lines: DataFrame, folder: str, interval: str | None = None
) -> LiveTable:
    """Maintain the latest JSON feed reading per location, parameter and unit.

    Invalid lines are quarantined in the keyed table ``<folder>/quarantine``.
    """
    spark = lines.sparkSession
    table = KeyedTable(spark, folder, _LATEST_READING_SCHEMA, feed_readings.SERIES_KEY)
    quarantine = get_quarantine_table(table)

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        validated_df = checkpoint(feed_readings.validate_json_readings(batch_df))
        quarantine.upsert(
            feed_readings.select_invalid(validated_df).distinct(), batch_label
        )
        readings_df = feed_readings.select_valid(validated_df).withColumn(
            "readings", F.lit(1)
        )
        latest_df = feed_readings.latest_per_series(readings_df)
        batches.accumulate(
            table, latest_df, feed_readings.latest_per_series, batch_label
        )

    return batches.start(lines, table, process_batch, interval)


def get_quarantine_table(table: KeyedTable) -> KeyedTable:
    """Return the table of unique lines ``start_latest_realtime`` rejected, with path and reason."""
    schema = "path string, line string, reason string"
    return KeyedTable(
        table.spark, f"{table.folder.uri}/quarantine", schema, ["path", "line"]
    )


def start_attempt_status(
    reports: DataFrame, folder: str, interval: str | None = None
) -> LiveTable:
    """Maintain export status per location-day, handling duplicate and out-of-order reports.

    A late success changes which failures follow the last success, so a running total won't work.
    Instead, reports are upserted by ID and the days affected by each batch are recomputed.
    """
    spark = reports.sparkSession
    table = KeyedTable(
        spark, folder, _DAY_STATUS_SCHEMA, LOCATION_DAY_KEY, time_key="day"
    )
    keys = [*LOCATION_DAY_KEY, "attempt_id"]
    history = KeyedTable(
        spark, f"{folder}/reports", schemas.EXPORT_ATTEMPTS, keys, time_key="day"
    )

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        upserted_df = history.upsert(batch_df.distinct(), batch_label)
        affected_df = history.read(
            only=broadcast_if_small(upserted_df.select(LOCATION_DAY_KEY).distinct())
        )
        table.upsert(attempts.day_status(checkpoint(affected_df)), batch_label)

    return batches.start(reports, table, process_batch, interval)


def _start_incremental_aggregation(
    stream: DataFrame,
    table: KeyedTable,
    aggregate_batch: Callable[[DataFrame], DataFrame],
    merge_partials: Callable[[DataFrame], DataFrame],
    interval: str | None,
) -> LiveTable:
    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        batches.accumulate(
            table, aggregate_batch(batch_df), merge_partials, batch_label
        )

    return batches.start(stream, table, process_batch, interval)
