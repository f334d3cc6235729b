"""Queries on the raw lines of the older feeds."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from airledger.jobs import feed_loads, ingest
from airledger.operators import feed_readings, records
from airledger.plans.sandbox import AS_OF, sandbox
from airledger.schemas import LOCATION_DAY_KEY, MEASUREMENT_KEY
from airledger.session import checkpoint, new_temp_path
from airledger.sinks.reports import write_csv_report, write_table
from airledger.sources import feeds
from airledger.sources.tables import Tables


def feeds_to_common_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the JSON and legacy feeds into one typed, deduplicated table."""
    output_dir = new_temp_path(spark, "feeds")
    lines = _load_feed_lines(spark, data_dir)
    return feed_loads.load_common_table(
        lines, f"{output_dir}/readings", f"{output_dir}/quarantine"
    )


def realtime_attribution_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings, locations and countries per attributed source in the JSON feeds."""
    lines = feeds.repartition_feed_lines(
        _load_feed_lines(spark, data_dir), *feed_readings.JSON_FEEDS
    )
    return feed_readings.attribution_counts(feeds.records(lines, feeds.REALTIME))


def lcs_hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid lines of the low-cost sensor feed and aggregate valid readings by hour."""
    validated = checkpoint(
        feed_readings.validate_low_cost_readings(_load_feed_lines(spark, data_dir))
    )
    write_table(
        feed_readings.select_invalid(validated), new_temp_path(spark, "quarantine")
    )
    return feed_readings.hourly_stats_by_location(feed_readings.select_valid(validated))


def ingest_lcs_feed(
    spark: SparkSession, data_dir: str, now: dt.datetime = AS_OF
) -> DataFrame:
    """Ingest new low-cost feed readings and return each with the log row it marked for export."""
    workspace = sandbox(spark, data_dir, now)
    inserted = ingest.ingest_low_cost(workspace, workspace.tables["feed_lines"]).drop(
        "lat", "lon"
    )
    joined = records.place(inserted, workspace.sensors).join(
        workspace.log.read(), LOCATION_DAY_KEY
    )
    log_entries = joined.select(*MEASUREMENT_KEY, *LOCATION_DAY_KEY, "modified_on")
    return inserted.join(log_entries, MEASUREMENT_KEY, "left")


def legacy_location_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each location's value range in the legacy feed."""
    return _write_report(
        feed_readings.legacy_location_stats(_load_legacy_records(spark, data_dir))
    )


def legacy_preview(spark: SparkSession, data_dir: str, rows: int = 100) -> DataFrame:
    """Write and return up to ``rows`` records from the legacy feed."""
    return _write_report(_load_legacy_records(spark, data_dir).drop("path").limit(rows))


def _load_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir)["feed_lines"]


def _load_legacy_records(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = feeds.filter_feed_lines(_load_feed_lines(spark, data_dir), feeds.LEGACY)
    return feeds.records(lines, feeds.LEGACY)


def _write_report(df: DataFrame) -> DataFrame:
    checkpointed = checkpoint(df)
    write_csv_report(checkpointed, new_temp_path(df.sparkSession, "report"))
    return checkpointed
