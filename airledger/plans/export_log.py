"""Queries on the export log and the export attempts reported by workers."""

import datetime as dt
import functools
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions import keys, metadata, times
from airledger.jobs import export
from airledger.operators import attempts, ledger, quality, records, sensors, timeliness
from airledger.operators.columns import with_columns_once
from airledger.plans.sandbox import AS_OF, sandbox
from airledger.schemas import LOCATION_DAY_KEY
from airledger.session import checkpoint
from airledger.settings import DEFAULT_BATCH_LIMIT, DEFAULT_BUCKET, DEFAULT_FORMAT
from airledger.sources.tables import Tables

logger = logging.getLogger(__name__)

TRAINED_UNTIL = dt.datetime(2023, 11, 1, tzinfo=dt.UTC)


def log_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the log from all readings, mark every day as not exported, and return the log."""
    return export.reset_log(sandbox(spark, data_dir)).select(
        *LOCATION_DAY_KEY,
        "records",
        "modified_on",
        "queued_on",
        "exported_on",
        "key",
        "version",
    )


def log_mark_modified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all readings' arrival times into the log and return it with each row's ``change``."""
    workspace = sandbox(spark, data_dir)
    before = workspace.log.read().select(
        *LOCATION_DAY_KEY, F.struct("modified_on").alias("before")
    )
    export.note_arrivals(workspace, workspace.tables["measurements"])
    change_type = (
        F.when(F.col("before").isNull(), "inserted")
        .when(F.col("before.modified_on").eqNullSafe(F.col("modified_on")), "unchanged")
        .otherwise("updated")
    )
    joined = workspace.log.read().join(before, LOCATION_DAY_KEY, "left")
    return joined.select(
        *LOCATION_DAY_KEY,
        "modified_on",
        "records",
        "exported_on",
        change_type.alias("change"),
    )


def pending_location_days(
    spark: SparkSession, data_dir: str, now: dt.datetime = AS_OF
) -> DataFrame:
    """Return modified, unclaimed location-days that have ended in their local time zone."""
    tables = Tables(spark, data_dir)
    reason = F.when(F.col("exported_on").isNull(), "never_exported").otherwise(
        "changed"
    )
    pending = ledger.pending(
        tables["export_logs"], sensors.get_node_timezones(tables), now
    )
    return pending.select(
        *LOCATION_DAY_KEY, "day_end", "modified_on", reason.alias("reason")
    )


def claim_export_batch(
    spark: SparkSession,
    data_dir: str,
    claims: int = 2,
    limit: int = DEFAULT_BATCH_LIMIT,
) -> DataFrame:
    """Claim successive batches and return each claimed location-day with its batch number."""
    workspace = sandbox(spark, data_dir)
    before = workspace.log.read().withColumnRenamed("queued_on", "previous_queued_on")
    batches = [
        export.claim(workspace, limit).select(
            *LOCATION_DAY_KEY, "queued_on", F.lit(n).alias("claim")
        )
        for n in range(1, claims + 1)
    ]
    claimed = functools.reduce(DataFrame.union, batches).join(before, LOCATION_DAY_KEY)
    return claimed.select(*LOCATION_DAY_KEY, "claim", "previous_queued_on", "queued_on")


def abandoned_location_days(
    spark: SparkSession, data_dir: str, now: dt.datetime = AS_OF
) -> DataFrame:
    """Return the location-days that a run claimed but never finished."""
    waiting_seconds = times.seconds_between(
        F.col("queued_on"), times.timestamp_literal(now)
    )
    abandoned = Tables(spark, data_dir)["export_logs"].where(ledger.is_abandoned(now))
    return abandoned.select(
        *LOCATION_DAY_KEY,
        "queued_on",
        "exported_on",
        waiting_seconds.alias("waiting_seconds"),
    )


def outdated_location_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location-days due for re-export because their format version is outdated."""
    outdated = Tables(spark, data_dir)["export_logs"].where(ledger.is_outdated())
    return outdated.select(*LOCATION_DAY_KEY, "version", "records", "exported_on")


def move_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the object copies a migration would attempt, based only on the log."""
    tables = Tables(spark, data_dir)
    candidates = ledger.select_move_candidates(
        tables["export_logs"], tables["sensor_nodes"]
    )
    moves = ledger.plan_moves(candidates, DEFAULT_BUCKET, DEFAULT_FORMAT)
    return moves.select(*LOCATION_DAY_KEY, "from_bucket", "from_key", "to_key")


def check_candidates(
    spark: SparkSession, data_dir: str, now: dt.datetime = AS_OF
) -> DataFrame:
    """Return the objects due for an audit and when each was last checked."""
    candidates = ledger.select_audit_candidates(
        Tables(spark, data_dir)["export_logs"], now
    )
    bucket, key = keys.resolve_bucket_and_key(
        F.col("key"), DEFAULT_BUCKET, DEFAULT_FORMAT
    )
    return candidates.select(
        *LOCATION_DAY_KEY, bucket.alias("bucket"), key.alias("object_key"), "checked_on"
    )


def local_day_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged location-day's start and end timestamps, accounting for DST changes."""
    tables = Tables(spark, data_dir)
    days = ledger.with_day_bounds(
        tables["export_logs"], sensors.get_node_timezones(tables)
    )
    seconds = times.seconds_between(F.col("day_start"), F.col("day_end"))
    return days.select(
        *LOCATION_DAY_KEY, "tz", "day_start", "day_end", seconds.alias("seconds")
    )


def log_metadata_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the log's JSON metadata into typed columns."""
    return ledger.decode_metadata(Tables(spark, data_dir)["export_logs"])


def export_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and exported location-days in the log as a health check."""
    return ledger.summarize_progress(Tables(spark, data_dir)["export_logs"])


def move_backlog_plan(spark: SparkSession, data_dir: str, days: int = 10) -> DataFrame:
    """Plan one migration batch per day for the days with the most files in the country layout."""
    log = Tables(spark, data_dir)["export_logs"]
    return ledger.plan_backlog_batches(
        ledger.select_move_backlog(log, ledger.effective_key()), days
    )


def check_backlog_plan(
    spark: SparkSession, data_dir: str, days: int = 10, now: dt.datetime = AS_OF
) -> DataFrame:
    """Plan one audit batch per day for the days with the most files due for an audit."""
    log = Tables(spark, data_dir)["export_logs"]
    return ledger.plan_backlog_batches(ledger.select_audit_candidates(log, now), days)


def reconcile_log_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return location-days missing from the log or published with a mismatched record count."""
    tables = Tables(spark, data_dir)
    activity = records.aggregate_day_activity(
        tables["measurements"], sensors.get_exportable_sensors(tables)
    )
    return quality.count_mismatches(tables["export_logs"], activity)


def archive_day_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges missing from each location's published series."""
    return quality.published_gaps(Tables(spark, data_dir)["export_logs"])


def export_lag_by_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-provider quantiles of the lag from a local day's end to its latest export."""
    tables = Tables(spark, data_dir)
    return timeliness.export_lag_quantiles(
        tables["export_logs"], sensors.get_node_timezones(tables)
    )


def log_apply_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge successful and failed export attempts into the log in order, and return the log."""
    workspace = sandbox(spark, data_dir)
    export.record_attempts(workspace, workspace.tables["export_attempts"])
    log = workspace.log.read()
    metadata_keys = F.sort_array(F.array_distinct(F.json_object_keys("metadata")))
    metadata_names = F.when(F.col("noted").isNull(), "").otherwise(
        F.array_join(metadata_keys, ",")
    )
    return with_columns_once(
        log, noted=metadata.members("metadata", "msec", "message")
    ).select(
        *LOCATION_DAY_KEY,
        *("exported_on", "records", "key", "version", "has_error", "noted.*"),
        metadata_names.alias("metadata_names"),
    )


def export_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each run's success count, share of time per phase, and time per exported day."""
    return attempts.run_summary(Tables(spark, data_dir)["export_attempts"])


def export_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed exports and unresolved location-days per error message."""
    return attempts.error_summary(Tables(spark, data_dir)["export_attempts"])


def export_time_model(
    spark: SparkSession, data_dir: str, trained_until: dt.datetime = TRAINED_UNTIL
) -> DataFrame:
    """Predict held-out export durations from record counts, and log the MAE and batch capacity."""
    export_attempts = Tables(spark, data_dir)["export_attempts"]
    predictions = checkpoint(attempts.predict_held_out(export_attempts, trained_until))
    mae_ms, capacity = attempts.batch_sizing(predictions, ledger.CLAIM_LEASE).first()
    logger.info(
        "Mean absolute error %s ms; %s location-days fit into one run", mae_ms, capacity
    )
    return predictions
