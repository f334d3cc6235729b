"""Select the location-days that need processing and apply state transitions to the export log.

All functions are pure transformations. ``timezones`` is the output of
``operators.sensors.get_node_timezones`` and ``activity`` is the output of
``operators.records.aggregate_day_activity``.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.functions import json_members, keys, metadata, times
from airledger.operators.columns import update_where, with_columns_once
from airledger.schemas import FORMAT_VERSION, LOCATION_DAY_KEY

# Upper bound on a run's duration, so an older claim is stale and will never complete.
CLAIM_LEASE = dt.timedelta(minutes=15)

# Extra batch capacity for files added to the backlog between planning and execution.
BATCH_HEADROOM = 1000


def is_published() -> Column:
    """Check whether the day was exported with at least one record."""
    return F.col("exported_on").isNotNull() & (F.col("records") > 0)


def is_outdated() -> Column:
    """Check whether the day was last exported in an older file format version."""
    return F.col("exported_on").isNotNull() & (F.zeroifnull("version") < FORMAT_VERSION)


def is_abandoned(now: dt.datetime) -> Column:
    """Check whether the day was claimed and the lease expired before an export was logged."""
    queued_on = F.col("queued_on")
    lease_expired = queued_on < times.timestamp_literal(now - CLAIM_LEASE)
    return lease_expired & _is_null_or_before("exported_on", queued_on)


def has_unclaimed_change() -> Column:
    """Check whether the day has been neither exported nor claimed since it was last modified."""
    modified_on = F.col("modified_on")
    return _is_null_or_before("exported_on", modified_on) & _is_null_or_before(
        "queued_on", modified_on
    )


def effective_key() -> Column:
    """Return the file's object key, falling back to the metadata for legacy rows."""
    return F.coalesce("key", metadata.get_member_text("metadata", "Key"))


def filter_by_day_and_node(
    log: DataFrame, day: dt.date | None = None, node: int | None = None
) -> DataFrame:
    """Filter the log by ``day`` and ``node``, skipping either filter if it is ``None``."""
    if day is not None:
        log = log.where(F.col("day") == day)
    return log if node is None else log.where(F.col("sensor_nodes_id") == node)


def with_day_bounds(days: DataFrame, timezones: DataFrame) -> DataFrame:
    """Join ``timezones`` and add ``day_start`` and ``day_end``, dropping days with no time zone."""
    day, tz = F.col("day"), F.col("tz")
    bounds = {"day_start": times.day_start(day, tz), "day_end": times.day_end(day, tz)}
    return days.join(timezones, "sensor_nodes_id").withColumns(bounds)


def filter_ended_days(
    days: DataFrame, timezones: DataFrame, now: dt.datetime
) -> DataFrame:
    """Keep rows whose day has ended in the node's time zone, and add ``day_end``."""
    with_day_end = with_day_bounds(days, timezones).select(*days.columns, "day_end")
    return with_day_end.where(F.col("day_end") <= times.timestamp_literal(now))


def pending(log: DataFrame, timezones: DataFrame, now: dt.datetime) -> DataFrame:
    """Return log rows with an unclaimed change whose day has ended, with ``day_end`` added."""
    return filter_ended_days(log.where(has_unclaimed_change()), timezones, now)


def select_pending_or_abandoned(
    log: DataFrame, timezones: DataFrame, now: dt.datetime
) -> DataFrame:
    """Return ``pending`` or ``abandoned`` rows with a ``reason``; ``pending`` takes precedence."""
    has_ended = times.day_end(F.col("day"), F.col("tz")) <= times.timestamp_literal(now)
    reason = F.when(has_unclaimed_change() & has_ended, "pending").when(
        is_abandoned(now), "abandoned"
    )
    return (
        log.where(has_unclaimed_change() | is_abandoned(now))
        .join(timezones, "sensor_nodes_id", "left")
        .select(*log.columns, reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def select_move_backlog(log: DataFrame, key: Column) -> DataFrame:
    """Return published rows with a ``key`` in the country layout and no recorded error."""
    no_error = metadata.get_member_text("metadata", "error").isNull()
    return log.where(is_published() & keys.is_country_layout(key) & no_error)


def select_move_candidates(
    log: DataFrame,
    nodes: DataFrame,
    day: dt.date | None = None,
    node: int | None = None,
) -> DataFrame:
    """Return backlog rows eligible for migration: those with a logged key and an existing node."""
    backlog = select_move_backlog(filter_by_day_and_node(log, day, node), F.col("key"))
    return backlog.join(nodes, "sensor_nodes_id", "left_semi")


def with_source_object(log: DataFrame, bucket: str, extension: str) -> DataFrame:
    """Add ``from_bucket`` and ``from_key`` for the object that each log row references."""
    from_bucket, from_key = keys.resolve_bucket_and_key(F.col("key"), bucket, extension)
    return log.withColumns({"from_bucket": from_bucket, "from_key": from_key})


def plan_moves(log: DataFrame, bucket: str, extension: str) -> DataFrame:
    """Return log rows that have a file, with its source and its target in the current layout."""
    to_key = keys.daily_key_column(F.col("sensor_nodes_id"), F.col("day"), extension)
    with_files = log.where(F.col("key").isNotNull() & (F.col("records") > 0))
    target_columns = {"to_bucket": F.lit(bucket), "to_key": to_key}
    return with_source_object(with_files, bucket, extension).withColumns(target_columns)


def select_audit_candidates(
    log: DataFrame,
    now: dt.datetime,
    day: dt.date | None = None,
    node: int | None = None,
    recheck: bool = False,
) -> DataFrame:
    """Return published rows with no error that have not been checked since 00:00 UTC yesterday.

    Passing ``node`` or setting ``recheck`` also includes failed and recently checked rows.
    """
    published = filter_by_day_and_node(log, day, node).where(
        is_published() & F.col("key").isNotNull()
    )
    if recheck or node is not None:
        return published
    yesterday = F.date_sub(times.utc_date(times.timestamp_literal(now)), 1)
    is_due = _is_null_or_before("checked_on", times.day_start(yesterday, F.lit("UTC")))
    return published.where(is_due & ~F.col("has_error").eqNullSafe(True))


def take_oldest(df: DataFrame, limit: int | None) -> DataFrame:
    """Return the first ``limit`` rows ordered by day and node, or all rows if it is ``None``."""
    return df if limit is None else df.orderBy("day", "sensor_nodes_id").limit(limit)


def plan_backlog_batches(
    backlog: DataFrame, max_days: int = 10, min_files: int = 1
) -> DataFrame:
    """Return the top ``max_days`` days by backlog size, each with a cumulative batch limit."""
    sort_order = [F.desc("files"), "day"]
    daily_counts = backlog.groupBy("day").agg(F.count("*").alias("files"))
    top_days = (
        daily_counts.where(F.col("files") >= min_files)
        .orderBy(*sort_order)
        .limit(max_days)
    )
    running_window = Window.orderBy(*sort_order).rowsBetween(
        Window.unboundedPreceding, 0
    )
    return top_days.select(
        "day",
        F.row_number().over(running_window).alias("position"),
        "files",
        F.sum("files").over(running_window).alias("running_files"),
    ).withColumn("batch_limit", F.col("running_files") + BATCH_HEADROOM)


def summarize_progress(log: DataFrame) -> DataFrame:
    """Count ``total`` and ``exported`` days in one row. ``exported`` is null for an empty log."""
    exported_flag = F.col("exported_on").isNotNull().cast("int")
    return log.agg(F.count("*").alias("total"), F.sum(exported_flag).alias("exported"))


def decode_metadata(log: DataFrame) -> DataFrame:
    """Extract the ``metadata`` fields as typed columns, parsing each row's JSON once."""
    field_names = ("msec", "error", "message", "at", "moved_on", "moved_from", "Key")
    parsed = with_columns_once(
        log, members=F.expr(json_members.document("metadata", *field_names))
    )

    def get_text(name: str) -> Column:
        return F.expr(json_members.as_json(f"members.`{name}`"))

    msec = F.expr(json_members.as_number("members.msec", "decimal(38,18)"))
    return parsed.select(
        *LOCATION_DAY_KEY,
        F.when(msec % 1 == 0, msec.try_cast("bigint")).alias("msec"),
        get_text("error").alias("error"),
        get_text("message").alias("message"),
        times.parse_with_offset(get_text("at")).alias("error_at"),
        times.parse_with_offset(get_text("moved_on")).alias("moved_on"),
        get_text("moved_from").alias("moved_from"),
        F.coalesce("key", get_text("Key")).alias("effective_key"),
    )


def reset_log(log: DataFrame, activity: DataFrame) -> DataFrame:
    """Upsert every day with readings, then clear ``queued_on`` and ``exported_on`` on all rows."""
    null_timestamp = F.lit(None).cast("timestamp")
    merged = log.join(
        activity.withColumnRenamed("modified_on", "arrived_on"),
        LOCATION_DAY_KEY,
        "full",
    )
    return merged.withColumns(
        {
            "records": F.coalesce("readings", "records"),
            "modified_on": F.coalesce("arrived_on", "modified_on"),
            "queued_on": null_timestamp,
            "exported_on": null_timestamp,
        }
    ).select(log.columns)


def mark_modified(log: DataFrame, activity: DataFrame) -> DataFrame:
    """Return the log rows to upsert for the days in ``activity``, with ``modified_on`` advanced.

    ``change`` is ``inserted``, ``updated`` or ``unchanged``. ``modified_on`` never decreases, so
    batches are idempotent and can be applied in any order.
    """
    arrivals = activity.select(
        *LOCATION_DAY_KEY, F.col("modified_on").alias("arrived_on")
    )
    merged = arrivals.join(
        log.withColumn("logged", F.lit(True)), LOCATION_DAY_KEY, "left"
    )
    change_type = (
        F.when(F.col("logged").isNull(), "inserted")
        .when(_is_null_or_before("modified_on", F.col("arrived_on")), "updated")
        .otherwise("unchanged")
    )
    updates = {
        "change": change_type,
        "modified_on": F.greatest("modified_on", "arrived_on"),
    }
    return merged.withColumns(updates).select(*log.columns, "change")


def mark_queued(log: DataFrame, now: dt.datetime) -> DataFrame:
    """Claim the rows by setting ``queued_on``, so other runs no longer see them as pending."""
    return log.withColumn("queued_on", times.timestamp_literal(now))


def mark_exported(
    log: DataFrame,
    condition: Column,
    exported_on: Column,
    record_count: Column,
    uri: Column,
    msec: Column,
) -> DataFrame:
    """Record a successful export and clear previous errors. Empty days get a null key."""
    return update_where(
        log,
        condition,
        exported_on=exported_on,
        records=record_count,
        key=F.when(record_count > 0, uri),
        version=FORMAT_VERSION,
        has_error=False,
        metadata=metadata.build(msec=msec),
    )


def mark_failed(
    log: DataFrame, condition: Column, failed_on: Column, message: Column
) -> DataFrame:
    """Record a failed export or audit, preserving the details of the last successful export."""
    error_metadata = metadata.with_error("metadata", message, failed_on)
    return update_where(log, condition, has_error=True, metadata=error_metadata)


def mark_moved(
    log: DataFrame, moved_on: Column, uri: Column, error: Column
) -> DataFrame:
    """Record a move. Rows with an ``error`` keep their key; the logged error prevents retries."""
    move_metadata = metadata.build(
        moved_on=times.format_utc_timestamp(moved_on), moved_from=F.col("key")
    )
    moved = update_where(
        log, error.isNull(), key=uri, checked_on=moved_on, metadata=move_metadata
    )
    error_metadata = metadata.with_error("metadata", error, moved_on)
    return update_where(moved, error.isNotNull(), metadata=error_metadata)


def mark_audited(log: DataFrame, checked_on: Column, error: Column) -> DataFrame:
    """Record an audit, marking rows with an ``error`` as failed."""
    checked = log.withColumns({"checked_on": checked_on, "has_error": F.lit(False)})
    return mark_failed(checked, error.isNotNull(), checked_on, error)


def _is_null_or_before(column_name: str, cutoff: Column) -> Column:
    return F.col(column_name).isNull() | (F.col(column_name) < cutoff)
