"""Dispatch events from a scheduler or an operator's command to the matching job."""

import datetime as dt
import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger import schemas
from airledger.functions import times
from airledger.jobs import dumps, export, ingest, locations, maintenance
from airledger.jobs.workspace import Workspace
from airledger.operators import attempts, ledger
from airledger.session import checkpoint, empty_dataframe
from airledger.settings import DEFAULT_BACKUP_BUCKET, DEFAULT_BATCH_LIMIT

logger = logging.getLogger(__name__)

# The arguments that each event method accepts.
METHOD_ARGS = {
    "export": {"day", "node", "limit", "with_abandoned", "run_id"},
    "export_outdated": {"day", "node", "limit"},
    "export_all": set(),
    "note_arrivals": {"day"},
    "ingest": set(),
    "publish_locations": set(),
    "move": {"day", "node", "limit"},
    "check": {"day", "node", "limit", "recheck"},
    "verify": set(),
    "dump": {"day"},
    "runs": set(),
    "ping": set(),
}

_MAX_RUNS_SHOWN = 10


def handle_event(
    workspace: Workspace,
    event: Mapping,
    batch_limit: int | None = DEFAULT_BATCH_LIMIT,
    backup_bucket: str = DEFAULT_BACKUP_BUCKET,
) -> DataFrame:
    """Handle an event like ``{"method": "check", "args": {"day": "2023-11-05", "limit": 100}}``.

    The method defaults to ``export``, and an unknown method is logged and ignored. Arguments that
    the method does not support raise ``ValueError``. A null or negative limit means no limit, and a
    missing one defaults to ``batch_limit``. Returns the rows that the job processed, usually
    location-days.
    """
    if not isinstance(event, Mapping):
        raise ValueError(f"an event is a JSON object, unlike {event!r}")
    method = event.get("method", "export")
    arguments = event.get("args") or {}
    if not isinstance(method, str) or method not in METHOD_ARGS:
        logger.warning("Ignoring an event with the unknown method %r", method)
        return empty_dataframe(workspace.spark, schemas.EXPORT_LOG)
    day = arguments.get("day")
    node = arguments.get("node")
    is_single_export = method == "export" and node is not None
    if unsupported_args := arguments.keys() - (
        {"day", "node"} if is_single_export else METHOD_ARGS[method]
    ):
        raise ValueError(
            f"{method} cannot use these arguments: {', '.join(sorted(unsupported_args))}"
        )
    if isinstance(day, str):
        day = dt.datetime.fromisoformat(day).date()
    limit = arguments.get("limit", batch_limit)
    if limit is not None and limit < 0:
        limit = None

    match method:
        case "ping":
            return _handle_ping(workspace)
        case "dump":
            return _handle_dump(workspace, _require_day(day, "dump"), backup_bucket)
        case "move":
            return _report_result_counts(
                maintenance.migrate(workspace, day, node, limit), "outcome"
            )
        case "check":
            recheck = arguments.get("recheck", False)
            return _report_result_counts(
                maintenance.audit(workspace, day, node, limit, recheck), "outcome"
            )
        case "verify":
            return _report_result_counts(
                checkpoint(maintenance.verify_contents(workspace)), "verdict"
            )
        case "export" if is_single_export:
            return _export_location_day(
                workspace, _require_day(day, "export with a node"), node
            )
        case "export":
            with_abandoned = arguments.get("with_abandoned", False)
            run_id = arguments.get("run_id")
            return export.export_pending(
                workspace, limit, with_abandoned, run_id, day
            ).rows
        case "note_arrivals":
            return _handle_arrivals(workspace, day)
        case "export_outdated":
            return export.export_outdated(workspace, limit, day, node).rows
        case "export_all":
            return export.export_all(workspace).rows
        case "ingest":
            return ingest.ingest_low_cost(workspace, workspace.tables["feed_lines"])
        case "publish_locations":
            locations.publish_locations(workspace)
            return workspace.tables["sensor_nodes"]
        case "runs":
            return _handle_runs(workspace)


def _require_day(day: dt.date | None, job_name: str) -> dt.date:
    if day is None:
        raise ValueError(f"{job_name} needs a day")
    return day


def _report_result_counts(files_df: DataFrame, result_column: str) -> DataFrame:
    counts = files_df.groupBy(result_column).count().orderBy(result_column).collect()
    logger.info(
        "Files: %s",
        ", ".join(f"{count} {result}" for result, count in counts) or "none",
    )
    return files_df


def _handle_ping(workspace: Workspace) -> DataFrame:
    log_df = workspace.log.read()
    total_count, exported_count = ledger.summarize_progress(log_df).first()
    logger.info(
        "%d of %d location-days are exported as of %s",
        exported_count or 0,
        total_count,
        workspace.now,
    )
    return log_df


def _handle_runs(workspace: Workspace) -> DataFrame:
    runs_df = attempts.run_summary(workspace.attempts.read())
    for run in runs_df.orderBy(F.desc("run_id")).take(_MAX_RUNS_SHOWN):
        logger.info("%s", run.asDict())
    return runs_df


def _handle_dump(workspace: Workspace, day: dt.date, bucket: str) -> DataFrame:
    readings_df = workspace.readings
    dumps.dump_readings(readings_df, workspace.archive.store, bucket, day)
    return readings_df.where(times.in_utc_day(F.col("datetime"), day))


def _handle_arrivals(workspace: Workspace, since: dt.date | None) -> DataFrame:
    readings_df = workspace.readings
    if since is not None:
        readings_df = readings_df.where(
            F.col("added_on") >= times.timestamp_literal(times.utc_midnight(since))
        )
    return export.note_arrivals(workspace, readings_df)


def _export_location_day(workspace: Workspace, day: dt.date, node: int) -> DataFrame:
    location_day_df = workspace.spark.range(1).select(
        F.lit(node).cast("bigint").alias("sensor_nodes_id"), F.lit(day).alias("day")
    )
    export.export_days(workspace, location_day_df)
    return location_day_df
