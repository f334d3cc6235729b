"""Migrate files to the current layout and audit them: plan, execute, then record the results.

A listing is always slightly stale, so the object store is the source of truth for every file, and
the jobs also work without a listing. Only a ``listing_only`` workspace relies on the listing alone.
"""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.functions import grants, keys, times
from airledger.jobs import objects
from airledger.jobs.objects import SOURCE_COLUMNS, TARGET_COLUMNS
from airledger.jobs.workspace import Workspace
from airledger.operators import inventory, ledger, quality, records
from airledger.operators.columns import update_where
from airledger.schemas import LOCATION_DAY_KEY, OBJECT
from airledger.session import checkpoint
from airledger.sources.archive import read_files
from airledger.tasks import NO_SUCH_KEY


def migrate(
    workspace: Workspace,
    day: dt.date | None = None,
    node: int | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Copy logged files from the country layout to the current one. The originals are kept.

    Returns one row per location-day with its source and target, the log's resulting ``key``, and an
    ``outcome``: ``copied``, ``present`` if only the target exists, ``missing`` or ``failed``.
    """
    nodes_df = workspace.tables["sensor_nodes"]
    candidates_df = ledger.select_move_candidates(
        workspace.log.read(), nodes_df, day, node
    )
    return _move_objects(workspace, ledger.take_oldest(candidates_df, limit))


def migrate_listed(workspace: Workspace) -> DataFrame:
    """Migrate each distinct location-day that has files listed under the country prefix.

    Returns each listed object's ``key``, its parsed location-day, and an ``outcome``: ``moved``,
    ``missing``, ``failed``, ``skipped`` if the log has nothing to move, or ``unparsed``.
    """
    archive = workspace.archive
    listing_df = workspace.listing
    legacy_df = inventory.filter_by_prefix(
        listing_df, archive.bucket, f"{archive.daily_prefix}country="
    )
    parsed_df = inventory.with_location_day_from_key(legacy_df.select("key"))
    candidates_df = ledger.select_move_candidates(
        workspace.log.read(), workspace.tables["sensor_nodes"]
    )
    listed_days_df = parsed_df.select(LOCATION_DAY_KEY).distinct()
    moves_df = _move_objects(
        workspace,
        candidates_df.join(
            _with_merge_join_hint(listed_days_df), LOCATION_DAY_KEY, "left_semi"
        ),
    )
    outcome = (
        F.when(F.col("day").isNull(), "unparsed")
        .when(F.col("outcome").isNull(), "skipped")
        .when(F.col("outcome").isin("copied", "present"), "moved")
        .otherwise(F.col("outcome"))
    )
    outcomes_df = _with_merge_join_hint(moves_df.select(*LOCATION_DAY_KEY, "outcome"))
    return parsed_df.join(outcomes_df, LOCATION_DAY_KEY, "left").select(
        "key", *LOCATION_DAY_KEY, outcome.alias("outcome")
    )


def audit(
    workspace: Workspace,
    day: dt.date | None = None,
    node: int | None = None,
    limit: int | None = None,
    recheck: bool = False,
) -> DataFrame:
    """Check that logged files exist and are public; repair private ones and flag missing ones.

    Failed and recently checked files are skipped, unless a ``node`` or ``recheck`` is given.
    Returns one row per location-day with its ``bucket`` and ``object_key``, an ``outcome`` of
    ``ok``, ``repaired``, ``missing`` or ``failed``, and the log's updated ``has_error`` and
    ``checked_on``. ``listed_public`` comes from the listing, if it has the object. The store
    provides the ``grants_found`` count, and whether the object ``is_public`` after any repair.
    """
    archive, now = workspace.archive, workspace.now
    candidates_df = ledger.select_audit_candidates(
        workspace.log.read(), now, day, node, recheck
    )
    batch_df = ledger.with_source_object(
        ledger.take_oldest(candidates_df, limit), archive.bucket, archive.file_format
    )
    listing_df = _with_merge_join_hint(
        _rename_to_source_columns(_with_listed_public(workspace.listing))
    )
    plan_df = checkpoint(batch_df.join(listing_df, SOURCE_COLUMNS, "left"))

    audited_df = ledger.mark_audited(
        _repair_grants(workspace, plan_df), times.timestamp_literal(now), F.col("error")
    )
    workspace.log.upsert(audited_df)
    return audited_df.selectExpr(
        *(
            *LOCATION_DAY_KEY,
            "from_bucket AS bucket",
            "from_key AS object_key",
            "outcome",
        ),
        *("has_error", "checked_on", "grants_found", "listed_public", "is_public"),
    )


def audit_grants(
    workspace: Workspace, prefix: str = "", key: str | None = None, repair: bool = False
) -> DataFrame:
    """Report the grants of the objects under a ``prefix``, or of one ``key``, before any repair.

    Private objects are made public only if ``repair`` is set.
    """
    listing_df = inventory.filter_by_prefix(
        workspace.listing, workspace.archive.bucket, prefix
    )
    if key is not None:
        listing_df = listing_df.where(F.col("key") == key)
    if repair:
        _repair_grants(
            workspace,
            _rename_to_source_columns(_with_listed_public(listing_df)).where(
                "NOT listed_public"
            ),
        )
    return inventory.grant_report(listing_df)


def verify_contents(workspace: Workspace) -> DataFrame:
    """Compare every daily file with what exporting its day would write now. Read-only.

    This detects changes the log does not track, such as a renamed site or a corrected value.
    Returns ``quality.file_differences`` with each file's location-day, ready for
    ``export.export_days``. A day that has not ended is not reported as missing.
    """
    archive = workspace.archive
    file_key = keys.daily_key_column(
        F.col("location_id"), F.col("day"), archive.file_format
    )
    records_df = records.build_published_records(workspace.readings, workspace.sensors)
    expected_df = quality.fingerprints(records_df, "location_id", "day").withColumn(
        "file_key", file_key
    )
    actual_df = quality.fingerprints(read_files(workspace.spark, archive), "file_key")
    diff_df = quality.file_differences(expected_df, actual_df)
    day_diff_df = diff_df.select(*keys.parse_daily_key(F.col("file_key")), "*")
    is_day_open = times.day_end(F.col("day"), F.col("tz")) > times.timestamp_literal(
        workspace.now
    )
    is_not_yet_due = (F.col("verdict") == "missing") & is_day_open
    with_tz_df = day_diff_df.join(workspace.zones, "sensor_nodes_id", "left")
    return with_tz_df.where(~is_not_yet_due).select(day_diff_df.columns)


def _with_listed_public(listing_df: DataFrame) -> DataFrame:
    return listing_df.withColumn(
        "listed_public", grants.is_public(F.col("grants"))
    ).drop("grants")


def _repair_grants(workspace: Workspace, plan_df: DataFrame) -> DataFrame:
    """Make each source public, add the columns of ``objects.make_public``, and record repairs."""
    if _can_access_store(workspace):
        results_df = objects.make_public(
            plan_df.select(SOURCE_COLUMNS).toDF(*OBJECT), workspace.archive.store
        )
        outcomes_df = plan_df.join(
            _with_merge_join_hint(_rename_to_source_columns(results_df)), SOURCE_COLUMNS
        )
    else:
        listed_public = F.col("listed_public")
        outcome = (
            F.when(listed_public, "ok")
            .when(~listed_public, "repaired")
            .otherwise("missing")
        )
        null_columns = {
            "grants_found": F.expr("int(NULL)"),
            "is_public": F.expr("boolean(NULL)"),
        }
        outcomes_df = _apply_receipts(
            plan_df.withColumns({"outcome": outcome} | null_columns), None
        )
    repaired_df = outcomes_df.where(F.col("outcome") == "repaired")
    _upsert_public_listing(
        workspace,
        repaired_df.select(*SOURCE_COLUMNS, "size", "last_modified").distinct(),
    )
    return outcomes_df


def _move_objects(workspace: Workspace, candidates_df: DataFrame) -> DataFrame:
    archive = workspace.archive
    now = times.timestamp_literal(workspace.now)
    listing_df = _with_merge_join_hint(workspace.listing)
    sources_df = _rename_to_source_columns(listing_df.select(*OBJECT, "size"))
    targets_df = listing_df.select(*OBJECT, F.lit(True)).toDF(
        *TARGET_COLUMNS, "target_exists"
    )
    outcome = (
        F.when(F.col("size").isNotNull(), "copied")
        .when(F.col("target_exists"), "present")
        .otherwise("missing")
    )
    plan_df = checkpoint(
        ledger.plan_moves(candidates_df, archive.bucket, archive.file_format)
        .join(sources_df, SOURCE_COLUMNS, "left")
        .join(targets_df, TARGET_COLUMNS, "left")
        .withColumn("outcome", outcome)
    )

    receipts = (
        objects.copy_objects(plan_df, archive.store)
        if _can_access_store(workspace)
        else None
    )
    outcomes_df = _apply_receipts(plan_df, receipts)
    copied_df = outcomes_df.where(F.col("outcome") == "copied")
    _upsert_public_listing(workspace, copied_df.select(*TARGET_COLUMNS, "size", now))
    uri = keys.object_uri(archive.bucket, F.col("to_key"))
    moved_df = ledger.mark_moved(outcomes_df, now, uri, F.col("error"))
    workspace.log.upsert(moved_df)
    return moved_df.select(
        *LOCATION_DAY_KEY, *SOURCE_COLUMNS, "to_key", "outcome", "key"
    )


def _can_access_store(workspace: Workspace) -> bool:
    if not workspace.archive.public:
        raise ValueError(
            "migrations and repairs make files public, but this archive is private"
        )
    return not workspace.listing_only


def _apply_receipts(plan_df: DataFrame, receipts: DataFrame | None) -> DataFrame:
    """Override the planned ``outcome`` with the store's receipts, if any, and add the ``error``."""
    planned_df = plan_df.withColumn(
        "error", F.when(F.col("outcome") == "missing", NO_SUCH_KEY)
    )
    if receipts is None:
        return planned_df
    results_df = receipts.select(
        *TARGET_COLUMNS, F.struct("outcome", "error").alias("answer")
    )
    result = F.col("answer")
    return update_where(
        planned_df.join(_with_merge_join_hint(results_df), TARGET_COLUMNS, "left"),
        result.isNotNull(),
        outcome=result["outcome"],
        error=result["error"],
    )


def _upsert_public_listing(workspace: Workspace, changes_df: DataFrame) -> None:
    """Upsert (bucket, key, size, time) rows, leaving those of unknown size to the next listing."""
    listing_df = changes_df.toDF(*OBJECT, "size", "last_modified").where(
        F.col("size").isNotNull()
    )
    extra_columns = {
        "grants": grants.public_grants(),
        "noted_on": times.timestamp_literal(workspace.now),
    }
    workspace.listing_changes.upsert(listing_df.withColumns(extra_columns))


def _with_merge_join_hint(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join. Keys compress so well that Spark would broadcast a million rows."""
    return df.hint("merge")


def _rename_to_source_columns(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed(dict(zip(OBJECT, SOURCE_COLUMNS)))
