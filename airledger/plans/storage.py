"""Object store inventory queries and sandboxed runs of the maintenance jobs."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from airledger.jobs import maintenance
from airledger.operators import inventory
from airledger.plans.sandbox import AS_OF, sandbox
from airledger.session import new_temp_path
from airledger.settings import DEFAULT_BACKUP_BUCKET, DEFAULT_BUCKET, DEFAULT_FORMAT
from airledger.sinks.reports import write_csv_report
from airledger.sources.tables import Tables


def migrate_layout(spark: SparkSession, data_dir: str, **selection) -> DataFrame:
    """Copy logged files from the country layout to the current layout and update the export log.

    ``selection`` accepts optional ``day``, ``node`` and ``limit`` filters.
    """
    return maintenance.migrate(sandbox(spark, data_dir), **selection)


def migrate_from_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the location-days whose files are listed under the legacy prefix."""
    return maintenance.migrate_listed(sandbox(spark, data_dir))


def audit_archive(
    spark: SparkSession, data_dir: str, now: dt.datetime = AS_OF, **selection
) -> DataFrame:
    """Check that each logged file exists and is public, repairing and flagging as needed.

    ``selection`` accepts optional ``day``, ``node`` and ``limit`` filters.
    """
    audit_results = maintenance.audit(sandbox(spark, data_dir, now), **selection)
    return audit_results.drop("grants_found", "listed_public", "is_public")


def audit_prefix_grants(
    spark: SparkSession,
    data_dir: str,
    prefix: str = "records/",
    key: str | None = None,
    repair: bool = False,
) -> DataFrame:
    """Return the modification time and ACL grants of each published object."""
    return maintenance.audit_grants(sandbox(spark, data_dir), prefix, key, repair)


def dump_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the manifest of the backup dumps in the store."""
    listing = Tables(spark, data_dir)["object_listing"]
    manifest = inventory.build_dump_manifest(listing, DEFAULT_BACKUP_BUCKET)
    write_csv_report(manifest, new_temp_path(spark, "manifest"))
    return manifest


def dump_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each UTC day has a backup and whether any readings arrived after it."""
    tables = Tables(spark, data_dir)
    manifest = inventory.build_dump_manifest(
        tables["object_listing"], DEFAULT_BACKUP_BUCKET
    )
    return inventory.dump_coverage(tables["measurements"], manifest)


def storage_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the object count and total size per bucket and layout prefix."""
    return inventory.storage_usage_by_prefix(Tables(spark, data_dir)["object_listing"])


def listing_running_totals(
    spark: SparkSession, data_dir: str, page_size: int = 100
) -> DataFrame:
    """Paginate the archive listing and compute the running count, size and mean size."""
    objects = inventory.filter_by_prefix(
        Tables(spark, data_dir)["object_listing"], DEFAULT_BUCKET
    )
    return inventory.page_totals(objects, page_size)


def unlogged_archive_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archive objects that are not referenced by the export log."""
    tables = Tables(spark, data_dir)
    listing = tables["object_listing"]
    export_log = tables["export_logs"]
    return inventory.find_unlogged_objects(
        listing, export_log, DEFAULT_BUCKET, DEFAULT_FORMAT
    )


def superseded_legacy_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which legacy files have a public copy of the same size in the current layout."""
    listing = Tables(spark, data_dir)["object_listing"]
    return inventory.find_superseded_copies(listing, DEFAULT_BUCKET, DEFAULT_FORMAT)


def size_per_record_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of published file size on record count to predict storage growth."""
    tables = Tables(spark, data_dir)
    export_log = tables["export_logs"]
    listing = tables["object_listing"]
    return inventory.fit_size_regression(
        export_log, listing, DEFAULT_BUCKET, DEFAULT_FORMAT
    )
