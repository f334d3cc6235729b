"""A temporary workspace over a snapshot of the input tables."""

import datetime as dt
import uuid

from pyspark.sql import SparkSession

from airledger.jobs.workspace import Workspace
from airledger.session import new_temp_path
from airledger.settings import DEFAULT_FORMAT, Archive
from airledger.sources.catalog import Catalog
from airledger.sources.tables import Tables
from airledger.store import Store

# Default as-of timestamp and date for queries, fixed so that results are reproducible.
AS_OF = dt.datetime(2023, 11, 13, 6, tzinfo=dt.UTC)
FOCUS_DAY = dt.date(2023, 11, 5)


def sandbox(
    spark: SparkSession,
    data_dir: str,
    now: dt.datetime = AS_OF,
    file_format: str = DEFAULT_FORMAT,
) -> Workspace:
    """Create a workspace with isolated state and an empty object store.

    Maintenance jobs operate only on the object listing.
    """
    temp_dir = new_temp_path(spark, "sandbox")
    archive = Archive(Store(f"{temp_dir}/store"), file_format=file_format)
    tables = Tables(spark, data_dir)
    return Workspace(
        spark, tables, archive, f"{temp_dir}/state", now, listing_only=True
    )


def create_isolated_catalog(spark: SparkSession) -> Catalog:
    """Create a catalog with a unique database so queries cannot overwrite each other's tables."""
    return Catalog(spark, f"sandbox_{uuid.uuid4().hex[:12]}")
