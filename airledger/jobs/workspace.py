"""The inputs, outputs and persistent state of a single job run."""

import datetime as dt
import functools
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger import schemas
from airledger.functions import times
from airledger.operators import sensors
from airledger.settings import Archive
from airledger.sinks.keyed_table import KeyedTable


@dataclass(frozen=True)
class Workspace:
    """The input ``tables``, the ``archive``, and the ``state_folder`` that persists across runs.

    ``now`` is captured before anything is read, so a reading that arrives during a run is newer
    than the run's export timestamp and leaves its day pending. With ``listing_only``, migrations
    and audits are simulated against the stored listing and no object is accessed.
    """

    spark: SparkSession
    tables: Mapping[str, DataFrame]
    archive: Archive
    state_folder: str
    now: dt.datetime = field(default_factory=lambda: dt.datetime.now(dt.UTC))
    listing_only: bool = False

    @functools.cached_property
    def log(self) -> KeyedTable:
        """The stored export log, seeded from the ``export_logs`` table or else initially empty."""
        seed_df = self.tables["export_logs"] if "export_logs" in self.tables else None
        return self._stored(
            "export_logs", schemas.EXPORT_LOG, schemas.LOCATION_DAY_KEY, seed_df, "day"
        )

    @functools.cached_property
    def attempts(self) -> KeyedTable:
        """Every location-day export attempt made by this exporter's own runs."""
        return self._stored("export_attempts", schemas.EXPORT_ATTEMPTS, ["attempt_id"])

    @functools.cached_property
    def ingested(self) -> KeyedTable:
        """The readings ingested from feeds, which are not in ``measurements``."""
        key_columns = schemas.MEASUREMENT_KEY
        return self._stored(
            "ingested_readings", schemas.MEASUREMENTS, key_columns, None, "datetime"
        )

    @property
    def readings(self) -> DataFrame:
        """The union of ``measurements`` and the readings ingested so far."""
        measurements_df = self.tables["measurements"]
        return (
            measurements_df.unionByName(self.ingested.read())
            if self.ingested.exists()
            else measurements_df
        )

    @functools.cached_property
    def listing_changes(self) -> KeyedTable:
        """Listing rows for the copied or repaired objects, with a ``noted_on`` timestamp."""
        schema = f"{schemas.OBJECT_LISTING}, noted_on timestamp"
        return self._stored("listing_changes", schema, schemas.OBJECT)

    @property
    def listing(self) -> DataFrame:
        """The store's latest inventory (``object_listing``, if any), merged with later changes."""
        if "object_listing" not in self.tables:
            return self.listing_changes.read().drop("noted_on")
        inventory_df = self.tables["object_listing"]
        if not self.listing_changes.exists():
            return inventory_df
        # An inventory postdates its newest object, so it supersedes changes recorded before that.
        written_df = inventory_df.where(
            F.col("last_modified") <= times.timestamp_literal(self.now)
        )
        is_stale = F.col("noted_on") < written_df.agg(F.max("last_modified")).scalar()
        changes_df = (
            self.listing_changes.read()
            .where(~is_stale.eqNullSafe(True))
            .drop("noted_on")
        )
        return inventory_df.join(changes_df, schemas.OBJECT, "anti").unionByName(
            changes_df
        )

    @functools.cached_property
    def sensors(self) -> DataFrame:
        """The sensors whose readings are published."""
        return sensors.get_exportable_sensors(self.tables)

    @functools.cached_property
    def zones(self) -> DataFrame:
        """The time zone of each node that has a valid one."""
        return sensors.get_node_timezones(self.tables)

    def _stored(self, name: str, *table_args) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.state_folder}/{name}", *table_args)
