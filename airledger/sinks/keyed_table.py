"""A Parquet table that supports upserts and deletes by key."""

import re
import uuid
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from airledger.folders import Folder, writer_with_success_marker
from airledger.functions import times
from airledger.operators import pruning
from airledger.session import empty_dataframe

# Beyond this many change sets, the next upsert first compacts them into one. If they have reached
# this fraction of the snapshot's size, they are compacted into a new snapshot instead.
MAX_CHANGE_SETS = 16
MAX_CHANGED_SHARE = 0.25

_VERSION_NAME = re.compile(r"(\d{10})-(snapshot|folded|changes)-([\w.-]+)")
_MONTH = "stored_month"


class _Version(NamedTuple):
    number: int
    kind: str
    label: str

    @property
    def name(self) -> str:
        return f"{self.number:010d}-{self.kind}-{self.label}"

    @property
    def path(self) -> str:
        """The relative path, with 100 versions per directory so the latest is cheap to find."""
        return f"{self.name[:6]}/{self.name[6:8]}/{self.name}"


class KeyedTable:
    """A merge-on-read table stored as a snapshot followed by change sets, one directory each.

    The cost of an update scales with the changed rows, not the table size. Versions are
    append-only and become visible once committed, so an interrupted write leaves the table
    unchanged and a DataFrame from ``read`` is unaffected by later writes. Key columns are never
    null.

    Before the first write, the table contains the rows of ``origin``, if any. If the key column
    ``time_key`` is given, snapshots are partitioned by its month and sorted by it, so key lookups
    skip the files and pages of all other days.

    Only one writer is supported at a time. A write fails if another has committed since the last
    ``read``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        keys: Sequence[str],
        origin: DataFrame | None = None,
        time_key: str | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, folder)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = list(keys)
        self.origin = origin
        self.time_key = time_key
        self._last_seen: list[_Version] | None = None

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self._live_versions())

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the keys in ``only``.

        ``only`` may have a subset of the key columns. The snapshot is not shuffled as long as the
        change sets are small.
        """
        live_versions = self._live_versions()
        self._last_seen = live_versions[-1:]
        if not live_versions:
            initial_rows = (
                empty_dataframe(self.spark, self.schema)
                if self.origin is None
                else self.origin
            )
            return _filter_by_keys(initial_rows, only).select(self.schema.names)
        time_filter, month_filter = self._time_filters(only)
        if live_versions[0].kind != "snapshot":
            return self._kept(self._newest(live_versions, only, time_filter))
        snapshot, *change_sets = live_versions
        snapshot_rows = _filter_by_keys(
            self._scan([snapshot]).where(time_filter & month_filter), only
        )
        if not change_sets:
            return self._kept(snapshot_rows)
        unchanged_rows = snapshot_rows.join(
            self._scan(change_sets).where(time_filter), self.keys, "left_anti"
        )
        return self._kept(unchanged_rows).union(
            self._kept(self._newest(change_sets, only, time_filter))
        )

    def last_written(self) -> DataFrame | None:
        """Return the rows of the latest write, or ``None`` if nothing has been written."""
        live_versions = self._live_versions()
        return self._kept(self._scan(live_versions[-1:])) if live_versions else None

    def replace(self, rows: DataFrame, label: str | None = None) -> DataFrame:
        """Overwrite the table with ``rows`` and return them as stored."""
        return self._write(rows.select(self.schema.names), "snapshot", label)

    def upsert(
        self,
        rows: DataFrame,
        label: str | None = None,
        removed: DataFrame | None = None,
    ) -> DataFrame:
        """Insert or replace ``rows``, which must be unique by key, and return them as stored.

        The keys in ``removed`` are deleted in the same commit. ``label`` is an idempotency key: if
        it is already committed, that update's rows are returned and nothing is computed or
        written. This lets a restarted job or a replayed batch apply each update exactly once.
        """
        if label is not None and (committed_rows := self.labelled(label)) is not None:
            return committed_rows
        self._make_room()
        changes = rows.select(self.schema.names)
        if removed is not None:
            tombstones = removed.select(*self.keys, F.lit(True).alias("_removed"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        return self._write(changes, "changes", label)

    def labelled(self, label: str) -> DataFrame | None:
        """Return the rows written with ``label``, or ``None`` if no such write was committed."""
        for version in _list_versions(self._label_folder(label)):
            if (self.folder / version.path).is_complete():
                return self._kept(self._scan([version]))
        return None

    def _make_room(self) -> None:
        """Snapshot ``origin`` or compact the existing change sets, if needed, before an upsert."""
        live_versions = self._unchanged_versions()
        if not live_versions and self.origin is not None:
            self.replace(self.origin)
        if len(live_versions) <= MAX_CHANGE_SETS:
            return
        base_size, *change_sizes = (
            (self.folder / version.path).size() for version in live_versions
        )
        if (
            live_versions[0].kind == "snapshot"
            and sum(change_sizes) < MAX_CHANGED_SHARE * base_size
        ):
            self._write(self._newest(live_versions[1:], None, F.lit(True)), "folded")
        else:
            self.replace(self.read())

    def _write(self, rows: DataFrame, kind: str, label: str | None = None) -> DataFrame:
        self._unchanged_versions()
        version_number = (
            next((version.number for version in _list_versions(self.folder)), 0) + 1
        )
        version = _Version(version_number, kind, label or uuid.uuid4().hex)
        if label is not None:
            (self._label_folder(label) / version.name).create()
        partition_cols = [_MONTH] if self._is_partitioned(version) else []
        if partition_cols:
            rows_with_month = rows.withColumn(_MONTH, F.trunc(self._day(), "month"))
            rows = rows_with_month.sortWithinPartitions(_MONTH, self.time_key)
        writer_with_success_marker(rows).partitionBy(partition_cols).parquet(
            f"{self.folder.uri}/{version.path}"
        )
        self._last_seen = [version]
        return self._kept(self._scan([version]))

    def _label_folder(self, label: str) -> Folder:
        """Return the directory that indexes versions started with ``label``, committed or not."""
        if not re.fullmatch(r"[\w.-]+", label):
            raise ValueError(
                f"a label holds only letters, digits and '_.-', unlike {label!r}"
            )
        return self.folder / f"labels/{label}.versions"

    def _is_partitioned(self, version: _Version) -> bool:
        return version.kind == "snapshot" and self.time_key is not None

    def _day(self) -> Column:
        time_col = F.col(self.time_key)
        return time_col if self._is_keyed_by_date() else times.utc_date(time_col)

    def _is_keyed_by_date(self) -> bool:
        return self.schema[self.time_key].dataType == DateType()

    def _time_filters(self, only: DataFrame | None) -> tuple[Column, Column]:
        """Build pruning filters on the time key and month partition that cover all of ``only``."""
        if only is None or self.time_key not in only.columns:
            return F.lit(True), F.lit(True)
        day_ranges = pruning.collect_day_ranges(only, self._day())
        build_filter = pruning.on_days if self._is_keyed_by_date() else pruning.during
        return build_filter(
            F.col(self.time_key), day_ranges
        ), pruning.month_overlaps_ranges(F.col(_MONTH), day_ranges)

    def _live_versions(self) -> list[_Version]:
        """Return the latest committed snapshot, if any, and the committed change sets after it.

        Change sets superseded by compaction are excluded.
        """
        live_versions = []
        for version in _list_versions(self.folder):
            is_superseded = (
                live_versions
                and live_versions[0].kind == "folded"
                and version.kind != "snapshot"
            )
            if not is_superseded and (self.folder / version.path).is_complete():
                live_versions.insert(0, version)
                if version.kind == "snapshot":
                    break
        return live_versions

    def _unchanged_versions(self) -> list[_Version]:
        live_versions = self._live_versions()
        if self._last_seen not in (None, live_versions[-1:]):
            raise RuntimeError(
                f"another job has written {self.folder.uri} in the meantime"
            )
        return live_versions

    def _scan(self, versions: Sequence[_Version]) -> DataFrame:
        schema = StructType([*self.schema]).add("_removed", "boolean")
        if self._is_partitioned(versions[0]):
            schema.add(_MONTH, "date")
        paths = (f"{self.folder.uri}/{version.path}" for version in versions)
        return self.spark.read.schema(schema).parquet(*paths)

    def _newest(
        self, versions: Sequence[_Version], only: DataFrame | None, time_filter: Column
    ) -> DataFrame:
        """Return the latest row or tombstone for each key across the given change sets."""
        rows = self._scan(versions).where(time_filter)
        if len(versions) == 1:
            return _filter_by_keys(rows, only)
        version_number = F.expr(
            "bigint(left(substring_index(_metadata.file_path, '/', -2), 10))"
        )
        recency_rank = F.row_number().over(
            Window.partitionBy(self.keys).orderBy(F.desc("_number"))
        )
        versioned_rows = _filter_by_keys(
            rows.withColumn("_number", version_number), only
        )
        return (
            versioned_rows.withColumn("_age", recency_rank)
            .where("_age = 1")
            .drop("_number", "_age")
        )

    def _kept(self, rows: DataFrame) -> DataFrame:
        return rows.where("_removed IS NULL").select(self.schema.names)


def _list_versions(folder: Folder) -> Iterator[_Version]:
    """Yield the versions under ``folder``, newest first, listing subdirectories lazily."""
    for name in reversed(folder.names()):
        if name.isdigit():
            yield from _list_versions(folder / name)
        elif match := _VERSION_NAME.fullmatch(name):
            yield _Version(int(match[1]), match[2], match[3])


def _filter_by_keys(rows: DataFrame, only: DataFrame | None) -> DataFrame:
    return rows if only is None else rows.join(only, only.columns, "left_semi")
