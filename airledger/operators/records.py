"""Assign readings to their node's local day and transform them into published records.

``sensors`` always has the schema of ``operators.sensors.get_exportable_sensors``. Readings with no
matching sensor are dropped. Duplicates and null values are kept.
"""

import datetime as dt
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.functions import offsets, times
from airledger.operators import pruning
from airledger.operators.columns import with_columns_once
from airledger.operators.joins import join_lookup, broadcast_materialized_if_small
from airledger.schemas import LOCATION_DAY_KEY, MEASUREMENT_KEY
from airledger.session import checkpoint

# Sensor columns needed to localize readings, and the extra ones needed for ``record_columns``.
_PLACEMENT = ("sensors_id", "sensor_nodes_id", "tz", "zone_key")
RECORD_DETAILS = ("location", "measurand", "units", "ismobile", "lat", "lon")
_RECORD_INPUTS = ("offset", "location", "measurand", "units", "lat", "lon", "value")

# Upper bound on a record's size, excluding the location, measurand and units strings.
_FIXED_RECORD_BYTES = 128

# Upper bound on the UTC offset of any time zone, including historical offsets.
WIDEST_OFFSET = 16 * times.MICROS_PER_HOUR

# A set of days is encoded as a map from 64-day block index to a bitmap with one bit per day.
_DAY_BLOCK = "shiftright(unix_date(day), 6)"
_DAY_BIT = "shiftleft(1L, unix_date(day) & 63)"
_IS_LISTED = f"listed_days[{_DAY_BLOCK}] & {_DAY_BIT} <> 0"


class ReadingSelection(NamedTuple):
    """Readings prepared for ``record_columns``, with an estimated ``count`` per location-day.

    ``of_nodes`` returns the readings for a DataFrame of nodes, without joining other nodes'
    readings. ``record_bytes`` is an upper bound on the size of a published record.
    """

    placed: DataFrame
    day_sizes: DataFrame
    of_nodes: Callable[[DataFrame], DataFrame]
    record_bytes: int


def place(
    readings: DataFrame, sensors: DataFrame, detail_columns: Sequence[str] = ()
) -> DataFrame:
    """Localize readings by adding ``sensor_nodes_id``, ``tz``, ``steady_offset`` and ``day``.

    Any ``detail_columns`` are added from ``sensors``. Deriving the day from each reading allows an
    equi-join instead of a range join between local midnights.
    """
    return _place(readings, _build_sensor_lookup(sensors, detail_columns))


def day_bounds() -> tuple[Column, Column]:
    """Return the start and end of the local day for readings localized by ``place``."""
    args = F.col("day"), F.col("tz"), F.col("steady_offset")
    return times.day_start(*args), times.day_end(*args)


def _resolve_position_and_offset(localized: DataFrame) -> DataFrame:
    """Resolve published coordinates and UTC offset for readings localized with ``RECORD_DETAILS``.

    This avoids shuffling and sorting the time zone name and node coordinates with every reading.
    """

    def resolve_coordinate(axis: str) -> Column:
        # A mobile node's registered position does not reflect where a reading was taken.
        return F.when(F.col("ismobile"), F.col(axis)).otherwise(F.col(f"node_{axis}"))

    offset = times.utc_offset(F.col("datetime"), F.col("tz"), F.col("steady_offset"))
    return localized.withColumns(
        {
            "lat": resolve_coordinate("lat"),
            "lon": resolve_coordinate("lon"),
            "offset": offset,
        }
    )


def record_columns() -> list[Column]:
    """Return the nine published columns for the readings in a ``ReadingSelection``."""
    return [
        F.col("sensor_nodes_id").alias("location_id"),
        F.col("sensors_id"),
        F.col("location"),
        times.local_text(F.col("datetime"), F.col("offset")).alias("datetime"),
        F.col("lat"),
        F.col("lon"),
        F.col("measurand").alias("parameter"),
        F.col("units"),
        F.col("value"),
    ]


def build_published_records(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Return the local ``day`` and the nine published columns for every exportable reading."""
    return _resolve_position_and_offset(
        place(readings, sensors, RECORD_DETAILS)
    ).select("day", *record_columns())


def select_days(
    readings: DataFrame, sensors: DataFrame, days: DataFrame | None = None
) -> ReadingSelection:
    """Select the readings for the location-days in ``days``, or for all days if it is ``None``.

    ``days`` may include an estimated ``count`` per day. If that column is missing, the estimate is
    computed eagerly with a two-column scan.
    """
    if days is None:
        lookup, localize = _build_sensor_lookup(sensors, RECORD_DETAILS), _place
        day_counts = _estimate_day_counts(readings, lookup)
    else:
        sensors_with_days = sensors.join(_build_day_bitmaps(days), "sensor_nodes_id")
        lookup, localize = (
            _build_sensor_lookup(sensors_with_days, [*RECORD_DETAILS, "listed_days"]),
            _localize_and_filter_days,
        )
        readings = _prune_readings(readings, lookup, days)
        if "count" in days.columns:
            day_counts = days.select(*LOCATION_DAY_KEY, "count")
        else:
            day_counts = checkpoint(_estimate_day_counts(readings, lookup, _IS_LISTED))

    def prepare_readings(
        source_readings: DataFrame, sensor_lookup: DataFrame
    ) -> DataFrame:
        resolved = _resolve_position_and_offset(
            localize(source_readings, sensor_lookup)
        )
        return resolved.select(*LOCATION_DAY_KEY, *MEASUREMENT_KEY, *_RECORD_INPUTS)

    def select_node_readings(nodes: DataFrame) -> DataFrame:
        node_sensors = checkpoint(lookup.join(nodes, "sensor_nodes_id", "semi"))
        return prepare_readings(
            readings.where(pruning.build_id_filter("sensors_id", node_sensors)),
            node_sensors,
        )

    text_bytes = F.octet_length(F.concat_ws("", "location", "measurand", "units"))
    max_text_bytes = lookup.agg(F.zeroifnull(F.max(text_bytes))).first()[0]
    return ReadingSelection(
        prepare_readings(readings, lookup),
        day_counts,
        select_node_readings,
        _FIXED_RECORD_BYTES + max_text_bytes,
    )


def _prune_readings(
    readings: DataFrame, lookup: DataFrame, days: DataFrame
) -> DataFrame:
    """Push down time and sensor filters, returning a superset of the readings for ``days``."""
    day_ranges = pruning.collect_day_ranges(days, F.col("day"))
    time_filter = pruning.during(F.col("datetime"), day_ranges, WIDEST_OFFSET)
    return readings.where(time_filter & pruning.build_id_filter("sensors_id", lookup))


def _localize_and_filter_days(readings: DataFrame, lookup: DataFrame) -> DataFrame:
    """Localize the readings and filter them to the requested days.

    The days are stored as bitmaps in the sensor ``lookup``, so the readings are joined only once
    regardless of how many days are requested.
    """
    return _place(readings, lookup).where(_IS_LISTED).drop("listed_days")


def build_export_view(
    readings: DataFrame, sensors: DataFrame, day: dt.date, node: int | None = None
) -> DataFrame:
    """Return one local day's records with five extra descriptive columns, for one node or all."""
    extra_columns = ("measurands_id", "sensor", "country", "ismobile", "provider")
    if node is not None:
        sensors = sensors.where(F.col("sensor_nodes_id") == node)
    detail_columns = sorted({*RECORD_DETAILS, *extra_columns})
    epoch_day = (day - dt.date(1970, 1, 1)).days
    time_filter = pruning.during(
        F.col("datetime"), [(epoch_day, epoch_day)], WIDEST_OFFSET
    )
    localized = _resolve_position_and_offset(
        place(readings.where(time_filter), sensors, detail_columns)
    )
    return localized.where(F.col("day") == day).select(
        *record_columns(), *extra_columns
    )


def aggregate_day_activity(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Return the latest arrival time (``modified_on``) and ``readings`` count per location-day."""
    return (
        place(readings, sensors)
        .groupBy(LOCATION_DAY_KEY)
        .agg(F.max("added_on").alias("modified_on"), F.count("*").alias("readings"))
    )


def _build_day_bitmaps(days: DataFrame) -> DataFrame:
    """Encode each node's days as a map of bitmaps. Maps stay small: about six entries per year."""
    by_block = days.groupBy("sensor_nodes_id", F.expr(_DAY_BLOCK).alias("block"))
    bitmaps = by_block.agg(F.bit_or(F.expr(_DAY_BIT)).alias("bits"))
    bitmaps_by_block = F.map_from_entries(F.collect_list(F.struct("block", "bits")))
    return bitmaps.groupBy("sensor_nodes_id").agg(bitmaps_by_block.alias("listed_days"))


def _build_sensor_lookup(
    sensors: DataFrame, detail_columns: Sequence[str]
) -> DataFrame:
    return checkpoint(_select_lookup_columns(sensors, detail_columns))


def _select_lookup_columns(
    sensors: DataFrame, detail_columns: Sequence[str]
) -> DataFrame:
    projected = sensors.withColumn("zone_key", F.xxhash64("tz")).select(
        *_PLACEMENT, *detail_columns
    )
    return projected.withColumnsRenamed({"lat": "node_lat", "lon": "node_lon"})


def _place(readings: DataFrame, lookup: DataFrame) -> DataFrame:
    timestamp, tz = F.col("datetime"), F.col("tz")
    offset_samples = offsets.sampled_offsets(tz).alias("samples")
    tz_offsets = (
        lookup.select("zone_key", "tz").distinct().select("zone_key", offset_samples)
    )
    # Safe to broadcast: there are about 600 IANA time zones, with 11 KiB of samples each.
    joined = join_lookup(readings, lookup, *MEASUREMENT_KEY).join(
        F.broadcast(tz_offsets), "zone_key"
    )
    steady_offset = offsets.steady_offset(F.col("samples"), timestamp)
    with_offset = joined.withColumn("steady_offset", steady_offset).drop(
        "zone_key", "samples"
    )
    return with_columns_once(
        with_offset, day=times.local_day(timestamp, tz, F.col("steady_offset"))
    )


def _estimate_day_counts(
    readings: DataFrame, lookup: DataFrame, day_filter: str = "true"
) -> DataFrame:
    """Estimate the reading count for each location-day that matches ``day_filter``.

    The estimate is the mean count of the three UTC days that the local day can overlap. Unlike an
    exact count, it aggregates before the join, so individual readings are not shuffled or localized.
    """
    by_sensor_day = readings.groupBy(
        "sensors_id", times.utc_date(F.col("datetime")).alias("utc_day")
    )
    overlapping_days = F.explode(
        F.array(*(F.date_add("utc_day", shift) for shift in (-1, 0, 1)))
    )
    lookup_columns = {"sensors_id", "sensor_nodes_id", "listed_days"}.intersection(
        lookup.columns
    )
    return (
        by_sensor_day.count()
        .join(
            broadcast_materialized_if_small(lookup.select(sorted(lookup_columns))),
            "sensors_id",
        )
        .withColumn("day", overlapping_days)
        .where(day_filter)
        .groupBy(LOCATION_DAY_KEY)
        .agg(F.ceil(F.sum("count") / 3).alias("count"))
    )
