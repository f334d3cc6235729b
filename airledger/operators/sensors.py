"""Denormalize the snowflake schema of sensors, measurands, systems, nodes and time zones."""

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airledger.functions import times


def filter_valid_timezones(timezones: DataFrame) -> DataFrame:
    """Keep time zones with an IANA name. Converting with any other name would fail the job."""
    return timezones.where(times.is_iana_zone("tzid"))


def get_node_timezones(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``sensor_nodes_id``, ``tz`` and ``provider`` for each node with a valid time zone."""
    nodes = _join_timezones(
        tables["sensor_nodes"], filter_valid_timezones(tables["timezones"])
    )
    return nodes.select("sensor_nodes_id", "tz", "provider")


def join_sensors_to_nodes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Inner-join sensors to their systems and nodes."""
    systems = tables["sensor_systems"].join(tables["sensor_nodes"], "sensor_nodes_id")
    return tables["sensors"].join(systems, "sensor_systems_id")


def flatten_sensors(tables: Mapping[str, DataFrame], timezones: DataFrame) -> DataFrame:
    """Return one row per sensor with a matching measurand, system, node and time zone."""
    enriched = join_sensors_to_nodes(tables).join(tables["measurands"], "measurands_id")
    return _join_timezones(enriched, timezones).select(
        "sensors_id",
        F.col("source_id").alias("sensor"),
        F.concat("site_name", F.lit("-"), "sensor_systems_id").alias("location"),
        "measurands_id",
        "measurand",
        "units",
        "sensor_nodes_id",
        F.col("geom.x").alias("lon"),
        F.col("geom.y").alias("lat"),
        "ismobile",
        "tz",
        "country",
        "provider",
    )


def get_exportable_sensors(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return flattened sensors with a valid time zone, which exporting by local day requires."""
    return flatten_sensors(tables, filter_valid_timezones(tables["timezones"]))


def group_timezones_by_offset(timezones: DataFrame, now: dt.datetime) -> DataFrame:
    """Group time zone names by UTC offset at ``now``, numbering the groups from west to east."""
    offset = times.utc_offset(times.timestamp_literal(now), F.col("tzid")).alias(
        "offset_seconds"
    )
    names = F.sort_array(F.collect_list("tzid")).alias("names")
    groups = filter_valid_timezones(timezones).groupBy(offset).agg(names)
    # There are only about 40 distinct offsets, so an unpartitioned window is fine.
    position = F.row_number().over(Window.orderBy("offset_seconds")).alias("position")
    return groups.select("offset_seconds", position, "names")


def _join_timezones(nodes: DataFrame, timezones: DataFrame) -> DataFrame:
    tz_lookup = timezones.select(
        F.col("gid").alias("timezones_id"), F.col("tzid").alias("tz")
    )
    return nodes.join(tz_lookup, "timezones_id")
