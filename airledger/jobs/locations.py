"""Publish a location directory alongside the archive, so readers know which files to fetch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.formats import Parquet
from airledger.functions import keys
from airledger.jobs.workspace import Workspace
from airledger.operators import ledger
from airledger.settings import Archive
from airledger.sinks.file_sets import write_file_sets

LOCATIONS_FOLDER = "metadata/locations"
LOCATIONS_SCHEMA = (
    "location_id bigint, site_name string, country string, provider string, ismobile boolean, "
    "lat double, lon double, tz string, "
    "sensors array<struct<sensors_id: bigint, parameter: string, units: string>>, "
    "published_days bigint, first_day date, last_day date"
)


def build_location_directory(workspace: Workspace) -> DataFrame:
    """Return each node's coordinates, time zone, sensors and a summary of its published days."""
    tables = workspace.tables
    sensor_struct = F.struct(
        "sensors_id", F.col("measurand").alias("parameter"), "units"
    )
    sensors_df = (
        tables["sensors"]
        .join(tables["measurands"], "measurands_id")
        .join(tables["sensor_systems"], "sensor_systems_id")
        .groupBy("sensor_nodes_id")
        .agg(F.sort_array(F.collect_list(sensor_struct)).alias("sensors"))
    )
    published_by_node = (
        workspace.log.read().where(ledger.is_published()).groupBy("sensor_nodes_id")
    )
    day_stats_df = published_by_node.agg(
        F.count("*").alias("days"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )
    return (
        tables["sensor_nodes"]
        .join(tables["timezones"], F.col("timezones_id") == F.col("gid"), "left")
        .join(sensors_df, "sensor_nodes_id", "left")
        .join(day_stats_df, "sensor_nodes_id", "left")
        .selectExpr(
            *(
                "sensor_nodes_id AS location_id",
                "site_name",
                "country",
                "provider",
                "ismobile",
            ),
            *(
                "geom.y AS lat",
                "geom.x AS lon",
                "tzid AS tz",
                "nvl(sensors, array()) AS sensors",
            ),
            *("nvl(days, 0) AS published_days", "first_day", "last_day"),
        )
    )


def publish_locations(workspace: Workspace) -> None:
    """Overwrite the location directory in the archive's bucket, with the archive's visibility."""
    locations_df = build_location_directory(workspace)
    folder = F.lit(LOCATIONS_FOLDER).alias("folder")
    row_counts_df = workspace.tables["sensor_nodes"].agg(
        folder, F.count("*").alias("count")
    )
    output_df = locations_df.select("*", folder)
    columns = list(map(F.col, locations_df.columns))
    write_file_sets(
        output_df,
        row_counts_df,
        workspace.archive,
        str,
        columns,
        ["location_id"],
        Parquet(),
    )


def read_locations(spark: SparkSession, archive: Archive) -> DataFrame:
    """Read the published location directory."""
    folder = archive.store.uri(archive.bucket, LOCATIONS_FOLDER)
    return spark.read.schema(LOCATIONS_SCHEMA).parquet(
        folder, pathGlobFilter=keys.SHARE_GLOB
    )
