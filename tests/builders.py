"""Helpers for building small test DataFrames and workspaces."""

import datetime as dt
import gzip
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airledger import schemas
from airledger.jobs.workspace import Workspace
from airledger.settings import Archive
from airledger.store import Store

day = dt.date.fromisoformat


def utc(text: str) -> dt.datetime:
    """Parse an ISO 8601 string as a UTC timestamp."""
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.UTC)


NOW = utc("2023-11-13 06:00")


def make_df(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    """Create a DataFrame from tuples or dicts, filling omitted columns with nulls."""
    struct_type = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct_type.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with timestamps in UTC."""
    selected_df = df.select(*columns) if columns else df
    table = selected_df.orderBy(*range(1, len(selected_df.columns) + 1)).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def make_reading(
    sensor_id: int,
    event_time: str,
    value: float | None = 1.0,
    added_on: str | None = None,
) -> dict:
    """Build a reading whose ingestion time, ``added_on``, defaults to its event time."""
    return {
        "sensors_id": sensor_id,
        "datetime": utc(event_time),
        "value": value,
        "added_on": utc(added_on or event_time),
    }


def make_log_row(node: int, date: str, **columns) -> dict:
    """Build a pending export log row modified an hour before ``NOW``, overridden by ``columns``."""
    modified_on = NOW - dt.timedelta(hours=1)
    return {
        "sensor_nodes_id": node,
        "day": day(date),
        "modified_on": modified_on,
    } | columns


def make_network_tables(spark: SparkSession, **rows: list) -> dict[str, DataFrame]:
    """Build the given tables plus default dimension tables for a two-node network.

    Node 1 is in UTC with sensor 11, and node 2 is in Los Angeles with sensor 21.
    """
    dimensions = {
        "timezones": [(1, "UTC"), (2, "America/Los_Angeles")],
        "measurands": [(1, "pm25", "µg/m³")],
        "sensor_nodes": [
            (1, "Quay", False, 1, {"x": 1.5, "y": 50.0}),
            (2, "Hill", False, 2, {"x": -118.0, "y": 34.0}),
        ],
        "sensor_systems": [(10, 1), (20, 2)],
        "sensors": [(11, 10, 1), (21, 20, 1)],
    }
    return {
        name: make_df(spark, schemas.TABLES[name], table_rows)
        for name, table_rows in (dimensions | rows).items()
    }


def make_workspace(
    spark: SparkSession, folder: Path, file_format: str = "csv.gz", **rows: list
) -> Workspace:
    """Create a workspace from ``make_network_tables`` with local buckets in ``folder/store``."""
    archive = Archive(Store(str(folder / "store")), file_format=file_format)
    return Workspace(
        spark, make_network_tables(spark, **rows), archive, str(folder / "state"), NOW
    )


def list_stored_files(folder: Path) -> dict[str, Path]:
    """Return all files under ``folder/store``, including hidden files, keyed by file name."""
    return {
        path.name: path
        for path in sorted((folder / "store").rglob("*"))
        if path.is_file()
    }


def read_gzip_lines(path: Path) -> list[str]:
    """Read the lines of a gzip file."""
    return gzip.decompress(path.read_bytes()).decode().splitlines()
