"""Write archive files, independently of the export log."""

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.functions import keys
from airledger.operators import records
from airledger.settings import Archive
from airledger.sinks.named_files import write_named_files
from airledger.sinks.reports import csv_writer, read_csv_report, write_table

LOCATION_MONTH = ["sensor_nodes_id", "year", "month"]

# Sorting by sensor and time compresses best. The remaining columns break ties, so that the same
# readings always produce the same file.
_FILE_SORT_COLUMNS = ["sensors_id", "datetime", "value", "lat", "lon"]


def publish_days(
    readings: DataFrame,
    sensors: DataFrame,
    archive: Archive,
    days: DataFrame | None = None,
) -> DataFrame:
    """Write one file per location-day with readings, for all days or those listed in ``days``.

    Returns the receipts of ``write_named_files``.
    """
    return write_daily_files(records.select_days(readings, sensors, days), archive)


def write_daily_files(
    selection: records.ReadingSelection, archive: Archive
) -> DataFrame:
    """Write one file per location-day, like ``publish_days``, from already selected readings."""
    return write_named_files(
        selection.placed,
        selection.day_sizes,
        archive,
        keys.daily_key,
        records.record_columns(),
        _FILE_SORT_COLUMNS,
        narrowed=selection.of_nodes,
        row_bytes=selection.record_bytes,
    )


def publish_months(
    readings: DataFrame,
    sensors: DataFrame,
    archive: Archive,
    months: DataFrame | None = None,
) -> DataFrame:
    """Write one larger file per location and month, for all months or those listed in ``months``.

    Daily files are too small to query efficiently. Monthly files also include the local ``day``.
    """
    days = None
    if months is not None:
        month_start = F.make_date("year", "month", F.lit(1))
        days = months.withColumn(
            "day", F.explode(F.sequence(month_start, F.last_day(month_start)))
        )
    selected_df, day_counts_df, select_for_nodes, record_bytes = records.select_days(
        readings, sensors, days
    )
    month_columns = {"year": F.year("day"), "month": F.month("day")}
    return write_named_files(
        selected_df.withColumns(month_columns),
        day_counts_df.withColumns(month_columns)
        .groupBy(LOCATION_MONTH)
        .agg(F.sum("count").alias("count")),
        archive,
        keys.monthly_key,
        [F.col("day"), *records.record_columns()],
        _FILE_SORT_COLUMNS,
        narrowed=lambda large_files_df: select_for_nodes(large_files_df).withColumns(
            month_columns
        ),
        row_bytes=record_bytes,
    )


def compare_format_sizes(records_df: DataFrame, folder: str) -> DataFrame:
    """Write the same records as CSV, gzip CSV and Parquet, and report each format's size."""
    spark = records_df.sparkSession
    dfs_by_format = {"parquet": write_table(records_df, f"{folder}/parquet")}
    for format_name, compression in {"csv": "none", "csv.gz": "gzip"}.items():
        path = f"{folder}/{format_name}"
        csv_writer(dfs_by_format["parquet"]).csv(path, compression=compression)
        dfs_by_format[format_name] = read_csv_report(spark, path, records_df.schema)

    def measure_format(format_name: str) -> DataFrame:
        # Without its content column, binaryFile only lists files. It skips markers and checksums.
        files_df = spark.read.load(f"{folder}/{format_name}", "binaryFile")
        record_count = dfs_by_format[format_name].agg(F.count("location_id")).scalar()
        sizes_df = files_df.agg(
            F.count("*").alias("files"), F.zeroifnull(F.sum("length")).alias("bytes")
        )
        return sizes_df.select(
            F.lit(format_name).alias("format"),
            record_count.alias("records"),
            "files",
            F.col("bytes").alias("total_bytes"),
        )

    report_df = functools.reduce(DataFrame.union, map(measure_format, dfs_by_format))
    return report_df.withColumn(
        "bytes_per_record", F.try_divide("total_bytes", "records")
    )
