"""Back up the raw readings as one gzip CSV dump per UTC day.

A dump is the directory ``measurements/<name>.csv.gz/``, sharded into as many files as the day
needs. Rerunning a day fully overwrites each of those files and does not affect other days.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampType

from airledger import schemas
from airledger.folders import Folder
from airledger.formats import Csv
from airledger.functions import keys, times
from airledger.session import empty_dataframe
from airledger.settings import DEFAULT_BACKUP_BUCKET, Archive
from airledger.sinks.file_sets import write_file_sets
from airledger.store import Store

_DUMP_FOLDER = "measurements"
# Unlike published files, backups must distinguish NaN from null.
_DUMP_FORMAT = Csv("csv.gz", compressed=True, nan="NaN")


def dump_readings(
    readings_df: DataFrame,
    store: Store,
    bucket: str = DEFAULT_BACKUP_BUCKET,
    day: dt.date | None = None,
) -> None:
    """Write a private dump for each UTC day with readings, or only for ``day``, even if empty."""
    dated_df = readings_df.withColumn("day", times.period_day(F.col("datetime")))
    if day is None:
        row_counts_df = dated_df.groupBy("day").count()
    else:
        dated_df = dated_df.where(times.in_utc_day(F.col("datetime"), day))
        row_counts_df = dated_df.agg(
            F.lit(day).alias("day"), F.count("*").alias("count")
        )
    schema = StructType.fromDDL(schemas.MEASUREMENTS)
    columns = [
        (
            times.format_utc_timestamp(F.col(field.name)).alias(field.name)
            if field.dataType == TimestampType()
            else F.col(field.name)
        )
        for field in schema
    ]
    backup_archive = Archive(store, bucket, public=False)
    write_file_sets(
        dated_df,
        row_counts_df,
        backup_archive,
        _dump_path,
        columns,
        schema.names,
        _DUMP_FORMAT,
    )


def read_dumps(
    spark: SparkSession, store: Store, bucket: str = DEFAULT_BACKUP_BUCKET
) -> DataFrame:
    """Read the readings from all dumps, adding a ``dump_name`` column."""
    root_dir = Folder(spark, store.uri(bucket, _DUMP_FOLDER))
    if not root_dir.exists():
        return empty_dataframe(spark, f"dump_name string, {schemas.MEASUREMENTS}")
    reader = spark.read.options(header=True, positiveInf="inf", negativeInf="-inf")
    readings_df = reader.csv(
        root_dir.uri,
        schemas.MEASUREMENTS,
        recursiveFileLookup=True,
        pathGlobFilter=keys.SHARE_GLOB,
    )
    dump_name = F.substring_index(
        root_dir.scanned_file(), f".{_DUMP_FORMAT.extension}", 1
    )
    return readings_df.select(dump_name.alias("dump_name"), *readings_df.columns)


def _dump_path(day: dt.date) -> str:
    return f"{_DUMP_FOLDER}/{keys.dump_name(day)}.{_DUMP_FORMAT.extension}"
