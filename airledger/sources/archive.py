"""Read the published files back as one table.

The archive is listed on the executors. Spark's built-in readers scan the large files, and also the
small files unless their count exceeds ``spark.airledger.maxScannedFiles``. Above that limit, tasks
fetch the small files directly.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airledger import schemas
from airledger.folders import Folder
from airledger.functions import keys
from airledger.operators.ranking import with_running_sums
from airledger.session import checkpoint, empty_dataframe
from airledger.settings import Archive
from airledger.sources import small_files
from airledger.sources.listing import list_objects

SCANNED_FILES_SETTING = "spark.airledger.maxScannedFiles"
DEFAULT_MAX_SCANNED_FILES = 1000

# Hive-style partition columns encoded in each file's path.
PARTITION_COLUMNS = {"locationid": "bigint", "year": "int", "month": "int"}

_LINE_END = "\r\n"

# Spark reader options for the published CSV dialect.
_PUBLISHED_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "lineSep": _LINE_END,
    "positiveInf": "inf",
    "negativeInf": "-inf",
    # The default buffer of a million characters would be reallocated for every small file.
    "inputBufferSize": "16384",
}

_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
# Requires a quoted timestamp, so fragments of a record split inside a quoted field cannot match.
_COMPLETE_RECORD_PATTERN = rf'\A-?\d++,-?\d++,{_QUOTED_FIELD_PATTERN},"[-+0-9T:]++"(?:,(?:{_QUOTED_FIELD_PATTERN}|[^",]++)){{5}}\z'


def reader_settings(file_format: str) -> tuple[str, dict[str, str]]:
    """Return the Spark data source name and options for a published file format."""
    return (
        ("parquet", {}) if file_format == "parquet" else ("csv", _PUBLISHED_CSV_OPTIONS)
    )


def with_partition_columns(schema: str) -> str:
    """Append the partition columns to a DDL schema string."""
    return ", ".join(
        [
            schema,
            *(f"{name} {data_type}" for name, data_type in PARTITION_COLUMNS.items()),
        ]
    )


def read_files(
    spark: SparkSession,
    archive: Archive,
    prefix: str | None = None,
    schema: str = schemas.RECORD,
) -> DataFrame:
    """Read the files under a prefix as ``file_key``, data columns and ``PARTITION_COLUMNS``.

    Reads the daily files by default. CSV cannot distinguish empty strings or NaN from null, so all
    three are read as null.
    """
    source, options = reader_settings(archive.file_format)

    def fetch(files: DataFrame) -> DataFrame:
        if source == "parquet":
            df = small_files.parquet_rows(files, archive, schema)
            return df.select(
                "file_key", *StructType.fromDDL(schema).names, *PARTITION_COLUMNS
            )
        records = small_files.csv_records(files, archive).where("record != ''")
        parsed = records.withColumn("record", F.from_csv("record", schema, options))
        return parsed.select("file_key", "record.*", *PARTITION_COLUMNS)

    scan_options = {
        "format": source,
        "schema": with_partition_columns(schema),
        **options,
    }
    return _scan_or_fetch(
        spark, archive, prefix, scan_options, lambda df: df.drop("block"), fetch
    )


def read_archive(spark: SparkSession, archive: Archive) -> DataFrame:
    """Read all records from the daily files, each with its ``file_key``.

    ``location_id`` comes from the partition column, so filtering on it prunes partitions.
    """
    df = read_files(spark, archive)
    return df.withColumn("location_id", F.col("locationid")).drop(*PARTITION_COLUMNS)


def read_record_texts(spark: SparkSession, archive: Archive) -> DataFrame:
    """Read the plain CSV files as ``file_key`` and raw ``record`` text, without trailing CRLF."""

    def fetch(files: DataFrame) -> DataFrame:
        return small_files.csv_records(files, archive).select("file_key", "record")

    scan_options = {
        "format": "text",
        "schema": with_partition_columns("record string"),
        "lineSep": _LINE_END,
    }
    return _scan_or_fetch(spark, archive, None, scan_options, _parse_csv_records, fetch)


def count_published(
    spark: SparkSession, archive: Archive, location_days: DataFrame | None = None
) -> DataFrame:
    """Count the archive's ``files`` and their ``file_records`` per location-day.

    If ``location_days`` is given, only those are counted and tasks fetch no other files.
    """
    source, options = reader_settings(archive.file_format)
    location_day_columns = keys.parse_daily_key(F.col("file_key"))

    def filter_by_location_day(files: DataFrame) -> DataFrame:
        if location_days is None:
            return files
        matched = files.select("*", *location_day_columns).join(
            location_days, schemas.LOCATION_DAY_KEY, "semi"
        )
        return checkpoint(matched.select(files.columns))

    def count_per_file(df: DataFrame) -> DataFrame:
        return filter_by_location_day(df.groupBy("file_key").count())

    def fetch(files: DataFrame) -> DataFrame:
        return small_files.row_counts(filter_by_location_day(files), archive).where(
            "count > 0"
        )

    scan_options = {
        "format": source,
        "schema": with_partition_columns(schemas.RECORD),
        **options,
    }
    counts = _scan_or_fetch(spark, archive, None, scan_options, count_per_file, fetch)
    return counts.groupBy(*location_day_columns).agg(
        F.sum("count").alias("file_records"), F.count("*").alias("files")
    )


def _scan_or_fetch(
    spark: SparkSession,
    archive: Archive,
    prefix: str | None,
    scan_options: dict[str, str],
    transform_scan: Callable[[DataFrame], DataFrame],
    fetch: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Read each file once, using a Spark scan followed by ``transform_scan``, or ``fetch``."""
    prefix = f"{(prefix or archive.daily_prefix).rstrip('/')}/"
    bucket = Folder(spark, archive.store.uri(archive.bucket))
    files = _list_data_files(spark, archive, prefix)
    base_path = (bucket / prefix).uri
    is_small = F.col("size") <= small_files.MAX_BYTES

    def scan(paths: list[str]) -> DataFrame:
        reader = spark.read.options(
            basePath=base_path, pathGlobFilter=f"*.{archive.file_format}"
        )
        key = bucket.scanned_file()
        block_start = F.col("_metadata.file_block_start").alias("block")
        return transform_scan(
            reader.load(paths, **scan_options).select(
                key.alias("file_key"), "*", block_start
            )
        )

    num_files, num_small_files = files.agg(F.count("*"), F.count_if(is_small)).first()
    if not num_files:
        return transform_scan(
            empty_dataframe(
                spark, f"file_key string, {scan_options['schema']}, block bigint"
            )
        )
    if num_small_files <= int(
        spark.conf.get(SCANNED_FILES_SETTING, str(DEFAULT_MAX_SCANNED_FILES))
    ):
        return scan([base_path])
    fetched = fetch(files.where(is_small))
    if num_small_files == num_files:
        return fetched
    large_files = files.where(~is_small).select("file_key").collect()
    return scan([f"{bucket.uri}/{key}" for (key,) in large_files]).unionByName(fetched)


def _list_data_files(spark: SparkSession, archive: Archive, prefix: str) -> DataFrame:
    """List ``file_key``, ``size`` and ``PARTITION_COLUMNS`` for the files Spark would scan."""
    key = F.col("key")
    is_hidden = F.substr(key, F.lit(len(prefix))).rlike("/[_.]")
    partition_columns = (
        F.regexp_extract(key, f"/{name}=([^/]*)/", 1).try_cast(data_type).alias(name)
        for name, data_type in PARTITION_COLUMNS.items()
    )
    objects = list_objects(spark, archive.store, archive.bucket, prefix)
    data_files = objects.where(
        key.endswith(f".{archive.file_format}") & ~is_hidden
    ).where("size > 0")
    return data_files.select(key.alias("file_key"), "size", *partition_columns)


def _parse_csv_records(lines: DataFrame) -> DataFrame:
    """Extract complete CSV records from a text scan that split the files at every CRLF."""
    header = ",".join(f'"{name}"' for name in StructType.fromDDL(schemas.RECORD).names)
    lines = lines.where(F.col("record") != header)
    is_complete = F.col("record").rlike(_COMPLETE_RECORD_PATTERN)
    position = F.struct("block", F.monotonically_increasing_id()).alias("place")
    fragments = checkpoint(
        lines.where(~is_complete).select("file_key", position, "record")
    )
    return (
        lines.where(is_complete)
        .select("file_key", "record")
        .union(_reassemble_multiline_records(fragments))
    )


def _reassemble_multiline_records(fragments: DataFrame) -> DataFrame:
    """Reassemble records with embedded line breaks. A record ends when its quotes are balanced."""
    quote_count = F.regexp_count("record", F.lit('"'))
    window_args = (["place"], ["file_key"])
    with_quote_counts = with_running_sums(
        fragments, {"quotes": quote_count}, *window_args
    )
    with_record_numbers = with_running_sums(
        with_quote_counts,
        {"number": 1 - (F.col("quotes") - quote_count) % 2},
        *window_args,
    )
    sorted_fragments = F.sort_array(F.collect_list(F.struct("place", "record")))[
        "record"
    ]
    records = with_record_numbers.groupBy("file_key", "number").agg(
        F.array_join(sorted_fragments, _LINE_END)
    )
    return records.drop("number")
