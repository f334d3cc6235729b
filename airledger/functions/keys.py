"""Build and parse the object keys of the archive."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from airledger.functions.times import parse_compact_date

# The published key layouts, as printf templates so that Spark and Python build identical keys.
DAILY_KEY_TEMPLATE = (
    "records/%s/locationid=%d/year=%04d/month=%02d/location-%d-%04d%02d%02d.%s"
)
MONTHLY_KEY_TEMPLATE = (
    "monthly/%s/locationid=%d/year=%04d/month=%02d/location-%d-%04d%02d.%s"
)

# Captures the node ID and day from a key in any layout.
LOCATION_DAY_PATTERN = r"/location-([0-9]+)-([0-9]{8})"

# Backup dumps: the key prefix, and patterns that capture the day in both naming versions.
DUMP_PREFIX = "measurements/measurements_"
DUMP_PATTERNS = (
    r"/measurements_v1_([0-9]{8})00_[0-9]{8}00\.csv",
    r"/measurements_v0_([0-9]{8})000000_[0-9]{8}000000\.csv",
)

# Name template, regex and glob for the numbered shard files in a table's directory.
SHARE_NAME = "share-%05d.%s"
SHARE_PATTERN = r"/share-([0-9]+)\.[a-z.]+$"
SHARE_GLOB = "share-*"

_S3_BUCKET_PATTERN = r"\As3://([^/]+)/"


def daily_key(extension: str, node: int, day: dt.date) -> str:
    """Build the object key of a location-day's file."""
    partition_values = (node, day.year, day.month)
    return DAILY_KEY_TEMPLATE % (
        extension,
        *partition_values,
        *partition_values,
        day.day,
        extension,
    )


def monthly_key(extension: str, node: int, year: int, month: int) -> str:
    """Build the object key of a location-month's compacted file."""
    return MONTHLY_KEY_TEMPLATE % (
        extension,
        node,
        year,
        month,
        node,
        year,
        month,
        extension,
    )


def daily_key_column(node: Column, day: Column, extension: str) -> Column:
    """Build the same key as ``daily_key``, as a column expression."""
    partition_values = (node, F.year(day), F.month(day))
    suffix = F.lit(extension)
    return F.format_string(
        DAILY_KEY_TEMPLATE,
        suffix,
        *partition_values,
        *partition_values,
        F.dayofmonth(day),
        suffix,
    )


def parse_daily_key(key: Column) -> tuple[Column, Column]:
    """Parse ``sensor_nodes_id`` and ``day`` from a key built by ``daily_key``."""
    node, date_str = (
        F.regexp_extract(key, r"/location-(-?[0-9]+)-([0-9]{8})\.", group)
        for group in (1, 2)
    )
    return node.try_cast("bigint").alias("sensor_nodes_id"), parse_compact_date(
        date_str
    ).alias("day")


def object_uri(bucket: str, key: Column) -> Column:
    """Build the ``s3://`` URI used in the export log, regardless of where the bucket is stored."""
    return F.concat(F.lit(f"s3://{bucket}/"), key)


def resolve_bucket_and_key(
    logged_key: Column, default_bucket: str, extension: str
) -> tuple[Column, Column]:
    """Split a logged key into bucket and key. Old log rows may lack the bucket or the extension."""
    with_extension = F.concat(logged_key, F.lit(f".{extension}"))
    uri = F.when(logged_key.endswith(extension), logged_key).otherwise(with_extension)
    bucket = F.nullif(F.regexp_extract(uri, _S3_BUCKET_PATTERN, 1), F.lit(""))
    return F.coalesce(bucket, F.lit(default_bucket)), F.regexp_replace(
        uri, _S3_BUCKET_PATTERN, ""
    )


def extract_location_day(key: Column) -> Column:
    """Extract a struct of ``sensor_nodes_id`` and ``day`` from a key; null unless both parse."""
    node = F.regexp_extract(key, LOCATION_DAY_PATTERN, 1).try_cast("bigint")
    day = parse_compact_date(F.regexp_extract(key, LOCATION_DAY_PATTERN, 2))
    location_day = F.struct(node.alias("sensor_nodes_id"), day.alias("day"))
    return F.when(node.isNotNull() & day.isNotNull(), location_day)


def is_country_layout(key: Column) -> Column:
    """Return whether a logged key still uses the layout partitioned by country."""
    return key.rlike("(?i)/country")


def is_legacy_layout(key: Column) -> Column:
    """Return whether an object is stored under a country or provider partition."""
    return key.rlike("(?i)/(?:country|provider)=")


def layout_prefix(key: Column) -> Column:
    """Return the key up to and including its first ``=``, or else its first ``/``, or else ""."""
    return F.regexp_extract(key, r"\A(?:[^=]*+=|[^/]*+/)", 0)


def dump_name(day: dt.date) -> str:
    """Build a UTC day's backup name, like ``measurements_v0_20231105000000_20231106000000``."""
    return (
        f"measurements_v0_{day:%Y%m%d}000000_{day + dt.timedelta(days=1):%Y%m%d}000000"
    )


def extract_dump_day(key: Column) -> Column:
    """Extract the day from a backup's key; null for any other key."""
    candidates = [
        parse_compact_date(F.regexp_extract(key, pattern, 1))
        for pattern in DUMP_PATTERNS
    ]
    return F.coalesce(*candidates)
