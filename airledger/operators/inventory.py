"""Inventory reports built from an object store listing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.functions import grants, keys, times
from airledger.functions.numbers import KIB, MIB, ceil_div
from airledger.operators import ledger
from airledger.operators.columns import with_columns_once
from airledger.operators.joins import broadcast_materialized_if_small
from airledger.operators.ranking import with_running_sums
from airledger.schemas import LOCATION_DAY_KEY, OBJECT
from airledger.session import checkpoint


def filter_by_prefix(listing_df: DataFrame, bucket: str, prefix: str = "") -> DataFrame:
    """Return the objects in ``bucket`` whose key starts with ``prefix``."""
    return listing_df.where(
        (F.col("bucket") == bucket) & F.col("key").startswith(prefix)
    )


def with_location_day_from_key(df: DataFrame) -> DataFrame:
    """Add ``sensor_nodes_id`` and ``day`` parsed from ``key``. Both are null if parsing fails."""
    parsed_df = with_columns_once(df, named=keys.extract_location_day(F.col("key")))
    return parsed_df.select(*df.columns, "named.*")


def storage_usage_by_prefix(listing_df: DataFrame) -> DataFrame:
    """Aggregate object counts and sizes per bucket and layout prefix."""
    object_count = F.count("*")
    total_bytes = F.sum("size")
    return listing_df.groupBy(
        "bucket", keys.layout_prefix(F.col("key")).alias("prefix")
    ).agg(
        object_count.alias("objects"),
        total_bytes.alias("total_bytes"),
        (total_bytes / MIB).alias("total_mib"),
        (total_bytes / KIB / object_count).alias("mean_kib"),
    )


def page_totals(objects_df: DataFrame, page_size: int) -> DataFrame:
    """Paginate one bucket's objects in key order and compute per-page and running totals."""
    sums = {"running_objects": F.lit(1), "running_bytes": F.col("size")}
    running_df = with_running_sums(
        objects_df.select("key", "size"), sums, order_by=["key"]
    )
    pages_df = running_df.groupBy(
        ceil_div(F.col("running_objects"), page_size).alias("page")
    ).agg(
        F.min("key").alias("first_key"),
        F.count("*").alias("objects"),
        F.sum("size").alias("page_bytes"),
        F.max("running_objects").alias("running_objects"),
        F.max_by("running_bytes", "running_objects").alias("running_bytes"),
    )
    mean_kib = F.col("running_bytes") / KIB / F.col("running_objects")
    return pages_df.withColumn("running_mean_kib", mean_kib)


def grant_report(objects_df: DataFrame) -> DataFrame:
    """Return one row per object and grant. An object without grants gets one row at position 0."""
    flagged_df = objects_df.withColumn("is_public", grants.is_public(F.col("grants")))
    exploded_df = flagged_df.select(
        "*", F.posexplode_outer("grants").alias("index", "grant")
    )
    return exploded_df.select(
        "key",
        F.zeroifnull(F.col("index") + 1).alias("position"),
        "last_modified",
        F.col("grant.type").alias("grantee_type"),
        "grant.permission",
        "is_public",
    )


def build_dump_manifest(listing_df: DataFrame, bucket: str) -> DataFrame:
    """List a bucket's backup dumps with ``path``, ``day``, ``added`` time and ``size`` in KiB.

    A dump is a single object or a directory of numbered part files written by ``jobs.dumps``.
    """
    dump_key = F.regexp_replace("key", keys.SHARE_PATTERN, "/")
    return (
        filter_by_prefix(listing_df, bucket, keys.DUMP_PREFIX)
        .groupBy(
            keys.object_uri(bucket, dump_key).alias("path"),
            keys.extract_dump_day(dump_key).alias("day"),
        )
        .agg(F.max("last_modified").alias("added"), (F.sum("size") / KIB).alias("size"))
        .where(F.col("day").isNotNull())
    )


def dump_coverage(readings_df: DataFrame, manifest_df: DataFrame) -> DataFrame:
    """Report each UTC day's backup status and how many readings arrived since its last backup."""
    dumps_df = checkpoint(
        manifest_df.groupBy("day").agg(
            F.count("*").alias("dumps"), F.max("added").alias("dumped_on")
        )
    )
    needs_backup = F.col("dumped_on").isNull() | (
        F.col("added_on") > F.col("dumped_on")
    )
    counts_df = (
        readings_df.select(times.period_day(F.col("datetime")).alias("day"), "added_on")
        .join(broadcast_materialized_if_small(dumps_df), "day", "left")
        .groupBy("day")
        .agg(
            F.count("*").alias("readings"),
            F.count_if(needs_backup).alias("unsaved_readings"),
        )
    )
    status = (
        F.when(F.col("dumps") == 0, "no_dump")
        .when(F.col("readings") == 0, "no_readings")
        .when(F.col("unsaved_readings") > 0, "stale")
        .otherwise("ok")
    )
    metric_cols = ("readings", "dumps", "dumped_on", "unsaved_readings")
    combined_df = counts_df.unionByName(dumps_df, allowMissingColumns=True)
    daily_df = combined_df.groupBy("day").agg(
        *(F.max(name).alias(name) for name in metric_cols)
    )
    return daily_df.fillna(0).withColumn("status", status)


def find_unlogged_objects(
    listing_df: DataFrame, log_df: DataFrame, bucket: str, extension: str
) -> DataFrame:
    """Return objects under ``records/`` that no log row references, classified by ``kind``."""
    effective_keys_df = with_columns_once(log_df, logged_key=ledger.effective_key())
    logged_df = effective_keys_df.select(
        *keys.resolve_bucket_and_key(F.col("logged_key"), bucket, extension)
    ).toDF(*OBJECT)
    stored_df = listing_df.where(F.col("key").startswith("records/")).select(
        *OBJECT, "size"
    )
    unlogged_df = with_location_day_from_key(
        stored_df.join(logged_df.distinct(), OBJECT, "left_anti")
    )
    known_days_df = log_df.select(*LOCATION_DAY_KEY, F.lit(True).alias("known"))
    kind = (
        F.when(F.col("day").isNull(), "not_a_record")
        .when(F.col("known"), "other_copy")
        .otherwise("unknown_day")
    )
    return unlogged_df.join(known_days_df, LOCATION_DAY_KEY, "left").select(
        *OBJECT, "size", kind.alias("kind")
    )


def find_superseded_copies(
    listing_df: DataFrame, bucket: str, extension: str
) -> DataFrame:
    """Classify legacy-layout files, marking those with a same-size public successor deletable."""
    legacy_df = listing_df.where(keys.is_legacy_layout(F.col("key"))).select(
        *OBJECT, "size"
    )
    legacy_copies_df = with_location_day_from_key(legacy_df).where(
        F.col("day").isNotNull()
    )
    successors_df = filter_by_prefix(
        listing_df, bucket, f"records/{extension}/locationid="
    ).select(
        F.col("key").alias("successor"),
        F.col("size").alias("successor_size"),
        grants.is_public(F.col("grants")).alias("successor_public"),
    )
    status = (
        F.when(F.col("successor").isNull(), "no_successor")
        .when(F.col("successor_size") != F.col("size"), "size_differs")
        .when(~F.col("successor_public"), "successor_private")
        .otherwise("deletable")
    )
    expected_key = keys.daily_key_column(
        F.col("sensor_nodes_id"), F.col("day"), extension
    )
    return legacy_copies_df.join(
        successors_df, expected_key == F.col("successor"), "left"
    ).select(
        *OBJECT, *LOCATION_DAY_KEY, "size", "successor_size", status.alias("verdict")
    )


def fit_size_regression(
    log_df: DataFrame, listing_df: DataFrame, bucket: str, extension: str
) -> DataFrame:
    """Return a one-row least-squares fit of published file size (KiB) against record count."""
    published_df = log_df.where(ledger.is_published() & F.col("key").isNotNull())
    resolved_df = published_df.select(
        "records", *keys.resolve_bucket_and_key(F.col("key"), bucket, extension)
    )
    points_df = resolved_df.toDF("records", *OBJECT).join(listing_df, OBJECT)
    x, y = F.col("records"), F.col("size") / KIB
    has_x_variance = F.min(x) < F.max(x)
    r_squared = F.when(F.min(y) == F.max(y), 1.0).otherwise(F.regr_r2(y, x))
    return points_df.agg(
        F.count("*").alias("files"),
        F.when(has_x_variance, F.regr_slope(y, x)).alias("kib_per_record"),
        F.when(has_x_variance, F.regr_intercept(y, x)).alias("intercept_kib"),
        F.when(has_x_variance, r_squared).alias("r_squared"),
    )
