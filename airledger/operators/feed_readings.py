"""Validate, merge and aggregate the older feeds. ``lines_df`` has ``path`` and ``line`` columns.

The ``validate_`` functions return one row per non-blank line. Valid rows have typed columns and a
null ``reason``. Only invalid rows keep ``path`` and ``line``, so the result is cheap to store.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.functions import times
from airledger.functions.numbers import finite_or_null, finite_number_sql
from airledger.operators.columns import with_columns_once
from airledger.operators.rollups import value_stats
from airledger.sources import feeds

SERIES_KEY = ["location", "parameter", "unit"]
JSON_FEEDS = (feeds.REALTIME, feeds.REALTIME_GZIPPED)


def select_valid(validated_df: DataFrame) -> DataFrame:
    """Return the typed columns of rows that passed validation."""
    return validated_df.where(F.col("reason").isNull()).drop("path", "line", "reason")


def select_invalid(validated_df: DataFrame) -> DataFrame:
    """Return the ``path``, ``line`` and ``reason`` of rows that failed validation."""
    return validated_df.where(F.col("reason").isNotNull()).select(
        "path", "line", "reason"
    )


def validate_json_readings(lines_df: DataFrame) -> DataFrame:
    """Parse and validate readings from both JSON feeds. Empty strings do not count as missing."""
    return _validate_readings(_parse_json_candidates(lines_df))


def validate_all_readings(lines_df: DataFrame) -> DataFrame:
    """Parse and validate readings from the JSON and legacy feeds, requiring a finite value.

    The legacy feed cannot distinguish empty strings from nulls, so they are treated as null in
    every feed.
    """
    legacy_df = feeds.parse(
        feeds.filter_feed_lines(lines_df, feeds.LEGACY), feeds.LEGACY
    )
    combined_df = _parse_json_candidates(
        feeds.repartition_feed_lines(lines_df, *JSON_FEEDS)
    ).union(
        _select_candidates(
            legacy_df, feeds.LEGACY, F.col("utc"), F.expr(finite_number_sql("value"))
        )
    )
    normalized_keys = {name: F.nullif(F.col(name), F.lit("")) for name in SERIES_KEY}
    return _validate_readings(
        combined_df.withColumns(
            normalized_keys | {"value": finite_or_null(F.col("value"))}
        )
    )


def validate_low_cost_readings(
    lines_df: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Parse and validate readings from the low-cost feed, retaining ``passthrough_cols``.

    Epoch timestamps in milliseconds are invalid.
    """
    parsed_df = feeds.parse(
        feeds.filter_feed_lines(lines_df, feeds.LOW_COST),
        feeds.LOW_COST,
        *passthrough_cols,
    )
    epoch = F.col("epoch")
    seconds = F.when(epoch.rlike(r"\A[0-9]{1,10}\z"), epoch.try_cast("bigint"))
    typed_df = with_columns_once(
        parsed_df,
        number=F.expr(finite_number_sql("value")),
        datetime=F.timestamp_seconds(seconds),
    ).withColumn("value", F.col("number"))
    return _validate_rows(
        typed_df, ["location", "value", "datetime"], F.lit(None), *passthrough_cols
    )


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Keep the highest value per series and timestamp, with the value range and row count."""
    return readings.groupBy(*SERIES_KEY, "datetime").agg(
        F.max("value").alias("value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.count("*").alias("copies"),
    )


def latest_per_series(readings: DataFrame) -> DataFrame:
    """Return the latest reading for each series, breaking ties by highest value.

    The ``readings`` column is a summed row weight, so this function can re-aggregate its output.
    """
    latest = F.max(F.struct("datetime", "value"))
    return readings.groupBy(SERIES_KEY).agg(
        latest["datetime"].alias("datetime"),
        latest["value"].alias("value"),
        F.sum("readings").alias("readings"),
    )


def hourly_stats_by_location(readings: DataFrame) -> DataFrame:
    """Compute statistics per location and UTC hour."""
    hour = times.hour_end(F.col("datetime")).alias("hour_end")
    return readings.groupBy("location", hour).agg(*value_stats())


def flatten_realtime(realtime_df: DataFrame) -> DataFrame:
    """Flatten JSON feed records, replacing the attribution array with its size."""
    return realtime_df.select(
        "path",
        F.col("date.utc").alias("date_utc"),
        F.col("date.local").alias("date_local"),
        "parameter",
        "location",
        "value",
        "unit",
        "city",
        F.array_size("attribution").alias("attributions"),
        F.col("averagingperiod.unit").alias("averaging_unit"),
        F.col("averagingperiod.value").alias("averaging_value"),
        "coordinates.*",
        "country",
        "sourcename",
        "sourcetype",
        "mobile",
    )


def attribution_counts(realtime_df: DataFrame) -> DataFrame:
    """Count readings, distinct locations and distinct countries per attribution name and URL."""
    attributions = F.array_distinct(F.array_compact("attribution"))
    attributed_df = with_columns_once(realtime_df, credits=attributions)
    location_counts_df = (
        attributed_df.select(F.inline("credits"), "location", "country")
        .groupBy("name", "url", "location", "country")
        .count()
    )
    return location_counts_df.groupBy("name", "url").agg(
        F.sum("count").alias("readings"),
        F.count_distinct("location").alias("locations"),
        F.count_distinct("country").alias("countries"),
    )


def legacy_location_stats(legacy_df: DataFrame) -> DataFrame:
    """Compute each location's value count and its lexicographic ("10" < "9") and numeric ranges."""
    numeric_value = F.expr(finite_number_sql("value"))
    # String min/max requires a sort. Pre-aggregating by value greatly reduces the rows to sort.
    value_counts_df = legacy_df.groupBy("location", "value").count()
    return value_counts_df.groupBy("location").agg(
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.sum(F.when(F.col("value").isNull(), 0).otherwise(F.col("count"))).alias(
            "count_value"
        ),
        F.min(numeric_value).alias("min_number"),
        F.max(numeric_value).alias("max_number"),
    )


def station_stats(old_archive_df: DataFrame, month: int) -> DataFrame:
    """Compute statistics per station and measurand for one calendar month across all years."""
    month_df = old_archive_df.where(F.col("month") == month)
    return month_df.groupBy("station", "measurand").agg(
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("avg_value"),
        F.count("*").alias("count_value"),
    )


def _parse_json_candidates(lines_df: DataFrame) -> DataFrame:
    parsed_df = feeds.parse(
        feeds.filter_feed_lines(lines_df, *JSON_FEEDS), feeds.REALTIME_PRECISE
    )
    return _select_candidates(
        parsed_df, feeds.REALTIME, F.col("date.utc"), F.col("value")
    )


def _select_candidates(
    parsed_df: DataFrame, feed: feeds.Feed, utc: Column, value: Column
) -> DataFrame:
    return parsed_df.select(
        "path",
        "line",
        F.when(~F.col("readable"), feed.defect).alias("defect"),
        *SERIES_KEY,
        times.parse_zulu(utc).alias("datetime"),
        value.alias("value"),
    )


def _validate_readings(candidates_df: DataFrame) -> DataFrame:
    return _validate_rows(
        candidates_df, [*SERIES_KEY, "value", "datetime"], F.col("defect")
    )


def _validate_rows(
    df: DataFrame, required_cols: list[str], parse_error: Column, *passthrough_cols: str
) -> DataFrame:
    null_errors = (
        F.when(F.col(name).isNull(), f"bad_{name}") for name in required_cols
    )
    validated_df = df.withColumn("reason", F.coalesce(parse_error, *null_errors))
    is_invalid = F.col("reason").isNotNull()
    source_cols = (
        F.when(is_invalid, F.col(name)).alias(name) for name in ("path", "line")
    )
    return validated_df.select(
        *required_cols, "reason", *source_cols, *passthrough_cols
    )
