"""Object store usage metrics derived from access logs.

``lines`` has the columns ``log_key`` and ``line``. ``requests`` is the output of
``sources.access_logs.parse_requests``.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.functions import keys, times
from airledger.operators import inventory
from airledger.operators.columns import with_columns_once
from airledger.operators.joins import broadcast_if_small
from airledger.operators.ranking import with_row_numbers
from airledger.session import checkpoint
from airledger.sources import access_logs

DIMENSIONS = ["user", "ip", "agent", "method"]
LOGS_PER_HOUR = 5

# 2^14 HyperLogLog buckets give distinct counts a standard error of about 0.8 percent.
_HLL_BITS = 14

_SKETCH_MERGE_TASKS = 100


def request_counts(requests: DataFrame) -> DataFrame:
    """Count requests per ``dimension`` and ``value`` for all ``DIMENSIONS`` in a single scan."""
    unpivoted = requests.unpivot([], DIMENSIONS, "dimension", "value")
    return unpivoted.groupBy("dimension", "value").agg(F.count("*").alias("requests"))


def ranked_request_counts(requests: DataFrame) -> DataFrame:
    """Return ``request_counts`` with a ``position`` rank per dimension, most frequent first."""
    ranked = with_row_numbers(
        request_counts(requests), [F.desc("requests"), "value"], ["dimension"]
    )
    return ranked.drop("position_total")


def sample_hours(
    lines: DataFrame, hours: int, logs_per_hour: int = LOGS_PER_HOUR, seed: str = ""
) -> DataFrame:
    """Sample ``hours`` hours and return the lines of the first log objects in each.

    The sample is deterministic for a given ``seed``.
    """
    objects = lines.select("log_key").distinct()
    first_objects = _first_objects_per_hour(objects, logs_per_hour)
    # The result is bounded: at most ``hours`` lists of ``logs_per_hour`` keys each.
    keys_per_hour = first_objects.groupBy("hour").agg(
        F.collect_list("log_key").alias("log_keys")
    )
    sampled_hours = keys_per_hour.orderBy(F.md5(F.concat(F.lit(seed), "hour"))).limit(
        hours
    )
    sampled_keys = broadcast_if_small(
        sampled_hours.select(F.explode("log_keys").alias("log_key"))
    )
    return lines.join(sampled_keys, "log_key", "left_semi")


def sample_calendar(lines: DataFrame, logs_per_hour: int = LOGS_PER_HOUR) -> DataFrame:
    """Return the first log objects and their line counts for each hour on four fixed schedules."""
    delivery_hour = access_logs.extract_delivery_hour(F.col("log_key"))
    day = times.parse_compact_date(
        F.replace(F.col("hour").substr(1, 10), F.lit("-"), F.lit(""))
    )
    hour_of_day = F.col("hour").substr(12, 2)
    is_mid_month = F.dayofmonth(day) == 15
    is_month_end = day == F.last_day(day)
    schedules = {
        "daily": (hour_of_day == "12") & day.isNotNull(),
        "semi_monthly": (hour_of_day == "06") & (is_mid_month | is_month_end),
        "two_monthly": (hour_of_day == "06") & is_month_end & (F.month(day) % 2 == 1),
        "half_yearly": (hour_of_day == "06") & is_mid_month & F.month(day).isin(3, 9),
    }
    matched_schedules = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in schedules.items()))
    )
    hour_start = F.timestamp_micros(
        F.unix_date(day) * times.MICROS_PER_DAY
        + hour_of_day.cast("bigint") * times.MICROS_PER_HOUR
    )

    candidates = lines.where(delivery_hour.substr(12, 2).isin("06", "12"))
    objects = candidates.groupBy("log_key").agg(F.count("*").alias("lines"))
    return _first_objects_per_hour(objects, logs_per_hour).select(
        F.explode(matched_schedules).alias("schedule"),
        "log_key",
        hour_start.alias("hour"),
        "position",
        "lines",
    )


def downloads_by_location(requests: DataFrame, nodes: DataFrame) -> DataFrame:
    """Aggregate successful downloads, distinct clients and days, and bytes sent per location."""
    downloads = requests.where(_is_download() & F.col("status").isin(200, 206))
    with_location_day = inventory.with_location_day_from_key(
        downloads.select("key", "ip", "bytes_sent")
    )
    totals = (
        with_location_day.where(F.col("day").isNotNull())
        .groupBy("sensor_nodes_id")
        .agg(
            F.count("*").alias("downloads"),
            F.count_distinct("ip").alias("clients"),
            F.count_distinct("day").alias("days"),
            F.sum("bytes_sent").alias("bytes_sent"),
        )
    )
    enriched = totals.join(nodes, "sensor_nodes_id", "left")
    return enriched.select(
        "sensor_nodes_id", "site_name", "provider", *totals.columns[1:]
    )


def unread_storage_by_prefix(requests: DataFrame, objects: DataFrame) -> DataFrame:
    """Summarize total and never-requested storage per layout prefix of one bucket's ``objects``."""
    raw_key_counts = requests.where(_is_download()).groupBy("key").count()
    decoded_key_counts = raw_key_counts.groupBy(
        access_logs.decode_request_key(F.col("key")).alias("key")
    ).agg(F.sum("count").alias("requests"))
    is_unread = F.col("requests").isNull()
    return (
        objects.join(decoded_key_counts, "key", "left")
        .groupBy(keys.layout_prefix(F.col("key")).alias("prefix"))
        .agg(
            F.count("*").alias("objects"),
            F.sum("size").alias("total_bytes"),
            F.sum(F.zeroifnull("requests")).alias("requests"),
            F.count_if(is_unread).alias("unread_objects"),
            F.sum(F.when(is_unread, F.col("size")).otherwise(0)).alias("unread_bytes"),
        )
    )


def hourly_traffic(requests: DataFrame) -> DataFrame:
    """Aggregate requests, errors and bytes per UTC hour and method, in batch or streaming mode."""
    hour_start = times.hour_start(F.col("time")).alias("hour_start")
    grouped = _with_request_time(requests).groupBy(hour_start, "method")
    return grouped.agg(
        F.count("*").alias("requests"),
        F.count_if(F.col("status").between(400, 599)).alias("errors"),
        F.sum("bytes_sent").alias("bytes_sent"),
    )


def daily_distinct_counts(requests: DataFrame) -> DataFrame:
    """Estimate distinct clients and keys per UTC day, plus a grand total row with a null day.

    The grand total merges the daily sketches, so the logs are parsed only once.
    """
    sketch_columns = {"clients": "ip", "distinct_keys": "key"}
    daily = checkpoint(
        _with_request_time(requests)
        .groupBy(times.utc_date(F.col("time")).alias("day"))
        .agg(
            F.count("*").alias("requests"),
            *(
                F.hll_sketch_agg(column, _HLL_BITS).alias(name)
                for name, column in sketch_columns.items()
            ),
        )
    )
    grand_total = daily.agg(
        F.zeroifnull(F.sum("requests")).alias("requests"),
        *(F.hll_union_agg(name).alias(name) for name in sketch_columns),
    )
    estimates = {
        name: F.zeroifnull(F.hll_sketch_estimate(name)) for name in sketch_columns
    }
    return daily.unionByName(grand_total, allowMissingColumns=True).withColumns(
        estimates
    )


def frequent_downloads(requests: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find keys with at least ``min_share`` of all download requests, without shuffling by key.

    The frequent-items sketch is sized for a maximum error of ``min_share / 4``, so every qualifying
    key is reported and none below ``min_share / 2`` is. Per-task sketches are merged in two stages
    so that no single task has to merge them all.
    """
    max_items_tracked = math.ceil(16 / min_share)
    sketches = (
        requests.where(_is_download())
        .groupBy(F.spark_partition_id() % _SKETCH_MERGE_TASKS)
        .agg(
            F.expr(f"approx_top_k_accumulate(key, {max_items_tracked}) AS sketch"),
            F.count("*").alias("n"),
        )
    )
    merge_expr = f"approx_top_k_combine(sketch, {max_items_tracked})"
    summary = sketches.groupBy(F.lit(True)).agg(
        F.expr(
            f"approx_top_k_estimate({merge_expr}, {math.ceil(2 / min_share)}) AS top"
        ),
        F.sum("n").alias("total_requests"),
    )
    estimates = summary.select(
        F.inline("top").alias("key", "requests"), "total_requests"
    )
    return estimates.where(
        F.col("requests") >= 0.75 * min_share * F.col("total_requests")
    )


def _is_download() -> Column:
    return F.col("method") == access_logs.DOWNLOAD_METHOD


def _with_request_time(requests: DataFrame) -> DataFrame:
    parsed = with_columns_once(
        requests, time=access_logs.parse_request_time(F.col("date"))
    )
    return parsed.where(F.col("time").isNotNull())


def _first_objects_per_hour(objects: DataFrame, limit: int) -> DataFrame:
    """Keep the first ``limit`` objects per hour in key order, adding ``hour`` and ``position``.

    Spark applies the limit within each task before the shuffle.
    """
    hour_window = Window.partitionBy("hour").orderBy("log_key")
    return (
        objects.withColumn("hour", access_logs.extract_delivery_hour(F.col("log_key")))
        .where(F.col("hour").isNotNull())
        .withColumn("position", F.row_number().over(hour_window))
        .where(F.col("position") <= limit)
    )
