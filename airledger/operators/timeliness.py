"""Metrics for ingestion delay, export lag and file rewrites caused by late-arriving data."""

import datetime as dt
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.functions import times
from airledger.functions.numbers import ceil_div
from airledger.operators import ledger, records
from airledger.operators.joins import broadcast_if_small
from airledger.operators.ranking import exact_quantiles
from airledger.operators.rollups import QUANTILE_ACCURACY
from airledger.operators.sensors import join_sensors_to_nodes
from airledger.schemas import LOCATION_DAY_KEY

EXPORT_INTERVAL = dt.timedelta(minutes=10)


def export_lag_quantiles(log: DataFrame, timezones: DataFrame) -> DataFrame:
    """Compute exact quantiles of seconds from local day end to latest export, per provider."""
    exported = ledger.with_day_bounds(
        log.where(F.col("exported_on").isNotNull()), timezones
    )
    lags = exported.withColumn(
        "lag", times.seconds_between(F.col("day_end"), F.col("exported_on"))
    )
    quantiles = {
        "median_seconds": Fraction("0.5"),
        "p95_seconds": Fraction("0.95"),
        "max_seconds": Fraction(1),
    }
    per_provider = exact_quantiles(lags, "provider", "lag", quantiles)
    return per_provider.withColumnRenamed("n", "location_days")


def arrival_delay_quantiles(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute approximate quantiles of seconds from measurement to ingestion, per provider."""
    quantiles = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
    lookup = broadcast_if_small(
        join_sensors_to_nodes(tables).select("sensors_id", "provider")
    )
    delay = times.seconds_between(F.col("datetime"), F.col("added_on"))
    approx_quantiles = F.percentile_approx(
        "delay", list(quantiles.values()), QUANTILE_ACCURACY
    )
    return (
        tables["measurements"]
        .select("sensors_id", delay.alias("delay"))
        .join(lookup, "sensors_id")
        .groupBy("provider")
        .agg(
            F.count("*").alias("n"),
            *(
                approx_quantiles[index].alias(name)
                for index, name in enumerate(quantiles)
            ),
            F.max("delay").alias("max_seconds"),
        )
    )


def rewrite_counts(
    readings: DataFrame, sensors: DataFrame, interval: dt.timedelta = EXPORT_INTERVAL
) -> DataFrame:
    """Count the scheduled runs that write each location-day's file.

    ``eager_writes`` assumes each run publishes the readings that have arrived so far.
    ``waiting_writes`` assumes runs wait until the day has ended, as the exporter does.
    """

    def get_next_run_index(timestamp: Column) -> Column:
        return ceil_div(
            F.unix_micros(timestamp), interval // dt.timedelta(microseconds=1)
        )

    added_on = F.col("added_on")
    day_end = F.col("day_end")
    per_run = (
        records.place(readings, sensors)
        .withColumn("day_end", records.day_bounds()[1])
        .groupBy(
            *LOCATION_DAY_KEY, "day_end", get_next_run_index(added_on).alias("run")
        )
        .agg(
            F.count("*").alias("readings"), F.count_if(added_on > day_end).alias("late")
        )
    )
    is_late_run = F.col("run") > get_next_run_index(day_end)
    return per_run.groupBy(LOCATION_DAY_KEY).agg(
        F.sum("readings").alias("readings"),
        F.sum("late").alias("late_readings"),
        F.count("*").alias("eager_writes"),
        (F.count_if(is_late_run) + F.bool_or(~is_late_run).cast("int")).alias(
            "waiting_writes"
        ),
    )
