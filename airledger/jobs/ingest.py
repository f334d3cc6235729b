"""Ingest readings from the low-cost sensor feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.functions import times
from airledger.jobs import export
from airledger.jobs.workspace import Workspace
from airledger.operators import feed_readings, pruning
from airledger.operators.joins import broadcast_if_small, join_lookup
from airledger.schemas import MEASUREMENT_KEY
from airledger.session import checkpoint, get_rows_per_task, compute_num_tasks
from airledger.sinks.keyed_table import KeyedTable


def ingest_low_cost(workspace: Workspace, lines: DataFrame) -> DataFrame:
    """Insert the feed's new readings, mark their days as pending export, and return the readings.

    ``lines`` has ``path``, ``line_no`` and ``line``. A line is valid if it is well-formed and its
    source id matches exactly one sensor; all others go to the ``quarantine`` table. Lines are
    deduplicated by sensor and timestamp, keeping the last. Existing readings are never updated,
    so the load is idempotent.

    The days are marked before the readings are stored. If the job stops in between, the next run
    still treats those readings as new, and marks their days again.
    """
    positioned_df = lines.selectExpr(
        "*", "struct(path, line_no) AS place", "line AS text"
    )
    validated_df = feed_readings.validate_low_cost_readings(
        positioned_df, "place", "text"
    )
    validated_df = checkpoint(_resolve_sensor_ids(validated_df, workspace))
    invalid_df = validated_df.where(F.col("reason").isNotNull())
    quarantine(workspace).upsert(
        invalid_df.selectExpr("place.*", "text AS line", "reason")
    )

    last_value = F.max(F.struct("place", "value"))["value"].alias("value")
    valid_df = (
        validated_df.where(F.col("reason").isNull())
        .groupBy(MEASUREMENT_KEY)
        .agg(last_value)
    )
    valid_df = checkpoint(valid_df)

    null_coord = F.lit(None).cast("double")
    extra_columns = {
        "lat": null_coord,
        "lon": null_coord,
        "added_on": times.timestamp_literal(workspace.now),
    }
    new_df = checkpoint(
        _filter_new_readings(valid_df, workspace.readings).withColumns(extra_columns)
    )
    export.note_arrivals(workspace, new_df)
    return workspace.ingested.upsert(new_df)


def quarantine(workspace: Workspace) -> KeyedTable:
    """Return the table of rejected non-blank lines, each with its ``reason``."""
    folder = f"{workspace.state_folder}/refused_lines"
    schema = "path string, line_no bigint, line string, reason string"
    return KeyedTable(workspace.spark, folder, schema, ["path", "line_no"])


def _filter_new_readings(valid_df: DataFrame, readings: DataFrame) -> DataFrame:
    """Anti-join against ``readings`` on sensor and timestamp, with bounded rows per task."""
    spark, existing_df = valid_df.sparkSession, checkpoint(
        _get_existing_keys_in_range(valid_df, readings)
    )
    num_tasks = compute_num_tasks(
        spark, valid_df.count() + existing_df.count(), get_rows_per_task(spark)
    )
    valid_df, existing_df = (
        df.repartition(num_tasks, *MEASUREMENT_KEY) for df in (valid_df, existing_df)
    )
    return valid_df.join(existing_df.hint("merge"), MEASUREMENT_KEY, "anti")


def _get_existing_keys_in_range(valid_df: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the keys of stored readings within each sensor's time range in ``valid_df``."""
    timestamp = F.col("datetime")
    ranges_df = valid_df.groupBy("sensors_id").agg(F.min(timestamp), F.max(timestamp))
    ranges_df = checkpoint(ranges_df.toDF("sensors_id", "first", "last"))
    day_ranges = pruning.collect_day_ranges(valid_df, times.utc_date(timestamp))
    pruned_df = readings.where(
        pruning.during(timestamp, day_ranges)
        & pruning.build_id_filter("sensors_id", ranges_df)
    )
    joined_df = join_lookup(
        pruned_df.select(MEASUREMENT_KEY), ranges_df, *MEASUREMENT_KEY
    )
    return joined_df.where(timestamp.between(F.col("first"), F.col("last"))).select(
        MEASUREMENT_KEY
    )


def _resolve_sensor_ids(validated_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Add each line's ``sensors_id``, and a ``reason`` if its location is unknown or ambiguous."""
    by_location = workspace.tables["sensors"].groupBy(
        F.col("source_id").alias("location")
    )
    lookup_df = by_location.agg(
        F.min("sensors_id").alias("sensors_id"), F.count("*").alias("sensors")
    )
    sensor_count = F.col("sensors")
    lookup_error = F.when(sensor_count.isNull(), "unknown_sensor").when(
        sensor_count > 1, "ambiguous_sensor"
    )
    joined_df = validated_df.join(broadcast_if_small(lookup_df), "location", "left")
    return joined_df.withColumn("reason", F.coalesce("reason", lookup_error))
