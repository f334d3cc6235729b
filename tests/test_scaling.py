"""Tests for query plan scalability properties that results on small data cannot reveal."""

import itertools
import random
import re
from dataclasses import replace
from fractions import Fraction
from unittest import mock

import pytest
from pyspark.sql import functions as F

from airledger import schemas, session
from airledger.jobs import hourly, ingest, maintenance, publish
from airledger.operators import ranking, records, sensors, traffic
from airledger.operators.joins import BROADCAST_SETTING, broadcast_if_small
from airledger.plans import access, export_log, older_feeds, readings, storage
from airledger.sinks import named_files
from airledger.sources import feeds
from airledger.sources.listing import list_objects
from airledger.store import Store
from tests.builders import (
    day,
    make_df,
    make_reading,
    collect_sorted_rows,
    make_network_tables,
    utc,
    make_workspace,
)


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": 1000})

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        readings.published_records,
        readings.location_day_counts,
        export_log.pending_location_days,
        export_log.export_error_summary,
        storage.superseded_legacy_copies,
        storage.unlogged_archive_objects,
        access.unread_storage,
        older_feeds.realtime_attribution_counts,
    ],
)
def test_reports_avoid_python_udfs_and_nested_loop_or_cartesian_joins(
    spark, data_dir, plan_of, query
):
    plan = plan_of(query(spark, data_dir))
    assert not any(
        operator in plan for operator in ("Python", "Arrow", "NestedLoop", "Cartesian")
    )


def test_sensor_join_does_not_shuffle_readings(spark, data_dir, plan_of):
    assert "hashpartitioning(sensors_id" not in plan_of(
        readings.published_records(spark, data_dir)
    )


@pytest.fixture
def stored_readings(spark, tmp_path):
    """Return Parquet-backed readings for two sensors on three days spanning five weeks."""
    dates = ["2023-10-01", "2023-10-20", "2023-11-05"]
    rows = [
        make_reading(sensor_id, f"{date} 12:00")
        for sensor_id in (11, 21)
        for date in dates
    ]
    make_df(spark, schemas.MEASUREMENTS, rows).write.parquet(str(tmp_path / "readings"))
    return spark.read.parquet(str(tmp_path / "readings"))


def assert_date_ranges_pushed_down(
    plan: str, first_end: str, second_start: str
) -> None:
    [pushed_filters] = re.findall(
        r"PushedFilters: (.*Or\(And\(GreaterThanOrEqual\(datetime.*)", plan
    )
    assert f"LessThanOrEqual(datetime,{first_end}" in pushed_filters
    assert f"GreaterThanOrEqual(datetime,{second_start}" in pushed_filters
    assert "EqualTo(sensors_id,11)" in pushed_filters


def test_export_pushes_down_date_and_sensor_filters(spark, stored_readings, plan_of):
    day_rows = [(1, day("2023-10-01"), 1), (1, day("2023-11-05"), 1)]
    days_df = make_df(spark, "sensor_nodes_id bigint, day date, count bigint", day_rows)
    sensors_df = sensors.get_exportable_sensors(make_network_tables(spark))
    selection = records.select_days(stored_readings, sensors_df, days_df)
    plan = plan_of(selection.placed.select("day"))
    assert_date_ranges_pushed_down(plan, "2023-10-02", "2023-11-04")
    assert "ReadSchema: struct<sensors_id:bigint,datetime:timestamp>" in plan
    assert "FileScan" not in plan_of(selection.day_sizes)


def test_refresh_scans_only_affected_days_and_sensors(stored_readings, plan_of):
    is_late = F.expr("sensors_id = 11 AND day(datetime) <> 20")
    added_on = F.when(is_late, utc("2023-12-01")).otherwise(F.col("added_on"))
    readings_df = stored_readings.withColumn("added_on", added_on)
    plan = hourly.refresh(mock.Mock(upsert=plan_of), readings_df, utc("2023-11-30"))
    assert_date_ranges_pushed_down(plan, "2023-10-02", "2023-11-05")


def test_lines_are_parsed_once_regardless_of_filters(spark, data_dir, plan_of):
    assert (
        plan_of(access.downloads_by_location(spark, data_dir)).count(r"\[(.+?)\]") == 1
    )
    json_plan = plan_of(older_feeds.realtime_attribution_counts(spark, data_dir))
    assert json_plan.count('{"~end":1}') == 1


def test_broadcast_depends_on_byte_size_and_not_row_count(spark, configure, plan_of):
    configure({BROADCAST_SETTING: 1000, "spark.sql.autoBroadcastJoinThreshold": -1})
    for length, is_broadcast in ((1, True), (1000, False)):
        lookup_df = spark.range(3).withColumn("text", F.repeat(F.lit("x"), length))
        joined_df = spark.range(100).join(broadcast_if_small(lookup_df), "id")
        assert ("BroadcastHashJoin" in plan_of(joined_df)) == is_broadcast


def test_skewed_group_is_ranked_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    rng = random.Random(3)
    rows = [(rng.choice([None, None, None, "a"]), key, key % 17) for key in range(1000)]
    df = make_df(
        spark, "grp string, key bigint, size bigint", rng.sample(rows, len(rows))
    )

    running_sums_df = ranking.with_running_sums(
        df, {"so_far": F.col("size")}, ["key"], ["grp"]
    )
    quantiles_df = ranking.exact_quantiles(df, "grp", "size", {"p95": Fraction("0.95")})
    for group in (None, "a"):
        sizes = [size for group_key, _, size in rows if group_key == group]
        in_group = F.col("grp").eqNullSafe(group)
        sums = [
            total
            for _, total in collect_sorted_rows(
                running_sums_df.where(in_group), "key", "so_far"
            )
        ]
        assert sums == list(itertools.accumulate(sizes))
        p95_rank = -(-len(sizes) * 95 // 100)
        assert collect_sorted_rows(quantiles_df.where(in_group)) == [
            (group, len(sizes), sorted(sizes)[p95_rank - 1])
        ]
    partition_ids_df = (
        running_sums_df.withColumn("task", F.spark_partition_id())
        .where("grp IS NULL")
        .select("task")
    )
    assert partition_ids_df.distinct().count() > 1


def test_frequent_keys_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    id_col = F.col("id")
    key_col = F.when(id_col % 500 == 0, "frequent").when(id_col % 1002 == 1, "rare")
    requests_df = spark.range(500_000).select(
        F.coalesce(key_col, id_col.cast("string")).alias("key"),
        F.lit("REST.GET.OBJECT").alias("method"),
    )
    [(frequent_key, estimate, total)] = collect_sorted_rows(
        traffic.frequent_downloads(requests_df)
    )
    assert (frequent_key, total) == ("frequent", 500_000)
    assert abs(estimate - 1000) <= 250


def test_shared_folder_has_no_local_fallback_on_cluster():
    cluster_spark = mock.Mock()
    cluster_spark.sparkContext.master = "yarn"
    cluster_spark.sparkContext.getCheckpointDir.return_value = (
        cluster_spark.conf.get.return_value
    ) = None
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.get_shared_folder(cluster_spark)


def test_lines_from_single_file_are_repartitioned_evenly(spark):
    lines_df = make_df(
        spark, "path string, line string", [("realtime/a", "{}")] * 80 + [("lcs/b", "")]
    )
    repartitioned_df = feeds.repartition_feed_lines(
        lines_df, feeds.REALTIME, lines_per_task=10
    )
    row_counts = [
        n
        for (n,) in collect_sorted_rows(
            repartitioned_df.groupBy(F.spark_partition_id()).count(), "count"
        )
    ]
    assert len(row_counts) == 8 and sum(row_counts) == 80 and max(row_counts) <= 12


def test_object_listing_is_not_auto_broadcast(spark, tmp_path, plan_of):
    store = Store(str(tmp_path))
    store.bucket("x").put("a/b", b"c", public=True)
    listing_df = list_objects(spark, store, "x")
    assert "Broadcast" not in plan_of(listing_df.join(listing_df.select("key"), "key"))


def test_format_comparison_caps_csv_files_at_rows_per_task(spark, tmp_path, configure):
    configure({session.ROWS_PER_TASK_SETTING: 10})
    published_df = spark.range(35, numPartitions=1).toDF("location_id")
    sizes = collect_sorted_rows(
        publish.compare_format_sizes(published_df, str(tmp_path)),
        "format",
        "records",
        "files",
    )
    assert sizes == [("csv", 35, 4), ("csv.gz", 35, 4), ("parquet", 35, 1)]


@pytest.fixture
def busy_sensor(spark, configure):
    """Build skewed readings (2,000 for one sensor, one for another) with broadcasting disabled."""
    configure({BROADCAST_SETTING: -1, session.ROWS_PER_TASK_SETTING: 250})
    rows = [
        make_reading(11, f"2023-11-01 12:{n // 60:02d}:{n % 60:02d}", n)
        for n in range(2000)
    ]
    rows += [
        make_reading(21, "2023-11-01 12:00", 2000),
        make_reading(99, "2023-11-01 12:00"),
    ]
    readings_df = make_df(spark, schemas.MEASUREMENTS, rows).coalesce(1)
    return readings_df, sensors.get_exportable_sensors(make_network_tables(spark))


def assert_balanced_across_tasks(df) -> None:
    values, partition_ids = zip(
        *collect_sorted_rows(df.select("value", F.spark_partition_id()))
    )
    assert (
        values == tuple(range(2001))
        and max(map(partition_ids.count, set(partition_ids))) < 600
    )


def test_published_records_balance_skewed_sensor_across_tasks(busy_sensor):
    assert_balanced_across_tasks(records.build_published_records(*busy_sensor))


def test_select_days_balances_skewed_sensor_across_tasks(spark, busy_sensor):
    day_rows = [(1, day("2023-11-01"), 2000), (2, day("2023-11-01"), 1)]
    days_df = make_df(spark, "sensor_nodes_id bigint, day date, count bigint", day_rows)
    assert_balanced_across_tasks(records.select_days(*busy_sensor, days_df).placed)


def test_ingest_deduplicates_only_against_readings_in_batch_time_ranges(
    spark, stored_readings
):
    existing_rows = [(11, utc("2023-10-01 12:00")), (21, utc("2023-11-05 12:00"))]
    new_row = (21, utc("2023-11-05 13:00"))
    batch_df = make_df(
        spark, "sensors_id bigint, datetime timestamp", [*existing_rows, new_row]
    )
    assert (
        collect_sorted_rows(
            ingest._get_existing_keys_in_range(batch_df, stored_readings)
        )
        == existing_rows
    )
    assert collect_sorted_rows(
        ingest._filter_new_readings(batch_df, stored_readings.union(stored_readings))
    ) == [new_row]


@pytest.fixture
def joins_of(spark, tmp_path, monkeypatch, plan_of):
    """Return a function that captures the plans of a listing-only maintenance job on one legacy file."""
    key = "records/csv.gz/country=xa/location-1-20231101.csv.gz"
    plans = []
    log_row = {"sensor_nodes_id": 1, "day": day("2023-11-01"), "records": 1, "key": key}
    workspace = make_workspace(
        spark,
        tmp_path,
        export_logs=[log_row | {"exported_on": utc("2023-11-02")}],
        object_listing=[("air-archive", key, 6, utc("2023-11-02"))],
    )

    def capture_plan_and_checkpoint(df):
        plans.append(plan_of(df))
        return session.checkpoint(df)

    monkeypatch.setattr(maintenance, "checkpoint", capture_plan_and_checkpoint)
    return lambda job: plan_of(job(replace(workspace, listing_only=True))) + "".join(
        plans
    )


def test_migration_never_broadcasts_listing(joins_of):
    assert (
        re.findall(r"(\w+Join) \[.*_key", joins_of(maintenance.migrate))
        == ["SortMergeJoin"] * 2
    )


def test_audit_never_broadcasts_listing(joins_of):
    assert re.findall(r"(\w+Join) \[.*_key", joins_of(maintenance.audit)) == [
        "SortMergeJoin"
    ]


def test_migrate_listed_never_broadcasts_days(joins_of):
    joins = re.findall(r"(\w+Join) \[.*day#", joins_of(maintenance.migrate_listed))
    assert joins == ["SortMergeJoin"] * 2


def test_select_days_without_counts_joins_once_and_does_not_materialize_readings(
    spark, stored_readings, configure, plan_of
):
    configure({BROADCAST_SETTING: -1})
    days_df = make_df(
        spark, "sensor_nodes_id bigint, day date", [(1, day("2023-10-20"))]
    )
    sensors_df = sensors.get_exportable_sensors(make_network_tables(spark))
    selection = records.select_days(stored_readings, sensors_df, days_df)
    plan = plan_of(selection.placed)
    assert plan.count("FileScan") == plan.count("ShuffledHashJoin") == 1
    assert collect_sorted_rows(selection.placed, "location", "day") == [
        ("Quay-10", day("2023-10-20"))
    ]
    assert collect_sorted_rows(selection.day_sizes) == [(1, day("2023-10-20"), 1)]


@pytest.mark.parametrize("job", [publish.publish_days, publish.publish_months])
def test_large_file_write_rejoins_only_readings_for_its_node(
    spark, busy_sensor, tmp_path, monkeypatch, job
):
    join_spy = mock.Mock(wraps=records.join_lookup)
    monkeypatch.setattr(records, "join_lookup", join_spy)
    receipts_df = job(*busy_sensor, make_workspace(spark, tmp_path).archive)
    assert collect_sorted_rows(receipts_df, "sensor_nodes_id", "records") == [
        (1, 2000),
        (2, 1),
    ]
    assert [call.args[0].count() for call in join_spy.call_args_list] == [2002, 2000]


def test_node_timezone_and_coordinates_are_pruned_before_file_sort(
    spark, stored_readings
):
    sensors_df = sensors.get_exportable_sensors(make_network_tables(spark))
    selection = records.select_days(stored_readings, sensors_df)
    nodes_df = make_df(spark, "sensor_nodes_id bigint", [(2,)])
    for selected_df in (selection.placed, selection.of_nodes(nodes_df)):
        assert not {"tz", "ismobile", "node_lat", "node_lon", "added_on"} & set(
            selected_df.columns
        )
        output_rows = collect_sorted_rows(
            selected_df.select(records.record_columns()), "datetime", "lat", "lon"
        )
        assert output_rows[0] == ("2023-10-01T05:00:00-07:00", 34.0, -118.0)


@pytest.mark.parametrize("job", [publish.publish_days, publish.publish_months])
@pytest.mark.parametrize("length, limit", [(4, str(2**31 - 1)), (10_000, None)])
def test_arrow_batch_byte_limit_applies_only_with_long_strings(
    spark, tmp_path, monkeypatch, job, length, limit
):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_run = named_files._run
    observed_limits = []

    def capture_limit_and_run(*args):
        observed_limits.append(spark.conf.get(config_key, None))
        return original_run(*args)

    monkeypatch.setattr(named_files, "_run", capture_limit_and_run)
    rows_by_table = {
        "measurands": [(1, "p" * length)],
        "measurements": [make_reading(11, "2023-11-01 12:00")],
    }
    workspace = make_workspace(spark, tmp_path, **rows_by_table)
    receipts_df = job(workspace.readings, workspace.sensors, workspace.archive)
    assert collect_sorted_rows(receipts_df, "records") == [(1,)]
    assert observed_limits == [limit] and spark.conf.get(config_key, None) is None
