"""Tests for CLI commands and events as invoked by a scheduler."""

import json

import pytest

from airledger import cli
from airledger.jobs import dumps
from airledger.store import Store
from tests.builders import (
    make_log_row,
    make_reading,
    make_network_tables,
    list_stored_files,
)


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Return a function that runs a CLI command and returns its stdout.

    The input tables hold four days of readings, three of which have export log entries.
    """
    dates = ["2023-11-01", "2023-11-02", "2023-11-03"]
    readings = [make_reading(11, f"{date} 12:00") for date in [*dates, "2023-11-04"]]
    log_rows = [make_log_row(1, date) for date in dates]
    for name, df in make_network_tables(
        spark, measurements=readings, export_logs=log_rows
    ).items():
        df.coalesce(1).write.parquet(f"{tmp_path}/tables/{name}.parquet")

    def run_command(command: str, *args: str) -> str:
        path_options = {
            "event": ("tables", "state", "destination"),
            "stream": ("tables", "state", "destination"),
            "query": ("tables",),
            "sql": ("destination", "results"),
        }[command]
        paths = {
            name: tmp_path / name.replace("destination", "store")
            for name in path_options
        }
        options = [f"--{name}={path}" for name, path in paths.items()]
        cli.main([command, *args, *options], spark)
        return capsys.readouterr().out.strip()

    return run_command


def event(method: str, **kwargs) -> str:
    return json.dumps({"method": method, "args": kwargs})


def test_default_event_exports_batch_and_persists_log(run, tmp_path):
    assert run("event", "--limit=2", "--format=csv") == '{"rows_taken": 2}'
    assert list(list_stored_files(tmp_path)) == [
        "location-1-20231101.csv",
        "location-1-20231102.csv",
    ]
    assert run("event", event("check", limit=-1), "--format=csv") == '{"rows_taken": 2}'
    assert run("event", event("ping")) == '{"rows_taken": 3}'
    assert run("event", event("runs")) == '{"rows_taken": 1}'
    assert run("event", event("publish_locations")) == '{"rows_taken": 2}'


def test_note_arrivals_marks_new_day_for_export(run, tmp_path):
    assert run("event", event("note_arrivals", day="2023-11-05")) == '{"rows_taken": 0}'
    assert run("event", event("note_arrivals", day="2023-11-04")) == '{"rows_taken": 1}'
    export_event = event("export", day="2023-11-04", with_abandoned=True, run_id="noon")
    assert run("event", export_event) == '{"rows_taken": 1}'
    assert list(list_stored_files(tmp_path)) == ["location-1-20231104.csv.gz"]


def test_one_location_day_can_be_exported_and_queried(spark, run, tmp_path):
    assert (
        run("event", event("export", node=1, day="2023-11-02")) == '{"rows_taken": 1}'
    )
    assert list(list_stored_files(tmp_path)) == ["location-1-20231102.csv.gz"]
    result_path = run("sql", "SELECT location FROM records")
    assert spark.read.csv(result_path, header=True).first()["location"] == "Quay-10"


def test_dump_writes_to_backup_bucket(spark, run, tmp_path):
    assert run("event", event("dump", day="2023-11-03")) == '{"rows_taken": 1}'
    assert (
        dumps.read_dumps(spark, Store(f"{tmp_path}/store"), "air-backups").count() == 1
    )


def test_stream_command_processes_backlog_and_exits(run, tmp_path):
    run("stream")
    assert len(list_stored_files(tmp_path)) == 4
