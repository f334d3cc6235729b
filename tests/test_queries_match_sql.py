"""Tests that every query expressible in SQL exactly matches its DuckDB reference result."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from airledger.cli import discover_queries
from airledger.operators.joins import BROADCAST_SETTING
from airledger.session import ROWS_PER_TASK_SETTING
from tests.sql_check import assert_matches_sql

QUERIES = discover_queries()

# Estimates, samples and measurements of real files. ``test_open_ended_queries`` covers them.
QUERIES_WITHOUT_SQL = {
    "approx_arrival_delay",
    "approx_daily_clients",
    "approx_top_downloads",
    "approx_value_quantiles",
    "export_time_model",
    "legacy_preview",
}


def get_reference_sql(name: str) -> str:
    return getattr(
        importlib.import_module(f"{QUERIES[name].__module__}_sql"), name.upper()
    )


def compare(spark, data_dir: str, name: str) -> None:
    assert_matches_sql(
        QUERIES[name](spark, data_dir), get_reference_sql(name), data_dir
    )


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir):
    """Run the selected comparisons concurrently, since each is mostly single-core query planning."""
    selected_tests = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    query_names = [item.callspec.params["name"] for item in selected_tests]
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(compare, spark, data_dir, name) for name in query_names
        }


@pytest.mark.parametrize(
    "name",
    [
        "access_log_counts",
        "export_lag_by_provider",
        "hourly_rollup_refresh",
        "listing_running_totals",
        "repeated_readings",
    ],
)
def test_large_data_code_paths_match_reference_sql(spark, data_dir, configure, name):
    configure(
        {
            BROADCAST_SETTING: -1,
            ROWS_PER_TASK_SETTING: 100,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    compare(spark, data_dir, name)
