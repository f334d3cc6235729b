"""Tests that approximate and sampled queries stay within their stated bounds of exact results."""

import collections

import numpy as np
import pytest

from airledger.plans import access, export_log, older_feeds, readings
from airledger.plans.older_feeds_sql import LEGACY_CTE
from airledger.plans.shared_sql import (
    REQUESTS_CTE,
    ATTEMPTS_CTE,
    daily_key,
    seconds_between,
)
from tests.builders import collect_sorted_rows
from tests.sql_check import connect


@pytest.fixture(scope="module")
def larger_dir(test_data) -> str:
    """Return the path to a dataset large enough to trigger sketch compression."""
    return str(test_data / "sf0.1")


def assert_is_quantile(estimate, values: np.ndarray, quantile: float) -> None:
    assert estimate in values
    assert (values < estimate).mean() <= quantile + 0.005
    assert (values <= estimate).mean() >= quantile - 0.005


@pytest.mark.parametrize("tables", ["data_dir", "larger_dir"])
def test_value_quantile_rank_error_is_within_half_a_percent(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    reference = connect(input_dir).sql(
        """SELECT measurands_id, list(value) FROM measurements JOIN sensors USING (sensors_id)
        JOIN measurands USING (measurands_id) WHERE isfinite(value) GROUP BY ALL"""
    )
    values_by_measurand = {
        measurand: np.array(values) for measurand, values in reference.fetchall()
    }
    result = readings.approx_value_quantiles(spark, input_dir).collect()
    assert {row.measurands_id: row.n for row in result} == {
        k: len(v) for k, v in values_by_measurand.items()
    }
    for row in result:
        for column, quantile in {
            "p05": 0.05,
            "p50": 0.5,
            "p95": 0.95,
            "p99": 0.99,
        }.items():
            assert_is_quantile(
                row[column], values_by_measurand[row.measurands_id], quantile
            )


@pytest.mark.parametrize("tables", ["data_dir", "larger_dir"])
def test_arrival_delay_rank_error_is_within_half_a_percent(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    reference = connect(input_dir).sql(
        f"""SELECT provider, list({seconds_between("datetime", "added_on")})
        FROM measurements JOIN sensors USING (sensors_id)
        JOIN sensor_systems USING (sensor_systems_id) JOIN sensor_nodes USING (sensor_nodes_id)
        GROUP BY ALL"""
    )
    delays_by_provider = {
        provider: np.array(delays) for provider, delays in reference.fetchall()
    }
    result = readings.approx_arrival_delay(spark, input_dir).collect()
    assert {row.provider: (row.n, row.max_seconds) for row in result} == {
        provider: (len(delays), delays.max())
        for provider, delays in delays_by_provider.items()
    }
    for row in result:
        for percentile in (50, 90, 99):
            assert_is_quantile(
                row[f"p{percentile}_seconds"],
                delays_by_provider[row.provider],
                percentile / 100,
            )


@pytest.mark.parametrize("tables", ["data_dir", "larger_dir"])
def test_distinct_client_counts_are_within_five_percent(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    reference = connect(input_dir).sql(
        f"""WITH {REQUESTS_CTE}
        SELECT requested_on::DATE AS day, count(*), count(DISTINCT ip), count(DISTINCT key)
        FROM requests WHERE requested_on IS NOT NULL GROUP BY ROLLUP (day) ORDER BY 1 NULLS FIRST"""
    )
    estimates = collect_sorted_rows(access.approx_daily_clients(spark, input_dir))
    for estimate, expected in zip(estimates, reference.fetchall(), strict=True):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


@pytest.mark.parametrize("tables", ["data_dir", "larger_dir"])
def test_top_downloads_include_all_frequent_keys_and_exclude_rare_keys(
    spark, request, tables
):
    input_dir = request.getfixturevalue(tables)
    sql = (
        f"WITH {REQUESTS_CTE} SELECT key FROM requests WHERE method = 'REST.GET.OBJECT'"
    )
    counts = collections.Counter(
        key for (key,) in connect(input_dir).sql(sql).fetchall()
    )
    total = counts.total()
    result = access.approx_top_downloads(spark, input_dir).collect()
    assert {row.key for row in result} >= {
        key for key, n in counts.items() if n >= 0.002 * total
    }
    for row in result:
        assert counts[row.key] >= 0.001 * total
        assert abs(row.requests - counts[row.key]) <= 0.001 * total
        assert row.total_requests == total


def test_export_time_model_matches_least_squares_on_holdout_set(spark, data_dir):
    successful_attempts = connect(data_dir).sql(f"""WITH {ATTEMPTS_CTE}
        SELECT records, get_ms + write_ms + update_ms AS ms, finished_on < '2023-11-01' AS training
        FROM tries WHERE records >= 0 ORDER BY attempt_id""")
    attempts_pdf = successful_attempts.df()
    train_pdf = attempts_pdf[attempts_pdf.training]
    holdout_pdf = attempts_pdf[~attempts_pdf.training]
    predictions = np.polyval(
        np.polyfit(train_pdf.records, train_pdf.ms, 1), holdout_pdf.records
    )
    result_pdf = (
        export_log.export_time_model(spark, data_dir).orderBy("attempt_id").toPandas()
    )
    assert list(result_pdf.actual_ms) == list(holdout_pdf.ms)
    assert list(result_pdf.predicted_ms) == pytest.approx(
        list(np.maximum(predictions, 0))
    )


def test_legacy_preview_samples_feed_without_replacement(spark, data_dir):
    feed_rows = (
        connect(data_dir)
        .sql(f"WITH {LEGACY_CTE} SELECT * EXCLUDE (path) FROM legacy")
        .fetchall()
    )
    preview_rows = collect_sorted_rows(older_feeds.legacy_preview(spark, data_dir))
    assert len(preview_rows) == 100
    assert collections.Counter(preview_rows) <= collections.Counter(feed_rows)
