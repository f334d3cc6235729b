"""DuckDB SQL equivalents of the queries in ``export_log``."""

from airledger.plans.shared_sql import (
    DAILY_URI,
    DAY_END,
    IS_ABANDONED,
    IS_AUDIT_CANDIDATE,
    IS_MOVE_CANDIDATE,
    IS_OUTDATED,
    IS_PENDING,
    NOW,
    LOCALIZED_READINGS_CTE,
    ATTEMPTS_CTE,
    ZONES_CTE,
    daily_key,
    day_start,
    source_object_columns,
    metadata_field,
    seconds_between,
)

LOG_RESET = f"""
WITH {LOCALIZED_READINGS_CTE}
SELECT sensor_nodes_id, day, coalesce(readings, records) AS records,
    coalesce(arrived_on, modified_on) AS modified_on,
    NULL::TIMESTAMPTZ AS queued_on, NULL::TIMESTAMPTZ AS exported_on, key, version
FROM export_logs FULL JOIN activity USING (sensor_nodes_id, day)
"""

LOG_MARK_MODIFIED = f"""
WITH {LOCALIZED_READINGS_CTE}
SELECT sensor_nodes_id, day, greatest(modified_on, arrived_on) AS modified_on, records, exported_on,
    CASE WHEN export_logs.day IS NULL THEN 'inserted'
        WHEN greatest(modified_on, arrived_on) IS DISTINCT FROM modified_on THEN 'updated'
        ELSE 'unchanged' END AS change
FROM export_logs FULL JOIN activity USING (sensor_nodes_id, day)
"""

PENDING_LOCATION_DAYS = f"""
WITH {ZONES_CTE}
SELECT sensor_nodes_id, day, {DAY_END} AS day_end, modified_on,
    if(exported_on IS NULL, 'never_exported', 'changed') AS reason
FROM export_logs JOIN zones USING (sensor_nodes_id) WHERE {IS_PENDING}
"""

CLAIM_EXPORT_BATCH = f"""
WITH {ZONES_CTE}
SELECT sensor_nodes_id, day,
    ((row_number() OVER (ORDER BY day, sensor_nodes_id) + 499) // 500)::INTEGER AS claim,
    queued_on AS previous_queued_on, {NOW} AS queued_on
FROM export_logs JOIN zones USING (sensor_nodes_id) WHERE {IS_PENDING} QUALIFY claim <= 2
"""

ABANDONED_LOCATION_DAYS = f"""
SELECT sensor_nodes_id, day, queued_on, exported_on,
    {seconds_between("queued_on", NOW)} AS waiting_seconds
FROM export_logs WHERE {IS_ABANDONED}
"""

OUTDATED_LOCATION_DAYS = f"""
SELECT sensor_nodes_id, day, version, records, exported_on FROM export_logs WHERE {IS_OUTDATED}
"""

MOVE_CANDIDATES = f"""
SELECT sensor_nodes_id, day, {source_object_columns("key")}, {daily_key()} AS to_key
FROM export_logs WHERE {IS_MOVE_CANDIDATE}
"""

CHECK_CANDIDATES = f"""
SELECT sensor_nodes_id, day, from_bucket AS bucket, from_key AS object_key, checked_on
FROM (SELECT *, {source_object_columns("key")} FROM export_logs WHERE {IS_AUDIT_CANDIDATE})
"""

LOCAL_DAY_BOUNDS = f"""
WITH {ZONES_CTE}
SELECT sensor_nodes_id, day, tz, {day_start("day")} AS day_start, {DAY_END} AS day_end,
    {seconds_between("day_start", "day_end")} AS seconds
FROM export_logs JOIN zones USING (sensor_nodes_id)
"""


def _metadata_timestamp(name: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d+)?[+-]\d\d(:\d\d)?"
    expr = metadata_field(name)
    return f"if(regexp_full_match({expr}, '{pattern}'), try_cast({expr} AS TIMESTAMPTZ), NULL)"


LOG_METADATA_DECODE = f"""
SELECT sensor_nodes_id, day,
    CASE WHEN NOT json_valid(metadata) THEN NULL
        WHEN json_type(metadata, '$.msec') LIKE '%BIGINT' THEN try_cast({metadata_field("msec")} AS BIGINT)
    END AS msec,
    {metadata_field("error")} AS error, {metadata_field("message")} AS message,
    {_metadata_timestamp("at")} AS error_at, {_metadata_timestamp("moved_on")} AS moved_on,
    {metadata_field("moved_from")} AS moved_from, coalesce(key, {metadata_field("Key")}) AS effective_key
FROM export_logs
"""

EXPORT_PROGRESS = """
SELECT count(*) AS total, CASE WHEN count(*) > 0 THEN count(exported_on) END AS exported
FROM export_logs
"""


def _backlog_plan_sql(condition: str) -> str:
    return f"""
    SELECT day, (row_number() OVER busiest)::INTEGER AS position, files,
        (sum(files) OVER busiest)::BIGINT AS running_files, running_files + 1000 AS batch_limit
    FROM (SELECT day, count(*) AS files FROM export_logs WHERE {condition} GROUP BY day)
    WINDOW busiest AS (ORDER BY files DESC, day) QUALIFY position <= 10
    """


MOVE_BACKLOG_PLAN = _backlog_plan_sql(
    f"""exported_on IS NOT NULL AND records > 0 AND {metadata_field("error")} IS NULL
    AND coalesce(key, {metadata_field("Key")}) ILIKE '%/country%'"""
)

CHECK_BACKLOG_PLAN = _backlog_plan_sql(IS_AUDIT_CANDIDATE)

RECONCILE_LOG_COUNTS = f"""
WITH {LOCALIZED_READINGS_CTE}
SELECT sensor_nodes_id, day,
    CASE WHEN export_logs.day IS NULL THEN 'unlogged'
        WHEN activity.day IS NULL THEN 'no_readings' ELSE 'count_differs' END AS problem,
    coalesce(readings, 0) AS readings, records AS logged_records,
    coalesce(modified_on > exported_on, false) AS noticed
FROM export_logs FULL JOIN activity USING (sensor_nodes_id, day)
WHERE export_logs.day IS NULL
    OR (exported_on IS NOT NULL AND records IS DISTINCT FROM coalesce(readings, 0))
"""

ARCHIVE_DAY_GAPS = """
WITH spans AS (
    SELECT sensor_nodes_id, day + 1 AS gap_start,
        lead(day) OVER (PARTITION BY sensor_nodes_id ORDER BY day) - 1 AS gap_end
    FROM export_logs WHERE exported_on IS NOT NULL AND records > 0
)
SELECT *, (gap_end - gap_start + 1)::INTEGER AS days, (
    SELECT count(*) FROM export_logs
    WHERE sensor_nodes_id = spans.sensor_nodes_id AND day BETWEEN gap_start AND gap_end
        AND exported_on IS NULL
)::INTEGER AS waiting_days
FROM spans WHERE gap_end >= gap_start
"""

EXPORT_LAG_BY_PROVIDER = f"""
WITH {ZONES_CTE}
SELECT provider, len(lags) AS location_days, lags[(len(lags) + 1) // 2] AS median_seconds,
    lags[(len(lags) * 95 + 99) // 100] AS p95_seconds, lags[-1] AS max_seconds
FROM (
    SELECT provider, list_sort(list({seconds_between(DAY_END, "exported_on")})) AS lags
    FROM export_logs JOIN zones USING (sensor_nodes_id)
    WHERE exported_on IS NOT NULL GROUP BY provider
)
"""

LOG_APPLY_ATTEMPTS = f"""
WITH {ATTEMPTS_CTE},
successes AS (
    SELECT DISTINCT ON (sensor_nodes_id, day) sensor_nodes_id, day, finished_on AS exported_on,
        records, CASE WHEN records > 0 THEN {DAILY_URI} END AS key, 1 AS version,
        false AS has_error, json_object('msec', get_ms + write_ms)::VARCHAR AS metadata
    FROM tries SEMI JOIN export_logs USING (sensor_nodes_id, day) WHERE records >= 0 ORDER BY age
),
exported AS (
    SELECT * FROM successes
    UNION ALL BY NAME SELECT * FROM export_logs ANTI JOIN successes USING (sensor_nodes_id, day)
),
failures AS (
    SELECT sensor_nodes_id, day, message, ['error', 'at', 'message'] AS noted
    FROM tries WHERE age = 1 AND records < 0
)
SELECT sensor_nodes_id, day, exported_on, records, key, version,
    noted IS NOT NULL OR has_error AS has_error, {metadata_field("msec")} AS msec,
    if(noted IS NULL, {metadata_field("message")}, message) AS message,
    coalesce(array_to_string(list_sort(list_distinct(list_concat(
        json_keys(CASE WHEN json_valid(metadata) THEN metadata END), noted
    ))), ','), '') AS metadata_names
FROM exported LEFT JOIN failures USING (sensor_nodes_id, day)
"""

EXPORT_RUN_SUMMARY = f"""
WITH {ATTEMPTS_CTE},
runs AS (
    SELECT run_id, count(*) AS attempted, count(*) FILTER (records >= 0) AS succeeded,
        round_even((epoch_us(max(finished_on)) - epoch_us(min(started_on))) / 1e6, 0)::BIGINT
            AS seconds,
        sum(get_ms) AS getting, sum(write_ms) AS writing, sum(update_ms) AS updating,
        nullif(sum(get_ms + write_ms + update_ms), 0) AS total
    FROM tries GROUP BY run_id
)
SELECT run_id, attempted, succeeded, seconds,
    round_even(100 * getting / total, 0)::INTEGER AS getting_pct,
    round_even(100 * writing / total, 0)::INTEGER AS writing_pct,
    round_even(100 * updating / total, 0)::INTEGER AS updating_pct,
    round_even(1000 * seconds / nullif(succeeded, 0), 0)::BIGINT AS rate_ms
FROM runs
"""

EXPORT_ERROR_SUMMARY = f"""
WITH {ATTEMPTS_CTE}
SELECT message, count(*) AS failures, count(DISTINCT (sensor_nodes_id, day)) AS location_days,
    count(*) FILTER (age = 1) AS unresolved,
    min(finished_on) AS first_seen, max(finished_on) AS last_seen
FROM tries WHERE records < 0 GROUP BY message
"""
