"""DuckDB SQL equivalents of the queries in ``readings``."""

from airledger.plans.shared_sql import (
    DAY_END,
    HOUR_END,
    IS_IANA,
    NOW,
    LOCALIZED_READINGS_CTE,
    RECORD_COLUMNS,
    UTC_DAY,
    VALUE_STATS,
    day_start,
)

PUBLISHED_RECORDS = (
    f"WITH {LOCALIZED_READINGS_CTE} SELECT day, {RECORD_COLUMNS} FROM placed"
)

EXPORT_VIEW_DAY = f"""
WITH {LOCALIZED_READINGS_CTE}
SELECT {RECORD_COLUMNS}, measurands_id, source_id AS sensor, country, ismobile, provider
FROM placed
WHERE placed.datetime > {day_start("DATE '2023-11-05'")}
    AND placed.datetime <= {day_start("DATE '2023-11-06'")}
"""

SENSOR_DIMENSION = """
SELECT sensors_id, source_id AS sensor, site_name || '-' || sensor_systems_id AS location,
    measurands_id, measurand, units, sensor_nodes_id, geom.x AS lon, geom.y AS lat, ismobile,
    tzid AS tz
FROM sensors
JOIN measurands USING (measurands_id)
JOIN sensor_systems USING (sensor_systems_id)
JOIN sensor_nodes USING (sensor_nodes_id)
JOIN timezones ON gid = timezones_id
"""

TIMEZONES_BY_OFFSET = f"""
WITH known AS MATERIALIZED (SELECT tzid FROM timezones WHERE {IS_IANA}),
offsets AS (
    SELECT tzid, (epoch(timezone(tzid, {NOW})) - epoch({NOW}))::INTEGER AS offset_seconds FROM known
)
SELECT offset_seconds, (row_number() OVER (ORDER BY offset_seconds))::INTEGER AS position,
    list(tzid ORDER BY tzid) AS names
FROM offsets GROUP BY offset_seconds
"""

LOCATION_DAY_COUNTS = """
SELECT sensor_nodes_id, (timezone('UTC', datetime) - INTERVAL 1 SECOND)::DATE AS day,
    count(value) AS n
FROM measurements
JOIN sensors USING (sensors_id)
JOIN measurands USING (measurands_id)
JOIN sensor_systems USING (sensor_systems_id)
JOIN sensor_nodes USING (sensor_nodes_id)
LEFT JOIN sensor_versions USING (sensors_id)
WHERE sensors_id NOT IN (SELECT sensors_id FROM sensor_versions WHERE is_stale)
GROUP BY ALL
"""

UNEXPORTABLE_READINGS = f"""
SELECT sensors_id, reason, count(*) AS readings,
    min(datetime) AS first_datetime, max(datetime) AS last_datetime
FROM (
    SELECT measurements.*, CASE
        WHEN sensors.sensors_id IS NULL THEN 'no_sensor'
        WHEN measurands.measurands_id IS NULL THEN 'no_measurand'
        WHEN sensor_systems.sensor_systems_id IS NULL THEN 'no_system'
        WHEN sensor_nodes.sensor_nodes_id IS NULL THEN 'no_node'
        WHEN gid IS NULL THEN 'no_zone'
        WHEN ({IS_IANA}) IS NOT TRUE THEN 'unknown_zone' END AS reason
    FROM measurements
    LEFT JOIN sensors USING (sensors_id)
    LEFT JOIN measurands USING (measurands_id)
    LEFT JOIN sensor_systems USING (sensor_systems_id)
    LEFT JOIN sensor_nodes USING (sensor_nodes_id)
    LEFT JOIN timezones ON gid = timezones_id
)
WHERE reason IS NOT NULL GROUP BY ALL
"""

REPEATED_READINGS = """
SELECT sensors_id, datetime, count(*) AS copies, count(DISTINCT value) AS distinct_values,
    min(added_on) AS first_added_on, max(added_on) AS last_added_on,
    first(value ORDER BY added_on DESC, value DESC NULLS LAST) AS latest_value
FROM measurements GROUP BY ALL HAVING count(*) > 1
"""

HOURLY_ROLLUP = f"""
SELECT sensors_id, {HOUR_END} AS hour_end, count(*) AS readings, {VALUE_STATS}
FROM measurements GROUP BY ALL
"""

HOURLY_ROLLUP_REFRESH = f"""
SELECT sensors_id, {HOUR_END} AS hour_end,
    count(*) FILTER (added_on <= TIMESTAMPTZ '2023-11-06 00:00:00+00') AS readings_before,
    count(*) AS readings, {VALUE_STATS}
FROM measurements GROUP BY ALL HAVING readings > readings_before
"""

LOCAL_DAY_ROLLUP = f"""
WITH {LOCALIZED_READINGS_CTE},
bounded AS (
    SELECT *, epoch_us({day_start("day")}) AS opens, epoch_us({DAY_END}) AS closes FROM placed
)
SELECT sensors_id, day, sensor_nodes_id AS location_id, {VALUE_STATS},
    (count(DISTINCT ceil((epoch_us(datetime) - opens) / 36e8)) FILTER (isfinite(value)))::INTEGER
        AS hours_with_value,
    ceil(max(closes - opens) / 36e8)::INTEGER AS hours_in_day
FROM bounded GROUP BY ALL
"""

LATE_DATA_REWRITES = f"""
WITH {LOCALIZED_READINGS_CTE}, bounded AS (SELECT *, {DAY_END} AS day_end FROM placed)
SELECT sensor_nodes_id, day, count(*) AS readings,
    count(*) FILTER (added_on > day_end) AS late_readings,
    count(DISTINCT (epoch_us(added_on) - 1) // 600000000) AS eager_writes,
    count(DISTINCT (epoch_us(greatest(added_on, day_end)) - 1) // 600000000) AS waiting_writes
FROM bounded GROUP BY ALL
"""

DUMP_UTC_DAYS = f"""
SELECT strftime({UTC_DAY}, 'measurements_v0_%Y%m%d000000')
    || strftime({UTC_DAY} + 1, '_%Y%m%d000000') AS dump_name, *
FROM measurements
"""
