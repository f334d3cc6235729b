"""DuckDB SQL equivalents of the queries in ``exports``."""

from airledger.plans.shared_sql import (
    DAILY_URI,
    DAY_END,
    IS_OUTDATED,
    IS_PENDING,
    NOW,
    LOCALIZED_READINGS_CTE,
    RECORD_COLUMNS,
    VALUE_STATS,
    daily_key,
)

EXPORT_PENDING = f"""
WITH {LOCALIZED_READINGS_CTE}
SELECT sensor_nodes_id, day, coalesce(readings, 0) AS records,
    CASE WHEN readings > 0 THEN {DAILY_URI} END AS key,
    {NOW} AS queued_on, {NOW} AS exported_on, 1 AS version, false AS has_error
FROM (
    SELECT sensor_nodes_id, day FROM export_logs JOIN zones USING (sensor_nodes_id)
    WHERE {IS_PENDING}
)
LEFT JOIN activity USING (sensor_nodes_id, day)
"""

EXPORT_ALL = f"""
WITH {LOCALIZED_READINGS_CTE},
days AS (
    SELECT *, {DAY_END} <= {NOW} AS has_ended
    FROM (SELECT * FROM export_logs FULL JOIN activity USING (sensor_nodes_id, day))
    LEFT JOIN zones USING (sensor_nodes_id)
)
SELECT sensor_nodes_id, day, coalesce(readings, if(has_ended, 0, records)) AS records,
    CASE WHEN has_ended IS NOT TRUE THEN key WHEN readings > 0 THEN {DAILY_URI} END AS key,
    CASE WHEN has_ended THEN {NOW} END AS exported_on
FROM days
"""

EXPORT_LOCATION_DAYS = f"""
WITH {LOCALIZED_READINGS_CTE}
SELECT * REPLACE (
    nullif(lat, 'NaN') AS lat, nullif(lon, 'NaN') AS lon, nullif(value, 'NaN') AS value,
    nullif(parameter, '') AS parameter, nullif(units, '') AS units
)
FROM (
    SELECT {daily_key()} AS file_key, {RECORD_COLUMNS}
    FROM placed JOIN export_logs USING (sensor_nodes_id, day) WHERE has_error
)
"""

REEXPORT_OUTDATED = f"""
WITH {LOCALIZED_READINGS_CTE}
SELECT sensor_nodes_id, day, version AS old_version, records AS old_records, key AS old_key,
    coalesce(readings, 0) AS records, CASE WHEN readings > 0 THEN {DAILY_URI} END AS key,
    1 AS version, {NOW} AS exported_on
FROM (SELECT * FROM export_logs WHERE {IS_OUTDATED})
LEFT JOIN activity USING (sensor_nodes_id, day)
"""

DRAIN_OUTDATED = f"""
WITH {LOCALIZED_READINGS_CTE},
queue AS (
    SELECT day, readings, (row_number() OVER (ORDER BY day, sensor_nodes_id) + 499) // 500 AS batch
    FROM export_logs LEFT JOIN activity USING (sensor_nodes_id, day) WHERE {IS_OUTDATED}
),
batches AS (SELECT unnest(generate_series(1, count(*) // 500 + 1)) AS batch FROM queue)
SELECT batch::INTEGER AS round, count(day) AS location_days,
    coalesce(sum(readings), 0)::BIGINT AS records, min(day) AS first_day, max(day) AS last_day,
    (SELECT count(*) FROM queue AS later WHERE later.batch > batches.batch) AS remaining
FROM batches LEFT JOIN queue USING (batch) GROUP BY batch
"""

EXPORT_PARQUET_ARCHIVE = f"""
WITH {LOCALIZED_READINGS_CTE} SELECT {daily_key(extension="parquet")} AS file_key, {RECORD_COLUMNS} FROM placed
"""


def _csv_quoted_text(expr: str) -> str:
    return f"""'"' || replace(coalesce({expr}, ''), '"', '""') || '"'"""


def _csv_number(expr: str) -> str:
    return f"""coalesce(nullif({expr}, 'NaN')::VARCHAR, '""')"""


EXPORT_CSV_DIALECT = f"""
WITH {LOCALIZED_READINGS_CTE}
SELECT {daily_key(extension="csv")} AS file_key, concat_ws(
    ',', sensor_nodes_id, sensors_id, {_csv_quoted_text("location")}, {_csv_quoted_text("local_text")},
    {_csv_number("lat")}, {_csv_number("lon")}, {_csv_quoted_text("measurand")}, {_csv_quoted_text("units")}, {_csv_number("value")}
) AS record
FROM placed
"""

ARCHIVE_MONTHLY_STATS = f"""
WITH {LOCALIZED_READINGS_CTE}
SELECT sensor_nodes_id AS location_id, year(day)::INTEGER AS year, month(day)::INTEGER AS month,
    nullif(measurand, '') AS parameter, nullif(units, '') AS units, count(*) AS readings,
    {VALUE_STATS}
FROM placed GROUP BY ALL
"""

DUMP_LOCATION_METADATA = """
WITH equipment AS (
    SELECT sensor_nodes_id,
        list({sensors_id: sensors_id, parameter: measurand, units: units} ORDER BY sensors_id)
            AS sensors
    FROM sensors JOIN measurands USING (measurands_id) JOIN sensor_systems USING (sensor_systems_id)
    GROUP BY ALL
),
published AS (
    SELECT sensor_nodes_id, count(*) AS total, min(day) AS first_day, max(day) AS last_day
    FROM export_logs WHERE exported_on IS NOT NULL AND records > 0 GROUP BY ALL
)
SELECT sensor_nodes_id AS location_id, site_name, country, provider, ismobile, geom.y AS lat,
    geom.x AS lon, tzid AS tz, coalesce(sensors, []) AS sensors,
    coalesce(total, 0) AS published_days, first_day, last_day
FROM sensor_nodes LEFT JOIN timezones ON gid = timezones_id
LEFT JOIN equipment USING (sensor_nodes_id) LEFT JOIN published USING (sensor_nodes_id)
"""
