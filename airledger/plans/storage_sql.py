"""DuckDB SQL equivalents of the queries in ``storage``."""

from airledger.plans.shared_sql import (
    IS_AUDIT_CANDIDATE,
    IS_MOVE_CANDIDATE,
    IS_PUBLIC,
    LAYOUT_PREFIX,
    LOCATION_DAY_FROM_KEY,
    NOW,
    UTC_DAY,
    daily_key,
    source_object_columns,
    metadata_field,
)

_MOVES_CTE = f"""moves AS (
    SELECT *, CASE
        WHEN EXISTS (FROM object_listing WHERE bucket = from_bucket AND key = from_key)
            THEN 'copied'
        WHEN EXISTS (FROM object_listing WHERE bucket = 'air-archive' AND key = to_key)
            THEN 'present'
        ELSE 'missing' END AS outcome
    FROM (
        SELECT sensor_nodes_id, day, {source_object_columns("key")}, {daily_key()} AS to_key, key AS old_key
        FROM export_logs WHERE {IS_MOVE_CANDIDATE}
    )
)"""

MIGRATE_LAYOUT = f"""
WITH {_MOVES_CTE}
SELECT * EXCLUDE (old_key), if(outcome = 'missing', old_key, 's3://air-archive/' || to_key) AS key
FROM moves
"""

MIGRATE_FROM_LISTING = f"""
WITH {_MOVES_CTE},
found AS (
    SELECT key, {LOCATION_DAY_FROM_KEY} FROM object_listing
    WHERE bucket = 'air-archive' AND starts_with(key, 'records/csv.gz/country=')
)
SELECT found.*, CASE
    WHEN day IS NULL THEN 'unparsed' WHEN outcome IS NULL THEN 'skipped'
    WHEN outcome = 'missing' THEN 'missing' ELSE 'moved' END AS outcome
FROM found LEFT JOIN moves USING (sensor_nodes_id, day)
"""

AUDIT_ARCHIVE = f"""
SELECT sensor_nodes_id, day, from_bucket AS bucket, from_key AS object_key,
    CASE WHEN key IS NULL THEN 'missing' WHEN {IS_PUBLIC} THEN 'ok' ELSE 'repaired' END AS outcome,
    key IS NULL AS has_error, {NOW} AS checked_on
FROM (SELECT sensor_nodes_id, day, {source_object_columns("key")} FROM export_logs WHERE {IS_AUDIT_CANDIDATE})
LEFT JOIN object_listing ON bucket = from_bucket AND key = from_key
"""

AUDIT_PREFIX_GRANTS = f"""
SELECT key, position::INTEGER AS position, last_modified, grants[position].type AS grantee_type,
    grants[position].permission AS permission, {IS_PUBLIC} AS is_public
FROM (
    SELECT *, unnest(if(len(grants) > 0, generate_series(1, len(grants)), [0])) AS position
    FROM object_listing WHERE bucket = 'air-archive' AND starts_with(key, 'records/')
)
"""

DUMP_MANIFEST = r"""
SELECT 's3://air-backups/' || key AS path, coalesce(
    try_strptime(regexp_extract(key, '/measurements_v1_(\d{8})00_\d{8}00\.csv', 1), '%Y%m%d'),
    try_strptime(regexp_extract(key, '/measurements_v0_(\d{8})0{6}_\d{8}0{6}\.csv', 1), '%Y%m%d')
)::DATE AS day, last_modified AS added, size / 1024 AS size
FROM object_listing
WHERE bucket = 'air-backups' AND starts_with(key, 'measurements/measurements_') AND day IS NOT NULL
"""

DUMP_COVERAGE = f"""
WITH dumped AS (
    SELECT day, count(*) AS files, max(added) AS dumped_on FROM ({DUMP_MANIFEST}) GROUP BY day
),
days AS (
    SELECT day, count(added_on) AS readings, coalesce(files, 0) AS dumps, dumped_on,
        count(added_on) FILTER (dumped_on IS NULL OR added_on > dumped_on) AS unsaved_readings
    FROM (SELECT {UTC_DAY} AS day, added_on FROM measurements) FULL JOIN dumped USING (day)
    GROUP BY ALL
)
SELECT *, CASE WHEN dumps = 0 THEN 'no_dump' WHEN readings = 0 THEN 'no_readings'
    WHEN unsaved_readings > 0 THEN 'stale' ELSE 'ok' END AS status
FROM days
"""

STORAGE_FOOTPRINT = f"""
SELECT bucket, {LAYOUT_PREFIX} AS prefix, count(*) AS objects, sum(size)::BIGINT AS total_bytes,
    sum(size) / 1048576 AS total_mib, sum(size) / 1024 / count(*) AS mean_kib
FROM object_listing GROUP BY ALL
"""

LISTING_RUNNING_TOTALS = """
WITH pages AS (
    SELECT page, min(key) AS first_key, count(*) AS objects, sum(size)::BIGINT AS page_bytes
    FROM (
        SELECT *, (row_number() OVER (ORDER BY key) + 99) // 100 AS page
        FROM object_listing WHERE bucket = 'air-archive'
    )
    GROUP BY page
)
SELECT *, (sum(objects) OVER (ORDER BY page))::BIGINT AS running_objects,
    (sum(page_bytes) OVER (ORDER BY page))::BIGINT AS running_bytes,
    running_bytes / 1024 / running_objects AS running_mean_kib
FROM pages
"""

UNLOGGED_ARCHIVE_OBJECTS = f"""
WITH logged AS (SELECT {source_object_columns(f"coalesce(key, {metadata_field('Key')})")} FROM export_logs),
strays AS (
    SELECT bucket, key, size, {LOCATION_DAY_FROM_KEY}
    FROM object_listing ANTI JOIN logged ON bucket = from_bucket AND key = from_key
    WHERE starts_with(key, 'records/')
)
SELECT bucket, strays.key, size, CASE WHEN strays.day IS NULL THEN 'not_a_record'
    WHEN export_logs.day IS NULL THEN 'unknown_day' ELSE 'other_copy' END AS kind
FROM strays LEFT JOIN export_logs USING (sensor_nodes_id, day)
"""

SUPERSEDED_LEGACY_COPIES = f"""
WITH copies AS (
    SELECT bucket, key, {LOCATION_DAY_FROM_KEY}, size FROM object_listing
    WHERE key ILIKE '%/country=%' OR key ILIKE '%/provider=%'
),
successors AS (
    SELECT key AS successor, size AS successor_size, {IS_PUBLIC} AS is_public
    FROM object_listing WHERE bucket = 'air-archive'
)
SELECT copies.*, successor_size, CASE
    WHEN successor IS NULL THEN 'no_successor' WHEN successor_size <> size THEN 'size_differs'
    WHEN NOT is_public THEN 'successor_private' ELSE 'deletable' END AS verdict
FROM copies LEFT JOIN successors ON successor = {daily_key()} WHERE day IS NOT NULL
"""

SIZE_PER_RECORD_FIT = f"""
SELECT count(*) AS files,
    if(count(DISTINCT records) > 1, regr_slope(size / 1024, records), NULL) AS kib_per_record,
    if(count(DISTINCT records) > 1, regr_intercept(size / 1024, records), NULL) AS intercept_kib,
    if(count(DISTINCT records) > 1, regr_r2(size / 1024, records), NULL) AS r_squared
FROM (
    SELECT records, {source_object_columns("key")} FROM export_logs WHERE exported_on IS NOT NULL AND records > 0
)
JOIN object_listing ON bucket = from_bucket AND key = from_key
"""
