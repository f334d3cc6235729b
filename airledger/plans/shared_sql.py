"""DuckDB SQL fragments shared by the ``*_sql`` modules."""

NOW = "TIMESTAMPTZ '2023-11-13 06:00:00+00'"


def day_start(day: str, zone: str = "tz") -> str:
    """Return SQL for the start of a local day, offset from 23:59:59 as midnight can be ambiguous."""
    before_midnight = f"({day})::TIMESTAMP - INTERVAL 1 SECOND"
    return f"to_timestamp(epoch(timezone({zone}, {before_midnight})) + 1)"


def daily_key(
    node_id: str = "sensor_nodes_id", day: str = "day", extension: str = "csv.gz"
) -> str:
    """Return SQL for the object key of a location-day's file."""
    return (
        f"('records/{extension}/locationid=' || {node_id} || strftime({day}, '/year=%Y/month=%m') "
        f"|| '/location-' || {node_id} || strftime({day}, '-%Y%m%d.{extension}'))"
    )


def source_object_columns(key: str) -> str:
    """Return SQL that parses a logged key into ``from_bucket`` and ``from_key`` columns."""
    return f"""
        coalesce(nullif(regexp_extract({key}, '^s3://([^/]+)/', 1), ''), 'air-archive')
            AS from_bucket,
        regexp_replace({key}, '^s3://[^/]+/', '') || if(ends_with({key}, 'csv.gz'), '', '.csv.gz')
            AS from_key"""


def metadata_field(name: str) -> str:
    """Return SQL that extracts a top-level field of the export log's JSON metadata as a string."""
    return f"json_extract_string(CASE WHEN json_valid(metadata) THEN metadata END, '$.{name}')"


def seconds_between(start: str, end: str) -> str:
    """Return SQL for the seconds elapsed between two timestamps, rounded down."""
    return f"floor((epoch_us({end}) - epoch_us({start})) / 1e6)::BIGINT"


DAY_END = day_start("day + 1")
DAILY_URI = f"('s3://air-archive/' || {daily_key()})"
HOUR_END = "to_timestamp((epoch_us(datetime) + 3599999999) // 3600000000 * 3600)"
UTC_DAY = "(timezone('UTC', datetime) - INTERVAL 1 MICROSECOND)::DATE"
IS_IANA = "tzid IN (SELECT name FROM pg_timezone_names())"

VALUE_STATS = """
    count(*) FILTER (isfinite(value)) AS value_count,
    min(value) FILTER (isfinite(value)) AS value_min,
    max(value) FILTER (isfinite(value)) AS value_max,
    avg(value) FILTER (isfinite(value)) AS value_avg"""

IS_PUBLIC = """coalesce(
    [g FOR g IN grants IF ends_with(g.uri, '/groups/global/AllUsers')][1].permission = 'READ', false
)"""

_KEY_EXTRACT_PREFIX = "regexp_extract(key, '/location-([0-9]+)-([0-9]{8})'"
NODE_FROM_KEY = f"try_cast({_KEY_EXTRACT_PREFIX}, 1) AS BIGINT)"
DAY_FROM_KEY = f"try_strptime({_KEY_EXTRACT_PREFIX}, 2), '%Y%m%d')::DATE"
LOCATION_DAY_FROM_KEY = f"""
    CASE WHEN {DAY_FROM_KEY} IS NOT NULL THEN {NODE_FROM_KEY} END AS sensor_nodes_id,
    CASE WHEN {NODE_FROM_KEY} IS NOT NULL THEN {DAY_FROM_KEY} END AS day"""

ZONES_CTE = f"""zones AS (
    SELECT sensor_nodes.*, tzid AS tz
    FROM sensor_nodes JOIN timezones ON gid = timezones_id
    WHERE {IS_IANA}
)"""

RECORD_COLUMNS = """
    sensor_nodes_id AS location_id, sensors_id, location, local_text AS datetime, lat, lon,
    measurand AS parameter, units, value"""

# Defines ``placed`` (one row per exportable reading) and ``activity`` (one row per location-day).
LOCALIZED_READINGS_CTE = f"""{ZONES_CTE},
joined AS MATERIALIZED (
    SELECT * FROM measurements
    JOIN sensors USING (sensors_id)
    JOIN measurands USING (measurands_id)
    JOIN sensor_systems USING (sensor_systems_id)
    JOIN zones USING (sensor_nodes_id)
),
placed AS (
    SELECT * REPLACE (if(ismobile, lat, geom.y) AS lat, if(ismobile, lon, geom.x) AS lon),
        timezone(tz, datetime - INTERVAL 1 MICROSECOND)::DATE AS day,
        site_name || '-' || sensor_systems_id AS location,
        date_diff('minute', timezone('UTC', datetime), timezone(tz, datetime)) AS ahead,
        strftime(timezone(tz, datetime), '%Y-%m-%dT%H:%M:%S') || if(ahead < 0, '-', '+')
            || printf('%02d:%02d', abs(ahead) // 60, abs(ahead) % 60) AS local_text
    FROM joined
),
activity AS (
    SELECT sensor_nodes_id, day, count(*) AS readings, max(added_on) AS arrived_on
    FROM placed GROUP BY ALL
)"""

IS_PENDING = f"""({DAY_END} <= {NOW}
    AND (exported_on IS NULL OR exported_on < modified_on)
    AND (queued_on IS NULL OR queued_on < modified_on))"""

IS_ABANDONED = f"""(queued_on < {NOW} - INTERVAL 15 MINUTE
    AND (exported_on IS NULL OR exported_on < queued_on))"""

IS_OUTDATED = "exported_on IS NOT NULL AND (version IS NULL OR version < 1)"

IS_AUDIT_CANDIDATE = """exported_on IS NOT NULL AND key IS NOT NULL AND records > 0
    AND has_error IS NOT TRUE
    AND (checked_on IS NULL OR checked_on < TIMESTAMPTZ '2023-11-12 00:00:00+00')"""

IS_MOVE_CANDIDATE = f"""exported_on IS NOT NULL AND records > 0 AND key ILIKE '%/country%'
    AND {metadata_field("error")} IS NULL
    AND sensor_nodes_id IN (SELECT sensor_nodes_id FROM sensor_nodes)"""

# Defines ``tries``: deduplicated attempts with their error message and their rank within the
# location-day (1 is the latest).
ATTEMPTS_CTE = """tries AS (
    SELECT *,
        CASE WHEN error_code = '404' THEN 'NoSuchKey' ELSE coalesce(error_code, error_text) END
            AS message,
        row_number() OVER (
            PARTITION BY sensor_nodes_id, day ORDER BY finished_on DESC, attempt_id DESC
        ) AS age
    FROM (SELECT DISTINCT * FROM export_attempts)
)"""

_REQUEST_PATTERN = (
    (
        r"\[(.+)\] (\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}) ([\w:/.@=-]+) [\w]+ ([\w.]+) ([\w/.%-]+) "
        r'"[\w/. &%=?-]+" ([\w -]+) "-" "(.+)"'
    )
    .replace(r"\w", r"\pL\pN_")
    .replace(r"\d", r"\p{Nd}")
)
_REQUEST_DATE_PATTERN = r"^\d\d/\w{3}/\d{4}:\d\d:\d\d:\d\d [+-]\d{4}$"

IS_REQUEST = f"regexp_matches(line, '{_REQUEST_PATTERN}')"

REQUESTS_CTE = f"""requests AS (
    SELECT *,
        try_strptime(regexp_extract(date, '{_REQUEST_DATE_PATTERN}'), '%d/%b/%Y:%H:%M:%S %z')
            AS requested_on,
        try_cast(regexp_extract(response, '^ *([0-9]+)( |$)', 1) AS BIGINT) AS status,
        coalesce(
            try_cast(regexp_extract(response, '^ *[^ ]+ +[^ ]+ +([0-9]+)( |$)', 1) AS BIGINT), 0
        ) AS bytes
    FROM (
        SELECT log_key AS log, unnest(regexp_extract(
            line, '{_REQUEST_PATTERN}', ['date', 'ip', 'user', 'method', 'key', 'response', 'agent']
        ))
        FROM access_log_lines WHERE {IS_REQUEST}
    )
)"""

LAYOUT_PREFIX = """CASE
    WHEN contains(key, '=') THEN split_part(key, '=', 1) || '='
    WHEN contains(key, '/') THEN split_part(key, '/', 1) || '/'
    ELSE '' END"""
