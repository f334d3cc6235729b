"""DuckDB SQL equivalents of the queries in ``older_feeds``."""

from airledger.plans.shared_sql import HOUR_END, NOW, VALUE_STATS, ZONES_CTE

NOT_BLANK = r"regexp_matches(line, '\S')"


def parse_finite_number(expr: str) -> str:
    """Build SQL that parses a string as a finite decimal number, or null if invalid."""
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    number = f"try_cast({expr} AS DOUBLE)"
    return f"if(regexp_full_match({expr}, '{pattern}') AND isfinite({number}), {number}, NULL)"


def parse_utc_timestamp(expr: str) -> str:
    """Build SQL that parses a timestamp like ``2023-10-01T20:00:00.000Z``, or null if invalid."""
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?Z"
    return f"if(regexp_full_match({expr}, '{pattern}'), try_cast({expr} AS TIMESTAMPTZ), NULL)"


def _json_field(parent: str, name: str) -> str:
    matched_key = f"[k FOR k IN json_keys({parent}) IF lower(k) = '{name}'][-1]"
    return f"json_extract({parent}, '$.' || {matched_key})"


def _json_text(parent: str, name: str) -> str:
    value = _json_field(parent, name)
    return f"if(json_type({value}) IN ('OBJECT', 'ARRAY'), NULL, json_extract_string({value}, '$'))"


def _number(parent: str, name: str) -> str:
    value = _json_field(parent, name)
    is_number = f"json_type({value}) IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"if({is_number}, try_cast({value} AS DOUBLE), NULL)"


# Defines the ``realtime`` CTE: well-formed lines from both JSON feeds, with ``value`` as a double.
REALTIME_CTE = f"""documents AS MATERIALIZED (
    SELECT path, line FROM feed_lines
    WHERE regexp_matches(path, '^realtime(-gzipped)?/')
        AND json_type(CASE WHEN json_valid(line) THEN line END) = 'OBJECT'
),
branches AS (
    SELECT *, {_json_field("line", "date")} AS dates, {_json_field("line", "attribution")} AS credits,
        {_json_field("line", "averagingperiod")} AS span, {_json_field("line", "coordinates")} AS place
    FROM documents
),
realtime AS (
    SELECT path,
        CASE WHEN json_type(dates) = 'OBJECT' THEN
            {{'utc': {_json_text("dates", "utc")}, 'local': {_json_text("dates", "local")}}} END AS date,
        {_json_text("line", "parameter")} AS parameter, {_json_text("line", "location")} AS location,
        {_number("line", "value")} AS value, {_json_text("line", "unit")} AS unit,
        {_json_text("line", "city")} AS city,
        CASE WHEN json_type(credits) = 'ARRAY' THEN [
            CASE WHEN json_type(c) = 'OBJECT' THEN
                {{'name': {_json_text("c", "name")}, 'url': {_json_text("c", "url")}}} END
            FOR c IN json_extract(credits, '$[*]')
        ] END AS attribution,
        CASE WHEN json_type(span) = 'OBJECT' THEN
            {{'unit': {_json_text("span", "unit")}, 'value': {_number("span", "value")}::FLOAT}}
        END AS averagingperiod,
        CASE WHEN json_type(place) = 'OBJECT' THEN {{
            'latitude': {_number("place", "latitude")}::FLOAT,
            'longitude': {_number("place", "longitude")}::FLOAT
        }} END AS coordinates,
        {_json_text("line", "country")} AS country, {_json_text("line", "sourcename")} AS sourcename,
        {_json_text("line", "sourcetype")} AS sourcetype, {_json_text("line", "mobile")} AS mobile
    FROM branches
)"""

_CSV_FIELD_PATTERN = r'("([^"\\]|\\.)*"|[^",]*)'
_LEGACY_NAMES = "location city country utc local parameter value unit latitude longitude attribution"
_LEGACY_COLUMNS = ", ".join(
    f"""nullif(fields[{index}], '') AS "{name}" """
    for index, name in enumerate(_LEGACY_NAMES.split(), 1)
)

LEGACY_CTE = rf"""legacy AS (
    SELECT path, {_LEGACY_COLUMNS}
    FROM (
        SELECT path, [
            if(f[1] = '"', regexp_replace(f[2:-2], '\\(["\\])', '\1', 'g'), f)
            FOR f IN regexp_extract_all(line || ',', '{_CSV_FIELD_PATTERN},', 1)
        ] AS fields
        FROM feed_lines
        WHERE starts_with(path, 'legacy/') AND {NOT_BLANK}
            AND regexp_full_match(line, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*')
    )
)"""

LOW_COST_CTE = f"""low_cost AS (
    SELECT path, nullif(split_part(line, ',', 1), '') AS location,
        nullif(split_part(line, ',', 2), '') AS value, nullif(split_part(line, ',', 3), '') AS epoch
    FROM feed_lines WHERE starts_with(path, 'lcs/') AND {NOT_BLANK}
)"""

FEEDS_TO_COMMON_TABLE = f"""
WITH {REALTIME_CTE}, {LEGACY_CTE},
candidates AS (
    SELECT location, parameter, unit, {parse_utc_timestamp("date.utc")} AS datetime, value FROM realtime
    UNION ALL
    SELECT location, parameter, unit, {parse_utc_timestamp("utc")}, {parse_finite_number("value")} FROM legacy
)
SELECT location, parameter, unit, datetime, max(value) AS value, min(value) AS min_value,
    max(value) AS max_value, count(*) AS copies
FROM candidates
WHERE location <> '' AND parameter <> '' AND unit <> '' AND isfinite(value) AND datetime IS NOT NULL
GROUP BY ALL
"""

REALTIME_ATTRIBUTION_COUNTS = f"""
WITH {REALTIME_CTE}
SELECT credit.name AS name, credit.url AS url, count(*) AS readings,
    count(DISTINCT location) AS locations, count(DISTINCT country) AS countries
FROM (SELECT location, country, unnest(list_distinct(attribution)) AS credit FROM realtime)
GROUP BY ALL
"""

LCS_HOURLY_STATS = f"""
WITH {LOW_COST_CTE}
SELECT location, {HOUR_END} AS hour_end, {VALUE_STATS}
FROM (
    SELECT location, {parse_finite_number("value")} AS value,
        to_timestamp(try_cast(epoch AS BIGINT)) AS datetime
    FROM low_cost WHERE regexp_full_match(epoch, '[0-9]{{1,10}}')
)
WHERE location IS NOT NULL AND value IS NOT NULL GROUP BY ALL
"""

INGEST_LCS_FEED = f"""
WITH {ZONES_CTE},
sources AS (
    SELECT source_id, min(sensors_id) AS sensors_id
    FROM sensors WHERE source_id <> '' GROUP BY ALL HAVING count(*) = 1
),
accepted AS (
    SELECT sensors_id, to_timestamp(try_cast(f[3] AS BIGINT)) AS datetime,
        last({parse_finite_number("f[2]")} ORDER BY path, line_no) AS value, {NOW} AS added_on
    FROM (SELECT *, string_split(line, ',') AS f FROM feed_lines WHERE starts_with(path, 'lcs/'))
    JOIN sources ON source_id = f[1]
    WHERE regexp_full_match(f[3], '[0-9]{{1,10}}') AND {parse_finite_number("f[2]")} IS NOT NULL
    GROUP BY 1, 2
),
places AS (
    SELECT sensors_id, sensor_nodes_id, tz FROM sensors JOIN measurands USING (measurands_id)
    JOIN sensor_systems USING (sensor_systems_id) JOIN zones USING (sensor_nodes_id)
),
added AS (
    SELECT * EXCLUDE (tz), timezone(tz, datetime - INTERVAL 1 MICROSECOND)::DATE AS day
    FROM accepted ANTI JOIN measurements USING (sensors_id, datetime)
    LEFT JOIN places USING (sensors_id)
)
SELECT added.*, CASE WHEN day IS NOT NULL THEN greatest(modified_on, {NOW}) END AS modified_on
FROM added LEFT JOIN export_logs USING (sensor_nodes_id, day)
"""

LEGACY_LOCATION_STATS = f"""
WITH {LEGACY_CTE}
SELECT location, min(value) AS min_value, max(value) AS max_value, count(value) AS count_value,
    min({parse_finite_number("value")}) AS min_number, max({parse_finite_number("value")}) AS max_number
FROM legacy GROUP BY location
"""
