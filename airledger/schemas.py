"""Explicit schemas for the input tables and published files. Schemas are never inferred."""

# Key of the export log and of every work list: a node and a date in the node's local time zone.
LOCATION_DAY_KEY = ["sensor_nodes_id", "day"]

# Natural key of a reading. Not unique if a sensor reports duplicates.
MEASUREMENT_KEY = ["sensors_id", "datetime"]

# Key columns of an object listing.
OBJECT = ["bucket", "key"]

MEASUREMENTS = (
    "sensors_id bigint, datetime timestamp, value double, lat double, lon double, "
    "added_on timestamp"
)

EXPORT_LOG = (
    "sensor_nodes_id bigint, day date, records bigint, modified_on timestamp, "
    "queued_on timestamp, exported_on timestamp, checked_on timestamp, key string, "
    "has_error boolean, version int, metadata string"
)

EXPORT_ATTEMPTS = (
    "attempt_id bigint, run_id bigint, sensor_nodes_id bigint, day date, started_on timestamp, "
    "finished_on timestamp, records bigint, get_ms bigint, write_ms bigint, update_ms bigint, "
    "error_code string, error_text string"
)

OBJECT_LISTING = (
    "bucket string, key string, size bigint, last_modified timestamp, "
    "grants array<struct<type: string, uri: string, permission: string>>"
)

ACCESS_LOG_LINES = "log_key string, line_no bigint, line string"

FEED_LINES = "path string, line_no bigint, line string"

TABLES = {
    "measurements": MEASUREMENTS,
    "sensors": (
        "sensors_id bigint, sensor_systems_id bigint, measurands_id bigint, source_id string"
    ),
    "sensor_systems": "sensor_systems_id bigint, sensor_nodes_id bigint",
    "sensor_nodes": (
        "sensor_nodes_id bigint, site_name string, ismobile boolean, timezones_id bigint, "
        "geom struct<x: double, y: double>, country string, provider string"
    ),
    "measurands": "measurands_id bigint, measurand string, units string",
    "timezones": "gid bigint, tzid string",
    "sensor_versions": "sensors_id bigint, is_stale boolean",
    "export_logs": EXPORT_LOG,
    "export_attempts": EXPORT_ATTEMPTS,
    "object_listing": OBJECT_LISTING,
    "access_log_lines": ACCESS_LOG_LINES,
    "feed_lines": FEED_LINES,
}

# The nine columns of a published file, in order.
RECORD = (
    "location_id bigint, sensors_id bigint, location string, datetime string, lat double, "
    "lon double, parameter string, units string, value double"
)

# Increment when the published format changes. Older files are then treated as outdated.
FORMAT_VERSION = 1
