"""Date and time helpers for end-inclusive days and hours, in UTC or a per-row time zone.

A reading is timestamped with the end of its measurement period, so one taken at midnight belongs to
the previous day. All calculations use epoch values, because casts between dates and timestamps
would depend on the session's time zone.

Functions that accept ``known_offset``, a precomputed offset in seconds from ``functions.offsets``,
run a time zone conversion only for rows where it is null.
"""

import datetime as dt
import functools
import zoneinfo

from pyspark.sql import Column
from pyspark.sql import functions as F

from airledger.functions.numbers import ceil_div, floor_div

# Durations in microseconds.
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# IANA names that the JVM does not support, mapped to zones with the same rules.
_ZONE_ALIASES = {"ROC": "Asia/Taipei", "Factory": "UTC"}

_SECONDS_PER_DAY = MICROS_PER_DAY // MICROS_PER_SECOND
_DATE_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?"


def timestamp_literal(ts: dt.datetime) -> Column:
    """Return a timestamp literal. A naive ``ts`` is interpreted as UTC, not system local time."""
    return F.lit(ts if ts.tzinfo else ts.replace(tzinfo=dt.UTC))


def utc_midnight(day: dt.date) -> dt.datetime:
    """Return midnight UTC at the start of ``day``."""
    return dt.datetime.combine(day, dt.time(), dt.UTC)


def utc_date(ts: Column) -> Column:
    """Return the calendar date in UTC."""
    return period_day(ts, lookback=0)


def period_day(ts: Column, lookback: int = 1) -> Column:
    """Return the UTC day of a period ending at ``ts``: the date ``lookback`` microseconds earlier."""
    return F.date_from_unix_date(
        floor_div(F.unix_micros(ts) - lookback, MICROS_PER_DAY).cast("int")
    )


def in_utc_day(ts: Column, day: dt.date) -> Column:
    """Return whether ``period_day(ts)`` is ``day``, as a range predicate that allows pushdown."""
    start = utc_midnight(day)
    return (ts > timestamp_literal(start)) & (
        ts <= timestamp_literal(start + dt.timedelta(days=1))
    )


def hour_end(ts: Column) -> Column:
    """Round ``ts`` up to a whole UTC hour."""
    return F.timestamp_micros(
        ceil_div(F.unix_micros(ts), MICROS_PER_HOUR) * MICROS_PER_HOUR
    )


def hour_start(ts: Column) -> Column:
    """Round ``ts`` down to a whole UTC hour."""
    return F.timestamp_micros(
        floor_div(F.unix_micros(ts), MICROS_PER_HOUR) * MICROS_PER_HOUR
    )


def micros_between(start: Column, end: Column) -> Column:
    """Return the elapsed microseconds, negative if ``end`` is before ``start``."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed whole seconds, rounded down."""
    return floor_div(micros_between(start, end), MICROS_PER_SECOND)


def utc_offset(ts: Column, zone: Column, known_offset: Column | None = None) -> Column:
    """Return the UTC offset (local time minus UTC) at ``ts``, in seconds."""
    local_ts = F.from_utc_timestamp(ts, _to_jvm_zone_id(zone))
    computed_offset = (F.unix_seconds(local_ts) - F.unix_seconds(ts)).cast("int")
    return (
        computed_offset
        if known_offset is None
        else F.coalesce(known_offset, computed_offset)
    )


def local_day(ts: Column, zone: Column, known_offset: Column | None = None) -> Column:
    """Return the local date one microsecond before ``ts``."""
    adjusted_ts = F.timestamp_micros(F.unix_micros(ts) - 1)
    return _epoch_seconds_to_date(
        F.unix_seconds(adjusted_ts) + utc_offset(adjusted_ts, zone, known_offset)
    )


def day_start(day: Column, zone: Column, known_offset: Column | None = None) -> Column:
    """Return the first instant of a local day.

    An ambiguous midnight (DST overlap) resolves to its first occurrence, and a nonexistent one
    (DST gap) to the transition.
    """
    local_seconds = F.unix_date(day).cast("bigint") * _SECONDS_PER_DAY
    converted_ts = F.to_utc_timestamp(
        F.timestamp_seconds(local_seconds), _to_jvm_zone_id(zone)
    )
    if known_offset is None:
        return converted_ts
    return F.coalesce(F.timestamp_seconds(local_seconds - known_offset), converted_ts)


def day_end(day: Column, zone: Column, known_offset: Column | None = None) -> Column:
    """Return the first instant whose local date is after ``day``."""
    return day_start(F.date_add(day, 1), zone, known_offset)


def local_text(ts: Column, offset: Column) -> Column:
    """Format ``ts`` at a UTC offset, like ``2023-10-01T03:30:00+03:30``, truncated to seconds."""
    sign = F.when(offset < 0, "-").otherwise("+")
    local_datetime = _format_datetime(F.unix_seconds(ts) + offset)
    return F.concat(local_datetime, sign, _format_hours_minutes(F.abs(offset)))


def format_utc_timestamp(ts: Column) -> Column:
    """Format ``ts`` in UTC with microsecond precision, like ``2023-10-01T03:30:00.25+00:00``."""
    micros = F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_SECOND))
    digits = F.rtrim(F.lpad(micros.cast("string"), 6, "0"), F.lit("0"))
    fraction = F.when(micros > 0, F.concat(F.lit("."), digits)).otherwise("")
    return F.concat(_format_datetime(F.unix_seconds(ts)), fraction, F.lit("+00:00"))


def parse_zulu(text: Column) -> Column:
    """Parse ``2023-10-01T20:00:00.000Z``, with optional fractional seconds; null otherwise."""
    return _parse_timestamp(text, rf"\A{_DATE_PATTERN}T{_TIME_PATTERN}Z\z")


def parse_with_offset(text: Column) -> Column:
    """Parse a date, a space or ``T``, a time and an offset like ``+00`` or ``+05:30``; else null."""
    return _parse_timestamp(
        text, rf"\A{_DATE_PATTERN}[ T]{_TIME_PATTERN}[+-][0-9]{{2}}(?::[0-9]{{2}})?\z"
    )


def parse_compact_date(digits: Column) -> Column:
    """Parse eight digits as ``YYYYMMDD``; null unless they form a valid date."""
    iso_date = F.concat_ws(
        "-", digits.substr(1, 4), digits.substr(5, 2), digits.substr(7, 2)
    )
    return F.when(~digits.startswith("0000"), iso_date.try_cast("date"))


def is_iana_zone(column_name: str) -> Column:
    """Return whether the named column holds an exact IANA zone name that Spark supports.

    Spark itself also accepts offsets and abbreviations, and fails the job on an unknown name.
    """
    zone = F.col(column_name)
    dummy_timestamp_parts = map(F.lit, (2000, 1, 1, 0, 0, 0))
    is_supported = F.try_make_timestamp(
        *dummy_timestamp_parts, _to_jvm_zone_id(zone)
    ).isNotNull()
    return (F.find_in_set(zone, F.lit(_supported_zone_names())) > 0) & is_supported


def _to_jvm_zone_id(zone: Column) -> Column:
    zone_id = zone
    for alias, jvm_name in _ZONE_ALIASES.items():
        zone_id = F.when(zone == alias, jvm_name).otherwise(zone_id)
    return zone_id


@functools.cache
def _supported_zone_names() -> str:
    if not (names := zoneinfo.available_timezones()):
        raise RuntimeError(
            "Python finds no time zone database; install the tzdata package"
        )
    return ",".join(sorted(names | _ZONE_ALIASES.keys()))


def _epoch_seconds_to_date(seconds: Column) -> Column:
    return F.date_from_unix_date(F.floor(seconds / _SECONDS_PER_DAY).cast("int"))


def _format_datetime(seconds: Column) -> Column:
    date = _epoch_seconds_to_date(seconds).cast("string")
    seconds_of_day = F.pmod(seconds, F.lit(_SECONDS_PER_DAY))
    return F.concat(
        date,
        F.lit("T"),
        _format_hours_minutes(seconds_of_day),
        F.lit(":"),
        _format_two_digits(seconds_of_day),
    )


def _format_hours_minutes(seconds: Column) -> Column:
    return F.concat(
        _format_two_digits(seconds / 3600), F.lit(":"), _format_two_digits(seconds / 60)
    )


def _format_two_digits(value: Column) -> Column:
    """Zero-pad ``value`` modulo 60. An array lookup is three times as fast as a date formatter."""
    padded_numbers = F.split(
        F.lit(" ".join(f"{number:02d}" for number in range(60))), " "
    )
    return padded_numbers[value.cast("int") % 60]


def _parse_timestamp(text: Column, pattern: str) -> Column:
    return F.when(text.rlike(pattern), text.try_cast("timestamp"))
