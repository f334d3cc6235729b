"""Look up precomputed UTC offsets to avoid a time zone conversion for each row.

When the zone is a column, Spark re-parses its name for every row, which costs more than the rest of
localizing a reading combined. Each zone's offsets are therefore precomputed at intervals of a few
days. Between equal samples the offset is constant and is read from an array. Near a transition such
as DST, and outside the sampled years, the lookup returns null and the caller falls back to a
regular conversion for that row.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from airledger.functions.numbers import floor_div
from airledger.functions.times import utc_offset

# Since 1970, no zone has changed its offset and reverted it within four days.
_SAMPLE_INTERVAL_SECONDS = 4 * 86_400
# The sampled range, in intervals since the Unix epoch. It covers 2010 to 2040.
_FIRST_STEP, _LAST_STEP = 3652, 6392


def sampled_offsets(zone: Column) -> Column:
    """Return an array of the zone's UTC offset at each sample point."""

    def offset_at(step: Column) -> Column:
        return utc_offset(
            F.timestamp_seconds(step.cast("bigint") * _SAMPLE_INTERVAL_SECONDS), zone
        )

    return F.transform(F.sequence(F.lit(_FIRST_STEP), F.lit(_LAST_STEP)), offset_at)


def steady_offset(samples: Column, ts: Column) -> Column:
    """Return the offset in seconds if constant for two days before and after ``ts``; else null."""
    start_seconds = (
        _FIRST_STEP * _SAMPLE_INTERVAL_SECONDS - _SAMPLE_INTERVAL_SECONDS // 2
    )
    nearest_index = floor_div(
        F.unix_seconds(ts) - start_seconds, _SAMPLE_INTERVAL_SECONDS
    ).cast("int")
    offset = F.get(samples, nearest_index)
    is_constant = (F.get(samples, nearest_index - 1) == offset) & (
        F.get(samples, nearest_index + 1) == offset
    )
    return F.when(is_constant, offset)
