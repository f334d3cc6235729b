"""Build literal predicates from a work list for predicate pushdown.

Unlike a join, these let a scan skip files and pages. They may match extra rows, but never exclude
a requested row.
"""

import functools
import itertools
import operator
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.functions import times

# Larger predicates cost more to evaluate than they save.
MAX_DAY_RANGES = 32
MAX_IN_LIST_SIZE = 1000

# Inclusive (start, end) range, in days since the Unix epoch.
DayRange = tuple[int, int]


def collect_day_ranges(df: DataFrame, day: Column) -> list[DayRange]:
    """Collect contiguous day ranges, merging across the smallest gaps to fit ``MAX_DAY_RANGES``."""
    # Safe to collect: the result is bounded by the number of distinct dates.
    days = sorted(df.agg(F.collect_set(F.unix_date(day))).first()[0])
    gaps = [
        (prev_day, next_day)
        for prev_day, next_day in itertools.pairwise(days)
        if next_day > prev_day + 1
    ]
    largest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_DAY_RANGES - 1]
    return list(
        itertools.batched(
            [*days[:1], *itertools.chain(*sorted(largest_gaps)), *days[-1:]], 2
        )
    )


def during(moment: Column, spans: list[DayRange], margin: int = 0) -> Column:
    """Check whether a timestamp is in any UTC day range, padded by ``margin`` microseconds."""
    micros_ranges = (
        (
            start * times.MICROS_PER_DAY - margin,
            (end + 1) * times.MICROS_PER_DAY + margin,
        )
        for start, end in spans
    )
    return _any_of(
        moment.between(*(F.timestamp_micros(F.lit(bound)) for bound in bounds))
        for bounds in micros_ranges
    )


def on_days(day: Column, spans: list[DayRange]) -> Column:
    """Check whether a date is in any of the day ranges."""
    return _any_of(
        day.between(_date_literal(start), _date_literal(end)) for start, end in spans
    )


def month_overlaps_ranges(month: Column, spans: list[DayRange]) -> Column:
    """Check whether a month, given by its first day, overlaps any of the day ranges."""
    return _any_of(
        month.between(F.trunc(_date_literal(start), "month"), _date_literal(end))
        for start, end in spans
    )


def build_id_filter(id_column: str, df: DataFrame) -> Column:
    """Build an IN filter for the integer IDs in ``df``, or a min/max filter if too many."""
    id_rows = (
        df.select(id_column)
        .distinct()
        .orderBy(id_column)
        .limit(MAX_IN_LIST_SIZE + 1)
        .collect()
    )
    if len(id_rows) > MAX_IN_LIST_SIZE:
        return F.col(id_column).between(
            id_rows[0][0], df.agg(F.max(id_column)).first()[0]
        )
    return F.expr(
        f"{id_column} IN ({', '.join(f'{id}L' for (id,) in id_rows) or 'NULL'})"
    )


def _date_literal(day: int) -> Column:
    return F.date_from_unix_date(F.lit(day))


def _any_of(conditions: Iterable[Column]) -> Column:
    return functools.reduce(operator.or_, conditions, F.lit(False))
