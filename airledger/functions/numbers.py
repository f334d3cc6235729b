"""Numeric helpers: finite values, strict parsing and exact integer division."""

from pyspark.sql import Column
from pyspark.sql import functions as F

KIB = 1024
MIB = 1024 * 1024


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(value) < float("inf"), value)


def finite_number_sql(string_expr: str) -> str:
    """Return SQL that parses ``string_expr`` as a finite decimal number, or null if invalid.

    A plain cast would also accept surrounding whitespace, ``NaN``, ``Infinity``, hex and ``1d``.
    """
    decimal_pattern = (
        r"r'\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z'"
    )
    number = f"try_cast({string_expr} AS double)"
    return f"if({string_expr} RLIKE {decimal_pattern} AND abs({number}) < double('inf'), {number}, NULL)"


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide an integer by a positive divisor, rounding down, without casting to double."""
    divisor = F.lit(divisor)
    return F.call_function("div", dividend - F.pmod(dividend, divisor), divisor)


def ceil_div(dividend: Column, divisor: int) -> Column:
    """Divide an integer by a positive divisor, rounding up."""
    return floor_div(dividend + (divisor - 1), divisor)


def rounded_ratio(dividend: Column, divisor: Column | int) -> Column:
    """Round the exact ratio of two integers half to even; null if the divisor is zero."""
    divisor = F.nullif(F.lit(divisor), F.lit(0))
    dividend = F.when(divisor < 0, -dividend).otherwise(dividend)
    divisor = F.abs(divisor)
    quotient = floor_div(dividend, divisor)
    remainder = F.pmod(dividend, divisor)
    return quotient + (2 * remainder + F.pmod(quotient, F.lit(2)) > divisor).cast(
        "bigint"
    )
