"""Helpers for adding and updating columns that complement ``withColumns``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns that are evaluated only once per row, even when filtered on.

    Catalyst pushes a filter below a projection by copying the expression into it. A generator
    blocks this predicate pushdown, even if it yields exactly one row.
    """
    values = F.struct(*(value.alias(name) for name, value in columns.items()))
    return df.select("*", F.inline(F.array(values)))


def update_where(df: DataFrame, condition: Column, **values) -> DataFrame:
    """Update rows like SQL's ``UPDATE ... SET ... WHERE``, evaluating against the original row."""
    return df.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in values.items()
        }
    )
