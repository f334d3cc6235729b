"""Running sums, ranks and exact quantiles over groups too large for one task."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.functions.numbers import ceil_div
from airledger.operators.joins import broadcast_if_small
from airledger.session import checkpoint


def with_running_sums(
    df: DataFrame,
    sums: Mapping[str, Column],
    order_by: Sequence[Column | str],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add a per-group running sum and a ``<name>_total`` column for each entry in ``sums``.

    A plain window would sort each group in a single task. Instead, the rows are range-partitioned
    by the sort order, each partition is summed independently, and only the subtotals are combined.
    """
    # Range boundaries are sampled, so checkpoint to give both uses the same partitioning.
    repartitioned = df.repartitionByRange(*partition_by, *order_by)
    checkpointed = checkpoint(
        repartitioned.withColumns({"_range": F.spark_partition_id(), **sums})
    )
    subtotal_keys = ["_range", *partition_by]

    group_window = Window.partitionBy(*partition_by)
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    subtotals = checkpointed.groupBy(subtotal_keys).agg(
        *(F.sum(name).alias(name) for name in sums)
    )
    offsets = subtotals.select(
        *(F.col(column).alias(f"_of_{column}") for column in subtotal_keys),
        *(
            F.zeroifnull(F.sum(name).over(preceding_window)).alias(f"_before_{name}")
            for name in sums
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in sums),
    )

    join_condition = [
        F.col(column).eqNullSafe(F.col(f"_of_{column}")) for column in subtotal_keys
    ]
    running_window = (
        Window.partitionBy(subtotal_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        checkpointed.withColumns(
            {name: F.sum(name).over(running_window) for name in sums}
        )
        .join(broadcast_if_small(offsets), join_condition)
        .withColumns({name: F.col(name) + F.col(f"_before_{name}") for name in sums})
        .select(*df.columns, *sums, *(f"{name}_total" for name in sums))
    )


def with_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], partition_by: Sequence[str] = ()
) -> DataFrame:
    """Add the 1-based row number per group (``position``) and group size (``position_total``)."""
    return with_running_sums(df, {"position": F.lit(1)}, order_by, partition_by)


def exact_quantiles(
    df: DataFrame,
    group_column: str,
    value_column: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Return each group's size ``n`` and, for each quantile q, the value at rank ``ceil(q * n)``."""
    histogram = df.groupBy(group_column, value_column).count()
    cumulative = with_running_sums(
        histogram, {"reached": F.col("count")}, [value_column], [group_column]
    )

    def get_quantile_value(quantile: Fraction) -> Column:
        rank = ceil_div(
            F.col("reached_total") * quantile.numerator, quantile.denominator
        )
        return F.min(F.when(F.col("reached") >= rank, F.col(value_column)))

    quantile_columns = (
        get_quantile_value(quantile).alias(name) for name, quantile in quantiles.items()
    )
    return cumulative.groupBy(group_column).agg(
        F.sum("count").alias("n"), *quantile_columns
    )
