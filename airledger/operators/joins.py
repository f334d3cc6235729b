"""Choose a join strategy from measured sizes.

Spark cannot estimate the size of a join or aggregate, so it would shuffle a huge table before
finding out that the other side is small. These helpers measure that side and broadcast it only if
it fits within ``spark.airledger.broadcastBytes``. Otherwise, both sides are shuffled, and adaptive
query execution (AQE) splits skewed partitions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    BinaryType,
    MapType,
    NumericType,
    StringType,
    StructField,
)

from airledger.functions.numbers import MIB, ceil_div
from airledger.session import checkpoint, get_rows_per_task, compute_num_tasks

BROADCAST_SETTING = "spark.airledger.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * MIB

# Salt hot keys into buckets well below the per-task row target, since a task may receive several.
_PARTITIONS_PER_TASK = 8


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Checkpoint a derived DataFrame, then apply ``broadcast_materialized_if_small``."""
    return broadcast_materialized_if_small(checkpoint(rows))


def broadcast_materialized_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to an already materialized DataFrame if it fits the broadcast limit."""
    return F.broadcast(rows) if _fits_broadcast_limit(rows) else rows


def join_lookup(
    rows: DataFrame, lookup: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Inner join a large DataFrame with a materialized ``lookup`` that has one row per ``key``.

    If the lookup is too large to broadcast, batch input uses a shuffle hash join, which avoids a
    sort, with partitions sized by row count. Hot keys are salted by the ``spread_by`` column
    because AQE detects skew by compressed size and would leave millions of rows in one task.
    """
    if _fits_broadcast_limit(lookup):
        return rows.join(F.broadcast(lookup), key)
    if rows.isStreaming:
        return rows.join(lookup, key)
    spark = rows.sparkSession
    key_counts_df = checkpoint(rows.groupBy(key).count())
    rows_per_task = get_rows_per_task(spark)
    num_tasks = compute_num_tasks(
        spark, key_counts_df.agg(F.sum("count")).first()[0] or 0, rows_per_task
    )
    required_salts = ceil_div(
        F.col("count"), max(1, rows_per_task // _PARTITIONS_PER_TASK)
    )
    hot_keys_df = F.broadcast(
        key_counts_df.select(key, required_salts.alias("_shares")).where("_shares > 1")
    )
    num_salts = F.coalesce("_shares", F.lit(1))
    join_keys = [key, "_share"]

    def salt_and_repartition(df: DataFrame, salt: Column) -> DataFrame:
        salted_df = df.join(hot_keys_df, key, "left").withColumn("_share", salt)
        return salted_df.drop("_shares").repartition(num_tasks, *join_keys)

    salted_lookup_df = salt_and_repartition(
        lookup, F.explode(F.sequence(F.lit(0), num_salts - 1))
    ).hint("shuffle_hash")
    return (
        salt_and_repartition(rows, F.pmod(F.xxhash64(spread_by), num_salts))
        .join(salted_lookup_df, join_keys)
        .drop("_share")
    )


def _fits_broadcast_limit(rows: DataFrame) -> bool:
    row_size_sql = " + ".join(["8", *map(_field_size_sql, rows.schema)])
    size_bytes = rows.agg(F.expr(f"nvl(sum({row_size_sql}), 0)")).first()[0]
    limit_bytes = int(
        rows.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    return size_bytes <= limit_bytes


def _field_size_sql(field: StructField) -> str:
    """Return a SQL expression that estimates a field value's in-memory size in bytes."""
    match field.dataType:
        case StringType() | BinaryType():
            return f"8 + nvl(octet_length(`{field.name}`), 0)"
        case MapType(keyType=NumericType(), valueType=NumericType()):
            return f"48 + 16 * nvl(size(`{field.name}`), 0)"
        case AtomicType():
            return "8"
    raise TypeError(f"cannot measure {field.name}, a {field.dataType.simpleString()}")
