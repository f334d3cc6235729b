"""Overwrite directories of numbered shard files without renaming or deleting any file.

Rows are hash-partitioned into shards. A directory's shard count is a power of two and never
decreases, so a rewrite overwrites every existing file and any reader sees each row exactly once.
New shards are written first. An interrupted run therefore loses no row that is in both the old
and the new data, though it may leave duplicates until it is rerun.
"""

import functools
import math
import re
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airledger.formats import FileFormat
from airledger.functions.keys import SHARE_NAME, SHARE_PATTERN
from airledger.operators.joins import broadcast_materialized_if_small
from airledger.session import checkpoint, cores, get_rows_per_task
from airledger.settings import Archive
from airledger.sinks.named_files import (
    GROUPS_PER_TASK,
    require_all_written,
    write_named_files,
)
from airledger.tasks import map_partitions


def write_file_sets(
    rows: DataFrame,
    group_counts: DataFrame,
    archive: Archive,
    folder_of: Callable[..., str],
    columns: Sequence[Column],
    order_by: Sequence[str],
    encoder: FileFormat,
) -> None:
    """Overwrite the directory ``folder_of(*group)`` with each group's ``columns``.

    ``group_counts`` lists the groups with their row ``count``, which may be 0. Rows are
    hash-partitioned into files by ``order_by`` and sorted by it within each file.
    Raises ``OSError`` if a file cannot be written.
    """
    spark = rows.sparkSession
    group_by = group_counts.drop("count").columns
    file_cols = [*group_by, "share"]
    schema = to_arrow_schema(rows.select(*columns).schema.toNullable())

    def build_key(extension: str, *group_and_shard) -> str:
        *group, shard = group_and_shard
        return f"{folder_of(*group)}/{SHARE_NAME % (shard, extension)}"

    def write_empty_files(files: Iterator[tuple]) -> Iterator[tuple]:
        bucket = archive.open()
        for group_and_shard in files:
            with bucket.create(
                build_key(encoder.extension, *group_and_shard), archive.public
            ) as out:
                encoder.write(out, schema, [], whole=True)
            yield group_and_shard

    rows_per_file = max(1, get_rows_per_task(spark) // GROUPS_PER_TASK)
    shard_fields = StructType.fromDDL(
        "share bigint, shares bigint, count bigint, is_new boolean"
    )
    plan = map_partitions(
        group_counts.select(*group_by, "count").repartition(cores(spark), *group_by),
        functools.partial(_plan_file_sets, archive, folder_of, rows_per_file),
        StructType([*group_counts.select(group_by).schema, *shard_fields]),
    )
    plan = checkpoint(plan)
    shard_counts = broadcast_materialized_if_small(
        plan.where("share = 0").select(*group_by, "shares")
    )
    sharded_rows = rows.join(shard_counts, group_by).withColumn(
        "share", F.pmod(F.xxhash64(*order_by), "shares")
    )

    phases = sorted(plan.agg(F.collect_set("is_new")).first()[0], reverse=True)
    for is_new in phases:
        files = plan.where(F.col("is_new") == is_new).select(*file_cols, "count")
        phase_rows = (
            sharded_rows
            if len(phases) == 1
            else sharded_rows.join(
                broadcast_materialized_if_small(files), file_cols, "semi"
            )
        )
        write_results = write_named_files(
            phase_rows, files, archive, build_key, columns, order_by, encoder
        )
        empty_files = files.select(file_cols).subtract(
            require_all_written(write_results).select(file_cols)
        )
        checkpoint(map_partitions(empty_files, write_empty_files, empty_files.schema))


def _plan_file_sets(
    archive: Archive,
    folder_of: Callable[..., str],
    per_file: int,
    groups: Iterator[tuple],
) -> Iterator[tuple]:
    bucket = archive.open()
    for *group, row_count in groups:
        objects = bucket.children(f"{folder_of(*group)}/")
        existing_shards = {
            int(match[1])
            for obj in objects
            if (match := re.search(SHARE_PATTERN, obj.key))
        }
        min_shards = max(
            1, math.ceil(row_count / per_file), max(existing_shards, default=0) + 1
        )
        num_shards = 1 << (min_shards - 1).bit_length()
        for shard in range(num_shards):
            yield *group, shard, num_shards, row_count // num_shards, shard not in existing_shards
