"""Write exactly one file with a chosen name for each group of rows."""

import functools
import itertools
import time
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airledger.formats import FileFormat, file_format
from airledger.operators.joins import broadcast_materialized_if_small
from airledger.session import (
    row_based_arrow_batches,
    checkpoint,
    get_rows_per_task,
    compute_num_tasks,
)
from airledger.settings import Archive
from airledger.store import INCOMING, Bucket
from airledger.tasks import format_error, map_partitions, spread, to_arrow_batches

# Split groups well below the per-task row target to limit skew when a task gets several of them.
GROUPS_PER_TASK = 8

# Creating a file costs about as much as writing this many rows.
_ROWS_PER_FILE = 100

_RECEIPT = "key string, records bigint, msec bigint, error string"


def write_named_files(
    rows: DataFrame,
    sizes: DataFrame,
    archive: Archive,
    key_of: Callable[..., str],
    columns: Sequence[Column],
    order_by: Sequence[str] = (),
    encoder: FileFormat | None = None,
    narrowed: Callable[[DataFrame], DataFrame] | None = None,
    row_bytes: int | None = None,
) -> DataFrame:
    """Eagerly write each group's ``columns`` to the object key ``key_of(extension, *group)``.

    ``sizes`` holds the grouping columns, which must not be null, and an approximate row ``count``
    per group. It only guides partitioning: rows are shuffled once and streamed to the files, and
    large groups are range-partitioned by ``order_by``, then encoded and compressed in parallel.
    The parts are concatenated afterwards, so files of any size are sorted and no group has to fit
    in memory. ``encoder`` defaults to the encoder for the archive's file format.

    Large groups require a second pass over ``rows``, unless the ``narrowed`` callback provides a
    cheaper way to get a superset of the rows in the given groups. Setting ``row_bytes`` to an upper
    bound on the row size speeds up writing small rows.

    Existing files with the same name are overwritten; other files are untouched. Returns one write
    result per group, with its ``key``, ``records``, ``msec`` and ``error``. A failed write is
    recorded in ``error`` and does not stop the others.
    """
    spark = rows.sparkSession
    rows_per_task = get_rows_per_task(rows.sparkSession)
    sizes, group_by = checkpoint(sizes), sizes.drop("count").columns
    is_large = F.col("count") > rows_per_task // GROUPS_PER_TASK
    small_groups_cost, large_groups_cost = sizes.agg(
        F.sum(F.when(~is_large, F.col("count") + _ROWS_PER_FILE)),
        F.sum(F.when(is_large, F.col("count"))),
    ).first()

    schema = to_arrow_schema(rows.select(*columns).schema.toNullable())
    writer = _Writer(
        archive, encoder or file_format(archive.file_format), key_of, schema
    )
    result_schema = StructType(
        [*rows.select(*group_by).schema, *StructType.fromDDL(_RECEIPT)]
    )
    writer_columns = [
        *(F.col(name).alias(f"group_{name}") for name in group_by),
        *columns,
    ]

    def write_small_groups(df: DataFrame) -> DataFrame:
        partitioned = _partition_with_sentinel(
            df,
            compute_num_tasks(spark, small_groups_cost or 0, rows_per_task),
            group_by,
            order_by,
        )
        with row_based_arrow_batches(spark, row_bytes):
            return _run(
                writer.write_files, partitioned.select(writer_columns), result_schema
            )

    if not large_groups_cost:
        return write_small_groups(rows)
    large_groups = broadcast_materialized_if_small(
        sizes.where(is_large).select(group_by)
    )
    num_tasks = compute_num_tasks(spark, large_groups_cost, rows_per_task)
    candidate_rows = narrowed(large_groups) if narrowed else rows
    range_partitioned = _range_partition(
        candidate_rows.join(large_groups, group_by, "semi"),
        num_tasks,
        [*group_by, *order_by],
    )
    multipart_results = _write_multipart(
        writer, range_partitioned.select(writer_columns), result_schema, row_bytes
    )
    return write_small_groups(rows.join(large_groups, group_by, "anti")).union(
        multipart_results
    )


def _partition_with_sentinel(
    rows: DataFrame, tasks: int, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Hash-partition by group and sort, ending each partition with a null sentinel row.

    When a task is killed, its Python worker only sees the input end. Without the sentinel it would
    treat a truncated last file as complete and could overwrite another attempt's valid output.
    """
    sentinel_rows = rows.sparkSession.range(tasks, numPartitions=1).toDF("task")
    return (
        rows.withColumn("task", F.pmod(F.xxhash64(*group_by), F.lit(tasks)))
        .unionByName(sentinel_rows, allowMissingColumns=True)
        .repartitionById(tasks, F.col("task").cast("int"))
        .sortWithinPartitions(*map(F.asc_nulls_last, group_by), *order_by)
    )


def _range_partition(
    rows: DataFrame, tasks: int, sort_columns: Sequence[str]
) -> DataFrame:
    """Range-partition and sort the rows, salting duplicate keys with the input partition ID."""
    # Checkpoint so that sampling the range boundaries does not compute the input a second time.
    checkpointed = checkpoint(rows.withColumn("origin", F.spark_partition_id()))
    return checkpointed.repartitionByRange(
        tasks, *sort_columns, "origin"
    ).sortWithinPartitions(*sort_columns)


def _write_multipart(
    writer: "_Writer",
    range_partitioned: DataFrame,
    receipt: StructType,
    row_bytes: int | None,
) -> DataFrame:
    """Write each group's parts in parallel, then concatenate them. Only metadata is shuffled."""
    staging_id = uuid.uuid4().hex
    part_columns = ["part_key", "records", "msec", "error"]
    write = functools.partial(writer.write_parts, f"{INCOMING}/{staging_id}")
    with row_based_arrow_batches(range_partitioned.sparkSession, row_bytes):
        parts = _run(
            write, range_partitioned, StructType([*receipt]).add("part_key", "string")
        )
    sorted_parts = F.sort_array(F.collect_list(F.struct(*part_columns))).alias("parts")
    files = parts.groupBy(parts.drop(*part_columns).columns).agg(sorted_parts)
    results = checkpoint(
        map_partitions(spread(files, ["key"], 1), writer.join_parts, receipt)
    )
    writer.archive.open().discard_drafts(staging_id)
    return results


def _run(write: Callable, rows: DataFrame, receipt: StructType) -> DataFrame:
    schema = to_arrow_schema(receipt)
    return checkpoint(
        rows.mapInArrow(
            lambda batches: to_arrow_batches(write(batches), schema), receipt
        )
    )


@dataclass(frozen=True)
class _Writer:
    """Executor-side implementation of ``write_named_files``."""

    archive: Archive
    encoder: FileFormat
    key_of: Callable[..., str]
    schema: pa.Schema

    def write_files(self, batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        bucket = self.archive.open()
        for group, key, chunks in self._groups(_read_until_sentinel(batches)):
            yield *group, key, *self._write(bucket, key, chunks, whole=True)

    def write_parts(
        self, folder: str, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple]:
        """Write parts under per-attempt keys, so a killed attempt cannot corrupt another's part."""
        bucket = self.archive.open()
        task_context = TaskContext.get()
        for index, (group, key, chunks) in enumerate(self._groups(batches)):
            part_key = f"{folder}/{task_context.partitionId():09d}-{task_context.taskAttemptId()}-{index}"
            yield *group, key, *self._write(
                bucket, part_key, chunks, whole=False
            ), part_key

    def join_parts(self, files: Iterable[tuple]) -> Iterator[tuple]:
        bucket = self.archive.open()
        for *group, key, parts in files:
            start_time = time.monotonic()
            error = next((part["error"] for part in parts if part["error"]), None)
            if error is None:
                try:
                    with bucket.create(key, self.archive.public) as out:
                        contents = (bucket.read(part["part_key"]) for part in parts)
                        self.encoder.join(out, self.schema, contents)
                except OSError as exc:
                    error = format_error(exc)
            record_count = None if error else sum(part["records"] for part in parts)
            msec = sum(part["msec"] for part in parts) + _elapsed_ms(start_time)
            yield *group, key, record_count, msec, error

    def _groups(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[tuple, str, Iterator]]:
        for group, slices in itertools.groupby(self._slices(batches), itemgetter(0)):
            yield group, self.key_of(self.encoder.extension, *group), map(
                itemgetter(1), slices
            )

    def _slices(self, batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        """Split each prepared batch at group boundaries. A group may span multiple batches."""
        for batch in filter(len, batches):
            num_group_columns = batch.num_columns - len(self.schema)
            group_columns, data_columns = (
                batch.columns[:num_group_columns],
                batch.columns[num_group_columns:],
            )
            prepared = self.encoder.prepare(
                pa.record_batch(data_columns, schema=self.schema)
            )
            group_arrays = [
                column.to_numpy(zero_copy_only=False) for column in group_columns
            ]
            is_boundary = np.any(
                [array[1:] != array[:-1] for array in group_arrays], axis=0
            )
            starts = [0, *(np.flatnonzero(is_boundary) + 1).tolist()]
            groups = zip(*(column.take(starts).to_pylist() for column in group_columns))
            for group, start, end in zip(groups, starts, [*starts[1:], len(batch)]):
                yield group, prepared.slice(start, end - start)

    def _write(self, bucket: Bucket, key: str, chunks: Iterator, whole: bool) -> tuple:
        """Write a complete file or one part, and return the record count, elapsed ms and error."""
        start_time, record_count, error = time.monotonic(), 0, None

        def iter_and_count():
            nonlocal record_count
            for chunk in chunks:
                record_count += len(chunk)
                yield chunk

        try:
            with bucket.create(key, self.archive.public and whole) as out:
                self.encoder.write(out, self.schema, iter_and_count(), whole)
        except OSError as exc:
            record_count, error = None, format_error(exc)
        return record_count, _elapsed_ms(start_time), error


def _read_until_sentinel(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sentinel_count = 0
    for batch in batches:
        sentinel_count = batch[0].null_count
        yield batch.slice(0, len(batch) - sentinel_count)
    if not sentinel_count:
        raise EOFError("the task's input was cut short")


def _elapsed_ms(start_time: float) -> int:
    return int((time.monotonic() - start_time) * 1000)


def require_all_written(results: DataFrame) -> DataFrame:
    """Raise if any write failed. Intended for callers with no log to record failures in."""
    failed = results.where(F.col("error").isNotNull()).agg(
        F.min(F.struct("key", "error"))
    )
    if first_failure := failed.first()[0]:
        raise OSError(
            f"could not write {first_failure['key']}: {first_failure['error']}"
        )
    return results
