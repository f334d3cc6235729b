"""Run file operations on executors, one per DataFrame row."""

import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airledger.session import compute_num_tasks

# Object store error code for a missing object.
NO_SUCH_KEY = "NoSuchKey"

_MAX_BATCH_ROWS = 10_000


def spread(
    df: DataFrame, partition_cols: Sequence[str], files_per_task: int = 10_000
) -> DataFrame:
    """Repartition by file count, since Spark would size tasks by the tiny rows of file names."""
    return df.repartition(
        compute_num_tasks(df.sparkSession, df.count(), files_per_task), *partition_cols
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: StructType | str,
) -> DataFrame:
    """Pass each partition to ``func`` as tuples and return a DataFrame of the tuples it yields.

    Intended for inputs with one row per file. The result is lazy: checkpoint it if ``func`` has
    side effects, or every Spark action will repeat them.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        return to_arrow_batches(func(rows), arrow_schema)

    return df.mapInArrow(process_partition, schema)


def to_arrow_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Convert tuples to Arrow record batches with a bounded row count."""
    for chunk in itertools.batched(rows, _MAX_BATCH_ROWS):
        columns = [
            pa.array(values, field.type) for values, field in zip(zip(*chunk), schema)
        ]
        yield pa.record_batch(columns, schema=schema)


def merge_small_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int = _MAX_BATCH_ROWS
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until they reach ``min_rows``."""
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += len(batch)
        if num_rows >= min_rows:
            yield pa.concat_batches(buffer)
            buffer, num_rows = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def format_error(exc: Exception) -> str:
    """Return the log message for a failed file operation."""
    if isinstance(exc, FileNotFoundError):
        return NO_SUCH_KEY
    return str(exc) or type(exc).__name__
