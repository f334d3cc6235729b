"""Spark utilities shared by the corpus operators."""

import contextlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.folders import Folder
from airledger.functions.numbers import MIB
from airledger.session import BATCH_BYTES_SETTING, new_temp_path, suggested

# Make the Parquet writer check its buffer size from the first row, instead of after 100 rows.
LARGE_ROW_OPTIONS = {"parquet.page.size.row.check.min": "1"}

# Writers and readers buffer a whole row group. Large values never repeat, so skip the dictionary.
_SCRATCH_WRITE_OPTIONS = LARGE_ROW_OPTIONS | {
    "parquet.block.size": str(4 * MIB),
    "parquet.enable.dictionary": "false",
}

# Packed numeric data is incompressible, so compression would only add overhead.
_UNCOMPRESSED_WRITE_OPTIONS = _SCRATCH_WRITE_OPTIONS | {"compression": "none"}

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_VECTORED_READS_SETTING = "parquet.hadoop.vectored.io.enabled"

# Arrays are summed in chunks of this many columns, to spread the shuffle over many small keys.
_SUM_COLUMNS = [f"sum_{i}" for i in range(16)]


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` as a new table in the shared folder, kept until the application exits.

    Like a checkpoint it survives executor loss, but it is compressed and supports column pruning.
    """
    return _write(df, new_temp_path(df.sparkSession, purpose), LARGE_ROW_OPTIONS)


class ScratchStorage(contextlib.ExitStack):
    """Stores the intermediate tables of an iterative job and deletes them on close."""

    def stored(self, df: DataFrame, purpose: str, packed: bool = False) -> DataFrame:
        """Materialize ``df`` like ``stored``, and delete its shuffle files right after the write."""
        spark = df.sparkSession
        path = new_temp_path(spark, purpose)
        self.callback(Folder(spark, path).discard)
        with suggested(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
            return _write(
                df,
                path,
                _UNCOMPRESSED_WRITE_OPTIONS if packed else _SCRATCH_WRITE_OPTIONS,
            )


def limit_arrow_batch_bytes(
    spark: SparkSession, size: int
) -> contextlib.AbstractContextManager[None]:
    """Temporarily limit Arrow batches to about ``size`` bytes, unless the session sets a limit.

    The executor and its Python worker each hold one batch off-heap.
    """
    return suggested(spark, BATCH_BYTES_SETTING, str(size))


@contextlib.contextmanager
def small_buffers(spark: SparkSession, size: int) -> Iterator[None]:
    """Apply ``limit_arrow_batch_bytes`` and temporarily disable vectored Parquet reads.

    Each vectored read thread would otherwise retain an off-heap buffer the size of a row group.
    """
    with limit_arrow_batch_bytes(spark, size), suggested(
        spark, _VECTORED_READS_SETTING, "false"
    ):
        yield


def sum_over_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply ``batch_fn`` to each batch of ``df`` and sum the resulting fixed-shape arrays.

    Each task computes a partial sum and a shuffle combines them, so the driver collects only the
    total, regardless of the number of tasks.
    """
    size = math.prod(shape)
    chunk_size = len(_SUM_COLUMNS)
    num_chunks = -(-size // chunk_size)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = np.zeros((num_chunks, chunk_size))
        for batch in batches:
            partial_sum.reshape(-1)[:size] += batch_fn(batch).reshape(-1)
        nonzero = np.flatnonzero(partial_sum.any(axis=1))
        yield pa.record_batch(
            [nonzero, *partial_sum[nonzero].T], names=["line", *_SUM_COLUMNS]
        )

    schema = ", ".join(["line long", *(f"{name} double" for name in _SUM_COLUMNS)])
    sum_exprs = (F.sum(name).alias(name) for name in _SUM_COLUMNS)
    sums = (
        df.mapInArrow(sum_partition, schema).groupBy("line").agg(*sum_exprs).toArrow()
    )
    total = np.zeros((num_chunks, chunk_size))
    total[sums["line"].to_numpy()] = np.column_stack(
        [sums[name] for name in _SUM_COLUMNS]
    )
    return total.reshape(-1)[:size].reshape(shape)


def _write(df: DataFrame, path: str, options: dict[str, str]) -> DataFrame:
    spark = df.sparkSession
    df.write.options(**options).parquet(path)
    Folder(spark, path).discard_at_exit()
    return spark.read.schema(df.schema).parquet(path)
