"""Spark session defaults and the shared checkpoint directory for intermediate results."""

import contextlib
import math
import tempfile
import uuid
from collections.abc import Iterator
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"

ROWS_PER_TASK_SETTING = "spark.airledger.rowsPerWriteTask"
DEFAULT_ROWS_PER_TASK = 1_000_000

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_BATCH_ROWS_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
_DEFAULT_BATCH_BYTES = 64 << 20
_NO_BYTE_LIMIT = 2**31 - 1
_SCAN_TASKS_PER_CORE = 32


def build_session(
    app_name: str = "airledger",
    master: str | None = None,
    settings: dict[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to ``spark-submit``."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        # Prevent long-running streams from accumulating checkpoints indefinitely.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # One export overflows the default codegen cache of 100 classes, and artifact isolation
        # gives each stream its own class loader. Both cause the same code to be recompiled.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.artifact.isolation.enabled": "false",
        # Stage IDs depend on completion order, so identical code would get different class names.
        "spark.sql.codegen.useIdInClassName": "false",
    }
    builder = SparkSession.builder.appName(app_name).config(
        map=defaults | (settings or {})
    )
    if master:
        builder = builder.master(master)
    return apply_default_tuning(builder.getOrCreate())


def apply_default_tuning(spark: SparkSession) -> SparkSession:
    """Apply defaults tuned for an archive of many small files, preserving explicit settings.

    None of these settings affects query results.
    """
    defaults = {
        # Spark assumes 4 MB per file, which packs only 32 daily files into a task.
        "spark.sql.files.openCostInBytes": 256 * 1024,
        # By default, partition discovery launches one task per directory.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": cores(spark),
        # The default INT96 timestamps have no statistics, so time filters could not skip data.
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        # Readings compress so well that coalescing to 1 MB partitions would leave cores idle.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256KB",
        # Split skewed join partitions even if that introduces an extra shuffle.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        # Use a shuffled hash join when each build partition fits in memory, to avoid a sort.
        "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64MB",
    }
    return _set_defaults(spark, defaults)


def tune_file_scans(spark: SparkSession) -> SparkSession:
    """Cap the task count for listing and reading many small files, preserving explicit settings.

    Unlike ``apply_default_tuning``, this does not change the partitioning of scans below the cap,
    so it is safe for any session.
    """
    defaults = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": cores(spark)
    }
    if spark.conf.get("spark.sql.files.openCostInBytes", None) is None:
        defaults["spark.sql.files.maxPartitionNum"] = _SCAN_TASKS_PER_CORE * cores(
            spark
        )
    return _set_defaults(spark, defaults)


def _set_defaults(spark: SparkSession, defaults: dict[str, object]) -> SparkSession:
    for name, value in defaults.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, str(value))
    return spark


@contextlib.contextmanager
def suggested(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    """Temporarily set ``setting`` to ``value`` unless it is already set on the session."""
    with contextlib.ExitStack() as cleanup:
        if spark.conf.get(setting, None) is None:
            spark.conf.set(setting, value)
            cleanup.callback(spark.conf.unset, setting)
        yield


def row_based_arrow_batches(
    spark: SparkSession, row_bytes: int | None
) -> contextlib.AbstractContextManager[None]:
    """Temporarily limit Arrow batches by row count only, if ``row_bytes`` keeps them small enough.

    Enforcing a byte limit makes Spark recompute the size of every column after each row.
    """
    max_batch_bytes = (row_bytes or 0) * int(spark.conf.get(_BATCH_ROWS_SETTING))
    if 0 < max_batch_bytes <= _DEFAULT_BATCH_BYTES:
        return suggested(spark, BATCH_BYTES_SETTING, str(_NO_BYTE_LIMIT))
    return contextlib.nullcontext()


def runs_on_cluster(spark: SparkSession | None = None) -> bool:
    """Return whether the session (by default the active one) has out-of-process executors."""
    spark = spark or SparkSession.getActiveSession()
    return spark is not None and spark.sparkContext.master.partition("[")[0] != "local"


def cores(spark: SparkSession) -> int:
    """Return the number of tasks the cluster runs concurrently (its default parallelism)."""
    return spark.sparkContext.defaultParallelism


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows for each write task to format and compress."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def compute_num_tasks(spark: SparkSession, num_units: int, units_per_task: int) -> int:
    """Return the task count, rounded up to a multiple of the core count to fill the last wave."""
    return cores(spark) * max(1, math.ceil(num_units / units_per_task / cores(spark)))


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder below ``spark.checkpoint.dir``, as a URI with its scheme.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir is not None:
        if (
            current_dir is None
            or urlparse(configured_dir).path.rstrip("/") not in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if runs_on_cluster(spark):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="airledger-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in fields
    ]
    return spark.range(1).select(null_columns).limit(0)
