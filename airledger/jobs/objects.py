"""Copy objects and repair their visibility, on the executors.

A plan has the columns ``from_bucket``, ``from_key``, ``to_bucket`` and ``to_key``, and its targets
are unique. Sources are never deleted here: ``get_deletable_sources`` lists those safe to delete.
"""

import functools
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.functions.grants import has_public_read
from airledger.schemas import OBJECT
from airledger.session import checkpoint, new_temp_path
from airledger.sinks.keyed_table import KeyedTable
from airledger.store import INCOMING, Bucket, Store
from airledger.tasks import NO_SUCH_KEY, format_error, map_partitions, spread

SOURCE_COLUMNS = ["from_bucket", "from_key"]
TARGET_COLUMNS = ["to_bucket", "to_key"]

_GRANT_CHECK_SCHEMA = (
    "bucket string, key string, grants_found int, is_public boolean, error string"
)
_STAGED_SOURCE_SCHEMA = (
    "from_bucket string, from_key string, saved_as string, save_error string"
)
_RECEIPT_SCHEMA = (
    "from_bucket string, from_key string, to_bucket string, to_key string, "
    "outcome string, error string"
)


def copy_objects(
    plan_df: DataFrame, store: Store, journal_folder: str | None = None
) -> DataFrame:
    """Copy each source to its target as a public object, and return a receipt per plan row.

    ``outcome`` is ``copied``; ``same_path`` if the source is the target, which is only made
    public; ``present`` if just the target exists, as after an earlier run; ``missing`` if neither
    does; or ``failed``. The last two have an ``error`` and do not stop the other rows.

    Every copy sees the store as it was at the start: a source that another row overwrites is
    staged first, as a private copy in its own bucket. Restarting with the same ``journal_folder``
    reuses those staged sources.
    """
    spark = plan_df.sparkSession
    journal_folder = journal_folder or new_temp_path(spark, "copies")
    moves_df = plan_df.select(*SOURCE_COLUMNS, *TARGET_COLUMNS)
    path_changes_df = moves_df.where(
        F.struct(*SOURCE_COLUMNS) != F.struct(*TARGET_COLUMNS)
    )
    targets_df = path_changes_df.select(TARGET_COLUMNS).toDF(*SOURCE_COLUMNS)
    overwritten_sources_df = path_changes_df.select(SOURCE_COLUMNS).intersect(
        targets_df
    )

    staging_df = map_partitions(
        overwritten_sources_df,
        functools.partial(_stage_sources, store),
        _STAGED_SOURCE_SCHEMA,
    )
    staged_df = KeyedTable(
        spark, f"{journal_folder}/saved", _STAGED_SOURCE_SCHEMA, SOURCE_COLUMNS
    ).upsert(staging_df, label="once")
    partitioned_df = spread(
        moves_df.join(staged_df, SOURCE_COLUMNS, "left"), TARGET_COLUMNS
    )
    receipts = map_partitions(
        partitioned_df, functools.partial(_copy_partition, store), _RECEIPT_SCHEMA
    )
    return KeyedTable(
        spark, f"{journal_folder}/copied", _RECEIPT_SCHEMA, TARGET_COLUMNS
    ).upsert(receipts, label="once")


def get_deletable_sources(receipts: DataFrame) -> DataFrame:
    """Return ``bucket`` and ``key`` of sources whose copies all succeeded, excluding targets."""
    all_copied = F.bool_and(F.col("outcome") == "copied").alias("all_copied")
    sources_df = (
        receipts.groupBy(SOURCE_COLUMNS)
        .agg(all_copied)
        .where("all_copied")
        .select(SOURCE_COLUMNS)
    )
    return sources_df.subtract(receipts.select(TARGET_COLUMNS)).toDF(*OBJECT)


def inspect_grants(objects_df: DataFrame, store: Store) -> DataFrame:
    """Fetch ``grants_found`` and ``is_public`` from the store for each ``bucket`` and ``key``.

    Both are null where there is an ``error``, which for a missing object is ``NoSuchKey``.
    """
    return _check_grants(objects_df, store, repair=False)


def make_public(objects_df: DataFrame, store: Store) -> DataFrame:
    """Grant public read access to the private objects, leaving the others unchanged.

    Returns the initial ``inspect_grants`` result, with ``is_public`` re-read after any repair, and
    an ``outcome``: ``ok``, ``repaired``, ``missing`` or ``failed``. The last two have an ``error``.
    """
    # Inspect all objects first, so that a retried task does not report its own repairs as ok.
    before_df = inspect_grants(objects_df, store)
    after_df = _check_grants(before_df.where(~F.col("is_public")), store, repair=True)
    repair_results_df = after_df.select(
        *OBJECT, F.struct("is_public", "error").alias("after")
    )
    error = F.coalesce(
        "error", "after.error", F.when(~F.col("after.is_public"), "StillPrivate")
    )
    outcome = (
        F.when(error == NO_SUCH_KEY, "missing")
        .when(error.isNotNull(), "failed")
        .otherwise(F.when(F.col("is_public"), "ok").otherwise("repaired"))
    )
    is_public = F.coalesce("after.is_public", "is_public")
    result_columns = {"outcome": outcome, "error": error, "is_public": is_public}
    return (
        before_df.join(repair_results_df, OBJECT, "left")
        .withColumns(result_columns)
        .drop("after")
    )


def _check_grants(objects_df: DataFrame, store: Store, repair: bool) -> DataFrame:
    def check_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        get_bucket = store.buckets()
        for bucket_name, key in rows:
            try:
                if repair:
                    get_bucket(bucket_name).grant_public_read(key)
                grants = get_bucket(bucket_name).grants(key)
                yield bucket_name, key, len(grants), has_public_read(grants), None
            except (OSError, ValueError) as exc:
                yield bucket_name, key, None, None, format_error(exc)

    partitioned_df = spread(objects_df.select(OBJECT), OBJECT).distinct()
    return checkpoint(
        map_partitions(partitioned_df, check_partition, _GRANT_CHECK_SCHEMA)
    )


def _stage_sources(store: Store, sources: Iterator[tuple]) -> Iterator[tuple]:
    get_bucket = store.buckets()
    for bucket_name, key in sources:
        staged_key = f"{INCOMING}/originals/{uuid.uuid4().hex}"
        error = None
        try:
            if get_bucket(bucket_name).exists(key):
                get_bucket(bucket_name).copy_from(
                    get_bucket(bucket_name), key, staged_key, public=False
                )
        except (OSError, ValueError) as exc:
            error = format_error(exc)
        yield bucket_name, key, staged_key, error


def _copy_partition(store: Store, moves: Iterator[tuple]) -> Iterator[tuple]:
    get_bucket = store.buckets()
    for from_bucket, from_key, to_bucket, to_key, staged_key, staging_error in moves:
        outcome, error = "failed", staging_error
        if staging_error is None:
            try:
                source = get_bucket(from_bucket), staged_key or from_key
                outcome, error = _copy_object(*source, get_bucket(to_bucket), to_key)
            except (OSError, ValueError) as exc:
                error = format_error(exc)
        yield from_bucket, from_key, to_bucket, to_key, outcome, error


def _copy_object(
    source: Bucket, from_key: str, target: Bucket, to_key: str
) -> tuple[str, str | None]:
    """Copy one object. Most sources exist, so existence is only checked after a failure."""
    try:
        if source is target and from_key == to_key:
            target.grant_public_read(to_key)
            return "same_path", None
        target.copy_from(source, from_key, to_key, public=True)
        return "copied", None
    except OSError:
        if source.exists(from_key):
            raise
    return ("present", None) if target.exists(to_key) else ("missing", NO_SUCH_KEY)
