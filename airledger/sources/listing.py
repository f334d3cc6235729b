"""List buckets of any size in parallel on the executors."""

import collections
import functools
import posixpath
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.session import checkpoint, cores
from airledger.store import Store
from airledger.tasks import map_partitions

# Number of entries a task lists before returning its unvisited folders for repartitioning. The
# budget starts small so the first task's work is parallelized early, and grows with each pass.
INITIAL_LISTING_BUDGET = 5_000
MAX_LISTING_BUDGET = 500_000

_ENTRY_SCHEMA = "key string, size bigint, last_modified timestamp, is_folder boolean"


def list_objects(
    spark: SparkSession,
    store: Store,
    bucket: str,
    prefix: str = "",
    allowance: int = INITIAL_LISTING_BUDGET,
) -> DataFrame:
    """List ``bucket``, ``key``, ``size`` and ``last_modified`` for objects matching a key prefix.

    Object contents are not read. Hadoop checksum and ``_SUCCESS`` files are excluded. Spark's
    ``binaryFile`` source is unsuitable: it skips empty and underscore-prefixed files, and
    collects the entire listing on the driver.
    """
    root = prefix[: prefix.rfind("/") + 1]
    # With a one-row range, Spark would reuse its size estimate for the listing and broadcast it.
    folders = spark.createDataFrame(
        spark.sparkContext.parallelize([(root,)], 1), "key string"
    )
    listings = []
    while True:
        walk = functools.partial(_walk_folders, store, bucket, prefix, allowance)
        entries = checkpoint(map_partitions(folders, walk, _ENTRY_SCHEMA))
        listings.append(entries.where(~F.col("is_folder")))
        unvisited = entries.where("is_folder").select("key")
        if unvisited.isEmpty():
            break
        folders = unvisited.repartition(cores(spark), "key")
        allowance = min(10 * allowance, MAX_LISTING_BUDGET)
    objects = functools.reduce(DataFrame.union, listings)
    return objects.select(F.lit(bucket).alias("bucket"), "key", "size", "last_modified")


def _walk_folders(
    store: Store,
    bucket_name: str,
    prefix: str,
    allowance: int,
    folders: Iterator[tuple],
) -> Iterator[tuple]:
    bucket = store.bucket(bucket_name)
    for (root,) in folders:
        queue = collections.deque([root])
        while queue and allowance > 0:
            for entry in bucket.children(queue.popleft()):
                allowance -= 1
                if not entry.key.startswith(prefix):
                    continue
                if entry.size is None:
                    queue.append(entry.key)
                elif not _is_hadoop_metadata_file(posixpath.basename(entry.key)):
                    yield *entry, False
        yield from ((folder, None, None, True) for folder in queue)


def _is_hadoop_metadata_file(name: str) -> bool:
    return name == "_SUCCESS" or (name.startswith(".") and name.endswith(".crc"))
