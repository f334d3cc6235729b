"""Recursively read text files as lines tagged with their source path."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.folders import Folder
from airledger.session import empty_dataframe
from airledger.sources.listing import list_objects
from airledger.store import Store

logger = logging.getLogger(__name__)

NOT_BLANK = r"line RLIKE r'(?U)\S'"


def read_lines(spark: SparkSession, root: str, subfolder: str = "") -> DataFrame:
    """Read a subfolder's plain or gzipped files as ``path`` (relative to ``root``) and ``line``.

    Lines are split on LF only. As in an object store, a missing folder is treated as empty.
    """
    root_folder = Folder(spark, root)
    folder = root_folder / subfolder
    if not folder.exists():
        return empty_dataframe(spark, "path string, line string")
    report_hidden_files(folder)
    lines = spark.read.text(folder.uri, lineSep="\n", recursiveFileLookup=True)
    return lines.select(
        root_folder.scanned_file().alias("path"), F.col("value").alias("line")
    )


def report_hidden_files(folder: Folder) -> int | None:
    """Warn about non-empty files that Spark skips because a path segment starts with ``_`` or a dot.

    Returns the size of the largest file, or ``None`` if no files could be listed.
    """
    parent, _, name = folder.absolute_uri().rpartition("/")
    try:
        store = Store(f"{parent}/")
        store.bucket(name)
    except (OSError, ValueError) as exc:
        logger.warning("Cannot look for hidden files below %s: %s", folder.uri, exc)
        return None
    hidden_key = F.expr("if(size > 0 AND key RLIKE '(^|/)[_.]', key, NULL)")
    files = list_objects(folder.spark, store, name)
    hidden_count, example_key, max_size = files.agg(
        F.count(hidden_key), F.min(hidden_key), F.max("size")
    ).first()
    if hidden_count:
        logger.warning(
            "Skipping %d hidden files below %s, such as %s",
            hidden_count,
            folder.uri,
            example_key,
        )
    return max_size
