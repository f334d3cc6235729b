"""Inspect and manage Spark input and output directories on any Hadoop file system."""

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F


class Folder:
    """A directory URI with the file system operations that the DataFrame API lacks."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = str(uri).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._hadoop_path(self.uri)
        self._filesystem = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.uri}/{name}")

    def absolute_uri(self) -> str:
        """Return the fully qualified URI, including the scheme and working directory."""
        return self._filesystem.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._filesystem.exists(self._path)

    def is_complete(self) -> bool:
        """Return whether a write through ``writer_with_success_marker`` has completed here."""
        return self._filesystem.exists(self._hadoop_path(self._path, "_SUCCESS"))

    def names(self) -> list[str]:
        """List the names of the direct children, sorted. Use only on small directories."""
        statuses = self._filesystem.listStatus(self._path) if self.exists() else []
        return sorted(status.getPath().getName() for status in statuses)

    def size(self) -> int:
        """Return the total size in bytes, including subdirectories."""
        return self._filesystem.getContentSummary(self._path).getLength()

    def create(self) -> None:
        """Create the directory and any missing parents."""
        self._filesystem.mkdirs(self._path)

    def discard(self) -> None:
        """Recursively delete a temporary directory this application created and no longer reads."""
        self._filesystem.delete(self._path, True)

    def discard_at_exit(self) -> None:
        """Mark a temporary directory this application just created for deletion on exit."""
        self._filesystem.deleteOnExit(self._path)

    def rename(self, target: "Folder") -> None:
        """Rename the directory to ``target``, which must not already exist."""
        self._filesystem.mkdirs(target._path.getParent())
        if target.exists() or not self._filesystem.rename(self._path, target._path):
            raise OSError(f"cannot rename {self.uri} to {target.uri}")

    def scanned_file(self) -> Column:
        """Return each row's source file path relative to this directory, in a scan under it."""
        start_pos = (
            len(self._hadoop_path(self.absolute_uri()).toUri().toString().rstrip("/"))
            + 2
        )
        encoded_path = F.substr("_metadata.file_path", F.lit(start_pos))
        decoded_path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
        return F.when(encoded_path.contains("%"), decoded_path).otherwise(encoded_path)


def writer_with_success_marker(df: DataFrame) -> DataFrameWriter:
    """Return a writer that creates a ``_SUCCESS`` marker even if the cluster disables them."""
    return df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
