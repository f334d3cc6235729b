"""Read input tables stored as Parquet files or folders under a common root."""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from airledger import schemas
from airledger.folders import Folder


class Tables(Mapping[str, DataFrame]):
    """Maps a table's name to ``<folder>/<name>.parquet``, read with its declared schema.

    Lookups are not cached, so each sees the current files. Operators and jobs accept any mapping
    from names to DataFrames, so tables can also come from a catalog or a database.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        """Return the table's Parquet path."""
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(schemas.TABLES[name]).parquet(self.path(name))

    def __contains__(self, name: object) -> bool:
        return name in schemas.TABLES and Folder(self.spark, self.path(name)).exists()

    def __iter__(self) -> Iterator[str]:
        return (name for name in schemas.TABLES if name in self)

    def __len__(self) -> int:
        return sum(1 for _ in self)
