"""Write query results and rejected input to dedicated output folders."""

import logging

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from airledger.session import get_rows_per_task

logger = logging.getLogger(__name__)

# Standard CSV: quotes are escaped by doubling, and whitespace around values is preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a standard CSV writer that caps records per file, as one task reads a whole file."""
    return df.write.options(
        **CSV_OPTIONS, maxRecordsPerFile=get_rows_per_task(df.sparkSession)
    )


def write_csv_report(df: DataFrame, folder: str, quote_all: bool = False) -> str:
    """Write CSV files with a header to a new folder, then log and return its path."""
    csv_writer(df).csv(folder, quoteAll=quote_all)
    logger.info("Wrote a report to %s", folder)
    return folder


def read_csv_report(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read a report written by ``write_csv_report``."""
    return spark.read.options(**CSV_OPTIONS, multiLine=True).csv(folder, schema)


def write_table(df: DataFrame, folder: str) -> DataFrame:
    """Write Parquet files to a new folder and return a DataFrame that reads them back."""
    df.write.parquet(folder)
    logger.info("Wrote a table to %s", folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
