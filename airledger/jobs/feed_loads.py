"""Load the older feeds into one typed table, and report on the old archive."""

from pyspark.sql import DataFrame

from airledger.operators import feed_readings
from airledger.session import checkpoint
from airledger.sinks.keyed_table import KeyedTable
from airledger.sinks.reports import write_csv_report, write_table
from airledger.sources.catalog import PARTITIONED_ARCHIVE, Catalog


def load_common_table(
    lines: DataFrame, folder: str, quarantine_folder: str
) -> DataFrame:
    """Merge the JSON and legacy feeds into the table in ``folder``, and return it.

    The table is fully overwritten, so reloading the same files is idempotent. Invalid lines are
    written with their path and rejection reason to ``quarantine_folder``, which must be new.
    """
    validated_df = checkpoint(feed_readings.validate_all_readings(lines))
    write_table(feed_readings.select_invalid(validated_df), quarantine_folder)
    deduplicated_df = feed_readings.deduplicate_readings(
        feed_readings.select_valid(validated_df)
    )
    key_columns = [*feed_readings.SERIES_KEY, "datetime"]
    return KeyedTable(
        lines.sparkSession, folder, deduplicated_df.schema, key_columns
    ).replace(deduplicated_df)


def report_station_stats(
    catalog: Catalog, root: str, month: int, folder: str
) -> DataFrame:
    """Register the old archive under ``root``, and write one month's statistics to ``folder``."""
    catalog.register_partitioned_archive(root)
    stats_df = checkpoint(
        feed_readings.station_stats(catalog.table(PARTITIONED_ARCHIVE), month)
    )
    write_csv_report(stats_df, folder)
    return stats_df
