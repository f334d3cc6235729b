"""Queries on the object store's access logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.operators import inventory, traffic
from airledger.session import checkpoint, new_temp_path
from airledger.settings import DEFAULT_BUCKET
from airledger.sinks.reports import write_csv_report, write_table
from airledger.sources import access_logs
from airledger.sources.access_logs import REQUEST_COLUMNS
from airledger.sources.tables import Tables


def parse_access_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all access logs into requests and write them as CSV."""
    requests = checkpoint(_load_requests(spark, data_dir).select(REQUEST_COLUMNS))
    write_csv_report(requests, new_temp_path(spark, "requests"), quote_all=True)
    return requests


def access_log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the log lines that cannot be parsed."""
    rejected = access_logs.select_rejected_lines(_load_log_lines(spark, data_dir))
    return write_table(rejected, new_temp_path(spark, "quarantine"))


def access_log_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per user, IP address, user agent and method, ranked by frequency."""
    return traffic.ranked_request_counts(_load_requests(spark, data_dir))


def access_log_sample_report(
    spark: SparkSession, data_dir: str, hours: int = 30
) -> DataFrame:
    """Return requests from sampled hours, writing requests, counts and rejected lines as CSV."""
    sample = checkpoint(traffic.sample_hours(_load_log_lines(spark, data_dir), hours))
    requests = access_logs.parse_requests(sample).select(REQUEST_COLUMNS)
    counts = traffic.request_counts(requests).orderBy(
        "dimension", F.desc("requests"), "value"
    )
    output_dir = new_temp_path(spark, "access-sample")
    write_csv_report(requests, f"{output_dir}/requests", quote_all=True)
    write_csv_report(
        access_logs.select_rejected_lines(sample), f"{output_dir}/unreadable"
    )
    write_csv_report(counts, f"{output_dir}/counts")
    return requests


def sample_log_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample log objects on daily, semi-monthly, two-monthly and half-yearly schedules."""
    return traffic.sample_calendar(_load_log_lines(spark, data_dir))


def downloads_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate file downloads by location."""
    nodes = Tables(spark, data_dir)["sensor_nodes"]
    return traffic.downloads_by_location(_load_requests(spark, data_dir), nodes)


def unread_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize unread storage per layout prefix to identify layouts that can be retired."""
    objects = inventory.filter_by_prefix(
        Tables(spark, data_dir)["object_listing"], DEFAULT_BUCKET
    )
    return traffic.unread_storage_by_prefix(_load_requests(spark, data_dir), objects)


def approx_daily_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct clients and requested keys, per day and overall."""
    return traffic.daily_distinct_counts(_load_requests(spark, data_dir))


def approx_top_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which files account for at least 0.2 percent of all download requests."""
    return traffic.frequent_downloads(_load_requests(spark, data_dir))


def _load_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir)["access_log_lines"]


def _load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return access_logs.parse_requests(_load_log_lines(spark, data_dir))
