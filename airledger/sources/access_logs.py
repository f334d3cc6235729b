"""Read and parse the object store's access logs."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.operators.columns import with_columns_once
from airledger.sources.text_files import read_lines

# Matches a request from an IPv4 client with no referrer. REQUEST_GROUPS names the capture groups.
REQUEST_PATTERN = (
    r"\[(.+)\] (\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}) ([\w:/.@=-]+) \w+ ([\w.]+) ([\w/.%-]+) "
    r'"[\w/. &%=?-]+" ([\w -]+) "-" "(.+)"'
)
REQUEST_GROUPS = ("date", "ip", "user", "method", "key", "response", "agent")

# The columns of a stored request.
REQUEST_COLUMNS = ["date", "ip", "user", "method", "key", "agent", "log"]

DOWNLOAD_METHOD = "REST.GET.OBJECT"

# In Java, \w and \d are ASCII-only, and the dot excludes other line terminators besides LF.
_JAVA_REQUEST_PATTERN = "(?d)" + REQUEST_PATTERN.replace(
    r"\w", r"[\w\p{L}\p{N}]"
).replace(r"\d", r"\p{Nd}")


def read_access_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of text logs as ``log_key`` (the file name) and ``line``."""
    file_name = F.substring_index("path", "/", -1).alias("log_key")
    return read_lines(spark, folder).select(file_name, "line")


def parse_requests(lines: DataFrame) -> DataFrame:
    """Parse each request line into ``REQUEST_COLUMNS``, ``status`` and ``bytes_sent``.

    Text values are left unchanged. Also supports streaming input. A single ``regexp_replace`` emits
    all capture groups, newline-delimited; ``regexp_extract`` would rerun the match for each group.
    """
    replacement = "\n".join(
        f"${group_index}" for group_index in range(1, len(REQUEST_GROUPS) + 1)
    )
    delimited_groups = _apply_request_pattern(
        lambda pattern: F.regexp_replace(
            "line", rf"\A(?:(?s:.*?){pattern})?(?s:.*)", replacement
        )
    )
    matched = with_columns_once(lines, groups=F.split(delimited_groups, "\n"))
    requests = matched.where(F.col("groups")[0] != "").select(
        *(
            F.col("groups")[index].alias(name)
            for index, name in enumerate(REQUEST_GROUPS)
        ),
        F.col("log_key").alias("log"),
    )
    response_tokens = F.array_remove(F.split("response", " "), "")
    return requests.select(
        *REQUEST_COLUMNS,
        _parse_digits(F.get(response_tokens, 0)).alias("status"),
        F.zeroifnull(_parse_digits(F.get(response_tokens, 2))).alias("bytes_sent"),
    )


def select_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return non-empty lines that do not match the request pattern."""
    return lines.where(
        (F.col("line") != "") & ~_apply_request_pattern(F.col("line").rlike)
    )


def parse_request_time(date: Column) -> Column:
    """Parse a ``date`` like ``01/Nov/2023:12:00:38 +0000`` to a timestamp, or null if invalid."""
    pattern = r"\A[0-9]{2}/[A-Za-z]{3}/[0-9]{4}(?::[0-9]{2}){3} [+-][0-9]{4}\z"
    return F.try_to_timestamp(
        F.when(date.rlike(pattern), date), F.lit("dd/MMM/yyyy:HH:mm:ss Z")
    )


def decode_request_key(key: Column) -> Column:
    """Percent-decode a request's ``key`` once; return null for invalid escapes or UTF-8."""
    decoded = F.try_url_decode(key)
    # Invalid bytes decode to U+FFFD, so a key is only valid if it explicitly encodes each U+FFFD.
    encoded_replacement_count = F.regexp_count(key, F.lit("(?i)%EF%BF%BD"))
    is_valid = ~key.rlike("%(?![0-9A-Fa-f]{2})") & (
        F.regexp_count(decoded, F.lit("\ufffd")) == encoded_replacement_count
    )
    return F.when(is_valid, decoded)


def extract_delivery_hour(log_key: Column) -> Column:
    """Extract the ``YYYY-MM-DD-HH`` string from a log object's name, or null if absent."""
    hour = F.regexp_extract(log_key, r"\Afetches([0-9]{4}(?:-[0-9]{2}){3})", 1)
    return F.nullif(hour, F.lit(""))


def _apply_request_pattern(match: Callable[[str], Column]) -> Column:
    """Apply the request pattern, avoiding greedy backtracking on most lines.

    If the date has only one possible closing delimiter, lazy and greedy matching are equivalent.
    """
    line = F.col("line")
    is_ambiguous = F.substring_index(line, "] ", 2) != line
    lazy_pattern = _JAVA_REQUEST_PATTERN.replace(r"\[(.+)\]", r"\[(.+?)\]")
    return F.when(is_ambiguous, match(_JAVA_REQUEST_PATTERN)).otherwise(
        match(lazy_pattern)
    )


def _parse_digits(token: Column) -> Column:
    return F.when(token.rlike(r"\A[0-9]+\z"), token.try_cast("bigint"))
