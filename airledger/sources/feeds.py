"""Read the feeds that predate the current archive, using their declared schemas.

Spark's JSON and CSV readers match field names case-sensitively and tolerate malformed quoting,
so these feeds are read as lines and parsed with SQL expressions. The same expressions are used for
folders of files, tables or streams of ``path`` and ``line``, and the views in ``sources.catalog``.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions import json_members as json
from airledger.session import compute_num_tasks
from airledger.sinks.reports import write_table
from airledger.sources.text_files import NOT_BLANK, read_lines


@dataclass(frozen=True)
class Feed:
    """A feed's folder and the SQL expressions that parse ``line`` into its declared columns.

    Each of the ``steps`` adds intermediate columns. The ``readable`` predicate is true for
    well-formed lines. For malformed lines, all ``columns`` are null and ``defect`` is the
    rejection reason.
    """

    folder: str
    steps: tuple[tuple[str, ...], ...]
    columns: dict[str, str]
    readable: str = "true"
    defect: str = ""


def _float(member: str) -> str:
    return json.as_number(member, "float")


def _struct(parent: str, **parsers: Callable[[str], str]) -> str:
    fields = ", ".join(
        f"'{name}', {parser(f'{parent}.{name}')}" for name, parser in parsers.items()
    )
    return f"if({parent} IS NULL, NULL, named_struct({fields}))"


def _field(index: int) -> str:
    return f"nullif(get(fields, {index}), '')"


def _unquoted_field(index: int) -> str:
    field = f"get(fields, {index})"
    unescaped = rf"""regexp_replace(substr({field}, 2, length({field}) - 2), r'\\(["\\])', '$1')"""
    return f"""nullif(if(startswith({field}, '"'), {unescaped}, {field}), '')"""


_REALTIME_COLUMNS = {
    "date": _struct("dates", utc=json.as_text, local=json.as_text),
    "parameter": json.as_text("top.parameter"),
    "location": json.as_text("top.location"),
    "value": _float("top.value"),
    "unit": json.as_text("top.unit"),
    "city": json.as_text("top.city"),
    "attribution": f"transform(credits, c -> {_struct('c', name=json.as_text, url=json.as_text)})",
    "averagingperiod": _struct("period", unit=json.as_text, value=_float),
    "coordinates": _struct("place", latitude=_float, longitude=_float),
    "country": json.as_text("top.country"),
    "sourcename": json.as_text("top.sourcename"),
    "sourcetype": json.as_text("top.sourcetype"),
    "mobile": json.as_text("top.mobile"),
}

# Exploding a single-element array stops Catalyst from inlining the parsing into downstream filters.
REALTIME = Feed(
    folder="realtime",
    steps=(
        (f"{json.lowercase_json_keys('line')} AS lowered",),
        (f"explode(array({json.document('lowered', *_REALTIME_COLUMNS)})) AS top",),
        (
            f"{json.as_object('top.date', 'utc', 'local')} AS dates",
            f"{json.as_object('top.averagingperiod', 'unit', 'value')} AS period",
            f"{json.as_object('top.coordinates', 'latitude', 'longitude')} AS place",
            f"transform({json.as_array('top.attribution')}, "
            f"element -> {json.as_object('element', 'name', 'url')}) AS credits",
        ),
    ),
    columns=_REALTIME_COLUMNS,
    readable="top IS NOT NULL",
    defect="not_a_json_object",
)

REALTIME_GZIPPED = replace(REALTIME, folder="realtime-gzipped")

# The schema declares value as a 32-bit float, but merging with other feeds needs full precision.
REALTIME_PRECISE = replace(
    REALTIME,
    columns=REALTIME.columns | {"value": json.as_number("top.value", "double")},
)

LOW_COST = Feed(
    folder="lcs",
    steps=(("split(line, ',') AS fields",),),
    columns={
        name: _field(index) for index, name in enumerate(("location", "value", "epoch"))
    },
)

_LEGACY_NAMES = "location city country utc local parameter value unit latitude longitude attribution"
_LEGACY_FIELD_PATTERN = r'(?:"(?:[^"\\]++|\\.)*+"|[^",]*+)'

LEGACY = Feed(
    folder="legacy",
    steps=(
        (
            rf"explode(array(line RLIKE r'(?s)\A{_LEGACY_FIELD_PATTERN}(?:,{_LEGACY_FIELD_PATTERN})*+\z')) AS sound",
        ),
        (
            "regexp_extract_all(if(sound, concat(line, ','), NULL), "
            f"r'(?s)({_LEGACY_FIELD_PATTERN}),', 1) AS fields",
        ),
    ),
    columns={
        name: _unquoted_field(index) for index, name in enumerate(_LEGACY_NAMES.split())
    },
    readable="sound",
    defect="broken_quoting",
)


def filter_feed_lines(lines: DataFrame, *feeds: Feed) -> DataFrame:
    """Filter a DataFrame of ``path`` and ``line`` to rows from the given feeds' folders."""
    return lines.where(
        " OR ".join(f"startswith(path, '{feed.folder}/')" for feed in feeds)
    )


def repartition_feed_lines(
    lines: DataFrame, *feeds: Feed, lines_per_task: int = 500_000
) -> DataFrame:
    """Apply ``filter_feed_lines`` and repartition the result evenly across tasks.

    Parsing a JSON line costs far more than shuffling it, and a scan cannot balance that work: it
    splits by compressed size and assigns an entire gzip file or row group to one task.
    """
    feed_lines = filter_feed_lines(lines, *feeds)
    return feed_lines.repartition(
        compute_num_tasks(lines.sparkSession, feed_lines.count(), lines_per_task)
    )


def parse(lines: DataFrame, feed: Feed, *passthrough_columns: str) -> DataFrame:
    """Parse each non-blank line into ``path``, ``line``, ``readable`` and the feed's columns.

    Any ``passthrough_columns`` are also included in the output.
    """
    df = lines.select("path", "line", *passthrough_columns).where(NOT_BLANK)
    for step in feed.steps:
        df = df.selectExpr("*", *step)
    columns = (f"{expr} AS `{name}`" for name, expr in feed.columns.items())
    return df.selectExpr(
        "path", "line", *passthrough_columns, f"{feed.readable} AS readable", *columns
    )


def records(lines: DataFrame, feed: Feed) -> DataFrame:
    """Return ``path`` and the feed's columns for each well-formed line."""
    return parse(lines, feed).where("readable").drop("line", "readable")


def select_rejected_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Return ``path``, ``line`` and ``reason`` for the non-blank lines that ``records`` drops."""
    malformed = parse(lines, feed).where("NOT readable")
    return malformed.select("path", "line", F.lit(feed.defect).alias("reason"))


def read_feed(
    spark: SparkSession, root: str, feed: Feed, quarantine_path: str | None = None
) -> DataFrame:
    """Read a feed's valid records, writing rejected lines to a new ``quarantine_path`` if given."""
    lines = read_lines(spark, root, feed.folder)
    if quarantine_path and feed.defect:
        write_table(select_rejected_lines(lines, feed), quarantine_path)
    return records(lines, feed)
