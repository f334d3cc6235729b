"""Tests for reading historical feeds directly and through the catalog. All data is synthetic."""

import gzip
import json
import random

import pytest

from airledger.jobs import feed_loads, publish
from airledger.plans.sandbox import create_isolated_catalog
from airledger.sinks.reports import read_csv_report
from airledger.sources import access_logs, feeds
from tests.awkward_rows import make_access_log_line
from tests.builders import make_df, make_reading, collect_sorted_rows, make_workspace
from tests.test_reports import assert_report_matches_result

NOVEMBER_KEY = "csv.gz/country=xa/location=9000000001/year=2022/month=11/a.csv.gz"
FEBRUARY_KEY = "csv.gz/country=xa/location=9000000001/year=2022/month=02/a.csv.gz"
FILES = {
    "realtime/2023/a.ndjson": '{"sourceName": "S", "mobile": false}\n\njunk\n[{}, {}]\n',
    "realtime-gzipped/a.ndjson.gz": '{"coordinates": {"Latitude": 1.5}}',
    "lcs/a.csv": '"x",NaN\n',
    "legacy/a.csv": '"a,\\"b\\"",c\n"torn\n',
    NOVEMBER_KEY: "header\nQuay,t,1,2,pm25,3\n",
    FEBRUARY_KEY: "header\nQuay,t,1,2,pm25,n/a\n",
}


@pytest.fixture
def root(tmp_path):
    feeds_dir = tmp_path / "older feeds"
    for name, text in FILES.items():
        (feeds_dir / name).parent.mkdir(parents=True, exist_ok=True)
        content = text.encode()
        (feeds_dir / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )
    return feeds_dir


def test_malformed_lines_are_quarantined(spark, root, tmp_path):
    records_df = feeds.read_feed(
        spark, str(root), feeds.REALTIME, str(tmp_path / "aside")
    )
    path = "realtime/2023/a.ndjson"
    assert collect_sorted_rows(records_df, "path", "sourcename", "mobile") == [
        (path, "S", "false")
    ]
    quarantined_df = spark.read.parquet(str(tmp_path / "aside"))
    assert collect_sorted_rows(quarantined_df, "path", "line") == [
        (path, "[{}, {}]"),
        (path, "junk"),
    ]


def test_parser_matches_python_json_on_random_input(spark):
    rng = random.Random(7)
    field_names = [
        "date",
        "utc",
        "location",
        "value",
        "attribution",
        "name",
        "url",
        "other",
    ]
    scalars = [
        "1.5",
        "-3",
        "true",
        "null",
        '"12"',
        '"~"',
        '"{"',
        '"É\\"Name\\":"',
        '""',
        '"\\\\"',
    ]

    def generate_json(depth: int, kind: int) -> str:
        if depth == 0 or kind > 1:
            return rng.choice(scalars)
        values = [
            generate_json(depth - 1, rng.randrange(4)) for _ in range(rng.randrange(6))
        ]
        if kind == 1:
            return f"[{','.join(values)}]"
        case_converters = [str.lower, str.upper, str.title]
        members = (
            f'"{rng.choice(case_converters)(rng.choice(field_names))}" :{v}'
            for v in values
        )
        return f"{{{', '.join(members)}}}"

    def corrupt_line(line: str) -> str:
        index = rng.randrange(len(line))
        return (
            line[:index] + rng.choice(["", '"', "}", "]", "x", ","]) + line[index + 1 :]
        )

    def coerce_to_string(value):
        if isinstance(value, bool | int | float):
            return json.dumps(value)
        return value if isinstance(value, str) else None

    def extract_string_fields(value, *fields):
        return (
            {name: coerce_to_string(value.get(name)) for name in fields}
            if isinstance(value, dict)
            else None
        )

    def parse_with_python(line: str):
        try:
            record = json.loads(
                line, object_pairs_hook=lambda pairs: {k.lower(): v for k, v in pairs}
            )
        except ValueError:
            return None
        if not isinstance(record, dict):
            return None
        value = record.get("value")
        attribution = record.get("attribution")
        return (
            extract_string_fields(record.get("date"), "utc", "local"),
            coerce_to_string(record.get("location")),
            value if type(value) in (int, float) else None,
            (
                [extract_string_fields(entry, "name", "url") for entry in attribution]
                if isinstance(attribution, list)
                else None
            ),
        )

    lines = [generate_json(3, 0) for _ in range(3000)]
    lines += map(corrupt_line, lines[:])
    lines_df = make_df(
        spark, "path string, line string", [(line, line) for line in set(lines)]
    )
    parsed_df = feeds.records(lines_df, feeds.REALTIME)
    columns = ("path", "date", "location", "value", "attribution")
    actual_by_line = {
        row[0]: row[1:] for row in collect_sorted_rows(parsed_df, *columns)
    }
    assert [
        line for line in lines if actual_by_line.get(line) != parse_with_python(line)
    ] == []


def test_parser_preserves_numeric_literals_and_decodes_escaped_keys(spark):
    numbers = ["10000000.0", "1.50", "12345678901234567890.5", "-0", "1E+2"]
    lines = [
        (str(n), f'{{"\\u0055nit": {n}, "date": {{"ut\\u0043":{n}}}}}') for n in numbers
    ]
    parsed_df = feeds.records(
        make_df(spark, "path string, line string", lines), feeds.REALTIME
    )
    assert collect_sorted_rows(parsed_df, "unit", "date.utc") == sorted(
        zip(numbers, numbers)
    )


def test_skipped_hidden_files_are_logged(spark, root, caplog):
    (root / "lcs/_old").mkdir()
    for name, text in {
        "_a.csv": "x,1,1",
        "_old/c.csv": "x,1,1",
        "_SUCCESS": "",
    }.items():
        (root / "lcs" / name).write_text(text)
    feeds.read_feed(spark, str(root), feeds.LOW_COST)
    assert "Skipping 2 hidden files" in caplog.text and "_a.csv" in caplog.text


def test_station_statistics_are_written_as_csv(spark, root, tmp_path):
    stats_df = feed_loads.report_station_stats(
        create_isolated_catalog(spark), str(root), 11, f"{tmp_path}/report"
    )
    assert_report_matches_result(tmp_path / "report", stats_df)


def test_reregistering_and_dropping_tables_preserves_data_files(spark, root):
    catalog = create_isolated_catalog(spark)
    for _ in range(2):
        catalog.register_older_tables(str(root))
    assert collect_sorted_rows(catalog.row_counts()) == [
        ("archive_flat", 2, 0),
        ("archive_partitioned", 2, 2),
        ("lcs_measurements", 1, 0),
        ("legacy_data", 2, 0),
        ("realtime", 3, 0),
        ("realtime_compressed", 1, 0),
    ]
    assert collect_sorted_rows(catalog.table("realtime"), "sourcename") == [
        (None,),
        (None,),
        ("S",),
    ]
    assert collect_sorted_rows(catalog.table("legacy_data"), "location") == [
        (None,),
        ('a,"b"',),
    ]
    assert collect_sorted_rows(catalog.table("lcs_measurements")) == [
        ('"x"', "NaN", None)
    ]
    catalog.drop_tables()
    assert catalog.sql("SHOW TABLES").isEmpty()
    assert all((root / name).exists() for name in FILES)


def test_register_feed_does_not_drop_managed_table_with_same_name(spark, root):
    catalog = create_isolated_catalog(spark)
    catalog.sql("CREATE TABLE realtime_files USING parquet AS SELECT 1 AS precious")
    with pytest.raises(ValueError, match="not an external table"):
        catalog.register_feed("realtime", str(root))
    assert collect_sorted_rows(catalog.table("realtime_files")) == [(1,)]


def test_sql_to_csv_handles_structs_and_special_characters(spark, root, tmp_path):
    catalog = create_isolated_catalog(spark)
    catalog.register_feed("realtime_compressed", str(root))
    query = "SELECT coordinates, :note AS note FROM realtime_compressed"
    path = catalog.sql_to_csv(
        query, str(tmp_path / "results"), {"note": ' it\'s "ok", '}
    )
    assert collect_sorted_rows(
        read_csv_report(spark, path, "coordinates string, note string")
    ) == [('{"latitude":1.5}', ' it\'s "ok", ')]
    assert spark.catalog.currentDatabase() == "default"


@pytest.mark.parametrize("file_format", ["csv.gz", "parquet"])
def test_current_archive_is_registered_as_partitioned_table(
    spark, tmp_path, file_format
):
    readings = [
        make_reading(11, "2023-11-01 00:00", float("-inf")),
        make_reading(11, "2023-11-01 01:00"),
    ]
    workspace = make_workspace(spark, tmp_path, file_format, measurements=readings)
    publish.publish_days(
        workspace.tables["measurements"], workspace.sensors, workspace.archive
    )
    catalog = create_isolated_catalog(spark)
    catalog.register_current_archive(workspace.archive)
    october_df = catalog.sql(
        "SELECT locationid, units, value FROM records WHERE month = 10"
    )
    assert collect_sorted_rows(october_df) == [(1, "µg/m³", float("-inf"))]


def test_access_log_name_is_derived_from_filename(spark, tmp_path):
    (tmp_path / "fetches2023-11-01-12-00-00-A B").write_text(
        f"{make_access_log_line()}\n\n torn\n"
    )
    lines_df = access_logs.read_access_logs(spark, str(tmp_path))
    assert collect_sorted_rows(
        access_logs.parse_requests(lines_df), "log", "ip", "status", "bytes_sent"
    ) == [("fetches2023-11-01-12-00-00-A B", "192.0.2.1", 200, 113)]
    assert collect_sorted_rows(access_logs.select_rejected_lines(lines_df), "line") == [
        (" torn",)
    ]


def test_small_files_are_packed_into_few_partitions_in_new_session(spark, tmp_path):
    (tmp_path / "lcs").mkdir()
    for index in range(12_000):
        (tmp_path / f"lcs/{index}.csv").write_text("x,1,1\n")
    catalog = create_isolated_catalog(spark.newSession())
    catalog.register_feed("lcs_measurements", str(tmp_path))
    partition_ids = collect_sorted_rows(
        catalog.sql("SELECT spark_partition_id() FROM lcs_measurements_files")
    )
    assert len(partition_ids) == 12_000 and len(set(partition_ids)) <= 150


def test_row_counts_scans_each_table_once(spark, root, capsys):
    catalog = create_isolated_catalog(spark)
    catalog.register_older_tables(str(root))
    catalog.row_counts().explain()
    assert capsys.readouterr().out.count("FileScan") == 6
