"""Edge-case rows to append to the generated tables.

All data is synthetic, including the access log lines and the corrupted text.
"""

import datetime as dt
import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from airledger.functions.grants import ALL_USERS_URI
from airledger.functions.keys import daily_key
from tests.builders import NOW, day, make_log_row, utc

MICROSECOND = dt.timedelta(microseconds=1)
LEASE_DURATION = dt.timedelta(minutes=15)
EARLIER_TIMESTAMP = utc("2023-11-10 00:00")

TIME_ZONES = [
    "America/Havana",  # DST transition repeats midnight
    "America/Asuncion",  # DST transition skips midnight
    "Australia/Lord_Howe",  # 30-minute DST shift
    "America/St_Johns",
    "America/Chicago",  # local day ends exactly at NOW
    "UTC",
    "utc",
    "+01:00",
    None,
]
EDGE_CASE_NAMES = [
    'a "b", c\\',
    "two\r\nlines",
    " padded\r",
    "",
    None,
    "観測所\n🌫",
    "x",
    "y",
    "z",
]

# One node, system and sensor per time zone, all sharing the same ID.
EDGE_CASE_IDS = [-7, *range(9_000_000_001, 9_000_000_000 + len(TIME_ZONES))]
IN_CHICAGO = EDGE_CASE_IDS[4]
IN_UTC = EDGE_CASE_IDS[5]

EDGE_CASE_NUMBERS = [
    float("nan"),
    float("inf"),
    float("-inf"),
    None,
    1e-05,
    0.0001,
    2e23,
    1e16,
    12.0,
    5e-324,
]

# Local midnights and DST transitions for the time zones above, a month boundary, and a timestamp
# that predates the table of sampled UTC offsets.
BOUNDARY_TIMESTAMPS = [
    utc(text)
    for text in (
        "2023-11-05 04:00",
        "2023-11-05 05:00",
        "2023-11-06 05:00",
        "2023-10-01 04:00",
        "2023-09-30 15:30",
        "2023-10-01 13:00",
        "2023-11-05 02:30",
        "2023-11-06 00:00",
        "2023-11-01 00:00",
        "1999-07-01 00:00",
    )
]


def _build_measurements() -> list:
    offsets = [-MICROSECOND, dt.timedelta(0), MICROSECOND, dt.timedelta(seconds=0.5)]
    timestamps = [
        boundary + offset for boundary in BOUNDARY_TIMESTAMPS for offset in offsets
    ]
    boundary_rows = [
        (sensor, ts, 1.5, None, 2.5, ts)
        for sensor in EDGE_CASE_IDS
        for ts in timestamps
    ]
    noon = utc("2023-11-05 12:00")
    special_value_rows = [
        (sensor, noon, n, n, n, EARLIER_TIMESTAMP)
        for sensor in EDGE_CASE_IDS[:2]
        for n in EDGE_CASE_NUMBERS
    ]
    return boundary_rows + special_value_rows + special_value_rows[:2]


def _build_key(date: str) -> str:
    return daily_key("csv.gz", IN_UTC, day(date))


def _build_legacy_key(date: str) -> str:
    return _build_key(date).replace("csv.gz/", "csv.gz/country=zz/")


def _build_export_logs() -> list:
    def make_exported_row(date: str, key: str | None, **columns) -> dict:
        return make_log_row(
            IN_UTC, date, exported_on=EARLIER_TIMESTAMP, records=3, key=key, **columns
        )

    metadata = [
        '{"error": false}',
        '{"error": null, "msec": "12"}',
        '{"Error": true, "msec": 1.5, "nested": {"error": true}}',
        '{"error": {"why": ["~", "1", "{"]}, "message": "[1] \\"x\\"", "msec": -3}',
        '{"at": "2023-02-30 00:00:00+00", "moved_on": "2023-11-01T01:02:03.5-03:30"}',
        '{"at": "2023-11-01 01:02:03", "moved_on": 7, "moved_from": ""}',
        '{"error": true} trailing',
        '[{"error": true}]',
        '{"error": tru',
        "null",
        "",
    ]
    dates = [
        f"2023-08-{day_of_month:02d}" for day_of_month in range(1, len(metadata) + 1)
    ]
    return [
        *(
            make_exported_row(date, _build_legacy_key(date), metadata=text)
            for date, text in zip(dates, metadata)
        ),
        *(make_log_row(node, "2023-11-05", has_error=True) for node in EDGE_CASE_IDS),
        *(make_log_row(node, "2023-10-01") for node in EDGE_CASE_IDS),
        make_log_row(IN_CHICAGO, "2023-11-12"),
        make_log_row(
            IN_CHICAGO, "2023-11-13", queued_on=NOW - LEASE_DURATION - MICROSECOND
        ),
        make_log_row(IN_CHICAGO, "2023-11-11", queued_on=NOW - LEASE_DURATION),
        make_log_row(IN_CHICAGO, "2023-11-10", queued_on=NOW),
        make_log_row(IN_CHICAGO, "2023-11-09", modified_on=None),
        make_log_row(
            IN_CHICAGO, "2023-11-08", modified_on=None, exported_on=EARLIER_TIMESTAMP
        ),
        make_log_row(404, "2023-11-01", queued_on=EARLIER_TIMESTAMP),
        make_exported_row(
            "2023-08-20",
            None,
            metadata=json.dumps({"Key": _build_legacy_key("2023-08-20")}),
        ),
        make_exported_row(
            "2023-08-21",
            "s3://other.bucket-2/x/COUNTRY/y",
            checked_on=utc("2023-11-12"),
        ),
        # Swapped keys: each row points to the other's key in the current layout.
        make_exported_row("2023-08-22", _build_key("2023-08-23")),
        make_exported_row("2023-08-23", _build_key("2023-08-22")),
    ]


def _build_export_attempts() -> list:
    def make_attempt(
        number: int, date: str, seconds: float, records: int, code=None, message=None
    ) -> tuple:
        finished_on = EARLIER_TIMESTAMP + dt.timedelta(seconds=seconds)
        phase_timings = (1, 3, 4) if records >= 0 else (0, 0, 0)
        run_id = -1 if records >= 0 else -2
        return (
            -number,
            run_id,
            IN_UTC,
            day(date),
            EARLIER_TIMESTAMP,
            finished_on,
            records,
            *phase_timings,
            code,
            message,
        )

    return [
        *(
            make_attempt(n, f"2023-08-{n:02d}", 1.5, -1, "404", "gone")
            for n in (3, 4, 7, 8, 11)
        ),
        make_attempt(20, "2023-08-01", 2.5, 0),
        make_attempt(20, "2023-08-01", 2.5, 0),
        make_attempt(21, "2023-08-01", 2.5, -1, None, "same instant, but before"),
        make_attempt(23, "2023-08-02", 1, 5),
        make_attempt(22, "2023-08-02", 1, -1),
        make_attempt(24, "2001-01-01", 1, 5),
    ]


def _build_object_listing() -> list:
    def make_public_grants(*permissions: str | None) -> list:
        return [
            {"type": "Group", "uri": ALL_USERS_URI, "permission": p}
            for p in permissions
        ]

    archive_objects = [
        (_build_legacy_key("2023-08-02"), make_public_grants("WRITE", "READ")),
        (_build_key("2023-08-02"), make_public_grants("READ", "WRITE")),
        (_build_key("2023-08-03"), [None, *make_public_grants("READ")]),
        (_build_key("2023-08-22"), make_public_grants(None)),
        (_build_key("2023-08-23"), []),
        (
            "records/csv.gz/country=zz/location-99999999999999999999-20230801.csv.gz",
            None,
        ),
        (
            "records/csv.gz/country=zz/location-1-20230230/location-1-20230801.csv.gz",
            None,
        ),
        ("notes/é ü.txt", None),
        ("notes/�", None),
        ("🌫", None),
        ("～", None),
    ]
    backup_keys = [
        "measurements/measurements_v1_2023023000_2023030100.csv.gz",
        "measurements/measurements_v0_20010101000000_20010102000000.csv.gz",
    ]
    return [
        *(
            ("air-archive", key, 7, EARLIER_TIMESTAMP, grants)
            for key, grants in archive_objects
        ),
        *(("air-backups", key, 0, EARLIER_TIMESTAMP, None) for key in backup_keys),
        ("other.bucket-2", "x/COUNTRY/y.csv.gz", 9, EARLIER_TIMESTAMP, None),
    ]


def make_access_log_line(
    date: str = "01/Nov/2023:23:30:00 -0100",
    ip: str = "192.0.2.1",
    key: str = "a/b.csv",
    response: str = "200 - 113 113 7 6",
    referrer: str = "-",
    agent: str = "fetch/1.0",
) -> str:
    """Build a synthetic S3 access log line."""
    return (
        f'owner bucket [{date}] {ip} - 3E57 REST.GET.OBJECT {key} "GET /x HTTP/1.1" {response} '
        f'"{referrer}" "{agent}" -'
    )


def _build_access_log_lines() -> list:
    lines = [
        make_access_log_line(),
        make_access_log_line(date="31/Feb/2023:00:00:00 +0000"),
        make_access_log_line(date="soon"),
        make_access_log_line(ip="2001:db8::1"),
        make_access_log_line(ip="١.٢.٣.٤"),
        make_access_log_line(referrer="https://example.org/"),
        make_access_log_line(agent='say "hi", [twice] \r  '),
        make_access_log_line(key="notes/%C3%A9%20ü.txt"),
        make_access_log_line(key="notes/%FF"),
        make_access_log_line(key="notes/%-0"),
        make_access_log_line(
            key=f"x/location-{IN_UTC}-20230802.csv.gz", response=" 206  -  -"
        ),
        make_access_log_line(key="x/location-1-20230230.csv.gz", response="599"),
        make_access_log_line() + make_access_log_line(ip="192.0.2.2"),
        "",
        "  ",
    ]
    file_names = [
        f"fetches2024-03-{date}-06-00-00-{n}" for date in (15, 31) for n in "ABCDEFa"
    ]
    file_names += [
        "fetches2024-02-30-12-00-00-A",
        "fetches2024-02-29-06-00-00-A",
        "stray",
    ]
    return [
        (name, line_no, line)
        for name in file_names
        for line_no, line in enumerate(lines, 1)
    ]


def _build_feed_lines() -> list:
    valid_fields = '"location":"L","parameter":"p","unit":"u","date":{"utc":"2023-10-01T20:00:00Z"}'
    realtime = [
        f'{{{valid_fields},"value":0.123456789012}}',
        f' {{{valid_fields},"value":"12"}} ',
        f'{{{valid_fields},"value":1}} trailing',
        f'[{{{valid_fields},"value":1}}]',
        '{"LOCATION" : "{x}", "Date": {"UTC": "~", "Local": 5}, "city": {"a": 1}, "unit": [1]}',
        '{"location": "a", "Location": "b \\"Unit\\": c", "mobile": false, "country": -7}',
        '{"date": "{}", "attribution": [1, null, {}, {"NAME": "n"}, {"name": "n"}], "city": "1"}',
        '{"attribution": [], "coordinates": {"latitude": "1", "longitude": 2}, "value": true}',
        f'{{{valid_fields},"value":1,"Location":""}}',
        '{"date":{"utc":x}',
        "{'location': 'a'}",
        "{}",
        "12",
        " \t",
    ]
    legacy = [
        'L,,,2023-10-01T20:00:00.000Z,,p,"1e1",u',
        "L,,,2023-02-30T20:00:00.000Z,,p,9,u",
        "L,,,,,,1e999",
        "L,,,,,, 1",
        r'"a \"b\", c\\","keeps \n", un\quoted ,"",5,6,7,8,9,10,11,12',
        'mis"placed,x',
        '"closed" late,x',
        'a,b,c,d,e,f,g,h,i,j,k,"unclosed',
        ",",
    ]
    low_cost = [
        '"a,1,0',
        "a,+.5e1,3600,x",
        "a,1,3601",
        "a,1d,1",
        "a,1,١",
        ",1,1",
        "a,Inf,1",
        ",",
    ]
    old_archive = [
        "no header,t,1,2,m,3",
        ' "a ,t,NaN, 2,m,1e2,extra',
        "#b",
        "  ",
        "c,,0x1,1.,,-.5\r",
    ]
    files = {
        "realtime/deep/er/a b+c%.ndjson": realtime,
        "realtime-gzipped/awkward.ndjson.gz": realtime,
        "legacy/awkward.csv": legacy,
        "lcs/awkward.csv": low_cost,
        "csv.gz/country=007/location=9000000001/year=2021/month=11/a.csv.gz": old_archive,
        "csv.gz/country=zz/location=1/year=2021/month=02/header-only.csv.gz": old_archive[
            :1
        ],
        "csv.gz/stray.csv.gz": old_archive,
    }
    return [
        (path, n, line)
        for path, lines in files.items()
        for n, line in enumerate(lines, 1)
    ]


def tables() -> dict[str, list]:
    """Return the edge-case rows, as tuples or dicts, keyed by table name."""
    return {
        "timezones": list(zip(EDGE_CASE_IDS, TIME_ZONES)),
        "measurands": [(900, "", None), (901, 'p"m', " µg ")],
        "sensor_nodes": [
            (node, name, (True, False, None)[index % 3], node, {"x": 1e-07, "y": None})
            for index, (node, name) in enumerate(zip(EDGE_CASE_IDS, EDGE_CASE_NAMES))
        ],
        "sensor_systems": [(node, node) for node in EDGE_CASE_IDS],
        "sensors": [
            (node, node, 900 + index % 2) for index, node in enumerate(EDGE_CASE_IDS)
        ],
        "sensor_versions": [
            (EDGE_CASE_IDS[0], False),
            (EDGE_CASE_IDS[0], None),
            (EDGE_CASE_IDS[1], True),
            (None, False),
        ],
        "measurements": _build_measurements(),
        "export_logs": _build_export_logs(),
        "export_attempts": _build_export_attempts(),
        "object_listing": _build_object_listing(),
        "access_log_lines": _build_access_log_lines(),
        "feed_lines": _build_feed_lines(),
    }


def write_tables_with_edge_cases(input_dir: Path, output_dir: Path) -> None:
    """Copy each table from ``input_dir`` to ``output_dir``, appending the edge-case rows."""
    for name, rows in tables().items():
        base = pq.read_table(input_dir / f"{name}.parquet")
        records = [
            r if isinstance(r, dict) else dict(zip(base.column_names, r)) for r in rows
        ]
        edge_cases = pa.Table.from_pylist(records, base.schema)
        pq.write_table(
            pa.concat_tables([base, edge_cases]), output_dir / f"{name}.parquet"
        )
