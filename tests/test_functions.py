"""Unit tests for column expressions, using hand-written inputs."""

import itertools
import json
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from airledger.functions import keys, metadata, times
from airledger.functions.numbers import finite_number_sql, rounded_ratio
from tests.builders import NOW, day, make_df, collect_sorted_rows


def evaluate_expression(spark, expression, inputs: list) -> list:
    """Evaluate the expression over a ``text`` column of inputs, preserving input order."""
    df = make_df(spark, "n int, text string", list(enumerate(inputs)))
    return [
        value
        for _, value in collect_sorted_rows(df.select("n", expression.alias("value")))
    ]


def test_rounded_ratio_uses_exact_half_even_rounding(spark):
    pairs = [*itertools.product(range(-7, 8), range(-4, 5)), (2**61 + 1, 2)]
    df = make_df(spark, "a bigint, b bigint", pairs)
    result = collect_sorted_rows(
        df.withColumn("ratio", rounded_ratio(F.col("a"), F.col("b")))
    )
    assert result == [
        (a, b, round(Fraction(a, b)) if b else None) for a, b in sorted(pairs)
    ]


def test_finite_number_parses_only_finite_decimal_literals(spark):
    valid_cases = {"1": 1.0, "-.5": -0.5, "+2.": 2.0, "9e-05": 9e-05}
    invalid_inputs = [
        "",
        " 1",
        "1\n",
        "NaN",
        "inf",
        "1e999",
        "0x1p3",
        "1d",
        "١",
        ".",
        None,
    ]
    parsed = evaluate_expression(
        spark, F.expr(finite_number_sql("text")), [*valid_cases, *invalid_inputs]
    )
    assert parsed == [*valid_cases.values(), *[None] * len(invalid_inputs)]


def test_spark_and_python_build_the_same_key(spark):
    expected = (
        "records/csv.gz/locationid=7/year=2023/month=02/location-7-20230203.csv.gz"
    )
    assert keys.daily_key("csv.gz", 7, day("2023-02-03")) == expected
    key_expr = keys.daily_key_column(F.lit(7), F.col("text").cast("date"), "csv.gz")
    assert evaluate_expression(spark, key_expr, ["2023-02-03"]) == [expected]


def test_resolve_bucket_and_key_adds_missing_bucket_and_extension(spark):
    resolved_expr = F.concat_ws(
        " ", *keys.resolve_bucket_and_key(F.col("text"), "home", "csv.gz")
    )
    assert evaluate_expression(
        spark, resolved_expr, ["a/b", "s3://my.bucket-2/a.csv.gz", "x/s3://y/z"]
    ) == [
        "home a/b.csv.gz",
        "my.bucket-2 a.csv.gz",
        "home x/s3://y/z.csv.gz",
    ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('{"error": false}', "false"),
        ('{"error": null}', None),
        ('{"error": "a", "error": "b"}', "b"),
        ('{"error": "\\u007b~\\"1"}', '{~"1'),
        ('{"error": { "1" : ["~", "-", 2] }}', '{"1":["~","-",2]}'),
        ('{"Error": 1, "review": {"error": 1}}', None),
        ('{"error": 1},{"~end":1}]', None),
        ('{"error": 1} {"error": 1}', None),
        ('{"error": NaN}', None),
    ],
)
def test_get_member_text_requires_single_valid_json_object(spark, text, expected):
    assert evaluate_expression(
        spark, metadata.get_member_text("text", "error"), [text]
    ) == [expected]


def test_merge_preserves_other_members_and_their_types(spark):
    preserved = {
        "n": 1,
        "f": 0.25,
        "s": "1",
        "b": False,
        "z": None,
        "o": {"error": [1, "2"]},
    }
    merge_expr = metadata.merge(
        "text", error=F.lit(True), message=F.lit(None).cast("string")
    )
    inputs = [json.dumps(preserved | {"message": "old"}), None, "[1]", '{"n": 1} junk']
    updates = {"error": True, "message": None}
    assert list(map(json.loads, evaluate_expression(spark, merge_expr, inputs))) == [
        preserved | updates,
        *[updates] * 3,
    ]


def test_merge_keeps_last_value_for_duplicate_key(spark):
    merge_expr = metadata.merge("text", error=F.lit(True))
    assert evaluate_expression(spark, merge_expr, ['{"n": 1, "n": 2}']) == [
        '{"n": 2,"error":true}'
    ]


def test_merge_preserves_raw_json_of_other_members(spark):
    preserved = '"keep":1,"o":{"a":1,"a":[2, "],}"]},"huge" : 1e400,"exact":1.50'
    inputs = [f'{{{preserved}, "\\u0065rror": 1}}', " { } "]
    merged = evaluate_expression(
        spark, metadata.merge("text", error=F.lit(True)), inputs
    )
    assert merged == [f'{{{preserved},"error":true}}', '{"error":true}']


def test_iana_only_time_zone_is_supported(spark):
    offset_expr = times.utc_offset(times.timestamp_literal(NOW), F.col("text"))
    iana_offset_expr = F.when(times.is_iana_zone("text"), offset_expr)
    assert evaluate_expression(
        spark, iana_offset_expr, ["ROC", "Asia/Taipei", "CTT"]
    ) == [28_800, 28_800, None]
