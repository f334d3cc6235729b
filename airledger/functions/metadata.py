"""Read and update the export log's ``metadata`` column, a JSON object stored as a string.

A value that is not exactly one JSON object is treated as having no members. Functions that read
the column take its name.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from airledger.functions import json_members
from airledger.functions.times import format_utc_timestamp


def members(column_name: str, *names: str) -> Column:
    """Extract top-level members as a struct of strings, with non-string values as compact JSON.

    The struct is null if the column does not hold a JSON object.
    """
    parsed = json_members.document(column_name, *names)
    struct_args = ", ".join(
        f"'{name}', {json_members.as_json(f'found.`{name}`')}" for name in names
    )
    return F.expr(
        f"transform(array({parsed}), found -> if(found IS NULL, NULL, named_struct({struct_args})))[0]"
    )


def get_member_text(column_name: str, name: str) -> Column:
    """Extract a single top-level member as a string. See ``members``."""
    return members(column_name, name)[name]


def build(**values: Column) -> Column:
    """Serialize the given members to a JSON object, including those that are null."""
    fields = [value.alias(name) for name, value in values.items()]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def merge(column_name: str, **values: Column) -> Column:
    """Upsert the given members and keep the rest verbatim. Duplicate keys keep the last value."""
    is_object = F.expr(json_members.document(column_name)).isNotNull()
    entries = F.transform(
        _split_json_members(F.when(is_object, F.col(column_name))), _parse_member_entry
    )
    retained_members = F.transform(
        F.array(entries), lambda arr: _deduplicate_and_drop_keys(arr, values)
    )[0]
    new_members = F.substr(build(**values), F.lit(2))
    return F.concat(F.lit("{"), F.concat_ws(",", retained_members, new_members))


def with_error(column_name: str, message: Column, failed_at: Column) -> Column:
    """Record a failure by setting ``error`` to true, with its ``message`` and ``at`` timestamp."""
    return merge(
        column_name,
        error=F.lit(True),
        message=message,
        at=format_utc_timestamp(failed_at),
    )


def _split_json_members(json_col: Column) -> Column:
    """Split a valid JSON object on its top-level commas into the raw text of each member."""
    body = F.regexp_extract(json_col, r"(?s)\{(.*)\}", 1)
    tokens = F.regexp_extract_all(
        body, F.lit(rf'(?s){json_members.STRING_PATTERN}|[^"{{}}\[\],]++|.'), 0
    )

    def consume_token(acc: Column, token: Column) -> Column:
        depth = (
            acc["depth"]
            + token.isin("{", "[").cast("int")
            - token.isin("}", "]").cast("int")
        )
        # JSON text cannot contain a raw NUL, so it is safe to use as the delimiter.
        output_token = F.when((token == ",") & (depth == 0), "\0").otherwise(token)
        return F.struct(
            depth.alias("depth"), F.concat(acc["text"], output_token).alias("text")
        )

    initial_state = F.struct(F.lit(0).alias("depth"), F.lit("").alias("text"))
    segments = F.split(
        F.aggregate(tokens, initial_state, consume_token)["text"], r"\x00"
    )
    return F.array_remove(
        F.transform(segments, lambda segment: F.btrim(segment, F.lit(" \t\r\n"))), ""
    )


def _parse_member_entry(text: Column) -> Column:
    key_json = F.concat(
        F.lit("{"), F.regexp_extract(text, json_members.STRING_PATTERN, 0), F.lit(":0}")
    )
    return F.struct(
        F.get(F.json_object_keys(key_json), 0).alias("key"), text.alias("text")
    )


def _deduplicate_and_drop_keys(entries: Column, keys_to_drop: Iterable[str]) -> Column:
    """Return the text of the last entry for each key, excluding ``keys_to_drop``."""

    def should_keep(entry: Column, index: Column) -> Column:
        later_keys = F.slice(entries["key"], index + 2, F.size(entries))
        return ~entry["key"].isin(*keys_to_drop) & ~F.array_contains(
            later_keys, entry["key"]
        )

    return F.filter(entries, should_keep)["text"]
