"""SQL expressions that parse JSON members more strictly than a nested ``from_json`` schema can.

By default, Spark matches keys case-sensitively, accepts trailing content after the object, and lets
a type mismatch in one member corrupt its siblings. Each nesting level is therefore parsed into
string members, which never fails. That would make ``"12"`` and ``12`` indistinguishable, so any
string that starts like another type is first prefixed with ``~``. A member's first character then
identifies its type. Numbers are quoted next to stop the parser from reformatting them.

These functions return SQL strings rather than columns so that catalog views can use them too.
"""

_AMBIGUOUS_STRING_START = r'"(?<!\\")(?=[-0-9{\[~]|\\u00(?i:2d|3[0-9]|5b|7b|7e))'
_UPPERCASE_KEY_START = (
    r'"(?=(?:[a-z]|\\u00[67].)*+(?:[A-Z]|\\u00[45].)(?:[A-Za-z]|\\u00[4-7].)*+"\s*+:)'
)
STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER_PATTERN = r"-?[0-9][0-9.eE+-]*+"
_NEXT_NUMBER_PATTERN = rf'\G((?:{STRING_PATTERN}|[^"0-9-]++)*+)({_NUMBER_PATTERN})'
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def lowercase_json_keys(json_expr: str) -> str:
    """Lowercase the alphabetic keys of a JSON string at every nesting level."""
    segments = f"split({json_expr}, r'{_UPPERCASE_KEY_START}')"
    key = """lower(substring_index(piece, '"', 1))"""
    key = f"replace(replace({key}, 'u004', 'u006'), 'u005', 'u007')"
    lowercased = f"""{key} || substr(piece, instr(piece, '"'))"""
    return f"""array_join(transform({segments}, (piece, n) -> if(n = 0, piece, {lowercased})), '"')"""


def document(json_expr: str, *names: str) -> str:
    """Parse the named members into a struct; null unless the input is exactly one JSON object.

    For duplicate keys, the last value is kept. The input is parsed as the first element of a
    two-element array. The second is a sentinel that the input cannot forge, and any trailing
    content after the object displaces it.
    """
    prefixed = f"""regexp_replace({json_expr}, r'{_AMBIGUOUS_STRING_START}', '"~')"""
    quoted = f"""regexp_replace({prefixed}, r'{_NEXT_NUMBER_PATTERN}', '$1"$2"')"""
    wrapped = f"""concat('[', {quoted}, ',{{"~end":1}}]')"""
    elements = f"from_json({wrapped}, 'array<{_string_struct_ddl(*names, '~end')}>', {_STRICT_JSON_OPTIONS})"
    is_valid = f"get(pair, 1).`~end` = '1' AND json_array_length(concat('[', {json_expr}, ']')) = 1"
    return (
        f"transform(array({elements}), pair -> if({is_valid}, get(pair, 0), NULL))[0]"
    )


def as_text(member: str) -> str:
    """Return a string's value, or the JSON text of a number or boolean; null for other types."""
    return (
        f"CASE WHEN startswith({member}, '~') THEN substr({member}, 2) "
        f"WHEN left({member}, 1) NOT IN ('{{', '[') THEN {member} END"
    )


def as_json(member: str) -> str:
    """Like ``as_text``, but return objects and arrays as compact JSON."""
    unquoted = (
        rf"""regexp_replace({member}, r'(?<=[:,\[])"({_NUMBER_PATTERN})"', '$1')"""
    )
    return rf"""coalesce({as_text(member)}, regexp_replace({unquoted}, r'(?<!\\)"~', '"'))"""


def as_number(member: str, sql_type: str) -> str:
    """Cast a JSON number to ``sql_type``; null for other types, including numeric strings."""
    is_number = f"contains('-0123456789', left({member}, 1))"
    return f"if({is_number}, try_cast({member} AS {sql_type}), NULL)"


def as_object(member: str, *names: str) -> str:
    """Parse the named members of a nested object into a struct; null for other types."""
    return f"from_json(if(startswith({member}, '{{'), {member}, NULL), '{_string_struct_ddl(*names)}')"


def as_array(member: str) -> str:
    """Parse a nested array into an array of strings; null for other types."""
    return f"from_json(if(startswith({member}, '['), {member}, NULL), 'array<string>')"


def _string_struct_ddl(*names: str) -> str:
    return f"struct<{', '.join(f'`{name}`: string' for name in names)}>"
