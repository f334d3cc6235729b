"""Concatenate Parquet files with the same schema by copying row groups without decoding them.

Only the footer is rewritten, to list all row groups at their new offsets. PyArrow cannot edit
footers, so this module reads and writes them directly in the Thrift compact protocol.
"""

import io
from collections.abc import Iterable
from typing import Any, BinaryIO

_MAGIC = b"PAR1"

# Thrift compact protocol type codes used in Parquet footers.
_TRUE, _FALSE, _BYTE, _I16, _I32, _I64, _DOUBLE, _BINARY, _LIST = range(1, 10)
_STRUCT = 12

# Field IDs in the Parquet format's FileMetaData, RowGroup, ColumnChunk and ColumnMetaData.
_FILE_ROWS, _FILE_ROW_GROUPS = 3, 4
_GROUP_COLUMNS = 1
_GROUP_OFFSET = 5
_GROUP_ORDINAL = 7
_CHUNK_OFFSET, _CHUNK_DETAILS = 2, 3
_PAGE_OFFSETS = 9, 10, 11

# Structs are represented as {(field ID, type code): value} and lists as (item type, items).
_ThriftStruct = dict[tuple[int, int], Any]


def concat_files(out: BinaryIO, files: Iterable[bytes]) -> None:
    """Concatenate one or more files into ``out``. They must have no page index or Bloom filter."""
    out.write(_MAGIC)
    row_groups, num_rows, shift = [], 0, 0
    for content in files:
        footer_start = len(content) - 8 - int.from_bytes(content[-8:-4], "little")
        footer = _read_thrift_value(io.BytesIO(content[footer_start:]), _STRUCT)
        for row_group in footer[_FILE_ROW_GROUPS, _LIST][1]:
            row_group.pop((_GROUP_ORDINAL, _I16), None)
            _shift_offsets(row_group, [_GROUP_OFFSET], shift)
            for chunk in row_group[_GROUP_COLUMNS, _LIST][1]:
                _shift_offsets(chunk, [_CHUNK_OFFSET], shift)
                _shift_offsets(chunk[_CHUNK_DETAILS, _STRUCT], _PAGE_OFFSETS, shift)
            row_groups.append(row_group)
        out.write(content[len(_MAGIC) : footer_start])
        num_rows = num_rows + footer[_FILE_ROWS, _I64]
        shift = shift + footer_start - len(_MAGIC)

    footer |= {
        (_FILE_ROWS, _I64): num_rows,
        (_FILE_ROW_GROUPS, _LIST): (_STRUCT, row_groups),
    }
    footer_bytes = _encode_thrift_value(footer, _STRUCT)
    out.write(footer_bytes + len(footer_bytes).to_bytes(4, "little") + _MAGIC)


def _shift_offsets(struct: _ThriftStruct, field_ids: Iterable[int], shift: int) -> None:
    for field_id in field_ids:
        if struct.get((field_id, _I64)):
            struct[field_id, _I64] += shift


def _read_thrift_value(source: BinaryIO, type_code: int) -> Any:
    if type_code in (_I16, _I32, _I64):
        zigzag = _read_varint(source)
        return zigzag >> 1 ^ -(zigzag & 1)
    if type_code == _BINARY:
        return source.read(_read_varint(source))
    if type_code == _LIST:
        size, item_type = divmod(source.read(1)[0], 16)
        size = size if size < 15 else _read_varint(source)
        return item_type, [_read_thrift_value(source, item_type) for _ in range(size)]
    if type_code == _STRUCT:
        fields, field_id = {}, 0
        while header := source.read(1)[0]:
            delta, field_type = divmod(header, 16)
            field_id = field_id + delta if delta else _read_thrift_value(source, _I16)
            fields[field_id, field_type] = _read_thrift_value(source, field_type)
        return fields
    return source.read({_TRUE: 0, _FALSE: 0, _BYTE: 1, _DOUBLE: 8}[type_code])


def _encode_thrift_value(value: Any, type_code: int) -> bytes:
    if type_code in (_I16, _I32, _I64):
        return _encode_varint(value << 1 ^ value >> 63)
    if type_code == _BINARY:
        return _encode_varint(len(value)) + value
    if type_code == _LIST:
        item_type, items = value
        header = bytes([min(len(items), 15) << 4 | item_type]) + _encode_varint(
            len(items)
        ) * (len(items) >= 15)
        return header + b"".join(
            _encode_thrift_value(item, item_type) for item in items
        )
    if type_code == _STRUCT:
        encoded, last_field_id = bytearray(), 0
        for (field_id, field_type), field_value in value.items():
            delta = field_id - last_field_id if 0 < field_id - last_field_id < 16 else 0
            encoded += bytes([delta << 4 | field_type]) + (
                b"" if delta else _encode_thrift_value(field_id, _I16)
            )
            encoded += _encode_thrift_value(field_value, field_type)
            last_field_id = field_id
        return bytes(encoded) + b"\0"
    return value


def _read_varint(source: BinaryIO) -> int:
    byte = source.read(1)[0]
    return byte if byte < 128 else byte - 128 | _read_varint(source) << 7


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
