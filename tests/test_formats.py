"""Byte-level serialization tests for the published file formats."""

import csv
import gzip
from unittest import mock

import pyarrow as pa
import pyarrow.csv as arrow_csv
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airledger.formats import FORMATS, file_format

SCHEMA = pa.schema({"id": pa.int64(), "name": pa.string(), "value": pa.float64()})

ids = st.integers(-(2**63), 2**63 - 1)
names = st.none() | st.text(st.sampled_from('a ,"\\\r\n\té🌫'))


def make_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA
    )


def encode(extension: str, batch: pa.RecordBatch, whole: bool = True) -> bytes:
    sink = pa.BufferOutputStream()
    encoder = file_format(extension)
    prepared = encoder.prepare(batch)
    encoder.write(sink, SCHEMA, [prepared.slice(0, 1), prepared.slice(1)], whole)
    return sink.getvalue().to_pybytes()


def decode(extension: str, content: bytes) -> list[dict]:
    if extension == "parquet":
        return pq.read_table(pa.BufferReader(content)).to_pylist()
    source = pa.BufferReader(
        gzip.decompress(content) if extension == "csv.gz" else content
    )
    parse_options = arrow_csv.ParseOptions(newlines_in_values=True)
    convert_options = arrow_csv.ConvertOptions(
        column_types=SCHEMA, null_values=[""], strings_can_be_null=True
    )
    return arrow_csv.read_csv(source, None, parse_options, convert_options).to_pylist()


def test_csv_dialect_matches_expected_bytes():
    rows = [
        (1, 'x"y', 0.00001),
        (2, None, 12.0),
        (3, " é\n", float("nan")),
        (4, "", -2.5e16),
    ]
    assert encode("csv", make_batch(rows)).decode() == (
        '"id","name","value"\r\n1,"x""y",1e-05\r\n2,"",12.0\r\n3," é\n",""\r\n4,"",-2.5e+16\r\n'
    )


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(ids, names, st.none() | st.floats()), min_size=1))
def test_csv_matches_pandas_with_non_numeric_quoting(rows):
    batch = make_batch(rows)
    expected = batch.to_pandas().to_csv(
        index=False, quoting=csv.QUOTE_NONNUMERIC, lineterminator="\r\n"
    )
    assert encode("csv", batch).decode() == expected
    assert gzip.decompress(encode("csv.gz", batch)).decode() == expected


@pytest.mark.parametrize("extension", FORMATS)
@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            ids, names.filter(lambda name: name != ""), st.floats(allow_nan=False)
        )
    )
)
def test_concatenated_parts_round_trip(extension, rows):
    batch = make_batch([(0, "NaN", None), *rows])
    parts = [encode(extension, batch, whole=False)] * 20
    sink = pa.BufferOutputStream()
    file_format(extension).join(sink, SCHEMA, parts)
    assert decode(extension, sink.getvalue()) == batch.to_pylist() * 20


def test_encoding_is_deterministic():
    batch = make_batch([(1, "a", 0.0), (2, "b", -0.0)])
    assert encode("csv.gz", batch) == encode("csv.gz", batch)
    assert encode("csv", batch).endswith(b'1,"a",0.0\r\n2,"b",-0.0\r\n')


@pytest.mark.parametrize(("rows", "has_dictionary"), [(24, False), (2000, True)])
def test_only_large_parquet_files_use_dictionary_encoding(rows, has_dictionary):
    batch = make_batch([(1, "pm25", index / 4) for index in range(rows)])
    content = encode("parquet", batch)
    column_metadata = (
        pq.ParquetFile(pa.BufferReader(content)).metadata.row_group(0).column(1)
    )
    assert column_metadata.has_dictionary_page == has_dictionary
    assert decode("parquet", content) == batch.to_pylist()


def test_small_gzip_writes_are_buffered():
    gzip_format, sink = FORMATS["csv.gz"], mock.Mock()
    lines = gzip_format.prepare(make_batch([(1, "a", 0.5), (2, "b", 1.0)]))
    gzip_format.write(sink, SCHEMA, [lines[:1], lines[1:]], whole=True)
    chunks = [call.args[0] for call in sink.write.call_args_list]
    assert len(chunks) <= 2
    assert (
        gzip.decompress(b"".join(chunks))
        == b'"id","name","value"\r\n1,"a",0.5\r\n2,"b",1.0\r\n'
    )
