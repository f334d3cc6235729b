"""Archive file formats, used by tasks to write Arrow batches and concatenate part files."""

import functools
import itertools
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from airledger.parquet_join import concat_files
from airledger.tasks import merge_small_batches

_GZIP_LEVEL = 6
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_ROW_GROUP_ROWS = 500_000

# Below this row count, dictionary pages take a third of the write time and save very little space.
_MIN_DICTIONARY_ROWS = 128


@dataclass(frozen=True)
class Csv:
    """The published CSV dialect: UTF-8, CRLF, quoted strings, unquoted numbers, null as ``""``.

    NaN is written as null unless ``nan`` specifies a string for it.
    """

    extension: str
    compressed: bool
    nan: str | None = None

    def prepare(self, batch: pa.RecordBatch) -> pa.Array:
        """Serialize a batch, which may span many output files, to one CSV line per row."""
        columns = (_format_csv_field(column, self.nan) for column in batch.columns)
        rows = pc.binary_join_element_wise(*columns, _string_scalar(","))
        return pc.binary_join_element_wise(
            rows, _string_scalar("\r\n"), _string_scalar("")
        )

    def write(
        self, out, schema: pa.Schema, slices: Iterable[pa.Array], whole: bool
    ) -> None:
        """Write slices of prepared batches as a ``whole`` file, or as a headerless part file."""
        header = [_encode_csv_header(*schema.names)] if whole else []
        chunks = itertools.chain(header, map(_get_data_buffer, slices))
        for chunk in _gzip_chunks(chunks) if self.compressed else chunks:
            out.write(chunk)

    def join(self, out, schema: pa.Schema, parts: Iterable[bytes]) -> None:
        """Write a header, then append each part's bytes. Gzip allows concatenated members."""
        self.write(out, schema, [], whole=True)
        for part in parts:
            out.write(part)


@dataclass(frozen=True)
class Parquet:
    """Snappy-compressed Parquet."""

    extension: str = "parquet"

    def prepare(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return the batch unchanged, since Parquet is written directly from its columns."""
        return batch

    def write(
        self, out, schema: pa.Schema, slices: Iterable[pa.RecordBatch], whole: bool
    ) -> None:
        """Write batch slices, merged into row groups. Part files are also valid Parquet files."""
        row_groups = merge_small_batches(slices, _ROW_GROUP_ROWS)
        first_group = list(itertools.islice(row_groups, 1))
        use_dictionary = sum(map(len, first_group)) >= _MIN_DICTIONARY_ROWS
        with pq.ParquetWriter(
            out, schema, use_dictionary=use_dictionary, store_schema=False
        ) as writer:
            if first_group:
                writer.write_batch(first_group.pop())
            for row_group in row_groups:
                writer.write_batch(row_group)

    def join(self, out, schema: pa.Schema, parts: Iterable[bytes]) -> None:
        """Concatenate the parts' row groups without re-encoding them."""
        concat_files(out, parts)


FileFormat = Csv | Parquet

FORMATS = {
    "csv": Csv("csv", False),
    "csv.gz": Csv("csv.gz", True),
    "parquet": Parquet(),
}


def file_format(extension: str) -> FileFormat:
    """Look up a format by its extension. JSON and unknown formats raise ``ValueError``."""
    if extension not in FORMATS:
        raise ValueError(
            f"unsupported format {extension!r}; choose one of {', '.join(FORMATS)}"
        )
    return FORMATS[extension]


@functools.cache
def _encode_csv_header(*names: str) -> bytes:
    return (",".join(f'"{name}"' for name in names) + "\r\n").encode()


def _gzip_chunks(chunks: Iterable[bytes | pa.Buffer]) -> Iterator[bytes]:
    """Compress to one gzip member. ``GzipFile`` setup costs as much as compressing a daily file."""
    compressor = zlib.compressobj(_GZIP_LEVEL, wbits=_GZIP_WBITS)
    yield from filter(None, map(compressor.compress, chunks))
    yield compressor.flush()


def _string_scalar(value: str) -> pa.Scalar:
    return pa.scalar(value, pa.large_string())


def _format_csv_field(values: pa.Array, nan_value: str | None) -> pa.Array:
    if pa.types.is_integer(values.type):
        formatted = values.cast(pa.large_string())
    elif pa.types.is_floating(values.type):
        formatted = _format_floats(values, nan_value)
    else:
        escaped = pc.replace_substring(values.cast(pa.large_string()), '"', '""')
        formatted = pc.binary_join_element_wise(
            _string_scalar('"'), escaped, _string_scalar('"'), _string_scalar("")
        )
    return formatted.fill_null('""')


def _format_floats(values: pa.Array, nan_value: str | None) -> pa.Array:
    """Format floats with Python's ``repr``, such as ``12.0`` and ``1e-05``.

    Readings repeat often, so the batch is dictionary-encoded to format each distinct value once.
    """
    encoded = values.dictionary_encode()
    distinct_values = encoded.dictionary.to_numpy().tolist()
    formatted = [
        nan_value if value != value else repr(value) for value in distinct_values
    ]
    return pa.array(formatted, pa.large_string()).take(encoded.indices)


def _get_data_buffer(lines: pa.LargeStringArray) -> pa.Buffer:
    """Return the concatenated lines as a zero-copy slice of Arrow's contiguous data buffer."""
    _, offsets_buffer, data_buffer = lines.buffers()
    offsets = memoryview(offsets_buffer).cast("q")
    return data_buffer[offsets[lines.offset] : offsets[lines.offset + len(lines)]]
