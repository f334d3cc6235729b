"""Store per-token vectors too numerous for one task, and exchange them with text batches (lots).

As in Spark's ALS, tokens are hash-partitioned into blocks, and the block rows each lot needs are
computed once. Each lot and block then exchange one packed message instead of a row per token.
"""

import itertools
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from airledger.llm import arrays

Row = dict[str, pa.Scalar]

TERMS_SCHEMA = "block int, rows binary, numbers binary"

_REQUEST_SCHEMA = "lot long, block int, tokens string, counts binary"
_BLOCK_SCHEMA = "block int, tokens string, counts binary, numbers binary, lots array<long>, rows array<binary>"
_REPLY_SCHEMA = "lot long, block int, rows binary, counts binary, numbers binary"

_ROWS_PER_BATCH = 1 << 13

# Safe as a delimiter because tokens never contain a newline.
_SEPARATOR = "\n"


def listing(
    tokens: pa.Array, counts: np.ndarray
) -> tuple[np.ndarray, dict[str, object]]:
    """Sort a lot's distinct tokens by hash and return their positions and a row for ``requests``.

    Each block covers a hash range, so concatenated replies follow this order for any number of
    blocks. Tokens with a count of 0 are dropped.
    """
    encoded = tokens.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(zlib.crc32, encoded), np.uint32, len(tokens))
    order = np.argsort(hashes)
    positions = np.zeros(len(tokens), np.int32)
    order = order[counts[order] > 0]
    positions[order] = np.arange(len(order))
    return positions, {
        "size": len(order),
        "tokens": _join_tokens(tokens.take(order), [0, len(order)])[0].as_py(),
        "hashes": hashes[order].tobytes(),
        "counts": counts[order].astype("u4").tobytes(),
    }


def requests(listings_df: DataFrame, num_blocks: int) -> DataFrame:
    """Split listings into one request per ``lot`` and ``block``, with ``tokens`` and ``counts``."""

    def split_by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lot in iter_rows(batches):
            token_block_ids = (
                decode_array(lot["hashes"], "u4").astype("i8") * num_blocks >> 32
            )
            block_ids, starts = np.unique(token_block_ids, return_index=True)
            bounds = np.append(starts, len(token_block_ids))
            columns = {
                "lot": pa.repeat(lot["lot"], len(block_ids)),
                "block": block_ids.astype("i4"),
                "tokens": _join_tokens(_split_tokens(lot["tokens"]), bounds),
                "counts": arrays.to_binary(decode_array(lot["counts"], "u4"), bounds),
            }
            yield pa.record_batch(columns)

    return listings_df.select("lot", "tokens", "hashes", "counts").mapInArrow(
        split_by_block, _REQUEST_SCHEMA
    )


def build_blocks(requests_df: DataFrame, width: int) -> DataFrame:
    """Build blocks of all requested tokens, each with its total count and ``width`` zeros.

    Each block ends with an extra row for out-of-vocabulary tokens. The ``lots`` and ``rows``
    columns form its routing table: the rows that each lot requested.
    """

    def build_block(block_requests: pa.Table) -> pa.Table:
        token_lists = pc.split_pattern(
            block_requests["tokens"].combine_chunks(), _SEPARATOR
        )
        encoded = token_lists.flatten().dictionary_encode()
        row_indices = encoded.indices.to_numpy()
        vocab_size = len(encoded.dictionary)
        lot_counts, _ = arrays.from_binary(
            block_requests["counts"].combine_chunks(), "u4"
        )
        counts = np.bincount(row_indices, lot_counts, vocab_size + 1).astype("i8")
        columns = {
            "block": block_requests["block"][:1],
            "tokens": _join_tokens(encoded.dictionary, [0, vocab_size]),
        }
        return pa.table(
            columns
            | _init_block_columns(counts, width)
            | _build_route_columns(block_requests, token_lists, row_indices)
        )

    return requests_df.groupBy("block").applyInArrow(build_block, _BLOCK_SCHEMA)


def explode_blocks(
    blocks_df: DataFrame, value_cols: list[str], min_count: int = 1
) -> DataFrame:
    """Return one row per ``token`` with its ``count``, ``address`` and values as ``value_cols``."""

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_rows(batches):
            counts, values = decode_block(block)
            row_indices = np.flatnonzero(counts[:-1] >= min_count)
            tokens = _split_tokens(block["tokens"]).take(row_indices)
            row_addresses = addresses(block["block"].as_py(), row_indices)
            columns = [
                tokens,
                counts[row_indices],
                row_addresses,
                *values[row_indices, : len(value_cols)].T,
            ]
            yield pa.record_batch(
                columns, names=["token", "count", "address", *value_cols]
            )

    schema = ", ".join(
        ["token string, count long, address long", *map("{} float".format, value_cols)]
    )
    return blocks_df.drop("lots", "rows").mapInArrow(explode_batches, schema)


def count_distinct_tokens(blocks_df: DataFrame) -> int:
    """Count the distinct tokens across all blocks."""
    sizes = (F.octet_length("counts") / np.dtype("i8").itemsize).cast("long") - 1
    return blocks_df.agg(F.zeroifnull(F.sum(sizes))).first()[0]


def addresses(block: int, rows: np.ndarray) -> np.ndarray:
    """Return globally unique ids for the given ``rows`` of a block."""
    return rows.astype("i8") + (block << 32)


def route_requests(
    blocks_df: DataFrame, requests_df: DataFrame, width: int, num_replicas: int = 1
) -> DataFrame:
    """Return read-only blocks with routing tables for a new set of requests.

    Each block's lots are distributed across ``num_replicas`` replicas of it.
    """

    def route_block(block: pa.Table, block_requests: pa.Table) -> pa.Table:
        if not len(block_requests):
            return pa.table({})
        vocab, data_columns = pa.array([], pa.string()), _init_block_columns(
            np.zeros(1, "i8"), width
        )
        if len(block):
            vocab, data_columns = _split_tokens(block["tokens"][0]), {
                name: block[name] for name in data_columns
            }
        token_lists = pc.split_pattern(
            block_requests["tokens"].combine_chunks(), _SEPARATOR
        )
        row_indices = (
            pc.index_in(token_lists.flatten(), vocab).fill_null(len(vocab)).to_numpy()
        )
        columns = {
            "block": block_requests["block"][:1],
            "tokens": pa.nulls(1, pa.string()),
        }
        return pa.table(
            columns
            | data_columns
            | _build_route_columns(block_requests, token_lists, row_indices)
        )

    replica_id = F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
    left = (
        blocks_df.drop("lots", "rows")
        .withColumn("copy", replica_id)
        .groupBy("block", "copy")
    )
    right = requests_df.drop("counts").withColumn(
        "copy", F.pmod(F.hash("lot"), F.lit(num_replicas))
    )
    return left.cogroup(right.groupBy("block", "copy")).applyInArrow(
        route_block, _BLOCK_SCHEMA
    )


def build_replies(routed_df: DataFrame, lot_ids: range, num_tasks: int) -> DataFrame:
    """Return the requested ``rows``, with counts and values, per block and lot in ``lot_ids``."""

    def build_reply_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_rows(batches):
            counts, values = decode_block(block)
            routes = zip(block["lots"].as_py(), block["rows"].as_py())
            rows_by_lot = {
                lot: np.frombuffer(rows, "i4") for lot, rows in routes if lot in lot_ids
            }
            if rows_by_lot:
                rows = np.concatenate(list(rows_by_lot.values()))
                for message_slice, row_slice, bounds in _chunk_messages(
                    list(map(len, rows_by_lot.values()))
                ):
                    row_indices = rows[row_slice]
                    width = values.shape[1]
                    columns = {
                        "lot": list(rows_by_lot)[message_slice],
                        "block": pa.repeat(block["block"], len(bounds) - 1),
                        "rows": arrays.to_binary(row_indices, bounds),
                        "counts": arrays.to_binary(counts.take(row_indices), bounds),
                        "numbers": arrays.to_binary(
                            values.take(row_indices, axis=0), bounds * width
                        ),
                    }
                    yield pa.record_batch(columns)

    return (
        routed_df.drop("tokens")
        .coalesce(num_tasks)
        .mapInArrow(build_reply_batches, _REPLY_SCHEMA)
    )


def build_term_batches(
    rows: dict[int, np.ndarray], values: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield ``TERMS_SCHEMA`` batches from per-block ``rows`` and their concatenated ``values``."""
    row_indices = np.concatenate(list(rows.values()), dtype="i4")
    for message_slice, row_slice, bounds in _chunk_messages(
        list(map(len, rows.values()))
    ):
        columns = {
            "block": pa.array(list(rows)[message_slice], pa.int32()),
            "rows": arrays.to_binary(row_indices[row_slice], bounds),
            "numbers": arrays.to_binary(values[row_slice], bounds * values.shape[1]),
        }
        yield pa.record_batch(columns)


def sum_terms(terms_df: DataFrame, width: int, num_tasks: int) -> DataFrame:
    """Sum ``TERMS_SCHEMA`` records per block. Each must list at least one row, with no repeats."""

    def sum_block_terms(block_terms: pa.Table) -> pa.Table:
        row_indices = np.concatenate(
            [decode_array(rows, "i4") for rows in block_terms["rows"]]
        )
        distinct_rows = np.flatnonzero(np.bincount(row_indices)).astype("i4")
        sums = total(block_terms, (distinct_rows[-1] + 1, width)).astype("f4")
        columns = {
            "rows": _encode_array(distinct_rows),
            "numbers": _encode_array(sums.take(distinct_rows, axis=0)),
        }
        return pa.table({"block": block_terms["block"][:1]} | columns)

    return _group_by_block(terms_df, num_tasks).applyInArrow(
        sum_block_terms, TERMS_SCHEMA
    )


def update_block_values(
    routed_df: DataFrame, terms_df: DataFrame, width: int, num_tasks: int
) -> DataFrame:
    """Replace each block's ``numbers`` column with the sum of its terms in ``terms_df``."""

    def update_block(block: pa.Table, block_terms: pa.Table) -> pa.Table:
        sums = total(block_terms, (len(decode_array(block["counts"][0], "i8")), width))
        return block.add_column(3, "numbers", _encode_array(sums.astype("f4")))

    grouped_blocks = _group_by_block(routed_df.drop("numbers"), num_tasks)
    return grouped_blocks.cogroup(_group_by_block(terms_df, num_tasks)).applyInArrow(
        update_block, _BLOCK_SCHEMA
    )


def total(terms: pa.Table, shape: tuple[int, int]) -> np.ndarray:
    """Sum ``TERMS_SCHEMA`` records into a dense array."""
    sums = np.zeros(shape)
    for rows, values in zip(terms["rows"], terms["numbers"]):
        arrays.add_rows(
            sums,
            decode_array(rows, "i4"),
            decode_array(values, "f4").reshape(-1, shape[1]),
        )
    return sums


def decode_block(row: Row) -> tuple[np.ndarray, np.ndarray]:
    """Decode the counts and the value matrix of a block or reply."""
    counts = decode_array(row["counts"], "i8")
    return counts, decode_array(row["numbers"], "f4").reshape(len(counts), -1)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[Row]:
    """Yield each row as a dict of Arrow scalars keyed by column name."""
    for batch in batches:
        yield from (
            dict(zip(batch.column_names, values)) for values in zip(*batch.columns)
        )


def decode_array(value: pa.BinaryScalar, dtype: str) -> np.ndarray:
    """Interpret a binary scalar as a NumPy array of ``dtype``."""
    return np.frombuffer(value.as_buffer(), dtype)


def _group_by_block(rows: DataFrame, num_tasks: int) -> GroupedData:
    """Group by block with an explicit partition count.

    Spark would otherwise create tasks so short that Python startup dominates their runtime.
    """
    return rows.repartition(num_tasks, "block").groupBy("block")


def _chunk_messages(lengths: list[int]) -> Iterator[tuple[slice, slice, np.ndarray]]:
    """Chunk messages by row count, yielding (message slice, row slice, bounds within the chunk)."""
    bounds = arrays.lengths_to_bounds(lengths)
    for message_slice in arrays.slice_by_weight(np.diff(bounds), _ROWS_PER_BATCH):
        chunk_bounds = bounds[message_slice.start : message_slice.stop + 1]
        yield message_slice, slice(
            chunk_bounds[0], chunk_bounds[-1]
        ), chunk_bounds - chunk_bounds[0]


def _encode_array(array: np.ndarray) -> pa.Array:
    return arrays.to_binary(array, np.array([0, array.size]))


def _init_block_columns(counts: np.ndarray, width: int) -> dict[str, pa.Array]:
    return {
        "counts": _encode_array(counts),
        "numbers": _encode_array(np.zeros((len(counts), width), "f4")),
    }


def _build_route_columns(
    block_requests: pa.Table, token_lists: pa.ListArray, row_indices: np.ndarray
) -> dict[str, pa.Array]:
    rows = arrays.to_binary(row_indices, token_lists.offsets.to_numpy())
    routes = {"lots": block_requests["lot"].combine_chunks(), "rows": rows}
    return {
        name: pa.ListArray.from_arrays([0, len(block_requests)], values)
        for name, values in routes.items()
    }


def _join_tokens(tokens: pa.Array, bounds: np.ndarray | list[int]) -> pa.Array:
    return pc.binary_join(
        pa.ListArray.from_arrays(bounds, tokens.cast(pa.string())), _SEPARATOR
    )


def _split_tokens(tokens: pa.Scalar) -> pa.Array:
    return pc.split_pattern(tokens, _SEPARATOR).values
