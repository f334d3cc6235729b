"""Store a corpus as grammar-compressed token ids with random-access reads.

A store is a directory with two Parquet tables. ``shards`` has one row per group of consecutive
documents: their ids and lengths, and the shard's own ``Grammar``. ``index`` holds each shard's
offsets in the global token stream. It is written last, so an incomplete store cannot be read.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from airledger.llm import arrays
from airledger.llm.frames import LARGE_ROW_OPTIONS
from airledger.llm.grammar import Grammar, compress
from airledger.llm.texts import select_id_and_text, chunk_text_batches
from airledger.llm.tokens import broadcast_encoder
from airledger.operators.joins import broadcast_materialized_if_small
from airledger.operators.ranking import with_running_sums

_SHARD_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "n_tokens": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_lengths": pa.list_(pa.int64()),
        "terminals": pa.int64(),
        "rules": pa.binary(),
        "lengths": pa.binary(),
        "sequence": pa.binary(),
    }
)
_INDEX_SCHEMA = "shard long, shard_start long, shard_stop long"

_Document = tuple[int | None, np.ndarray]


def write_tokens(
    docs_df: DataFrame,
    store_dir: str,
    tokenizer_path: str,
    eos_id: int,
    shard_tokens: int = 1 << 19,
) -> None:
    """Tokenize each text, append ``eos_id``, and write the ids to a new store in ``doc_id`` order.

    A shard ends after the document that brings it to ``shard_tokens``, so documents are never
    split. A null text is treated as empty and yields only ``eos_id``. Null document ids sort first,
    and rows with duplicate ids are all kept, ordered by text hash. Empty input produces an empty
    store.
    """
    spark = docs_df.sparkSession
    get_encoder = broadcast_encoder(spark, tokenizer_path)

    def encode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[_Document]:
        for chunk in chunk_text_batches(batches):
            ids, bounds = get_encoder().encode(chunk["text"], eos_id)
            yield from zip(chunk["doc_id"].to_pylist(), np.split(ids, bounds[1:-1]))

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_shard_id = TaskContext.get().partitionId() << 32
        for shard_id, documents in enumerate(
            _group_documents(encode_documents(batches), shard_tokens), first_shard_id
        ):
            doc_ids, token_arrays = zip(*documents)
            ids = np.concatenate(token_arrays)
            lengths = [len(tokens) for tokens in token_arrays]
            row = {"shard": shard_id, "n_tokens": len(ids), "doc_ids": doc_ids}
            row |= {"doc_lengths": lengths, **compress(ids).to_fields()}
            yield pa.RecordBatch.from_pylist([row], _SHARD_SCHEMA)

    keyed_df = select_id_and_text(docs_df).withColumn("tie", F.xxhash64("text"))
    sorted_df = keyed_df.repartitionByRange("doc_id", "tie").sortWithinPartitions(
        "doc_id", "tie"
    )
    shards_df = sorted_df.mapInArrow(build_shards, from_arrow_schema(_SHARD_SCHEMA))
    shards_df.write.options(**LARGE_ROW_OPTIONS).parquet(f"{store_dir}/shards")

    sizes_df = _read_shards(spark, store_dir).select("shard", "n_tokens")
    index_df = with_running_sums(sizes_df, {"shard_stop": F.col("n_tokens")}, ["shard"])
    index_df = index_df.selectExpr(
        "shard", "shard_stop - n_tokens AS shard_start", "shard_stop"
    )
    index_df.write.parquet(f"{store_dir}/index")


def read_documents(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read one row per document: ``doc_id``, stream offset ``start``, ``n_tokens`` and ``ids``.

    ``ids`` is binary, four little-endian bytes per id.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_rows(batches):
            bounds = arrays.lengths_to_bounds(np.array(shard["doc_lengths"]))
            yield pa.record_batch(
                {
                    "doc_id": pa.array(shard["doc_ids"], pa.int64()),
                    "start": shard["shard_start"] + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": arrays.to_binary(
                        Grammar.from_fields(shard).decode(), bounds
                    ),
                }
            )

    indexed_shards_df = _read_shards(spark, store_dir).join(
        broadcast_materialized_if_small(_read_index(spark, store_dir)), "shard"
    )
    return indexed_shards_df.mapInArrow(
        decode, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_range(spark: SparkSession, store_dir: str, start: int, stop: int) -> DataFrame:
    """Read the token range ``[start, stop)`` as ``start`` and ``ids`` per overlapping shard.

    Other shards are skipped by the scan, and only the rules within the range are expanded.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_rows(batches):
            shard_start = shard["shard_start"]
            ids = Grammar.from_fields(shard).decode(
                start - shard_start, stop - shard_start
            )
            yield pa.record_batch(
                {"start": [max(start, shard_start)], "ids": [ids.tobytes()]}
            )

    overlaps = F.greatest("shard_start", F.lit(start)) < F.least(
        "shard_stop", F.lit(stop)
    )
    overlapping_df = _read_index(spark, store_dir).where(overlaps)
    min_shard, max_shard = overlapping_df.agg(F.min("shard"), F.max("shard")).first()
    shards_df = _read_shards(spark, store_dir).where(
        F.col("shard").between(F.lit(min_shard), F.lit(max_shard))
    )
    return shards_df.join(
        broadcast_materialized_if_small(overlapping_df), "shard"
    ).mapInArrow(decode, "start long, ids binary")


def _read_shards(spark: SparkSession, store_dir: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_SHARD_SCHEMA)).parquet(
        f"{store_dir}/shards"
    )


def _read_index(spark: SparkSession, store_dir: str) -> DataFrame:
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{store_dir}/index")


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )


def _group_documents(
    documents: Iterable[_Document], target_tokens: int
) -> Iterator[list[_Document]]:
    """Group consecutive documents, ending each group once it reaches ``target_tokens`` tokens."""
    group, token_count = [], 0
    for document in documents:
        group.append(document)
        token_count += len(document[1])
        if token_count >= target_tokens:
            yield group
            group, token_count = [], 0
    if group:
        yield group
