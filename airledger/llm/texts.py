"""Shared text preprocessing and vectorised word splitting for the corpus operators."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.functions.numbers import MIB
from airledger.llm import arrays

# Bytes of text that a task processes at a time. A single text larger than this is not split.
TEXT_CHUNK_BYTES = 3 * MIB


def sanitize_text(column: Column | str = "text") -> Column:
    """Cast to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    column = F.col(column) if isinstance(column, str) else column
    return F.make_valid_utf8(F.coalesce(column.cast("string"), F.lit("")))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and sanitized ``text`` to avoid collisions with internal columns."""
    return docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))


def sample_texts(docs: DataFrame, size: int) -> DataFrame:
    """Sample ``size`` distinct texts by smallest hash ``key``, independent of partitioning."""
    keyed_df = docs.select(F.xxhash64("text").alias("key"), "text")
    max_key = (
        keyed_df.select("key")
        .distinct()
        .orderBy("key")
        .limit(size)
        .agg(F.max("key"))
        .first()[0]
    )
    sample_df = keyed_df.where(F.col("key") <= F.lit(max_key))
    return sample_df.groupBy("key").agg(F.min(sanitize_text()).alias("text"))


def chunk_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks with a bounded number of ``text`` bytes."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        yield from (
            batch[row_slice]
            for row_slice in arrays.slice_by_weight(sizes, TEXT_CHUNK_BYTES)
        )
        release_memory()


def release_memory() -> None:
    """Release unused Arrow memory so that reused Python workers do not stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    column: Column | str = "text",
) -> Column:
    """Apply ``func`` to chunks of a text column as an Arrow UDF, returning one result per text."""

    @F.arrow_udf(return_type)
    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        chunks = chunk_text_batches([pa.record_batch({"text": texts})])
        return pa.concat_arrays([func(chunk["text"]) for chunk in chunks])

    return apply_in_chunks(sanitize_text(column))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is deterministic across processes."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


@dataclass(frozen=True)
class Words:
    """The flattened words of a batch of texts, dictionary-encoded as ``codes`` into ``vocabulary``.

    Most words repeat, so context-independent values are computed once per vocabulary entry.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @staticmethod
    def split(texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace."""
        word_lists = pc.ascii_split_whitespace(texts)
        encoded = word_lists.flatten().dictionary_encode()
        bounds = arrays.lengths_to_bounds(pc.list_value_length(word_lists).to_numpy())
        return Words(encoded.dictionary, encoded.indices.to_numpy(), bounds).respelled(
            encoded.dictionary
        )

    def respelled(self, vocabulary: pa.Array) -> "Words":
        """Return a copy with the vocabulary entries replaced, dropping words that become empty."""
        empty_idx = np.flatnonzero(
            (pc.binary_length(vocabulary).to_numpy() == 0)[self.codes]
        )
        bounds = self.bounds - np.searchsorted(empty_idx, self.bounds)
        return Words(vocabulary, np.delete(self.codes, empty_idx), bounds)

    def lowered(self) -> "Words":
        """Return a copy with all words lowercased."""
        return Words(pc.utf8_lower(self.vocabulary), self.codes, self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word occurrence."""
        return hash_strings(self.vocabulary)[self.codes]

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.bounds)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-word ``values`` within each text."""
        has_words = self.counts() > 0
        sums = np.zeros(len(has_words))
        sums[has_words] = np.add.reduceat(
            values, self.bounds[:-1][has_words], dtype=np.float64
        )
        return sums
