"""Sequence packing is valid, lossless, and nearly as efficient as best-fit decreasing."""

import bisect
import collections
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from airledger.llm import packing
from airledger.llm.tokens import TOKEN_ID_DTYPE, resolve_tokenizer_path
from airledger.session import ROWS_PER_TASK_SETTING
from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpus import TextGenerator, documents, with_conflicting_columns

dice = random.Random(9)
LENGTH_DISTRIBUTIONS = {
    "long tail": [min(int(dice.lognormvariate(5, 1)) + 1, 1000) for _ in range(3000)],
    "one hot length": [7] * 2000 + [dice.randint(1, 1000) for _ in range(1000)],
    "all equal": [334] * 501,
}


def count_best_fit_decreasing_bins(lengths: list[int], capacity: int) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def pack_lengths(spark, lengths: list, capacity: int):
    pieces = with_conflicting_columns(
        make_df(spark, "length long", [(length,) for length in lengths])
    )
    return packing.pack_pieces(pieces, capacity)


@pytest.mark.parametrize(
    "lengths", LENGTH_DISTRIBUTIONS.values(), ids=LENGTH_DISTRIBUTIONS
)
def test_sequences_are_contiguous_and_count_is_close_to_best_fit(
    spark, configure, lengths
):
    configure({ROWS_PER_TASK_SETTING: 100})
    placements = collect_sorted_rows(
        pack_lengths(spark, lengths, 1000), "sequence_id", "offset", "length"
    )
    sequence_lengths = collections.Counter()
    for sequence_id, offset, length in placements:
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert sorted(length for *_, length in placements) == sorted(lengths)
    assert max(sequence_lengths.values()) <= 1000
    assert (
        len(sequence_lengths) <= count_best_fit_decreasing_bins(lengths, 1000) * 1.005
    )


def test_larger_piece_gets_best_fit_bin_and_invalid_lengths_get_nulls(spark):
    packed = pack_lengths(spark, [70, 60, 52, 29, 28, None, 0, 101], 100)
    sequences = collections.defaultdict(list)
    for sequence_id, _, length, passthrough in collect_sorted_rows(
        packed, "sequence_id", "offset", "length", "row"
    ):
        sequences[sequence_id].append(length)
        assert passthrough == "other"
    assert sequences.pop(None) == [None, 0, 101]
    assert sorted(sequences.values()) == [[52], [60, 28], [70, 29]]


def test_documents_round_trip_through_packed_sequences(spark):
    path = resolve_tokenizer_path("word_bpe_49k.json")
    generator = TextGenerator("south")
    texts = [
        None,
        "",
        "a " * 63,
        "a " * 64,
        generator.prose(5000),
        *map(generator.prose, range(1, 30)),
    ]
    docs = documents(spark, list(enumerate(texts)))
    packed = packing.pack_pieces(packing.split_into_pieces(docs, path, 1, 64), 64)
    sequences = dict(
        collect_sorted_rows(packing.assemble_sequences(packed), "sequence_id", "ids")
    )

    tokens_by_doc = collections.defaultdict(list)
    for doc_id, piece_index, start, length, sequence_id, offset in collect_sorted_rows(
        packed.drop("ids")
    ):
        assert start == piece_index * 64 == len(tokens_by_doc[doc_id])
        tokens_by_doc[doc_id] += np.frombuffer(sequences[sequence_id], TOKEN_ID_DTYPE)[
            offset:
        ][:length].tolist()
    encodings = Tokenizer.from_file(path).encode_batch([text or "" for text in texts])
    assert list(tokens_by_doc.values()) == [
        [*encoding.ids, 1] for encoding in encodings
    ]


@pytest.mark.parametrize(
    "rows", [[], [(None, "a"), (1, "a"), (1, "a")]], ids=["none", "repeated"]
)
def test_each_row_is_packed_as_separate_document(spark, rows):
    pieces = packing.split_into_pieces(
        documents(spark, rows), resolve_tokenizer_path("word_bpe_49k.json"), 1, 8
    )
    assert (
        collect_sorted_rows(packing.pack_pieces(pieces, 8), "offset")
        == [(0,), (2,), (4,)][: len(rows)]
    )


def test_packing_limits_arrow_batch_size_of_input_text(spark):
    def measure_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"length": [1], "bytes": [batch.nbytes]})

    texts_df = spark.range(1000, numPartitions=1).selectExpr(
        "repeat('word ', 2000) AS text"
    )
    packed = packing.pack_pieces(
        texts_df.mapInArrow(measure_batch_sizes, "length long, bytes long"), 100
    )
    sizes = [size for (size,) in collect_sorted_rows(packed, "bytes")]
    assert sum(sizes) >= 10_000_000 and max(sizes) < 1_100_000
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None
