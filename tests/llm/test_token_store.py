"""Token IDs round-trip losslessly through grammar compression and the token store."""

import itertools

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from airledger.llm import grammar, token_store
from airledger.llm.tokens import TOKEN_ID_DTYPE, resolve_tokenizer_path
from tests.builders import collect_sorted_rows
from tests.llm.corpus import TextGenerator, documents

phrase_strategy = st.lists(st.sampled_from([0, 1, 2, 70_000]), max_size=4)
runs = st.lists(st.tuples(phrase_strategy, st.integers(1, 30)))


@settings(deadline=None, database=None)
@given(runs, st.integers(-3, 200), st.integers(0, 400))
def test_deserialized_grammar_decodes_any_range_to_original_ids(
    phrase_runs, start, stop
):
    ids = np.array(
        [token_id for phrase, count in phrase_runs for token_id in phrase * count],
        TOKEN_ID_DTYPE,
    )
    deserialized = grammar.Grammar.from_fields(grammar.compress(ids).to_fields())
    assert deserialized.decode().tolist() == ids.tolist()
    assert (
        deserialized.decode(start, stop).tolist() == ids[max(start, 0) : stop].tolist()
    )


def test_repeated_passage_compresses_to_nested_rules():
    ids = np.tile(np.random.default_rng(0).integers(200_000, size=500), 200)
    compressed = grammar.compress(ids)
    assert compressed.rules.size + len(compressed.sequence) < len(ids) / 50
    assert compressed.lengths.max() >= 500
    assert (compressed.decode() == ids).all()


def test_sort_order_is_unchanged_for_keys_too_wide_to_pack_with_indices():
    for limit in (10, 1 << 62):
        keys = np.array([7, 2, 7, 0])
        assert grammar._sort_with_indices(keys, limit).tolist() == [3, 1, 0, 2]
        assert keys.tolist() == [0, 2, 7, 7]


def test_documents_and_ranges_are_read_back_in_id_order(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    generator = TextGenerator("west")
    rows = [
        (None, "no id"),
        (-5, None),
        (0, ""),
        *[(1, "twice 🌫")] * 2,
        (2, generator.prose(40_000)),
    ]
    rows += [(n, generator.prose(n)) for n in range(3, 200)]
    docs = documents(spark, rows[::-1])
    token_store.write_tokens(docs, str(tmp_path), path, 0, shard_tokens=3000)

    encodings = Tokenizer.from_file(path).encode_batch([text or "" for _, text in rows])
    token_arrays = [
        np.array([*encoding.ids, 0], TOKEN_ID_DTYPE) for encoding in encodings
    ]
    offsets = itertools.accumulate(map(len, token_arrays), initial=0)
    expected = [
        (offset, row[0], len(ids), ids.tobytes())
        for offset, row, ids in zip(offsets, rows, token_arrays)
    ]
    stored_df = token_store.read_documents(spark, str(tmp_path))
    assert (
        collect_sorted_rows(stored_df, "start", "doc_id", "n_tokens", "ids") == expected
    )

    stream = np.concatenate(token_arrays)
    for start, stop in [
        (len(stream) - 9000, len(stream) - 7),
        (5, 5),
        (len(stream) - 1, 10**9),
    ]:
        chunks = collect_sorted_rows(
            token_store.read_range(spark, str(tmp_path), start, stop)
        )
        assert b"".join(ids for _, ids in chunks) == stream[start:stop].tobytes()


def test_empty_input_writes_empty_store(spark, tmp_path):
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    token_store.write_tokens(documents(spark, []), str(tmp_path), path, 0)
    assert token_store.read_documents(spark, str(tmp_path)).isEmpty()
