"""Test the splitting, tokenization and aggregation helpers against reference results."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers

from airledger.llm.components import connected_components
from airledger.llm.frames import sum_over_batches
from airledger.llm.texts import Words, select_id_and_text, sample_texts
from airledger.llm.tokens import Encoder, resolve_tokenizer_path
from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpus import documents

FRAGMENTS = [*"aB é1.,'!\n\t\r\x0b\x1c\x00 \u0085 ́İΣ語🌫", "'s", "<|endoftext|>"]
texts = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1
)


@settings(deadline=None, database=None)
@given(texts)
def test_splits_words_on_ascii_whitespace(input_texts):
    words = Words.split(pa.array(["skipped", *input_texts])[1:])
    decoded = np.array(words.vocabulary.take(words.codes).to_pylist(), object)
    actual = [list(doc_words) for doc_words in np.split(decoded, words.bounds[1:-1])]
    assert actual == [
        [word.decode() for word in text.encode().split()] for text in input_texts
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_tokenizer(name, monkeypatch):
    monkeypatch.setattr("airledger.llm.tokens._MEMORY_SLOTS", 64)
    monkeypatch.setattr("airledger.llm.tokens._REMEMBERED_IDS", 2000)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    encoder = Encoder(tokenizer.to_str())
    assert encoder.by_word

    @settings(deadline=None, database=None, max_examples=400)
    @given(texts)
    def assert_matches_tokenizer(input_texts):
        ids, bounds = encoder.encode(pa.array(input_texts), 7)
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids + [7]
            for text in input_texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, bounds[1:-1])
        ] == expected

    assert_matches_tokenizer()


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.normalizer = normalizers.Prepend("▁")
    encoder = Encoder(tokenizer.to_str())
    assert not encoder.by_word
    ids, _ = encoder.encode(pa.array(["two words"]), 0)
    assert ids.tolist() == [*tokenizer.encode("two words").ids, 0]


def test_null_and_invalid_utf8_texts_are_sanitized(spark):
    invalid_df = spark.range(2).selectExpr(
        "id AS doc_id", "if(id = 0, string(X'61FF'), NULL) AS text"
    )
    assert collect_sorted_rows(select_id_and_text(invalid_df)) == [(0, "a�"), (1, "")]


def test_sample_is_bounded_distinct_and_independent_of_partitioning(spark):
    rows = [(doc_id, f"text {doc_id % 40}") for doc_id in range(200)] + [(200, None)]
    first, second = (
        collect_sorted_rows(sample_texts(documents(spark, rows, n), 10), "text")
        for n in (1, 5)
    )
    assert first == second and len(set(first)) == 10


def test_arrays_are_summed_over_all_partitions(spark):
    def compute_histogram(batch):
        return np.bincount(batch["id"].to_numpy() % 35, minlength=35).reshape(5, 7)

    assert (
        sum_over_batches(spark.range(350, numPartitions=6), compute_histogram, (5, 7))
        == 10
    ).all()


def test_connected_components_of_shuffled_chain_and_star(spark):
    chain = np.random.default_rng(0).permutation(40).tolist()
    edges = [*zip(chain, chain[1:]), (7, 7), *((150, leaf) for leaf in range(100, 110))]
    components_df = connected_components(make_df(spark, "a long, b long", edges))
    assert collect_sorted_rows(components_df.groupBy("root").agg(F.count("*"))) == [
        (0, 39),
        (100, 10),
    ]
