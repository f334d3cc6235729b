"""Test the hidden Markov model against brute-force path enumeration, and counts against SQL."""

import itertools
import math
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import numpy as np
import pytest

from airledger.llm import arrays, language_model
from airledger.llm.hmm import Batch, HiddenMarkovModel
from airledger.llm.queries import hidden_markov_scoring
from airledger.llm.queries_sql import UNIGRAM_SCORES_SQL
from airledger.session import cores, get_shared_folder
from tests.builders import collect_sorted_rows
from tests.llm.corpus import SYLLABLES, TextGenerator, documents


def test_likelihoods_and_expected_counts_match_path_enumeration():
    rng = np.random.default_rng(0)
    start = rng.dirichlet(np.ones(3))
    transition = rng.dirichlet(np.ones(3), 3)
    model = HiddenMarkovModel(start, transition, rng.dirichlet(np.ones(4), 3).T)
    sequences = [[2], [0, 1, 3, 3, 2], [1, 0], [3, 3, 0, 1, 1]]

    likelihoods = []
    counts = np.zeros(model.counts_shape())
    for symbols in sequences:
        paths = np.array(list(itertools.product(range(3), repeat=len(symbols))))
        path_probs = start[paths[:, 0]] * transition[paths[:, :-1], paths[:, 1:]].prod(
            axis=1
        )
        path_probs *= model.emission[symbols, paths].prod(axis=1)
        likelihoods.append(math.log10(path_probs.sum()))
        for path, posterior in zip(paths, path_probs / path_probs.sum()):
            np.add.at(counts, ([0, *(1 + path[:-1])], path), posterior)
            np.add.at(counts, (4 + np.array(symbols), path), posterior)

    args = np.concatenate(sequences), np.array([0, 1, 6, 8, 13])
    assert model.log10_likelihoods(*args) == pytest.approx(likelihoods, abs=1e-12)
    assert model.expected_counts(*args) == pytest.approx(counts, abs=1e-5)


def test_score_matches_forward_probability_for_frequent_rare_and_unknown_words(spark):
    training_df = documents(
        spark, [(n, "a b a B c" + " d" * (n == 0)) for n in range(6)]
    )
    model = language_model.fit(training_df, states=3, iterations=2, symbols=3)
    # The HMM symbols are a, b and the end token. c and d are in the tail table; z is unknown.
    emission = dict(zip("ab ", model.states.emission[1:]))
    tail_counts = {
        token: np.array(state_counts)
        for token, _, *state_counts in collect_sorted_rows(model.rest)
    }
    for word, count in {"c": 6, "d": 1, "z": 0}.items():
        state_counts = tail_counts.get(word, np.zeros(3))
        assert state_counts.sum() == pytest.approx(count)
        [emission[word]] = model.tail.emission(np.array([count]), state_counts)
    assert sum(emission.values()) == pytest.approx(np.ones(3))

    forward_probs = model.states.start
    for token in "bacdza ":
        forward_probs = forward_probs * emission[token] @ model.states.transition
    [row] = collect_sorted_rows(model.score(documents(spark, [(None, "b A\tc d z a")])))
    assert row[:3] == (None, 7, 6) and row[4] == pytest.approx(
        math.log10(forward_probs.sum())
    )


def make_multilingual_rows() -> list[tuple]:
    generators = [TextGenerator(lang, 8) for lang in SYLLABLES]
    return [(n, generators[n % 4].prose(300)) for n in range(200)]


def test_hmm_outperforms_unigram_baseline_on_every_held_out_text(spark):
    rows = make_multilingual_rows()
    scores = language_model.fit(documents(spark, rows[:160])).score(
        documents(spark, rows[160:])
    )
    assert (
        scores.where("base_score + 0.2 * n_tokens < score AND score < 0").count() == 40
    )


def test_hmm_learns_context_of_tail_tokens(spark):
    rows = [
        (n, "a a a a a c " * 10 if n % 2 else "b b b b b d " * 10) for n in range(20)
    ]
    model = language_model.fit(
        documents(spark, rows), states=4, iterations=3, symbols=2
    )
    scores = model.score(documents(spark, [(1, "a a a c a"), (2, "a a a d a")]))
    (_, seen_context_score), (_, unseen_context_score) = collect_sorted_rows(
        scores, "doc_id", "score"
    )
    assert seen_context_score > unseen_context_score + 1


def test_counts_and_base_scores_match_sql(spark, tmp_path):
    rows = make_multilingual_rows()
    edge_cases = [
        None,
        "",
        " \x0b\r",
        "É é A\x1ca",
        "x" * 100 + " ",
        TextGenerator().prose(100_000),
    ]
    rows += [*enumerate(edge_cases * 2, 200), rows[0]]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    scores = hidden_markov_scoring(spark, str(tmp_path))

    connection = duckdb.connect()
    connection.read_parquet(f"{tmp_path}/documents.parquet/*.parquet").create_view(
        "documents"
    )
    expected = connection.sql(UNIGRAM_SCORES_SQL).order("doc_id").fetchall()
    actual = collect_sorted_rows(scores)
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert [row[5] for row in actual] == pytest.approx(
        [row[5] for row in expected], rel=1e-9
    )
    assert all(-math.inf < score < 0 for *_, score in actual)
    assert (
        sum(
            score - base_score
            for _, held_out, *_, base_score, score in actual
            if held_out
        )
        > 0
    )


def test_empty_training_set_treats_all_tokens_as_unknown(spark):
    model = language_model.fit(documents(spark, []), iterations=1)
    assert model.score(documents(spark, [])).isEmpty()
    [row] = collect_sorted_rows(model.score(documents(spark, [(1, "a b")])))
    assert row == pytest.approx((1, 3, 0, 0, 0))


def test_training_leaves_only_final_emissions_on_disk(spark):
    shared_dir = Path(urlparse(get_shared_folder(spark)).path)
    existing_paths = set(shared_dir.iterdir())
    language_model.fit(
        documents(spark, [(1, "a b c"), (2, "c d")]), states=2, iterations=2
    )
    assert [
        path.name.split("-")[0] for path in set(shared_dir.iterdir()) - existing_paths
    ] == ["emissions"]


def test_scores_are_independent_of_batch_and_block_sizes(spark, configure, monkeypatch):
    rows = make_multilingual_rows()[:40]

    def fit_and_score() -> np.ndarray:
        model = language_model.fit(
            documents(spark, rows[:8]), states=3, iterations=2, symbols=5
        )
        return np.array(collect_sorted_rows(model.score(documents(spark, rows))))

    expected = fit_and_score()
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 1})
    monkeypatch.setattr(language_model, "_LOT_BYTES", 1)
    monkeypatch.setattr(language_model, "_REQUESTS_PER_BLOCK", 300)
    monkeypatch.setattr(language_model, "cores", lambda _: 2)
    assert fit_and_score() == pytest.approx(expected, rel=1e-6)


def test_token_lookups_are_batched_across_small_partitions(spark):
    docs = documents(spark, [(n, f"a b c only{n}") for n in range(60)]).repartition(30)
    model = language_model.fit(docs, states=2, iterations=0, symbols=1)
    assert model.blocks.selectExpr("explode(lots)").distinct().count() <= cores(spark)


def test_training_passes_texts_to_python_once(spark, monkeypatch):
    docs = documents(spark, [(1, "a b c"), (2, "c d")])
    text_row_count = spark.sparkContext.accumulator(0)
    map_in_arrow = type(docs).mapInArrow

    def count_text_rows(batch):
        text_row_count.add(len(batch) if "text" in batch.schema.names else 0)
        return batch

    def spy_map_in_arrow(self, function, schema):
        return map_in_arrow(
            self, lambda batches: function(map(count_text_rows, batches)), schema
        )

    monkeypatch.setattr(type(docs), "mapInArrow", spy_map_in_arrow)
    model = language_model.fit(docs, states=2, iterations=1)
    assert text_row_count.value == 2
    assert dict(collect_sorted_rows(model.rest, "token", "count")) == {
        " ": 2,
        "a": 1,
        "b": 1,
        "c": 2,
        "d": 1,
    }


def test_unknown_tokens_are_scored_when_their_block_is_empty(spark, monkeypatch):
    unknown_tokens_df = documents(
        spark, [(1, " ".join(f"new{n}" for n in range(200)) + " a")]
    )

    def fit_and_score() -> tuple:
        model = language_model.fit(
            documents(spark, [(1, "a b")]), states=2, iterations=1
        )
        return collect_sorted_rows(model.score(unknown_tokens_df))[0]

    single_block_row = fit_and_score()
    monkeypatch.setattr(language_model, "_REQUESTS_PER_BLOCK", 0.1)
    assert single_block_row[:3] == (1, 202, 2) and fit_and_score() == pytest.approx(
        single_block_row, rel=1e-12
    )


def test_batch_counts_are_additive_and_support_symbols_beyond_uint16():
    model = HiddenMarkovModel.guess(np.full(70_000, 1 / 70_000), 3)
    symbols = np.append(np.arange(70_000), np.arange(1_000) ** 2 % 97)
    bounds = np.arange(0, len(symbols) + 1, 100)
    counts = model.expected_in(
        [Batch.of(symbols, bounds[:3]), Batch.of(symbols, bounds[2:])]
    )
    assert np.allclose(counts[4:].sum(axis=1), np.bincount(symbols), rtol=1e-4)
    assert np.allclose(counts, model.expected_counts(symbols, bounds), rtol=1e-4)


@pytest.mark.parametrize(
    ("largest", "width"), [(0, 1), (255, 1), (256, 2), (2**31 - 1, 4)]
)
def test_symbols_are_packed_with_minimum_byte_width(largest, width):
    values = np.array([0, largest, largest // 3], np.int32)
    packed = np.frombuffer(arrays.pack_ints(values), np.uint8)
    assert (
        len(packed) == 3 * width
        and arrays.unpack_ints(packed, 3).tolist() == values.tolist()
    )
