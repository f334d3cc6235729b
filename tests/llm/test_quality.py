"""Test the label model's accuracy estimates and quality classification of unseen texts."""

import numpy as np
import pytest

from airledger.llm import label_model, quality, queries
from tests.builders import collect_sorted_rows
from tests.llm.corpus import TextGenerator, documents


def junk(generator: TextGenerator, kind: int) -> str:
    """Generate synthetic low-quality text with the given kind of corruption."""
    words = generator.words(120)
    return [
        " ".join(word + generator.dice.choice(["###", "$$$"]) for word in words),
        " ".join(f"{word.upper()}!!" for word in words[:20] * 6),
        " | ".join(word for word in words if len(word) > 4),
        " ".join(word for word in words[:6] for _ in range(20)),
    ][kind % 4]


def make_mixed_quality_rows(seed: int, count: int) -> list[tuple]:
    """Generate rows in which every fifth document is low quality."""
    generator = TextGenerator(seed=seed)
    return [
        (n, generator.prose(20 + n) if n % 5 else junk(generator, n // 5))
        for n in range(count)
    ]


@pytest.fixture(scope="module")
def model(spark):
    return quality.fit(
        documents(spark, [*make_mixed_quality_rows(1, 300), (None, None), (0, "")])
    )


def test_accuracies_are_recovered_without_labels():
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.99, 0.9, 0.97, 0.8, 0.95])
    accuracy_on_bad = np.array([0.9, 0.6, 0.5, 0.85, 0.7])
    is_good = rng.random((50_000, 1)) < 0.7
    is_correct = rng.random((50_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_good == is_correct, 1, -1) * (rng.random((50_000, 5)) < 0.8)
    fitted_model = label_model.fit_label_model(
        *np.unique(votes, axis=0, return_counts=True)
    )
    assert fitted_model.good_share == pytest.approx(0.7, abs=0.01)
    assert fitted_model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.02)
    assert fitted_model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.02)


def test_rejects_held_out_low_quality_text_and_keeps_prose(spark, model):
    predictions_df = quality.classify(
        documents(spark, make_mixed_quality_rows(2, 100)), model
    )
    assert collect_sorted_rows(predictions_df, "doc_id", "keep") == [
        (n, n % 5 > 0) for n in range(100)
    ]


def test_filter_handles_edge_cases_and_preserves_columns(spark, model):
    generator = TextGenerator(seed=3)
    corrupt_suffix_text = generator.prose(2000) + " ".join(
        junk(generator, 0) for _ in range(100)
    )
    good_rows = [
        (None, "Short."),
        (1, generator.prose(600_000)),
        *[(2, TextGenerator("east").prose(80))] * 2,
    ]
    docs = documents(
        spark, [*good_rows, (3, None), (4, ""), (5, " \n"), (6, corrupt_suffix_text)]
    )
    filtered_df = quality.drop_low_quality(docs, model)
    assert filtered_df.columns == docs.columns
    assert collect_sorted_rows(filtered_df, "doc_id", "text", "score") == [
        (*row, "other") for row in good_rows
    ]


def test_keeps_all_rows_of_clean_corpus(spark):
    generator = TextGenerator(seed=4)
    docs = documents(spark, [(size, generator.prose(size)) for size in range(1, 200)])
    assert quality.drop_low_quality(docs, quality.fit(docs)).count() == 199


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert quality.classify(docs, quality.fit(docs)).isEmpty()


def test_predictions_match_labels_not_used_in_training(spark, test_data):
    data_dir = str(test_data / "sf0.01")
    labels = queries.table(spark, data_dir, "labels")
    joined_df = queries.quality_classifier(spark, data_dir).join(labels, "doc_id")
    assert joined_df.selectExpr("avg(int(int(keep) = quality))").first()[0] >= 0.99
