"""Test language identification on held-out texts."""

import pytest

from airledger.llm import language, queries
from tests.builders import collect_sorted_rows
from tests.llm.corpus import SYLLABLES, TextGenerator, documents


def labelled(seed: int, num_words: int) -> list[tuple]:
    generators = {lang: TextGenerator(lang, seed) for lang in SYLLABLES}
    return [
        (n, generator.prose(num_words), lang)
        for n in range(20)
        for lang, generator in generators.items()
    ]


def identify(spark, filters, texts: list) -> list[tuple]:
    docs = documents(spark, list(enumerate(texts)))
    predictions_df = docs.select("doc_id", filters.identify().alias("is"))
    return [
        row[1:]
        for row in collect_sorted_rows(predictions_df, "doc_id", "is.lang", "is.score")
    ]


@pytest.fixture(scope="module")
def training(spark):
    mislabelled = (0, TextGenerator("south").prose(300), "north")
    edge_cases = [
        (None, None, "north"),
        (1, "12 34", "digits"),
        (2, "unlabelled", None),
        (3, "", "west"),
    ]
    return documents(spark, [*labelled(1, 300), mislabelled, *edge_cases])


@pytest.fixture(scope="module")
def filters(training):
    return language.fit(training)


def test_identifies_language_of_held_out_texts(spark, filters):
    _, texts, labels = zip(*labelled(2, 12))
    predictions = identify(spark, filters, texts)
    assert [lang for lang, _ in predictions] == list(labels)
    assert all(0.5 < score <= 1 for _, score in predictions)


def test_corrects_for_false_positives_in_undersized_filters(spark, training):
    undersized_filters = language.fit(training, filter_bits=2048)
    assert undersized_filters.false_positive_rates.max() > 0.3
    _, texts, labels = zip(*labelled(2, 100))
    unknown_lang_text = " ".join(chr(0x4E00 + n) + chr(0x6000 + n) for n in range(3000))
    *predictions, (_, unknown_lang_score) = identify(
        spark, undersized_filters, [*texts, unknown_lang_text]
    )
    assert [lang for lang, _ in predictions] == list(labels)
    assert unknown_lang_score < 0.1


def test_uses_full_text_and_marks_texts_without_letters_undetermined(spark, filters):
    long_text = (
        TextGenerator("south").prose(5000) + " " + TextGenerator("east").prose(400_000)
    )
    *undetermined, (lang, _) = identify(
        spark, filters, [None, "", " \n", "12, 3!", "́", "²🌫", long_text]
    )
    assert undetermined == [("und", 0.0)] * 6
    assert lang == "east"


def test_ties_prefer_more_frequent_language_and_many_languages_are_supported(spark):
    rows = [(n, f"same {chr(0x4E00 + n)}", f"l{n:02d}") for n in range(70)]
    filters = language.fit(documents(spark, [*rows, rows[5]]))
    assert identify(spark, filters, ["same", chr(0x4E00 + 69)]) == [
        ("l05", 1.0),
        ("l69", 1.0),
    ]
    with pytest.raises(ValueError, match="languages"):
        language.fit(documents(spark, rows), max_languages=69)


def test_language_without_characteristic_ngrams_is_never_predicted(spark):
    words = [chr(0x4E00 + n) for n in range(9)]
    rows = [(0, " ".join(words), "mixed"), *((1, word, word) for word in words)]
    assert identify(spark, language.fit(documents(spark, rows)), words[:1]) == [
        (words[0], 1.0)
    ]


def test_empty_training_set_predicts_undetermined(spark):
    filters = language.fit(documents(spark, []))
    assert identify(spark, filters, ["word"]) == [("und", 0.0)]
    assert identify(spark, filters, []) == []


def test_accuracy_on_held_out_fold(spark, test_data):
    data_dir = str(test_data / "sf0.01")
    predictions_df = queries.language_id(spark, data_dir).where("held_out")
    joined_df = predictions_df.join(
        queries.table(spark, data_dir, "documents"), "doc_id"
    )
    assert joined_df.selectExpr("avg(int(lang = lang_pred))").first()[0] >= 0.99
