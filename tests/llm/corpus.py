"""Small synthetic corpora with edge cases that every operator must handle."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_df

SYLLABLES = {
    "north": "th er on an re he in ed nd ha at en es or nt ea ti".split(),
    "south": "ción os as ra do ñ que ll ez ja í ue mente ga bo".split(),
    "east": "ли ко на ст ро ва же ть ый пр мо".split(),
    "west": "sch ung ein ä tz pf keit ge ver ü ch ach en er".split(),
}

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    row id key score keep label votes digest size bands count token turn tie length piece start
    offset class_id n_links anchor leaked item_id found part dimension first last turns
""".split()


class TextGenerator:
    """Generates text in a synthetic language with Zipf-like word frequencies."""

    def __init__(self, language: str = "north", seed: int = 0):
        syllables = SYLLABLES[language]
        vocab_rng = random.Random(language)
        syllable_counts = [1] * 12 + [2] * 100 + [3] * 1000 + [4] * 3000
        self.vocabulary = [
            "".join(vocab_rng.choices(syllables, k=n)) for n in syllable_counts
        ]
        self.weights = [1 / (rank + 2) for rank in range(len(syllable_counts))]
        self.dice = random.Random(seed)

    def words(self, num_words: int) -> list[str]:
        return self.dice.choices(self.vocabulary, self.weights, k=num_words)

    def prose(self, num_words: int) -> str:
        words = self.words(num_words)
        sentences = (
            " ".join(words[start : start + 11]) for start in range(0, num_words, 11)
        )
        return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def documents(
    spark: SparkSession, rows: list[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame of ID, text and optional language, plus ``CONFLICTING_COLUMN_NAMES``."""
    df = make_df(spark, "doc_id long, text string, lang string", rows)
    return with_conflicting_columns(df).repartition(num_partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_cols = {
        name: F.lit("other")
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    }
    return df.withColumns(extra_cols)
