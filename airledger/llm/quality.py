"""Classify document quality using weak supervision, with no manual labels.

Overlapping heuristic labellers vote on every document. Expectation-maximisation over the vote
pattern counts estimates each labeller's accuracy. The resulting posteriors are used as soft labels
for a logistic regression on hashed features, and only that classifier scores the documents.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.llm import arrays, label_model
from airledger.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel, sigmoid
from airledger.llm.texts import (
    Words,
    hash_strings,
    map_texts,
    sample_texts,
    chunk_text_batches,
)


class Labeller(NamedTuple):
    """A heuristic that votes on the fraction of words with a trait, abstaining on short texts."""

    trait: str
    good_below: float
    bad_above: float
    min_words: int


LABELLERS = (
    Labeller("holds_symbols", 0.10, 0.30, 2),
    Labeller("is_not_a_plain_word", 0.20, 0.40, 12),
    Labeller("is_only_punctuation", 0.10, 0.30, 4),
    Labeller("is_in_capitals", 0.20, 0.50, 6),
    Labeller("ends_in_piled_marks", 0.10, 0.30, 2),
    Labeller("repeats_previous_word", 0.10, 0.30, 8),
    Labeller("repeats_word_before_previous", 0.15, 0.30, 8),
    Labeller("repeats_a_phrase", 0.30, 0.60, 20),
    Labeller("is_not_a_short_word", 0.90, 0.97, 50),
    Labeller("ends_no_sentence", 0.98, 0.995, 100),
)

# Word shapes use "a" for a run of lowercase letters, "A" or "AA" for uppercase and "0" for digits.
_WORD_SHAPE_RULES = (
    (r"[\p{Ll}\p{Lm}\p{Lo}\p{Lt}\p{M}]+", "a"),
    (r"\p{Lu}\p{Lu}+", "AA"),
    (r"\p{Lu}", "A"),
    (r"\p{N}+", "0"),
)
_PLAIN_SHAPE_PATTERN = (
    r"""["'(¿¡«“‘]?[Aa0]+([-'’.,，。、][Aa0]+)*["')»”’]?[.,;:!?，。]?["')»”’]?"""
)
_SYMBOL_PATTERN = r"[#$%&*+<=>\\^_`{|}~]"

_FEATURE_BITS = 18
# Smoothing term added to word counts so that very short texts score close to the prior.
_EXTRA_WORDS = 2
_TEXTS_PER_LEARNER = 1000
_DESCENT_STEPS = 250
_STEP_SIZE = 1.5
_PENALTY = 1e-5


@dataclass(frozen=True)
class QualityModel:
    """Estimated labeller accuracies and the classifier ``weights`` trained on their soft labels."""

    labels: LabelModel
    weights: np.ndarray

    def score(self, column: Column | str = "text") -> Column:
        """Return the probability that the full text is high quality, or 0 if null or blank."""

        def score_batch(texts: pa.Array) -> pa.Array:
            word_features = _WordFeatures(texts)
            word_counts = word_features.words.counts()
            weight_sums = word_features.words.sums(
                sum(self.weights[indices] for indices in word_features.features())
            )
            log_odds = self.labels.prior_log_odds() + weight_sums / (
                word_counts + _EXTRA_WORDS
            )
            return pa.array(sigmoid(log_odds) * (word_counts > 0))

        return map_texts(score_batch, "double", column)


def fit(docs: DataFrame, sample_size: int = 8000) -> QualityModel:
    """Fit the label model on all rows, then train the classifier on up to ``sample_size`` texts.

    With no training text, the model falls back to its prior, which accepts any non-blank text.
    """
    patterns_df = docs.groupBy(
        map_texts(_packed_votes, "binary").alias("votes")
    ).count()
    # Safe to collect: there are at most 3 ** len(LABELLERS) vote patterns.
    patterns = patterns_df.toArrow().sort_by("votes")
    votes = np.frombuffer(b"".join(patterns["votes"].to_pylist()), np.int8).reshape(
        -1, len(LABELLERS)
    )
    counts = patterns["count"].to_numpy()
    fitted_label_model = label_model.fit_label_model(votes, counts)

    num_learners = max(1, min(sample_size, int(counts.sum())) // _TEXTS_PER_LEARNER)
    examples_df = _build_training_examples(
        sample_texts(docs, sample_size), fitted_label_model
    )
    return QualityModel(
        fitted_label_model,
        _train_averaged_weights(
            examples_df, fitted_label_model.prior_log_odds(), num_learners
        ),
    )


def classify(docs: DataFrame, model: QualityModel, threshold: float = 0.5) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``keep`` (``score >= threshold``), preserving duplicates."""
    scored_df = docs.select(F.col("doc_id").cast("long"), model.score().alias("score"))
    return scored_df.withColumn("keep", F.col("score") >= threshold)


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter to the rows that ``classify`` would keep, preserving all columns."""
    return docs.where(model.score() >= threshold)


class _WordFeatures:
    """Per-word features for a batch of texts, shared by the labellers and the classifier."""

    def __init__(self, texts: pa.Array):
        self.words = words = Words.split(texts)
        shapes = words.vocabulary
        for pattern, replacement in _WORD_SHAPE_RULES:
            shapes = pc.replace_substring_regex(shapes, pattern, replacement)
        shapes = shapes.dictionary_encode()
        self._shapes = shapes.dictionary
        self._shape_codes = shapes.indices.to_numpy()[words.codes]

        text_idx = arrays.parent_indices(words.bounds)
        self._place = np.arange(len(text_idx)) - words.bounds[text_idx]
        self._word = words.lowered().hashes()
        lag1 = self._earlier(self._word, 1)
        lag2 = self._earlier(self._word, 2)
        trigram_hashes = arrays.combine_hashes(
            arrays.combine_hashes(arrays.combine_hashes(lag2, lag1), self._word),
            text_idx,
        )
        # Trigram codes are assigned in first-seen order, so a repeat never raises the running max.
        running_max = np.maximum.accumulate(
            pa.array(trigram_hashes).dictionary_encode().indices.to_numpy()
        )
        self._repeats = {
            "repeats_previous_word": self._word == lag1,
            "repeats_word_before_previous": self._word == lag2,
            "repeats_a_phrase": np.diff(running_max, prepend=-1) == 0,
        }

    def votes(self) -> np.ndarray:
        """Return the vote matrix, with one row per text and one column per labeller."""
        words = self.words
        is_plain = self._shaped(rf"^{_PLAIN_SHAPE_PATTERN}$")
        is_short = (pc.utf8_length(words.vocabulary).to_numpy() <= 3)[words.codes]
        trait_masks = self._repeats | {
            "holds_symbols": self._shaped(_SYMBOL_PATTERN),
            "is_not_a_plain_word": ~is_plain,
            "is_only_punctuation": ~self._shaped("[Aa0]"),
            "is_in_capitals": self._shaped("AA") & ~self._shaped("a"),
            "ends_in_piled_marks": self._shaped(r"([^Aa0.])\1$"),
            "is_not_a_short_word": ~(is_plain & is_short),
            "ends_no_sentence": ~(is_plain & self._shaped("[.!?。]")),
        }
        word_counts, votes = words.counts(), []
        for trait, good_below, bad_above, min_words in LABELLERS:
            fraction = words.sums(trait_masks[trait]) / np.maximum(word_counts, 1)
            conditions = [
                word_counts < min_words,
                fraction > bad_above,
                fraction < good_below,
            ]
            votes.append(np.select(conditions, [ABSTAIN, BAD, GOOD], ABSTAIN))
        return np.column_stack(votes).astype(np.int8)

    def features(self) -> Iterator[np.ndarray]:
        """Yield the hashed feature index of each word, one array per feature family."""
        shape_hashes = hash_strings(self._shapes)[self._shape_codes]
        repeat_flags = (flag.astype(np.uint64) for flag in self._repeats.values())
        families = (
            self._word,
            shape_hashes,
            arrays.combine_hashes(self._earlier(shape_hashes, 1), shape_hashes),
            *repeat_flags,
        )
        for family_id, hashes in enumerate(families, 1):
            yield (
                arrays.combine_hashes(hashes, family_id)
                >> np.uint64(64 - _FEATURE_BITS)
            ).astype(np.int32)

    def _shaped(self, pattern: str) -> np.ndarray:
        matches = [
            re.search(pattern, shape) is not None for shape in self._shapes.to_pylist()
        ]
        return np.array(matches, bool)[self._shape_codes]

    def _earlier(self, hashes: np.ndarray, lag: int) -> np.ndarray:
        return np.roll(hashes, lag) * (self._place >= lag)


def _packed_votes(texts: pa.Array) -> pa.Array:
    votes = _WordFeatures(texts).votes()
    return arrays.to_binary(votes.ravel(), np.arange(len(votes) + 1) * len(LABELLERS))


def _build_training_examples(
    sample_df: DataFrame, fitted_label_model: LabelModel
) -> DataFrame:
    """Compute each text's posterior ``label`` and sparse features (``slots`` and ``values``)."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_text_batches(batches):
            word_features = _WordFeatures(chunk["text"])
            offsets = arrays.parent_indices(word_features.words.bounds) << _FEATURE_BITS
            flat_idx = np.concatenate(
                [offsets | indices for indices in word_features.features()]
            )
            flat_idx, counts = np.unique(flat_idx, return_counts=True)
            text_idx, feature_idx = np.divmod(flat_idx, 1 << _FEATURE_BITS)
            values = counts / (word_features.words.counts()[text_idx] + _EXTRA_WORDS)
            bounds = np.searchsorted(text_idx, np.arange(len(chunk) + 1))
            yield pa.record_batch(
                {
                    "key": chunk["key"],
                    "label": fitted_label_model.posterior(word_features.votes()),
                    "slots": arrays.to_binary(feature_idx.astype(np.int32), bounds),
                    "values": arrays.to_binary(values.astype(np.float32), bounds),
                }
            )

    return sample_df.mapInArrow(
        extract_features, "key long, label double, slots binary, values binary"
    )


def _train_averaged_weights(
    examples_df: DataFrame, bias: float, num_learners: int
) -> np.ndarray:
    """Train on disjoint shards of the examples in parallel, and average the weights."""

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("key")
        feature_idx, bounds = arrays.from_binary(
            shard["slots"].combine_chunks(), np.int32
        )
        values, _ = arrays.from_binary(shard["values"].combine_chunks(), np.float32)
        active_features, columns = np.unique(feature_idx, return_inverse=True)
        weights = _fit_logistic_regression(
            arrays.parent_indices(bounds),
            columns,
            values,
            shard["label"].to_numpy(),
            bias,
        )
        return pa.table({"slot": active_features, "weight": weights / num_learners})

    sharded_df = examples_df.withColumn("learner", F.pmod("key", F.lit(num_learners)))
    shard_weights = sharded_df.repartition(num_learners, "learner").groupBy("learner")
    shard_weights = shard_weights.applyInArrow(train_shard, "slot int, weight double")
    averaged = (
        shard_weights.groupBy("slot").agg(F.sum("weight").alias("weight")).toArrow()
    )
    weights = np.zeros(1 << _FEATURE_BITS, np.float32)
    weights[averaged["slot"].to_numpy()] = averaged["weight"].to_numpy()
    return weights


def _fit_logistic_regression(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    labels: np.ndarray,
    bias: float,
) -> np.ndarray:
    """Fit L2-regularised logistic regression on a sparse matrix using Nesterov momentum.

    The bias is fixed at the prior so that texts with only unseen features are not rejected.
    """
    weights = lookahead = np.zeros(columns.max(initial=-1) + 1)
    for step in range(_DESCENT_STEPS):
        errors = (
            sigmoid(bias + np.bincount(rows, values * lookahead[columns], len(labels)))
            - labels
        )
        gradient = np.bincount(columns, values * errors[rows], len(weights)) / len(
            labels
        )
        weights, previous_weights = (
            lookahead - _STEP_SIZE * (gradient + _PENALTY * lookahead),
            weights,
        )
        lookahead = weights + step / (step + 3) * (weights - previous_weights)
    return weights
