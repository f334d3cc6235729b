"""Detect credentials in text using known patterns and a randomness score.

Two character-level Markov models are trained on labelled samples: one on random strings and one on
ordinary identifiers. A token, or a segment of one, is flagged as a secret if it is far more likely
under the random model than under the identifier model.
"""

import base64
import random
import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.llm import arrays
from airledger.llm.frames import stored, sum_over_batches
from airledger.llm.texts import (
    map_texts,
    sample_texts,
    sanitize_text,
    chunk_text_batches,
)

# Known secret formats: a value assigned to a credential-like name, a cloud access key id, and a
# long hex string. Each entry is (regex, capture group of the secret, minimum group length).
KNOWN_SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]{14,}", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
RANDOM_KIND = "random"
SECRET_KINDS = (*KNOWN_SECRET_PATTERNS, RANDOM_KIND)

# Common words in source code identifiers, which a prose corpus may lack.
CODE_WORDS = """
    abstract access account action adapter address application array async attribute backup base
    buffer build cache callback category channel check child class client column command common
    component config connection container content context controller convert count create current
    customer data database default delete description device directory display document download
    element enable encode engine environment error event exception execute export factory feature
    field file filter find format framework function generate get group handler header helper
    image implementation import index initialize input instance interface internal item java key
    language layout length library link list listener load local logger main manager map max
    message method model module name network node notification number object option output package
    page parameter parse path policy process product project property provider public query queue
    read record reference register remove render repository request resource response result
    schedule search security select server service session set settings size source start state
    status storage stream string support system table task template test text thread time
    transaction type update upload user util validate value version view widget window with write
""".split()

_ALPHABET = string.ascii_lowercase + string.ascii_uppercase + string.digits + "+/_-"
# Class of each character: lowercase, uppercase, digit or symbol.
_CHAR_CLASSES = np.repeat(np.arange(4), [26, 26, 10, 4])
# Sentinel for out-of-alphabet characters and for padding before the start of a token.
_BOUNDARY_CODE = len(_ALPHABET)
_BYTE_TO_CODE = np.array(
    [_ALPHABET.find(chr(byte)) % (_BOUNDARY_CODE + 1) for byte in range(256)]
)
_TRIGRAM_SHAPE = (_BOUNDARY_CODE + 1, _BOUNDARY_CODE + 1, _BOUNDARY_CODE)
_FIRST_SYMBOL_CODE = _ALPHABET.index("+")
# Pseudocount given to the lower-order estimate when smoothing a higher-order one.
_BACKOFF_COUNT = 16
# Fixed interpolation weight of the character-class model, regardless of the observed counts.
_CLASS_SHARE = 0.05
_SAMPLES_PER_KIND = 50_000
# A token part whose log-likelihood ratio is below this is a word (20x more likely than random).
_WORD_RATIO = -3.0


class Span(NamedTuple):
    """A secret's kind and its ``[start, end)`` offsets in code points."""

    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class SecretScanner:
    """Detects secrets using known patterns and character trigram log-likelihood ratios.

    ``ratios[a, b, c]`` is the log-likelihood ratio (random vs. ordinary) of ``c`` given ``ab``.
    A token of at least ``min_length`` characters is flagged as random if its mean ratio is at least
    ``min_ratio``. Otherwise, any segment of at least that length is flagged if its ratios sum to
    ``min_length * min_ratio`` or more, regardless of the rest of the token. The ends of a key may
    look ordinary, so segments are extended up to the nearest ordinary words delimited by ``/``,
    ``_`` or ``-``.
    """

    ratios: np.ndarray
    min_length: int = 12
    min_ratio: float = 1.0

    def spans(self, column: Column | str = "text", with_names: bool = False) -> Column:
        """Return all secrets in a text as a ``Span`` array, sorted by start and then kind order.

        Every known-pattern match is reported, even where kinds overlap. Random tokens are included
        unless contained in such a match. Null or empty text has no spans. For assignments, the span
        covers only the value, or the full match including the name if ``with_names`` is set.
        """
        span_type = pa.struct(
            {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
        )

        def scan_batch(texts: pa.Array) -> pa.Array:
            spans_by_text = self.find(texts.to_numpy(zero_copy_only=False), with_names)
            return pa.array(spans_by_text, pa.list_(span_type))

        return map_texts(
            scan_batch, "array<struct<kind: string, start: long, end: long>>", column
        )

    def redacted(self, column: Column | str = "text", mask: str = "[SECRET]") -> Column:
        """Replace each secret, or run of overlapping secrets, with ``mask``. Preserves nulls."""

        def redact_batch(texts: pa.Array) -> pa.Array:
            texts = texts.to_numpy(zero_copy_only=False)
            pairs = zip(texts, self.find(texts))
            return pa.array(
                [mask.join(_iter_non_secret_text(*pair)) for pair in pairs], pa.string()
            )

        return F.when(F.isnotnull(column), map_texts(redact_batch, "string", column))

    def find(self, texts: Sequence[str], with_names: bool = False) -> list[list[Span]]:
        """Find secrets in in-memory texts, with the same semantics as ``spans``."""
        spans_by_text = [list(_find_known_spans(text, with_names)) for text in texts]
        pattern = re.compile(f"[{re.escape(_ALPHABET)}]{{{self.min_length},}}={{0,2}}")
        tokens = [
            (text_idx, match)
            for text_idx, text in enumerate(texts)
            for match in pattern.finditer(text)
        ]
        token_idx, ratios = self._character_ratios([token[0] for _, token in tokens])
        bounds = arrays.lengths_to_bounds(np.bincount(token_idx, minlength=len(tokens)))
        score_upper_bounds = np.bincount(token_idx, ratios.clip(0), len(tokens))
        for i in np.flatnonzero(score_upper_bounds >= self.min_length * self.min_ratio):
            (text_idx, token), token_ratios = (
                tokens[i],
                ratios[bounds[i] : bounds[i + 1]],
            )
            for start, end in self._random_parts(token[0], token_ratios):
                spans_by_text[text_idx].append(
                    Span(RANDOM_KIND, token.start() + start, token.start() + end)
                )
        return [list(_deduplicate_spans(spans)) for spans in spans_by_text]

    def _character_ratios(self, tokens: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each character's token index and log-likelihood ratio (positive favours random).

        Symbols not preceded by a letter or digit are capped at 0 to avoid flagging runs of dashes.
        """
        token_idx, trigrams = _index_trigrams(pa.array(tokens, pa.string()))
        ratio_table = self.ratios.astype(float)
        symbol_ratios = ratio_table[:, _FIRST_SYMBOL_CODE:, _FIRST_SYMBOL_CODE:]
        np.minimum(symbol_ratios, 0, out=symbol_ratios)
        return token_idx, ratio_table.ravel()[trigrams]

    def _random_parts(self, token: str, ratios: np.ndarray) -> list[tuple[int, int]]:
        """Return the ``(start, end)`` offsets of the random-looking segments in a token."""
        if ratios.mean() >= self.min_ratio:
            return [(0, len(token))]
        is_random = np.zeros(len(token), bool)
        for start, end in _find_high_scoring_segments(
            ratios, self.min_length, self.min_length * self.min_ratio
        ):
            is_random[start:end] = True
        # The two characters after a key are scored in its context, so a segment may overshoot.
        parts = (slice(*match.span()) for match in re.finditer("[^/_-]{3,}", token))
        words = [
            part
            for part in parts
            if ratios[part].sum() < _WORD_RATIO and is_random[part].sum() <= 2
        ]
        starts = [0, *(word.stop + 1 for word in words)]
        ends = [*(max(word.start - 1, 0) for word in words), len(token)]
        return [
            (start, end)
            for start, end in zip(starts, ends)
            if is_random[start:end].any()
        ]


def fit(samples: DataFrame, **scanner_kwargs: float) -> SecretScanner:
    """Train both models on the ``text`` and ``is_secret`` columns of all rows, ignoring nulls.

    Rows are not deduplicated. On empty input the two models are identical, so only known patterns
    are detected. ``scanner_kwargs`` are passed to ``SecretScanner``.
    """

    def count_trigrams(batch: pa.RecordBatch) -> np.ndarray:
        counts = np.zeros((2, np.prod(_TRIGRAM_SHAPE)))
        for chunk in chunk_text_batches([batch]):
            token_idx, trigrams = _index_trigrams(chunk["text"])
            np.add.at(counts, (chunk["label"].to_numpy()[token_idx], trigrams), 1)
        return counts

    label = F.col("is_secret").cast("boolean").cast("int").alias("label")
    labelled_df = samples.select(sanitize_text().alias("text"), label).where(
        "label IS NOT NULL"
    )
    ordinary_probs, secret_probs = map(
        _estimate_trigram_probabilities,
        sum_over_batches(labelled_df, count_trigrams, (2, *_TRIGRAM_SHAPE)),
    )
    return SecretScanner(
        np.log(secret_probs / ordinary_probs).astype(np.float32), **scanner_kwargs
    )


def generate_labelled_samples(docs: DataFrame, sample_size: int = 2000) -> DataFrame:
    """Generate synthetic labelled samples for ``fit`` from up to ``sample_size`` texts.

    Ordinary identifiers combine words from the texts and ``CODE_WORDS`` in common naming styles.
    Random strings use common key encodings. The output size is roughly independent of the number
    of input texts, but an empty table produces no samples.
    """
    sample_df = stored(sample_texts(docs, sample_size), "sample")
    pairs_per_text = -(-_SAMPLES_PER_KIND // max(sample_df.count(), 1))

    def generate_samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_text_batches(batches):
            samples = []
            for key, text in zip(chunk["key"].to_pylist(), chunk["text"].to_pylist()):
                rng = random.Random(key)
                words = re.findall(r"\b[A-Za-z][a-z]{0,39}\b", text)
                for _ in range(pairs_per_text):
                    vocabulary = rng.choice([words or CODE_WORDS, CODE_WORDS])
                    samples += _generate_identifier(
                        rng, vocabulary
                    ), _generate_random_string(rng)
            is_secret = np.arange(len(samples)) % 2 == 1
            yield pa.record_batch(
                {"text": pa.array(samples, pa.string()), "is_secret": is_secret}
            )

    # Materialise first: generating and counting in one task leaves a second Python worker per core.
    return stored(
        sample_df.mapInArrow(generate_samples, "text string, is_secret boolean"),
        "secret-samples",
    )


def _generate_identifier(rng: random.Random, words: list[str]) -> str:
    parts = [word.lower() for word in rng.choices(words, k=rng.randint(2, 5))]
    if rng.random() < 0.2:
        parts.insert(rng.randint(1, len(parts)), str(int(10 ** rng.uniform(0, 8))))
    convert_case = rng.choice(
        [str.lower, str.lower, str.capitalize, str.capitalize, str.upper]
    )
    return rng.choice(["", "", "_", "-", "/"]).join(map(convert_case, parts))


def _generate_random_string(rng: random.Random) -> str:
    encoders = (
        base64.b64encode,
        base64.urlsafe_b64encode,
        base64.b32encode,
        base64.b16encode,
    )
    encoded = rng.choice(encoders)(rng.randbytes(30)).decode()
    return encoded.lower() if rng.random() < 0.3 else encoded


def _index_trigrams(tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the token index and flat trigram index of each in-alphabet character."""
    data, bounds = arrays.from_binary(tokens, np.uint8)
    codes = _BYTE_TO_CODE[data]
    token_idx = arrays.parent_indices(bounds)
    positions = np.arange(len(codes)) - bounds[token_idx]
    in_alphabet = codes != _BOUNDARY_CODE
    context = (
        np.where(positions >= lag, np.roll(codes, lag), _BOUNDARY_CODE)[in_alphabet]
        for lag in (2, 1)
    )
    return token_idx[in_alphabet], np.ravel_multi_index(
        (*context, codes[in_alphabet]), _TRIGRAM_SHAPE
    )


def _find_high_scoring_segments(
    ratios: np.ndarray, min_length: int, threshold: float
) -> Iterator[tuple[int, int]]:
    """Yield ``(start, end)`` for the best segments that meet ``min_length`` and ``threshold``.

    A segment ends at the peak of its running sum, once the sum drops by more than ``threshold``.
    """
    prefix_sums = [0.0, *np.cumsum(ratios).tolist()]
    start = 0
    best_segment = None
    best_score = threshold
    for end in range(min_length, len(prefix_sums)):
        max_start = end - min_length
        if max_start > start and prefix_sums[max_start] < prefix_sums[start]:
            start = max_start
        if max_start >= start and prefix_sums[end] - prefix_sums[start] >= best_score:
            best_segment = (start, end)
            best_score = prefix_sums[end] - prefix_sums[start]
        elif (
            best_segment and prefix_sums[best_segment[1]] - prefix_sums[end] > threshold
        ):
            yield best_segment
            start = min(
                range(best_segment[1], max_start + 1),
                key=prefix_sums.__getitem__,
                default=best_segment[1],
            )
            best_segment, best_score = None, threshold
    if best_segment:
        yield best_segment


def _estimate_trigram_probabilities(trigrams: np.ndarray) -> np.ndarray:
    """Estimate trigram probabilities with backoff to bigrams and then to character classes."""
    bigrams = trigrams.sum(axis=0)
    prev_one_hot = np.eye(5)[np.append(_CHAR_CLASSES, 4)]
    next_one_hot = np.eye(4)[_CHAR_CLASSES]
    class_transitions = prev_one_hot.T @ bigrams @ next_one_hot + 1
    class_transitions /= class_transitions.sum(axis=1, keepdims=True)
    class_probs = probs = (
        prev_one_hot @ class_transitions @ (next_one_hot / next_one_hot.sum(axis=0)).T
    )
    for counts in (bigrams, trigrams):
        context_counts = counts.sum(axis=-1, keepdims=True)
        probs = (counts + _BACKOFF_COUNT * probs) / (context_counts + _BACKOFF_COUNT)
    return (1 - _CLASS_SHARE) * probs + _CLASS_SHARE * class_probs


def _find_known_spans(text: str, with_names: bool) -> Iterator[Span]:
    for kind, (pattern, group, min_length) in KNOWN_SECRET_PATTERNS.items():
        for match in re.finditer(pattern, text):
            if len(match[group]) >= min_length:
                yield Span(kind, *match.span(0 if with_names else group))


def _deduplicate_spans(spans: list[Span]) -> Iterator[Span]:
    """Yield spans in sorted order, dropping random spans contained in a known-pattern match."""
    max_end = 0
    for span in sorted(
        spans, key=lambda span: (span.start, SECRET_KINDS.index(span.kind))
    ):
        if span.kind != RANDOM_KIND or span.end > max_end:
            yield span
        max_end = max(max_end, span.end)


def _iter_non_secret_text(text: str, spans: list[Span]) -> Iterator[str]:
    """Yield the substrings before, between and after the secret spans."""
    max_end = 0
    for span in spans:
        if span.start >= max_end:
            yield text[max_end : span.start]
        max_end = max(max_end, span.end)
    yield text[max_end:]
