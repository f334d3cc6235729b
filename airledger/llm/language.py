"""Language identification using bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters are bit-sliced, with one
bit per language in every slot, so ANDing an n-gram's slots tests membership for all languages at
once. The predicted language is the one with the most matches, after correcting for its filter's
false positive rate.
"""

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.llm import arrays
from airledger.llm.frames import stored
from airledger.llm.texts import Words, map_texts, sanitize_text, chunk_text_batches

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
_NUM_PROBES = 3
_CHARS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters. ``slots`` has one row per position and one bit per language."""

    languages: list[str]
    slots: np.ndarray
    false_positive_rates: np.ndarray

    def identify(self, column: Column | str = "text") -> Column:
        """Predict the language of each full text as a struct of ``lang`` and ``score``.

        ``score`` is the fraction of the text's n-grams that match the language. Ties are broken by
        most training text, then by name. Null texts and texts without letters get ``und`` with
        score 0, as do all texts if the model is empty.
        """
        return map_texts(self._identify, "struct<lang: string, score: double>", column)

    def containing(self, ngram_hashes: np.ndarray) -> np.ndarray:
        """Return a bitmask of the matching languages for each n-gram hash."""
        masks = (
            self.slots[pos] for pos in _probe_positions(ngram_hashes, len(self.slots))
        )
        return functools.reduce(np.bitwise_and, masks)

    def _identify(self, texts: pa.Array) -> pa.Array:
        words = _extract_letter_words(texts)
        vocab_size = len(words.vocabulary)
        totals = np.zeros(vocab_size)
        hits = np.zeros((len(self.languages), vocab_size), np.float32)
        for word_ids, ngram_hashes in _hash_char_ngrams(words.vocabulary):
            masks = self.containing(ngram_hashes)
            totals += np.bincount(word_ids, minlength=vocab_size)
            for bit, lang_hits in enumerate(hits):
                lang_hits += np.bincount(
                    word_ids, masks[:, bit // 8] >> bit % 8 & 1, vocab_size
                )

        ngram_counts = np.maximum(words.sums(totals[words.codes]), 1)
        # Row 0 is the UNDETERMINED fallback, selected only when no language has a score.
        scores = np.full((len(hits) + 1, len(texts)), -np.inf)
        for lang_scores, lang_hits, fpr in zip(
            scores[1:], hits, self.false_positive_rates
        ):
            lang_scores[:] = (
                words.sums(lang_hits[words.codes]) / ngram_counts - fpr
            ) / (1 - fpr)
        scores[:, words.counts() == 0] = -np.inf
        labels = pa.array([UNDETERMINED, *self.languages]).take(scores.argmax(axis=0))
        return pa.StructArray.from_arrays(
            [labels, scores.max(axis=0).clip(0, 1)], ["lang", "score"]
        )


def fit(
    docs: DataFrame,
    min_frequency: float = 2e-6,
    min_peak_ratio: float = 0.25,
    filter_bits: int = 1 << 21,
    max_languages: int = 512,
) -> LanguageFilters:
    """Count the n-grams of ``text`` per ``lang`` over all rows and build the Bloom filters.

    An n-gram is added to a language's filter if its relative frequency is at least
    ``min_frequency`` and at least ``min_peak_ratio`` times its highest frequency in any language.
    Without these thresholds, quotations and mislabelled rows would put every n-gram in every filter
    on a large corpus. ``min_frequency`` also bounds the number of entries per filter.

    Rows with a null ``lang`` or no letters are ignored, and rows are not deduplicated. Raises
    ``ValueError`` if there are more than ``max_languages`` labels.
    """
    labelled = docs.where("lang IS NOT NULL")
    labelled = labelled.select(
        F.col("lang").cast("string"), sanitize_text().alias("text")
    )
    counts = labelled.mapInArrow(_count_ngrams, "lang string, ngram long, n double")
    counts = stored(
        counts.groupBy("lang", "ngram").agg(F.sum("n").alias("n")), "ngram-counts"
    )

    lang_totals = counts.groupBy("lang").agg(F.sum("n").alias("size"))
    ranked_langs = (
        lang_totals.orderBy(F.desc("size"), "lang").limit(max_languages + 1).toArrow()
    )
    if len(ranked_langs) > max_languages:
        raise ValueError(f"more than {max_languages} languages")
    frequency = (F.col("n") / F.col("size")).alias("frequency")
    ngram_freqs = counts.join(F.broadcast(lang_totals), "lang").select(
        "lang", "ngram", frequency
    )
    selected = (
        ngram_freqs.where(F.col("frequency") >= min_frequency)
        .withColumn("peak", F.max("frequency").over(Window.partitionBy("ngram")))
        .where(F.col("frequency") >= min_peak_ratio * F.col("peak"))
    )

    def build_filter(ngrams: pa.Table) -> pa.Table:
        bits = np.zeros(filter_bits, bool)
        for positions in _probe_positions(
            ngrams["ngram"].to_numpy().view(np.uint64), filter_bits
        ):
            bits[positions] = True
        return pa.table(
            {"lang": ngrams["lang"][:1], "bits": [np.packbits(bits).tobytes()]}
        )

    filters = selected.groupBy("lang").applyInArrow(
        build_filter, "lang string, bits binary"
    )
    empty_filters = dict.fromkeys(
        ranked_langs["lang"].to_pylist(), bytes(-(-filter_bits // 8))
    )
    return _stack_filters(empty_filters | dict(filters.collect()), filter_bits)


def _stack_filters(filters: dict[str, bytes], filter_bits: int) -> LanguageFilters:
    slots = np.zeros((filter_bits, -(-len(filters) // 8)), np.uint8)
    false_positive_rates = []
    for bit, packed in enumerate(filters.values()):
        bits = np.unpackbits(np.frombuffer(packed, np.uint8), count=filter_bits)
        slots[:, bit // 8] |= bits << bit % 8
        false_positive_rates.append((bits.sum() / (filter_bits + 1)) ** _NUM_PROBES)
    return LanguageFilters(list(filters), slots, np.array(false_positive_rates))


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial n-gram counts for each language and text chunk."""
    for batch in batches:
        for lang in pc.unique(batch["lang"]):
            for chunk in chunk_text_batches(
                [batch.filter(pc.equal(batch["lang"], lang))]
            ):
                words = _extract_letter_words(chunk["text"])
                word_counts = np.bincount(words.codes, minlength=len(words.vocabulary))
                word_ids, hashes = map(
                    np.concatenate, zip(*_hash_char_ngrams(words.vocabulary))
                )
                encoded = pa.array(hashes.view(np.int64)).dictionary_encode()
                counts = np.bincount(
                    encoded.indices.to_numpy(), word_counts[word_ids]
                ).astype(float)
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(lang, len(counts)),
                        "ngram": encoded.dictionary,
                        "n": counts,
                    }
                )


def _extract_letter_words(texts: pa.Array) -> Words:
    """Split texts into lowercase words, keeping only letters and their combining marks."""
    words = Words.split(texts).lowered()
    non_letter_pattern = r"^\p{M}+|[^\p{L}\p{M}]\P{L}*"
    return words.respelled(
        pc.replace_substring_regex(words.vocabulary, non_letter_pattern, "")
    )


def _hash_char_ngrams(vocabulary: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of word indices and hashes for all character n-grams in the vocabulary.

    Words are padded with a space on each side as a boundary marker. A lone space is not an n-gram.
    """
    words = vocabulary.to_numpy(zero_copy_only=False)
    lengths = pc.utf8_length(vocabulary).to_numpy() + 2
    for chunk in arrays.slice_by_weight(lengths, _CHARS_PER_BATCH):
        padded = "".join(f" {word} " for word in words[chunk])
        code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4")
        word_ids = chunk.start + arrays.parent_indices(
            arrays.lengths_to_bounds(lengths[chunk])
        )
        hashes = np.zeros(len(word_ids), np.uint64)
        has_letter = np.zeros(len(word_ids), bool)
        for offset in range(_MAX_NGRAM_LENGTH):
            shifted = code_points[offset:]
            hashes = arrays.combine_hashes(hashes[: len(shifted)], shifted)
            has_letter = has_letter[: len(shifted)] | (shifted != ord(" "))
            valid_idx = np.flatnonzero(
                has_letter & (word_ids[: len(shifted)] == word_ids[offset:])
            )
            yield word_ids[valid_idx], hashes[valid_idx]


def _probe_positions(
    ngram_hashes: np.ndarray, filter_bits: int
) -> Iterator[np.ndarray]:
    """Yield the Bloom filter positions of the n-grams, one array per probe."""
    for probe in range(_NUM_PROBES):
        yield (
            arrays.combine_hashes(ngram_hashes, probe) % np.uint64(filter_bits)
        ).view(np.int64)
