"""Latent semantic analysis of TF-IDF passage vectors using distributed randomized SVD.

Texts are split into blocks of ``WORDS_PER_BLOCK`` words, and a passage is two consecutive blocks.
Passages overlap by half, so any span of ``WORDS_PER_BLOCK`` words is fully contained in one.
"""

import functools
import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from airledger.llm import arrays
from airledger.llm.frames import sum_over_batches
from airledger.llm.texts import Words, hash_strings, sanitize_text, chunk_text_batches

WORDS_PER_BLOCK = 16

_FREQUENCY_BITS = 20
# Floor on document frequency. Rarer words get the same IDF, so it does not drift with corpus size.
_RARE_SHARE = 1e-5
# Smoothing added to the block count to keep every IDF positive, even in a tiny corpus.
_UNSEEN_BLOCKS = 100
_OVERSAMPLING = 16
_PASSAGES_PER_BATCH = 512

# Byte translation table that lowercases ASCII letters and maps ASCII non-alphanumerics to a space.
_ASCII_FOLDING = re.sub(rb"[^0-9a-z\x80-\xff]", b" ", bytes(range(256)).lower())


def extract_normalized_words(texts: pa.Array) -> Words:
    """Tokenize texts into case-folded alphanumeric words."""
    data, bounds = arrays.from_binary(texts, np.uint8)
    data = np.frombuffer(data.tobytes().translate(_ASCII_FOLDING), np.uint8)
    words = Words.split(arrays.to_binary(data, bounds).view(pa.string()))
    is_non_ascii = pc.invert(pc.string_is_ascii(words.vocabulary))
    non_ascii = pc.replace_substring_regex(
        words.vocabulary.filter(is_non_ascii), r"[^\pL\pM\pN]+", ""
    )
    normalized = unicodedata.normalize(
        "NFKC", "\n".join(non_ascii.to_numpy(zero_copy_only=False))
    )
    casefolded = pa.array(normalized.casefold().split("\n"))[: len(non_ascii)]
    return words.respelled(
        pc.replace_with_mask(words.vocabulary, is_non_ascii, casefolded)
    )


class WordBlocks:
    """Blocks of a text batch. Each ``codes`` row holds a block's distinct words, padded with -1."""

    def __init__(self, words: Words):
        bounds = arrays.lengths_to_bounds(-(-words.counts() // WORDS_PER_BLOCK))
        positions = arrays.concat_ranges(bounds[:-1] * WORDS_PER_BLOCK, words.counts())
        self.codes = codes = np.full((bounds[-1], WORDS_PER_BLOCK), -1, np.int32)
        codes.reshape(-1)[positions] = words.codes
        codes.sort(axis=1)
        codes[:, 1:][codes[:, 1:] == codes[:, :-1]] = -1
        self.hashes = hash_strings(words.vocabulary)
        self.text = arrays.parent_indices(bounds)
        self.number = np.arange(len(self.text)) - bounds[self.text]
        self.has_next = self.number + 1 < np.diff(bounds)[self.text]

    def of(self, vocab_values: np.ndarray, fill_value: int) -> np.ndarray:
        """Look up each word code in ``vocab_values``, using ``fill_value`` for padding."""
        return np.append(vocab_values, np.array(fill_value, vocab_values.dtype))[
            self.codes
        ]

    def passages(self) -> Iterator[np.ndarray]:
        """Yield the index of each passage's first block, in batches of bounded size."""
        starts = np.flatnonzero(self.has_next | (self.number == 0))
        for offset in range(0, len(starts), _PASSAGES_PER_BATCH):
            yield starts[offset : offset + _PASSAGES_PER_BATCH]


@dataclass(frozen=True)
class Rarity:
    """Inverse document frequency (IDF) by word hash, treating each block as a document."""

    by_slot: np.ndarray

    @staticmethod
    def count(docs: DataFrame) -> "Rarity":
        """Compute IDF weights from the full text of every document."""
        num_slots = 1 << _FREQUENCY_BITS

        def count_doc_freqs(batch: pa.RecordBatch) -> np.ndarray:
            counts = np.zeros(num_slots + 1)
            for chunk in chunk_text_batches([batch]):
                blocks = WordBlocks(extract_normalized_words(chunk["text"]))
                doc_freqs = np.bincount(
                    blocks.codes.ravel() + 1, minlength=len(blocks.hashes) + 1
                )
                np.add.at(counts, _slots(blocks.hashes), doc_freqs[1:].astype(float))
                counts[num_slots] += len(blocks.codes)
            return counts

        counts = sum_over_batches(
            docs.select(sanitize_text().alias("text")),
            count_doc_freqs,
            (num_slots + 1,),
        )
        relative_freqs = (counts[:num_slots] + 1) / (counts[num_slots] + _UNSEEN_BLOCKS)
        return Rarity(
            -np.log(np.maximum(relative_freqs, _RARE_SHARE)).astype(np.float32)
        )

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the IDF weight for each word hash."""
        return self.by_slot[_slots(hashes)]


@dataclass(frozen=True)
class TfidfSpace:
    """TF-IDF vector space over the sorted word hashes in ``terms``.

    Each word counts once per block, so heavily repeated words cannot dominate a vector.
    Out-of-vocabulary words map to an extra, ignored column but still contribute to the norm.
    """

    terms: np.ndarray
    rarity: Rarity

    def columns(self, hashes: np.ndarray) -> np.ndarray:
        """Return the column index for each word hash."""
        return (
            pc.index_in(hashes, pa.array(self.terms))
            .fill_null(len(self.terms))
            .to_numpy()
        )

    def project(
        self, blocks: WordBlocks, basis: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Project normalized passages onto ``basis``, yielding batches of (start blocks, vectors)."""
        weighted_basis = np.pad(
            basis * self.rarity.of(self.terms)[:, None], ((0, 1), (0, 0))
        )
        columns = blocks.of(self.columns(blocks.hashes), len(self.terms))
        sq_norms = np.square(blocks.of(self.rarity.of(blocks.hashes), 0)).sum(axis=1)
        for starts in blocks.passages():
            has_next = blocks.has_next[starts]
            offset, ends = starts[0], starts + has_next
            sums = np.zeros((ends[-1] - offset + 2, basis.shape[1]), np.float32)
            for column in columns[offset : ends[-1] + 1].T:
                sums[:-1] += weighted_basis.take(column, axis=0)
            vectors = (
                sums[starts - offset] + sums[np.where(has_next, ends - offset, -1)]
            )
            yield starts, vectors / np.sqrt(
                sq_norms[starts] + has_next * sq_norms[ends]
            )[:, None]

    def principal_axes(
        self, texts: DataFrame, rank: int, passes: int = 2
    ) -> np.ndarray:
        """Compute the top right singular vectors of the passage matrix, one per column.

        Each passage is weighted by its text's ``weight``. Uses randomized subspace iteration
        (Halko, Martinsson and Tropp, 2011). Passages stay on the executors, and only a
        terms-by-rank matrix is collected to the driver.
        """
        shape = len(self.terms), min(rank + _OVERSAMPLING, len(self.terms))
        product = np.random.default_rng(0).standard_normal(shape)
        for _ in range(passes):
            basis = np.linalg.qr(product).Q.astype(np.float32)
            product = sum_over_batches(
                texts, functools.partial(self._gram_product, basis), shape
            )
        rotation = np.linalg.eigh(basis.T @ product).eigenvectors[:, ::-1]
        return (basis @ rotation[:, :rank]).astype(np.float32)

    def _gram_product(self, basis: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
        """Compute ``A.T @ W @ A @ basis`` for the batch's passages ``A`` and weights ``W``."""
        basis = np.pad(basis, ((0, 1), (0, 0)))
        product = np.zeros(basis.shape)
        for chunk in chunk_text_batches([batch]):
            blocks = WordBlocks(extract_normalized_words(chunk["text"]))
            columns = blocks.of(self.columns(blocks.hashes), len(self.terms))
            idf = blocks.of(self.rarity.of(blocks.hashes), 0)
            weight = chunk["weight"].to_numpy().astype(np.float32)[blocks.text]
            for starts in blocks.passages():
                has_next = blocks.has_next[starts]
                ends = starts + has_next
                values = np.hstack([idf[starts], idf[ends] * has_next[:, None]])
                values /= np.linalg.norm(values, axis=1, keepdims=True)
                term_ids, inverse = np.unique_inverse(
                    np.hstack([columns[starts], columns[ends]])
                )
                matrix = np.zeros((len(starts), len(term_ids)), np.float32)
                np.add.at(matrix, (np.arange(len(starts))[:, None], inverse), values)
                product[term_ids] += matrix.T @ (
                    weight[starts, None] * (matrix @ basis[term_ids])
                )
        return product[:-1]


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _FREQUENCY_BITS)).astype(np.int32)
