"""Word n-gram hashing and banded MinHash signatures for locality-sensitive hashing (LSH)."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from airledger.llm import arrays
from airledger.llm.texts import Words

# A set of bands is stored as a bitmask in a signed 64-bit integer.
MAX_BANDS = 63
# N-grams per chunk, sized to stay in the CPU cache while all hash functions are applied.
_CACHED_NGRAMS = 1 << 16


def hash_word_ngrams(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit hashes of all lowercase word n-grams, and each text's offsets into them.

    A text with fewer than ``n`` words gets one n-gram of all its words, or none if it has no words.
    """
    words = Words.split(texts).lowered()
    word_counts = words.counts()
    # Zero-pad each text so that n-grams do not cross text boundaries.
    starts = words.bounds + (n - 1) * np.arange(len(words.bounds))
    padded = np.zeros(starts[-1] + n, np.uint64)
    padded[arrays.concat_ranges(starts[:-1], word_counts)] = words.hashes()

    hashes = padded[:-n]
    for shift in range(1, n):
        hashes = arrays.combine_hashes(hashes, padded[shift : shift - n])
    ngram_counts = np.maximum(word_counts - n + 1, word_counts > 0)
    return hashes[
        arrays.concat_ranges(starts[:-1], ngram_counts)
    ], arrays.lengths_to_bounds(ngram_counts)


@dataclass(frozen=True)
class Banding:
    """LSH parameters. Two texts are candidates if all ``rows`` MinHash values match in any band."""

    bands: int
    rows: int

    @staticmethod
    def for_recall(threshold: float, recall: float, max_hashes: int) -> "Banding":
        """Return the most selective banding that achieves ``recall`` at similarity ``threshold``."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError(
                "the threshold must lie in (0, 1] and the recall in (0, 1)"
            )
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, min(max_hashes // rows, MAX_BANDS) + 1):
                if Banding(bands, rows).recall(threshold) >= recall:
                    return Banding(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
        )

    def recall(self, similarity: float) -> float:
        """Return the probability that a pair with this Jaccard similarity becomes a candidate."""
        return 1 - math.pow(1 - similarity**self.rows, self.bands)

    def hashes(self, ngrams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Compute one hash per text and band. Every text must have at least one n-gram."""
        seeds = np.arange(self.bands * self.rows, dtype=np.uint64)
        # Multiplying by an odd number permutes the 32-bit integers.
        factors = (arrays.combine_hashes(seeds, 1) >> np.uint64(16)).astype(
            np.uint32
        ) | np.uint32(1)
        signatures = np.empty((len(factors), len(bounds) - 1), np.uint32)
        for chunk in arrays.slice_by_weight(np.diff(bounds), _CACHED_NGRAMS):
            values = ngrams[bounds[chunk.start] : bounds[chunk.stop]].astype(np.uint32)
            starts = bounds[chunk] - bounds[chunk.start]
            permuted = np.empty_like(values)
            for row, factor in enumerate(factors):
                np.multiply(values, factor, out=permuted)
                signatures[row, chunk] = np.minimum.reduceat(permuted, starts)

        band_hashes = seeds[: self.bands, None]
        for row in signatures.reshape(self.rows, self.bands, len(bounds) - 1):
            band_hashes = arrays.combine_hashes(band_hashes, row)
        return np.ascontiguousarray(band_hashes.T).view(np.int64)
