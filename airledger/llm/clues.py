"""Use an inverted index to find all passages with enough of an item's words nearby.

A clue is a weighted word or word n-gram from an item. A passage's score is the total weight of the
distinct clues within the item's search radius (``reaches``), so unrelated words cannot lower it.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from airledger.llm import arrays
from airledger.llm.latent import WORDS_PER_BLOCK, WordBlocks
from airledger.llm.texts import Words

# Weights are scaled by this value and rounded up to integers, so cumulative sums are exact.
_WEIGHT_THRESHOLD = 1 << 20
_HITS_PER_BATCH = 1 << 17


@dataclass(frozen=True)
class Clues:
    """The concatenated clues of all items and their ``weights``. ``codes`` index the hash ``keys``."""

    keys: np.ndarray
    codes: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray
    reaches: np.ndarray
    terms: np.ndarray
    run_length: int

    @staticmethod
    def build(
        items: Sequence[np.ndarray],
        weighted_words: Sequence[tuple[np.ndarray, np.ndarray]],
        search_radii: Sequence[int],
        ngram_size: int,
    ) -> "Clues":
        """Index items given as word hashes. A match needs one n-gram, or a total word weight of 1."""
        hashes, weights = [], []
        for item, (words, word_weights) in zip(items, weighted_words):
            ngrams = np.unique(
                _hash_windows(item, np.arange(len(item) - ngram_size + 1), ngram_size)
            )
            hashes.append(np.append(words, ngrams))
            weights.append(np.append(np.minimum(word_weights, 1), np.ones(len(ngrams))))
        keys, codes = np.unique_inverse(np.concatenate(hashes))
        scaled_weights = np.ceil(np.concatenate(weights) * _WEIGHT_THRESHOLD).astype(
            np.int64
        )
        bounds = arrays.lengths_to_bounds(np.array([*map(len, hashes)]))
        terms = np.unique(np.concatenate(items))
        return Clues(
            keys,
            codes,
            scaled_weights,
            bounds,
            np.array(search_radii),
            terms,
            ngram_size,
        )

    def passages(self, words: Words, blocks: WordBlocks) -> Iterator[tuple[int, int]]:
        """Yield (first block index, item index) for each passage that meets the weight threshold."""
        positions, key_bounds = self._occurrences(words, blocks)
        text_indices = np.searchsorted(words.bounds, positions, side="right") - 1
        block_counts = -(-words.counts() // WORDS_PER_BLOCK)
        first_blocks = arrays.lengths_to_bounds(block_counts)
        passage_counts = np.maximum(block_counts - 1, 1)
        hit_counts = np.diff(key_bounds)[self.codes]
        item_indices = arrays.parent_indices(self.bounds)
        stride = len(blocks.text) + 1

        for batch in arrays.slice_by_weight(
            np.diff(arrays.lengths_to_bounds(hit_counts)[self.bounds]), _HITS_PER_BATCH
        ):
            batch_clues = np.arange(self.bounds[batch.start], self.bounds[batch.stop])
            hits = arrays.concat_ranges(
                key_bounds[self.codes[batch_clues]], hit_counts[batch_clues]
            )
            clue_idx = np.repeat(batch_clues, hit_counts[batch_clues])
            text_idx = text_indices[hits]
            word_idx = positions[hits] - words.bounds[text_idx]
            radius = self.reaches[item_indices[clue_idx]]

            # Each hit covers a range of passages. Trim overlaps so a clue counts once per passage.
            base = item_indices[clue_idx] * stride + first_blocks[text_idx]
            starts = base + np.maximum((word_idx - radius) // WORDS_PER_BLOCK - 1, 0)
            ends = base + np.minimum(
                (word_idx + radius) // WORDS_PER_BLOCK + 1, passage_counts[text_idx]
            )
            starts[1:] = np.maximum(
                starts[1:], ends[:-1] * (clue_idx[1:] == clue_idx[:-1])
            )
            item_idx, block_idx = np.divmod(
                _find_covered_positions(starts, ends, self.weights[clue_idx]), stride
            )
            yield from zip(block_idx.tolist(), item_idx.tolist())

    def _occurrences(
        self, words: Words, blocks: WordBlocks
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated posting lists (sorted word positions per key) and their bounds."""
        n = self.run_length
        known_cumsum = arrays.lengths_to_bounds(
            (_lookup_hashes(blocks.hashes, self.terms) >= 0)[words.codes]
        )
        starts = np.flatnonzero(known_cumsum[n:] - known_cumsum[:-n] == n)
        ngram_codes = _lookup_hashes(
            _hash_windows(blocks.hashes[words.codes], starts, n), self.keys
        )
        unigram_codes = _lookup_hashes(blocks.hashes, self.keys)[words.codes]
        positions = np.append(
            np.flatnonzero(unigram_codes >= 0), starts[ngram_codes >= 0]
        )
        codes = np.append(
            unigram_codes[unigram_codes >= 0], ngram_codes[ngram_codes >= 0]
        )
        bounds = arrays.lengths_to_bounds(np.bincount(codes, minlength=len(self.keys)))
        return positions[np.argsort(codes, kind="stable")], bounds


def _find_covered_positions(
    starts: np.ndarray, ends: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the positions where the total weight of the covering ranges meets the threshold."""
    endpoints = np.append(starts, ends)
    order = np.argsort(endpoints, kind="stable")
    endpoints = endpoints[order]
    totals = np.cumsum(np.append(weights, -weights)[order])
    covered = np.flatnonzero(totals >= _WEIGHT_THRESHOLD)
    return arrays.concat_ranges(
        endpoints[covered], endpoints[covered + 1] - endpoints[covered]
    )


def _hash_windows(hashes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    window_hashes = np.zeros(len(starts), np.uint64)
    for offset in range(length if len(starts) else 0):
        window_hashes = arrays.combine_hashes(window_hashes, hashes[starts + offset])
    return window_hashes


def _lookup_hashes(hashes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return pc.index_in(hashes, pa.array(keys)).fill_null(-1).to_numpy()
