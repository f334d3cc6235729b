"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library."""

import itertools
import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import SparkSession
from tokenizers import AddedToken, Tokenizer

from airledger.llm import arrays

# Binary columns store token ids as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = "<u4"

# Each Python worker has its own cache: 16 MiB for hash slots and about the same for token ids.
_MEMORY_SLOTS = 1 << 20
_REMEMBERED_IDS = 1 << 22
_WORDS_PER_CALL = 512
# Delimits words tokenized in one call. It spans a word boundary, so no word can contain it.
_SEPARATOR = "q,"

# Covers every kind of word boundary, to detect tokenizers that use context across one.
_PROBE_TEXT = (
    "It's a test, e.g.  of 12 words.\n\n  Déjà vu, été  (x) , y...\nEnd. \n's,a\t b "
)


def resolve_tokenizer_path(filename: str) -> str:
    """Resolve ``filename`` against the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


class Encoder:
    """Caching tokenizer wrapper that returns the same ids as encoding without special tokens.

    Texts are split into words, and each distinct word is tokenized once and cached. Falls back to
    encoding whole texts if splitting changes the ids of a probe text.
    """

    def __init__(self, definition: str):
        self._tokenizer = _load_tokenizer(definition)
        self._memory = _TokenCache()
        probe = pa.array([_PROBE_TEXT])
        expected, _ = self._encode_whole(probe)
        self._tokenizer.add_tokens([AddedToken(_SEPARATOR, normalized=False)])
        self.by_word = np.array_equal(self._encode_words(probe)[0], expected)
        if not self.by_word:
            self._tokenizer = _load_tokenizer(definition)

    def encode(self, texts: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids, with ``eos_id`` after each text, and each text's bounds."""
        ids, bounds = (
            self._encode_words(texts) if self.by_word else self._encode_whole(texts)
        )
        return np.insert(ids, bounds[1:], eos_id), bounds + np.arange(len(bounds))

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        token_arrays = [self._ids(text) for text in texts.to_pylist()]
        return np.concatenate(token_arrays), arrays.lengths_to_bounds(
            np.array([len(ids) for ids in token_arrays])
        )

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_bounds = arrays.from_binary(texts, np.uint8)
        word_bounds = _find_word_boundaries(data, text_bounds)
        words = arrays.to_binary(data, word_bounds).dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
        codes = words.indices.to_numpy()
        starts, lengths = (
            values.take(codes)
            for values in self._memory.spans(distinct_words, self._tokenize)
        )
        ids = self._memory.ids.take(arrays.concat_ranges(starts, lengths))
        return (
            ids,
            arrays.lengths_to_bounds(lengths)[
                np.searchsorted(word_bounds, text_bounds)
            ],
        )

    def _tokenize(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        separator = _SEPARATOR.encode()
        batches = itertools.batched(words, _WORDS_PER_CALL)
        ids = np.concatenate(
            [self._ids(separator.join([*batch, b""]).decode()) for batch in batches]
        )
        separator_indices = np.flatnonzero(
            ids == self._tokenizer.token_to_id(_SEPARATOR)
        )
        return np.delete(ids, separator_indices), np.append(
            0, separator_indices - np.arange(len(words))
        )

    def _ids(self, text: str) -> np.ndarray:
        [encoded] = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoded.ids, TOKEN_ID_DTYPE)


class _TokenCache:
    """Direct-mapped cache of recent words' token ``ids`` that grows up to a fixed size.

    Half of a word's 128-bit hash selects its slot, and the other half is the tag checked on lookup.
    """

    def __init__(self):
        self._forget()

    def spans(
        self, words: np.ndarray, tokenize: Callable
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's start and length in ``ids``, tokenizing and caching any misses."""
        if len(self.ids) > _REMEMBERED_IDS:
            self._forget()
        while len(self._slots) < min(len(self.ids) + 4 * len(words), _MEMORY_SLOTS):
            # After doubling, a word can map to either half, so keep the entries in both.
            old_size = len(self._slots)
            self._slots.resize(2 * old_size, refcheck=False)
            self._slots[old_size:] = self._slots[:old_size]
        digests = b"".join(map(xxhash.xxh3_128_digest, words))
        slot_indices, hashes = np.frombuffer(digests, np.int64).reshape(-1, 2).T
        slot_indices = slot_indices & (len(self._slots) - 1)

        entries = self._slots.take(slot_indices)
        if len(misses := np.flatnonzero(entries["hash"] != hashes)):
            (ids, bounds), offset = tokenize(words[misses]), len(self.ids)
            entries[misses] = np.rec.fromarrays(
                [hashes[misses], offset + bounds[:-1], np.diff(bounds)]
            )
            self._slots[slot_indices[misses]] = entries[misses]
            self.ids.resize(offset + len(ids), refcheck=False)
            self.ids[offset:] = ids
        return entries["start"].copy(), entries["length"].copy()

    def _forget(self) -> None:
        self.ids = np.empty(0, TOKEN_ID_DTYPE)
        self._slots = np.zeros(1, [("hash", "i8"), ("start", "i4"), ("length", "i4")])


def broadcast_encoder(spark: SparkSession, path: str) -> Callable[[], Encoder]:
    """Broadcast a tokenizer file and return a function that gets the current worker's encoder.

    Python workers retain broadcast values between tasks, so the token cache is reused too.
    """
    broadcast_state = spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )

    def get_encoder() -> Encoder:
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = Encoder(
                broadcast_state.value["definition"]
            )
        return broadcast_state.value["encoder"]

    return get_encoder


def _load_tokenizer(definition: str) -> Tokenizer:
    # Spark runs one task per core, so the tokenizer needs no threads of its own.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _find_word_boundaries(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which to split UTF-8 data into words.

    Splits at text bounds, where whitespace starts, and between an ASCII letter and a period or
    comma.
    """
    is_visible = (data > 0x20) & (data < 0x7F)
    # These lead bytes cover U+00C0 to U+07FF, a range that contains no whitespace.
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_space = (data == ord(" ")) | (data == ord("\n"))
    is_punctuation = (data == ord(".")) | (data == ord(","))

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        is_visible[:-1] & is_space[1:] | is_letter[:-1] & is_punctuation[1:]
    )
    is_boundary[text_bounds] = True
    return np.flatnonzero(is_boundary)
