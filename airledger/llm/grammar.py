"""Re-Pair grammar compression of one shard of token ids (Larsson and Moffat, 2000)."""

import struct
from dataclasses import dataclass

import numpy as np

from airledger.llm import arrays
from airledger.llm.tokens import TOKEN_ID_DTYPE

# Storing a rule costs two symbols and a length, so it takes four uses to save space.
MIN_PAIR_COUNT = 4
# Stop after the first pass that shortens the sequence by less than this fraction.
MIN_GAIN = 0.01

# Header of a bit-packed array: value count and bit width.
_HEADER_FORMAT = "<QB"


@dataclass(frozen=True)
class Grammar:
    """A compressed ``sequence`` of symbols that expands to the original token ids.

    Symbols below ``terminals`` are token ids. Nonterminal ``terminals + r`` expands to the two
    symbols in ``rules[r]``, and recursively to ``lengths[r]`` token ids.
    """

    terminals: int
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    def decode(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decode the token ids in ``[start, stop)``, expanding only symbols overlapping that range."""
        symbol_lengths = np.concatenate(
            [np.ones(self.terminals, np.int64), self.lengths]
        )
        bounds = arrays.lengths_to_bounds(symbol_lengths.take(self.sequence))
        start, stop = np.clip(
            [start, bounds[-1] if stop is None else stop], 0, bounds[-1]
        )
        if start >= stop:
            return np.empty(0, TOKEN_ID_DTYPE)
        first = np.searchsorted(bounds, start, "right") - 1
        last = np.searchsorted(bounds, stop)
        symbols = self.sequence[first:last]

        # Expand each distinct symbol once, then copy the expansion to every occurrence.
        is_used = np.bincount(symbols, minlength=len(symbol_lengths)) > 0
        offsets = arrays.lengths_to_bounds(symbol_lengths * is_used)
        expansions = np.empty(offsets[-1], TOKEN_ID_DTYPE)
        pending = np.flatnonzero(is_used)
        positions = offsets[:-1][is_used]
        while len(pending):
            is_terminal = pending < self.terminals
            expansions[positions[is_terminal]] = pending[is_terminal]
            (left, right), positions = (
                self.rules[pending[~is_terminal] - self.terminals].T,
                positions[~is_terminal],
            )
            pending = np.concatenate([left, right])
            positions = np.concatenate([positions, positions + symbol_lengths[left]])
        token_ids = expansions.take(
            arrays.concat_ranges(offsets.take(symbols), symbol_lengths.take(symbols))
        )
        return token_ids[start - bounds[first] : stop - bounds[first]]

    def to_fields(self) -> dict:
        """Serialize the grammar, bit-packing each array at its minimum width."""
        fields = {
            "rules": self.rules.ravel(),
            "lengths": self.lengths,
            "sequence": self.sequence,
        }
        return {"terminals": self.terminals} | {
            name: _pack(values) for name, values in fields.items()
        }

    @staticmethod
    def from_fields(fields: dict) -> "Grammar":
        """Deserialize a grammar from the output of ``to_fields``."""
        rules = _unpack(fields["rules"]).reshape(-1, 2)
        lengths = _unpack(fields["lengths"])
        return Grammar(fields["terminals"], rules, lengths, _unpack(fields["sequence"]))


def compress(token_ids: np.ndarray) -> Grammar:
    """Build a grammar by repeatedly replacing frequent adjacent pairs with new symbols.

    Each pass replaces many distinct pairs at once, skipping occurrences that overlap a more
    frequent pair. This takes a few passes over the shard instead of one pass per rule.
    """
    sequence = token_ids.astype(np.uint32)
    num_terminals = int(sequence.max(initial=0)) + 1
    rules = np.empty((0, 2), np.uint32)
    lengths = np.ones(num_terminals, np.uint32)
    while len(sequence) > MIN_PAIR_COUNT:
        pairs, ranks = _find_frequent_pairs(sequence, len(lengths))
        positions = _find_replaceable_pairs(ranks)
        pair_indices = ranks[positions] - 1
        is_frequent = np.bincount(pair_indices, minlength=len(pairs)) >= MIN_PAIR_COUNT
        selected = np.flatnonzero(is_frequent[pair_indices])
        positions = positions[selected]
        pair_indices = pair_indices[selected]
        new_rules = pairs[is_frequent]

        sequence[positions] = (len(lengths) + np.cumsum(is_frequent) - 1)[pair_indices]
        keep_mask = np.ones(len(sequence), bool)
        keep_mask[positions + 1] = False
        sequence = sequence.compress(keep_mask)
        rules = np.concatenate([rules, new_rules])
        lengths = np.concatenate(
            [lengths, lengths[new_rules[:, 0]] + lengths[new_rules[:, 1]]]
        )
        if len(positions) < MIN_GAIN * len(sequence):
            break
    return Grammar(num_terminals, rules, lengths[num_terminals:], sequence)


def _find_frequent_pairs(
    sequence: np.ndarray, num_symbols: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return frequent pairs by ascending count, and each position's 1-based pair rank (0 if rare)."""
    keys = np.multiply(sequence[:-1], num_symbols, dtype=np.int64)
    keys += sequence[1:]
    positions = _sort_with_indices(keys, num_symbols**2)
    # In sorted order, a pair is frequent if the key MIN_PAIR_COUNT - 1 positions later is equal.
    is_frequent = np.concatenate(
        [[False], keys[MIN_PAIR_COUNT - 1 :] == keys[: 1 - MIN_PAIR_COUNT], [False]]
    )
    starts, ends = np.flatnonzero(is_frequent[1:] != is_frequent[:-1]).reshape(-1, 2).T
    counts = ends - starts + MIN_PAIR_COUNT - 1
    # Break frequency ties by hash, so that replacements occur throughout a repeated passage.
    tiebreaker = arrays.combine_hashes(starts.astype(np.uint64), 1) >> np.uint64(32)
    order = np.argsort(counts << 32 | tiebreaker.astype(np.int64))

    deltas = np.zeros(len(keys) + 1, np.int32)
    pair_ranks = np.arange(1, len(order) + 1, dtype=np.int32)
    deltas[starts[order]] = pair_ranks
    deltas[(starts + counts)[order]] -= pair_ranks
    position_ranks = np.empty(len(keys), np.int32)
    position_ranks[positions] = np.cumsum(deltas[:-1], dtype=np.int32)
    return sequence[positions[starts[order], None] + [0, 1]], position_ranks


def _sort_with_indices(keys: np.ndarray, upper_bound: int) -> np.ndarray:
    """Sort ``keys`` (all below ``upper_bound``) in place and return their original indices."""
    index_bits = len(keys).bit_length()
    if upper_bound.bit_length() + index_bits > 63:
        indices = np.argsort(keys, kind="stable")
        keys[:] = keys[indices]
        return indices
    # Pack the indices into the low bits, since sort is several times faster than argsort.
    indices = np.arange(len(keys))
    keys <<= index_bits
    keys |= indices
    keys.sort()
    np.bitwise_and(keys, (1 << index_bits) - 1, out=indices)
    keys >>= index_bits
    return indices


def _find_replaceable_pairs(ranks: np.ndarray) -> np.ndarray:
    """Return the positions of frequent pairs that outrank both overlapping pairs."""
    is_replaceable = ranks > 0
    is_replaceable[1:] &= ranks[1:] >= ranks[:-1]
    is_replaceable[:-1] &= ranks[:-1] >= ranks[1:]
    # In a run of one symbol the pair overlaps itself, so skip every second position.
    overlaps = np.flatnonzero(is_replaceable[:-1] & is_replaceable[1:]) + 1
    run_starts = np.maximum.accumulate(
        np.where(np.diff(overlaps, prepend=-1) > 1, overlaps, 0)
    )
    is_replaceable[overlaps[(overlaps - run_starts) % 2 == 0]] = False
    return np.flatnonzero(is_replaceable)


def _pack(values: np.ndarray) -> bytes:
    """Pack values as byte planes, least significant first, then one plane per remaining bit."""
    bit_width = int(values.max(initial=1)).bit_length()
    byte_planes = [
        (values >> shift).astype(np.uint8) for shift in range(0, bit_width - 7, 8)
    ]
    bit_planes = [
        np.packbits(values & (1 << bit) > 0)
        for bit in range(8 * len(byte_planes), bit_width)
    ]
    return (
        struct.pack(_HEADER_FORMAT, len(values), bit_width)
        + np.concatenate([*byte_planes, *bit_planes]).tobytes()
    )


def _unpack(data: bytes) -> np.ndarray:
    count, bit_width = struct.unpack_from(_HEADER_FORMAT, data)
    packed = np.frombuffer(data, np.uint8)[struct.calcsize(_HEADER_FORMAT) :]
    byte_planes, bit_planes = np.split(packed, [bit_width // 8 * count])
    values = np.zeros(count, np.uint32)
    for plane in bit_planes.reshape(bit_width % 8, -(-count // 8))[::-1]:
        values = values << 1 | np.unpackbits(plane, count=count)
    for plane in byte_planes.reshape(bit_width // 8, count)[::-1]:
        values = values << 8 | plane
    return values
