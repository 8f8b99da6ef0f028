"""Exact next-byte counts for each context, and the bit predictions derived from them.

A key is a 56-bit context hash followed by the next byte. Sorting therefore groups keys by context,
and within a context by the bit prefix of that byte.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np

from coverbook.llm.arrays import lengths_to_offsets

STEPS_PER_LOGIT = 12

_PRIOR = 0.04
_BYTE_MASK = np.uint64(255)
_HASH_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_KEYS_PER_BATCH = 2**14
_MAX_FRONT_TABLE_BITS = 19


def hashes_to_keys(hashes: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
    """Convert context hashes to keys in place, replacing each low byte with the next byte."""
    hashes &= ~_BYTE_MASK
    hashes |= next_bytes
    return hashes


def _approx_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort keys by their leading bits, then by their last byte.

    Sorting values with their index packed into the low bits is several times faster than
    ``argsort``. Hashes rarely share their leading bits, so a follow-up stable sort is cheap.
    """
    index_bits = np.uint64(len(keys).bit_length())
    packed = keys >> index_bits & ~_BYTE_MASK
    packed |= keys & _BYTE_MASK
    packed <<= index_bits
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    packed &= (1 << index_bits) - 1
    return packed.view(np.int64)


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys in ascending order, along with their original indices."""
    order = _approx_argsort(keys)
    keys = keys.take(order)
    if (keys[1:] >= keys[:-1]).all():
        return keys, order
    exact_order = np.argsort(keys, kind="stable")
    return keys.take(exact_order), order.take(exact_order)


def _run_starts(keys: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.r_[len(keys) > 0, keys[1:] != keys[:-1]])


def unique_keys(keys: np.ndarray) -> np.ndarray:
    """Return the distinct keys in ascending order."""
    keys = np.sort(keys)
    return keys.take(_run_starts(keys))


def _map_key_batches(func: Callable, keys: np.ndarray) -> Iterator:
    return (
        func(keys[start : start + _KEYS_PER_BATCH])
        for start in range(0, len(keys) or 1, _KEYS_PER_BATCH)
    )


class KeyCounts(NamedTuple):
    """Distinct keys in ascending order, with their occurrence counts."""

    keys: np.ndarray
    times: np.ndarray

    @classmethod
    def total(
        cls, partial_counts: Iterable[tuple[np.ndarray, np.ndarray]]
    ) -> KeyCounts:
        """Sum ``(keys, counts)`` pairs by key. Keys may repeat and need not be sorted."""
        empty = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        keys, counts = map(np.concatenate, zip(empty, *partial_counts))
        keys, order = _sort_with_indices(keys)
        run_starts = _run_starts(keys)
        prefix_sums = lengths_to_offsets(counts.take(order))
        return cls(
            keys.take(run_starts),
            np.diff(prefix_sums.take(run_starts), append=prefix_sums[-1]),
        )

    def logits(self, keys: np.ndarray, leave_one_out: bool = False) -> np.ndarray:
        """Return logits for the eight bits of each key's byte, packed into a uint64.

        Each logit is conditioned only on the context and the preceding bits. Unseen contexts return
        zeros. With ``leave_one_out``, every key must be present and its count is reduced by one.
        """
        keys, order = _sort_with_indices(keys)
        run_starts = _run_starts(keys)
        logits = np.empty_like(keys)
        compute_logits = partial(
            self._logits_in_order, lengths_to_offsets(self.times), leave_one_out
        )
        run_logits = np.concatenate(
            list(_map_key_batches(compute_logits, keys.take(run_starts)))
        )
        logits[order] = run_logits.repeat(np.diff(run_starts, append=len(keys)))
        return logits

    def _logits_in_order(
        self, prefix_sums: np.ndarray, leave_one_out: bool, keys: np.ndarray
    ) -> np.ndarray:
        """Compute logits by narrowing each key's range bit by bit, searching only if it splits."""
        logits = np.zeros_like(keys)
        low = np.searchsorted(self.keys, keys & ~_BYTE_MASK)
        high = np.searchsorted(self.keys, keys | _BYTE_MASK, "right")
        seen = np.flatnonzero(
            prefix_sums.take(high) - prefix_sums.take(low) > leave_one_out
        )
        keys = keys.take(seen)
        low = low.take(seen)
        high = high.take(seen)
        quantized_logits = np.zeros((len(keys), 8), np.int8)
        for bit_idx in range(8):
            bit = np.uint64(128 >> bit_idx)
            pivot = keys & ~(bit - 1) | bit
            has_zeros = self.keys.take(low, mode="clip") < pivot
            middle = low + (high - low) * has_zeros
            split = np.flatnonzero(
                has_zeros & (self.keys.take(high - 1, mode="clip") >= pivot)
            )
            middle[split] = np.searchsorted(self.keys, pivot.take(split))
            is_one = keys & bit != 0
            count_below = prefix_sums.take(middle)
            ones = prefix_sums.take(high) - count_below
            zeros = count_below - prefix_sums.take(low)
            if leave_one_out:
                ones, zeros = ones - is_one, zeros - ~is_one
            odds = (ones + _PRIOR) / (zeros + _PRIOR)
            quantized_logits[:, bit_idx] = np.rint(np.log(odds) * STEPS_PER_LOGIT).clip(
                -127, 127
            )
            low = low + (middle - low) * is_one
            high = middle + (high - middle) * is_one
        logits[seen] = quantized_logits.view(np.uint64).ravel()
        return logits


class LogitTable:
    """Lookup table of precomputed logits, indexed by a bijective hash of the key.

    A small direct-mapped cache, the front table, serves most lookups with a single read. On a slot
    collision it keeps the key with the lowest value in ``ranks``; the full index holds every key.
    """

    def __init__(
        self, keys: np.ndarray, logits: np.ndarray, ranks: np.ndarray | None = None
    ):
        (hashes, order), n_bits = _sort_with_indices(keys * _HASH_MULTIPLIER), max(
            len(keys).bit_length(), 1
        )
        self._shift = np.uint64(64 - n_bits)
        bucket_sizes = np.bincount(
            (hashes >> self._shift).view(np.int64), minlength=2**n_bits
        )
        self._firsts = lengths_to_offsets(bucket_sizes).astype(
            np.min_scalar_type(len(keys))
        )
        self._entries = np.empty((len(keys) + 1, 2), np.uint64)
        self._entries[:-1, 0], self._entries[:-1, 1] = hashes, logits.take(order)
        # The last entry is a sentinel that guarantees every search terminates.
        self._entries[-1] = ~np.uint64(0), np.uint64(0)
        self._front = (
            None if ranks is None else self._front_table(n_bits, ranks.take(order))
        )

    def _front_table(self, n_bits: int, ranks: np.ndarray) -> np.ndarray:
        n_bits = min(n_bits, _MAX_FRONT_TABLE_BITS)
        slots = (self._entries[:-1, 0] >> np.uint64(64 - n_bits)).view(np.int64)
        best_per_slot = np.full(2**n_bits, 2**62 + len(self))
        np.minimum.at(best_per_slot, slots, ranks << 32 | np.arange(len(self)))
        return self._entries.take(best_per_slot % 2**32, axis=0)

    def __len__(self) -> int:
        return len(self._entries) - 1

    def _search(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = keys * _HASH_MULTIPLIER
        positions = self._firsts.take((hashes >> self._shift).view(np.int64)).astype(
            np.intp
        )
        pending = np.flatnonzero(self._entries.take(positions, axis=0)[:, 0] < hashes)
        while len(pending):
            positions[pending] = next_positions = positions.take(pending) + 1
            next_hashes = self._entries.take(next_positions, axis=0)[:, 0]
            pending = pending.compress(next_hashes < hashes.take(pending))
        stored_hashes, logits = self._entries.take(positions, axis=0).T
        return logits, (stored_hashes != hashes) | (positions == len(self))

    def _glance(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = keys * _HASH_MULTIPLIER
        shift = np.uint64(65 - len(self._front).bit_length())
        stored_hashes, logits = self._front.take(
            (hashes >> shift).view(np.int64), axis=0
        ).T
        return logits.copy(), (stored_hashes != hashes) | (
            hashes == self._entries[-1, 0]
        )

    def _find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return logits for all keys and the indices of missing keys, whose logits are invalid."""

        def lookup_in_batches(
            lookup: Callable, keys: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            logits, is_missing = map(
                np.concatenate, zip(*_map_key_batches(lookup, keys))
            )
            return logits, np.flatnonzero(is_missing)

        if self._front is None:
            return lookup_in_batches(self._search, keys)
        logits, cache_misses = lookup_in_batches(self._glance, keys)
        logits[cache_misses], missing = lookup_in_batches(
            self._search, keys.take(cache_misses)
        )
        return logits, cache_misses.take(missing)

    def lacking(self, keys: np.ndarray) -> np.ndarray:
        """Return the keys that are missing from this table."""
        return keys.take(self._find(keys)[1])

    def logits(self, keys: np.ndarray, rest: LogitTable | None = None) -> np.ndarray:
        """Look up each key's logits, falling back to ``rest`` and then to zeros."""
        logits, missing = self._find(keys)
        logits[missing] = 0 if rest is None else rest.logits(keys.take(missing))
        return logits
