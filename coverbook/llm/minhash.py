"""Shingle sets and MinHash keys for tensored LSH banding.

Standard banding computes new minhashes for every hash table. Tensoring (Christiani, "Fast
Locality-Sensitive Hashing Frameworks", 2019) builds two small collections of half keys and uses
each (left, right) pair as a table's key, so ``2 * m`` half keys yield ``m * m`` tables.
"""

from __future__ import annotations

import math
from itertools import accumulate

import numpy as np

from coverbook.llm.arrays import RaggedArray, mix64
from coverbook.llm.words import hash_ngrams, split_words

MINHASHES_PER_HALF = 3
PARITY_WORDS = 16


def halves_per_side(similarity: float, miss_rate: float) -> int:
    """Return the number of half keys per side needed to bound the false negative rate.

    Sets with the given Jaccard similarity collide in no table with probability at most ``miss_rate``.
    """
    mismatch_prob = 1 - similarity**MINHASHES_PER_HALF
    return math.ceil(math.log(miss_rate / 2, mismatch_prob)) if mismatch_prob else 1


def least_shared_halves(similarity: float, keys_per_side: int, miss_rate: float) -> int:
    """Return the minimum number of matching half keys to require of a candidate pair.

    Sets with the given Jaccard similarity fall below it with probability at most ``miss_rate``.
    """
    match_prob = similarity**MINHASHES_PER_HALF
    num_keys = 2 * keys_per_side
    pmf = (
        math.comb(num_keys, n) * match_prob**n * (1 - match_prob) ** (num_keys - n)
        for n in range(num_keys + 1)
    )
    return next(n for n, cdf in enumerate(accumulate(pmf)) if cdf > miss_rate)


def shingle_sets(texts: RaggedArray, shingle_size: int) -> RaggedArray:
    """Return each text's distinct word shingles as sorted 64-bit hashes."""
    shingles = hash_ngrams(split_words(texts).hashes(), shingle_size)
    for row in shingles:
        row.sort()
    differs_from_prev = shingles.values != np.roll(shingles.values, 1)
    return shingles.where(differs_from_prev | (shingles.places() == 0))


def half_keys(sets: RaggedArray, keys_per_side: int) -> np.ndarray:
    """Return each set's left half keys (even values), then its right half keys (odd values)."""
    nonempty = sets.lengths > 0
    shingles = sets.values.astype(np.uint32)
    multipliers = (
        mix64(np.arange(2 * keys_per_side * MINHASHES_PER_HALF)).astype(np.uint32) | 1
    )
    keys = np.zeros((len(sets), 2 * keys_per_side), np.uint64)
    for key_idx, key_multipliers in enumerate(
        multipliers.reshape(-1, MINHASHES_PER_HALF)
    ):
        key = mix64(np.full(np.count_nonzero(nonempty), key_idx))
        for multiplier in key_multipliers:
            key = mix64(
                key + np.minimum.reduceat(shingles * multiplier, sets.starts[nonempty])
            )
        keys[nonempty, key_idx] = key << np.uint64(1) | np.uint64(
            key_idx >= keys_per_side
        )
    return keys.view(np.int64)


def parity_bits(sets: RaggedArray) -> np.ndarray:
    """Build a parity bitmap for each set by toggling one bit per shingle.

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric
    difference.
    """
    num_bits = 64 * PARITY_WORDS
    bit_idx = sets.owners() * num_bits + (sets.values % np.uint64(num_bits)).astype(
        np.int64
    )
    flip_counts = np.bincount(bit_idx, minlength=len(sets) * num_bits)
    return np.packbits(flip_counts & 1).view(np.int64).reshape(len(sets), PARITY_WORDS)


def intersection_sizes(left: RaggedArray, right: RaggedArray) -> np.ndarray:
    """Count the shingles that each pair of sets shares."""
    sizes = (
        len(np.intersect1d(*pair, assume_unique=True)) for pair in zip(left, right)
    )
    return np.fromiter(sizes, np.int64, len(left))
