"""Binary codes for vectors, and an index that finds every code within a Hamming radius.

Codes come from iterative quantization (Gong and Lazebnik, 2011), which learns a rotation that
minimizes quantization error. The index uses multi-index hashing (Norouzi, Punjani and Fleet, 2012).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from coverbook.llm.arrays import RaggedArray

_ROTATION_STEPS = 20
_PROBE_ROWS = 200


@dataclass(frozen=True)
class Quantizer:
    """Encodes a vector as the sign bits of its learned projections.

    ``margin`` is the extra Hamming radius, beyond the k-th nearest code, that a search needs to
    retrieve nearly all of the k nearest vectors.
    """

    centre: np.ndarray
    projection: np.ndarray
    margin: int = 0

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each vector as a row of 64-bit words."""
        return np.packbits((vectors - self.centre) @ self.projection > 0, axis=1).view(
            np.uint64
        )


def hamming_distances(codes: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Count the bits in which each code differs from the query code."""
    return sum(np.bitwise_count(words).astype(np.int64) for words in (codes ^ query).T)


def euclidean_distances(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Compute L2 distances from elementwise differences, so identical vectors tie exactly."""
    return np.sqrt(np.square(vectors - query).sum(axis=1))


def _learn_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    rotation, _ = np.linalg.qr(rng.standard_normal((points.shape[1],) * 2))
    for _ in range(_ROTATION_STEPS):
        u, _, vh = np.linalg.svd(points.T @ np.sign(points @ rotation))
        rotation = u @ vh
    return rotation


def fit_quantizer(
    sample: np.ndarray, n_bits: int, k: int, target_recall: float, seed: int
) -> Quantizer:
    """Fit an ``n_bits`` quantizer and calibrate its margin to ``target_recall`` on the sample."""
    rng = np.random.default_rng(seed)
    centre = np.median(sample, axis=0)
    centred = sample - centre
    components = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -n_bits:]
    points = centred @ components
    rotations = [
        _learn_rotation(points, rng) for _ in range(0, n_bits, points.shape[1])
    ]
    projection = (components @ np.hstack(rotations))[:, :n_bits]

    codes = Quantizer(centre, projection).codes(sample)
    required_margins = []
    for vector, code in zip(sample[:_PROBE_ROWS], codes):
        neighbours = np.argsort(euclidean_distances(sample, vector))[: k + 1]
        distances = hamming_distances(codes, code)
        required_margins.append(
            distances[neighbours] - np.sort(distances)[len(neighbours) - 1]
        )
    margin = np.quantile(required_margins, target_recall, method="higher")
    return Quantizer(centre, projection, max(int(margin), 0))


def _group_positions_by_key(keys: np.ndarray, min_groups: int) -> RaggedArray:
    """Return the positions at which each key occurs, one row per key."""
    return RaggedArray.from_lengths(
        np.argsort(keys), np.bincount(keys, minlength=min_groups)
    )


class MultiIndex:
    """Index with one hash table per code substring (one byte, or two for large indexes).

    With ``m`` substrings, a code within ``m * r + a`` bits of a query is within ``r`` bits in one
    of the first ``a + 1`` substrings or within ``r - 1`` in one of the rest. Increasing the radius
    by one therefore only requires probing the buckets at the next Hamming distance in one table.
    """

    def __init__(self, codes: np.ndarray):
        self._codes = codes
        self._key_type = np.uint16 if len(codes) >= 2**15 else np.uint8
        keys = np.arange(np.iinfo(self._key_type).max + 1)
        substrings = codes.view(self._key_type)
        self._first_bucket = np.arange(substrings.shape[1]) * len(keys)
        buckets = substrings + self._first_bucket
        entries = _group_positions_by_key(
            buckets.ravel(), substrings.shape[1] * len(keys)
        )
        self._buckets = RaggedArray(
            entries.values // substrings.shape[1], entries.offsets
        )
        self._rings = _group_positions_by_key(np.bitwise_count(keys), 0)

    def _probe(
        self, query: np.ndarray, probe_distance: int, n_tables: int
    ) -> np.ndarray:
        """Return rows at exactly ``probe_distance`` bits in any of the first ``n_tables`` tables."""
        keys = query.view(self._key_type)[:n_tables, None] ^ self._rings[probe_distance]
        return self._buckets.take(
            (keys + self._first_bucket[:n_tables, None]).ravel()
        ).values

    def within(self, query: np.ndarray, radius: int) -> np.ndarray:
        """Return the indices of all rows within Hamming distance ``radius`` of the query."""
        is_candidate = np.zeros(len(self._codes), bool)
        remaining_steps = range(
            min(radius, 64 * len(query)) + 1, 0, -len(self._first_bucket)
        )
        for probe_distance, n_tables in enumerate(remaining_steps):
            is_candidate[self._probe(query, probe_distance, n_tables)] = True
        rows = np.flatnonzero(is_candidate)
        return rows[hamming_distances(self._codes[rows], query) <= radius]

    def nearest_distances(
        self, query: np.ndarray, k: int, mask: np.ndarray
    ) -> np.ndarray:
        """Return the ``k`` smallest distances to rows in ``mask``, probing until they are exact."""
        n_tables = len(self._first_bucket)
        unvisited = mask.copy()
        k = min(k, np.count_nonzero(mask))
        distances = np.zeros(0, np.int64)
        for probe_distance in range(len(self._rings)):
            is_candidate = np.zeros(len(self._codes), bool)
            is_candidate[self._probe(query, probe_distance, n_tables)] = True
            rows = np.flatnonzero(is_candidate & unvisited)
            unvisited[rows] = False
            distances = np.sort(
                np.append(distances, hamming_distances(self._codes[rows], query))
            )[:k]
            if np.count_nonzero(distances < n_tables * (probe_distance + 1)) == k:
                break
        return distances
