"""Build and sample from a text's segmentation lattice under a SentencePiece vocabulary.

Forward filtering sums the weights of all segmentations ending at each byte. Backward sampling then
picks pieces from last to first, each in proportion to the total weight of the paths ending with it.
This yields an exact sample from the full distribution (Kudo, "Subword Regularization", 2018).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from math import exp, log1p

import numpy as np
import pyarrow as pa

from coverbook.llm.arrays import RaggedArray, lengths_to_offsets, mix64

_NO_PIECE = -1
_BYTES_AT_ONCE = 5 * 2**18

# Short runs are vectorized together, one byte per step. Longer runs are processed alone in windows.
_SHORT_RUN = 1024
_WINDOW_BYTES = 2**15
_MAX_CHAR_BYTES = 4


class PieceVocabulary:
    """A vocabulary of byte-string pieces, with trie lookup and byte fallback."""

    def __init__(
        self,
        pieces: Sequence[bytes],
        log_probabilities: np.ndarray,
        byte_ids: Mapping[int, int],
        leading_space: bool,
    ):
        self.spellings = RaggedArray.from_binary(pa.array(pieces, pa.binary()))
        self.log_probabilities = log_probabilities
        self.leading_space = leading_space
        self.longest_piece = max(map(len, pieces))
        self._byte_ids = np.array([byte_ids[byte] for byte in range(256)], np.int32)

        fallback_ids = set(byte_ids.values())
        piece_to_id = {
            piece: i
            for i, piece in enumerate(pieces)
            if piece and i not in fallback_ids
        }
        prefixes = {
            piece[:end] for piece in piece_to_id for end in range(len(piece) + 1)
        }
        # Breadth-first order keeps the branch keys sorted, with branch i leading to node i + 1.
        nodes = {node: i for i, node in enumerate(sorted(sorted(prefixes), key=len))}
        self._branches = np.array(
            [nodes[node[:-1]] * 256 + node[-1] for node in nodes if node]
        )
        self._piece_at = np.array(
            [piece_to_id.get(node, _NO_PIECE) for node in nodes], np.int32
        )
        self._bridged = np.zeros(2**16, bool)
        self._bridged[
            [int.from_bytes(node[-2:]) for node in nodes if len(node) > 1]
        ] = True

    def independent_runs(self, texts: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
        """Split texts into independent runs at character boundaries that no piece can span."""
        data = texts.values
        is_char_start = data & 0xC0 != 0x80
        is_boundary = (
            is_char_start
            & ~self._bridged[np.roll(data, 1).astype(np.uint16) << 8 | data]
        )
        return texts.cut(is_boundary)

    def edges(self, runs: RaggedArray) -> np.ndarray:
        """Return lattice edges: ``[k, i]`` is the id of the ``k + 1``-byte piece ending at ``i``."""
        data = runs.values
        run_ends = np.repeat(runs.offsets[1:], runs.lengths)
        pos = np.arange(len(data))
        node = np.zeros(len(data), np.int64)
        edges_by_length = []
        while len(pos):
            branch = node * 256 + data[pos]
            node = np.searchsorted(self._branches, branch, "right")
            found = self._branches[node - 1] == branch
            pos, node = pos[found], node[found]
            edges_by_length.append(np.full(len(data), _NO_PIECE, np.int32))
            edges_by_length[-1][pos] = self._piece_at[node]
            active = pos + 1 < run_ends[pos]
            pos, node = pos[active] + 1, node[active]
        edges = np.stack(edges_by_length)

        characters, _ = runs.cut(data & 0xC0 != 0x80)
        char_lengths = characters.lengths
        char_piece_ids = edges[
            np.minimum(char_lengths, len(edges)) - 1, characters.offsets[1:] - 1
        ]
        needs_fallback = np.repeat(
            (char_piece_ids == _NO_PIECE) | (char_lengths > len(edges)), char_lengths
        )
        edges[0, needs_fallback] = self._byte_ids[data[needs_fallback]]
        return edges

    def edges_in_window(self, run: np.ndarray, start: int, end: int) -> np.ndarray:
        """Return a run's edges that end in ``[start, end)``, including those that begin earlier."""
        context_start = max(start - self.longest_piece - _MAX_CHAR_BYTES, 0)
        context = RaggedArray.from_matrix(
            run[None, context_start : end + _MAX_CHAR_BYTES]
        )
        return self.edges(context)[:, start - context_start : end - context_start]

    def decode(self, ids: RaggedArray) -> RaggedArray:
        """Decode each row of piece ids to bytes. Control pieces produce no output."""
        piece_bytes = RaggedArray.from_binary(
            self.spellings.to_binary().take(ids.values)
        )
        texts = RaggedArray(piece_bytes.values, piece_bytes.offsets[ids.offsets])
        if not self.leading_space:
            return texts
        nonempty_starts = texts.starts[texts.lengths > 0]
        leading_space_pos = nonempty_starts[texts.values[nonempty_starts] == ord(" ")]
        offsets = texts.offsets - np.searchsorted(leading_space_pos, texts.offsets)
        return RaggedArray(np.delete(texts.values, leading_space_pos), offsets)


def _filter_forward(
    runs: RaggedArray, edges: np.ndarray, log_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each run's log total weight and, for each byte, the CDF of the last piece's length."""
    log_totals = np.zeros(len(runs.values))
    cdf = np.ones((len(edges), len(runs.values)), np.float32)
    pos, ends, step = runs.starts, runs.offsets[1:], 0
    while len(pos):
        lengths = np.arange(1, min(step + 1, len(edges)) + 1)[:, None]
        prefix_scores = np.where(lengths > step, 0, log_totals[pos - lengths])
        path_scores = (
            prefix_scores + log_weights[edges[: len(lengths)].take(pos, axis=1)]
        )
        # No edge ends inside a character that has its own piece; clip to keep those totals finite.
        max_score = path_scores.max(axis=0).clip(-1e300)
        cum_weights = np.exp(path_scores - max_score).cumsum(axis=0)
        total = cum_weights[-1].clip(1)
        log_totals[pos] = max_score + np.log(total)
        cdf[: len(lengths), pos] = cum_weights / total
        active = pos + 1 < ends
        pos = pos[active] + 1
        ends = ends[active]
        step = step + 1
    return log_totals[runs.offsets[1:] - 1], cdf


def _sample_lengths(
    cdf: np.ndarray, pos: np.ndarray, uniforms: np.ndarray
) -> np.ndarray:
    lengths = np.ones(len(pos), np.int64)
    active_idx = np.arange(len(pos))
    for threshold in cdf:
        active_idx = active_idx[threshold[pos[active_idx]] <= uniforms[active_idx]]
        lengths[active_idx] += 1
    return lengths


def _uniform_from_counters(counters: np.ndarray) -> np.ndarray:
    return (mix64(counters) >> np.uint64(40)).astype(np.float32) / 2**24


def _sample_short_runs(
    vocabulary: PieceVocabulary,
    runs: RaggedArray,
    counters: np.ndarray,
    log_weights: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sampled piece id ending at each byte, if any, and each run's log total weight."""
    unique_runs, inverse = runs.distinct()
    edges = vocabulary.edges(unique_runs)
    log_totals, cdf = _filter_forward(unique_runs, edges, log_weights)

    lattice_shift = unique_runs.starts[inverse] - runs.starts
    counter_shift = counters - runs.starts
    sampled_ids = np.full(len(runs.values), _NO_PIECE, np.int32)
    run_idx = np.arange(len(runs))
    pos = runs.offsets[1:] - 1
    while len(run_idx):
        lattice_pos = pos + lattice_shift[run_idx]
        lengths = _sample_lengths(
            cdf, lattice_pos, _uniform_from_counters(pos + counter_shift[run_idx])
        )
        sampled_ids[pos] = edges[lengths - 1, lattice_pos]
        active = pos - lengths >= runs.starts[run_idx]
        run_idx = run_idx[active]
        pos = (pos - lengths)[active]
    return sampled_ids, log_totals[inverse]


def _filter_long_run(
    vocabulary: PieceVocabulary, run: np.ndarray, log_weights: np.ndarray
) -> np.ndarray:
    """Return the log total weight of each prefix of a run, from the empty prefix to the full run."""
    log_totals = np.full(len(run) + 1, -1e300)
    log_totals[0] = 0
    totals_view = memoryview(log_totals)
    for start in range(0, len(run), _WINDOW_BYTES):
        edges = vocabulary.edges_in_window(run, start, start + _WINDOW_BYTES)
        pos, length_idx = np.nonzero(edges.T != _NO_PIECE)
        ends = start + pos + 1
        weights = log_weights[edges[length_idx, pos]]
        for begin, end, weight in zip(
            (ends - length_idx - 1).tolist(), ends.tolist(), weights.tolist()
        ):
            acc = totals_view[end]
            path_score = totals_view[begin] + weight
            totals_view[end] = max(acc, path_score) + log1p(exp(-abs(acc - path_score)))
    return log_totals


def _sample_long_run(
    vocabulary: PieceVocabulary, run: np.ndarray, counter: int, log_weights: np.ndarray
) -> tuple[np.ndarray, float]:
    """Sample like :func:`_sample_short_runs`, keeping only one window's edges in memory."""
    log_totals = _filter_long_run(vocabulary, run, log_weights)
    sampled_ids = np.full(len(run), _NO_PIECE, np.int32)
    end = len(run)
    while end > 0:
        start = max(end - _WINDOW_BYTES, 0)
        edges = vocabulary.edges_in_window(run, start, end)
        pos = np.arange(start, end)
        prefix_scores = log_totals.take(
            pos - np.arange(len(edges))[:, None], mode="clip"
        )
        path_scores = prefix_scores + log_weights[edges]
        cum_weights = np.exp(path_scores - path_scores.max(axis=0).clip(-1e300)).cumsum(
            axis=0
        )
        cdf = (cum_weights / cum_weights[-1].clip(1)).astype(np.float32)
        lengths = _sample_lengths(
            cdf, pos - start, _uniform_from_counters(pos + counter)
        ).tolist()
        while end > start:
            length = lengths[end - 1 - start]
            sampled_ids[end - 1] = edges[length - 1, end - 1 - start]
            end -= length
    return sampled_ids, log_totals[-1]


def _sample_runs(
    vocabulary: PieceVocabulary,
    runs: RaggedArray,
    counters: np.ndarray,
    log_weights: np.ndarray,
) -> tuple[RaggedArray, np.ndarray]:
    """Return each run's sampled piece ids and log total weight.

    ``counters`` holds the RNG counter for the first byte of each run.
    """
    sampled_ids = RaggedArray(np.empty(len(runs.values), np.int32), runs.offsets)
    log_totals = np.empty(len(runs))
    is_short = runs.lengths <= _SHORT_RUN
    if is_short.any():
        in_short_run = np.repeat(is_short, runs.lengths)
        short_runs = RaggedArray.from_lengths(
            runs.values[in_short_run], runs.lengths[is_short]
        )
        result = _sample_short_runs(
            vocabulary, short_runs, counters[is_short], log_weights
        )
        sampled_ids.values[in_short_run], log_totals[is_short] = result
    for run_idx in np.flatnonzero(~is_short):
        result = _sample_long_run(
            vocabulary, runs[run_idx], counters[run_idx], log_weights
        )
        sampled_ids[run_idx][:], log_totals[run_idx] = result
    return sampled_ids.where(sampled_ids.values != _NO_PIECE), log_totals


def sample_segmentations(
    vocabulary: PieceVocabulary, texts: RaggedArray, seeds: np.ndarray, alpha: float
) -> tuple[RaggedArray, np.ndarray]:
    """Sample a segmentation of each text with probability proportional to ``likelihood ** alpha``.

    Returns the piece ids and log probability of each sample. Identical runs share a forward pass.
    Random numbers are hashes of a text's seed and a byte position, so each sample is independent of
    the other texts. The lattice is built for about 1 MB at a time, regardless of text length.
    """
    if not len(texts.values):
        return RaggedArray(np.zeros(0, np.int32), texts.offsets), np.zeros(len(texts))
    if vocabulary.leading_space:
        nonempty = texts.lengths > 0
        prefixed = np.insert(texts.values, texts.starts[nonempty], ord(" "))
        texts = RaggedArray(prefixed, texts.offsets + lengths_to_offsets(nonempty))
    runs, run_offsets = vocabulary.independent_runs(texts)
    log_weights = np.append(alpha * vocabulary.log_probabilities, -np.inf)

    id_chunks = []
    piece_counts = np.zeros(len(texts), np.int64)
    log_probability = np.zeros(len(texts))
    for run_slice, chunk in runs.portions(_BYTES_AT_ONCE):
        chunk_offsets = (
            run_offsets.clip(run_slice.start, run_slice.stop) - run_slice.start
        )
        text_idx = np.repeat(np.arange(len(texts)), np.diff(chunk_offsets))
        counters = runs.starts[run_slice] + (seeds - texts.starts)[text_idx]
        ids_by_run, log_totals = _sample_runs(vocabulary, chunk, counters, log_weights)
        ids = RaggedArray(ids_by_run.values, ids_by_run.offsets[chunk_offsets])
        id_chunks.append(ids.values)
        piece_counts += ids.lengths
        log_probability += np.bincount(
            ids.owners(), log_weights[ids.values], len(texts)
        )
        log_probability -= np.bincount(text_idx, log_totals, len(texts))
    return RaggedArray.from_lengths(
        np.concatenate(id_chunks), piece_counts
    ), np.minimum(log_probability, 0)
