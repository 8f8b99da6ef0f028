"""Vectorized Smith-Waterman local alignment for batches of word sequence pairs."""

from __future__ import annotations

import numpy as np

from coverbook.llm.arrays import RaggedArray, lengths_to_offsets

MATCH = 2
MISMATCH = -1
GAP = -1

# Each cell packs its score into the high bits and its alignment's start position into the low
# bits, so taking the maximum of two cells propagates the start and no traceback is needed.
_START_BITS = 30


def local_alignments(
    items: RaggedArray, passages: RaggedArray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each item's best alignment score and its ``[start, end)`` word span in its passage.

    Passages must be non-empty. Ties are broken by earliest end, then by shortest alignment. All
    passages are concatenated into one row of the dynamic programming matrix, which is filled one
    item word at a time; gaps along the row are computed with a running maximum.
    """
    longest_first = np.argsort(-items.lengths, kind="stable")
    items = items.take(longest_first)
    passages = passages.take(longest_first)
    pair_ids = passages.owners()
    positions = passages.places()
    # The penalty for crossing a passage boundary exceeds any possible alignment score.
    boundary_penalties = lengths_to_offsets(MATCH * items.lengths + 1)[pair_ids]
    gap_costs = (boundary_penalties - GAP * np.arange(len(positions))) << _START_BITS

    row = positions + 1
    best = np.zeros(len(positions), np.int64)
    for word_idx in range(items.lengths.max(initial=0)):
        active = slice(passages.offsets[np.count_nonzero(items.lengths > word_idx)])
        is_match = (
            passages.values[active]
            == items.values[items.starts[pair_ids[active]] + word_idx]
        )
        diagonal = np.where(positions[active] > 0, np.roll(row[active], 1), 0)
        diagonal += np.where(is_match, MATCH, MISMATCH) << _START_BITS
        row = np.maximum(
            np.maximum(diagonal, row[active] + (GAP << _START_BITS)),
            positions[active] + 1,
        )
        row = np.maximum.accumulate(row + gap_costs[active]) - gap_costs[active]
        np.maximum(best[active], row, out=best[active])

    scores = np.maximum.reduceat(best >> _START_BITS, passages.starts)
    best_indices = np.flatnonzero(best >> _START_BITS == scores[pair_ids])
    end_indices = best_indices[np.searchsorted(best_indices, passages.starts)]
    inverse_order = np.argsort(longest_first)
    return (
        scores[inverse_order],
        (best[end_indices] % 2**_START_BITS)[inverse_order],
        (positions[end_indices] + 1)[inverse_order],
    )
