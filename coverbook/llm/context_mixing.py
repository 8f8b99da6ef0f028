"""Bitwise text prediction with logistic context mixing (Mahoney, 2005).

Each context of a byte (its word prefix, the end of that prefix, or the last few bytes) has its own
next-byte counts from the corpus, which yield a prediction for each of the eight bits. An additional
match model predicts whatever followed the last two words earlier in the same text.

A mixer computes a weighted sum of the logits, with weights gated by position within the word, and
an adaptive calibration map refines the sum. Both are updated online after every block of bytes, so
each bit is predicted only from earlier bits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from coverbook.llm.arrays import (
    PADDING,
    RaggedArray,
    split_by_weight,
    concat_ranges,
    mix64,
)
from coverbook.llm.context_counts import STEPS_PER_LOGIT, hashes_to_keys
from coverbook.llm.words import NOT_WHITE_SPACE, Words

LogitLookup = Callable[[np.ndarray], np.ndarray]
"""Maps keys to packed logits, like :meth:`.context_counts.KeyCounts.logits`."""

BLOCK_BYTES = 128

STRETCH_BYTES = 2**19
"""Segment size. Contexts and the match model reset at each segment; the mixer state carries over."""

# Context lengths in bytes: within a word, and across word boundaries.
_WORD_ORDER = 3
RUNNING_ORDER = 4
_NUM_PREDICTORS = 4
_GATE_BY_DEPTH = np.array([0, 1, 1, 1, 1, 2], np.uint8)
_NUM_GATES = 3
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).view(np.int8)
# For each bit of a byte: +1 if the bit is 0 and -1 if it is 1. The padding row is all zeros.
_NEGATED_BIT_SIGNS = np.pad(1 - 2 * _BITS, ((0, 1), (0, 0))).astype(np.float32)
_NORMALIZATION_TABLE = bytes(
    np.where(NOT_WHITE_SPACE, range(256), ord(" ")).tolist()
).lower()
_MATCH_LOGIT = 4
_CALIBRATION_BUCKETS = 24
_TEXTS_PER_BATCH = 32
_COUNT_BATCH_SIZE = 2**20
_MIXER_LEARNING_RATE = 0.002
_CALIBRATION_LEARNING_RATE = 0.01


class Mixer(NamedTuple):
    """Mixing weights, indexed ``[gate, predictor]``, and a calibration offset per logit bucket."""

    weights: np.ndarray
    corrections: np.ndarray

    def of(self, index: int | slice | np.ndarray) -> Mixer:
        """Index into stacked per-text mixers. A slice returns a view rather than a copy."""
        return Mixer(self.weights[index], self.corrections[index])


DEFAULT_MIXER = Mixer(
    np.full((_NUM_GATES, _NUM_PREDICTORS), 1 / _NUM_PREDICTORS, np.float32),
    np.zeros(_CALIBRATION_BUCKETS, np.float32),
)


def words_to_bytes(words: Words) -> RaggedArray:
    """Serialize words as model input, with a space after each word and a newline after each text."""
    spaced = np.insert(words.spellings.values, words.spellings.offsets[1:], ord(" "))
    offsets = words.spellings.offsets[words.offsets] + words.offsets
    return RaggedArray(
        np.insert(spaced, offsets[1:], ord("\n")), offsets + np.arange(len(offsets))
    )


def normalize_texts(texts: RaggedArray) -> RaggedArray:
    """Return the same bytes as :func:`words_to_bytes`, without the cost of splitting into words."""
    lines = b"".join(
        [text.translate(_NORMALIZATION_TABLE) + b" \n" for text in texts.to_bytes()]
    )
    data = np.frombuffer(b"\n" + lines, np.uint8)
    is_space = data == ord(" ")
    data = data[1:][~(is_space[1:] & (is_space[:-1] | (data[:-1] == ord("\n"))))]
    return RaggedArray(data, np.r_[0, np.flatnonzero(data == ord("\n")) + 1])


class Tokens(NamedTuple):
    """Dictionary-encoded tokens, so per-token features are computed once per distinct token."""

    in_order: RaggedArray
    offsets: np.ndarray
    different: RaggedArray
    which: np.ndarray


def tokenize(texts: RaggedArray) -> Tokens:
    """Split normalized texts into tokens after each space."""
    tokens, offsets = texts.cut(np.roll(texts.values == ord(" "), 1))
    return Tokens(tokens, offsets, *tokens.distinct())


def hash_byte_contexts(rows: RaggedArray, order: int) -> np.ndarray:
    """For each byte, hash the preceding ``order`` bytes (at most seven) within its row."""
    padded = np.pad(rows.values, (8, 0))
    keys = np.ndarray(len(rows.values), "<u8", padded, strides=1) >> np.uint64(
        64 - 8 * order
    )
    for position in range(order):
        keys[rows.starts[rows.lengths > position] + position] &= np.uint64(
            2**64 - 256 ** (order - position)
        )
    keys += np.uint64(order << 56)
    keys *= np.uint64(0x9E3779B97F4A7C15)
    return keys


def hash_word_contexts(tokens: RaggedArray) -> Iterator[np.ndarray]:
    """Yield per-byte hashes of the last few bytes of the token prefix, then of the whole prefix."""
    yield hash_byte_contexts(tokens, _WORD_ORDER)
    byte_hashes = mix64(np.arange(64 * 256)).take(
        (tokens.places() & 63) << 8 | tokens.values
    )
    prefix_sums = byte_hashes.cumsum() - byte_hashes
    yield prefix_sums - np.repeat(prefix_sums[tokens.starts], tokens.lengths)


def compute_gates(tokens: RaggedArray) -> np.ndarray:
    """Return each byte's gate index, based on its position within the token."""
    return _GATE_BY_DEPTH.take(tokens.places(), mode="clip")


def iter_partial_counts(texts: RaggedArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield partial ``(keys, counts)`` pairs covering every byte, for the caller to aggregate."""
    for _, segments in texts.chopped(STRETCH_BYTES).portions(_COUNT_BATCH_SIZE):
        cross_word_keys = hashes_to_keys(
            hash_byte_contexts(segments, RUNNING_ORDER), segments.values
        )
        yield np.unique(cross_word_keys, return_counts=True)
        tokens = tokenize(segments)
        counts = np.repeat(np.bincount(tokens.which), tokens.different.lengths)
        for hashes in hash_word_contexts(tokens.different):
            yield hashes_to_keys(hashes, tokens.different.values), counts


def predict_match_bytes(tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions where the match model makes a prediction, and the predicted bytes.

    It predicts the token that last followed the same bigram in the text, up to the first mismatch.
    """
    token_ids = RaggedArray(tokens.which.astype(np.uint64), tokens.offsets)
    data = tokens.in_order.values
    indices = np.flatnonzero(token_ids.places() >= 2)
    bigrams = (
        token_ids.values[indices - 1] << np.uint64(32) | token_ids.values[indices - 2]
    )
    keys = mix64(bigrams) + token_ids.owners()[indices].astype(np.uint64)
    # Pack the position into the low bits so that one sort orders by context, then by position.
    index_bits = np.uint64(len(tokens.which).bit_length())
    sorted_keys = np.sort(mix64(keys) << index_bits | indices.astype(np.uint64))
    repeats = np.flatnonzero(np.diff(sorted_keys >> index_bits) == 0)
    previous, current = (
        (sorted_keys[idx] % (1 << int(index_bits))).astype(np.int64)
        for idx in (repeats, repeats + 1)
    )

    starts = tokens.in_order.starts
    lengths = tokens.in_order.lengths
    lengths = np.minimum(lengths[previous], lengths[current])
    positions = concat_ranges(starts[current], lengths)
    predicted = data[concat_ranges(starts[previous], lengths)]
    mismatches = RaggedArray.from_lengths(
        np.cumsum(np.r_[False, data[positions] != predicted]), lengths
    )
    prefix_matches = mismatches.values[:-1] == np.repeat(
        mismatches.values[mismatches.starts], lengths
    )
    return positions[prefix_matches], predicted[prefix_matches]


def compute_match_logits(predicted: np.ndarray, actual: np.ndarray) -> np.ndarray:
    """Return packed logits for the bits of each predicted byte, zeroed after the first wrong bit."""
    bit_logits = (2 * _BITS - 1) * np.int8(_MATCH_LOGIT * STEPS_PER_LOGIT)
    prefix_masks = -(_BITS.cumsum(axis=1) == _BITS).astype(np.int8)
    match_mask = prefix_masks.view(np.uint64).take(predicted ^ actual)
    return bit_logits.view(np.uint64).take(predicted) & match_mask


def _predict_logits(
    table: LogitLookup, texts: RaggedArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return eight logits per predictor and byte, packed into a uint64, and each byte's gate."""
    tokens, size = tokenize(texts), len(texts.values)
    vocab_positions = concat_ranges(
        tokens.different.starts[tokens.which], tokens.in_order.lengths
    )
    logits = np.zeros((_NUM_PREDICTORS, size + BLOCK_BYTES), np.uint64)
    *word_logits, cross_word_logits, match_logits = logits[:, :size]
    for row, hashes in zip(word_logits, hash_word_contexts(tokens.different)):
        table(hashes_to_keys(hashes, tokens.different.values)).take(
            vocab_positions, out=row, mode="wrap"
        )
    cross_word_logits[:] = table(
        hashes_to_keys(hash_byte_contexts(texts, RUNNING_ORDER), texts.values)
    )
    positions, predicted = predict_match_bytes(tokens)
    match_logits[positions] = compute_match_logits(predicted, texts.values[positions])
    return logits, compute_gates(tokens.different).take(vocab_positions)


def clip_to_buckets(logits: np.ndarray) -> np.ndarray:
    """Clip logits (one row per text) in place and return indices into the stacked calibration maps."""
    midpoints = np.arange(
        _CALIBRATION_BUCKETS / 2,
        len(logits) * _CALIBRATION_BUCKETS,
        _CALIBRATION_BUCKETS,
        np.float32,
    )
    max_logit = _CALIBRATION_BUCKETS / 2 - 0.5
    buckets = np.floor(logits.clip(-max_logit, max_logit, out=logits))
    buckets += midpoints[:, None]
    return buckets.astype(np.int32).astype(np.intp)


def _score_block(
    mixer: Mixer, steps: np.ndarray, gate_indices: np.ndarray, data: np.ndarray
) -> np.ndarray:
    """Compute the log loss in nats of one block per text, then update each text's mixer in place.

    ``steps`` holds the quantized logits. All gates are evaluated, and ``gate_indices`` selects each
    byte's output from the flattened ``[text, gate, byte]`` result.
    """
    num_texts = len(steps)
    inputs = steps.astype(np.float32)
    by_gate = mixer.weights / STEPS_PER_LOGIT @ inputs
    by_byte = by_gate.view("V32").ravel()
    logits = by_byte.take(gate_indices, mode="wrap").view(np.float32)
    buckets = clip_to_buckets(logits)
    logits += mixer.corrections.take(buckets, mode="wrap")
    negated_signs = _NEGATED_BIT_SIGNS.take(data, axis=0, mode="wrap").reshape(
        num_texts, -1
    )
    logits *= negated_signs
    inverse_probs = np.exp(logits, out=logits)
    errors = inverse_probs * negated_signs
    np.abs(errors, out=inverse_probs)
    inverse_probs += 1
    errors /= inverse_probs

    by_gate.fill(0)
    by_byte.put(gate_indices, errors.view("V32"), mode="wrap")
    mixer.weights[:] -= (
        _MIXER_LEARNING_RATE / STEPS_PER_LOGIT * (by_gate @ inputs.swapaxes(1, 2))
    )
    bucket_errors = np.bincount(buckets.ravel(), errors.ravel(), mixer.corrections.size)
    mixer.corrections[:] -= _CALIBRATION_LEARNING_RATE * bucket_errors.reshape(
        num_texts, -1
    )
    return np.log(inverse_probs, out=inverse_probs).sum(axis=1)


def _sliding_block_view(values: np.ndarray) -> np.ndarray:
    """View each overlapping block as a single element, so NumPy copies it in one operation."""
    block_dtype = f"V{BLOCK_BYTES * values.itemsize}"
    return np.ndarray(
        values.size - BLOCK_BYTES + 1, block_dtype, values, strides=values.itemsize
    )


def _score_segments(
    table: LogitLookup, mixers: Mixer, segments: RaggedArray
) -> np.ndarray:
    """Return each segment's log loss in nats and update its mixer. Input must be sorted longest first."""
    logits, gates = _predict_logits(table, segments)
    predictor_starts = np.arange(0, logits.size, logits.shape[1])
    gates, data = (
        np.pad(per_byte, (0, BLOCK_BYTES)) for per_byte in (gates, segments.values)
    )
    logits, gates, data = map(_sliding_block_view, (logits, gates, data))

    # Schedule blocks round-robin: each round takes the next block of every unfinished segment.
    offsets = np.arange(0, segments.lengths[0], BLOCK_BYTES)
    num_active = np.searchsorted(-segments.lengths, -offsets)
    segment_ids = concat_ranges(np.zeros_like(offsets), num_active)
    offsets = offsets.repeat(num_active)
    block_starts = (segments.starts[segment_ids] + offsets)[:, None]
    positions = np.arange(BLOCK_BYTES, dtype=np.int16)
    data = data[block_starts].view(np.uint8).astype(np.int16)
    block_lengths = np.minimum(
        segments.lengths[segment_ids] - offsets, BLOCK_BYTES
    ).astype(np.int16)
    data[positions >= block_lengths[:, None]] = PADDING
    batch_slots = (segment_ids % _TEXTS_PER_BATCH).astype(np.int16)
    gate_indices = (
        batch_slots[:, None] * _NUM_GATES + gates[block_starts].view(np.uint8)
    ) * BLOCK_BYTES + positions
    block_starts = (block_starts + predictor_starts)[..., None]

    nats = np.zeros(len(segment_ids))
    for start, end in pairwise(
        [*np.flatnonzero(batch_slots == 0).tolist(), len(segment_ids)]
    ):
        mixer = mixers.of(slice(segment_ids[start], segment_ids[end - 1] + 1))
        batch = slice(start, end)
        nats[batch] = _score_block(
            mixer,
            logits[block_starts[batch]].view(np.int8),
            gate_indices[batch],
            data[batch],
        )
    return np.bincount(segment_ids, nats, len(segments))


def code_lengths(
    table: LogitLookup, start: Mixer, texts: RaggedArray
) -> tuple[np.ndarray, Mixer]:
    """Return each text's code length in bits and its final mixer state.

    Every text starts from the same mixer, so its code length is independent of the other texts.
    At most two full segments' worth of predictions are in memory, regardless of text length.
    """
    longest_first = np.argsort(-texts.lengths)
    starts = texts.starts[longest_first]
    lengths = texts.lengths[longest_first]
    mixers = Mixer(*(np.repeat(param[None], len(texts), axis=0) for param in start))
    nats = np.zeros(len(texts))
    for offset in range(0, lengths.max(initial=0), STRETCH_BYTES):
        sizes = np.minimum(lengths[lengths > offset] - offset, STRETCH_BYTES)
        for rows in split_by_weight(sizes, STRETCH_BYTES):
            data = texts.values[concat_ranges(starts[rows] + offset, sizes[rows])]
            segments = RaggedArray.from_lengths(data, sizes[rows])
            nats[rows] += _score_segments(table, mixers.of(rows), segments)
    inverse_order = np.argsort(longest_first)
    return nats[inverse_order] / np.log(2), mixers.of(inverse_order)


def fit_mixer(table: LogitLookup, texts: RaggedArray, passes: int = 40) -> Mixer:
    """Fit the initial mixer on in-memory texts that were held out from the table's counts."""
    mixer = DEFAULT_MIXER
    for _ in range(passes if len(texts) else 0):
        mixer = Mixer(
            *(param.mean(axis=0) for param in code_lengths(table, mixer, texts)[1])
        )
    return mixer
