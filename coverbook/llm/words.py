"""Vectorized word splitting and word n-gram hashing."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import xxhash

from coverbook.llm.arrays import RaggedArray, mix64

NOT_WHITE_SPACE = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))
LETTERS_AND_DIGITS = np.array(
    [byte >= 0x80 or bytes([byte]).isalnum() for byte in range(256)]
)


class Words(NamedTuple):
    """The words in a batch of texts, one per row, with the offset of each text's first word."""

    spellings: RaggedArray
    offsets: np.ndarray

    def hashes(self) -> RaggedArray:
        """Return one row of 64-bit word hashes per text."""
        unique_words, inverse = self.spellings.distinct()
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, unique_words.to_bytes()), np.uint64
        )
        return RaggedArray(hashes[inverse], self.offsets)


def split_words(texts: RaggedArray, word_bytes: np.ndarray = NOT_WHITE_SPACE) -> Words:
    """Split each text into runs of ``word_bytes``, lowercasing ASCII letters."""
    data = np.frombuffer(texts.values.tobytes().lower(), np.uint8)
    word_mask = word_bytes.take(data)
    runs, _ = texts.cut(word_mask != np.roll(word_mask, 1))
    is_word = word_mask[runs.starts]
    words = RaggedArray.from_lengths(data[word_mask], runs.lengths[is_word])
    return Words(words, np.searchsorted(runs.starts[is_word], texts.offsets))


def hash_ngrams(words: RaggedArray, size: int) -> RaggedArray:
    """Hash each n-gram of ``size`` word hashes, in order. A shorter, non-empty row is one n-gram."""
    positions = words.places()
    remaining = np.repeat(words.lengths, words.lengths) - positions
    hashes = np.zeros(len(positions), np.uint64)
    for offset in range(size):
        hashes = mix64(hashes + np.roll(words.values, -offset) * (offset < remaining))
    return RaggedArray(hashes, words.offsets).where(
        (remaining >= size) | (positions == 0)
    )
