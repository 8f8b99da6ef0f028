"""Byte-level BPE encoding with the ``tokenizers`` library, caching the ids of each distinct word.

The tokenizer pre-tokenizes text with a fixed regex and never merges across a split. Splitting only
where that regex is guaranteed to split therefore produces the same ids as encoding the whole text.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from coverbook.llm.arrays import RaggedArray, lengths_to_offsets

_WORD_CACHE_SIZE = 2**19
_BYTES_AT_ONCE = 2**19

_BYTES = np.arange(256)
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_IS_OTHER_ASCII = (_BYTES < 0x80) & ~_IS_LETTER
# In UTF-8, non-ASCII whitespace starts with one of these four bytes.
_IS_NON_SPACE_START = (_BYTES > 0x20) & ~np.isin(_BYTES, [0xC2, 0xE1, 0xE2, 0xE3])


def read_tokenizer_json(path: str | Path) -> str:
    """Read a tokenizer JSON file; raise ValueError unless it is plain, lossless byte-level BPE."""
    definition = Path(path).read_text("utf-8")
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return definition


def _find_safe_splits(texts: RaggedArray) -> np.ndarray:
    """Mark the end of every run of ASCII letters and every space that precedes a word."""
    data = texts.values
    split_mask = np.zeros(len(data), bool)
    split_mask[:-1] = (data[:-1] == 0x20) & _IS_NON_SPACE_START.take(data[1:])
    split_mask[texts.offsets[texts.offsets > 0] - 1] = False
    split_mask[1:] |= _IS_LETTER.take(data[:-1]) & _IS_OTHER_ASCII.take(data[1:])
    return split_mask


class BytePairEncoder:
    """A tokenizer with a per-word cache. Special tokens in the input are encoded as plain text."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._known: dict[bytes, bytes] = {}

    def byte_offsets(self, ids: np.ndarray) -> np.ndarray:
        """Return the starting byte offset of each token, plus the final end offset."""
        return lengths_to_offsets(self._token_bytes[ids])

    def _learn(self, words: list[bytes]) -> None:
        """Encode and cache words in one call, joining those that start at a safe split for speed."""
        space_prefixed, others = [], []
        for word in words:
            (
                space_prefixed if word[0] == 0x20 and word[1:2].isalnum() else others
            ).append(word)
        parts = [part.decode() for part in (b"".join(space_prefixed), *others)]
        (encoding,) = self._tokenizer.encode_batch_fast(
            [parts], is_pretokenized=True, add_special_tokens=False
        )
        words = space_prefixed + others
        ids = np.array(encoding.ids, np.uint32)
        offsets = np.searchsorted(
            self.byte_offsets(ids), lengths_to_offsets(list(map(len, words)))
        )
        self._known.update(
            zip(words, RaggedArray(ids, offsets).to_bytes(), strict=True)
        )

    def _look_up(self, words: list[bytes]) -> pa.Array:
        packed_ids = list(map(self._known.get, words))
        if cache_misses := [i for i, ids in enumerate(packed_ids) if ids is None]:
            self._learn([words[i] for i in cache_misses])
            for i in cache_misses:
                packed_ids[i] = self._known[words[i]]
        if len(self._known) > _WORD_CACHE_SIZE:
            # Evict the most recently added words, which tend to be the rarest.
            for _ in range(len(self._known) - _WORD_CACHE_SIZE * 3 // 4):
                self._known.popitem()
        return pa.array(packed_ids, pa.large_binary())

    def encode(self, texts: RaggedArray) -> RaggedArray:
        """Return the token ids of each complete UTF-8 text."""
        words, word_offsets = texts.cut(_find_safe_splits(texts))
        unique_words, indices = words.distinct()
        encoded_batches = [
            self._look_up(batch.to_bytes())
            for _, batch in unique_words.portions(_BYTES_AT_ONCE)
        ]
        ids_by_word = pa.chunked_array(
            encoded_batches, pa.large_binary()
        ).combine_chunks()
        ids = RaggedArray.from_binary(ids_by_word.take(indices), np.uint32)
        return RaggedArray(ids.values, ids.offsets[word_offsets])


def broadcast_encoder(
    spark: SparkSession, path: str | Path
) -> Callable[[], BytePairEncoder]:
    """Return a getter that reuses one encoder and its word cache across a worker's tasks.

    Each Python worker holds its own copy of a broadcast value, so the encoder is cached there.
    """
    broadcast_state = spark.sparkContext.broadcast(
        {"definition": read_tokenizer_json(path)}
    )

    def get_encoder() -> BytePairEncoder:
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = BytePairEncoder(
                broadcast_state.value["definition"]
            )
        return broadcast_state.value["encoder"]

    return get_encoder
