"""Sufficient statistics for the language model, stored as counts of short byte strings.

The first four bytes of a snippet are context; the rest are its target bytes. After a token's fourth
byte every context lies within the token, so one snippet covers all occurrences of that token. Each
earlier byte gets a five-byte snippet that includes left context from before the token. Every corpus
byte is thus counted exactly once, and later steps process distinct snippets instead of all text.

``setting`` packs the left context length, the last byte predicted by the match model, and the
number of bytes it predicted. ``as_word`` counts a token even when a chunk boundary splits it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverbook.llm import context_mixing
from coverbook.llm.arrays import RaggedArray, lengths_to_offsets, concat_ranges
from coverbook.llm.context_counts import hashes_to_keys
from coverbook.llm.context_mixing import RUNNING_ORDER, Tokens
from coverbook.llm.frames import map_batches, split_batches
from coverbook.operators.reuse import write_and_reread

_SNIPPET_COUNT_SCHEMA = "snippet binary, setting long, times long, as_word long"
_SNIPPET_COUNT_COLUMNS = ["snippet", "setting", "times", "as_word"]
_COUNT_BATCH_SIZE = 2**22
_ROWS_PER_FLUSH = 2**20
_EXPAND_BATCH_SIZE = 2**19
_LEAD_BITS = 3


def _to_record_batch(
    snippets: RaggedArray, *numeric_values: np.ndarray | int
) -> pa.RecordBatch:
    columns = [
        np.broadcast_to(value, len(snippets)).astype(np.int64)
        for value in numeric_values
    ]
    return pa.record_batch(
        [snippets.to_binary().cast(pa.binary()), *columns], names=_SNIPPET_COUNT_COLUMNS
    )


def _count_token_prefixes(
    texts: RaggedArray, tokens: RaggedArray, matches: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Count the bytes whose sliding context window starts before their token."""
    width = RUNNING_ORDER + 1
    padded = np.pad(texts.values, (RUNNING_ORDER, 8))
    windows = np.ndarray(len(texts.values), "<i8", padded, strides=1) & 256**width - 1
    for offset in range(RUNNING_ORDER):
        windows[texts.starts[texts.lengths > offset] + offset] &= -(
            256 ** (RUNNING_ORDER - offset)
        )
    starts, lengths = tokens.starts, tokens.lengths
    for depth in range(RUNNING_ORDER):
        positions = starts[lengths > depth] + depth
        settings = (
            matches.take(positions) << _LEAD_BITS | RUNNING_ORDER - depth
        ).astype(np.int64)
        codes = settings << 8 * width | windows.take(positions)
        codes, counts = np.unique(codes, return_counts=True)
        snippets = RaggedArray.from_matrix(
            codes.view(np.uint8).reshape(-1, 8)[:, :width]
        )
        yield _to_record_batch(snippets, codes >> 8 * width, counts, 0)


def _count_whole_tokens(
    tokens: Tokens, matches: np.ndarray, count_as_words: bool
) -> Iterator[pa.RecordBatch]:
    """Count whole tokens, separating those with match predictions beyond their prefix."""
    starts = tokens.in_order.starts + RUNNING_ORDER
    sizes = tokens.in_order.lengths - RUNNING_ORDER
    matched = np.flatnonzero((sizes > 0) & (matches.take(starts, mode="clip") > 0))
    suffixes = RaggedArray.from_lengths(
        matches[concat_ranges(starts[matched], sizes[matched])], sizes[matched]
    )
    predicted = suffixes.where(suffixes.values > 0)
    last_byte = predicted.values[predicted.offsets[1:] - 1] & 255
    settings = (predicted.lengths << 8 | last_byte) << _LEAD_BITS
    codes, counts = np.unique(
        settings << 32 | tokens.which[matched], return_counts=True
    )
    yield _to_record_batch(tokens.different.take(codes % 2**32), codes >> 32, counts, 0)
    total_counts = np.bincount(tokens.which)
    unmatched_counts = total_counts - np.bincount(
        tokens.which[matched], minlength=len(total_counts)
    )
    yield _to_record_batch(
        tokens.different, 0, unmatched_counts, total_counts * count_as_words
    )


def _count_text_snippets(texts: RaggedArray) -> Iterator[pa.RecordBatch]:
    chunks = texts.chopped(context_mixing.STRETCH_BYTES)
    is_unsplit = len(chunks) == len(texts)
    if not is_unsplit:
        words = context_mixing.tokenize(texts)
        yield _to_record_batch(words.different, 0, 0, np.bincount(words.which))
    for _, batch in chunks.portions(_COUNT_BATCH_SIZE):
        tokens = context_mixing.tokenize(batch)
        matches = np.zeros(len(batch.values), np.uint16)
        positions, predicted = context_mixing.predict_match_bytes(tokens)
        matches[positions] = np.uint16(1 << 8) | predicted
        yield from _count_token_prefixes(batch, tokens.in_order, matches)
        yield from _count_whole_tokens(tokens, matches, is_unsplit)


def _count_partition_snippets(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def merge_counts(partials: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        grouped = pa.Table.from_batches(partials).group_by(
            ["snippet", "setting"], use_threads=False
        )
        sums = grouped.aggregate([("times", "sum"), ("as_word", "sum")])
        return sums.rename_columns(_SNIPPET_COUNT_COLUMNS).to_batches(2**16)

    buffer = []
    for batch in split_batches(batches, _COUNT_BATCH_SIZE):
        for counts in _count_text_snippets(
            context_mixing.normalize_texts(RaggedArray.from_binary(batch.column(0)))
        ):
            buffer.append(counts)
            if sum(map(len, buffer)) >= _ROWS_PER_FLUSH:
                yield from merge_counts(buffer)
                buffer = []
    if buffer:
        yield from merge_counts(buffer)


def count_snippets_and_words(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return snippet counts and the ``count`` of each ``word`` from one scan of a text column."""
    sums = (F.sum(name).alias(name) for name in ("times", "as_word"))
    counts = (
        map_batches(texts, _count_partition_snippets, _SNIPPET_COUNT_SCHEMA)
        .groupBy("snippet", "setting")
        .agg(*sums)
    )
    counts = write_and_reread(counts)
    size = F.octet_length("snippet")
    word = F.substring("snippet", F.lit(1), size - 1).alias("word")
    return (
        counts.where((F.col("times") > 0) & (size > RUNNING_ORDER)).drop("as_word"),
        counts.where(F.col("as_word") > 0).select(
            word, F.col("as_word").alias("count")
        ),
    )


class ExpandedSnippets:
    """The target bytes of a batch of snippets, with values in ``data`` and counts in ``times``."""

    def __init__(self, batch: pa.RecordBatch):
        self._snippets = snippets = RaggedArray.from_binary(batch["snippet"])
        self._recall, left_context_lengths = np.divmod(
            batch["setting"].to_numpy(), 2**_LEAD_BITS
        )
        self._sizes = snippets.lengths - RUNNING_ORDER
        self._at = concat_ranges(snippets.starts + RUNNING_ORDER, self._sizes)
        is_token_start = np.zeros(len(snippets.values), bool)
        is_token_start[snippets.starts + left_context_lengths] = True
        self._tokens, _ = snippets.cut(is_token_start)
        self.data = snippets.values.take(self._at)
        self.times = np.repeat(batch["times"].to_numpy(), self._sizes)

    def keys(self) -> list[np.ndarray]:
        """Return each byte's key for every context, in predictor order."""
        byte_hashes = context_mixing.hash_byte_contexts(self._snippets, RUNNING_ORDER)
        contexts = (*context_mixing.hash_word_contexts(self._tokens), byte_hashes)
        return [hashes_to_keys(hashes.take(self._at), self.data) for hashes in contexts]

    def gates(self) -> np.ndarray:
        """Return the gate that selects each byte's mixer weights."""
        return context_mixing.compute_gates(self._tokens).take(self._at)

    def recalled(self) -> np.ndarray:
        """Return the match model's packed logits for each byte."""
        starts, (match_lengths, last_byte) = lengths_to_offsets(self._sizes)[
            :-1
        ], np.divmod(self._recall, 256)
        predicted = self.data.copy()
        logits = np.zeros(len(self.data), np.uint64)
        predicted[(starts + match_lengths - 1)[match_lengths > 0]] = last_byte[
            match_lengths > 0
        ]
        positions = concat_ranges(starts, match_lengths)
        logits[positions] = context_mixing.compute_match_logits(
            predicted[positions], self.data[positions]
        )
        return logits


def expand_snippets(batches: Iterable[pa.RecordBatch]) -> Iterator[ExpandedSnippets]:
    """Expand snippet batches into their target bytes, one slice at a time."""
    return map(ExpandedSnippets, split_batches(batches, _EXPAND_BATCH_SIZE))


def occurrences(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Return the equivalent of :func:`.context_mixing.iter_partial_counts` on the source texts."""
    return (
        (keys, expanded.times)
        for expanded in expand_snippets(batches)
        for keys in expanded.keys()
    )
