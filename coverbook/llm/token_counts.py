"""Token counts per field or section, from a single encoding of the whole document.

Encoding sections separately changes the tokens at each boundary, so the counts would not add up to
the model's input length. Instead, token character spans are joined to section spans within the task
that processes the document, which avoids a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverbook.llm.arrays import RaggedArray, lengths_to_offsets, concat_ranges
from coverbook.llm.byte_pairs import BytePairEncoder, broadcast_encoder
from coverbook.llm.frames import annotate, utf8

ALLOCATION_RULES = ("majority", "first", "last")

_TOKEN_BATCH_SIZE = 2**17
_COUNTS_SCHEMA = """
    doc_tokens long, unassigned long, start array<long>, end array<long>,
    n_tokens array<long>, n_crossing array<long>"""


def concat_fields(
    docs: DataFrame, fields: Sequence[str], separator: str = "\n"
) -> DataFrame:
    """Concatenate ``fields`` into ``text`` and record each field's span in ``sections``.

    Null fields are treated as empty. Separators are not part of any section.
    """
    values = [F.coalesce(F.col(name).cast("string"), F.lit("")) for name in fields]
    start, spans = F.lit(0), []
    for name, value in zip(fields, values):
        end = start + F.length(value)
        spans.append(
            F.struct(F.lit(name).alias("name"), start.alias("start"), end.alias("end"))
        )
        start = end + len(separator)
    return docs.withColumns(
        {"text": F.concat_ws(separator, *values), "sections": F.array(*spans)}
    )


def _allocate_tokens(
    token_start: np.ndarray,
    token_end: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
    rule: str,
) -> tuple[np.ndarray, np.ndarray]:
    """Join sorted token spans to arbitrary sections; count assigned and boundary-crossing tokens."""
    first = np.searchsorted(token_end, start, "right")
    n_overlapping = np.where(start < end, np.searchsorted(token_start, end) - first, 0)
    token = concat_ranges(first, n_overlapping)
    section = np.repeat(np.arange(len(start)), n_overlapping)
    low = np.maximum(token_start[token], start[section])
    high = np.minimum(token_end[token], end[section])
    crossing = section[high - low < (token_end - token_start)[token]]

    ambiguous = np.flatnonzero(np.bincount(token)[token] > 1)
    low, high = low[ambiguous], high[ambiguous]
    sort_key = {"majority": low - high, "first": low, "last": -high}[rule]
    ranked = ambiguous[np.lexsort((section[ambiguous], sort_key, token[ambiguous]))]
    rejected_sections = section[ranked[np.diff(token[ranked], prepend=-1) == 0]]
    n_rejected = np.bincount(rejected_sections, minlength=len(start))
    return n_overlapping - n_rejected, np.bincount(crossing, minlength=len(start))


def _iter_token_spans(
    encoder: BytePairEncoder, ids: np.ndarray, byte_to_char: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the character spans of consecutive tokens in bounded batches.

    A token containing only part of a multi-byte character spans that whole character.
    """
    byte_offset = 0
    for batch_start in range(0, len(ids), _TOKEN_BATCH_SIZE):
        token_offsets = byte_offset + encoder.byte_offsets(
            ids[batch_start : batch_start + _TOKEN_BATCH_SIZE]
        )
        yield byte_to_char[token_offsets[:-1] + 1] - 1, byte_to_char[token_offsets[1:]]
        byte_offset = token_offsets[-1]


def _make_token_counter(encoder: BytePairEncoder, rule: str) -> Callable[..., list]:
    """Build a task's token counter. Positions are character offsets from the start of the batch."""

    def count_tokens(column: pa.Array, *bounds: pa.Array) -> list:
        texts = RaggedArray.from_binary(column)
        ids = encoder.encode(texts)
        byte_to_char = lengths_to_offsets(texts.values & 0xC0 != 0x80)
        text_offsets = byte_to_char[texts.offsets]
        if bounds:
            start, end = map(RaggedArray.from_list, bounds)
            offsets, text_index = start.offsets, start.owners()
            text_start, length = (
                text_offsets[text_index],
                np.diff(text_offsets)[text_index],
            )
            start, end = (
                text_start + bound.values.clip(0, length) for bound in (start, end)
            )
        else:
            lines, offsets = texts.cut(np.roll(texts.values == ord("\n"), 1))
            text_start = np.repeat(text_offsets[:-1], np.diff(offsets))
            start, end = byte_to_char[lines.starts], byte_to_char[lines.offsets[1:]]

        assigned, crossing = totals = np.zeros((2, len(start)), np.int64)
        for token_start, token_end in _iter_token_spans(
            encoder, ids.values, byte_to_char
        ):
            totals += _allocate_tokens(token_start, token_end, start, end, rule)
        unassigned = ids.lengths - np.diff(lengths_to_offsets(assigned)[offsets])
        per_section = (start - text_start, end - text_start, assigned, crossing)
        return [
            ids.lengths,
            unassigned,
            *(RaggedArray(values, offsets).to_list() for values in per_section),
        ]

    return count_tokens


def count_section_tokens(
    docs: DataFrame,
    tokenizer_path: str | Path,
    *,
    text: str = "text",
    sections: str | None = None,
    rule: str = "majority",
) -> DataFrame:
    """Return one row per document and section, with ``n_tokens`` summing to ``doc_tokens``.

    ``sections`` names an array column of ``(name, start, end)`` with zero-based, end-exclusive
    character offsets. By default each line, including its newline, is a section. A token that
    overlaps several sections is assigned to exactly one by ``rule``: ``majority`` picks the section
    with most of its characters, and ``first`` or ``last`` the one with the earliest or latest. Ties,
    such as between overlapping sections, go to the section listed first. ``n_crossing`` counts the
    tokens that lie only partly within a section.

    Spans are clipped to the text; reversed spans and spans with a null bound are empty. Tokens
    outside all sections are counted in a row with a null ``section_no``. A document without
    sections, such as one with null or empty text, has only that row. Duplicate input rows are
    preserved.
    """
    if rule not in ALLOCATION_RULES:
        raise ValueError(f"rule must be one of {ALLOCATION_RULES}, not {rule!r}")
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)
    names = F.lit(None).cast("array<string>")
    bounds = []
    if sections:
        names = F.transform(sections, lambda span: span["name"].cast("string"))
        bounds = [
            F.transform(
                sections, lambda span: F.nvl(span["start"], F.lit(2**62))
            ).alias("starts"),
            F.transform(sections, lambda span: F.nvl(span["end"], F.lit(0))).alias(
                "ends"
            ),
        ]
    inputs = docs.select(
        "doc_id",
        F.coalesce(names, F.array()).alias("section"),
        utf8(text).alias("text"),
        *bounds,
    )
    counts = annotate(
        inputs,
        _COUNTS_SCHEMA,
        lambda: _make_token_counter(encoder(), rule),
        *map(F.col, inputs.columns[2:]),
    )
    spans = F.arrays_zip("section", "start", "end", "n_tokens", "n_crossing")
    with_unassigned = F.when(
        F.col("unassigned") > 0, F.array_append(spans, F.lit(None))
    ).otherwise(spans)
    exploded = counts.select(
        "doc_id",
        "doc_tokens",
        "unassigned",
        F.posexplode_outer(with_unassigned).alias("place", "span"),
    )
    return exploded.select(
        "doc_id",
        F.when(F.col("span").isNotNull(), F.col("place")).alias("section_no"),
        "span.section",
        "span.start",
        "span.end",
        F.coalesce("span.n_tokens", "unassigned").alias("n_tokens"),
        F.coalesce("span.n_crossing", F.lit(0)).alias("n_crossing"),
        "doc_tokens",
    )
