"""Tests for per-section token attribution against the tokenizer's offsets."""

import random
import re
from collections import Counter

import pytest

from coverbook.llm import jobs
from coverbook.llm.byte_pairs import BytePairEncoder, read_tokenizer_json
from coverbook.llm.tables import get_tokenizer_path
from coverbook.llm.token_counts import (
    ALLOCATION_RULES,
    concat_fields,
    count_section_tokens,
)
from tests.llm.support import EDGE_CASE_ROWS, to_ragged_bytes
from tests.support import assert_rows, get_query_plan


def expected_span_rows(doc_id, token_offsets, spans, rule="majority"):
    """Compute the expected rows by checking every token for overlap with every span."""
    token_counts = Counter()
    crossing_counts = Counter()
    for token_start, token_end in token_offsets:
        candidates = []
        for section_no, (start, end) in enumerate(spans):
            low = max(token_start, start)
            high = min(token_end, end)
            if low < high:
                candidates.append(
                    (
                        {"majority": low - high, "first": low, "last": -high}[rule],
                        section_no,
                    )
                )
                crossing_counts[section_no] += (low, high) != (token_start, token_end)
        token_counts[min(candidates)[1] if candidates else None] += 1
    section_numbers = [
        *range(len(spans)),
        *([None] if token_counts[None] or not spans else []),
    ]
    return [
        (doc_id, n, token_counts[n], crossing_counts[n], len(token_offsets))
        for n in section_numbers
    ]


def expected_line_rows(encode, records):
    for doc_id, text in records:
        line_spans = [
            line.span() for line in re.finditer(r"[^\n]*\n|[^\n]+", text or "")
        ]
        yield from expected_span_rows(doc_id, encode(text).offsets, line_spans)


def counts(df):
    return df.select("doc_id", "section_no", "n_tokens", "n_crossing", "doc_tokens")


def test_per_word_encoding_matches_full_text_encoding(tokenizer_path, encode):
    rng = random.Random(0)
    fragments = [*"as tT1.'\n\t\r\x1c\x85\xa0é日😀 　", "  ", "'ll", "<|endoftext|>"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(20_000)
    ]
    ids = BytePairEncoder(read_tokenizer_json(tokenizer_path)).encode(
        to_ragged_bytes(texts)
    )
    assert [row.tolist() for row in ids] == [encode(text).ids for text in texts]


def test_rejects_tokenizer_that_normalizes_text():
    with pytest.raises(ValueError):
        read_tokenizer_json(get_tokenizer_path("word_bpe_49k.json"))


def test_counts_sample_line_tokens_without_shuffle(
    spark, sample_dir, sample_texts, encode
):
    result = jobs.line_token_counts(spark, sample_dir)
    assert_rows(counts(result), expected_line_rows(encode, sample_texts.items()))
    assert "Exchange" not in get_query_plan(result)


def test_edge_case_rows_and_empty_table(odd_docs, no_docs, tokenizer_path, encode):
    assert_rows(
        counts(count_section_tokens(odd_docs, tokenizer_path)),
        expected_line_rows(encode, EDGE_CASE_ROWS),
    )
    assert count_section_tokens(no_docs, tokenizer_path).isEmpty()
    no_text_result = count_section_tokens(odd_docs.where("doc_id = 1"), tokenizer_path)
    assert_rows(counts(no_text_result), [(1, None, 0, 0, 0)])


@pytest.mark.parametrize("rule", ALLOCATION_RULES)
def test_overlapping_non_contiguous_and_invalid_spans(
    spark, tokenizer_path, encode, rule
):
    rng = random.Random(1)
    text = "Understanding boundaries 😀 naïvely, international"
    bounds = [None, -3, 500, *range(len(text))]
    records = [(-1, text, None)]
    expected = expected_span_rows(-1, encode(text).offsets, [])
    for doc_id in range(200):
        spans = [rng.choices(bounds, k=2) for _ in range(rng.randrange(6))]
        records.append((doc_id, text, [("part", *span) for span in spans]))
        non_null_spans = [(0, 0) if None in span else span for span in spans]
        expected += expected_span_rows(
            doc_id, encode(text).offsets, non_null_spans, rule
        )
    schema = (
        "doc_id long, text string, parts array<struct<name string, start int, end int>>"
    )
    docs = spark.createDataFrame(records, schema)
    result = count_section_tokens(docs, tokenizer_path, sections="parts", rule=rule)
    assert_rows(counts(result), expected)


@pytest.mark.parametrize(
    "rule, won", [("first", (1, 0)), ("last", (0, 1)), ("majority", (0, 1))]
)
def test_token_spanning_two_fields_is_allocated_by_rule(
    spark, tokenizer_path, rule, won
):
    docs = spark.sql("SELECT 1 AS doc_id, 'in' AS a, NULL AS b, 'formation' AS c")
    concatenated_df = concat_fields(docs, ["a", "b", "c"], separator="")
    result = count_section_tokens(
        concatenated_df, tokenizer_path, sections="sections", rule=rule
    )
    expected = [("a", 0, 2, won[0]), ("b", 2, 2, 0), ("c", 2, 11, won[1])]
    assert_rows(result.select("section", "start", "end", "n_tokens"), expected)
