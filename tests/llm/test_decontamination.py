"""Tests for decontamination on synthetic leaks, and for alignment against Smith-Waterman."""

import random
import re

import numpy as np
import pytest

from coverbook.llm import jobs
from coverbook.llm.alignment import local_alignments
from coverbook.llm.decontamination import drop_contaminated, find_contamination
from coverbook.operators import joins
from tests.llm.support import EDGE_CASE_ROWS, to_ragged_bytes, make_docs_df, prose
from tests.support import assert_rows, read_records, rows


def smith_waterman(item, passage):
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, item_token in enumerate(item):
        for j, passage_token in enumerate(passage):
            diagonal_score = scores[i, j] + (2 if item_token == passage_token else -1)
            scores[i + 1, j + 1] = max(
                0, diagonal_score, scores[i, j + 1] - 1, scores[i + 1, j] - 1
            )
    return scores.max()


def benchmark(spark, records):
    return spark.createDataFrame(records, "item_id long, text string")


def test_local_alignments_match_smith_waterman():
    rng = random.Random(0)
    items, passages = (
        [
            "".join(rng.choices("abcde", k=rng.randint(1, max_length)))
            for _ in range(400)
        ]
        for max_length in (12, 30)
    )
    alignments = zip(
        items,
        passages,
        *local_alignments(to_ragged_bytes(items), to_ragged_bytes(passages)),
    )
    for item, passage, score, start, end in alignments:
        assert (
            score
            == smith_waterman(item, passage)
            == smith_waterman(item, passage[start:end])
        )
        assert score == 0 or smith_waterman(item, passage[: end - 1]) < score


@pytest.mark.parametrize("broadcast_limit", [0, joins.BROADCAST_LIMIT_BYTES])
def test_detects_edited_copies_and_ignores_chance_overlaps(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    item = prose(1, 40).split()
    cases = {
        0: (item, 80),
        1: ([f"“{word.upper()}”,\n" for word in item], 80),
        2: (["other" if i % 5 == 3 else word for i, word in enumerate(item)], 56),
        3: ([*item[:10], *item[13:25], "two", "more", *item[25:]], 69),
        4: (item[20:33], 26),
        5: (item[:6], None),
        6: (item[::-1], None),
    }
    docs = [
        (n, " ".join([prose(10 + n, 500), *words, "end"]))
        for n, (words, _) in cases.items()
    ]
    matches_df = find_contamination(
        make_docs_df(spark, docs), benchmark(spark, [(9, " ".join(item))])
    )
    expected = [
        (n, 9, score, score / 80, 500, 500 + len(words))
        for n, (words, score) in cases.items()
        if score
    ]
    assert_rows(matches_df, expected)


def test_detects_item_leaked_into_every_document(spark):
    item = prose(1, 30).split()
    leaked_text = " ".join(
        "other" if i % 6 == 5 else word for i, word in enumerate(item)
    )
    docs_df = make_docs_df(spark, [(doc_id, leaked_text) for doc_id in range(3000)])
    assert (
        find_contamination(docs_df, benchmark(spark, [(1, " ".join(item))])).count()
        == 3000
    )


def test_ignores_shared_templates_and_partial_matches_of_short_items(spark):
    template = prose(0, 14)
    items = [(n, f"{template} {prose(n, 30)}") for n in range(1, 200)] + [
        (0, prose(500, 6))
    ]
    reversed_text = " ".join(reversed(" ".join(text for _, text in items).split()))
    docs = [(1, template), (2, prose(500, 4)), (3, reversed_text), (4, items[6][1])]
    matches_df = find_contamination(make_docs_df(spark, docs), benchmark(spark, items))
    assert rows(matches_df.select("doc_id", "item_id")) == [(4, 7)]


def test_sample_leaks_match_verbatim_copies(spark, sample_dir, sample_texts):
    def normalize(text):
        return f" {' '.join(re.findall(r'\w+', text.lower()))} "

    items = {
        row["item_id"]: normalize(row["text"])
        for row in read_records(sample_dir, "benchmark")
    }
    texts = {doc_id: normalize(text) for doc_id, text in sample_texts.items()}
    expected = [
        (d, i) for d, text in texts.items() for i, item in items.items() if item in text
    ]
    assert expected
    assert_rows(
        jobs.benchmark_leaks(spark, sample_dir).select("doc_id", "item_id"), expected
    )


def test_handles_edge_cases_in_documents_and_benchmark(spark, odd_docs):
    suffix = " ".join(EDGE_CASE_ROWS[-2][1].split()[-20:])
    items = [(1, None), (2, ""), (3, "12 34"), (4, suffix), (4, suffix)]
    items = benchmark(
        spark, [*items, (None, "text without an ID"), (6, "under the same id")]
    )
    matches_df = find_contamination(odd_docs, items).select(
        "doc_id", "item_id", "end_word"
    )
    assert_rows(matches_df, [(8, 4, 200_000), (None, None, 5), (5, 6, 6)])
    clean_df = drop_contaminated(odd_docs, items)
    assert clean_df.columns == odd_docs.columns
    assert_rows(
        clean_df.select("doc_id"), [(1,), (2,), (3,), (4,), (5,), (5,), (-7,), (9,)]
    )


def test_empty_tables(spark, odd_docs, no_docs):
    assert (
        rows(find_contamination(no_docs, benchmark(spark, [(1, prose(1, 20))]))) == []
    )
    assert drop_contaminated(odd_docs, benchmark(spark, [])).count() == len(
        EDGE_CASE_ROWS
    )
