"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from coverbook.llm import jobs, minhash, near_duplicates
from coverbook.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from coverbook.operators import joins
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_ragged_bytes,
    make_docs_df,
    prose,
    tokenize_words,
)
from tests.support import assert_rows, rows, run_sql


def shingles(text):
    words = tokenize_words(text)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}


def brute_force_duplicate_groups(texts, threshold_percent):
    shingle_sets, groups = list(map(shingles, texts)), list(range(len(texts)))
    for i, j in combinations(groups, 2):
        a, b = shingle_sets[i], shingle_sets[j]
        if a and 100 * len(a & b) >= threshold_percent * len(a | b):
            low, high = sorted((groups[i], groups[j]))
            groups = [low if group == high else group for group in groups]
    return [
        (doc_id, len(shingle_sets[doc_id]), group, doc_id == group)
        for doc_id, group in enumerate(groups)
    ]


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.random()}"
    return " ".join(words)


def test_sample_matches_reference_sql(spark, sample_dir):
    columns, expected = run_sql(sample_dir, jobs.DUPLICATE_GROUPS_SQL, ["documents"])
    result = jobs.duplicate_groups(spark, sample_dir)
    assert result.columns == columns and not all(row[-1] for row in expected)
    assert_rows(result, expected)


def test_dense_clusters_transitive_chains_and_threshold_boundary(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    rng = random.Random(0)
    cluster = [
        apply_random_edits(rng, prose(1, 120), rng.randint(2, 3)) for _ in range(250)
    ]
    shared_prefix_texts = [
        f"{prose(2, 60)} {prose(100 + n, rng.randint(4, 30))}" for n in range(120)
    ]
    chain = [prose(3, 80)]
    for _ in range(20):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    # Sharing 16 of 20 shingles is exactly the 80% threshold; 15 of 19 is just below it.
    boundary_texts = [prose(4, 24), prose(4, 20), prose(5, 23), prose(5, 19)]
    texts = [
        *cluster,
        *shared_prefix_texts,
        *chain,
        *boundary_texts,
        "Two words",
        "two\tWORDS ",
        "É a",
        "é a",
        "",
        " ",
    ]
    rng.shuffle(texts)
    assert_rows(
        find_near_duplicate_groups(make_docs_df(spark, enumerate(texts))),
        brute_force_duplicate_groups(texts, 80),
    )


@pytest.fixture
def compared(monkeypatch):
    """Record how many candidate pairs each step verifies against their full shingle sets."""
    pair_counts = []
    original_confirmed = near_duplicates._confirmed

    def confirmed_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_confirmed(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", confirmed_spy)
    return pair_counts


def test_comparisons_are_linear_for_large_duplicate_group(spark, compared):
    rng = random.Random(0)
    texts = [
        apply_random_edits(rng, prose(1, 150), num_edits)
        for num_edits in (0, 1, 12)
        for _ in range(1000)
    ]
    groups_df = find_near_duplicate_groups(make_docs_df(spark, enumerate(texts)))
    assert groups_df.where("kept").count() == 1001 and sum(compared) < 3 * len(texts)


def test_comparisons_are_linear_for_duplicates_linked_only_by_original(spark, compared):
    rng = random.Random(0)
    texts = [
        prose(1, 85),
        *(apply_random_edits(rng, prose(1, 85), 1) for _ in range(20_000)),
    ]
    # This miss rate yields so few half keys that hundreds of duplicates share them all with the original.
    groups_df = find_near_duplicate_groups(
        make_docs_df(spark, enumerate(texts)), SimilarityConfig(miss_rate=0.02)
    )
    assert groups_df.where("kept").count() == 1 and sum(compared) < 5 * len(texts)


def test_lsh_collision_rate_at_threshold_meets_target_recall():
    per_side = minhash.halves_per_side(0.8, 0.01)
    text_batches = (
        to_ragged_bytes([prose(n, num_words) for n in range(4000)])
        for num_words in (24, 20)
    )
    keys_a, keys_b = (
        minhash.half_keys(minhash.shingle_sets(batch, 5), per_side)
        for batch in text_batches
    )
    matches = keys_a == keys_b
    assert matches.mean() == pytest.approx(0.8**minhash.MINHASHES_PER_HALF, abs=0.01)
    assert (
        np.mean(matches[:, :per_side].any(axis=1) & matches[:, per_side:].any(axis=1))
        >= 0.99
    )


def test_edge_case_rows(odd_docs):
    expected = [
        (doc_id, len(shingles(text)), doc_id, True) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_rows(find_near_duplicate_groups(odd_docs), expected)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark, odd_docs):
    duplicates_df = make_docs_df(
        spark, [(20, EDGE_CASE_ROWS[-2][1] + " more"), (21, None)], clashing=True
    )
    deduplicated_df = drop_near_duplicates(odd_docs.union(duplicates_df))
    assert deduplicated_df.columns == odd_docs.columns
    expected = {(*row, "mine") for row in [*EDGE_CASE_ROWS, (21, None)]}
    assert_rows(deduplicated_df.select("doc_id", "text", "kept"), expected)


def test_empty_table_and_invalid_config(no_docs):
    assert rows(find_near_duplicate_groups(no_docs)) == []
    with pytest.raises(ValueError):
        SimilarityConfig(percent=0)
