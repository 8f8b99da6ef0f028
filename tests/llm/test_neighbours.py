"""Tests for nearest-neighbour indexing and search against brute-force results."""

import numpy as np
import pytest

from coverbook.llm import jobs, neighbours
from coverbook.llm.binary_codes import MultiIndex
from tests.support import assert_rows, read_records, rows

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(vectors, query_ids):
    ids = list(vectors)
    matrix = np.array(list(vectors.values()))
    for query_id in query_ids:
        distances = np.sqrt(((matrix - vectors[query_id]) ** 2).sum(axis=1)).tolist()
        nearest = sorted(pair for pair in zip(distances, ids) if pair[1] != query_id)[
            :10
        ]
        yield from (
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(nearest, 1)
        )


@pytest.mark.parametrize("size", [3, 2000, 40_000])
def test_probing_finds_all_codes_within_hamming_radius(size):
    rng = np.random.default_rng(0)
    bits = rng.random((size, 128)) < rng.random((size, 1))
    codes = np.packbits(bits, axis=1).view(np.uint64)
    index = MultiIndex(codes)
    for query_id in range(3):
        hamming_distances = (bits != bits[query_id]).sum(axis=1)
        for radius in (0, 7, 8, 17, 40, 500):
            matches = index.within(codes[query_id], radius)
            assert np.array_equal(matches, np.flatnonzero(hamming_distances <= radius))
        candidate_mask = np.arange(size) % 3 != query_id
        nearest_distances = index.nearest_distances(codes[query_id], 10, candidate_mask)
        assert np.array_equal(
            nearest_distances, np.sort(hamming_distances[candidate_mask])[:10]
        )


def test_recall_on_sample(spark, large_sample_dir):
    records = read_records(large_sample_dir, "embeddings")
    vectors = {row["vec_id"]: row["embedding"] for row in records}
    query_ids = [vec_id for vec_id in vectors if vec_id % 100 == 0]
    exact_scores = {
        (query_id, vec_id): score
        for query_id, _, vec_id, score in brute_force_neighbours(vectors, query_ids)
    }
    result = jobs.nearest_embeddings(spark, large_sample_dir).collect()
    hits = [row for row in result if (row.query_id, row.vec_id) in exact_scores]
    assert len(result) == len(exact_scores) and len(hits) >= 0.95 * len(exact_scores)
    assert [row.score for row in hits] == [
        exact_scores[row.query_id, row.vec_id] for row in hits
    ]


def test_multi_cell_search_with_varying_norms_and_skewed_data(spark):
    rng = np.random.default_rng(0)
    matrix = rng.standard_normal((900, 16)) * rng.uniform(0.2, 5, (900, 1)) + 3
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    embeddings_df = spark.createDataFrame(vectors.items(), SCHEMA)
    queries_df = embeddings_df.where("vec_id % 10 = 0")
    index = neighbours.build_index(embeddings_df, sample_rows=400, cell_rows=50)
    approx_df = neighbours.search(index, queries_df)
    exact_df = neighbours.exact_search(index, queries_df)
    assert_rows(exact_df, brute_force_neighbours(vectors, range(0, 900, 10)))
    assert neighbours.compute_recall(approx_df, exact_df) >= 0.95
    single_cell_index = neighbours.build_index(
        embeddings_df.repartition(3), sample_rows=400
    )
    assert rows(neighbours.search(single_cell_index, queries_df)) == rows(approx_df)


def test_invalid_vectors_ties_and_duplicates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [1.0, -float("inf")],
        [1.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (3, [1.0, 2.0]),
        (2, [1.0, -2.0]),
        (4, [4.0, 4.0]),
        (4, [4.0, 4.0]),
    ]
    embeddings_df = spark.createDataFrame(
        [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)], SCHEMA
    )
    embeddings_df = embeddings_df.selectExpr(
        "*", "1 AS row", "2 AS code", "3 AS vector", "4 AS score"
    )
    result = neighbours.search(
        neighbours.build_index(embeddings_df),
        embeddings_df.where("vec_id NOT IN (2, 3, 4)"),
    )
    assert_rows(
        result, [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, 5.0), (1, 4, 4, 5.0)]
    )


def test_duplicate_self_matches_do_not_displace_neighbours(spark):
    vectors = dict(
        enumerate(np.random.default_rng(0).standard_normal((9, 16)).tolist())
    )
    embeddings_df = spark.createDataFrame(
        [*vectors.items(), *[(0, vectors[0])] * 15], SCHEMA
    )
    result = neighbours.search(
        neighbours.build_index(embeddings_df),
        embeddings_df.where("vec_id = 0").distinct(),
    )
    assert_rows(result, brute_force_neighbours(vectors, [0]))


def test_search_is_empty_without_candidates_or_queries(spark):
    one_row_df = spark.createDataFrame([(0, [1.0, 2.0])], SCHEMA)
    for embeddings_df, queries_df in [
        (one_row_df, one_row_df),
        (one_row_df.limit(0), one_row_df),
        (one_row_df, one_row_df.limit(0)),
    ]:
        assert (
            rows(neighbours.search(neighbours.build_index(embeddings_df), queries_df))
            == []
        )
