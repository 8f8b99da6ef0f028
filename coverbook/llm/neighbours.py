"""Approximate nearest neighbours by multi-index hashing, reranked on the original vectors.

Indexed rows are hash-partitioned into shards of bounded size, so heavily duplicated vectors cause
no skew, and queries are partitioned into blocks. Each task searches one (shard, block) cell. The
first pass shuffles only codes and computes each query's search radius over the whole index; the
second retrieves every code within that radius and computes exact distances for those rows. Results
do not depend on the sharding.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverbook.llm.arrays import RaggedArray
from coverbook.llm.binary_codes import (
    MultiIndex,
    Quantizer,
    euclidean_distances,
    fit_quantizer,
)
from coverbook.llm.frames import annotate, is_sample_candidate, unit_hash
from coverbook.operators.ranking import top_n_per_group
from coverbook.operators.reuse import write_and_reread

_COMPONENTS_PER_CELL = 2**22
_CANDIDATE_SCHEMA = "query long, query_id long, vec_id long, score double"
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"


@dataclass(frozen=True)
class VectorIndex:
    """All valid rows with their binary codes; ``quantizer`` is None if there are no valid rows.

    ``cell_rows`` is the approximate maximum number of rows per shard or query block.
    """

    rows: DataFrame
    quantizer: Quantizer | None
    cell_rows: int


def _filter_valid_vectors(vectors: DataFrame, vector: str) -> DataFrame:
    df = vectors.select(
        F.col("vec_id").cast("long"),
        F.col(vector).cast("array<double>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < float("inf"))
    is_nonzero = F.exists("vector", lambda value: value != 0)
    return df.where(F.col("vec_id").isNotNull() & is_finite & is_nonzero)


def _to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    array = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return RaggedArray.from_list(array).values.reshape(len(array), -1)


def _quantize_vectors(df: DataFrame, quantizer: Quantizer) -> DataFrame:
    """Materialize rows matching the quantizer's dimension, adding ``code`` and a unique ``row``."""

    def encode(column: pa.Array) -> list:
        codes = quantizer.codes(_to_matrix(column)).view(np.int64)
        return [RaggedArray.from_matrix(codes).to_list()]

    matching_df = df.where(F.size("vector") == len(quantizer.centre))
    encoded_df = annotate(
        matching_df, "code array<long>", lambda: encode, F.col("vector")
    )
    return write_and_reread(
        encoded_df.withColumn("row", F.monotonically_increasing_id())
    )


def build_index(
    vectors: DataFrame,
    *,
    vector: str = "embedding",
    bits: int = 256,
    sample_rows: int = 10_000,
    tuning_k: int = 10,
    tuning_recall: float = 0.99,
    cell_rows: int = 2**16,
    seed: int = 0,
) -> VectorIndex:
    """Build an index that encodes each vector in ``bits`` bits, which must be a multiple of 64.

    The rotations, and the search margin needed to reach ``tuning_recall`` on the ``tuning_k``
    nearest neighbours, are fitted on a hash-based sample of at most ``sample_rows`` distinct
    vectors. Rows are excluded if their ``vec_id`` is null, or their vector is null, all zeros, not
    of the most common dimension, or contains a null or non-finite component.
    """
    if bits <= 0 or bits % 64:
        raise ValueError("bits must be a positive multiple of 64")
    valid_df = _filter_valid_vectors(vectors, vector)
    hashed_df = valid_df.withColumn("draw", unit_hash("vec_id", "vector", F.lit(seed)))
    dimension_counts = hashed_df.groupBy(F.size("vector").alias("dimension")).agg(
        F.count("*").alias("rows"), F.approx_count_distinct("draw").alias("draws")
    )
    most_common = dimension_counts.orderBy(F.desc("rows"), "dimension").first()
    if most_common is None:
        return VectorIndex(valid_df, None, cell_rows)
    matching_df = hashed_df.where(F.size("vector") == most_common.dimension)
    candidates = matching_df.where(is_sample_candidate(sample_rows, most_common.draws))
    sample = _to_matrix(
        candidates.distinct().orderBy("draw").limit(sample_rows).toArrow()["vector"]
    )
    unique_vectors = sample[np.sort(np.unique(sample, axis=0, return_index=True)[1])]
    quantizer = fit_quantizer(unique_vectors, bits, tuning_k, tuning_recall, seed)
    cell_rows = min(cell_rows, -(-_COMPONENTS_PER_CELL // most_common.dimension))
    return VectorIndex(_quantize_vectors(valid_df, quantizer), quantizer, cell_rows)


def _apply_per_cell(
    index: VectorIndex,
    index_rows: DataFrame,
    queries: DataFrame,
    func: Callable,
    schema: str,
) -> DataFrame:
    """Apply ``func`` to every combination of index shard and query block."""
    num_shards, num_blocks = (
        max(-(-df.count() // index.cell_rows), 1) for df in (index_rows, queries)
    )
    # If there are few cells, use smaller shards to keep all cores busy.
    num_shards = max(
        num_shards,
        index_rows.sparkSession.sparkContext.defaultParallelism // num_blocks,
    )

    def group_by_cell(
        df: DataFrame,
        partition_col: str,
        num_partitions: int,
        replica_col: str,
        num_replicas: int,
    ):
        partitioned = df.withColumn(
            partition_col, F.pmod(F.hash("row"), F.lit(num_partitions))
        )
        replicated = partitioned.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        )
        # Set the partition count explicitly, or Spark would coalesce cells that are small in bytes.
        return replicated.repartition(
            2 * num_shards * num_blocks, "shard", "block"
        ).groupBy("shard", "block")

    grouped_shards = group_by_cell(index_rows, "shard", num_shards, "block", num_blocks)
    grouped_blocks = group_by_cell(queries, "block", num_blocks, "shard", num_shards)
    return grouped_shards.cogroup(grouped_blocks).applyInArrow(func, schema)


def _top_k_hamming_distances(k: int, shard: pa.Table, block: pa.Table) -> pa.Table:
    """Return each query's ``k`` smallest Hamming distances in the shard, excluding its own id."""
    distances = np.full((len(block), k), -1)
    if len(shard) and len(block):
        code_index = MultiIndex(_to_matrix(shard["code"]).view(np.uint64))
        ids = shard["vec_id"].to_numpy()
        queries = zip(
            _to_matrix(block["code"]).view(np.uint64), block["vec_id"].to_numpy()
        )
        for row, (query, query_id) in zip(distances, queries):
            top_k = code_index.nearest_distances(query, k, ids != query_id)
            row[: len(top_k)] = top_k
    valid_indices = np.nonzero(distances >= 0)
    return pa.table(
        {
            "row": block["row"].to_numpy()[valid_indices[0]],
            "bits": distances[valid_indices],
        }
    )


def _retrieve_within_radius(shard: pa.Table, block: pa.Table) -> Iterable[np.ndarray]:
    code_index = MultiIndex(_to_matrix(shard["code"]).view(np.uint64))
    return map(
        code_index.within,
        _to_matrix(block["code"]).view(np.uint64),
        block["radius"].to_pylist(),
    )


def _retrieve_all(shard: pa.Table, block: pa.Table) -> Iterable[np.ndarray]:
    return [np.arange(len(shard))] * len(block)


def _rerank(k: int, retrieve: Callable, shard: pa.Table, block: pa.Table) -> pa.Table:
    """Rank the candidates from ``retrieve`` by exact distance and return each query's top ``k``."""
    ids = shard["vec_id"].to_numpy()
    query_ids = block["vec_id"].to_numpy()
    nearest = np.full((len(block), k), -1)
    scores = np.zeros((len(block), k))
    if len(shard) and len(block):
        vectors = _to_matrix(shard["vector"])
        queries = _to_matrix(block["vector"])
        for query_idx, candidates in enumerate(retrieve(shard, block)):
            rows = candidates[ids[candidates] != query_ids[query_idx]]
            distances = euclidean_distances(vectors[rows], queries[query_idx])
            top_k = np.lexsort((ids[rows], distances))[:k]
            nearest[query_idx, : len(top_k)], scores[query_idx, : len(top_k)] = (
                rows[top_k],
                distances[top_k],
            )
    valid_indices = np.nonzero(nearest >= 0)
    return pa.table(
        {
            "query": block["row"].to_numpy()[valid_indices[0]],
            "query_id": query_ids[valid_indices[0]],
            "vec_id": ids[nearest[valid_indices]],
            "score": scores[valid_indices],
        }
    )


def _search_top_k(
    index: VectorIndex, queries: DataFrame, k: int, retrieve: Callable
) -> DataFrame:
    rerank = partial(_rerank, k, retrieve)
    candidates = _apply_per_cell(index, index.rows, queries, rerank, _CANDIDATE_SCHEMA)
    top_k = top_n_per_group(
        candidates, ["query"], [F.col("score"), F.col("vec_id")], k, place="rank"
    )
    return top_k.select("query_id", "rank", "vec_id", "score")


def search(
    index: VectorIndex, queries: DataFrame, k: int = 10, vector: str = "embedding"
) -> DataFrame:
    """Return each query's approximate ``k`` nearest neighbours, or all rows if there are fewer.

    The columns are ``query_id`` (the query's ``vec_id``), ``rank`` (1-based), ``vec_id`` and
    ``score`` (the Euclidean distance in double precision). Ties are broken by the smaller id. Rows
    with the query's own id are excluded. Queries that fail the index's validation return no rows,
    and duplicate queries or indexed rows are not deduplicated.
    """
    if index.quantizer is None:
        return queries.sparkSession.createDataFrame([], _RESULT_SCHEMA)
    encoded_queries = _quantize_vectors(
        _filter_valid_vectors(queries, vector), index.quantizer
    )
    codes_only = (df.drop("vector") for df in (index.rows, encoded_queries))
    distances = _apply_per_cell(
        index, *codes_only, partial(_top_k_hamming_distances, k), "row long, bits long"
    )
    nearest = top_n_per_group(distances, ["row"], [F.col("bits")], k)
    radii = nearest.groupBy("row").agg(
        (F.max("bits") + index.quantizer.margin).alias("radius")
    )
    return _search_top_k(
        index,
        write_and_reread(encoded_queries.join(radii, "row")),
        k,
        _retrieve_within_radius,
    )


def exact_search(
    index: VectorIndex, queries: DataFrame, k: int = 10, vector: str = "embedding"
) -> DataFrame:
    """Like :func:`search`, but by brute force, to measure recall on a few queries."""
    if index.quantizer is None:
        return queries.sparkSession.createDataFrame([], _RESULT_SCHEMA)
    return _search_top_k(
        index,
        _quantize_vectors(_filter_valid_vectors(queries, vector), index.quantizer),
        k,
        _retrieve_all,
    )


def compute_recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of exact neighbours that were retrieved, or 1 if ``exact`` is empty."""
    hits = retrieved.select("query_id", "vec_id", F.lit(1).alias("hit")).distinct()
    joined = exact.join(hits, ["query_id", "vec_id"], "left")
    return joined.agg(F.coalesce(F.avg(F.zeroifnull("hit")), F.lit(1.0))).first()[0]
