"""Context counts stored as a Spark table that scales with the corpus.

Keys are range-partitioned into shards, and each row packs keys from a single shard. A task loads
one shard at a time, so no machine ever holds the whole table in memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from coverbook.llm import snippets
from coverbook.llm.arrays import RaggedArray
from coverbook.llm.context_counts import KeyCounts, LogitTable, unique_keys
from coverbook.llm.frames import map_batches
from coverbook.operators.reuse import write_and_reread

COUNTS_SCHEMA = "shard int, keys binary, small_counts binary, large_counts binary"

_TEXT_PER_SHARD = 2**22
_KEYS_PER_SUM = 2**21
_LARGE_COUNT = 255
_REQUEST_SCHEMA = "shard int, keys binary, asked_by long"
_LOGITS_SCHEMA = "keys binary, logits binary"
_RESPONSE_SCHEMA = f"answer_to long, {_LOGITS_SCHEMA}"


def _pack_rows(rows: RaggedArray) -> pa.Array:
    return rows.to_binary().cast(pa.binary())


def _unpack_rows(
    column: pa.Array | pa.ChunkedArray, dtype: type = np.uint64
) -> RaggedArray:
    array = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return RaggedArray.from_binary(array, dtype)


def _assign_shards(keys: np.ndarray, shards: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(
        np.int32
    )


def _partition_by_shard(
    keys: np.ndarray, shards: int
) -> tuple[np.ndarray, RaggedArray]:
    """Partition sorted keys by shard, returning the non-empty shards' IDs and their keys."""
    shard_ids = _assign_shards(keys, shards)
    starts = np.flatnonzero(np.diff(shard_ids, prepend=-1))
    return shard_ids[starts], RaggedArray(keys, np.append(starts, len(keys)))


def pack_counts(counts: KeyCounts, shards: int) -> pa.RecordBatch:
    """Pack counts into one row per shard. Each takes one byte; rare large counts are stored separately."""
    shard_ids, keys = _partition_by_shard(counts.keys, shards)
    small_counts = RaggedArray(
        counts.times.clip(max=_LARGE_COUNT).astype(np.uint8), keys.offsets
    )
    large_counts = RaggedArray(counts.times, keys.offsets).where(
        small_counts.values == _LARGE_COUNT
    )
    columns = [
        pa.array(shard_ids),
        *map(_pack_rows, (keys, small_counts, large_counts)),
    ]
    return pa.record_batch(
        columns, names=["shard", "keys", "small_counts", "large_counts"]
    )


def counts_in(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a batch of packed count rows into ``(keys, counts)`` arrays."""
    counts = _unpack_rows(rows["small_counts"], np.uint8).values.astype(np.int64)
    counts[counts == _LARGE_COUNT] = _unpack_rows(rows["large_counts"], np.int64).values
    return _unpack_rows(rows["keys"]).values, counts


def _sum_in_batches(
    partial_counts: Iterable[tuple[np.ndarray, np.ndarray]],
) -> Iterator[KeyCounts]:
    """Sum consecutive partial counts in batches to limit memory use."""
    buffer, size = [], 0
    for keys, counts in partial_counts:
        buffer.append((keys, counts))
        size += len(keys)
        if size >= _KEYS_PER_SUM:
            total = KeyCounts.total(buffer)
            buffer = []
            size = 0
            yield total
    if buffer:
        yield KeyCounts.total(buffer)


def merge_counts(partial_counts: Iterable[tuple[np.ndarray, np.ndarray]]) -> KeyCounts:
    """Sum ``(keys, counts)`` pairs by key, buffering about twice the number of distinct keys."""
    buffer = []
    for counts in _sum_in_batches(partial_counts):
        buffer.append(counts)
        if sum(len(entry.keys) for entry in buffer) >= 2 * len(buffer[0].keys):
            buffer = [KeyCounts.total(buffer)]
    return buffer[0] if len(buffer) == 1 else KeyCounts.total(buffer)


def _count_partition(
    shards: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return (
        pack_counts(counts, shards)
        for counts in _sum_in_batches(_sum_in_batches(snippets.occurrences(batches)))
    )


def _lookup_logits(
    requests: pa.Table, shard: pa.Table, leave_one_out: bool
) -> pa.Table:
    """Look up the logits for each request, omitting keys whose logits are all zero."""
    keys = _unpack_rows(requests["keys"])
    logits = KeyCounts.total(map(counts_in, shard.to_batches())).logits(
        keys.values, leave_one_out
    )
    informative_keys = keys.where(logits != 0)
    packed = map(
        _pack_rows,
        (informative_keys, RaggedArray(logits[logits != 0], informative_keys.offsets)),
    )
    return pa.table(
        [requests["asked_by"], *packed], names=["answer_to", "keys", "logits"]
    )


def build_logit_table(rows: pa.Table) -> LogitTable:
    """Build a lookup table from the packed ``keys`` and ``logits`` columns."""
    return LogitTable(
        _unpack_rows(rows["keys"]).values, _unpack_rows(rows["logits"]).values
    )


@dataclass(frozen=True)
class ContextTable:
    """Sharded context counts, with one packed row per non-empty shard."""

    rows: DataFrame
    shards: int

    def commonest(self, max_keys: int) -> LogitTable:
        """Collect the logits of each shard's most frequent keys, up to ``max_keys`` in total."""
        keys_per_shard = max_keys // self.shards

        def select_top_keys(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in (
                batch.slice(i, 1) for batch in batches for i in range(len(batch))
            ):
                counts = KeyCounts(*counts_in(row))
                keys = counts.keys[
                    np.argsort(-counts.times, kind="stable")[:keys_per_shard]
                ]
                columns = [
                    pa.array([array.tobytes()]) for array in (keys, counts.logits(keys))
                ]
                yield pa.record_batch(columns, names=["keys", "logits"])

        keys, logits = map(
            _unpack_rows,
            map_batches(self.rows, select_top_keys, _LOGITS_SCHEMA).toArrow().columns,
        )
        return LogitTable(keys.values, logits.values, ranks=keys.places())

    def look_up(
        self,
        bundles: DataFrame,
        extract_keys: Callable[[pa.Table], Iterable[np.ndarray]],
        leave_one_out: bool = False,
    ) -> DataFrame:
        """Look up logits for the keys that ``extract_keys`` returns for each ``bundle`` group.

        Keys are deduplicated per bundle. Output rows carry the bundle ID in ``answer_to``; read them
        with :func:`build_logit_table`. For ``leave_one_out``, see :meth:`.context_counts.KeyCounts.logits`.
        """
        shards = self.shards

        def build_requests(bundle: pa.Table) -> pa.Table:
            shard_ids, keys = _partition_by_shard(
                unique_keys(np.concatenate(list(extract_keys(bundle)))), shards
            )
            bundle_ids = pa.repeat(bundle["bundle"][0], len(keys))
            return pa.table(
                {"shard": shard_ids, "keys": _pack_rows(keys), "asked_by": bundle_ids}
            )

        def build_responses(requests: pa.Table, shard: pa.Table) -> pa.Table:
            return _lookup_logits(requests, shard, leave_one_out)

        requests = (
            bundles.groupBy("bundle")
            .applyInArrow(build_requests, _REQUEST_SCHEMA)
            .groupBy("shard")
        )
        return requests.cogroup(self.rows.groupBy("shard")).applyInArrow(
            build_responses, _RESPONSE_SCHEMA
        )


def aggregate_shard_counts(partial_counts: DataFrame, shards: int) -> DataFrame:
    """Aggregate partial counts into one row per shard and materialize the result."""

    def merge_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pack_counts(merge_counts(map(counts_in, batches)), shards)

    return write_and_reread(
        partial_counts.groupBy("shard").applyInArrow(merge_shard, COUNTS_SCHEMA)
    )


def count_contexts(snippet_counts: DataFrame, size: int) -> ContextTable:
    """Count every (context, byte) pair in ``snippet_counts``, which holds ``size`` bytes in total."""
    shards = size // _TEXT_PER_SHARD + 1
    return ContextTable(
        aggregate_shard_counts(
            map_batches(
                snippet_counts, partial(_count_partition, shards), COUNTS_SCHEMA
            ),
            shards,
        ),
        shards,
    )
