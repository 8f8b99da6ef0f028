"""Lossless round-trip tests for the token store's directly addressable codes (DACs)."""

import zlib
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from coverbook.llm import jobs, token_store
from coverbook.llm.addressable_codes import Shard, encode_shard
from coverbook.llm.arrays import RaggedArray
from tests.llm.support import EDGE_CASE_ROWS
from tests.support import assert_rows


def expected_store_rows(encode, records):
    """Yield each document's ID, start offset, token count and token bytes, in storage order."""
    start = 0
    for doc_id, text in sorted(
        records, key=lambda r: (r[0] is not None, r[0], r[1] or "")
    ):
        ids = np.array([*encode(text).ids, 0], "<u4")
        yield doc_id, start, len(ids), ids.tobytes()
        start += len(ids)


def make_shard(ids):
    return encode_shard(
        pa.array([7]), RaggedArray.from_lengths(ids.astype(np.uint32), [len(ids)])
    )


@pytest.mark.parametrize("different", [1, 256, 257, 70_000])
def test_random_access_reads_few_bytes_per_token(different):
    rng = np.random.default_rng(0)
    ids = 2**32 - 1 - rng.permutation(np.arange(100_000) % different)
    reader = pa.BufferReader(make_shard(ids))
    read_sizes = []

    def read_at(size, position):
        read_sizes.append(size)
        return reader.read_at(size, position)

    shard = Shard(SimpleNamespace(read_at=read_at, size=reader.size))
    assert np.array_equal(shard.documents().values, ids)
    for position in [0, 511, 512, 99_999, *rng.integers(100_000, size=500).tolist()]:
        read_sizes.clear()
        assert shard.token(position) == ids[position] and sum(read_sizes) < 150
    with pytest.raises(IndexError):
        shard.token(100_000)


def test_rejects_truncated_file():
    with pytest.raises(ValueError):
        Shard(pa.BufferReader(make_shard(np.arange(1000))[:-1]))


def test_sample_round_trips_in_order(spark, sample_dir, sample_texts, encode, out_dir):
    expected = [
        (*row[:3], zlib.crc32(row[3]))
        for row in expected_store_rows(encode, sample_texts.items())
    ]
    assert_rows(jobs.stored_token_ids(spark, sample_dir, out_dir), expected)
    total_bytes = sum(file.stat().st_size for file in Path(out_dir, "shards").iterdir())
    assert total_bytes < 1.6 * sum(row[2] for row in expected)


def test_edge_case_rows_with_multiple_shards_and_orphan_file(
    spark, odd_docs, tokenizer_path, encode, out_dir
):
    token_store.write_token_store(odd_docs, out_dir, tokenizer_path, shard_tokens=10)
    # Simulate a partial file left behind by an executor lost mid-write.
    Path(out_dir, "shards", "0000000-000000-lost.dac").write_bytes(b"DAC1")
    expected = list(expected_store_rows(encode, EDGE_CASE_ROWS))
    assert_rows(token_store.read_documents(spark, out_dir), expected)

    ids = np.frombuffer(b"".join(row[3] for row in expected), "<u4").tolist()
    valid_positions = [*range(200), *range(len(ids) - 1, 200, -997)]
    positions_df = spark.createDataFrame(
        zip([None, -1, len(ids), 0, *valid_positions]), "position long"
    )
    assert_rows(
        token_store.lookup_tokens(positions_df, out_dir),
        [(pos, ids[pos]) for pos in valid_positions],
    )
    with pytest.raises(FileExistsError):
        token_store.write_token_store(odd_docs, out_dir, tokenizer_path)


def test_empty_input_writes_empty_store(spark, no_docs, tokenizer_path, out_dir):
    token_store.write_token_store(no_docs, out_dir, tokenizer_path)
    assert token_store.read_documents(spark, out_dir).isEmpty()
