"""Random-access binary storage for a tokenized corpus as a single sequence of token ids.

A store is a folder. ``shards/`` contains files in the :mod:`.addressable_codes` format, whose names
sort in sequence order. The ``manifest`` Parquet table records each shard's start position. It is
written last and lists only files from task attempts that Spark committed, so a failed or retried
task can leave an orphaned file but cannot corrupt the store.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverbook.filesystem import Folder
from coverbook.llm.addressable_codes import Shard, encode_shard
from coverbook.llm.arrays import RaggedArray
from coverbook.llm.byte_pairs import BytePairEncoder, broadcast_encoder
from coverbook.llm.frames import map_batches, salted_join, split_batches, utf8
from coverbook.operators.ranking import with_running_totals
from coverbook.operators.reuse import write_and_reread
from coverbook.task_files import locate

_MANIFEST_SCHEMA = "file string, start long, n_tokens long, n_docs long, n_bytes long"
_SHARDS_PER_TASK = 8
_POSITIONS_PER_BUCKET = 2**20


def _batch_into_shards(
    batches: Iterable[pa.RecordBatch], shard_tokens: int
) -> Iterator[pa.RecordBatch]:
    buffer, n_tokens = [], 0
    for batch in batches:
        buffer.append(batch)
        n_tokens += batch["ids"].total_values_length // 4
        if n_tokens >= shard_tokens:
            yield pa.concat_batches(buffer)
            buffer, n_tokens = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _write_shards(
    folder: str,
    encoder: Callable[[], BytePairEncoder],
    end_id: int,
    shard_tokens: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def tokenize_batches() -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, max(shard_tokens // 4, 1)):
            ids = encoder().encode(RaggedArray.from_binary(batch["text"]))
            terminated_ids = np.insert(ids.values, ids.offsets[1:], end_id)
            sequences = RaggedArray.from_lengths(terminated_ids, ids.lengths + 1)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": sequences.to_binary()}
            )

    filesystem, shard_dir = locate(f"{folder}/shards")
    filesystem.create_dir(shard_dir)
    for shard_index, shard in enumerate(
        _batch_into_shards(tokenize_batches(), shard_tokens)
    ):
        documents = RaggedArray.from_binary(shard["ids"], np.uint32)
        name = f"{TaskContext.get().partitionId():07d}-{shard_index:06d}-{uuid.uuid4().hex[:12]}.dac"
        with filesystem.open_output_stream(f"{shard_dir}/{name}") as file:
            size = file.write(encode_shard(shard["doc_id"], documents))
        counts = {
            "n_tokens": len(documents.values),
            "n_docs": len(documents),
            "n_bytes": size,
        }
        yield pa.RecordBatch.from_pylist([{"file": name, **counts}])


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str | Path,
    *,
    text: str = "text",
    end_id: int = 0,
    shard_tokens: int = 2**22,
) -> None:
    """Tokenize each full text, append ``end_id``, and write the results in ``doc_id`` order.

    ``folder`` must be on storage shared by all executors and must not already contain a store. A
    shard is closed at a document boundary once it reaches ``shard_tokens`` tokens. Null text is
    treated as empty and produces only ``end_id``. Null document ids sort first, ties are ordered by
    text, and duplicate rows are preserved. Empty input produces an empty store.
    """
    store = Folder(docs.sparkSession, folder)
    if store.has("manifest"):
        raise FileExistsError(f"{folder} already holds a token store")
    inputs = docs.select(utf8(text).alias("text"), F.col("doc_id").cast("long"))
    # A text prefix spreads a skewed doc_id across partitions while keeping range bounds small.
    partitioned = inputs.repartitionByRange("doc_id", F.substring("text", 1, 64))
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)
    write_partition = partial(_write_shards, store.uri, encoder, end_id, shard_tokens)
    sorted_docs = partitioned.sortWithinPartitions("doc_id", "text")
    files = map_batches(
        sorted_docs,
        write_partition,
        "file string, n_tokens long, n_docs long, n_bytes long",
    )
    cumulative = with_running_totals(
        write_and_reread(files), [], [F.col("file")], tokens=F.col("n_tokens")
    )
    start = (F.col("running_tokens") - F.col("n_tokens")).alias("start")
    manifest = cumulative.select("file", start, "n_tokens", "n_docs", "n_bytes")
    manifest.write.parquet(f"{folder}/manifest")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """List a store's shards with their start position, token count, document count and size."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def _read_shards(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, shard_dir = locate(f"{folder}/shards")
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with filesystem.open_input_file(f"{shard_dir}/{entry['file']}") as file:
            shard = Shard(file)
            doc_ids, documents = shard.doc_ids(), shard.documents()
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "start": entry["start"] + documents.starts,
                "n_tokens": documents.lengths,
                "ids": documents.to_binary().cast(pa.binary()),
            }
        )


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stored document's ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    The ids are little-endian unsigned 32-bit integers, ready for ``numpy.frombuffer``.
    """
    manifest = read_manifest(spark, folder)
    n_partitions = max(
        manifest.count() // _SHARDS_PER_TASK, spark.sparkContext.defaultParallelism
    )
    return manifest.repartitionByRange(n_partitions, "file").mapInArrow(
        partial(_read_shards, Folder(spark, folder).uri),
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _read_tokens(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, shard_dir = locate(f"{folder}/shards")
    for batch in batches:
        for name in batch["file"].unique():
            lookups = batch.filter(pc.equal(batch["file"], name))
            with filesystem.open_input_file(f"{shard_dir}/{name}") as file:
                ids = list(map(Shard(file).token, lookups["place"].to_pylist()))
            yield pa.record_batch({"position": lookups["position"], "token_id": ids})


def lookup_tokens(positions: DataFrame, folder: str) -> DataFrame:
    """Return the ``token_id`` at each distinct ``position`` without decoding adjacent tokens.

    Null and out-of-range positions are dropped.
    """
    spark = positions.sparkSession
    first = F.col("start")
    last = F.col("start") + F.col("n_tokens") - 1
    buckets = F.sequence(
        *(F.floor(bound / _POSITIONS_PER_BUCKET) for bound in (first, last))
    )
    files = read_manifest(spark, folder).withColumn("bucket", F.explode(buckets))
    lookups = positions.select(F.col("position").cast("long")).distinct()
    lookups = lookups.withColumn(
        "bucket", F.floor(F.col("position") / _POSITIONS_PER_BUCKET)
    )
    read_partition = partial(_read_tokens, Folder(spark, folder).uri)
    return (
        salted_join(lookups, files, "bucket", "position")
        .where(F.col("position").between(first, last))
        .select("file", "position", (F.col("position") - first).alias("place"))
        .sortWithinPartitions("position")
        .mapInArrow(read_partition, "position long, token_id long")
    )
