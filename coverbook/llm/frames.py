"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from coverbook.llm.arrays import RaggedArray, split_by_weight

SLICE_BYTES = 2**20
"""Approximate bytes of text passed to NumPy at a time. This and the longest text bound task memory."""

_BYTES_PER_ROW = 64
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def utf8(text: str) -> Column:
    """Convert a text column to valid UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.make_valid_utf8(F.col(text).cast("string")), F.lit("")).cast(
        "binary"
    )


def excerpt(text: str, size: int) -> Column:
    """Extract ``size`` bytes at an offset derived from the text's hash, or the whole text if shorter."""
    num_offsets = F.greatest(F.octet_length(utf8(text)) - size + 1, F.lit(1))
    return F.substring(
        utf8(text), (F.pmod(F.xxhash64(text), num_offsets) + 1).cast("int"), size
    )


def unit_hash(*columns: Column | str) -> Column:
    """Hash columns to a pseudorandom number in [0, 1] that is stable across task retries."""
    return F.xxhash64(*columns) / 2.0**64 + 0.5


def is_sample_candidate(sample_size: int, population_size: Column | int) -> Column:
    """Check whether a row's ``draw``, a :func:`unit_hash`, may be among the ``sample_size`` smallest.

    About twice that many rows pass. Without this prefilter, every task would send its local top-k
    rows to a single node.
    """
    return F.col("draw") * population_size <= 2 * sample_size + 50


def identity(text: str) -> Column:
    """Build a non-null composite key that distinguishes documents with duplicate or null IDs."""
    return F.struct(F.col("doc_id"), F.xxhash64(text).alias("text_hash"))


def temp_column_name() -> str:
    """Generate a temporary column name that cannot collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def _slice_by_bytes(column: pa.Array, target_bytes: int) -> Iterator[slice]:
    length_fn = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    return split_by_weight(
        length_fn(column).fill_null(0).to_numpy() + _BYTES_PER_ROW, target_bytes
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a task's batches so that the first column of each holds about ``target_bytes`` bytes."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in _slice_by_bytes(batch.column(0), target_bytes)
    )


def iter_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[RaggedArray]:
    """Yield the first column of a task's batches as bytes, one slice at a time."""
    return (
        RaggedArray.from_binary(batch.column(0)) for batch in split_batches(batches)
    )


def _set_default_batch_size(df: DataFrame) -> None:
    """Limit Arrow batches to a few slices instead of 64 MB, unless the session already sets a size."""
    conf = df.sparkSession.conf
    conf.set(
        _ARROW_BATCH_BYTES_CONF, conf.get(_ARROW_BATCH_BYTES_CONF, str(4 * SLICE_BYTES))
    )


def map_batches(df: DataFrame, func: Callable, schema: str) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches, producing any number of output rows."""
    _set_default_batch_size(df)
    return df.mapInArrow(func, schema)


def annotate(
    df: DataFrame,
    schema: str,
    make_transform: Callable[[], Callable[..., Sequence[np.ndarray | pa.Array]]],
    *inputs: Column,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns of ``schema``, replacing any of the same name, without a shuffle.

    ``make_transform`` runs once per task and returns a function that maps slices of ``inputs`` to
    the new columns. Slices are sized by the first input. Only ``inputs`` are serialized to Python.
    """
    _set_default_batch_size(df)
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(return_type))

    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = make_transform()
        for batch in batches:
            for row_slice in _slice_by_bytes(batch.field(0), slice_bytes):
                columns = zip(
                    transform(*batch[row_slice].flatten()), fields, strict=True
                )
                arrays = [
                    pa.array(column).cast(field.type) for column, field in columns
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    input_struct = F.struct(
        *(column.alias(f"input_{i}") for i, column in enumerate(inputs))
    )
    result_col = temp_column_name()
    # Wrap the UDF in a generator; with a plain projection, filter pushdown would duplicate the call.
    result_expr = F.explode(
        F.array(F.arrow_udf(compute_columns, return_type)(input_struct))
    )
    new_columns = {name: F.col(result_col)[name] for name in return_type.names}
    return (
        df.withColumn(result_col, result_expr).withColumns(new_columns).drop(result_col)
    )


def salt(df: DataFrame, *salt_cols: str) -> Column:
    """Return a salt with one possible value per shuffle partition, stable across task retries."""
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return F.pmod(F.xxhash64(*salt_cols), F.lit(num_salts))


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    salt_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join a DataFrame with skewed keys to a lookup table that is too large to broadcast.

    Rows are salted with a hash of ``salt_col``. Each lookup row is replicated only for the salts
    that occur with its key, so a rare key needs one copy and a hot key never overloads one task.
    """
    salted_df = df.withColumn("_salt", salt(df, salt_col))
    replicated_df = (
        salted_df.select(join_key, "_salt").distinct().join(lookup_df, join_key)
    )
    return salted_df.join(replicated_df, [join_key, "_salt"], how).drop("_salt")


def filter_by(
    docs: DataFrame,
    text: str,
    add_metrics: Callable[[DataFrame], DataFrame],
    condition: Column,
) -> DataFrame:
    """Filter on the columns ``add_metrics`` derives from ``text``, returning matching rows unchanged."""
    wrapped = docs.select(F.col(text).alias("text"), F.struct("*").alias("row"))
    return add_metrics(wrapped).where(condition).select("row.*")
