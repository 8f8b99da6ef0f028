"""Read lines and members from downloaded CSV files and ZIP archives.

The input is a DataFrame of files with a ``url`` and either ``file_bytes`` or a ``path``
accessible to executors. Python only decompresses; all parsing happens in Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from coverbook.functions.delimited import (
    field_value,
    find_header_position,
    parse_normalized_headers,
    split_fields,
)
from coverbook.functions.text import file_name, matches_glob
from coverbook.operators.reuse import with_columns_once
from coverbook.sources import unpack

ColumnMapping = Mapping[str, Sequence[str]]

# Downloaded bytes per task. Archives expand to about ten times their compressed size.
_MIN_BYTES_PER_TASK = 64 * 2**10
_MAX_BYTES_PER_TASK = 32 * 2**20
_REPARTITION_THRESHOLD_BYTES = 2**20
_LINES_PER_CHUNK = 2**16

_BLOCK_SCHEMA = pa.schema(
    {
        "url": pa.string(),
        "member_name": pa.string(),
        "error": pa.string(),
        "lacks_csv": pa.bool_(),
        "header": pa.string(),
        "first_line_no": pa.int64(),
        "lines": pa.list_(pa.binary()),
    }
)
_MEMBER_SCHEMA = pa.schema(
    {
        "url": pa.string(),
        "member_no": pa.int32(),
        "member_name": pa.string(),
        "size_bytes": pa.int64(),
        "is_first_csv": pa.bool_(),
        "data_lines": pa.int64(),
        "header": pa.string(),
    }
)


def filter_files_by_name(files: DataFrame, pattern: str) -> DataFrame:
    """Keep files whose name matches a case-sensitive pattern, where ``*`` is a wildcard."""
    url = F.col("url")
    literal_parts = pattern.split("*")
    # The first two predicates are pushed down, letting the Parquet reader skip other datasets.
    return files.where(
        url.endswith(literal_parts[-1])
        & url.contains(literal_parts[0])
        & matches_glob(file_name(url), pattern)
    )


def download_size(files: DataFrame) -> Column:
    """Return the recorded file size in bytes, falling back to the content length."""
    content_length = F.length("file_bytes").cast("bigint")
    return (
        F.coalesce("size_bytes", content_length)
        if "size_bytes" in files.columns
        else content_length
    )


def _unpack_files(
    files: DataFrame, read_fn: Callable, schema: pa.Schema, *rebalance_keys: Column
) -> DataFrame:
    """Unpack files with parallelism based on their sizes, regardless of the input partitioning.

    Downstream operations run in the task that unpacked the file, so no text is shuffled. Files
    above the per-task size limit are the exception: they must be unpacked sequentially, but parsing
    costs far more, so their rows are rebalanced across the cluster by ``rebalance_keys``.
    """
    size = F.zeroifnull(download_size(files))
    file_count, total_bytes, min_size, max_size = files.agg(
        F.count("*"), *(F.zeroifnull(agg_fn(size)) for agg_fn in (F.sum, F.min, F.max))
    ).first()
    bytes_per_core = -(
        -total_bytes // files.sparkSession.sparkContext.defaultParallelism
    )
    bytes_per_task = min(max(bytes_per_core, _MIN_BYTES_PER_TASK), _MAX_BYTES_PER_TASK)
    num_tasks = min(file_count, -(-total_bytes // bytes_per_task))
    path = (
        "path" if "path" in files.columns else F.lit(None).cast("string").alias("path")
    )

    def unpack_subset(subset: DataFrame) -> DataFrame:
        projected = subset.select("url", "file_bytes", path)
        repartitioned = projected.repartition(num_tasks) if num_tasks > 1 else projected
        unpack_fn = partial(unpack.rows_per_file, read_fn, schema)
        return repartitioned.mapInArrow(unpack_fn, from_arrow_schema(schema))

    size_limit = max(bytes_per_task, _REPARTITION_THRESHOLD_BYTES)
    if max_size <= size_limit or not rebalance_keys:
        return unpack_subset(files)
    large_file_rows = unpack_subset(files.where(size > size_limit)).withColumn(
        "part", F.xxhash64(*rebalance_keys)
    )
    rebalanced = large_file_rows.hint("rebalance", "part").drop("part")
    return (
        rebalanced
        if min_size > size_limit
        else rebalanced.union(unpack_subset(files.where(size <= size_limit)))
    )


def _lines(
    files: DataFrame, read_fn: Callable, columns: ColumnMapping, upper_case: bool = True
) -> DataFrame:
    chunk_id = F.floor(F.col("first_line_no") / _LINES_PER_CHUNK)
    blocks = _unpack_files(
        files, read_fn, _BLOCK_SCHEMA, F.col("url"), F.col("member_name"), chunk_id
    )
    with_headers = blocks.withColumn(
        "headings", parse_normalized_headers("header", upper_case)
    ).withColumns(
        {
            f"{name}_at": find_header_position("headings", *aliases)
            for name, aliases in columns.items()
        }
    )
    exploded = with_headers.select(
        "*", F.posexplode_outer("lines").alias("offset", "bytes")
    )
    lines = exploded.withColumn("line", F.col("bytes").cast("string"))
    records = lines.where(~F.col("line").eqNullSafe(""))
    return with_columns_once(records, fields=split_fields("line")).select(
        "url",
        "member_name",
        "error",
        "lacks_csv",
        (F.col("first_line_no") + F.col("offset")).alias("line_no"),
        "line",
        "headings",
        "fields",
        (F.array_size("fields") - F.array_size("headings")).alias("surplus"),
        *(
            field_value(F.try_element_at("fields", f"{name}_at")).alias(name)
            for name in columns
        ),
    )


def identity_mapping(*names: str) -> dict[str, list[str]]:
    """Map each column to a source header of the same name in upper case."""
    return {name: [name.upper()] for name in names}


def read_lines(
    files: DataFrame, encoding: str, columns: ColumnMapping, upper_case: bool = True
) -> DataFrame:
    """Read the non-empty data lines of each uncompressed CSV file, with all fields as strings.

    ``columns`` maps each column to its header aliases. File headers are trimmed and, if
    ``upper_case`` is set, upper-cased. The first alias found in a file is used, even if its field
    is empty. Empty fields, missing trailing fields and absent columns are null.

    Each row also includes ``url``, ``line_no`` (the header is line 1), ``surplus`` (its field count
    minus the header's), the raw ``headings`` and ``fields``, and the decoded ``line``. Invalid
    bytes in UTF-8 lines are preserved so that ``is_valid_utf8`` can detect them.
    """
    lines = _lines(
        files, partial(unpack.text_blocks, encoding=encoding), columns, upper_case
    )
    return lines.drop("member_name", "error", "lacks_csv")


def read_archives(
    files: DataFrame,
    encoding: str,
    columns: ColumnMapping,
    first_member_only: bool = False,
) -> DataFrame:
    """Read the ``.csv`` members of ZIP archives like :func:`read_lines`, adding ``member_name``.

    Each archive also produces a status row with a null ``line_no`` and a ``lacks_csv`` flag, so a
    single scan also covers empty and corrupt archives. An archive that cannot be fully read
    produces only that row, with the cause in ``error``.
    """
    read_fn = partial(
        unpack.archive_blocks, encoding=encoding, first_member_only=first_member_only
    )
    return _lines(files, read_fn, columns)


def read_unpacked(files: DataFrame, encoding: str, columns: ColumnMapping) -> DataFrame:
    """Read uncompressed files like :func:`read_archives`, treating each as a one-member archive."""
    lines = _lines(files, partial(unpack.file_blocks, encoding=encoding), columns)
    return lines.withColumn("member_name", file_name("url"))


def list_members(files: DataFrame, encoding: str) -> DataFrame:
    """List the members of ZIP archives, with each CSV's ``header`` and ``data_lines``."""
    return _unpack_files(
        files, partial(unpack.archive_members, encoding=encoding), _MEMBER_SCHEMA
    )
