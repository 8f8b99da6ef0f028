"""Readers for a mirror of the regulator's published files.

An external mirroring tool handles downloads. These readers use its copy in shared storage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverbook.errors import UnusableStorageError
from coverbook.filesystem import Folder
from coverbook.task_files import to_arrow_uri

_INDEX_PAGE = "index.html"


def _received_at(modification_time: str) -> Column:
    return F.col(modification_time).cast("timestamp_ntz").alias("received_at")


def _read_files_recursively(
    spark: SparkSession, folder: str, pattern: str = "*"
) -> DataFrame:
    reader = spark.read.format("binaryFile")
    return reader.options(recursiveFileLookup=True, pathGlobFilter=pattern).load(folder)


def mirrored_files(spark: SparkSession, folder: str) -> DataFrame:
    """List mirrored files as ``source_files`` without reading or copying their contents.

    Tasks later stream each file from its path, so a file may exceed the row size limit.
    Raises :class:`UnusableStorageError` if tasks do not support the storage scheme.
    """
    try:
        to_arrow_uri(folder if "://" in folder else Folder(spark, folder).uri)
    except ValueError as exc:
        raise UnusableStorageError(str(exc)) from exc
    files_df = _read_files_recursively(spark, folder).where(
        ~F.col("path").endswith(f"/{_INDEX_PAGE}")
    )
    return files_df.select(
        F.col("path").alias("url"),
        _received_at("modificationTime"),
        F.lit(None).cast("binary").alias("file_bytes"),
        "path",
        F.col("length").alias("size_bytes"),
    )


def mirrored_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read the saved index page of each mirrored folder as ``listing_pages``."""
    return _read_files_recursively(spark, folder, _INDEX_PAGE).select(
        F.xxhash64("path").alias("page_id"),
        F.left("path", F.length("path") - len(_INDEX_PAGE)).alias("url"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("html"),
        _received_at("modificationTime"),
    )
