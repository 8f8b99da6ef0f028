"""Read uncompressed ``;``-delimited files with Spark's CSV reader, which can split large files."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from coverbook.functions.delimited import SEPARATOR
from coverbook.functions.text import quoted_column

UTF_8 = "utf-8"
LATIN_1 = "iso-8859-1"
WINDOWS_1252 = "windows-1252"

_PARSE_MODES = {"pad": "PERMISSIVE", "drop": "DROPMALFORMED", "fail": "FAILFAST"}

# The only bytes that Windows-1252 and Latin-1 decode differently.
_WINDOWS_BYTES = bytes(range(0x80, 0xA0))


def _build_csv_reader(spark: SparkSession, encoding: str) -> DataFrameReader:
    return spark.read.options(sep=SEPARATOR, quote='"', escape='"', encoding=encoding)


def _as_windows_1252(latin_1_text: Column) -> Column:
    windows_chars = _WINDOWS_BYTES.decode(WINDOWS_1252, "replace")
    return F.translate(latin_1_text, _WINDOWS_BYTES.decode(LATIN_1), windows_chars)


def read_csv(
    spark: SparkSession,
    path: str,
    encoding: str = UTF_8,
    ragged: Literal["pad", "drop", "fail"] = "fail",
) -> DataFrame:
    """Read a file, folder or glob of CSV files with a common header, with all columns as strings.

    ``ragged`` controls how lines with too few or too many fields are handled: ``pad`` null-pads or
    truncates them, ``fail`` fails the job, and ``drop`` skips them along with lines containing
    invalid UTF-8. A header mismatch fails the job to prevent misaligned columns; use
    :func:`coverbook.sources.downloads.read_lines` for files with different schemas.
    """
    # Spark's reader does not support Windows-1252, so read as Latin-1 and remap the characters.
    is_windows_1252 = encoding == WINDOWS_1252
    reader = _build_csv_reader(spark, LATIN_1 if is_windows_1252 else encoding)
    # With column pruning, malformed line detection would depend on the columns selected.
    df = reader.options(
        header=True,
        enforceSchema=False,
        mode=_PARSE_MODES[ragged],
        columnPruning=ragged == "pad",
    ).csv(path)
    columns = {name: quoted_column(name) for name in df.columns}
    if is_windows_1252:
        return df.withColumns(
            {name: _as_windows_1252(column) for name, column in columns.items()}
        )
    if encoding == UTF_8 and ragged == "drop":
        return df.where(
            ~F.concat_ws("", *columns.values()).contains("\N{REPLACEMENT CHARACTER}")
        )
    return df


def read_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read a UTF-8 sheet as strings. Unlike Spark's reader, preserve duplicate column names."""
    header = _build_csv_reader(spark, UTF_8).csv(path).first()
    df = _build_csv_reader(spark, UTF_8).csv(path, header=True, multiLine=True)
    return df.toDF(
        *(
            raw_name or spark_name
            for raw_name, spark_name in zip(header or (), df.columns)
        )
    )
