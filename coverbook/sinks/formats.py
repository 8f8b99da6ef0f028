"""CSV and JSON report writers for users and the dashboard. Each writes to a new folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverbook.filesystem import Folder
from coverbook.functions.delimited import SEPARATOR
from coverbook.operators.latest import union_by_name

# Name of the single output file in each version of a JSON report.
JSON_FILE = "report.json"

_KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}


def write_csv(
    rows: DataFrame,
    path: str,
    order_by: Sequence[str] = (),
    folder_per: str | None = None,
    encoding: str = "utf-8",
) -> None:
    """Write ``;``-delimited part files, each with a header, without trimming values.

    With ``order_by``, rows are sorted across part files in file name order, nulls last.
    Alternatively, ``folder_per`` partitions the output by a column; empty partitions are omitted.
    """
    if order_by:
        rows = rows.orderBy(*map(F.asc_nulls_last, order_by))
    writer = rows.write.partitionBy(folder_per) if folder_per else rows.write
    writer.csv(
        path,
        sep=SEPARATOR,
        header=True,
        escape='"',
        encoding=encoding,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_json_lines(rows: DataFrame, path: str) -> None:
    """Write one JSON document per line, in unescaped UTF-8. Use this format for large outputs."""
    rows.write.options(**_KEEP_NULLS_OPTIONS).json(path)


def _write_json_file(single_partition: DataFrame, path: str) -> None:
    single_partition.write.text(path)
    folder = Folder(single_partition.sparkSession, path)
    (part_file,) = (name for name in folder.names() if name.startswith("part-"))
    folder.rename(part_file, JSON_FILE)


def write_json_array(summary: DataFrame, path: str, order_by: Sequence[str]) -> None:
    """Write an aggregated report to a single file as a JSON array, one record per line.

    A single file requires a single task, but it streams records instead of holding all in memory.
    """
    records = summary.select(
        *order_by,
        F.lit(1).alias("_part"),
        F.to_json(F.struct("*"), _KEEP_NULLS_OPTIONS).alias("_text"),
    )
    brackets = summary.sparkSession.sql(
        "VALUES (0, '['), (2, ']') AS brackets(_part, _text)"
    )
    lines = union_by_name(records, brackets).repartition(1)
    sorted_lines = lines.sortWithinPartitions("_part", *map(F.asc_nulls_last, order_by))
    needs_comma = (F.monotonically_increasing_id() > 1) & (F.col("_part") == 1)
    _write_json_file(
        sorted_lines.select(F.concat_ws("", F.when(needs_comma, ","), "_text")), path
    )


def write_yearly_json(years: DataFrame, path: str, under: str | None = None) -> None:
    """Write one row per ``ano`` as a sorted, pretty-printed JSON array, optionally under a key.

    Years have four digits, which bounds the size of the collected array.
    """
    record = F.struct("ano", *(name for name in years.columns if name != "ano"))
    document = F.sort_array(F.collect_list(record))
    if under:
        document = F.struct(document.alias(under))
    _write_json_file(
        years.agg(F.to_json(document, {**_KEEP_NULLS_OPTIONS, "pretty": "true"})), path
    )
