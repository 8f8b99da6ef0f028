"""Versioned Parquet tables shared between jobs."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coverbook.sinks.versions import VersionStore

Validator = Callable[[DataFrame], object]

_REJECTS = "__rejected__"
_APPENDS_PER_COMPACTION = 16


def _empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    row_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .select(F.lit(None).cast(row_type).alias("row"))
        .select("row.*")
        .limit(0)
    )


class VersionedTable:
    """A versioned table. Each commit lists its data folders, which may belong to any version.

    ``partition_by`` is a non-null, low-cardinality string column, such as a quarter or a state.
    A write whose ``tag`` matches the current version's is treated as a replay and skipped.

    Writes to a partitioned table accept a validation callback, ``screen``. The input must then have
    a ``rejected`` struct that is null for valid rows. Valid and rejected rows are written
    separately in a single pass. ``screen`` receives the rejected structs before the commit and
    can raise to abort it.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        partition_by: str | None = None,
        tag: str | None = None,
    ):
        self.root = root
        self._spark = spark
        self._partition_by = partition_by
        self._versions = VersionStore(spark, root, tag)

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._versions.current() is not None

    def note(self) -> Any:
        """Return the user metadata committed with the current version, or None."""
        return (self._versions.current() or {}).get("note")

    def read(self, or_empty: StructType | str | None = None) -> DataFrame:
        """Read the current version, falling back to an empty DataFrame with schema ``or_empty``.

        The result is a snapshot unaffected by later writes, so it can be used to replace the table.
        """
        commit = self._versions.current()
        if commit is None and or_empty is None:
            raise FileNotFoundError(f"no table has been stored at {self.root}")
        schema = StructType.fromJson(commit["schema"]) if commit else or_empty
        if commit is None:
            return _empty_dataframe(self._spark, schema)
        return self._read(commit["folders"], schema, commit["partition_by"])

    def replace(
        self, df: DataFrame, note: Any = None, screen: Validator | None = None
    ) -> DataFrame:
        """Overwrite the table and read it back. ``note`` is small JSON metadata for the commit."""
        self._write(df, kept=[], screen=screen, note=note)
        return self.read()

    def load(self, df: DataFrame, screen: Validator | None = None) -> None:
        """Bulk-append rows, evaluating ``df`` once and without rewriting existing data."""
        self._write(df, self._folders(), screen)

    def append(self, df: DataFrame) -> None:
        """Append a micro-batch. Empty batches are skipped if the table already exists.

        Compaction is tiered: every 16th append is compacted with the previous 15, every 256th also
        with the previous 15 compacted results, and so on. The number of folders to read and the
        write amplification grow only logarithmically.
        """
        commit = self._versions.current()
        if commit is not None and df.isEmpty():
            return
        folders = self._folders()
        append_count = (commit or {}).get("appends", 0) + 1
        num_to_compact, quotient = 0, append_count
        while quotient % _APPENDS_PER_COMPACTION == 0:
            num_to_compact, quotient = (
                num_to_compact + _APPENDS_PER_COMPACTION - 1,
                quotient // _APPENDS_PER_COMPACTION,
            )
        latest_versions = list(
            dict.fromkeys(folder.partition("/")[0] for folder in reversed(folders))
        )
        folders_to_compact = {
            folder
            for folder in folders
            if folder.partition("/")[0] in latest_versions[:num_to_compact]
        }
        if folders_to_compact:
            combined_df = self._read(
                folders_to_compact, df.schema, self._partition_by
            ).union(df)
            df = combined_df.hint("rebalance", *filter(None, [self._partition_by]))
        self._write(
            df,
            [folder for folder in folders if folder not in folders_to_compact],
            appends=append_count,
        )

    def replace_partitions(self, df: DataFrame, partitions: Collection[str]) -> None:
        """Overwrite the given partitions with their rows in ``df``, clearing any that have none."""
        retained_folders = [
            f
            for f in self._folders()
            if unquote(f.rpartition("=")[2]) not in partitions
        ]
        self._write(
            df.where(F.col(self._partition_by).isin(*partitions)), retained_folders
        )

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values in ``df``."""
        return [row[0] for row in df.select(self._partition_by).distinct().collect()]

    def merge(
        self, changes: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Write ``merge_fn(existing_df, changes)``, rewriting only the affected partitions.

        ``changes`` is scanned an extra time to find those partitions.
        """
        if not self.exists():
            self._write(merge_fn(changes.limit(0), changes), kept=[])
        elif affected_partitions := self.partitions_of(changes):
            existing_df = self.read().where(
                F.col(self._partition_by).isin(*affected_partitions)
            )
            self.replace_partitions(merge_fn(existing_df, changes), affected_partitions)

    def _folders(self) -> list[str]:
        return (self._versions.current() or {}).get("folders", [])

    def _read(
        self, folders: Collection[str], schema: StructType, partition_by: str | None
    ) -> DataFrame:
        if not folders:
            return _empty_dataframe(self._spark, schema)
        paths = [f"{self.root}/{folder}" for folder in folders]
        reader = self._spark.read.schema(schema)
        if not partition_by:
            return reader.parquet(*paths)
        return (
            reader.option("basePath", self.root).parquet(*paths).select(*schema.names)
        )

    def _write(
        self,
        df: DataFrame,
        kept: Sequence[str],
        screen: Validator | None = None,
        **metadata: Any,
    ) -> None:
        partition_col = self._partition_by
        is_replay = self._versions.is_written()
        if is_replay:
            version = self._versions.current()["version"]
        else:
            version = self._versions.next_version()
        if screen:
            df = df.withColumn(
                partition_col, F.nvl2("rejected", F.lit(_REJECTS), partition_col)
            )
        if not is_replay:
            df.write.parquet(f"{self.root}/{version}", partitionBy=partition_col)
        new_folders = [version]
        if partition_col:
            names = self._versions.contents(version)
            new_folders = [
                f"{version}/{name}"
                for name in names
                if name.startswith(f"{partition_col}=")
            ]
        if screen:
            reject_folders = {f"{version}/{partition_col}={_REJECTS}"} & set(
                new_folders
            )
            screen(
                self._read(reject_folders, df.schema, partition_col).select(
                    "rejected.*"
                )
            )
            df, new_folders = df.drop("rejected"), [
                f for f in new_folders if f not in reject_folders
            ]
        if not is_replay:
            schema = df.schema.jsonValue()
            self._versions.commit(
                version,
                folders=[*kept, *new_folders],
                schema=schema,
                partition_by=partition_col,
                **metadata,
            )
