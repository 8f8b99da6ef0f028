"""Append deliveries to the landed tables in a data folder.

Each delivery is staged under ``loads/<table>/<n>/`` in a single pass that writes its data rows and
an audit record for each file and rejected line. Renaming the folder of data rows to
``<table>.parquet/delivery=<n>`` then commits both, so jobs and streams never see a partial
delivery, provided the storage supports atomic folder renames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coverbook.errors import UnusableStorageError
from coverbook.filesystem import Folder
from coverbook.sources.tables import DELIVERY_COLUMN, SCHEMAS, read_table

_AUDIT_SCHEMA = """
    url string, received_at timestamp_ntz, member_name string, line_no bigint, line string,
    error string"""


class LandedTable:
    """A landed table. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, data_dir: str, name: str):
        self.name = name
        self._spark = spark
        self._data_dir = data_dir
        self._folder = Folder(spark, data_dir)

    def _deliveries(self) -> list[str]:
        entries = [
            e for e in self._folder.names(f"{self.name}.parquet") if e[0] not in "._"
        ]
        if not all(entry.startswith(f"{DELIVERY_COLUMN}=") for entry in entries):
            raise UnusableStorageError(
                f"{self.name} in {self._data_dir} was landed by other means"
            )
        return [entry.partition("=")[2] for entry in entries]

    def read(self) -> DataFrame:
        """Read the rows of all deliveries."""
        return read_table(self._spark, self._data_dir, self.name)

    def notes(self) -> DataFrame:
        """Read all audit records: one per rejected line, and one per file with null ``line_no``."""
        folders = (
            f"loads/{self.name}/{delivery_id}/is_note=true"
            for delivery_id in self._deliveries()
        )
        paths = [
            f"{self._data_dir}/{folder}"
            for folder in folders
            if self._folder.has(folder)
        ]
        return (
            self._spark.read.schema(f"note struct<{_AUDIT_SCHEMA}>")
            .parquet(*paths)
            .select("note.*")
        )

    def exists(self) -> bool:
        """Return whether any delivery has been committed."""
        return bool(self._deliveries())

    def add(self, lines: DataFrame) -> None:
        """Commit a delivery. ``lines`` must have the table columns, audit columns and ``is_note``.

        If the table has a ``row_id``, new IDs are generated above the current maximum.
        """
        columns = StructType.fromDDL(SCHEMAS[self.name]).names
        if "row_id" in columns:
            max_row_id = (
                self.read().agg(F.max("row_id")).first()[0] if self.exists() else None
            )
            lines = lines.withColumn(
                "row_id", F.monotonically_increasing_id() + (max_row_id or 0) + 1
            )
        audit_record = F.when(
            F.col("is_note"), F.struct(*StructType.fromDDL(_AUDIT_SCHEMA).names)
        ).alias("note")
        delivery_id = (
            max(map(int, self._folder.names(f"loads/{self.name}")), default=0) + 1
        )
        staging_dir = f"loads/{self.name}/{delivery_id}"
        output_df = lines.select(*columns, audit_record, "is_note")
        output_df.write.parquet(
            f"{self._data_dir}/{staging_dir}", partitionBy="is_note"
        )
        self._folder.make(f"{staging_dir}/is_note=false")
        self._folder.make(f"{self.name}.parquet")
        self._folder.rename(
            f"{staging_dir}/is_note=false",
            f"{self.name}.parquet/{DELIVERY_COLUMN}={delivery_id}",
        )
