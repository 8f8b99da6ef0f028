"""The output folder of a job: ``tables/``, ``reports/`` and ``quarantine/``."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from coverbook.concurrency import alongside
from coverbook.errors import RejectedInputError
from coverbook.session import new_shared_subfolder
from coverbook.sinks.table import VersionedTable
from coverbook.sinks.versions import VersionStore

log = logging.getLogger(__name__)


class Workspace:
    """Output location for a job's tables, reports and quarantined records.

    ``root`` defaults to a unique subfolder of the cluster's shared folder.
    With a ``tag``, writes are idempotent: each output is written at most once across retries.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, tag: str | None = None
    ):
        self.spark = spark
        self.root = str(root or new_shared_subfolder(spark))
        self._tag = tag
        self._opened: set[str] = set()

    def tagged(self, tag: str) -> Workspace:
        """Return a workspace with the same root that uses ``tag`` as its idempotency key."""
        return Workspace(self.spark, self.root, tag)

    def run_once(self, stage: str, stage_fn: Callable[[Workspace], object]) -> None:
        """Run a stage unless a previous attempt with the same tag completed it.

        ``stage_fn`` receives the workspace to write to. The stage is rerun if another job has
        since overwritten any of its outputs.
        """
        progress_store = VersionStore(
            self.spark, f"{self.root}/progress/{stage}", self._tag
        )
        if progress_store.is_written() and all(
            map(self._is_own, progress_store.current().get("outputs", ()))
        ):
            log.info("stage %s is finished already", stage)
            return
        stage_workspace = self.tagged(self._tag)
        stage_fn(stage_workspace)
        progress_store.commit(
            progress_store.next_version(),
            outputs=sorted(filter(self._is_own, stage_workspace._opened)),
        )

    def table(self, name: str, partition_by: str | None = None) -> VersionedTable:
        """Open a versioned table, which may not exist yet."""
        return VersionedTable(
            self.spark, self._open(f"tables/{name}"), partition_by, self._tag
        )

    def quarantine_table(self, name: str) -> VersionedTable:
        """Open a table of rejected records, which may not exist yet."""
        return VersionedTable(
            self.spark, self._open(f"quarantine/{name}"), tag=self._tag
        )

    def quarantine(
        self, name: str, rejects: DataFrame, strict: bool = False
    ) -> DataFrame:
        """Quarantine this run's rejects and read them back. If ``strict``, raise if any exist."""
        table = self.quarantine_table(name)
        quarantined_df = table.replace(rejects)
        if count := quarantined_df.count():
            message = f"{name}: {count} rejected, see {table.root}"
            if strict:
                raise RejectedInputError(message)
            log.warning(message)
        return quarantined_df

    @contextmanager
    def quarantining(
        self, name: str, rejects: DataFrame, strict: bool = False
    ) -> Iterator[None]:
        """Quarantine rejects concurrently with the ``with`` block, or before it if ``strict``."""
        if strict:
            self.quarantine(name, rejects, strict=True)
            yield
        else:
            with alongside(self.spark, lambda: self.quarantine(name, rejects)):
                yield

    def publish(
        self, name: str, write_fn: Callable[..., None], df: DataFrame, **options: Any
    ) -> None:
        """Publish a new report version using a writer from :mod:`coverbook.sinks.formats`."""
        versions = self._report_versions(name)
        if not versions.is_written():
            version = versions.next_version()
            write_fn(df, f"{versions.root}/{version}", **options)
            versions.commit(version)
            log.info("published %s/%s", versions.root, version)

    def report_path(self, name: str) -> str:
        """Return the path to the current version of a published report."""
        versions = self._report_versions(name)
        commit = versions.current()
        if commit is None:
            raise FileNotFoundError(f"no report has been published at {versions.root}")
        return f"{versions.root}/{commit['version']}"

    def _report_versions(self, name: str) -> VersionStore:
        return VersionStore(self.spark, self._open(f"reports/{name}"), self._tag)

    def _open(self, output: str) -> str:
        self._opened.add(output)
        return f"{self.root}/{output}"

    def _is_own(self, output: str) -> bool:
        return VersionStore(self.spark, f"{self.root}/{output}", self._tag).is_written()
