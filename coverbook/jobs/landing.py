"""Jobs that ingest downloaded files into tables."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverbook.concurrency import run_concurrently
from coverbook.operators.joins import broadcast_if_small
from coverbook.operators.latest import union_by_name
from coverbook.operators.ranking import with_running_totals
from coverbook.operators.reuse import materialize
from coverbook.plans import deliveries, discovery, profiles
from coverbook.rules import LAYOUT, Layout
from coverbook.sinks.landed import LandedTable
from coverbook.sinks.table import VersionedTable
from coverbook.sinks.workspace import Workspace
from coverbook.sources.downloads import download_size, read_archives, read_unpacked
from coverbook.sources.mirror import mirrored_files
from coverbook.sources.tables import read_table, read_tables

log = logging.getLogger(__name__)


def filter_new_files(loaded_table: VersionedTable, files: DataFrame) -> DataFrame:
    """Return the files whose ``url`` is not yet in ``loaded_table``."""
    if not loaded_table.exists():
        return files
    loaded_urls = broadcast_if_small(
        materialize(loaded_table.read().select("url").distinct())
    )
    return files.join(loaded_urls, "url", "left_anti")


def _land_new_files(
    out: Workspace,
    name: str,
    files: DataFrame,
    reader: Callable[..., DataFrame],
    join_keys: list[str],
) -> DataFrame:
    """Append new files to a landed table as one batch and return the full table."""
    table = LandedTable(out.spark, out.root, name)

    def read_loaded_keys() -> DataFrame:
        return (
            table.notes()
            .where(~deliveries.is_line() & F.col("error").isNull())
            .select(join_keys)
        )

    pending = files.select("url", "received_at").join(
        read_loaded_keys(), join_keys, "left_anti"
    )
    first_received_at = F.min("received_at").alias("received_at")
    new_files = materialize(
        pending.groupBy("url").agg(first_received_at, F.count("*").alias("copies"))
    )
    file_count, copy_count = new_files.agg(F.count("*"), F.sum("copies")).first()
    log.info("%s: %d files are new", name, file_count)
    if file_count or not table.exists():
        new_files = broadcast_if_small(new_files)
        to_load = files.join(new_files, ["url", "received_at"], "left_semi")
        deduplicated = (
            to_load if copy_count == file_count else to_load.dropDuplicates(["url"])
        )
        lines = reader(deduplicated, *deliveries.LANDED_FORMATS[name])
        metadata = {
            "source_file": F.col("member_name"),
            "is_note": ~deliveries.is_landable(name),
        }
        table.add(lines.join(new_files, "url").withColumns(metadata))
    notes = table.notes()
    unreadable = notes.where(F.col("error").isNotNull()).join(
        read_loaded_keys(), join_keys, "left_anti"
    )
    with out.quarantining(
        f"{name}_files", unreadable.select("url", "error").distinct()
    ):
        out.quarantine(f"{name}_lines", notes.where(deliveries.is_line()).drop("error"))
    return table.read()


def land_csv(spark: SparkSession, path: str, name: str, data_dir: str) -> DataFrame:
    """Append extracted CSV files, in any column order, to the landed table ``name``.

    Files already landed with the same path and modification time are skipped. Registry and ledger
    lines with the wrong field count are quarantined in ``data_dir``.
    """
    files = mirrored_files(spark, path)
    return _land_new_files(
        Workspace(spark, data_dir), name, files, read_unpacked, ["url", "received_at"]
    )


def raw_tables_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    layout: Layout = LAYOUT,
) -> DataFrame:
    """Land the linked archives as ``enrolment_raw`` and ``ledger_raw`` and return control totals.

    ``out_dir`` can then serve as the data directory for other jobs, and may equal ``data_dir``.
    Each run appends only new archives. Ledger lines with the wrong field count, unreadable archives
    and archives that no page links to are quarantined. Totals are per table, source file and insurer.
    """
    out = Workspace(spark, out_dir)
    pages, files = read_tables(spark, data_dir, "listing_pages", "source_files")
    unlinked = out.quarantine(
        "unlinked_archives", discovery.find_unlinked_urls(pages, files)
    )
    linked = files.join(broadcast_if_small(unlinked), "url", "left_anti")

    def land_table(
        name: str, select_archives: Callable[[DataFrame, Layout], DataFrame]
    ) -> DataFrame:
        return _land_new_files(
            out, name, select_archives(linked, layout), read_archives, ["url"]
        )

    enrolment_raw, ledger_raw = run_concurrently(
        spark,
        lambda: land_table("enrolment_raw", deliveries.enrolment_archives),
        lambda: land_table("ledger_raw", deliveries.ledger_archives),
    )
    return profiles.compute_control_totals(enrolment_raw, ledger_raw)


def enrolment_landing(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    layout: Layout = LAYOUT,
) -> DataFrame:
    """Land every member line in the enrolment archives, partitioned by state.

    No line is dropped: short lines are padded, long lines are truncated, and ``shape`` records
    which. Archives that are corrupt or contain no CSV file are listed in a quarantine table.
    """
    out = Workspace(spark, out_dir)
    archives = deliveries.enrolment_archives(
        read_table(spark, data_dir, "source_files"), layout
    )
    stored = out.table("enrolment_lines", partition_by="state").replace(
        deliveries.read_member_lines(archives, layout),
        screen=lambda rejects: out.quarantine("landing_archives", rejects),
    )
    return stored.drop("state")


def _split_by_size(files: DataFrame, bytes_per_batch: int) -> Iterator[DataFrame]:
    """Split files by URL range into one or more batches of roughly ``bytes_per_batch`` each."""
    file_sizes = materialize(files.select("url", download_size(files).alias("bytes")))
    if (file_sizes.agg(F.sum("bytes")).first()[0] or 0) <= bytes_per_batch:
        yield files
        return
    totals = with_running_totals(
        file_sizes, [], [F.col("url")], size=F.zeroifnull("bytes")
    )
    batches = totals.groupBy(F.ceil(F.col("running_size") / bytes_per_batch))
    for _, first_url, last_url in sorted(
        batches.agg(F.min("url"), F.max("url")).collect()
    ):
        yield files.where(F.col("url").between(first_url, last_url))


def ledger_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    bytes_per_commit: int = 32 * 2**30,
    layout: Layout = LAYOUT,
) -> DataFrame:
    """Backfill the well-formed lines from all ledger archives, partitioned by year.

    The load commits after roughly every ``bytes_per_commit`` of archives. A rerun reads only the
    archives missing from the table, so failed archives are retried.
    """
    out = Workspace(spark, out_dir)
    table = out.table("ledger_lines", partition_by="ano")
    archives = deliveries.ledger_archives(
        read_table(spark, data_dir, "source_files"), layout
    )
    has_error = F.col("error").isNotNull()
    rejected = F.when(has_error, F.struct("url", "error")).alias("rejected")
    unreadable = []
    for batch in _split_by_size(filter_new_files(table, archives), bytes_per_commit):
        lines = deliveries.ledger_lines(batch).where(
            (F.col("surplus") == 0) | has_error
        )
        table.load(
            lines.select(*deliveries.typed_balance_columns(layout), rejected),
            unreadable.append,
        )
    out.quarantine("backfill_archives", union_by_name(*unreadable))
    return table.read().drop("ano")


def ledger_rejected_lines(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    layout: Layout = LAYOUT,
) -> DataFrame:
    """Quarantine each invalid ledger line with the first validation rule it fails.

    Accepted and rejected line counts per archive are written to ``ledger_line_counts``.
    Unreadable archives are quarantined as a whole.
    """
    out = Workspace(spark, out_dir)
    archives = deliveries.ledger_archives(
        read_table(spark, data_dir, "source_files"), layout
    )
    validated = materialize(
        deliveries.validate_ledger_lines(deliveries.ledger_lines(archives))
    )
    unreadable = validated.where(F.col("error").isNotNull()).select("url", "error")
    rejected = validated.where(F.col("rejected").isNotNull()).select(
        "url", "rejected.*"
    )
    with out.quarantining("validation_archives", unreadable):
        out.table("ledger_line_counts").replace(
            deliveries.summarize_validation_by_archive(validated)
        )
        return out.quarantine("ledger_lines", rejected)
