"""Jobs that overwrite the three staged tables used by the market reports.

``registry`` holds the active insurers, ``sizes`` their covered lives, and ``ledger`` the account
movements. The ``*_refresh`` jobs read downloaded files; the others read landed tables.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverbook.errors import NotStagedError
from coverbook.operators.reuse import materialize
from coverbook.plans import deliveries, discovery, enrolment, ledger, registry
from coverbook.rules import LAYOUT, SIZE_BOUNDS, Layout, SizeBounds
from coverbook.sinks.table import Validator
from coverbook.sinks.workspace import Workspace
from coverbook.sources.tables import read_table, read_tables

REGISTRY = "registry"
SIZES = "sizes"
LEDGER = "ledger"

_MOVEMENT_COLUMNS = (*ledger.BALANCE_KEY, "saldo_trimestre")


def read_staged(workspace: Workspace, *names: str) -> list[DataFrame]:
    """Read staged tables in the given order, raising :class:`NotStagedError` if any is missing."""
    if missing := [name for name in names if not workspace.table(name).exists()]:
        raise NotStagedError(f"{workspace.root} has no staged {' or '.join(missing)}")
    return [workspace.table(name).read() for name in names]


def stage_registry(
    out: Workspace, files: DataFrame, layout: Layout = LAYOUT
) -> DataFrame:
    """Rebuild the staged registry from the registry files."""
    entries = deliveries.registry_entries(files, layout)
    return out.table(REGISTRY).replace(registry.filter_active_registry(entries))


def stage_sizes(
    out: Workspace,
    files: DataFrame,
    manifest: discovery.Manifest,
    strict: bool = False,
    bounds: SizeBounds = SIZE_BOUNDS,
) -> DataFrame:
    """Rebuild the staged sizes from the enrolment archives in ``manifest``."""
    counts = materialize(
        deliveries.count_lives_in_archives(
            discovery.filter_by_manifest(files, manifest)
        )
    )
    insurers = counts.where(F.col("error").isNull()).select("reg_ans", "total_vidas")
    failed_archives = discovery.find_failed_archives(manifest, files, counts)
    with out.quarantining("enrolment_archives", failed_archives, strict):
        return out.table(SIZES).replace(enrolment.with_size_band(insurers, bounds))


def _replace_ledger(
    out: Workspace, movements: DataFrame, validator: Validator
) -> DataFrame:
    table = out.table(LEDGER, partition_by="quarter_start")
    stored = table.replace(ledger.with_quarter_partition(movements), screen=validator)
    return stored.drop("quarter_start")


def stage_ledger(
    out: Workspace, files: DataFrame, manifest: discovery.Manifest, strict: bool = False
) -> DataFrame:
    """Rebuild the staged ledger from the ledger archives in ``manifest``."""
    raw_lines = deliveries.ledger_lines(discovery.filter_by_manifest(files, manifest))
    filtered_lines = raw_lines.where(
        (F.col("surplus") == 0) | F.col("error").isNotNull()
    ).select(
        "url",
        "member_name",
        "line_no",
        *ledger.BALANCE_KEY,
        *ledger.RAW_BALANCE_COLUMNS,
        "error",
    )
    rows = ledger.compute_movements_with_rejects(
        filtered_lines, is_sound=F.col("error").isNull()
    )

    def quarantine_rejects(rejects: DataFrame) -> None:
        failed_archives = discovery.find_failed_archives(manifest, files, rejects)
        with out.quarantining("ledger_archives", failed_archives, strict):
            rejected_lines = rejects.where(deliveries.is_line()).drop("error")
            out.quarantine("ledger_amounts", rejected_lines, strict)

    return _replace_ledger(
        out, rows.select(*_MOVEMENT_COLUMNS, "rejected"), quarantine_rejects
    )


def registry_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    layout: Layout = LAYOUT,
) -> DataFrame:
    """Stage the active insurers from the downloaded registry files.

    Benefit administrators are excluded, as are lines with the wrong field count or invalid UTF-8.
    If there is no registry file, the job fails and leaves the staged table unchanged.
    """
    files = read_table(spark, data_dir, "source_files")
    return stage_registry(Workspace(spark, out_dir), files, layout)


def insurer_sizes_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    strict: bool = False,
    bounds: SizeBounds = SIZE_BOUNDS,
    layout: Layout = LAYOUT,
) -> DataFrame:
    """Stage each insurer's lives and size band from the listed enrolment archives.

    A listed archive that is missing or corrupt is quarantined or, if ``strict``, fails the job.
    """
    pages, files = read_tables(spark, data_dir, "listing_pages", "source_files")
    (manifest,) = discovery.build_archive_manifests(
        pages, discovery.ENROLMENT, layout=layout
    )
    return stage_sizes(Workspace(spark, out_dir), files, manifest, strict, bounds)


def ledger_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    strict: bool = False,
    layout: Layout = LAYOUT,
) -> DataFrame:
    """Stage every account's movement from the ledger archives listed for the latest year.

    Missing or corrupt archives and unparseable amounts are quarantined or, if ``strict``, fail the
    job before the staged ledger changes.
    """
    pages, files = read_tables(spark, data_dir, "listing_pages", "source_files")
    (manifest,) = discovery.build_archive_manifests(
        pages, discovery.LEDGER, layout=layout
    )
    return stage_ledger(Workspace(spark, out_dir), files, manifest, strict)


def active_registry(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage the active insurers from the landed registry, excluding benefit administrators."""
    active_insurers = registry.filter_active_registry(
        read_table(spark, data_dir, "registry_raw")
    )
    return Workspace(spark, out_dir).table(REGISTRY).replace(active_insurers)


def insurer_sizes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    bounds: SizeBounds = SIZE_BOUNDS,
) -> DataFrame:
    """Stage each insurer's lives and size band from the landed enrolment rows."""
    sizes = enrolment.compute_insurer_sizes(
        read_table(spark, data_dir, "enrolment_raw"), bounds
    )
    return Workspace(spark, out_dir).table(SIZES).replace(sizes)


def ledger_movements(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Stage the landed ledger as typed movements, partitioned by quarter.

    Each input row is either staged or quarantined. If ``strict``, any rejected row fails the job.
    """
    out = Workspace(spark, out_dir)
    raw = read_table(spark, data_dir, "ledger_raw")
    rows = ledger.compute_movements_with_rejects(raw).select(
        "row_id", *_MOVEMENT_COLUMNS, "rejected"
    )
    return _replace_ledger(
        out, rows, partial(out.quarantine, "ledger_amounts", strict=strict)
    )
