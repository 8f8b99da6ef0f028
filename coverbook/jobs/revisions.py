"""Jobs that process revisions to previously delivered balances and registry entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverbook.operators.reuse import materialize
from coverbook.plans import corrections, registry_history
from coverbook.plans.ledger import BALANCE_KEY
from coverbook.sinks.table import VersionedTable
from coverbook.sinks.workspace import Workspace
from coverbook.sources.tables import fingerprint_tables, read_table, read_tables

_VERSIONS_SCHEMA = (
    "reg_ans string, version_no int, modalidade string, valid_from date, valid_to date"
)


def _balances(out: Workspace) -> VersionedTable:
    return out.table("current_ledger", partition_by="data_trimestre")


def merge_ledger(out: Workspace, ledger_raw: DataFrame) -> None:
    """Upsert the full landed ledger into ``current_ledger``, preserving applied corrections."""
    lines = corrections.clean_balance_lines(
        corrections.with_correction_flag(ledger_raw, False)
    )
    with out.quarantining("ledger_rows", corrections.get_invalid_lines(ledger_raw)):
        _balances(out).merge(
            corrections.get_current_balances(lines), corrections.merge_balances
        )


def apply_corrections(out: Workspace, corrections_raw: DataFrame) -> None:
    """Upsert a batch's unapplied corrections, rewriting only the affected quarter partitions.

    A journal records applied lines in full, since ids can collide across separately landed tables.
    It is written last, so an interrupted batch is reprocessed. This is safe because the merge is
    idempotent.
    """
    journal = out.table("correction_journal")
    lines = corrections.clean_balance_lines(
        corrections.with_correction_flag(corrections_raw, True)
    ).distinct()
    applied = journal.read(or_empty=lines.schema)
    with out.quarantining(
        "correction_rows", corrections.get_invalid_lines(corrections_raw)
    ):
        new_lines = materialize(lines.join(applied, lines.columns, "left_anti"))
        prior_lines = applied.join(
            new_lines.select(*BALANCE_KEY), list(BALANCE_KEY), "left_semi"
        )
        updates = materialize(
            corrections.get_current_balances(prior_lines.unionByName(new_lines))
        )
        _balances(out).merge(updates, corrections.merge_few_balances)
        journal.append(new_lines)


def current_ledger(out: Workspace) -> DataFrame:
    """Read the current ledger, with each balance's version count in ``versions``."""
    version_count = (F.col("originals") + F.col("corrections")).alias("versions")
    stored = _balances(out).read()
    return stored.select(
        *BALANCE_KEY, "saldo_trimestre", "row_id", "is_correction", version_count
    )


def ledger_corrections_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain a ledger of the latest received balance per quarter, insurer and account.

    Rows with a missing key, invalid quarter or unparseable amount are quarantined, not merged.
    The landed ledger is reprocessed only if its files have changed since the last run.
    """
    out = Workspace(spark, out_dir)
    ledger_raw, corrections_raw = read_tables(
        spark, data_dir, "ledger_raw", "ledger_corrections"
    )
    tagged_workspace = out.tagged(
        f"input={fingerprint_tables(spark, data_dir, 'ledger_raw')}"
    )
    tagged_workspace.run_once("current_ledger", lambda _: merge_ledger(out, ledger_raw))
    apply_corrections(out, corrections_raw)
    return current_ledger(out)


def ledger_revision_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each quarter's totals as of 30, 60, 90, 180 and 365 days after quarter end.

    This shows how long totals take to stabilize as late filings and corrections arrive.
    """
    tables = read_tables(spark, data_dir, "ledger_raw", "ledger_corrections")
    return corrections.build_revision_triangle(
        corrections.union_ledger_and_corrections(*tables)
    )


def registry_versions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain an SCD Type 2 history of each insurer's registration and modality.

    Snapshots may arrive out of order and in parts. Only dates with new or changed rows are merged;
    a later part adds to the existing data for its date.
    """
    snapshots = read_table(spark, data_dir, "registry_snapshots")
    table = Workspace(spark, out_dir).table("registry_versions")
    stored = table.read(or_empty=_VERSIONS_SCHEMA)
    stored_digests = table.note() or {}
    digests = registry_history.compute_snapshot_digests(snapshots)
    changed_dates = [
        day for day, digest in digests.items() if stored_digests.get(day) != digest
    ]
    if not changed_dates:
        return stored
    versions = registry_history.merge_snapshots(
        stored, list(stored_digests), snapshots, changed_dates
    )
    return table.replace(versions, note=stored_digests | digests)
