"""Jobs that report the market's quarterly premium revenue and claims."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverbook.concurrency import alongside
from coverbook.operators.reuse import materialize
from coverbook.plans import ledger, market, registry
from coverbook.rules import QUARTERLY_ACCOUNTS, SIZE_BOUNDS, SizeBounds
from coverbook.sinks.formats import write_csv, write_json_array
from coverbook.sinks.workspace import Workspace
from coverbook.sources.tables import read_table, read_tables

FINANCIALS = "insurer_financials"
AUDIT = "ledger_audit"
DASHBOARD = "market_dashboard"

# Maps column names to the headers that consumers of the published files expect.
_EXPORT_HEADERS = {
    "data_trimestre": "DATA",
    "reg_ans": "REG_ANS",
    "cd_conta_contabil": "CD_CONTA_CONTABIL",
    "visao": "Visao",
    "modalidade": "Modalidade",
    "porte": "Porte",
    "saldo_trimestre": "SALDO_TRIMESTRE",
    "contraprestacoes_efetivas": "Contraprestacoes_Efetivas",
    "eventos_indenizaveis": "Eventos_Indenizaveis",
    "status_auditoria": "Status_Auditoria",
}


def publish_financials(out: Workspace, totals: DataFrame) -> DataFrame:
    """Write the per-insurer report and export it as CSV, sorted by insurer and quarter."""
    report = out.table(FINANCIALS).replace(market.insurer_financials(totals))
    renamed = report.withColumnsRenamed(_EXPORT_HEADERS)
    out.publish(FINANCIALS, write_csv, renamed, order_by=["REG_ANS", "DATA"])
    return report


def publish_audit(
    out: Workspace, movements: DataFrame, active_insurers: DataFrame
) -> DataFrame:
    """Export the audit rows as CSV."""
    audit_rows = market.build_audit_rows(movements, active_insurers)
    out.publish(AUDIT, write_csv, audit_rows.withColumnsRenamed(_EXPORT_HEADERS))
    return audit_rows


def publish_dashboard(
    out: Workspace, totals: DataFrame, name: str = DASHBOARD
) -> DataFrame:
    """Write the dashboard table and publish it as a single JSON array."""
    stored = out.table(name).replace(totals)
    sort_keys = [_EXPORT_HEADERS[column] for column in market.DASHBOARD_KEY]
    out.publish(
        name,
        write_json_array,
        stored.withColumnsRenamed(_EXPORT_HEADERS),
        order_by=sort_keys,
    )
    return stored


def _read_labels(spark: SparkSession, data_dir: str, bounds: SizeBounds) -> DataFrame:
    registry_raw, enrolment_raw = read_tables(
        spark, data_dir, "registry_raw", "enrolment_raw"
    )
    return market.build_insurer_labels_from_raw(registry_raw, enrolment_raw, bounds)


def _read_reported_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.compute_movements(
        read_table(spark, data_dir, "ledger_raw"), QUARTERLY_ACCOUNTS.codes
    )


@contextmanager
def _validated_totals(
    out: Workspace, data_dir: str, strict: bool
) -> Iterator[DataFrame]:
    """Yield the ledger totals and quarantine the unparseable rows found in the same scan."""
    rows = materialize(
        ledger.compute_totals_with_rejects(
            read_table(out.spark, data_dir, "ledger_raw")
        )
    )
    is_total = F.col("rejected").isNull()
    rejects = rows.where(~is_total).select(
        F.inline(F.array_repeat("rejected", "copies"))
    )
    with out.quarantining("ledger_amounts", rejects, strict):
        yield rows.where(is_total)


def insurer_financials(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Report premium revenue and claims per insurer and quarter.

    Every insurer key in the ledger is reported, registered or not. Rows with an unparseable amount
    are quarantined or, if ``strict``, fail the job.
    """
    out = Workspace(spark, out_dir)
    with _validated_totals(out, data_dir, strict) as totals:
        return publish_financials(out, totals)


def ledger_audit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Export the dashboard's underlying ledger rows so totals can be traced to their source.

    Each row indicates whether its insurer is in the active registry. Rows with an unparseable
    amount are quarantined or, if ``strict``, fail the job.
    """
    out = Workspace(spark, out_dir)
    active_insurers = registry.filter_active_registry(
        read_table(spark, data_dir, "registry_raw")
    )
    ledger_raw = read_table(spark, data_dir, "ledger_raw")
    rows = ledger.compute_movements_with_rejects(ledger_raw, QUARTERLY_ACCOUNTS.codes)
    rows = materialize(rows.select(*ledger.BALANCE_KEY, "saldo_trimestre", "rejected"))
    rejects = rows.where(F.col("rejected").isNotNull()).select("rejected.*")
    with out.quarantining("ledger_amounts", rejects, strict):
        return publish_audit(
            out, rows.where(F.col("rejected").isNull()), active_insurers
        )


def market_dashboard(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    strict: bool = False,
    bounds: SizeBounds = SIZE_BOUNDS,
) -> DataFrame:
    """Publish revenue and claims per quarter, segment, modality and size band for the dashboard.

    Each insurer's current modality and size apply to all quarters. Rows with an unparseable amount
    are quarantined or, if ``strict``, fail the job before anything is published.
    """
    out = Workspace(spark, out_dir)
    with (
        alongside(
            spark, lambda: materialize(_read_labels(spark, data_dir, bounds))
        ) as (labels_future,),
        _validated_totals(out, data_dir, strict) as totals,
    ):
        return publish_dashboard(out, market.dashboard(totals, labels_future.result()))


def dashboard_subtotals(
    spark: SparkSession, data_dir: str, *, bounds: SizeBounds = SIZE_BOUNDS
) -> DataFrame:
    """Compute subtotals for each dashboard filter, with insurer counts and loss ratios.

    Insurer counts and ratios are non-additive, so each aggregation level is computed here.
    """
    labels = _read_labels(spark, data_dir, bounds)
    return market.dashboard_subtotals(_read_reported_movements(spark, data_dir), labels)


def dashboard_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile dashboard totals with ledger totals for each quarter.

    The dashboard excludes unregistered insurers and other modalities, and double-counts insurers
    that are listed twice.
    """
    registry_raw = read_table(spark, data_dir, "registry_raw")
    return market.build_dashboard_bridge(
        _read_reported_movements(spark, data_dir), registry_raw
    )


def dashboard_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each quarter by its insurers' point-in-time modality and size band.

    Unlike in ``market_dashboard``, past quarters are not restated when size or modality changes.
    """
    ledger_raw, snapshots, monthly_counts = read_tables(
        spark, data_dir, "ledger_raw", "registry_snapshots", "monthly_lives"
    )
    return market.build_dashboard_as_of(
        ledger.filings(ledger_raw), snapshots, monthly_counts
    )
