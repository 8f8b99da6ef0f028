"""Monthly full refresh that builds all staged tables and reports from the downloaded files."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from coverbook.concurrency import alongside, run_concurrently
from coverbook.functions.periods import month_argument
from coverbook.jobs import history, market, staging, year_end
from coverbook.plans import deliveries, discovery
from coverbook.plans.history import snapshot
from coverbook.plans.ledger import compute_quarter_totals
from coverbook.plans.market import dashboard, build_insurer_labels
from coverbook.rules import LAYOUT, Layout
from coverbook.sinks.workspace import Workspace
from coverbook.sources.tables import fingerprint_tables, read_tables

_INPUTS = ("listing_pages", "source_files", "history_base", "history_accumulated")


def _run_stages(out: Workspace, **stages: Callable[[Workspace], object]) -> None:
    run_concurrently(
        out.spark, *(partial(out.run_once, *stage) for stage in stages.items())
    )


def market_full_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    month: str,
    strict: bool = False,
    layout: Layout = LAYOUT,
) -> DataFrame:
    """Stage the downloads, publish every report for ``month``, and return the dashboard.

    Nothing is written unless both registries exist and the index pages list archives for both
    datasets. A run is identified by its options and input fingerprint. A rerun skips completed
    stages unless another run has overwritten their outputs; new downloads or a different month
    cause all stages to run again.
    """
    month_argument(month)
    pages, files = read_tables(spark, data_dir, "listing_pages", "source_files")
    datasets = discovery.ENROLMENT, discovery.LEDGER
    (enrolment_manifest, ledger_manifest), fingerprint, *_ = run_concurrently(
        spark,
        lambda: discovery.build_archive_manifests(pages, *datasets, layout=layout),
        lambda: fingerprint_tables(spark, data_dir, *_INPUTS),
        lambda: deliveries.registry_files(files, layout.registry_files),
        lambda: deliveries.registry_files(files, layout.second_registry_files),
    )
    workspace = Workspace(
        spark,
        out_dir,
        tag=f"refresh {month} strict={strict} input={fingerprint} {layout}",
    )

    publish_yearly = partial(
        year_end.publish_yearly_reports, files=files, strict=strict, layout=layout
    )
    with alongside(spark, partial(workspace.run_once, "yearly", publish_yearly)):
        _run_stages(
            workspace,
            registry=lambda out: staging.stage_registry(out, files, layout),
            sizes=lambda out: staging.stage_sizes(
                out, files, enrolment_manifest, strict
            ),
            ledger=lambda out: staging.stage_ledger(
                out, files, ledger_manifest, strict
            ),
        )
        registry, sizes, ledger = staging.read_staged(
            workspace, staging.REGISTRY, staging.SIZES, staging.LEDGER
        )
        totals = dashboard(
            compute_quarter_totals(ledger), build_insurer_labels(registry, sizes)
        )
        lives_snapshot = snapshot(sizes, registry, month)
        _run_stages(
            workspace,
            financials=lambda out: market.publish_financials(
                out, compute_quarter_totals(ledger)
            ),
            audit=lambda out: market.publish_audit(out, ledger, registry),
            dashboard=lambda out: market.publish_dashboard(out, totals),
            history=lambda out: history.publish_history(out, data_dir, lives_snapshot),
        )
    return workspace.table(market.DASHBOARD).read()
