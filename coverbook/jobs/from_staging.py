"""Standalone report jobs that read staged tables rather than raw downloads.

For individual reports, ``data_dir`` is the staging output directory, and reports are published
there unless ``out_dir`` is set. If a table is missing, the job fails before writing anything.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverbook.concurrency import run_concurrently
from coverbook.functions.periods import month_argument
from coverbook.jobs import history, market, staging
from coverbook.jobs.staging import LEDGER, REGISTRY, SIZES, read_staged
from coverbook.operators.latest import union_by_name
from coverbook.plans.history import COUNT, HISTORY_KEY, snapshot
from coverbook.plans.ledger import compute_quarter_totals
from coverbook.plans.market import dashboard, build_insurer_labels
from coverbook.rules import LAYOUT, Layout
from coverbook.sinks.workspace import Workspace


def staged_dashboard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the dashboard from the staged ledger, registry and sizes."""
    ledger, registry, sizes = read_staged(
        Workspace(spark, data_dir), LEDGER, REGISTRY, SIZES
    )
    totals = dashboard(
        compute_quarter_totals(ledger), build_insurer_labels(registry, sizes)
    )
    return market.publish_dashboard(Workspace(spark, out_dir or data_dir), totals)


def staged_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the dashboard's underlying rows from the staged ledger and registry."""
    ledger, registry = read_staged(Workspace(spark, data_dir), LEDGER, REGISTRY)
    return market.publish_audit(Workspace(spark, out_dir or data_dir), ledger, registry)


def staged_financials(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report each insurer's revenue and claims from the staged ledger."""
    (ledger,) = read_staged(Workspace(spark, data_dir), LEDGER)
    return market.publish_financials(
        Workspace(spark, out_dir or data_dir), compute_quarter_totals(ledger)
    )


def staged_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    month: str,
    sheets_dir: str | None = None,
) -> DataFrame:
    """Add the staged covered lives to the history as the ``month`` snapshot and publish it.

    ``sheets_dir`` contains the manual and accumulated history tables and defaults to ``data_dir``.
    """
    sizes, registry = read_staged(Workspace(spark, data_dir), SIZES, REGISTRY)
    out = Workspace(spark, out_dir or data_dir)
    return history.publish_history(
        out, sheets_dir or data_dir, snapshot(sizes, registry, month)
    )


def staged_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    month: str,
    layout: Layout = LAYOUT,
) -> DataFrame:
    """Run the three staging jobs, then the dashboard, audit and history as independent jobs.

    Jobs run in the order a scheduler would use. Returns the union of the published dashboard
    and history, with a ``report`` column identifying the source of each row.
    """
    month_argument(month)
    staging_dir = Workspace(spark, out_dir).root
    staging.registry_refresh(spark, data_dir, staging_dir, layout=layout)
    jobs = staging.insurer_sizes_refresh, staging.ledger_refresh
    run_concurrently(
        spark,
        *(partial(job, spark, data_dir, staging_dir, layout=layout) for job in jobs),
    )
    totals, lives_history, _ = run_concurrently(
        spark,
        lambda: staged_dashboard(spark, staging_dir),
        lambda: staged_history(spark, staging_dir, month=month, sheets_dir=data_dir),
        lambda: staged_audit(spark, staging_dir),
    )
    totals = totals.select(F.lit("dashboard").alias("report"), "*")
    lives_history = lives_history.select(
        F.lit("history").alias("report"), *HISTORY_KEY, COUNT
    )
    renames = {"data_trimestre": "period", "data_ref": "period"}
    return union_by_name(
        totals.withColumnsRenamed(renames), lives_history.withColumnsRenamed(renames)
    )
