"""Jobs that fit models to insurer filings."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from coverbook.models import (
    anomalies,
    classifiers,
    forecasts,
    loss_factors,
    peer_groups,
    pricing,
)
from coverbook.operators.reuse import materialize
from coverbook.plans import enrolment, ledger, monthly_lives
from coverbook.sinks.workspace import Workspace
from coverbook.sources.tables import read_table, read_tables

log = logging.getLogger(__name__)


def _report_metrics(out: Workspace, name: str, metrics: DataFrame) -> None:
    log.info("%s: %s", name, out.table(name).replace(metrics).first().asDict())


def loss_ratio_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each filing's expected claims from an insurer factor and a quarter factor.

    The factors are fitted jointly, so a missing filing from a high-cost insurer does not bias the
    quarter factor downward. The job fails if the fit does not converge.
    """
    return loss_factors.fit_loss_factors(
        ledger.filings(read_table(spark, data_dir, "ledger_raw"))
    )


def clipped_premium_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sigma-clipped mean premium per life by quarter and modality.

    Insurers over three standard deviations from the mean are removed iteratively until none remain.
    """
    ledger_raw, registry_raw, enrolment_raw = read_tables(
        spark, data_dir, "ledger_raw", "registry_raw", "enrolment_raw"
    )
    sizes = enrolment.compute_insurer_sizes(enrolment_raw)
    return pricing.compute_clipped_mean_premiums(
        ledger.filings(ledger_raw), sizes, registry_raw
    )


def age_cost_curve(spark: SparkSession, data_dir: str, *, month: str) -> DataFrame:
    """Estimate the quarterly cost per young, adult and older member, as claims have no age data."""
    ledger_raw, enrolment_raw = read_tables(
        spark, data_dir, "ledger_raw", "enrolment_raw"
    )
    return pricing.estimate_cost_by_age(
        ledger.filings(ledger_raw), enrolment_raw, month
    )


def claims_forecast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backtest the claims forecast on the latest quarter, returning predicted and actual claims.

    The table ``claims_forecast_errors`` compares the forecast with a naive last-quarter baseline.
    """
    filings = ledger.filings(read_table(spark, data_dir, "ledger_raw"))
    backtest = materialize(forecasts.backtest_claims(filings))
    errors = forecasts.compute_backtest_errors(backtest)
    _report_metrics(Workspace(spark, out_dir), "claims_forecast_errors", errors)
    return backtest


def segment_classifier(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Classify insurers as medical or dental from ledger data, even without a registry label.

    Holdout accuracy is written to the table ``segment_accuracy``.
    """
    tables = read_tables(spark, data_dir, "ledger_raw", "registry_raw")
    predictions = classifiers.classify_segments(*tables)
    accuracy = classifiers.segment_accuracy(predictions)
    _report_metrics(Workspace(spark, out_dir), "segment_accuracy", accuracy)
    return predictions


def insurer_peer_clusters(
    spark: SparkSession, data_dir: str, *, groups: int = 5
) -> DataFrame:
    """Cluster insurers into peer groups by size, premium per life and loss ratio."""
    ledger_raw, enrolment_raw = read_tables(
        spark, data_dir, "ledger_raw", "enrolment_raw"
    )
    return peer_groups.cluster_insurers(
        ledger_raw, enrolment.count_lives_by(enrolment_raw), groups
    )


def insurer_exit_risk(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: str = "2023-10-01",
) -> DataFrame:
    """Score the risk that each insurer in the ``as_of`` quarter later stops filing.

    Holdout AUC is written to the table ``exit_risk_quality``.
    """
    scored = classifiers.score_exit_risk(
        read_table(spark, data_dir, "ledger_raw"), as_of
    )
    metrics = classifiers.compute_exit_auc(scored)
    _report_metrics(Workspace(spark, out_dir), "exit_risk_quality", metrics)
    return scored


def filing_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each quarter's filings by anomaly score for audit review.

    Each row includes the most anomalous account with its actual and expected amounts.
    """
    ledger_raw, registry_raw, monthly = read_tables(
        spark, data_dir, "ledger_raw", "registry_raw", "monthly_lives"
    )
    return anomalies.score_filings(
        ledger_raw, registry_raw, monthly_lives.get_latest_monthly_counts(monthly)
    )
