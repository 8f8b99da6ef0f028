"""Quarterly market reports: revenue and claims by insurer, segment and size band.

``ledger`` holds typed ledger movements and ``totals`` holds their sums per insurer and quarter.
``registry`` is the active registry and ``sizes`` the size table, computed or read from staging.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverbook import rules
from coverbook.functions.amounts import loss_ratio, money_sum
from coverbook.functions.labels import size_band
from coverbook.functions.periods import month_of_date, quarter_of_month
from coverbook.operators.joins import broadcast_if_small
from coverbook.operators.timeline import as_of_join
from coverbook.plans.enrolment import compute_insurer_sizes
from coverbook.plans.ledger import compute_quarter_totals
from coverbook.plans.monthly_lives import clean_monthly_counts
from coverbook.plans.registry import (
    filter_active_registry,
    filter_keyed_entries,
    count_market_listings,
)
from coverbook.plans.registry_history import get_latest_modality_per_period

DASHBOARD_KEY = ("data_trimestre", "visao", "modalidade", "porte")

_DIMENSIONS = DASHBOARD_KEY[1:]
_GROUPING_SETS = (
    (),
    ("porte",),
    ("visao",),
    ("visao", "porte"),
    ("visao", "modalidade"),
    _DIMENSIONS,
)


def _filter_reported_accounts(ledger: DataFrame) -> DataFrame:
    return ledger.where(
        F.col("cd_conta_contabil").isin(*rules.QUARTERLY_ACCOUNTS.codes)
    )


def insurer_financials(totals: DataFrame) -> DataFrame:
    """Return revenue and claims per insurer and quarter where either is non-zero."""
    nonzero_totals = totals.where((F.col("revenue") != 0) | (F.col("claims") != 0))
    return nonzero_totals.select(
        "data_trimestre",
        "reg_ans",
        F.col("revenue").alias("contraprestacoes_efetivas"),
        F.col("claims").alias("eventos_indenizaveis"),
    )


def build_audit_rows(ledger: DataFrame, registry: DataFrame) -> DataFrame:
    """Flag reported ledger rows as active (one row per registry match) or inactive (no match).

    The join runs on unaggregated ledger rows, so a small registry is broadcast to avoid a
    shuffle. Otherwise, adaptive query execution splits skewed partitions, which is only possible
    because neither side is aggregated on the join key beforehand.
    """
    active_listings = registry.select("reg_ans", F.lit(rules.ACTIVE).alias("status"))
    return (
        _filter_reported_accounts(ledger)
        .join(broadcast_if_small(active_listings), "reg_ans", "left")
        .select(
            "reg_ans",
            "data_trimestre",
            "cd_conta_contabil",
            "saldo_trimestre",
            F.coalesce("status", F.lit(rules.INACTIVE)).alias("status_auditoria"),
        )
    )


def build_insurer_labels(registry: DataFrame, sizes: DataFrame) -> DataFrame:
    """Return the dashboard labels and ``listings`` count per insurer and modality."""
    labels = count_market_listings(registry).join(
        sizes.select("reg_ans", "porte"), "reg_ans", "left"
    )
    return labels.fillna({"porte": rules.NO_INFORMATION})


def build_insurer_labels_from_raw(
    registry_raw: DataFrame,
    enrolment_raw: DataFrame,
    bounds: rules.SizeBounds = rules.SIZE_BOUNDS,
) -> DataFrame:
    """Run :func:`build_insurer_labels` starting from the raw registry and enrolment tables."""
    return build_insurer_labels(
        filter_active_registry(registry_raw),
        compute_insurer_sizes(enrolment_raw, bounds),
    )


def _dashboard_measures() -> list[Column]:
    return [
        money_sum(F.col("revenue") * F.col("listings")).alias(
            "contraprestacoes_efetivas"
        ),
        money_sum(F.col("claims") * F.col("listings")).alias("eventos_indenizaveis"),
    ]


def dashboard(totals: DataFrame, labels: DataFrame) -> DataFrame:
    """Sum revenue and claims by quarter and the labels from :func:`build_insurer_labels`.

    Insurers missing from ``labels`` are excluded.
    """
    return (
        totals.join(labels, "reg_ans")
        .groupBy(*DASHBOARD_KEY)
        .agg(*_dashboard_measures())
    )


def dashboard_subtotals(ledger: DataFrame, labels: DataFrame) -> DataFrame:
    """Aggregate the dashboard over six grouping sets, with insurer counts and loss ratios."""
    labelled = compute_quarter_totals(ledger).join(labels, "reg_ans")
    grouping_sets = [("data_trimestre", *dimensions) for dimensions in _GROUPING_SETS]
    level_name = F.concat_ws(
        "_", *(F.when(F.grouping(name) == 0, name) for name in _DIMENSIONS)
    )
    totals = labelled.groupingSets(grouping_sets, *DASHBOARD_KEY).agg(
        level_name.alias("level"),
        F.count_distinct("reg_ans").alias("insurers"),
        *_dashboard_measures(),
    )
    return totals.select(
        "data_trimestre",
        F.when(F.col("level") == "", "total")
        .otherwise(F.col("level"))
        .alias("level_name"),
        *_DIMENSIONS,
        "insurers",
        "contraprestacoes_efetivas",
        "eventos_indenizaveis",
        loss_ratio("eventos_indenizaveis", "contraprestacoes_efetivas").alias(
            "loss_ratio"
        ),
    )


def build_dashboard_bridge(ledger: DataFrame, registry_raw: DataFrame) -> DataFrame:
    """Reconcile each quarter's ledger revenue and claims to the dashboard totals."""
    is_revenue = F.col("cd_conta_contabil").isin(*rules.QUARTERLY_ACCOUNTS.revenue)
    measure = F.when(is_revenue, "revenue").otherwise("claims").alias("measure")
    per_insurer = (
        _filter_reported_accounts(ledger)
        .groupBy("reg_ans", "data_trimestre", measure)
        .agg(money_sum("saldo_trimestre").alias("amount"))
    )
    in_market = F.col("modalidade").isin(*rules.MARKET_MODALITIES)
    registered = filter_keyed_entries(registry_raw).groupBy("reg_ans")
    registered = registered.agg(F.count_if(in_market).alias("listings"))
    amount = F.col("amount")
    listings = F.col("listings")
    return (
        per_insurer.join(registered, "reg_ans", "left")
        .groupBy("data_trimestre", "measure")
        .agg(
            money_sum(amount).alias("ledger_total"),
            money_sum(amount, listings.isNull()).alias("unregistered"),
            money_sum(amount, listings == 0).alias("other_modality"),
            money_sum(amount * (listings - 1), listings > 1).alias("counted_again"),
            money_sum(amount * listings).alias("dashboard_total"),
        )
    )


def build_dashboard_as_of(
    filings: DataFrame, snapshots: DataFrame, monthly_lives: DataFrame
) -> DataFrame:
    """Aggregate filings by the insurer's modality and size band as of each quarter end."""
    snapshot_quarter = quarter_of_month(month_of_date("snapshot_date")).alias("quarter")
    lives = (
        clean_monthly_counts(monthly_lives)
        .groupBy("reg_ans", quarter_of_month("month").alias("quarter"))
        .agg(F.max_by("total_vidas", F.struct("ref_month", "row_id")).alias("lives"))
    )
    modalities = get_latest_modality_per_period(snapshots, snapshot_quarter)
    enriched = as_of_join(filings, modalities, lives, key="reg_ans", period="quarter")
    return enriched.groupBy(
        "data_trimestre", "modalidade", size_band("lives").alias("porte")
    ).agg(
        F.count("*").alias("filings"),
        money_sum("revenue").alias("revenue"),
        money_sum("claims").alias("claims"),
    )
