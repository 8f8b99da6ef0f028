"""Jobs that compare insurers by revenue and loss ratio.

The jobs are based on filings. A filing is an insurer's revenue and claims for one quarter, computed
from ledger rows that have a key, a valid quarter and parseable amounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coverbook.plans import enrolment, ledger, loss_ratios, monthly_lives, revenue
from coverbook.sources.tables import read_table, read_tables


def _read_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.filings(read_table(spark, data_dir, "ledger_raw"))


def revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year revenue growth per modality, both overall and like-for-like.

    The like-for-like rate includes only insurers that filed in both quarters, so missing filings
    and new entrants do not distort it.
    """
    registry_raw = read_table(spark, data_dir, "registry_raw")
    return revenue.compute_yoy_growth(_read_filings(spark, data_dir), registry_raw)


def top_insurers(spark: SparkSession, data_dir: str, *, count: int = 10) -> DataFrame:
    """Return the top ``count`` insurers by revenue for each quarter and modality."""
    registry_raw = read_table(spark, data_dir, "registry_raw")
    return revenue.leaders(_read_filings(spark, data_dir), registry_raw, count)


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank insurers by annual revenue, with the cumulative market share at each rank."""
    return revenue.compute_concentration_curve(
        read_table(spark, data_dir, "ledger_raw")
    )


def per_member_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue and claims per member per month (PMPM) to normalize for insurer size."""
    counts = monthly_lives.get_latest_monthly_counts(
        read_table(spark, data_dir, "monthly_lives")
    )
    return revenue.compute_per_member_month(_read_filings(spark, data_dir), counts)


def state_revenue_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate revenue and claims by state, since insurers file only national figures.

    Each filing is allocated pro rata by its insurer's lives per state, preserving quarterly totals.
    """
    state_lives = enrolment.count_lives_by(
        read_table(spark, data_dir, "enrolment_raw"), "sg_uf"
    )
    return revenue.allocate_to_states(_read_filings(spark, data_dir), state_lives)


def trailing_loss_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each filing's loss ratio and the trailing 12-month ratio, which removes seasonality."""
    return loss_ratios.compute_trailing_year_ratios(_read_filings(spark, data_dir))


def loss_ratio_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact loss ratio quartiles per quarter and modality as a benchmark."""
    registry_raw = read_table(spark, data_dir, "registry_raw")
    return loss_ratios.compute_peer_quartiles(
        _read_filings(spark, data_dir), registry_raw
    )


def loss_ratio_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loss ratio outliers within each insurer's filings, whether real shocks or data errors."""
    return loss_ratios.find_insurer_outliers(_read_filings(spark, data_dir))


def loss_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find insurers with a loss ratio of at least 90% for two or more consecutive quarters."""
    return loss_ratios.find_high_loss_streaks(_read_filings(spark, data_dir))


def combined_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each segment's annual (claims + operating costs) / revenue; above 100% is a loss."""
    return loss_ratios.compute_combined_ratio(
        *read_tables(spark, data_dir, "ledger_raw", "registry_raw")
    )
