"""Jobs that track each insurer's covered lives by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coverbook.models import forecasts
from coverbook.plans import monthly_lives
from coverbook.sources.tables import read_table


def _read_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_lives.get_latest_monthly_counts(
        read_table(spark, data_dir, "monthly_lives")
    )


def monthly_lives_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing months in each insurer's time series so it can be charted."""
    return monthly_lives.fill_gaps(_read_monthly_counts(spark, data_dir))


def size_band_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count insurers that kept or changed size band, entered or exited over a year."""
    return monthly_lives.count_band_transitions(_read_monthly_counts(spark, data_dir))


def lives_movement_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each month's change in lives into entries, exits, growth and contraction."""
    return monthly_lives.build_movement_bridge(_read_monthly_counts(spark, data_dir))


def lives_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each insurer's lives three months ahead using its trailing-year growth rate."""
    return forecasts.forecast_lives(_read_monthly_counts(spark, data_dir))
