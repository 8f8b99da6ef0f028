"""Short-range forecasts per insurer, fitted with aggregations rather than a model per group."""

from __future__ import annotations

from collections.abc import Callable
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverbook.functions.amounts import null_to_zero
from coverbook.functions.periods import format_month
from coverbook.operators.ranking import (
    compute_binned_quantiles,
    percentile_of_ranked,
    with_running_totals,
)
from coverbook.operators.reuse import materialize

_QUARTERS_PER_YEAR = 4


def _lag_quarters(value_col: str, quarters: int) -> Column:
    insurer_window = Window.partitionBy("reg_ans").orderBy("quarter")
    return F.max(value_col).over(insurer_window.rangeBetween(-quarters, -quarters))


def _fit_market_index(history: DataFrame) -> Callable[[Column], Column]:
    """Fit a market index from the median quarter-over-quarter change in log claims per season.

    Returns a function that maps a quarter to its cumulative index value.
    """
    log_diffs = history.select(
        (F.col("quarter") % _QUARTERS_PER_YEAR).alias("season"),
        (F.col("log_claims") - _lag_quarters("log_claims", 1)).alias("step"),
    )
    medians = dict(
        compute_binned_quantiles(
            log_diffs.dropna(), ["season"], "step", 1e-3, median=0.5
        ).collect()
    )
    seasonal_offsets = list(
        accumulate(medians.get(season, 0.0) for season in range(_QUARTERS_PER_YEAR))
    )

    def market_index(quarter: Column) -> Column:
        annual_trend = F.floor(quarter / _QUARTERS_PER_YEAR) * seasonal_offsets[-1]
        return annual_trend + F.get(
            F.lit(seasonal_offsets), quarter % _QUARTERS_PER_YEAR
        )

    return market_index


def backtest_claims(filings: DataFrame) -> DataFrame:
    """Predict each insurer's claims for the latest quarter using only earlier quarters.

    Claims are adjusted for market seasonality and trend. Each of the previous four quarters is
    extrapolated with the insurer's own drift, and the target quarter's market index is applied to
    the median projection. Medians make the forecast robust to a single mistyped filing.
    """
    filings = materialize(
        filings.select("reg_ans", "data_trimestre", "quarter", "claims")
    )
    target_quarter = F.lit(filings.agg(F.max("quarter")).first()[0] or 0)
    quarter = F.col("quarter")
    claims = F.col("claims")
    history = filings.where((quarter < target_quarter) & (claims > 0)).withColumn(
        "log_claims", F.log(claims)
    )
    market_index = _fit_market_index(history)

    levels = history.withColumn("level", F.col("log_claims") - market_index(quarter))
    quarterly_growth = (
        F.col("level") - _lag_quarters("level", _QUARTERS_PER_YEAR)
    ) / _QUARTERS_PER_YEAR
    drift = null_to_zero(F.median("yearly_step").over(Window.partitionBy("reg_ans")))
    projections = levels.withColumn("yearly_step", quarterly_growth).withColumn(
        "guess", F.col("level") + drift * (target_quarter - quarter)
    )
    forecasts = (
        projections.where(quarter >= target_quarter - _QUARTERS_PER_YEAR)
        .groupBy("reg_ans")
        .agg(
            F.max(F.when(quarter == target_quarter - 1, claims)).alias(
                "previous_claims"
            ),
            F.exp(F.median("guess") + market_index(target_quarter)).alias(
                "predicted_claims"
            ),
        )
    )
    actuals = filings.where((quarter == target_quarter) & (claims > 0))
    return actuals.join(forecasts.dropna(), "reg_ans").select(
        "reg_ans",
        "data_trimestre",
        "previous_claims",
        claims.alias("actual_claims"),
        "predicted_claims",
    )


def compute_backtest_errors(backtest: DataFrame) -> DataFrame:
    """Compute the exact median relative error of the forecast and of a carry-forward baseline."""
    actual = F.col("actual_claims").cast("double")
    prediction_cols = {
        "model_error": "predicted_claims",
        "carry_forward_error": "previous_claims",
    }
    errors = backtest.select(
        "reg_ans",
        *(
            (F.abs(F.col(c) - actual) / actual).alias(name)
            for name, c in prediction_cols.items()
        ),
    ).unpivot("reg_ans", list(prediction_cols), "method", "error")
    ranked = with_running_totals(
        errors, ["method"], [F.col("error"), F.col("reg_ans")], count=F.lit(1)
    )
    errors_by_method = ranked.withColumns(
        {
            name: F.when(F.col("method") == name, F.col("error"))
            for name in prediction_cols
        }
    )
    medians = (
        percentile_of_ranked(name, "running_count", "total_count", 0.5).alias(name)
        for name in prediction_cols
    )
    return errors_by_method.agg(F.count("model_error").alias("insurers"), *medians)


def forecast_lives(
    counts: DataFrame, lookback_months: int = 12, min_months: int = 6, horizon: int = 3
) -> DataFrame:
    """Forecast each insurer's lives by fitting exponential growth to the last ``lookback_months``."""
    counts = materialize(counts)
    latest_month = counts.agg(F.max("month")).first()[0] or 0
    month_offset = F.col("month") - latest_month
    log_lives = F.log("lives")
    trends = (
        counts.where((month_offset > -lookback_months) & (F.col("lives") > 0))
        .groupBy("reg_ans")
        .agg(
            F.count("*").cast("int").alias("months_used"),
            F.regr_slope(log_lives, month_offset).alias("slope"),
            F.regr_intercept(log_lives, month_offset).alias("intercept"),
        )
        .where(F.col("months_used") >= min_months)
    )
    return trends.withColumn(
        "ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon)))
    ).select(
        "reg_ans",
        format_month(F.col("ahead") + latest_month).alias("data_ref"),
        "months_used",
        F.exp("slope").alias("growth_factor"),
        F.exp(F.col("intercept") + F.col("slope") * F.col("ahead")).alias(
            "predicted_lives"
        ),
    )
