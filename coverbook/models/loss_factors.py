"""Model claims as revenue * insurer factor * quarter factor by iterative proportional fitting."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverbook.errors import NotConvergedError
from coverbook.functions.periods import format_quarter
from coverbook.operators.reuse import materialize


def _compute_expected_claims(
    insurers: DataFrame, quarters: list[int], factors: np.ndarray
) -> DataFrame:
    """Allocate each insurer's total claims to its filings, weighted by revenue * quarter factor."""
    quarter_factors = F.map_from_arrays(
        F.lit(quarters).cast("array<int>"), F.lit(factors)
    )
    exposure = F.aggregate(
        "filings",
        F.lit(0.0),
        lambda acc, filing: acc
        + filing["revenue"] * quarter_factors[filing["quarter"]],
    )
    fitted = insurers.withColumn("own_factor", F.col("all_claims") / exposure)
    expected = (
        F.col("revenue") * F.col("own_factor") * quarter_factors[F.col("quarter")]
    )
    filings = fitted.select("reg_ans", "own_factor", F.inline("filings"))
    return filings.withColumn("expected_claims", expected)


def _solve_fixed_point(
    residual_fn: Callable[[np.ndarray], np.ndarray],
    size: int,
    tolerance: float,
    max_passes: int,
) -> np.ndarray:
    """Solve ``residual_fn(x) = 0``, assuming ``x + residual_fn(x)`` moves towards the solution.

    Plain fixed-point iteration converges slowly when few insurers link two ranges of quarters,
    and each iteration scans the data. Anderson acceleration extrapolates from earlier iterations
    to speed this up, and restarts if the residual norm more than doubles.
    """
    x = np.zeros(size)
    history = deque(maxlen=size + 1)
    for _ in range(max_passes):
        residual = residual_fn(x)
        if np.all(np.abs(residual) <= tolerance):
            return x
        if len(history) > 1 and not np.linalg.norm(residual) <= 2 * np.linalg.norm(
            history[-1][1]
        ):
            x, residual = history[-1]
            history.clear()
        history.append((x, residual))
        x_diffs, residual_diffs = (
            np.diff(series, axis=0).T for series in zip(*history)
        )
        correction = (x_diffs + residual_diffs) @ np.linalg.lstsq(
            residual_diffs, residual
        )[0]
        x = x + residual - correction / max(1.0, np.abs(correction).max())
    raise NotConvergedError(
        f"quarter totals are not within {tolerance} after {max_passes} passes"
    )


def fit_loss_factors(
    filings: DataFrame, tolerance: float = 1e-11, max_passes: int = 500
) -> DataFrame:
    """Add ``expected_claims`` that sum to the actual claims of every insurer and every quarter.

    Each insurer's filings are collected into one row, so its factor is always exact and each
    iteration shuffles only per-quarter partial sums. Only quarter totals are collected to the driver.
    """
    positive_filings = filings.where((F.col("revenue") > 0) & (F.col("claims") > 0))
    insurers = materialize(
        positive_filings.groupBy("reg_ans").agg(
            F.sort_array(
                F.collect_list(F.struct("quarter", "revenue", "claims"))
            ).alias("filings"),
            F.sum("claims").alias("all_claims"),
        )
    )

    def collect_quarter_totals(df: DataFrame, amount_col: str) -> dict[int, float]:
        totals = df.groupBy("quarter").agg(F.sum(amount_col).cast("double"))
        return dict(sorted(totals.collect()))

    actual = collect_quarter_totals(insurers.select(F.inline("filings")), "claims")
    quarters = list(actual)

    def compute_residual(log_factors: np.ndarray) -> np.ndarray:
        fitted = _compute_expected_claims(insurers, quarters, np.exp(log_factors))
        expected = collect_quarter_totals(fitted, "expected_claims")
        return np.log([actual[quarter] / expected[quarter] for quarter in quarters])

    log_factors = _solve_fixed_point(
        compute_residual, len(quarters), tolerance, max_passes
    )
    return _compute_expected_claims(insurers, quarters, np.exp(log_factors)).select(
        "reg_ans",
        format_quarter("quarter").alias("data_trimestre"),
        "revenue",
        "claims",
        "expected_claims",
    )
