"""Outlier-resistant group means using iterative sigma clipping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverbook.operators.joins import can_broadcast, join_null_safe
from coverbook.operators.reuse import materialize

# Prevents rounding errors from discarding a value that lies exactly on a clipping bound.
_TOLERANCE_FACTOR = 1 + 1e-12


def compute_sigma_clipped_means(
    df: DataFrame, keys: Sequence[str], value_col: str, sigmas: float = 3
) -> DataFrame:
    """Compute group means, iteratively dropping values beyond ``sigmas`` standard deviations.

    Returns each group's ``kept`` and ``discarded`` counts, the number of ``passes`` that removed
    outliers, and the ``mean``. The retained values always lie in one interval, so the loop state is
    one row per group and the values are never rewritten. Each pass narrows the interval, which
    guarantees termination.
    """
    values = materialize(
        df.select(*keys, F.col(value_col).cast("double").alias("value"))
    )
    agg_exprs = [
        F.count("*").alias("kept"),
        F.avg("value").alias("mean"),
        (F.stddev_pop("value") * sigmas * _TOLERANCE_FACTOR).alias("reach"),
        F.min("value").alias("least"),
        F.max("value").alias("greatest"),
    ]
    min_value = F.col("least")
    max_value = F.col("greatest")
    lower_bound = F.greatest(min_value, F.col("mean") - F.col("reach"))
    upper_bound = F.least(max_value, F.col("mean") + F.col("reach"))
    has_outliers = (min_value < max_value) & (
        (min_value < lower_bound) | (upper_bound < max_value)
    )

    state = values.groupBy(*keys).agg(*agg_exprs)
    state = materialize(state.withColumns({"total": F.col("kept"), "passes": F.lit(0)}))
    use_broadcast = can_broadcast(state)
    while not state.where(has_outliers).isEmpty():
        unconverged = state.where(has_outliers)
        clipped_stats = (
            join_null_safe(
                values, F.broadcast(unconverged) if use_broadcast else unconverged, keys
            )
            .where(F.col("value").between(lower_bound, upper_bound))
            .groupBy(*keys, "total", (F.col("passes") + 1).alias("passes"))
            .agg(*agg_exprs)
        )
        state = materialize(state.where(~has_outliers).unionByName(clipped_stats))
    discarded = (F.col("total") - F.col("kept")).alias("discarded")
    return state.select(*keys, "kept", discarded, "passes", "mean")
