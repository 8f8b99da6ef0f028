"""Time-series operators over integer periods.

Windows are partitioned by key. Callers first aggregate to one row per key and period, so window
size is bounded by the number of periods, regardless of how many raw rows a key has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coverbook.operators.latest import union_by_name


def as_of_join(
    df: DataFrame, *histories: DataFrame, key: str, period: str
) -> DataFrame:
    """Add the latest non-null value of every history column at or before each row's period.

    Each history must have at most one row per key and period. All inputs share one shuffle and
    one sort, and rows are never joined to superseded values.
    """
    value_cols = [
        name
        for history in histories
        for name in history.columns
        if name not in (key, period)
    ]
    timeline = union_by_name(df.withColumn("_is_row", F.lit(True)), *histories)
    as_of_window = (
        Window.partitionBy(key)
        .orderBy(period, F.asc_nulls_first("_is_row"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    latest_values = {
        name: F.last(name, ignorenulls=True).over(as_of_window) for name in value_cols
    }
    return timeline.withColumns(latest_values).where("_is_row").drop("_is_row")


def sum_with_lag(
    df: DataFrame,
    keys: Sequence[str],
    period: str,
    lag: int,
    value: str,
    earlier_value: str | None = None,
) -> DataFrame:
    """Sum ``value`` per key and period as ``now``, and ``lag`` periods earlier as ``before``.

    Either sum is null if its period has no rows. This is a full outer self-join done with one
    scan and one aggregation: every row is counted in its own period and again in the later one.
    If given, ``earlier_value`` is the column to sum for the earlier period instead of ``value``.
    """
    is_earlier = F.col("_is_earlier")
    duplicated = df.withColumn("_is_earlier", F.explode(F.lit([False, True])))
    shifted = duplicated.withColumn(
        period, F.col(period) + F.when(is_earlier, lag).otherwise(0)
    )
    return shifted.groupBy(*keys, period).agg(
        F.sum(F.when(~is_earlier, F.col(value))).alias("now"),
        F.sum(F.when(is_earlier, F.col(earlier_value or value))).alias("before"),
    )


def with_run_id(df: DataFrame, keys: Sequence[str], period: str) -> DataFrame:
    """Add a ``run_id`` identifying each run of consecutive periods per key (gaps and islands)."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(period))
    return df.withColumn("run_id", F.col(period) - row_number)
