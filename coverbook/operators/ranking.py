"""Ranks, running totals and percentiles within groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverbook.operators.reuse import materialize


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    place: str = "place",
) -> DataFrame:
    """Keep the first ``n`` rows per group, with a 1-based row number in the column ``place``.

    Spark applies a small row-number limit within each task before the shuffle, so a skewed
    group shuffles only a few rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(place, row_number).where(F.col(place) <= n)


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], **measures: Column
) -> DataFrame:
    """Add ``running_<name>`` (including the current row) and ``total_<name>`` for each measure.

    A plain window would sort a whole group in one task. Instead, rows are range-partitioned by the
    sort order; running sums are computed per partition and offset by the group's sums in preceding
    partitions. ``order_by`` must leave no ties, and measures must not be null.
    """
    # Combine the group keys and partition ID so that the join and the last window share a shuffle.
    partition_key = F.struct(*keys, F.spark_partition_id().alias("_number"))
    # Range bounds are sampled, so materialize to give both branches the same partitions.
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn("_slice", partition_key)
    )
    partition_sums = partitioned.groupBy("_slice").agg(
        *(F.sum(measure).alias(name) for name, measure in measures.items())
    )
    group_window = Window.partitionBy(*(f"_slice.{key}" for key in keys))
    preceding_window = group_window.orderBy("_slice._number").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = partition_sums.select(
        "_slice",
        F.struct(
            *(F.sum(name).over(preceding_window).alias(name) for name in measures)
        ).alias("_offset"),
        *(F.sum(name).over(group_window).alias(f"total_{name}") for name in measures),
    )
    partition_window = Window.partitionBy("_slice").orderBy(*order_by)
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals = {
        f"running_{name}": F.coalesce(f"_offset.{name}", F.lit(0))
        + F.sum(measure).over(running_window)
        for name, measure in measures.items()
    }
    return (
        partitioned.join(offsets, "_slice")
        .withColumns(running_totals)
        .drop("_slice", "_offset")
    )


def percentile_of_ranked(
    value_col: str, rank_col: str, count_col: str, fraction: float
) -> Column:
    """Aggregate rows with a 1-based ``rank_col`` into an exact, interpolated percentile.

    Spark's built-in exact percentile holds all of a group's values in one task's memory.
    """
    distance = F.abs(F.col(rank_col) - 1 - (F.col(count_col) - 1) * fraction)
    return F.sum(F.when(distance < 1, (1 - distance) * F.col(value_col)))


def compute_binned_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    bin_width: float,
    **fractions: float,
) -> DataFrame:
    """Compute each group's quantiles to the nearest ``bin_width``, independent of partitioning.

    Intended for non-null values in a limited range, such as logarithms, so that each group's
    window spans a bounded number of histogram bins rather than all its rows.
    """
    bins = df.groupBy(*keys, F.rint(F.col(value_col) / bin_width).alias("bin")).count()
    group_window = Window.partitionBy(*keys)
    cdf = F.sum("count").over(group_window.orderBy("bin")) / F.sum("count").over(
        group_window
    )
    quantiles = (
        (F.min(F.when(F.col("reached") >= fraction, F.col("bin"))) * bin_width).alias(
            name
        )
        for name, fraction in fractions.items()
    )
    return bins.withColumn("reached", cdf).groupBy(*keys).agg(*quantiles)
