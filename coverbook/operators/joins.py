"""Join helpers for nullable or skewed keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BROADCAST_LIMIT_BYTES = 32 * 2**20
_BYTES_PER_CELL = 16
_MAX_IN_FILTER_KEYS = 1000


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. ``how`` must be inner or a left join type."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def can_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the broadcast limit.

    This scans ``df``, so it should be cheap to read again.
    """
    string_cols = [F.col(name).cast("string") for name in df.columns]
    row_bytes = F.octet_length(F.concat_ws("", *string_cols)) + _BYTES_PER_CELL * len(
        string_cols
    )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_LIMIT_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is within the size limit; otherwise the join shuffles.

    Adaptive query execution makes the same choice, but only after shuffling the other side too.
    Deciding up front helps when that side is large, such as downloads or unaggregated ledger rows.
    """
    return F.broadcast(df) if can_broadcast(df) else df


def filter_by_keys(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Semi-join on ``key``, or use an IN filter for small key sets to allow Parquet pushdown."""
    key_values = [row[0] for row in keys.select(key).take(_MAX_IN_FILTER_KEYS + 1)]
    if len(key_values) <= _MAX_IN_FILTER_KEYS:
        return df.where(F.col(key).isin(key_values))
    return df.join(broadcast_if_small(keys.select(key)), key, "left_semi")


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    combine: Callable[[Column], Column],
    **measures: Column,
) -> DataFrame:
    """Add a column with the group-level sum, minimum or maximum of each measure.

    A plain window would move a whole group into one task. Instead, rows are salted with a hash of
    ``spread_by`` and only the per-salt partial aggregates are combined. The salt is a hash rather
    than a random number so that retried tasks partition their rows deterministically.
    """
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*spread_by), F.lit(num_salts)))
    partial_aggs = salted.groupBy(*keys, "_salt").agg(
        *(combine(measure).alias(name) for name, measure in measures.items())
    )
    group_window = Window.partitionBy(*keys)
    group_aggs = partial_aggs.withColumns(
        {name: combine(F.col(name)).over(group_window) for name in measures}
    )
    return join_null_safe(salted, group_aggs, [*keys, "_salt"]).drop("_salt")
