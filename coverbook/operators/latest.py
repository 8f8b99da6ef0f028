"""Deduplication and upserts by key."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverbook.operators.ranking import top_n_per_group


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def keep_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the latest row per key according to ``order_by``. Null keys are treated as equal."""
    newest_first = [F.desc(name) for name in order_by]
    return top_n_per_group(df, keys, newest_first, 1, place="_place").drop("_place")


def upsert_by_priority(
    sources: Sequence[DataFrame], keys: Sequence[str], *order_by: str
) -> DataFrame:
    """Upsert by key. Later sources take precedence, with ties broken by the highest ``order_by``."""
    ranked = [
        source.withColumn("_priority", F.lit(priority))
        for priority, source in enumerate(sources)
    ]
    return keep_latest_per_key(
        union_by_name(*ranked), keys, ["_priority", *order_by]
    ).drop("_priority")
