"""Approximate aggregations using sketches and sampling, with bounded error and fixed-size state."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverbook.functions.amounts import MONEY, null_to_zero
from coverbook.functions.text import clean_text
from coverbook.operators.latest import union_by_name
from coverbook.operators.ranking import with_running_totals
from coverbook.operators.reuse import with_columns_once
from coverbook.plans.enrolment import count_lives_by, pre_aggregate_lives
from coverbook.plans.ledger import (
    BALANCE_KEY,
    get_account_movements,
    get_valid_movements,
)
from coverbook.plans.registry import build_insurer_directory
from coverbook.rules import QUARTERLY_ACCOUNTS

_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

# Sketch sizes and their error bounds.
_QUANTILE_SKETCH_SIZE = 2048  # rank error of about 0.15% of a group's rows
_DISTINCT_SKETCH_BITS = 14  # standard error below 1% of the distinct count
_MAX_TRACKED_INSURERS = 1500  # count error below 0.2% of a file's lives


def estimate_movement_quantiles(ledger_raw: DataFrame) -> DataFrame:
    """Estimate movement quantiles per account and quarter using a KLL sketch.

    The sketch stores integer cents, so every quantile is an actual filed value, even for amounts
    that exceed floating-point precision.
    """
    cents = (F.col("saldo_trimestre") * 100).cast("bigint")
    sketches = (
        get_account_movements(ledger_raw)
        .withColumn("cents", cents)
        .groupBy("data_trimestre", "cd_conta_contabil")
        .agg(
            F.count("*").alias("row_count"),
            F.min("cents").alias("min_movement"),
            F.max("cents").alias("max_movement"),
            F.kll_sketch_agg_bigint("cents", _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )
    cent_columns = {name: F.col(name) for name in ("min_movement", "max_movement")} | {
        name: F.kll_sketch_get_quantile_bigint("sketch", F.lit(rank))
        for name, rank in _QUANTILES.items()
    }
    money_columns = {
        name: (value * Decimal("0.01")).cast(MONEY)
        for name, value in cent_columns.items()
    }
    return sketches.withColumns(money_columns).drop("sketch")


def town_sketches(enrolment_raw: DataFrame) -> DataFrame:
    """Count lives and build mergeable HLL sketches of plans and insurers for each town."""
    counts = pre_aggregate_lives(enrolment_raw, "sg_uf", "cd_municipio", "cd_plano")
    return (
        counts.dropna(subset=["sg_uf", "cd_municipio"])
        .groupBy("sg_uf", "cd_municipio")
        .agg(
            F.sum("lives").alias("lives"),
            F.hll_sketch_agg("cd_plano", _DISTINCT_SKETCH_BITS).alias("plans"),
            F.hll_sketch_agg("reg_ans", _DISTINCT_SKETCH_BITS).alias("insurers"),
        )
    )


def rollup_distinct_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct plans and insurers per town, state and country from the town sketches."""

    def roll_up(level_name: str, *keys: str) -> DataFrame:
        merged = sketches.groupBy(*keys).agg(
            null_to_zero(F.sum("lives")).alias("lives"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(c)).alias(c)
                for c in ("plans", "insurers")
            ),
        )
        return merged.select(F.lit(level_name).alias("level_name"), "*")

    return union_by_name(
        roll_up("town", "sg_uf", "cd_municipio"),
        roll_up("state", "sg_uf"),
        roll_up("country"),
    )


def find_dominant_insurers(
    enrolment_raw: DataFrame, min_share: float = 0.015
) -> DataFrame:
    """Find insurers whose estimated share of an enrolment file's lives is at least ``min_share``.

    Uses a fixed-size frequent-items sketch per file. With the default threshold, the error is small
    enough to include every insurer with at least 2% and exclude all those below 1%.
    """
    members = with_columns_once(enrolment_raw, insurer=clean_text("registro_operadora"))
    num_candidates = F.lit(int(2 / min_share))
    top_k = F.call_function(
        "approx_top_k", "insurer", num_candidates, F.lit(_MAX_TRACKED_INSURERS)
    )
    file_stats = (
        members.where(F.col("insurer").isNotNull())
        .groupBy("source_file")
        .agg(F.count("*").alias("file_lives"), top_k.alias("largest"))
    )
    top_insurers = file_stats.select(
        "*", F.inline("largest").alias("reg_ans", "estimated_lives")
    )
    return top_insurers.where(
        F.col("estimated_lives") >= F.col("file_lives") * min_share
    ).select("source_file", "reg_ans", "file_lives", "estimated_lives")


def estimate_lives_from_sample(
    enrolment_files: DataFrame,
    registry_raw: DataFrame,
    sampling_factor: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Estimate lives per modality by sampling one in ``sampling_factor`` members.

    ``enrolment_files`` must be read directly from Parquet. Rows are sampled by hashing their file
    metadata and row index, so duplicates are sampled independently and the sample is deterministic
    across reruns, task retries and cluster sizes.
    """
    hash_columns = [
        f"_metadata.{name}" for name in ("file_name", "file_size", "row_index")
    ]
    sample = enrolment_files.where(
        F.pmod(F.xxhash64(F.lit(seed), *hash_columns), F.lit(sampling_factor)) == 0
    )
    return (
        build_insurer_directory(registry_raw)
        .where(F.col("modalidade").isNotNull())
        .join(count_lives_by(sample), "reg_ans", "left")
        .groupBy("modalidade")
        .agg(null_to_zero(F.sum("lives")).alias("sampled_rows"))
        .withColumn("estimated_lives", F.col("sampled_rows") * sampling_factor)
    )


def monetary_unit_sample(ledger_raw: DataFrame, num_points: int = 100) -> DataFrame:
    """Sample lines at evenly spaced points in each quarter's cumulative absolute movement."""
    lines = get_valid_movements(ledger_raw, QUARTERLY_ACCOUNTS.codes)
    lines = lines.select("row_id", *BALANCE_KEY, "saldo_trimestre").distinct()
    weight = F.abs("saldo_trimestre")
    weighted_lines = with_running_totals(
        lines, ["data_trimestre"], [F.asc("row_id")], weight=weight
    )
    running_total = F.col("running_weight")
    total = F.col("total_weight")

    def count_points_up_to(amount: Column) -> Column:
        # The k-th point is at (k - 1/2) * total / num_points. Integer division keeps this exact.
        amount = amount.cast("decimal(26,2)")
        total_amount = total.cast("decimal(26,2)")
        return F.call_function(
            "div", amount * (2 * num_points) + total_amount, total_amount * 2
        )

    hits = F.when(
        total > 0,
        count_points_up_to(running_total) - count_points_up_to(running_total - weight),
    ).cast("int")
    return weighted_lines.select(*lines.columns, hits.alias("hits")).where(
        F.col("hits") > 0
    )
