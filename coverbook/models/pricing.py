"""Average premium per covered life and estimated claims cost by age group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverbook.functions.amounts import null_to_zero, share_of
from coverbook.functions.labels import AGE_GROUPS
from coverbook.operators.clipping import compute_sigma_clipped_means
from coverbook.plans.enrolment import pre_aggregate_lives, with_age_labels
from coverbook.plans.registry import with_modality

_MIN_INSURERS = 10

# Normal equations whose scaled determinant is below this threshold are numerically singular.
_SINGULARITY_TOLERANCE = 1e-12


def compute_clipped_mean_premiums(
    filings: DataFrame, sizes: DataFrame, registry_raw: DataFrame
) -> DataFrame:
    """Compute the mean premium per life by quarter and modality, excluding outlier insurers."""
    premiums = (
        filings.where(F.col("revenue") > 0)
        .join(sizes, "reg_ans")
        .withColumn("per_life", share_of("revenue", "total_vidas"))
    )
    group_keys = ["data_trimestre", "modalidade"]
    means = compute_sigma_clipped_means(
        with_modality(premiums, registry_raw), group_keys, "per_life"
    )
    return means.withColumnsRenamed({"passes": "rounds", "mean": "mean_per_life"})


def _determinant(matrix: Sequence[Sequence[Column]]) -> Column:
    (a, b, c), (d, e, f), (g, h, i) = matrix
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)


def _compute_age_mix(enrolment_raw: DataFrame, month: str) -> DataFrame:
    lives_by_age = pre_aggregate_lives(
        with_age_labels(enrolment_raw, month), "age_group"
    ).dropna()
    lives = F.col("lives").cast("double")
    return lives_by_age.groupBy("reg_ans").agg(
        F.sum(lives).alias("lives"),
        *(
            null_to_zero(F.sum(F.when(F.col("age_group") == group, lives))).alias(group)
            for group in AGE_GROUPS
        ),
    )


def estimate_cost_by_age(
    filings: DataFrame, enrolment_raw: DataFrame, month: str
) -> DataFrame:
    """Regress claims per life on the insurers' age mix, per quarter and weighted by lives.

    One aggregation builds each quarter's three normal equations, which are solved by Cramer's rule.
    """
    observations = filings.where(F.col("claims") > 0).join(
        _compute_age_mix(enrolment_raw, month), "reg_ans"
    )
    sums = observations.groupBy("data_trimestre").agg(
        F.count("*").alias("insurers"),
        *(
            F.sum(F.col(group) * F.col(other) / F.col("lives")).alias(
                f"{group}_{other}"
            )
            for group in AGE_GROUPS
            for other in (*AGE_GROUPS, "claims")
        ),
    )

    def determinant(replaced_group: str | None = None) -> Column:
        matrix_cols = [
            "claims" if other == replaced_group else other for other in AGE_GROUPS
        ]
        return _determinant(
            [[F.col(f"{group}_{c}") for c in matrix_cols] for group in AGE_GROUPS]
        )

    scale = F.col("young_young") * F.col("adult_adult") * F.col("older_older")
    is_solvable = (F.col("insurers") >= _MIN_INSURERS) & (
        determinant() > scale * _SINGULARITY_TOLERANCE
    )
    costs = (
        F.when(is_solvable, determinant(group) / determinant()).alias(f"cost_{group}")
        for group in AGE_GROUPS
    )
    return sums.select("data_trimestre", "insurers", *costs)
