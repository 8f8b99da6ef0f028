"""Member demographics, geographic distribution and local market concentration."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverbook import rules
from coverbook.functions.amounts import null_to_zero
from coverbook.functions.labels import match_ignoring_case, segment
from coverbook.functions.periods import MONTHS_PER_YEAR
from coverbook.operators.ranking import top_n_per_group
from coverbook.operators.reuse import materialize
from coverbook.plans.enrolment import (
    count_lives_by,
    pre_aggregate_lives,
    with_age_labels,
    with_tenure,
)
from coverbook.plans.registry import with_modality


def _sum_lives_where(condition: Column) -> Column:
    return null_to_zero(F.sum(F.when(condition, F.col("lives"))))


def _share_within_group(group_col: str) -> Column:
    """Return each row's share of its group's lives. Intended for small window partitions."""
    return F.col("lives") / F.sum("lives").over(Window.partitionBy(group_col))


def count_lives_by_state(
    enrolment_raw: DataFrame, registry_raw: DataFrame
) -> DataFrame:
    """Count lives and insurers per state and modality."""
    return (
        with_modality(count_lives_by(enrolment_raw, "sg_uf"), registry_raw)
        .groupBy("sg_uf", "modalidade")
        .agg(F.sum("lives").alias("lives"), F.count("reg_ans").alias("insurers"))
        .withColumn("state_share", _share_within_group("sg_uf"))
    )


def count_lives_by_contract_type(
    enrolment_raw: DataFrame, registry_raw: DataFrame
) -> DataFrame:
    """Count lives per segment and contract type."""
    known_type = match_ignoring_case("tp_contratacao", rules.CONTRACT_TYPES)
    contract_type = F.coalesce(known_type, F.lit(rules.NO_INFORMATION)).alias(
        "contract_type"
    )
    return (
        with_modality(
            pre_aggregate_lives(enrolment_raw, "tp_contratacao"), registry_raw
        )
        .groupBy(
            segment("modalidade", rules.OTHER_SEGMENT).alias("visao"), contract_type
        )
        .agg(F.sum("lives").alias("lives"))
        .withColumn("share_pct", _share_within_group("visao") * 100)
    )


def count_lives_by_age_and_sex(enrolment_raw: DataFrame, month: str) -> DataFrame:
    """Count each insurer's lives per age band in ``month``, split by sex."""
    is_female = F.col("tp_sexo").isin("F", "f")
    is_male = F.col("tp_sexo").isin("M", "m")
    band_counts = (
        pre_aggregate_lives(
            with_age_labels(enrolment_raw, month), "age_band", "tp_sexo"
        )
        .fillna({"age_band": "unknown"})
        .groupBy("reg_ans", "age_band")
        .agg(
            _sum_lives_where(is_female).alias("female"),
            _sum_lives_where(is_male).alias("male"),
            F.sum("lives").alias("lives"),
        )
    )
    unknown_sex_lives = F.col("lives") - F.col("female") - F.col("male")
    derived_cols = {
        "unstated": unknown_sex_lives,
        "band_share": _share_within_group("reg_ans"),
    }
    return band_counts.withColumns(derived_cols).drop("lives")


def summarize_tenure(enrolment_raw: DataFrame, month: str) -> DataFrame:
    """Summarize member tenure in months per insurer, as of ``month``.

    Exact percentiles are computed from a histogram of whole months, which stays small regardless
    of the insurer's member count.
    """
    months, lives = F.col("months"), F.col("lives")
    histogram = (
        with_tenure(pre_aggregate_lives(enrolment_raw, "dt_contratacao"), month)
        .where(F.col("reg_ans").isNotNull())
        .groupBy("reg_ans", "months")
        .agg(F.sum(lives).alias("lives"))
    )
    window = Window.partitionBy("reg_ans")
    dated_lives = F.sum(F.when(months.isNotNull(), lives))
    cumulative = histogram.withColumns(
        {
            "at_most": dated_lives.over(window.orderBy(months)),
            "in_all": dated_lives.over(window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("at_most") * 100 >= F.col("in_all") * percent, months)
        )

    return cumulative.groupBy("reg_ans").agg(
        F.sum(lives).alias("lives"),
        null_to_zero(dated_lives).alias("dated_lives"),
        _sum_lives_where(months < MONTHS_PER_YEAR).alias("new_lives"),
        (F.sum(months * lives) / dated_lives).alias("mean_months"),
        percentile(50).alias("median_months"),
        percentile(90).alias("p90_months"),
    )


def _aggregate_town_markets(enrolment_raw: DataFrame, leader_count: int) -> DataFrame:
    """Return each town's totals and a ``leaders`` array of its top insurers, ranked by lives."""
    insurer_lives = materialize(count_lives_by(enrolment_raw, "cd_municipio").dropna())
    totals = insurer_lives.groupBy("cd_municipio").agg(
        F.sum("lives").alias("lives"),
        F.count("*").alias("insurers"),
        F.sum(F.pow("lives", 2)).alias("squared_lives"),
    )
    sort_order = [F.desc("lives"), F.asc("reg_ans")]
    leaders = (
        top_n_per_group(insurer_lives, ["cd_municipio"], sort_order, leader_count)
        .groupBy("cd_municipio")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "reg_ans", "lives"))).alias(
                "leaders"
            )
        )
    )
    return totals.join(leaders, "cd_municipio")


def compute_town_concentration(enrolment_raw: DataFrame) -> DataFrame:
    """Return each town's Herfindahl-Hirschman index, top-four share and market leader."""
    lives = F.col("lives")
    leader = F.col("leaders")[0]
    top_lives = F.aggregate(
        "leaders.lives", F.lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    return _aggregate_town_markets(enrolment_raw, leader_count=4).select(
        "cd_municipio",
        lives,
        "insurers",
        (F.col("squared_lives") * 100**2 / F.pow(lives, 2)).alias("hhi"),
        (top_lives * 100 / lives).alias("top4_share"),
        leader["reg_ans"].alias("leader"),
        leader["lives"].alias("leader_lives"),
    )


def compute_leader_overlap(
    enrolment_raw: DataFrame, leader_count: int = 10
) -> DataFrame:
    """Compute market overlap for pairs of insurers that are leaders in the same towns.

    Only leaders are paired, so by default a town of any size produces at most 45 pairs.
    """
    towns = _aggregate_town_markets(enrolment_raw, leader_count)
    exploded_leaders = towns.select(
        "lives", "leaders", F.explode("leaders").alias("one")
    )
    lower_ranked = F.slice("leaders", F.col("one.place") + 1, leader_count)
    pairs = exploded_leaders.select(
        "lives", "one", F.explode(lower_ranked).alias("other")
    )
    left_share, right_share = (
        F.col(f"{s}.lives") * 100 / F.col("lives") for s in ("one", "other")
    )
    return pairs.groupBy(
        F.least("one.reg_ans", "other.reg_ans").alias("reg_ans_a"),
        F.greatest("one.reg_ans", "other.reg_ans").alias("reg_ans_b"),
    ).agg(
        F.count("*").alias("shared_towns"),
        F.sum(F.least("one.lives", "other.lives")).alias("overlap_lives"),
        F.max(2 * left_share * right_share).alias("max_hhi_gain"),
    )
