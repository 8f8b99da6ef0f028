"""Premium revenue growth, rankings and distribution, based on quarterly filings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coverbook.functions.amounts import (
    MONEY,
    money_sum,
    null_to_zero,
    percent_of,
    share_of,
)
from coverbook.functions.periods import (
    QUARTERS_PER_YEAR,
    quarter_of_month,
    format_quarter,
    year_text,
)
from coverbook.operators.joins import join_null_safe
from coverbook.operators.ranking import with_running_totals, top_n_per_group
from coverbook.operators.reuse import materialize
from coverbook.operators.timeline import sum_with_lag
from coverbook.plans.ledger import get_valid_movements
from coverbook.plans.registry import build_insurer_directory, with_modality
from coverbook.rules import QUARTERLY_ACCOUNTS


def compute_yoy_growth(filings: DataFrame, registry_raw: DataFrame) -> DataFrame:
    """Compute year-over-year revenue growth per quarter and modality."""
    current, previous = F.col("now"), F.col("before")
    has_both_periods = current.isNotNull() & previous.isNotNull()
    lagged = sum_with_lag(filings, ["reg_ans"], "quarter", QUARTERS_PER_YEAR, "revenue")
    totals = (
        with_modality(lagged, registry_raw)
        .groupBy("quarter", "modalidade")
        .agg(
            F.sum(current).cast(MONEY).alias("revenue"),
            F.sum(previous).cast(MONEY).alias("revenue_before"),
            F.count_if(has_both_periods).alias("continuing"),
            percent_of(
                money_sum(current - previous), money_sum(previous, has_both_periods)
            ).alias("like_for_like"),
        )
    )
    return totals.where(F.col("revenue").isNotNull()).select(
        format_quarter("quarter").alias("data_trimestre"),
        "modalidade",
        "revenue",
        "revenue_before",
        percent_of(F.col("revenue") - F.col("revenue_before"), "revenue_before").alias(
            "growth"
        ),
        "continuing",
        "like_for_like",
    )


def leaders(
    filings: DataFrame, registry_raw: DataFrame, leader_count: int = 10
) -> DataFrame:
    """Return the top insurers by revenue per quarter and modality, with their revenue share."""
    group_cols = ["data_trimestre", "modalidade"]
    positive_revenue = filings.where(F.col("revenue") > 0)
    enriched = materialize(
        positive_revenue.join(build_insurer_directory(registry_raw), "reg_ans", "left")
    )
    totals = enriched.groupBy(*group_cols).agg(F.sum("revenue").alias("group_revenue"))
    top_insurers = top_n_per_group(
        enriched, group_cols, [F.desc("revenue"), F.asc("reg_ans")], leader_count
    )
    return join_null_safe(top_insurers, totals, group_cols).select(
        *group_cols,
        "place",
        "reg_ans",
        "nome_fantasia",
        "revenue",
        "claims",
        share_of("revenue", "group_revenue").alias("revenue_share"),
    )


def compute_concentration_curve(ledger_raw: DataFrame) -> DataFrame:
    """Rank insurers with positive annual revenue and compute individual and cumulative shares."""
    annual_revenue = (
        get_valid_movements(ledger_raw, QUARTERLY_ACCOUNTS.revenue)
        .groupBy(year_text("data_trimestre").alias("ano"), "reg_ans")
        .agg(money_sum("saldo_trimestre").alias("revenue"))
        .where(F.col("revenue") > 0)
    )
    sort_order = [F.desc("revenue"), F.asc("reg_ans")]
    ranked = with_running_totals(
        annual_revenue, ["ano"], sort_order, count=F.lit(1), money=F.col("revenue")
    )
    return ranked.select(
        "ano",
        "reg_ans",
        "revenue",
        F.col("running_count").alias("place"),
        share_of("revenue", "total_money").alias("revenue_share"),
        share_of("running_money", "total_money").alias("cumulative_share"),
    )


def compute_per_member_month(
    filings: DataFrame, monthly_counts: DataFrame
) -> DataFrame:
    """Compute revenue and claims per member per month (PMPM) for each filing.

    Missing months are imputed with the mean of the quarter's available monthly counts.
    """
    exposure = monthly_counts.groupBy(
        "reg_ans", quarter_of_month("month").alias("quarter")
    ).agg(
        F.count("*").cast("int").alias("months_counted"),
        (F.avg("lives") * 3).alias("member_months"),
    )
    member_months = F.when(F.col("member_months") > 0, F.col("member_months"))
    return filings.join(exposure, ["reg_ans", "quarter"], "left").select(
        "reg_ans",
        "data_trimestre",
        null_to_zero("months_counted").alias("months_counted"),
        "member_months",
        (F.col("revenue") / member_months).alias("revenue_pmpm"),
        (F.col("claims") / member_months).alias("claims_pmpm"),
    )


def allocate_to_states(filings: DataFrame, state_lives: DataFrame) -> DataFrame:
    """Allocate revenue and claims in proportion to each insurer's ``lives`` per ``sg_uf``.

    Insurers missing from ``state_lives`` are allocated entirely to a null state.
    """
    total_lives = F.sum("lives").over(Window.partitionBy("reg_ans"))
    shares = state_lives.withColumn("share", F.col("lives") / total_lives)
    return (
        filings.join(shares, "reg_ans", "left")
        .fillna({"share": 1.0})
        .groupBy("data_trimestre", "sg_uf")
        .agg(
            F.count("*").alias("filings"),
            *(
                F.sum(F.col(name) * F.col("share")).alias(name)
                for name in ("revenue", "claims")
            ),
        )
    )
