"""Loss ratio metrics (claims as a share of premium revenue) computed from quarterly filings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coverbook import rules
from coverbook.functions.amounts import MONEY, account_sum, loss_ratio, money_sum
from coverbook.functions.labels import segment
from coverbook.functions.periods import format_quarter, year_text
from coverbook.operators.ranking import percentile_of_ranked, with_running_totals
from coverbook.operators.timeline import with_run_id
from coverbook.plans.ledger import sum_revenue_and_claims, get_valid_movements
from coverbook.plans.registry import with_modality

_QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def _with_loss_ratio(filings: DataFrame) -> DataFrame:
    filings_with_revenue = filings.where(F.col("revenue") > 0)
    return filings_with_revenue.withColumn(
        "loss_ratio", loss_ratio("claims", "revenue")
    )


def compute_trailing_year_ratios(filings: DataFrame) -> DataFrame:
    """Compute each filing's loss ratio for its quarter and the trailing four calendar quarters."""
    trailing_window = (
        Window.partitionBy("reg_ans").orderBy("quarter").rangeBetween(-3, 0)
    )
    trailing_totals = filings.select(
        "reg_ans",
        "data_trimestre",
        loss_ratio("claims", "revenue").alias("loss_ratio"),
        F.count("*").over(trailing_window).cast("int").alias("quarters_12m"),
        F.sum("revenue").over(trailing_window).cast(MONEY).alias("revenue_12m"),
        F.sum("claims").over(trailing_window).cast(MONEY).alias("claims_12m"),
    )
    return trailing_totals.withColumn(
        "loss_ratio_12m", loss_ratio("claims_12m", "revenue_12m")
    )


def compute_peer_quartiles(filings: DataFrame, registry_raw: DataFrame) -> DataFrame:
    """Compute the pooled loss ratio and exact quartiles per quarter and modality."""
    group_keys = ["data_trimestre", "modalidade"]
    ratios = with_modality(_with_loss_ratio(filings), registry_raw)
    ranked = with_running_totals(
        ratios, group_keys, [F.asc("loss_ratio"), F.asc("reg_ans")], count=F.lit(1)
    )
    return ranked.groupBy(*group_keys).agg(
        F.count("*").alias("filings"),
        loss_ratio(F.sum("claims"), F.sum("revenue")).alias("pooled_ratio"),
        *(
            percentile_of_ranked(
                "loss_ratio", "running_count", "total_count", fraction
            ).alias(name)
            for name, fraction in _QUARTILES.items()
        ),
    )


def find_insurer_outliers(
    filings: DataFrame,
    min_filings: int = 6,
    mad_threshold: float = 5,
    min_deviation: float = 10,
) -> DataFrame:
    """Find each insurer's loss ratio outliers using the median absolute deviation (MAD).

    ``min_deviation``, in percentage points, avoids flagging small changes for very stable insurers.
    """
    insurer_window = Window.partitionBy("reg_ans")
    deviation = F.abs(F.col("loss_ratio") - F.col("usual_ratio"))
    return (
        _with_loss_ratio(filings)
        .withColumn("filed", F.count("*").over(insurer_window))
        .withColumn("usual_ratio", F.median("loss_ratio").over(insurer_window))
        .where(F.col("filed") >= min_filings)
        .withColumn("spread", F.median(deviation).over(insurer_window))
        .where(
            (deviation > F.col("spread") * mad_threshold) & (deviation > min_deviation)
        )
        .select("reg_ans", "data_trimestre", "loss_ratio", "usual_ratio", "spread")
    )


def find_high_loss_streaks(
    filings: DataFrame, threshold_pct: int = 90, min_quarters: int = 2
) -> DataFrame:
    """Find consecutive quarters with positive revenue and a loss ratio >= ``threshold_pct``."""
    revenue = F.col("revenue")
    claims = F.col("claims")
    high_loss_filings = filings.where(
        (revenue > 0) & (claims * 100 >= revenue * threshold_pct)
    )
    streaks = (
        with_run_id(high_loss_filings, ["reg_ans"], "quarter")
        .groupBy("reg_ans", "run_id")
        .agg(
            format_quarter(F.min("quarter")).alias("first_quarter"),
            format_quarter(F.max("quarter")).alias("last_quarter"),
            F.count("*").cast("int").alias("quarter_count"),
            money_sum(revenue).alias("revenue"),
            money_sum(claims).alias("claims"),
        )
    )
    return streaks.where(F.col("quarter_count") >= min_quarters).drop("run_id")


def compute_combined_ratio(ledger_raw: DataFrame, registry_raw: DataFrame) -> DataFrame:
    """Compute claims plus operating costs as a percentage of revenue, per year and segment.

    A segment that filed only other accounts in a year is still included, with zero totals.
    """
    costs = account_sum("saldo_trimestre", rules.OPERATING_COST_ACCOUNTS).alias(
        "operating_costs"
    )
    insurer_totals = (
        get_valid_movements(ledger_raw)
        .groupBy("reg_ans", year_text("data_trimestre").alias("ano"))
        .agg(*sum_revenue_and_claims(), costs)
    )
    segment_totals = (
        with_modality(insurer_totals, registry_raw)
        .groupBy("ano", segment("modalidade", rules.OTHER_SEGMENT).alias("visao"))
        .agg(
            *(
                money_sum(name).alias(name)
                for name in ("revenue", "claims", "operating_costs")
            )
        )
    )
    total_expenses = F.col("claims") + F.col("operating_costs")
    return segment_totals.withColumn("combinado", loss_ratio(total_expenses, "revenue"))
