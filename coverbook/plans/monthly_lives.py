"""Monthly time series of covered lives per insurer, as recorded by previous monthly runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverbook.functions.amounts import null_to_zero
from coverbook.functions.labels import size_band
from coverbook.functions.periods import MONTHS_PER_YEAR, month_of_date, format_month
from coverbook.functions.text import clean_text
from coverbook.operators.ranking import top_n_per_group
from coverbook.operators.timeline import sum_with_lag
from coverbook.rules import NO_INFORMATION

# Flag a month as a copy when at least this percentage of insurers in both months have equal counts.
_COPY_THRESHOLD_PERCENT = 90


def clean_monthly_counts(monthly_lives: DataFrame) -> DataFrame:
    """Trim the key, drop rows without one and add a ``month`` index. Does not deduplicate."""
    cleaned_cols = {
        "reg_ans": clean_text("reg_ans"),
        "month": month_of_date("ref_month"),
    }
    return monthly_lives.withColumns(cleaned_cols).where(F.col("reg_ans").isNotNull())


def get_latest_monthly_counts(monthly_lives: DataFrame) -> DataFrame:
    """Return the most recently written ``lives`` count per ``reg_ans`` and ``month``."""
    grouped = clean_monthly_counts(monthly_lives).groupBy("reg_ans", "month")
    return grouped.agg(F.max_by("total_vidas", "row_id").alias("lives"))


def fill_gaps(counts: DataFrame) -> DataFrame:
    """Fill gaps in each insurer's monthly series by both forward fill and linear interpolation."""
    month, lives = F.col("month"), F.col("lives")
    window = Window.partitionBy("reg_ans").orderBy("month")
    intervals = counts.withColumns(
        {
            "length": F.coalesce(F.lead(month).over(window) - month, F.lit(1)),
            "rise": null_to_zero(F.lead(lives).over(window) - lives).cast("double"),
        }
    )
    exploded = intervals.withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.col("length") - 1))
    )
    step = F.col("step")
    return exploded.select(
        "reg_ans",
        format_month(month + step).alias("data_ref"),
        (step > 0).alias("is_filled"),
        lives.alias("lives_carried"),
        (lives + F.col("rise") * step / F.col("length")).alias("lives_interpolated"),
    )


def count_band_transitions(counts: DataFrame) -> DataFrame:
    """Count insurers by year-over-year size band transition for each month."""
    transitions = (
        sum_with_lag(counts, ["reg_ans"], "month", MONTHS_PER_YEAR, "lives")
        .groupBy(
            format_month("month").alias("data_ref"),
            size_band("before").alias("porte_before"),
            size_band("now").alias("porte_after"),
        )
        .agg(
            F.count("*").alias("insurers"),
            null_to_zero(F.sum("before")).alias("lives_before"),
            null_to_zero(F.sum("now")).alias("lives_after"),
        )
    )

    def has_any_known_band(band_col: str) -> Column:
        return F.bool_or(F.col(band_col) != NO_INFORMATION).over(
            Window.partitionBy("data_ref")
        )

    has_both_months = has_any_known_band("porte_before") & has_any_known_band(
        "porte_after"
    )
    return (
        transitions.withColumn("both_counted", has_both_months)
        .where("both_counted")
        .drop("both_counted")
    )


def build_movement_bridge(counts: DataFrame) -> DataFrame:
    """Reconcile monthly opening and closing lives via insurer entries, exits, gains and losses."""
    current, previous = F.col("now"), F.col("before")
    components = {
        "opening_lives": previous,
        "appeared": F.when(previous.isNull(), current),
        "vanished": F.when(current.isNull(), previous),
        "gained": F.when(current > previous, current - previous),
        "lost": F.when(current < previous, previous - current),
    }
    bridge = (
        sum_with_lag(counts, ["reg_ans"], "month", 1, "lives")
        .groupBy(format_month("month").alias("data_ref"))
        .agg(
            *(
                null_to_zero(F.sum(expr)).alias(name)
                for name, expr in components.items()
            ),
            F.sum(current).alias("closing_lives"),
        )
    )
    return bridge.where(F.col("closing_lives").isNotNull())


def detect_copied_months(counts: DataFrame) -> DataFrame:
    """Match each month to the most similar of the previous twelve and flag likely copies."""
    lookback_window = (
        Window.partitionBy("reg_ans")
        .orderBy("month")
        .rangeBetween(-MONTHS_PER_YEAR, -1)
    )
    history = counts.withColumn(
        "recent", F.collect_list(F.struct("month", "lives")).over(lookback_window)
    )
    comparisons = (
        history.select("month", "lives", F.explode("recent").alias("earlier"))
        .groupBy("month", F.col("earlier.month").alias("earlier_month"))
        .agg(
            F.count("*").alias("insurers_compared"),
            F.count_if(F.col("lives") == F.col("earlier.lives")).alias(
                "insurers_equal"
            ),
        )
    )
    equal_count = F.col("insurers_equal")
    compared_count = F.col("insurers_compared")
    sort_order = [F.desc(equal_count / compared_count), F.desc("earlier_month")]
    return top_n_per_group(comparisons, ["month"], sort_order, 1).select(
        format_month("month").alias("data_ref"),
        format_month("earlier_month").alias("closest_month"),
        compared_count,
        equal_count,
        (equal_count * 100 >= compared_count * _COPY_THRESHOLD_PERCENT).alias(
            "is_copy"
        ),
    )
