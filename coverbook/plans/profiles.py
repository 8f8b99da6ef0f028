"""Data quality profiles of the raw tables, for review before relying on their figures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverbook import rules
from coverbook.functions.amounts import money_sum, null_to_zero, parse_amount
from coverbook.functions.periods import (
    is_quarter_start,
    format_quarter,
    try_parse_quarter,
)
from coverbook.functions.text import clean_text, normalize_label, folded, look_up
from coverbook.operators.latest import union_by_name
from coverbook.plans.ledger import (
    BALANCE_KEY,
    RAW_BALANCE_COLUMNS,
    has_valid_amounts,
    with_clean_keys,
)
from coverbook.plans.registry import filter_keyed_entries, with_insurer_key
from coverbook.sources.tables import MEMBER_COLUMNS

_LEDGER_ROWS_PER_TASK = 2**18


def compute_control_totals(
    enrolment_raw: DataFrame, ledger_raw: DataFrame
) -> DataFrame:
    """Compute row counts, non-null field counts and balance totals per source file and insurer."""

    def aggregate_totals(
        table_name: str,
        df: DataFrame,
        key: str,
        fields: Sequence[str],
        *extra_aggs: Column,
    ):
        non_null_count = sum(map(F.count, fields)).alias("filled_fields")
        return df.groupBy(
            F.lit(table_name).alias("table_name"),
            "source_file",
            clean_text(key).alias("reg_ans"),
        ).agg(F.count("*").alias("row_count"), non_null_count, *extra_aggs)

    opening, closing = (money_sum(parse_amount(name)) for name in RAW_BALANCE_COLUMNS)
    balances = opening.alias("opening_total"), closing.alias("closing_total")
    ledger_fields = (*BALANCE_KEY, "descricao", *RAW_BALANCE_COLUMNS)
    return union_by_name(
        aggregate_totals(
            "enrolment_raw", enrolment_raw, "registro_operadora", MEMBER_COLUMNS
        ),
        aggregate_totals("ledger_raw", ledger_raw, "reg_ans", ledger_fields, *balances),
    )


def ledger_files(ledger_raw: DataFrame) -> DataFrame:
    """Count invalid and duplicate rows in each ledger file.

    Duplicate row IDs and duplicate balance keys need separate groupings, so a single scan explodes
    each row into one record for each. These records are nearly all distinct, so map-side
    aggregation would hold a task's entire input in memory. To avoid this, they are first
    repartitioned by the full grouping key, with the partition count scaled to the row count.
    """
    key = clean_text("reg_ans")
    error_conditions = {
        "no_insurer": key.isNull(),
        "padded_keys": key != F.col("reg_ans"),
        "no_account": clean_text("cd_conta_contabil").isNull(),
        "bad_quarter": ~is_quarter_start("data_trimestre").eqNullSafe(True),
        "bad_amount": ~has_valid_amounts(),
    }
    error_mask = sum(
        F.when(condition, 2**bit).otherwise(0)
        for bit, condition in enumerate(error_conditions.values())
    )
    is_line = F.col("is_line")
    exploded = (
        with_clean_keys(ledger_raw.withColumn("marks", error_mask))
        .select("*", F.explode(F.lit([True, False])).alias("is_line"))
        .select(
            "source_file",
            *(F.when(is_line, F.col(name)).alias(name) for name in ("marks", "row_id")),
            *(F.when(~is_line, F.col(name)).alias(name) for name in BALANCE_KEY),
        )
    )
    parallelism = ledger_raw.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, ledger_raw.count() // _LEDGER_ROWS_PER_TASK + 1)
    group_counts = (
        exploded.repartition(num_partitions, *exploded.columns)
        .groupBy(exploded.columns)
        .count()
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    error_mask = F.col("marks")
    row_count = count_rows_where(error_mask.isNotNull())
    distinct_line_count = F.count("row_id")
    counts = {
        **{
            name: count_rows_where(error_mask.bitwiseAND(2**bit) > 0)
            for bit, name in enumerate(error_conditions)
        },
        "redelivered": row_count - distinct_line_count,
        "repeated_keys": distinct_line_count - F.count_if(error_mask.isNull()),
    }
    per_insurer = group_counts.groupBy("source_file", "reg_ans").agg(
        row_count.alias("row_count"),
        *(count.alias(name) for name, count in counts.items()),
    )
    return per_insurer.groupBy("source_file").agg(
        F.sum("row_count").alias("row_count"),
        F.count("reg_ans").alias("insurers"),
        *(F.sum(name).alias(name) for name in counts),
    )


def profile_enrolment_columns(enrolment_raw: DataFrame) -> DataFrame:
    """Compute summary statistics per enrolment file and member column in a single scan."""
    unpivoted = enrolment_raw.unpivot(
        "source_file", list(MEMBER_COLUMNS), "column_name", "value"
    )
    frequencies = (
        unpivoted.groupBy("source_file", "column_name", "value")
        .count()
        .groupBy("source_file", "column_name", clean_text("value").alias("value"))
        .agg(F.sum("count").alias("frequency"))
    )
    value = F.col("value")
    frequency = F.col("frequency")
    mode_sort_key = F.when(value.isNotNull(), F.struct(-frequency, value))
    return frequencies.groupBy("source_file", "column_name").agg(
        F.sum(frequency).alias("row_count"),
        null_to_zero(F.sum(F.when(value.isNull(), frequency))).alias("null_count"),
        F.count(value).alias("distinct_values"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        F.min(mode_sort_key)["value"].alias("top_value"),
        null_to_zero(F.max(F.when(value.isNotNull(), frequency))).alias("top_count"),
    )


def profile_modality_spellings(registry_raw: DataFrame, sizes: DataFrame) -> DataFrame:
    """Classify modality spellings as exact, misspelt or unknown, with insurer and lives counts."""
    spellings = (
        with_insurer_key(registry_raw)
        .select("reg_ans", "modalidade")
        .distinct()
        .join(sizes, "reg_ans", "left")
        .groupBy("modalidade")
        .agg(
            F.count("reg_ans").alias("insurers"),
            null_to_zero(F.sum("total_vidas")).alias("lives"),
        )
    )
    labels = (*rules.MARKET_MODALITIES, rules.BENEFIT_ADMINISTRATOR)
    canonical_label = look_up(
        folded("modalidade"), {normalize_label(label): label for label in labels}
    )
    match_status = (
        F.when(F.col("known_label") == F.col("modalidade"), "exact")
        .when(F.col("known_label").isNotNull(), "misspelt")
        .otherwise("unknown")
    )
    return spellings.withColumn("known_label", canonical_label).select(
        "modalidade", "known_label", match_status.alias("verdict"), "insurers", "lives"
    )


def compute_source_coverage(
    registry_raw: DataFrame, sizes: DataFrame, ledger_raw: DataFrame
) -> DataFrame:
    """Count each insurer's rows in the registry, enrolment and ledger tables."""
    registry_counts = (
        filter_keyed_entries(registry_raw)
        .groupBy("reg_ans")
        .agg(
            F.count("*").alias("registry_rows"),
            F.count_distinct("modalidade").alias("modalities"),
        )
    )
    enrolment_counts = sizes.select("reg_ans", F.col("total_vidas").alias("lives"))
    quarter = try_parse_quarter("data_trimestre")
    ledger_counts = (
        ledger_raw.groupBy("reg_ans", "data_trimestre")
        .count()
        .groupBy(clean_text("reg_ans").alias("reg_ans"))
        .agg(F.sum("count").alias("ledger_rows"), F.max(quarter).alias("quarter"))
    )
    count_cols = ["registry_rows", "modalities", "lives", "ledger_rows"]
    coverage = registry_counts.join(enrolment_counts, "reg_ans", "full").join(
        ledger_counts, "reg_ans", "full"
    )
    is_complete = (
        (F.col("registry_rows") == 1)
        & (F.col("lives") > 0)
        & (F.col("ledger_rows") > 0)
    )
    return (
        coverage.where(F.col("reg_ans").isNotNull())
        .fillna(0, count_cols)
        .select(
            "reg_ans",
            *count_cols,
            format_quarter("quarter").alias("last_quarter"),
            is_complete.alias("is_complete"),
        )
    )
