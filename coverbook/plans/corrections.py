"""Late-arriving corrections: resolve the current line for each balance and track its revisions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverbook.functions.amounts import MONEY, null_to_zero
from coverbook.functions.periods import days_after_quarter, is_quarter_start
from coverbook.functions.text import clean_text
from coverbook.operators.joins import broadcast_if_small
from coverbook.operators.latest import union_by_name
from coverbook.operators.reuse import materialize
from coverbook.plans.ledger import (
    BALANCE_KEY,
    get_account_movements,
    has_valid_amounts,
    sum_revenue_and_claims,
    get_valid_movements,
)
from coverbook.rules import QUARTERLY_ACCOUNTS

REVISION_AGES = (30, 60, 90, 180, 365)

# A correction is assumed to restate the lines that were received at most this long before it.
MATCH_WINDOW = timedelta(days=120)

_COUNT_COLUMNS = ("originals", "corrections")


def with_correction_flag(df: DataFrame, is_correction: bool) -> DataFrame:
    """Flag the source table of raw rows, since ``row_id`` is unique only within each table."""
    return df.withColumn("is_correction", F.lit(is_correction))


def union_ledger_and_corrections(
    ledger_raw: DataFrame, corrections_raw: DataFrame
) -> DataFrame:
    """Union the raw ledger and raw corrections, adding an ``is_correction`` flag."""
    return with_correction_flag(ledger_raw, False).unionByName(
        with_correction_flag(corrections_raw, True)
    )


def get_invalid_lines(raw_lines: DataFrame) -> DataFrame:
    """Return the unmodified raw rows that :func:`clean_balance_lines` rejects."""
    is_valid = (
        clean_text("reg_ans").isNotNull()
        & clean_text("cd_conta_contabil").isNotNull()
        & is_quarter_start("data_trimestre")
        & has_valid_amounts()
    )
    return raw_lines.where(~is_valid.eqNullSafe(True))


def clean_balance_lines(raw_lines: DataFrame) -> DataFrame:
    """Filter flagged raw rows to valid lines and select their key, ordering and amount columns."""
    return get_account_movements(raw_lines).select(
        *BALANCE_KEY,
        "received_at",
        "is_correction",
        "row_id",
        "closing",
        "saldo_trimestre",
    )


def latest_line(condition: Column | None = None) -> Column:
    """Aggregate to a balance's latest line; ties prefer corrections, then the highest ``row_id``."""
    line = F.struct("received_at", "is_correction", "row_id", "saldo_trimestre")
    return F.max(line if condition is None else F.when(condition, line))


def get_current_balances(lines: DataFrame) -> DataFrame:
    """Return the latest line per balance, with counts of its distinct originals and corrections."""
    balances = (
        lines.drop("closing")
        .distinct()
        .groupBy(*BALANCE_KEY)
        .agg(
            latest_line().alias("winner"),
            F.count_if(~F.col("is_correction")).alias("originals"),
            F.count_if("is_correction").alias("corrections"),
        )
    )
    return balances.select(*BALANCE_KEY, "winner.*", *_COUNT_COLUMNS)


def merge_balances(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge two outputs of :func:`get_current_balances`.

    For each balance it contains, ``changes`` must count all known lines of its type (original or
    correction). The merge then only takes maxima, so it is idempotent and order-independent.
    """
    grouped = stored.unionByName(changes).groupBy(*BALANCE_KEY)
    merged = grouped.agg(
        latest_line().alias("winner"), *(F.max(c).alias(c) for c in _COUNT_COLUMNS)
    )
    return merged.select(*BALANCE_KEY, "winner.*", *_COUNT_COLUMNS)


def merge_few_balances(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Like :func:`merge_balances`, but only aggregate balances whose keys appear in ``changes``."""
    changed_keys = broadcast_if_small(changes.select(*BALANCE_KEY))
    unchanged = stored.join(changed_keys, list(BALANCE_KEY), "left_anti")
    matched = stored.join(changed_keys, list(BALANCE_KEY), "left_semi")
    return unchanged.unionByName(merge_balances(matched, changes))


def build_revision_triangle(
    raw_lines: DataFrame, ages: Sequence[int] = REVISION_AGES
) -> DataFrame:
    """Compute quarterly totals from the lines received by each age, in days after quarter end."""
    lines = get_valid_movements(raw_lines, QUARTERLY_ACCOUNTS.codes).withColumn(
        "delay", days_after_quarter("received_at", "data_trimestre")
    )
    latest_by_age = [
        F.struct(
            F.lit(age).alias("age_days"),
            latest_line(F.col("delay") < age)["saldo_trimestre"].alias(
                "saldo_trimestre"
            ),
        )
        for age in ages
    ]
    reporting_insurer = F.when(F.col("saldo_trimestre").isNotNull(), F.col("reg_ans"))
    totals = materialize(
        lines.groupBy(*BALANCE_KEY)
        .agg(F.array(*latest_by_age).alias("winners"))
        .select(*BALANCE_KEY, F.inline("winners"))
        .groupBy("data_trimestre", "age_days")
        .agg(
            F.count_distinct(reporting_insurer).alias("insurers"),
            *sum_revenue_and_claims(),
        )
    )
    # Zero-fill quarters that only have other accounts. Filtering out the quarters already covered
    # avoids parsing their rows again in this second scan of the ledger.
    covered_quarters = [
        row[0] for row in totals.select("data_trimestre").distinct().collect()
    ]
    other_lines = get_valid_movements(
        raw_lines.where(~F.col("data_trimestre").isin(*covered_quarters))
    )
    missing_quarters = other_lines.select(
        "data_trimestre", F.explode(F.lit(list(ages))).alias("age_days")
    )
    measures = {name: null_to_zero(name) for name in ("insurers", "revenue", "claims")}
    return union_by_name(totals, missing_quarters.distinct()).withColumns(measures)


def match_restatements(corrections: DataFrame, originals: DataFrame) -> DataFrame:
    """Join correction lines to the original lines that they restate.

    The range join uses time buckets the size of ``MATCH_WINDOW``. Each correction is compared only
    with originals in the same or previous bucket, rather than with the balance's full history.
    """

    def prepare_join_side(
        lines: DataFrame, alias: str, is_correction: bool, buckets: Column
    ) -> DataFrame:
        line = F.struct("row_id", "received_at", "closing").alias(alias)
        filtered = lines.where(F.col("is_correction") == is_correction)
        return filtered.select(*BALANCE_KEY, buckets.alias("period"), line)

    bucket = F.floor(F.unix_date(F.col("received_at").cast("date")) / MATCH_WINDOW.days)
    correction_lines = prepare_join_side(
        corrections, "new", True, F.explode(F.array(bucket - 1, bucket))
    )
    pairs = correction_lines.join(
        prepare_join_side(originals, "old", False, bucket), [*BALANCE_KEY, "period"]
    )
    original_ts = F.col("old.received_at")
    correction_ts = F.col("new.received_at")
    return pairs.where(
        correction_ts.between(original_ts, original_ts + F.lit(MATCH_WINDOW))
    ).select(
        F.col("new.row_id").alias("correction_id"),
        F.col("old.row_id").alias("original_id"),
        *BALANCE_KEY,
        (F.col("new.closing") - F.col("old.closing"))
        .cast(MONEY)
        .alias("closing_change"),
        F.timestamp_diff("DAY", original_ts, correction_ts)
        .cast("int")
        .alias("days_later"),
    )
