"""Ledger reconciliation checks across quarters and levels of the account hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coverbook import rules
from coverbook.functions.amounts import MONEY, account_sum, money_sum, null_to_zero
from coverbook.functions.periods import (
    is_fourth_quarter,
    quarter_number,
    format_quarter,
    try_parse_quarter,
    year_text,
)
from coverbook.functions.text import clean_text
from coverbook.operators.reuse import materialize, with_columns_once
from coverbook.operators.timeline import sum_with_lag
from coverbook.plans.ledger import (
    BALANCE_KEY,
    get_account_movements,
    get_valid_movements,
)
from coverbook.plans.registry import filter_keyed_entries


def reconcile_year_end_balances(ledger_raw: DataFrame) -> DataFrame:
    """Compare each insurer's annual movement totals with its year-end closing balances."""
    accounts = rules.QUARTERLY_ACCOUNTS
    year_end_balance = F.when(is_fourth_quarter("data_trimestre"), F.col("closing"))
    aggregations = {
        "revenue_moved": account_sum("saldo_trimestre", accounts.revenue),
        "revenue_closing": account_sum(year_end_balance, accounts.revenue),
        "claims_moved": account_sum("saldo_trimestre", accounts.expense),
        "claims_closing": account_sum(year_end_balance, accounts.expense),
    }
    annual_totals = (
        get_valid_movements(ledger_raw, accounts.codes)
        .groupBy("reg_ans", year_text("data_trimestre").alias("ano"))
        .agg(
            F.count_distinct("data_trimestre").cast("int").alias("quarters_filed"),
            *(total.alias(name) for name, total in aggregations.items()),
            F.count(year_end_balance).alias("year_end_rows"),
        )
    )
    revenue_matches = F.col("revenue_moved") == F.col("revenue_closing")
    claims_match = F.col("claims_moved") == F.col("claims_closing")
    closed_years = annual_totals.where(F.col("year_end_rows") > 0).drop("year_end_rows")
    return closed_years.withColumn("agrees", revenue_matches & claims_match)


def find_continuity_breaks(ledger_raw: DataFrame) -> DataFrame:
    """Find opening balances that differ from the previous quarter's closing balance.

    Accounts that reset annually are expected to open at 0 in the first quarter.
    """
    movements = get_account_movements(ledger_raw).withColumn(
        "quarter", quarter_number("data_trimestre")
    )
    balances = sum_with_lag(
        movements,
        ["reg_ans", "cd_conta_contabil"],
        "quarter",
        1,
        "opening",
        earlier_value="closing",
    )
    resets_annually = F.substring("cd_conta_contabil", 1, 1).isin(
        *rules.YEARLY_ACCOUNT_CLASSES
    )
    expected = F.when(resets_annually & (F.col("quarter") % 4 == 0), 0).otherwise(
        F.col("before")
    )
    opening = F.col("now")
    return balances.where(opening != expected).select(
        "reg_ans",
        "cd_conta_contabil",
        format_quarter("quarter").alias("data_trimestre"),
        opening.cast(MONEY).alias("opening"),
        expected.cast(MONEY).alias("expected"),
        (opening - expected).cast(MONEY).alias("difference"),
    )


def find_hierarchy_mismatches(ledger_raw: DataFrame) -> DataFrame:
    """Find parent accounts that are missing or whose closing balance is not their children's sum.

    Each row is aggregated under both its own code and its parent's to avoid a self-join. Child
    codes differ only in their last character, so the collected set is bounded by the alphabet size.
    """
    code = F.col("cd_conta_contabil")
    is_child = F.col("is_child")
    parent_code = F.substring(code, 1, F.length(code) - 1)
    account_totals = (
        get_account_movements(ledger_raw)
        .select(
            *BALANCE_KEY, "closing", F.explode(F.lit([False, True])).alias("is_child")
        )
        .withColumn("child", F.when(is_child, F.substring(code, -1, 1)))
        .withColumn("cd_conta_contabil", F.when(is_child, parent_code).otherwise(code))
        .where(code != "")
        .groupBy("reg_ans", "data_trimestre", code)
        .agg(
            F.array_size(F.collect_set("child")).alias("children"),
            F.sum(F.when(~is_child, F.col("closing"))).cast(MONEY).alias("closing"),
            money_sum("closing", is_child).alias("children_closing"),
        )
    )
    balances_match = F.col("closing").eqNullSafe(F.col("children_closing"))
    difference = (null_to_zero("closing") - F.col("children_closing")).cast(MONEY)
    return account_totals.where((F.col("children") > 0) & ~balances_match).withColumn(
        "difference", difference
    )


def list_filed_quarters(ledger_raw: DataFrame) -> DataFrame:
    """Return distinct ``reg_ans`` and ``quarter`` index pairs, even if amounts are unparseable."""
    raw_keys = ledger_raw.select("reg_ans", "data_trimestre").distinct()
    clean_keys = with_columns_once(
        raw_keys,
        reg_ans=clean_text("reg_ans"),
        quarter=try_parse_quarter("data_trimestre"),
    )
    return clean_keys.select("reg_ans", "quarter").dropna().distinct()


def find_filing_gaps(ledger_raw: DataFrame, registry_raw: DataFrame) -> DataFrame:
    """Find runs of missing quarters per insurer, up to the latest quarter filed by any insurer."""
    filed_quarters = materialize(list_filed_quarters(ledger_raw))
    latest_quarter = filed_quarters.agg(F.max("quarter")).scalar()
    next_filed = F.lead("quarter").over(
        Window.partitionBy("reg_ans").orderBy("quarter")
    )
    gap_length = F.coalesce(F.col("next_filed") - 1, latest_quarter) - F.col("quarter")
    gaps = filed_quarters.withColumn("next_filed", next_filed).withColumn(
        "quarters_missing", gap_length
    )
    registered = filter_keyed_entries(registry_raw).select(
        "reg_ans", F.lit(True).alias("registered")
    )
    return (
        gaps.where(F.col("quarters_missing") > 0)
        .join(registered.distinct(), "reg_ans", "left")
        .select(
            "reg_ans",
            format_quarter(F.col("quarter") + 1).alias("first_missing"),
            "quarters_missing",
            F.col("next_filed").isNotNull().alias("resumed"),
            F.col("registered").isNotNull().alias("registered"),
        )
    )
