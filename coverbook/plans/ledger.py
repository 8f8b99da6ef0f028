"""Transform the raw ledger into typed rows, validated movements and quarterly filings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverbook.functions.amounts import (
    MONEY,
    account_sum,
    parse_validated_amount,
    is_amount_or_blank,
    null_to_zero,
)
from coverbook.functions.periods import is_quarter_start, quarter_number
from coverbook.functions.text import clean_text
from coverbook.operators.reuse import with_columns_once
from coverbook.rules import QUARTERLY_ACCOUNTS, Accounts

BALANCE_KEY = ("data_trimestre", "reg_ans", "cd_conta_contabil")
RAW_BALANCE_COLUMNS = ("vl_saldo_inicial", "vl_saldo_final")


def has_valid_amounts() -> Column:
    """Check whether both balances of a raw row are numeric or blank."""
    return is_amount_or_blank("vl_saldo_inicial") & is_amount_or_blank("vl_saldo_final")


def has_valid_filing_key() -> Column:
    """Check whether a row has an insurer and a valid quarter. Expects cleaned keys."""
    return F.col("reg_ans").isNotNull() & is_quarter_start("data_trimestre")


def with_clean_keys(
    ledger_raw: DataFrame, codes: Sequence[str] | None = None
) -> DataFrame:
    """Trim the insurer and account keys, optionally filtering to the given account ``codes``."""
    keys = ("reg_ans", "cd_conta_contabil")
    ledger = ledger_raw.withColumns({key: clean_text(key) for key in keys})
    return (
        ledger
        if codes is None
        else ledger.where(F.col("cd_conta_contabil").isin(*codes))
    )


def get_unparseable_rows(ledger_raw: DataFrame) -> DataFrame:
    """Return the raw rows with unparseable amounts, which :func:`compute_movements` drops."""
    return ledger_raw.where(~has_valid_amounts())


def compute_movements(
    ledger_raw: DataFrame, codes: Sequence[str] | None = None
) -> DataFrame:
    """Add ``opening``, ``closing`` and their difference ``saldo_trimestre`` to the parseable rows.

    Blank balances are treated as 0. Passing ``codes`` here, rather than filtering afterwards,
    avoids parsing the amounts of other accounts.
    """
    parseable_rows = with_clean_keys(ledger_raw, codes).where(has_valid_amounts())
    balances = {
        "opening": null_to_zero(parse_validated_amount("vl_saldo_inicial")),
        "closing": null_to_zero(parse_validated_amount("vl_saldo_final")),
    }
    movement = (F.col("closing") - F.col("opening")).cast(MONEY)
    return parseable_rows.withColumns(balances).withColumn("saldo_trimestre", movement)


def compute_movements_with_rejects(
    ledger_raw: DataFrame,
    codes: Sequence[str] | None = None,
    is_sound: Column | None = None,
) -> DataFrame:
    """Combine :func:`compute_movements` and :func:`get_unparseable_rows` to write both in one scan.

    Rows that are unparseable or fail ``is_sound`` are preserved in full in the ``rejected`` struct.
    """
    is_valid = (
        has_valid_amounts() if is_sound is None else is_sound & has_valid_amounts()
    )
    ledger = with_columns_once(ledger_raw, is_good=is_valid)
    ledger = ledger.withColumn(
        "rejected", F.when(~F.col("is_good"), F.struct(*ledger_raw.columns))
    )
    ledger = with_clean_keys(ledger)
    if codes is not None:
        ledger = ledger.where(
            F.col("cd_conta_contabil").isin(*codes) | ~F.col("is_good")
        )
    opening, closing = (
        null_to_zero(parse_validated_amount(name)) for name in RAW_BALANCE_COLUMNS
    )
    movement = F.when(F.col("is_good"), (closing - opening).cast(MONEY))
    return ledger.withColumn("saldo_trimestre", movement).drop("is_good")


def get_valid_movements(
    ledger_raw: DataFrame, codes: Sequence[str] | None = None
) -> DataFrame:
    """Return the movements that have an insurer and a valid quarter."""
    return compute_movements(ledger_raw, codes).where(has_valid_filing_key())


def get_account_movements(ledger_raw: DataFrame) -> DataFrame:
    """Return the valid movements that have a non-null account code."""
    return get_valid_movements(ledger_raw).where(F.col("cd_conta_contabil").isNotNull())


def sum_revenue_and_claims(accounts: Accounts = QUARTERLY_ACCOUNTS) -> list[Column]:
    """Return aggregate expressions that sum movements into ``revenue`` and ``claims``."""
    return [
        account_sum("saldo_trimestre", accounts.revenue).alias("revenue"),
        account_sum("saldo_trimestre", accounts.expense).alias("claims"),
    ]


def compute_quarter_totals(
    ledger: DataFrame, accounts: Accounts = QUARTERLY_ACCOUNTS
) -> DataFrame:
    """Filter movements to the revenue and claims accounts, then sum them by insurer and quarter."""
    movements = ledger.where(F.col("cd_conta_contabil").isin(*accounts.codes))
    return movements.groupBy("reg_ans", "data_trimestre").agg(
        *sum_revenue_and_claims(accounts)
    )


def compute_totals_with_rejects(
    ledger_raw: DataFrame, accounts: Accounts = QUARTERLY_ACCOUNTS
) -> DataFrame:
    """Return the :func:`compute_quarter_totals` result and the ``rejected`` rows in one scan.

    ``copies`` is the number of occurrences of each rejected row.
    """
    movements = compute_movements_with_rejects(ledger_raw, accounts.codes)
    return movements.groupBy("reg_ans", "data_trimestre", "rejected").agg(
        *sum_revenue_and_claims(accounts), F.count("*").cast("int").alias("copies")
    )


def filings(
    ledger_raw: DataFrame, accounts: Accounts = QUARTERLY_ACCOUNTS
) -> DataFrame:
    """Sum ``revenue`` and ``claims`` by insurer and valid quarter, adding a ``quarter`` index."""
    totals = compute_quarter_totals(
        get_valid_movements(ledger_raw, accounts.codes), accounts
    )
    return totals.withColumn("quarter", quarter_number("data_trimestre"))


def with_quarter_partition(ledger: DataFrame) -> DataFrame:
    """Add the partition column ``quarter_start``. Invalid quarters go to partition ``other``."""
    valid_quarter = F.when(is_quarter_start("data_trimestre"), F.col("data_trimestre"))
    return ledger.withColumn("quarter_start", valid_quarter.otherwise("other"))
