"""Annual medical and dental metrics, computed from fourth-quarter closing balances.

Revenue and expense accounts reset each year, so the Q4 closing balance is the annual total. Unlike
in the quarterly reports, unparseable amounts are treated as 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverbook import rules
from coverbook.functions.amounts import (
    BILLION,
    MONEY,
    account_sum,
    scale_amount,
    money_sum,
    null_to_zero,
    parse_amount,
    published_loss_ratio,
)
from coverbook.functions.periods import is_fourth_quarter, year_text
from coverbook.functions.text import clean_text, file_name
from coverbook.operators.reuse import with_columns_once
from coverbook.plans.deliveries import read_closing_lines
from coverbook.plans.ledger import with_clean_keys
from coverbook.plans.registry import with_modality
from coverbook.sources.downloads import filter_files_by_name

ERROR_COUNT_COLUMNS = ("unreadable_archives", "overlong_lines", "archives_without_csv")

_ARCHIVE_PREFIX = "4T"
_ARCHIVE_NAME_REGEX = rf"\A{_ARCHIVE_PREFIX}[0-9]{{4}}"

_PRODUCT_LINES = {
    "medical_revenue": rules.MEDICAL_ACCOUNTS.revenue,
    "medical_expense": rules.MEDICAL_ACCOUNTS.expense,
    "omitted_expense": rules.OMITTED_MEDICAL_EXPENSE,
    "dental_revenue": rules.DENTAL_ACCOUNTS.revenue,
    "dental_expense": rules.DENTAL_ACCOUNTS.expense,
}


def is_complete_year() -> Column:
    """Return whether a year's archives are error-free. Partial totals are never published."""
    return sum(map(F.col, ERROR_COUNT_COLUMNS)) == 0


def _archive_year() -> Column:
    return F.substring(file_name("url"), len(_ARCHIVE_PREFIX) + 1, 4)


def filter_archives_by_year(files: DataFrame, years: Sequence[str]) -> DataFrame:
    """Filter out year-end archives outside ``years`` to avoid unpacking them."""
    return files.where(
        ~file_name("url").rlike(_ARCHIVE_NAME_REGEX) | _archive_year().isin(*years)
    )


def read_year_end_lines(files: DataFrame) -> DataFrame:
    """Read the first CSV member of each Q4 archive, deriving ``ano`` from the archive name."""
    has_year_in_name = file_name("url").rlike(_ARCHIVE_NAME_REGEX)
    archives = filter_files_by_name(files, f"{_ARCHIVE_PREFIX}*.zip").where(
        has_year_in_name
    )
    return read_closing_lines(archives).withColumn("ano", _archive_year())


def compute_closing_balances(
    files: DataFrame, codes: Sequence[str] | None = None, per_insurer: bool = True
) -> DataFrame:
    """Aggregate the year-end archives into a ``balance`` per ``ano``, insurer and account.

    Accounts outside ``codes`` are grouped into one row per year with null insurer and account
    keys, so the error counts across all rows still sum to the yearly total.
    """
    account = F.col("cd_conta_contabil")
    lines = with_columns_once(
        read_year_end_lines(files), cd_conta_contabil=clean_text(account)
    )
    is_selected = account.isNotNull() if codes is None else account.isin(*codes)
    return lines.groupBy(
        "ano",
        F.when(is_selected & F.lit(per_insurer), clean_text("reg_ans")).alias(
            "reg_ans"
        ),
        F.when(is_selected, account).alias("cd_conta_contabil"),
    ).agg(
        money_sum(parse_amount("closing_text"), is_selected).alias("balance"),
        *_error_count_aggregates(),
    )


def _sum_error_counts() -> list[Column]:
    return [F.sum(name).alias(name) for name in ERROR_COUNT_COLUMNS]


def count_errors_by_year(balances: DataFrame) -> DataFrame:
    """Sum the error counts from :func:`compute_closing_balances` by year."""
    return balances.groupBy("ano").agg(*_sum_error_counts())


def _aggregate_yearly_totals(
    balances: DataFrame, accounts: rules.Accounts, *keys: str
) -> DataFrame:
    return balances.groupBy("ano", *keys).agg(
        account_sum("balance", accounts.revenue).alias("revenue"),
        account_sum("balance", accounts.expense).alias("expense"),
        F.bool_or(F.col("cd_conta_contabil").isin(*accounts.revenue)).alias(
            "has_revenue"
        ),
        *_sum_error_counts(),
    )


def diff_balances(old: DataFrame, new: DataFrame, years: Sequence[str]) -> DataFrame:
    """Return the differences between two :func:`compute_closing_balances` results for ``years``."""
    join_keys = ["ano", "reg_ans", "cd_conta_contabil"]

    def select_balances(balances: DataFrame, alias: str) -> DataFrame:
        filtered = balances.where(F.col("ano").isin(*years)).dropna(subset=join_keys)
        return filtered.select(*join_keys, F.col("balance").alias(alias))

    old_balance = F.col("old_balance")
    new_balance = F.col("new_balance")
    change_kind = (
        F.when(old_balance.isNull(), "added")
        .when(new_balance.isNull(), "removed")
        .otherwise("changed")
    )
    joined = select_balances(old, "old_balance").join(
        select_balances(new, "new_balance"), join_keys, "full"
    )
    difference = (
        (null_to_zero(new_balance) - null_to_zero(old_balance))
        .cast(MONEY)
        .alias("difference")
    )
    return joined.where(~old_balance.eqNullSafe(new_balance)).select(
        *join_keys,
        change_kind.alias("change_kind"),
        old_balance,
        new_balance,
        difference,
    )


def _error_count_aggregates() -> list[Column]:
    counts = F.count("error"), F.count_if(F.col("surplus") > 0), F.count_if("lacks_csv")
    return [count.alias(name) for count, name in zip(counts, ERROR_COUNT_COLUMNS)]


def count_errors_by_archive(files: DataFrame) -> DataFrame:
    """Count lines and errors per year-end archive, flagging any that block publishing its year."""
    first_overlong = F.min(F.when(F.col("surplus") > 0, F.col("line_no")))
    archives = (
        read_year_end_lines(files)
        .groupBy("ano", "url")
        .agg(
            F.count("line_no").alias("data_lines"),
            *_error_count_aggregates(),
            first_overlong.alias("first"),
        )
    )
    return archives.select(
        "ano",
        "url",
        "data_lines",
        (F.col("unreadable_archives") > 0).alias("is_unreadable"),
        (F.col("archives_without_csv") > 0).alias("lacks_csv"),
        "overlong_lines",
        F.col("first").alias("first_overlong_line"),
        (~is_complete_year()).alias("blocks_year"),
    )


def medical_years(
    balances: DataFrame, accounts: rules.Accounts = rules.MEDICAL_ACCOUNTS
) -> DataFrame:
    """Sum the medical accounts per year across all insurer types."""
    return _aggregate_yearly_totals(balances, accounts)


def build_medical_report(yearly_totals: DataFrame, unit: int = BILLION) -> DataFrame:
    """Scale complete years for publication, using absolute expenses as the sign varies by year."""
    expense = F.abs("expense")
    return yearly_totals.where(is_complete_year()).select(
        "ano",
        scale_amount("revenue", 2, unit).alias("receita"),
        scale_amount(expense, 2, unit).alias("despesa_assistencial"),
        published_loss_ratio(expense, "revenue").cast("double").alias("sinistralidade"),
        F.col("revenue").alias("receita_total"),
        expense.alias("despesa_total"),
    )


def aggregate_dental_accounts(
    balances: DataFrame,
    dental_insurers: DataFrame,
    accounts: rules.Accounts = rules.DENTAL_ACCOUNTS,
) -> DataFrame:
    """Sum the dental accounts per year and insurer, and flag dental-only insurers."""
    totals = _aggregate_yearly_totals(balances, accounts, "reg_ans")
    return totals.join(
        dental_insurers.withColumn("is_dental", F.lit(True)), "reg_ans", "left"
    )


def dental_years(insurer_totals: DataFrame) -> DataFrame:
    """Sum the totals of dental-only insurers per year, returning zeros for years with none."""
    return insurer_totals.groupBy("ano").agg(
        *(
            money_sum(name, F.col("is_dental")).alias(name)
            for name in ("revenue", "expense")
        ),
        *_sum_error_counts(),
    )


def build_dental_report(yearly_totals: DataFrame, unit: int = BILLION) -> DataFrame:
    """Scale complete years for publication, preserving the original sign of expenses."""
    return yearly_totals.where(is_complete_year()).select(
        "ano",
        scale_amount("revenue", 3, unit).alias("receita"),
        scale_amount("expense", 3, unit).alias("despesa"),
        F.col("revenue").alias("receita_total"),
        F.col("expense").alias("despesa_total"),
    )


def dental_audit(insurer_totals: DataFrame, omitted_years: Sequence[str]) -> DataFrame:
    """Return one row per year and dental-only insurer with a revenue entry."""
    audited = insurer_totals.where(F.col("is_dental") & F.col("has_revenue"))
    return audited.where(~F.col("ano").isin(*omitted_years)).select(
        "ano",
        "reg_ans",
        F.col("revenue").alias("receita"),
        F.abs("expense").alias("despesa"),
    )


def _get_landed_balances(ledger_raw: DataFrame, codes: Sequence[str]) -> DataFrame:
    q4_ledger = with_clean_keys(ledger_raw, codes).where(
        is_fourth_quarter("data_trimestre")
    )
    return q4_ledger.withColumns(
        {"ano": year_text("data_trimestre"), "amount": parse_amount("vl_saldo_final")}
    )


def insurer_documents(
    ledger_raw: DataFrame, accounts: rules.Accounts = rules.MEDICAL_ACCOUNTS
) -> DataFrame:
    """Return one row per insurer with an array of annual medical metrics sorted by year."""
    yearly_totals = (
        _get_landed_balances(ledger_raw, accounts.codes)
        .where(F.col("reg_ans").isNotNull())
        .groupBy("reg_ans", "ano")
        .agg(
            account_sum("amount", accounts.revenue).alias("receita"),
            F.abs(account_sum("amount", accounts.expense)).alias(
                "despesa_assistencial"
            ),
        )
    )
    loss_ratio = published_loss_ratio("despesa_assistencial", "receita").alias(
        "sinistralidade"
    )
    record = F.struct("ano", "receita", "despesa_assistencial", loss_ratio)
    return yearly_totals.groupBy("reg_ans").agg(
        F.count("*").cast("int").alias("year_count"),
        F.sort_array(F.collect_list(record)).alias("evolucao"),
    )


def aggregate_product_lines(
    ledger_raw: DataFrame, registry_raw: DataFrame
) -> DataFrame:
    """Sum the medical and dental accounts by year and insurer modality."""
    codes = [code for line_codes in _PRODUCT_LINES.values() for code in line_codes]
    per_insurer = (
        _get_landed_balances(ledger_raw, codes)
        .groupBy("reg_ans", "ano")
        .agg(
            *(
                account_sum("amount", line_codes).alias(name)
                for name, line_codes in _PRODUCT_LINES.items()
            )
        )
    )
    return (
        with_modality(per_insurer, registry_raw)
        .groupBy("ano", "modalidade")
        .agg(*(money_sum(name).alias(name) for name in _PRODUCT_LINES))
    )
