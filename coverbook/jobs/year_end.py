"""Jobs that build the yearly medical and dental reports.

Jobs that read archives skip any year with an overlong line, a corrupt archive or an archive with
no CSV file. Skipped years are logged and written to a quarantine table; with ``strict`` the job
fails instead. All years are read unless ``years`` specifies a subset.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession

from coverbook import rules
from coverbook.concurrency import alongside, run_concurrently
from coverbook.errors import RejectedInputError
from coverbook.functions.amounts import BILLION
from coverbook.operators.reuse import materialize
from coverbook.plans import deliveries, year_end
from coverbook.sinks.formats import write_csv, write_json_lines, write_yearly_json
from coverbook.sinks.workspace import Workspace
from coverbook.sources.delimited import LATIN_1
from coverbook.sources.tables import read_table, read_tables

log = logging.getLogger(__name__)

# Field names expected by downstream consumers of the published files.
_SERIES_KEY = "evoluçãoGeral"
_MEDICAL_KEYS = {"despesa_assistencial": "despesaAssistencial"}
_AUDIT_HEADERS = {"reg_ans": "REG_ANS", "receita": "RECEITA", "despesa": "DESPESA"}

_UNSCALED_COLUMNS = ("receita_total", "despesa_total")


def _format_error_counts(row: Row) -> str:
    counts = (
        f"{row[name]} {name}" for name in year_end.ERROR_COUNT_COLUMNS if row[name]
    )
    return ", ".join(counts).replace("_", " ")


@contextmanager
def _skip_invalid_years(
    out: Workspace, name: str, years: DataFrame, strict: bool
) -> Iterator[list[str]]:
    """Yield the invalid years for the caller to skip, and quarantine them concurrently."""
    invalid_df = years.where(~year_end.is_complete_year()).select(
        "ano", *year_end.ERROR_COUNT_COLUMNS
    )
    with alongside(out.spark, lambda: out.quarantine_table(name).replace(invalid_df)):
        invalid_rows = sorted(invalid_df.collect())
        for row in invalid_rows:
            message = f"{name}: {row.ano} omitted, {_format_error_counts(row)}"
            if strict:
                raise RejectedInputError(message)
            log.warning(message)
        yield [row.ano for row in invalid_rows]


def _read_downloads(
    spark: SparkSession, data_dir: str, years: Sequence[str]
) -> DataFrame:
    files = read_table(spark, data_dir, "source_files")
    return year_end.filter_archives_by_year(files, years) if years else files


def _build_dental_financials(
    files: DataFrame, accounts: rules.Accounts, layout: rules.Layout
) -> DataFrame:
    balances_df, dental_insurers_df = run_concurrently(
        files.sparkSession,
        lambda: year_end.compute_closing_balances(files, accounts.codes),
        lambda: deliveries.dental_insurers(files, layout),
    )
    return year_end.aggregate_dental_accounts(balances_df, dental_insurers_df, accounts)


def _publish_dental_audit(
    out: Workspace, financials_df: DataFrame, skipped_years: Sequence[str]
) -> DataFrame:
    """Export each dental insurer's yearly totals as Latin-1 CSV, partitioned by year."""
    audit_df = year_end.dental_audit(financials_df, skipped_years)
    export_df = audit_df.withColumnsRenamed(_AUDIT_HEADERS)
    out.publish(
        "dental_audit", write_csv, export_df, folder_per="ano", encoding=LATIN_1
    )
    for year, insurer_count in sorted(audit_df.groupBy("ano").count().collect()):
        log.info("dental audit of %s: %d insurers", year, insurer_count)
    return audit_df


def _publish_dental_years(
    out: Workspace, years: DataFrame, unit: int = BILLION
) -> DataFrame:
    """Publish the dental totals as an indented JSON array."""
    report_df = year_end.build_dental_report(years, unit)
    out.publish("dental_yearly", write_yearly_json, report_df.drop(*_UNSCALED_COLUMNS))
    return report_df


def _publish_medical_years(
    out: Workspace,
    balances_df: DataFrame,
    strict: bool = False,
    unit: int = BILLION,
    accounts: rules.Accounts = rules.MEDICAL_ACCOUNTS,
) -> DataFrame:
    """Publish the medical totals as an indented JSON document."""
    years = materialize(year_end.medical_years(balances_df, accounts))
    report_df = year_end.build_medical_report(years, unit)
    export_df = report_df.drop(*_UNSCALED_COLUMNS).withColumnsRenamed(_MEDICAL_KEYS)
    with _skip_invalid_years(out, "medical_years", years, strict):
        out.publish("medical_yearly", write_yearly_json, export_df, under=_SERIES_KEY)
    return report_df


def publish_yearly_reports(
    out: Workspace,
    files: DataFrame,
    strict: bool = False,
    layout: rules.Layout = rules.LAYOUT,
) -> None:
    """Publish the medical report and both dental reports from a single scan of the archives."""
    codes = (*rules.MEDICAL_ACCOUNTS.codes, *rules.DENTAL_ACCOUNTS.codes)
    balances_df, dental_insurers_df = run_concurrently(
        out.spark,
        lambda: materialize(year_end.compute_closing_balances(files, codes)),
        lambda: materialize(deliveries.dental_insurers(files, layout)),
    )

    def publish_dental() -> None:
        financials_df = materialize(
            year_end.aggregate_dental_accounts(balances_df, dental_insurers_df)
        )
        years = materialize(year_end.dental_years(financials_df))
        with (
            _skip_invalid_years(out, "dental_years", years, strict) as skipped_years,
            alongside(out.spark, lambda: _publish_dental_years(out, years)),
        ):
            _publish_dental_audit(out, financials_df, skipped_years)

    run_concurrently(
        out.spark,
        publish_dental,
        lambda: _publish_medical_years(out, balances_df, strict),
    )


def dental_insurers(
    spark: SparkSession, data_dir: str, *, layout: rules.Layout = rules.LAYOUT
) -> DataFrame:
    """List the dental-only insurers according to the second registry."""
    return deliveries.dental_insurers(
        read_table(spark, data_dir, "source_files"), layout
    )


def dental_audit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    years: Sequence[str] = (),
    strict: bool = False,
    accounts: rules.Accounts = rules.DENTAL_ACCOUNTS,
    layout: rules.Layout = rules.LAYOUT,
) -> DataFrame:
    """Export each dental insurer's yearly revenue and expense, to reconcile the dental totals."""
    out = Workspace(spark, out_dir)
    financials_df = materialize(
        _build_dental_financials(
            _read_downloads(spark, data_dir, years), accounts, layout
        )
    )
    with _skip_invalid_years(
        out, "dental_years", year_end.count_errors_by_year(financials_df), strict
    ) as skipped_years:
        return _publish_dental_audit(out, financials_df, skipped_years)


def dental_yearly(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    years: Sequence[str] = (),
    strict: bool = False,
    accounts: rules.Accounts = rules.DENTAL_ACCOUNTS,
    layout: rules.Layout = rules.LAYOUT,
    unit: int = BILLION,
) -> DataFrame:
    """Publish total yearly revenue and expense across all dental insurers, in billions."""
    out = Workspace(spark, out_dir)
    financials_df = _build_dental_financials(
        _read_downloads(spark, data_dir, years), accounts, layout
    )
    totals_df = materialize(year_end.dental_years(financials_df))
    with _skip_invalid_years(out, "dental_years", totals_df, strict):
        return _publish_dental_years(out, totals_df, unit)


def medical_yearly(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    years: Sequence[str] = (),
    strict: bool = False,
    accounts: rules.Accounts = rules.MEDICAL_ACCOUNTS,
    unit: int = BILLION,
) -> DataFrame:
    """Publish each year's medical revenue and expense in billions, along with the loss ratio."""
    files = _read_downloads(spark, data_dir, years)
    balances_df = year_end.compute_closing_balances(
        files, accounts.codes, per_insurer=False
    )
    return _publish_medical_years(
        Workspace(spark, out_dir), balances_df, strict, unit, accounts
    )


def year_end_archive_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the archives that cause a year to be skipped, with the first invalid line in each.

    This tells an operator what to download again when a year is missing from the yearly reports.
    """
    return year_end.count_errors_by_archive(read_table(spark, data_dir, "source_files"))


def republished_balance_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the year-end balances that a republication adds, removes or changes.

    A year is compared only if it is complete in both the original download and the republication.
    For other years, the ``uncompared_years`` quarantine table records which source failed and why.
    """

    def read_balances(table: str) -> tuple[DataFrame, dict[str, str]]:
        balances_df = materialize(
            year_end.compute_closing_balances(read_table(spark, data_dir, table))
        )
        error_counts = year_end.count_errors_by_year(balances_df).collect()
        return balances_df, {row.ano: _format_error_counts(row) for row in error_counts}

    tables = ("source_files", "republished_files")
    (old_df, old_year_errors), (new_df, new_year_errors) = run_concurrently(
        spark, *(partial(read_balances, t) for t in tables)
    )
    failures = [
        (year, table, reason)
        for year in sorted({*old_year_errors, *new_year_errors})
        for table, year_errors in zip(tables, (old_year_errors, new_year_errors))
        if (reason := year_errors.get(year, "no archive"))
    ]
    for failure in failures:
        log.warning("%s is not compared: %s has %s", *failure)
    uncompared_df = spark.createDataFrame(
        failures, "ano string, table_name string, reason string"
    )
    Workspace(spark, out_dir).quarantine_table("uncompared_years").replace(
        uncompared_df
    )
    return year_end.diff_balances(
        old_df, new_df, sorted(set(old_year_errors) - {f[0] for f in failures})
    )


def insurer_report_documents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    accounts: rules.Accounts = rules.MEDICAL_ACCOUNTS,
) -> DataFrame:
    """Publish one JSON document per insurer with its yearly medical figures."""
    out = Workspace(spark, out_dir)
    documents_df = year_end.insurer_documents(
        read_table(spark, data_dir, "ledger_raw"), accounts
    )
    documents_df = materialize(documents_df)
    export_df = documents_df.withColumnRenamed("evolucao", _SERIES_KEY)
    out.publish("insurer_documents", write_json_lines, export_df)
    return documents_df


def product_line_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return medical and dental totals side by side for each modality and year.

    This covers what the yearly reports omit: dental coverage sold by medical insurers, and the
    expense account excluded from the medical series.
    """
    return year_end.aggregate_product_lines(
        *read_tables(spark, data_dir, "ledger_raw", "registry_raw")
    )
