"""Jobs that detect data quality issues in landed data before they reach a report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coverbook.plans import enrolment, ledger_checks, monthly_lives, profiles
from coverbook.sources.tables import read_table, read_tables


def ledger_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing keys, unparseable values and duplicates in each landed ledger file."""
    return profiles.ledger_files(read_table(spark, data_dir, "ledger_raw"))


def enrolment_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nulls, cardinality, range and mode of each enrolment file's columns.

    Comparing profiles across states reveals faulty exports.
    """
    return profiles.profile_enrolment_columns(
        read_table(spark, data_dir, "enrolment_raw")
    )


def modality_spelling_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the registry's modality spellings with their canonical labels and affected lives.

    Reports match labels exactly, so they silently drop insurers with a misspelt modality.
    """
    registry_raw, enrolment_raw = read_tables(
        spark, data_dir, "registry_raw", "enrolment_raw"
    )
    return profiles.profile_modality_spellings(
        registry_raw, enrolment.compute_insurer_sizes(enrolment_raw)
    )


def source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and how often each insurer appears in the registry, enrolment and ledger."""
    registry_raw, enrolment_raw, ledger_raw = read_tables(
        spark, data_dir, "registry_raw", "enrolment_raw", "ledger_raw"
    )
    sizes = enrolment.compute_insurer_sizes(enrolment_raw)
    return profiles.compute_source_coverage(registry_raw, sizes, ledger_raw)


def year_end_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each insurer's quarterly movements with its year-end balances.

    Quarterly reports use the movements and annual reports use the balances, so a mismatch here
    means those reports disagree.
    """
    return ledger_checks.reconcile_year_end_balances(
        read_table(spark, data_dir, "ledger_raw")
    )


def balance_continuity_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find suspect movements whose opening balance differs from the previous closing balance."""
    return ledger_checks.find_continuity_breaks(
        read_table(spark, data_dir, "ledger_raw")
    )


def account_tree_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find parent accounts that are missing or differ from the sum of their sub-accounts.

    Reports read one level of the chart of accounts and are correct only if the levels agree.
    """
    return ledger_checks.find_hierarchy_mismatches(
        read_table(spark, data_dir, "ledger_raw")
    )


def missing_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each gap in an insurer's quarterly filings and whether filing resumed."""
    return ledger_checks.find_filing_gaps(
        *read_tables(spark, data_dir, "ledger_raw", "registry_raw")
    )


def repeated_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag months in which nearly all counts match an earlier month, suggesting stale input."""
    counts = monthly_lives.get_latest_monthly_counts(
        read_table(spark, data_dir, "monthly_lives")
    )
    return monthly_lives.detect_copied_months(counts)
