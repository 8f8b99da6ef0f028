"""Jobs that report on member demographics and market competition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coverbook.plans import enrolment, members, registry
from coverbook.sources.tables import read_table, read_tables


def lives_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lives and insurers by state and modality. Each life is counted exactly once."""
    return members.count_lives_by_state(
        *read_tables(spark, data_dir, "enrolment_raw", "registry_raw")
    )


def contract_type_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each segment's lives in company, individual and association plans."""
    return members.count_lives_by_contract_type(
        *read_tables(spark, data_dir, "enrolment_raw", "registry_raw")
    )


def age_sex_pyramid(spark: SparkSession, data_dir: str, *, month: str) -> DataFrame:
    """Count each insurer's members by sex and by the ten age bands used for plan pricing."""
    return members.count_lives_by_age_and_sex(
        read_table(spark, data_dir, "enrolment_raw"), month
    )


def member_tenure(spark: SparkSession, data_dir: str, *, month: str) -> DataFrame:
    """Summarize member tenure per insurer, including how many joined within the last year."""
    return members.summarize_tenure(read_table(spark, data_dir, "enrolment_raw"), month)


def municipal_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each municipality's concentration index, top-four share and market leader."""
    return members.compute_town_concentration(
        read_table(spark, data_dir, "enrolment_raw")
    )


def competitor_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the impact of merging two insurers in municipalities where both are in the top ten."""
    return members.compute_leader_overlap(read_table(spark, data_dir, "enrolment_raw"))


def insurer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ownership groups in the registry and size each group as a single insurer.

    A group is a connected component of insurers linked by shared owning firms or email addresses.
    """
    registry_raw, enrolment_raw = read_tables(
        spark, data_dir, "registry_raw", "enrolment_raw"
    )
    return registry.find_ownership_groups(
        registry_raw, enrolment.compute_insurer_sizes(enrolment_raw)
    )
