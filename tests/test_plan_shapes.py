"""Tests for the physical plan properties that determine whether the jobs scale."""

import inspect
import re

import pytest
from pyspark.sql import functions as F

from coverbook.catalog import discover_jobs
from coverbook.jobs import downloads, quality
from coverbook.operators import joins
from coverbook.plans import (
    deliveries,
    discovery,
    enrolment,
    ledger,
    market,
    revenue,
    year_end,
)
from coverbook.plans.profiles import ledger_files
from coverbook.sources.tables import read_table, read_tables
from tests.support import get_query_plan, run_job, session_settings

READ_ONLY_JOBS = {
    name: job
    for name, job in discover_jobs().items()
    if len(inspect.getfullargspec(job).args) == 2
}
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_plan_has_no_cross_join_single_partition_or_row_wise_udf(spark, odd_dir, name):
    with session_settings(spark, NO_BROADCAST_CONF):
        plan = get_query_plan(run_job(READ_ONLY_JOBS[name], spark, odd_dir))
    plan = plan.partition("===== Subqueries")[0]
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|SinglePartition|BatchEvalPython", plan
    )


def test_insurer_sizes_prune_columns_and_aggregate_before_shuffle(spark, odd_dir):
    plan = get_query_plan(
        enrolment.compute_insurer_sizes(read_table(spark, odd_dir, "enrolment_raw"))
    )
    assert "ReadSchema: struct<registro_operadora:string>" in plan
    assert plan.index("partial_count") < plan.index("hashpartitioning")


def test_filings_use_one_shuffle_and_prune_description_column(spark, odd_dir):
    plan = get_query_plan(ledger.filings(read_table(spark, odd_dir, "ledger_raw")))
    assert plan.count("hashpartitioning") == 1 and "descricao" not in plan


def test_ledger_profile_uses_one_scan_and_no_join(spark, odd_dir):
    plan = get_query_plan(quality.ledger_quality_profile(spark, odd_dir))
    assert (
        plan.count("ReadSchema") == 1 and "Join" not in plan and "descricao" not in plan
    )


@pytest.mark.parametrize("millions", [100, 600])
def test_ledger_profile_bounds_partition_size_before_aggregating(spark, millions):
    string_cols = ("source_file", *ledger.BALANCE_KEY, *ledger.RAW_BALANCE_COLUMNS)
    columns = [
        "id AS row_id",
        *(
            f"string(id + {offset}) AS {name}"
            for offset, name in enumerate(string_cols)
        ),
    ]
    plan = get_query_plan(
        ledger_files(spark.range(millions * 10**6).selectExpr(*columns))
    )
    shuffle_match = re.search(r"hashpartitioning\(.*row_id.*reg_ans.*, (\d+)\)", plan)
    assert shuffle_match.start() < plan.index("partial_count")
    assert millions * 10**6 / int(shuffle_match[1]) < 300_000


def test_quarter_and_file_filters_are_pushed_down_to_parquet(spark, odd_dir):
    ledger_raw, files = read_tables(spark, odd_dir, "ledger_raw", "source_files")
    documents = year_end.insurer_documents(ledger_raw)
    assert "StringEndsWith(data_trimestre,-10-01)" in get_query_plan(documents)
    assert "StringContains(url,cadop_)" in get_query_plan(
        deliveries.registry_entries(files)
    )


def test_download_filters_are_pushed_down_to_content_scans(spark, odd_dir):
    def get_content_scan_filters(df):
        pushed_filters = re.findall(
            r"PushedFilters: (.*)\nReadSchema: .*file_bytes", get_query_plan(df)
        )
        assert len(pushed_filters) == len(
            re.findall("ReadSchema: .*file_bytes", get_query_plan(df))
        )
        return pushed_filters

    pages, files = read_tables(spark, odd_dir, "listing_pages", "source_files")
    manifests = discovery.build_archive_manifests(
        pages, discovery.ENROLMENT, discovery.LEDGER
    )
    discovery_filters = [
        get_content_scan_filters(discovery.filter_by_manifest(files, manifest))[0]
        for manifest in manifests
    ]
    job_filters = get_content_scan_filters(downloads.download_manifest(spark, odd_dir))
    for enrolment_filters, ledger_filters in (discovery_filters, job_filters):
        assert (
            "StringContains(url,/beneficiarios/)" in enrolment_filters
            and "LessThanOrEqual" in enrolment_filters
        )
        assert (
            "StringContains(url,/contabeis/2026/)" in ledger_filters
            and "LessThanOrEqual" in ledger_filters
        )
    (stale_filters,) = get_content_scan_filters(
        downloads.stale_downloads(spark, odd_dir)
    )
    assert "In(url" in stale_filters


def test_regular_archives_are_unzipped_once_without_shuffling_text(spark, sample_dir):
    archives = deliveries.enrolment_archives(
        read_table(spark, sample_dir, "source_files")
    )

    def get_operators_after_unzip(df):
        operators = re.findall(
            r"MapInArrow|Exchange|HashAggregate", get_query_plan(df).split("\n\n")[0]
        )
        assert operators.count("MapInArrow") == 1
        return operators[: operators.index("MapInArrow")]

    assert get_operators_after_unzip(deliveries.read_member_lines(archives)) == []
    count_operators = get_operators_after_unzip(
        deliveries.count_lives_in_archives(archives)
    )
    assert count_operators == ["HashAggregate", "Exchange", "HashAggregate"]


def test_revenue_leaders_apply_top_n_limit_before_shuffle(spark, odd_dir):
    ledger_raw, registry_raw = read_tables(spark, odd_dir, "ledger_raw", "registry_raw")
    plan = get_query_plan(revenue.leaders(ledger.filings(ledger_raw), registry_raw))
    assert "row_number(), 10, Partial" in plan


def test_audit_splits_skewed_key_when_registry_is_too_large_to_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 1000)
    skewed_key = (
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5000).cast("string")
    )
    movements = spark.range(300_000, numPartitions=12).select(
        skewed_key.alias("reg_ans"),
        F.lit("2026-01-01").alias("data_trimestre"),
        F.lit("311").alias("cd_conta_contabil"),
        F.xxhash64("id").alias("saldo_trimestre"),
    )
    registry = spark.range(5000).select(F.col("id").cast("string").alias("reg_ans"))
    scaled_down_conf = NO_BROADCAST_CONF | {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    }
    with session_settings(spark, scaled_down_conf):
        audit = market.build_audit_rows(movements, registry)
        partition_stats = audit.groupBy(F.spark_partition_id()).agg(
            F.count("*"), F.max("saldo_trimestre")
        )
        partition_sizes = [row[1] for row in partition_stats.collect()]
    assert sum(partition_sizes) == 300_000 and max(partition_sizes) < 30_000
