"""Streaming jobs for insurer size bands, monthly covered lives and registry changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverbook.functions.labels import size_band
from coverbook.functions.periods import month_of_date, format_month
from coverbook.functions.text import clean_text
from coverbook.operators.joins import join_null_safe
from coverbook.operators.latest import union_by_name
from coverbook.operators.reuse import materialize
from coverbook.plans.registry import filter_keyed_entries, with_insurer_key
from coverbook.plans.registry_history import detect_changes, deduplicate_daily_entries
from coverbook.sinks.table import VersionedTable
from coverbook.sinks.workspace import Workspace
from coverbook.sources.tables import stream_table
from coverbook.streaming.runner import StreamOptions, run_stream

SIZES_TABLE = "live_sizes"
LIVES_TABLE = "insurer_lives"
CHANGE_FEED_TABLE = "registry_changes"

_NUM_BUCKETS = 32

_SIZES_SCHEMA = """
    reg_ans string, total_vidas bigint, porte string, source_file_count bigint,
    last_received date"""
_LIVES_SCHEMA = (
    "data_ref string, reg_ans string, total_vidas bigint, row_id bigint, counts bigint"
)
_FEED_SCHEMA = """
    reg_ans string, snapshot_date date, change_kind string, modalidade string,
    nome_fantasia string, old_modalidade string, old_nome_fantasia string, day string"""


def _hash_bucket(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(_NUM_BUCKETS)).cast("string").alias("bucket")


def _merge_sizes(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    by_insurer = union_by_name(stored, arrived).groupBy("reg_ans", "bucket")
    return by_insurer.agg(
        F.sum("total_vidas").alias("total_vidas"),
        size_band(F.sum("total_vidas")).alias("porte"),
        F.sum("source_file_count").alias("source_file_count"),
        F.max("last_received").alias("last_received"),
    ).hint("rebalance", "bucket")


def _update_sizes(out: Workspace, batch: DataFrame) -> None:
    """Add a batch's covered lives to the totals, counting each (insurer, file) pair only once."""
    per_file_df = materialize(
        with_insurer_key(batch)
        .groupBy("reg_ans", "source_file")
        .agg(
            F.count("*").alias("total_vidas"),
            F.max("received_at").cast("date").alias("last_received"),
        )
    )
    state_table = out.table("insurer_files", partition_by="bucket")
    pairs_df = per_file_df.select("reg_ans", "source_file", _hash_bucket("source_file"))
    stored_df = state_table.read(or_empty=pairs_df.schema).where(
        F.col("bucket").isin(*state_table.partitions_of(pairs_df))
    )
    new_pairs_df = materialize(
        join_null_safe(pairs_df, stored_df, pairs_df.columns, "left_anti")
    )
    incoming_df = union_by_name(
        per_file_df, new_pairs_df.withColumn("source_file_count", F.lit(1))
    )
    sizes_table = out.table(SIZES_TABLE, partition_by="bucket")
    sizes_table.merge(
        incoming_df.withColumn("bucket", _hash_bucket("reg_ans")), _merge_sizes
    )
    # Store the pairs last: once they are stored, a replayed batch no longer counts them as new.
    state_table.append(new_pairs_df.hint("rebalance", "bucket"))


def stream_insurer_sizes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Update each insurer's covered lives and size band as per-state enrolment rows arrive.

    The table is hash-partitioned by insurer, and each batch rewrites only the affected buckets.
    """
    out = Workspace(spark, out_dir)
    enrolment_df = stream_table(spark, data_dir, "enrolment_raw", pace.files_per_batch)
    projected_df = enrolment_df.select(
        "registro_operadora", "source_file", "received_at"
    )
    run_stream(projected_df, out, SIZES_TABLE, _update_sizes, pace)
    return out.table(SIZES_TABLE).read(or_empty=_SIZES_SCHEMA).drop("bucket")


def _get_latest_counts(df: DataFrame) -> DataFrame:
    return df.groupBy("data_ref", "reg_ans").agg(
        F.max_by("total_vidas", "row_id").alias("total_vidas"),
        F.max("row_id").alias("row_id"),
        F.sum("counts").alias("counts"),
    )


def _get_lives_table(out: Workspace) -> VersionedTable:
    return out.table(LIVES_TABLE, partition_by="data_ref")


def _merge_lives(out: Workspace, batch: DataFrame) -> None:
    counts_df = batch.select(
        format_month(month_of_date("ref_month")).alias("data_ref"),
        clean_text("reg_ans").alias("reg_ans"),
        "total_vidas",
        "row_id",
        F.lit(1).cast("bigint").alias("counts"),
    )

    def merge_counts(stored: DataFrame, arrived: DataFrame) -> DataFrame:
        return _get_latest_counts(stored.unionByName(arrived)).hint(
            "rebalance", "data_ref"
        )

    _get_lives_table(out).merge(counts_df, merge_counts)


def stream_lives_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Upsert the count of covered lives per insurer and month, including recounts of old months.

    The count with the highest ``row_id`` is kept, regardless of arrival order. Each batch rewrites
    only the affected month partitions.
    """
    out = Workspace(spark, out_dir)
    counts_df = stream_table(spark, data_dir, "monthly_lives", pace.files_per_batch)
    run_stream(counts_df, out, LIVES_TABLE, _merge_lives, pace)
    stored_df = _get_lives_table(out).read(or_empty=_LIVES_SCHEMA)
    return stored_df.select(
        "data_ref",
        "reg_ans",
        "total_vidas",
        size_band("total_vidas").alias("porte"),
        (F.col("counts") - 1).alias("recounts"),
    )


def _partition_by_day(df: DataFrame) -> DataFrame:
    return df.withColumn("day", F.col("snapshot_date").cast("string")).hint(
        "rebalance", "day"
    )


def _update_change_feed(out: Workspace, downloads: DataFrame) -> None:
    """Merge a batch into the daily entries and recompute the feed from its earliest date onward.

    A new snapshot date only appends to the feed. Another part of an existing snapshot also revises
    the changes derived from its earlier parts.
    """
    incoming_df = materialize(
        _partition_by_day(deduplicate_daily_entries(filter_keyed_entries(downloads)))
    )
    first_day = incoming_df.agg(F.min("day")).first()[0]
    if first_day is None:
        return
    entries_table = out.table("registry_entries", partition_by="day")
    entries_table.merge(
        incoming_df,
        lambda stored, new: _partition_by_day(
            deduplicate_daily_entries(stored.unionByName(new))
        ),
    )
    affected_df = entries_table.read().where(F.col("day") >= first_day)
    feed_table = out.table(CHANGE_FEED_TABLE, partition_by="day")
    prior_changes_df = feed_table.read(or_empty=_FEED_SCHEMA).where(
        F.col("day") < first_day
    )
    changes_df = detect_changes(prior_changes_df, affected_df.drop("day"))
    feed_table.replace_partitions(
        _partition_by_day(changes_df), entries_table.partitions_of(affected_df)
    )


def stream_registry_changes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain a change feed of new, renamed and reclassified insurers from registry snapshots.

    Snapshots may arrive late and in any number of parts. A redelivered snapshot adds no rows.
    """
    out = Workspace(spark, out_dir)
    snapshots_df = stream_table(
        spark, data_dir, "registry_snapshots", pace.files_per_batch
    )
    run_stream(snapshots_df, out, CHANGE_FEED_TABLE, _update_change_feed, pace)
    return out.table(CHANGE_FEED_TABLE).read(or_empty=_FEED_SCHEMA).drop("day")
