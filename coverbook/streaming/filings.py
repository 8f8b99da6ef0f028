"""Streaming jobs over ledger rows: the market dashboard and quarterly filing progress."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverbook.functions.amounts import money_sum
from coverbook.functions.periods import days_after_quarter
from coverbook.jobs.market import publish_dashboard
from coverbook.operators.latest import upsert_by_priority
from coverbook.operators.reuse import cached, materialize
from coverbook.plans import ledger, market
from coverbook.rules import QUARTERLY_ACCOUNTS
from coverbook.sinks.workspace import Workspace
from coverbook.sources.tables import read_tables, stream_table
from coverbook.streaming.runner import StreamOptions, run_stream

DASHBOARD_NAME = "live_dashboard"
PROGRESS_TABLE = "filing_progress"

# A filing becomes overdue this many days after quarter end.
FILING_DEADLINE_DAYS = 60

_MONEY_COLUMNS = ("contraprestacoes_efetivas", "eventos_indenizaveis")
_DASHBOARD_SCHEMA = """
    data_trimestre string, visao string, modalidade string, porte string,
    contraprestacoes_efetivas decimal(20,2), eventos_indenizaveis decimal(20,2)"""
_PROGRESS_SCHEMA = """
    received_day date, data_trimestre string, line_count bigint, insurers bigint,
    is_overdue boolean"""


def _update_dashboard(labels: DataFrame, out: Workspace, batch: DataFrame) -> None:
    out.quarantine_table(DASHBOARD_NAME).append(ledger.get_unparseable_rows(batch))
    totals_df = ledger.compute_quarter_totals(
        ledger.compute_movements(batch, QUARTERLY_ACCOUNTS.codes)
    )
    incoming_df = market.dashboard(totals_df, labels)
    stored_df = out.table(DASHBOARD_NAME).read(or_empty=_DASHBOARD_SCHEMA)
    grouped = stored_df.unionByName(incoming_df).groupBy(*market.DASHBOARD_KEY)
    publish_dashboard(
        out,
        grouped.agg(*(money_sum(name).alias(name) for name in _MONEY_COLUMNS)),
        DASHBOARD_NAME,
    )


def stream_market_dashboard(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Add incoming ledger rows to the dashboard totals and publish after each micro-batch.

    The registry and enrolment tables are read once, at job start. Rows with an unparseable amount
    are quarantined.
    """
    out = Workspace(spark, out_dir)
    registry_raw, enrolment_raw = read_tables(
        spark, data_dir, "registry_raw", "enrolment_raw"
    )
    labels_df = materialize(
        market.build_insurer_labels_from_raw(registry_raw, enrolment_raw)
    )
    ledger_df = stream_table(spark, data_dir, "ledger_raw", pace.files_per_batch)
    run_stream(
        ledger_df, out, DASHBOARD_NAME, partial(_update_dashboard, labels_df), pace
    )
    return out.table(DASHBOARD_NAME).read(or_empty=_DASHBOARD_SCHEMA)


def _aggregate_daily_progress(lines_df: DataFrame) -> DataFrame:
    daily_counts_df = lines_df.groupBy("received_day", "data_trimestre").agg(
        F.count("*").alias("line_count"), F.count_distinct("reg_ans").alias("insurers")
    )
    delay_days = days_after_quarter("received_day", "data_trimestre")
    return daily_counts_df.withColumn("is_overdue", delay_days >= FILING_DEADLINE_DAYS)


def _build_day_filter(lines_df: DataFrame) -> Column:
    """Build a predicate for the lines' received days. Distinct days are few enough to collect."""
    days = lines_df.select("received_month", "received_day").distinct().collect()
    month_filter = F.col("received_month").isin(sorted({month for month, _ in days}))
    return month_filter & F.col("received_day").isin([day for _, day in days])


def _update_progress(out: Workspace, batch: DataFrame) -> None:
    """Deduplicate a batch against stored lines and recompute counts only for days with new lines.

    A redelivered line keeps its ``received_at``, so only the batch's own days are read. Stored
    lines are partitioned by month and sorted by day, so Parquet data skipping prunes other days.
    """
    valid_df = ledger.with_clean_keys(batch).where(ledger.has_valid_filing_key())
    day = F.col("received_at").cast("date").alias("received_day")
    month = F.substring(day.cast("string"), 1, 7).alias("received_month")
    state_table = out.table("filing_lines", partition_by="received_month")
    incoming_df = valid_df.select(day, "data_trimestre", "reg_ans", "row_id", month)
    with cached(incoming_df.distinct()) as lines_df:
        stored_df = state_table.read(or_empty=lines_df.schema)
        new_df = materialize(
            lines_df.join(
                stored_df.where(_build_day_filter(lines_df)),
                lines_df.columns,
                "left_anti",
            )
        )
    if new_df.isEmpty():
        return
    progress_table = out.table(PROGRESS_TABLE)
    recomputed_df = _aggregate_daily_progress(
        stored_df.where(_build_day_filter(new_df)).unionByName(new_df)
    )
    progress_df = progress_table.read(or_empty=_PROGRESS_SCHEMA)
    progress_table.replace(
        upsert_by_priority(
            [progress_df, recomputed_df], ["received_day", "data_trimestre"]
        )
    )
    # Store the lines last: once they are stored, replaying the batch is a no-op.
    rebalanced_df = new_df.hint("rebalance", "received_month")
    state_table.append(
        rebalanced_df.sortWithinPartitions("received_month", "received_day")
    )


def stream_filing_progress(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Count lines and insurers per received day and quarter, flagging days past the deadline.

    Redelivered lines are deduplicated regardless of how late they arrive.
    """
    out = Workspace(spark, out_dir)
    ledger_df = stream_table(spark, data_dir, "ledger_raw", pace.files_per_batch)
    run_stream(ledger_df, out, PROGRESS_TABLE, _update_progress, pace)
    return out.table(PROGRESS_TABLE).read(or_empty=_PROGRESS_SCHEMA)
