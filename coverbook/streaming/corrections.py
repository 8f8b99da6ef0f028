"""Streaming jobs over the ledger and its corrections, which may arrive out of order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverbook.functions.amounts import MONEY, loss_ratio, null_to_zero
from coverbook.operators.joins import broadcast_if_small
from coverbook.operators.latest import upsert_by_priority
from coverbook.operators.reuse import cached, materialize
from coverbook.plans import corrections
from coverbook.plans.ledger import BALANCE_KEY, get_valid_movements
from coverbook.rules import QUARTERLY_ACCOUNTS
from coverbook.sinks.table import VersionedTable
from coverbook.sinks.workspace import Workspace
from coverbook.sources.tables import stream_table
from coverbook.streaming.runner import StreamOptions, run_stream

ALERTS_TABLE = "loss_ratio_alerts"
AUDIT_TRAIL_TABLE = "correction_trail"

_FILING_KEY = ["reg_ans", "data_trimestre"]
_LINE_KEY = ["is_correction", "row_id"]
_ALERTS_SCHEMA = """
    reg_ans string, data_trimestre string, revenue decimal(20,2), claims decimal(20,2),
    loss_ratio double, corrected boolean"""
_AUDIT_TRAIL_SCHEMA = """
    correction_id bigint, original_id bigint, data_trimestre string, reg_ans string,
    cd_conta_contabil string, closing_change decimal(20,2), days_later int"""


def _stream_ledger_with_corrections(
    spark: SparkSession, data_dir: str, options: StreamOptions
) -> DataFrame:
    return corrections.union_ledger_and_corrections(
        stream_table(spark, data_dir, "ledger_raw", options.files_per_batch),
        stream_table(spark, data_dir, "ledger_corrections", options.files_per_batch),
    )


def _aggregate_current_filings(raw_lines_df: DataFrame) -> DataFrame:
    """Sum each filing's latest line per account in one aggregation (six lines of state per key)."""
    codes = QUARTERLY_ACCOUNTS.codes
    latest_by_account = {
        code: corrections.latest_line(F.col("cd_conta_contabil") == code)
        for code in codes
    }

    def sum_accounts(accounts: Sequence[str]) -> Column:
        return sum(
            null_to_zero(latest_by_account[code]["saldo_trimestre"])
            for code in accounts
        ).cast(MONEY)

    return (
        get_valid_movements(raw_lines_df, codes)
        .groupBy(*_FILING_KEY)
        .agg(
            sum_accounts(QUARTERLY_ACCOUNTS.revenue).alias("revenue"),
            sum_accounts(QUARTERLY_ACCOUNTS.expense).alias("claims"),
            F.greatest(
                *(line["is_correction"] for line in latest_by_account.values())
            ).alias("corrected"),
        )
    )


def _update_alerts(out: Workspace, changed_filings: DataFrame) -> None:
    table = out.table(ALERTS_TABLE)
    merged_df = upsert_by_priority(
        [table.read(or_empty=_ALERTS_SCHEMA), changed_filings], _FILING_KEY
    )
    alerts_df = merged_df.where(
        (F.col("revenue") > 0) & (F.col("claims") > F.col("revenue"))
    )
    table.replace(alerts_df.withColumn("loss_ratio", loss_ratio("claims", "revenue")))


def stream_loss_ratio_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain a table of filings whose claims currently exceed their revenue.

    An alert is cleared when a later line or correction leaves claims at or below revenue.
    """
    out = Workspace(spark, out_dir)
    filings_df = _aggregate_current_filings(
        _stream_ledger_with_corrections(spark, data_dir, pace)
    )
    run_stream(
        filings_df, out, ALERTS_TABLE, _update_alerts, pace, output_mode="update"
    )
    return out.table(ALERTS_TABLE).read(or_empty=_ALERTS_SCHEMA)


def _read_stored_lines(state_table: VersionedTable, lines_df: DataFrame) -> DataFrame:
    """Read stored lines matching the batch's balance keys in one scan of its quarter partitions."""
    if not state_table.exists():
        return state_table.read(or_empty=lines_df.schema)
    pruned_df = state_table.read().where(
        F.col("data_trimestre").isin(*state_table.partitions_of(lines_df))
    )
    balance_keys_df = broadcast_if_small(lines_df.select(*BALANCE_KEY))
    return materialize(pruned_df.join(balance_keys_df, list(BALANCE_KEY), "left_semi"))


def _append_audit_trail(out: Workspace, batch: DataFrame) -> None:
    """Append the (correction, original) pairs in which at least one line is new in this batch."""
    state_table = out.table("matched_lines", partition_by="data_trimestre")
    with cached(
        corrections.clean_balance_lines(batch).drop("saldo_trimestre").distinct()
    ) as lines_df:
        stored_df = _read_stored_lines(state_table, lines_df)
        new_df = lines_df.join(stored_df.select(*_LINE_KEY), _LINE_KEY, "left_anti")
        pairs_df = corrections.match_restatements(new_df, stored_df.unionByName(new_df))
        # Write the audit trail first: once the lines are stored, a replayed batch has no new ones.
        out.table(AUDIT_TRAIL_TABLE).append(
            pairs_df.unionByName(corrections.match_restatements(stored_df, new_df))
        )
        state_table.append(new_df.hint("rebalance", "data_trimestre"))


def stream_correction_matches(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain an audit trail of each correction's restated line, balance change and delay.

    A correction is matched to lines with the same balance key received in the preceding 120 days,
    even if they reach the stream after the correction.
    """
    out = Workspace(spark, out_dir)
    run_stream(
        _stream_ledger_with_corrections(spark, data_dir, pace),
        out,
        AUDIT_TRAIL_TABLE,
        _append_audit_trail,
        pace,
    )
    return out.table(AUDIT_TRAIL_TABLE).read(or_empty=_AUDIT_TRAIL_SCHEMA)
