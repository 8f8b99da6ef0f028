"""Streaming ingestion of downloaded ledger archives."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverbook.functions.amounts import is_amount_or_blank, money_sum
from coverbook.jobs.landing import filter_new_files
from coverbook.operators.reuse import cached
from coverbook.plans import deliveries
from coverbook.rules import LAYOUT, Layout
from coverbook.sinks.workspace import Workspace
from coverbook.sources.tables import stream_table
from coverbook.streaming.runner import StreamOptions, run_stream

LEDGER_TABLE = "ingested_ledger"
LOAD_LOG_TABLE = "archive_load_log"

_LOAD_LOG_SCHEMA = """
    url string, load_status string, lines_loaded bigint, lines_rejected bigint,
    closing_total decimal(20,2)"""


def _parse_and_validate_lines(archives: DataFrame, layout: Layout) -> DataFrame:
    """Parse lines into typed columns, adding the ``reason`` and raw text for rejected lines."""
    has_valid_amounts = is_amount_or_blank("vl_saldo_inicial") & is_amount_or_blank(
        "closing_text"
    )
    reason = F.when(F.col("surplus") != 0, "field_count").when(
        ~has_valid_amounts, "bad_amount"
    )
    raw_line = F.when(F.col("reason").isNotNull(), F.col("line")).alias("raw_line")
    validated_df = deliveries.ledger_lines(archives).withColumn("reason", reason)
    return validated_df.select(
        *deliveries.typed_balance_columns(layout), "error", "reason", raw_line
    )


def _load_archives(layout: Layout, out: Workspace, archives: DataFrame) -> None:
    load_log = out.table(LOAD_LOG_TABLE)
    new_archives_df = filter_new_files(load_log, archives)
    is_valid_line = deliveries.is_line() & F.col("reason").isNull()
    with cached(_parse_and_validate_lines(new_archives_df, layout)) as lines_df:
        valid_df = lines_df.where(is_valid_line).drop("error", "reason", "raw_line")
        out.table(LEDGER_TABLE, partition_by="ano").append(valid_df)
        validation_df = lines_df.select(
            "url", "member_name", "line_no", "reason", "raw_line"
        )
        out.quarantine_table(LEDGER_TABLE).append(validation_df.dropna(subset="reason"))
        # Write the load log last, because logged archives are never reprocessed.
        load_log.append(
            lines_df.groupBy("url").agg(
                F.when(F.count("error") > 0, "unreadable")
                .otherwise("loaded")
                .alias("load_status"),
                F.count_if(is_valid_line).alias("lines_loaded"),
                F.count("reason").alias("lines_rejected"),
                money_sum("saldo_final", is_valid_line).alias("closing_total"),
            )
        )


def stream_archive_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: StreamOptions = StreamOptions(),
    layout: Layout = LAYOUT,
) -> DataFrame:
    """Append each new ledger archive to the ``ingested_ledger`` table and return the load log.

    Lines with the wrong field count or unparseable amounts are quarantined. Archives whose URL is
    already in the log are skipped.
    """
    out = Workspace(spark, out_dir)
    files_df = stream_table(spark, data_dir, "source_files", pace.files_per_batch)
    archives_df = deliveries.ledger_archives(files_df, layout)
    run_stream(
        archives_df, out, "archive_ingest", partial(_load_archives, layout), pace
    )
    return out.table(LOAD_LOG_TABLE).read(or_empty=_LOAD_LOG_SCHEMA)
