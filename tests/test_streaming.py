"""Tests that streams match batch results regardless of micro-batch boundaries or restarts."""

import random
from datetime import timedelta

import pytest
from coverbook.sinks.workspace import Workspace
from coverbook.streaming import archives, corrections, filings
from tests.plain_readers import ExpectedResults
from tests.support import (
    RECEIVED_AT,
    assert_rows,
    ledger_row,
    read_json_report,
    read_records,
    registry_row,
    rows,
    stopped_at,
    write_tables,
)

LEDGER_TABLES = ["ledger_raw", "ledger_corrections"]

# Maps each stream to its input tables and the output whose commit is interrupted.
STREAMS = {
    "stream_insurer_sizes": (["enrolment_raw"], "tables/live_sizes"),
    "stream_market_dashboard": (["ledger_raw"], "reports/live_dashboard"),
    "stream_filing_progress": (["ledger_raw"], "tables/filing_progress"),
    "stream_loss_ratio_alerts": (LEDGER_TABLES, "tables/loss_ratio_alerts"),
    "stream_correction_matches": (LEDGER_TABLES, "tables/matched_lines"),
    "stream_lives_upsert": (["monthly_lives"], "tables/insurer_lives"),
    "stream_registry_changes": (["registry_snapshots"], "tables/registry_changes"),
}


def split_into_three_batches(data_dir, table):
    """Randomly split a table into three batches, so rows of one snapshot can arrive late."""
    records = read_records(data_dir, table)
    random.Random(0).shuffle(records)
    return [records[start::3] for start in range(3)]


def test_archives_are_ingested_exactly_once(spark, odd_dir, data_dir, out_dir):
    files = read_records(odd_dir, "source_files")
    write_tables(data_dir, source_files=files[:12])
    archives.stream_archive_ingest(spark, data_dir, out_dir)
    write_tables(data_dir, source_files=files)
    with stopped_at("tables/archive_load_log"):
        archives.stream_archive_ingest(spark, data_dir, out_dir)
    expected = list(ExpectedResults(odd_dir).stream_archive_ingest())
    assert_rows(archives.stream_archive_ingest(spark, data_dir, out_dir), expected)
    out = Workspace(spark, out_dir)
    assert out.table(archives.LEDGER_TABLE).read().count() == sum(
        row[2] for row in expected
    )
    assert out.quarantine_table(archives.LEDGER_TABLE).read().count() == sum(
        row[3] for row in expected
    )


def test_correction_clears_alert_unless_stale(spark, data_dir, out_dir):
    def ingest_and_get_alerts(**tables):
        write_tables(data_dir, **tables)
        alerts = corrections.stream_loss_ratio_alerts(spark, data_dir, out_dir)
        return rows(alerts.select("reg_ans", "loss_ratio", "corrected"))

    filing = [ledger_row("1", "311", 100), ledger_row("1", "411", 150)]
    stale = ledger_row("1", "411", 10, received_at=RECEIVED_AT - timedelta(days=1))
    assert ingest_and_get_alerts(ledger_raw=filing, ledger_corrections=[stale]) == [
        ("1", 150.0, False)
    ]
    assert ingest_and_get_alerts(ledger_corrections=[ledger_row("1", "411", 100)]) == []


def test_dashboard_is_republished_as_rows_arrive(spark, data_dir, out_dir):
    write_tables(data_dir, registry_raw=[registry_row("1")], enrolment_raw=[])
    for expected_total in (100, 200):
        batch = [ledger_row("1", "311", 100), ledger_row("1", "311", "n/d")]
        write_tables(data_dir, ledger_raw=batch)
        filings.stream_market_dashboard(spark, data_dir, out_dir)
        (record,) = read_json_report(spark, out_dir, filings.DASHBOARD_NAME)
        assert record["Contraprestacoes_Efetivas"] == expected_total
    assert (
        Workspace(spark, out_dir)
        .quarantine_table(filings.DASHBOARD_NAME)
        .read()
        .count()
        == 2
    )


def test_redelivered_row_does_not_create_new_version(spark, data_dir, out_dir):
    old_row = ledger_row("1", "311", 1, received_at=RECEIVED_AT - timedelta(days=700))
    write_tables(data_dir, ledger_raw=[old_row, ledger_row("1", "311", 1)])
    initial_files = filings.stream_filing_progress(
        spark, data_dir, out_dir
    ).inputFiles()
    write_tables(data_dir, ledger_raw=[old_row])
    assert (
        filings.stream_filing_progress(spark, data_dir, out_dir).inputFiles()
        == initial_files
    )
