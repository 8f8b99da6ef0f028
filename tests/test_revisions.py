"""Tests that ledger and registry merges are idempotent and order-independent."""

import pytest

from coverbook import crosscheck
from coverbook.jobs import revisions
from coverbook.sinks.workspace import Workspace
from coverbook.sources.tables import read_tables
from tests.support import (
    assert_rows,
    ledger_row,
    read_records,
    rows,
    run_sql,
    select,
    stopped_at,
    write_tables,
)

SQL_STATEMENTS = crosscheck.load_sql_statements()


def test_corrections_merge_in_any_order_and_recover_from_interruption(
    spark, odd_dir, out_dir
):
    out = Workspace(spark, out_dir)
    ledger, corrections = read_tables(
        spark, odd_dir, "ledger_raw", "ledger_corrections"
    )
    revisions.merge_ledger(out, ledger)
    uncorrected = rows(revisions.current_ledger(out))
    with stopped_at("tables/current_ledger"):
        revisions.apply_corrections(out, corrections.where("row_id >= 300"))
    assert rows(revisions.current_ledger(out)) == uncorrected

    for batch_filter in ("row_id >= 300", "row_id < 500"):
        revisions.apply_corrections(out, corrections.where(batch_filter))
    revisions.merge_ledger(out, ledger)
    _, expected = run_sql(odd_dir, SQL_STATEMENTS["ledger_corrections_upsert"])
    assert_rows(revisions.current_ledger(out), expected)

    invalid_rows_sql = """
        SELECT row_id FROM ledger_raw
        EXCEPT ALL SELECT row_id FROM usable WHERE cd_conta_contabil IS NOT NULL"""
    quarantined = out.quarantine_table("ledger_rows").read()
    assert_rows(quarantined.select("row_id"), select(odd_dir, invalid_rows_sql))


def test_upsert_rewrites_only_corrected_quarter(spark, data_dir, out_dir):
    def run_upsert():
        return revisions.ledger_corrections_upsert(spark, data_dir, out_dir)

    q1, q2 = "2025-01-01", "2025-04-01"
    ledger = [ledger_row("1", "311", 1, q1), ledger_row("1", "311", 2, q2)]
    write_tables(
        data_dir, ledger_raw=ledger, ledger_corrections=[ledger_row("1", "311", 3, q1)]
    )
    initial_files = set(run_upsert().inputFiles())
    assert set(run_upsert().inputFiles()) == initial_files
    write_tables(data_dir, ledger_corrections=[ledger_row("1", "311", 4, q2)])
    current = run_upsert()
    assert rows(current.select("saldo_trimestre", "versions")) == [(3, 2), (4, 2)]
    assert initial_files & set(current.inputFiles()) == {
        path for path in initial_files if q1 in path
    }


def test_registry_snapshots_merge_incrementally_in_any_order(
    spark, odd_dir, out_dir, tmp_path
):
    records = read_records(odd_dir, "registry_snapshots")
    dates = sorted({record["snapshot_date"] for record in records})
    for step, date_index in enumerate([1, 2, 6, 2, 4, 0, 5, 3]):
        snapshot = [
            record for record in records if record["snapshot_date"] == dates[date_index]
        ]
        data_dir = write_tables(tmp_path / str(step), registry_snapshots=snapshot)
        versions = revisions.registry_versions(spark, data_dir, out_dir)
    assert_rows(versions, run_sql(odd_dir, SQL_STATEMENTS["registry_versions"])[1])


@pytest.mark.parametrize("second_folder", ["first", "second"])
def test_late_arriving_snapshot_rows_are_merged(
    spark, odd_dir, out_dir, tmp_path, second_folder
):
    records = read_records(odd_dir, "registry_snapshots")
    for folder, batch in [("first", records[::2]), (second_folder, records[1::2])]:
        data_dir = write_tables(tmp_path / folder, registry_snapshots=batch)
        versions = revisions.registry_versions(spark, data_dir, out_dir)
    assert_rows(versions, run_sql(odd_dir, SQL_STATEMENTS["registry_versions"])[1])
