"""Tests for incremental loads into the landing tables. The malformed lines are synthetic."""

import os

import pytest

from coverbook.errors import UnusableStorageError
from coverbook.jobs import landing, market, revisions
from coverbook.sinks.workspace import Workspace
from coverbook.sources.tables import read_table
from coverbook.streaming.insurers import stream_insurer_sizes
from tests.plain_readers import ExpectedResults, get_file_name
from tests.support import LEDGER_HEADER, assert_rows, read_records, rows, write_tables


@pytest.fixture
def land(spark, tmp_path, data_dir):
    def land_text(table, file_name, text, mtime_days=1, into=data_dir):
        (tmp_path / file_name).write_bytes(text.encode("cp1252"))
        os.utime(tmp_path / file_name, (mtime_days * 86_400, mtime_days * 86_400))
        return landing.land_csv(spark, f"{tmp_path}/{file_name}", table, into)

    return land_text


def test_varying_csv_schemas_preserve_amounts_and_malformed_lines_are_quarantined(
    spark, land, data_dir
):
    land(
        "ledger_raw",
        "1.csv",
        'Data; reg_ans ;DESCRICAO;Extra\n2026-01-01;007;"a – b";x\nshort\n',
    )
    landed = land("ledger_raw", "2.csv", "VALOR;REG_ANS\n9,50;008\n1;2;3\n")
    assert rows(landed.drop("row_id", "received_at")) == [
        ("2026-01-01", "007", None, "a – b", None, None, "1.csv"),
        (None, "008", None, None, None, "9,50", "2.csv"),
    ]
    assert landed.select("row_id").distinct().count() == 2
    quarantined = Workspace(spark, data_dir).quarantine_table("ledger_raw_lines").read()
    assert rows(quarantined.select("line_no", "line")) == [(3, "1;2;3"), (3, "short")]


@pytest.mark.parametrize("second_folder", ["data", "next month"])
def test_monthly_corrections_are_upserted(
    spark, land, tmp_path, out_dir, second_folder
):
    for mtime_days, folder, closing_balance in [
        (2, "data", 20),
        (3, second_folder, 222),
    ]:
        target_dir = f"{tmp_path}/{folder}"
        csv_prefix = f"{LEDGER_HEADER}\n2026-01-01;1;311;0;"
        land("ledger_raw", "ledger.csv", f"{csv_prefix}10", into=target_dir)
        land(
            "ledger_corrections",
            "corrections.csv",
            f"{csv_prefix}{closing_balance}",
            mtime_days,
            target_dir,
        )
        current = revisions.ledger_corrections_upsert(spark, target_dir, out_dir)
    assert rows(current.select("saldo_trimestre", "versions")) == [(222, 3)]


def test_stream_processes_each_file_exactly_once(spark, land, data_dir, out_dir):
    for file_name, expected_lives in [("1.csv", 1), ("1.csv", 1), ("2.csv", 2)]:
        land("enrolment_raw", file_name, "REGISTRO_OPERADORA\n007")
        sizes = stream_insurer_sizes(spark, data_dir, out_dir)
        assert rows(sizes.select("reg_ans", "total_vidas")) == [("007", expected_lives)]


def test_landing_rejects_externally_written_table(land, data_dir):
    write_tables(data_dir, ledger_raw=[])
    with pytest.raises(UnusableStorageError):
        land("ledger_raw", "1.csv", LEDGER_HEADER)


def test_archive_load_is_idempotent_across_failures_and_duplicate_files(
    spark, odd_dir, data_dir, out_dir, monkeypatch
):
    files, pages = (
        read_records(odd_dir, name) for name in ("source_files", "listing_pages")
    )
    write_tables(data_dir, source_files=files[1:8] * 2, listing_pages=pages)
    initial_totals = rows(landing.raw_tables_load(spark, data_dir, out_dir))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr("coverbook.filesystem.Folder.make", lambda *_: 1 / 0)
        landing.raw_tables_load(spark, odd_dir, out_dir)
    assert rows(landing.raw_tables_load(spark, data_dir, out_dir)) == initial_totals

    for _ in range(2):
        totals = landing.raw_tables_load(spark, odd_dir, out_dir)
        assert_rows(totals, ExpectedResults(odd_dir).raw_tables_load())
    ledger = read_table(spark, out_dir, "ledger_raw")
    assert ledger.schema == read_table(spark, odd_dir, "ledger_raw").schema
    assert ledger.select("row_id").distinct().count() == ledger.count()
    assert market.insurer_financials(spark, out_dir).count() > 0
    quarantined = Workspace(spark, out_dir).quarantine_table("ledger_raw_files").read()
    assert [get_file_name(row.url) for row in quarantined.collect()] == ["3T2026.zip"]
