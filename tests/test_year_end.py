"""Tests for yearly reports on small, hand-verifiable archives. Corrupt inputs are synthetic."""

import json
import logging
from dataclasses import replace

import pytest

from coverbook import rules
from coverbook.errors import RejectedInputError
from coverbook.jobs import year_end
from coverbook.sinks.workspace import Workspace
from tests.support import (
    download_row,
    ledger_row,
    read_json_report,
    list_report_files,
    rows,
    write_tables,
    make_zip,
)

HEADER = "REG_ANS;CD_CONTA_CONTABIL;VALOR\n"
BALANCES_CSV = """1;31111;1000,00
1;41111;-800,00
1;41191;-50,00
1;31112;77,00
é2;31112;200,00
é2;41192;-80,00
6;41112;30,00
"""
REGISTRY_CSV = (
    "Registro_ANS;Modalidade\né2;Odontologia de Grupo\n6;Cooperativa Odontológica\n"
)


@pytest.fixture(autouse=True)
def archives(data_dir):
    files = {
        "cadastral_1.csv": REGISTRY_CSV.encode("latin-1"),
        "4T2025.zip": make_zip({"a.csv": HEADER + BALANCES_CSV}),
        "4T2024.zip": make_zip({"a.csv": HEADER + "1;31111;-5"}),
        "4T2023_1.zip": make_zip({"a.csv": HEADER + BALANCES_CSV}),
        "4T2023_2.zip": b"PK cut off",
        "4T2022.zip": make_zip({"a.csv": HEADER + BALANCES_CSV + "1;2;3;4"}),
    }
    write_tables(data_dir, source_files=[download_row(*file) for file in files.items()])


def test_medical_yearly_reports_valid_years_and_quarantines_invalid(
    spark, data_dir, out_dir, caplog
):
    year_end.medical_yearly(spark, data_dir, out_dir, unit=1)
    assert read_json_report(spark, out_dir, "medical_yearly") == {
        "evoluçãoGeral": [
            {
                "ano": "2024",
                "receita": -5,
                "despesaAssistencial": 0,
                "sinistralidade": 0,
            },
            {
                "ano": "2025",
                "receita": 1000,
                "despesaAssistencial": 800,
                "sinistralidade": 80,
            },
        ]
    }
    quarantined = Workspace(spark, out_dir).quarantine_table("medical_years").read()
    assert rows(quarantined) == [("2022", 0, 1, 0), ("2023", 1, 0, 0)]
    assert "2022 omitted" in caplog.text and "2023 omitted" in caplog.text


def test_strict_mode_raises_unless_corrupt_years_are_excluded(spark, data_dir):
    for job in (year_end.medical_yearly, year_end.dental_yearly):
        with pytest.raises(RejectedInputError, match="2022"):
            job(spark, data_dir, strict=True)
        assert rows(
            job(spark, data_dir, strict=True, years=["2025"]).select("ano")
        ) == [("2025",)]


def test_year_is_omitted_when_archive_has_no_csv(spark, data_dir):
    archive = download_row("4T2025_2.zip", make_zip({"B.CSV": HEADER + BALANCES_CSV}))
    write_tables(data_dir, source_files=[archive])
    for job in (year_end.medical_yearly, year_end.dental_yearly):
        assert rows(job(spark, data_dir).select("ano")) == [("2024",)]
    missing_csv_df = year_end.year_end_archive_check(spark, data_dir).where("lacks_csv")
    assert rows(missing_csv_df.select("url", "blocks_year")) == [(archive["url"], True)]


def test_uncompared_years_are_quarantined_with_reason(spark, data_dir, out_dir):
    files = {
        "4T2025.zip": {"a.csv": HEADER + BALANCES_CSV + "1;31111;0.01"},
        "4T2024.zip": {},
    }
    write_tables(
        data_dir,
        republished_files=[download_row(n, make_zip(m)) for n, m in files.items()],
    )
    changes = year_end.republished_balance_changes(spark, data_dir, out_dir)
    changes_in_cents = changes.selectExpr("ano", "change_kind", "100 * difference")
    assert rows(changes_in_cents) == [("2025", "changed", 1)]
    assert rows(
        Workspace(spark, out_dir).quarantine_table("uncompared_years").read()
    ) == [
        ("2022", "republished_files", "no archive"),
        ("2022", "source_files", "1 overlong lines"),
        ("2023", "republished_files", "no archive"),
        ("2023", "source_files", "1 unreadable archives"),
        ("2024", "republished_files", "1 archives without csv"),
    ]


def test_medical_yearly_can_include_omitted_expense_account(spark, data_dir):
    expense = rules.MEDICAL_ACCOUNTS.expense + rules.OMITTED_MEDICAL_EXPENSE
    accounts = replace(rules.MEDICAL_ACCOUNTS, expense=expense)
    report = year_end.medical_yearly(spark, data_dir, accounts=accounts)
    assert rows(report.where("ano = '2025'").select("sinistralidade")) == [(85.0,)]


def test_dental_totals_are_signed_and_include_insurers_without_revenue(
    spark, data_dir, out_dir
):
    year_end.dental_yearly(spark, data_dir, out_dir, unit=1)
    assert read_json_report(spark, out_dir, "dental_yearly") == [
        {"ano": "2024", "receita": 0, "despesa": 0},
        {"ano": "2025", "receita": 200, "despesa": -50},
    ]


def test_dental_audit_writes_latin_1_and_skips_empty_years(
    spark, data_dir, out_dir, caplog
):
    caplog.set_level(logging.INFO, "coverbook")
    year_end.dental_audit(spark, data_dir, out_dir)
    (report_file,) = list_report_files(spark, out_dir, "dental_audit")
    assert report_file.parent.name == "ano=2025"
    assert report_file.read_bytes() == b"REG_ANS;RECEITA;DESPESA\n\xe92;200.00;80.00\n"
    assert "2025: 1 insurers" in caplog.text


def test_writes_one_document_per_insurer(spark, data_dir, out_dir):
    quarters = ["2025-10-01", "2025-07-01", "2024-10-01"]
    write_tables(
        data_dir, ledger_raw=[ledger_row("1", "31111", 10, q) for q in quarters]
    )
    year_end.insurer_report_documents(spark, data_dir, out_dir)
    parts = list_report_files(spark, out_dir, "insurer_documents")
    text = "".join(part.read_text("utf-8") for part in parts)
    assert "evoluçãoGeral" in text
    assert [year["ano"] for year in json.loads(text)["evoluçãoGeral"]] == [
        "2024",
        "2025",
    ]
