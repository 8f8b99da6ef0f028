"""Tests for the quarterly reports, using a ledger small enough to verify by hand."""

from decimal import Decimal

import pytest

from coverbook.errors import RejectedInputError
from coverbook.jobs import market, staging
from coverbook.rules import DENTAL, MEDICAL, SizeBounds
from coverbook.sinks.workspace import Workspace
from tests.support import (
    ledger_row,
    member_rows,
    get_query_plan,
    read_csv_report,
    read_json_report,
    registry_row,
    rows,
    write_tables,
)

QUARTER = "2026-01-01"


@pytest.fixture(autouse=True)
def small_market(data_dir):
    write_tables(
        data_dir,
        registry_raw=[
            registry_row("1", "Medicina de Grupo"),
            registry_row("2", "Odontologia de Grupo"),
            registry_row("3", "Administradora de Benefícios"),
            registry_row("4", "Outra Modalidade"),
        ],
        enrolment_raw=member_rows("1", 3),
        ledger_raw=[
            ledger_row(" 1 ", "311", "1100,50", opening="100,00"),
            ledger_row("1", "3111", "999,00"),
            ledger_row("1", "32", "-50,50"),
            ledger_row("1", "411", "700,00"),
            ledger_row("2", "311", "40,00", opening="40,00"),
            ledger_row("3", "311", "30,00"),
            ledger_row("4", "411", "20,00"),
            ledger_row(None, "312", "10,00"),
        ],
    )


def test_dashboard_is_published_as_one_json_array(spark, data_dir, out_dir):
    market.market_dashboard(spark, data_dir, out_dir)
    keys = "DATA Visao Modalidade Porte Contraprestacoes_Efetivas Eventos_Indenizaveis".split()
    assert read_json_report(spark, out_dir, "market_dashboard") == [
        dict(
            zip(keys, [QUARTER, DENTAL, "Odontologia de Grupo", "Sem Informação", 0, 0])
        ),
        dict(zip(keys, [QUARTER, MEDICAL, "Medicina de Grupo", "Pequeno", 950, 700])),
    ]


def test_duplicate_registry_row_double_counts_insurer_on_dashboard_rerun(
    spark, data_dir, out_dir
):
    market.market_dashboard(spark, data_dir, out_dir)
    write_tables(data_dir, registry_raw=[registry_row("1\t", "Medicina de Grupo")])
    market.market_dashboard(spark, data_dir, out_dir, bounds=SizeBounds(2, 3))
    _, medical = read_json_report(spark, out_dir, "market_dashboard")
    assert (medical["Porte"], medical["Contraprestacoes_Efetivas"]) == ("Grande", 1900)


def test_financials_export_is_sorted_and_excludes_zero_activity_insurers(
    spark, data_dir, out_dir
):
    market.insurer_financials(spark, data_dir, out_dir)
    assert read_csv_report(spark, out_dir, "insurer_financials") == [
        ["DATA", "REG_ANS", "Contraprestacoes_Efetivas", "Eventos_Indenizaveis"],
        [QUARTER, "1", "950.00", "700.00"],
        [QUARTER, "3", "30.00", "0.00"],
        [QUARTER, "4", "0.00", "20.00"],
        [QUARTER, "", "10.00", "0.00"],
    ]


def test_audit_export_marks_administrators_and_unregistered_insurers_inactive(
    spark, data_dir, out_dir
):
    market.ledger_audit(spark, data_dir, out_dir)
    header, *lines = read_csv_report(spark, out_dir, "ledger_audit")
    assert header == [
        "REG_ANS",
        "DATA",
        "CD_CONTA_CONTABIL",
        "SALDO_TRIMESTRE",
        "Status_Auditoria",
    ]
    assert len(lines) == 7
    assert {line[0] for line in lines if line[-1] == "INATIVA"} == {"3", ""}


@pytest.mark.parametrize(
    "job",
    [market.market_dashboard, market.insurer_financials, market.ledger_audit],
    ids=lambda job: job.__name__,
)
def test_invalid_amount_is_quarantined_or_raises_in_strict_mode(
    spark, data_dir, out_dir, job
):
    workspace = Workspace(spark, out_dir)
    baseline = rows(job(spark, data_dir, out_dir, strict=True))
    published_path = workspace.report_path(job.__name__)
    write_tables(data_dir, ledger_raw=[ledger_row("1", "311", "1.234,56")])
    with pytest.raises(RejectedInputError):
        job(spark, data_dir, out_dir, strict=True)
    assert workspace.report_path(job.__name__) == published_path
    assert rows(job(spark, data_dir, out_dir)) == baseline
    quarantined = workspace.quarantine_table("ledger_amounts").read()
    assert rows(quarantined.select("vl_saldo_final")) == [("1.234,56",)]


def test_every_ledger_row_is_staged_by_quarter_or_quarantined(spark, data_dir, out_dir):
    malformed_rows = [
        ledger_row("1", "311", "n/d"),
        ledger_row("1", "311", "5", quarter="x" * 400),
    ]
    write_tables(data_dir, ledger_raw=malformed_rows)
    workspace = Workspace(spark, out_dir)
    assert staging.ledger_movements(spark, data_dir, out_dir).count() == 9
    assert workspace.quarantine_table("ledger_amounts").read().count() == 1
    invalid_quarter_df = (
        workspace.table("ledger")
        .read()
        .where("quarter_start = 'other'")
        .select("saldo_trimestre")
    )
    assert rows(invalid_quarter_df) == [(Decimal(5),)]
    assert "PartitionFilters: [isnotnull(quarter_start" in get_query_plan(
        invalid_quarter_df
    )
