"""Tests for persisting the covered lives history across runs."""

import inspect
from pathlib import Path

import pytest

from coverbook.catalog import discover_jobs
from coverbook.rules import MEDICAL
from tests.support import (
    member_rows,
    registry_row,
    rows,
    write_tables,
)

HEADER = "DATA_REF;Visao;Modalidade;Porte;Beneficiarios_Ativos"
SERIES_KEY = (MEDICAL, "Filantropia", "Pequeno")
SERIES_KEY_CSV = ";".join(SERIES_KEY)


@pytest.fixture(autouse=True)
def three_lives(data_dir):
    registry = [registry_row("1", "Filantropia")]
    write_tables(data_dir, registry_raw=registry, enrolment_raw=member_rows("1", 3))


def write_history_csv(data_dir, name, *lines):
    Path(data_dir, f"{name}.csv").write_text("\n".join(lines), "utf-8-sig")


def collect_lives_by_month(df):
    return dict(rows(df.select("data_ref", "beneficiarios_ativos")))


def test_no_job_has_a_default_month():
    month_params = [
        inspect.signature(job).parameters.get("month")
        for job in discover_jobs().values()
    ]
    assert {param.default for param in month_params if param} == {
        inspect.Parameter.empty
    }
