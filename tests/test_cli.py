"""End-to-end CLI tests, from raw source files to published reports."""

import json
from pathlib import Path

import pytest

from coverbook.catalog import discover_jobs
from coverbook.cli import main
from tests.support import LEDGER_HEADER, read_json_report, rows, make_zip

REGISTRY_CSV = "REGISTRO_OPERADORA;Nome_Fantasia;Modalidade\n007;Alfa;Autogestão\n"
MEMBERS_CSV = "REGISTRO_OPERADORA;SG_UF\n007;SP\n007\n"
LEDGER_CSV = (
    f"{LEDGER_HEADER}\n2026-10-01;007;311;10;110,5\n2026-10-01;007;31111;0;110,5\n"
)


@pytest.fixture(autouse=True)
def running_session(spark):
    return spark


def write_files(base_dir, files):
    for name, content in files.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["run", "--help"])
    help_tokens = capsys.readouterr().out.split()
    assert set(discover_jobs()) <= set(help_tokens)


def test_ingests_mirror_and_publishes_dashboard(tmp_path, data_dir, out_dir, capsys):
    mirror_files = {
        "operadoras/cadop_1.csv": REGISTRY_CSV,
        "operadoras/cadastral_1.csv": "Registro_ANS;Modalidade\n",
        "beneficiarios/index.html": '<a href="sib_ativo_SP.zip">',
        "beneficiarios/sib_ativo_SP.zip": make_zip({"sp.csv": MEMBERS_CSV}),
        "contabeis/index.html": '<a href="2026/">',
        "contabeis/2026/index.html": '<a href="4T2026.zip">',
        "contabeis/2026/4T2026.zip": make_zip({"4T2026.csv": LEDGER_CSV}),
    }
    write_files(tmp_path / "site", mirror_files)
    assert main(["land-mirror", f"{tmp_path}/site", data_dir]) == 0
    options = ["--out-dir", out_dir, "--month", "2027-01", "--strict"]
    assert main(["run", "market_full_refresh", data_dir, *options]) == 0
    assert main(["locate", out_dir, "market_dashboard"]) == 0
    (record,) = json.loads(
        Path(capsys.readouterr().out.strip(), "report.json").read_text("utf-8")
    )
    assert list(record.values())[2:] == ["Autogestão", "Pequeno", 100.5, 0]


def test_ingests_csv_files_and_saves_result(spark, tmp_path, data_dir):
    csv_by_table = {
        "registry_raw": REGISTRY_CSV,
        "enrolment_raw": MEMBERS_CSV,
        "ledger_raw": LEDGER_CSV,
    }
    write_files(
        tmp_path, {f"{table}/1.csv": text for table, text in csv_by_table.items()}
    )
    for table in csv_by_table:
        assert main(["land-csv", table, f"{tmp_path}/{table}/*.csv", data_dir]) == 0
    output_path = f"{tmp_path}/saved"
    main(
        [
            "run",
            "dashboard_subtotals",
            data_dir,
            "--bounds",
            "1,2",
            "--save",
            output_path,
        ]
    )
    size_subtotals_df = spark.read.parquet(output_path).where("level_name = 'porte'")
    assert rows(size_subtotals_df.select("porte", "contraprestacoes_efetivas")) == [
        ("Grande", 100.5)
    ]


def test_passes_options_to_job(spark, odd_dir, out_dir):
    options = ["--out-dir", out_dir, "--accounts", "31171:41181", "--unit", "1000"]
    main(["run", "medical_yearly", odd_dir, *options])
    latest_record = read_json_report(spark, out_dir, "medical_yearly")["evoluçãoGeral"][
        -1
    ]
    assert list(latest_record.values()) == ["2025", 2.0, 1.0, 50.0]
    stream_options = ["--out-dir", out_dir, "--files-per-batch", "1"]
    assert main(["run", "stream_insurer_sizes", odd_dir, *stream_options]) == 0


def test_rejected_input_returns_nonzero_exit_code(odd_dir, out_dir):
    assert (
        main(["run", "ledger_movements", odd_dir, "--out-dir", out_dir, "--strict"])
        == 1
    )
