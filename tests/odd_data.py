"""A small test dataset dominated by nulls, duplicates, ties and boundary values.

All names, tax IDs, email addresses and corrupted text are synthetic.
"""

import random
import unicodedata
import zipfile
from datetime import date, datetime, timedelta

from coverbook import rules
from tests.support import LEDGER_HEADER, RECEIVED_AT, download_row, page_row, make_zip

INSURERS = [f"{number:03d}" for number in range(1, 17)]
QUARTERS = [
    f"{year}-{month:02d}-01" for year in (2023, 2024, 2025) for month in (1, 4, 7, 10)
]
MODALITIES = [
    *rules.MARKET_MODALITIES,
    *rules.MARKET_MODALITIES,
    rules.BENEFIT_ADMINISTRATOR,
    "ADMINISTRADORA DE BENEFICIOS",
    unicodedata.normalize("NFD", "Autogestão"),
    "Filantropia\xa0",
    "COOPERATIVA MÉDICA",
    "Outra Modalidade",
    "",
    None,
]
ACCOUNTS = [
    *["311", "411"] * 8,
    *"312 313 32 412 3 31 3111 31111 31171 31112 311111 41 41111 41181 41191 41192".split(),
    *["43", "46", "2", "21", "25", "2x", "2é"],
]
INVALID_AMOUNTS = [
    None,
    "",
    " ",
    "n/d",
    "1.234,56",
    "1e3",
    ",5",
    "5,",
    "--1",
    "٣",
    "1" * 16,
    "NaN",
]
EDGE_CASE_AMOUNTS = [
    "0",
    "-0,005",
    "+2.675",
    "0,004999",
    "\xa07,1\t",
    "000000000000012",
    "90",
    "100",
]


def _add_noise(rng, value):
    """Occasionally pad a value with whitespace or replace it with a blank or null."""
    noisy_values = [
        f" {value}",
        f"{value}\t",
        f"\xa0{value}\N{EM SPACE}",
        "",
        " \xa0",
        None,
    ]
    return rng.choice(noisy_values) if rng.random() < 0.15 else value


def _generate_amount(rng):
    typical_amount = f"{rng.randint(-50, 900)},{rng.randint(0, 99):02d}"
    return rng.choices(
        [typical_amount, rng.choice(EDGE_CASE_AMOUNTS), rng.choice(INVALID_AMOUNTS)],
        [8, 2, 1],
    )[0]


def _generate_ledger(rng, num_rows):
    records = []
    for row_id in rng.sample(range(num_rows * 2), num_rows):
        quarter = rng.choice(QUARTERS)
        next_quarter_start = (
            datetime.fromisoformat(quarter) + timedelta(days=93)
        ).replace(day=1)
        delay = timedelta(
            rng.choice([0, 30, 60, 150, 180, 400]), 0, rng.choice([0, 0, -1, 1])
        )
        invalid_quarters = [None, "", "01/10/2024", f"{quarter}\n", "2024-02-01"]
        records.append(
            {
                "row_id": row_id,
                "data_trimestre": (
                    quarter if rng.random() < 0.95 else rng.choice(invalid_quarters)
                ),
                "reg_ans": _add_noise(
                    rng, rng.choices(INSURERS, [40, *range(15, 0, -1)])[0]
                ),
                "cd_conta_contabil": _add_noise(rng, rng.choice(ACCOUNTS)),
                "vl_saldo_inicial": rng.choice(["0", "0", None, _generate_amount(rng)]),
                "vl_saldo_final": _generate_amount(rng),
                "source_file": f"{quarter[:4]}.csv",
                "received_at": next_quarter_start + delay,
            }
        )
    # Add a quarter with no entries in revenue or claims accounts.
    isolated_key = {
        "data_trimestre": "2021-10-01",
        "reg_ans": "001",
        "cd_conta_contabil": "21",
    }
    records.append(
        records[0]
        | isolated_key
        | {"row_id": -1, "vl_saldo_inicial": "1", "vl_saldo_final": "2"}
    )
    return records + rng.sample(records, num_rows // 20)


def _generate_registry(rng):
    records = [
        {
            "registro_operadora": _add_noise(rng, rng.choice([*INSURERS[:14], "999"])),
            "cnpj": rng.choice(
                [None, "short", f"OWNER{rng.randint(0, 25):03d}{index}"]
            ),
            "nome_fantasia": rng.choice([None, "Alfa", "Água", "beta"]),
            "modalidade": rng.choice(MODALITIES),
            "endereco_eletronico": _add_noise(
                rng, f"{rng.choice('aA')}{index % 23}@mail.example"
            ),
        }
        for index in range(26)
    ]
    return records + records[:3]


def _generate_snapshots(rng):
    snapshot_dates = [
        date(2023, 3, 31),
        date(2023, 4, 1),
        date(2023, 4, 30),
        date(2024, 2, 29),
    ]
    snapshot_dates += [date(2024, 12, 31), date(2025, 7, 1)]
    records = [
        {
            "snapshot_date": snapshot_date,
            "registro_operadora": _add_noise(rng, insurer),
            "nome_fantasia": rng.choices(["Alfa", "Beta", None], [8, 1, 1])[0],
            "modalidade": (
                default_modality if rng.random() < 0.75 else rng.choice(MODALITIES)
            ),
        }
        for snapshot_date in snapshot_dates
        for insurer, default_modality in zip(INSURERS[:14], MODALITIES)
        for _ in range(rng.choice([0, 1, 1, 1, 1, 2]))
    ]
    return [*records, {"snapshot_date": date(2024, 6, 1)}]


def _generate_members(rng):
    edge_case_months = [
        "2026-03",
        "2026-04",
        "2025-04",
        "2025-03",
        "2007-03",
        "2007-04",
        "1967-03",
        "1967-04",
    ]
    edge_case_months += [
        "1915-03",
        "1915-04",
        "2020-13",
        "2020-00",
        "2020-1",
        "03/2020",
        "2020-01-01",
    ]
    contract_types = [*rules.CONTRACT_TYPES, "ADESÃO", "Adesao"]

    def generate_month():
        typical_month = f"{rng.randint(1940, 2025)}-{rng.randint(1, 12):02d}"
        return _add_noise(
            rng, typical_month if rng.random() < 0.7 else rng.choice(edge_case_months)
        )

    members = [
        {
            "registro_operadora": _add_noise(rng, rng.choice([*INSURERS[1:], "888"])),
            "cd_plano": _add_noise(rng, str(rng.randint(1, 40))),
            "tp_contratacao": _add_noise(rng, rng.choice(contract_types)),
            "tp_sexo": _add_noise(rng, rng.choice("FMfmI")),
            "dt_nascimento": generate_month(),
            "dt_contratacao": generate_month(),
            "cd_municipio": _add_noise(rng, rng.choice("1112223345")),
            "sg_uf": _add_noise(rng, rng.choice(["SP", "sp", "RJ", "XX"])),
            "source_file": rng.choice(["north.csv", "south.csv"]),
            "received_at": RECEIVED_AT + timedelta(hours=rng.randint(0, 300)),
        }
        for _ in range(700)
    ]
    metadata_only_row = {"source_file": "bare.csv", "received_at": RECEIVED_AT}
    return [
        *members,
        *members[:60],
        metadata_only_row,
        metadata_only_row | {"registro_operadora": "777"},
    ]


def _generate_monthly_lives(rng):
    months = [
        (year, month)
        for year in (2023, 2024, 2025)
        for month in range(1, 13)
        if month != 5
    ]
    return [
        {
            "row_id": row_id,
            "ref_month": date(
                *rng.choice([*months, (2024, 5)]), rng.choice([1, 1, 28])
            ),
            "reg_ans": _add_noise(rng, rng.choice(INSURERS[:12])),
            "total_vidas": rng.choice(
                [0, 7, 7, 19_999, 20_000, 99_999, 100_000, row_id]
            ),
            "received_at": RECEIVED_AT,
        }
        for row_id in rng.sample(range(2000), 600)
    ]


def _generate_histories(rng):
    months = [
        "2025-02",
        "2025-03",
        "2026-02",
        "2026-03",
        "45717",
        "45717.0",
        " 2025-03 ",
        "2025",
    ]
    months += [
        "202503",
        "132320",
        "132321",
        "2025-3-9",
        "2025-02-30",
        "2025-99-99",
        "2025/3/1",
    ]
    months += [
        "01/03/2025",
        "13/03/2025",
        "3/2025",
        "2025-03-01 00:00:00",
        "abc",
        "",
        None,
    ]
    counts = [None, None, "1.234.567", "1234.0", "-12,5", "n/d", "", "9" * 25, " 40 "]

    def generate_key(row_id):
        return {
            "row_id": row_id,
            "data_ref": rng.choice(months[: rng.choice([4, None])]),
            "visao": rng.choice([rules.MEDICAL] * 6 + [*rules.SEGMENT_ALIASES, None]),
            "modalidade": rng.choice(["Autogestão", "AUTOGESTÃO", "Outra", None]),
            "porte": rng.choice([rules.SMALL, rules.SMALL, None]),
        }

    def generate_sheet_cells():
        return {
            "beneficiarios_ativos": rng.choice(counts),
            "beneficiarios_ativos_2": rng.choice(
                [None, 12.9, -5.5, float("nan"), 1e30]
            ),
            "observacao": rng.choice([None, 'see "ata"; p. 2']),
        }

    return {
        "history_base": [
            generate_key(row_id) | generate_sheet_cells()
            for row_id in rng.sample(range(500), 150)
        ],
        "history_accumulated": [
            generate_key(row_id)
            | {"beneficiarios_ativos": rng.choice([None, 0, 100, 125, 126])}
            for row_id in rng.sample(range(500), 200)
        ],
    }


def _generate_downloads():
    members_csv = "REGISTRO_OPERADORA;SG_UF;CD_PLANO\r\n001;SP;1\r\n\r\n"
    members_csv += '" 001\xa0";"S;P"\n;;;x\n \n"";RJ;€'
    ledger_csv = "\n".join(
        [
            LEDGER_HEADER,
            '"2026-01-01";" 001";"311\t";"1,00";"11,505"',
            "2026-01-01;001;411;;7.5",
            "2026-01-01;001;411;;7.5",
            "",
            "2026-01-01;002;31112;0;2500000,00",
            "2026-01-01;002;41192;0;-80",
            "2026-01-01;003;41112;n/d;30",
            "2026-01-01;001;31111;0;1.234,56",
            "2026-01-01;001;31171;0;2000",
            "2026-01-01;001;41181;0;-1001",
            "2026-01-01;002;31172",
            "01/01/2026;002;311;0;5",
            ";;311;0;5",
            "2026-01-01;001; ;0;5",
        ]
    )
    reordered_csv = (
        ' valor ;"Reg_Ans";descricao;cd_conta_contabil\n9,5;002;"a ""b""; – €";31192\n'
    )
    both_amounts_csv = (
        f"{LEDGER_HEADER};VALOR\n2026-01-01;002;31112;1;;99\n2026-01-01;1;3;1;2;x\n"
    )
    uncompressed_zip = make_zip(
        {"a.csv": ledger_csv, "b.csv": reordered_csv}, zipfile.ZIP_STORED
    )
    registry_csv = (
        "\N{BYTE ORDER MARK}REGISTRO_OPERADORA;Modalidade;Nome_Fantasia\n".encode()
    )
    registry_csv += '001;Autogestão;"A ""B""; C"\n001;Autogestão;\N{REPLACEMENT CHARACTER}\n'.encode()
    registry_csv += (
        b"004;Filantropia;bad \xff byte\n005;Filantropia\n006;Filantropia;x;y\n007;;x\n"
    )
    registry_csv += f" ;Filantropia;{'long ' * 9000}\n008;{rules.BENEFIT_ADMINISTRATOR};x\n".encode()
    cadastral_csv = "Modalidade;Registro_ANS;UF\nOdontologia de Grupo; 002\nOdontologia de Grupo; ;SP\n"
    cadastral_csv += "Cooperativa Odontológica;003;SP;x\nFilantropia;003\nODONTOLOGIA DE GRUPO;001;SP\n"
    sheet_csv = (
        " DATA_REF ;PORTE;Visao;Visao;beneficiarios ativos;BENEFICIARIOS_ATIVOS\n"
    )
    sheet_csv += '45717;Grande;;second;;"1;2"\n\n2025-03;;a;b; 5;6\n2025-04\n'
    files = {
        "beneficiarios/sib_ativo_SP_1.zip": make_zip(
            {"note.txt": "x\ny", "b.csv": members_csv}
        ),
        "beneficiarios/sib_ativo_RJ.zip": make_zip(
            {"b.csv": "sg_uf\nRJ", "a.csv": members_csv}
        ),
        "beneficiarios/sib_ativo_a&b.zip": make_zip(
            {"a.csv": members_csv, "B.CSV": members_csv}
        ),
        "beneficiarios/sib_ativo_stale.zip": make_zip({"a.csv": members_csv}),
        "beneficiarios/sib_ativo_cut.zip": make_zip({"a.csv": members_csv})[:60],
        "beneficiarios/sib_ativo_MG.ZIP": make_zip({"a.csv": members_csv}),
        "beneficiarios/sib_inativo_SP.zip": make_zip({"a.csv": members_csv}),
        "contabeis/2026/1T2026.zip": make_zip(
            {"b.csv": ledger_csv, "a.csv": both_amounts_csv}
        ),
        "contabeis/2026/2T2026.zip": make_zip(
            {"empty.csv": "", "header.csv": LEDGER_HEADER}
        ),
        "contabeis/2026/3T2026.zip": uncompressed_zip.replace(b"9,5;002", b"9,6;002"),
        "contabeis/2026/no_members.zip": make_zip({}),
        "contabeis/2025/4T2025_1.zip": make_zip(
            {"n.txt": "", "b.csv": ledger_csv, "a.csv": reordered_csv}
        ),
        "contabeis/2025/4T2025_2.zip": make_zip({"a.csv": reordered_csv}),
        "contabeis/2025/4T2025_3.zip": make_zip({"a.csv": both_amounts_csv}),
        "contabeis/2024/4T2024.zip": make_zip({"a.csv": f"{ledger_csv}\n1;2;3;4;5;6"}),
        "contabeis/2023/4T2023_1.zip": uncompressed_zip,
        "contabeis/2023/4T2023_2.zip": b"",
        "contabeis/2022/4T2022.zip": make_zip({"a.csv": LEDGER_HEADER}),
        "contabeis/2022/4Tfinal.zip": uncompressed_zip,
        "operadoras/cadop_1.csv": registry_csv,
        "operadoras/cadop_2.csv": b"",
        "operadoras/cadop_3.csv": b"Modalidade;REGISTRO_OPERADORA\r\nOdontologia de Grupo;002\r\n",
        "cadop_old/other.csv": registry_csv,
        "operadoras/cadastral_1.csv": cadastral_csv.encode("latin-1"),
        "historico/planilha_1.csv": sheet_csv.encode(),
        "historico/planilha_2.csv": "Beneficiários Ativos;Fonte\n7;ata".encode(),
    }
    return [download_row(path, content) for path, content in files.items()]


def _generate_republished_downloads():
    header = "cd_conta_contabil;REG_ANS;VALOR\n"
    files = {
        "2025/4T2025_1.zip": make_zip(
            {"a.csv": header + "311;001 ;11.51\n411;001;7\n9;009;0\n;1;5"}
        ),
        "2025/4T2025_2.zip": make_zip(
            {"a.csv": header + "411;001;8\n31171;001;2000,01\n32;002"}
        ),
        "2024/4T2024.zip": make_zip({"a.csv": header + "311;001;1"}),
        "2022/4T2022.zip": make_zip({"A.CSV": header + "311;001;1"}),
        "2021/4T2021.zip": make_zip({"a.csv": header + "311;001;1"}),
    }
    return [
        download_row(f"republicados/{path}", content) for path, content in files.items()
    ]


def _pages():
    enrolment_html = """<A class='x' HREF = 'sib_ativo_SP_1.zip'>a</A> <a\nhref=sib_ativo_RJ.zip>b</a>
        <!-- <a href="sib_ativo_stale.zip"> --> <a data-href="sib_ativo_stale.zip" name=top>
        <a title='href="no" >' href="sib_ativo_a&amp;b&#46;zip" href="second"><a href="">
        <abbr href="no"><link href="no"><img alt='<a href="no">'><a href="it's"><a hreflang=pt>
        <script>document.write('<a href="no">')</script><a href=" caf&eacute;&#x21;&zzz; "/>"""
    other_links = [
        "sib_ativo_cut.zip",
        "sib_ativo_absent.zip",
        "sib_ativo_MG.ZIP",
        "sib_inativo_SP.zip",
    ]
    return [
        page_row("beneficiarios", html=enrolment_html),
        page_row("beneficiarios", "sib_ativo_SP_1.zip", *other_links),
        page_row("beneficiarios"),
        page_row("contabeis", "../", "2025/", "20271/", "2028//", "2029 "),
        page_row("contabeis", html='<a href="2026"><!-- <a href="2027/"> -->'),
        page_row(
            "contabeis/2026",
            "1T2026.zip",
            "2T2026.zip",
            "3T2026.zip",
            "4T2026.zip",
            "2030/",
        ),
        page_row("contabeis/2026", "1T2026.zip", "1T2026.zip.md5", "no_members.zip"),
        page_row("contabeis/2025", "4T2025_1.zip"),
    ]


def tables(seed=1):
    rng = random.Random(seed)
    return {
        "ledger_raw": _generate_ledger(rng, 1500),
        "ledger_corrections": _generate_ledger(rng, 400),
        "registry_raw": _generate_registry(rng),
        "registry_snapshots": _generate_snapshots(rng),
        "enrolment_raw": _generate_members(rng),
        "monthly_lives": _generate_monthly_lives(rng),
        **_generate_histories(rng),
        "source_files": _generate_downloads(),
        "republished_files": _generate_republished_downloads(),
        "listing_pages": _pages(),
    }
