"""Standard-library reference implementations of the jobs that process downloaded files."""

import csv
import io
import re
import zipfile
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from fnmatch import fnmatchcase
from html.parser import HTMLParser

from coverbook.sources.tables import MEMBER_COLUMNS
from tests.support import read_records

# Modalities by market segment, and account codes by yearly metric.
MEDICAL_MODALITIES = (
    "Autogestão",
    "Cooperativa Médica",
    "Filantropia",
    "Medicina de Grupo",
    "Seguradora Especializada em Saúde",
)
DENTAL_MODALITIES = ("Cooperativa Odontológica", "Odontologia de Grupo")
MEDICAL_REVENUE_ACCOUNTS = ("31111", "31171", "31191")
MEDICAL_EXPENSE_ACCOUNTS = (
    "41111",
    "41121",
    "41131",
    "41141",
    "41151",
    "41161",
    "41171",
    "41181",
)
DENTAL_REVENUE_ACCOUNTS = ("31112", "31172", "31192")
DENTAL_EXPENSE_ACCOUNTS = (
    "41112",
    "41122",
    "41132",
    "41142",
    "41152",
    "41162",
    "41172",
    "41182",
    "41192",
)


def strip_to_none(text):
    return (text or "").strip() or None


def amount(text):
    if not re.fullmatch(r"[+-]?[0-9]{1,15}([.,][0-9]+)?", strip_to_none(text) or ""):
        return None
    return Decimal(strip_to_none(text).replace(",", ".")).quantize(
        Decimal("0.01"), ROUND_HALF_UP
    )


def is_unreadable(*raw_amounts):
    return any(strip_to_none(text) and amount(text) is None for text in raw_amounts)


def get_file_name(url):
    return url.rsplit("/", 1)[-1]


def split(line):
    return next(csv.reader([line], delimiter=";"))


def read_archive_members(content):
    """Return (name, bytes) for each archive member, or None if the archive is corrupt."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        return [(name, archive.read(name)) for name in archive.namelist()]
    except zipfile.BadZipFile:
        return None


def read_csv_members(content):
    return [
        (name, data)
        for name, data in read_archive_members(content) or []
        if name.endswith(".csv")
    ]


class CsvLine:
    def __init__(self, line_number, text, header):
        self.number = line_number
        self.text = text
        self.fields = split(text)
        self.headings = [column.strip() for column in split(header)]
        self.surplus = len(self.fields) - len(self.headings)
        self.names = [column.upper() for column in self.headings]
        self.closing = self[
            "VL_SALDO_FINAL" if "VL_SALDO_FINAL" in self.names else "VALOR"
        ]

    def __getitem__(self, name):
        return dict(zip(self.names, self.fields)).get(name) or None


def parse_csv_lines(content, encoding):
    header, *data_lines = re.split("\r?\n", content.decode(encoding, "surrogateescape"))
    return [
        CsvLine(line_number, text, header)
        for line_number, text in enumerate(data_lines, 2)
        if text
    ]


class LinkParser(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.targets = []
        self.feed(html or "")

    def handle_starttag(self, tag, attrs):
        self.targets += [
            value for name, value in attrs if (tag, name) == ("a", "href")
        ][:1]


class ExpectedResults:
    """Each public method returns the expected rows for the job it is named after."""

    def __init__(self, data_dir, table="source_files"):
        self._folder = data_dir
        self._files = {
            record["url"]: record["file_bytes"]
            for record in read_records(data_dir, table)
        }
        self._pages = read_records(data_dir, "listing_pages")

    def _named(self, pattern):
        return [url for url in self._files if fnmatchcase(get_file_name(url), pattern)]

    def _ledgers(self):
        return [url for url in self._named("*.zip") if "/contabeis/" in url]

    def _text_lines(self, pattern, encoding):
        urls = self._named(pattern)
        return [
            (url, line)
            for url in urls
            for line in parse_csv_lines(self._files[url], encoding)
        ]

    def _archive_lines(self, urls, encoding="cp1252", members=None):
        return [
            (url, name, line)
            for url in urls
            for name, data in read_csv_members(self._files.get(url, b""))[:members]
            for line in parse_csv_lines(data, encoding)
        ]

    def _links(self, url_suffix=""):
        pages = (page for page in self._pages if page["url"].endswith(url_suffix))
        return {
            (page["url"], link)
            for page in pages
            for link in LinkParser(page["html"]).targets
        }

    def _listed(self, dataset):
        return [row[0] for row in self.download_manifest() if row[1] == dataset]

    def listing_links(self):
        for page in self._pages:
            for position, link in enumerate(LinkParser(page["html"]).targets, 1):
                year = int(link[:4]) if re.fullmatch("[0-9]{4}/?", link) else None
                url = page["url"] + link
                yield page["page_id"], position, link, url, get_file_name(url), year

    def download_manifest(self):
        year_links = (
            link
            for _, link in self._links("/contabeis/")
            if re.fullmatch(r"\d{4}/?", link)
        )
        latest_year = int(max(year_links)[:4])
        for dataset, url_suffix, pattern, year in [
            ("enrolment", "/beneficiarios/", "sib_ativo_*.zip", None),
            ("ledger", f"/contabeis/{latest_year}/", "*.zip", latest_year),
        ]:
            for url in (
                page_url + link
                for page_url, link in self._links(url_suffix)
                if fnmatchcase(link, pattern)
            ):
                size_bytes = len(self._files[url]) if url in self._files else None
                yield url, dataset, get_file_name(url), year, size_bytes

    def stale_downloads(self):
        stale_urls = set(self._named("*.[zZ][iI][pP]")) - {
            page_url + link for page_url, link in self._links()
        }
        return [(url, get_file_name(url), len(self._files[url])) for url in stale_urls]

    def archive_members(self):
        for url in self._named("*.[zZ][iI][pP]"):
            members = read_archive_members(self._files[url]) or []
            if not members:
                yield url, 0, None, None, False, None
            csv_names = [name for name, _ in members if name.endswith(".csv")]
            for position, (name, data) in enumerate(members, 1):
                line_count = (
                    len(parse_csv_lines(data, "cp1252")) if name in csv_names else None
                )
                yield url, position, name, len(data), [name] == csv_names[
                    :1
                ], line_count

    def ledger_layouts(self):
        counts_by_layout = defaultdict(list)
        for url in self._ledgers():
            for data in (
                data for _, data in read_csv_members(self._files[url]) if data
            ):
                raw_columns = split(data.decode("cp1252").splitlines()[0])
                columns = [name.strip().upper() for name in raw_columns]
                counts = (
                    1,
                    len(parse_csv_lines(data, "cp1252")),
                    int(raw_columns != columns),
                )
                counts_by_layout[get_file_name(url)[:6], tuple(columns)].append(counts)
        for (period, columns), per_file_counts in counts_by_layout.items():
            closing_column = next(
                (name for name in ("VL_SALDO_FINAL", "VALOR") if name in columns), None
            )
            totals = map(sum, zip(*per_file_counts))
            yield period, ";".join(
                columns
            ), closing_column, "VL_SALDO_INICIAL" in columns, *totals

    def registry_refresh(self):
        return [
            (
                strip_to_none(line["REGISTRO_OPERADORA"]),
                line["NOME_FANTASIA"],
                line["MODALIDADE"],
            )
            for _, line in self._text_lines("cadop_*.csv", "utf-8-sig")
            if line.surplus == 0 and not re.search("[\udc80-\udcff]", line.text)
            if line["MODALIDADE"] not in (None, "Administradora de Benefícios")
        ]

    def insurer_sizes_refresh(self):
        lines = self._archive_lines(self._listed("enrolment"))
        for insurer, lives in Counter(
            strip_to_none(line["REGISTRO_OPERADORA"]) for *_, line in lines
        ).items():
            yield insurer, lives, (
                "Pequeno"
                if lives < 20_000
                else "Médio" if lives < 100_000 else "Grande"
            )

    def ledger_refresh(self):
        for *_, line in self._archive_lines(self._listed("ledger")):
            opening = line["VL_SALDO_INICIAL"]
            closing = line["VL_SALDO_FINAL"]
            if line.surplus == 0 and not is_unreadable(opening, closing):
                movement = (
                    Decimal("0.00") + (amount(closing) or 0) - (amount(opening) or 0)
                )
                yield line["DATA"], strip_to_none(line["REG_ANS"]), strip_to_none(
                    line["CD_CONTA_CONTABIL"]
                ), movement

    def market_full_refresh(self):
        size_bands = {
            insurer: band for insurer, _, band in self.insurer_sizes_refresh()
        }
        segments = dict.fromkeys(MEDICAL_MODALITIES, "Médico-Hospitalar")
        segments |= dict.fromkeys(DENTAL_MODALITIES, "Exclusivamente Odontológico")
        registry = self.registry_refresh()
        totals_by_group = defaultdict(lambda: [Decimal("0.00")] * 2)
        for quarter, insurer, account, movement in self.ledger_refresh():
            if insurer and account in ("311", "312", "313", "32", "411", "412"):
                for modality in (
                    m
                    for reg_ans, _, m in registry
                    if reg_ans == insurer and m in segments
                ):
                    group_key = (
                        quarter,
                        segments[modality],
                        modality,
                        size_bands.get(insurer, "Sem Informação"),
                    )
                    totals_by_group[group_key][account.startswith("4")] += movement
        return [(*group_key, *totals) for group_key, totals in totals_by_group.items()]

    def enrolment_landing(self):
        for url, member, line in self._archive_lines(self._named("sib_ativo_*.zip")):
            field_count_status = (
                "short" if line.surplus < 0 else "long" if line.surplus else "ok"
            )
            yield url, member, line.number, *(
                line[c.upper()] for c in MEMBER_COLUMNS
            ), field_count_status

    def ledger_backfill(self):
        for url, member, line in self._archive_lines(self._ledgers()):
            if line.surplus == 0:
                keys = (
                    line["DATA"],
                    strip_to_none(line["REG_ANS"]),
                    strip_to_none(line["CD_CONTA_CONTABIL"]),
                )
                balances = amount(line["VL_SALDO_INICIAL"]), amount(line.closing)
                yield url, member, line.number, *keys, line["DESCRICAO"], *balances

    def raw_tables_load(self):
        stale_urls = {row[0] for row in self.stale_downloads()}
        groups = defaultdict(list)
        for _, member, line in self._archive_lines(
            set(self._named("sib_ativo_*.zip")) - stale_urls
        ):
            fields = [line[name.upper()] for name in MEMBER_COLUMNS]
            groups["enrolment_raw", member, strip_to_none(fields[0])].append(fields)
        for _, member, line in self._archive_lines(set(self._ledgers()) - stale_urls):
            columns = (
                "REG_ANS",
                "DATA",
                "CD_CONTA_CONTABIL",
                "DESCRICAO",
                "VL_SALDO_INICIAL",
            )
            fields = [*(line[column] for column in columns), line.closing]
            if line.surplus == 0:
                groups["ledger_raw", member, strip_to_none(fields[0])].append(fields)
        for key, lines in groups.items():
            totals = [
                sum((amount(row[index]) or 0 for row in lines), Decimal("0.00"))
                for index in (-2, -1)
            ]
            non_null_count = sum(field is not None for line in lines for field in line)
            yield *key, len(lines), non_null_count, *(
                totals if key[0] == "ledger_raw" else [None, None]
            )

    def ledger_rejected_lines(self):
        for url, member, line in self._archive_lines(self._ledgers()):
            amounts = line["VL_SALDO_INICIAL"], line["VL_SALDO_FINAL"], line["VALOR"]
            violations = {
                "field_count": line.surplus,
                "no_insurer": not strip_to_none(line["REG_ANS"]),
                "no_account": not strip_to_none(line["CD_CONTA_CONTABIL"]),
                "bad_quarter": not re.fullmatch(
                    r"\d{4}-(01|04|07|10)-01", line["DATA"] or ""
                ),
                "bad_amount": is_unreadable(*amounts),
            }
            if reason := next(filter(violations.get, violations), None):
                yield url, member, line.number, reason, line.text

    def stream_archive_ingest(self):
        for url in self._ledgers():
            lines = [line for *_, line in self._archive_lines([url])]
            loaded_amounts = [
                amount(line.closing) or 0
                for line in lines
                if line.surplus == 0
                and not is_unreadable(line.closing, line["VL_SALDO_INICIAL"])
            ]
            status = (
                "unreadable"
                if read_archive_members(self._files[url]) is None
                else "loaded"
            )
            yield url, status, len(loaded_amounts), len(lines) - len(
                loaded_amounts
            ), sum(loaded_amounts, Decimal("0.00"))

    def history_sheets_align(self):
        for url, line in self._text_lines("planilha_*.csv", "utf-8"):
            cells = list(zip(line.headings, line.fields))
            first_values = dict(reversed(cells))
            labels = (
                first_values.get(column) or None
                for column in "DATA_REF Visao Modalidade Porte Fonte".split()
            )
            counts = (
                value
                for column, value in cells
                if column.lower().replace(" ", "_") == "beneficiarios_ativos"
            )
            yield url, line.number, *labels, next(filter(None, counts), None)

    def dental_insurers(self):
        return {
            (strip_to_none(line["REGISTRO_ANS"]),)
            for _, line in self._text_lines("cadastral_*.csv", "latin-1")
            if line["MODALIDADE"] in DENTAL_MODALITIES
            and strip_to_none(line["REGISTRO_ANS"])
        }

    def year_end_archive_check(self):
        for url in self._named("4T[0-9][0-9][0-9][0-9]*.zip"):
            lines = [
                line for *_, line in self._archive_lines([url], "latin-1", members=1)
            ]
            extra_field_lines = [line.number for line in lines if line.surplus > 0]
            is_corrupt = read_archive_members(self._files[url]) is None
            is_missing_csv = not is_corrupt and not read_csv_members(self._files[url])
            errors = (
                is_corrupt,
                is_missing_csv,
                len(extra_field_lines),
                min(extra_field_lines, default=None),
            )
            yield get_file_name(url)[2:6], url, len(lines), *errors, any(errors)

    def _whole_years(self):
        archive_checks = list(self.year_end_archive_check())
        for year in {row[0] for row in archive_checks} - {
            row[0] for row in archive_checks if row[-1]
        }:
            urls = [row[1] for row in archive_checks if row[0] == year]
            yield year, [
                line for *_, line in self._archive_lines(urls, "latin-1", members=1)
            ]

    @staticmethod
    def _on(lines, accounts):
        return [
            line
            for line in lines
            if strip_to_none(line["CD_CONTA_CONTABIL"]) in accounts
        ]

    def _sum(self, lines, accounts):
        return sum(
            (amount(line.closing) or 0 for line in self._on(lines, accounts)),
            Decimal("0.00"),
        )

    def dental_audit(self):
        for year, lines in self._whole_years():
            for (insurer,) in self.dental_insurers():
                insurer_lines = [
                    line for line in lines if strip_to_none(line["REG_ANS"]) == insurer
                ]
                if self._on(insurer_lines, DENTAL_REVENUE_ACCOUNTS):
                    expenses = abs(self._sum(insurer_lines, DENTAL_EXPENSE_ACCOUNTS))
                    yield year, insurer, self._sum(
                        insurer_lines, DENTAL_REVENUE_ACCOUNTS
                    ), expenses

    def dental_yearly(self):
        dental_insurers = self.dental_insurers()
        for year, lines in self._whole_years():
            dental_lines = [
                line
                for line in lines
                if (strip_to_none(line["REG_ANS"]),) in dental_insurers
            ]
            totals = self._sum(dental_lines, DENTAL_REVENUE_ACCOUNTS), self._sum(
                dental_lines, DENTAL_EXPENSE_ACCOUNTS
            )
            yield year, *(float(round(total / 10**9, 3)) for total in totals), *totals

    def medical_yearly(self):
        for year, lines in self._whole_years():
            revenue = self._sum(lines, MEDICAL_REVENUE_ACCOUNTS)
            expenses = abs(self._sum(lines, MEDICAL_EXPENSE_ACCOUNTS))
            loss_ratio = (
                float(round(100 * expenses / revenue, 1)) if revenue > 0 else 0.0
            )
            totals_in_billions = (
                float(round(total / 10**9, 2)) for total in (revenue, expenses)
            )
            yield year, *totals_in_billions, loss_ratio, revenue, expenses

    def _balances(self):
        balances_by_year = {}
        for year, lines in self._whole_years():
            balances_by_year[year] = defaultdict(lambda: Decimal("0.00"))
            for line in lines:
                if all(
                    key := (
                        strip_to_none(line["REG_ANS"]),
                        strip_to_none(line["CD_CONTA_CONTABIL"]),
                    )
                ):
                    balances_by_year[year][key] += amount(line.closing) or 0
        return balances_by_year

    def republished_balance_changes(self):
        original = self._balances()
        republished = ExpectedResults(self._folder, "republished_files")._balances()
        for year in original.keys() & republished.keys():
            for key in original[year].keys() | republished[year].keys():
                before = original[year].get(key)
                after = republished[year].get(key)
                change_type = (
                    "added"
                    if before is None
                    else "removed" if after is None else "changed"
                )
                if before != after:
                    yield year, *key, change_type, before, after, Decimal("0.00") + (
                        after or 0
                    ) - (before or 0)
