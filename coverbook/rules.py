"""Labels, account lists and thresholds that define the market reports."""

from __future__ import annotations

from dataclasses import dataclass

# Market segments ("visao") and the insurer modalities ("modalidade") in each.
MEDICAL = "Médico-Hospitalar"
DENTAL = "Exclusivamente Odontológico"
OTHER_SEGMENT = "Outros"
MEDICAL_MODALITIES = (
    "Autogestão",
    "Cooperativa Médica",
    "Filantropia",
    "Medicina de Grupo",
    "Seguradora Especializada em Saúde",
)
DENTAL_MODALITIES = ("Cooperativa Odontológica", "Odontologia de Grupo")
MARKET_MODALITIES = MEDICAL_MODALITIES + DENTAL_MODALITIES

# Benefit administrators resell plans and carry no risk, so they are not active insurers.
BENEFIT_ADMINISTRATOR = "Administradora de Benefícios"

# Maps segment names in the manually maintained history sheets to current report labels.
SEGMENT_ALIASES = {
    "ASSISTÊNCIA MÉDICA": MEDICAL,
    "ASSISTENCIA MEDICA": MEDICAL,
    "EXCLUSIVAMENTE ODONTOLÓGICA": DENTAL,
    "EXCLUSIVAMENTE ODONTOLOGICA": DENTAL,
}

# Size bands ("porte"), and the label for an unknown band or plan type.
SMALL = "Pequeno"
MEDIUM = "Médio"
LARGE = "Grande"
NO_INFORMATION = "Sem Informação"

# Whether an audited ledger row belongs to an insurer in the active registry.
ACTIVE = "ATIVA"
INACTIVE = "INATIVA"

# Plan contract types: employer-sponsored, individual, or through an association.
CONTRACT_TYPES = ("Empresarial", "Individual", "Adesão")

# Premiums are priced in ten age bands: 0-18, five-year bands in between, and 59+.
ADULT_MIN_AGE = 19
AGE_BAND_YEARS = 5
OLDER_MIN_AGE = 59
MAX_PLAUSIBLE_AGE = 110


@dataclass(frozen=True)
class Layout:
    """The publisher's folder names and file name patterns, where ``*`` is a wildcard."""

    enrolment_folder: str = "beneficiarios"
    ledger_folder: str = "contabeis"
    enrolment_files: str = "sib_ativo_*.zip"
    ledger_files: str = "*.zip"
    registry_files: str = "cadop_*.csv"
    second_registry_files: str = "cadastral_*.csv"
    sheet_files: str = "planilha_*.csv"


@dataclass(frozen=True)
class SizeBounds:
    """Minimum number of covered lives for medium and large insurers."""

    medium_from: int = 20_000
    large_from: int = 100_000

    def __post_init__(self) -> None:
        if self.medium_from > self.large_from:
            raise ValueError(
                f"the medium band cannot start above the large one: {self}"
            )


@dataclass(frozen=True)
class Accounts:
    """Account codes that a report sums as revenue and expense.

    The ledger has a row for every level of the chart of accounts, so codes are always matched
    exactly: prefix matching would double-count amounts across levels.
    """

    revenue: tuple[str, ...]
    expense: tuple[str, ...]

    @property
    def codes(self) -> tuple[str, ...]:
        return (*self.revenue, *self.expense)


LAYOUT = Layout()
SIZE_BOUNDS = SizeBounds()

# Premium revenue and claims accounts for the quarterly reports.
QUARTERLY_ACCOUNTS = Accounts(
    revenue=("311", "312", "313", "32"), expense=("411", "412")
)

# Product lines for the year-end reports: codes end in 1 for medical and 2 for dental cover.
MEDICAL_ACCOUNTS = Accounts(
    revenue=("31111", "31171", "31191"),
    expense=("41111", "41121", "41131", "41141", "41151", "41161", "41171", "41181"),
)
DENTAL_ACCOUNTS = Accounts(
    revenue=("31112", "31172", "31192"),
    expense=(
        "41112",
        "41122",
        "41132",
        "41142",
        "41152",
        "41162",
        "41172",
        "41182",
        "41192",
    ),
)

# The ninth medical expense account, which is excluded from the published medical series.
OMITTED_MEDICAL_EXPENSE = ("41191",)

# Selling and administrative expenses.
OPERATING_COST_ACCOUNTS = ("43", "46")

# Leading digits of the revenue and expense accounts, whose balances reset to zero each year.
YEARLY_ACCOUNT_CLASSES = ("3", "4")
