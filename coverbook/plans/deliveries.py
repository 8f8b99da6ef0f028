"""File selection, parsing and validation for the regulator's source datasets."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverbook import rules
from coverbook.errors import NoInputFilesError
from coverbook.functions.amounts import MONEY, is_amount_or_blank, parse_amount
from coverbook.functions.delimited import (
    SEPARATOR,
    parse_normalized_headers,
    parse_raw_headers,
)
from coverbook.functions.periods import is_quarter_start
from coverbook.functions.text import clean_text, file_name
from coverbook.rules import LAYOUT, Layout
from coverbook.sources.delimited import LATIN_1, UTF_8, WINDOWS_1252
from coverbook.sources.downloads import (
    filter_files_by_name,
    list_members,
    read_archives,
    read_lines,
    identity_mapping,
)
from coverbook.sources.tables import MEMBER_COLUMNS, REGISTRY_COLUMNS

# Source headers of the ledger's amount columns. Some layouts call the closing balance VALOR.
OPENING_HEADING = "VL_SALDO_INICIAL"
CLOSING_HEADINGS = ("VL_SALDO_FINAL", "VALOR")

# String columns to read from each file type, mapped to their source headers.
_REGISTRY_COLUMNS = identity_mapping(
    "registro_operadora", "nome_fantasia", "modalidade"
)
_SECOND_REGISTRY_COLUMNS = identity_mapping("registro_ans", "modalidade")
_MEMBER_COLUMNS = identity_mapping(*MEMBER_COLUMNS)
_LEDGER_COLUMNS = {
    "data_trimestre": ["DATA"],
    **identity_mapping("reg_ans", "cd_conta_contabil", "descricao"),
    **identity_mapping("vl_saldo_inicial", "vl_saldo_final", "valor"),
    "closing_text": CLOSING_HEADINGS,
}
_LANDED_LEDGER_COLUMNS = {
    "data_trimestre": ["DATA"],
    **identity_mapping("reg_ans", "cd_conta_contabil", "descricao", "vl_saldo_inicial"),
    "vl_saldo_final": CLOSING_HEADINGS,
}

# Source file encoding and column mapping for each landing table.
LANDED_FORMATS = {
    "registry_raw": (UTF_8, identity_mapping(*REGISTRY_COLUMNS)),
    "enrolment_raw": (WINDOWS_1252, _MEMBER_COLUMNS),
    "ledger_raw": (WINDOWS_1252, _LANDED_LEDGER_COLUMNS),
    "ledger_corrections": (WINDOWS_1252, _LANDED_LEDGER_COLUMNS),
}


def is_line() -> Column:
    """Check whether a row is a data line rather than the archive's single metadata row."""
    return F.col("line_no").isNotNull()


def _label_from_url(pattern: str) -> Column:
    return F.coalesce(
        F.nullif(F.regexp_extract("url", pattern, 1), F.lit("")), F.lit("other")
    )


def filter_zip_archives(files: DataFrame) -> DataFrame:
    """Return the ZIP archives of all datasets, matching the extension case-insensitively."""
    return files.where(F.col("url").rlike(r"(?i)\.zip\z"))


def build_archive_inventory(files: DataFrame) -> DataFrame:
    """Return metadata for every member of every ZIP archive."""
    return list_members(filter_zip_archives(files), WINDOWS_1252).drop("header")


def registry_files(files: DataFrame, pattern: str) -> DataFrame:
    """Return the registry files matching ``pattern``.

    Raises :class:`NoInputFilesError` if there are none, since reports would be empty.
    """
    matched_files = filter_files_by_name(files, pattern)
    if matched_files.isEmpty():
        raise NoInputFilesError(f"no registry file {pattern} has been downloaded")
    return matched_files


def registry_entries(files: DataFrame, layout: Layout = LAYOUT) -> DataFrame:
    """Read the well-formed registry lines, using the landing table's column names."""
    lines = read_lines(
        registry_files(files, layout.registry_files), UTF_8, _REGISTRY_COLUMNS
    )
    return lines.where(F.is_valid_utf8("line") & (F.col("surplus") == 0)).select(
        *_REGISTRY_COLUMNS
    )


def dental_insurers(files: DataFrame, layout: Layout = LAYOUT) -> DataFrame:
    """Return distinct insurer keys with a dental modality on any line of the second registry."""
    registries = registry_files(files, layout.second_registry_files)
    entries = read_lines(registries, LATIN_1, _SECOND_REGISTRY_COLUMNS)
    dental_entries = entries.where(F.col("modalidade").isin(*rules.DENTAL_MODALITIES))
    return (
        dental_entries.select(clean_text("registro_ans").alias("reg_ans"))
        .dropna()
        .distinct()
    )


def enrolment_archives(files: DataFrame, layout: Layout = LAYOUT) -> DataFrame:
    """Return the enrolment archives for active members."""
    return filter_files_by_name(files, layout.enrolment_files)


def read_member_lines(archives: DataFrame, layout: Layout = LAYOUT) -> DataFrame:
    """Read all enrolment lines, adding the field count status ``shape`` and the archive ``state``.

    Lines with missing or extra fields are kept. An archive that is corrupt or has no CSV member
    produces a single row with ``rejected`` set.
    """
    lines = read_archives(archives, WINDOWS_1252, _MEMBER_COLUMNS)
    shape = (
        F.when(F.col("surplus") < 0, "short")
        .when(F.col("surplus") > 0, "long")
        .otherwise("ok")
    )
    error = F.coalesce("error", F.when(F.col("lacks_csv"), "no CSV member"))
    prefix = re.escape(layout.enrolment_files.partition("*")[0])
    return lines.where(is_line() | error.isNotNull()).select(
        "url",
        "member_name",
        "line_no",
        *MEMBER_COLUMNS,
        shape.alias("shape"),
        _label_from_url(rf"{prefix}([A-Z]{{2}})[^/A-Z]*\z").alias("state"),
        F.when(~is_line(), F.struct("url", error.alias("error"))).alias("rejected"),
    )


def count_lives_in_archives(archives: DataFrame) -> DataFrame:
    """Count enrolment lines per ``reg_ans``, plus a ``url``/``error`` row per corrupt archive."""
    lines = read_archives(
        archives, WINDOWS_1252, identity_mapping("registro_operadora")
    )
    has_error = F.col("error").isNotNull()
    return (
        lines.where(is_line() | has_error)
        .groupBy(
            clean_text("registro_operadora").alias("reg_ans"),
            F.when(has_error, F.col("url")).alias("url"),
            "error",
        )
        .agg(F.count("*").alias("total_vidas"))
    )


def ledger_archives(files: DataFrame, layout: Layout = LAYOUT) -> DataFrame:
    """Return the ledger archives for all years."""
    folder_files = files.where(F.col("url").contains(f"/{layout.ledger_folder}/"))
    return filter_files_by_name(folder_files, layout.ledger_files)


def ledger_lines(archives: DataFrame) -> DataFrame:
    """Read ledger archives of any layout as strings, using the landing table's column names.

    ``closing_text`` holds the closing balance, regardless of which header the layout uses.
    """
    return read_archives(archives, WINDOWS_1252, _LEDGER_COLUMNS)


def read_closing_lines(archives: DataFrame) -> DataFrame:
    """Read the keys and ``closing_text`` of each archive's first CSV member, as Latin-1."""
    columns = {
        **identity_mapping("reg_ans", "cd_conta_contabil"),
        "closing_text": CLOSING_HEADINGS,
    }
    return read_archives(archives, LATIN_1, columns, first_member_only=True)


def typed_balance_columns(layout: Layout = LAYOUT) -> list[Column]:
    """Return the ledger's lineage and typed value columns; unparseable amounts become null."""
    return [
        F.col("url"),
        F.col("member_name"),
        F.col("line_no"),
        F.col("data_trimestre"),
        clean_text("reg_ans").alias("reg_ans"),
        clean_text("cd_conta_contabil").alias("cd_conta_contabil"),
        F.col("descricao"),
        parse_amount("vl_saldo_inicial").cast(MONEY).alias("saldo_inicial"),
        parse_amount("closing_text").cast(MONEY).alias("saldo_final"),
        _label_from_url(f"/{re.escape(layout.ledger_folder)}/([0-9]{{4}})/").alias(
            "ano"
        ),
    ]


def is_landable(table: str) -> Column:
    """Check whether a line should be loaded into the given landing table.

    An enrolment line counts as a covered life regardless of its field count, whereas a registry or
    ledger line with the wrong field count cannot be trusted.
    """
    if table == "enrolment_raw":
        return is_line()
    return is_line() & (F.col("surplus") == 0) & F.is_valid_utf8("line")


def validate_ledger_lines(lines: DataFrame) -> DataFrame:
    """Return one row per ``rejected`` ledger line, plus an accepted line count per archive."""
    amounts_are_valid = (
        is_amount_or_blank("vl_saldo_inicial")
        & is_amount_or_blank("vl_saldo_final")
        & is_amount_or_blank("valor")
    )
    reason = (
        F.when(F.col("surplus") != 0, "field_count")
        .when(clean_text("reg_ans").isNull(), "no_insurer")
        .when(clean_text("cd_conta_contabil").isNull(), "no_account")
        .when(~is_quarter_start("data_trimestre").eqNullSafe(True), "bad_quarter")
        .when(~amounts_are_valid, "bad_amount")
    )
    details = F.struct(
        "member_name", "line_no", "reason", F.col("line").alias("raw_line")
    )
    rejected = F.when(is_line() & F.col("reason").isNotNull(), details)
    return (
        lines.withColumn("reason", reason)
        .groupBy("url", "error", rejected.alias("rejected"))
        .agg(F.count("line_no").alias("lines"))
    )


def summarize_validation_by_archive(validation_results: DataFrame) -> DataFrame:
    """Count accepted and rejected lines per archive; ``error`` is set for unreadable archives."""
    return validation_results.groupBy("url", "error").agg(
        (F.sum("lines") - F.count("rejected")).alias("lines_accepted"),
        F.count("rejected").alias("lines_rejected"),
    )


def profile_ledger_layouts(archives: DataFrame) -> DataFrame:
    """Count archive members and lines by normalized header and the quarter in the file name."""
    members = list_members(archives, WINDOWS_1252).where(F.col("header").isNotNull())
    with_headers = members.withColumn("headings", parse_normalized_headers("header"))
    amount_column = F.coalesce(
        *(F.when(F.array_contains("headings", name), name) for name in CLOSING_HEADINGS)
    )
    return with_headers.groupBy(
        F.substring(file_name("url"), 1, 6).alias("file_period"),
        F.array_join("headings", SEPARATOR).alias("layout"),
    ).agg(
        F.max(amount_column).alias("amount_column"),
        F.bool_or(F.array_contains("headings", OPENING_HEADING)).alias("has_opening"),
        F.count("*").alias("members"),
        F.sum("data_lines").alias("data_lines"),
        F.count_if(F.col("headings") != parse_raw_headers("header")).alias(
            "repaired_members"
        ),
    )
