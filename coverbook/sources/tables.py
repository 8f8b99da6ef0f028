"""Schemas and readers for landing tables, each a Parquet file or folder in the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverbook.filesystem import Folder
from coverbook.sources.delimited import read_sheet

# Landing tables written by this library have one "delivery=<n>" partition per load.
DELIVERY_COLUMN = "delivery"

REGISTRY_COLUMNS = (
    "registro_operadora",
    "cnpj",
    "razao_social",
    "nome_fantasia",
    "modalidade",
    "uf",
    "endereco_eletronico",
)
MEMBER_COLUMNS = (
    "registro_operadora",
    "cd_plano",
    "tp_contratacao",
    "tp_sexo",
    "dt_nascimento",
    "dt_contratacao",
    "cd_municipio",
    "sg_uf",
)

_LEDGER_SCHEMA = """
    row_id bigint, data_trimestre string, reg_ans string, cd_conta_contabil string,
    descricao string, vl_saldo_inicial string, vl_saldo_final string,
    source_file string, received_at timestamp_ntz"""

# Files referenced in storage have a path and size instead of inline bytes.
_FILES_SCHEMA = "url string, received_at timestamp_ntz, file_bytes binary, path string, size_bytes bigint"

SCHEMAS = {
    "registry_raw": ", ".join(f"{name} string" for name in REGISTRY_COLUMNS),
    "registry_snapshots": """
        snapshot_date date, registro_operadora string, nome_fantasia string, modalidade string""",
    "enrolment_raw": ", ".join(f"{name} string" for name in MEMBER_COLUMNS)
    + ", source_file string, received_at timestamp_ntz",
    "monthly_lives": """
        row_id bigint, ref_month date, reg_ans string, total_vidas bigint,
        received_at timestamp_ntz""",
    "ledger_raw": _LEDGER_SCHEMA,
    "ledger_corrections": _LEDGER_SCHEMA,
    "source_files": _FILES_SCHEMA,
    "republished_files": _FILES_SCHEMA,
    "listing_pages": "page_id bigint, url string, html string, received_at timestamp_ntz",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a landing table with its declared schema."""
    return (
        spark.read.schema(SCHEMAS[name])
        .parquet(f"{data_dir}/{name}.parquet")
        .drop(DELIVERY_COLUMN)
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple landing tables in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a landing table as a streaming file source."""
    reader = spark.readStream.schema(SCHEMAS[name])
    entries = Folder(spark, data_dir).names(f"{name}.parquet")
    if any(entry.startswith(f"{DELIVERY_COLUMN}=") for entry in entries):
        reader = reader.option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source rejects a path to a single file, but accepts a glob that matches one.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def read_optional_history(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame | None:
    """Read a Parquet or CSV history table without a fixed schema, or return None if it is missing.

    ``row_id`` increases with row position, because later rows override earlier ones.
    """
    folder = Folder(spark, data_dir)
    if folder.has(f"{name}.parquet"):
        history_df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    elif folder.has(f"{name}.csv"):
        history_df = read_sheet(spark, f"{data_dir}/{name}.csv")
    else:
        return None
    if "row_id" in history_df.columns:
        return history_df
    return history_df.withColumn("row_id", F.monotonically_increasing_id())


def fingerprint_tables(spark: SparkSession, data_dir: str, *names: str) -> int:
    """Hash the tables' file paths, sizes and modification times without reading file contents."""
    folder = Folder(spark, data_dir)
    entries = [
        f"{name}.{extension}" for name in names for extension in ("parquet", "csv")
    ]
    paths = [f"{data_dir}/{entry}" for entry in entries if folder.has(entry)]
    files_df = spark.read.load(paths, format="binaryFile", recursiveFileLookup=True)
    return files_df.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()[0]
