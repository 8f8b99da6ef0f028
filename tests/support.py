"""Test helpers for building small input datasets and comparing results."""

import csv
import inspect
import io
import json
import math
import uuid
import zipfile
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from coverbook import crosscheck
from coverbook.sinks.versions import VersionStore
from coverbook.sinks.workspace import Workspace
from coverbook.sources.tables import SCHEMAS

BASE_URL = "https://site.example"
SAMPLE_MONTH = "2026-03"
RECEIVED_AT = datetime(2026, 4, 1, 12)
LEDGER_HEADER = "DATA;REG_ANS;CD_CONTA_CONTABIL;VL_SALDO_INICIAL;VL_SALDO_FINAL"

_HISTORY_KEY_SCHEMA = (
    "row_id bigint, data_ref string, visao string, modalidade string, porte string"
)
TABLE_SCHEMAS = SCHEMAS | {
    "history_accumulated": f"{_HISTORY_KEY_SCHEMA}, beneficiarios_ativos bigint",
    "history_base": f"""{_HISTORY_KEY_SCHEMA}, beneficiarios_ativos string, beneficiarios_ativos_2 double,
        observacao string""",
}
_ARROW_TYPES = {"bigint": "int64", "date": "date32", "timestamp_ntz": "timestamp[us]"}
_row_ids = count(1)


def write_tables(data_dir, **tables):
    """Append one Parquet file to each named table in ``data_dir``. Rows are dictionaries."""
    for name, records in tables.items():
        fields = (field.split() for field in TABLE_SCHEMAS[name].split(","))
        schema = pa.schema(
            [(column, _ARROW_TYPES.get(dtype, dtype)) for column, dtype in fields]
        )
        table_dir = Path(data_dir, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.Table.from_pylist(records, schema),
            table_dir / f"{uuid.uuid4().hex}.parquet",
        )
    return str(data_dir)


def read_records(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def ledger_row(
    insurer, account, closing, quarter="2026-01-01", opening=None, **overrides
):
    return {
        "row_id": next(_row_ids),
        "data_trimestre": quarter,
        "reg_ans": insurer,
        "cd_conta_contabil": account,
        "vl_saldo_inicial": opening,
        "vl_saldo_final": None if closing is None else str(closing),
        "source_file": "ledger.csv",
        "received_at": RECEIVED_AT,
    } | overrides


def registry_row(insurer, modality="Medicina de Grupo", **overrides):
    return {"registro_operadora": insurer, "modalidade": modality} | overrides


def member_rows(insurer, num_rows, **overrides):
    member = {
        "registro_operadora": insurer,
        "source_file": "members.csv",
        "received_at": RECEIVED_AT,
    }
    return [member | overrides] * num_rows


def make_zip(members, compression=zipfile.ZIP_DEFLATED):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, text in members.items():
            archive.writestr(name, text.encode("cp1252"))
    return buffer.getvalue()


def download_row(path, content):
    return {
        "url": f"{BASE_URL}/{path}",
        "received_at": RECEIVED_AT,
        "file_bytes": content,
    }


def page_row(path, *links, html=None):
    return {
        "page_id": next(_row_ids),
        "url": f"{BASE_URL}/{path}/",
        "html": "".join(f'<a href="{link}">x</a>' for link in links) or html,
        "received_at": RECEIVED_AT,
    }


def run_job(job, spark, *dirs):
    """Run a job, passing ``SAMPLE_MONTH`` if it accepts a ``month`` parameter."""
    accepts_month = "month" in inspect.signature(job).parameters
    return job(spark, *dirs, **({"month": SAMPLE_MONTH} if accepts_month else {}))


def _row_sort_key(row):
    return [repr(value) for value in row if not isinstance(value, float)]


def rows(df):
    """Collect a DataFrame as tuples, sorted by their non-float values."""
    return sorted(map(tuple, df.collect()), key=_row_sort_key)


def _values_equal(left, right):
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows(result, expected):
    """Assert that rows match in any order: floats within a tolerance, other values exactly."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    actual = sorted(
        (tuple(row.values()) for row in table.to_pylist()), key=_row_sort_key
    )
    expected = sorted(map(tuple, expected), key=_row_sort_key)
    if len(actual) != len(expected):
        got, want = (
            Counter(str(_row_sort_key(row)) for row in records)
            for records in (actual, expected)
        )
        pytest.fail(f"extra: {list(got - want)[:5]}, missing: {list(want - got)[:5]}")
    for got, want in zip(actual, expected):
        assert len(got) == len(want) and all(map(_values_equal, got, want)), (got, want)


def run_sql(data_dir, query, tables=TABLE_SCHEMAS):
    """Run a DuckDB query on the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in tables:
            connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        result = connection.sql(query)
        return result.columns, result.fetchall()


def select(data_dir, query):
    """Query the cleaned tables shared by the cross-check SQL statements."""
    return run_sql(data_dir, crosscheck.with_cleaned_tables(query))[1]


def list_report_files(spark, out_dir, name):
    report_dir = Path(Workspace(spark, out_dir).report_path(name))
    return sorted([*report_dir.rglob("part-*"), *report_dir.glob("report.json")])


def read_json_report(spark, out_dir, name):
    (report_file,) = list_report_files(spark, out_dir, name)
    return json.loads(report_file.read_text("utf-8"))


def read_csv_report(spark, out_dir, name):
    """Return a report's header followed by its rows in order. All part files must share the header."""
    texts = (
        part.read_text("utf-8") for part in list_report_files(spark, out_dir, name)
    )
    parts = [list(csv.reader(io.StringIO(text), delimiter=";")) for text in texts]
    (header,) = {tuple(part[0]) for part in parts}
    return [list(header), *(row for part in parts for row in part[1:])]


def get_query_plan(df):
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


@contextmanager
def session_settings(spark, settings):
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@contextmanager
def stopped_at(output, committed=False):
    """Inject and expect a failure just before or after a job commits an output such as ``tables/t``."""
    original_commit = VersionStore.commit

    def commit_with_failure(version_store, *args, **kwargs):
        is_target = version_store.root.endswith(output)
        if committed or not is_target:
            original_commit(version_store, *args, **kwargs)
        if is_target:
            raise OSError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the"
    ):
        patch.setattr(VersionStore, "commit", commit_with_failure)
        yield
