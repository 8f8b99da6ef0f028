"""Tests for atomic, idempotent writes of tables and published reports."""

import json
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from coverbook.concurrency import run_concurrently
from coverbook.sinks import formats
from coverbook.sinks.workspace import Workspace
from tests.support import (
    read_csv_report,
    read_json_report,
    list_report_files,
    rows,
    stopped_at,
)


@pytest.fixture
def out(spark, out_dir):
    return Workspace(spark, out_dir)


@pytest.fixture
def frame(spark):
    return lambda *records: spark.createDataFrame(records, "year string, value int")


def test_table_can_be_overwritten_from_its_own_data(out, frame):
    table = out.table("t")
    original_df = table.replace(frame(("2024", 1)))
    assert rows(table.replace(original_df.withColumn("value", F.col("value") + 1))) == [
        ("2024", 2)
    ]
    assert rows(original_df) == [("2024", 1)]


def test_reading_missing_table_raises_unless_schema_is_given(out):
    with pytest.raises(FileNotFoundError):
        out.table("t").read()
    assert rows(out.table("t").read(or_empty="year string").select("year")) == []


def test_failed_writes_leave_last_version_readable(out, frame):
    table = out.table("t")
    table.replace(frame(("2024", 1)))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.replace(frame(("2024", 0)).select(F.lit(1) / F.col("value")))
    with stopped_at("tables/t"):
        table.replace(frame(("2024", 2)))
    assert rows(table.read()) == [("2024", 1)]
    assert rows(table.replace(frame(("2024", 3)))) == [("2024", 3)]


def test_partitions_preserve_string_values_and_are_replaced_selectively(out, frame):
    table = out.table("t", partition_by="year")
    table.replace(frame(("007", 1), ("a=b/c", 2), ("2025", 3)))
    table.replace_partitions(frame(("2025", 4), ("007", 9)), ["2025", "a=b/c"])
    assert rows(table.read()) == [("007", 1), ("2025", 4)]


def test_merge_rewrites_only_affected_partitions(out, frame):
    table = out.table("t", partition_by="year")
    table.merge(frame(("2024", 1), ("2025", 2)), lambda old, new: old.union(new))
    unchanged_files = {
        path for path in table.read().inputFiles() if "year=2024" in path
    }
    table.merge(frame(("2025", 3)), lambda old, new: old.union(new))
    assert rows(table.read()) == [("2024", 1), ("2025", 2), ("2025", 3)]
    assert unchanged_files and unchanged_files < set(table.read().inputFiles())


def test_append_with_same_tag_is_idempotent(out, frame):
    for tag in ("batch 1", "batch 1", "batch 2"):
        out.tagged(tag).table("t").append(frame((tag, 1)))
    assert rows(out.table("t").read()) == [("batch 1", 1), ("batch 2", 1)]


@pytest.mark.parametrize("partition_by", [None, "year"])
def test_appends_are_compacted_and_empty_appends_add_no_version(
    out, frame, monkeypatch, partition_by
):
    monkeypatch.setattr("coverbook.sinks.table._APPENDS_PER_COMPACTION", 3)
    table = out.table("t", partition_by)
    for value in range(10):
        table.append(frame((f"202{value % 2}", value)))
        table.append(frame())
    assert sorted(row.value for row in table.read().collect()) == list(range(10))
    active_versions = {
        re.search(r"version=\d+", path)[0] for path in table.read().inputFiles()
    }
    assert active_versions == {"version=9", "version=10"}


def test_csv_preserves_values_and_sorts_nulls_last(spark, out, out_dir):
    records = [(None, Decimal(1)), ('a;"b"', None), (" é ", Decimal("23200000000.50"))]
    report = spark.createDataFrame(records, "name string, money decimal(20,2)")
    out.publish("r", formats.write_csv, report, order_by=["name"])
    assert read_csv_report(spark, out_dir, "r") == [
        ["name", "money"],
        [" é ", "23200000000.50"],
        ['a;"b"', ""],
        ["", "1.00"],
    ]


@pytest.mark.parametrize("size", [0, 1, 500])
def test_json_array_is_written_as_single_sorted_document(
    spark, out, out_dir, frame, size
):
    records = [(f'é\n"{number:03d}', None) for number in range(size)]
    out.publish(
        "r", formats.write_json_array, frame(*reversed(records)), order_by=["year"]
    )
    expected = [{"year": year, "value": None} for year, _ in records]
    assert read_json_report(spark, out_dir, "r") == expected


def test_yearly_json_is_indented_and_unescaped(spark, out, out_dir, frame):
    yearly_df = frame(("2025", 2), ("2024", None)).withColumnRenamed("year", "ano")
    out.publish("r", formats.write_yearly_json, yearly_df, under="série")
    text = list_report_files(spark, out_dir, "r")[0].read_text("utf-8")
    assert '\n  "série"' in text
    expected = [{"ano": "2024", "value": None}, {"ano": "2025", "value": 2}]
    assert json.loads(text) == {"série": expected}


def test_concurrent_steps_all_finish_before_error_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, list, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
