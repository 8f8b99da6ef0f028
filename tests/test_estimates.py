"""Tests that compare sketch-based and sampled estimates with exact results."""

import math
from bisect import bisect_left, bisect_right
from decimal import Decimal

import pytest

from coverbook.jobs import estimates
from tests.support import (
    ledger_row,
    member_rows,
    read_csv_report,
    registry_row,
    rows,
    select,
    session_settings,
    write_tables,
)


@pytest.fixture(scope="module", params=["large_sample_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_quantiles(row, movements):
    row_count = len(movements)
    assert row.row_count == row_count
    assert (row.min_movement, row.max_movement) == (movements[0], movements[-1])
    for value, quantile in [(row.p05, 0.05), (row.p50, 0.5), (row.p95, 0.95)]:
        min_rank = bisect_left(movements, value) + 1
        max_rank = bisect_right(movements, value)
        assert min_rank <= max_rank
        assert (
            min_rank - (0.01 * row_count + 1)
            <= quantile * row_count
            <= max_rank + (0.01 * row_count + 1)
        )


def test_quantiles_are_input_values_within_rank_tolerance(spark, folder):
    query = """
        SELECT data_trimestre, cd_conta_contabil, list(saldo_trimestre ORDER BY saldo_trimestre)
        FROM usable WHERE cd_conta_contabil IS NOT NULL GROUP BY ALL"""
    movements_by_key = {
        (quarter, account): values for quarter, account, values in select(folder, query)
    }
    approx_rows = estimates.approx_movement_quantiles(spark, folder).collect()
    assert len(approx_rows) == len(movements_by_key)
    for row in approx_rows:
        assert_quantiles(row, movements_by_key[row[:2]])


def test_quantiles_preserve_decimal_precision_for_large_amounts(spark, data_dir):
    movements = [Decimal("999999999000000.01") + offset for offset in range(30_000)]
    write_tables(
        data_dir, ledger_raw=[ledger_row("1", "311", value) for value in movements]
    )
    assert_quantiles(
        estimates.approx_movement_quantiles(spark, data_dir).first(), movements
    )


def test_distinct_counts_roll_up_from_town_to_country(spark, folder):
    query = """
        SELECT sg_uf, cd_municipio, count(*), count(DISTINCT cd_plano), count(DISTINCT reg_ans)
        FROM members WHERE sg_uf || cd_municipio IS NOT NULL
        GROUP BY ROLLUP (sg_uf, cd_municipio)"""
    exact_counts = {row[:2]: row[2:] for row in select(folder, query)}
    approx_rows = estimates.approx_distinct_plans(spark, folder).collect()
    assert len(approx_rows) == len(exact_counts)
    for level, state, town, lives, *distinct_counts in approx_rows:
        assert level == ("town" if town else "state" if state else "country")
        assert lives == exact_counts[state, town][0]
        assert distinct_counts == pytest.approx(
            exact_counts[state, town][1:], rel=0.1, abs=2
        )


def assert_dominant_insurers(result_df, exact_counts):
    """Check heavy hitters against ``exact_counts``, a map of (file, insurer) to (lives, file total)."""
    rows_by_key = {(row.source_file, row.reg_ans): row for row in result_df.collect()}
    assert {
        key for key, (lives, total) in exact_counts.items() if lives >= 0.02 * total
    } <= set(rows_by_key)
    for key, row in rows_by_key.items():
        lives, total = exact_counts[key]
        assert row.file_lives == total and lives >= 0.01 * total
        assert abs(row.estimated_lives - lives) <= 0.005 * total


def test_dominant_insurers(spark, folder):
    query = """
        SELECT source_file, reg_ans, count(*), sum(count(*)) OVER (PARTITION BY source_file)
        FROM members WHERE reg_ans IS NOT NULL GROUP BY source_file, reg_ans"""
    exact_counts = {row[:2]: row[2:] for row in select(folder, query)}
    assert_dominant_insurers(
        estimates.approx_dominant_insurers(spark, folder), exact_counts
    )


def test_dominant_insurers_when_cardinality_exceeds_sketch_capacity(spark, data_dir):
    lives_by_insurer = {"large": 1010, "modest": 490} | {
        str(number): 1 for number in range(48_500)
    }
    write_tables(
        data_dir,
        enrolment_raw=[
            row for item in lives_by_insurer.items() for row in member_rows(*item)
        ],
    )
    exact_counts = {
        ("members.csv", insurer): (count, 50_000)
        for insurer, count in lives_by_insurer.items()
    }
    assert_dominant_insurers(
        estimates.approx_dominant_insurers(spark, data_dir), exact_counts
    )


def test_sampled_estimate_is_within_tolerance_and_independent_of_partitioning(
    spark, folder
):
    query = """
        SELECT modalidade, coalesce(sum(total_vidas), 0)
        FROM directory LEFT JOIN sizes USING (reg_ans) WHERE modalidade IS NOT NULL GROUP BY ALL"""
    exact_counts = dict(select(folder, query))
    approx_rows = rows(estimates.sampled_lives_estimate(spark, folder))
    assert sorted(row[0] for row in approx_rows) == sorted(exact_counts)
    for modality, sample_size, estimate in approx_rows:
        assert estimate == 20 * sample_size and sample_size <= exact_counts[modality]
        assert (
            abs(estimate - exact_counts[modality])
            <= 6 * math.sqrt(19 * exact_counts[modality]) + 100
        )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "100k"}):
        assert rows(estimates.sampled_lives_estimate(spark, folder)) == approx_rows


def test_duplicate_rows_are_sampled_independently(spark, data_dir):
    write_tables(
        data_dir,
        registry_raw=[registry_row("1")],
        enrolment_raw=member_rows("1", 20_000),
    )
    assert (
        850
        < estimates.sampled_lives_estimate(spark, data_dir).first().sampled_rows
        < 1150
    )


def test_audit_sample_intervals_include_upper_bound(spark, data_dir, out_dir):
    ledger_rows = [
        ledger_row("1", "311", amount, row_id=row_id)
        for row_id, amount in enumerate([1, 0, -198, 1])
    ]
    inactive_quarter_row = ledger_row("1", "311", 0, "2025-01-01", row_id=9)
    write_tables(
        data_dir, ledger_raw=[*ledger_rows, ledger_rows[0], inactive_quarter_row]
    )
    estimates.audit_sample(spark, data_dir, out_dir)
    exported_rows = [
        (row[0], row[-1]) for row in read_csv_report(spark, out_dir, "audit_sample")
    ]
    assert exported_rows == [("row_id", "hits"), ("0", "1"), ("2", "99")]
