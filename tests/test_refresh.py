"""Tests for download ingestion: quarantine, failure recovery and idempotent reruns."""

from functools import partial
from pathlib import Path

import pytest

from coverbook.errors import NoInputFilesError, RejectedInputError
from coverbook.jobs import from_staging, full_refresh, landing, market, staging
from coverbook.rules import Layout
from coverbook.sinks.workspace import Workspace
from tests.plain_readers import ExpectedResults, get_file_name
from tests.support import (
    SAMPLE_MONTH,
    assert_rows,
    page_row,
    read_records,
    list_report_files,
    rows,
    stopped_at,
    write_tables,
)

market_full_refresh = partial(full_refresh.market_full_refresh, month=SAMPLE_MONTH)

REPORTS = [
    "dental_audit",
    "dental_yearly",
    "insurer_financials",
    "ledger_audit",
    "lives_history_csv",
    "lives_history_json",
    "market_dashboard",
    "medical_yearly",
]


def collect_file_names(table):
    return sorted(get_file_name(row.url) for row in table.read().collect())


def versions(out_dir, pattern="*/*"):
    return sorted(Path(out_dir).glob(f"{pattern}/version=*"))


def published(spark, out_dir):
    parts = {name: list_report_files(spark, out_dir, name) for name in REPORTS}
    return {name: [part.read_bytes() for part in parts[name]] for name in REPORTS}


@pytest.mark.parametrize(
    "job, table, quarantine, failed",
    [
        (
            staging.insurer_sizes_refresh,
            "sizes",
            "enrolment_archives",
            ["sib_ativo_absent.zip", "sib_ativo_cut.zip"],
        ),
        (
            staging.ledger_refresh,
            "ledger",
            "ledger_archives",
            ["3T2026.zip", "4T2026.zip"],
        ),
    ],
    ids=["sizes", "ledger"],
)
def test_failed_archives_are_quarantined(
    spark, odd_dir, out_dir, job, table, quarantine, failed
):
    out = Workspace(spark, out_dir)
    with pytest.raises(RejectedInputError):
        job(spark, odd_dir, out_dir, strict=True)
    assert not out.table(table).exists()
    assert rows(job(spark, odd_dir, out_dir)) == rows(job(spark, odd_dir, out_dir))
    assert collect_file_names(out.quarantine_table(quarantine)) == failed


def test_resumed_refresh_matches_uninterrupted_run(spark, odd_dir, out_dir, tmp_path):
    baseline_dir = str(tmp_path / "unbroken")
    expected = rows(market_full_refresh(spark, odd_dir, baseline_dir))
    for failure_point in ("tables/ledger", "reports/lives_history_json"):
        with stopped_at(failure_point):
            market_full_refresh(spark, odd_dir, out_dir)
    assert rows(market_full_refresh(spark, odd_dir, out_dir)) == expected
    assert published(spark, out_dir) == published(spark, baseline_dir)
    for completed_output in (
        "tables/sizes",
        "tables/lives_history",
        "reports/medical_yearly",
    ):
        assert len(versions(out_dir, completed_output)) == 1


def test_refresh_reruns_only_for_new_input(spark, odd_dir, data_dir, out_dir, tmp_path):
    files = read_records(odd_dir, "source_files")
    write_tables(
        data_dir,
        source_files=files,
        listing_pages=read_records(odd_dir, "listing_pages"),
    )
    market_full_refresh(spark, data_dir, out_dir)
    initial_versions = versions(out_dir)
    market_full_refresh(spark, data_dir, out_dir)
    unlisted_dir = write_tables(
        tmp_path, source_files=files, listing_pages=[page_row("contabeis", "2026")]
    )
    with pytest.raises(NoInputFilesError):
        market_full_refresh(spark, unlisted_dir, out_dir)
    assert versions(out_dir) == initial_versions

    write_tables(
        data_dir, listing_pages=[page_row("beneficiarios", "sib_ativo_stale.zip")]
    )
    market_full_refresh(spark, data_dir, out_dir)
    sizes = Workspace(spark, out_dir).table("sizes").read()
    assert_rows(sizes, ExpectedResults(data_dir).insurer_sizes_refresh())


def test_resumed_backfill_loads_only_missing_archives(
    spark, odd_dir, data_dir, out_dir
):
    files = read_records(odd_dir, "source_files")
    out = Workspace(spark, out_dir)
    write_tables(data_dir, source_files=files[:12])
    initial_files = landing.ledger_backfill(spark, data_dir, out_dir).inputFiles()
    write_tables(data_dir, source_files=files[12:])
    with stopped_at("tables/ledger_lines"):
        landing.ledger_backfill(spark, data_dir, out_dir)
    lines = landing.ledger_backfill(spark, data_dir, out_dir, bytes_per_commit=2000)
    assert_rows(lines, ExpectedResults(odd_dir).ledger_backfill())
    assert set(initial_files) < set(lines.inputFiles())
    assert any("/ano=2025/" in path for path in initial_files)
    assert collect_file_names(out.quarantine_table("backfill_archives")) == [
        "3T2026.zip",
        "4T2023_2.zip",
    ]


def test_interrupted_backfill_keeps_committed_batches(spark, odd_dir, out_dir):
    expected = list(ExpectedResults(odd_dir).ledger_backfill())
    with stopped_at("tables/ledger_lines", committed=True):
        landing.ledger_backfill(spark, odd_dir, out_dir, bytes_per_commit=2000)
    assert (
        0
        < Workspace(spark, out_dir).table("ledger_lines").read().count()
        < len(expected)
    )
    assert_rows(landing.ledger_backfill(spark, odd_dir, out_dir), expected)


def test_refresh_is_unaffected_by_other_jobs_in_same_workspace(spark, odd_dir, out_dir):
    expected = ExpectedResults(odd_dir).market_full_refresh()
    with stopped_at("tables/market_dashboard"):
        market_full_refresh(spark, odd_dir, out_dir)
    staging.ledger_movements(spark, odd_dir, out_dir)
    assert_rows(market_full_refresh(spark, odd_dir, out_dir), expected)
    expected_reports = published(spark, out_dir)
    market.market_dashboard(spark, odd_dir, out_dir)
    assert_rows(market_full_refresh(spark, odd_dir, out_dir), expected)
    assert published(spark, out_dir) == expected_reports


@pytest.mark.parametrize("registry", ["cadop_", "cadastral_"])
def test_refresh_with_missing_registry_writes_nothing(
    spark, odd_dir, data_dir, out_dir, registry
):
    files = [
        f for f in read_records(odd_dir, "source_files") if registry not in f["url"]
    ]
    write_tables(
        data_dir,
        source_files=files,
        listing_pages=read_records(odd_dir, "listing_pages"),
    )
    with pytest.raises(NoInputFilesError, match=registry):
        market_full_refresh(spark, data_dir, out_dir)
    assert versions(out_dir) == []


def test_staged_reports_with_custom_layout_match_full_refresh(
    spark, odd_dir, out_dir, tmp_path
):
    def read_with_mirror_urls(table):
        def rewrite_url(url):
            for old, new in [
                ("contabeis", "d.c+"),
                ("beneficiarios", "dados"),
                ("cadop_", "R%_"),
            ]:
                url = url.replace(old, new)
            return url

        return [
            row | {"url": rewrite_url(row["url"])}
            for row in read_records(odd_dir, table)
        ]

    sheets = {
        name: read_records(odd_dir, name)
        for name in ("history_base", "history_accumulated")
    }
    downloads = {
        name: read_with_mirror_urls(name) for name in ("source_files", "listing_pages")
    }
    mirror_dir = write_tables(tmp_path / "mirror", **sheets, **downloads)
    staging_dir = f"{tmp_path}/staged"
    layout = Layout(
        enrolment_folder="dados", ledger_folder="d.c+", registry_files="R%_*.csv"
    )
    reports = from_staging.staged_reports(
        spark, mirror_dir, staging_dir, month=SAMPLE_MONTH, layout=layout
    )
    from_staging.staged_financials(spark, staging_dir)

    totals = rows(market_full_refresh(spark, odd_dir, out_dir))
    lives = rows(Workspace(spark, out_dir).table("lives_history").read())
    expected = [("dashboard", *row, None) for row in totals]
    assert_rows(
        reports, expected + [("history", *row[:4], None, None, row[4]) for row in lives]
    )
    for name in REPORTS[2:-1]:
        staged, refreshed = (
            list_report_files(spark, folder, name) for folder in (staging_dir, out_dir)
        )
        assert [part.read_bytes() for part in staged] == [
            part.read_bytes() for part in refreshed
        ]


def test_enrolment_landing_is_idempotent_and_partitioned_by_state(
    spark, odd_dir, out_dir
):
    landing.enrolment_landing(spark, odd_dir, out_dir)
    enrolment = landing.enrolment_landing(spark, odd_dir, out_dir)
    assert_rows(enrolment, ExpectedResults(odd_dir).enrolment_landing())
    partitions = {Path(path).parent.name for path in enrolment.inputFiles()}
    assert partitions == {"state=RJ", "state=SP", "state=other"}
    quarantine = Workspace(spark, out_dir).quarantine_table("landing_archives")
    assert collect_file_names(quarantine) == ["sib_ativo_cut.zip"]


def test_validation_records_line_counts_and_errors_per_archive(spark, odd_dir, out_dir):
    landing.ledger_rejected_lines(spark, odd_dir, out_dir)
    counts = Workspace(spark, out_dir).table("ledger_line_counts").read().collect()
    stats_by_file = {
        get_file_name(url): (bool(error), *line_counts)
        for url, error, *line_counts in counts
    }
    assert stats_by_file["1T2026.zip"] == (False, 8, 7)
    assert stats_by_file["2T2026.zip"] == (False, 0, 0)
    assert stats_by_file["3T2026.zip"] == (True, 0, 0)
    quarantine = Workspace(spark, out_dir).quarantine_table("validation_archives")
    assert collect_file_names(quarantine) == ["3T2026.zip", "4T2023_2.zip"]
