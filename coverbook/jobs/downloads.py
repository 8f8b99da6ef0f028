"""Inventory jobs for index pages and downloaded files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coverbook.operators.latest import union_by_name
from coverbook.plans import deliveries, discovery
from coverbook.rules import LAYOUT, Layout
from coverbook.sources.tables import read_table, read_tables


def listing_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the URL and file name of every link on the fetched index pages.

    Anchors inside HTML comments refer to withdrawn files and are ignored.
    """
    return discovery.extract_page_links(read_table(spark, data_dir, "listing_pages"))


def download_manifest(
    spark: SparkSession, data_dir: str, *, layout: Layout = LAYOUT
) -> DataFrame:
    """List the archives required by the next refresh; a null size means not yet downloaded.

    Fails if the index pages list no ledger years, or if either dataset has no archives.
    """
    pages, files = read_tables(spark, data_dir, "listing_pages", "source_files")
    datasets = discovery.ENROLMENT, discovery.LEDGER
    manifests = discovery.build_archive_manifests(pages, *datasets, layout=layout)
    return union_by_name(
        *(discovery.with_download_size(manifest, files) for manifest in manifests)
    )


def stale_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """List downloaded archives that no index page links to, such as withdrawn previews.

    A refresh skips them, but the backfill and yearly reports select archives by file name and
    would double-count their amounts.
    """
    pages, files = read_tables(spark, data_dir, "listing_pages", "source_files")
    return discovery.unlinked_archives(pages, files)


def archive_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the members of each downloaded ZIP; a corrupt or empty archive appears as member 0."""
    return deliveries.build_archive_inventory(
        read_table(spark, data_dir, "source_files")
    )


def ledger_layouts(
    spark: SparkSession, data_dir: str, *, layout: Layout = LAYOUT
) -> DataFrame:
    """List the headers of each quarter's ledger files to detect schema drift early."""
    files = read_table(spark, data_dir, "source_files")
    return deliveries.profile_ledger_layouts(deliveries.ledger_archives(files, layout))
