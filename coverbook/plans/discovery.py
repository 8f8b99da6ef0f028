"""Discover the input archives for a refresh from the regulator's index pages."""

from __future__ import annotations

import logging
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverbook.errors import NoInputFilesError
from coverbook.functions.anchors import anchor_targets, unescaped
from coverbook.functions.text import file_name, matches_glob
from coverbook.operators.joins import broadcast_if_small, filter_by_keys
from coverbook.operators.reuse import materialize, with_columns_once
from coverbook.plans.deliveries import filter_zip_archives
from coverbook.rules import LAYOUT, Layout
from coverbook.sources.downloads import download_size

log = logging.getLogger(__name__)

ENROLMENT = "enrolment"
LEDGER = "ledger"
_LEDGER_YEARS = "ledger years"

_YEAR_FOLDER_REGEX = r"\A([0-9]{4})/?\z"


@dataclass(frozen=True)
class Manifest:
    """The current ``archives`` of one dataset.

    ``scope`` is a predicate on ``url`` that matches all of them. It can be pushed down to the
    Parquet scan to skip other datasets and years.
    """

    archives: DataFrame
    scope: Column


def _extract_anchors(pages: DataFrame) -> DataFrame:
    targets = F.posexplode(anchor_targets("html")).alias("position", "href")
    return pages.select("page_id", F.col("url").alias("page_url"), targets)


def _resolve_links(anchors: DataFrame) -> DataFrame:
    link_url = F.concat("page_url", "href")
    return with_columns_once(anchors, href=unescaped(F.col("href"))).withColumns(
        {
            "link_url": link_url,
            "file_name": file_name(link_url),
            "folder_year": F.regexp_extract("href", _YEAR_FOLDER_REGEX, 1).try_cast(
                "int"
            ),
        }
    )


def extract_page_links(pages: DataFrame) -> DataFrame:
    """Return one row per link on each page, numbered in document order."""
    link_no = (F.col("position") + 1).alias("link_no")
    links = _resolve_links(_extract_anchors(pages))
    return links.select(
        "page_id", link_no, "href", "link_url", "file_name", "folder_year"
    )


def _get_distinct_folder_links(pages: DataFrame) -> DataFrame:
    """Return each folder's links, deduplicated across repeated page fetches."""
    return _resolve_links(_extract_anchors(pages).select("page_url", "href").distinct())


def _extract_dataset_links(pages: DataFrame, layout: Layout) -> DataFrame:
    """Return distinct links to archives and ledger year folders, tagged with their ``dataset``."""
    page_url, href = F.col("page_url"), F.col("href")
    year_page_regex = rf"/{re.escape(layout.ledger_folder)}/([0-9]{{4}})/\z"
    page_year = F.regexp_extract(page_url, year_page_regex, 1).try_cast("int")
    is_enrolment_index = page_url.endswith(f"/{layout.enrolment_folder}/")
    is_ledger_index = page_url.endswith(f"/{layout.ledger_folder}/")
    dataset = (
        F.when(
            is_enrolment_index & matches_glob(href, layout.enrolment_files), ENROLMENT
        )
        .when(page_year.isNotNull() & matches_glob(href, layout.ledger_files), LEDGER)
        .when(is_ledger_index & F.col("folder_year").isNotNull(), _LEDGER_YEARS)
    )
    links = _get_distinct_folder_links(pages).select(
        F.col("link_url").alias("url"),
        dataset.alias("dataset"),
        "file_name",
        F.coalesce(page_year, "folder_year").alias("folder_year"),
    )
    return links.where(F.col("dataset").isNotNull()).distinct()


def build_archive_manifests(
    pages: DataFrame, *datasets: str, layout: Layout = LAYOUT
) -> list[Manifest]:
    """Build a manifest of current archives for each given dataset and log its archive count.

    Enrolment covers every state's active member file; the ledger covers the latest year's quarters.
    Raises :class:`NoInputFilesError` if a requested dataset has no listed year or archives.
    """
    links = materialize(_extract_dataset_links(pages, layout))
    yearly_stats = links.groupBy("dataset", "folder_year").agg(
        F.count("*"), F.min("url"), F.max("url")
    )
    link_stats = {
        (dataset, year): stats for dataset, year, *stats in yearly_stats.collect()
    }
    latest_year = max(
        (year for dataset, year in link_stats if dataset == _LEDGER_YEARS), default=None
    )
    if LEDGER in datasets and latest_year is None:
        raise NoInputFilesError(
            f"no year is listed on the pages of {layout.ledger_folder}"
        )

    def build_manifest(dataset: str) -> Manifest:
        year = latest_year if dataset == LEDGER else None
        if (dataset, year) not in link_stats:
            raise NoInputFilesError(f"no {dataset} archive is listed")
        count, min_url, max_url = link_stats[dataset, year]
        log.info("%d %s archives are listed", count, dataset)
        folder = (
            layout.enrolment_folder
            if year is None
            else f"{layout.ledger_folder}/{year:04d}"
        )
        return Manifest(
            links.where(
                (F.col("dataset") == dataset) & F.col("folder_year").eqNullSafe(year)
            ),
            F.col("url").contains(f"/{folder}/")
            & F.col("url").between(min_url, max_url),
        )

    return list(map(build_manifest, datasets))


def filter_by_manifest(files: DataFrame, manifest: Manifest) -> DataFrame:
    """Filter downloads to those in the manifest, so stale files are never read."""
    urls = broadcast_if_small(manifest.archives.select("url"))
    return files.where(manifest.scope).join(urls, "url", "left_semi")


def with_download_size(manifest: Manifest, files: DataFrame) -> DataFrame:
    """Add ``size_bytes`` to the manifest's archives; null if an archive was not downloaded."""
    sizes = files.where(manifest.scope).select(
        "url", download_size(files).alias("size_bytes")
    )
    return manifest.archives.join(sizes, "url", "left")


def find_unlinked_urls(pages: DataFrame, files: DataFrame) -> DataFrame:
    """Return URLs of downloaded ZIPs that no fetched page links to, without reading the ZIPs."""
    linked_urls = _get_distinct_folder_links(pages).select(
        F.col("link_url").alias("url")
    )
    return materialize(
        filter_zip_archives(files).select("url").join(linked_urls, "url", "left_anti")
    )


def unlinked_archives(pages: DataFrame, files: DataFrame) -> DataFrame:
    """Return the URL, file name and size of each archive found by :func:`find_unlinked_urls`."""
    return filter_by_keys(files, find_unlinked_urls(pages, files), "url").select(
        "url",
        file_name("url").alias("file_name"),
        download_size(files).alias("size_bytes"),
    )


def find_failed_archives(
    manifest: Manifest, files: DataFrame, read_results: DataFrame
) -> DataFrame:
    """Return the ``url`` and ``error`` of manifest archives that are missing or unreadable."""
    missing = manifest.archives.join(
        files.where(manifest.scope).select("url"), "url", "left_anti"
    )
    unreadable = read_results.where(F.col("error").isNotNull()).select("url", "error")
    return unreadable.union(missing.select("url", F.lit("not downloaded")))
