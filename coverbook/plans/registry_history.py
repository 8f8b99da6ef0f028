"""Registry version history and change feed, built from successive snapshots."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverbook.operators.latest import keep_latest_per_key
from coverbook.plans.registry import filter_keyed_entries

_TRACKED_COLUMNS = ("modalidade", "nome_fantasia")


def get_latest_modality_per_period(snapshots: DataFrame, period: Column) -> DataFrame:
    """Return the latest non-null modality per insurer and period.

    ``period`` is an aliased expression over ``snapshot_date``. Ties go to the minimum modality.
    """
    valid_entries = filter_keyed_entries(snapshots).where(
        F.col("modalidade").isNotNull()
    )
    sort_key = F.struct(-F.unix_date("snapshot_date"), "modalidade")
    modality = F.min(sort_key)["modalidade"].alias("modalidade")
    return valid_entries.groupBy("reg_ans", period).agg(modality)


def compute_snapshot_digests(snapshots: DataFrame) -> dict[str, str]:
    """Map each ISO snapshot date to its row count and content hash.

    There is only one row per date, so the result is safe to collect to the driver.
    """
    content_hash = F.sum(
        F.xxhash64("registro_operadora", "modalidade").cast("decimal(38,0)")
    )
    by_date = snapshots.groupBy(F.col("snapshot_date").cast("string"))
    return dict(by_date.agg(F.concat_ws(":", F.count("*"), content_hash)).collect())


def _date_array(dates: Sequence[str]) -> Column:
    return F.split(F.lit(",".join(sorted(set(dates)))), ",").cast("array<date>")


def _merge_adjacent_spans(spans: DataFrame) -> DataFrame:
    """Merge each insurer's adjacent spans with the same modality and assign version numbers."""
    window = Window.partitionBy("reg_ans").orderBy("valid_from")
    is_adjacent = F.lag("valid_to").over(window) == F.col("valid_from")
    is_unchanged = F.lag("modalidade").over(window) == F.col("modalidade")
    flagged = spans.withColumn(
        "is_new", F.when(is_adjacent & is_unchanged, 0).otherwise(1)
    )
    versioned = flagged.withColumn(
        "version_no", F.sum("is_new").over(window).cast("int")
    )
    return versioned.groupBy("reg_ans", "version_no", "modalidade").agg(
        F.min("valid_from").alias("valid_from"),
        F.max_by("valid_to", "valid_from").alias("valid_to"),
    )


def merge_snapshots(
    versions: DataFrame,
    merged_dates: Sequence[str],
    snapshots: DataFrame,
    new_dates: Sequence[str],
) -> DataFrame:
    """Merge the ``new_dates`` snapshots into the SCD Type 2 history built from ``merged_dates``.

    An insurer's entry in a snapshot is valid until the next snapshot. Stored versions are closed
    at the earliest new date and extended where the new entries match. Previously merged snapshots
    on or after that date are reconstructed from the stored versions, so a late-arriving snapshot,
    full or partial, can be merged without rereading earlier files.
    """
    cutoff = F.lit(min(new_dates)).cast("date")
    closed_versions = versions.where(F.col("valid_from") < cutoff).select(
        "reg_ans",
        "modalidade",
        "valid_from",
        F.least("valid_to", cutoff).alias("valid_to"),
    )
    new_snapshots = snapshots.where(
        F.col("snapshot_date").isin(*map(date.fromisoformat, new_dates))
    )
    entries = get_latest_modality_per_period(
        new_snapshots, F.col("snapshot_date").alias("valid_from")
    )
    if replay_dates := [day for day in merged_dates if day >= min(new_dates)]:
        valid_from = F.col("valid_from")
        valid_to = F.col("valid_to")
        covered_dates = F.filter(
            _date_array(replay_dates),
            lambda day: (day >= valid_from) & (valid_to.isNull() | (day < valid_to)),
        )
        reconstructed = versions.select(
            "reg_ans", "modalidade", F.explode(covered_dates).alias("valid_from")
        )
        grouped = entries.unionByName(reconstructed).groupBy("reg_ans", "valid_from")
        entries = grouped.agg(F.min("modalidade").alias("modalidade"))
    all_dates = _date_array([*merged_dates, *new_dates])
    next_snapshot_date = F.get(
        all_dates, F.array_position(all_dates, F.col("valid_from")).cast("int")
    )
    return _merge_adjacent_spans(
        closed_versions.unionByName(entries.withColumn("valid_to", next_snapshot_date))
    )


def deduplicate_daily_entries(entries: DataFrame) -> DataFrame:
    """Return the minimum modality and name per ``reg_ans`` and snapshot date.

    Safe to reapply to a union of partial results.
    """
    min_aggs = (F.min(name).alias(name) for name in _TRACKED_COLUMNS)
    return entries.groupBy("reg_ans", "snapshot_date").agg(*min_aggs)


def detect_changes(change_feed: DataFrame, entries: DataFrame) -> DataFrame:
    """Detect new insurers, name changes and modality changes.

    ``entries`` is the output of :func:`deduplicate_daily_entries` for dates after those in the
    feed. The feed records every change, so an insurer's latest row there is its prior state.
    """
    prior_state = keep_latest_per_key(change_feed, ["reg_ans"], ["snapshot_date"])
    timeline = entries.withColumn("is_known", F.lit(False)).unionByName(
        prior_state.select(*entries.columns, F.lit(True).alias("is_known"))
    )
    snapshot_date = F.col("snapshot_date")
    window = Window.partitionBy("reg_ans").orderBy(snapshot_date)
    lagged = timeline.withColumns(
        {
            f"old_{name}": F.lag(name).over(window)
            for name in ("snapshot_date", *_TRACKED_COLUMNS)
        }
    )
    modality_changed, name_changed = (
        ~F.col(name).eqNullSafe(F.col(f"old_{name}")) for name in _TRACKED_COLUMNS
    )
    kind = (
        F.when(F.col("old_snapshot_date").isNull(), "new")
        .when(modality_changed & name_changed, "both")
        .when(modality_changed, "modality")
        .when(name_changed, "name")
    )
    return lagged.where(~F.col("is_known") & kind.isNotNull()).select(
        "reg_ans",
        snapshot_date,
        kind.alias("change_kind"),
        *_TRACKED_COLUMNS,
        *(f"old_{name}" for name in _TRACKED_COLUMNS),
    )
