"""Jobs that use sketches or sampling where exact results are not worth the cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coverbook.operators.reuse import materialize
from coverbook.plans import estimates
from coverbook.sinks.formats import write_csv
from coverbook.sinks.workspace import Workspace
from coverbook.sources.tables import read_table, read_tables


def approx_movement_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of each account's movement per quarter, for validating new filings."""
    return estimates.estimate_movement_quantiles(
        read_table(spark, data_dir, "ledger_raw")
    )


def approx_distinct_plans(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate distinct plan and insurer counts at town, state and national level.

    Town-level sketches are persisted so they can be merged for any other region without a rescan.
    """
    sketches = estimates.town_sketches(read_table(spark, data_dir, "enrolment_raw"))
    stored_sketches = Workspace(spark, out_dir).table("town_sketches").replace(sketches)
    return estimates.rollup_distinct_sketches(stored_sketches)


def approx_dominant_insurers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find insurers with at least a 2% share of an enrolment file, using fixed memory per file."""
    return estimates.find_dominant_insurers(
        read_table(spark, data_dir, "enrolment_raw")
    )


def sampled_lives_estimate(
    spark: SparkSession, data_dir: str, *, seed: int = 0
) -> DataFrame:
    """Estimate covered lives per modality from a deterministic 1-in-20 sample of members."""
    enrolment_raw, registry_raw = read_tables(
        spark, data_dir, "enrolment_raw", "registry_raw"
    )
    return estimates.estimate_lives_from_sample(enrolment_raw, registry_raw, seed=seed)


def audit_sample(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, points: int = 100
) -> DataFrame:
    """Export a monetary-unit sample per quarter, weighting ledger rows by movement size."""
    out = Workspace(spark, out_dir)
    ledger_raw = read_table(spark, data_dir, "ledger_raw")
    sample = materialize(estimates.monetary_unit_sample(ledger_raw, points))
    out.publish(
        "audit_sample", write_csv, sample, order_by=["data_trimestre", "row_id"]
    )
    return sample
