"""Pipeline that converts raw documents into training-ready token IDs.

Shuffle-free filters run first to reduce the input to deduplication and to ensure that the retained
duplicate has passed them. Each stage is persisted to shared storage before the next starts, so
losing an executor only reruns its own tasks, and an interrupted run repeats at most one stage.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverbook.llm import (
    decontamination,
    jobs,
    language,
    near_duplicates,
    pieces,
    quality,
)
from coverbook.llm.tables import read_table, get_tokenizer_path
from coverbook.session import build_session
from coverbook.sinks.workspace import Workspace
from coverbook.sources.tables import fingerprint_tables

log = logging.getLogger(__name__)

_INPUTS = ("documents", "labels", "benchmark")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are null, contain no letters, or match no language in the dataset."""
    return language.filter_by_language(docs, jobs.language_identifier(spark, sf_dir))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below the quality threshold; keep all if there are no labels."""
    model = jobs.quality_classifier(spark, sf_dir)
    if not model.is_trained:
        return docs
    return quality.filter_by_quality(docs, model, min_score=jobs.QUALITY_THRESHOLD)


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents at 80% similarity, keeping the lowest ID in each cluster."""
    return near_duplicates.drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or fuzzy match of a benchmark item."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def encode_as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_pieces`` and sampled ``piece_ids`` per row; null text has no pieces."""
    vocabulary = pieces.load_vocabulary(get_tokenizer_path(jobs.SENTENCEPIECE_FILE))
    tokenized = pieces.sample_pieces(docs, vocabulary)
    return tokenized.select(
        "doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_good_quality),
    ("near_dedup", keep_first_copies),
    ("decontamination", keep_uncontaminated),
    ("sentencepiece", encode_as_pieces),
]


def _run_stage(
    out: Workspace, name: str, stage: Callable, docs: DataFrame, sf_dir: str
) -> DataFrame:
    out.run_once(
        name,
        lambda workspace: workspace.table(name).replace(stage(out.spark, docs, sf_dir)),
    )
    return out.table(name).read()


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the stages in order on the ``documents`` table in ``sf_dir``.

    Every stage except the last only filters rows and preserves the input schema. Each writes a
    Parquet table named after it to ``out_dir``. A rerun on the same input files skips completed
    stages; if any input file has changed, all stages run again.
    """
    out = Workspace(
        spark,
        out_dir,
        tag=f"corpus input={fingerprint_tables(spark, sf_dir, *_INPUTS)}",
    )
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = _run_stage(out, name, stage, docs, sf_dir)
        log.info("%s leaves %d documents", name, docs.count())
    return docs


def main() -> None:
    """Run the pipeline from the command line, logging the document count after each stage."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help=f"folder with the Parquet tables {', '.join(_INPUTS)}"
    )
    parser.add_argument("out_dir", help="shared folder for the stages' tables")
    arguments = parser.parse_args()
    logging.basicConfig(format="%(message)s", level=logging.INFO)
    run(build_session("corpus-pipeline"), arguments.data_dir, arguments.out_dir)


if __name__ == "__main__":
    main()
